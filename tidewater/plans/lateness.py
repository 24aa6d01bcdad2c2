"""How long messages take to arrive, and which come too late for a windowed job.

The delivery logs tell when a message first reached the subscriber.  A windowed job
keeps a window open until its end plus the allowed lateness; a message that
arrives later than that is no longer counted by a job that keeps up with its topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.messages import has_key, parse_messages, strict_timestamp, valid_messages
from tidewater.operators.quantiles import values_at_ranks
from tidewater.operators.windows import tumbling_window
from tidewater.plans.common import load, load_topic
from tidewater.schemas import TOPIC_FIELDS, TOPIC_TABLES

HOUR = 3600
SECOND = 1_000_000  # microseconds
DELIVERY_TABLES = {"posts": "post_deliveries", "votes": "vote_deliveries", "users": "user_deliveries"}


def _windowed_jobs(topic: str) -> list[tuple]:
    """Jobs that read a topic: name, window length (s), allowed lateness (s), which messages they count."""
    if topic == "votes":
        return [("vote_breakdown", HOUR, 100, has_key("post_id"))]
    return [("hourly_post_counts", HOUR, 10, has_key("creation_date")),
            ("vote_breakdown", HOUR, 100, has_key("id")),
            ("message_rate_per_minute", 60, 0, F.coalesce(strict_timestamp("creation_date").isNotNull(), F.lit(False))),
            ("tag_cardinality_stream", 300, 0, F.lit(True))]


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """Each delivered message's first ``arrival_time`` and its number of ``deliveries``."""
    return deliveries.groupBy("message_id").agg(F.min("arrival_time").alias("arrival_time"),
                                                F.count(F.lit(1)).alias("deliveries"))


def late_messages(messages: DataFrame, deliveries: DataFrame, jobs: list[tuple]) -> DataFrame:
    """Messages of ``parse_messages`` that arrive after their window's end plus the lateness, per job."""
    uses = [F.struct(F.lit(name).alias("job"), F.lit(length).alias("length"), F.lit(lateness).alias("lateness"),
                     counted.alias("counted")) for name, length, lateness, counted in jobs]
    valid = valid_messages(messages).select("message_id", "publish_time", F.array(*uses).alias("uses"))
    once = valid.dropDuplicates(["message_id"]).join(first_arrivals(deliveries), "message_id")
    rows = once.select("message_id", "publish_time", "arrival_time", F.inline("uses")).where("counted")
    start = F.floor(F.unix_seconds("publish_time") / F.col("length")) * F.col("length")
    closed = F.timestamp_seconds(start + F.col("length") + F.col("lateness"))
    return rows.where(F.col("arrival_time") > closed).select(
        "job", "message_id", "publish_time", F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + F.col("length")).alias("window_end"), "arrival_time",
        ((F.unix_micros("arrival_time") - F.unix_micros(closed)) / SECOND).alias("late_seconds"))


def late_messages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every windowed job, the messages that reach it after their window has closed for good."""
    found = None
    for topic in ("posts", "votes"):
        messages = parse_messages(load_topic(spark, data_dir, TOPIC_TABLES[topic]), TOPIC_FIELDS[topic])
        deliveries = load(spark, data_dir, DELIVERY_TABLES[topic], ["message_id", "arrival_time"])
        late = late_messages(messages, deliveries, _windowed_jobs(topic)).withColumn("topic", F.lit(topic))
        found = late if found is None else found.unionByName(late)
    return found


def delivery_delays(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per hour of ``publish_time``: messages, redeliveries, and median, 99% and greatest delay in seconds."""
    once = messages.groupBy("message_id").agg(F.min("publish_time").alias("publish_time"))
    delay = F.unix_micros("arrival_time") - F.unix_micros("publish_time")
    rows = once.join(first_arrivals(deliveries), "message_id").select(
        tumbling_window("publish_time", HOUR)["start"].alias("window_start"), delay.alias("delay"), "deliveries")
    counts = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("messages"), (F.sum("deliveries") - F.count(F.lit(1))).alias("redeliveries"),
        (F.max("delay") / SECOND).alias("max_delay"))
    n = F.col("n")
    ranks = {"median_delay": F.ceil(n * 50 / 100), "p99_delay": F.ceil(n * 99 / 100)}
    found = values_at_ranks(rows, ["window_start"], "delay", ranks, SECOND)
    return counts.join(found, "window_start").select(
        "window_start", (F.col("window_start") + F.make_dt_interval(hours=F.lit(1))).alias("window_end"), "messages",
        "redeliveries", *[(F.col(name) / SECOND).alias(name) for name in ranks], "max_delay")


def topic_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delays of every topic and hour, to choose the allowed lateness of windowed jobs."""
    found = None
    for topic, log in DELIVERY_TABLES.items():
        delays = delivery_delays(load(spark, data_dir, TOPIC_TABLES[topic], ["message_id", "publish_time"]),
                                 load(spark, data_dir, log, ["message_id", "arrival_time"]))
        delays = delays.select(F.lit(topic).alias("topic"), "*")
        found = delays if found is None else found.unionByName(delays)
    return found


TOPIC_DELIVERY_DELAYS_SQL = " UNION ALL ".join(f"""
SELECT '{topic}' AS topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       sum(deliveries - 1)::BIGINT AS redeliveries, quantile_disc(delay, 0.5) / 1e6 AS median_delay,
       quantile_disc(delay, 0.99) / 1e6 AS p99_delay, max(delay) / 1e6 AS max_delay
FROM (SELECT message_id, time_bucket(INTERVAL 1 HOUR, min(publish_time)) AS window_start,
             epoch_us(min(arrival_time)) - epoch_us(min(publish_time)) AS delay,
             count(DISTINCT arrival_time) AS deliveries
      FROM {TOPIC_TABLES[topic]} JOIN {log} USING (message_id) GROUP BY message_id)
GROUP BY window_start""" for topic, log in DELIVERY_TABLES.items())
