"""Message topics.

A topic is a folder (or a single file) of Parquet rows in the message
envelope: ``message_id, publish_time, attributes, value``.  Row order within
a file is arrival order.  Reading a topic as a stream turns each new file
into input of the next micro-batch; the stream's checkpoint plays the part
of a subscription, remembering which files were consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import ENVELOPE


def _stream_path(path: str) -> str:
    """File sources list folders; a single local file is matched by a glob."""
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        if os.path.isfile(local):
            head, tail = os.path.split(local.rstrip("/"))
            return f"{head}/{{{tail}}}"
    return path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All delivered messages of a topic, as a table."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream of envelope rows.

    ``max_files_per_trigger`` / ``max_bytes_per_trigger`` (a byte count) cap
    a micro-batch, so a large backlog is consumed in bounded steps.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(_stream_path(path))


def with_topic(df: DataFrame, topic: str) -> DataFrame:
    """Tag rows with the name of the topic they came from."""
    return df.withColumn("topic", F.lit(topic))


def event_time_from_publish(df: DataFrame, name: str = "event_time") -> DataFrame:
    """Use the broker's publish time as event time."""
    return df.withColumn(name, F.col("publish_time"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Project Kafka source rows onto the message envelope.

    ``message_id`` packs partition and offset (partition in the high 20
    bits), ``publish_time`` is the record timestamp, ``attributes`` are the
    headers decoded as UTF-8 (a repeated header keeps its last value), and
    ``value`` is unchanged.  Works on batch and streaming reads alike.
    """
    headers = F.coalesce(F.col("headers"),
                         F.array().cast("array<struct<key:string,value:binary>>"))
    names = F.array_distinct(F.transform(headers, lambda h: h["key"]))
    attributes = F.map_from_arrays(names, F.transform(names, lambda name: F.decode(
        F.element_at(F.filter(headers, lambda h: h["key"] == name), -1)["value"], "UTF-8")))
    return records.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 43) + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.when(F.size(headers) > 0, attributes).alias("attributes"),
        F.col("value"))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream of envelope rows (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("includeHeaders", "true"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_records(reader.load())
