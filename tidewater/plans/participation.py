"""How users stay and how tags are answered: cohorts by month, and waiting times by tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.tags import split_tags
from tidewater.operators.quantiles import values_at_ranks
from tidewater.plans.common import load

HOUR = 3_600_000_000  # microseconds


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of users' first question or comment: how many there are, and how many are active in each month."""
    month = F.trunc(F.to_date("creation_date"), "month").alias("month")
    asked = load(spark, data_dir, "questions", ["owner_user_id", "creation_date"]).select(
        F.col("owner_user_id").alias("user_id"), month)
    wrote = load(spark, data_dir, "comments", ["user_id", "creation_date"]).select("user_id", month)
    # A user has one entry per month, however much they wrote.
    users = asked.unionByName(wrote).where("user_id is not null").groupBy("user_id").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_users"))
    sizes = active.where("month = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    return active.join(sizes, "cohort").select("cohort", "month", "cohort_users", "active_users")


USER_RETENTION_SQL = """
WITH active AS (
  SELECT owner_user_id AS user_id, date_trunc('month', creation_date)::DATE AS month FROM questions
  UNION SELECT user_id, date_trunc('month', creation_date)::DATE FROM comments
), users AS (
  SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM active WHERE user_id IS NOT NULL
)
SELECT cohort, month, (SELECT count(DISTINCT u.user_id) FROM users u WHERE u.cohort = users.cohort) AS cohort_users,
       count(*) AS active_users
FROM users GROUP BY cohort, month
"""


def tag_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: its questions, those unanswered, those commented, and the median wait for the first comment."""
    questions = load(spark, data_dir, "questions", ["id", "creation_date", "tags", "answer_count"])
    first = load(spark, data_dir, "comments", ["post_id", "creation_date"]).groupBy(F.col("post_id").alias("id")).agg(
        F.min("creation_date").alias("first_comment"))
    wait = F.greatest(F.unix_micros("first_comment") - F.unix_micros("creation_date"), F.lit(0))
    tagged = questions.join(first, "id", "left").select(
        F.explode(F.array_distinct(split_tags("tags"))).alias("tag"), (F.col("answer_count") == 0).alias("open"),
        F.when(F.col("first_comment").isNotNull(), wait).alias("wait"))
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.count_if("open").alias("unanswered"),
                                       F.count("wait").alias("commented"))
    n = F.col("n")
    middle = values_at_ranks(tagged.where("wait is not null"), ["tag"], "wait",
                             {"low": F.floor((n + 1) / 2), "high": F.floor(n / 2) + 1}, HOUR)
    return counts.join(middle, "tag", "left").select(
        "tag", "questions", "unanswered", "commented", ((F.col("low") + F.col("high")) / 2 / HOUR).alias("median_wait_hours"))


TAG_RESPONSE_REPORT_SQL = """
WITH first AS (SELECT post_id AS id, min(creation_date) AS first_comment FROM comments GROUP BY ALL),
tagged AS (
  SELECT unnest(list_distinct(string_split(tags, '|'))) AS tag, answer_count,
         greatest(epoch_us(first_comment) - epoch_us(creation_date), 0) AS wait, first_comment
  FROM questions LEFT JOIN first USING (id) WHERE tags <> ''
)
SELECT tag, count(*) AS questions, count(*) FILTER (answer_count = 0) AS unanswered, count(first_comment) AS commented,
       median(wait) FILTER (first_comment IS NOT NULL) / 3.6e9 AS median_wait_hours
FROM tagged GROUP BY tag
"""
