"""Jobs over comments: white-space stripping and lexicon sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import (NEGATIVE_WORDS, POSITIVE_WORDS, STRIP_CODE_POINTS,
                                      strip_text, with_sentiment)
from tidewater.plans.common import load
from tidewater.session import new_work_dir
from tidewater.sinks.writers import tuple_line, write_text


def strip_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment with white space and control characters stripped from both ends."""
    comments = load(spark, data_dir, "comments", ["comment_id", "text"])
    return comments.select("comment_id", strip_text("text").alias("text"))


def _sql_char_class() -> str:
    """The strip set as a regular-expression class for the SQL statement of the result."""
    runs, start, prev = [], None, None
    for c in STRIP_CODE_POINTS:
        if start is None:
            start = prev = c
        elif c == prev + 1:
            prev = c
        else:
            runs.append((start, prev))
            start = prev = c
    runs.append((start, prev))
    parts = [f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in runs]
    return "[" + "".join(parts) + "]"


STRIP_SQL_EXPR = (f"regexp_replace(regexp_replace(text, '^{_sql_char_class()}+', ''), "
                   f"'{_sql_char_class()}+$', '')")

STRIP_COMMENT_TEXT_SQL = f"SELECT comment_id, {STRIP_SQL_EXPR} AS text FROM comments"


def scored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with text, with positive/negative counts, polarity and label."""
    comments = load(spark, data_dir, "comments",
                    ["comment_id", "post_id", "creation_date", "text"])
    return with_sentiment(comments.where(F.col("text").isNotNull()), "text")


def comment_sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment: positive and negative word counts and polarity in [-1, 1]."""
    return scored_comments(spark, data_dir).select("comment_id", "positive", "negative",
                                                   "polarity")


def _word_list(words: list[str]) -> str:
    return ", ".join(f"'{w}'" for w in words)


SCORED_COMMENTS_WITH = f"""
WITH toks AS (
  SELECT comment_id, post_id, creation_date, text,
         list_transform(regexp_extract_all(text, '\\p{{L}}+'), lambda t: lower(t)) AS tokens
  FROM comments WHERE text IS NOT NULL
), counted AS (
  SELECT *, CAST(len(list_filter(tokens, lambda t: t IN ({_word_list(POSITIVE_WORDS)}))) AS INTEGER) AS positive,
            CAST(len(list_filter(tokens, lambda t: t IN ({_word_list(NEGATIVE_WORDS)}))) AS INTEGER) AS negative
  FROM toks
), scored AS (
  SELECT *, CASE WHEN positive + negative = 0 THEN 0.0
                 ELSE (positive - negative) / (positive + negative) END AS polarity
  FROM counted
), labelled AS (
  SELECT *, CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative'
                 ELSE 'neutral' END AS label
  FROM scored
)"""

COMMENT_SENTIMENT_POLARITY_SQL = SCORED_COMMENTS_WITH + """
SELECT comment_id, positive, negative, polarity FROM labelled
"""


def comment_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every comment and write ``('label', 'text')`` lines of the stripped text.

    The labelled rows are written once as a table; the text lines are
    rendered from that table, and the table is what the job returns.
    """
    labelled = scored_comments(spark, data_dir).select(
        "comment_id", "label", strip_text("text").alias("text"))
    out = new_work_dir(spark, "comment_sentiment")
    labelled.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    write_text(rows, f"{out}/lines", tuple_line("label", "text"))
    return rows


COMMENT_SENTIMENT_LABELS_SQL = SCORED_COMMENTS_WITH + f"""
SELECT comment_id, label, {STRIP_SQL_EXPR} AS text FROM labelled
"""


def comment_sentiment_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral comment counts per question."""
    scored = scored_comments(spark, data_dir)
    return scored.groupBy("post_id").agg(
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.count_if(F.col("label") == "neutral").alias("neutral"))


COMMENT_SENTIMENT_BY_QUESTION_SQL = SCORED_COMMENTS_WITH + """
SELECT post_id, count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral
FROM labelled GROUP BY post_id
"""


def daily_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per UTC day of creation and sentiment label."""
    scored = scored_comments(spark, data_dir)
    return (scored.groupBy(F.to_date("creation_date").alias("day"), "label")
            .agg(F.count(F.lit(1)).alias("comment_count")))


DAILY_COMMENT_SENTIMENT_SQL = SCORED_COMMENTS_WITH + """
SELECT CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day, label, count(*) AS comment_count
FROM labelled GROUP BY ALL
"""
