"""Jobs over the questions table: range extracts, tags and their distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.tags import explode_tags, split_tags, split_tags_unguarded
from tidewater.operators import sketches
from tidewater.operators.cogroup import cogroup, cogroup_chunked
from tidewater.operators.relational import count_rows, filter_time_range, filter_year_range
from tidewater.plans.common import load
from tidewater.session import new_work_dir
from tidewater.sinks.writers import encode_messages, write_messages
from tidewater.sources.tables import read_csv, read_query
from tidewater.sources.topics import read_topic

EXTRACT_LO = dt.datetime(2008, 11, 25, tzinfo=dt.timezone.utc)
EXTRACT_HI = dt.datetime(2008, 11, 27, tzinfo=dt.timezone.utc)
EXTRACT_LIMIT = 1000
FIRST_YEAR, LAST_YEAR = 2008, 2009

# Questions of two calendar years, as a query the scan can prune: the year
# range is a half-open time range on creation_date.
YEAR_RANGE_QUERY = """
SELECT id, creation_date, tags
FROM {questions}
WHERE creation_date >= :lo AND creation_date < :hi
"""

# Questions created in a closed range, at most :n of them.
EXTRACT_QUERY = """
SELECT id, title, view_count
FROM {questions}
WHERE creation_date >= :lo AND creation_date <= :hi
ORDER BY id
LIMIT :n
"""


def _year_bounds(first: int, last: int) -> dict:
    utc = dt.timezone.utc
    return {"lo": dt.datetime(first, 1, 1, tzinfo=utc), "hi": dt.datetime(last + 1, 1, 1, tzinfo=utc)}


def questions_of_years(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR,
                       last: int = LAST_YEAR) -> DataFrame:
    """Questions created in calendar years ``first..last`` (UTC), via a SQL query."""
    questions = load(spark, data_dir, "questions", ["id", "creation_date", "tags"])
    return read_query(spark, YEAR_RANGE_QUERY, {"questions": questions},
                      args=_year_bounds(first, last))


def tag_cardinality_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated and exact distinct tags of the 2008-2009 questions, side by side."""
    tags = explode_tags(questions_of_years(spark, data_dir), keep=[])
    return sketches.compare_distinct(tags, "tag").select("estimated_distinct", "exact_distinct")


def question_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 1000 questions of 2008-11-25..2008-11-27 (midnights, inclusive).

    The query carries both the range and the limit; the extract is written
    to its own folder and returned as written.
    """
    questions = load(spark, data_dir, "questions", ["id", "title", "view_count", "creation_date"])
    extract = read_query(spark, EXTRACT_QUERY, {"questions": questions},
                         args={"lo": EXTRACT_LO, "hi": EXTRACT_HI, "n": EXTRACT_LIMIT})
    out = new_work_dir(spark, "question_extract")
    extract.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def count_questions_2008_2009(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of questions created in 2008 and 2009."""
    questions = load(spark, data_dir, "questions", ["creation_date"])
    return count_rows(filter_year_range(questions, "creation_date", FIRST_YEAR, LAST_YEAR),
                      "question_count")


COUNT_QUESTIONS_2008_2009_SQL = """
SELECT count(*) AS question_count FROM questions
WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
  AND creation_date < TIMESTAMPTZ '2010-01-01 00:00:00+00'
"""


def questions_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """All questions created between two midnights, both included, no limit."""
    questions = load(spark, data_dir, "questions", ["id", "title", "view_count", "creation_date"])
    return filter_time_range(questions, "creation_date", EXTRACT_LO, EXTRACT_HI).select(
        "id", "title", "view_count")


QUESTIONS_IN_DATE_RANGE_SQL = """
SELECT id, title, view_count FROM questions
WHERE creation_date >= TIMESTAMPTZ '2008-11-25 00:00:00+00'
  AND creation_date <= TIMESTAMPTZ '2008-11-27 00:00:00+00'
"""


def questions_in_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, creation time and tags text of the questions of 2008 and 2009."""
    questions = load(spark, data_dir, "questions", ["id", "creation_date", "tags"])
    return filter_year_range(questions, "creation_date", FIRST_YEAR, LAST_YEAR).select(
        "id", "creation_date", "tags")


QUESTIONS_IN_YEAR_RANGE_SQL = """
SELECT id, creation_date, tags FROM questions
WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
  AND creation_date < TIMESTAMPTZ '2010-01-01 00:00:00+00'
"""


def _question_tags(spark: SparkSession, data_dir: str, keep: list[str],
                   with_position: bool = False, outer: bool = False) -> DataFrame:
    questions = load(spark, data_dir, "questions", list(dict.fromkeys([*keep, "tags"])))
    return explode_tags(questions, keep=keep, with_position=with_position, outer=outer)


# One row per tag piece of every question (SQL form shared by the tag jobs).
TAG_PIECES_WITH = """
WITH pieces AS (
  SELECT id, creation_date, unnest(string_split(tags, '|')) AS tag
  FROM questions WHERE tags IS NOT NULL AND tags <> ''
)"""


def distinct_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tag used on any question, empty-string tag included."""
    return _question_tags(spark, data_dir, keep=[]).distinct()


DISTINCT_QUESTION_TAGS_SQL = TAG_PIECES_WITH + "\nSELECT DISTINCT tag FROM pieces"


def exact_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct tags over all questions."""
    return _question_tags(spark, data_dir, keep=[]).agg(
        F.count_distinct("tag").alias("distinct_tags"))


EXACT_DISTINCT_TAGS_SQL = TAG_PIECES_WITH + "\nSELECT count(DISTINCT tag) AS distinct_tags FROM pieces"


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-14 sketch estimate of the distinct tags over all questions."""
    return _question_tags(spark, data_dir, keep=[]).agg(
        sketches.approx_distinct("tag").alias("estimated_distinct"))


def explode_question_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence with its 1-based position in the tags text."""
    return _question_tags(spark, data_dir, keep=["id"], with_position=True).select(
        "id", "position", "tag")


EXPLODE_QUESTION_TAGS_SQL = """
SELECT id, CAST(pos AS INTEGER) AS position, parts[pos] AS tag
FROM (SELECT id, string_split(tags, '|') AS parts FROM questions
      WHERE tags IS NOT NULL AND tags <> '') q,
     range(1, len(parts) + 1) r(pos)
"""


def tag_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: its occurrences and the number of distinct questions carrying it.

    Counting first per (tag, question) keeps the second aggregation small even
    for a tag found on a large share of questions.
    """
    per_question = (_question_tags(spark, data_dir, keep=["id"])
                    .groupBy("tag", "id").agg(F.count(F.lit(1)).alias("n")))
    return per_question.groupBy("tag").agg(F.sum("n").alias("occurrences"),
                                           F.count(F.lit(1)).alias("questions"))


TAG_OCCURRENCE_COUNTS_SQL = TAG_PIECES_WITH + """
SELECT tag, count(*) AS occurrences, count(DISTINCT id) AS questions FROM pieces GROUP BY tag
"""


def tags_per_question_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions by number of tag pieces (0 when no tags)."""
    questions = load(spark, data_dir, "questions", ["tags"])
    return (questions.select(F.size(split_tags("tags")).cast("int").alias("tag_count"))
            .groupBy("tag_count").agg(F.count(F.lit(1)).alias("question_count")))


TAGS_PER_QUESTION_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN tags IS NULL OR tags = '' THEN 0 ELSE len(string_split(tags, '|')) END AS INTEGER)
         AS tag_count,
       count(*) AS question_count
FROM questions GROUP BY 1
"""


def _daily_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, tag) rows; a question without tags gives one null-tag row for its day."""
    questions = load(spark, data_dir, "questions", ["creation_date", "tags"])
    days = questions.select(F.to_date("creation_date").alias("day"), "tags")
    return explode_tags(days, keep=["day"], outer=True)


def daily_distinct_tags_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct tags per UTC day of question creation."""
    return _daily_tags(spark, data_dir).groupBy("day").agg(
        F.count_distinct("tag").alias("distinct_tags"))


DAILY_DISTINCT_TAGS_EXACT_SQL = """
WITH days AS (
  SELECT CAST(creation_date AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN tags IS NULL OR tags = '' THEN [] ELSE string_split(tags, '|') END AS parts
  FROM questions
), pieces AS (
  SELECT day, unnest(CASE WHEN len(parts) = 0 THEN [NULL] ELSE parts END) AS tag FROM days
)
SELECT day, count(DISTINCT tag) AS distinct_tags FROM pieces GROUP BY day
"""


def daily_tag_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One serialized precision-14 tag sketch per UTC day, with its reading."""
    per_day = _daily_tags(spark, data_dir).groupBy("day").agg(
        sketches.sketch_agg("tag").alias("sketch"))
    return per_day.select("day", "sketch", sketches.sketch_estimate("sketch").alias("estimate"))


def tag_sketches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tag sketches, stored as a table for later roll-ups."""
    out = new_work_dir(spark, "tag_sketches_per_day")
    daily_tag_sketches(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rollup_sketches(daily: DataFrame, period: str = "month") -> DataFrame:
    """Merge daily sketches into ``period`` estimates (month or year)."""
    start = F.trunc("day", period).alias(period)
    return (daily.groupBy(start)
            .agg(sketches.merge_sketches("sketch").alias("sketch"))
            .select(period, sketches.sketch_estimate("sketch").alias("estimate")))


def merge_tag_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct-tag estimates from the stored daily sketches."""
    daily = tag_sketches_per_day(spark, data_dir)
    return rollup_sketches(daily, "month")


def approx_distinct_tags_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tags per calendar year of question creation."""
    questions = load(spark, data_dir, "questions", ["creation_date", "tags"])
    years = questions.select(F.year("creation_date").alias("year"), "tags")
    return (explode_tags(years, keep=["year"], outer=True)
            .groupBy("year").agg(sketches.approx_distinct("tag").alias("estimate")))


TAG_CSV_SCHEMA = "tags STRING"


def export_tags_csv(questions: DataFrame, path: str) -> None:
    """Write one CSV record per question (header ``tags``); null as an empty field.

    Null and empty texts are written as a quoted empty field (``""``): with
    a single column an unquoted empty field would be a blank line, which
    CSV readers skip, and the question's record would be lost.
    """
    (questions.select(F.coalesce(F.col("tags"), F.lit("")).alias("tags")).write.mode("overwrite")
     .options(header=True, escape='"', emptyValue='""', nullValue="",
              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(path))


def tag_sample_exact_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct tags of a CSV export of the question tags, read back.

    Each record's field is split on every pipe with no guard, so an empty or
    null field counts as the empty-string tag.
    """
    path = new_work_dir(spark, "tag_sample_csv")
    export_tags_csv(load(spark, data_dir, "questions", ["tags"]), path)
    records = read_csv(spark, path, TAG_CSV_SCHEMA)
    tags = records.select(F.explode(split_tags_unguarded("tags")).alias("tag"))
    return tags.agg(F.count_distinct("tag").alias("distinct_tags"))


TAG_SAMPLE_EXACT_DISTINCT_SQL = """
SELECT count(DISTINCT tag) AS distinct_tags
FROM (SELECT unnest(string_split(coalesce(tags, ''), '|')) AS tag FROM questions)
"""


def question_messages(questions: DataFrame) -> DataFrame:
    """Envelope rows with one UTF-8 JSON message per question.

    The payload holds id, title, view_count, creation_date (ISO text with
    six fraction digits, UTC, no zone suffix) and tags; nulls are written.
    """
    created = F.date_format(F.col("creation_date"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return encode_messages(questions, [F.col("id"), F.col("title"), F.col("view_count"),
                                       created.alias("creation_date"), F.col("tags")],
                           publish_time=F.current_timestamp())


def publish_question_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every question into a topic folder and read the topic back."""
    questions = load(spark, data_dir, "questions",
                     ["id", "title", "view_count", "creation_date", "tags"])
    topic = new_work_dir(spark, "question_topic")
    messages = question_messages(questions).withColumn("message_id", F.monotonically_increasing_id())
    write_messages(messages.select("message_id", "publish_time", "attributes", "value"), topic)
    payload = read_topic(spark, topic).select(F.decode("value", "UTF-8").alias("payload"))
    return payload.select(F.get_json_object("payload", "$.id").cast("bigint").alias("id"), "payload")


def question_comment_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and their comments per question id, one list per side.

    Every id of either table appears once; a side without rows gives an
    empty list.  No row is repeated, whatever the key multiplicities.
    """
    questions = load(spark, data_dir, "questions")
    comments = load(spark, data_dir, "comments")
    q = questions.select(F.col("id").alias("key"), F.struct(*questions.columns).alias("value"))
    c = comments.select(F.col("post_id").alias("key"), F.struct(*comments.columns).alias("value"))
    grouped = cogroup({"questions": q, "comments": c}, key="key", value="value", key_name="id")
    return grouped.select("id", "questions", "comments")


COMMENTS_PER_ROW = 10_000


def question_comment_cogroup_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question/comment co-group with bounded lists: a busy question spans rows.

    Each ``(id, chunk)`` row holds about ``COMMENTS_PER_ROW`` comments at
    most, so a question holding a large share of all comments never builds
    one giant row in one task; every row of both tables still appears
    exactly once.
    """
    questions = load(spark, data_dir, "questions")
    comments = load(spark, data_dir, "comments")
    q = questions.select(F.col("id").alias("key"), F.struct(*questions.columns).alias("value"))
    c = comments.select(F.col("post_id").alias("key"), F.struct(*comments.columns).alias("value"))
    grouped = cogroup_chunked({"questions": q, "comments": c}, key="key", value="value",
                              max_per_row=COMMENTS_PER_ROW, key_name="id")
    return grouped.select("id", "chunk", "questions", "comments")


QUESTION_EXTRACT_SQL = """
SELECT id, title, view_count FROM questions
WHERE creation_date >= TIMESTAMPTZ '2008-11-25 00:00:00+00'
  AND creation_date <= TIMESTAMPTZ '2008-11-27 00:00:00+00'
ORDER BY id LIMIT 1000
"""


# Exact distinct-tag counts that the estimates above are checked against.
DISTINCT_TAGS_2008_2009_SQL = TAG_PIECES_WITH + """
SELECT count(DISTINCT tag) AS exact_distinct FROM pieces
WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
  AND creation_date < TIMESTAMPTZ '2010-01-01 00:00:00+00'
"""

DISTINCT_TAGS_PER_YEAR_SQL = """
SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(DISTINCT tag) AS exact
FROM (SELECT creation_date,
             unnest(CASE WHEN tags IS NULL OR tags = '' THEN [NULL]
                         ELSE string_split(tags, '|') END) AS tag FROM questions)
GROUP BY 1
"""

DISTINCT_TAGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT tag) AS exact
FROM (SELECT creation_date,
             unnest(CASE WHEN tags IS NULL OR tags = '' THEN [NULL]
                         ELSE string_split(tags, '|') END) AS tag FROM questions)
GROUP BY 1
"""
