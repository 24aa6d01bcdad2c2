"""Jobs that follow question tags over time: top tags, related tags, and the mood around a tag.

A tag repeated on a question counts once.  Months are calendar months in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.tags import split_tags
from tidewater.plans.comments import SCORED_COMMENTS_WITH, scored_comments
from tidewater.plans.common import load

TOP_TAGS = 10
RELATED_TAGS = 5


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def _tag_sets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Questions with ``tag_set``, their distinct tags."""
    questions = load(spark, data_dir, "questions", [*columns, "tags"])
    return questions.select(*columns, F.array_distinct(split_tags("tags")).alias("tag_set"))


def monthly_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ten most used tags, with their use in the month before."""
    tagged = _tag_sets(spark, data_dir, "creation_date").select(
        _month("creation_date").alias("month"), F.explode("tag_set").alias("tag"))
    counts = tagged.groupBy("month", "tag").agg(F.count(F.lit(1)).alias("questions"))
    earlier = F.lag(F.struct("month", "questions")).over(Window.partitionBy("tag").orderBy("month"))
    previous = F.when(F.col("earlier.month") == F.add_months("month", -1), F.col("earlier.questions"))
    order = Window.partitionBy("month").orderBy(F.desc("questions"), "tag")
    ranked = counts.withColumn("earlier", earlier).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= TOP_TAGS).select(
        "month", "rank", "tag", "questions", F.coalesce(previous, F.lit(0)).alias("previous_questions"))


TAG_SETS_WITH = """
WITH tag_sets AS (
  SELECT id, date_trunc('month', creation_date AT TIME ZONE 'UTC')::DATE AS month,
         unnest(list_distinct(string_split(tags, '|'))) AS tag
  FROM questions WHERE tags <> ''
)"""

MONTHLY_TOP_TAGS_SQL = TAG_SETS_WITH + f"""
, counts AS (SELECT month, tag, count(*) AS questions FROM tag_sets GROUP BY ALL)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY questions DESC, tag) AS rank FROM counts
)
SELECT r.month, r.rank, r.tag, r.questions, coalesce(p.questions, 0) AS previous_questions
FROM ranked r LEFT JOIN counts p ON p.tag = r.tag AND p.month = r.month - INTERVAL 1 MONTH
WHERE r.rank <= {TOP_TAGS}
"""


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tags closest to each tag: shared questions over questions with either tag."""
    sets = _tag_sets(spark, data_dir)
    uses = sets.select(F.explode("tag_set").alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("uses"))
    pairs = (sets.select("tag_set", F.explode("tag_set").alias("tag"))
             .select("tag", F.explode("tag_set").alias("related_tag"))
             .where(F.col("tag") < F.col("related_tag"))
             .groupBy("tag", "related_tag").agg(F.count(F.lit(1)).alias("shared_questions")))
    related_uses = uses.select(F.col("tag").alias("related_tag"), F.col("uses").alias("related_uses"))
    either = F.col("uses") + F.col("related_uses") - F.col("shared_questions")
    scored = (pairs.join(uses, "tag").join(related_uses, "related_tag")
              .withColumn("similarity", F.col("shared_questions") / either))
    # Pairs are counted once and then seen from both sides.
    sides = F.explode(F.array(F.struct("tag", "related_tag"),
                              F.struct(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"))))
    both = scored.select(sides.alias("side"), "shared_questions", "similarity").select(
        "side.*", "shared_questions", "similarity")
    order = Window.partitionBy("tag").orderBy(
        F.desc("similarity"), F.desc("shared_questions"), "related_tag")
    return both.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= RELATED_TAGS).select(
        "tag", "rank", "related_tag", "shared_questions", "similarity")


RELATED_TAGS_SQL = f"""
WITH sets AS (
  SELECT row_number() OVER () AS question, list_distinct(string_split(tags, '|')) AS tag_set
  FROM questions WHERE tags <> ''
), tagged AS (SELECT question, unnest(tag_set) AS tag FROM sets)
, uses AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag)
, pairs AS (
  SELECT a.tag, b.tag AS related_tag, count(*) AS shared_questions
  FROM tagged a JOIN tagged b ON a.question = b.question AND a.tag <> b.tag GROUP BY ALL
), scored AS (
  SELECT p.*, shared_questions / (x.n + y.n - shared_questions) AS similarity
  FROM pairs p JOIN uses x ON x.tag = p.tag JOIN uses y ON y.tag = p.related_tag
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tag
                               ORDER BY similarity DESC, shared_questions DESC, related_tag) AS rank
  FROM scored
)
SELECT tag, rank, related_tag, shared_questions, similarity FROM ranked WHERE rank <= {RELATED_TAGS}
"""


def monthly_tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and neutral comments per month and tag of the question.

    Comments are counted per question and month before they meet the tags, so a
    question with very many comments is a few rows in the join.
    """
    labels = ["positive", "negative", "neutral"]
    comments = scored_comments(spark, data_dir).groupBy(
        F.col("post_id").alias("id"), _month("creation_date").alias("month")).agg(
        *[F.count_if(F.col("label") == label).alias(label) for label in labels])
    tagged = comments.join(_tag_sets(spark, data_dir, "id"), "id").select(
        "month", F.explode("tag_set").alias("tag"), *labels)
    return tagged.groupBy("month", "tag").agg(*[F.sum(label).alias(label) for label in labels])


MONTHLY_TAG_SENTIMENT_SQL = SCORED_COMMENTS_WITH + """
, tag_sets AS (
  SELECT id, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM questions WHERE tags <> ''
)
SELECT date_trunc('month', creation_date AT TIME ZONE 'UTC')::DATE AS month, tag,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'neutral') AS neutral
FROM labelled JOIN tag_sets ON post_id = id GROUP BY ALL
"""
