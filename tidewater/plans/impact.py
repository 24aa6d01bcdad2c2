"""What edits and comments bring about: votes per version of a post, and influence of users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.messages import valid_messages
from tidewater.operators.influence import influence
from tidewater.plans.common import load
from tidewater.plans.topics import PARSED_POSTS_WITH, PARSED_VOTES_WITH, parsed_topic

UP_VOTE, DOWN_VOTE = "2", "3"


def votes_per_version(versions: DataFrame, votes: DataFrame) -> DataFrame:
    """Number the versions of every post and count the votes each received until the next.

    ``versions`` and ``votes`` hold ``post_id``, ``message_id`` and ``publish_time``, votes also
    ``vote_type_id``.  Votes before a post's first version are left out.

    Each hour of a post is first reduced by itself to one row per version, and one for the
    votes before the hour's first version.  Only these rows are put in order over
    the whole post, so a post with a large part of all votes is spread over tasks.
    """
    up, down = [(F.col("vote_type_id") == kind).cast("long") for kind in (UP_VOTE, DOWN_VOTE)]
    at = ["post_id", "publish_time"]
    events = versions.select(*at, "message_id", F.lit(1).alias("is_version"), F.lit(0).alias("up"), F.lit(0).alias("down")).unionByName(
        votes.where(F.col("vote_type_id").isin(UP_VOTE, DOWN_VOTE)).groupBy(*at).agg(F.sum(up).alias("up"), F.sum(down).alias("down"))
        .select(*at, F.lit(None).cast(versions.schema["message_id"].dataType).alias("message_id"), F.lit(0).alias("is_version"), "up", "down"))
    # At equal times, a version comes before the votes for it.
    order = ["publish_time", F.desc("is_version"), "message_id"]
    events = events.withColumn("hour", F.date_trunc("hour", "publish_time"))
    in_hour = events.withColumn("nth", F.sum("is_version").over(Window.partitionBy("post_id", "hour").orderBy(*order)))
    parts = in_hour.groupBy("post_id", "hour", "nth").agg(
        F.max("message_id").alias("message_id"), F.max(F.when(F.col("is_version") == 1, F.col("publish_time"))).alias("published"),
        F.sum("up").alias("up"), F.sum("down").alias("down"))
    over_post = Window.partitionBy("post_id").orderBy("hour", "nth")
    numbered = parts.withColumn("version", F.count("published").over(over_post)).where(F.col("version") > 0)
    counted = numbered.groupBy("post_id", "version").agg(
        F.max("message_id").alias("message_id"), F.max("published").alias("published"),
        F.sum("up").alias("up_votes"), F.sum("down").alias("down_votes"))
    replaced = F.lead("published").over(Window.partitionBy("post_id").orderBy("version"))
    return counted.select("post_id", "version", "message_id", "published", replaced.alias("replaced"), "up_votes", "down_votes")


def post_version_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up and down votes of every published version of a post until the next: do edits help?"""
    posts = valid_messages(parsed_topic(spark, data_dir, "posts")).where("id is not null").select(
        F.col("id").alias("post_id"), "message_id", "publish_time").dropDuplicates(["message_id"])
    votes = valid_messages(parsed_topic(spark, data_dir, "votes")).where("post_id is not null").select(
        "post_id", "message_id", "publish_time", "vote_type_id").dropDuplicates(["message_id"])
    return votes_per_version(posts, votes)


POST_VERSION_VOTES_SQL = f"""
WITH versions AS (
  SELECT id AS post_id, message_id, publish_time AS published,
         row_number() OVER post AS version, lead(publish_time) OVER post AS replaced
  FROM (SELECT DISTINCT id, message_id, publish_time
        FROM ({PARSED_POSTS_WITH} SELECT * FROM parsed WHERE error IS NULL AND id IS NOT NULL))
  WINDOW post AS (PARTITION BY id ORDER BY publish_time, message_id)
), votes AS (
  SELECT DISTINCT post_id, message_id, publish_time, vote_type_id
  FROM ({PARSED_VOTES_WITH} SELECT * FROM parsed WHERE error IS NULL AND post_id IS NOT NULL)
)
SELECT v.post_id, version, v.message_id, published, replaced,
       count(*) FILTER (WHERE vote_type_id = '2') AS up_votes, count(*) FILTER (WHERE vote_type_id = '3') AS down_votes
FROM versions v LEFT JOIN votes ON votes.post_id = v.post_id AND votes.publish_time >= published
                               AND (replaced IS NULL OR votes.publish_time < replaced)
GROUP BY ALL
"""


def comment_links(comments: DataFrame, questions: DataFrame) -> DataFrame:
    """(source, target, links): how often one user commented on questions of another."""
    # Counted before the join, so a much discussed question sends one row per writer.
    written = comments.where("user_id is not null").groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("links"))
    owners = questions.where("owner_user_id is not null").select(F.col("id").alias("post_id"), "owner_user_id").distinct()
    return written.join(owners, "post_id").where("user_id <> owner_user_id").groupBy(
        F.col("user_id").alias("source"), F.col("owner_user_id").alias("target")).agg(F.sum("links").alias("links"))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the attention that comments bring to their questions; those of much-noticed users weigh more."""
    links = comment_links(load(spark, data_dir, "comments", ["post_id", "user_id"]),
                          load(spark, data_dir, "questions", ["id", "owner_user_id"]))
    return influence(links).select(F.col("member").alias("user_id"), F.col("links_received").alias("comments_received"), "influence")
