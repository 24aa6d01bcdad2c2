"""Batch jobs over the message topics: decoding, parsing, counts and co-groups.

All jobs share one parsing step (``parsed_topic``): decode the payload as
UTF-8, keep it when it is one JSON object, and read the topic's fields as
text.  Invalid messages are kept aside with a reason and never counted.
Windows are tumbling, epoch-aligned and half-open, on publish time unless a
job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.messages import (
    attribute_event_time, decode_utf8, has_key, integer_text, iso_timestamp, parse_messages,
    strict_timestamp, valid_messages)
from tidewater.functions.tags import explode_tags
from tidewater.operators import sketches
from tidewater.operators.cogroup import windowed_cogroup
from tidewater.operators.windows import tumbling_window, window_bounds, windowed_count
from tidewater.plans.common import load_topic
from tidewater.schemas import (POST_FIELDS, TOPIC_FIELDS, TOPIC_TABLES, USER_FIELDS,
                               VOTE_FIELDS, union_fields)
from tidewater.session import new_work_dir
from tidewater.sinks.writers import observe_stage

HOUR = 3600
FIVE_MINUTES = 300
MINUTE = 60


def parsed_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """A topic with ``payload``, ``fields`` (map), ``error`` and its fields as text."""
    return parse_messages(load_topic(spark, data_dir, TOPIC_TABLES[topic]), TOPIC_FIELDS[topic])


def parsed_topic_sql(table: str, fields: list[str]) -> str:
    """SQL that decodes and classifies a topic and extracts its fields as text."""
    extracts = ",\n    ".join(
        f"CASE WHEN error IS NULL THEN try(json_extract_string(payload, '$.{f}')) END AS {f},\n"
        f"    CASE WHEN error IS NULL THEN try(json_exists(payload, '$.{f}')) END AS has_{f}"
        for f in fields)
    return f"""
WITH decoded AS (
  SELECT message_id, publish_time, attributes, value, try(decode(value)) AS payload FROM {table}
), classified AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'utf8'
                 WHEN NOT json_valid(payload) THEN 'json'
                 WHEN try(json_type(payload)) <> 'OBJECT' THEN 'not_object' END AS error
  FROM decoded
), parsed AS (
  SELECT *,
    {extracts}
  FROM classified
)"""


PARSED_POSTS_WITH = parsed_topic_sql("post_messages", POST_FIELDS)
PARSED_VOTES_WITH = parsed_topic_sql("vote_messages", VOTE_FIELDS)
PARSED_USERS_WITH = parsed_topic_sql("user_messages", USER_FIELDS)


def window_start_sql(seconds: int, column: str = "publish_time") -> str:
    return (f"to_timestamp(floor(epoch_us({column}) / {seconds * 1000000}) * {seconds})")


# ---------------------------------------------------------------- decoding


def decode_message_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post message's payload as text, null when not valid UTF-8."""
    topic = load_topic(spark, data_dir, "post_messages")
    text = decode_utf8("value")
    return topic.select("message_id", "publish_time", text.alias("text"),
                        text.isNotNull().alias("valid_utf8"))


DECODE_MESSAGE_PAYLOADS_SQL = """
SELECT message_id, publish_time, try(decode(value)) AS text,
       try(decode(value)) IS NOT NULL AS valid_utf8
FROM post_messages
"""


def parse_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post payload fields as text; bad messages flagged with their raw bytes."""
    parsed = parsed_topic(spark, data_dir, "posts")
    return parsed.select("message_id", "publish_time", *POST_FIELDS, "error",
                         F.when(F.col("error").isNotNull(), F.col("value")).alias("raw"))


PARSE_POST_MESSAGES_SQL = PARSED_POSTS_WITH + """
SELECT message_id, publish_time, id, creation_date, post_type_id, title, tags, owner_user_id,
       error, CASE WHEN error IS NOT NULL THEN value END AS raw
FROM parsed
"""


def parse_vote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote payload fields as text; invalid or post-less votes flagged."""
    parsed = parsed_topic(spark, data_dir, "votes")
    error = F.coalesce(F.col("error"),
                       F.when(~has_key("post_id"), F.lit("missing_post_id")))
    return parsed.select("message_id", "publish_time", *VOTE_FIELDS, error.alias("error"))


PARSE_VOTE_MESSAGES_SQL = PARSED_VOTES_WITH + """
SELECT message_id, publish_time, id, post_id, vote_type_id, creation_date,
       coalesce(error, CASE WHEN NOT has_post_id THEN 'missing_post_id' END) AS error
FROM parsed
"""


def parse_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user messages with their counters as integers.

    The location text ``"null"`` stays a string; only JSON null or a missing
    key gives SQL null.
    """
    users = valid_messages(parsed_topic(spark, data_dir, "users"))
    return users.select("message_id", "id", "display_name", "location",
                        integer_text("reputation").alias("reputation"),
                        integer_text("up_votes").alias("up_votes"),
                        integer_text("down_votes").alias("down_votes"),
                        "creation_date")


def _int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN try_cast({c} AS BIGINT) END"


PARSE_USER_MESSAGES_SQL = PARSED_USERS_WITH + f"""
SELECT message_id, id, display_name, location,
       {_int_sql('reputation')} AS reputation, {_int_sql('up_votes')} AS up_votes,
       {_int_sql('down_votes')} AS down_votes, creation_date
FROM parsed WHERE error IS NULL
"""


def parse_creation_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post creation_date under the strict fractional-seconds format."""
    posts = valid_messages(parsed_topic(spark, data_dir, "posts"))
    ts = strict_timestamp("creation_date")
    return posts.select("message_id", "creation_date", ts.alias("creation_ts"),
                        ts.isNotNull().alias("parsed"))


PARSE_CREATION_TIMESTAMPS_SQL = PARSED_POSTS_WITH + r"""
, stamped AS (
  SELECT message_id, creation_date,
         CASE WHEN regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}')
              THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%f') END AS local_ts
  FROM parsed WHERE error IS NULL
)
SELECT message_id, creation_date, timezone('UTC', local_ts) AS creation_ts,
       local_ts IS NOT NULL AS parsed
FROM stamped
"""


def event_time_from_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of post and user messages from their creation_date attribute."""
    parts = []
    for topic in ("posts", "users"):
        df = load_topic(spark, data_dir, TOPIC_TABLES[topic])
        parts.append(df.select(F.lit(topic).alias("topic"), "message_id", "publish_time",
                               attribute_event_time("attributes").alias("event_time")))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------- quarantine, unions


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable or malformed messages of all three topics, with a reason."""
    parts = []
    for topic in ("posts", "votes", "users"):
        parsed = parsed_topic(spark, data_dir, topic)
        parts.append(parsed.where(F.col("error").isNotNull()).select(
            F.lit(topic).alias("topic"), "message_id", "publish_time",
            F.col("error").alias("reason"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of all three topics to its own table and return it."""
    path = new_work_dir(spark, "quarantine")
    quarantined(spark, data_dir).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def topic_subquery_sql(cte: str) -> str:
    """A parsed-topic CTE chain wrapped as one subquery."""
    return f"({cte} SELECT * FROM parsed)"


QUARANTINE_BAD_MESSAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, message_id, publish_time, error AS reason, value "
    f"FROM {topic_subquery_sql(cte)} AS {t}_parsed WHERE error IS NOT NULL"
    for t, cte in (("posts", PARSED_POSTS_WITH), ("votes", PARSED_VOTES_WITH), ("users", PARSED_USERS_WITH)))


ALL_FIELDS = union_fields(POST_FIELDS, VOTE_FIELDS, USER_FIELDS)


def unify_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of all topics in one table whose columns are the field union."""
    parts = []
    for topic in ("posts", "votes", "users"):
        parsed = valid_messages(parsed_topic(spark, data_dir, topic))
        parts.append(parsed.select(F.lit(topic).alias("topic"), "message_id",
                                   *TOPIC_FIELDS[topic]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("topic", "message_id", *ALL_FIELDS)


def message_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages read, valid and rejected per topic, gathered while a job runs.

    The observed job here parses every topic and writes the valid records;
    the figures are collected by observations attached to the parse stage,
    so the job's rows are exactly those it writes without them.
    """
    observations = {}
    out = new_work_dir(spark, "observed_records")
    for topic in ("posts", "votes", "users"):
        parsed = parsed_topic(spark, data_dir, topic)
        watched, obs = observe_stage(
            parsed, f"{topic}_stage",
            F.count(F.lit(1)).alias("messages_read"),
            F.count_if(F.col("error").isNull()).alias("messages_valid"),
            F.count_if(F.col("error").isNotNull()).alias("messages_invalid"))
        observations[topic] = obs
        valid_messages(watched).select("message_id", *TOPIC_FIELDS[topic]).write.mode(
            "append").parquet(f"{out}/{topic}")
    rows = [(t, o.get["messages_read"], o.get["messages_valid"], o.get["messages_invalid"])
            for t, o in observations.items()]
    return spark.createDataFrame(
        rows, "topic string, messages_read bigint, messages_valid bigint, messages_invalid bigint")


MESSAGE_STAGE_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, count(*) AS messages_read, "
    f"count(*) FILTER (WHERE error IS NULL) AS messages_valid, "
    f"count(*) FILTER (WHERE error IS NOT NULL) AS messages_invalid "
    f"FROM {topic_subquery_sql(cte)} AS {t}_parsed"
    for t, cte in (("posts", PARSED_POSTS_WITH), ("votes", PARSED_VOTES_WITH), ("users", PARSED_USERS_WITH)))


def message_rate_per_minute_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered messages per topic and minute of publish time; payloads unread."""
    parts = [load_topic(spark, data_dir, TOPIC_TABLES[t]).select(
        F.lit(t).alias("topic"), "publish_time") for t in ("posts", "votes", "users")]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return windowed_count(union, "publish_time", MINUTE, keys=["topic"],
                          name="message_count").select(
        "topic", "window_start", "window_end", "message_count")


MESSAGE_RATE_PER_MINUTE_BY_TOPIC_SQL = f"""
WITH m AS (
  SELECT 'posts' AS topic, publish_time FROM post_messages
  UNION ALL SELECT 'votes', publish_time FROM vote_messages
  UNION ALL SELECT 'users', publish_time FROM user_messages
)
SELECT topic, {window_start_sql(60)} AS window_start,
       {window_start_sql(60)} + INTERVAL 60 SECOND AS window_end, count(*) AS message_count
FROM m GROUP BY ALL
"""


# ------------------------------------------------------- creation_date keys


def _dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = valid_messages(parsed_topic(spark, data_dir, "posts"))
    return posts.where(has_key("creation_date"))


def post_counts_per_creation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid post messages per raw creation_date text (JSON null is one key)."""
    return (_dated_posts(spark, data_dir).groupBy("creation_date")
            .agg(F.count(F.lit(1)).alias("post_count")))


POST_COUNTS_PER_CREATION_DATE_SQL = PARSED_POSTS_WITH + """
SELECT creation_date, count(*) AS post_count FROM parsed
WHERE error IS NULL AND has_creation_date GROUP BY creation_date
"""


def posts_grouped_by_creation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post id texts of all messages sharing each creation_date text, repeats kept."""
    dated = _dated_posts(spark, data_dir).select(
        "creation_date", F.struct(F.col("id").alias("id")).alias("entry"))
    grouped = dated.groupBy("creation_date").agg(F.collect_list("entry").alias("entries"))
    return grouped.select("creation_date", F.col("entries.id").alias("post_ids"))


def posts_per_creation_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post messages per hour of their parsed ISO creation time."""
    posts = valid_messages(parsed_topic(spark, data_dir, "posts"))
    timed = posts.select(iso_timestamp("creation_date").alias("created")).where(
        F.col("created").isNotNull())
    return windowed_count(timed, "created", HOUR, name="post_count")


POSTS_PER_CREATION_HOUR_SQL = PARSED_POSTS_WITH + r"""
, timed AS (
  SELECT timezone('UTC', try_strptime(regexp_replace(creation_date, 'Z$', ''),
                                      ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS created
  FROM parsed
  WHERE error IS NULL
    AND regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
)
SELECT """ + window_start_sql(HOUR, "created") + " AS window_start, " + window_start_sql(HOUR, "created") + \
    """ + INTERVAL 1 HOUR AS window_end, count(*) AS post_count
FROM timed WHERE created IS NOT NULL GROUP BY ALL
"""


# ------------------------------------------------------------------- votes


def _keyed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = valid_messages(parsed_topic(spark, data_dir, "votes"))
    return votes.where(has_key("post_id"))


def _keyed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = valid_messages(parsed_topic(spark, data_dir, "posts"))
    return posts.where(has_key("id"))


def vote_type_counts_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: vote counts by vote type as a map, and the total.

    Counts are taken per (post, type) before any map is built, so a post
    holding a large share of all votes still aggregates map-side.
    """
    votes = _keyed_votes(spark, data_dir)
    per_type = votes.groupBy("post_id", "vote_type_id").agg(F.count(F.lit(1)).alias("votes"))
    maps = per_type.groupBy("post_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(
            F.when(F.col("vote_type_id").isNotNull(),
                   F.struct(F.col("vote_type_id").alias("key"), F.col("votes").alias("value"))))))
        .alias("vote_counts"),
        F.sum("votes").alias("total_votes"))
    return maps.select("post_id", "vote_counts", F.col("total_votes").cast("bigint"))


def hourly_vote_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid vote messages per hour of publish time and vote type text."""
    votes = valid_messages(parsed_topic(spark, data_dir, "votes"))
    return windowed_count(votes, "publish_time", HOUR, keys=["vote_type_id"],
                          name="vote_count")


HOURLY_VOTE_COUNTS_BY_TYPE_SQL = PARSED_VOTES_WITH + f"""
SELECT {window_start_sql(HOUR)} AS window_start, {window_start_sql(HOUR)} + INTERVAL 1 HOUR AS window_end,
       vote_type_id, count(*) AS vote_count
FROM parsed WHERE error IS NULL GROUP BY ALL
"""


def post_vote_windowed_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour window and post id, the post and vote payload texts, one list per side."""
    posts = _keyed_posts(spark, data_dir).select(
        F.col("id").alias("key"), "publish_time", F.col("payload").alias("value"))
    votes = _keyed_votes(spark, data_dir).select(
        F.col("post_id").alias("key"), "publish_time", F.col("payload").alias("value"))
    grouped = windowed_cogroup({"posts": posts, "votes": votes}, "publish_time", HOUR,
                               key_name="post_id")
    return grouped.select("window_start", "window_end", "post_id", "posts", "votes")


def _side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour window and post id: post messages and votes (one shuffle)."""
    posts = _keyed_posts(spark, data_dir).select(
        F.col("id").alias("post_id"), "publish_time", F.lit(1).alias("p"), F.lit(0).alias("v"))
    votes = _keyed_votes(spark, data_dir).select(
        "post_id", "publish_time", F.lit(0).alias("p"), F.lit(1).alias("v"))
    both = posts.unionByName(votes)
    grouped = both.groupBy(tumbling_window("publish_time", HOUR).alias("window"), "post_id")
    return window_bounds(grouped.agg(F.sum("p").cast("bigint").alias("post_messages"),
                                     F.sum("v").cast("bigint").alias("vote_count")))


def votes_without_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour window, post ids voted on with no post message in that window."""
    counts = _side_counts(spark, data_dir)
    return counts.where((F.col("post_messages") == 0) & (F.col("vote_count") > 0)).select(
        "window_start", "window_end", "post_id", "vote_count")


def posts_without_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour window, post ids with post messages and no votes in that window."""
    counts = _side_counts(spark, data_dir)
    return counts.where((F.col("post_messages") > 0) & (F.col("vote_count") == 0)).select(
        "window_start", "window_end", "post_id", "post_messages")


POST_VOTE_SIDE_COUNTS_WITH = PARSED_POSTS_WITH.replace("parsed AS", "posts_parsed AS").replace(
    "FROM decoded", "FROM decoded_p").replace("decoded AS", "decoded_p AS").replace(
    "classified AS", "classified_p AS").replace("FROM classified", "FROM classified_p") + """
, votes_src AS (""" + PARSED_VOTES_WITH.replace("WITH ", "SELECT * FROM (WITH ", 1) + """ SELECT * FROM parsed))
, sides AS (
  SELECT id AS post_id, publish_time, 1 AS p, 0 AS v FROM posts_parsed WHERE error IS NULL AND has_id
  UNION ALL
  SELECT post_id, publish_time, 0, 1 FROM votes_src WHERE error IS NULL AND has_post_id
), counted AS (
  SELECT """ + window_start_sql(HOUR) + " AS window_start, " + window_start_sql(HOUR) + \
    """ + INTERVAL 1 HOUR AS window_end, post_id,
         sum(p) AS post_messages, sum(v) AS vote_count
  FROM sides GROUP BY ALL
)"""

VOTES_WITHOUT_POSTS_SQL = POST_VOTE_SIDE_COUNTS_WITH + """
SELECT window_start, window_end, post_id, vote_count FROM counted
WHERE post_messages = 0 AND vote_count > 0
"""

POSTS_WITHOUT_VOTES_SQL = POST_VOTE_SIDE_COUNTS_WITH + """
SELECT window_start, window_end, post_id, post_messages FROM counted
WHERE post_messages > 0 AND vote_count = 0
"""


def distinct_voted_posts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct post ids voted on per hour window of publish time."""
    votes = _keyed_votes(spark, data_dir).where(F.col("post_id").isNotNull())
    grouped = votes.groupBy(tumbling_window("publish_time", HOUR).alias("window"))
    return window_bounds(grouped.agg(sketches.approx_distinct("post_id").alias("estimate")))


# -------------------------------------------------------------------- tags


def _window_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(publish_time, tag) of valid posts; untagged messages keep one null tag."""
    posts = valid_messages(parsed_topic(spark, data_dir, "posts"))
    return explode_tags(posts.select("publish_time", "tags"), keep=["publish_time"], outer=True)


def distinct_tags_per_window_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct tags per 5-minute publish-time window of the posts topic."""
    grouped = _window_tags(spark, data_dir).groupBy(
        tumbling_window("publish_time", FIVE_MINUTES).alias("window"))
    return window_bounds(grouped.agg(F.count_distinct("tag").alias("distinct_tags")))


DISTINCT_TAGS_PER_WINDOW_EXACT_SQL = PARSED_POSTS_WITH + """
, pieces AS (
  SELECT publish_time,
         unnest(CASE WHEN tags IS NULL OR tags = '' THEN [NULL] ELSE string_split(tags, '|') END) AS tag
  FROM parsed WHERE error IS NULL
)
SELECT """ + window_start_sql(FIVE_MINUTES) + " AS window_start, " + window_start_sql(FIVE_MINUTES) + \
    """ + INTERVAL 5 MINUTE AS window_end, count(DISTINCT tag) AS distinct_tags
FROM pieces GROUP BY ALL
"""


def tag_estimate_error_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-minute window: sketch estimate, exact distinct tags, and the bound check."""
    grouped = _window_tags(spark, data_dir).groupBy(
        tumbling_window("publish_time", FIVE_MINUTES).alias("window"))
    out = window_bounds(grouped.agg(F.count_distinct("tag").alias("exact"),
                                    sketches.approx_distinct("tag").alias("estimate")))
    return out.withColumn("within_bound",
                          sketches.within_bound(F.col("estimate"), F.col("exact")))


# ------------------------------------------------------- users and posts


def _timed_by_attribute(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Valid messages with an attribute event time and a creation_date key."""
    parsed = valid_messages(parsed_topic(spark, data_dir, topic))
    timed = parsed.withColumn("event_time", attribute_event_time("attributes"))
    return timed.where(F.col("event_time").isNotNull() & has_key("creation_date"))


def user_post_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of attribute time and creation_date text found on both sides: counts."""
    users = _timed_by_attribute(spark, data_dir, "users").select(
        "event_time", "creation_date", F.lit(1).alias("u"), F.lit(0).alias("p"))
    posts = _timed_by_attribute(spark, data_dir, "posts").select(
        "event_time", "creation_date", F.lit(0).alias("u"), F.lit(1).alias("p"))
    both = users.unionByName(posts).where(F.col("creation_date").isNotNull())
    grouped = both.groupBy(tumbling_window("event_time", HOUR).alias("window"), "creation_date")
    counts = window_bounds(grouped.agg(F.sum("u").cast("bigint").alias("users"),
                                       F.sum("p").cast("bigint").alias("posts")))
    return counts.where((F.col("users") > 0) & (F.col("posts") > 0))


ATTRIBUTE_TIME_EXPR = r"""CASE
  WHEN regexp_full_match(attributes['creation_date'], '[0-9]{1,15}')
    THEN make_timestamp(CAST(attributes['creation_date'] AS BIGINT) * 1000)
  WHEN regexp_full_match(attributes['creation_date'],
                         '\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})')
    THEN timezone('UTC', try_cast(upper(regexp_replace(attributes['creation_date'], '(\.\d{1,6})\d*', '\1'))
                                  AS TIMESTAMPTZ))
END"""

EVENT_TIME_FROM_ATTRIBUTE_SQL = f"""
SELECT 'posts' AS topic, message_id, publish_time, {ATTRIBUTE_TIME_EXPR} AS event_time FROM post_messages
UNION ALL
SELECT 'users', message_id, publish_time, {ATTRIBUTE_TIME_EXPR} FROM user_messages
"""

UNIFY_MESSAGE_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, message_id, "
    + ", ".join((f if f in fields else f"CAST(NULL AS VARCHAR) AS {f}") for f in ALL_FIELDS)
    + f" FROM {topic_subquery_sql(cte)} AS {t}_parsed WHERE error IS NULL"
    for t, cte, fields in (("posts", PARSED_POSTS_WITH, POST_FIELDS), ("votes", PARSED_VOTES_WITH, VOTE_FIELDS),
                           ("users", PARSED_USERS_WITH, USER_FIELDS)))

POSTS_GROUPED_BY_CREATION_DATE_SQL = PARSED_POSTS_WITH + """
SELECT creation_date, list(id) AS post_ids FROM parsed
WHERE error IS NULL AND has_creation_date GROUP BY creation_date
"""

VOTE_TYPE_COUNTS_PER_POST_SQL = PARSED_VOTES_WITH + """
, per_type AS (
  SELECT post_id, vote_type_id, count(*) AS votes FROM parsed
  WHERE error IS NULL AND has_post_id GROUP BY ALL
)
SELECT post_id,
       coalesce(map_from_entries(list(struct_pack(k := vote_type_id, v := votes))
                FILTER (WHERE vote_type_id IS NOT NULL)), MAP {}) AS vote_counts,
       sum(votes) AS total_votes
FROM per_type GROUP BY post_id
"""

POST_VOTE_WINDOWED_COGROUP_SQL = POST_VOTE_SIDE_COUNTS_WITH.split(", sides AS (")[0] + """
, sides AS (
  SELECT id AS post_id, publish_time, payload, 'p' AS side FROM posts_parsed WHERE error IS NULL AND has_id
  UNION ALL
  SELECT post_id, publish_time, payload, 'v' FROM votes_src WHERE error IS NULL AND has_post_id
)
SELECT """ + window_start_sql(HOUR) + " AS window_start, " + window_start_sql(HOUR) + \
    """ + INTERVAL 1 HOUR AS window_end, post_id,
       coalesce(list(payload) FILTER (WHERE side = 'p'), []) AS posts,
       coalesce(list(payload) FILTER (WHERE side = 'v'), []) AS votes
FROM sides GROUP BY ALL
"""

ATTRIBUTE_TIMED_SIDES_WITH = (
    "WITH users_t AS (SELECT * FROM " + topic_subquery_sql(PARSED_USERS_WITH) + " AS u), "
    "posts_t AS (SELECT * FROM " + topic_subquery_sql(PARSED_POSTS_WITH) + " AS p), "
    "sides AS ("
    f"SELECT {ATTRIBUTE_TIME_EXPR} AS event_time, creation_date, payload, 'u' AS side "
    "FROM users_t WHERE error IS NULL AND has_creation_date "
    "UNION ALL "
    f"SELECT {ATTRIBUTE_TIME_EXPR}, creation_date, payload, 'p' "
    "FROM posts_t WHERE error IS NULL AND has_creation_date), "
    "timed AS (SELECT * FROM sides WHERE event_time IS NOT NULL)")

USER_POST_KEY_MATCHES_SQL = ATTRIBUTE_TIMED_SIDES_WITH + """
SELECT """ + window_start_sql(HOUR, "event_time") + " AS window_start, " + \
    window_start_sql(HOUR, "event_time") + """ + INTERVAL 1 HOUR AS window_end, creation_date,
       count(*) FILTER (WHERE side = 'u') AS users, count(*) FILTER (WHERE side = 'p') AS posts
FROM timed WHERE creation_date IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE side = 'u') > 0 AND count(*) FILTER (WHERE side = 'p') > 0
"""


# ------------------------------------------------------ scores and edits

UP_VOTE, DOWN_VOTE = "2", "3"


def net_votes_per_post_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour window and post id: up votes, down votes and their difference.

    Up votes are vote type 2 and down votes type 3; other types do not
    score.  Redelivered votes count again, as in every vote count here.
    """
    votes = _keyed_votes(spark, data_dir).where(F.col("vote_type_id").isin(UP_VOTE, DOWN_VOTE))
    grouped = votes.groupBy(tumbling_window("publish_time", HOUR).alias("window"), "post_id")
    counts = window_bounds(grouped.agg(
        F.count_if(F.col("vote_type_id") == UP_VOTE).alias("up_votes"),
        F.count_if(F.col("vote_type_id") == DOWN_VOTE).alias("down_votes")))
    return counts.withColumn("net_votes", F.col("up_votes") - F.col("down_votes"))


NET_VOTES_PER_POST_HOUR_SQL = PARSED_VOTES_WITH + f"""
SELECT {window_start_sql(HOUR)} AS window_start, {window_start_sql(HOUR)} + INTERVAL 1 HOUR AS window_end,
       post_id, count(*) FILTER (WHERE vote_type_id = '2') AS up_votes,
       count(*) FILTER (WHERE vote_type_id = '3') AS down_votes,
       count(*) FILTER (WHERE vote_type_id = '2') - count(*) FILTER (WHERE vote_type_id = '3')
         AS net_votes
FROM parsed WHERE error IS NULL AND has_post_id AND vote_type_id IN ('2', '3') GROUP BY ALL
"""


def post_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id: distinct publications and distinct creation_date texts.

    A post is re-published on every edit; a redelivered message repeats its
    message id, so publications count distinct message ids.  Counting per
    (post, message) and (post, date) first keeps a busy post's work
    map-side.
    """
    posts = _keyed_posts(spark, data_dir).select(F.col("id").alias("post_id"), "message_id",
                                                 "creation_date")
    return posts.groupBy("post_id").agg(
        F.count_distinct("message_id").alias("publications"),
        F.count_distinct("creation_date").alias("creation_dates"))


POST_EDIT_COUNTS_SQL = PARSED_POSTS_WITH + """
SELECT id AS post_id, count(DISTINCT message_id) AS publications,
       count(DISTINCT creation_date) AS creation_dates
FROM parsed WHERE error IS NULL AND has_id GROUP BY id
"""


# Exact distinct voted posts per hour, which the estimate is checked against.
DISTINCT_VOTED_POSTS_PER_HOUR_EXACT_SQL = PARSED_VOTES_WITH + f"""
SELECT {window_start_sql(HOUR)} AS window_start, count(DISTINCT post_id) AS exact
FROM parsed WHERE error IS NULL AND post_id IS NOT NULL GROUP BY ALL
"""
