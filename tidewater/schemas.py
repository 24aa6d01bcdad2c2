"""Schemas of the entities the jobs read and write.

Message payloads are JSON objects whose field values are taken as text: a
JSON string gives its characters, a JSON number gives its literal.  Typing
(integers, timestamps) happens afterwards, column by column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The message envelope: one delivered message of a topic.
ENVELOPE = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()), True),
    T.StructField("value", T.BinaryType(), True),
])

# Payload fields of each topic, in the order the publishers write them.
POST_FIELDS = ["id", "creation_date", "post_type_id", "title", "tags", "owner_user_id"]
VOTE_FIELDS = ["id", "post_id", "vote_type_id", "creation_date"]
USER_FIELDS = ["id", "display_name", "location", "reputation", "up_votes", "down_votes",
               "creation_date"]

TOPIC_FIELDS = {"posts": POST_FIELDS, "votes": VOTE_FIELDS, "users": USER_FIELDS}

# Table names of the three topics inside a data folder.
TOPIC_TABLES = {"posts": "post_messages", "votes": "vote_messages", "users": "user_messages"}


def union_fields(*field_lists: list[str]) -> list[str]:
    """Field names of several record shapes, first-seen order, no repeats."""
    seen: list[str] = []
    for fields in field_lists:
        for name in fields:
            if name not in seen:
                seen.append(name)
    return seen


def text_struct(fields: list[str]) -> T.StructType:
    """A struct of nullable strings, used to read payload fields as text."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


QUESTION_COLUMNS = ["id", "title", "body", "view_count", "creation_date", "tags", "score",
                    "answer_count", "owner_user_id", "last_activity_date"]
COMMENT_COLUMNS = ["comment_id", "post_id", "user_id", "creation_date", "text"]

# Question objects as written to JSON documents and messages.
QUESTION_DOCUMENT = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("view_count", T.LongType(), True),
    T.StructField("creation_date", T.StringType(), True),
    T.StructField("tags", T.StringType(), True),
])
