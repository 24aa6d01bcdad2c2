"""A caller-supplied mergeable aggregate run per tumbling window of the posts topic."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.messages import parse_messages, valid_messages
from tidewater.operators.udfs import CombineFn, windowed_combine
from tidewater.plans.common import load_topic
from tidewater.plans.topics import PARSED_POSTS_WITH, window_start_sql
from tidewater.schemas import POST_FIELDS

TAG_STATS_SCHEMA = ("messages bigint, tagged_messages bigint, tag_pieces bigint, "
                    "longest_title bigint")


class TagStats(CombineFn):
    """Per window: messages, messages with tags, tag pieces, longest title (characters).

    The accumulator is four integers, so merging partial results is cheap
    whatever the window's size.
    """

    def create_accumulator(self):
        return [0, 0, 0, 0]

    def add_input(self, acc, rows: pd.DataFrame):
        tags = rows["tags"]
        has_tags = tags.notna() & (tags != "")
        pieces = tags[has_tags].str.count(r"\|") + 1
        titles = rows["title"].dropna().str.len()
        return [acc[0] + len(rows), acc[1] + int(has_tags.sum()), acc[2] + int(pieces.sum()),
                max(acc[3], int(titles.max()) if len(titles) else 0)]

    def merge_accumulators(self, accs):
        return [sum(a[0] for a in accs), sum(a[1] for a in accs), sum(a[2] for a in accs),
                max(a[3] for a in accs)]

    def extract_output(self, acc) -> dict:
        return {"messages": acc[0], "tagged_messages": acc[1], "tag_pieces": acc[2],
                "longest_title": acc[3]}


def tag_stats_per_window(posts: DataFrame, duration: int = 3600,
                         lateness: int | None = None) -> DataFrame:
    """TagStats per tumbling publish-time window of valid post messages, batch or stream."""
    valid = valid_messages(parse_messages(posts, POST_FIELDS)).select(
        "publish_time", "tags", "title")
    return windowed_combine(valid, "publish_time", duration, TagStats(), TAG_STATS_SCHEMA,
                            lateness=lateness)


def custom_window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """TagStats over each hour window of the whole posts topic."""
    return tag_stats_per_window(load_topic(spark, data_dir, "post_messages"))


CUSTOM_WINDOW_AGGREGATE_SQL = PARSED_POSTS_WITH + f"""
SELECT {window_start_sql(3600)} AS window_start, {window_start_sql(3600)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages,
       count(*) FILTER (WHERE tags IS NOT NULL AND tags <> '') AS tagged_messages,
       coalesce(sum(CASE WHEN tags IS NOT NULL AND tags <> '' THEN len(string_split(tags, '|')) END), 0)
         AS tag_pieces,
       coalesce(max(length(title)), 0) AS longest_title
FROM parsed WHERE error IS NULL GROUP BY ALL
"""
