"""Numbered early and closing panes for windowed counts.

Update mode emits a changed count but nothing when a window closes.  This
job keeps each (window, key)'s count as state and emits a numbered pane on
every micro-batch that changes it (``EARLY``), plus one closing pane
(``ON_TIME``, ``is_final``) when the watermark -- which already trails the
latest event time by the allowed lateness -- reaches the window's end.
Every pane carries the whole count so far.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions.messages import has_key, parse_messages, valid_messages
from tidewater.operators.windows import seconds
from tidewater.schemas import POST_FIELDS
from tidewater.streaming.jobs import every, hourly_post_counts_frame, start_query
from tidewater.streaming.sinks import batch_partition_writer, read_table

PANE_SCHEMA = ("window_start timestamp, window_end timestamp, creation_date string, "
               "pane_index int, timing string, is_final boolean, post_count bigint")


def pane_counts(keyed: DataFrame, key: str, duration: int, lateness: int) -> DataFrame:
    """Numbered panes of the row count per tumbling window of ``event_time`` and ``key``."""
    win = F.window("event_time", seconds(duration))
    staged = keyed.withWatermark("event_time", seconds(lateness)).select(
        "event_time", win.start.alias("window_start"), win.end.alias("window_end"),
        F.col(key).alias("creation_date"))

    def pane(window_start, window_end, creation_date, index, timing, final, count):
        return pd.DataFrame({"window_start": [window_start], "window_end": [window_end],
                             "creation_date": [creation_date], "pane_index": [index],
                             "timing": [timing], "is_final": [final], "post_count": [count]})

    def emit(group_key, batches, state):
        window_start, window_end, creation_date = group_key
        if state.hasTimedOut:
            count, index = state.get
            state.remove()
            yield pane(window_start, window_end, creation_date, index, "ON_TIME", True, count)
            return
        added = 0
        for batch in batches:
            added += len(batch)
        count, index = state.get if state.exists else (0, 0)
        count += added
        state.update((count, index + 1))
        close_ms = int(pd.Timestamp(window_end).value // 1_000_000)
        state.setTimeoutTimestamp(max(close_ms, state.getCurrentWatermarkMs() + 1))
        yield pane(window_start, window_end, creation_date, index, "EARLY", False, count)

    return staged.groupBy("window_start", "window_end", "creation_date").applyInPandasWithState(
        emit, PANE_SCHEMA, "count long, pane int", "append", GroupStateTimeout.EventTimeTimeout)


def post_count_panes(posts: DataFrame, lateness: int = 10) -> DataFrame:
    """Panes of valid post messages per hour of publish time and raw creation_date."""
    parsed = valid_messages(parse_messages(posts, POST_FIELDS)).where(has_key("creation_date"))
    return pane_counts(parsed.withColumn("event_time", F.col("publish_time")), "creation_date",
                       3600, lateness)


def start_post_count_panes(posts: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None, lateness: int = 10,
                           state_partitions: int | None = None):
    """Append numbered panes to ``path`` (file sink, exactly once); early every 15 s."""
    return start_query(post_count_panes(posts, lateness), checkpoint, trigger or every(15),
                       "append", path=path, state_partitions=state_partitions)


# The same panes without Python: one count in two output modes.

PANE_COLUMNS = ["window_start", "window_end", "creation_date", "pane_index", "timing", "is_final", "post_count"]


def start_panes(posts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, lateness: int = 10,
                state_partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Write early and closing hourly post counts below ``path``, for ``read_panes`` to number.

    Update mode gives the early results: each count that a micro-batch changed.
    Append mode gives the closing ones, when Spark's watermark passes the window's end.
    """
    counts = hourly_post_counts_frame(posts, lateness)
    return tuple(
        start_query(counts, f"{checkpoint}/{name}", trigger or every(15), mode, table=f"{path}/{name}",
                    foreach_batch=batch_partition_writer(f"{path}/{name}"), state_partitions=state_partitions)
        for name, mode in (("early", "update"), ("closing", "append")))


def read_panes(spark: SparkSession, path: str) -> DataFrame:
    """All panes: those of a window and creation_date are numbered in the order they were written, the closing one last."""
    early, closing = read_table(spark, f"{path}/early"), read_table(spark, f"{path}/closing")
    early = early.select(*[c for c in early.columns if c != "batch_id"],
                         (F.col("batch_id") if "batch_id" in early.columns else F.lit(0)).alias("written"),
                         F.lit("EARLY").alias("timing"), F.lit(False).alias("is_final"))
    closing = closing.drop("batch_id").select("*", F.lit(None).cast("int").alias("written"), F.lit("ON_TIME").alias("timing"),
                                              F.lit(True).alias("is_final"))
    order = Window.partitionBy("window_start", "creation_date").orderBy(F.asc_nulls_last("written"))
    return early.unionByName(closing).withColumn("pane_index", F.row_number().over(order) - 1).select(*PANE_COLUMNS)
