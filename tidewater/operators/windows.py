"""Tumbling event-time windows, for tables and streams alike.

Windows are epoch-aligned and half-open: a time equal to a window's end
falls into the next window.  Window bounds are exposed as plain
``window_start`` / ``window_end`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def seconds(duration: int | str) -> str:
    """Interval text for ``F.window`` from seconds or an interval string."""
    return f"{duration} seconds" if isinstance(duration, int) else duration


def tumbling_window(time_col: str | Column, duration: int | str) -> Column:
    """The window struct (start, end) a time falls into."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.window(col, seconds(duration))


def window_bounds(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace a window struct column by ``window_start`` and ``window_end``."""
    others = [c for c in df.columns if c != window]
    return df.select(F.col(f"{window}.start").alias("window_start"),
                     F.col(f"{window}.end").alias("window_end"), *others)


def with_watermark(df: DataFrame, time_col: str, lateness: int | str | None) -> DataFrame:
    """Declare allowed lateness on a stream; no-op on batch input."""
    if lateness is None or not df.isStreaming:
        return df
    return df.withWatermark(time_col, seconds(lateness))


def windowed_count(df: DataFrame, time_col: str, duration: int | str,
                   keys: list[str | Column] | None = None, name: str = "count",
                   lateness: int | str | None = None) -> DataFrame:
    """Rows per window (and key): only windows holding rows appear."""
    df = with_watermark(df, time_col, lateness)
    grouped = df.groupBy(tumbling_window(time_col, duration).alias("window"), *(keys or []))
    return window_bounds(grouped.agg(F.count(F.lit(1)).alias(name)))
