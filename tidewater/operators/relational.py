"""Time ranges, keyed records, sink schemas and row counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_timestamp(bound) -> Column:
    if isinstance(bound, Column):
        return bound
    if isinstance(bound, dt.datetime):
        # A time without a zone is UTC, wherever the job runs.
        return F.lit(bound if bound.tzinfo else bound.replace(tzinfo=dt.timezone.utc))
    if isinstance(bound, dt.date):
        return F.lit(dt.datetime(bound.year, bound.month, bound.day, tzinfo=dt.timezone.utc))
    return F.lit(str(bound)).cast("timestamp")


def filter_time_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; a date bound means its midnight.

    Both bounds are literals, so the range reaches the Parquet scan as
    pushed filters.
    """
    return df.where((F.col(column) >= _as_timestamp(lo)) & (F.col(column) <= _as_timestamp(hi)))


def filter_year_range(df: DataFrame, column: str, first_year: int, last_year: int) -> DataFrame:
    """Keep rows whose timestamp lies in calendar years ``first_year..last_year``.

    Written as a half-open time range rather than ``year(ts) BETWEEN`` so the
    filter pushes down to the scan.
    """
    lo, hi = dt.date(first_year, 1, 1), dt.date(last_year + 1, 1, 1)
    return df.where((F.col(column) >= _as_timestamp(lo)) & (F.col(column) < _as_timestamp(hi)))


def key_by(df: DataFrame, key: str | Column, key_name: str = "key",
           value_name: str = "value") -> DataFrame:
    """Pair each whole record with one of its fields: ``(key, struct(record))``."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(key_col.alias(key_name), F.struct(*df.columns).alias(value_name))


def conform_to_schema(df: DataFrame, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Rename and cast columns to a sink's schema: ``[(source, name, type), ...]``."""
    return df.select(*[F.col(src).cast(typ).alias(name) for src, name, typ in spec])


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))
