"""Distinct counts: exact, and estimated with mergeable HyperLogLog sketches.

Sketches use Spark's built-in HLL (Apache DataSketches) at a configurable
precision, ``lg_k`` = 14 by default (16,384 registers, about 0.8% standard
error).  The sketch library ignores empty strings, so every value is
prefixed with one constant character before it is sketched; this keeps the
empty-string tag counted without changing any other distinct count.
Sketches are mergeable: daily sketches roll up into months or years without
rereading the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
VALUE_PREFIX = "#"


def sketch_input(value: str | Column) -> Column:
    """The value as sketched: prefixed so that the empty string counts."""
    col = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit(VALUE_PREFIX), col)


def sketch_agg(value: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate building a serialized sketch; nulls are skipped."""
    return F.hll_sketch_agg(sketch_input(value), lg_k)


def sketch_estimate(sketch: str | Column) -> Column:
    """Reading of a sketch as a double; 0.0 for an empty or missing sketch."""
    col = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.coalesce(F.hll_sketch_estimate(col).cast("double"), F.lit(0.0))


def approx_distinct(value: str | Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values, as a double."""
    return sketch_estimate(sketch_agg(value, lg_k))


def merge_sketches(sketch: str | Column) -> Column:
    """Union of serialized sketches (same precision) as one sketch."""
    col = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_union_agg(col)


def within_bound(estimate: Column, exact: Column, relative: float = 0.03,
                 absolute: float = 1.0) -> Column:
    """|estimate - exact| <= max(relative * exact, absolute)."""
    return F.abs(estimate - exact) <= F.greatest(F.lit(relative) * exact, F.lit(absolute))


def compare_distinct(df: DataFrame, value: str, lg_k: int = DEFAULT_LG_K,
                     group: list | None = None) -> DataFrame:
    """Estimate and exact distinct count of the same values, side by side.

    Both aggregates read one scan; the exact count de-duplicates with a
    partial aggregation before the shuffle.
    """
    aggs = [approx_distinct(value, lg_k).alias("estimated_distinct"),
            F.count_distinct(F.col(value)).alias("exact_distinct")]
    return df.groupBy(*(group or [])).agg(*aggs)
