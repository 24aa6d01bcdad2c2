"""Exact values at given ranks of each group, for groups of any size.

A group's values are first counted per stretch of values.  The running sums over
stretches tell which one holds a rank, and only that stretch is then sorted, so no
task sorts or holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(rows: DataFrame, keys: list[str], value: str, ranks: dict[str, Column],
                    stretch: int) -> DataFrame:
    """One row per group of ``keys`` (never null), with the ``value`` (bigint) at each rank.

    ``ranks`` maps result names to ranks from 1, as expressions of the group's
    number of rows, ``n``.  ``stretch`` is the width of a stretch of values.
    """
    placed = rows.select(*keys, value, F.floor(F.col(value) / stretch).alias("_stretch"))
    group = Window.partitionBy(*keys)
    counts = placed.groupBy(*keys, "_stretch").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("n", F.sum("_rows").over(group)).withColumn(
        "_upto", F.sum("_rows").over(group.orderBy("_stretch")))
    wanted = [F.struct(F.lit(name).alias("_name"), rank.cast("bigint").alias("_rank")) for name, rank in ranks.items()]
    wanted = counts.select("*", F.inline(F.array(*wanted))).where("_rank <= _upto and _rank > _upto - _rows").groupBy(
        *keys, "_stretch").agg(F.map_from_entries(F.collect_list(
            F.struct("_name", F.col("_rank") - F.col("_upto") + F.col("_rows")))).alias("_wanted"))
    order = Window.partitionBy(*keys, "_stretch").orderBy(value)
    found = placed.join(wanted, [*keys, "_stretch"]).withColumn("_place", F.row_number().over(order))
    return found.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_place") == F.col("_wanted")[name], F.col(value))).alias(name) for name in ranks])
