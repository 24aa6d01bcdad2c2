"""Tag splitting, explosion round trip, and sketch estimates against exact counts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.functions.tags import explode_tags, split_tags, split_tags_unguarded
from tidewater.operators import sketches
from tidewater.plans.questions import rollup_sketches


def test_split_rules(spark):
    cases = [("a|b", ["a", "b"]), ("a||b", ["a", "", "b"]), ("a|", ["a", ""]), ("", []),
             (None, []), ("Caltra| caltra", ["Caltra", " caltra"]), ("só|só", ["só", "só"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "tags string")
    got = [r["t"] for r in df.select(split_tags("tags").alias("t")).collect()]
    assert got == [want for _, want in cases]
    unguarded = [r["t"] for r in df.select(split_tags_unguarded("tags").alias("t")).collect()]
    assert unguarded[3] == [""] and unguarded[4] == [""]


def test_explode_positions_round_trip(spark):
    rows = [(1, "a|b|a"), (2, None), (3, ""), (4, "x||"), (5, "solo")]
    df = spark.createDataFrame(rows, "id long, tags string")
    pieces = explode_tags(df, keep=["id"], with_position=True).collect()
    rebuilt = {}
    for r in sorted(pieces, key=lambda r: (r["id"], r["position"])):
        rebuilt.setdefault(r["id"], []).append(r["tag"])
    assert {k: "|".join(v) for k, v in rebuilt.items()} == {1: "a|b|a", 4: "x||", 5: "solo"}


def test_empty_tag_is_counted_in_sketch(spark):
    df = spark.createDataFrame([("a",), ("",), ("b",), (None,)], "tag string")
    row = df.agg(sketches.approx_distinct("tag").alias("e"),
                 F.count_distinct("tag").alias("x")).first()
    assert row["e"] == 3.0 and row["x"] == 3


def test_no_tags_gives_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "tag string")
    assert df.agg(sketches.approx_distinct("tag").alias("e")).first()["e"] == 0.0
    empty = spark.createDataFrame([], "tag string")
    assert empty.agg(sketches.approx_distinct("tag").alias("e")).first()["e"] == 0.0


def test_estimate_within_bound_of_exact(spark):
    rng = random.Random(7)
    values = [f"tag-{rng.randrange(60000)}" for _ in range(150000)]
    df = spark.createDataFrame([(v,) for v in values], "tag string").repartition(7)
    row = sketches.compare_distinct(df, "tag").first()
    exact = len(set(values))
    assert row["exact_distinct"] == exact
    assert abs(row["estimated_distinct"] - exact) <= max(0.03 * exact, 1)


def test_merged_daily_sketches_estimate_the_month(spark):
    rng = random.Random(3)
    rows = []
    for day in range(1, 29):
        for _ in range(400):
            rows.append((dt.date(2009, 2, day), f"t{rng.randrange(3000)}"))
    df = spark.createDataFrame(rows, "day date, tag string")
    daily = df.groupBy("day").agg(sketches.sketch_agg("tag").alias("sketch"))
    month = rollup_sketches(daily, "month").first()
    exact = len({t for _, t in rows})
    assert abs(month["estimate"] - exact) <= max(0.03 * exact, 1)
