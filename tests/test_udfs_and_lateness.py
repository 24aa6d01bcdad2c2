"""Mergeable aggregates (table and stream) and the arrival-order lateness report."""

import datetime as dt
import json
import random

import pandas as pd
from pyspark.sql import functions as F

from tidewater.operators.udfs import CombineFn, combine_rows, flat_map_rows, map_rows
from tidewater.plans.custom import tag_stats_per_window
from tidewater.functions.messages import has_key, parse_messages
from tidewater.operators.quantiles import values_at_ranks
from tidewater.plans.lateness import late_messages
from tidewater.schemas import ENVELOPE
from tidewater.sources.topics import read_topic, read_topic_stream


class SumMax(CombineFn):
    def create_accumulator(self):
        return (0, None)

    def add_input(self, acc, rows):
        m = rows["v"].max()
        return (acc[0] + int(rows["v"].sum()), m if acc[1] is None else max(acc[1], m))

    def merge_accumulators(self, accs):
        return (sum(a[0] for a in accs), max(a[1] for a in accs))

    def extract_output(self, acc):
        return {"total": acc[0], "biggest": int(acc[1])}


def test_combine_rows_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [("hot" if rng.random() < 0.4 else f"k{rng.randrange(20)}", rng.randrange(1000))
            for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    got = {r["k"]: (r["total"], r["biggest"]) for r in
           combine_rows(df, SumMax(), ["k"], "total long, biggest long").collect()}
    want = {}
    for k, v in rows:
        t, b = want.get(k, (0, -1))
        want[k] = (t + v, max(b, v))
    assert got == want


def test_map_and_flat_map(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    double = map_rows(lambda s: s * 2, "long")
    assert [r[0] for r in df.select(double("x")).collect()] == [2, 4]
    out = flat_map_rows(df, lambda p: pd.concat([p, p]), "x long")
    assert sorted(r["x"] for r in out.collect()) == [1, 1, 2, 2]


def _posts(spark, folder):
    """Write made-up post messages for the test into a topic folder."""
    t0 = dt.datetime(2023, 7, 3, 10)
    rows = []
    for i in range(60):
        tags = ["a|b", "", None, "x||", "c"][i % 5]
        body = {"id": str(i), "title": "t" * (i % 13), "tags": tags}
        rows.append((i, t0 + dt.timedelta(minutes=7 * i), None, json.dumps(body).encode()))
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    return rows


def test_custom_aggregate_stream_equals_table(spark, scratch):
    folder = f"{scratch}/posts"
    _posts(spark, folder)
    table = {tuple(r) for r in tag_stats_per_window(read_topic(spark, folder)).collect()}
    streamed = tag_stats_per_window(read_topic_stream(spark, folder), lateness=0)
    q = (streamed.writeStream.outputMode("update").format("memory").queryName("tag_stats_test")
         .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.table("tag_stats_test").collect()
    latest = {}
    for r in rows:
        key = r["window_start"]
        if key not in latest or r["messages"] >= latest[key]["messages"]:
            latest[key] = r
    assert {tuple(r) for r in latest.values()} == table


def test_late_messages_follow_the_delivery_log(spark):
    t0 = dt.datetime(2023, 7, 3, 10)

    def at(seconds):
        return t0 + dt.timedelta(seconds=seconds)

    # Made-up posts; the job's window ends at 600 s and stays open for 10 s more.
    bodies = [b'{"id": "1"}', b'{"id": "2"}', b'{"id": "3"}', b'{"title": "no id"}', b"broken", b'{"id": "6"}']
    rows = [(k, at(590), None, body) for k, body in enumerate(bodies)] + [(2, at(590), None, bodies[2])]
    arrivals = [(0, at(610)), (1, at(611)), (2, at(605)), (2, at(900)), (3, at(900)), (4, at(900))]
    parsed = parse_messages(spark.createDataFrame(rows, ENVELOPE), ["id"])
    late = late_messages(parsed, spark.createDataFrame(arrivals, "message_id long, arrival_time timestamp"),
                         [("ids", 600, 10, has_key("id")), ("all", 300, 400, F.lit(True))]).collect()
    assert [(r["job"], r["message_id"], r["window_end"], r["late_seconds"]) for r in late] == [("ids", 1, at(600), 1.0)]


def test_values_at_ranks_equal_sorted_lists(spark):
    rng = random.Random(8)
    groups = {"hot": [rng.randrange(-500, 500) for _ in range(3000)], "one": [7], "same": [5] * 40}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    n = F.col("n")
    got = values_at_ranks(rows, ["k"], "v", {"least": F.lit(1), "middle": F.ceil(n / 2), "most": n}, 100).collect()
    assert {r["k"]: (r["least"], r["middle"], r["most"]) for r in got} == {
        k: (min(v), sorted(v)[(len(v) + 1) // 2 - 1], max(v)) for k, v in groups.items()}
