"""Windows, ranges and counts on small built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.relational import (conform_to_schema, count_rows, filter_time_range,
                                            filter_year_range, key_by)
from tidewater.operators.windows import windowed_count


def test_creation_hours_in_one_window(spark):
    # Post creation hours with these counts (made up for the test), all published within one clock hour.
    counts = {3: 2, 7: 11, 8: 1, 12: 5, 19: 30}
    rows = []
    for hour, n in counts.items():
        for i in range(n):
            rows.append((dt.datetime(2023, 7, 3, 23, 0, i % 60), f"2023-07-03T{hour:02d}:00:00"))
    df = spark.createDataFrame(rows, "publish_time timestamp, creation_date string")
    out = windowed_count(df, "publish_time", 3600, keys=["creation_date"]).collect()
    assert {r["window_start"] for r in out} == {dt.datetime(2023, 7, 3, 23)}
    assert {int(r["creation_date"][11:13]): r["count"] for r in out} == counts


def test_window_end_falls_in_next_window(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 7, 3, 17, 0, 0),),
                                (dt.datetime(2023, 7, 3, 16, 59, 59, 999999),)], "t timestamp")
    out = {r["window_start"]: r["count"] for r in windowed_count(df, "t", 3600).collect()}
    assert out == {dt.datetime(2023, 7, 3, 17): 1, dt.datetime(2023, 7, 3, 16): 1}


def test_closed_range_and_year_range(spark):
    times = [dt.datetime(2008, 11, 25), dt.datetime(2008, 11, 27), dt.datetime(2008, 11, 27, 0, 0, 1),
             dt.datetime(2008, 11, 27, 0, 0, 0, 1), dt.datetime(2007, 12, 31, 23, 59, 59),
             dt.datetime(2010, 1, 1)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = sorted(r["ts"] for r in filter_time_range(df, "ts", dt.date(2008, 11, 25),
                                                    dt.date(2008, 11, 27)).collect())
    assert got == [dt.datetime(2008, 11, 25), dt.datetime(2008, 11, 27)]
    assert filter_year_range(df, "ts", 2008, 2009).count() == 4


def test_range_filters_reach_the_scan(spark, data_root):
    import os
    path = os.path.join(data_root, "sf0.01", "questions.parquet")
    df = filter_year_range(spark.read.parquet(path), "creation_date", 2008, 2009).select("id")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(creation_date" in plan
    assert "ReadSchema: struct<id:bigint,creation_date:timestamp>" in plan


def test_count_rows_of_empty_input(spark):
    empty = spark.createDataFrame([], "x long")
    assert count_rows(empty).first()["count"] == 0


def test_key_by(spark):
    df = spark.createDataFrame([("1", "a")], "id string, v string")
    row = key_by(df, "id").first()
    assert row["key"] == "1" and row["value"]["v"] == "a"


def test_conform_to_schema_renames_and_casts(spark):
    df = spark.createDataFrame([("7", "x", 1)], "n string, v string, other int")
    out = conform_to_schema(df, [("v", "name", "string"), ("n", "size", "bigint")])
    assert out.dtypes == [("name", "string"), ("size", "bigint")] and tuple(out.first()) == ("x", 7)
