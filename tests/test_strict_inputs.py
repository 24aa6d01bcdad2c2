"""Inputs at the edge of what counts as valid; all values are made up for the tests."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from tidewater.functions.messages import attribute_event_time, parse_messages
from tidewater.sources.topics import from_kafka_records


def test_only_one_json_object_is_valid(spark):
    texts = {'{"id":"1"}': None, ' {"id": 1} \n': None, '{}': None, '{"id":"1"} x': "json", '{"id":"1"}{"id":"2"}': "json",
             '{"id":"1"},{"id":"2"}': "json", "{'id':'1'}": "json", '{"id": NaN}': "json", "": "json", '{"id"': "json",
             "null": "not_object", "[1]": "not_object", "7": "not_object", '[{"id":"1"}]': "not_object"}
    rows = spark.createDataFrame([(bytearray(text.encode()),) for text in texts], "value binary")
    got = {row.payload: row.error for row in parse_messages(rows, ["id"]).collect()}
    assert got == texts


def test_event_time_texts(spark):
    texts = {"0000000000000001688385600000": True, "2023-07-03 12:00:00Z": True, "2023-07-03T14:00:00+02:00": True,
             "9" * 30: False, "yesterday": False}
    rows = spark.createDataFrame([({"creation_date": text},) for text in texts], "attributes map<string,string>")
    noon = F.lit("2023-07-03T12:00:00Z").cast("timestamp")
    got = rows.select("attributes.creation_date", attribute_event_time() == noon)
    assert {row[0]: bool(row[1]) for row in got.collect()} == texts


def test_a_repeated_header_keeps_its_last_value(spark):
    rows = spark.sql("SELECT 0 partition, 5L offset, timestamp'2023-07-03' timestamp, cast('x' as binary) value, "
                     "array(struct('a' key, cast('1' as binary) value), struct('b' key, cast('2' as binary) value), "
                     "struct('a' key, cast('3' as binary) value)) headers")
    assert from_kafka_records(rows).first().attributes == {"a": "3", "b": "2"}


def test_ranges_do_not_depend_on_the_machines_zone(data_root):
    code = ("import sys; from tidewater.session import build_session; from tidewater.plans import questions as q; "
            "s = build_session('local[2]', shuffle_partitions=2); d = sys.argv[1]; "
            "print('counts', q.count_questions_2008_2009(s, d).first()[0], q.questions_in_date_range(s, d).count())")
    counts = [subprocess.run([sys.executable, "-c", code, os.path.join(data_root, "sf0.01")], capture_output=True, text=True,
                             env=os.environ | {"TZ": zone}).stdout.split("counts")[-1] for zone in ("UTC", "Asia/Tokyo")]
    assert counts[0] == counts[1] != ""
