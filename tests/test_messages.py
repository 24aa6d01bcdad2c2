"""Payload decoding, classification, field texts and time parsing."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.messages import (attribute_event_time, integer_text, iso_timestamp,
                                          parse_messages, strict_timestamp)
from tidewater.schemas import ENVELOPE

# Made-up messages for the test, including deliberately corrupted payloads.
PAYLOADS = [
    (1, b'{"id": "76000123", "creation_date": "2023-07-03T16:00:00", "n": 5}', None),
    (2, b'{"id": 76000124, "creation_date": null}', None),
    (3, b'[{"id": "1"}]', "not_object"),
    (4, b'null', "not_object"),
    (5, b'', "json"),
    (6, b'{"id": "3", "cut', "json"),
    (7, b'\xff\xfe{"id": "4"}', "utf8"),
    (8, b'  {"id": " 76000125"}\r', None),
    (9, b'{"title": "zero\xe2\x80\x8bwidth \xf0\x9f\x98\x80"}', None),
    (10, b'"just text"', "not_object"),
]


def _envelopes(spark, payloads=PAYLOADS):
    rows = [(mid, dt.datetime(2023, 7, 3, 16, 0, 0), None, value) for mid, value, _ in payloads]
    return spark.createDataFrame(rows, ENVELOPE)


def test_classification_and_fields(spark):
    parsed = parse_messages(_envelopes(spark), ["id", "creation_date", "title"])
    got = {r["message_id"]: r for r in parsed.collect()}
    for mid, _, reason in PAYLOADS:
        assert got[mid]["error"] == reason, mid
    assert got[1]["id"] == "76000123"
    assert got[2]["id"] == "76000124"          # a JSON number keeps its literal
    assert got[2]["creation_date"] is None      # JSON null
    assert "creation_date" in got[2]["fields"]
    assert "creation_date" not in got[8]["fields"]
    assert got[8]["id"] == " 76000125"          # untrimmed
    assert got[9]["title"] == "zero​width \U0001F600"
    assert got[7]["payload"] is None and got[7]["id"] is None
    assert got[3]["id"] is None                  # invalid rows carry no fields


def test_strict_mode_raises(spark):
    import pytest
    with pytest.raises(Exception):
        parse_messages(_envelopes(spark), ["id"], strict=True).collect()


def test_strict_timestamp(spark):
    cases = {
        "2023-07-03T16:00:00.1": dt.datetime(2023, 7, 3, 16, 0, 0, 100000),
        "2023-07-03T16:00:00.123456": dt.datetime(2023, 7, 3, 16, 0, 0, 123456),
        "2023-07-03T16:00:00": None,
        "2023-07-03T16:00:00.123Z": None,
        "2023-07-03 16:00:00.5": None,
        "2023-07-03T25:00:00.5": None,
        "2023-07-03T16:00:00.1234567": None,
        "2023-02-30T16:00:00.5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", strict_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_iso_timestamp(spark):
    cases = {
        "2023-07-03T16:00:00": dt.datetime(2023, 7, 3, 16),
        "2023-07-03T16:00:00Z": dt.datetime(2023, 7, 3, 16),
        "2023-07-03T16:00:00.250Z": dt.datetime(2023, 7, 3, 16, 0, 0, 250000),
        "2023-07-03T16:00:00+01:00": None,
        " 2023-07-03T16:00:00": None,
        "2023-07-03T25:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", iso_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_attribute_event_time(spark):
    rows = [({"creation_date": "1688344161000"},), ({"creation_date": "2023-07-03T00:13:20.565Z"},),
            ({"creation_date": "2023-07-03T02:13:20+02:00"},), ({"creation_date": "yesterday"},),
            ({"origin": "mobile"},), (None,), ({},)]
    df = spark.createDataFrame(rows, "attributes map<string,string>")
    got = [r["t"] for r in df.select(attribute_event_time("attributes").alias("t")).collect()]
    assert got == [dt.datetime(2023, 7, 3, 0, 29, 21), dt.datetime(2023, 7, 3, 0, 13, 20, 565000),
                   dt.datetime(2023, 7, 3, 0, 13, 20), None, None, None, None]


def test_integer_text(spark):
    df = spark.createDataFrame([("14",), ("",), ("abc",), ("-3",), (None,), ("1.5",)], "s string")
    got = [r["n"] for r in df.select(integer_text("s").alias("n")).collect()]
    assert got == [14, None, None, -3, None, None]


def test_reencoding_gives_back_the_bytes(spark):
    parsed = parse_messages(_envelopes(spark), ["id"])
    for row in parsed.select("value", "payload").collect():
        if row["payload"] is not None:
            assert row["payload"].encode("utf-8") == bytes(row["value"])


def _python_time(text, allow_plain, allow_z):
    import re
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z?)", text)
    if not m or (m.group(9) and not allow_z) or (not m.group(7) and not allow_plain):
        return None
    try:
        return dt.datetime(*[int(m.group(i)) for i in range(1, 7)],
                           int((m.group(8) or "0").ljust(6, "0")))
    except ValueError:
        return None


def test_timestamp_parsers_match_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    texts = st.builds(
        lambda y, mo, d, h, mi, s, frac, sep, z: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}"
                                                 f"{('.' + frac) if frac is not None else ''}{z}",
        st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61),
        st.one_of(st.none(), st.text(alphabet="0123456789", min_size=0, max_size=7)),
        st.sampled_from(["T", "T", " "]), st.sampled_from(["", "", "Z"]))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(texts, min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        rows = df.select("s", strict_timestamp("s").alias("strict"),
                         iso_timestamp("s").alias("iso")).collect()
        for r in rows:
            assert r["strict"] == _python_time(r["s"], allow_plain=False, allow_z=False), r["s"]
            assert r["iso"] == _python_time(r["s"], allow_plain=True, allow_z=True), r["s"]

    check()


def _python_event_time(text):
    import re
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,15}", text):
        stamp = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(text))
        return stamp
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})", text)
    if not m:
        return None
    frac = (m.group(3) or "")[:7]
    zone = "+00:00" if m.group(4) in ("Z", "z") else m.group(4)
    try:
        parsed = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{frac}{zone}")
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_attribute_event_time_matches_python(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    rfc = st.builds(
        lambda d, h, frac, zone: f"2023-07-{d:02d}T{h:02d}:13:20{frac}{zone}",
        st.integers(0, 32), st.integers(0, 25),
        st.sampled_from(["", ".5", ".565", ".123456", ".1234567"]),
        st.sampled_from(["Z", "z", "+02:00", "-05:30", "", "+0200"]))
    # Python datetimes end at 9999-12-31, so generated millis stay below year 10000.
    millis = st.integers(0, 253_402_300_799_999).map(str)
    other = st.sampled_from(["yesterday", "", "1688344161000.5", "-5"])
    values = st.lists(st.one_of(rfc, millis, other), min_size=1, max_size=40)

    @settings(max_examples=6, deadline=None)
    @given(values)
    def check(texts):
        df = spark.createDataFrame([({"creation_date": t},) for t in texts],
                                   "attributes map<string,string>")
        got = [r["t"] for r in df.select(attribute_event_time("attributes").alias("t")).collect()]
        assert got == [_python_event_time(t) for t in texts], texts

    check()


def test_number_literals_stay_as_written(spark):
    # Made-up payloads: numbers in strings, in nested values and next to escapes.
    texts = {'{"a": 1.50, "b": -0, "c": 1E5, "d": 12}': {"a": "1.50", "b": "-0", "c": "1E5", "d": "12"},
             '{"a": "x\\"y: 2.50,", "b": ": 1.50, ", "c" : 3.10 }': {"a": 'x"y: 2.50,', "b": ": 1.50, ", "c": "3.10"},
             '{"a": [1.5, {"b": 2}], "c": 7.0, "d": null, "e": true}': {"a": '[1.5,{"b":2}]', "c": "7.0", "d": None, "e": "true"},
             '{"a": ' + '"' + 'long \\n' * 5000 + '", "b": 0.10}': {"a": "long \n" * 5000, "b": "0.10"},
             '{"a": 01.50}': None, '{"a": 1.}': None, '{1.5: 2}': None, '1.50': None, '[1.50]': None}
    df = spark.createDataFrame([(i, text.encode()) for i, text in enumerate(texts)], "i int, value binary")
    got = {r["i"]: r["fields"] for r in parse_messages(df, ["a"]).collect()}
    assert got == dict(enumerate(texts.values()))


def test_each_message_is_parsed_once(spark, data_root):
    from tidewater.plans import topics
    for job in (topics.vote_type_counts_per_post, topics.post_counts_per_creation_date, topics.unify_message_records):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == plan.count("Relation ["), job.__name__
