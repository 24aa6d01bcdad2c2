"""Payload parsing against a direct Python decoding of generated messages."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.messages import parse_messages
from tidewater.schemas import ENVELOPE

FIELDS = ["id", "creation_date", "tags"]
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
VALUE = st.one_of(TEXT, st.integers(min_value=-10**12, max_value=10**12), st.none())
OBJECT = st.dictionaries(st.sampled_from(FIELDS + ["other"]), VALUE, max_size=4)


def payloads():
    as_object = OBJECT.map(lambda d: json.dumps(d).encode("utf-8"))
    as_array = st.lists(OBJECT, max_size=2).map(lambda v: json.dumps(v).encode("utf-8"))
    as_scalar = VALUE.map(lambda v: json.dumps(v).encode("utf-8"))
    cut = OBJECT.filter(bool).map(lambda d: json.dumps(d).encode("utf-8")[:-1])
    raw = st.binary(max_size=8)
    return st.one_of(as_object, as_object, as_array, as_scalar, cut, raw)


def expected(value: bytes):
    """(error, fields) as the rules state them, decoded with Python's own libraries."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "utf8", {}
    try:
        parsed = json.loads(text)
    except ValueError:
        return "json", {}
    if not isinstance(parsed, dict):
        return "not_object", {}
    return None, {k: (None if v is None else str(v)) for k, v in parsed.items() if k in FIELDS}


def _plausible(value: bytes) -> bool:
    # Bytes that Python reads as JSON literals Spark's parser rejects (NaN,
    # Infinity) or with leading/trailing garbage differences are left out.
    return not any(tok in value for tok in (b"NaN", b"Infinity"))


@settings(max_examples=15, deadline=None)
@given(st.lists(payloads().filter(_plausible), min_size=1, max_size=25))
def test_parse_matches_python(spark, values):
    t = dt.datetime(2023, 7, 3)
    df = spark.createDataFrame([(i, t, None, v) for i, v in enumerate(values)], ENVELOPE)
    rows = {r["message_id"]: r for r in parse_messages(df, FIELDS).collect()}
    for i, value in enumerate(values):
        error, fields = expected(value)
        row = rows[i]
        assert row["error"] == error, (value, row["error"])
        if error is None:
            for f in FIELDS:
                assert row[f] == fields.get(f), (value, f)
            assert set(row["fields"]) == set(json.loads(value.decode("utf-8")))
