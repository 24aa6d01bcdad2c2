"""Text functions against Python on generated texts."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.text import (NEGATIVE_WORDS, POSITIVE_WORDS, STRIP_CHARS, strip_text,
                                      with_sentiment)

EDGE = st.sampled_from(list(STRIP_CHARS[:40]) + [" ", " ", "　", "​", "x"])
WORDS = st.sampled_from(POSITIVE_WORDS + NEGATIVE_WORDS + ["goodness", "badge", "Bad", "LOVE",
                                                           "café", "naïve", "api", "not"])
GLUE = st.sampled_from([" ", "  ", ", ", "!", "-", "\t", "\n", "1", "_", "'"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.lists(EDGE, max_size=3), st.text(max_size=6), st.lists(EDGE, max_size=3)),
                min_size=1, max_size=20))
def test_strip_matches_python(spark, parts):
    texts = ["".join(a) + mid + "".join(b) for a, mid, b in parts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: r["t"] for r in df.select("i", strip_text("text").alias("t")).collect()}
    assert got == {i: t.strip(STRIP_CHARS) for i, t in enumerate(texts)}


def _python_score(text):
    tokens = [t.lower() for t in regex.findall(r"\p{L}+", text)]
    p = sum(t in POSITIVE_WORDS for t in tokens)
    n = sum(t in NEGATIVE_WORDS for t in tokens)
    return p, n, 0.0 if p + n == 0 else (p - n) / (p + n)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.tuples(WORDS, GLUE), max_size=8), min_size=1, max_size=20))
def test_sentiment_matches_python(spark, docs):
    texts = ["".join(w + g for w, g in doc) for doc in docs]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for r in with_sentiment(df, "text").collect():
        p, n, polarity = _python_score(texts[r["i"]])
        assert (r["positive"], r["negative"]) == (p, n)
        assert abs(r["polarity"] - polarity) < 1e-12
        assert r["label"] == ("positive" if polarity > 0 else "negative" if polarity < 0 else "neutral")
