"""Stripping and lexicon sentiment."""

from tidewater.functions.text import strip_text, with_sentiment


def test_strip_laws(spark):
    texts = ["\t\n  hello world \r\n", " 　wide ", "   ", "inner  \t space", None,
             "\x1fctl\x00", "​zero width stays​"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    once = df.select(strip_text("text").alias("t"))
    twice = once.select(strip_text("t").alias("t"))
    got = [r["t"] for r in once.collect()]
    assert got == ["hello world", "wide", "", "inner  \t space", None, "ctl",
                   "​zero width stays​"]
    assert [r["t"] for r in twice.collect()] == got


def test_sentiment_labels_of_saved_examples(spark):
    cases = {"I love Java!": "positive", "I feel sad.": "negative",
             "The API is not working!": "neutral", "Python is horrible!": "negative",
             "I got an error message.": "neutral"}
    df = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r["text"]: r["label"] for r in with_sentiment(df, "text").collect()}
    assert got == cases


def test_polarity_tokens_and_case(spark):
    df = spark.createDataFrame([("GOOD good, bad!",), ("goodness badge hated",), ("  LOVE  ",),
                                ("Great-great",)], "text string")
    rows = with_sentiment(df, "text").collect()
    assert (rows[0]["positive"], rows[0]["negative"]) == (2, 1)
    assert abs(rows[0]["polarity"] - 1 / 3) < 1e-12
    assert (rows[1]["positive"], rows[1]["negative"], rows[1]["polarity"]) == (0, 0, 0.0)
    assert rows[2]["label"] == "positive" and rows[3]["positive"] == 2
