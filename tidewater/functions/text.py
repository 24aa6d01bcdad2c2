"""Text cleaning and lexicon sentiment, as built-in column expressions.

Sentiment is a word-lexicon score: tokens are maximal runs of Unicode
letters, compared case-insensitively.  With ``p`` positive and ``n``
negative token occurrences, polarity is ``(p - n) / (p + n)``, or 0 when no
lexicon word occurs.  Callers may pass their own word lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends by strip_text: every Unicode White_Space
# code point and every control character (category Cc).
STRIP_CODE_POINTS = [
    *range(0x00, 0x21),      # C0 controls, then U+0020 space
    *range(0x7F, 0xA1),      # DEL, C1 controls (incl. U+0085), U+00A0 no-break space
    0x1680,                  # ogham space mark
    *range(0x2000, 0x200B),  # en quad .. hair space
    0x2028, 0x2029,          # line and paragraph separators
    0x202F, 0x205F, 0x3000,  # narrow no-break, medium math, ideographic space
]
STRIP_CHARS = "".join(chr(c) for c in STRIP_CODE_POINTS)

# The default lexicon.
POSITIVE_WORDS = ["love", "great", "good", "best", "excellent", "awesome", "nice", "helpful",
                  "thanks", "perfect"]
NEGATIVE_WORDS = ["sad", "horrible", "bad", "worst", "hate", "terrible", "awful", "useless",
                  "stupid", "broken"]

TOKEN_REGEX = r"\p{L}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text="text") -> Column:
    """Remove white space and control characters from both ends only."""
    return F.btrim(_col(text), F.lit(STRIP_CHARS))


def tokens(text="text") -> Column:
    """Lower-cased maximal runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(TOKEN_REGEX), 0),
                       lambda t: F.lower(t))


def count_words(token_array: Column, words: list[str]) -> Column:
    """Number of tokens that are one of ``words``."""
    vocab = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(token_array, lambda t: F.array_contains(vocab, t))).cast("int")


def polarity(positive: Column, negative: Column) -> Column:
    """(p - n) / (p + n), or 0.0 when neither occurs."""
    total = positive + negative
    return F.when(total == 0, F.lit(0.0)).otherwise(
        (positive - negative).cast("double") / total.cast("double"))


def label(score: Column) -> Column:
    """'positive' above zero, 'negative' below, else 'neutral'."""
    return (F.when(score > 0, F.lit("positive"))
             .when(score < 0, F.lit("negative"))
             .otherwise(F.lit("neutral")))


def sentiment_columns(text="text", positive_words: list[str] | None = None,
                      negative_words: list[str] | None = None) -> dict[str, Column]:
    """Columns ``positive``, ``negative``, ``polarity`` and ``label`` of a text."""
    toks = tokens(text)
    p = count_words(toks, positive_words or POSITIVE_WORDS)
    n = count_words(toks, negative_words or NEGATIVE_WORDS)
    return {"positive": p, "negative": n, "polarity": polarity(p, n),
            "label": label(polarity(p, n))}


def with_sentiment(df, text: str = "text", positive_words: list[str] | None = None,
                   negative_words: list[str] | None = None):
    """Add ``positive``, ``negative``, ``polarity`` and ``label`` columns.

    Tokens are computed once per row; the counts and scores build on them in
    later projections, which the optimizer keeps separate rather than
    recomputing the tokens.
    """
    pos = F.array(*[F.lit(w) for w in (positive_words or POSITIVE_WORDS)])
    neg = F.array(*[F.lit(w) for w in (negative_words or NEGATIVE_WORDS)])
    staged = df.withColumn("_tokens", tokens(text))
    staged = staged.withColumn(
        "positive", F.size(F.filter("_tokens", lambda t: F.array_contains(pos, t))).cast("int"))
    staged = staged.withColumn(
        "negative", F.size(F.filter("_tokens", lambda t: F.array_contains(neg, t))).cast("int"))
    staged = staged.drop("_tokens").withColumn(
        "polarity", polarity(F.col("positive"), F.col("negative")))
    return staged.withColumn("label", label(F.col("polarity")))
