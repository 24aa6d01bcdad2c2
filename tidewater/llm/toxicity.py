"""Toxicity as a severity grade: cumulative-link ordinal regression on words.

A text's features are its distinct words and word beginnings, so that inflected
forms count as their stem.  One set of weights is shared by all grades; ordered
thresholds separate them.  The result is the expected grade.

Labels say only whether a text is toxic.  Toxic examples are graded 1 or 2 by how
many telling words they hold, below or above the median.

Defined results: null and empty texts have severity near 0 and are not toxic;
without toxic examples nothing is.
"""

from __future__ import annotations

import re
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import Adam, labelled_texts, release_memory, sigmoid

SAMPLE_ROWS = 6000  # labelled texts to learn from
FEATURES = 1000
COVER = 4
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word and its beginnings of four to six letters."""
    return [word, *(word[:size] + "-" for size in (4, 5, 6) if len(word) > size)]


def text_features(text: str | None) -> set[str]:
    # Texts share most features: interned, each is held in memory once.
    return {sys.intern(feature) for word in set(WORD.findall((text or "").lower())) for feature in word_features(word)}


class SeverityModel:
    """``thresholds[k]`` is the score above which grade k + 1 is the likelier side."""

    def __init__(self, weights: dict[str, float], thresholds: list[float]):
        self.weights, self.thresholds = weights, np.array(thresholds)
        self.known: dict[str, tuple[str, ...]] = {}

    @classmethod
    def fit(cls, rows: list[tuple[str, int]]) -> SeverityModel:
        """Learn from (text, toxic 0 or 1) pairs."""
        # Exact copies count once.
        toxic, clean = (list(dict.fromkeys(frozenset(text_features(text)) for text, label in rows if label == kind))
                        for kind in (1, 0))
        often = Counter(feature for features in toxic for feature in features)
        often = {feature: count for feature, count in often.items() if count >= 3}
        seldom = Counter(feature for features in clean for feature in features if feature in often)
        a, b = max(len(toxic), 1), max(len(clean), 1)

        def telling(feature: str) -> float:
            both = (often[feature] + seldom[feature] + 1) / (a + b + 2)
            return (often[feature] / a - seldom[feature] / b) / np.sqrt(both * (1 - both) * (1 / a + 1 / b))

        # Telling words are several times as frequent in toxic texts, not just longer texts' words.
        ranks = {f: telling(f) for f in often if often[f] / a > 5 * seldom[f] / b}
        ranked = sorted((f for f in ranks if ranks[f] > 4), key=lambda f: (-ranks[f], f))[:4 * FEATURES]
        chosen = cls._covering(toxic, ranked)
        if not chosen:
            return cls({}, [5.0, 10.0])
        place = {feature: k for k, feature in enumerate(chosen)}
        x = np.zeros((len(toxic) + len(clean), len(chosen)), np.float32)
        for row, features in enumerate(toxic + clean):
            x[row, [place[feature] for feature in features & place.keys()]] = 1
        hits = x[:len(toxic)].sum(1)
        grade = np.concatenate([1 + (hits > np.median(hits)), np.zeros(len(clean), int)])
        return cls._fit_grades(x, grade, chosen)

    @staticmethod
    def _covering(toxic: list[frozenset[str]], names: list[str]) -> list[str]:
        """Few features that between them occur ``COVER`` times in every toxic text.

        Near copies share many words by accident; what explains most texts at once is telling.
        """
        place = {feature: k for k, feature in enumerate(names)}
        held = np.zeros((len(toxic), len(names)), np.float32)
        for row, features in enumerate(toxic):
            held[row, [place[feature] for feature in features & place.keys()]] = 1
        missing, chosen = np.full(len(toxic), COVER, np.float32), []
        while names and len(chosen) < FEATURES:
            gain = (missing > 0).astype(np.float32) @ held
            best = int(gain.argmax())
            if gain[best] < 3:
                break
            missing -= held[:, best]
            held[:, best] = 0
            chosen.append(names[best])
        return chosen

    @classmethod
    def _fit_grades(cls, x: np.ndarray, grade: np.ndarray, names: list[str]) -> SeverityModel:
        w, cut = np.full(x.shape[1], 0.1, np.float32), np.array([0.5, 1.0])  # first threshold, log of the gap
        adam = Adam([w, cut], 0.05)
        for _ in range(1000):
            score, gap = x @ w, np.exp(cut[1])
            one, two = sigmoid(score - cut[0]), sigmoid(score - cut[0] - gap)
            # Derivative of -log P(grade) by the score, and by the second threshold alone.
            between = np.maximum(one - two, 1e-9)
            d_two = np.where(grade == 2, 1 - two, np.where(grade == 1, -two * (1 - two) / between, 0))
            d_one = np.where(grade == 0, -one, np.where(grade == 1, one * (1 - one) / between, 0))
            slope = (-(d_one + d_two) / len(grade)).astype(np.float32)
            adam.step([slope @ x + 1e-5 * w, np.array([-slope.sum(), d_two.mean() * gap])])
        return cls(dict(zip(names, map(float, w))), [float(cut[0]), float(cut[0] + np.exp(cut[1]))])

    def above(self, text: str | None) -> np.ndarray:
        """Probability of each grade or more."""
        found: set[str] = set()
        for word in set(WORD.findall((text or "").lower())):
            features = self.known.get(word)
            if features is None:
                features = tuple(f for f in word_features(word) if f in self.weights)
                if len(self.known) < 100_000:
                    self.known[word] = features
            found.update(features)
        return sigmoid(sum(self.weights[f] for f in sorted(found)) - self.thresholds)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn from a bounded sample of the documents that ``labels`` (doc_id, toxic) covers."""
    model = SeverityModel.fit(labelled_texts(docs, labels, "toxic", rows))
    release_memory()
    return model


def severity(model: SeverityModel):
    """Column function: text to the chance of being toxic and the expected grade."""
    shared = model

    @F.arrow_udf("struct<toxic_share:double,severity:double>")
    def score(texts: pa.Array) -> pa.Array:
        above = [shared.above(text) for text in texts.to_pylist()]
        release_memory()
        return pa.array([{"toxic_share": float(a[0]), "severity": float(a.sum())} for a in above],
                        pa.struct([("toxic_share", pa.float64()), ("severity", pa.float64())]))

    return score


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per document: expected severity (0 to 2) and whether it is toxic."""
    return docs.select("doc_id", severity(model)("text").alias("s")).select(
        "doc_id", "s.severity", (F.col("s.toxic_share") >= 0.5).alias("toxic"))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the toxic ones."""
    scored = docs.select(F.struct("*").alias("doc"), severity(model)("text").alias("s"))
    return scored.where("s.toxic_share < 0.5").select("doc.*")
