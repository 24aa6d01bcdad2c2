"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What counts is the line's own look and that of its
neighbours, and which label the lines beside it get.  Forward-backward gives each
line's chance of being good; their mean, weighted by line length, is the
document's.  A final logistic step, fitted on the same examples, makes it a
probability.  Lines have no labels of their own: in training each has its document's.

Defined results: a null or empty text gets the share of good examples; all
lines of a text count, however long it is; without examples every score is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import Adam, labelled_texts, sigmoid

SAMPLE_ROWS = 3000  # labelled texts to learn from
LEARNED_LINES = 2000  # in one part of a long text
PADDED_LINES = 200_000  # in texts that are handled together
_PLAIN = str.maketrans("", "", "!#$%&*+/<=>@[]^_{|}~\\")


def line_features(line: str) -> list[float]:
    """Shares of symbols, capitals, repeated and doubled words; length."""
    size, words = max(len(line), 1), line.split()
    count = max(len(words), 1)
    capitals = sum(map(str.isupper, words))
    return [1 - len(line.translate(_PLAIN)) / size, capitals / count, 1 - len(set(words)) / count if words else 0.0,
            sum(map(eq, words, words[1:])) / count, math.log1p(size) / 8, float(count < 3)]


def document_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every non-blank line, with those of its neighbours; line lengths."""
    lines = [line for line in (text or "").split("\n") if line.strip()]
    own = np.array([line_features(line) for line in lines], np.float64).reshape(-1, 6)
    edge = np.zeros((1, 6))
    before, after = np.concatenate([edge, own])[:-1], np.concatenate([own, edge])[1:]
    return np.hstack([np.ones((len(own), 1)), own, before, after]), np.array([len(line) for line in lines], float)


def padded_groups(items: list, sizes: list[int], most: int) -> Iterator[list]:
    """Runs of ``items``, whose ``sizes`` ascend, that have few enough places when padded to the longest one."""
    start = 0
    while start < len(items):
        end = start + 1
        while end < len(items) and end - start < most and (end - start + 1) * sizes[end] <= PADDED_LINES:
            end += 1
        yield items[start:end]
        start = end


class LineField:
    """Binary chain: ``weights`` score good against bad, ``stay`` equal neighbours."""

    def __init__(self, weights: np.ndarray, stay: float, scale: tuple[float, float], prior: float):
        self.weights, self.stay, self.scale, self.prior = weights, stay, scale, prior

    @staticmethod
    def marginals(score: np.ndarray, size: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """Chance of good at each place, and of agreement with the place before.

        ``score`` is (documents, places), of which the first ``size`` count.
        Messages are log odds, so a step is one formula for all documents.
        """
        def passed(odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)

        rows, places = score.shape
        ahead, back = np.zeros((places, rows)), np.zeros((places, rows))
        for k in range(1, places):
            ahead[k] = passed(ahead[k - 1] + score[:, k - 1])
        for k in range(places - 2, -1, -1):
            back[k] = np.where(k + 1 < size, passed(back[k + 1] + score[:, k + 1]), 0)
        good = sigmoid(ahead.T + back.T + score)
        left, right = (ahead.T + score)[:, :-1], (back.T + score)[:, 1:]
        same, other = np.logaddexp(left + right, 0) + stay, np.logaddexp(left, right)
        return good, sigmoid(same - other)

    @classmethod
    def fit(cls, rows: list[tuple[str, int]]) -> LineField:
        """Learn from (text, quality 0 or 1) pairs."""
        found = [(*document_lines(text), label) for text, label in rows]
        # A long text is learned in parts, each with the text's label.
        found = [(features[k:k + LEARNED_LINES], lengths[k:k + LEARNED_LINES], label)
                 for features, lengths, label in found for k in range(0, len(lengths), LEARNED_LINES)]
        found.sort(key=lambda row: len(row[1]))
        prior = float(np.mean([label for _, label in rows])) if rows else 0.5
        weights, stay = np.zeros(19), np.zeros(1)
        if len({label for *_, label in found}) < 2:
            return cls(weights, 0.0, (0.0, math.log((prior + 1e-3) / (1 - prior + 1e-3))), prior)
        batches = []
        for group in padded_groups(found, [len(lengths) for _, lengths, _ in found], 250):
            size = np.array([len(lengths) for _, lengths, _ in group])
            x = np.zeros((len(group), size.max(), 19))
            for row, (features, *_) in enumerate(group):
                x[row, :len(features)] = features
            batches.append((x, size, np.array([label for *_, label in group])))
        adam = Adam([weights, stay], 0.1)
        for _ in range(25):
            for x, size, label in batches:
                good, same = cls.marginals(x @ weights, size, stay[0])
                inside = np.arange(x.shape[1]) < size[:, None]
                # A document counts once, however many lines it has.
                miss = (good - label[:, None]) * inside / size[:, None]
                ties = ((same - 1) * inside[:, 1:] / size[:, None]).sum()
                adam.step([np.einsum("ij,ijk->k", miss, x) / len(x) + 1e-3 * weights,
                           np.array([ties / len(x) + 1e-2 * stay[0]])])
        field = cls(weights, float(stay[0]), (1.0, 0.0), prior)
        raw = np.array([field.raw(features, lengths) for features, lengths, _ in found])
        label, scale = np.array([label for *_, label in found]), np.array([5.0, -2.5])
        adam = Adam([scale], 0.05)
        for _ in range(400):
            miss = sigmoid(scale[0] * raw + scale[1]) - label
            adam.step([np.array([(miss * raw).mean(), miss.mean()])])
        field.scale = float(scale[0]), float(scale[1])
        return field

    def raw(self, features: np.ndarray, lengths: np.ndarray) -> float:
        """Length-weighted mean chance that a line is good."""
        good, _ = self.marginals((features @ self.weights)[None, :], np.array([len(lengths)]), self.stay)
        return float(good[0] @ lengths / lengths.sum())

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Quality of each text, 0 to 1; texts of similar length share their steps."""
        found = [document_lines(text) for text in texts]
        out = np.full(len(texts), self.prior)
        order = sorted((k for k in range(len(texts)) if len(found[k][1])), key=lambda k: len(found[k][1]))
        for group in padded_groups(order, [len(found[k][1]) for k in order], 64):
            size = np.array([len(found[k][1]) for k in group])
            score, length = np.zeros((len(group), size.max())), np.zeros((len(group), size.max()))
            for row, k in enumerate(group):
                score[row, :size[row]], length[row, :size[row]] = found[k][0] @ self.weights, found[k][1]
            good, _ = self.marginals(score, size, self.stay)
            out[group] = sigmoid(self.scale[0] * (good * length).sum(1) / length.sum(1) + self.scale[1])
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> LineField:
    """Learn from a bounded sample of the documents that ``labels`` (doc_id, quality) covers."""
    return LineField.fit(labelled_texts(docs, labels, "quality", rows))


def quality(field: LineField):
    """Column function: text to its quality."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = texts.to_pylist()
        parts = [field.scores(rows[start:start + 512]) for start in range(0, len(rows), 512)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score
