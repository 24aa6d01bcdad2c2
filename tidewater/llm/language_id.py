"""Language identification with a convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters two, three and four bytes wide slide
over a window; the largest response of each goes to a softmax over the
languages.  A text's languages are weighed by all of its windows.  On bytes, a
filter is a table look-up, so nothing is multiplied while scoring.

Defined results: a text that is null or has no letter is ``und`` with score 0; the
languages are those of the examples, and without examples all are ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import Adam, labelled_texts, row_chunks, text_bytes

SAMPLE_ROWS = 3000  # labelled texts to learn from
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 12

# Letters lower-cased; any other ASCII byte is a space.
_BYTES = np.array([byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte > 127 else 32
                   for byte in range(256)], np.uint8)


class ByteNetwork:
    """``tables[w][place, byte]`` holds the filter values of a byte at a place of width w."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(11)
        self.languages = languages
        self.tables = [rng.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    @classmethod
    def fit(cls, rows: list[tuple[str, str]]) -> ByteNetwork:
        """Learn from (text, language) pairs, one window of each text at a time."""
        network = cls(sorted({language for _, language in rows}))
        if not rows:
            return network
        rng = np.random.default_rng(5)
        texts = [_BYTES[np.frombuffer((text or " ").encode() or b" ", np.uint8)] for text, _ in rows]
        label = np.array([network.languages.index(language) for _, language in rows])
        adam = Adam([*network.tables, network.out, network.bias], 0.01)
        for _ in range(16):
            for group in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 50)):
                windows = np.full((len(group), WINDOW), 32, np.uint8)
                for row, k in enumerate(group):
                    start = rng.integers(0, max(1, len(texts[k]) - WINDOW + 1))
                    # Short windows among the examples, as short texts need them.
                    part = texts[k][start:start + rng.choice([24, 80, WINDOW, WINDOW])]
                    windows[row, :len(part)] = part
                network._learn(adam, windows, label[group])
        return network

    def _learn(self, adam: Adam, windows: np.ndarray, label: np.ndarray) -> None:
        rows, spots, pooled = np.arange(len(windows))[:, None], [], []
        for table in self.tables:
            width = len(table)
            response = sum(table[place][windows[:, place:WINDOW - width + 1 + place]] for place in range(width))
            spots.append(response.argmax(1))
            pooled.append(response.max(1))
        hidden = np.hstack(pooled)
        chance = self._softmax(hidden @ self.out + self.bias)
        chance[np.arange(len(label)), label] -= 1
        chance /= len(label)
        back, gradients = chance @ self.out.T, []
        for number, (table, spot) in enumerate(zip(self.tables, spots)):
            gradient, part = np.zeros_like(table), back[:, number * FILTERS:(number + 1) * FILTERS]
            for place in range(len(table)):
                np.add.at(gradient[place], (windows[rows, spot + place], np.arange(FILTERS)), part)
            gradients.append(gradient)
        adam.step([*gradients, hidden.T @ chance + 1e-4 * self.out, chance.sum(0)])

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        raised = np.exp(logits - logits.max(1, keepdims=True))
        return raised / raised.sum(1, keepdims=True)

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row of ``data``, the chance of each language over all its windows."""
        size = np.diff(offsets)
        windows = np.maximum(1, -(-size // WINDOW))
        first = np.concatenate([[0], np.cumsum(windows)])
        padded = np.full(first[-1] * WINDOW + max(WIDTHS), 32, np.uint8)
        padded[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], size)] = _BYTES[data]
        logits = np.empty((first[-1], len(self.languages)), np.float32)
        for start in range(0, first[-1], 512):  # a bounded number of responses in memory
            count = min(512, first[-1] - start)
            part = padded[start * WINDOW:(start + count) * WINDOW + max(WIDTHS)]
            pooled = []
            for table in self.tables:
                response = table[0][part[:count * WINDOW]]
                for place in range(1, len(table)):
                    response += table[place][part[place:place + count * WINDOW]]
                # Windows are apart: their last places would look into the next one.
                pooled.append(response.reshape(count, WINDOW, FILTERS)[:, :WINDOW - len(table) + 1].max(1))
            logits[start:start + count] = np.hstack(pooled) @ self.out + self.bias
        evidence = np.log(self._softmax(logits) + 1e-6)
        return self._softmax(np.add.reduceat(evidence, first[:-1]))


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Learn from a bounded sample of the documents (doc_id, text, lang) that have a language."""
    return ByteNetwork.fit(labelled_texts(docs, docs.select("doc_id", "lang"), "lang", rows))


def language(network: ByteNetwork):
    """Column function: text to language and score."""
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        out = []
        for start, end in row_chunks(offsets):
            part = network.chances(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
            out += [{"language": network.languages[k], "score": float(row[k])} for k, row in zip(part.argmax(1), part)]
        return pa.array(out, kind)

    return predict


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (replacing columns of these names)."""
    if not network.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("lang_pred", language(network)("text"))
    return found.withColumns({
        "score": F.when(lettered, F.col("lang_pred.score")).otherwise(0.0),
        "lang_pred": F.when(lettered, F.col("lang_pred.language")).otherwise("und")})
