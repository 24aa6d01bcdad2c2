"""Benchmark decontamination with a generalised suffix automaton.

The words of all test items go into one automaton.  Documents stream through
it word by word; at every word the automaton knows the longest stretch of item
words that ends there.  A stretch of ``window`` words (or a whole item, if it
has fewer) marks its words as hit.  ``remove_passages`` then cuts hit spans, or
drops documents of which too large a share is hit.

Defined results: a null or empty text has no words and no hits; repeated items
count once by id; an item without words is ignored; an empty item table leaves
every document clean.  New columns replace columns of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.shared import release_memory, staged, text_bytes

WINDOW = 10
# Items are read in blocks of this many words, one automaton and one pass each,
# so that what is sent to the executors is bounded however many items there are.
BLOCK_WORDS = 500_000

# Bytes that are part of a word: digits, letters (lower-cased) and all non-ASCII.
_FOLDED = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A
    else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80
    else 0x20
    for byte in range(256))

HITS_TYPE = "struct<n_words:bigint,spans:array<bigint>,items:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_FOLDED).split()


class PassageAutomaton:
    """Suffix automaton of many word sequences, with the items behind each passage."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.words: set[bytes] = set()
        # The shortest stretch that can hold a hit.
        self.shortest = min((min(len(words), window) for _, words in items if words), default=0)
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            self.words.update(words)
        self.window_items: dict[int, set[str]] = {}
        self.whole_items: dict[int, set[str]] = {}
        for item, words in items:
            state = 0
            for position, word in enumerate(words, 1):
                state = self.step[state][word]
                if position >= window:
                    self.window_items.setdefault(self.window_state(state), set()).add(item)
            if 0 < len(words) < window:
                self.whole_items.setdefault(state, set()).add(item)

    def _new_state(self, length: int, link: int, step: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, parent: int, word: bytes, state: int) -> int:
        """Copy ``state`` for the shorter passages that ``parent`` leads to."""
        copy = self._new_state(self.length[parent] + 1, self.link[state], dict(self.step[state]))
        self.link[state] = copy
        while parent >= 0 and self.step[parent].get(word) == state:
            self.step[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            exact = self.length[known] == self.length[last] + 1
            return known if exact else self._split(last, word, known)
        state = self._new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def window_state(self, state: int) -> int:
        """The state that holds the last ``window`` words of ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _stream(self, words: list[bytes], first: int, found: set[str]) -> Iterator[tuple[int, int]]:
        """Hit spans in a stretch of item words that begins at word ``first``."""
        state = matched = 0
        for position, word in enumerate(words, first + 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.step[state]:
                state, matched = self.step[state][word], matched + 1
            if matched >= self.window:
                found |= self.window_items[self.window_state(state)]
                yield position - self.window, position
            if self.whole_items:
                above = state
                while above > 0:
                    size = self.length[above]
                    if size <= matched and above in self.whole_items:
                        found |= self.whole_items[above]
                        yield position - size, position
                    above = self.link[above]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans [start, end) of hit words, and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.shortest:
            return spans, found
        known = bytes(map(self.words.__contains__, words))
        run = b"\x01" * self.shortest
        start = known.find(run)
        while start >= 0:
            end = known.find(b"\x00", start)
            end = len(known) if end < 0 else end
            spans += self._stream(words[start:end], start, found)
            start = known.find(run, end)
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list]:
    block, size = [], 0
    for item, text in items.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if words := words_of(text):
            block.append((item or "", words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _folded_rows(texts: pa.Array) -> Iterator[list[bytes]]:
    data, offsets = text_bytes(texts)
    folded = data.tobytes().translate(_FOLDED)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield folded[start:end].split()


def _search(shared: Broadcast):
    """Function of (text, hits of earlier item blocks) that gives all hits so far."""
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(HITS_TYPE)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for words, old in zip(_folded_rows(texts), earlier.to_pylist()):
            spans, found = shared.value.hits(words)
            if old:
                spans = merged(spans + list(zip(old["spans"][::2], old["spans"][1::2])))
                found = found | set(old["items"])
            rows.append({"n_words": len(words), "spans": [x for span in spans for x in span],
                         "items": sorted(found)})
        hits = pa.array(rows, kind)
        rows.clear()
        release_memory()
        return hits

    return search


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW) -> DataFrame:
    """Add ``passages``: word count, hit spans (flat start, end word numbers), item ids."""
    context = docs.sparkSession.sparkContext
    earlier = F.lit(None).cast(HITS_TYPE)
    for number, block in enumerate(_item_blocks(items, item_col, item_text_col)):
        if number:  # one automaton in an executor's memory at a time
            docs, earlier = staged(docs, "passages"), F.col("passages")
        search = _search(context.broadcast(PassageAutomaton(block, window)))
        docs = docs.withColumn("passages", search(F.col(text_col), earlier))
    return docs


def hit_words() -> Column:
    """Number of hit words in ``passages``."""
    spans = F.col("passages.spans")
    signed = F.transform(spans, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def contamination_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, and which items it quotes.

    ``items_sha256`` is the SHA-256 of the comma-joined, text-sorted item ids.
    """
    rows = find_passages(docs.select(id_col, text_col), items, text_col, window=window)
    found = F.col("passages.items")
    return rows.select(
        id_col, F.col("passages.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size(found).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (F.size("passages.spans") > 0).alias("contaminated"))


def cut_words(text: str, spans: list[int]) -> str:
    """The text without the words of the given spans (flat start, end word numbers).

    What stands between two cut words goes with them; the rest stays byte for byte.
    """
    data = text.encode("utf-8", "replace")
    places = [match.span() for match in re.finditer(rb"[^ ]+", data.translate(_FOLDED))]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([cut_words(text, cuts) if cuts else text
                     for text, cuts in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text",
                    window: int = WINDOW, max_share: float = 0.5) -> DataFrame:
    """Cut item passages out of the texts; drop documents hit in over ``max_share`` of words.

    Clean documents, empty and null texts come out unchanged.  Columns keep their
    order; a column ``n_chars`` follows the new text where the text was cut.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    found = find_passages(whole, items, window=window)
    hit = F.size("passages.spans") > 0
    kept = found.where(hit_words() <= F.lit(max_share) * F.col("passages.n_words"))
    kept = kept.withColumn("text", F.when(hit, _cut("text", "passages.spans")).otherwise(F.col("text")))
    columns = []
    for name in docs.columns:
        column = F.col("doc").getField(name)
        if name == text_col:
            column = F.col("text")
        elif name == "n_chars":
            column = F.when(hit, F.length("text")).otherwise(column).cast(docs.schema[name].dataType)
        columns.append(column.alias(name))
    return kept.select(*columns)
