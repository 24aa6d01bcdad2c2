"""Similarity join on word shingles by chosen paths.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  Every distinct word sequence is embedded once as 64
minima.  In a run, a record follows each minimum that a shared random function
selects, about 1.25 of them, so records that share many minima meet in a bucket.
Runs are repeated until a linked pair has met with the target recall.  Records of
large buckets are dealt again, by several minima at once, and a bucket that is
still large is compared in tiles, so none is cut short.  In a bucket, records whose
minima say that they may be similar are joined; what hangs together over all
buckets is a group.  Each text goes to its one group, however many buckets it was
in, and is compared there by its full shingle set.  Groups of long texts are compared
in tiles too, so a task holds a bounded number of words, or two texts that are longer.

Links inside a large group are never listed.  Each task reports its linked records as
stars around their first one, and each record's number of links; a pair that
meets in several tiles counts in the first only.

Defined results: texts of fewer than five words are one shingle; documents
without words (null, empty, punctuation) have no links; copies are linked to
each other and to all that their text is linked to; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.llm.shared import numbered, release_memory, row_chunks, staged, text_bytes

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
MINIMA = 64
BUCKET_ROWS = 2000
GROUP_WORDS = 4_000_000
SPLIT_MINIMA, SPLIT_KEYS = 4, 16  # a pair at the least similarity shares none of the keys once in 4000 times

_rng = np.random.default_rng(20240229)
_ODD = lambda size: _rng.integers(0, 2**64, size, dtype=np.uint64) | np.uint64(1)
_BYTE, _FACTOR, _SHIFT = _ODD(256), _ODD(MINIMA), _rng.integers(0, 2**64, MINIMA, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPLIT = np.array([_rng.choice(MINIMA, SPLIT_MINIMA, replace=False) for _ in range(SPLIT_KEYS)])

# Word bytes: digits, letters (lower-cased) and all non-ASCII.
_LETTER = np.array([byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte > 127
                    else 0 for byte in range(256)], np.uint8)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(shingle hashes, their row offsets, rows) of consecutive groups of texts."""
    nothing, space = (pa.scalar(value, pa.large_string()) for value in ("", " "))
    # Every text ends in a space, so that words of two texts never touch.
    texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, space)
    data, offsets = text_bytes(texts)
    for start, end in row_chunks(offsets, 1 << 17):  # the arrays below take many times the text's space
        part, ends = _LETTER[data[offsets[start]:offsets[end]]], offsets[start:end + 1] - offsets[start]
        inside = np.concatenate([[False], part > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        # Rolling sums give every word's hash, whatever its place in the buffer.
        power = np.cumprod(np.full(len(part) + 1, _BASE), dtype=np.uint64)
        back = np.cumprod(np.full(len(part) + 1, _INVERSE), dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * power[:-1], dtype=np.uint64)])
        words = _mix((sums[last] - sums[first]) * back[first])
        rows = np.searchsorted(first, ends)
        count = np.diff(rows)
        padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
        shingles = np.zeros(len(words), np.uint64)
        for place in range(WORDS):
            shingles = shingles * _BASE + padded[place:place + len(words)]
        for row in np.flatnonzero((count > 0) & (count < WORDS)):
            value = np.uint64(0)
            for word in words[rows[row]:rows[row + 1]]:
                value = np.uint64((int(value) * int(_BASE) + int(word)) % 2**64)
            shingles[rows[row]] = value
        size = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
        keep = np.arange(len(words)) - np.repeat(rows[:-1], count) < np.repeat(size, count)
        yield _mix(shingles[keep]), np.concatenate([[0], np.cumsum(size)]), end - start


def _chosen(seed: np.ndarray, minima: np.ndarray, share: float) -> list[list[int]]:
    """Per row, the buckets of the minima that the random function of ``seed`` selects."""
    place = np.arange(MINIMA, dtype=np.uint64) * _BASE
    tokens = _mix(_mix(minima.astype(np.uint64) + place) ^ seed[:, None])
    picked = _mix(tokens + np.uint64(1)) < np.uint64(share * 2**63) * np.uint64(2)
    return [row[mask].view(np.int64).tolist() for row, mask in zip(tokens, picked)]


SKETCH_DDL = "struct<one:bigint,two:bigint,words:int,minima:binary,buckets:array<bigint>>"
SKETCH = pa.struct([("one", pa.int64()), ("two", pa.int64()), ("words", pa.int32()),
                    ("minima", pa.binary()), ("buckets", pa.list_(pa.int64()))])


def _sketcher():
    runs = math.ceil(-math.log(1 - RECALL))

    @F.arrow_udf(SKETCH_DDL)
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for shingles, offsets, rows in shingle_rows(texts):
            full = np.flatnonzero(np.diff(offsets))
            out += [None] * rows
            if not len(full):
                continue
            starts = offsets[full]
            place = (np.arange(len(shingles)) - np.repeat(starts, np.diff(offsets)[full])).astype(np.uint64)
            one = np.add.reduceat(_mix(shingles + place * _BASE), starts).view(np.int64)
            two = np.add.reduceat(_mix(shingles ^ _mix(place + np.uint64(7))), starts).view(np.int64)
            minima = np.empty((len(full), MINIMA), np.uint32)
            for k in range(MINIMA):
                minima[:, k] = np.minimum.reduceat(
                    ((shingles * _FACTOR[k] + _SHIFT[k]) >> np.uint64(32)).astype(np.uint32), starts)
            buckets = [[] for _ in full]
            for run in range(runs):
                seed = np.full(len(full), _mix(np.array([run + 1], np.uint64))[0])
                for own, new in zip(buckets, _chosen(seed, minima, 1 / (SIMILARITY * MINIMA))):
                    own += new
            low, words = minima.astype(np.uint8), np.diff(offsets)[full]
            base = len(out) - rows
            for k, row in enumerate(full):
                out[base + row] = {"one": one[k], "two": two[k], "words": words[k], "minima": low[k].tobytes(),
                                   "buckets": buckets[k]}
        sketches = pa.array(out, SKETCH)
        out.clear()
        release_memory()
        return sketches

    return sketch


def _splitter():
    @F.arrow_udf("array<bigint>")
    def split(minima: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(minima.to_pylist()), np.uint8).reshape(-1, MINIMA).astype(np.uint64)
        keys = np.repeat(np.arange(SPLIT_KEYS, dtype=np.uint64)[None], len(values), 0)
        for place in range(SPLIT_MINIMA):
            keys = _mix(keys * _BASE + values[:, _SPLIT[:, place]] + np.uint64(1))
        return pa.array(keys.view(np.int64).tolist(), pa.list_(pa.int64()))

    return split


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """Rows of each value of the first column, which must be sorted."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            value = row[batch.schema.names[0]]
            if value != key and rows:
                yield key, rows
                rows = []
            key = value
            rows.append(row)
    if rows:
        yield key, rows


def _components(size: int, partners: Iterator[np.ndarray]) -> np.ndarray:
    """First member of each member's connected group."""
    root = np.arange(size)
    for own, others in enumerate(partners):
        joined = np.unique(root[np.append(others, own)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _alike(minima: np.ndarray, least: float) -> np.ndarray:
    """First member of each member's group, in which neighbours have ``least`` minima in common.

    A member is only compared with those that no group has reached yet.
    """
    root, left, rest = np.arange(len(minima)), np.arange(len(minima)), minima
    while len(left):
        first, reached = left[0], [left[0]]
        left, rest = left[1:], rest[1:]
        while reached and len(left):
            near = np.count_nonzero(rest == minima[reached.pop()], axis=1) >= least
            if near.any():
                root[left[near]] = first
                reached += left[near].tolist()
                left, rest = left[~near], rest[~near]
    return root


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records in a bucket whose minima say that they may be similar, as stars around the first."""
    least = MINIMA * SIMILARITY - 4 * math.sqrt(MINIMA * SIMILARITY * (1 - SIMILARITY))
    for _, rows in _groups(batches):
        rows = sorted({row["record"]: row["minima"] for row in rows}.items())
        if len(rows) > 1:
            records = np.array([record for record, _ in rows])
            root = _alike(np.frombuffer(b"".join(m for _, m in rows), np.uint8).reshape(-1, MINIMA), least)
            joined = root != np.arange(len(rows))
            if joined.any():
                yield pa.RecordBatch.from_arrays([pa.array(records[joined]), pa.array(records[root[joined]])],
                                                 ["record", "root"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarities inside each group: one star per linked group, and link counts."""
    names = ["record", "root", "links"]
    for cell, rows in _groups(batches):
        rows.sort(key=lambda row: row["record"])
        sets = []
        for shingles, offsets, count in shingle_rows(pa.array([row["text"] for row in rows], pa.large_string())):
            sets += [np.unique(shingles[offsets[k]:offsets[k + 1]]) for k in range(count)]
        sizes = np.array([len(own) for own in sets])
        owner = np.repeat(np.arange(len(rows)), sizes)
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(token, kind="stable")
        holders, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
        weight = np.array([row["copies"] for row in rows])
        # Pairs that also meet in an earlier group are counted there.
        earlier: dict[int, np.ndarray] = {}
        for k, row in enumerate(rows):
            for other in row["cells"]:
                if other < cell:
                    earlier.setdefault(other, np.zeros(len(rows), bool))[k] = True
        at = np.concatenate([[0], np.cumsum(sizes)])
        links = np.zeros(len(rows), np.int64)

        def partners() -> Iterator[np.ndarray]:
            for k, row in enumerate(rows):
                own = token[at[k]:at[k + 1]]
                length = begin[own + 1] - begin[own]
                spot = np.arange(length.sum()) + np.repeat(begin[own] - np.cumsum(length) + length, length)
                both = np.bincount(holders[spot], minlength=len(rows))
                linked = both >= SIMILARITY * (sizes + sizes[k] - both) - 1e-9
                linked[k] = False
                counted = linked.copy()
                for other in row["cells"]:
                    if other < cell:
                        counted &= ~earlier[other]
                links[k] = weight[counted].sum()
                yield np.flatnonzero(linked)

        root = _components(len(rows), partners())
        records = np.array([row["record"] for row in rows])
        yield pa.RecordBatch.from_arrays([pa.array(records), pa.array(records[root]), pa.array(links)], names)
    release_memory()


def _large(rows: DataFrame) -> DataFrame:
    """(bucket, size) of the buckets with over ``BUCKET_ROWS`` rows: few, as each stands for so many."""
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > BUCKET_ROWS)
    return staged(sizes, "large-buckets")


def _buckets(records: DataFrame) -> DataFrame:
    """(bucket, record, minima) rows in which no bucket holds many more than ``BUCKET_ROWS`` rows."""
    rows = records.select(F.explode("buckets").alias("bucket"), "record", "minima")
    large = _large(rows)
    if large.isEmpty():
        return rows
    done = rows.join(F.broadcast(large), "bucket", "left_anti")
    # A record is dealt again once, not for each of its large buckets: near copies share nearly all of them.
    again = rows.join(F.broadcast(large), "bucket", "left_semi").select("record", "minima").distinct()
    rows = staged(again, "split-records").select(F.explode(_splitter()("minima")).alias("bucket"), "record", "minima")
    large = _large(rows.select("bucket"))
    done = done.unionByName(rows.join(F.broadcast(large), "bucket", "left_anti"))
    # Near copies that share nearly everything: every two blocks meet in one tile.
    rows = rows.join(F.broadcast(large), "bucket")
    blocks = F.ceil(F.col("size") * 3 / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("record"), blocks).cast("int")
    tile = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.xxhash64(
        F.col("bucket"), F.least(own, other), F.greatest(own, other)))
    return done.unionByName(rows.select(F.explode(tile).alias("bucket"), "record", "minima"))


def _bounded(cells: DataFrame) -> DataFrame:
    """(cell, record, copies) of ``cells``, with those of over ``GROUP_WORDS`` words dealt anew.

    Their records form blocks of half that many words, and every two blocks meet in a cell of their own.
    """
    sizes = cells.groupBy("cell").agg(F.sum("words").alias("total")).where(F.col("total") > GROUP_WORDS)
    large = staged(sizes, "long-cells").hint("merge")
    columns = ["cell", "record", "copies"]
    if large.isEmpty():
        return cells.select(columns)
    # Blocks are cut from slices, so that no task orders the whole of a very large cell.
    slices = F.ceil(F.col("total") / (100 * GROUP_WORDS))
    rows = cells.join(large, "cell").withColumn("slice", F.pmod(F.xxhash64("record"), slices))
    before = F.sum("words").over(Window.partitionBy("cell", "slice").orderBy("record")) - F.col("words")
    block = F.struct("slice", F.floor(before / (GROUP_WORDS / 2)).alias("part")).alias("block")
    rows = staged(rows.select(*columns, block), "blocks")
    rows = rows.join(rows.groupBy("cell").agg(F.collect_set("block").alias("blocks")).hint("merge"), "cell")
    others = F.filter("blocks", lambda k: (k != F.col("block")) | (F.size("blocks") == 1))
    tiles = F.transform(others, lambda k: F.xxhash64("cell", F.least("block", k), F.greatest("block", k)))
    tiled = rows.select(F.explode(tiles).alias("cell"), "record", "copies")
    return cells.join(large, "cell", "left_anti").select(columns).unionByName(tiled)


def connected(links: DataFrame) -> DataFrame:
    """(record, class) of all records in ``links`` (record, root); class is the smallest record."""
    edges = staged(links.where("record != root").select(
        F.greatest("record", "root").alias("high"), F.least("record", "root").alias("low")).distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        far = both.where("other > node").join(least.hint("merge"), "node").select(
            F.col("other").alias("high"), F.col("m").alias("low")).distinct()
        near = far.groupBy("high").agg(F.min("low").alias("m"))
        joined = far.join(near.hint("merge"), "high")
        edges = staged(joined.select("high", F.col("m").alias("low")).unionByName(
            joined.where("low != m").select(F.col("low").alias("high"), F.col("m").alias("low"))).distinct(), "links")
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("record"), F.col("low").alias("class")).unionByName(
        edges.select(F.col("low").alias("record"), F.col("low").alias("class")).distinct())


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its class, its links to other documents, and whether it is the one to keep.

    ``class_id`` is the smallest document id of the class.  ``row`` numbers the
    rows of ``docs``, which is read twice and must keep its order, as a written table does.
    """
    rows = numbered(docs, F.col(id_col).alias("doc_id"), F.col(text_col).cast(StringType()).alias("text"))
    sketches = staged(rows.select("row", "doc_id", _sketcher()("text").alias("s")).select("row", "doc_id", "s.*"),
                      "sketches")
    same = ["one", "two"]
    records = staged(sketches.where("one is not null").groupBy(*same).agg(
        F.min("row").alias("record"), F.count("*").alias("copies"), F.first("words").alias("words"),
        F.first("minima").alias("minima"), F.first("buckets").alias("buckets")), "records")
    alike = _buckets(records).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _candidates, "record bigint, root bigint")
    cells = connected(alike).withColumnRenamed("class", "cell")
    cells = staged(cells.join(records.select("record", "copies", "words").hint("merge"), "record"), "cells")
    members = _bounded(cells).groupBy("record").agg(
        F.first("copies").alias("copies"), F.sort_array(F.collect_list("cell")).alias("cells"))
    texts = members.hint("merge").join(rows.select(F.col("row").alias("record"), "text"), "record")
    found = staged(texts.select(F.explode("cells").alias("cell"), "record", "copies", "cells", "text")
                   .repartition("cell").sortWithinPartitions("cell")
                   .mapInArrow(_verified, "record bigint, root bigint, links bigint"), "verified")
    classes = connected(found)
    links = found.groupBy("record").agg(F.sum("links").alias("links"))
    records = records.select(*same, "record", "copies").join(classes, "record", "left").join(links, "record", "left")
    named = staged(sketches.select("row", "doc_id", *same).join(records, same, "left").select(
        "row", "doc_id", F.coalesce("class", "record", "row").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first")
    # Written first, so that Spark can split a class that holds much of the corpus.
    sizes = staged(named.groupBy("class").agg(first, F.count("*").alias("class_size")), "class-sizes")
    return named.join(sizes, "class").select(
        "row", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links",
        (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class."""
    dropped = near_copy_classes(docs, id_col, text_col).where("not kept").select("row")
    return numbered(docs, F.struct("*").alias("doc")).join(dropped, "row", "left_anti").select("doc.*")
