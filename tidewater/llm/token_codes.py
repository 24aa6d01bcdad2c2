"""Token files with random access: directly addressable codes.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id; a bitmap tells which ids continue, and only those have a chunk in the
next level.  A directory of ranks (set bits before each block of the bitmap)
finds an id's place in the next level, so any token is read from a few bytes
without decoding its neighbours.

A token file is a Parquet table, one row per segment.  A segment holds whole
documents in ascending id order, about ``SEGMENT_TOKENS`` ids of them, so its
size does not grow with the corpus.

Defined results: a null text is an empty one, and has only the end id; rows that
share a document id are all kept, ordered by text; an empty table gives an
empty file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tokenizing import encoder

SEGMENT_TOKENS = 1 << 20
BLOCK_BITS = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL))])
SEGMENT_DDL = ("part int, segment int, first bigint, n_tokens bigint, doc_ids array<bigint>, "
               "doc_ends array<bigint>, levels array<struct<chunks:binary,more:binary,ranks:binary>>")


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Chunk levels of unsigned ids, lowest chunk first."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype="<u4") if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(blocks)]).astype("<u4")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(),
                       "more": bits.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    higher = np.zeros(0, np.uint32)
    for level in reversed(levels):
        ids = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if len(higher):
            bits = np.frombuffer(level["more"], np.uint8)
            more = np.unpackbits(bits, count=len(ids), bitorder="little").view(bool)
            ids[more] |= higher << 8
        higher = ids
    return higher


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id, read from a few bytes of each level."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["chunks"][place] << (8 * depth)
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // BLOCK_BITS
        before = level["more"][block * BLOCK_BITS // 8:place // 8]
        tail = level["more"][place >> 3] & ((1 << (place & 7)) - 1)
        rank = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        place = rank + int.from_bytes(before, "little").bit_count() + tail.bit_count()
    return token


def _segments(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(path), TaskContext.get().partitionId()
        docs, ends, parts, size, first, number = [], [], [], 0, 0, 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "segment": number, "first": first, "n_tokens": size, "doc_ids": docs,
                   "doc_ends": ends, "levels": to_levels(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], SEGMENT)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), coder.stream(batch.column(1))):
                parts += [ids, np.array([end_id], np.uint32)]
                size += len(parts[-2]) + 1
                docs.append(doc)
                ends.append(size)
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    first, number = first + size, number + 1
                    docs, ends, parts, size = [], [], [], 0
        coder.trim()
        if docs:
            yield segment()

    return run


def write_token_file(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text", end_id: int = 0) -> None:
    """Encode whole texts in ascending id order, each followed by ``end_id``."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_segments(tokenizer, end_id), SEGMENT_DDL).write.option(
        "compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The segments, each with ``start``: the number of ids in the file before it."""
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per written part: an ordered running total over few rows.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, ends = from_levels(row["levels"]).astype("<u4"), row["doc_ends"]
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()),
                pa.array([row["start"] + start for start in starts], pa.int64()),
                pa.array([end - start for start, end in zip(starts, ends)], pa.int64()),
                pa.array([zlib.crc32(ids[start:end]) for start, end in zip(starts, ends)], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the file: its place, length and checksum of its ids."""
    rows = read_token_file(spark, path).select("start", "doc_ids", "doc_ends", "levels")
    return rows.mapInArrow(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
