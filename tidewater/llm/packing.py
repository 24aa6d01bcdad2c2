"""Packs documents into training sequences of fixed capacity.

Texts become token pieces; only documents longer than a sequence are cut.  What
fits with what depends on lengths alone, so the plan is made from the number of
pieces of each length: at most ``capacity`` numbers, whatever the corpus size.
Pieces above a third of the capacity go at most two to a sequence: from the
longest down, each is matched with the longest partner that still fits.
Smaller ones then go, longest first, where they leave the least room.  Spark
numbers the pieces of each length and looks their places up in the plan.

Defined results: a null text is an empty one and has only the end id; repeated
rows are packed as often as they occur; an empty table gives no pieces.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.tokenizing import encoder

CAPACITY = 2048

PLAN_DDL = ("length int, first_rank bigint, end_rank bigint, first_sequence bigint, "
            "per_sequence bigint, at bigint")


class _Gaps:
    """Ranges of sequence numbers by the room left in them."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.rooms: list[int] = []
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self.ranges:
                bisect.insort(self.rooms, room)
                self.ranges[room] = []
            self.ranges[room].append((first, count))

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out the range with the least room that still holds ``length``."""
        place = bisect.bisect_left(self.rooms, length)
        if place == len(self.rooms):
            return None
        room = self.rooms[place]
        first, count = self.ranges[room].pop()
        if not self.ranges[room]:
            del self.ranges[room], self.rooms[place]
        return room, first, count


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` pieces of each length, as rows of ``PLAN_DDL``.

    Pieces ``first_rank`` to ``end_rank`` of a length fill the sequences from
    ``first_sequence`` on, ``per_sequence`` in each, the first one at token ``at``.
    """
    left, taken = dict(counts), dict.fromkeys(counts, 0)
    gaps, plan = _Gaps(capacity), []

    def place(length: int, pieces: int, sequence: int, each: int, at: int) -> None:
        plan.append((length, taken[length], taken[length] + pieces, sequence, each, at))
        taken[length] += pieces
        left[length] -= pieces

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        partner = bisect.bisect_right(large, capacity - length) - 1
        while partner >= 0 and left[large[partner]] < 1 + (large[partner] == length):
            if not left[large[partner]]:
                del large[partner]
            partner -= 1
        if partner < 0:
            count, room = left[length], capacity - length
            first = gaps.new(count)
            place(length, count, first, 1, 0)
        elif large[partner] == length:
            count, room = left[length] // 2, capacity - 2 * length
            first = gaps.new(count)
            place(length, 2 * count, first, 2, 0)
        else:
            other = large[partner]
            count, room = min(left[length], left[other]), capacity - length - other
            first = gaps.new(count)
            place(length, count, first, 1, 0)
            place(other, count, first, 1, length)
        gaps.put(room, first, count)

    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            found = gaps.tightest(length)
            if found is None:
                count = max(1, left[length] // (capacity // length))
                found = capacity, gaps.new(count), count
            room, first, count = found
            each = min(room // length, left[length])
            used = min(count, left[length] // each)
            place(length, used * each, first, each, capacity - room)
            gaps.put(room - each * length, first, used)
            gaps.put(room, first + used, count - used)
    return plan


def _pieces(path: str, capacity: int, end_id: int, keep_ids: bool):
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        for batch in batches:
            rows, kept = [], []
            for doc, ids in zip(batch.column(0).to_pylist(), coder.stream(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part)))
                    if keep_ids:
                        kept.append(part.astype(np.int64))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(kept, pa.list_(pa.int64()))] * keep_ids, names)
        coder.trim()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row per piece: where it comes from, and its sequence and offset there.

    ``keep_ids`` adds the piece's token ids, for ``packed_sequences``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = staged(rows.mapInArrow(
        _pieces(tokenizer, capacity, end_id, keep_ids),
        "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"
        + ", ids array<bigint>" * keep_ids), "pieces")
    # Pieces of one length may be most of the corpus: number them in salted groups.
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = staged(salted.groupBy("length", "salt").count(), "piece-lengths")
    counts = {row[0]: row[1] for row in sizes.groupBy("length").agg(F.sum("count")).collect()}
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")).hint("merge")
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = salted.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("place") + F.col("before"))
    # The plan has a few rows for each possible length, so its size is bounded.
    plan = F.broadcast(spark.createDataFrame(plan_sequences(counts, capacity), PLAN_DDL)
                       .withColumnRenamed("length", "planned"))
    fits = ((F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("end_rank")))
    step = F.col("rank") - F.col("first_rank")
    return ranked.join(plan, fits).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
        (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("at") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
        *["ids"] * keep_ids)


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    rows = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return rows.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("ids"))
