"""Embedding vectors as integers, so that distances and products are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Larger components would give distances and products that don't fit 64 bits.
LARGEST = float(1 << 17)


def coded(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, list[bytes]]:
    """Rows that hold a usable vector, and floor(1024 * x) of their components as packed 32-bit integers."""
    vectors = vectors.cast(pa.large_list(pa.float64()))
    offsets = vectors.offsets.to_numpy()
    start, end = int(offsets[0]), int(offsets[-1])
    # A null component becomes not-a-number here.
    values = vectors.values.slice(start, end - start).to_numpy(zero_copy_only=False)
    unusable = ~(np.abs(values) < LARGEST)
    before = np.concatenate([[0], np.cumsum(unusable)])
    offsets = offsets - start
    usable = (before[offsets[1:]] == before[offsets[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False)
    if size is not None:
        usable &= np.diff(offsets) == size
    codes = np.floor(np.where(unusable, 0, values) * SCALE).astype("<i4")
    rows = np.flatnonzero(usable)
    return rows, [codes[offsets[row]:offsets[row + 1]].tobytes() for row in rows]


def integer_vectors(table: DataFrame, id_col: str, vector_col: str, size: int | None = None) -> DataFrame:
    """(vec_id, codes) of every row with a usable vector, of ``size`` components if given.

    Null vectors, and those with a component that is null, not finite or 131,072
    or more in size, have no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, codes = coded(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(codes, pa.binary())],
                                             ["vec_id", "codes"])

    chosen = table.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"))
    return chosen.where("vec_id is not null").mapInArrow(run, "vec_id bigint, codes binary")


def matrix(codes: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` components for each packed vector; short ones are filled up with zeros."""
    packed = codes.to_pylist()
    if all(len(row) == 4 * width for row in packed):
        return np.frombuffer(b"".join(packed), "<i4").reshape(len(packed), width)
    found = np.zeros((len(packed), width), "<i4")
    for row, part in zip(found, packed):
        part = np.frombuffer(part, "<i4")[:width]
        row[:len(part)] = part
    return found
