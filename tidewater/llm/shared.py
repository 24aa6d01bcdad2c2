"""Helpers the corpus operators share: text bytes, row ids, staged tables, folds."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir

CHUNK_BYTES = 4 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each (a longer row stands alone)."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(rows, max(end, start + 1))
        yield start, end
        start = end


def release_memory() -> None:
    """Give what this process has freed back to the system.

    Python workers live on between tasks, beside each other and the executor's JVM, and
    would otherwise keep the most that any of their tasks ever needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs only its own running tasks.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of every row, and ``row``: its number in reading order.

    Spark cuts files into splits by the cores it has at that moment, so a table
    read again after an executor was lost could be numbered otherwise.  The
    session therefore keeps the number of splits it first aims for.
    """
    spark, setting = docs.sparkSession, "spark.sql.files.minPartitionNum"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, spark.sparkContext.defaultParallelism)
    return docs.select(F.monotonically_increasing_id().alias("row"), *columns)


def fold(row_id: Column, folds: int = 5) -> Column:
    """Stable fold number of a row: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(row_id.cast("string"), F.lit(""))) % folds


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder; the path may be of any store Spark reads.

    Texts can be long, so the session sends them to Python in batches bounded by bytes,
    not only by rows, unless it has a bound of its own.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, CHUNK_BYTES)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, object]]:
    """About ``rows`` (text, label) pairs to learn from, in equal parts for each label value.

    The labels (doc_id, ``label``) are drawn by a hash of the document id, so the
    same rows come back at every run; only the drawn ones, which are bounded,
    are sent to the documents.  Null texts, ids and labels are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).alias(label))
    sizes = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), rows / len(sizes) / size).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    drawn = F.broadcast(known.where(draw < share))
    texts = docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id")
    return sorted((row[0], row[1]) for row in texts.select("text", label).collect())


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


class Adam:
    """Gradient steps with per-parameter rates."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.count = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.count += 1
        for p, g, m, v in zip(self.parameters, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= self.rate * (m / (1 - 0.9**self.count)) / (np.sqrt(v / (1 - 0.99**self.count)) + 1e-8)
