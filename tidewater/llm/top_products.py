"""Exact search for the vectors with the highest inner products, by buckets of similar length.

Spark sorts all vectors by length, so that each stretch of rows is a bucket.  Queries
come in blocks of bounded size, and each task passes its buckets along every block,
longest vectors first.  A query's lowest score so far, divided by its own and the
bucket's length, is the cosine that a vector of the bucket must reach:

* above 1, no vector of the bucket can count;
* close to 1, few directions remain: those whose coordinate, where the query's
  is largest, lies in a narrow range (coordinate pruning);
* otherwise all vectors of the bucket that are long enough remain (length pruning).

The products of what remains are taken exactly.  Each task returns its best rows per
query, and Spark picks the best of these.

Defined results: null vectors, and those with null, non-finite or very large components,
take no part; shorter vectors count as filled up with zeros; a vector of zeros scores 0;
equal scores are ordered by id; an id with several rows asks once, with the row whose
packed vector is smallest, and none of its rows answers itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.vectors import integer_vectors, matrix

QUERY_BYTES = 8 << 20  # of the queries sent to all tasks at once
GROUP = 512  # queries that meet a bucket at once
BUCKET = 4096  # vectors in a bucket, at most
SHORTEST = 0.9  # of a bucket's longest vector
NARROW = 0.97  # cosine from which a coordinate tells vectors apart
SLACK = 1e-9
LOWEST = np.iinfo(np.int64).min
NOBODY = np.iinfo(np.int64).max


def products(left: np.ndarray, right: np.ndarray, longest: float) -> np.ndarray:
    """Exact products of all pairs of rows; none is above ``longest`` in size, nor is any partial sum."""
    if longest < 1 << 23:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if longest < 1 << 52:
        return left.astype(float) @ right.astype(float).T
    return left.astype(np.int64) @ right.astype(np.int64).T


class Best:
    """The ``k`` best (score, id) of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), LOWEST)
        self.ids = np.full((queries, k), NOBODY)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in candidates, given query by query in any order."""
        if not len(query):
            return
        changed, place = np.unique(query, return_inverse=True)
        owner = np.concatenate([np.repeat(np.arange(len(changed)), self.k), place])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, -np.maximum(scores, -NOBODY), owner))
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        order = order[rank < self.k]
        self.ids[changed] = ids[order].reshape(-1, self.k)
        self.scores[changed] = scores[order].reshape(-1, self.k)


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.vectors, self.lengths = ids, vectors, lengths
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near(self, axis: int, low: float, high: float) -> np.ndarray:
        """Rows whose direction has its ``axis`` coordinate in a range."""
        if axis not in self.sorted:
            part = self.vectors[:, axis] / np.maximum(self.lengths, 1)
            order = np.argsort(part)
            self.sorted[axis] = order, part[order]
        order, part = self.sorted[axis]
        return order[np.searchsorted(part, low - SLACK):np.searchsorted(part, high + SLACK, side="right")]


def buckets(ids: np.ndarray, vectors: np.ndarray) -> Iterator[Bucket]:
    """Cut rows into buckets by length; the first one is small, since it only sets the scores to beat."""
    lengths = np.sqrt(np.square(vectors.astype(float)).sum(axis=1))
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    start, most = 0, BUCKET // 16
    while start < len(ids):
        end = min(start + most, int(np.searchsorted(-lengths, -SHORTEST * lengths[start], side="right")))
        yield Bucket(ids[start:end], vectors[start:end], lengths[start:end])
        start, most = end, BUCKET


def search(bucket: Bucket, ids: np.ndarray, queries: np.ndarray, lengths: np.ndarray, best: Best, start: int) -> None:
    """Let a bucket compete for the queries from ``start`` on in ``best``."""
    rows = np.arange(start, start + len(ids))
    lowest = best.scores[rows, -1].astype(float)
    needed = np.full(len(ids), -np.inf)
    known = lowest > float(LOWEST)
    # The least length that reaches the lowest score, and with it the cosine at the longest vector.
    needed[known] = lowest[known] / np.maximum(lengths[known], SLACK) * (1 - np.sign(lowest[known]) * SLACK)
    cosine = needed / max(bucket.lengths[0], SLACK)
    narrow = np.flatnonzero((cosine >= NARROW) & (cosine <= 1))
    wide = np.flatnonzero(cosine < NARROW).tolist()
    for row in narrow:
        unit = queries[row] / lengths[row]
        axis = int(np.argmax(np.abs(unit)))
        # Both angles are measured from the axis; the second is the widest allowed between query and vector.
        angle, swing = np.arccos(np.clip(unit[axis], -1, 1)), np.arccos(cosine[row]) + 1e-6
        found = bucket.near(axis, np.cos(min(np.pi, angle + swing)), np.cos(max(0.0, angle - swing)))
        if 8 * len(found) > len(bucket.ids):  # the coordinate tells too little
            wide.append(row)
            continue
        scores = bucket.vectors[found].astype(np.int64) @ queries[row].astype(np.int64)
        keep = (scores >= lowest[row]) & (bucket.ids[found] != ids[row])
        best.add(np.full(int(keep.sum()), rows[row]), bucket.ids[found][keep], scores[keep])
    if wide:
        wide = np.array(wide)
        enough = int(np.searchsorted(-bucket.lengths, -needed[wide].min(), side="right"))
        scores = products(queries[wide], bucket.vectors[:enough], lengths[wide].max() * bucket.lengths[0])
        last = best.scores[rows[wide], -1][:, None].astype(scores.dtype)
        beaten = best.ids[rows[wide], -1][:, None]
        keep = scores > last
        level = scores == last
        if level.any():
            keep |= level & (bucket.ids[:enough] < beaten)
        query, found = np.nonzero(keep)
        other = bucket.ids[found] != ids[wide[query]]
        query, found = query[other], found[other]
        best.add(rows[wide[query]], bucket.ids[found], scores[query, found].astype(np.int64))


def _best_rows(ids: np.ndarray, queries: np.ndarray, k: int):
    lengths = np.sqrt(np.square(queries.astype(float)).sum(axis=1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            for bucket in buckets(batch.column(0).to_numpy(), matrix(batch.column(1), queries.shape[1])):
                for start in range(0, len(ids), GROUP):
                    part = slice(start, start + GROUP)
                    search(bucket, ids[part], queries[part], lengths[part], best, start)
        for start in range(0, len(ids), GROUP):
            query, place = np.nonzero(best.ids[start:start + GROUP] != NOBODY)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[start + query]), pa.array(best.ids[start + query, place]),
                 pa.array(best.scores[start + query, place])], ["query_id", "vec_id", "score"])

    return run


def top_products(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row, ranked from 1.

    ``is_query`` is a condition on ``vec_id``.
    """
    spark = table.sparkSession
    vectors = integer_vectors(table, id_col, vector_col)
    length = F.aggregate(F.transform(F.col(vector_col), lambda x: x.cast("double") * x), F.lit(0.0), lambda a, x: a + x)
    by_length = table.orderBy(F.desc_nulls_last(length), id_col)
    rows = staged(integer_vectors(by_length, id_col, vector_col), "vectors-by-length")
    asked = staged(vectors.where(is_query).groupBy("vec_id").agg(F.min("codes").alias("codes")), "queries")
    count, longest = asked.agg(F.count("*"), F.max(F.length("codes"))).first()
    blocks = -(-count * (longest or 0) // QUERY_BYTES)
    found = None
    for number in range(blocks):
        dealt = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number
        block = asked.where(dealt).toArrow()
        if not block.num_rows:
            continue
        codes = block.column("codes").combine_chunks()
        search_rows = _best_rows(block.column("vec_id").to_numpy(), matrix(codes, longest // 4), k)
        part = staged(rows.mapInArrow(search_rows, "query_id bigint, vec_id bigint, score bigint"), "best-of-task")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
