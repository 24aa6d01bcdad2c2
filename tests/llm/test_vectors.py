"""Vector search and clustering against plain integer arithmetic."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import top_products as search
from tidewater.llm.centroids import cluster_vectors
from tidewater.llm.top_products import top_products

DDL = "vec_id long, embedding array<float>, codes string"


def vectors(size, lengths, count=700, seed=4):
    """Made-up vectors: some in tight groups, some repeated, and odd ones."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for number in range(count):
        spread = rng.choice([0.02, 0.5])
        vector = [x + rng.gauss(0, spread) for x in rng.choice(centres)]
        length = math.sqrt(sum(x * x for x in vector)) / rng.choice(lengths)
        rows.append((number, [x / length for x in vector], "x"))
    rows += [(count + k, rows[100][1], None) for k in range(300)]
    odd = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("inf")], [0.5] * (size - 1)]
    return rows + [(-100 * k, vector, None) for k, vector in enumerate(odd, 1)]


def codes(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(1024 * x) for x in vector]


def kept(df):
    return {row.vec_id: found for row in df.collect() if (found := codes(row.embedding)) is not None}


@pytest.mark.parametrize("size, lengths, narrow", [(64, [1.0], 0.97), (5, [0.01, 1, 30], 0.3), (8, [1.0, 60_000.0], 0.97)])
def test_best_products_equal_all_pairs(spark, monkeypatch, size, lengths, narrow):
    monkeypatch.setattr(search, "NARROW", narrow)
    monkeypatch.setattr(search, "BUCKET", 64)
    monkeypatch.setattr(search, "QUERY_BYTES", 1000)
    df = spark.createDataFrame(vectors(size, lengths), DDL).repartition(3).cache()
    known, want = kept(df), []
    for query in (q for q in known if q % 50 == 0):
        scored = sorted((-sum(x * y for x, y in zip(known[query], other)), number)
                        for number, other in known.items() if number != query)
        want += [(query, rank, number, -score) for rank, (score, number) in enumerate(scored[:10], 1)]
    found = top_products(df, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_few_or_no_vectors_give_what_there_is(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], ""), (0, [1.0, 2.0], ""), (1, [-1.0, 0.0], "")], DDL)
    assert [tuple(r) for r in top_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, -1024 * 1024)]
    assert top_products(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert cluster_vectors(few.limit(0), size=2).count() == 0
    assert sorted(r.distance for r in cluster_vectors(few, size=2).collect()) == [0, 0, 0]


@pytest.mark.parametrize("size, lengths", [(64, [1.0]), (3, [0.01, 1, 30])])
def test_clusters_equal_plain_rounds(spark, size, lengths):
    df = spark.createDataFrame(vectors(size, lengths), DDL).repartition(3).cache()
    known = {number: vector for number, vector in kept(df).items() if len(vector) == size}
    first = sorted(known, key=lambda number: hashlib.sha256(f"3:{number}".encode()).hexdigest())[:8]
    centroids = [known[number] for number in first]

    def nearest(vector):
        return min((sum((x - y) ** 2 for x, y in zip(vector, c)), k) for k, c in enumerate(centroids))

    for _ in range(10):
        near = {number: nearest(vector)[1] for number, vector in known.items()}
        for k in range(8):
            own = [known[number] for number, cluster in near.items() if cluster == k]
            if own:
                centroids[k] = [sum(part) // len(own) for part in zip(*own)]
    final = {number: nearest(vector) for number, vector in known.items()}
    inertia = [sum(d for d, cluster in final.values() if cluster == k) for k in range(8)]
    want = [(number, k, d, inertia[k], sum(inertia), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for number, (d, k) in final.items()]
    assert sorted(map(tuple, cluster_vectors(df, size=size).collect())) == sorted(want)
