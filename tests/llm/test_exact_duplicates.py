"""Groups of equal texts against a plain dictionary of whole texts."""

import hashlib
import random
import re

import pytest

from tidewater.llm import exact_duplicates
from tidewater.llm.exact_duplicates import copy_groups, drop_copies
from tidewater.llm.shared import numbered


def texts():
    rng = random.Random(2)
    bodies = ["".join(rng.choices("ab \n", k=rng.choice([3, 20, 70, 300]))) for _ in range(120)]
    bodies += ["é" * 33, "é" * 32 + "e", "x" * 5000, "x" * 5000, "x" * 4999, "", None, " ", "\t\n"]
    return list(enumerate(bodies + bodies[::3])) + [(0, bodies[0]), (0, "other"), (None, bodies[5]), (None, "alone")]


def plain(docs):
    groups = {}
    for doc, text in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    rows = []
    for text, ids in groups.items():
        keep = min((doc for doc in ids if doc is not None), default=None)
        rows += [(doc, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for doc in ids]
    return sorted(rows, key=repr), len(groups)


@pytest.mark.parametrize("same_hash", [False, True])
def test_groups_equal_whole_text_groups(spark, monkeypatch, same_hash):
    monkeypatch.setattr(exact_duplicates.name_documents, "__defaults__", (32,))
    if same_hash:  # every block collides: the content has to decide
        monkeypatch.setattr(exact_duplicates.F, "xxhash64", lambda *columns: exact_duplicates.F.lit(1).cast("bigint"))
    rows = copy_groups(spark.createDataFrame(texts(), "doc_id long, text string")).collect()
    want, groups = plain(texts())
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=repr) == want
    assert sum(r.kept for r in rows) == groups
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_one_row_of_each_group_stays_with_all_columns(spark, scratch):
    docs = spark.createDataFrame([(3, "a b", "x"), (1, "a  b", None), (2, None, "y"), (2, None, "y"), (5, "c", "z")],
                                 "doc_id long, text string, row string")
    docs.write.parquet(scratch)
    docs = spark.read.parquet(scratch)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, "a  b", None), (2, None, "y"), (5, "c", "z")]
    assert drop_copies(docs.limit(0)).count() == 0


def test_row_numbers_do_not_follow_the_number_of_cores(spark, scratch):
    spark.range(4000).repartition(16).write.parquet(scratch)
    seen = []
    for cores in (2, 7):  # what Spark counts after executors came or went
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        try:
            docs = spark.read.parquet(scratch)
            seen.append(sorted(map(tuple, numbered(docs, docs.id).collect())))
        finally:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
            spark.conf.unset("spark.sql.files.openCostInBytes")
    assert seen[0] == seen[1]
