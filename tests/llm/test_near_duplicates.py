"""Classes and link counts against comparing all pairs of shingle sets."""

import random
import re

import pytest

from tidewater.llm import near_duplicates
from tidewater.llm.near_duplicates import connected, drop_near_copies, near_copy_classes


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def plain(docs):
    """(doc, class, links) of every document."""
    sets = [shingles(text) for _, text in docs]
    links = [[j for j, other in enumerate(sets) if i != j and own and other
              and len(own & other) >= 0.8 * len(own | other)] for i, own in enumerate(sets)]
    label = list(range(len(docs)))
    changed = True
    while changed:
        changed = False
        for i, near in enumerate(links):
            best = min([label[i], *(label[j] for j in near)])
            changed |= best != label[i]
            label[i] = best
    first = {k: min(docs[i][0] for i in range(len(docs)) if label[i] == k) for k in set(label)}
    return sorted((docs[i][0], first[label[i]], len(links[i])) for i in range(len(docs)))


def rows(seed=1, groups=12, members=9):
    """Groups of texts, each made from an earlier one by changing a few words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    texts = [None, "", "...", "one two", "one  two!", "ONE", "only four words here"]
    for _ in range(groups):
        family = [[word() for _ in range(rng.choice([8, 60, 200]))]]
        for _ in range(members):
            copy = list(rng.choice(family))
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            family.append(copy)
        texts += [" ".join(words) for words in family]
    texts.append(texts[-1] + " x" * 30_000)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def check(spark, scratch, docs):
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(scratch)
    table = spark.read.parquet(scratch)
    got = near_copy_classes(table).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == plain(docs)
    assert sorted(r.doc_id for r in got if r.kept) == sorted({r.class_id for r in got})
    return table


def test_classes_and_links_equal_all_pairs(spark, scratch):
    table = check(spark, scratch, rows())
    left = drop_near_copies(table)
    assert left.columns == table.columns and left.count() == len({row[1] for row in plain(rows())})
    assert near_copy_classes(table.limit(0)).count() == 0


def test_split_and_tiled_buckets_lose_no_link(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 12)
    check(spark, scratch, rows(seed=4, groups=2, members=60))


def test_records_of_large_classes_stay_in_few_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 30)
    shared = " ".join(f"w{k}" for k in range(300))
    docs = spark.createDataFrame([(k, f"{shared} end{k}") for k in range(60)], "record long, text string")
    records = docs.select("record", near_duplicates._sketcher()("text").alias("s")).select("record", "s.*")
    assert near_duplicates._buckets(records).count() < 60 * 120


@pytest.mark.parametrize("words", [30, 700, 5000])
def test_groups_of_long_texts_are_compared_in_tiles(spark, scratch, monkeypatch, words):
    monkeypatch.setattr(near_duplicates, "GROUP_WORDS", words)
    check(spark, scratch, rows(seed=6, groups=3, members=30))


def test_connected_chains(spark):
    chain = [(k, k + 1) for k in range(0, 40)] + [(100, 90), (90, 95)]
    got = dict(map(tuple, connected(spark.createDataFrame(chain, "record long, root long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys([90, 95, 100], 90)}
