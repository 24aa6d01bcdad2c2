"""Passages found by the automaton equal a search for every window in every document."""

import hashlib
import random
import re

from tidewater.llm import decontamination
from tidewater.llm.decontamination import contamination_report, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    """(words, hit words, digest of item ids) by comparing every position with every window."""
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        item_words = plain_words(item_text)
        size = min(window, len(item_words))
        windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def sample_rows(seed):
    rng = random.Random(seed)
    letters = ["a", "b", "c", "É", "7"]
    items = [(n, " ".join(rng.choices(letters, k=rng.choice([1, 3, 9, 10, 11, 14, 30])))) for n in range(1, 13)]
    items = [item for item in items if len(item[1]) > 9] + [(40, None), (41, ""), (42, "...")]
    docs = [(n, ", ".join(rng.choices(letters, k=rng.choice([0, 5, 12, 60])))) for n in range(60)]
    docs += [(100, None), (101, ""), (102, "x " * 30_000 + items[0][1].upper() + " x"), (0, "again")]
    return docs, items


def test_report_equals_brute_force(spark):
    for seed in range(3):
        docs, items = sample_rows(seed)
        got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string")).collect()
        want = sorted((doc, *brute_force(text, items)) for doc, text in docs)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in got) == want
        assert all(r.contaminated == (r.n_hit > 0) for r in got)


def test_many_item_blocks_give_the_same_hits(spark, monkeypatch):
    docs, items = sample_rows(7)
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    whole = contamination_report(docs, items).collect()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)
    assert sorted(contamination_report(docs, items).collect()) == sorted(whole)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in contamination_report(docs, items).collect()] == [(2, 0)]
    assert contamination_report(docs.limit(0), items).count() == 0


def test_passages_are_cut_and_copied_documents_dropped(spark):
    passage = "one two three four five six seven eight nine ten"
    clean = "Nothing, to see: here."
    docs = spark.createDataFrame(
        [(1, "Été  before! " + passage + " -- after this come more words than the passage has itself, all fine",
          999, "x"), (2, passage.upper(), 1, None), (3, clean, 5, "y"), (4, None, None, None), (5, "", 0, "z")],
        "doc_id long, text string, n_chars long, passages string")
    items = spark.createDataFrame([(9, passage)], "item_id long, text string")
    got = {row.doc_id: row for row in remove_passages(docs, items).collect()}
    left = "Été  before!  -- after this come more words than the passage has itself, all fine"
    assert sorted(got) == [1, 3, 4, 5]
    assert (got[1].text, got[1].n_chars, got[1].passages) == (left, len(left), "x")
    assert (got[3].text, got[3].n_chars) == (clean, 5)
    assert got[4].text is None and got[5].text == ""
