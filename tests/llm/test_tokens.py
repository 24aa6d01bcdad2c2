"""Token ids, token files and packed sequences against the tokenizers library itself."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidewater.llm import token_codes, tokenizing
from tidewater.llm.packing import pack_documents, packed_sequences, plan_sequences
from tidewater.llm.shared import text_bytes
from tidewater.llm.token_codes import from_levels, to_levels, token_at, token_file_index, write_token_file
from tidewater.llm.tokenizing import encoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = "ab É é '’s ll 12 \n\r\t\v\f\x1c\x1f\x85\xa0    　​.,!<|> ΑΣΣ x"
TEXTS = ["The cat's  hat.\n\nIt's  12 o'clock \t x", "a<|endoftext|> b  <|endoftext|>", "", None, " ", "ΑΣ ΑΣ.",
         "Été́ ́x\n \n\t  y ", "word " * 3000, "x" * 5000]
DOCS = [(n, text) for n, text in enumerate(TEXTS)] + [(3, "again"), (None, "no id")]


def reference(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_cached_ids_equal_the_tokenizer(name):
    path = tokenizer_file(name)
    plain = Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(max_size=40), st.text(alphabet=ODD, max_size=40)))
    def same(text):
        assert encoder(path).encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids

    same()
    for text in TEXTS:
        assert encoder(path).encode(text).tolist() == reference(path, text)


@pytest.mark.parametrize("top", [1, 255, 256, 70_000, 2**32 - 1])
def test_levels_round_trip_and_random_access(top):
    ids = np.random.default_rng(top).integers(0, top, 3000, dtype=np.uint32, endpoint=True)
    levels = to_levels(ids)
    assert (from_levels(levels) == ids).all()
    assert [token_at(levels, place) for place in range(3000)] == ids.tolist()
    assert len(from_levels(to_levels(ids[:0]))) == 0


def test_token_file_holds_every_document_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_codes, "SEGMENT_TOKENS", 50)
    path = tokenizer_file(FILES[0])
    write_token_file(spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3), scratch, path)
    at, want = 0, []
    for doc, text in sorted(DOCS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")):
        ids = reference(path, text) + [0]
        want.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        at += len(ids)
    got = [tuple(row) for row in token_file_index(spark, scratch).collect()]
    assert sorted(got, key=lambda row: row[1]) == want


def check_places(rows, capacity):
    """Every sequence is gapless from 0 and at most ``capacity`` long; returns how many there are."""
    sequences = defaultdict(list)
    for sequence, offset, length in rows:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_plan_is_gapless_and_tight():
    rng = random.Random(5)
    for case in range(60):
        capacity = rng.choice([6, 30, 100, 2048])
        counts = {length: rng.choice([1, 2, 7, 50]) for length in rng.choices(range(1, capacity + 1), k=rng.randint(1, 60))}
        seen, rows = defaultdict(list), []
        for length, first, end, sequence, each, at in plan_sequences(counts, capacity):
            for rank in range(first, end):
                seen[length].append(rank)
                rows.append((sequence + (rank - first) // each, at + (rank - first) % each * length, length))
        assert {length: len(ranks) for length, ranks in seen.items()} == counts
        assert all(sorted(ranks) == list(range(len(ranks))) for ranks in seen.values())
        used = check_places(rows, capacity)
        total = sum(length * count for length, count in counts.items())
        halves = sum(count for length, count in counts.items() if 2 * length > capacity)
        assert used <= 11 / 9 * max(-(-total // capacity), halves) + 1 or used <= 1.5 * total / capacity + 1
    assert plan_sequences({}) == []


def test_packed_pieces_hold_the_documents(spark):
    path = tokenizer_file(FILES[1])
    docs = spark.createDataFrame(DOCS + [(50 + n, "short text") for n in range(200)], "doc_id long, text string")
    packed = pack_documents(docs, path, capacity=256, keep_ids=True).cache()
    rows = packed.collect()
    assert len({(row.doc_id, row.piece, row.ids_crc32) for row in rows}) == len(rows)
    total = sum(row.length for row in rows)
    assert check_places([(r.sequence_id, r.offset, r.length) for r in rows], 256) <= total / 256 + 2
    long_ids = reference(path, DOCS[7][1]) + [0]
    pieces = sorted((row for row in rows if row.doc_id == 7), key=lambda row: row.piece)
    assert [row.piece for row in pieces] == list(range(-(-len(long_ids) // 256)))
    for row in pieces:
        part = long_ids[row.start:row.start + 256]
        assert row.ids == part and row.length == len(part) and row.ids_crc32 == zlib.crc32(np.array(part, "<u4"))
    assert sum(len(row.ids) for row in packed_sequences(packed).collect()) == total
    assert pack_documents(docs.limit(0), path).count() == 0


def test_running_text_gives_the_same_ids():
    """New words are encoded side by side; each text still has the ids of its own encoding."""
    texts = [" a b  c\n d", "a <|endoftext|> b", "it's 'll  's", "a \x85b \u3000c \x1c e", None, "", " ", "\u0120x \u0120y"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        found = encoder(tokenizer_file(name))
        want = [e.ids for e in found.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        assert [ids.tolist() for ids in found.stream(texts)] == want


def test_words_encoded_together_have_the_tokenizer_s_ids(monkeypatch):
    import os
    import random
    from tokenizers import Tokenizer
    from tidewater.llm import tokenizing
    monkeypatch.setattr(tokenizing, "KEPT_PIECES", 10)
    rng = random.Random(3)
    parts = ["don't", "İstanbul", "été", "été", "a'b", "x,y", "(so)", "7up", "naïve!?", "ſ", "ŉ", "straße.", "a_b", "'s", "ǅ,", "日本", "ก็", "end</w>"]
    gaps = [" "] * 20 + ["  ", "\n", "\t ", "\xa0", "\x85", "\u2028", "\u3000", " \u0301", "\x1c"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", ",", "'s", "é", "."]) + rng.choice(gaps[:20 + 10 * (k % 2)])
                     for _ in range(300)) for k in range(40)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        coder, plain = tokenizing.CachedEncoder(path), Tokenizer.from_file(path)
        for text in texts:
            assert coder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
            coder.trim()


def test_words_stay_known_between_tasks():
    """A worker that has met a word encodes it again without its tokenizer, also after its task has ended."""
    coder = tokenizing.CachedEncoder(tokenizer_file(FILES[1]))
    texts = [" ".join(f"w{n}" for n in range(start, start + 1000)) for start in range(0, 150_000, 1000)]
    first = [ids.tolist() for ids in coder.stream(texts)]
    coder.trim()
    coder.tokenizer = coder.merges = None
    assert [ids.tolist() for ids in coder.stream(texts)] == first


@pytest.mark.parametrize("name", FILES)
def test_full_cache_keeps_the_ids_right(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 20)
    path = tokenizer_file(name)
    coder = tokenizing.CachedEncoder(path)
    for text in [*TEXTS, "The Cat, the hat. (one) two\n\nThree four; five é six " * 2, "seven eight nine ten", *TEXTS]:
        assert coder.encode(text).tolist() == reference(path, text)


def test_white_space_is_that_of_the_tokenizers():
    every = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    data, offsets = text_bytes(pa.array(every))
    white = tokenizing.white_space(data)
    found = {char for char, start in zip(every, offsets) if white[start]}
    assert found == {char for char in every if char.isspace()} - set("\x1c\x1d\x1e\x1f")
    assert white.sum() == sum(len(char.encode()) for char in found)
