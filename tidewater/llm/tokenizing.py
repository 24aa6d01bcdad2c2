"""Tokenizing whole texts quickly: each distinct stretch of text is encoded once.

Byte-pair tokenizers never merge across the start of white space, so a text
falls into pieces (white space and the word after it) whose ids do not depend
on their neighbours.  Corpora repeat words, so most pieces come from a cache.
Texts, pieces and cached ids stay in Arrow arrays, without a Python object for each.
"""

from __future__ import annotations

import functools
import os
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tidewater.llm.shared import release_memory, row_chunks, text_bytes

# White space as tokenizers' patterns see it (the Unicode property), by its number of bytes.
_NARROW = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_WIDE = [mark.encode() for mark in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                                   "\u2028\u2029\u202f\u205f\u3000"]
_WIDE_FIRST = np.isin(np.arange(256), [mark[0] for mark in _WIDE])
CACHED_PIECES = 800_000  # about 25 MB
KEPT_PIECES = 400_000  # between tasks, since workers are used again
JOINED_PIECES = 128
# A word after one space, for tokenizers that keep spaces.
_SPACED = r"^ [!-~\p{L}]"
# Letters, and perhaps ASCII marks but the apostrophe, which starts endings such as 's.
_MARKS = r"[!-&(-/:-@\[-`{-~]"
_WORD = rf"^[ \n]\p{{L}}+{_MARKS}*$"
_ASCII_WORD = rf"^[ \n][A-Za-z]+{_MARKS}*$"


def spelled(text: str) -> str:
    """ASCII words and marks in lower case, apart from each other: as vocabularies that drop spaces spell them."""
    return re.sub(f"({_MARKS}+)", r" \1", text.lower()).replace("\n", " ")


def white_space(data: np.ndarray) -> np.ndarray:
    """Which of these UTF-8 bytes belong to white space."""
    white = _NARROW[data]
    first = np.flatnonzero(_WIDE_FIRST[data])
    for size in (2, 3):
        places = first[first <= len(data) - size, None] + np.arange(size)
        codes = data[places] @ (1 << 8 * np.arange(size))
        wanted = [int.from_bytes(mark, "little") for mark in _WIDE if len(mark) == size]
        white[places[np.isin(codes, wanted)]] = True
    return white


class CachedEncoder:
    """Ids of texts, equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        largest = max(vocabulary.values())
        self.kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        # Cached pieces, and the ids of each as bytes.
        self.known, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        # Ids that hold a leading space (byte-level vocabularies write it as \u0120).
        self.spaced = np.zeros(largest + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token[0] == "\u0120"]] = True
        self.keeps_spaces = self.cuts(self.spaced) == 2
        # Ids that end a word, in vocabularies that drop spaces.
        self.ending = np.zeros(largest + 1, bool)
        self.ending[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks_ends = self.cuts(self.ending) == 2
        # The tokenizer's merges alone, for words that are spelled as its vocabulary has them.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = CharDelimiterSplit(" ")
        self.spells = self.marks_ends and self.spells_words()

    def cuts(self, marked: np.ndarray) -> int:
        return int(marked[self.tokenizer.encode(" a b", add_special_tokens=False).ids].sum())

    def encode_all(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Unsigned ids of each text, from the texts' UTF-8 bytes and the n + 1 offsets of the texts."""
        white = white_space(data)
        begins = white.copy()
        begins[1:] &= ~white[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        bounds = np.append(starts, len(data))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        found = self.look_up(pieces)
        _, places, ids = found.buffers()
        places = np.frombuffer(places, np.int64)[np.searchsorted(starts, offsets)] // self.kind.itemsize
        ids = np.frombuffer(ids or b"", self.kind)
        return [ids[start:end] for start, end in zip(places, places[1:])]

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece; new pieces are encoded and cached."""
        places = pc.index_in(pieces, self.known)
        if places.null_count:
            missing = places.is_null()
            unknown = pieces.filter(missing)
            new = unknown.unique()
            if len(self.known) > CACHED_PIECES // 2 and len(self.known) + len(new) > CACHED_PIECES:
                self.keep_first(CACHED_PIECES // 2)
                return self.look_up(pieces)
            added = pc.add(pc.index_in(unknown, new), pa.scalar(len(self.known), pa.int32()))
            places = pc.replace_with_mask(places, missing, added)
            self.known = pa.concat_arrays([self.known, new])
            self.ids = pa.concat_arrays([self.ids, self.learn(new)])
        return self.ids.take(places)

    def learn(self, pieces: pa.Array) -> pa.Array:
        """The ids of new pieces; most are encoded side by side, as a running text."""
        ways = [(_SPACED, self.tokenizer, str)] * self.keeps_spaces + [(_ASCII_WORD, self.merges, spelled)] * self.spells
        ways += [(_WORD, self.tokenizer, str)] * self.marks_ends
        ids, order, left = [], [], np.arange(len(pieces))
        for pattern, tokenizer, spell in ways:
            fits = pc.match_substring_regex(pieces.take(left), pattern).to_numpy(zero_copy_only=False)
            found, known = self.learn_together(pieces.take(left[fits]), tokenizer, spell)
            ids.append(found)
            order.append(left[fits][known])
            left = np.concatenate([left[~fits], left[fits][~known]])
        alone = self.tokenizer.encode_batch_fast(pieces.take(left).to_pylist(), add_special_tokens=False)
        ids.append(pa.array([np.array(found.ids, self.kind).tobytes() for found in alone], pa.large_binary()))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([*order, left])))

    def learn_together(self, words: pa.Array, tokenizer: Tokenizer, spell: Callable[[str], str]) -> tuple[pa.Array, np.ndarray]:
        """Ids of words that begin with white space, encoded many at a time, and for which words they were found.

        Where ids hold spaces, only a word's first id does, which tells where each begins.
        Elsewhere letters are one word and marks another, so the ids that end words tell it.
        Where the tokenizer splits a word further (some letters have no single lower-case
        form), there are more ends than words, and the group is left out.
        """
        data, offsets = text_bytes(words)
        last = np.ones(len(words), np.int64)
        if self.marks_ends:
            last += pc.match_substring_regex(words, f"{_MARKS}$").to_numpy(zero_copy_only=False)
        firsts = range(0, len(words), JOINED_PIECES)
        texts = [spell(data[offsets[i]:offsets[min(i + JOINED_PIECES, len(words))]].tobytes().decode()) for i in firsts]
        known, packed, sizes = np.zeros(len(words), bool), [], [np.zeros(1, np.int64)]
        for first, found in zip(firsts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids, group = np.array(found.ids, self.kind), slice(first, first + JOINED_PIECES)
            ends = (np.append(np.flatnonzero(self.spaced[ids])[1:], len(ids)) if self.keeps_spaces
                    else np.flatnonzero(self.ending[ids]) + 1)
            count = np.cumsum(last[group])
            if len(ends) == count[-1]:
                known[group] = True
                packed.append(ids.tobytes())
                sizes.append(np.diff(ends[count - 1], prepend=0) * self.kind.itemsize)
        places = np.cumsum(np.concatenate(sizes))
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(b"".join(packed))]), known

    def spells_words(self) -> bool:
        """Whether spelled words have the ids that the whole tokenizer gives them, for every ASCII letter."""
        words = [f" {letter}a{letter}{mark}" for letter in string.ascii_letters for mark in ("", ",", '."', "-)")]
        ids, known = self.learn_together(pa.array(words, pa.large_string()), self.merges, spelled)
        whole = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return bool(known.all()) and ids.to_pylist() == [np.array(found.ids, self.kind).tobytes() for found in whole]

    def keep_first(self, count: int) -> None:
        """Forget all but the pieces that came first, which come most."""
        first = np.arange(min(count, len(self.known)))
        self.known, self.ids = self.known.take(first), self.ids.take(first)

    def trim(self) -> None:
        """Give memory back between tasks."""
        if len(self.known) > KEPT_PIECES:
            self.keep_first(KEPT_PIECES)
        release_memory()

    def stream(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """Ids of many texts in order, a few megabytes of text at a time; null gives none."""
        data, offsets = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string()))
        for start, end in row_chunks(offsets):
            part = offsets[start:end + 1]
            yield from self.encode_all(data[part[0]:part[-1]], part - part[0])

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned ids of one text."""
        return next(self.stream([text]))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return CachedEncoder(path)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
