"""Exact token ids of long texts from a memory of short pieces.

A byte-pair tokenizer never merges across the places where it first splits a text.  So a
text can be cut there, each distinct piece encoded once by the tokenizers library, and the
ids put together again.  Cuts are made only around a single space or line break between two
characters that are letters, digits or printable ASCII, and before a punctuation mark that
follows a letter or digit, each where the tokenizer is seen to split too.  Everything else
(runs of white space, control characters, unusual marks) stays inside a piece and is left to
the library.  Cuts are found for many texts at once in their UTF-8 bytes.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from promolens.llm.words import text_buffer

# Letters and digits by code point, and with them all printable ASCII.
_PLAIN = np.array([chr(c).isalnum() for c in range(1 << 16)])
# Left out here: letters that turn into a letter and a mark in lower case, and
# later scripts, whose letters not every Unicode version knows as such.
_WORD = np.array([c < 0x530 and chr(c).isalnum() and chr(c).lower().isalnum() for c in range(1 << 16)])
_PLAIN[33:127] = True
_ENCODERS: dict[int, "PieceEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON: a few megabytes at most, sent to the workers with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> "PieceEncoder":
    """The encoder for a tokenizer's JSON, kept while the worker process lives."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The characters that begin at the places `at` of UTF-8 bytes; 0 for those of four bytes."""
    found = data[at].astype(np.int64)
    wide = np.flatnonzero(found >= 0x80)
    if len(wide):
        lead, place = found[wide], at[wide]
        second, third = (data[np.minimum(place + i, len(data) - 1)].astype(np.int64) & 63 for i in (1, 2))
        two, three = (lead & 31) << 6 | second, (lead & 15) << 12 | second << 6 | third
        found[wide] = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, 0))
    return found


def piece_starts(data: np.ndarray, offsets: np.ndarray, marks: str) -> np.ndarray:
    """Where pieces begin in the UTF-8 bytes of several texts, cut at the characters `marks` only."""
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    wanted = np.zeros(256, bool)
    wanted[list(marks.encode())] = True
    at = np.flatnonzero(wanted[data])
    at = at[~begins[at]]
    before = at - 1
    for _ in range(3):
        before -= data[before] & 0xC0 == 0x80
    before, mark = _code_points(data, before), data[at]
    gap = (mark == 32) | (mark == 10)
    # A gap counts only between two characters of one text.
    gap &= ~begins[at + 1]
    gap[gap] = _PLAIN[before[gap]] & _PLAIN[_code_points(data, at[gap] + 1)]
    begins[at[gap | (_WORD[before] & (mark > 32))]] = True
    begins[at[gap & (mark == 10)] + 1] = True
    return np.flatnonzero(begins[:-1])


class PieceEncoder:
    """Encodes texts to ids, remembering about `capacity` pieces, the ones that come again for longest."""

    def __init__(self, definition: str, capacity: int = 1 << 19):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.marks = "".join(filter(self._splits_at, " \n" + string.punctuation))
        self.capacity = capacity
        self.forget()

    def _splits_at(self, mark: str) -> bool:
        """Whether the tokenizer splits before `mark`, and around it if it is a line break."""
        if self.tokenizer.pre_tokenizer is None or any(mark in t.content for t in self.tokenizer.get_added_tokens_decoder().values()):
            return False
        for before in "a1.":
            if before == "." and mark not in " \n":
                continue
            parts = [before, mark, "b"] if mark == "\n" else [before, mark + "b"]
            edges = {edge for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str("".join(parts)) for edge in span}
            ids = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in ("".join(parts), *parts)]
            if not edges.issuperset(range(1, len(parts))) or ids[0] != sum(ids[1:], []):
                return False
        return True

    def forget(self) -> None:
        """Free all remembered pieces."""
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.used = 0
        self.came_again = np.zeros(1 << 16, bool)

    def forget_rare(self) -> None:
        """Keep the pieces that came again after they were learned, or none if those alone fill half the memory."""
        kept = [piece for piece, at in self.place.items() if self.came_again[at]]
        old = [self.place[piece] for piece in kept]
        bodies = [self.ids[self.ends[at - 1] if at else 0 : self.ends[at]] for at in old]
        sizes, ids = np.fromiter(map(len, bodies), np.int64, len(bodies)), np.concatenate([self.ids[:0], *bodies])
        # Strings made anew lie together; the old ones would keep all memory around them in use.
        packed = pa.array(kept, pa.large_string())
        del kept, bodies
        self.forget()
        if 0 < len(packed) <= self.capacity // 2:
            self._remember(packed.to_numpy(zero_copy_only=False).tolist(), sizes, ids)

    def encode(self, texts: pa.Array | Iterable[str]) -> list[np.ndarray]:
        """The ids of every text, without added special tokens; a null of an Arrow array is an empty text."""
        if len(self.place) > self.capacity:
            self.forget_rare()
        data, offsets = text_buffer(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        if not len(data):
            return [np.empty(0, np.uint32) for _ in offsets[1:]]
        starts = piece_starts(data, offsets, self.marks)
        bounds = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.place.get, distinct, repeat(-1)), np.int64, len(distinct))
        self.came_again[at[at >= 0]] = True
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.place) + np.arange(len(new))
            self._learn([distinct[i] for i in new.tolist()])
        begins = np.where(at > 0, self.ends[at - 1], 0)
        order = pieces.indices.to_numpy()
        sizes = (self.ends[at] - begins)[order]
        stops = np.cumsum(sizes)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(begins[order] - (stops - sizes), sizes)]
        return np.split(ids, np.append(0, stops)[np.searchsorted(starts, offsets[1:-1])])

    def _learn(self, pieces: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self._remember(pieces, sizes, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())))

    def _remember(self, pieces: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        known, end = len(self.place), self.used + len(ids)
        if known + len(pieces) > len(self.ends):
            self.ends = np.resize(self.ends, 2 * (known + len(pieces)))
            self.came_again = np.append(self.came_again, np.zeros(len(self.ends) - len(self.came_again), bool))
        if end > len(self.ids):
            self.ids = np.resize(self.ids, 2 * end)
        self.ends[known : known + len(pieces)] = self.used + np.cumsum(sizes)
        self.ids[self.used : end] = ids
        self.used = end
        self.place.update(zip(pieces, range(known, known + len(pieces))))
