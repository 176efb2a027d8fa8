"""Token counts of whole texts without encoding each of them.

For a sentencepiece vocabulary whose pieces carry the space mark only in front, no
token spans the space between two words.  A text's count is then the sum over its
words.  Each vocabulary string is encoded once, alone; those that come out as a
single token are the words that count one without any merging.  Only other words
are merged by the library, and each distinct one is remembered.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from promolens.llm.frames import ship_package

_MARK = "▁"
_CUT = re.compile(f"(?<=[^ {_MARK}]) (?=[^ {_MARK}])")
_COUNTERS: dict[int, "WordCounter"] = {}


class WordCounter(dict):
    """Number of tokens by word, with up to `capacity` words remembered."""

    def __init__(self, model: bytes, capacity: int = 3 << 19):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.capacity = capacity
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # The shortcut holds only if the space mark ends no piece and follows no other character.
        self.separable = not any(re.search(f"[^{_MARK}]{_MARK}", p) for p in pieces) and self._plain()
        words = [p[1:] for p in pieces if re.fullmatch(f"{_MARK}[^{_MARK}]+", p)]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}
        self.update(self.whole)

    def _plain(self) -> bool:
        """Whether the model keeps white space as it is and marks the first word like all others."""
        sample = " a  b\t\nc "
        return self.model.decode(self.model.encode(sample)) == sample and self.model.encode("a b")[:1] == self.model.encode("a")[:1]

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self.model.encode(word))
        return n

    def count(self, text: str) -> int:
        """Tokens of `text` as the library encodes it, without begin or end tokens."""
        if not self.separable:
            return len(self.model.encode(text))
        if len(self) > self.capacity:
            self.clear()
            self.update(self.whole)
        return sum(map(self.__getitem__, _CUT.split(text)))


def token_counter(spark: SparkSession, model_path: str):
    """A function from a text column to its number of tokens; null and empty texts have none."""
    ship_package(spark)
    with open(model_path, "rb") as file:
        model = file.read()

    def count(texts: pa.Array) -> pa.Array:
        key = hash(model)
        if key not in _COUNTERS:
            _COUNTERS[key] = WordCounter(model)
        counter = _COUNTERS[key]
        return pa.array([counter.count(t.as_py()) if t.is_valid else 0 for t in texts], pa.int64())

    udf = F.arrow_udf(count, "long")

    def tokens(text: Column) -> Column:
        return udf(text)

    return tokens
