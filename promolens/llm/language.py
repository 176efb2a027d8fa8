"""Language of a text: first its family, then the language within the family.

Both steps use linear support vector machines, one for every pair of candidates, over
hashed byte runs of one to three bytes.  Machines within a family see only its own
languages, so they settle on what sets close relatives apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, memory_returned, ship_package
from promolens.llm.words import byte_codes, row_blocks, text_buffer

UNKNOWN = "und"

# Languages by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}

_WIDTH = 1 << 12
_ASCII_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def features(texts: pa.Array) -> np.ndarray:
    """A row of unit length for each text: damped counts of its byte runs, hashed to a fixed width."""
    data, offsets = text_buffer(texts)
    codes, rows = byte_codes(b"", fold_case=True), []
    codes[list(b" \t\r\n")] = codes[32]
    for start, stop in row_blocks(offsets):
        n, bounds = stop - start, offsets[start : stop + 1] - offsets[start]
        c = codes[data[offsets[start] : offsets[stop]]]
        own = np.repeat(np.arange(n) * _WIDTH, np.diff(bounds))
        counts = np.zeros(n * _WIDTH, np.int64)
        runs = c
        for length in (1, 2, 3):
            if length > 1:
                # Runs that would cross into the next text are left out.
                runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + c[length - 1 :]
            inside = own[: len(runs)] == own[length - 1 :] if length > 1 else slice(None)
            slot = ((runs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(52)).astype(np.int64)
            counts += np.bincount((own[: len(runs)] + slot)[inside], minlength=n * _WIDTH)
        rows.append(np.sqrt(counts.reshape(n, _WIDTH).astype(np.float32)))
    found = np.concatenate(rows) if rows else np.zeros((0, _WIDTH), np.float32)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine for labels of -1 and 1 (squared hinge loss, accelerated gradient).

    Both labels weigh the same, however many examples each has.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        slope = penalty * ahead - 2 * x.T @ (share * y * slack)
        last, w = w, ahead - slope / 4
        ahead = w + step / (step + 3) * (w - last)
    return w


@dataclass
class LanguageModel:
    """Machines between families and between the languages of each family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def _contest(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The winner of all duels in each row, and how clearly it won its closest one (0 to 1)."""
        if len(names) == 1:
            return np.zeros(len(x), np.int64), np.ones(len(x))
        odds = np.ones((len(x), len(names), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w = self.machines[a, b]
            odds[:, i, j] = 1 / (1 + np.exp(-np.clip(4 * (x @ w[:-1] + w[-1]), -50, 50)))
            odds[:, j, i] = 1 - odds[:, i, j]
        wins = (odds > 0.5).sum(axis=2) + odds.mean(axis=2)
        best = wins.argmax(axis=1)
        return best, odds[np.arange(len(x)), best].min(axis=1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each row of features."""
        names = sorted(self.families)
        family, sure = self._contest(x, names)
        languages, score = np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
        for i, name in enumerate(names):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, clear = self._contest(x[rows], self.families[name])
                languages[rows] = np.array(self.families[name], dtype=object)[best]
                score[rows] = sure[rows] * clear
        return languages, score


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 600) -> LanguageModel | None:
    """Learn from the labelled rows of `docs`; None if there are none.

    About `rows_per_language` different texts of each language are drawn by their hash, so the
    examples fit one machine whatever the corpus, and copies neither crowd out a language nor
    add to it.  All of the drawn texts' features are used.
    """
    ship_package(docs.sparkSession)
    known = docs.select(column(docs, text).alias("text"), column(docs, lang).alias("lang")).where("lang is not null and text is not null")
    known = known.withColumn("hash", F.xxhash64("text", F.lit("sample")))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, rows_per_language / n))])
    drawn = F.pmod("hash", F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)

    def packed(texts: pa.Array) -> pa.Array:
        # Small blocks: features take many times the space of their text.
        blocks = (features(texts.slice(at, 250)) for at in range(0, len(texts), 250))
        return memory_returned(pa.array([row.astype(np.float16).tobytes() for block in blocks for row in block], pa.binary()))

    pack = F.arrow_udf(packed, "binary")
    sample = known.where(drawn).dropDuplicates(["lang", "hash"]).select("lang", pack("text").alias("x")).toArrow()
    labels = np.array(sample.column("lang").to_pylist(), dtype=object)
    x = np.stack([np.frombuffer(b.as_buffer(), np.float16) for b in sample.column("x")]).astype(np.float32)

    of = {language: family for family, languages in FAMILIES.items() for language in languages}
    families: dict[str, list[str]] = {}
    for language in sorted(set(labels)):
        families.setdefault(of.get(language, language), []).append(language)
    model = LanguageModel(families)
    groups = [{family: languages for family, languages in families.items()}]
    groups += [{language: [language] for language in languages} for languages in families.values()]
    for group in groups:
        for a, b in combinations(sorted(group), 2):
            first, second = np.isin(labels, group[a]), np.isin(labels, group[b])
            either = first | second
            model.machines[a, b] = fit_machine(x[either], np.where(first[either], 1, -1).astype(np.float32))
    return model


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct of `lang` and `score` (0 to 1) for each whole text.

    Null texts and texts without a letter are `und` with score 0, and so is every text
    if there was nothing to learn from.
    """

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        data, offsets = text_buffer(texts)
        # Small blocks: what is computed for a text takes many times its own space.
        for start, stop in row_blocks(offsets):
            for at in range(start, stop, 250):
                part = texts.slice(at, min(250, stop - at))
                names, sure = model.predict(features(part)) if model else ([UNKNOWN] * len(part), [0.0] * len(part))
                for i, (name, score) in enumerate(zip(names, sure)):
                    letters = _ASCII_LETTERS[data[offsets[at + i] : offsets[at + i + 1]]]
                    written = letters.any() or any(map(str.isalpha, part[i].as_py() or ""))
                    languages.append(name if written else UNKNOWN)
                    scores.append(float(score) if written else 0.0)
        found = pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
        return memory_returned(found)

    # Spark would otherwise predict a second time wherever rows are filtered by the language.
    return F.arrow_udf(predict, "struct<lang:string,score:double>").asNondeterministic()(text)
