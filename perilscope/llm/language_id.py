"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. Three neighbouring letters are bound into one vector by
permuting each by its place and multiplying; a text is the sum of its bound vectors, and a language the
sum of its texts' directions. A text belongs to the language whose prototype has the largest cosine.

Letters are lower-cased; whatever is no letter separates words and counts as one blank. A text without
letters, or null, gets ``und`` and the score 0. With nothing to learn from, so does every text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
#: Letters share this many vectors, by code point; no two letters of one alphabet meet.
LETTERS = 191
#: Letter groups whose vectors a worker keeps (4 KB each); the texts of a few languages in one script hold fewer.
KEPT_GROUPS = 32_768
#: Characters of a text that are read at once.
SLICE = 1 << 20
UNKNOWN = "und"


class BoundLetters:
    """Vectors of three-letter groups. The first ``KEPT_GROUPS`` seen are kept; others are bound for each text anew."""

    def __init__(self, dimensions: int):
        signs = np.random.default_rng(7).integers(0, 2, (LETTERS + 1, dimensions), dtype=np.int8) * 2 - 1
        self.first, self.second, self.third = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1), signs
        self.slot = np.zeros(0x110000, np.uint8)
        for point in range(0x110000):
            if unicodedata.category(chr(point))[0] == "L":
                self.slot[point] = point % LETTERS + 1
        self.row = np.full((LETTERS + 1) ** 3, -1, np.int32)
        self.vectors = np.empty((KEPT_GROUPS, dimensions), np.float32)
        self.rows = 0

    def groups(self, text: str) -> Iterator[np.ndarray]:
        """Numbers of the text's letter groups, blanks at both ends included, a slice of the text at a time."""
        letters = np.zeros(1, np.int32)
        for begin in range(0, len(text), SLICE):
            part = self.slot[np.frombuffer(text[begin:begin + SLICE].lower().encode("utf-32-le", "replace"), np.uint32)]
            end = [0] if begin + SLICE >= len(text) else []
            letters = np.concatenate((letters[-2:], part, end)).astype(np.int32)
            letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
            yield (letters[:-2] * (LETTERS + 1) + letters[1:-1]) * (LETTERS + 1) + letters[2:]

    def bound(self, groups: np.ndarray) -> np.ndarray:
        a, rest = np.divmod(groups, (LETTERS + 1) ** 2)
        b, c = np.divmod(rest, LETTERS + 1)
        return self.first[a] * self.second[b] * self.third[c]

    def kept(self, groups: np.ndarray) -> np.ndarray:
        """Rows of the groups in ``vectors``, -1 for those that found no room."""
        rows = self.row[groups]
        if self.rows < KEPT_GROUPS and (rows < 0).any():
            new = np.unique(groups[rows < 0])[:KEPT_GROUPS - self.rows]
            self.vectors[self.rows:self.rows + len(new)] = self.bound(new)
            self.row[new] = np.arange(self.rows, self.rows + len(new))
            self.rows += len(new)
            rows = self.row[groups]
        return rows

    def bundles(self, texts: list[str | None]) -> np.ndarray:
        """A direction for each text; zeros for those without letters."""
        out = np.zeros((len(texts), self.vectors.shape[1]), np.float32)
        for begin in range(0, len(texts), 64):
            part = texts[begin:begin + 64]
            counts = np.zeros((len(part), KEPT_GROUPS), np.float32)
            for at, text in enumerate(part):
                for groups in self.groups(text or ""):
                    rows = self.kept(groups)
                    counts[at] += np.bincount(rows[rows >= 0], minlength=KEPT_GROUPS)
                    others, times = np.unique(groups[rows < 0], return_counts=True)
                    for k in range(0, len(others), 2048):
                        out[begin + at] += times[k:k + 2048].astype(np.float32) @ self.bound(others[k:k + 2048]).astype(np.float32)
            out[begin:begin + 64] += counts[:, :self.rows] @ self.vectors[:self.rows]
        size = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, size, out=np.zeros_like(out), where=size > 0)


@lru_cache(maxsize=1)
def bound_letters(dimensions: int) -> BoundLetters:
    return BoundLetters(dimensions)


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes, from every row of ``docs`` with a text and a ``lang``.

    Each task sends one sum for each language; the driver receives one row for each language.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            for begin in range(0, rows.num_rows, 512):
                part = rows.slice(begin, 512)
                langs = np.array(part.column(1).to_pylist(), object)
                vectors = bound_letters(dimensions).bundles(part.column(0).to_pylist())
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * dimensions), "at": pa.array(range(dimensions), pa.int32()), "value": pa.array(total)})

    rows = docs.where("text is not null and lang is not null").select("text", F.col("lang").cast("string"))
    sums = rows.mapInArrow(bundle, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    learned = sums.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]).alias("v")).orderBy("lang").collect()
    if not learned:
        return [], np.zeros((0, dimensions), np.float32)
    vectors = np.array([r["v"] for r in learned])
    return [r["lang"] for r in learned], (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def language(text: Column, languages: list[str], prototypes: np.ndarray) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with that language's prototype (0 to 1)."""

    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for begin in range(0, len(texts), 512):
            vectors = bound_letters(prototypes.shape[1]).bundles(texts.slice(begin, 512).to_pylist())
            if not languages:
                langs += [UNKNOWN] * len(vectors)
                scores += [0.0] * len(vectors)
                continue
            cosines = vectors @ prototypes.T
            best = cosines.argmax(axis=1)
            some = vectors.any(axis=1)
            langs += [languages[b] if s else UNKNOWN for b, s in zip(best, some)]
            scores += np.where(some, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(nearest, "lang string, score double")(text)


def identify_languages(docs: DataFrame, examples: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; ``examples`` holds the texts and ``lang`` to learn from."""
    found = language(F.col("text"), *learn_prototypes(examples, dimensions))
    return docs.withColumn("_found", found).withColumn("lang_pred", F.col("_found.lang")).withColumn("score", F.col("_found.score")).drop("_found")
