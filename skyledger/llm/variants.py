"""Spelling variants: words that differ in one character, grouped under the form that is used most.

All words one edit away from a word are generated, but only those that pass a Bloom filter of the vocabulary leave the task; an
exact join with the vocabulary then removes the few that passed by chance.  There is one filter for each length of words.  It is
made of blocks of 512 bits, and a word sets eight bits of one block, so that a look-up touches memory in one place.  A pair is
probed from one side only: from the longer word by deleting, or from the one whose replaced character is smaller.

Filters are sent to all executors, so their size is bounded: a vocabulary that needs more is split by hash and taken in passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sqltext import ident
from skyledger.llm.components import stored
from skyledger.llm.words import mix

LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word's near word is its form only if it occurs so many times as often.
TIMES = 5
BITS_PER_WORD = 16
#: All filters of one pass together take at most about so many bytes.
FILTER_BYTES = 16 << 20
#: So many edits are held in memory at once.
EDITS = 1 << 20

_LANES, _LANE_BITS = 8, 64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.uint64(0xD6E8FEB86659FD93)


def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of the same length, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def _texts(letters: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(letters).view(f"<U{letters.shape[1]}").ravel()


def _codes(letters: np.ndarray) -> np.ndarray:
    return mix((letters.astype(np.uint64) + np.uint64(1)) * _BASE)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64), dtype=np.uint64)


def _sums(letters: np.ndarray) -> np.ndarray:
    """A sum over a word's characters and their places; a changed character changes one term."""
    return (_codes(letters) * _powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)


class Filters:
    """Blocked Bloom filters by length of words, for the words whose hash falls into one of `parts`."""

    def __init__(self, words_by_length: dict[int, int], parts: int, part: int):
        self.parts, self.part = parts, part
        self.blocks = {length: max(1, n * BITS_PER_WORD // (parts * _LANES * _LANE_BITS) + 1) for length, n in words_by_length.items()}
        ends = np.cumsum(list(self.blocks.values())).tolist()
        self.first = dict(zip(self.blocks, [0, *ends[:-1]]))
        self.lanes = np.zeros(ends[-1] * _LANES, np.uint64)

    def places(self, length: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words belong to this part, their first lanes, and the bits that they set."""
        hashes = mix(sums)
        own = np.flatnonzero(hashes % np.uint64(self.parts) == self.part) if self.parts > 1 else np.arange(len(hashes))
        hashes = hashes[own]
        block = (hashes >> np.uint64(20)) % np.uint64(self.blocks[length])
        return own, (block.astype(np.int64) + self.first[length]) * _LANES, mix(hashes ^ _SALT)

    def may_hold(self, length: int, sums: np.ndarray) -> np.ndarray:
        """The numbers of the words that may be in the vocabulary."""
        if length not in self.blocks:
            return np.zeros(0, np.int64)
        own, lane, bits = self.places(length, sums)
        for i in range(_LANES):
            hit = (self.lanes[lane + i] >> (bits >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
            own, lane, bits = own[hit], lane[hit], bits[hit]
        return own


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def build_filters(vocabulary: DataFrame, empty: Filters) -> Filters:
    """Fill the filters with all words of the vocabulary."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for length, rows in _by_length(words):
                _, lane, bits = empty.places(length, _sums(_letters([words[i] for i in rows], length)))
                lanes = (lane[:, None] + np.arange(_LANES)).ravel()
                masks = (np.uint64(1) << (bits[:, None] >> (np.arange(_LANES, dtype=np.uint64) * np.uint64(6)) & np.uint64(63))).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(lanes), pa.array(masks.view(np.int64))], names=["lane", "bits"])

    found = vocabulary.select("word").mapInArrow(fill, "lane long, bits long").groupBy("lane").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.lanes[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)  # as many rows as the filters have lanes, at most
    return empty


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `letters`, and words one edit away from them that may be in the vocabulary; each pair of words comes up once."""
    length = letters.shape[1]
    codes, powers = _codes(letters), _powers(length)
    terms = codes * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    signs = _codes(alphabet)
    # Characters after a deleted one move one place forward.
    moved = np.zeros_like(terms)
    moved[:, 1:] = codes[:, 1:] * powers[:-1]
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    after = moved.sum(axis=1, dtype=np.uint64)[:, None] - np.cumsum(moved, axis=1, dtype=np.uint64)
    for i in range(length):
        row, sign = np.nonzero(alphabet[None, :] > letters[:, i, None])
        hit = filters.may_hold(length, whole[row] + (signs[sign] - codes[row, i]) * powers[i])
        found = letters[row[hit]]
        found[:, i] = alphabet[sign[hit]]
        yield row[hit], found
        # Deleting any one of equal neighbours gives the same word.
        row = np.arange(len(letters)) if i == 0 else np.flatnonzero(letters[:, i] != letters[:, i - 1])
        row = row[filters.may_hold(length - 1, (before[row, i] + after[row, i]))]
        yield row, np.delete(letters[row], i, axis=1)


def near_words(vocabulary: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words of the vocabulary (columns word, n; each word once) that are one edit apart: a, a_n, b, b_n; each pair once."""
    spark = vocabulary.sparkSession
    sizes = {row[0]: row[1] for row in vocabulary.groupBy(F.length("word")).count().collect()}
    signs = vocabulary.select(F.explode_outer(F.array_distinct(F.split("word", ""))).alias("sign")).distinct().collect()
    alphabet = np.array(sorted(ord(row[0]) for row in signs if row[0]), np.uint32)
    parts = sum(sizes.values()) * BITS_PER_WORD // 8 // filter_bytes + 1
    found = []
    for part in range(parts if sizes else 0):
        shared = spark.sparkContext.broadcast(build_filters(vocabulary, Filters(sizes, parts, part)))

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch.column(0).to_pylist()
                for length, rows in _by_length(words):
                    step = max(1, EDITS // max(len(alphabet), length))
                    for at in range(0, len(rows), step):
                        own = rows[at:at + step]
                        for row, edited in edits(_letters([words[i] for i in own], length), alphabet, shared.value):
                            if len(row):
                                source = batch.take(pa.array(own[row]))
                                yield pa.RecordBatch.from_arrays([*source.columns, pa.array(_texts(edited), pa.string())], names=["a", "a_n", "b"])

        found.append(vocabulary.select("word", "n").mapInArrow(probe, "a string, a_n long, b string"))
    if not found:
        return spark.createDataFrame([], "a string, a_n long, b string, b_n long")
    known = vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    return reduce(DataFrame.union, found).join(known, "b").select("a", "a_n", "b", "b_n")


def group_variants(words: DataFrame, column: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, times: int = TIMES,
                   filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Each distinct word of a column of words, and the more usual form it may be a variant of: word, form, root, n, n_near, form_n.

    Words of fewer than `least_length` characters or `least_count` occurrences (`n`) are left out, and so are NULL and empty ones.
    `n_near` counts the words one inserted, deleted or replaced character away.  `form` is the one of them that occurs most
    (the first in order of code points, if several do), if it occurs at least `times` as often as the word itself.  `root` is where
    forms lead to in the end; a word without a form is its own root.
    """
    if times <= 1:
        raise ValueError("forms could lead in circles unless they occur more often than the word")
    words = words.select(F.expr(ident(column)).alias("word")).where(F.length("word") >= max(least_length, 1))
    vocabulary = stored(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    pairs = near_words(vocabulary, filter_bytes)
    # Both ends of a pair are near the other.
    ends = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), (-F.col("b_n")).alias("less"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("word"), (-F.col("a_n")).alias("less"), F.col("a").alias("other")))))
    near = ends.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "other")).alias("best"))
    rated = vocabulary.join(near, "word", "left").withColumn("usual", -F.col("best.less") >= times * F.col("n"))
    rated = stored(rated.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.expr("if(usual, best.other, NULL)").alias("form"),
                                F.expr("if(usual, -best.less, NULL)").alias("form_n")), "forms")
    return rated.join(_roots(rated.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last.  Every step doubles the distance, and a form occurs several times as often as its variant, so few are needed."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms
