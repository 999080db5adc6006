"""Benchmark decontamination: find documents that repeat passages of evaluation items.

Every item is cut into windows of consecutive words.  A document holds a window only if it holds all of the
window's word shingles, so it is enough to look for one of them: the rarest over the whole corpus (the prefix of
the window's shingles in order of rarity).  Where a document has that shingle, its place in the window says where the
window would begin; windows that would cross an end of the document are dropped, and the rest are compared word by
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import SHINGLE_WORDS, run_hashes, text_bytes, fingerprint_words, word_chunks
from skyledger.sources.tables import load_table

WINDOW_WORDS = 13
#: Evaluation items are searched for in blocks of so many characters: what each task holds in memory is bounded.
BLOCK_CHARS = 2_000_000
_FOUND = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"


class WindowIndex:
    """Distinct windows of a block of items, with the shingle by which each is looked up."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        texts = pa.array([text for _, text in items], pa.string())
        words, starts = fingerprint_words(*text_bytes(texts))
        self.items = [item for item, _ in items]
        self.groups: dict[int, dict[str, np.ndarray]] = {}
        counts = np.diff(starts)
        lengths = np.minimum(counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            per_item = counts[own] - length + 1
            item = np.repeat(own, per_item)
            begin = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(per_item)[:-1]]), per_item) + np.arange(per_item.sum())
            prints = run_hashes(words, begin, length)
            order = np.argsort(prints, kind="stable")
            prints, first, sizes = np.unique(prints[order], return_index=True, return_counts=True)
            shingle = min(SHINGLE_WORDS, length)
            places = begin[order][first][:, None] + np.arange(length - shingle + 1)
            self.groups[length] = {
                "prints": prints, "words": words[begin[order][first][:, None] + np.arange(length)],
                "owners": item[order], "owner_from": first, "owner_count": sizes,
                "shingles": run_hashes(words, places.ravel(), shingle).reshape(places.shape)}

    def shingle_sizes(self) -> dict[int, np.ndarray]:
        """All shingles of all windows, sorted, by their number of words."""
        by_size: dict[int, list[np.ndarray]] = {}
        for length, group in self.groups.items():
            by_size.setdefault(min(SHINGLE_WORDS, length), []).append(group["shingles"].ravel())
        return {size: np.unique(np.concatenate(parts)) for size, parts in by_size.items()}

    def choose_prefixes(self, frequency: dict[tuple[int, int], int]) -> None:
        """Keep for each window only its rarest shingle and the shingle's place in the window."""
        for length, group in self.groups.items():
            shingles = group.pop("shingles")
            size = min(SHINGLE_WORDS, length)
            known, inverse = np.unique(shingles, return_inverse=True)
            counts = np.array([frequency.get((size, int(x)), 0) for x in known.view(np.int64)], np.int64)
            place = np.argmin(counts[inverse.reshape(shingles.shape)], axis=1)
            keys = np.stack([shingles[np.arange(len(place)), place], place.astype(np.uint64)], axis=1)
            keys = np.unique(keys, axis=0)
            group["keys"], group["places"] = keys[:, 0].copy(), keys[:, 1].astype(np.int64)

    def occurrences(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(window length, where windows occur, which windows) among the words of several documents."""
        ends = np.repeat(starts[1:], np.diff(starts))
        begins = np.repeat(starts[:-1], np.diff(starts))
        for length, group in self.groups.items():
            size = min(SHINGLE_WORDS, length)
            if len(words) < length:
                continue
            at = np.arange(len(words) - size + 1)
            found = run_hashes(words, at, size)
            left = np.searchsorted(group["keys"], found)
            at = at[group["keys"][np.minimum(left, len(group["keys"]) - 1)] == found]
            left = left[at]
            many = np.searchsorted(group["keys"], found[at], side="right") - left
            entry = np.repeat(left - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum()) if len(at) else at
            origin = np.repeat(at, many)
            begin = origin - group["places"][entry]
            inside = (begin >= begins[origin]) & (begin + length <= ends[origin])
            begin = np.unique(begin[inside])
            window = np.searchsorted(group["prints"], run_hashes(words, begin, length)) if len(begin) else begin
            window = np.minimum(window, len(group["prints"]) - 1)
            same = (words[begin[:, None] + np.arange(length)] == group["words"][window]).all(axis=1)
            if same.any():
                yield length, begin[same], window[same]

    def search(self, texts: pa.Array) -> pa.StructArray:
        """For each text: its words, the merged ranges of words inside windows, and the items found."""
        n_words, hits, found = [], [], []
        for _, words, starts in word_chunks(texts):
            n = len(starts) - 1
            n_words.append(np.diff(starts))
            depth = np.zeros(len(words) + 1, np.int32)
            items: list[set[str]] = [set() for _ in range(n)]
            for length, begin, window in self.occurrences(words, starts):
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + length, -1)
                group = self.groups[length]
                text = np.searchsorted(starts, begin, side="right") - 1
                for t, w in np.unique(np.stack([text, window], axis=1), axis=0).tolist():
                    owners = group["owners"][group["owner_from"][w]:group["owner_from"][w] + group["owner_count"][w]]
                    items[t].update(self.items[i] for i in owners.tolist() if self.items[i] is not None)
            covered = np.cumsum(depth[:-1]) > 0
            ranges: list[list[dict[str, int]]] = [[] for _ in range(n)]
            if covered.any():
                change = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
                begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
                text = np.searchsorted(starts, begin, side="right") - 1
                for t, b, e in zip(text.tolist(), begin.tolist(), end.tolist()):
                    while b < e:  # a range that runs on into the next text is cut where the text ends
                        stop = min(e, int(starts[t + 1]))
                        if stop > b:
                            ranges[t].append({"start": b - int(starts[t]), "end": stop - int(starts[t])})
                        b, t = stop, t + 1
            hits += ranges
            found += [sorted(x) for x in items]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(hits, pa.list_(span)),
             pa.array(found, pa.list_(pa.string()))], names=["n_words", "hits", "items"])


def _blocks(benchmark: DataFrame, item: str, text: str, chars: int) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(row[1]) > chars:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1])
    yield block


def _frequencies(texts: DataFrame, index: WindowIndex) -> dict[tuple[int, int], int]:
    """How often each shingle of the windows occurs over all documents."""
    wanted = texts.sparkSession.sparkContext.broadcast(index.shingle_sizes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(known), np.int64) for size, known in wanted.value.items()}
        for batch in batches:
            for _, words, starts in word_chunks(batch.column(0)):
                for size, known in wanted.value.items():
                    if len(words) >= size:
                        found = run_hashes(words, np.arange(len(words) - size + 1), size)
                        place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                        totals[size] += np.bincount(place[known[place] == found], minlength=len(known))
        for size, known in wanted.value.items():
            seen = np.flatnonzero(totals[size])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size, np.int32)), pa.array(known[seen].view(np.int64)),
                                              pa.array(totals[size][seen])], names=["size", "shingle", "n"])

    counted = texts.mapInArrow(count, "size int, shingle long, n long").groupBy("size", "shingle").agg(F.sum("n").alias("n"))
    return {(row[0], row[1]): row[2] for row in counted.collect()}


def _searcher(shared: Broadcast):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return shared.value.search(texts)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS, into: str = "passages") -> DataFrame:
    """Add to each document the passages that it shares with evaluation items.

    The added column `into` (it replaces a column of that name) is a struct: n_words; n_hit, the words inside any
    occurrence of a window; items, the sorted ids of the items with such windows.  An item of fewer than
    `window_words` words is one window; one without words is never found.  NULL text has no words.  Items that
    share an id count as one, and an item without id marks words but is not listed.  Every row is kept, copies too.

    Items are taken in blocks of `block_chars`.  One block is the usual case and needs no shuffle; with more, the
    documents found so far are kept in the shared checkpoint folder between blocks.
    """
    parts = []
    for block in _blocks(benchmark, item, item_text, block_chars):
        if parts:
            docs = docs.checkpoint()
        index = WindowIndex(block, window_words)
        index.choose_prefixes(_frequencies(docs.select(text), index))
        shared = docs.sparkSession.sparkContext.broadcast(index)

        part = f"__{into}_{len(parts)}"
        docs = docs.withColumn(part, _searcher(shared)(F.col(text)))
        parts.append(part)
    hits = F.array_sort(F.flatten(F.array(*[F.col(p).getField("hits") for p in parts])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p).getField("items") for p in parts]))))
    found = F.struct(F.col(parts[0]).getField("n_words").alias("n_words"), _covered(hits).alias("n_hit"), items.alias("items"))
    return docs.withColumn(into, found).drop(*parts)


def _covered(ranges: Column) -> Column:
    """Words inside the union of sorted ranges."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(ranges, zero, lambda seen, r: F.struct(
        F.greatest(seen["end"], r["end"]).alias("end"),
        (seen["total"] + F.greatest(F.lit(0), r["end"] - F.greatest(seen["end"], r["start"]))).alias("total")), lambda seen: seen["total"])


def is_contaminated(passages: Column) -> Column:
    """True where at least a twentieth of a document's words repeat evaluation items."""
    return (passages.getField("n_hit") > 0) & (20 * passages.getField("n_hit") >= passages.getField("n_words"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, items found and whether it is contaminated."""
    found = F.col("passages")
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    return find_passages(docs, load_table(spark, root, "benchmark")).select(
        "doc_id", found.getField("n_words").alias("n_words"), found.getField("n_hit").alias("n_hit"),
        F.size(found.getField("items")).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found.getField("items")), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without the contaminated ones, all columns as they were."""
    column = "__passages"
    return find_passages(docs, benchmark, into=column).where(~is_contaminated(F.col(column))).drop(column)
