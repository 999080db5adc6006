"""Ranked search: the documents that match the words of a query best.

Documents are read once and reduced to how often each word of the queries occurs in them.  These short lists are then scored
where they lie, a few thousand documents at a time, term by term: the rarest first, as they are worth most.  As soon as the
terms that remain can't lift a new document to the k-th best score known, no further documents are taken up, and only those that
may still reach it are scored to the end.  Each task returns its best documents for each query, so little is shuffled.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.  With N documents that have
words, df of them holding a term, n words in a document and L in all, a term that occurs tf times adds

    w * ((1000000000 * tf) div (1000 * tf + 12 * m)),  w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))),  m = 75 + (25 * n * N) div L

which is a BM25 score in whole numbers.  Terms are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.sqltext import ident
from skyledger.llm.components import stored
from skyledger.llm.words import fingerprint_words, text_bytes, word_chunks
from skyledger.sources.tables import load_table

BEST = 20
#: Queries are taken in blocks of so many characters: what each task holds in memory is bounded.
BLOCK_CHARS = 1_000_000
#: The best documents of a query are merged in so many groups first, so that no task gets those of all tasks.
MERGE_GROUPS = 64


class Queries(NamedTuple):
    """The distinct terms of several queries, sorted, and for each query its terms (as places in them) and their repeats."""
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def parse_queries(texts: list[str]) -> Queries:
    words, starts = fingerprint_words(*text_bytes(pa.array(texts, pa.string())))
    vocabulary = np.unique(words)
    found = [np.unique(words[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
    return Queries(vocabulary, [np.searchsorted(vocabulary, terms) for terms, _ in found], [n for _, n in found])


def _query_blocks(queries: DataFrame, block_chars: int) -> Iterator[list]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row[1])
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For each text (columns id, text): id, n_words, and the terms of `vocabulary` in it with how often each occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, words, starts in word_chunks(batch.column(1)):
                texts = len(starts) - 1
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = np.flatnonzero(known[place] == words)
                owner = np.searchsorted(starts, hit, side="right") - 1
                pairs, n = np.unique(owner * len(known) + place[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(texts + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, texts), pa.array(np.diff(starts)),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % len(known)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(n.astype(np.int32)))], names=["id", "n_words", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n_words long, terms array<int>, counts array<int>")


class Scorer:
    """Finds the best documents of each query, one batch of documents after another."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, words: int, best: int):
        self.weights, self.documents, self.words, self.best = weights, documents, words, best
        # Rare terms weigh most and come first.
        self.queries = [(terms[order], repeats[order]) for terms, repeats in zip(queries.terms, queries.repeats)
                        for order in [np.argsort(-weights[terms], kind="stable")]]

    def start(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The scores and ids known for each query before any document was seen."""
        return [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.queries)

    def add(self, known: list, ids: np.ndarray, n_words: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Score a batch of documents and merge their best into `known`."""
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        length = 75 + (25 * n_words * self.documents) // max(self.words, 1)
        counts = counts.astype(np.int64)
        worth = self.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * length[owner]))
        order = np.argsort(terms, kind="stable")  # keeps documents in order within a term
        owner, worth = owner[order], worth[order]
        edges = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
        most = np.zeros(len(self.weights), np.int64)
        used = np.flatnonzero(np.diff(edges))
        if len(used):
            most[used] = np.maximum.reduceat(worth, edges[used])
        for i, (own, repeats) in enumerate(self.queries):
            postings = [(owner[edges[t]:edges[t + 1]], worth[edges[t]:edges[t + 1]] * n) for t, n in zip(own, repeats)]
            found, scores = self._score(postings, most[own] * repeats, len(ids), known[i][0])
            if len(found):
                scores, names = np.concatenate([known[i][0], scores]), np.concatenate([known[i][1], ids[found]])
                top = np.lexsort((names, -scores))[:self.best]
                known[i] = scores[top], names[top]

    def _score(self, postings: list[tuple[np.ndarray, np.ndarray]], bounds: np.ndarray, documents: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best, and their exact scores.

        `known` are the best scores of earlier documents, highest first; a document below the last of a full list has no place in it.
        """
        remaining = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        least = int(known[-1]) if len(known) == self.best else 1
        totals = np.zeros(documents, np.int64)
        taken = 0
        while taken < len(postings) and remaining[taken] >= least:
            where, worth = postings[taken]
            totals[where] += worth
            taken += 1
            if np.count_nonzero(totals) >= self.best:
                least = max(least, int(np.partition(totals, documents - self.best)[documents - self.best]))
        found = np.flatnonzero((totals > 0) & (totals + remaining[taken] >= least))
        scores = totals[found]
        for where, worth in postings[taken:]:
            if not len(where) or not len(found):
                continue
            place = np.minimum(np.searchsorted(where, found), len(where) - 1)
            scores += np.where(where[place] == found, worth[place], 0)
        return found[scores >= least], scores[scores >= least]


def best_of(rows: DataFrame, best: int, query: str = "query") -> DataFrame:
    """The rows of highest score for each query, ties by id, and their rank from 1."""
    order = [F.desc("score"), F.asc("id")]
    groups = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS)))
    for keys in ([query, "part"], [query]):
        groups = groups.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return groups.drop("part")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The `best` documents for each query with a score above 0: query_id, rank (from 1), id_column, score.

    Ids of documents are whole numbers; equal scores are ranked by them.  NULL and empty texts have no words: such documents
    aren't found, such queries find nothing.  Documents without an id count in the statistics but aren't listed.  Repeated rows
    are documents of their own; so are repeated queries, whose lists are then returned once for each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.expr(ident(id_column)).cast("long").alias("id"), F.expr(ident(text)).alias("text"))
    queries = queries.select(F.expr(ident(query_id)).alias("id"), F.coalesce(F.expr(ident(query_text)), F.lit("")).alias("text"))
    kind = queries.schema["id"].dataType
    results = []
    for block in _query_blocks(queries, block_chars):
        parsed = parse_queries([row[1] for row in block])
        if not len(parsed.vocabulary):
            continue
        lists = stored(count_terms(texts, parsed.vocabulary), "term-counts")
        n_docs, n_words = lists.where("n_words > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
        holding = np.zeros(len(parsed.vocabulary), np.int64)
        for term, n in lists.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row a query term
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        shared = spark.sparkContext.broadcast(Scorer(parsed, weights, n_docs, n_words, best))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scorer = shared.value
            known = scorer.start()
            for batch in batches:
                terms, counts = batch.column(2), batch.column(3)
                if len(batch):
                    scorer.add(known, batch.column(0).to_numpy(), batch.column(1).to_numpy(), terms.offsets.to_numpy() - terms.offsets[0].as_py(),
                               terms.flatten().to_numpy(), counts.flatten().to_numpy())
            sizes = [len(scores) for scores, _ in known]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(known)), sizes)), pa.array(np.concatenate([i for _, i in known])),
                                              pa.array(np.concatenate([s for s, _ in known]))], names=["query", "id", "score"])

        found = best_of(lists.where("id is not null").mapInArrow(score, "query long, id long, score long"), best)
        names = F.broadcast(spark.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"query long, name {kind.simpleString()}"))
        results.append(found.join(names, "query").select(F.col("name").alias(query_id), F.col("rank"), F.col("id").alias(id_column), "score"))
    if not results:
        return spark.createDataFrame([], f"{ident(query_id)} {kind.simpleString()}, rank int, {ident(id_column)} long, score long")
    return reduce(DataFrame.union, results)


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each evaluation item best."""
    return search(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
