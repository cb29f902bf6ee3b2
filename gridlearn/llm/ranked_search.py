"""Ranked full-text search: the best documents for each of many queries.

A document's score for a query sums, over the query's terms, the term's weight (rare terms
weigh more) times a share that grows with its occurrences and shrinks with the length of
the document. All arithmetic is on whole numbers, so scores do not depend on how the
documents are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches, saved
from .words import PLAIN, Chunk, chunks, word_hashes

#: Queries answered in one pass over the documents, about.
BLOCK = 4096
#: (document, term) pairs that a task indexes at once, about.
SEGMENT = 2_000_000
#: Value that stands for a null key: it sorts last.
NO_KEY = np.iinfo(np.int64).max


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = []
        for chunk in chunks(batch.column(1), PLAIN):
            hashes, bounds = word_hashes(chunk).view(np.int64), chunk.bounds
            terms += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["query", "terms"])


def _postings(chunk: Chunk, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number in the sorted ``vocabulary`` and occurrences of each of its terms in each text."""
    h = word_hashes(chunk).view(np.int64)
    term = np.searchsorted(vocabulary, h)
    known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == h)
    code, tf = np.unique(chunk.rows[known] * len(vocabulary) + term[known], return_counts=True)
    return code // len(vocabulary), code % len(vocabulary), tf


def _count(vocabulary: np.ndarray):
    """Documents that hold each term; under -1 those with any term, and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, texts, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for chunk in chunks(batch.column(0), PLAIN):
                holding += np.bincount(_postings(chunk, vocabulary)[1], minlength=len(vocabulary))
                texts += int((chunk.counts > 0).sum())
                total += int(chunk.counts.sum())
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(holding[at], texts)), pa.array(np.append(0 * at, total))],
            ["term", "texts", "total"])
    return run


@dataclass
class Queries:
    """A block of queries, and what their scores need to know of all documents.

    ``terms`` holds for each query its terms' numbers in ``vocabulary``, rarest first.
    """

    numbers: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    terms: list[np.ndarray]
    texts: int
    total: int
    k: int

    def scores(self, term: np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``tf`` occurrences of a term add to the score of a text of ``length`` terms."""
        norm = 50 + 50 * length * self.texts // max(1, self.total)
        return self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))


@dataclass
class _Best:
    """The best documents so far for one query, best first."""

    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, keys: np.ndarray, k: int) -> None:
        scores, keys = np.concatenate([self.scores, scores]), np.concatenate([self.keys, keys])
        order = np.lexsort((keys, -scores))[:k]
        self.scores, self.keys = scores[order], keys[order]

    def least(self, k: int) -> int:
        """A document needs this score to be among the best ``k``, as far as known."""
        return int(self.scores[-1]) if len(self.scores) == k else 1


def kth_largest_of(values: np.ndarray, k: int) -> int:
    return int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0


def accumulate(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> np.ndarray:
    """Scores of ``size`` documents from a query's postings, taken term by term.

    ``lists`` has for each term, rarest first, its documents and what it adds to each. A
    document gets an accumulator when a term first meets it. Once the terms that are left
    cannot lift a new document to the k-th best partial score (or to ``least``), no more
    accumulators are created; those that exist are kept exact. A document without one, whose
    score is returned as 0, is therefore not among the best k, nor tied with the last.
    """
    scores = np.zeros(size, np.int64)
    left = sum(int(adds.max()) for _, adds in lists)
    creating = True
    for docs, adds in lists:
        if creating and left < max(least, kth_largest_of(scores, k)):
            creating = False
        if not creating:
            met = scores[docs] > 0
            docs, adds = docs[met], adds[met]
        scores[docs] += adds
        left -= int(adds.max()) if creating else 0
    return scores


def _search(queries: Queries):
    def best_of(segment: list[tuple], best: list[_Best]) -> None:
        """Search the documents of ``segment``: per chunk their keys, lengths and postings."""
        keys = np.concatenate([s[0] for s in segment])
        lengths = np.concatenate([s[1] for s in segment])
        at = np.cumsum([0] + [len(s[0]) for s in segment])
        docs = np.concatenate([s[2] + first for s, first in zip(segment, at)])
        terms, tf = (np.concatenate([s[i] for s in segment]) for i in (3, 4))
        order = np.argsort(terms, kind="stable")
        docs, terms = docs[order], terms[order]
        adds = queries.scores(terms, tf[order], lengths[docs])
        bounds = np.searchsorted(terms, np.arange(len(queries.vocabulary) + 1))
        for wanted, found in zip(queries.terms, best):
            lists = [(docs[a:b], adds[a:b]) for a, b in zip(bounds[wanted], bounds[wanted + 1]) if a < b]
            least = found.least(queries.k)
            scores = accumulate(lists, len(keys), queries.k, least)
            good = np.flatnonzero(scores >= max(least, kth_largest_of(scores, queries.k)))
            found.add(scores[good], keys[good], queries.k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, segment, size = [_Best() for _ in queries.terms], [], 0
        for batch in batches:
            keys = batch.column(0).fill_null(NO_KEY).to_numpy()
            for chunk in chunks(batch.column(1), PLAIN):
                postings = _postings(chunk, queries.vocabulary)
                segment.append((keys[chunk.first:chunk.last], chunk.counts, *postings))
                size += len(postings[0]) + len(chunk.counts)
                if size >= SEGMENT:
                    best_of(segment, best)
                    segment, size = [], 0
        if segment:
            best_of(segment, best)
        for number, found in zip(queries.numbers, best):
            keys = pa.array(found.keys, mask=found.keys == NO_KEY)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), number)), keys, pa.array(found.scores)], ["query", "key", "score"])
    return run


def _prepared(terms: pa.Table, docs: DataFrame, k: int) -> Queries:
    """The queries of ``terms`` with the statistics of all ``docs``."""
    lists = [np.array(t, np.int64) for t in terms.column("terms").to_pylist()]
    vocabulary = np.unique(np.concatenate([*lists, np.zeros(1, np.int64)]))
    counts = map_batches(docs.select("text"), _count(vocabulary), "term long, texts long, total long")
    # one row per term of the block's queries
    counts = counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("total").alias("total")).toArrow().to_pandas()
    all_texts = counts[counts["term"] == -1]
    texts, total = int(all_texts["texts"].sum()), int(all_texts["total"].sum())
    counts = counts[counts["term"] >= 0]
    holding = np.zeros(len(vocabulary), np.int64)
    holding[counts["term"]] = counts["texts"]
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    # terms without weight add nothing
    numbers = [np.searchsorted(vocabulary, t) for t in lists]
    numbers = [t[(holding[t] > 0) & (weights[t] > 0)] for t in numbers]
    numbers = [t[np.lexsort((t, holding[t]))] for t in numbers]
    return Queries(terms.column("query").to_numpy(), vocabulary, weights, numbers, texts, total, k)


def search(df: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """(``query_key``, ``rank``, ``key``, ``score``): the ``k`` best rows of ``df`` for each of ``queries``.

    A term is a run of ASCII letters, digits and other characters beyond ASCII; A-Z count as
    a-z. A query's terms count once. Fewer than ``k`` rows are returned where fewer hold a
    term of the query. Equal scores rank by ``key``, a whole number, null last.

    Queries are answered in blocks of about BLOCK; each passes over the documents twice,
    once for the statistics and once for the scores. Each task indexes its documents,
    searches them term by term, and returns its best k, from which the best of all follow.

    Null and empty texts have no terms: as documents they are never found, as queries they
    find nothing. Repeated rows of ``df`` are found as often as they occur, and repeated
    queries are answered one by one. Empty tables give an empty result.
    """
    docs = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    items = saved(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_key).alias("item"),
                                 F.col(query_text).alias("text")), "queries")
    blocks = -(-items.count() // BLOCK) or 1
    found = None
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text")
        terms = map_batches(chosen, _query_terms, "query long, terms array<long>").toArrow()
        best = map_batches(docs, _search(_prepared(terms, docs, k)), "query long, key long, score long")
        found = best if found is None else found.union(best)

    # a query has k rows from each task: first the best of each group of tasks, then those of all
    order = [F.desc("score"), F.asc_nulls_last("key")]
    groups = found.withColumn("tasks", F.pmod(F.spark_partition_id(), F.lit(256)))
    groups = groups.withColumn("rank", F.row_number().over(Window.partitionBy("query", "tasks").orderBy(*order)))
    ranked = groups.filter(F.col("rank") <= k).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    ranked = ranked.filter(F.col("rank") <= k).join(items.select("query", "item"), "query")
    return ranked.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)
