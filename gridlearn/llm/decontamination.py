"""Find benchmark items, also edited ones, in training documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches, n_words
from .words import ODD, PLAIN, Chunk, chunks, mix, window_hashes, within_text, word_hashes

#: Words of a seed.
SEED = 3
#: Words of items that one pass over the documents takes, about.
BLOCK_WORDS = 2_000_000
#: Cells of the alignments that are computed at once.
CELLS = 2_000_000
MISMATCH, GAP = 0.5, 0.5


@dataclass
class Items:
    """Items of one block: their words' hashes end to end, and seeds sorted by hash, each
    with its item and place in the item."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> Items:
        words, counts = [], []
        for chunk in chunks(table.column("text"), PLAIN):
            words.append(word_hashes(chunk))
            counts.append(chunk.counts)
        counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        at = np.flatnonzero(within_text(counts, SEED))
        seeds = window_hashes(words, SEED)[at]
        item = np.repeat(np.arange(len(counts)), counts)[at]
        order = np.argsort(seeds, kind="stable")
        return Items(table.column("id").combine_chunks(), words, bounds, seeds[order], item[order], (at - bounds[item])[order])

    def bits(self) -> np.ndarray:
        out = np.zeros(1 << 20, bool)
        out[self.seeds & np.uint64(len(out) - 1)] = True
        return out


def _hits(chunk, h: np.ndarray, seeds: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chunk's word sequences that are seeds, and the first seed equal to each."""
    runs = window_hashes(h, SEED)
    at = np.flatnonzero(bits[runs & np.uint64(len(bits) - 1)] & within_text(chunk.counts, SEED))
    first = np.searchsorted(seeds, runs[at])
    found = seeds[np.minimum(first, len(seeds) - 1)] == runs[at]
    return at[found], first[found]


def _in_text(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes of words together with their text's row."""
    return mix(words + row.astype(np.uint64) * ODD)


def _with_enough_words(items: Items, held: np.ndarray, row: np.ndarray, item: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of a text and an item can score ``least``: a score is at most the number of
    the item's words that the text holds. ``held``: the texts' words (see ``_in_text``), sorted."""
    lengths = np.diff(items.bounds)[item]
    out = np.zeros(len(row), bool)
    for some in _pieces(lengths, CELLS):
        n = lengths[some]
        first = np.cumsum(n) - n
        words = items.words[np.repeat(items.bounds[item[some]] - first, n) + np.arange(n.sum())]
        wanted = _in_text(words, np.repeat(row[some], n))
        found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
        out[some] = np.add.reduceat(found.astype(np.int64), first) >= least * n
    return out


def _pieces(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to ``most`` at most, or that hold one entry."""
    ends, lo = np.cumsum(sizes), 0
    while lo < len(sizes):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + most, side="right")))
        yield slice(lo, hi)
        lo = hi


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment (Smith-Waterman) of each row of ``items`` with that of ``texts``:
    words that match count 1, others and gaps cost a half. Gives the score and the place of
    the last text word in it. Zero is no word in ``items``, one is none in ``texts``."""
    steps = GAP * np.arange(texts.shape[1], dtype=np.float32)
    above = np.zeros(texts.shape, np.float32)
    best, last = np.zeros(len(texts), np.float32), np.zeros(len(texts), np.int64)
    for i in range(items.shape[1]):
        now = np.where(items[:, i, None] == texts, np.float32(1), np.float32(-MISMATCH))
        now[:, 1:] += above[:, :-1]
        np.maximum(now, above - np.float32(GAP), out=now)
        np.maximum(now, 0, out=now)
        # a gap in the text: the best value to the left less the distance
        above = np.maximum.accumulate(now + steps, axis=1) - steps
        at = above.argmax(axis=1)
        top = above[np.arange(len(at)), at]
        last = np.where(top > best, at, last)
        best = np.maximum(best, top)
    return best, last


def _aligned(items: Items, least: float):
    bits = items.bits()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), PLAIN):
                h = word_hashes(chunk)
                at, first = _hits(chunk, h, items.seeds, bits)
                if not len(at):
                    continue
                held = np.sort(_in_text(h, chunk.rows))
                n = np.searchsorted(items.seeds, items.seeds[first], side="right") - first
                for some in _pieces(n, CELLS):
                    row, item, score, last = _passages(items, chunk, h, held, at[some], first[some], n[some], least)
                    if len(row):
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(chunk.first + row)), items.ids.take(pa.array(item)),
                            pa.array(score), pa.array(last)], ["doc_id", "item_id", "score", "last_word"])
    return run


def _passages(items: Items, chunk: Chunk, h: np.ndarray, held: np.ndarray, at: np.ndarray, first: np.ndarray,
              n: np.ndarray, least: float):
    """Text, item, score and last word of the passages around the places ``at`` that reach
    ``least``. Each place holds a seed that ``n`` items share, from ``first`` on."""
    seed = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    at, item = np.repeat(at, n), items.item[seed]
    row, start = chunk.rows[at], at - items.place[seed]
    pair, which = np.unique(row * len(items.ids) + item, return_inverse=True)
    keep = _with_enough_words(items, held, pair // len(items.ids), pair % len(items.ids), least)[which]
    row, item, start = row[keep], item[keep], start[keep]
    size = np.diff(items.bounds)[item]
    # hits on nearly the same diagonal are one passage
    _, one = np.unique(np.stack([row, item, start // np.maximum(size // 4, 1)]), axis=1, return_index=True)
    row, item, size, start = row[one], item[one], size[one], start[one]
    slack = size // 2 + 2
    lo = np.maximum(start - slack, chunk.bounds[row])
    hi = np.minimum(start + size + slack, chunk.bounds[row + 1])
    score, last = np.zeros(len(row)), np.zeros(len(row), np.int64)
    order = np.argsort(size)
    while len(order):
        wide = (hi - lo)[order]
        some = order[:max(1, int(np.searchsorted(np.maximum.accumulate(wide) * np.arange(1, len(wide) + 1), CELLS)))]
        order = order[len(some):]
        a = _rows(items.words, items.bounds[item[some]], items.bounds[item[some] + 1], 0)
        b = _rows(h, lo[some], hi[some], 1)
        score[some], last[some] = align(a, b)
        last[some] += lo[some]
    keep = np.flatnonzero(score >= least * size)
    return row[keep], item[keep], score[keep] / size[keep], last[keep] - chunk.bounds[row[keep]]


def _rows(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, filler: int) -> np.ndarray:
    width = np.arange(int((hi - lo).max()))
    at = lo[:, None] + width
    return np.where(at < hi[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(filler))


def find_leaks(df: DataFrame, items: DataFrame, least: float = 0.5, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text") -> DataFrame:
    """One row (``key``, ``item_key``, ``score``, ``last_word``) per document and item that it holds.

    Seeds are sequences of three words, A-Z in lower case and without ASCII punctuation.
    Every seed of an item, frequent or not, joins it to passages, so an edited copy is found
    by any three words in a row that it kept. Passages of documents that hold enough of the
    item's words are aligned with it word by word. The score is the alignment's (see
    ``align``) over the item's length: 1 for a copy, and 0.7 with each fifth word replaced,
    whether or not other documents hold the item too. Passages of ``least`` or more are reported, the best one
    per pair, with the place of its last word.

    Items are taken in blocks of about BLOCK_WORDS words, each with a pass over the
    documents, so nothing grows with the benchmark or with how often an item leaked.
    Items under three words, and null or empty texts, match nothing. Equal items are all
    reported. Rows that repeat a key are one document.
    """
    items = items.select(F.col(item_key).alias("id"), F.col(text).alias("text"))
    words = items.agg(F.sum(n_words(F.col("text")))).first()[0] or 0
    blocks = max(1, -(-words // BLOCK_WORDS))
    docs = df.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, last_word long"
    found = df.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        some = Items.of(items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow())
        if not len(some.seeds):
            continue
        found = found.unionByName(map_batches(docs, _aligned(some, least), schema))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("b"))
    return best.select(F.col("doc_id").alias(key), F.col("item_id").alias(item_key), "b.score", "b.last_word")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, with an alignment score."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
