"""Select documents that read like a target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches, saved
from .words import LOWER, chunks, window_hashes, within_text, word_hashes

#: Counters for words, and as many for pairs of words.
BUCKETS = 1 << 16
#: Occurrences that a counter needs before its ratio moves far from 1.
PRIOR = 20.0
#: Examples of the target that the target model is learned from, at most about.
MAX_EXAMPLES = 200_000


def _features(chunk) -> tuple[np.ndarray, np.ndarray]:
    """Counter and row of each word and each pair of neighbouring words."""
    h, rows = word_hashes(chunk), chunk.rows
    pairs = within_text(chunk.counts, 2)
    low = np.uint64(BUCKETS - 1)
    feature = np.concatenate([h & low, (window_hashes(h, 2)[pairs] & low) + np.uint64(BUCKETS)]).astype(np.int64)
    return feature, np.concatenate([rows, rows[:len(pairs)][pairs]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
    for batch in batches:
        wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for chunk in chunks(batch.column(0), LOWER):
            feature, row = _features(chunk)
            raw += np.bincount(feature, minlength=2 * BUCKETS)
            target += np.bincount(feature[wanted[chunk.first + row]], minlength=2 * BUCKETS)
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(raw[at]), pa.array(target[at])], ["feature", "raw", "target"])


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.zeros(0)]
            for chunk in chunks(batch.column(1), LOWER):
                feature, row = _features(chunk)
                out.append(np.bincount(row, ratios[feature], chunk.last - chunk.first))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(out))], ["k", "log_ratio"])
    return run


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest of the doubles in ``column``: counts in 1024 equal bins, then in
    those of the bin that holds it, until that bin's values are all equal."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    while lo < hi:
        width = (hi - lo) / 1024
        inside = df.filter(F.col(column).between(lo, hi))
        place = F.least(F.floor((F.col(column) - lo) / width), F.lit(1023)) if width > 0 else F.lit(0)
        bins = inside.groupBy(place.alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
        for r in sorted(bins.collect(), key=lambda r: -r["b"]):
            if r["n"] >= k:
                lo, hi = r["lo"], r["hi"]
                break
            k -= r["n"]
    return lo


def resample(df: DataFrame, examples: DataFrame, share: float, seed: int, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """(``key``, ``log_ratio``, ``score``, ``kept``) for each row of ``df``.

    Two generative models are bags of hashed words and word pairs: one counts all texts,
    the other those whose key is in ``examples``. ``log_ratio`` is a text's log probability
    under the second less that under the first, ratios of rare features being drawn
    towards 1. ``score`` adds Gumbel noise, seeded by key, and the ``share`` of all rows with
    the highest scores is kept: a sample without replacement, weighted by the ratio.

    At most about MAX_EXAMPLES examples are used, chosen by a hash of the key; all of ``df``
    is counted and scored. Null and empty texts have a ratio of 0. Rows that tie with the
    last one kept are kept too. Without examples the sample is uniform.
    """
    docs = df.select(F.col(key).alias("k"), F.col(text).alias("text"))
    examples = examples.select(F.col(key).alias("e")).filter("e is not null").distinct()
    use = min(1.0, MAX_EXAMPLES / max(1, examples.count()))
    examples = examples.filter(F.pmod(F.xxhash64("e"), F.lit(1_000_000)) < use * 1_000_000)
    # bounded by MAX_EXAMPLES
    flagged = docs.join(F.broadcast(examples), F.col("k") == F.col("e"), "left")
    counts = map_batches(flagged.select("text", F.col("e").isNotNull().alias("wanted")), _count,
                         "feature long, raw long, target long")
    counts = counts.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    counts = counts.toArrow().to_pandas()  # 2 * BUCKETS rows at most
    raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    raw[counts["feature"]], target[counts["feature"]] = counts["raw"], counts["target"]
    for half in (slice(0, BUCKETS), slice(BUCKETS, None)):
        raw[half] *= target[half].sum() / max(1.0, raw[half].sum())
    ratios = np.log((target + PRIOR) / (raw + PRIOR))

    kind = docs.schema["k"].dataType.simpleString()
    scored = map_batches(docs, _score(ratios), f"k {kind}, log_ratio double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "k"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = saved(scored.withColumn("score", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    k = round(share * scored.count())
    least = kth_largest(scored, "score", k) if k else float("inf")
    return scored.select(F.col("k").alias(key), "log_ratio", "score", (F.col("score") >= least).alias("kept"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents that reads like those labelled good and not toxic. It is as
    large a share as these are of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").filter("quality is not null and toxic is not null")
    good = labels.filter("quality = 1 and toxic = 0")
    share = good.count() / max(1, labels.count())
    return resample(read_table(spark, data_dir, "documents"), good, share, seed=29)
