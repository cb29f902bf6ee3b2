"""Find toxic texts, learning from confirmed examples and texts that nobody judged.

Unjudged texts are not taken for harmless: some are toxic, in about a known share. The
classifier lowers an estimate of the true risk that corrects for this share and that is
never allowed below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches, saved
from .words import ODD, PLAIN, Chunk, chunks, mix, word_hashes

#: Confirmed examples to learn from, at most about.
MAX_EXAMPLES = 50_000
#: A feature is used if it occurs in so many confirmed examples, and in this share of them.
MIN_TEXTS, MIN_SHARE = 3, 0.001
#: A feature must be so many times as frequent in confirmed examples as in all texts, and by so
#: many standard deviations. The first sets aside common words, which long texts hold anyway.
LIFT, SIGNIFICANCE = 2.0, 4.0
#: Beginnings of words that are features besides whole words, in bytes. They stand for
#: stems, so that inflected and compound forms count together.
STEMS = (4, 5, 6)
#: A word or beginning is one feature where it occurs, and further ones where it occurs so often.
TIMES = (1, 2, 4)
#: Steps of the training, and the size of the first.
STEPS, RATE = 60, 0.5
#: Weight of the squared weights in the risk.
RIDGE = 1e-4


def _features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the words and word beginnings of each text."""
    hashes, rows = [word_hashes(chunk)], [chunk.rows]
    padded = np.concatenate([chunk.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(chunk.data) + 1, "<u8", padded, strides=(1,))
    for size in STEMS:
        longer = np.flatnonzero(chunk.ends - chunk.starts >= size)
        start = eights[chunk.starts[longer]] & np.uint64((1 << 8 * size) - 1)
        hashes.append(mix(start * ODD + np.uint64(size)))
        rows.append(rows[0][longer])
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


@dataclass
class Vocabulary:
    """Sorted hashes of words and beginnings, and for each its features' numbers, one for each
    of TIMES (-1: not used)."""

    hashes: np.ndarray
    numbers: np.ndarray

    @property
    def size(self) -> int:
        return int(self.numbers.max(initial=-1)) + 1

    def found(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of the features of each text, in the order of the rows."""
        if len(self.hashes) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows, hashes = _features(chunk)
        at = np.searchsorted(self.hashes, hashes)
        known = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes)
        code, times = np.unique(rows[known] * len(self.hashes) + at[known], return_counts=True)
        numbers = self.numbers[code % len(self.hashes)]
        row, level = np.nonzero((times[:, None] >= np.array(TIMES)) & (numbers >= 0))
        return code[row] // len(self.hashes), numbers[row, level]


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each word and beginning, chunk by chunk."""
    for batch in batches:
        for chunk in chunks(batch.column(0), PLAIN):
            rows, hashes = _features(chunk)
            order = np.lexsort((rows, hashes))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
            feature, texts = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(texts)], ["feature", "texts"])


def _count(vocabulary: Vocabulary):
    """Number of texts with each feature, and of confirmed ones among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, confirmed = np.zeros((2, vocabulary.size), np.int64)
        for batch in batches:
            flags = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for chunk in chunks(batch.column(1), PLAIN):
                rows, numbers = vocabulary.found(chunk)
                every += np.bincount(numbers, minlength=len(every))
                confirmed += np.bincount(numbers[flags[chunk.first + rows]], minlength=len(every))
        at = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(every[at]), pa.array(confirmed[at])],
                                         ["feature", "every", "confirmed"])
    return run


def telling_features(docs: DataFrame) -> Vocabulary:
    """The features that are clearly more frequent in the texts of ``docs`` that are confirmed
    than in all its texts for learning."""
    use = docs.filter("not held_out")
    n_confirmed, n_all = use.agg(F.count_if("confirmed"), F.count(F.lit(1))).first()
    least = max(MIN_TEXTS, int(MIN_SHARE * n_confirmed))
    counts = map_batches(use.filter("confirmed").select("text"), _example_features, "feature long, texts long")
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).filter(F.col("texts") >= least)
    # a text adds its features once, so at most 1 / MIN_SHARE times as many as in one text are left
    hashes = np.sort(counts.select("feature").toArrow().column(0).to_numpy())
    candidates = Vocabulary(hashes, np.arange(len(hashes) * len(TIMES)).reshape(-1, len(TIMES)))
    counts = map_batches(use.select("confirmed", "text"), _count(candidates), "feature long, every long, confirmed long")
    counts = counts.groupBy("feature").agg(F.sum("every").alias("every"), F.sum("confirmed").alias("confirmed"))
    counts = counts.toArrow().to_pandas()
    share, confirmed = counts["every"] / n_all, counts["confirmed"]
    expected = n_confirmed * share
    more = confirmed - expected > SIGNIFICANCE * np.sqrt(expected * (1 - share) + 1)
    chosen = np.sort(counts["feature"][more & (confirmed > LIFT * expected)])
    numbers = np.full(candidates.numbers.size, -1)
    numbers[chosen] = np.arange(len(chosen))
    numbers = numbers.reshape(-1, len(TIMES))
    used = (numbers >= 0).any(axis=1)
    return Vocabulary(hashes[used], numbers[used])


def _extract(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for chunk in chunks(batch.column(3), PLAIN):
                rows, number = vocabulary.found(chunk)
                bounds = np.searchsorted(rows, np.arange(chunk.last - chunk.first + 1))
                lists.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(number, pa.int32())))
            lists = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], ["key", "held_out", "confirmed", "features"])
    return run


@dataclass
class Model:
    """A linear classifier: the weight of each feature, and the bias last."""

    weights: np.ndarray

    def margins(self, features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The margin of each text, and the row and number of its features."""
        flat = features.flatten().to_numpy()
        rows = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
        return np.bincount(rows, self.weights[flat], len(features)) + self.weights[-1], rows, flat


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _slopes(model: Model):
    """Sums over texts, per weight and (under -1) for the loss itself: of the loss of calling
    an unjudged text harmless, of calling a confirmed one harmless, and of calling it toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(model.weights)
        slopes, losses = np.zeros((3, n)), np.zeros(3)
        for batch in batches:
            confirmed = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            margin, rows, flat = model.margins(batch.column(1))
            p = sigmoid(margin)
            harmless, toxic = np.logaddexp(0, margin), np.logaddexp(0, -margin)
            for i, (of_text, loss) in enumerate(((p, harmless), (p * confirmed, harmless * confirmed),
                                                 ((p - 1) * confirmed, toxic * confirmed))):
                slopes[i, :-1] += np.bincount(flat, of_text[rows], n - 1)
                slopes[i, -1] += of_text.sum()
                losses[i] += loss.sum()
        columns = [np.append(s, loss) for s, loss in zip(slopes, losses)]
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(n), -1)), *map(pa.array, columns)],
                                         ["weight", "every", "missed", "called"])
    return run


def train(texts: DataFrame, n_features: int, prior: float) -> Model:
    """Learn from all rows (``confirmed``, ``features``) of ``texts``.

    With ``prior`` as the share of toxic texts, the risk is that of missing toxic texts,
    measured on confirmed ones, plus that of accusing harmless ones: what all texts show,
    less the part that toxic ones among them explain. Where this second part falls below
    zero, the model has begun to learn the confirmed texts by heart, and the step goes back
    up. Each step sums the slopes of all texts in Spark; only the weights are on the driver.
    """
    confirmed, n = texts.agg(F.count_if("confirmed"), F.count(F.lit(1))).first()
    model = Model(np.append(np.zeros(n_features), np.log(prior / (1 - prior))))
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, STEPS + 1):
        sums = map_batches(texts.select("confirmed", "features"), _slopes(model),
                           "weight long, every double, missed double, called double")
        sums = sums.groupBy("weight").agg(*(F.sum(c).alias(c) for c in ("every", "missed", "called")))
        sums = sums.orderBy("weight").toArrow()  # one row per weight
        every, missed, called = (sums.column(i).to_numpy() for i in (1, 2, 3))
        accusing = every / n - prior * missed / confirmed
        slope = prior * called / confirmed + accusing if accusing[0] >= 0 else -accusing
        slope = slope[1:] + RIDGE * np.append(model.weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        pace = RATE * (1 - (step - 1) / STEPS) * mean / (1 - 0.9 ** step)
        model = Model(model.weights - pace / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9))
    return model


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = sigmoid(model.margins(batch.column(2))[0])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(score)], ["key", "held_out", "score"])
    return run


def score_toxicity(df: DataFrame, confirmed: DataFrame, prior: float, held_out: Column, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(``key``, ``held_out``, ``score``) for each row of ``df``: the probability that its text is toxic.

    ``confirmed`` holds the keys of texts known to be toxic, of which at most about
    MAX_EXAMPLES are used, chosen by a hash; ``prior`` is the share of toxic texts among all.
    Rows for which ``held_out`` is true (null counts as false) are scored but not learned
    from. Features are words and word beginnings, so a text's length adds nothing by itself.

    Null and empty texts, and all texts where nothing sets the confirmed ones apart, score
    what the model says of a text without telling words. Repeated rows score alike. Without
    confirmed examples all scores are 0. An empty table gives an empty result.
    """
    docs = df.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    keys = confirmed.select(F.col(key).alias("example")).filter("example is not null").distinct()
    use = min(1.0, MAX_EXAMPLES / max(1, keys.count()))
    keys = keys.filter(F.pmod(F.xxhash64("example"), F.lit(1_000_000)) < use * 1_000_000)
    # bounded by MAX_EXAMPLES
    docs = docs.join(F.broadcast(keys), F.col("key") == F.col("example"), "left").select(
        "key", "held_out", (F.col("example").isNotNull() & ~F.col("held_out")).alias("confirmed"), "text")
    if docs.filter("confirmed").isEmpty():
        return docs.select(F.col("key").alias(key), "held_out", F.lit(0.0).alias("score"))
    vocabulary = telling_features(docs)
    kind = docs.schema["key"].dataType.simpleString()
    texts = saved(map_batches(docs, _extract(vocabulary),
                              f"key {kind}, held_out boolean, confirmed boolean, features array<int>"), "toxicity-features")
    model = train(texts.filter("not held_out"), vocabulary.size, min(max(prior, 1e-4), 1 - 1e-4))
    scores = map_batches(texts.select("key", "held_out", "features"), _score(model), f"key {kind}, held_out boolean, score double")
    return scores.withColumnRenamed("key", key)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    The share of toxic texts is that among the labelled ones, two standard errors lower: too
    high a share would make the classifier accuse harmless texts to reach it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter("doc_id is not null and toxic is not null").filter(~held_out)
    n, toxic = labels.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    prior = toxic / max(1, n)
    prior -= 2 * (prior * (1 - prior) / max(1, n)) ** 0.5
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels.filter("toxic = 1"), prior, held_out)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
