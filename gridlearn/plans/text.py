"""Text and sparse features: words, letter tokens and byte n-grams of review titles,
and classifiers over them and over the sparse blocks of signals.

Vocabularies are global top-k lists: words are counted by one grouping, and the top k
come from an ordered limit (per-partition top k, then a merge), so no task sees all
words. The vocabulary is at most k rows by construction, which bounds its broadcast.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bayes
from ..operators import evaluate as ev
from ..operators.learning import fit_classifier
from ..operators.prepare import class_counts, sparse_partitions
from ..operators.sampling import in_sample
from ..session import new_work_dir, persist_table, read_table, ship_package
from ..sources.sparse import parsed_entries, well_formed

WORD_SPLIT = "[ \t\r\n]+"
LETTERS = "\\p{L}+"


def words(title: Column) -> Column:
    """Maximal runs of characters other than space, tab, CR and LF."""
    return F.filter(F.split(F.coalesce(title, F.lit("")), WORD_SPLIT), lambda w: w != "")


def letter_tokens(title: Column) -> Column:
    """Maximal runs of Unicode letters, each letter mapped to its one lower-case letter: a
    final capital sigma and a dotted capital I too, which ``lower`` treats by context."""
    return F.transform(F.regexp_extract_all(F.coalesce(title, F.lit("")), F.lit(LETTERS), 0),
                       lambda t: F.lower(F.translate(t, "\u03a3\u0130", "\u03c3i")))


def _byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each byte 1- to 3-gram of UTF-8 texts; a code is the length, then the bytes."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(len(values)), lengths)
    left = np.repeat(offsets[1:] - offsets[0], lengths) - np.arange(len(data))
    found, code = [], np.zeros(len(data), np.int64)
    for n in (1, 2, 3):
        code = (code[:len(data) - n + 1] << 8) + data[n - 1:]
        whole = left[:len(code)] >= n
        found.append((rows[:len(code)][whole], (n << 24) + code[whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ngram_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            codes, n = np.unique(_byte_ngrams(batch.column(0))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], ["code", "n"])


def _ngram_counts(chosen: np.ndarray):
    """Per row of (key, text), the count of each n-gram whose code is among the sorted ``chosen``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(chosen):
                rows, codes = _byte_ngrams(batch.column(1))
                place = np.minimum(np.searchsorted(chosen, codes), len(chosen) - 1)
                among = chosen[place] == codes
                cells, n = np.unique(rows[among] * len(chosen) + place[among], return_counts=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(cells // len(chosen))),
                                                  pa.array(chosen[cells % len(chosen)]), pa.array(n)], ["k", "code", "n"])
    return run


def vocabulary(tokens: DataFrame, k: int) -> DataFrame:
    """(term, total) of the ``k`` most frequent terms, ties by binary order."""
    counted = tokens.groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    return counted.orderBy(F.desc("total"), F.asc("term")).limit(k)


def term_counts(df: DataFrame, key: str, terms: Column, k: int, work: str, name: str) -> DataFrame:
    """(key, term, count) over the top-``k`` vocabulary; the vocabulary is written too."""
    tokens = df.select(key, F.explode(terms).alias("term"))
    vocab = persist_table(vocabulary(tokens, k), os.path.join(work, f"{name}-vocabulary"))
    # at most k rows: a bounded broadcast
    return tokens.join(F.broadcast(vocab.select("term")), "term").groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("count"))


def review_word_features(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Counts of the 1000 most frequent title words per review."""
    work = new_work_dir(spark, "review-words")
    out = term_counts(read_table(spark, data_dir, "reviews"), "review_id", words(F.col("title")), k, work, "word")
    return out.select("review_id", F.col("term").alias("word"), "count")


def review_token_features(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Counts of the 200 most frequent lower-cased letter tokens per review."""
    work = new_work_dir(spark, "review-tokens")
    out = term_counts(read_table(spark, data_dir, "reviews"), "review_id", letter_tokens(F.col("title")), k, work,
                      "token")
    return out.select("review_id", F.col("term").alias("token"), "count")


def review_ngram_features(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Counts per review of the 1000 most frequent byte 1- to 3-grams of the title, each written
    as its length and its bytes in hexadecimal."""
    work = new_work_dir(spark, "review-ngrams")
    reviews = read_table(spark, data_dir, "reviews").select(F.col("review_id").alias("k"), "title")
    ship_package(spark)
    totals = reviews.select("title").mapInArrow(_ngram_totals, "code long, n long").groupBy("code").agg(
        F.sum("n").alias("total"))
    size = F.shiftright("code", 24)
    digits = F.lpad(F.hex(F.col("code").bitwiseAND((1 << 24) - 1)), 2 * size.cast("int"), F.lit("0"))
    terms = totals.select("code", F.concat(size.cast("string"), F.lit(":"), digits).alias("ngram"), "total")
    vocab = persist_table(terms.orderBy(F.desc("total"), "ngram").limit(k), os.path.join(work, "ngram-vocabulary"))
    chosen = np.array(sorted(r["code"] for r in vocab.select("code").collect()), np.int64)  # at most k rows
    key = reviews.schema["k"].dataType.simpleString()
    # a review id may come several times
    counts = reviews.mapInArrow(_ngram_counts(chosen), f"k {key}, code long, n long").groupBy("k", "code").agg(
        F.sum("n").alias("count"))
    return counts.join(F.broadcast(vocab), "code").select(F.col("k").alias("review_id"), "ngram", "count")


# --------------------------------------------------------------------------- classifiers
def _selected_report(spark: SparkSession, model: bayes.Classifier, first: str) -> DataFrame:
    rows = [(v.name, float(v.level), float(v.weight), math.sqrt(v.level * v.weight))
            for v in model.variables if v.weight > 0]
    return spark.createDataFrame(rows, f"{first} string, level double, weight double, importance double")


def train_review_text_classifier(spark: SparkSession, data_dir: str, max_words: int = 10000) -> DataFrame:
    """Selective naive Bayes of rating_class from the review fields and title words.

    Rows with u(review_id, 1) >= 0.25 train. Every vocabulary word (up to 10000, from
    the training rows) is evaluated in sparse form; every informative one becomes a
    count column of the model."""
    work = new_work_dir(spark, "review-classifier")
    reviews = read_table(spark, data_dir, "reviews")
    # repeated rows are distinct training rows: give each row an id once
    rows = persist_table(reviews.withColumn("__row", F.monotonically_increasing_id()), os.path.join(work, "rows"))
    train = rows.filter(~in_sample("review_id", 25.0, 1))
    tokens = train.select("__row", F.explode(words(F.col("title"))).alias("term"))
    vocab = persist_table(vocabulary(tokens, max_words), os.path.join(work, "vocabulary"))
    entries = tokens.join(F.broadcast(vocab.select("term")), "term").groupBy("__row", "term").agg(
        F.count(F.lit(1)).cast("double").alias("value")).withColumnRenamed("term", "feature")
    classes = class_counts(train, "rating_class")
    parts = sparse_partitions(entries, train, "__row", "rating_class", classes, n_inputs=max_words)
    chosen = sorted((w for w, p in parts.items() if p.level > 0), key=lambda w: (-parts[w].level, w))
    ids = {w: f"__w{i}" for i, w in enumerate(chosen)}

    def with_words(df: DataFrame) -> DataFrame:
        ws = words(F.col("title"))
        return df.withColumns({ids[w]: F.size(F.filter(ws, lambda x: x == F.lit(w))).cast("double") for w in chosen})

    base_num = ["age", "item_ref", "recommended", "feedback_avg", "posted_seconds"]
    base_cat = ["user_id", "is_new"]

    def fields(df: DataFrame) -> DataFrame:
        return with_words(df.withColumn("posted_seconds", F.unix_timestamp(F.col("posted_at").cast("timestamp"))
                                        .cast("double")).withColumn("is_new", F.col("is_new").cast("string")))

    names = {v: w for w, v in ids.items()}
    model = fit_classifier(fields(train), "rating_class", base_num + list(ids.values()), base_cat, names=names,
                           work_dir=work, n_inputs=len(base_num) + len(base_cat) + max_words)
    model.save(os.path.join(work, "model"), spark)
    test = fields(rows.filter(in_sample("review_id", 25.0, 1)))
    scored = model.score(test)
    persist_table(scored.select("__row", "review_id", "rating_class", "predicted"), os.path.join(work, "test_scores"))
    return _selected_report(spark, model, "variable")


def train_sparse_signal_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selective naive Bayes of label from the sparse feature block of signals.

    Rows with u(signal_id, 1) >= 0.25 train. Every index is discretized in sparse form
    (absent, null and malformed blocks as zeros); every informative index becomes a
    dense input of the model."""
    work = new_work_dir(spark, "signals-classifier")
    signals = read_table(spark, data_dir, "signals")
    ok = well_formed(F.col("features"))
    block = F.when(ok, F.col("features")).otherwise(F.lit(None))
    train = signals.filter(~in_sample("signal_id", 25.0, 1))
    entries = train.select("signal_id", F.explode(parsed_entries(block)).alias("e")).select(
        "signal_id", F.col("e.idx").cast("string").alias("feature"), F.col("e.value").alias("value"))
    classes = class_counts(train, "label")
    parts = sparse_partitions(entries, train, "signal_id", "label", classes, n_inputs=2000)
    chosen = sorted((f for f, p in parts.items() if p.level > 0), key=lambda f: (-parts[f].level, int(f)))

    def dense(df: DataFrame) -> DataFrame:
        m = F.map_from_entries(F.transform(parsed_entries(block), lambda x: F.struct(x["idx"], x["value"])))
        return df.select("signal_id", "label", *[F.coalesce(F.element_at(m, F.lit(int(f))), F.lit(0.0)).alias(f"__f{f}")
                                                 for f in chosen])

    names = {f"__f{f}": f for f in chosen}
    cls = classes
    chosen_parts = {f"__f{f}": parts[f] for f in chosen}
    model = bayes.train(dense(train), "label", chosen_parts, cls, names=names,
                        persist_dir=os.path.join(work, "encoded"))
    model.save(os.path.join(work, "model"), spark)
    test = model.score(dense(signals.filter(in_sample("signal_id", 25.0, 1))))
    persist_table(test.select("signal_id", "label", "predicted", *[f"prob_{c}" for c in model.classes]),
                  os.path.join(work, "test_scores"))
    return _selected_report(spark, model, "feature")


def held_out_quality(spark: SparkSession, scores_path: str, truth: str, classes: list[str]) -> dict[str, float]:
    scored = spark.read.parquet(scores_path)
    return ev.classification_metrics(scored, truth, "predicted", classes, {c: f"prob_{c}" for c in classes})


REVIEW_WORD_FEATURES_SQL = r"""
WITH w AS (SELECT review_id, unnest(string_split_regex(coalesce(title, ''), '[ \t\r\n]+')) word FROM reviews),
t AS (SELECT * FROM w WHERE word <> ''),
v AS (SELECT word, count(*) n FROM t GROUP BY word ORDER BY n DESC, word LIMIT 1000)
SELECT review_id, word, count(*) count FROM t WHERE word IN (SELECT word FROM v) GROUP BY 1, 2
"""

REVIEW_TOKEN_FEATURES_SQL = r"""
WITH w AS (SELECT review_id, lower(unnest(regexp_extract_all(coalesce(title, ''), '\p{L}+'))) token FROM reviews),
v AS (SELECT token, count(*) n FROM w GROUP BY token ORDER BY n DESC, token LIMIT 200)
SELECT review_id, token, count(*) count FROM w WHERE token IN (SELECT token FROM v) GROUP BY 1, 2
"""
