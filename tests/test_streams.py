"""Streaming jobs equal their batch results, and restarts neither lose nor repeat rows."""

import os

from pyspark.sql import functions as F

from gridlearn.plans import accounts, census, streams
from gridlearn.streaming import jobs

from .conftest import data_root


def _multiset(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_calendar_stream_equals_batch(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = streams.stream_calendar_usages(spark, d)
    usages = spark.read.parquet(os.path.join(d, "usages.parquet"))
    want = accounts.calendar_columns(usages)
    cols = ["account_id", "product_id", "usage_date", "usage_time", "received_at", "weekday", "yearday"]
    assert _multiset(got, cols) == _multiset(want, cols)


def test_stream_scores_equal_batch_scores(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = {r["record_id"]: (r["prob_more"], r["predicted"]) for r in streams.stream_score_census(spark, d).collect()}
    want = {r["record_id"]: (r["prob_more"], r["predicted"])
            for r in census.naive_bayes_census_scores(spark, d).collect()}
    assert got == want


def test_upsert_counts_every_row_once(spark):
    d = os.path.join(data_root(), "odd")
    if not os.path.isdir(d):
        d = os.path.join(data_root(), "sf0.001")
    got = streams.upsert_account_usage_counts(spark, d)
    usages = spark.read.parquet(os.path.join(d, "usages.parquet"))
    want = usages.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"),
                                            F.sum("duration").alias("total_duration"),
                                            F.max("received_at").alias("last_received"))
    cols = ["account_id", "rows", "last_received"]
    assert _multiset(got, cols) == _multiset(want, cols)


def test_upsert_rewrites_few_keys(spark, tmp_path):
    """Sixteen batches of the same keys: a table rewritten by each batch would write each key 16 times."""
    rows = spark.range(16 * 50).select(
        (F.col("id") % 50).cast("string").alias("account_id"), F.when(F.col("id") % 50 > 0, 1.0).alias("duration"),
        F.timestamp_seconds("id").alias("received_at"), F.floor(F.col("id") / 50).alias("batch"))
    for b in range(15):
        rows.filter(F.col("batch") == b).drop("batch").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    table = str(tmp_path / "table")
    latest = jobs.upsert_stream(spark, jobs.file_stream(spark, str(tmp_path / "in")), table, str(tmp_path / "ckpt"))
    got = spark.read.parquet(latest).select("account_id", "rows", "total_duration").collect()
    assert sorted(tuple(r) for r in got) == sorted((str(k), 15, 15.0 if k else None) for k in range(50))
    held = [sum(r["rows"] for r in spark.read.parquet(os.path.join(table, str(b))).collect()) // 50 for b in range(15)]
    assert held == [1, 2, 1, 4, 1, 2, 1, 8, 1, 2, 1, 4, 1, 2, 1]
