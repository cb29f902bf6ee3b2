"""Repeatable key-hash samples, folds and splits."""

import os

from pyspark.sql import functions as F

from gridlearn.operators.sampling import fold_of, in_sample, sample, stratified_split
from gridlearn.plans import snowflake

from .conftest import data_root


def test_include_and_exclude_are_complements(spark):
    d = os.path.join(data_root(), "sf0.01")
    acc = spark.read.parquet(os.path.join(d, "accounts.parquet"))
    inc = sample(acc, "account_id", 30.0, 7, "include")
    exc = sample(acc, "account_id", 30.0, 7, "exclude")
    assert inc.count() + exc.count() == acc.count()
    assert inc.join(exc, "account_id").count() == 0


def test_folds_are_in_range_and_stable(spark):
    d = os.path.join(data_root(), "sf0.01")
    acc = spark.read.parquet(os.path.join(d, "accounts.parquet"))
    a = acc.select("account_id", fold_of("account_id", 5, 1).alias("f"))
    b = acc.repartition(7).select("account_id", fold_of("account_id", 5, 1).alias("f"))
    rows = a.collect()
    assert {r["f"] for r in rows} <= set(range(1, 6))
    assert dict((r["account_id"], r["f"]) for r in rows) == {r["account_id"]: r["f"] for r in b.collect()}


def test_stratified_quota_per_class(spark):
    d = os.path.join(data_root(), "sf0.01")
    c = spark.read.parquet(os.path.join(d, "census.parquet"))
    out = stratified_split(c, "record_id", "income_class", 0.25, 3)
    for r in out.groupBy("income_class").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_if(F.col("split") == "test").alias("t")).collect():
        assert r["t"] == int(r["n"] * 0.25 + 0.5)


def test_children_follow_their_account(spark):
    d = os.path.join(data_root(), "sf0.001")
    s = snowflake.split_snowflake_train_test(spark, d)
    per = s.groupBy("account_id").agg(F.count_distinct("split").alias("k"))
    assert per.filter(F.col("k") > 1).count() == 0
    assert in_sample is not None
