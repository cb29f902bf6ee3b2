"""Repeatable key-hash sampling, train/test splits and fold assignment.

Membership depends only on the key text and a seed, so an account and all of its
children land on the same side without any join-time randomness, and results do not
change with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import cat, key_hash_uniform


def in_sample(key: str | Column, percentage: float, seed: int) -> Column:
    """True for the 'include' sample: ``u(key, seed) < percentage / 100``."""
    return key_hash_uniform(key, seed) < F.lit(percentage / 100.0)


def sample(df: DataFrame, key: str, percentage: float, seed: int, mode: str = "include") -> DataFrame:
    """Keep the include sample or its exact complement."""
    flag = in_sample(key, percentage, seed)
    return df.filter(flag if mode == "include" else ~flag)


def fold_of(key: str | Column, k: int, seed: int) -> Column:
    """Fold in 1..k: ``floor(k * u(key, seed)) + 1``."""
    return (F.floor(F.lit(k) * key_hash_uniform(key, seed)) + 1).cast("int")


def split_label(key: str | Column, test_share: float, seed: int) -> Column:
    return F.when(key_hash_uniform(key, seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def stratified_split(df: DataFrame, key: str, stratum: str, test_share: float, seed: int) -> DataFrame:
    """Within each stratum, order rows by ``u(key, seed)`` (ties by key); the first
    ``round(test_share * n)`` rows (halves up) are 'test'.

    The rank within a stratum is computed from hash buckets, so a stratum holding most
    rows is still ranked by many tasks.
    """
    u = key_hash_uniform(key, seed)
    base = df.withColumns({"__s": cat(stratum), "__u": u})
    # rank within a stratum: buckets of u, an in-bucket window, plus bucket offsets
    nb = 64
    base = base.withColumn("__b", F.floor(F.col("__u") * nb).cast("int"))
    sizes = base.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__bn"))
    wb = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(
        "__s", "__b",
        F.coalesce(F.sum("__bn").over(wb), F.lit(0)).alias("__off"),
        F.sum("__bn").over(Window.partitionBy("__s")).alias("__n"),
    )
    wr = Window.partitionBy("__s", "__b").orderBy("__u", key)
    ranked = base.join(offs, ["__s", "__b"]).withColumn(
        "__pos", F.col("__off") + F.row_number().over(wr)
    )
    quota = F.floor(F.col("__n") * F.lit(test_share) + F.lit(0.5))
    return ranked.withColumn(
        "split", F.when(F.col("__pos") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__u", "__b", "__off", "__n", "__pos", "__s")


def occurrence_number(df: DataFrame, cols: Sequence[str]) -> Column:
    """1-based occurrence of a row among rows identical in ``cols``."""
    return F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
