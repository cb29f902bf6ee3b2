"""Unsupervised partitions of columns held in long (variable, value) form.

* equal width: bounds from each variable's min and max;
* equal frequency: bounds at sorted positions ceil(k n / parts), ties never split;
* basic grouping: the most frequent values as singletons, the rest in a default group.

All variables are processed by the same jobs; per-variable state (bounds, top values)
is at most a few dozen numbers per variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .aggregates import spread_join
from .ranks import DEFAULT_BUCKETS


def _part_rows(counted: DataFrame, bounds: DataFrame, parts_col: str = "part") -> DataFrame:
    """Attach right-closed parts to (variable, value, n) rows given per-variable sorted
    bound arrays ``b``; nulls go to part 0."""
    j = counted.join(bounds, "variable", "left")
    part = F.when(F.col("value").isNull(), F.lit(0)).otherwise(
        1 + F.size(F.filter(F.coalesce("b", F.array().cast("array<double>")),
                            lambda t: F.col("value") > t)))
    return j.withColumn(parts_col, part.cast("int"))


def _summarize_parts(j: DataFrame) -> DataFrame:
    nb = F.size(F.coalesce("b", F.array().cast("array<double>")))
    out = j.groupBy("variable", "part").agg(F.sum("n").alias("count"), F.first("b").alias("b"))
    lower = F.when(F.col("part") >= 2, F.element_at("b", F.col("part") - 1))
    upper = F.when((F.col("part") >= 1) & (F.col("part") <= nb), F.element_at("b", F.col("part")))
    return out.select("variable", "part", lower.cast("double").alias("lower"),
                      upper.cast("double").alias("upper"), F.col("count").cast("long").alias("count"))


def value_counts(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))


def equal_width(long_df: DataFrame, parts: int = 10) -> DataFrame:
    """Equal-width right-closed intervals per variable with their row counts."""
    counted = value_counts(long_df)
    ext = counted.filter(F.col("value").isNotNull()).groupBy("variable").agg(
        F.min("value").alias("a"), F.max("value").alias("z"))
    bounds = ext.select(
        "variable",
        F.when(F.col("a") == F.col("z"), F.array().cast("array<double>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.lit(parts - 1)),
                        lambda k: F.col("a") + k * (F.col("z") - F.col("a")) / parts)).alias("b"))
    return _summarize_parts(_part_rows(counted, bounds))


def equal_frequency_bounds(counted: DataFrame, parts: int = 10) -> DataFrame:
    """Per variable, the sorted array ``b`` of equal-frequency bounds from (variable, value, n).

    Positions come from per-variable cumulative counts computed in sketch buckets.
    """
    nn = counted.filter(F.col("value").isNotNull())
    cum = cumulative_by(nn, ["variable"], "value", "n")
    k = F.sequence(F.lit(1), F.lit(parts - 1))

    def pos(kk):
        return F.ceil(kk * F.col("total") / parts)

    hit = F.size(F.filter(k, lambda kk: (pos(kk) > F.col("below")) & (pos(kk) <= F.col("below") + F.col("n"))))
    cands = cum.filter(hit > 0).select("variable", "value")
    mx = nn.groupBy("variable").agg(F.max("value").alias("mx"))
    return (
        cands.join(mx, "variable").filter(F.col("value") < F.col("mx"))
        .groupBy("variable").agg(F.sort_array(F.collect_set("value")).alias("b"))
    )


def equal_frequency(long_df: DataFrame, parts: int = 10) -> DataFrame:
    counted = value_counts(long_df)
    bounds = equal_frequency_bounds(counted, parts)
    return _summarize_parts(_part_rows(counted, bounds))


def cumulative_by(df: DataFrame, by: list[str], x: str, w: str,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group of ``by``, add ``below`` (sum of ``w`` over smaller ``x``) and ``total``.

    ``df`` holds one row per (by, distinct x). A per-group mergeable sketch defines value
    buckets, so a group with many distinct values is ordered by many tasks.
    """
    probs = [i / buckets for i in range(1, buckets)]
    sk = df.groupBy(*by).agg(F.percentile_approx(x, probs, 10000).alias("__sb"))
    b = spread_join(df, sk, by, x).withColumn(
        "__bk", F.size(F.filter("__sb", lambda t: t < F.col(x)))).drop("__sb")
    win = Window.partitionBy(*by, "__bk").orderBy(x).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("__in", F.coalesce(F.sum(w).over(win), F.lit(0)))
    tot = b.groupBy(*by, "__bk").agg(F.sum(w).alias("__bt"))
    wo = Window.partitionBy(*by).orderBy("__bk").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*by, "__bk", F.coalesce(F.sum("__bt").over(wo), F.lit(0)).alias("__off"),
                      F.sum("__bt").over(Window.partitionBy(*by)).alias("total"))
    return inner.join(offs, by + ["__bk"]).withColumn(
        "below", F.col("__in") + F.col("__off")).drop("__bk", "__in", "__off")


def basic_grouping(long_df: DataFrame, parts: int = 10) -> DataFrame:
    """Most frequent values as singleton groups 1..parts-1, the rest in group ``parts``.

    With at most ``parts`` distinct values each value is its own group. The ranking
    keeps only the top ``parts`` values per variable before the shuffle (window group
    limit), so the rest of the values never meet in one task.
    """
    counted = value_counts(long_df)
    order = Window.partitionBy("variable").orderBy(F.desc("n"), F.asc("value"))
    top = counted.withColumn("__r", F.row_number().over(order)).filter(F.col("__r") <= parts)
    nvals = counted.groupBy("variable").agg(F.count(F.lit(1)).alias("__v"))
    j = counted.join(top.select("variable", "value", "__r"), ["variable", "value"], "left").join(
        nvals, "variable")
    group = F.when(F.col("__v") <= parts, F.col("__r")).otherwise(
        F.when(F.col("__r") < parts, F.col("__r")).otherwise(F.lit(parts)))
    return j.select("variable", "value", group.cast("int").alias("group"),
                    F.col("n").cast("long").alias("count"))
