"""Per-parent aggregates of child rows (counts, statistics, median, mode, vectors).

Every aggregate here is safe when one key holds a large share of the rows:

* counts, sums, extremes, means and deviations are partial aggregates, combined on the
  map side before the shuffle;
* distinct counts and modes first reduce the rows to ``(key, value)`` counts;
* the exact median splits all values into sketch-defined ranges and only orders the one
  or two ranges that hold a key's middle ranks, so no task ever sorts all values of a hot
  key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import interval_index
from .ranks import sketch_bounds

MEDIAN_BUCKETS = 128
#: Tasks that share the rows of one key in a join.
SPREAD = 16
SKETCH_ACCURACY = 10000


def numeric_stats(x: str, prefix: str) -> list[Column]:
    """Partial-aggregate statistics over the non-null values of ``x``."""
    c = F.col(x)
    return [
        F.min(c).alias(f"{prefix}_min"),
        F.max(c).alias(f"{prefix}_max"),
        F.avg(c).alias(f"{prefix}_mean"),
        F.stddev_pop(c).alias(f"{prefix}_stddev"),
        F.sum(c).alias(f"{prefix}_sum"),
    ]


def group_mode(df: DataFrame, keys: Sequence[str], value: Column | str, name: str) -> DataFrame:
    """Most frequent value per key; ties go to the smallest value in binary order.

    Rows are first counted by ``(key, value)``, so a hot key costs one row per value.
    """
    v = F.col(value) if isinstance(value, str) else value
    counted = df.groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    best = counted.groupBy(*keys).agg(
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col("__v").alias("v"))).alias("__m")
    )
    return best.select(*keys, F.col("__m.v").alias(name))


def group_count_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Distinct non-null values per key, via a map-side ``(key, value)`` reduction."""
    pairs = df.filter(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def spread_join(many: DataFrame, one: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Inner join of ``many`` with ``one`` row per key, where the rows of a key go to up to
    ``SPREAD`` tasks by their value of ``by``; ``one`` is repeated that often."""
    spread = one.withColumn("__task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return many.withColumn("__task", F.pmod(F.xxhash64(by), F.lit(SPREAD))).join(spread, [*keys, "__task"]).drop("__task")


def group_median(df: DataFrame, keys: Sequence[str], x: str, name: str) -> DataFrame:
    """Exact median of the non-null ``x`` per key (average of the middle two when even).

    1. A sketch of all values gives ``MEDIAN_BUCKETS`` value ranges with about as many rows
       each, so no key has more rows than that in one range, however hot it is.
    2. Rows are counted per ``(key, range, value)``; the cumulative counts of a key's ranges
       locate the one or two that hold ranks ``floor((n+1)/2)`` and ``floor(n/2)+1``.
    3. Only the counts of those ranges are ordered.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(x).alias("__x")).filter(F.col("__x").isNotNull())
    bounds = sketch_bounds(vals, "__x", MEDIAN_BUCKETS)
    counted = vals.groupBy(*keys, interval_index("__x", bounds).alias("__k"), "__x").agg(F.count(F.lit(1)).alias("__w"))
    ranges = counted.groupBy(*keys, "__k").agg(F.sum("__w").alias("__in"))
    # a key has MEDIAN_BUCKETS rows here at most
    of_key = Window.partitionBy(*keys)
    n = F.sum("__in").over(of_key)
    located = ranges.select(
        *keys, "__k", (F.sum("__in").over(of_key.orderBy("__k")) - F.col("__in")).alias("__before"), "__in",
        F.floor((n + 1) / 2).alias("__p1"), (F.floor(n / 2) + 1).alias("__p2"))

    def holds(rank: str, before: Column, rows: str) -> Column:
        return (F.col(rank) > before) & (F.col(rank) <= before + F.col(rows))

    located = located.filter(holds("__p1", F.col("__before"), "__in") | holds("__p2", F.col("__before"), "__in"))
    in_order = Window.partitionBy(*keys, "__k").orderBy("__x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.join(located, keys + ["__k"]).withColumn(
        "__below", F.col("__before") + F.sum("__w").over(in_order) - F.col("__w"))
    middle = [F.max(F.when(holds(p, F.col("__below"), "__w"), F.col("__x"))) for p in ("__p1", "__p2")]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2.0).alias(name))


def group_approx_median(df: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """Exact count ``n`` and a sketch median of the non-null ``x`` per key."""
    return (
        df.filter(F.col(x).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(x, 0.5, SKETCH_ACCURACY).alias("median"),
        )
    )


def attach(parent: DataFrame, keys: Sequence[str], *aggs: DataFrame, zero: Sequence[str] = (),
           empty: dict[str, str] | None = None) -> DataFrame:
    """Left-join per-key aggregates onto the parent rows; counts of absent keys become 0."""
    out = parent
    for a in aggs:
        out = out.join(a, list(keys), "left")
    fills = {c: F.coalesce(F.col(c), F.lit(0)) for c in zero}
    for c, v in (empty or {}).items():
        fills[c] = F.coalesce(F.col(c), F.lit(v))
    return out.withColumns(fills) if fills else out
