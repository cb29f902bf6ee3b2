"""Global ranks and cumulative counts without a single-partition window.

A global prefix sum over sorted values is computed in value buckets: a mergeable
quantile sketch picks bucket bounds (a bounded list held on the driver), a window
partitioned by bucket gives running sums inside each bucket, and the bucket totals
give each bucket's offset. Every task handles about ``1 / buckets`` of the distinct
values, whatever their skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import interval_index

DEFAULT_BUCKETS = 64


def sketch_bounds(df: DataFrame, x: str, buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Up to ``buckets - 1`` distinct, increasing bucket bounds of column ``x``."""
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(x).cast("double"), probs, 10000).alias("b")).first()
    bounds = row["b"] or []
    return sorted({float(b) for b in bounds if b is not None})


def cumulative(df: DataFrame, x: str, weights: Sequence[str],
               buckets: int = DEFAULT_BUCKETS, bounds: list[float] | None = None) -> DataFrame:
    """For each row of ``df`` (one row per distinct ``x``), add ``below_<w>``: the sum of
    weight ``w`` over rows with a strictly smaller ``x``, and ``total_<w>``.

    ``df`` must hold one row per distinct non-null ``x``.
    """
    if bounds is None:
        bounds = sketch_bounds(df, x, buckets)
    b = df.withColumn("__bucket", interval_index(F.col(x), bounds))
    win = Window.partitionBy("__bucket").orderBy(x).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumns({f"__in_{w}": F.coalesce(F.sum(w).over(win), F.lit(0)) for w in weights})
    totals = b.groupBy("__bucket").agg(*[F.sum(w).alias(f"__bt_{w}") for w in weights])
    wo = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy()
    offsets = totals.select(
        "__bucket",
        *[F.coalesce(F.sum(f"__bt_{w}").over(wo), F.lit(0)).alias(f"__off_{w}") for w in weights],
        *[F.sum(f"__bt_{w}").over(wall).alias(f"total_{w}") for w in weights],
    )
    # offsets has one row per bucket: a bounded table, broadcast on purpose
    out = inner.join(F.broadcast(offsets), "__bucket")
    out = out.withColumns(
        {f"below_{w}": F.col(f"__in_{w}") + F.col(f"__off_{w}") for w in weights}
    )
    drop = ["__bucket"] + [f"__in_{w}" for w in weights] + [f"__off_{w}" for w in weights]
    return out.drop(*drop)


def value_ranks(df: DataFrame, x: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct non-null ``x``: ``below``, ``ties``, ``n`` and the mean
    normalized rank ``(below + ties / 2) / n``."""
    counts = (
        df.select(F.col(x).cast("double").alias(x))
        .filter(F.col(x).isNotNull())
        .groupBy(x)
        .agg(F.count(F.lit(1)).alias("ties"))
    )
    cum = cumulative(counts, x, ["ties"], buckets)
    return cum.select(
        x,
        F.col("below_ties").alias("below"),
        "ties",
        F.col("total_ties").alias("n"),
        ((F.col("below_ties") + F.col("ties") / 2.0) / F.col("total_ties")).alias("rank"),
    )
