"""Mix the sources of a corpus towards target weights, with a limit on repetition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .frames import free_name, n_words, saved

#: Bits of a document's seeded place in its source, in two steps of half as many.
STEP_BITS = 12


def source_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, by capped water-filling.

    All sizes together are shared out by weight. A source whose share exceeds
    ``max_epochs`` times its size is held at that limit, and what it can't take goes to
    the others by weight; this repeats until no share exceeds its limit. Each round is
    one sum over the sources. Sources without weight or size get 0.
    """
    cap = max_epochs * F.col("source_size")
    total, free = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    # the share of a source of weight 1; it rises with each round
    level, rest = 0.0, total
    while free and rest / free > level * (1 + 1e-12):
        level = rest / free
        held = F.col("weight") * level > cap
        capped, free = sources.agg(
            F.coalesce(F.sum(F.when(held, cap)), F.lit(0.0)), F.sum(F.when(~held, F.col("weight")))).first()
        rest = total - capped
    return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))


def mix_sources(df: DataFrame, size: Column, weights: DataFrame, max_epochs: float, seed: int,
                key: str = "doc_id") -> DataFrame:
    """``df`` with ``size``, ``source_size``, ``target`` and ``repetitions``, the number of
    times that the mix takes each row.

    ``weights`` has one row for each ``source`` (null is a source too) with its ``weight``.
    A source whose target is 2.4 times its size gives every row twice, and once more the
    rows that come first by a seeded hash of ``key`` and together hold 0.4 of its size.
    Where to stop is found from two histograms of the hash, so no source is ever sorted
    or held in one task. The same rows and seed give the same mix.

    A null size counts as 0. Rows that repeat a key are taken together. Sources missing
    from ``weights`` get no share. Columns of ``df`` with the names added are replaced.
    """
    df = df.withColumn("size", F.coalesce(size.cast("long"), F.lit(0)))
    df = df.drop("source_size", "target", "repetitions", "weight")
    place, name = free_name(df, "_place"), free_name(df, "_source")
    place_of = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 64 - 2 * STEP_BITS)
    rows = df.select("source", "size", place_of.alias("place"))
    coarse = saved(rows.groupBy("source", F.shiftright("place", STEP_BITS).alias("step")).agg(F.sum("size").alias("size")),
                   "mix-steps")
    sizes = coarse.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = weights.select(F.col("source").alias(name), "weight")
    sizes = sizes.join(weighted, F.col("source").eqNullSafe(F.col(name)), "left").drop(name)
    sources = source_targets(saved(sizes.fillna(0.0, ["weight"]), "mix-sources"), max_epochs)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # a limit of 3 must not become 2.9999999999999996 repetitions
    sources = sources.withColumn("times", F.round(times, 12)).withColumns({
        "whole": F.floor("times"), "more": (F.col("times") - F.floor("times")) * F.col("source_size")})
    sources = saved(sources, "mix-targets")

    # full steps first, then the places within the step where the rest runs out
    found = _fill(coarse.withColumnRenamed("step", "place"), sources.select("source", "more"), F.lit(0))
    rest = found.select(F.col("source").alias(name), "cut", F.col("left").alias("more"))
    fine = rows.join(rest.drop("more"), F.col("source").eqNullSafe(F.col(name))
                     & (F.shiftright("place", STEP_BITS) == F.col("cut")))
    fine = fine.groupBy("source", "place").agg(F.sum("size").alias("size"))
    fine = _fill(fine, rest.select(F.col(name).alias("source"), "more"), F.col("size") / 2)
    fine = fine.select(F.col("source").alias(name + "f"), "last")
    # without a cut every row is taken
    ends = rest.join(fine, F.col(name).eqNullSafe(F.col(name + "f")), "left").select(name, F.coalesce(
        F.greatest(F.shiftleft("cut", STEP_BITS) - 1, "last"), F.lit(1 << 2 * STEP_BITS)).alias("end"))
    plan = sources.join(ends, F.col("source").eqNullSafe(F.col(name))).select(
        name, "source_size", "target", "whole", "end")
    plan = saved(plan, "mix-plan")

    out = df.withColumn(place, place_of).join(plan, F.col("source").eqNullSafe(F.col(name)))
    extra = F.when(F.col(place) <= F.col("end"), 1).otherwise(0)
    return out.select(*df.columns, "source_size", "target", (F.col("whole") + extra).cast("int").alias("repetitions"))


def _fill(places: DataFrame, wanted: DataFrame, slack: Column) -> DataFrame:
    """Fill each source's wanted size (``more``) from its places in order, a place being
    allowed to exceed it by ``slack``: the ``last`` place that fits, the first that doesn't
    (``cut``) and the size ``left`` to fill. Places per source are bounded by STEP_BITS."""
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    named = wanted.withColumnRenamed("source", "_wanted")
    sums = places.withColumn("upto", upto).join(named, F.col("source").eqNullSafe(F.col("_wanted")))
    fits = F.col("upto") - slack <= F.col("more")
    return sums.groupBy("source").agg(
        F.max(F.when(fits, F.col("place"))).alias("last"),
        F.min(F.when(~fits, F.col("place"))).alias("cut"),
        (F.first("more") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))).alias("left"))


def cycled_weights(df: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Each source of ``df``, by code point with null last, and its weight from the repeating list."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return df.select("source").distinct().select(
        "source", F.element_at(listed, ((rank - 1) % len(weights) + 1).cast("int")).alias("weight"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn and
    repeat three times at most."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    docs = saved(docs, "mix-sizes")
    mixed = mix_sources(docs, F.col("size"), cycled_weights(docs), 3.0, seed=17)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("repetitions")).alias("taken"))
