"""Supervised and unsupervised preparation of many columns at once.

Spark reduces the rows to bounded count tables — one row per (variable, value or fine
bin, class) — and ``groupBy('variable').applyInPandas`` runs the MODL search of every
variable in parallel on executors. Only the resulting partitions (model-sized) reach
the driver.

Bounds on the per-variable tables:

* a numerical column with more than ``FINE_BINS`` distinct values is first reduced to
  ``FINE_BINS`` equal-frequency bins by a mergeable quantile sketch;
* the ``FINE_BINS`` most frequent values of a categorical column are searched one by one;
  the others are one value in the search, and their group also takes unseen values.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ..functions.rules import cat, group_index, interval_index
from . import modl
from ..session import ship_package

FINE_BINS = 4096
FINE_BITS = 8
POOLED = "\u0000pooled"
TARGET = "__y"
#: Values that a task counts at once, about.
HELD_VALUES = 1 << 21
#: Bounds or values of a partition that are written into an expression.
WRITTEN_OUT = 16


def partition_to_json(p: modl.Partition) -> str:
    return json.dumps(asdict(p))


def partition_from_json(s: str) -> modl.Partition:
    d = json.loads(s)
    return modl.Partition(**d)


def _cells(values: np.ndarray, cls: np.ndarray, n: np.ndarray, j: int):
    """Distinct values (sorted) and their class-count matrix, by numpy accumulation."""
    uniq, inv = np.unique(values, return_inverse=True)
    cells = np.zeros((len(uniq), j))
    np.add.at(cells, (inv, cls), n)
    return uniq, cells


def _search_numeric(classes: list[str], n_inputs: int, max_parts: int, free_cuts: bool = False):
    cidx = {c: i for i, c in enumerate(classes)}
    j = len(classes)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        var = pdf["variable"].iloc[0]
        ci = pdf[TARGET].map(cidx).to_numpy()
        keep = ~pd.isna(ci)
        v = pd.to_numeric(pdf["value"]).to_numpy(dtype=float)[keep]
        lo_all = pd.to_numeric(pdf["lo"]).to_numpy(dtype=float)[keep] if "lo" in pdf.columns else v
        ci = ci[keep].astype(np.int64)
        n = pdf["n"].to_numpy(dtype=float)[keep]
        miss = np.isnan(v)
        mcells = np.zeros(j)
        np.add.at(mcells, ci[miss], n[miss])
        lows = None
        if (~miss).any():
            values, cells = _cells(v[~miss], ci[~miss], n[~miss], j)
            lows = np.full(len(values), np.inf)
            np.minimum.at(lows, np.searchsorted(values, v[~miss]), lo_all[~miss])
        else:
            values, cells = np.zeros(0), np.zeros((0, j))
        part = modl.discretize(values, cells, bool(mcells.sum() > 0), mcells, n_inputs, max_parts, lows=lows,
                               free_cuts=free_cuts)
        return pd.DataFrame({"variable": [var], "spec": [partition_to_json(part)]})

    return fn


def _search_categorical(classes: list[str], n_inputs: int, max_parts: int):
    cidx = {c: i for i, c in enumerate(classes)}
    j = len(classes)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        var = pdf["variable"].iloc[0]
        ci = pdf[TARGET].map(cidx).to_numpy()
        keep = ~pd.isna(ci)
        vals = pdf["value"].fillna("").astype(str).to_numpy()[keep]
        uniq, cells = _cells(vals, ci[keep].astype(np.int64), pdf["n"].to_numpy(dtype=float)[keep], j)
        part = modl.group([str(x) for x in uniq], cells, n_inputs, max_parts)
        if POOLED in part.groups:
            part.default_part = part.groups.pop(POOLED)
        return pd.DataFrame({"variable": [var], "spec": [partition_to_json(part)]})

    return fn


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as shuffles have. Small tables that are costly to
    work on would otherwise end in one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def spread_groups(table: DataFrame, *keys: str) -> GroupedData:
    """``table`` grouped by ``keys``, the groups dealt over as many tasks as shuffles have."""
    return spread(table, *keys).groupBy(*keys)


def class_counts(df: DataFrame, target: str) -> list[tuple[str, int]]:
    """Classes with their counts, by decreasing count then name (null read as '')."""
    rows = df.groupBy(cat(target).alias("c")).count().collect()
    return sorted(((r["c"], int(r["count"])) for r in rows), key=lambda t: (-t[1], t[0]))


def fine_value(x: Column, bits: int = FINE_BITS) -> Column:
    """Monotone rounding of a double to ``bits`` bits of mantissa: at most 2^bits distinct
    values per octave, computed JVM-side with no table; null and NaN give null."""
    ax = F.abs(x)
    scale = F.pow(F.lit(2.0), F.floor(F.log2(ax)) - bits)
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).when(ax == 0, F.lit(0.0))
            .otherwise(F.signum(x) * F.floor(ax / scale) * scale))


def binned_columns(wide: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns with more than ``FINE_BINS`` distinct values (one sketch job for all)."""
    columns = list(columns)
    if not columns:
        return []
    long_ = wide.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "variable", "value")
    # one row per column: bounded by the number of columns
    dv = {r["variable"]: r["dv"] for r in long_.groupBy("variable").agg(
        F.approx_count_distinct("value").alias("dv")).collect()}
    return [c for c in columns if (dv.get(c) or 0) > FINE_BINS]


def fine_binned(wide: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``wide`` with each numerical column of more than ``FINE_BINS`` distinct values
    replaced by its ``fine_value``, and the list of those columns."""
    big = binned_columns(wide, columns)
    if not big:
        return wide, []
    return wide.withColumns({c: fine_value(F.col(c).cast("double")) for c in big}), big


def quantile_edges(wide: DataFrame, columns: Sequence[str]) -> dict[str, np.ndarray]:
    """For each column with more than ``FINE_BINS`` distinct values, the smallest values of
    ``FINE_BINS`` bins with as many rows each (one job of mergeable sketches for all)."""
    big = binned_columns(wide, columns)
    if not big:
        return {}
    long_ = wide.select(*[F.nullif(F.col(c), F.lit(math.nan)).alias(c) for c in big]).unpivot([], big, "variable", "value")
    shares = [k / FINE_BINS for k in range(1, FINE_BINS)]
    rows = long_.groupBy("variable").agg(F.percentile_approx("value", shares, 10 * FINE_BINS).alias("edges")).collect()
    return {r["variable"]: np.unique([-math.inf, *r["edges"]]) for r in rows}


def held_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task joined to tables of about HELD_VALUES values."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch) * batch.num_columns
        if n >= HELD_VALUES:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


NUMBER_COUNTS = f"variable string, k double, {TARGET} string, n long, hi double, lo double"


def _count_numbers(columns: list[str], edges: dict[str, np.ndarray]):
    """Class counts of a task's rows per column and value, or bin where the column has ``edges``,
    with the largest and smallest value there. Nulls and NaN are counted together as null."""
    names = [c.split()[0] for c in NUMBER_COUNTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in held_tables(batches):
            coded = pc.dictionary_encode(table[TARGET].combine_chunks())
            y, classes = coded.indices.to_numpy(), coded.dictionary
            for c in columns:
                x = table[c].to_numpy()
                order = np.argsort(x)
                x = x[order]
                known = len(x) - int(np.isnan(x).sum())
                k = edges[c][np.searchsorted(edges[c], x[:known], side="right") - 1] if c in edges else x[:known]
                starts = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]])) if known else np.zeros(0, np.int64)
                if known < len(x):
                    k, starts = np.append(k, np.nan), np.append(starts, known)
                ends = np.append(starts[1:], len(x))
                run_of = np.repeat(np.arange(len(starts)), ends - starts)
                n = np.bincount(run_of * len(classes) + y[order])
                cells = np.flatnonzero(n)
                at = cells // len(classes)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(c, len(cells)), pa.array(k[starts[at]], from_pandas=True), classes.take(pa.array(cells % len(classes))),
                    pa.array(n[cells]), pa.array(x[ends[at] - 1], from_pandas=True), pa.array(x[starts[at]], from_pandas=True)], names)

    return run


def numeric_count_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(variable, value, lo, __y, n): class counts per distinct value, or per equal-frequency
    bin for columns with many values; ``value`` and ``lo`` are the largest and smallest raw
    values of the bin, so a cut midway between one bin's ``value`` and the next bin's ``lo``
    separates their raw values exactly."""
    columns = list(columns)
    wide = df.select(TARGET, *[F.col(c).cast("double").alias(c) for c in columns])
    ship_package(df.sparkSession)
    t = wide.mapInArrow(_count_numbers(columns, quantile_edges(wide, columns)), NUMBER_COUNTS).groupBy(
        "variable", "k", TARGET).agg(F.sum("n").alias("n"), F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    w = Window.partitionBy("variable", "k")
    return t.select("variable", F.max("hi").over(w).alias("value"), F.min("lo").over(w).alias("lo"), TARGET, "n")


def categorical_count_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(variable, value, __y, n): class counts of the ``FINE_BINS`` most frequent values of
    each column, and of all its other values together."""
    long_ = df.select(TARGET, *[cat(c).alias(c) for c in columns]).unpivot(
        [TARGET], list(columns), "variable", "value")
    counts = long_.groupBy("variable", "value", TARGET).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("variable").orderBy(F.desc("total"), "value")
    frequent = counts.groupBy("variable", "value").agg(F.sum("n").alias("total")).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= FINE_BINS).select("variable", "value", "rank")
    value = F.when(F.col("rank").isNull(), F.lit(POOLED)).otherwise(F.col("value"))
    return counts.join(frequent, ["variable", "value"], "left").groupBy(
        "variable", value.alias("value"), TARGET).agg(F.sum("n").alias("n"))


def supervised_partitions(df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str],
                          n_inputs: int | None = None, max_parts: int = 0,
                          classes: list[tuple[str, int]] | None = None,
                          free_cuts: bool = False) -> dict[str, modl.Partition]:
    """MODL partition of each input against a categorical ``target``. ``free_cuts`` lets
    intervals end at any value; they fit the rows best but also follow noise.

    Returns {column: Partition}; all searches of one kind run in one Spark job.
    """
    if classes is None:
        classes = class_counts(df, target)
    names = [c for c, _ in classes]
    k = n_inputs or max(1, len(numeric) + len(categorical))
    ship_package(df.sparkSession)
    base = df.withColumn(TARGET, cat(target))
    out: dict[str, modl.Partition] = {}
    if numeric:
        table = numeric_count_table(base, numeric)
        res = spread_groups(table, "variable").applyInPandas(
            _search_numeric(names, k, max_parts, free_cuts), "variable string, spec string").collect()
        out.update({r["variable"]: partition_from_json(r["spec"]) for r in res})
    if categorical:
        table = categorical_count_table(base, categorical)
        res = spread_groups(table, "variable").applyInPandas(
            _search_categorical(names, k, max_parts), "variable string, spec string").collect()
        out.update({r["variable"]: partition_from_json(r["spec"]) for r in res})
    return out


def _interval_of(bounds: list[float]):
    """The part of each number, from 1, by binary search."""
    edges = np.array(bounds)

    @F.pandas_udf("int")
    def part(x: pd.Series) -> pd.Series:
        return pd.Series((np.searchsorted(edges, x.to_numpy()) + 1).astype(np.int32))

    return part


def _group_of(groups: dict[str, int], default: int):
    """The group of each text by a hash table."""
    @F.pandas_udf("int")
    def part(x: pd.Series) -> pd.Series:
        return x.map(groups).fillna(default).astype(np.int32)

    return part


def part_column(column: str | Column, p: modl.Partition) -> Column:
    """1-based part index of a value under a fitted partition. Up to ``WRITTEN_OUT`` bounds or values
    are a native expression; more would make it slower to plan and to run than a lookup in batches."""
    c = F.col(column) if isinstance(column, str) else column
    if p.kind == "numerical":
        x = c.cast("double")
        off = 1 if p.missing_part else 0
        part = interval_index(x, p.bounds) if len(p.bounds) <= WRITTEN_OUT else _interval_of(p.bounds)(x)
        return F.when(x.isNull(), F.lit(1)).otherwise(part + off)
    if len(p.groups) > WRITTEN_OUT:
        return _group_of(p.groups, p.default_part)(cat(c))
    return group_index(c, p.groups, p.default_part)


def data_cost(p: modl.Partition) -> float:
    from ..functions.costs import data_cost as dc

    return dc(np.array(p.counts, dtype=float))


def prior_cost(p: modl.Partition) -> float:
    """Description cost of the partition beyond the data cost."""
    return p.cost - data_cost(p)


def sparse_partitions(entries: DataFrame, labels: DataFrame, key: str, target: str,
                      classes: list[tuple[str, int]], n_inputs: int) -> dict[str, modl.Partition]:
    """MODL intervals of sparse numerical features held as long ``(key, feature, value)``
    rows, an absent feature meaning 0, against ``target`` of ``labels`` (one row per key).

    The zero counts of a feature are the class totals minus its non-zero counts, so the
    dense matrix is never built; one search per feature runs on executors.
    """
    names = [c for c, _ in classes]
    totals = dict(classes)
    lab = labels.select(key, cat(target).alias(TARGET))
    nz = entries.filter(F.col("value") != 0).join(lab, key)
    counts = nz.groupBy("feature", "value", TARGET).agg(F.count(F.lit(1)).alias("n"))
    per_feat = nz.groupBy("feature", TARGET).agg(F.count(F.lit(1)).alias("nz"))
    tot_map = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(int(totals[c])))])
    feats = per_feat.select("feature").distinct()
    zeros = feats.select("feature", F.explode(F.array(*[F.lit(c) for c in names])).alias(TARGET)).join(
        per_feat, ["feature", TARGET], "left").select(
        "feature", F.lit(0.0).alias("value"), TARGET,
        (F.element_at(tot_map, F.col(TARGET)) - F.coalesce(F.col("nz"), F.lit(0))).alias("n"))
    table = counts.unionByName(zeros.filter(F.col("n") > 0)).withColumnRenamed("feature", "variable")
    ship_package(entries.sparkSession)
    res = spread_groups(table, "variable").applyInPandas(
        _search_numeric(names, n_inputs, 0), "variable string, spec string").collect()
    return {r["variable"]: partition_from_json(r["spec"]) for r in res}
