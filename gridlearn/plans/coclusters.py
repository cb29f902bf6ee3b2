"""Coclustering jobs: accounts x products from usages (counts or durations as weights),
and census rows x the parts of their columns.

A fitted coclustering is saved under the shared work folder (assignment tables and a
JSON model of the cluster cells and hierarchies) and reused by the reports within a
session.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import cat
from ..operators import cocluster as cc
from ..operators.joint_grids import fit_joint_grid
from ..operators.partition import equal_frequency_bounds
from ..operators.prepare import part_column
from ..operators.unpivot import categorical_long
from ..session import new_work_dir, read_table
from .census import CATEGORICAL, NUMERICAL, TARGET

_FITTED: dict[tuple, str] = {}


def usage_cells(spark: SparkSession, data_dir: str, weight: str | None = None) -> DataFrame:
    """(r = account_id, c = product_id, n): usages per pair, or their summed positive
    ``weight``."""
    u = read_table(spark, data_dir, "usages")
    w = F.lit(1.0) if weight is None else F.when(F.col(weight) > 0, F.col(weight)).otherwise(0.0)
    return u.select(F.col("account_id").alias("r"), F.col("product_id").alias("c"), w.alias("n"))


def census_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """(r = record_id, c = 'column=part', n = 1): each census row against the part of
    each of its columns; numerical columns in at most 10 equal-frequency parts (nulls
    their own part), categorical values as they are."""
    df = read_table(spark, data_dir, "census")
    long_num = df.select("record_id", *[F.col(c).cast("double").alias(c) for c in NUMERICAL]).unpivot(
        ["record_id"], NUMERICAL, "variable", "value")
    counted = long_num.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    bounds = equal_frequency_bounds(counted, 10)
    part = F.when(F.col("value").isNull(), F.lit(0)).otherwise(
        1 + F.size(F.filter(F.coalesce("b", F.array().cast("array<double>")), lambda t: F.col("value") > t)))
    num = long_num.join(bounds, "variable", "left").select(
        F.col("record_id").cast("string").alias("r"),
        F.concat(F.col("variable"), F.lit("=P"), part.cast("string")).alias("c"), F.lit(1.0).alias("n"))
    cols = CATEGORICAL + [TARGET]
    cats = df.select("record_id", *[cat(c).alias(c) for c in cols]).unpivot(
        ["record_id"], cols, "variable", "value").select(
        F.col("record_id").cast("string").alias("r"), F.concat(F.col("variable"), F.lit("="), F.col("value")).alias("c"),
        F.lit(1.0).alias("n"))
    return num.unionByName(cats)


def fitted(spark: SparkSession, data_dir: str, kind: str = "usages") -> tuple[cc.Coclustering, DataFrame]:
    """The fitted coclustering of ``kind`` ('usages', 'duration' or 'census') and its cells."""
    k = (spark.sparkContext.applicationId, os.path.abspath(data_dir), kind)
    if k not in _FITTED:
        work = new_work_dir(spark, f"cocluster-{kind}")
        if kind == "census":
            cells, names = census_cells(spark, data_dir), ("record_id", "part")
        else:
            cells = usage_cells(spark, data_dir, "duration" if kind == "duration" else None)
            names = ("account_id", "product_id")
        model = cc.fit(cells, names[0], names[1], work)
        spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(
            os.path.join(work, "model"))
        _FITTED[k] = work
    work = _FITTED[k]
    text = "".join(r[0] for r in spark.read.text(os.path.join(work, "model")).collect())
    return cc.Coclustering.from_json(text), spark.read.parquet(os.path.join(work, "cells"))


def _prefix(name: str) -> str:
    return {"account_id": "A", "product_id": "P", "record_id": "R", "part": "V"}.get(name, "C")


def hierarchy_frame(spark: SparkSession, model: cc.Coclustering) -> DataFrame:
    """Per dimension, every node of its cluster hierarchy: leaves first, then the merges
    in order; parent, frequency, values, interest (leaves) and hierarchical level."""
    rows = []
    null, best = model.null_cost(), model.leaf_cost()
    for axis, dim in ((0, model.rows), (1, model.cols)):
        p = _prefix(dim.name)
        freq = model.cells.sum(axis=1 - axis)
        inter = model.interests(model.cells, axis)
        parent: dict[int, int] = {}
        level: dict[int, float] = {}
        nodes = {i: (float(freq[i]), dim.sizes[i]) for i in range(len(dim.sizes))}
        for a, b, new, cost, _ in model.merges.get(dim.name, []):
            parent[a] = parent[b] = new
            nodes[new] = (nodes[a][0] + nodes[b][0], nodes[a][1] + nodes[b][1])
            level[new] = max(0.0, 1.0 - (cost - best) / (null - best)) if null > best else 0.0
        for i, (f, v) in sorted(nodes.items()):
            rows.append((dim.name, f"{p}{i + 1}", f"{p}{parent[i] + 1}" if i in parent else "",
                         f, int(v), float(inter[i]) if i < len(dim.sizes) else None,
                         float(level.get(i, 1.0)), i < len(dim.sizes)))
    return spark.createDataFrame(rows, "dimension string, cluster string, parent string, frequency double, "
                                       "values long, interest double, hierarchical_level double, leaf boolean")


def _cocluster_report(spark, data_dir, kind):
    model, _ = fitted(spark, data_dir, kind)
    return hierarchy_frame(spark, model)


def cocluster_accounts_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and product clusters from usage counts, with each dimension's hierarchy."""
    return _cocluster_report(spark, data_dir, "usages")


def cocluster_weighted_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and product clusters from usages weighted by their duration."""
    return _cocluster_report(spark, data_dir, "duration")


def cocluster_instance_variable_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows clustered against the parts of all their columns."""
    return _cocluster_report(spark, data_dir, "census")


def cocluster_cells_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the account-product coclustering with frequency and share of mutual
    information, plus the grid's cost, null cost and level on every row."""
    model, _ = fitted(spark, data_dir, "usages")
    m = model.cells
    n = m.sum()
    pr, pc = m.sum(axis=1, keepdims=True), m.sum(axis=0, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        mi = np.where(m > 0, m / n * np.log(m * n / (pr @ pc)), 0.0)
    cost, null = model.leaf_cost(), model.null_cost()
    level = 1.0 - cost / null if null else 0.0
    rows = [(f"A{i + 1}", f"P{j + 1}", float(m[i, j]), float(mi[i, j]), cost, null, level)
            for i in range(m.shape[0]) for j in range(m.shape[1]) if m[i, j] > 0]
    cells = spark.createDataFrame(rows, "account_cluster string, product_cluster string, frequency double, "
                                        "mutual_information double, cost double, null_cost double, level double")
    return cells


def simplify_coclustering(spark: SparkSession, data_dir: str, max_preserved_information: float = 0.8,
                          max_cells: int = 60, max_total_parts: int = 16, max_part_numbers: int = 10) -> DataFrame:
    """Coarsest cut of the hierarchies that respects every limit: at most the given
    cells, total parts and parts per dimension, and at most the given share of the leaf
    grid's mutual information (a limit of 0 means none). Merges follow the hierarchy
    order; one row per simplified cell."""
    model, _ = fitted(spark, data_dir, "usages")
    kr, kc = model.cells.shape
    full = model.mutual_information(model.cells) or 1.0
    r, c = kr, kc

    def ok(r_, c_):
        cells, _, _ = model.cut(r_, c_)
        info = model.mutual_information(cells) / full
        return ((max_cells <= 0 or r_ * c_ <= max_cells) and (max_total_parts <= 0 or r_ + c_ <= max_total_parts)
                and (max_part_numbers <= 0 or max(r_, c_) <= max_part_numbers)
                and (max_preserved_information <= 0 or info <= max_preserved_information))

    for axis, _ in model.merge_order():
        if ok(r, c):
            break
        r, c = (r - 1, c) if axis == 0 else (r, c - 1)
    cells, rg, cg = model.cut(r, c)
    info = model.mutual_information(cells) / full
    rows = [(f"A{i + 1}", f"P{j + 1}", float(cells[i, j]), len(rg), len(cg), r * c, float(info))
            for i in range(len(rg)) for j in range(len(cg))]
    return spark.createDataFrame(rows, "account_cluster string, product_cluster string, frequency double, "
                                       "account_parts int, product_parts int, cells int, preserved_information double")


def _members(model: cc.Coclustering, cells: DataFrame) -> DataFrame:
    """(cluster, value, frequency, typicality) of the row values of ``model``; typicality is 1 for
    the member closest to its cluster and 0 for the farthest."""
    own = cells.sparkSession.read.parquet(model.row_path).hint("merge").join(cc.distances(model, cells), "value").withColumn(
        "distance", F.col("distances")[F.col("cluster")])
    ext = own.groupBy("cluster").agg(F.min("distance").alias("lo"), F.max("distance").alias("hi"))
    typ = F.when(F.col("hi") > F.col("lo"), 1.0 - (F.col("distance") - F.col("lo")) / (F.col("hi") - F.col("lo"))) \
        .otherwise(F.lit(1.0))
    name = F.concat(F.lit(_prefix(model.rows.name)), (F.col("cluster") + 1).cast("string"))
    return own.join(ext, "cluster").select(name.alias("cluster"), "value", "frequency", typ.alias("typicality"))


def cocluster_extract_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of each account cluster with their usage frequency and typicality."""
    return _members(*fitted(spark, data_dir, "usages")).withColumnRenamed("value", "account_id")


def cocluster_product_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of each product cluster with their usage frequency and typicality."""
    model, cells = fitted(spark, data_dir, "usages")
    turned = cells.select(F.col("c").alias("r"), F.col("r").alias("c"), "n")
    return _members(model.turned(), turned).select(
        "cluster", F.col("value").alias("product_id"), F.col("frequency").cast("long").alias("frequency"), "typicality")


def assign_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account placed in its nearest account cluster from its usage profile."""
    least = F.array_min("distances")
    return cc.distances(*fitted(spark, data_dir, "usages")).select(
        F.col("value").alias("account_id"),
        F.concat(F.lit("A"), F.array_position("distances", least).cast("string")).alias("cluster"), least.alias("distance"))


def cocluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its distance to each account cluster, one column per cluster."""
    model, cells = fitted(spark, data_dir, "usages")
    names = cc.cluster_names("A", model.cells.shape[0])
    return cc.distances(model, cells).select(
        F.col("value").alias("account_id"), *[F.col("distances")[i].alias(f"distance_{n}") for i, n in enumerate(names)])


def cocluster_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its usage counts in each product cluster, one column per cluster."""
    model, cells = fitted(spark, data_dir, "usages")
    ca = spark.read.parquet(model.col_path)
    names = cc.cluster_names("P", model.cells.shape[1])
    j = cells.join(ca.select(F.col("value").alias("c"), "cluster"), "c")
    return j.groupBy(F.col("r").alias("account_id")).agg(
        *[F.sum(F.when(F.col("cluster") == i, F.col("n")).otherwise(0.0)).alias(f"frequency_{n}")
          for i, n in enumerate(names)])


PROFILE_NUMERICAL = ["age", "education_num"]
PROFILE_CATEGORICAL = ["marital_status", "education"]


def cocluster_census_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical profiles of people: intervals of age and years of education, and groups of
    marital status and education, whose grid describes their joint distribution best.

    The cells that hold rows and the cluster hierarchy of each column are written beside it.
    """
    return grid_profiles(read_table(spark, data_dir, "census"), PROFILE_NUMERICAL, PROFILE_CATEGORICAL,
                         new_work_dir(spark, "census-profiles"))


def grid_profiles(df: DataFrame, numeric: list[str], categorical: list[str], work_dir: str) -> DataFrame:
    """Clusters of each column in the grid of all, with their bounds or values, and rows.

    ``work_dir`` receives the tables ``cells`` (cluster of each column, rows) and ``hierarchy``
    (merges of clusters, with the level of the grid that they leave)."""
    spark, columns = df.sparkSession, [*numeric, *categorical]
    grid = fit_joint_grid(df, numeric, categorical, os.path.join(work_dir, "counts"))
    named = ", ".join(f"`{c}` int" for c in columns)
    spark.createDataFrame(grid.cells, f"{named}, rows long").write.parquet(os.path.join(work_dir, "cells"))
    spark.createDataFrame(grid.merges, "variable string, cluster int, other int, parent int, level double").write.parquet(
        os.path.join(work_dir, "hierarchy"))
    clusters = []
    for c in columns:
        part = grid.partitions[c]
        edges = [None, *part.bounds, None]
        bounds = [(None, None)] * part.missing_part + list(zip(edges, edges[1:]))
        for i, rows in enumerate(grid.rows[c]):
            lower, upper = bounds[i] if c in numeric else (None, None)
            clusters.append((c, i + 1, lower, upper, rows, grid.level))
    found = spark.createDataFrame(clusters, "variable string, cluster int, lower double, upper double, rows long, level double")
    if not categorical:
        return found.select("variable", "cluster", "lower", "upper", F.lit(None).cast("array<string>").alias("values"), "rows", "level")
    cluster = F.coalesce(*[F.when(F.col("variable") == c, part_column(F.col("value"), grid.partitions[c])) for c in categorical])
    values = categorical_long(df, categorical).distinct().groupBy("variable", cluster.cast("int").alias("cluster")).agg(
        F.array_sort(F.collect_list("value")).alias("values"))
    return found.join(values, ["variable", "cluster"], "left").select(
        "variable", "cluster", "lower", "upper", "values", "rows", "level")
