"""Coclustering recovers planted blocks and keeps its reports consistent."""

import numpy as np
from pyspark.sql import functions as F

from gridlearn.operators import cocluster as cc
from gridlearn.plans.coclusters import cocluster_product_members
from gridlearn.session import persist_buckets


def test_planted_blocks_are_recovered(spark, tmp_path):
    # made-up counts: rows 0-59 only meet columns 0-5, rows 60-119 only columns 6-11
    rows = [(f"r{i:03d}", f"c{j:02d}", 3.0) for i in range(120)
            for j in (range(6) if i < 60 else range(6, 12))]
    cells = spark.createDataFrame(rows, "r string, c string, n double")
    model = cc.fit(cells, "row", "col", str(tmp_path), row_clusters=6, col_clusters=4, sweeps=4)
    assert model.leaf_cost() < model.null_cost()
    assert model.cells.shape == (2, 2)  # not asked for
    assert all(cost >= model.leaf_cost() for _, cost in model.merge_order())
    ra = spark.read.parquet(model.row_path)
    mixed = ra.withColumn("block", (F.substring("value", 2, 3).cast("int") >= 60).cast("int")) \
        .groupBy("cluster").agg(F.count_distinct("block").alias("k")).filter("k > 1").count()
    assert mixed == 0
    two, rg, cg = model.cut(2, 2)
    assert two.shape == (2, 2)
    assert np.count_nonzero(two) == 2  # a block diagonal grid
    for name, merges in model.merges.items():
        leaves = len(model.rows.sizes if name == "row" else model.cols.sizes)
        assert len(merges) == leaves - 1


def test_distances_place_values_in_their_cluster(spark, tmp_path):
    rows = [(f"r{i:03d}", f"c{j:02d}", 2.0) for i in range(80) for j in (range(4) if i < 40 else range(4, 8))]
    cells = spark.createDataFrame(rows, "r string, c string, n double")
    model = cc.fit(cells, "row", "col", str(tmp_path), row_clusters=4, col_clusters=4, sweeps=3)
    d = cc.value_distances(model, spark.read.parquet(str(tmp_path / "cells")))
    best = d.groupBy("value").agg(F.min(F.struct("distance", "cluster")).alias("b")) \
        .select("value", F.col("b.cluster").alias("nearest"))
    own = spark.read.parquet(model.row_path).join(best, "value")
    assert own.filter(F.col("nearest") != F.col("cluster")).count() == 0


def test_halves_of_products_are_its_members(spark, tmp_path):
    # made-up usages: each half of the accounts uses its own half of the products, ten times each
    rows = [(f"C{a:02d}", f"P{p}") for a in range(24) for p in range(8) if a % 2 == p % 2 for _ in range(10)]
    spark.createDataFrame(rows, "account_id string, product_id string").write.parquet(str(tmp_path / "usages.parquet"))
    got = cocluster_product_members(spark, str(tmp_path)).collect()
    halves = {}
    for r in got:
        halves.setdefault(r["cluster"], set()).add(r["product_id"])
        assert (r["frequency"], r["typicality"]) == (120, 1.0)
    assert sorted(map(sorted, halves.values())) == [["P0", "P2", "P4", "P6"], ["P1", "P3", "P5", "P7"]]


def test_pairs_stay_in_their_buckets(spark, tmp_path):
    # made-up counts; one pair has no row value, one no column value, and r9 meets only a null
    rows = [("r1", "c1", 2.0), ("r1", "c2", 1.0), ("r2", "c2", 4.0), ("r2", None, 8.0), (None, "c1", 16.0), ("r9", None, 1.0)]
    cells = persist_buckets(spark.createDataFrame(rows, "r string, c string, n double"), "r", str(tmp_path / "cells"))
    ra = spark.createDataFrame([("r1", 0), ("r2", 1)], "value string, cluster int")
    ca = spark.createDataFrame([("c1", 0), ("c2", 1)], "value string, cluster int")
    of_rows = cc._profile(cells, "r", "c", F.broadcast(ca), 2)
    of_cols = cc._profile(cells, "c", "r", ra.hint("merge"), 2)
    assert sorted(map(tuple, of_rows.collect())) == [("r1", 3.0, [2.0, 1.0]), ("r2", 12.0, [0.0, 4.0])]
    assert sorted(map(tuple, of_cols.collect())) == [("c1", 18.0, [2.0, 0.0]), ("c2", 5.0, [1.0, 4.0])]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (of_rows, of_cols)]
    # no shuffle for the rows; for the columns, the rows' clusters and the sums, not the pairs
    assert [p.split("Initial Plan")[-1].count("Exchange hashpartitioning") for p in plans] == [0, 2]


def test_long_lists_of_clusters_are_not_broadcast(spark, tmp_path):
    # made-up clusters: three accounts and one product, seen from either side
    path = str(tmp_path / "clusters")
    spark.createDataFrame([("x", 0), ("y", 0), ("z", 1)], "value string, cluster int").write.parquet(path)
    cells = spark.createDataFrame([("p", "x", 1.0), ("p", "y", 1.0), ("p", "z", 2.0)], "r string, c string, n double")
    few, many = cc.Dimension("product", 1, 0.0, [1]), cc.Dimension("account", 3, 0.0, [2, 1])
    found = cc.distances(cc.Coclustering(few, many, np.array([[2.0, 2.0]]), "", path), cells)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    [(value, distances)] = found.collect()
    assert value == "p" and np.allclose(distances, [0.0], atol=1e-8)
