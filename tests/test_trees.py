"""Rows reach the same leaves by tasks as by column expressions, and searches run in many tasks."""

import math

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from gridlearn.operators import trees
from gridlearn.operators.prepare import spread_groups


def test_small_count_tables_are_searched_by_several_tasks(spark):
    def task(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"task": [TaskContext.get().partitionId()]})

    table = spark.range(100).select((F.col("id") % 50).alias("variable"))
    tasks = spread_groups(table, "variable").applyInPandas(task, "task int").collect()
    assert len(tasks) == 50 and len({r["task"] for r in tasks}) > 4


def test_leaves_agree_with_the_column_expressions(spark, tmp_path):
    rows = [(i, None if i % 11 == 0 else float(i % 40), None if i % 7 == 0 else "abcd"[i % 4],
             "yes" if (i % 40 > 20) != (i % 4 == 1) or i % 11 == 0 else "no") for i in range(3000)]
    schema = "id long, x double, c string, y string"
    forest = trees.grow(spark.createDataFrame(rows, schema), "y", ["x"], ["c"], ["yes", "no"], str(tmp_path), n_trees=2)
    assert max(n.depth for n in forest.nodes) > 1
    new = [(3000, math.nan, "a", "no"), (3001, 1e9, "unseen", "no"), (3002, None, None, "no"), (3002, 3.0, "b", "no")]
    df = spark.createDataFrame(rows + new, schema)
    got = sorted(map(tuple, trees.leaves(forest, df, "id").collect()))
    seen = forest.prepared(df)
    want = [(r["id"], t, "L" + r["leaf"]) for t in forest.trees()
            for r in seen.select("id", forest.node_column(t).alias("leaf")).collect()]
    assert got == sorted(want)
