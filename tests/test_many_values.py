"""Counts of columns with many values, and lookups in partitions of many parts."""

import math

import numpy as np

from gridlearn.functions.rules import numbers
from gridlearn.operators import prepare
from gridlearn.operators.modl import Partition


def test_counts_of_bins_and_values(spark):
    n = 3 * prepare.FINE_BINS
    rows = [(str(i % 3 == 0), float(i), None if i % 5 == 0 else math.nan if i % 5 == 1 else float(i % 5)) for i in range(n)]
    df = spark.createDataFrame(rows, f"{prepare.TARGET} string, many double, few double")
    got = prepare.numeric_count_table(df, ["many", "few"]).toPandas()
    many, few = got[got["variable"] == "many"], got[got["variable"] == "few"]
    assert many["n"].sum() == few["n"].sum() == n
    bins = many.groupby("value").agg(n=("n", "sum"), lo=("lo", "first")).reset_index()
    assert len(bins) > prepare.FINE_BINS // 2 and (bins["value"] - bins["lo"] + 1 == bins["n"]).all()
    assert few[few["value"].isna()]["n"].sum() == sum(r[2] is None or math.isnan(r[2]) for r in rows)
    known = few[few["value"].notna()]
    assert {(y, v): k for y, v, k in zip(known[prepare.TARGET], known["value"], known["n"])} == {
        (y, v): sum(r[0] == y and r[2] == v for r in rows) for v in (2.0, 3.0, 4.0) for y in ("True", "False")}


def test_partitions_of_many_parts(spark):
    bounds = [i + 0.5 for i in range(500)]
    intervals = Partition("numerical", 0.1, 1.0, 2.0, bounds=bounds, missing_part=True)
    groups = Partition("categorical", 0.1, 1.0, 2.0, groups={f"v{i}": i % 7 + 1 for i in range(500)}, default_part=3)
    rows = [(None, None), (0.5, "v0"), (0.6, "v499"), (math.nan, "new"), (1e9, "v8"), (-1e9, "v3")]
    df = spark.createDataFrame(rows, "x double, c string")
    parts = prepare.part_column("x", intervals), prepare.part_column("c", groups)
    assert all(len(str(p)) < 1000 for p in parts)
    got = df.select(*[p.alias(n) for p, n in zip(parts, "xc")]).collect()
    assert [tuple(r) for r in got] == [(1, 3), (2, 1), (3, 499 % 7 + 1), (502, 3), (502, 2), (2, 4)]


def test_constant_arrays_keep_every_digit(spark):
    values = [0.1, -1e-300, 1 / 3, 12345678901234.5, -math.inf]
    assert spark.range(1).select(numbers(np.array(values)).alias("a")).first()["a"] == values
