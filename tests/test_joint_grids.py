"""Grids of several columns find planted profiles and nothing in noise."""

import numpy as np
import pytest

from gridlearn.plans.coclusters import cocluster_census_profiles, grid_profiles

SCHEMA = "age double, years double, status string, school string"


def clusters(spark, rows, path):
    got = grid_profiles(spark.createDataFrame(rows, SCHEMA), ["age", "years"], ["status", "school"], str(path)).collect()
    return {c: sorted((r for r in got if r["variable"] == c), key=lambda r: r["cluster"]) for c in ("age", "years", "status", "school")}


def test_planted_profiles_are_found_beside_noise(spark, tmp_path):
    # made-up people: years of school decide the school, and the young are single
    rng = np.random.default_rng(4)
    ages, years = rng.integers(18, 80, 3000), rng.integers(1, 9, 3000)
    rows = [(float(a), float(y) if y > 1 else None, ("single" if rng.random() < 0.95 else None) if a < 40 else str(rng.choice(["wed", "widowed"])), f"s{y}")
            for a, y in zip(ages, years)]
    got = clusters(spark, rows, tmp_path / "grid")
    assert [(r["lower"], r["upper"]) for r in got["age"]] == [(None, 39.0), (39.0, None)]
    assert sorted(r["values"] for r in got["status"]) == [["", "single"], ["wed", "widowed"]]
    assert len(got["years"]) == len(got["school"]) == 8
    assert (got["years"][0]["lower"], got["years"][0]["upper"]) == (None, None)  # missing years are alone
    assert all(sum(r["rows"] for r in part) == len(rows) for part in got.values())
    cells = spark.read.parquet(str(tmp_path / "grid" / "cells"))
    assert cells.count() == 16 and cells.groupBy().sum("rows").first()[0] == len(rows)
    merges = spark.read.parquet(str(tmp_path / "grid" / "hierarchy"))
    assert merges.count() == sum(len(part) - 1 for part in got.values())
    assert merges.agg({"level": "min"}).first()[0] == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("n", [0, 1, 1500])
def test_unrelated_columns_stay_whole(spark, tmp_path, n):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(b), str(c), str(d)) for a, b, c, d in zip(*rng.integers(0, 12, (4, n)))]
    got = clusters(spark, rows, tmp_path / "grid")
    assert all([(r["rows"], r["level"]) for r in part] == [(n, 0.0)] for part in got.values())


def test_census_education_follows_its_years(spark, sf01):
    got = cocluster_census_profiles(spark, sf01).toPandas()
    assert (got.groupby("variable").size()[["education", "education_num"]] > 1).all()
    assert got["level"].nunique() == 1 and 0 < got["level"][0] < 1
