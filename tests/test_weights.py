"""Weights of many subsets of variables, fitted together, and the AUC of many groups."""

import numpy as np
import pytest

from gridlearn.operators import bayes
from gridlearn.operators.prepare import class_counts, supervised_partitions


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 4000)
    cols = {f"x{i}": np.round(y * (0.3 + 0.3 * i) + rng.normal(size=4000), 1).tolist() for i in range(4)}
    df = spark.createDataFrame(list(zip([str(v) for v in y], *cols.values())), ["y", *cols])
    classes = class_counts(df, "y")
    parts = supervised_partitions(df, "y", list(cols), [], classes=classes)
    path = str(tmp_path_factory.mktemp("weights") / "encoded")
    return bayes.train(df, "y", parts, classes, persist_dir=path), spark.read.parquet(path), df


def test_subsets_are_fitted_together_as_alone(spark, fitted):
    model, encoded, _ = fitted
    subsets = [["x1", "x2", "x3"], ["x2", "x3"], ["x3"]]
    sc = spark.sparkContext
    sc.setJobGroup("fit", "subsets")
    together = bayes.refit_subsets(encoded, model, subsets)
    jobs = len(sc.statusTracker().getJobIdsForGroup("fit"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 2 * 13  # a pass for each step, whatever the number of subsets
    for names, got in zip(subsets, together):
        alone, = bayes.refit_subsets(encoded, model, [names])
        assert [v.name for v in got.informative] and {v.name for v in got.informative} == set(names)
        assert [v.weight for v in got.informative] == pytest.approx([v.weight for v in alone.informative], abs=1e-9)
