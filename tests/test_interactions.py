"""A label that only two columns together predict."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlearn.plans.interactions import evaluate_held_out, fit_with_interactions, score_with_interactions


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up sales: the label says whether exactly one of two conditions holds."""
    rng = np.random.default_rng(2)
    amounts, shares, flags = rng.integers(1, 51, 8000), rng.integers(0, 11, 8000), rng.choice(list("ANR"), 8000)
    return spark.createDataFrame(
        [(i, float(a) if a < 49 else None, s / 100, str(f), "yes" if (25 < a < 49) != (s > 5) else "no")
         for i, (a, s, f) in enumerate(zip(amounts.tolist(), shares.tolist(), flags))],
        "id long, amount double, share double, flag string, label string")


def test_saved_model_scores_rows_that_it_never_saw(spark, rows, tmp_path):
    fit_with_interactions(rows.filter("id % 4 > 0"), "label", ["amount", "share"], ["flag"], str(tmp_path), n_trees=2)
    path = str(tmp_path / "model")
    held_out = rows.filter("id % 4 = 0").withColumn("flag", F.when(F.col("share") > 0.04, "unseen"))
    figures = evaluate_held_out(held_out, path).first()
    assert figures["auc"] > 0.95 and figures["accuracy"] > 0.95
    scored = score_with_interactions(held_out.drop("label"), path)
    assert scored.count() == held_out.count() and scored.filter("prob_yes between 0 and 1").count() == scored.count()
