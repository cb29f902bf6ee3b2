"""Toxicity scores on made-up texts, in which invented words stand for insults."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlearn.llm.toxicity import score_toxicity

SHARE = 0.1


@pytest.fixture(scope="module")
def made_up(spark):
    """(doc_id, text, toxic): every tenth text holds words that begin like "grumbax"."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeiloprst"), rng.integers(2, 8))) for _ in range(500)]
    rows = []
    for i in range(3000):
        text = list(rng.choice(words, rng.integers(5, 300)))
        for k in range(3 if i % 10 == 0 else 0):
            text.insert(rng.integers(len(text)), "Grumbax" + rng.choice(["", "en", "istic", "!", "o"]))
        rows.append((i, " ".join(text), int(i % 10 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_are_told_apart(spark, made_up):
    # only one in three toxic texts is confirmed; the others are among those not judged
    confirmed = made_up.filter("toxic = 1 and doc_id % 3 = 0")
    odd = spark.createDataFrame([(9000, None, 0), (9001, "", 0), (None, "grumbax grumbaxen grumbaxo", 1), (9002, "x" * 200_000, 0)],
                                made_up.schema)
    df = made_up.union(odd).withColumns({"key": F.lit("clash"), "features": F.lit(0), "confirmed": F.lit(True)})
    got = score_toxicity(df, confirmed, SHARE, F.col("doc_id") % 7 == 1).toPandas()
    assert len(got) == 3004 and got["score"].between(0, 1).all()
    truth = {r["doc_id"]: r["toxic"] for r in made_up.collect()} | {9000: 0, 9001: 0, 9002: 0}
    known = got[got["doc_id"].notna()]
    right = (known["score"] >= 0.5) == known["doc_id"].map(truth).astype(bool)
    assert right[known["held_out"]].mean() > 0.99 and right[~known["held_out"]].mean() > 0.99
    assert got[got["doc_id"].isna()]["score"].iloc[0] > 0.5


def test_without_examples_or_texts(made_up):
    none = made_up.filter("toxic = 5")
    assert {r["score"] for r in score_toxicity(made_up.limit(20), none, SHARE, F.lit(None)).collect()} == {0.0}
    assert score_toxicity(made_up.limit(0), made_up, SHARE, F.lit(False)).count() == 0
