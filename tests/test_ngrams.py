"""Byte n-grams of titles against a plain count."""

from collections import Counter

from gridlearn.plans.text import review_ngram_features


def test_ngrams_are_counted_per_review(spark, tmp_path):
    rows = [("a", "aba ab"), ("a", "ab"), ("b", None), ("c", ""), ("d", "é\n€"), (None, "x"), (None, "xx")]
    spark.createDataFrame(rows, "review_id string, title string").write.parquet(str(tmp_path / "reviews.parquet"))
    want = Counter()
    for key, title in rows:
        data = (title or "").encode()
        want.update((key, f"{n}:{data[i:i + n].hex().upper()}") for n in (1, 2, 3) for i in range(len(data) - n + 1))
    got = review_ngram_features(spark, str(tmp_path)).collect()
    assert {(r["review_id"], r["ngram"]): r["count"] for r in got} == want
    assert len(got) == len(want)
    totals = Counter()
    for (_, gram), n in want.items():
        totals[gram] += n
    top = sorted(totals, key=lambda g: (-totals[g], g))[:3]
    assert {r["ngram"] for r in review_ngram_features(spark, str(tmp_path), k=3).collect()} == set(top)
