"""Ranked search against a version that scores every document for every query."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from gridlearn.llm import ranked_search
from gridlearn.llm.ranked_search import accumulate, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, k):
    tfs = [(key, Counter(terms(t))) for key, t in docs]
    n_docs = sum(1 for _, c in tfs if c)
    total = sum(sum(c.values()) for _, c in tfs)
    df = Counter(t for _, c in tfs for t in c)
    out = []
    for item, text in queries:
        scores = []
        for key, c in tfs:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, docs, texts):
    queries = [(i, texts[i][1]) for i in range(0, 90, 4)]
    queries += [(200, None), (201, "..."), (202, "not in any of these"), (203, texts[0][1].upper() + " É ü")]
    df = docs.withColumns({"key": F.lit("x"), "score": F.lit(None), "query": F.lit(2)}).repartition(5)
    got = search(df, spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in got.collect()) == brute_force([t[:2] for t in texts], queries, 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]


def test_blocks_of_queries(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    queries = [(i, texts[i][1]) for i in range(10)]
    got = search(docs, spark.createDataFrame(queries, "item_id long, text string"), k=3)
    assert sorted(tuple(r) for r in got.collect()) == brute_force([t[:2] for t in texts], queries, 3)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (3, "c"), (4, None)], "doc_id int, text string")
    items = spark.createDataFrame([("x", "b"), ("x", "b")], "item_id string, text string")
    got = search(docs, items, k=5).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in got if r["rank"] < 3) == [("x", 1, 1)] * 2 + [("x", 2, 1)] * 2
    assert [r["doc_id"] for r in got if r["rank"] == 3] == [None, None]
    assert search(docs.limit(0), items, k=5).count() == 0
    assert search(docs, items.limit(0), k=5).count() == 0


def test_accumulators_stop_growing_without_losing_results():
    rng = np.random.default_rng(0)
    skipped = 0
    for _ in range(50):
        lists = []
        for n in sorted(rng.integers(1, 400, 12)):
            docs = rng.choice(400, n, replace=False)
            lists.append((docs, rng.integers(1, 9, n) * int(4000 / n)))
        exact = np.zeros(400, np.int64)
        for docs, adds in lists:
            exact[docs] += adds
        got = accumulate(lists, 400, 10, 1)
        kth = np.sort(exact)[-10]
        assert (got[exact >= kth] == exact[exact >= kth]).all()
        assert set(got[got > 0] == exact[got > 0]) == {True}
        skipped += int((got == 0).sum() - (exact == 0).sum())
    assert skipped > 0
