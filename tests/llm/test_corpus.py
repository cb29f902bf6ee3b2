"""Corpus operations against brute-force versions, on small tables with odd rows."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlearn.llm import attention, near_duplicates as joins, quality_rules, sharding
from gridlearn.llm.decontamination import align, find_leaks
from gridlearn.llm.frames import numbered
from gridlearn.llm.importance import kth_largest, resample
from gridlearn.llm.mixing import cycled_weights, mix_sources, source_targets
from gridlearn.llm.near_duplicates import near_duplicates
from gridlearn.llm.quotations import link_quotations, passages
from gridlearn.llm.repeats import remove_repeats
from gridlearn.llm.secrets import find_candidates
from gridlearn.llm.sharding import contiguous_shards


def words(text):
    return (text or "").encode().split()


def test_shards_are_contiguous_and_even(spark, docs, texts):
    clash = docs.withColumns({"shard": F.lit("x"), "_row": F.lit(1), "slot": F.lit(None)})
    rows = contiguous_shards(clash, 7, F.length("text")).toPandas()
    assert len(rows) == len(texts)
    sizes = rows.groupby("shard")["size"].sum()
    longest = max(len(t or "") for _, t, _ in texts)
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * longest
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert contiguous_shards(docs.limit(0), 3, F.lit(1)).count() == 0
    assert {r["shard"] for r in contiguous_shards(docs, 3, F.lit(None)).collect()} == {0}


def test_targets_are_filled_up_to_their_limits(spark):
    rows = [("a", 100, 5.0), ("b", 1000, 2.0), ("c", 10, 1.0), (None, 0, 5.0), ("e", 500, 1.0)]
    got = {r["source"]: r["target"] for r in source_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"), 3.0).collect()}
    # a, c and the empty source are held at their limits; b and e share the rest 2 to 1
    rest = 1610 - 300 - 30
    assert got == pytest.approx({"a": 300, "b": rest * 2 / 3, "c": 30, None: 0, "e": rest / 3})


def test_mix_meets_targets(spark, docs):
    size = F.length("text")
    mixed = mix_sources(docs, size, cycled_weights(docs), 3.0, seed=1).toPandas()
    assert len(mixed) == docs.count()
    for _, source in mixed.groupby("source", dropna=False):
        taken = (source["size"] * source["repetitions"]).sum()
        assert abs(taken - source["target"].iloc[0]) <= source["size"].max()
        assert source["repetitions"].max() <= 3
    again = mix_sources(docs.repartition(5), size, cycled_weights(docs), 3.0, seed=1)
    assert dict(again.select("doc_id", "repetitions").collect()) == dict(zip(mixed["doc_id"], mixed["repetitions"]))
    empty = docs.limit(0)
    assert mix_sources(empty, size, cycled_weights(empty), 3.0, seed=1).count() == 0


def statistics(text):
    text = text or ""
    w = words(text)
    runs = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    again = {k for i in range(len(w) - 7) if runs[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in text.split("\n") if words(line)]
    return (len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_text_statistics(spark, docs, texts):
    got = quality_rules.text_statistics(docs.withColumn("n_words", F.lit("clash")))
    for r in got.collect():
        assert tuple(r[c] for c in quality_rules.COUNTS) == statistics(texts[r["doc_id"]][1])


def test_rules_find_planted_conditions(spark):
    rng = np.random.default_rng(0)
    rows = [(i, float(a), float(b), int(a > 0.7 or (a < 0.3 and b > 0.5))) for i, (a, b) in enumerate(rng.random((3000, 2)))]
    df = spark.createDataFrame(rows, "id long, a double, b double, y int")
    rules = quality_rules.learn_rules(df, "y", "id", features=("a", "b"))
    right = df.filter(quality_rules.verdict(rules) == (F.col("y") == 0)).count()
    assert right > 0.95 * len(rows)
    assert quality_rules.learn_rules(df.filter("y = 0"), "y", "id", features=("a", "b")) == []


def test_near_duplicates(spark, docs, texts):
    sets = {}
    for i, t, _ in texts:
        w = [x.lower() for x in words(t)]
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                common = len(sets[i] & sets[j])
                if common and common >= 0.8 * len(sets[i] | sets[j]) and group[j] < group[i]:
                    group[i], changed = group[j], True
    got = near_duplicates(docs).toPandas()
    assert dict(zip(got["doc_id"], got["component_id"])) == group
    assert dict(zip(got["doc_id"], got["n_shingles"])) == {i: len(s) for i, s in sets.items()}
    assert (got["kept"] == (got["doc_id"] == got["component_id"])).all()
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_left_to_the_second_pass(spark, docs, monkeypatch):
    """Links that the first trees miss are all found by the comparison inside leaves."""
    columns = ["doc_id", "component_id"]
    before = {tuple(r) for r in near_duplicates(docs).select(columns).collect()}
    monkeypatch.setattr(joins, "FIRST_TREES", 0)
    assert {tuple(r) for r in near_duplicates(docs).select(columns).collect()} == before


def test_repeats(spark, docs, texts):
    seen, expected = set(), {}
    for i, t, _ in texts:
        w = words(t)
        gone = [False] * len(w)
        for k in range(len(w) - 11):
            run = tuple(w[k:k + 12])
            if run in seen:
                gone[k:k + 12] = [True] * 12
            seen.add(run)
        expected[i] = (b" ".join(x for x, g in zip(w, gone) if not g).decode(), len(w), sum(gone))
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in remove_repeats(docs, 12).collect()}
    assert got == expected
    twice = remove_repeats(docs.filter("doc_id = 1").union(docs.filter("doc_id = 1")), 12).collect()
    assert [r["n_removed"] for r in twice] == [0, 0]


def test_alignment_and_leaks(spark, docs, texts):
    score, last = align(np.array([[5, 6, 7, 8, 0]], np.uint64), np.array([[9, 5, 6, 9, 7, 8, 9]], np.uint64))
    assert score[0] == 3.5 and last[0] == 5
    items = [(1, " ".join((texts[3][1].split()[5:20]))), (2, "nothing like this is in any of the texts"), (3, None), (4, "")]
    edited = texts[4][1].upper().split()[2:22]
    edited[7] = "changed"
    items.append((5, ", ".join(edited)))
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    same = {i: {j for j, t, _ in texts if t == texts[i][1]} for i in (3, 4)}
    assert got == {(j, 1) for j in same[3]} | {(j, 5) for j in same[4]}


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_edited_items_are_found_beside_exact_copies(spark, copies):
    # made-up items and documents; each fifth word of an item is replaced
    rng = np.random.default_rng(4)
    items = [(i, " ".join(f"w{k}" for k in rng.integers(0, 3000, 20 + i))) for i in range(30)]
    docs = []
    for i, item in items:
        edited = [f"new{k}" if k % 5 == 4 else w for k, w in enumerate(item.split())]
        docs += [(100 * i, "before it " + " ".join(edited) + " after it")]
        docs += [(100 * i + k, f"some words {item} and more") for k in range(1, copies + 1)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, d // 100) for d, _ in docs}
    assert all(r["score"] == 1 if r["doc_id"] % 100 else 0.65 < r["score"] < 0.8 for r in found)


def test_resampling_prefers_the_target(spark):
    rows = [(i, ("good fine words here " if i % 2 else "bad poor noise there ") * 10) for i in range(400)] + [(400, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(df, df.filter("doc_id % 2 = 1 and doc_id < 200"), 0.5, seed=1).toPandas()
    kept = set(got[got["kept"]]["doc_id"])
    assert len(kept) == round(401 / 2) and sum(i % 2 for i in kept) > 0.95 * len(kept)
    assert kth_largest(df.select(F.col("doc_id").cast("double").alias("x")), "x", 5) == 396.0


def test_attention_learns_and_is_causal():
    rng = np.random.default_rng(1)
    # the id after a 7 or 8 depends on the id two places back
    pairs = rng.integers(1, 5, 6000)
    stream = np.stack([pairs, np.full(6000, 7), pairs + 10], 1).ravel()
    model = attention.train(stream, np.zeros(130, bool) | (np.arange(130) % 2 == 0), end=129, steps=300)
    scorer = attention.Scorer(model)
    lp = scorer(stream[:300], np.zeros(300, int), 129)
    assert np.exp(lp[2::3]).mean() > 0.8
    other = stream[:300].copy()
    other[200:] = 3
    assert np.allclose(scorer(other, np.zeros(300, int), 129)[:200], lp[:200], atol=1e-4)


def test_quotations(spark):
    assert passages("Yes.\n> Really?\n> > Ann wrote this\nNo.") == [(0, "Yes."), (1, "Really?"), (2, "Ann wrote this"), (0, "No.")]
    # made-up mails
    rows = [("l", 1, "Shall we meet?"), ("l", 2, "> shall we\n> meet?\nAt noon."), ("l", 3, "> > Shall we meet?\n> At noon.\nFine."),
            ("l", 4, "Shall we meet?"), ("m", 5, "> At noon.\nWho says so?"), ("l", 6, None)]
    got = link_quotations(spark.createDataFrame(rows, "list string, sent long, text string"), "list", "sent").toPandas().sort_values("sent")
    assert got["text"].tolist() == ["Shall we meet?", "At noon.", "Fine.", "Shall we meet?", "Who says so?", ""]
    assert got["depth"].tolist() == [0, 1, 2, 0, 0, 0] and got["position"].tolist() == [0, 1, 2, 0, 0, 0]


def test_candidates(spark):
    # the credential is made up
    df = spark.createDataFrame([(1, 'set token = "a1b2c3d4e5f6a7b8" now'), (2, None), (3, "plainwordswithoutdigits 123456789012")], "doc_id long, text string")
    got = find_candidates(df).collect()
    assert [(r["doc_id"], r["word"], r["finding"], r["before"], r["after"]) for r in got] == [(1, 3, "a1b2c3d4e5f6a7b8", "token =", "now")]


def test_language_model_base_scores(spark, docs, texts):
    import math
    import os

    from gridlearn.llm.language_model import score_texts

    held_out = F.col("doc_id") % 5 == 1
    got = score_texts(docs, held_out, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    tokens = {i: [w.lower() for w in words(t)] + [None] for i, t, _ in texts}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 1 for w in t)
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert len(got) == len(texts)
    for r in got:
        t = tokens[r["doc_id"]]
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / scale) for w in t))
        assert (r["n_tokens"], r["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
        assert r["score"] < 0 and math.isfinite(r["score"])


def test_language_model_learns_from_long_texts(spark):
    """A long text teaches as much as the same text in pieces."""
    import os

    from gridlearn.llm.language_model import score_texts

    # made-up prose in which each word allows only a few others after it
    rng = np.random.default_rng(6)
    vocabulary = ["".join(rng.choice(list("aeiounrst"), rng.integers(2, 7))) for _ in range(60)]
    at, prose = 0, []
    for step in rng.integers(1, 4, 16_000):
        at = (at + step) % len(vocabulary)
        prose.append(vocabulary[at])
    held_out, rest = " ".join(prose[:1000]), prose[1000:]
    scores = []
    for size in (len(rest), 500):
        rows = [(0, held_out)] + [(k + 1, " ".join(rest[k:k + size])) for k in range(0, len(rest), size)]
        df = spark.createDataFrame(rows, "doc_id long, text string")
        tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        scores.append(score_texts(df, F.col("doc_id") == 0, tokenizer).filter("held_out").first())
    assert scores[0]["score"] == pytest.approx(scores[1]["score"], rel=0.05)
    assert scores[0]["score"] > 0.8 * scores[0]["base_score"]


def test_row_numbers_are_the_same_at_each_reading(spark, docs, tmp_path):
    docs.withColumn("row", F.lit("clash")).repartition(4).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    rows, row = numbered(stored)
    assert row == "row_" and rows.columns == [*stored.columns, row]
    first = {r[row]: r["doc_id"] for r in rows.select(row, "doc_id").collect()}
    assert len(first) == docs.count()
    assert first == {r[row]: r["doc_id"] for r in rows.filter("length(text) >= 0 or text is null").collect()}


def test_shards_of_filtered_files(spark, docs, tmp_path, monkeypatch):
    """Rows left out of the stored files leave no gaps in the slots, however rows are summed."""
    monkeypatch.setattr(sharding, "PART_BITS", 3)
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    some = spark.read.parquet(str(tmp_path / "docs")).filter("doc_id % 3 > 0")
    for stored in (some, spark.read.parquet(str(tmp_path / "docs"))):
        rows = contiguous_shards(stored, 9, F.length("text")).toPandas()
        assert len(rows) == stored.count()
        for _, shard in rows.groupby("shard"):
            assert sorted(shard["slot"]) == list(range(len(shard)))
        sizes = rows.groupby("shard")["size"].sum()
        assert len(sizes) == 9 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
