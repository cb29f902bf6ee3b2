"""Fill-in-the-middle examples against a version written with regular expressions."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from gridlearn.llm import fill_in_middle
from gridlearn.llm.fill_in_middle import example_digests, example_pieces, example_texts


def expected(key, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draw = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(draw[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("piece_bytes", [7, 1 << 18])
def test_examples_and_restored_texts(spark, texts, piece_bytes):
    # made-up texts that hold marks, or look as if they did
    rows = [(i, t) for i, t, _ in texts] + [(500, "a <P> b"), (501, "<M>"), (502, "< P>x<s>"), (503, "\U0001f600é1 22\r\n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("x"), "key": F.lit(1)})
    pieces = example_pieces(df, piece_bytes=piece_bytes)
    assert pieces.agg(F.max(F.length("piece"))).first()[0] <= piece_bytes
    texts_out = {r["key"]: r["example"] for r in example_texts(pieces).collect()}
    digests = {r["key"]: r for r in example_digests(pieces).collect()}
    assert len(digests) == len(texts_out) == len(rows)
    for key, text in rows:
        *facts, output = expected(key, text)
        got = digests[key]
        assert texts_out[key] == output
        assert [got["n"], got["form"], got["prefix_chars"], got["middle_chars"]] == facts
        assert (got["output_sha256"], got["restored_sha256"]) == (sha(output), sha(text))
    assert {r["form"] for r in digests.values()} == {"plain", "psm", "spm"}


def test_units_across_blocks(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BATCH_BYTES", 5)
    text = "abcdefgh é1 zz 漢字abc" * 3
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    data = fill_in_middle.np.frombuffer(text.encode(), fill_in_middle.np.uint8)
    for k in range(len(units) + 1):
        assert fill_in_middle._unit_offset(data, k) == len("".join(units[:k]).encode())


def test_repeated_and_missing_keys(spark):
    rows = [(None, "one two"), (None, "one two"), (7, None), (7, "x y z"), (7, "x y z")]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = example_digests(example_pieces(df)).collect()
    assert sorted((str(r["key"]), r["restored_sha256"]) for r in got) == sorted((str(k), sha(t)) for k, t in rows)
    assert example_digests(example_pieces(df.limit(0))).count() == 0
