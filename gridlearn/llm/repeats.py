"""Remove passages that occur earlier in the corpus, by exact counts of word windows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches
from .words import chunks, mix, window_hashes, within_text, word_hashes, words_of

#: Words of the sequences among whose hashes a window's smallest is its minimiser.
MER = 5
#: Bytes of packed windows that one bucket is meant to hold.
BUCKET_BYTES = 16 << 20
#: Counters of the pass that finds minimisers too frequent for one bucket.
SLOTS = 1 << 16
#: What makes a minimiser frequent: so many times a bucket's mean share.
FREQUENT = 4
#: The key of rows without one: after all others.
NO_KEY = np.iinfo(np.int64).max

_RUN = np.dtype([("key", "<i8"), ("tie", "<u4"), ("start", "<i4"), ("size", "<i4")])
_SPAN = np.dtype([("key", "<i8"), ("tie", "<u4"), ("start", "<i4"), ("end", "<i4")])
_PACKED = "bucket int, size long, runs binary, words binary"


def _runs(chunk, window: int):
    """Consecutive windows with the same minimiser: first and last window and minimiser."""
    h = word_hashes(chunk)
    valid = within_text(chunk.counts, window)
    if not valid.any():
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64)
    mer = min(MER, window)
    low, done, width = mix(window_hashes(h, mer)), 1, window - mer + 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    same = valid[1:] & valid[:-1] & (low[1:] == low[:-1])
    first = np.flatnonzero(valid & ~np.concatenate([[False], same]))
    last = np.flatnonzero(valid & ~np.concatenate([same, [False]]))
    return first, last, low[first]


def _count_minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                first, last, low = _runs(chunk, window)
                if len(first):
                    size = chunk.ends[last + window - 1] - chunk.starts[first]
                    sizes += np.bincount((low % np.uint64(SLOTS)).astype(np.int64), size, SLOTS).astype(np.int64)
        at = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sizes[at])], ["slot", "size"])
    return run


def _pack(window: int, buckets: int, frequent: np.ndarray):
    """Deal packed runs of windows to buckets. Of equal runs in a batch only the earliest
    travels; what the others cover is known to be repeated and travels as spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).cast(pa.int64()).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            dealt: list[tuple[np.ndarray, np.ndarray, list[bytes]]] = []
            for chunk in chunks(batch.column(1)):
                first, last, low = _runs(chunk, window)
                if not len(first):
                    continue
                hot = frequent[(low % np.uint64(SLOTS)).astype(np.int64)]
                bucket = mix(low + np.uint64(1))
                if hot.any():
                    # one by one, dealt by all their words
                    n = (last - first + 1)[hot]
                    single = np.repeat(first[hot], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    whole = window_hashes(word_hashes(chunk), window)[single]
                    first, last = np.concatenate([first[~hot], single]), np.concatenate([last[~hot], single])
                    bucket = np.concatenate([bucket[~hot], mix(whole)])
                texts, at = _single_spaced(chunk)
                ends = at + (chunk.ends - chunk.starts)
                row = chunk.rows[first]
                ties = np.array([zlib.crc32(t) for t in _texts(batch.column(1), chunk)], np.uint32)
                runs = np.zeros(len(first), _RUN)
                runs["key"], runs["tie"] = keys[chunk.first + row], ties[row]
                runs["start"] = first - chunk.bounds[row]
                runs["size"] = ends[last + window - 1] - at[first]
                parts = [texts[s:e] for s, e in zip(at[first].tolist(), ends[last + window - 1].tolist())]
                dealt.append(((bucket % np.uint64(buckets)).astype(np.int64), runs, parts))
            if dealt:
                yield from _by_bucket(dealt, window, buckets)
    return run


def _texts(column: pa.Array, chunk) -> list[bytes]:
    return [(t or "").encode() for t in column.slice(chunk.first, chunk.last - chunk.first).to_pylist()]


def _single_spaced(chunk) -> tuple[bytes, np.ndarray]:
    """The chunk's words with one space after each, and where each starts."""
    lengths = chunk.ends - chunk.starts
    at = np.cumsum(lengths + 1) - lengths - 1
    inside = np.zeros(len(chunk.data) + 1, np.int8)
    inside[chunk.starts] += 1
    inside[chunk.ends] -= 1
    out = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    word = np.ones(len(out), bool)
    word[at + lengths] = False
    out[word] = chunk.data[np.cumsum(inside[:-1]) > 0]
    return out.tobytes(), at


def _by_bucket(dealt, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    bucket = np.concatenate([d[0] for d in dealt])
    runs = np.concatenate([d[1] for d in dealt])
    parts = [p for d in dealt for p in d[2]]
    earliest: dict[bytes, int] = {}
    repeats = []
    for i in np.lexsort((runs["start"], runs["tie"], runs["key"])).tolist():
        j = earliest.setdefault(parts[i], i)
        if j != i:
            repeats.append((i, j))
    keep = np.ones(len(runs), bool)
    rows: tuple[list, list, list, list] = ([], [], [], [])
    if repeats:
        i, j = np.array(repeats).T
        keep[i] = False
        # equal places belong to repeated rows, not to repeated passages
        i = i[runs[["key", "tie", "start"]][i] != runs[["key", "tie", "start"]][j]]
        spans = np.zeros(len(i), _SPAN)
        for f in ("key", "tie", "start"):
            spans[f] = runs[f][i]
        spans["end"] = spans["start"] + np.array([parts[k].count(b" ") + 1 for k in i.tolist()], np.int64)
        if len(spans):
            packed = spans.tobytes()
            _add(rows, buckets + int(bucket[i[0]]), len(packed), pa.compress(packed, "zstd", asbytes=True), None)
    order = np.flatnonzero(keep)
    order = order[np.argsort(bucket[order], kind="stable")]
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for some in np.split(order, cuts):
        if len(some):
            words = b"".join([parts[k] for k in some.tolist()])
            _add(rows, int(bucket[some[0]]), len(words), pa.compress(runs[some].tobytes(), "zstd", asbytes=True),
                 pa.compress(words, "zstd", asbytes=True))
    yield pa.RecordBatch.from_arrays(
        [pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.binary()),
         pa.array(rows[3], pa.binary())], ["bucket", "size", "runs", "words"])


def _add(rows: tuple[list, list, list, list], *values) -> None:
    for column, value in zip(rows, values):
        column.append(value)


def _unpack(table: pa.Table, window: int) -> np.ndarray:
    """All repeated spans of a bucket: its windows are sorted by hash, and those whose hash
    occurs twice are compared by their words."""
    found, runs, words = [], [], []
    for size, run, word in zip(*(table.column(c).to_pylist() for c in ("size", "runs", "words"))):
        if word is None:
            found.append(np.frombuffer(pa.decompress(run, size, "zstd", asbytes=True), _SPAN))
            continue
        text = pa.decompress(word, size, "zstd", asbytes=True)
        words.append(text)
        runs.append(run)
    if not words:
        return np.concatenate(found)
    text = b"".join(words)
    return np.concatenate([*found, _repeated(text, _decoded(runs), window)])


def _decoded(runs: list[bytes]) -> np.ndarray:
    reader = [pa.CompressedInputStream(pa.BufferReader(r), "zstd").read() for r in runs]
    return np.frombuffer(b"".join(reader), _RUN)


def _repeated(text: bytes, runs: np.ndarray, window: int) -> np.ndarray:
    offsets = np.concatenate([[0], np.cumsum(runs["size"], dtype=np.int64)])
    chunk = words_of(0, len(runs), np.frombuffer(text, np.uint8), offsets)
    valid = np.flatnonzero(within_text(chunk.counts, window))
    h = window_hashes(word_hashes(chunk), window)[valid]
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    at = valid[twice]
    run = chunk.rows[at]
    spans = np.zeros(len(at), _SPAN)
    spans["key"], spans["tie"] = runs["key"][run], runs["tie"][run]
    spans["start"] = runs["start"][run] + at - chunk.bounds[run]
    spans["end"] = spans["start"] + window
    places = spans[["key", "tie", "start"]].tolist()
    begin, end = chunk.starts[at].tolist(), chunk.ends[at + window - 1].tolist()
    earliest: dict[bytes, tuple] = {}
    later = []
    for i in np.lexsort((spans["start"], spans["tie"], spans["key"])).tolist():
        if earliest.setdefault(text[begin[i]:end[i]], places[i]) != places[i]:
            later.append(i)
    spans = spans[later]
    if not len(spans):
        return spans
    # neighbouring windows become one span
    new = np.ones(len(spans), bool)
    new[1:] = ((spans["key"][1:] != spans["key"][:-1]) | (spans["tie"][1:] != spans["tie"][:-1])
               | (spans["start"][1:] > spans["end"][:-1]))
    first = np.flatnonzero(new)
    out = spans[first]
    out["end"] = spans["end"][np.concatenate([first[1:], [len(spans)]]) - 1]
    return out


def _find(window: int):
    def run(table: pa.Table) -> pa.Table:
        spans = _unpack(table, window)
        return pa.table({"key": np.ascontiguousarray(spans["key"]), "tie": spans["tie"].astype(np.int64),
                         "start": np.ascontiguousarray(spans["start"]), "end": np.ascontiguousarray(spans["end"])})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts' words outside their spans, joined by one space."""
    for batch in batches:
        out, n_words, n_removed = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            if spans.is_valid:
                gone = np.zeros(n + 1, np.int64)
                v = spans.values
                np.add.at(gone, v.field(0).to_numpy(), 1)
                np.add.at(gone, v.field(1).to_numpy(), -1)
                words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if g == 0]
            out.append(b" ".join(words).decode())
            n_words.append(n)
            n_removed.append(n - len(words))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string()), pa.array(n_words, pa.int64()),
                                          pa.array(n_removed, pa.int64())], ["k", "text", "n_words", "n_removed"])


def remove_repeats(df: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df``'s key and text without repeated passages, with ``n_words`` and ``n_removed``.

    Removed is each word in a run of ``window`` words that also starts earlier: in a row of
    smaller key, or earlier in the same text. All windows are judged on the texts as given.
    The text returned has one space between words.

    Consecutive windows with the same smallest hash among their 5-word sequences travel as
    one string to that hash's bucket, where equal windows meet. Windows with a very frequent
    minimiser, such as those around a line that many texts share, are dealt by all their
    words instead, so no bucket outgrows the others.

    Texts shorter than a window lose nothing. Null texts have no words. A null key comes
    after all others; rows that repeat a key are ordered by their text's checksum; rows that
    repeat key and text count as one. Keys are whole numbers.
    """
    texts = df.select(F.col(key).alias("k"), F.col(text).alias("text"))
    sizes = map_batches(texts.select("text"), _count_minimisers(window), "slot long, size long")
    sizes = sizes.groupBy("slot").agg(F.sum("size").alias("size")).toArrow().to_pandas()  # SLOTS rows at most
    total = int(sizes["size"].sum())
    buckets = max(32, -(-total // BUCKET_BYTES))
    frequent = np.zeros(SLOTS, bool)
    frequent[sizes["slot"][sizes["size"] > FREQUENT * total / min(buckets, SLOTS)]] = True

    packed = map_batches(texts, _pack(window, buckets, frequent), _PACKED)
    spans = packed.groupBy("bucket").applyInArrow(_find(window), "key long, tie long, start int, end int")
    spans = spans.groupBy("key", "tie").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    tie = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    found = texts.join(spans, (F.coalesce(F.col("k").cast("long"), F.lit(int(NO_KEY))) == F.col("key"))
                       & (tie == F.col("tie")), "left").select("k", "text", "spans")
    kind = texts.schema["k"].dataType.simpleString()
    out = map_batches(found, _cut, f"k {kind}, text string, n_words long, n_removed long")
    return out.select(F.col("k").alias(key), F.col("text").alias(text), "n_words", "n_removed")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once runs of 20 words that occur earlier are removed."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
