"""Near-duplicate documents by a chosen-path set similarity join over minwise hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches, saved
from .words import LOWER, ODD, chunks, mix, window_hashes, word_hashes

#: Minwise values per document.
COORDINATES = 96
#: Independent trees. A pair of similarity 0.8 that needs one split is missed by all of them
#: with probability 0.2 ** 12; one that needs three splits with 0.0002.
TREES = 12
#: Documents in a node that are compared with each other; larger nodes are split.
NODE_SIZE = 400
#: Trees whose leaves are linked up first; the others then join what these left apart.
FIRST_TREES = 3
#: The estimate of a similarity s from 96 values has a deviation of sqrt(s * (1 - s) / 96);
#: pairs under the wanted similarity by more than so many deviations aren't checked.
DEVIATIONS = 3.0

_rng = np.random.default_rng(20240229)
_XOR = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_TIMES = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)

_KEY = "n_shingles long, set_a long, set_b long"


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For a few texts at a time: their sets of shingle hashes one after another, and each
    set's number of values. Fewer than ``size`` words are one shingle, no words none."""
    for chunk in chunks(texts, LOWER):
        h, bounds = word_hashes(chunk), chunk.bounds
        runs = window_hashes(h, size)
        found = []
        for i, n in enumerate(chunk.counts):
            if n >= size:
                found.append(np.unique(runs[bounds[i]:bounds[i + 1] - size + 1]))
            else:
                # the number of words keeps short texts apart from shingles
                found.append(mix(window_hashes(h[bounds[i]:bounds[i + 1]], n) + ODD * np.uint64(n)) if n else h[:0])
        yield np.concatenate(found) if found else h[:0], np.array([len(f) for f in found], np.int64)


def _fingerprint(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that tell sets apart."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    out = []
    for add in (np.uint64(11), np.uint64(23)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + add), dtype=np.uint64)])
        out.append((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))
    return out[0], out[1]


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, counts in _sets(batch.column(1), size):
                full = np.flatnonzero(counts)
                mins = np.zeros((len(full), COORDINATES), np.int32)
                if len(full):
                    first = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
                    for k in range(COORDINATES):
                        v = (((values ^ _XOR[k]) * _TIMES[k]) >> np.uint64(32)).astype(np.uint32)
                        mins[:, k] = np.minimum.reduceat(v, first).view(np.int32)
                offsets = np.concatenate([[0], np.cumsum((counts > 0) * COORDINATES)]).astype(np.int32)
                a, b = _fingerprint(values, counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(counts)), pa.array(counts), pa.array(a), pa.array(b),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(mins.ravel()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
                at += len(counts)
    return run


def _wanted_sets(size: int, bits: np.ndarray):
    """Sets whose fingerprint may be among the wanted ones, each once per task at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for values, counts in _sets(batch.column(0), size):
                a, b = _fingerprint(values, counts)
                place = (mix(a.view(np.uint64)) % np.uint64(len(bits) * 64)).astype(np.int64)
                keep = (counts > 0) & (bits[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) > 0)
                ends = np.concatenate([[0], np.cumsum(counts)])
                rows = [i for i in np.flatnonzero(keep) if not (a[i] in seen or seen.add(a[i]))]
                if rows:
                    parts = [values[ends[i]:ends[i + 1]].view(np.int64) for i in rows]
                    offsets = np.concatenate([[0], np.cumsum(counts[rows])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(a[rows]), pa.array(b[rows]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))],
                        ["set_a", "set_b", "shingles"])
                if len(seen) > 1_000_000:
                    seen.clear()
    return run


def _fingerprint_filter(keys: DataFrame, bits: int = 1 << 25) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each ``set_a`` of ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(bits // 64, np.uint64)
        for batch in batches:
            place = (mix(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)) % np.uint64(bits)).astype(np.int64)
            np.bitwise_or.at(words, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
        at = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(words[at].view(np.int64))], ["at", "word"])
    found = map_batches(keys.select("set_a"), run, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word"))
    found = found.toArrow().to_pandas()  # bits / 64 rows at most
    words = np.zeros(bits // 64, np.uint64)
    words[found["at"].to_numpy(np.int64)] = found["word"].to_numpy(np.int64).view(np.uint64)
    return words


def _alike(members: pa.Scalar, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A leaf's nodes, on how many coordinates each two agree, and which two may be similar
    and are in different groups so far."""
    floor = similarity - DEVIATIONS * np.sqrt(similarity * (1 - similarity) / COORDINATES)
    v = members.values
    node, n, group = (v.field(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
    signs = v.field(3).flatten().to_numpy(zero_copy_only=False).reshape(len(node), COORDINATES)
    match = np.zeros((len(node), len(node)), np.int16)
    for k in range(COORDINATES):
        match += signs[:, k, None] == signs[None, :, k]
    ok = (match >= floor * COORDINATES) & (group[:, None] != group[None, :])
    return node, match, ok & (np.minimum(n[:, None], n[None, :]) >= similarity * np.maximum(n[:, None], n[None, :]))


def _heaviest_forest(weight: np.ndarray) -> tuple[list[int], list[int]]:
    """Both ends of the edges of a maximum spanning forest; ``weight`` is symmetric, 0 for no edge."""
    near, best = np.zeros(len(weight), np.int64), weight[0].astype(np.int64)
    best[0] = -1
    left, right = [], []
    for _ in range(len(weight) - 1):
        i = int(best.argmax())
        if best[i] > 0:
            left.append(int(near[i]))
            right.append(i)
        closer = (best >= 0) & (weight[i] > best)
        near[closer], best[closer] = i, weight[i][closer]
        best[i] = -1
    return left, right


def _spanning_pairs(similarity: float):
    """Per leaf, the fewest pairs that can link up all members that may be similar, the most
    similar by estimate first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for members in batch.column(1):
                node, match, ok = _alike(members, similarity)
                some = np.flatnonzero(ok.any(1))
                if len(some):
                    a, b = _heaviest_forest(np.where(ok, match, 0)[np.ix_(some, some)])
                    a, b = node[some[a]], node[some[b]]
                    left.append(np.minimum(a, b))
                    right.append(np.maximum(a, b))
            if left:
                pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def _undecided(similarity: float):
    """Leaf members that may be similar to one of another group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, members in zip(batch.column(0), batch.column(1)):
                node, _, ok = _alike(members, similarity)
                node = node[ok.any(1)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(node), leaf.as_py())), pa.array(node)], ["leaf", "node"])
    return run


def _leaf_links(similarity: float):
    """All members of a leaf compared on their full sets; each linked one with the first
    member that its links lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                node = members.values.field(0).to_numpy(zero_copy_only=False)
                sets = members.values.field(1)
                size = np.diff(sets.offsets.to_numpy())
                _, shingle = np.unique(sets.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
                row, order = np.repeat(np.arange(len(node)), size), np.argsort(shingle, kind="stable")
                shingle, row = shingle[order], row[order]
                common = np.zeros((len(node), len(node)), np.float64)
                for lo in range(0, int(shingle[-1]) + 1, 8192):
                    at = slice(*np.searchsorted(shingle, [lo, lo + 8192]))
                    held = np.zeros((len(node), 8192), np.float32)
                    held[row[at], shingle[at] - lo] = 1
                    common += held @ held.T
                linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-9
                first = np.arange(len(node))
                while True:
                    near = np.where(linked, first[None, :], len(node)).min(1)
                    if (near == first).all():
                        break
                    first = near
                far = np.flatnonzero(first != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[first[far]]), pa.array(node[far])], ["a", "b"])
    return run


def _leaves(sets: DataFrame) -> DataFrame:
    """Rows (``leaf``, ``node``, ``tree``) such that similar sets share a leaf in most trees.

    A tree sends a set down a path: each step picks one coordinate and follows the set's
    minwise value there. Nodes with one set end, small ones become leaves, large ones take
    another step. Sets of a large node also meet in random blocks, so a group too alike to
    be split is still joined up; a node that its last step hardly split ends there.
    """
    steps = F.array(*[F.struct(F.lit(t).alias("tree"),
                               F.xxhash64(F.lit(t), F.col("signature")[t * COORDINATES // TREES]).alias("path"),
                               F.lit(None).cast("long").alias("before")) for t in range(TREES)])
    at = sets.select("node", F.explode(steps).alias("s")).select("node", "s.*")
    leaves, level = None, 0
    while True:
        sizes = at.groupBy("path").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        at = saved(at.join(sizes, "path"), "duplicate-paths")
        block = F.pmod(F.xxhash64("node", "path"), F.ceil(F.col("size") / NODE_SIZE))
        found = at.select(F.xxhash64("path", F.when(F.col("size") > NODE_SIZE, block)).alias("leaf"), "node", "tree")
        leaves = found if leaves is None else leaves.unionByName(found)
        at = at.filter((F.col("size") > NODE_SIZE) & (F.coalesce(F.col("before"), 2 * F.col("size")) * 0.95 > F.col("size")))
        if at.isEmpty():
            return leaves
        level += 1
        pick = F.pmod(F.xxhash64("path", F.lit(level)), F.lit(COORDINATES)).cast("int")
        at = at.join(sets.select("node", "signature"), "node").select(
            "node", "tree", F.xxhash64("path", F.col("signature")[pick]).alias("path"), F.col("size").alias("before"))


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``group``) for the nodes of ``links`` (``a``, ``b``): the smallest node
    reachable. Each round takes the smallest label among neighbours, then that label's own."""
    edges = saved(links.union(links.select("b", "a")).distinct(), "duplicate-edges")
    labels = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                   .select("node", F.least("node", "m").alias("group")), "duplicate-labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(
            F.min("group").alias("near"))
        new = labels.join(near, "node").select("node", "group", F.least("group", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("group").alias("far"))
        new = saved(new.join(jump, "to").select("node", "group", F.least("to", "far").alias("next")), "duplicate-labels")
        changed = not new.filter(F.col("next") != F.col("group")).isEmpty()
        labels = new.select("node", F.col("next").alias("group"))
        if not changed:
            return labels


def near_duplicates(df: DataFrame, shingle: int = 5, similarity: float = 0.8, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``, ``kept``) for each row of ``df``.

    Texts are sets of ``shingle`` consecutive words, A-Z in lower case. Two are linked if
    their sets have a Jaccard similarity of ``similarity`` or more; every link counted was
    confirmed on the full sets. ``component_id`` is the smallest key reachable over links,
    and ``kept`` marks the row whose key it is. Equal sets are joined first and then stand
    for one. Candidates come from TREES trees (see ``_leaves``). In FIRST_TREES of them, the
    members of a leaf are linked up by as few pairs as that takes. Members of any leaf that
    may still link two groups are then compared with each other in full.

    Texts of fewer words are one shingle. Null, empty and wordless texts have none and are
    linked with nothing. A null key is never a component's id while another key is there.
    Rows that repeat key and text get equal results.
    """
    df = df.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = df.schema["doc_id"].dataType.simpleString()
    docs = saved(map_batches(df, _signatures(shingle), f"doc_id {kind}, {_KEY}, signature array<int>"), "duplicate-signatures")
    same = ["set_a", "set_b"]
    sets = docs.filter("n_shingles > 0").groupBy(*same).agg(
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.min("doc_id").alias("least"))
    sets = saved(sets.withColumn("node", F.monotonically_increasing_id()), "duplicate-sets")

    leaves = saved(_leaves(sets), "duplicate-leaves")
    groups = sets.select("node", F.col("node").alias("group"))

    def members_of(leaves: DataFrame) -> DataFrame:
        # a leaf has NODE_SIZE members or a few more
        members = leaves.join(groups, "node").join(sets.select("node", "n_shingles", "signature"), "node")
        return members.groupBy("leaf").agg(F.collect_list(F.struct("node", "n_shingles", "group", "signature")).alias("m"))

    def full_sets(nodes: DataFrame) -> DataFrame:
        wanted = saved(sets.join(nodes.distinct(), "node").select("node", *same), "duplicate-wanted")
        texts = map_batches(df.select("text"), _wanted_sets(shingle, _fingerprint_filter(wanted)),
                            "set_a long, set_b long, shingles array<bigint>")
        return saved(texts.join(wanted, same).groupBy("node").agg(F.first("shingles").alias("shingles")), "duplicate-shingles")

    first = leaves.filter(F.col("tree") < FIRST_TREES)
    pairs = saved(map_batches(members_of(first), _spanning_pairs(similarity), "a long, b long").distinct(), "duplicate-pairs")
    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    a, b = (full.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    checked = pairs.join(a, "a").join(b, "b").select("a", "b", common.alias("common"), (F.size("sa") + F.size("sb")).alias("sum"))
    links = saved(checked.filter(F.col("common") >= (F.col("sum") - F.col("common")) * similarity - 1e-9).select("a", "b"),
                  "duplicate-links")

    groups = saved(sets.select("node").join(components(links), "node", "left").select(
        "node", F.coalesce("group", "node").alias("group")), "duplicate-groups")
    apart = leaves.join(groups, "node").groupBy("leaf").agg(F.min("group").alias("lo"), F.max("group").alias("hi"))
    rest = leaves.join(apart.filter("lo < hi").select("leaf"), "leaf")
    rest = saved(map_batches(members_of(rest), _undecided(similarity), "leaf long, node long"), "duplicate-undecided")
    if not rest.isEmpty():
        leaf = rest.join(full_sets(rest.select("node")), "node").groupBy("leaf").agg(
            F.collect_list(F.struct("node", "shingles")).alias("m"))
        more = saved(map_batches(leaf.select("m"), _leaf_links(similarity), "a long, b long").distinct(), "duplicate-links")
        # only links between different groups are left to follow
        a, b = (groups.select(F.col("node").alias(c), F.col("group").alias(f"g{c}")) for c in "ab")
        between = more.join(a, "a").join(b, "b").filter("ga <> gb").select(F.col("ga").alias("a"), F.col("gb").alias("b"))
        merged = components(between).select(F.col("node").alias("group"), F.col("group").alias("into"))
        groups = saved(groups.join(merged, "group", "left").select("node", F.coalesce("into", "group").alias("group")),
                       "duplicate-groups")

    least = sets.select("node", "least", *same).join(groups, "node")
    ids = least.groupBy("group").agg(F.min("least").alias("component_id"))
    ids = saved(least.join(ids, "group").select(*same, "component_id"), "duplicate-ids")
    out = docs.select("doc_id", "n_shingles", *same).join(ids, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select(F.col("doc_id").alias(key), "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles have a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4)
