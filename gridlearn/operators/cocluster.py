"""Coclustering of two categorical dimensions (rows x columns of a weighted count table).

Input: a DataFrame ``(r, c, n)`` of weights per pair of values (for usages: usages or
durations per account and product), reduced once by ``groupBy(r, c)`` so a value that
holds a third of the rows costs one row per partner value, never one per input row.

Fitting alternates sweeps over the two dimensions (classification EM of a multinomial
mixture, the MODL likelihood term of a value's move): every value gets the dense
profile of its weights over the other dimension's clusters (one grouping by value with
one conditional sum per cluster) and moves to the cluster maximizing
``ln pi_k + sum_j m_j ln theta_kj``. Cluster counts are capped (not values); assignments are
written to the shared work folder after every sweep, which cuts the lineage. The pairs stay
in buckets by row value, so that a sweep shuffles a few sums per value and not the pairs.

The cluster-by-cluster count matrix is model-sized and lives on the driver: the MODL
cost, the bottom-up hierarchy of each dimension (merges of least cost increase), part
interests, simplification under limits, and distances used for typicality and for
assigning new values all derive from it.

Cost of a grid with I_d parts on dimension d (V_d values, N total weight, K cells):
``ln 2 + sum_d [ln V_d + ln B(V_d, I_d) + sum_i ln C(n_i + V_i - 1, V_i - 1)]
+ ln C(N + K - 1, K - 1) + ln N! - sum_cells ln n_cell! + sum_d sum_i ln n_i!
- sum_d sum_v ln n_v!``, with ``B(V, I) = sum_{k <= I} S(V, k)``; level = 1 - cost /
cost of the one-cell grid.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.costs import log_factorial_col, log_stirling_cumulative
from ..session import persist_buckets, persist_table, ship_package

EPS = 1e-9


def _lf(x) -> np.ndarray | float:
    """ln Gamma(x + 1) of counts or real weights, vectorized: shifted by 8 and then the
    Stirling series, accurate to about 1e-12."""
    a = np.asarray(x, dtype=float)
    z = a + 9.0
    out = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) \
        + 1 / (1260 * z ** 5)
    for k in range(1, 9):
        out = out - np.log(a + k)
    return float(out) if np.ndim(out) == 0 else out


def _log_bell_partial(v: int, i: int) -> float:
    """ln sum_{k<=i} S(v, k); exact for small v, ``v ln i - ln i!`` otherwise."""
    if i <= 1 or v <= 1:
        return 0.0
    if v <= 600:
        return float(log_stirling_cumulative(v)[min(i, v)])
    return v * math.log(i) - math.lgamma(i + 1)


@dataclass
class Dimension:
    name: str
    values: int                 # distinct values
    value_log_fact: float       # sum over values of ln n_v!
    sizes: list[int] = field(default_factory=list)  # values per leaf cluster


@dataclass
class Coclustering:
    rows: Dimension
    cols: Dimension
    cells: np.ndarray           # leaf clusters: K_r x K_c weights
    row_path: str               # (value, cluster, frequency)
    col_path: str
    merges: dict[str, list[tuple[int, int, int, float, int]]] = field(default_factory=dict)

    def turned(self) -> Coclustering:
        """The same coclustering with rows and columns exchanged."""
        return Coclustering(self.cols, self.rows, self.cells.T, self.col_path, self.row_path, self.merges)

    # ----------------------------------------------------------------- costs
    def cost(self, cells: np.ndarray, sizes_r: list[int], sizes_c: list[int]) -> float:
        n = float(cells.sum())
        kr, kc = cells.shape
        k = kr * kc
        out = math.log(2.0)
        for dim, sizes, tot in ((self.rows, sizes_r, cells.sum(axis=1)), (self.cols, sizes_c, cells.sum(axis=0))):
            parts = len(sizes)
            out += math.log(max(dim.values, 1)) + _log_bell_partial(dim.values, parts)
            sz = np.asarray(sizes, dtype=float)
            ok = sz > 0
            out += float(np.sum(_lf(tot[ok] + sz[ok] - 1) - _lf(tot[ok]) - _lf(sz[ok] - 1)))
            out += float(np.sum(_lf(tot))) - dim.value_log_fact
        out += _lf(n + k - 1) - _lf(n) - _lf(k - 1)
        out += float(_lf(n)) - float(np.sum(_lf(cells)))
        return out

    def null_cost(self) -> float:
        n = float(self.cells.sum())
        return self.cost(np.array([[n]]), [self.rows.values], [self.cols.values])

    def leaf_cost(self) -> float:
        return self.cost(self.cells, self.rows.sizes, self.cols.sizes)

    # ----------------------------------------------------------------- hierarchy
    def build_hierarchy(self) -> None:
        """Bottom-up merges of the two clusters (on either dimension) whose merge raises
        the cost least, down to one cell; nodes are numbered after the leaves. A merge is
        (node, node, new node, cost of the grid after it, its place among all merges).

        The cost change of every pair of one dimension is computed at once from the
        terms the merge touches (cells, part totals and within-part value terms); terms
        that depend only on the number of parts are the same for every pair."""
        cells = self.cells.copy()
        sizes = {"r": np.array(self.rows.sizes, dtype=float), "c": np.array(self.cols.sizes, dtype=float)}
        ids = {"r": list(range(len(sizes["r"]))), "c": list(range(len(sizes["c"])))}
        nxt = {"r": len(sizes["r"]), "c": len(sizes["c"])}
        merges = {"r": [], "c": []}

        def part_term(t, sz):
            return _lf(t + sz - 1) - _lf(t) - _lf(sz - 1) + _lf(t)

        while cells.shape[0] > 1 or cells.shape[1] > 1:
            best = None
            for d in ("r", "c"):
                m = cells if d == "r" else cells.T
                k = m.shape[0]
                if k < 2:
                    continue
                sz = sizes[d]
                t = m.sum(axis=1)
                lfm = _lf(m).sum(axis=1)
                merged = m[:, None, :] + m[None, :, :]
                cell_delta = lfm[:, None] + lfm[None, :] - _lf(merged).sum(axis=2)
                pt = part_term(t, sz)
                part_delta = part_term(t[:, None] + t[None, :], sz[:, None] + sz[None, :]) - pt[:, None] - pt[None, :]
                delta = cell_delta + part_delta
                delta[np.tril_indices(k)] = np.inf
                a, b = divmod(int(np.argmin(delta)), k)
                mm = np.delete(m, b, axis=0)
                mm[a] = m[a] + m[b]
                nsz = np.delete(sz, b)
                nsz[a] = sz[a] + sz[b]
                cand = mm if d == "r" else mm.T
                c = self.cost(cand, list(nsz) if d == "r" else list(sizes["r"]),
                              list(sizes["c"]) if d == "r" else list(nsz))
                if best is None or c < best[0]:
                    best = (c, d, a, b, cand, nsz)
            c, d, a, b, cand, nsz = best
            merges[d].append((ids[d][a], ids[d][b], nxt[d], c, len(merges["r"]) + len(merges["c"])))
            ids[d][a] = nxt[d]
            del ids[d][b]
            nxt[d] += 1
            cells, sizes[d] = cand, nsz
        self.merges = {self.rows.name: merges["r"], self.cols.name: merges["c"]}

    def merge_order(self) -> list[tuple[int, float]]:
        """Dimension (0: rows, 1: columns) and cost of every merge, first to last."""
        both = [(step, axis, cost) for axis, dim in enumerate((self.rows, self.cols))
                for *_, cost, step in self.merges.get(dim.name, [])]
        return [(axis, cost) for _, axis, cost in sorted(both)]

    def cheapest(self) -> tuple[int, int]:
        """Parts per dimension of the cheapest grid between the leaves and one cell."""
        shape, best, least = list(self.cells.shape), self.cells.shape, self.leaf_cost()
        for axis, cost in self.merge_order():
            shape[axis] -= 1
            if cost <= least:
                best, least = tuple(shape), cost
        return best

    def to_json(self) -> str:
        return json.dumps({
            "rows": self.rows.__dict__, "cols": self.cols.__dict__, "cells": self.cells.tolist(),
            "row_path": self.row_path, "col_path": self.col_path, "merges": self.merges})

    @staticmethod
    def from_json(text: str) -> Coclustering:
        d = json.loads(text)
        return Coclustering(Dimension(**d["rows"]), Dimension(**d["cols"]), np.array(d["cells"]),
                            d["row_path"], d["col_path"], {k: [tuple(x) for x in v] for k, v in d["merges"].items()})

    # ----------------------------------------------------------------- reports
    def mutual_information(self, cells: np.ndarray) -> float:
        n = cells.sum()
        pr, pc = cells.sum(axis=1, keepdims=True), cells.sum(axis=0, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(cells > 0, cells / n * np.log(cells * n / (pr @ pc)), 0.0)
        return float(t.sum())

    def interests(self, cells: np.ndarray, axis: int) -> np.ndarray:
        """Each part's share of the mutual information, scaled so the largest is 1."""
        n = cells.sum()
        pr, pc = cells.sum(axis=1, keepdims=True), cells.sum(axis=0, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(cells > 0, cells / n * np.log(cells * n / (pr @ pc)), 0.0)
        per = t.sum(axis=1 - axis)
        top = per.max() if per.size and per.max() > 0 else 1.0
        return per / top

    def cut(self, row_parts: int, col_parts: int) -> tuple[np.ndarray, list[list[int]], list[list[int]]]:
        """Cells and leaf groups after merging each dimension down to the given parts."""
        groups = {}
        for dim, k_target in ((self.rows.name, row_parts), (self.cols.name, col_parts)):
            leaves = len(self.rows.sizes if dim == self.rows.name else self.cols.sizes)
            members = {i: [i] for i in range(leaves)}
            for a, b, new, *_ in self.merges.get(dim, []):
                if len(members) <= k_target:
                    break
                members[new] = members.pop(a) + members.pop(b)
            groups[dim] = sorted(members.values())
        rg, cg = groups[self.rows.name], groups[self.cols.name]
        cells = np.array([[self.cells[np.ix_(r, c)].sum() for c in cg] for r in rg])
        return cells, rg, cg


# --------------------------------------------------------------------------- fitting
def _profile(cells: DataFrame, key: str, other: str, assign: DataFrame, k: int) -> DataFrame:
    """(key, f, p): a value's weight, and the dense array of its weights over the other dimension's
    clusters. Values that only meet nulls have none."""
    j = cells.filter(F.col(key).isNotNull()).join(assign.select(F.col("value").alias(other), F.col("cluster").alias("__k")),
                                                  other, "left")
    sums = [F.sum(F.when(F.col("__k") == i, F.col("n")).otherwise(0.0)) for i in range(k)]
    return j.groupBy(key).agg(F.sum("n").alias("f"), F.array(*sums).alias("p"), F.count("__k").alias("__met")).filter(
        F.col("__met") > 0).drop("__met")


def _by_profile(profiles: DataFrame, function: Callable[[np.ndarray], pa.Array], name: str, kind: str) -> DataFrame:
    """(value, frequency, ``name``): ``function`` of the profiles, a batch of values at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                found = function(b.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1))
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), found], ["value", "frequency", name])

    ship_package(profiles.sparkSession)
    value, frequency = (f.dataType.simpleString() for f in profiles.schema.fields[:2])
    return profiles.mapInArrow(run, f"value {value}, frequency {frequency}, {name} {kind}")


def _weighted(p: np.ndarray, start: np.ndarray, log_theta: np.ndarray) -> np.ndarray:
    """``start`` plus the sum over the other dimension's clusters of weight times log probability,
    for each value and cluster; always added in the same order, so equal clusters stay equal."""
    out = np.tile(start, (len(p), 1))
    for weights, logs in zip(p.T, log_theta.T):
        out += weights[:, None] * logs
    return out


def _moved(profiles: DataFrame, theta: np.ndarray) -> DataFrame:
    """(value, frequency, cluster): each value in its likeliest cluster, given the clusters' weights ``theta``."""
    tot = theta.sum(axis=1, keepdims=True)
    log_theta = np.log((theta + EPS) / (tot + EPS * theta.shape[1]))
    # an emptied cluster keeps a tiny prior so it can be refilled
    log_pi = np.log(np.maximum(tot[:, 0], EPS) / max(theta.sum(), EPS))
    return _by_profile(profiles, lambda p: pa.array(_weighted(p, log_pi, log_theta).argmax(1).astype(np.int32)), "cluster", "int")


def _matrix(col_profiles: DataFrame, ca: DataFrame, kr: int, kc: int) -> np.ndarray:
    j = col_profiles.join(ca.select(F.col("value").alias("c"), "cluster").hint("merge"), "c")
    m = np.zeros((kr, kc))
    for row in j.groupBy("cluster").agg(F.array(*[F.sum(F.col("p")[i]) for i in range(kr)]).alias("p")).collect():  # at most kc rows
        m[:, row["cluster"]] = row["p"]
    return m


def _sizes(assign: DataFrame, k: int) -> list[int]:
    got = {r["cluster"]: r["v"] for r in assign.groupBy("cluster").agg(F.count(F.lit(1)).alias("v")).collect()}
    return [int(got.get(i, 0)) for i in range(k)]


def fit(cells: DataFrame, row_name: str, col_name: str, work_dir: str, row_clusters: int = 40,
        col_clusters: int = 24, sweeps: int = 6, seed: int = 1) -> Coclustering:
    """Fit a coclustering of ``cells`` = (r, c, n) with n > 0.

    The sweeps start from ``row_clusters`` x ``col_clusters``; the clusters returned are
    those of the cheapest grid among their merges."""
    cells = persist_buckets(cells.groupBy("r", "c").agg(F.sum("n").alias("n")).filter(F.col("n") > 0), "r",
                            os.path.join(work_dir, "cells"))
    stats = {}
    for dim, key in ((row_name, "r"), (col_name, "c")):
        per = cells.groupBy(key).agg(F.sum("n").alias("f"))
        s = per.agg(F.count(F.lit(1)).alias("v"), F.sum(log_factorial_col(F.col("f"))).alias("lf")).first()
        stats[dim] = (int(s["v"]), float(s["lf"] or 0.0))
    kr = min(row_clusters, stats[row_name][0])
    kc = min(col_clusters, stats[col_name][0])

    def kept(df: DataFrame, name: str) -> DataFrame:
        return persist_table(df, os.path.join(work_dir, name))

    def hashed(key: str, k: int) -> DataFrame:
        cluster = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(k)).cast("int")
        return cells.groupBy(key).agg(F.sum("n").alias("frequency")).select(F.col(key).alias("value"), "frequency", cluster.alias("cluster"))

    def col_profiles(s: int) -> DataFrame:
        # the rows' clusters go to the buckets of the cells: they may be too many for each task to hold
        return kept(_profile(cells, "c", "r", ra.hint("merge"), kr), f"col-profiles-{s}")

    ra, ca = kept(hashed("r", kr), "rows-0"), kept(hashed("c", kc), "cols-0")
    profiles = col_profiles(0)
    m = _matrix(profiles, ca, kr, kc)
    for s in range(1, sweeps + 1):
        ca = kept(_moved(profiles, m.T), f"cols-{s}")
        m = _matrix(profiles, ca, kr, kc)
        ra = kept(_moved(_profile(cells, "r", "c", ca, kc), m), f"rows-{s}")
        profiles = col_profiles(s)
        m = _matrix(profiles, ca, kr, kc)
    # drop empty clusters and number the others by decreasing frequency
    rs, cs = _sizes(ra, kr), _sizes(ca, kc)
    r_order = [i for i in np.argsort(-m.sum(axis=1), kind="stable") if rs[i] > 0]
    c_order = [j for j in np.argsort(-m.sum(axis=0), kind="stable") if cs[j] > 0]
    start = Coclustering(Dimension(row_name, *stats[row_name], [rs[i] for i in r_order]),
                         Dimension(col_name, *stats[col_name], [cs[j] for j in c_order]),
                         m[np.ix_(r_order, c_order)], "", "")
    start.build_hierarchy()
    best, *groups = start.cut(*start.cheapest())
    ranks = [np.argsort(-best.sum(axis=1), kind="stable"), np.argsort(-best.sum(axis=0), kind="stable")]
    dims, paths = [], []
    for dim, assign, order, parts, rank, name in zip((start.rows, start.cols), (ra, ca), (r_order, c_order), groups,
                                                     ranks, ("rows", "cols")):
        parts = [parts[i] for i in rank]
        remap = F.create_map(*[x for new, part in enumerate(parts) for leaf in part
                               for x in (F.lit(int(order[leaf])), F.lit(new))])
        paths.append(os.path.join(work_dir, f"{name}-final"))
        persist_table(assign.withColumn("cluster", F.element_at(remap, F.col("cluster")).cast("int")), paths[-1])
        dims.append(Dimension(dim.name, dim.values, dim.value_log_fact, [sum(dim.sizes[i] for i in part) for part in parts]))
    cc = Coclustering(*dims, best[np.ix_(*ranks)], *paths)
    cc.build_hierarchy()
    return cc


# --------------------------------------------------------------------------- values
def distances(cc: Coclustering, cells: DataFrame) -> DataFrame:
    """(value, distances) of every row value, its distance to each row cluster in order:
    the Kullback-Leibler divergence of the value's profile over column clusters from the
    cluster's, i.e. the per-weight cost of explaining the value by that cluster."""
    theta = cc.cells
    log_theta = np.log((theta + EPS) / (theta.sum(axis=1, keepdims=True) + EPS * theta.shape[1]))

    def diverged(p: np.ndarray) -> pa.Array:
        p = p / p.sum(1, keepdims=True)
        entropy = (p * np.log(np.where(p > 0, p, 1.0))).sum(1, keepdims=True)
        far = np.maximum(entropy - _weighted(p, np.zeros(len(log_theta)), log_theta), 0.0)
        return pa.ListArray.from_arrays(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32), far.ravel())

    clusters = cells.sparkSession.read.parquet(cc.col_path)
    if cc.cols.values > cc.rows.values:  # the longer list is shuffled, not sent to every task
        clusters = clusters.hint("merge")
    profiles = _profile(cells, "r", "c", clusters, theta.shape[1])
    return _by_profile(profiles, diverged, "distances", "array<double>").drop("frequency")


def value_distances(cc: Coclustering, cells: DataFrame) -> DataFrame:
    """(value, cluster, distance) of every row value to every row cluster (see ``distances``)."""
    return distances(cc, cells).select("value", F.posexplode("distances").alias("cluster", "distance"))


def cluster_names(prefix: str, k: int) -> list[str]:
    return [f"{prefix}{i + 1}" for i in range(k)]
