"""MODL partition searches on one variable's count table.

These functions run on executors (inside ``applyInPandas``), one variable per call.
Their input is already reduced by Spark to one row per distinct value (or per fine
quantile bin) with its class counts, so their size is bounded by the number of bins,
not by the number of rows.

Costs (natural logarithms), N rows, J classes, K candidate inputs:

* null model: ln 2 + ln C(N + J - 1, J - 1) + ln N! - sum_j ln n_j!
* intervals: ln 2 + ln K + U(g, G) + U(I-1, P-1) + (I-1) ln(P-1) - ln (I-1)!
  + sum_i ln C(n_i + J - 1, J - 1) + sum_i (ln n_i! - sum_j ln n_ij!), with G = ceil(log2 N)
  and P = 2^g >= I; cuts lie at the edges of P equal-frequency bins, which keeps noise in one
  part, or, with ``free_cuts``, between any two neighbouring values;
* groups of V distinct values: ln 2 + ln K + U(1, G) + U(I-1, V-1) + ln sum_{k<=I} S(V, k)
  + the same class prior and data terms;
* level = max(0, 1 - cost / null cost).
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np

from ..functions.costs import (
    LN2,
    log_factorial,
    log_stirling_cumulative,
    null_cost,
    universal_cost,
)

#: Rows that the dynamic programme takes; longer tables are searched coarsely, then refined.
DP_MAX_BINS = 400
GREEDY_MAX_VALUES = 300
#: Free cuts: numbers of parts searched one by one, and prices of a part that give the larger ones.
COUNTED_PARTS = 32
PART_PRICES = np.linspace(0.1, 3.0, 30)


def _interval_costs(cum: np.ndarray, b: int, j: int, lf_jm1: float) -> np.ndarray:
    """Cost of intervals (a, b] for all a < b from cumulative counts ``cum`` (B+1 x J, or
    B+1 x K x J where another axis cuts each interval into K cells)."""
    cells = cum[b][None] - cum[:b]
    n = cells.sum(axis=-1)
    costs = log_factorial(n + j - 1) - lf_jm1 - log_factorial(cells).sum(axis=-1)
    return costs.reshape(b, -1).sum(axis=1)


def _dp_partition(cum: np.ndarray, extra_cost, max_parts: int):
    """Optimal segmentation of B bins into I <= max_parts contiguous intervals, minimizing
    sum of interval costs + extra_cost(I). Returns (total, list of end indices)."""
    bins = cum.shape[0] - 1
    j = cum.shape[-1]
    lf_jm1 = float(log_factorial(j - 1))
    imax = min(max_parts, bins)
    dp = np.full((imax + 1, bins + 1), np.inf)
    arg = np.zeros((imax + 1, bins + 1), dtype=np.int64)
    dp[0, 0] = 0.0
    for b in range(1, bins + 1):
        c = _interval_costs(cum, b, j, lf_jm1)  # length b, index a
        tot = dp[:imax, :b] + c[None, :]
        best = np.argmin(tot, axis=1)
        dp[1:, b] = tot[np.arange(imax), best]
        arg[1:, b] = best
    best_total, best_i = np.inf, 1
    for i in range(1, imax + 1):
        if np.isfinite(dp[i, bins]):
            t = dp[i, bins] + extra_cost(i)
            if t < best_total:
                best_total, best_i = t, i
    ends, b, i = [], bins, best_i
    while i > 0:
        ends.append(b)
        b = int(arg[i, b])
        i -= 1
    return best_total, sorted(ends)


def _part_cost_fn(j: int):
    """Cost of one part with class counts ``c``: ln C(n + J - 1, J - 1) + ln n! - sum ln n_j!."""
    lf_jm1 = math.lgamma(j)

    def cost(c) -> float:
        n = float(c.sum())
        return math.lgamma(n + j) - lf_jm1 - sum(math.lgamma(float(x) + 1.0) for x in c)

    return cost


def _part_costs(cells: np.ndarray) -> np.ndarray:
    """Cost of each part (row) of a count matrix."""
    j = cells.shape[-1]
    return log_factorial(cells.sum(axis=-1) + j - 1) - math.lgamma(j) - log_factorial(cells).sum(axis=-1)


def _best_cut(cum: np.ndarray, extra_cost):
    """Best of one part and every two-part cut of B bins (vectorized); returns
    (total, end indices)."""
    bins = cum.shape[0] - 1
    one = float(_part_costs(cum[bins][None, :])[0]) + extra_cost(1)
    if bins < 2:
        return one, [bins]
    left = cum[1:bins]
    two = _part_costs(left) + _part_costs(cum[bins][None, :] - left) + extra_cost(2)
    k = int(np.argmin(two))
    if two[k] < one:
        return float(two[k]), [k + 1, bins]
    return one, [bins]


def _greedy_contiguous(cells: np.ndarray, extra_cost):
    """Bottom-up merges of adjacent parts, cheapest merge first (a heap of neighbour
    pairs, so each merge costs O(log B)); the best total seen along the way wins.

    Returns (total, list of member-index lists in order)."""
    m = cells.shape[0]
    if m <= 1:
        return (_part_cost_fn(cells.shape[1])(cells[0]) if m else 0.0) + extra_cost(max(m, 1)), [list(range(m))]
    pc = _part_cost_fn(cells.shape[1])
    counts = [cells[i].astype(float) for i in range(m)]
    cost = [pc(c) for c in counts]
    nxt = list(range(1, m + 1))
    prv = list(range(-1, m - 1))
    alive = [True] * m
    ver = [0] * m

    def pair(a: int, b: int):
        return (pc(counts[a] + counts[b]) - cost[a] - cost[b], a, b, ver[a], ver[b])

    heap = [pair(i, i + 1) for i in range(m - 1)]
    heapq.heapify(heap)
    parts_total = float(sum(cost))
    k = m
    best_total, best_len = parts_total + extra_cost(k), 0
    merges: list[tuple[int, int]] = []
    while heap:
        d, a, b, va, vb = heapq.heappop(heap)
        if not (alive[a] and alive[b]) or ver[a] != va or ver[b] != vb:
            continue
        counts[a] = counts[a] + counts[b]
        cost[a] = pc(counts[a])
        alive[b] = False
        ver[a] += 1
        nxt[a] = nxt[b]
        if nxt[b] < m:
            prv[nxt[b]] = a
        parts_total += d
        k -= 1
        merges.append((a, b))
        t = parts_total + extra_cost(k)
        if t < best_total - 1e-12:
            best_total, best_len = t, len(merges)
        if prv[a] >= 0:
            heapq.heappush(heap, pair(prv[a], a))
        if nxt[a] < m:
            heapq.heappush(heap, pair(a, nxt[a]))
    head = list(range(m))
    for a, b in merges[:best_len]:
        head[b] = a
    # contiguous: a part is a run of indices sharing the same (path-compressed) head
    for i in range(m):
        h = head[i]
        while head[h] != h:
            h = head[h]
        head[i] = h
    groups: list[list[int]] = []
    for i in range(m):
        if not groups or head[i] != head[groups[-1][0]]:
            groups.append([i])
        else:
            groups[-1].append(i)
    return best_total, groups


def _greedy_any(cells: np.ndarray, extra_cost):
    """Bottom-up merges of any two parts, cheapest first; the merge-cost matrix is kept
    and only the merged part's row is recomputed (vectorized), O(V^2) per merge. Another
    axis may cut each part into cells (V x K x J)."""
    m, j = len(cells), cells.shape[-1]
    lf_jm1 = math.lgamma(j)

    def costs(c: np.ndarray) -> np.ndarray:
        n = c.sum(axis=-1)
        own = log_factorial(n + j - 1) - lf_jm1 - log_factorial(c).sum(axis=-1)
        return own if cells.ndim == 2 else own.sum(axis=-1)

    counts = cells.astype(float).copy()
    own = costs(counts)
    merged = counts[:, None] + counts[None]
    delta = costs(merged) - own[:, None] - own[None, :]
    delta[np.tril_indices(m)] = np.inf
    alive = np.ones(m, dtype=bool)
    members = [[i] for i in range(m)]
    parts_total = float(own.sum())
    k = m
    best_total, best_groups = parts_total + extra_cost(k), [list(g) for g in members]
    while k > 1:
        flat = int(np.argmin(delta))
        a, b = divmod(flat, m)
        d = float(delta[a, b])
        if not np.isfinite(d):
            break
        counts[a] += counts[b]
        own[a] = costs(counts[a][None])[0]
        alive[b] = False
        members[a] = members[a] + members[b]
        members[b] = []
        delta[b, :] = np.inf
        delta[:, b] = np.inf
        row = costs(counts[a][None] + counts) - own[a] - own
        row[~alive] = np.inf
        row[a] = np.inf
        delta[a, :] = np.where(np.arange(m) > a, row, np.inf)
        delta[:, a] = np.where(np.arange(m) < a, row, np.inf)
        parts_total += d
        k -= 1
        t = parts_total + extra_cost(k)
        if t < best_total - 1e-12:
            best_total, best_groups = t, [list(g) for g in members if g]
    return best_total, best_groups


def _settle(cum: np.ndarray, ends: list[int]) -> list[int]:
    """Each cut moved to its cheapest place between its neighbours, until none moves."""
    edges, moved = [0, *ends], True
    while moved:
        moved = False
        for k in range(1, len(edges) - 1):
            lo, hi = edges[k - 1], edges[k + 1]
            mid = cum[lo + 1:hi]
            costs = _part_costs(mid - cum[lo]) + _part_costs(cum[hi] - mid)
            at = int(np.argmin(costs))
            if costs[at] < costs[edges[k] - lo - 1] - 1e-9:
                edges[k], moved = lo + 1 + at, True
    return edges[1:]


def _segments(cum: np.ndarray, extra_cost, max_parts: int = 0):
    """Cheapest runs of consecutive rows, ``max_parts`` at most (0: any number); returns
    (total, end indices). Above DP_MAX_BINS rows, the better of merged rows and of the
    optimum over DP_MAX_BINS even blocks is refined row by row."""
    bins = cum.shape[0] - 1
    cap = max_parts or bins
    if cap <= 2:
        return _best_cut(cum, extra_cost)
    if bins <= DP_MAX_BINS:
        return _dp_partition(cum, extra_cost, cap)
    _, merged = _greedy_contiguous(np.diff(cum, axis=0), lambda i: extra_cost(i) if i <= cap else math.inf)
    rows = cum.sum(axis=1)
    blocks = np.searchsorted(rows, np.arange(1, DP_MAX_BINS) * rows[-1] / DP_MAX_BINS)
    blocks = np.unique([0, *blocks, bins])
    _, even = _dp_partition(cum[blocks], extra_cost, cap)
    found = []
    for ends in ([g[-1] + 1 for g in merged], [int(blocks[e]) for e in even]):
        ends = _settle(cum, ends)
        found.append((float(_part_costs(np.diff(cum[[0, *ends]], axis=0)).sum()) + extra_cost(len(ends)), ends))
    return min(found)


def _free_segments(cum: np.ndarray, extra_cost, max_parts: int = 0):
    """As ``_segments``, near the optimum at any size: one pass finds the best runs for each number
    up to COUNTED_PARTS, and for each price of a part. The latter are optimal for their own number
    of runs; numbers between them are reached by merges, and by the optimum over all their cuts."""
    bins = cum.shape[0] - 1
    cap = max_parts or bins
    if bins <= DP_MAX_BINS or cap <= 2:
        return _segments(cum, extra_cost, max_parts)
    j = cum.shape[-1]
    lf_jm1 = float(log_factorial(j - 1))
    counted = min(cap, COUNTED_PARTS)
    # least cost up to each row of what comes before the next run: k runs, or any number at a price each
    before = np.full((counted + len(PART_PRICES), bins + 1), np.inf)
    before[0, 0], before[counted:, 0] = 0.0, PART_PRICES
    start = np.zeros(before.shape, dtype=np.int64)
    each = np.arange(len(before))
    for b in range(1, bins + 1):
        totals = before[:, :b] + _interval_costs(cum, b, j, lf_jm1)
        start[:, b] = np.argmin(totals, axis=1)
        least = totals[each, start[:, b]]
        before[1:counted, b] = least[:counted - 1]
        before[counted:, b] = least[counted:] + PART_PRICES
    found, edges = [], {0, bins}
    for row in [*range(counted), *reversed(range(counted, len(before)))]:  # from few runs to many
        ends, b, k = [], bins, row
        while b > 0 and k >= 0:
            ends.append(b)
            b = int(start[k, b])
            k -= row < counted
        ends.reverse()
        runs = np.diff(cum[[0, *ends]], axis=0)
        if row < counted:
            found.append((float(_part_costs(runs).sum()) + extra_cost(len(ends)), ends))
        else:
            total, groups = _greedy_contiguous(runs, lambda i: extra_cost(i) if i <= cap else math.inf)
            found.append((total, [ends[g[-1]] for g in groups]))
            if len(edges.union(ends)) <= DP_MAX_BINS + 1:
                edges.update(ends)
    shared = np.array(sorted(edges))
    total, ends = _dp_partition(cum[shared], extra_cost, cap)
    return min(*found, (total, [int(shared[e]) for e in ends]))


@dataclass
class Partition:
    kind: str
    level: float
    cost: float
    null_cost: float
    # intervals: cut points between non-missing values; missing values alone in part 1
    bounds: list[float] = field(default_factory=list)
    missing_part: bool = False
    # groups: value -> part, default part for unseen values
    groups: dict[str, int] = field(default_factory=dict)
    default_part: int = 1
    counts: list[list[int]] = field(default_factory=list)  # parts x classes
    labels: list[str] = field(default_factory=list)


def _fmt(x: float) -> str:
    return repr(float(x)) if x != int(x) or abs(x) >= 1e15 else str(int(x))


def discretize(values: np.ndarray, cells: np.ndarray, has_missing: bool, missing_cells: np.ndarray | None,
               n_inputs: int, max_parts: int = 0, lows: np.ndarray | None = None,
               free_cuts: bool = False) -> Partition:
    """Best right-closed intervals for sorted distinct ``values`` with class ``cells``.

    Missing values (``missing_cells``) sort below every number. ``lows`` holds, per
    row, the smallest raw value it stands for (fine bins), so cuts separate raw values.
    """
    if has_missing:
        all_cells = np.vstack([missing_cells[None, :], cells]) if len(cells) else missing_cells[None, :]
    else:
        all_cells = cells
    all_cells = all_cells.astype(float)
    class_tot = all_cells.sum(axis=0)
    n = float(class_tot.sum())
    nc = null_cost(class_tot)
    big_g = max(1, math.ceil(math.log2(max(n, 2))))
    m = len(all_cells)
    cum = np.vstack([np.zeros(all_cells.shape[1]), np.cumsum(all_cells, axis=0)])

    def extra(i, g=None):
        g = g or max(1, math.ceil(math.log2(i)))
        p = 2 ** g
        if i > p:
            return math.inf
        return (LN2 + math.log(n_inputs) + universal_cost(g, big_g) + universal_cost(i - 1, p - 1)
                + (i - 1) * math.log(p - 1) - math.lgamma(i))

    if free_cuts:
        cost, row_ends = _free_segments(cum, extra, max_parts)
    else:
        cost, row_ends, before = math.inf, [m], 0
        rows = cum.sum(axis=1)
        for g in range(1, big_g + 1):
            # the row that holds the last position of each bin ends it
            last = np.searchsorted(rows, np.ceil(np.arange(1, 2 ** g) * n / 2 ** g))
            edges = np.unique([0, *last, m])
            if len(edges) == before == m + 1:
                break
            before = len(edges)
            total, ends = _segments(cum[edges], lambda i, g=g: extra(i, g), max_parts)
            if total < cost:
                cost, row_ends = total, [int(edges[e]) for e in ends]
    level = max(0.0, 1.0 - cost / nc) if nc > 0 else 0.0
    if level <= 0.0:
        row_ends = [m]
    starts = [0] + row_ends[:-1]
    counts = [all_cells[s:e].sum(axis=0).astype(int).tolist() for s, e in zip(starts, row_ends)]
    off = 1 if has_missing else 0
    bounds, labels = [], []
    missing_part = bool(has_missing and len(row_ends) > 1 and row_ends[0] == 1)
    for e in row_ends[:-1]:
        vi = e - off  # index in values of the first value after the cut
        if vi <= 0:
            continue
        nxt = values[vi] if lows is None else lows[vi]
        bounds.append(float((values[vi - 1] + nxt) / 2.0))
    edges = ["-inf"] + [_fmt(b) for b in bounds] + ["+inf"]
    if missing_part:
        labels.append("Missing")
    for i in range(len(bounds) + 1):
        labels.append(f"]{edges[i]};{edges[i + 1]}" + ("[" if i == len(bounds) else "]"))
    if level <= 0.0:
        counts = [all_cells.sum(axis=0).astype(int).tolist()]
        bounds, missing_part, labels = [], False, ["]-inf;+inf["]
    return Partition("numerical", level, float(cost), float(nc), bounds=bounds,
                     missing_part=missing_part, counts=counts, labels=labels)


def group(values: list[str], cells: np.ndarray, n_inputs: int, max_parts: int = 0) -> Partition:
    """Best grouping of categorical ``values`` with class ``cells`` (V x J)."""
    cells = cells.astype(float)
    class_tot = cells.sum(axis=0)
    n = float(class_tot.sum())
    nc = null_cost(class_tot)
    big_g = max(1, math.ceil(math.log2(max(n, 2))))
    totals = cells.sum(axis=1)
    order = np.lexsort((np.array(values, dtype=object).astype(str), -totals))
    values = [values[i] for i in order]
    cells = cells[order]
    totals = totals[order]
    v = len(values)
    lstir = log_stirling_cumulative(v)
    base = LN2 + math.log(n_inputs) + universal_cost(1, big_g)

    def extra(i):
        return base + universal_cost(i - 1, v - 1) + float(lstir[i])

    # contiguous groups in the order of the first class share (exact for two classes)
    so = np.argsort((cells[:, 0] + 0.5) / (totals + 1.0), kind="stable")
    cost, ends = _segments(np.vstack([np.zeros(cells.shape[1]), np.cumsum(cells[so], axis=0)]), extra, max_parts)
    groups_idx = [so[s:e].tolist() for s, e in zip([0, *ends[:-1]], ends)]
    if cells.shape[1] > 2 and v <= GREEDY_MAX_VALUES:
        other, merged = _greedy_any(cells, lambda i: extra(i) if i <= (max_parts or v) else math.inf)
        if other < cost:
            cost, groups_idx = other, merged
    level = max(0.0, 1.0 - cost / nc) if nc > 0 else 0.0
    if level <= 0.0:
        groups_idx = [list(range(len(values)))]
    gcounts = [cells[grp].sum(axis=0) for grp in groups_idx]
    # number groups by decreasing frequency
    go = sorted(range(len(groups_idx)), key=lambda k: (-gcounts[k].sum(), min(values[i] for i in groups_idx[k])))
    mapping, counts, labels = {}, [], []
    for new, k in enumerate(go, start=1):
        grp = sorted(groups_idx[k], key=lambda i: (-totals[i], values[i]))
        for i in grp:
            mapping[values[i]] = new
        counts.append(gcounts[k].astype(int).tolist())
        shown = [values[i] for i in grp[:3]]
        labels.append("{" + ", ".join(shown) + (", ...}" if len(grp) > 3 else "}"))
    return Partition("categorical", level, float(cost), float(nc), groups=mapping,
                     counts=counts, labels=labels)
