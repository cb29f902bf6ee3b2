"""Description-length histograms and value groupings without a target.

Histograms: every numerical column is counted on a regular fine grid of E = 2^g cells
over its range (one Spark grouping for all columns and cells). A histogram is a
segmentation of the fine cells into intervals; its description length is

    U(I) + ln C(E - 1, I - 1) + ln C(N + I - 1, I - 1) + ln N! - sum_i ln n_i!
         + sum_i n_i ln(w_i / eps)

(number of intervals, their cut points, their counts, then each value coded within its
interval at the grid precision eps). The best segmentation per granularity comes from a
dynamic programme on the fine cells (bounded by E <= 2^MAX_G), never on raw rows.

Groupings: the values of a categorical column sorted by frequency; the K - 1 most
frequent values are singletons and the rest form one group; the description length is
ln V + ln C(N + K - 1, K - 1) + ln N! - sum_g ln n_g! + sum_g n_g ln V_g.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.costs import log_factorial, universal_cost

MAX_G = 8
MAX_INTERVALS = 64


def fine_counts(long_: DataFrame, max_g: int = MAX_G) -> dict[str, tuple[float, float, np.ndarray]]:
    """Per variable of a long (variable, value) frame: (min, max, counts on 2^max_g cells)."""
    e = 2 ** max_g
    ext = long_.filter(F.col("value").isNotNull()).groupBy("variable").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = F.col("hi") - F.col("lo")
    cell = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("lo")) / width * e), F.lit(e - 1))) \
        .otherwise(F.lit(0)).cast("int")
    counted = long_.filter(F.col("value").isNotNull()).join(ext, "variable").groupBy(
        "variable", "lo", "hi", cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    out: dict[str, tuple[float, float, np.ndarray]] = {}
    for r in counted.collect():  # at most 2^max_g rows per variable
        lo, hi, arr = out.get(r["variable"], (r["lo"], r["hi"], np.zeros(e)))
        arr[r["cell"]] += r["n"]
        out[r["variable"]] = (lo, hi, arr)
    return out


def _hist_cost_parts(cum: np.ndarray, eps: float, width: float):
    """Cost of interval (a, b] of fine cells: -ln n! + n ln(w / eps)."""
    def cost(a: np.ndarray, b: int) -> np.ndarray:
        n = cum[b] - cum[a]
        w = (b - a) * width
        return -log_factorial(n) + np.where(n > 0, n * np.log(np.maximum(w / eps, 1e-300)), 0.0)
    return cost


def best_histogram(counts: np.ndarray, lo: float, hi: float, g: int, max_g: int = MAX_G):
    """Best histogram at granularity g (2^g equal cells) from counts on 2^max_g cells.

    Returns (cost, list of (lower, upper, count))."""
    e = 2 ** g
    merged = counts.reshape(e, -1).sum(axis=1)
    n_tot = float(merged.sum())
    span = (hi - lo) if hi > lo else 1.0
    width = span / e
    eps = span / 2 ** max_g
    cum = np.concatenate([[0.0], np.cumsum(merged)])
    part = _hist_cost_parts(cum, eps, width)
    imax = min(MAX_INTERVALS, e)
    dp = np.full((imax + 1, e + 1), np.inf)
    arg = np.zeros((imax + 1, e + 1), dtype=np.int64)
    dp[0, 0] = 0.0
    for b in range(1, e + 1):
        c = part(np.arange(b), b)
        tot = dp[:imax, :b] + c[None, :]
        best = np.argmin(tot, axis=1)
        dp[1:, b] = tot[np.arange(imax), best]
        arg[1:, b] = best
    best_total, best_i = math.inf, 1
    for i in range(1, imax + 1):
        if not np.isfinite(dp[i, e]):
            continue
        t = (dp[i, e] + universal_cost(i, imax) + math.lgamma(e) - math.lgamma(i) - math.lgamma(e - i + 1)
             + math.lgamma(n_tot + i) - math.lgamma(i) - math.lgamma(n_tot + 1) + float(log_factorial(n_tot)))
        if t < best_total:
            best_total, best_i = t, i
    ends, b, i = [], e, best_i
    while i > 0:
        ends.append(b)
        b = int(arg[i, b])
        i -= 1
    ends = sorted(ends)
    parts, start = [], 0
    for end in ends:
        parts.append((lo + start * width, lo + end * width, int(cum[end] - cum[start])))
        start = end
    return best_total, parts


def histogram_series(counts: np.ndarray, lo: float, hi: float, max_g: int = MAX_G):
    """(g, cost, parts) for g = 0..max_g; g = 0 is the one-interval histogram."""
    return [(g,) + best_histogram(counts, lo, hi, g, max_g) for g in range(0, max_g + 1)]


def grouping(top_values: list[str], top_counts: list[float], n: float, v: int, max_groups: int = 100):
    """Best frequent-values grouping from the most frequent values of a column (by
    decreasing count, then value), its total count ``n`` and its number of values ``v``:
    (cost, null cost, number of groups K). Only the top ``max_groups`` values are needed,
    so the search is bounded whatever the number of values."""
    c = np.array(top_counts, dtype=float)

    def cost(k: int) -> float:
        singles = c[:k - 1]
        rest_n = n - singles.sum()
        rest_v = v - len(singles)
        groups = list(singles) + ([rest_n] if rest_v > 0 else [])
        sizes = [1] * len(singles) + ([rest_v] if rest_v > 0 else [])
        kk = len(groups)
        return (math.log(max(v, 1)) + math.lgamma(n + kk) - math.lgamma(kk) - math.lgamma(n + 1)
                + float(log_factorial(n)) - float(np.sum(log_factorial(np.array(groups))))
                + sum(g * math.log(s) for g, s in zip(groups, sizes) if s > 1))

    kmax = min(v, max_groups, len(c) + 1)
    best, k = min((cost(k), k) for k in range(1, kmax + 1))
    return best, cost(1), k
