"""Description-length arithmetic of the MODL criterion.

Two forms of each quantity: Spark Column expressions (for count tables that stay in
Spark) and plain Python/NumPy functions (for the per-variable searches that run on
executors inside ``applyInPandas``). Logarithms are natural.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LN2 = math.log(2.0)
# ln(n!) for n = 0..15; larger n use the Stirling series below
_SMALL_LOG_FACT = [math.lgamma(n + 1) for n in range(16)]


def log_factorial_col(n: Column) -> Column:
    """ln(n!) of a non-negative integer column, JVM-side.

    Exact table below 16, Stirling series above (absolute error below 1e-12).
    """
    x = n.cast("double")
    table = F.array(*[F.lit(v) for v in _SMALL_LOG_FACT])
    stirling = (
        x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x)
        + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    )
    return F.when(x < 16, F.element_at(table, (x + 1).cast("int"))).otherwise(stirling)


# --------------------------------------------------------------------------- Python side
_TABLE = {"t": np.zeros(1)}


def _fact_table(upto: int) -> np.ndarray:
    t = _TABLE["t"]
    if len(t) <= upto:
        size = max(upto + 1, 2 * len(t))
        t = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, size, dtype=float)))])
        _TABLE["t"] = t
    return t


def log_factorial(n) -> float | np.ndarray:
    """ln(n!) of a count or an array of counts."""
    if np.isscalar(n):
        return math.lgamma(float(n) + 1.0)
    arr = np.asarray(n, dtype=float)
    if arr.size == 0:
        return arr
    top = float(arr.max())
    if top <= 4_000_000 and np.all(arr == np.floor(arr)):
        return _fact_table(int(top))[arr.astype(np.int64)]
    return _lgamma_vec(arr + 1.0)


def _lgamma_vec(x: np.ndarray) -> np.ndarray:
    flat = x.ravel()
    out = np.fromiter((math.lgamma(v) for v in flat), dtype=float, count=flat.size)
    return out.reshape(x.shape)


def log_binomial(n: float, k: float) -> float:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def log_star2(k: int) -> float:
    """log2*(k): sum of the positive iterated base-2 logarithms of k."""
    total = 0.0
    v = math.log2(k) if k > 0 else 0.0
    while v > 0:
        total += v
        v = math.log2(v) if v > 1 else 0.0
    return total


@lru_cache(maxsize=4096)
def _universal_norm(m: int) -> float:
    return math.log(sum(2.0 ** (-log_star2(t)) for t in range(1, m + 1)))


def universal_cost(k: int, m: int) -> float:
    """Rissanen's universal integer prior of ``k`` renormalized over 1..m, in nats.

    ``k = 0`` (no extra part) costs nothing.
    """
    if k <= 0 or m <= 0:
        return 0.0
    m = min(m, 1 << 20)
    return log_star2(k) * LN2 + _universal_norm(m)


@lru_cache(maxsize=256)
def log_stirling_cumulative(v: int) -> np.ndarray:
    """Array ``a`` with ``a[i] = ln sum_{k<=i} S(v, k)`` for i = 0..v (S: Stirling numbers of
    the second kind, ``a[0]`` unused)."""
    # rows of ln S(n, k), k = 0..v, computed in log space
    prev = np.full(v + 1, -np.inf)
    prev[0] = 0.0  # S(0, 0) = 1
    ks = np.log(np.arange(v + 1, dtype=float).clip(min=1e-300))
    for n in range(1, v + 1):
        cur = np.full(v + 1, -np.inf)
        cur[1:] = np.logaddexp(ks[1:] + prev[1:], prev[:-1])
        prev = cur
    out = np.full(v + 1, -np.inf)
    acc = -np.inf
    for k in range(1, v + 1):
        acc = np.logaddexp(acc, prev[k])
        out[k] = acc
    return out


def null_cost(class_counts: np.ndarray) -> float:
    """Cost of the model with one part: ln 2 + ln C(N + J - 1, J - 1) + ln N! - sum ln n_j!."""
    n = float(class_counts.sum())
    j = len(class_counts)
    return LN2 + log_binomial(n + j - 1, j - 1) + log_factorial(n) - float(np.sum(log_factorial(class_counts)))


def data_cost(cells: np.ndarray) -> float:
    """sum_i (ln n_i! - sum_j ln n_ij!) of a parts x classes count matrix."""
    return float(np.sum(log_factorial(cells.sum(axis=1))) - np.sum(log_factorial(cells)))
