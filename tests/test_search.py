"""Partition searches and description-length formulas.

Exhaustive enumeration of all segmentations is the oracle of the dynamic programme,
and the greedy merges never end worse than the one-part model.
"""

import itertools
import math

import numpy as np

from gridlearn.functions import costs
from gridlearn.operators import modl


def _segment_cost(cells, ends):
    pc = modl._part_cost_fn(cells.shape[1])
    starts = [0] + ends[:-1]
    return sum(pc(cells[s:e].sum(axis=0)) for s, e in zip(starts, ends))


def test_dp_matches_exhaustive_search():
    rng = np.random.default_rng(3)
    cells = rng.integers(0, 9, size=(7, 2)).astype(float)
    cum = np.vstack([np.zeros(2), np.cumsum(cells, axis=0)])

    def extra(i):
        return 1.7 * i

    total, ends = modl._dp_partition(cum, extra, 7)
    best = math.inf
    for k in range(0, 7):
        for cuts in itertools.combinations(range(1, 7), k):
            e = list(cuts) + [7]
            best = min(best, _segment_cost(cells, e) + extra(len(e)))
    assert math.isclose(total, best, rel_tol=1e-12)
    assert math.isclose(_segment_cost(cells, ends) + extra(len(ends)), best, rel_tol=1e-12)


def test_greedy_merges_never_worse_than_one_part():
    rng = np.random.default_rng(5)
    cells = rng.integers(0, 30, size=(600, 3)).astype(float)

    def extra(i):
        return 2.0 * i

    total, groups = modl._greedy_contiguous(cells, extra)
    one = _segment_cost(cells, [600]) + extra(1)
    assert total <= one + 1e-9
    assert [i for g in groups for i in g] == list(range(600))
    ends = [g[-1] + 1 for g in groups]
    assert math.isclose(_segment_cost(cells, ends) + extra(len(ends)), total, rel_tol=1e-9)


def test_any_pair_merges_partition_every_value_once():
    rng = np.random.default_rng(7)
    cells = rng.integers(0, 20, size=(25, 3)).astype(float)
    total, groups = modl._greedy_any(cells, lambda i: 1.5 * i)
    assert sorted(i for g in groups for i in g) == list(range(25))


def test_planted_split_is_found_and_noise_gives_one_part():
    values = np.arange(200, dtype=float)
    planted = np.array([[20, 0] if v < 100 else [0, 20] for v in values], dtype=float)
    p = modl.discretize(values, planted, False, None, 1)
    assert p.level > 0.5 and p.bounds == [99.5]
    flat = np.full((200, 2), 10.0)
    q = modl.discretize(values, flat, False, None, 1)
    assert q.level == 0.0 and q.bounds == []


def test_null_cost_formula():
    # one part holding every row: ln 2 + ln C(N + J - 1, J - 1) + ln N! - sum ln n_j!
    counts = np.array([50.0, 50.0, 50.0])
    want = math.log(2) + math.log(math.comb(152, 2)) + math.lgamma(151) - 3 * math.lgamma(51)
    assert math.isclose(costs.null_cost(counts), want, rel_tol=1e-12)


def test_universal_prior_is_normalized():
    total = sum(math.exp(-costs.universal_cost(k, 50)) for k in range(1, 51))
    assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_grouping_keeps_values_and_default():
    values = ["a", "b", "c", "d"]
    cells = np.array([[40, 0], [38, 2], [1, 39], [0, 40]], dtype=float)
    p = modl.group(values, cells, 1)
    assert p.level > 0
    assert p.groups["a"] == p.groups["b"] != p.groups["c"] == p.groups["d"]


def test_best_cut_matches_exhaustive_two_part_search():
    rng = np.random.default_rng(11)
    cells = rng.integers(0, 9, size=(9, 2)).astype(float)
    cum = np.vstack([np.zeros(2), np.cumsum(cells, axis=0)])

    def extra(i):
        return 0.5 * i

    total, ends = modl._best_cut(cum, extra)
    best = _segment_cost(cells, [9]) + extra(1)
    for k in range(1, 9):
        best = min(best, _segment_cost(cells, [k, 9]) + extra(2))
    assert math.isclose(total, best, rel_tol=1e-12)


def _interval_level(cells, ends, inputs):
    """Level of the intervals by the written-out formula."""
    n, parts = cells.sum(), len(ends)
    most = math.ceil(math.log2(n))
    prior = min(costs.universal_cost(g, most) + costs.universal_cost(parts - 1, 2**g - 1)
                + (parts - 1) * math.log(2**g - 1) for g in range(1, most + 1) if 2**g >= parts)
    cost = math.log(2 * inputs) + prior - math.lgamma(parts) + _segment_cost(cells, ends)
    return max(0.0, 1 - cost / costs.null_cost(cells.sum(axis=0)))


def test_levels_are_the_best_of_all_cuts():
    rng = np.random.default_rng(13)
    for _ in range(5):
        share = np.repeat(rng.random(3), 3)
        n = rng.integers(5, 90, 9)
        yes = rng.binomial(n, share)
        cells = np.stack([yes, n - yes], axis=1).astype(float)
        best = max(_interval_level(cells, [*cuts, 9], 4) for k in range(9) for cuts in itertools.combinations(range(1, 9), k))
        assert math.isclose(modl.discretize(np.arange(9.0), cells, False, None, 4, free_cuts=True).level, best, abs_tol=1e-9)


def test_long_tables_are_cut_as_well_as_by_the_dynamic_programme(monkeypatch):
    rng = np.random.default_rng(17)
    share = np.repeat([0.1, 0.6, 0.3, 0.9, 0.2], [310, 40, 250, 7, 293])
    yes = rng.binomial(30, share)
    cells = np.stack([yes, 30 - yes], axis=1).astype(float)
    fast = modl.discretize(np.arange(900.0), cells, False, None, 4, free_cuts=True)
    monkeypatch.setattr(modl, "DP_MAX_BINS", 900)
    exact = modl.discretize(np.arange(900.0), cells, False, None, 4, free_cuts=True)
    assert exact.level > 0.05 and fast.level >= 0.99 * exact.level


def test_noise_stays_in_one_part():
    yes = np.random.default_rng(19).binomial(1, 0.3, 3000)
    cells = np.stack([yes, 1 - yes], axis=1).astype(float)
    assert modl.discretize(np.arange(3000.0), cells, False, None, 4).level == 0
