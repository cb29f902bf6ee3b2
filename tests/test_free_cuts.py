"""Intervals with free cuts are as good as those of an exact search."""

import time

import numpy as np
import pytest

from gridlearn.operators import modl


@pytest.mark.parametrize("planted", [False, True])
@pytest.mark.parametrize("rows", [1, 4])
def test_levels_are_within_a_hundredth_of_the_best(monkeypatch, planted, rows):
    rng = np.random.default_rng(rows)
    values = np.arange(900.0)
    share = np.where(planted & (values // 90 % 2 == 1), 0.6, 0.25)
    yes = rng.binomial(rows, share)
    cells = np.column_stack([yes, rows - yes])
    found = modl.discretize(values, cells, False, None, 6, free_cuts=True)
    monkeypatch.setattr(modl, "DP_MAX_BINS", len(values))
    best = modl.discretize(values, cells, False, None, 6, free_cuts=True)
    assert best.level * 0.99 <= found.level <= best.level + 1e-12
    assert sum(map(sum, found.counts)) == cells.sum()
