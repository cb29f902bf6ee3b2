"""Pair grids against every possible grid, and on columns that say nothing alone."""

import math
from itertools import product

import numpy as np
import pytest

from gridlearn.operators import modl
from gridlearn.operators.pair_grids import _axis_cost, _merged, pair_grids, search_grid


def every_part(size):
    """All cuts of an axis into intervals."""
    for cuts in product((0, 1), repeat=size - 1):
        yield np.cumsum([0, *cuts])


@pytest.mark.parametrize("seed", range(6))
def test_search_against_every_grid(seed):
    """The search is exact where the columns tell something, and near the best in noise."""
    rng = np.random.default_rng(seed)
    cells = rng.integers(0, 12, (6, 5, 2)).astype(float)
    if seed % 2:
        # the class says whether both columns lie on the same side
        cells[:3, :2, 0] += 60
        cells[3:, 2:, 0] += 60
        cells[:3, 2:, 1] += 60
        cells[3:, :2, 1] += 60
    costs = [_axis_cost(n, True, cells.sum()) for n in cells.shape[:2]]
    best = min(math.log(2) + math.log(4) + costs[0](a.max() + 1) + costs[1](b.max() + 1)
               + modl._part_costs(_merged(_merged(cells, a).transpose(1, 0, 2), b)).sum()
               for a in every_part(6) for b in every_part(5))
    cost, a, b = search_grid(cells, (True, True), 4)
    assert best - 1e-9 <= cost <= 1.01 * best
    if seed % 2:
        assert cost == pytest.approx(best)
        assert a[2] < a[3] and b[1] < b[2]


def test_columns_that_are_informative_together(spark):
    # made-up rows, some with missing values
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(6000):
        x, letter, noise = float(rng.integers(0, 1000)), str(rng.choice(list("abcdef"))), float(rng.random())
        x = None if x % 50 == 0 else x
        rows.append(("same" if (x is None or x <= 500) == (letter in "abc") else "other", x, letter, noise))
    df = spark.createDataFrame(rows, "y string, x double, letter string, noise double")
    grids = {g.name: g for g in pair_grids(df, "y", ["x", "noise"], ["letter"])}
    both = grids["letter x x"]
    assert both.cells.level > 0.9
    # the fine interval that holds the limit of 500 may be a part of its own
    assert 1 <= len(both.parts[1].bounds) <= 2 and all(abs(b - 500) < 12 for b in both.parts[1].bounds)
    assert grids["letter x noise"].cells.level < 0.01 and grids["noise x x"].cells.level < 0.01
    # the cells of the rows are those that were counted
    counted = {r["cell"]: r["count"] for r in df.select(both.column().alias("cell")).groupBy("cell").count().collect()}
    assert counted == {c: sum(both.cells.counts[k - 1]) for c, k in both.cells.groups.items()}
