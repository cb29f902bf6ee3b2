"""Coclustering of several columns: a grid that describes their joint distribution.

Every column is an axis of one grid, numerical columns cut into intervals and others into
groups of values. Spark counts the rows in fine parts of all columns once; to cut one axis,
it adds these counts up by the cells of the other axes. An axis is searched from its fine
parts each time, by merging the two parts that cost least, and then single fine parts move
while that pays. For numbers only neighbours may merge and only the ends of an interval may
move. The axes take turns until none makes the grid cheaper.

The search starts from the best grid of any two columns, with the others whole; from the parts
that each column has in its best grid with another; and from a few parts of all columns, which
finds what only three or more show together.

The cost of a grid is that of the number and place of its parts, of how the rows fall into
its cells, and of the values of the rows given their cell:
``ln 2 + sum_numbers ln N + sum_others [ln V + ln B(V, I) + sum_i ln C(n_i + v_i - 1, v_i - 1)]
+ ln C(N + G - 1, G - 1) + ln N! - sum_cells ln n_c! + sum_parts ln n_i! - sum_values ln n_v!``
with N rows, G cells, I parts of an axis, V values of a column and v_i of them in part i.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import modl, pair_grids
from .cocluster import _lf, _log_bell_partial
from .prepare import part_column
from .unpivot import categorical_long
from ..functions.costs import log_factorial_col
from ..session import persist_table

#: Fine parts of a column: equal-frequency intervals, or its most frequent values and one part for all others.
BINS = 256
#: Parts of each column in the start from all columns.
COARSE = 3


@dataclass
class Axis:
    """A column's fine parts that hold rows: their rows, and how many values each has."""

    name: str
    ordered: bool
    used: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    value_cost: float

    def part_costs(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Cost of the values of the rows of each part."""
        return _lf(rows) if self.ordered else _lf(rows + values - 1) - _lf(values - 1)

    def cost(self, parts: int) -> float:
        """Cost of the number and place of the parts."""
        if self.ordered:
            return math.log(max(self.rows.sum(), 1))
        total = int(self.values.sum())
        return math.log(total) + _log_bell_partial(total, parts) - self.value_cost


class _Parts:
    """Parts of one axis, each with its rows in every cell of the other axes."""

    def __init__(self, axis: Axis, cells: np.ndarray, values: np.ndarray):
        self.axis, self.cells, self.values = axis, cells.astype(float), values.astype(float)
        self.own = self.costs(self.cells, self.values)
        self.gain = np.full((len(cells), len(cells)), np.inf)
        for i in range(len(cells) - 1):
            self._refresh(i, np.arange(i + 1, i + 2 if axis.ordered else len(cells)))

    def costs(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.axis.part_costs(cells.sum(axis=-1), values) - np.sum(_lf(cells), axis=-1)

    def _refresh(self, i: int, others: np.ndarray) -> None:
        both = self.costs(self.cells[i] + self.cells[others], self.values[i] + self.values[others])
        self.gain[np.minimum(i, others), np.maximum(i, others)] = both - self.own[i] - self.own[others]

    def cheapest(self) -> tuple[float, int, int]:
        """Change of cost by the cheapest merge, and the two parts."""
        i, j = divmod(int(np.argmin(self.gain)), len(self.gain))
        return float(self.gain[i, j]), i, j

    def merge(self, i: int, j: int) -> None:
        """Part ``j`` joins part ``i`` before it; later parts move up by one."""
        self.cells[i] += self.cells[j]
        self.values[i] += self.values[j]
        self.cells, self.values, self.own = (np.delete(a, j, axis=0) for a in (self.cells, self.values, self.own))
        self.gain = np.delete(np.delete(self.gain, j, axis=0), j, axis=1)
        self.own[i] = self.costs(self.cells[i][None], self.values[i][None])[0]
        near = np.arange(len(self.own)) if not self.axis.ordered else np.array([i - 1, i + 1])
        near = near[(near != i) & (near >= 0) & (near < len(self.own))]
        if len(near):
            self._refresh(i, near)


def _added(cells: np.ndarray, part: np.ndarray) -> np.ndarray:
    out = np.zeros((int(part.max()) + 1, *cells.shape[1:]))
    np.add.at(out, part, cells)
    return out


def _merge_down(axis: Axis, cells: np.ndarray, extra: Callable[[int], float]) -> np.ndarray:
    """The cheapest division met while parts merge until one is left."""
    parts = _Parts(axis, cells, axis.values)
    part = np.arange(len(cells))
    total, least, best = 0.0, extra(len(cells)), part.copy()
    while len(parts.own) > 1:
        change, i, j = parts.cheapest()
        parts.merge(i, j)
        part[part == j] = i
        part[part > j] -= 1
        total += change
        if total + extra(len(parts.own)) < least:
            least, best = total + extra(len(parts.own)), part.copy()
    return best


def _settle(axis: Axis, cells: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Single fine parts move to the part where they cost least, until none does."""
    part, table = part.copy(), _Parts(axis, cells[:0], axis.values[:0])
    sums, values = _added(cells, part), _added(axis.values, part)
    moved = len(sums) > 1
    while moved:
        moved = False
        for i in range(len(cells)):
            old = part[i]
            near = part[[max(i - 1, 0), min(i + 1, len(part) - 1)]] if axis.ordered else np.arange(len(sums))
            near = np.unique(near[near != old])
            if not len(near) or np.count_nonzero(part == old) == 1:
                continue
            there = table.costs(sums[near] + cells[i], values[near] + axis.values[i]) - table.costs(sums[near], values[near])
            here = table.costs(np.stack([sums[old] - cells[i], sums[old]]), np.array([values[old] - axis.values[i], values[old]]))
            k = int(np.argmin(there))
            if there[k] + here[0] - here[1] < -1e-9:
                for table_, own in ((sums, cells[i]), (values, axis.values[i])):
                    table_[old] -= own
                    table_[near[k]] += own
                part[i], moved = near[k], True
    return part


class _Search:
    def __init__(self, axes: list[Axis]):
        self.axes, self.rows = axes, float(axes[0].rows.sum())

    def _spread(self, cells: float) -> float:
        """Cost of how many rows each cell has."""
        return float(_lf(self.rows + cells - 1) - _lf(cells - 1))

    def cost(self, parts: list[np.ndarray], counts: np.ndarray) -> float:
        """Cost of a grid whose cells hold ``counts`` rows."""
        out = math.log(2) + self._spread(math.prod(int(p.max()) + 1 for p in parts)) - float(np.sum(_lf(counts)))
        for axis, part in zip(self.axes, parts):
            out += axis.cost(int(part.max()) + 1)
            out += float(np.sum(axis.part_costs(_added(axis.rows, part), _added(axis.values, part))))
        return out

    def whole(self) -> list[np.ndarray]:
        return [np.zeros(len(a.rows), np.int64) for a in self.axes]

    def descend(self, parts: list[np.ndarray], turns: list[int],
                cells_of: Callable[[int, list[np.ndarray]], np.ndarray]) -> tuple[float, list[np.ndarray]]:
        """The axes ``turns`` are cut by turns until no cut makes the grid cheaper.

        ``cells_of`` gives the rows of each fine part of an axis in each cell of the others."""
        least, idle, turn = math.inf, 0, 0
        while idle < len(turns):
            k = turns[turn % len(turns)]
            axis, cells = self.axes[k], cells_of(k, parts)
            others = math.prod(int(p.max()) + 1 for i, p in enumerate(parts) if i != k)
            merged = _merge_down(axis, cells, lambda n: axis.cost(n) + self._spread(float(n * others)))
            found = []
            for start in (merged, parts[k]):
                part = _settle(axis, cells, start)
                found.append((self.cost([*parts[:k], part, *parts[k + 1:]], _added(cells, part)), part))
            now, part = min(found, key=lambda f: f[0])
            idle += 1
            if now < least - 1e-9:
                least, parts, idle = now, [*parts[:k], part, *parts[k + 1:]], 1
            turn += 1
        return least, parts


@dataclass
class JointGrid:
    """The partition of each column, the rows of each part, and the cells that hold rows."""

    level: float
    partitions: dict[str, modl.Partition]
    rows: dict[str, list[int]]
    cells: list[tuple[int, ...]]  # 1-based part of each column, then the rows
    merges: list[tuple[str, int, int, int, float]]  # column, two clusters, the new one, level of the grid after it


def _merges(search: _Search, parts: list[np.ndarray], cells: np.ndarray, null: float) -> list[tuple[str, int, int, int, float]]:
    """Merges of two parts of a column, always the cheapest of all columns, down to one cell.

    ``cells`` holds the part of each column and the rows; new clusters are numbered on."""
    parts, cells = [p.copy() for p in parts], cells.copy()
    names = [list(range(1, int(p.max()) + 2)) for p in parts]
    fresh, out = [len(n) + 1 for n in names], []
    while any(len(n) > 1 for n in names):
        found = []
        for k, axis in enumerate(search.axes):
            if len(names[k]) > 1:
                other = np.unique(np.delete(cells[:, :-1], k, axis=1), axis=0, return_inverse=True)[1].ravel()
                table = np.zeros((len(names[k]), int(other.max()) + 1))
                np.add.at(table, (cells[:, k], other), cells[:, -1])
                change, i, j = _Parts(axis, table, _added(axis.values, parts[k])).cheapest()
                size = math.prod(len(n) for n in names)
                change += axis.cost(len(names[k]) - 1) - axis.cost(len(names[k]))
                change += search._spread(size - size / len(names[k])) - search._spread(size)
                found.append((change, k, i, j))
        _, k, i, j = min(found)
        for part in (parts[k], cells[:, k]):
            part[part == j] = i
            part[part > j] -= 1
        grid, place = np.unique(cells[:, :-1], axis=0, return_inverse=True)
        cells = np.column_stack([grid, np.bincount(place.ravel(), cells[:, -1]).astype(np.int64)])
        level = 1 - search.cost(parts, cells[:, -1]) / null
        out.append((search.axes[k].name, names[k][i], names[k][j], fresh[k], max(0.0, level)))
        names[k][i] = fresh[k]
        del names[k][j]
        fresh[k] += 1
    return out


def _axes(df: DataFrame, counts: DataFrame, fine: dict[str, modl.Partition]) -> list[Axis]:
    """The used fine parts of every column, from one pass over the counts."""
    names = list(fine)
    marginal = counts.select("n", F.explode(F.array(*[F.struct(F.lit(i).alias("axis"), F.col(f"p{i}").alias("part"))
                                                      for i in range(len(names))])).alias("a"))
    rows = marginal.groupBy("a.axis", "a.part").agg(F.sum("n").alias("n")).toPandas()  # at most BINS + 2 an axis
    others = [c for c in names if fine[c].kind == "categorical"]
    values = {}
    if others:
        counted = categorical_long(df, others).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
        values = {r["variable"]: r for r in counted.groupBy("variable").agg(
            F.count(F.lit(1)).alias("v"), F.sum(log_factorial_col(F.col("n"))).alias("cost")).collect()}
    out = []
    for i, c in enumerate(names):
        own = rows[rows["axis"] == i].sort_values("part")
        used = own["part"].to_numpy()
        sizes = np.ones(len(used))
        if c in values and used[-1] == fine[c].default_part:
            sizes[-1] = values[c]["v"] - len(fine[c].groups)
        out.append(Axis(c, c not in values, used, own["n"].to_numpy(float), sizes, values[c]["cost"] if c in values else 0.0))
    return out


def fit_joint_grid(df: DataFrame, numeric: list[str], categorical: list[str], work_dir: str, bins: int = BINS) -> JointGrid:
    """The grid of all given columns that describes their joint distribution at least cost.

    Missing numbers sort below all others, missing values are ''. Values beyond the ``bins`` - 1
    most frequent of a column share a part. A table without rows gives one part a column and
    level 0. Counts by fine part are written to ``work_dir``; per cut, only the rows of one
    column's fine parts in the other columns' cells leave Spark.
    """
    names = [*numeric, *categorical]
    fine = pair_grids.fine_axes(df, numeric, categorical, bins)
    fine = {c: fine.get(c) or modl.Partition("numerical", 0, 0, 0, missing_part=True) for c in names}
    coded = df.select(*[part_column(c, p).alias(f"p{i}") for i, (c, p) in enumerate(fine.items())])
    counts = persist_table(coded.groupBy(*coded.columns).agg(F.count(F.lit(1)).alias("n")), work_dir)
    if counts.isEmpty():
        whole = {c: modl.Partition(p.kind, 0, 0, 0) for c, p in fine.items()}
        return JointGrid(0.0, whole, {c: [0] for c in names}, [], [])
    axes = _axes(df, counts, fine)
    search = _Search(axes)

    def part_of(i: int, part: np.ndarray):
        """Column of the 0-based part of the rows, given the part of each used fine part."""
        every = np.zeros(int(axes[i].used[-1]), np.int64)
        every[axes[i].used - 1] = part
        return F.element_at(F.array(*[F.lit(int(p)) for p in every]), F.col(f"p{i}"))

    def cells_of(k: int, parts: list[np.ndarray]) -> np.ndarray:
        others = F.struct(*[part_of(i, p).alias(f"o{i}") for i, p in enumerate(parts) if i != k])
        got = counts.groupBy(F.col(f"p{k}").alias("p"), others.alias("o")).agg(F.sum("n").alias("n")).select(
            "p", F.concat_ws(",", *[F.col(f"o.o{i}").cast("string") for i in range(len(parts)) if i != k]).alias("o"), "n").toPandas()
        places, other = np.unique(got["o"].to_numpy(str), return_inverse=True)
        out = np.zeros((len(axes[k].rows), len(places)))
        out[np.searchsorted(axes[k].used, got["p"]), other] = got["n"]
        return out

    null = search.cost(search.whole(), np.array([search.rows]))
    best = null, search.whole()
    starts = []
    pairs = list(combinations(range(len(names)), 2))
    if pairs:
        either = F.array(*[F.struct(F.lit(k).alias("pair"), F.col(f"p{i}").alias("i"), F.col(f"p{j}").alias("j"))
                           for k, (i, j) in enumerate(pairs)])
        tables = counts.select("n", F.explode(either).alias("c")).groupBy("c.pair", "c.i", "c.j").agg(F.sum("n").alias("n")).toPandas()
        for k, (i, j) in enumerate(pairs):
            t = tables[tables["pair"] == k]
            fine_cells = np.zeros((len(axes[i].rows), len(axes[j].rows)))
            fine_cells[np.searchsorted(axes[i].used, t["i"]), np.searchsorted(axes[j].used, t["j"])] = t["n"]
            parts = search.whole()
            parts[j] = np.arange(len(axes[j].rows))
            starts.append(search.descend(parts, [i, j], lambda a, p, i=i, j=j, m=fine_cells: (
                _added(m.T, p[j]).T if a == i else _added(m, p[i]).T)))
        # each column as in the best pair that it is part of: relations of separate pairs all count
        own = [min((s for s, pair in zip(starts, pairs) if i in pair), key=lambda s: s[0])[1][i] for i in range(len(names))]
        starts = [min(starts, key=lambda s: s[0])[1], own]
    coarse = [pair_grids._division(a.rows, a.ordered, COARSE) for a in axes]
    for parts in [*starts, coarse]:
        best = min(best, search.descend(parts, list(range(len(axes))), cells_of), key=lambda s: s[0])
    cost, parts = best
    for i, axis in enumerate(axes):  # groups of values are numbered from the largest
        order = np.argsort(np.argsort(-_added(axis.rows, parts[i]), kind="stable"))
        parts[i] = parts[i] if axis.ordered else order[parts[i]]
    grid = counts.groupBy(*[part_of(i, p).alias(f"c{i}") for i, p in enumerate(parts)]).agg(F.sum("n").alias("n"))
    cells = np.array([tuple(r) for r in grid.collect()], np.int64)  # as many rows as the grid has cells
    partitions = {}
    for axis, part in zip(axes, parts):
        size = len(fine[axis.name].bounds) + 2 if axis.ordered else fine[axis.name].default_part
        # unused fine parts join the one before them
        every = part[np.maximum(np.searchsorted(axis.used, np.arange(1, size + 1), side="right") - 1, 0)]
        partitions[axis.name] = pair_grids._coarser(fine[axis.name], every)
    return JointGrid(max(0.0, 1 - cost / null), partitions,
                     {a.name: _added(a.rows, p).astype(int).tolist() for a, p in zip(axes, parts)},
                     sorted(tuple(int(x) + 1 for x in c[:-1]) + (int(c[-1]),) for c in cells),
                     _merges(search, parts, cells, null))
