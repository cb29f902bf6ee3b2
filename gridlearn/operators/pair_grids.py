"""Grids of two columns against a target, whose axes are searched together.

Two columns that say nothing alone can say much together, so neither axis can be cut
without the other. Spark counts the classes in a fine grid of each pair; the search then
cuts one axis for the given parts of the other, in turns, until the description cost stops
falling. It starts from several divisions of either axis and keeps the cheapest grid.

The cost of a grid is that of its two axes (their number of parts and where they lie), of
the classes in each cell, and of the rows given these; its level compares this with the cost
of a single cell, as for single columns.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.costs import LN2, log_stirling_cumulative, null_cost, universal_cost
from ..functions.rules import cat
from ..session import ship_package
from . import modl
from .prepare import class_counts, part_column, spread_groups
from .unpivot import categorical_long

#: Parts of an axis of the fine grid: equal-frequency intervals, or the most frequent values
#: and one part for all others.
BINS = 128
#: Numbers of parts from which an axis starts.
STARTS = (3, 8, 24)


def fine_axes(df: DataFrame, numeric: list[str], categorical: list[str], bins: int = BINS) -> dict[str, modl.Partition]:
    """For each column a partition without regard to the target, into ``bins`` parts at most."""
    axes = {}
    if numeric:
        columns = [F.nullif(F.col(c).cast("double"), F.lit(math.nan)).alias(c) for c in numeric]
        shares = [k / (bins - 1) for k in range(1, bins - 1)]
        edges = df.select(columns).unpivot([], numeric, "variable", "value").groupBy("variable").agg(
            F.percentile_approx("value", shares, 100 * bins).alias("edges")).collect()  # one row per column
        for r in edges:
            axes[r["variable"]] = modl.Partition("numerical", 0, 0, 0, missing_part=True, bounds=sorted(set(r["edges"] or [])))
    if categorical:
        counted = categorical_long(df, categorical).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
        order = Window.partitionBy("variable").orderBy(F.desc("n"), "value")
        values = counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") < bins).collect()
        for c in categorical:
            groups = {r["value"]: r["rank"] for r in values if r["variable"] == c}
            axes[c] = modl.Partition("categorical", 0, 0, 0, groups=groups, default_part=len(groups) + 1)
    return axes


def _axis_cost(size: int, ordered: bool, rows: float) -> Callable[[int], float]:
    """Cost of cutting an axis of ``size`` fine parts into a number of parts."""
    if size < 2:
        return lambda parts: 0.0
    most = max(1, math.ceil(math.log2(max(rows, 2))))
    if ordered:
        fineness = universal_cost(math.ceil(math.log2(size)), most)
        return lambda parts: (fineness + universal_cost(parts - 1, size - 1) + (parts - 1) * math.log(size - 1)
                              - math.lgamma(parts))
    ways = log_stirling_cumulative(size)
    return lambda parts: universal_cost(1, most) + universal_cost(parts - 1, size - 1) + float(ways[parts])


def _merged(cells: np.ndarray, part: np.ndarray) -> np.ndarray:
    """``cells`` with the rows of each part added up."""
    out = np.zeros((int(part.max()) + 1, *cells.shape[1:]))
    np.add.at(out, part, cells)
    return out


def _cut(cells: np.ndarray, ordered: bool, cost: Callable[[int], float]) -> np.ndarray:
    """The cheapest parts of the first axis of ``cells`` (fine parts x cells x classes)."""
    part = np.zeros(len(cells), np.int64)
    if ordered:
        cum = np.concatenate([np.zeros((1, *cells.shape[1:])), np.cumsum(cells, axis=0)])
        ends = modl._dp_partition(cum, cost, len(cells))[1]
        part[ends[:-1]] = 1
        return np.cumsum(part)
    for i, members in enumerate(modl._greedy_any(cells, cost)[1]):
        part[members] = i
    return part


def _division(totals: np.ndarray, ordered: bool, parts: int) -> np.ndarray:
    """``parts`` parts of an axis with about as many rows each; for values, the most frequent
    ones and the others."""
    if ordered:
        return np.unique((np.cumsum(totals) - totals / 2) * parts // max(1, totals.sum()), return_inverse=True)[1]
    rank = np.argsort(np.argsort(-totals, kind="stable"))
    return np.minimum(rank, parts - 1)


def search_grid(cells: np.ndarray, ordered: tuple[bool, bool], n_inputs: int) -> tuple[float, np.ndarray, np.ndarray]:
    """(cost, part of each row, part of each column) of the cheapest grid found for a table of
    class counts (rows x columns x classes)."""
    rows = float(cells.sum())
    axes = cells, cells.transpose(1, 0, 2)
    costs = [_axis_cost(len(axes[i]), ordered[i], rows) for i in (0, 1)]

    def total(parts: list[np.ndarray]) -> float:
        grid = _merged(_merged(cells, parts[0]).transpose(1, 0, 2), parts[1])
        return LN2 + math.log(n_inputs) + sum(c(int(p.max()) + 1) for c, p in zip(costs, parts)) + float(
            modl._part_costs(grid).sum())

    best = math.inf, None
    for fixed in (0, 1):
        for start in (1, *STARTS):
            parts = [np.zeros(len(a), np.int64) for a in axes]
            parts[fixed] = _division(axes[fixed].sum(axis=(1, 2)), ordered[fixed], start)
            turn, cost, idle = 1 - fixed, math.inf, 0
            while idle < 2:
                given = _merged(axes[1 - turn], parts[1 - turn]).transpose(1, 0, 2)
                parts[turn] = _cut(given, ordered[turn], costs[turn])
                now = total(parts)
                idle = idle + 1 if now >= cost - 1e-9 else 0
                if now < best[0]:
                    best = now, [p.copy() for p in parts]
                cost, turn = min(cost, now), 1 - turn
    return best[0], *best[1]


@dataclass
class PairGrid:
    """A grid of columns ``a`` and ``b``: the partition of each, and of the cells."""

    a: str
    b: str
    parts: tuple[modl.Partition, modl.Partition]
    cells: modl.Partition

    @property
    def name(self) -> str:
        return f"{self.a} x {self.b}"

    def column(self) -> Column:
        """The cell of each row, as text."""
        return F.concat_ws("x", *[part_column(c, p).cast("string") for c, p in zip((self.a, self.b), self.parts)])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> PairGrid:
        d = json.loads(text)
        return PairGrid(d["a"], d["b"], tuple(modl.Partition(**p) for p in d["parts"]), modl.Partition(**d["cells"]))


def _coarser(fine: modl.Partition, part: np.ndarray) -> modl.Partition:
    """The partition in which the parts of ``fine`` are joined as ``part`` says."""
    if fine.kind == "categorical":
        groups = {v: int(part[k - 1]) + 1 for v, k in fine.groups.items()}
        return modl.Partition("categorical", 0, 0, 0, groups=groups, default_part=int(part[fine.default_part - 1]) + 1)
    # part 0 holds missing values, part k + 1 the values up to bound k
    alone = len(part) > 1 and part[1] != part[0]
    bounds = [b for k, b in enumerate(fine.bounds) if part[k + 1] != part[k + 2]]
    return modl.Partition("numerical", 0, 0, 0, bounds=bounds, missing_part=bool(alone))


def _search(pairs: list[tuple[str, str]], axes: dict[str, modl.Partition], classes: list[str]):
    place = {c: i for i, c in enumerate(classes)}
    sizes = {c: len(p.bounds) + 2 if p.kind == "numerical" else p.default_part for c, p in axes.items()}

    def run(counts: pd.DataFrame) -> pd.DataFrame:
        pair = int(counts["pair"].iloc[0])
        a, b = pairs[pair]
        cells = np.zeros((sizes[a], sizes[b], len(classes)))
        np.add.at(cells, (counts["i"] - 1, counts["j"] - 1, counts["y"].map(place)), counts["n"])
        # nothing lies in some fine parts
        used = [np.flatnonzero(cells.sum(axis=(1 - i, 2))) for i in (0, 1)]
        cost, *found = search_grid(cells[np.ix_(*used)], tuple(axes[c].kind == "numerical" for c in (a, b)), len(pairs))
        # unused parts join the one before them
        parts = [f[np.maximum(np.searchsorted(u, np.arange(sizes[c]), side="right") - 1, 0)]
                 for f, u, c in zip(found, used, (a, b))]
        none = null_cost(cells.sum(axis=(0, 1)))
        level = max(0.0, 1 - cost / none) if none > 0 else 0.0
        grid = _merged(_merged(cells, parts[0]).transpose(1, 0, 2), parts[1]).transpose(1, 0, 2)
        names = {f"{i + 1}x{j + 1}": i * grid.shape[1] + j + 1 for i in range(len(grid)) for j in range(grid.shape[1])}
        as_cells = modl.Partition("categorical", level, cost, none, groups=names, labels=list(names),
                                  counts=grid.reshape(-1, len(classes)).astype(int).tolist())
        out = PairGrid(a, b, (_coarser(axes[a], parts[0]), _coarser(axes[b], parts[1])), as_cells)
        return pd.DataFrame({"grid": [out.to_json()]})

    return run


def pair_grids(df: DataFrame, target: str, numeric: list[str], categorical: list[str],
               bins: int = BINS) -> list[PairGrid]:
    """The grid of each pair of columns against ``target``, most informative first.

    One pass counts the classes in the fine grids of all pairs, whose size is bounded by
    ``bins``, and the pairs are searched in parallel. Null is a value of its own and sorts
    below every number.
    """
    pairs = list(combinations(sorted([*numeric, *categorical]), 2))
    classes = [c for c, _ in class_counts(df, target)]
    if not pairs or not classes:
        return []
    axes = fine_axes(df, numeric, categorical, bins)
    places = df.select(cat(target).alias("y"), *[part_column(c, p).alias(c) for c, p in axes.items()])
    cells = F.explode(F.array(*[F.struct(F.lit(k).alias("pair"), F.col(a).alias("i"), F.col(b).alias("j"))
                                for k, (a, b) in enumerate(pairs)]))
    counts = places.select("y", cells.alias("c")).groupBy("c.pair", "c.i", "c.j", "y").agg(F.count(F.lit(1)).alias("n"))
    ship_package(df.sparkSession)
    found = spread_groups(counts, "pair").applyInPandas(
        _search(pairs, axes, classes), "grid string").collect()  # one row per pair
    return sorted((PairGrid.from_json(r["grid"]) for r in found), key=lambda g: (-g.cells.level, g.name))
