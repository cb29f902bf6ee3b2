"""Decision trees grown by MODL: a node is split in two only when the best binary
partition of one of its variables lowers the description cost (positive level).

All trees grow together, one depth level per Spark job: tasks lead their rows to the
current nodes and count them per (tree, node, variable, value or fine bin, class), Spark
adds the counts up, and ``applyInPandas`` searches the best binary partition of every
(tree, node, variable) on executors. The driver only keeps the node table.

Tree 1 sees every input; later trees see a key-hash half of the inputs, so the trees
differ without randomness that depends on partitioning.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .modl import Partition
from .prepare import (TARGET, fine_binned, fine_value, held_tables, part_column, partition_from_json, spread_groups,
                      _search_categorical, _search_numeric)
from ..functions.rules import cat
from ..session import persist_table, ship_package


@dataclass
class Node:
    tree: int
    node: str                 # path, "1" for the root, "1.2" for its second child
    parent: str
    depth: int
    counts: list[int]
    variable: str = ""
    spec: str = ""            # JSON of the binary partition when split
    level: float = 0.0
    children: list[str] = field(default_factory=list)

    @property
    def leaf(self) -> bool:
        return not self.children


@dataclass
class Forest:
    classes: list[str]
    numeric: list[str]
    nodes: list[Node]
    binned: list[str] = field(default_factory=list)  # numerical inputs split on fine values

    def trees(self) -> list[int]:
        return sorted({n.tree for n in self.nodes})

    def node_column(self, tree: int) -> Column:
        """Leaf path of each row in ``tree``: nested conditions as deep as the tree, each node
        written once."""
        nodes = {n.node: n for n in self.nodes if n.tree == tree and n.children}

        def below(path: str) -> Column:
            if path not in nodes:
                return F.lit(path)
            n = nodes[path]
            first = part_column(n.variable, partition_from_json(n.spec)) == 1
            return F.when(first, below(n.children[0])).otherwise(below(n.children[1]))

        return below("1")

    def inputs(self, tree: int) -> list[str]:
        """The columns that ``tree`` splits on, in binary order."""
        return sorted({n.variable for n in self.nodes if n.tree == tree and n.children})

    def joining(self) -> Forest:
        """The trees that split on several columns, each of its kind once, under their own numbers."""
        seen = set()
        kept = []
        for t in self.trees():
            parts = {n.node: (n.variable, partition_from_json(n.spec)) for n in self.nodes if n.tree == t and n.children}
            splits = str(sorted((node, v, p.missing_part, p.bounds, sorted(p.groups.items())) for node, (v, p) in parts.items()))
            if len(self.inputs(t)) > 1 and splits not in seen:
                seen.add(splits)
                kept += [n for n in self.nodes if n.tree == t]
        return Forest(self.classes, self.numeric, kept, self.binned)

    def prepared(self, df: DataFrame) -> DataFrame:
        """``df`` with the columns that the trees split on as they were seen in growth."""
        inputs = sorted({c for t in self.trees() for c in self.inputs(t)})
        return df.withColumns(dict(zip(inputs, self.prepared_columns(inputs))))

    def prepared_columns(self, inputs: list[str]) -> list[Column]:
        """Input columns as they were seen in growth."""
        def prep(c: str) -> Column:
            if c in self.binned:
                return fine_value(F.col(c).cast("double"))
            return F.col(c).cast("double") if c in self.numeric else cat(c)

        return [prep(c) for c in inputs]

    def to_json(self) -> str:
        return json.dumps({"classes": self.classes, "numeric": self.numeric, "binned": self.binned,
                           "nodes": [asdict(n) for n in self.nodes]})

    @staticmethod
    def from_json(text: str) -> Forest:
        d = json.loads(text)
        return Forest(d["classes"], d["numeric"], [Node(**n) for n in d["nodes"]], d["binned"])


def tree_inputs(inputs: list[str], tree: int) -> list[str]:
    if tree == 1:
        return list(inputs)
    chosen = [v for v in inputs if xxhash.xxh64_intdigest(f"{v}:{tree}") % 2 == 0]
    return chosen if len(chosen) >= 2 else list(inputs)


def _coded(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """For each row the place of its value, null being one, among the distinct values."""
    found = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    return found.indices.to_numpy(), found.dictionary


def _goes_first(split: Partition, values: pa.Array) -> np.ndarray:
    """Whether each value belongs to the first part of a partition in two, as in ``part_column``."""
    if split.kind == "numerical":
        first = pc.is_null(values).to_numpy(zero_copy_only=False)
        return first | (values.to_numpy(zero_copy_only=False) <= split.bounds[0]) if split.bounds else first
    first = pc.is_in(values, pa.array([v for v, part in split.groups.items() if part == 1], pa.string()))
    if split.default_part == 1:
        first = pc.or_(first, pc.invert(pc.is_in(values, pa.array(list(split.groups), pa.string()))))
    return first.to_numpy(zero_copy_only=False)


class Paths:
    """Leads rows down the trees of a forest, a node's rows at a time."""

    def __init__(self, forest: Forest):
        self.splits = {(n.tree, n.node): (n.variable, partition_from_json(n.spec), n.children)
                       for n in forest.nodes if n.children}

    def __call__(self, tree: int, coded: dict[str, tuple[np.ndarray, pa.Array]], rows: int) -> dict[str, np.ndarray]:
        """The rows that end at each node of ``tree``."""
        ends, open_ = {}, [("1", np.arange(rows))]
        while open_:
            node, at = open_.pop()
            if (tree, node) not in self.splits:
                ends[node] = at
                continue
            variable, split, children = self.splits[tree, node]
            codes, values = coded[variable]
            first = _goes_first(split, values)[codes[at]]
            open_ += [(child, part) for child, part in zip(children, (at[first], at[~first])) if len(part)]
        return ends


COUNTS = "tree int, node string, variable string, number double, text string, y string, n long"


def _count(forest: Forest, frontier: dict[int, list[str]], per_tree: dict[int, list[str]]):
    """Counts of a task's rows per (tree, frontier node, variable, value, class); numbers and
    texts have a column each."""
    paths, numeric, names = Paths(forest), set(forest.numeric), [c.split()[0] for c in COUNTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in held_tables(batches):
            coded = {c: _coded(table[c]) for c in table.column_names}
            y, classes = coded[TARGET]
            for tree, nodes in frontier.items():
                ends = paths(tree, coded, len(table)) if nodes else {}
                here = [node for node in nodes if node in ends]
                if not here:
                    continue
                rows = np.concatenate([ends[node] for node in here])
                place = np.repeat(np.arange(len(here)), [len(ends[node]) for node in here])
                for variable in per_tree[tree]:
                    codes, values = coded[variable]
                    cells, n = np.unique((place * len(values) + codes[rows]) * len(classes) + y[rows], return_counts=True)
                    value = values.take(pa.array(cells // len(classes) % len(values)))
                    none = pa.nulls(len(n), pa.string() if variable in numeric else pa.float64())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(n), tree, np.int32)),
                        pa.array(here).take(pa.array(cells // len(classes) // len(values))),
                        pa.repeat(variable, len(n)), *((value, none) if variable in numeric else (none, value)),
                        classes.take(pa.array(cells % len(classes))), pa.array(n)], names)

    return run


def _search(classes: list[str], numeric: set[str], n_inputs: dict[int, int]):
    """The best binary partition among all variables of a (tree, node): that of the highest
    level, then of the smallest name."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        t, node = int(pdf["tree"].iloc[0]), pdf["node"].iloc[0]
        found = []
        for var, rows in pdf.rename(columns={"y": TARGET}).groupby("variable"):
            search = _search_numeric if var in numeric else _search_categorical
            rows = rows.rename(columns={"number" if var in numeric else "text": "value"})
            spec = search(classes, n_inputs[t], 2)(rows[["variable", "value", TARGET, "n"]])["spec"].iloc[0]
            found.append((-partition_from_json(spec).level, var, spec))
        cost, var, spec = min(found)
        one = pdf[pdf["variable"] == var].groupby("y")["n"].sum()
        return pd.DataFrame({"tree": [t], "node": [node], "variable": [var], "level": [-cost], "spec": [spec],
                             "counts": [json.dumps([int(one.get(c, 0)) for c in classes])]})

    return fn


def grow(df: DataFrame, target: str, numeric: list[str], categorical: list[str], classes: list[str],
         work_dir: str, n_trees: int = 10) -> Forest:
    """Grow up to ``n_trees`` trees on ``df`` until no split lowers the description cost. Each
    level of all trees takes one pass over the rows."""
    inputs = list(numeric) + list(categorical)
    base = df.withColumn(TARGET, cat(target)).filter(F.col(TARGET).isin(classes))
    base, binned = fine_binned(base.select(TARGET, *[F.col(c).cast("double").alias(c) for c in numeric],
                                           *[cat(c).alias(c) for c in categorical]), list(numeric))
    base = persist_table(base, f"{work_dir}/binned")
    ship_package(df.sparkSession)
    per_tree = {t: tree_inputs(inputs, t) for t in range(1, n_trees + 1)}
    forest = Forest(classes, list(numeric), [], binned)
    frontier = {t: ["1"] for t in per_tree}
    depth = 0
    while any(frontier.values()):
        table = base.mapInArrow(_count(forest, frontier, per_tree), COUNTS).groupBy(
            "tree", "node", "variable", "number", "text", "y").agg(F.sum("n").alias("n"))
        best = spread_groups(table, "tree", "node").applyInPandas(
            _search(classes, set(numeric), {t: len(v) for t, v in per_tree.items()}),
            "tree int, node string, variable string, level double, spec string, counts string").collect()  # a row per node
        new_frontier: dict[int, list[str]] = {t: [] for t in per_tree}
        for t, node, var, level, spec, counts in sorted(best):
            parent = node.rsplit(".", 1)[0] if "." in node else ""
            n = Node(t, node, parent, depth, json.loads(counts))
            split = level > 0 and len(partition_from_json(spec).counts) == 2
            if split:
                n.variable, n.spec, n.level = var, spec, float(level)
                n.children = [f"{node}.1", f"{node}.2"]
                new_frontier[t] += n.children
            forest.nodes.append(n)
        frontier = new_frontier
        depth += 1
    # keep trees with at least one split, renumbered 1..T in growth order
    kept = [t for t in sorted(per_tree) if any(n.tree == t and n.children for n in forest.nodes)]
    renum = {t: i + 1 for i, t in enumerate(kept)}
    forest.nodes = [Node(**{**asdict(n), "tree": renum[n.tree]}) for n in forest.nodes if n.tree in renum]
    return forest


def leaves(forest: Forest, df: DataFrame, key: str) -> DataFrame:
    """(key, tree, leaf) for every row and tree."""
    if not forest.trees():
        return df.select(key, F.lit(0).alias("tree"), F.lit("L1").alias("leaf")).limit(0)
    paths, trees = Paths(forest), forest.trees()
    inputs = sorted({c for t in trees for c in forest.inputs(t)})

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in held_tables(batches):
            coded = {c: _coded(table[f"in_{i}"]) for i, c in enumerate(inputs)}
            for t in trees:
                ends = paths(t, coded, len(table))
                names = pa.array([f"L{node}" for node in ends])
                rows = pa.array(np.concatenate(list(ends.values())))
                leaf = names.take(pa.array(np.repeat(np.arange(len(ends)), [len(at) for at in ends.values()])))
                yield pa.RecordBatch.from_arrays([table["k"].combine_chunks().take(rows),
                                                  pa.array(np.full(len(rows), t, np.int32)), leaf], ["k", "tree", "leaf"])

    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("k"), *[c.alias(f"in_{i}") for i, c in enumerate(forest.prepared_columns(inputs))])
    kind = rows.schema["k"].dataType.simpleString()
    return rows.mapInArrow(reached, f"k {kind}, tree int, leaf string").withColumnRenamed("k", key)


def node_rows(forest: Forest) -> list[tuple]:
    out = []
    for n in forest.nodes:
        split = ""
        if n.spec:
            p = partition_from_json(n.spec)
            split = " | ".join(p.labels)
        out.append((n.tree, n.node, n.parent, n.depth, n.variable, split, float(n.level), n.leaf,
                    int(sum(n.counts)), {c: int(k) for c, k in zip(forest.classes, n.counts)}))
    return out


NODE_SCHEMA = ("tree int, node string, parent string, depth int, variable string, split string, level double, "
               "leaf boolean, rows long, class_counts map<string,long>")
