"""Classifiers that see interactions: pairs of columns and trees are inputs beside the columns, for labels that no single column predicts well."""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bayes
from ..operators.evaluate import classification_metrics
from ..operators.pair_grids import PairGrid, pair_grids
from ..operators.prepare import class_counts, supervised_partitions
from ..operators.trees import Forest, grow
from ..session import new_work_dir, persist_table

@dataclass
class Interactions:
    """The inputs that a classifier derives from several columns each."""

    grids: list[PairGrid]
    forest: Forest

    def tree_name(self, tree: int) -> str:
        return f"tree {tree} of {', '.join(self.forest.inputs(tree))}"

    def inputs(self) -> dict[str, tuple[str, list[str]]]:
        """Kind and table columns of each derived column."""
        pairs = {g.name: ("pair", sorted([g.a, g.b])) for g in self.grids}
        return pairs | {self.tree_name(t): ("tree", self.forest.inputs(t)) for t in self.forest.trees()}

    def add_to(self, df: DataFrame) -> DataFrame:
        """``df`` with one text column per pair (its cell) and per tree (its leaf)."""
        seen = self.forest.prepared(df.select("*", *[g.column().alias(g.name) for g in self.grids]))
        derived = [g.name for g in self.grids]
        leaves = [self.forest.node_column(t).alias(self.tree_name(t)) for t in self.forest.trees()]
        return seen.select(*[F.col(f"`{c}`") for c in [*df.columns, *derived]], *leaves)

    def save(self, path: str, spark: SparkSession) -> None:
        text = json.dumps({"grids": [g.to_json() for g in self.grids], "forest": self.forest.to_json()})
        spark.createDataFrame([(text,)], "interactions string").coalesce(1).write.text(os.path.join(path, "interactions"))

    @staticmethod
    def load(path: str, spark: SparkSession) -> Interactions:
        d = json.loads(spark.read.text(os.path.join(path, "interactions")).first()[0])
        return Interactions([PairGrid.from_json(g) for g in d["grids"]], Forest.from_json(d["forest"]))


def fit_with_interactions(df: DataFrame, target: str, numeric: list[str], categorical: list[str], work_dir: str,
                          n_trees: int = 10) -> None:
    """Train a selective naive Bayes on the columns, all their pairs and up to ``n_trees`` trees,
    and save it, with what its inputs are derived from, under ``work_dir``/model.

    Rows without a target are left out. Pairs and trees without information, trees over a
    single column and trees that repeat another one are no inputs.
    """
    spark = df.sparkSession
    rows = persist_table(df.filter(F.col(target).isNotNull()).select(target, *numeric, *categorical),
                         os.path.join(work_dir, "rows"))
    classes = class_counts(rows, target)
    grids = [g for g in pair_grids(rows, target, numeric, categorical) if g.cells.level > 0]
    forest = grow(rows, target, numeric, categorical, [c for c, _ in classes], work_dir, n_trees).joining()
    interactions = Interactions(grids, forest)
    wide = interactions.add_to(rows)
    trees = [interactions.tree_name(t) for t in forest.trees()]
    parts = supervised_partitions(wide, target, numeric, [*categorical, *trees], classes=classes)
    parts |= {g.name: g.cells for g in grids}
    model = bayes.train(wide, target, parts, classes, persist_dir=os.path.join(work_dir, "encoded"))
    path = os.path.join(work_dir, "model")
    model.save(path, spark)
    interactions.save(path, spark)


def score_with_interactions(df: DataFrame, path: str) -> DataFrame:
    """``df`` scored by the classifier saved at ``path``."""
    spark = df.sparkSession
    return bayes.Classifier.load(path, spark).score(Interactions.load(path, spark).add_to(df))


def train_with_interactions(df: DataFrame, target: str, numeric: list[str], categorical: list[str],
                            held_out: Column) -> DataFrame:
    """The selected variables of a classifier with pairs and trees as inputs.

    Rows for which ``held_out`` is true are kept apart; the saved model is read back to score
    them, and the evaluation is written beside the model.
    """
    spark = df.sparkSession
    work = new_work_dir(spark, "interaction-model")
    fit_with_interactions(df.filter(~held_out), target, numeric, categorical, work)
    path = os.path.join(work, "model")
    evaluate_held_out(df.filter(held_out), path).write.parquet(os.path.join(work, "evaluation"))
    derived = Interactions.load(path, spark).inputs()
    rows = [(v.name, *derived.get(v.name, ("column", [v.column])), float(v.level), float(v.weight), math.sqrt(v.level * v.weight))
            for v in bayes.Classifier.load(path, spark).variables]
    return spark.createDataFrame(
        rows, "variable string, kind string, inputs array<string>, level double, weight double, importance double")


def evaluate_held_out(df: DataFrame, path: str) -> DataFrame:
    """Accuracy, AUC and compression of the saved classifier on ``df``, in one row."""
    model = bayes.Classifier.load(path, df.sparkSession)
    figures = classification_metrics(score_with_interactions(df, path), model.target, "predicted", model.classes,
                                     {c: f"prob_{c}" for c in model.classes})
    return df.sparkSession.createDataFrame([tuple(float(v) for v in figures.values())], [*figures])
