"""End-to-end fitting of a selective naive Bayes classifier on one flat DataFrame:
preparation of every input by MODL, then weight fitting, then explanations."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bayes
from .prepare import class_counts, supervised_partitions
from ..functions.rules import cat


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    num = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [c for c, t in df.dtypes if c not in exclude and (t in num or t.startswith("decimal"))]


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [c for c, t in df.dtypes if c not in exclude and t in ("string", "boolean")]


def fit_classifier(df: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str],
                   names: dict[str, str] | None = None, work_dir: str | None = None,
                   n_inputs: int | None = None) -> bayes.Classifier:
    """Prepare all inputs against ``target`` (rows with a null target are left out) and
    fit the selective naive Bayes weights."""
    rows = df.filter(F.col(target).isNotNull())
    classes = class_counts(rows, target)
    parts = supervised_partitions(rows, target, list(numeric), list(categorical), n_inputs=n_inputs,
                                  classes=classes)
    enc_dir = os.path.join(work_dir, "encoded") if work_dir else None
    return bayes.train(rows, target, parts, classes, names=names, persist_dir=enc_dir)


def top_shapley(model: bayes.Classifier, class_col: Column, k: int) -> Column:
    """Array of the ``k`` (variable, shapley) structs with the largest Shapley value for
    the class named by ``class_col``, ties by variable name."""
    parts = model.part_columns()
    per_class = [model.shapley_columns(j, parts) for j in range(len(model.classes))]
    names = list(per_class[0].keys()) if per_class else []
    items = []
    for name in names:
        val = None
        for j, c in enumerate(model.classes):
            val = F.when(class_col == c, per_class[j][name]) if val is None else val.when(
                class_col == c, per_class[j][name])
        items.append(F.struct((-val).alias("neg"), F.lit(name).alias("variable"), val.alias("shapley")))
    if not items:
        return F.array().cast("array<struct<neg:double,variable:string,shapley:double>>")
    return F.slice(F.array_sort(F.array(*items)), 1, k)


def target_index(target: str, classes: list[str]) -> Column:
    out = F.lit(None).cast("int")
    for j, c in enumerate(classes):
        out = F.when(cat(target) == c, F.lit(j)).otherwise(out)
    return out
