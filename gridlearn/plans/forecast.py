"""Forecast of each account's usages after a date, from what was known by then.

The number of later usages is cut into parts on the training accounts; a selective naive
Bayes gives each account a probability per part, from features of its own and its child
tables. Rows that were not there yet at the cut date are left out before any feature is made.
"""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bayes
from ..operators import construct as cons
from ..operators.learning import fit_classifier
from ..operators.sampling import in_sample
from ..session import new_work_dir, persist_table, read_tables
from .census_regression import TargetParts
from .churn import CHILD_SPECS, ENTITY_COLUMNS, KEY, NESTED, SNOWFLAKE, USAGES, feature_names, root_and_children

CUT = date(2025, 7, 1)
AGE = "days_ago"
SPECS = CHILD_SPECS | {USAGES: replace(CHILD_SPECS[USAGES], numerical=[*CHILD_SPECS[USAGES].numerical, AGE])}


def known_by(tables: dict[str, DataFrame], cut: date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The accounts without their churn label, and their child rows known before ``cut``.

    Usages count from when they were received, which must be known; subscriptions without a
    date count as old.
    """
    then = tables | {
        "accounts": tables["accounts"].drop("churn"),
        "subscriptions": tables["subscriptions"].filter(F.coalesce(F.col("subscription_date") < F.lit(cut), F.lit(True))),
        "usages": tables["usages"].filter(F.col("received_at") < F.lit(cut)),
    }
    root, children = root_and_children(then)
    children[USAGES] = children[USAGES].withColumn(AGE, F.datediff(F.lit(cut), "usage_date"))
    return root, children


def usages_since(tables: dict[str, DataFrame], cut: date) -> DataFrame:
    """(account_id, actual): usages of each account dated on or after ``cut``, 0 if none."""
    later = tables["usages"].filter(F.col("usage_date") >= F.lit(cut)).groupBy(KEY).agg(F.count(F.lit(1)).alias("actual"))
    return tables["accounts"].select(KEY).join(later, KEY, "left").fillna(0, ["actual"])


def fit_forecaster(tables: dict[str, DataFrame], targets: DataFrame, cut: date, work_dir: str) -> None:
    """Learn ``actual`` of the accounts in ``targets``; the model is saved under ``work_dir``/model."""
    spark = targets.sparkSession
    root, children = known_by(tables, cut)
    plan = cons.plan_features({p: (children[p], SPECS[p]) for p in SPECS}, ENTITY_COLUMNS, KEY, targets.select(KEY), NESTED)
    parts = TargetParts.fit(targets, "actual")
    labelled = targets.select(KEY, parts.part(F.col("actual")).cast("string").alias("part"))
    features = cons.build_features(plan, root, children, NESTED).select(KEY, *[f.id for f in plan.features])
    rows = persist_table(features.join(labelled, KEY), os.path.join(work_dir, "features"))
    by_kind = {kind: [f.id for f in plan.features if f.kind == kind] for kind in ("numerical", "categorical")}
    model = fit_classifier(rows, "part", by_kind["numerical"], by_kind["categorical"], names=feature_names(plan),
                           work_dir=work_dir, n_inputs=len(plan.features))
    path = os.path.join(work_dir, "model")
    model.save(path, spark)
    state = json.dumps({"plan": plan.to_json(), "target": parts.to_json(), "cut": cut.isoformat()})
    spark.createDataFrame([(state,)], "forecaster string").coalesce(1).write.text(os.path.join(path, "forecaster"))


def forecast(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """(account_id, predicted, stddev) of every account by the model saved at ``path``.

    ``predicted`` is the mean of the predictive distribution and ``stddev`` its deviation. Rows
    that came after the model's cut date change nothing.
    """
    spark = tables["accounts"].sparkSession
    model = bayes.Classifier.load(path, spark)
    state = json.loads(spark.read.text(os.path.join(path, "forecaster")).first()[0])
    plan = cons.ConstructionPlan.from_json(state["plan"])
    root, children = known_by(tables, date.fromisoformat(state["cut"]))
    rows = cons.build_features(plan, root, children, NESTED).select(KEY, *[f.id for f in plan.features])
    model.check_input(rows)
    places = rows.select(KEY, *[part.alias(f"part_{i}") for i, part in enumerate(model.part_columns().values())])
    scores = model.log_scores({v.name: F.col(f"part_{i}") for i, v in enumerate(model.variables)})
    scored = places.select(KEY, *[s.alias(f"score_{j}") for j, s in enumerate(scores)])
    shares = model.normalized([F.col(f"score_{j}") for j in range(len(scores))])
    target = TargetParts(**state["target"])
    means, variances = ([of[int(c) - 1] for c in model.classes] for of in (target.mean, target.var))
    spread = scored.select(KEY, F.array(*shares).alias("p"))

    def expected(values: list[float]):
        total = sum((F.col("p")[j] * F.lit(v) for j, v in enumerate(values)), F.lit(0.0))
        return F.greatest(F.lit(min(values)), F.least(F.lit(max(values)), total))  # rounding may exceed them

    found = spread.select(KEY, expected(means).alias("predicted"),
                          expected([v + m * m for v, m in zip(variances, means)]).alias("square"))
    stddev = F.sqrt(F.greatest(F.col("square") - F.col("predicted") ** 2, F.lit(0.0)))
    return found.select(KEY, "predicted", stddev.alias("stddev"))


def forecast_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usages of each account from the cut date on, counted and forecast; a quarter of the accounts
    is held out of training. The model and the forecasts are written as tables.

    Without training accounts nothing can be forecast, and the forecasts are null.
    """
    tables = read_tables(spark, data_dir, *SNOWFLAKE)
    work = new_work_dir(spark, "usage-forecast")
    split = F.when(in_sample(KEY, 25.0, 1), "test").otherwise("train")
    counted = persist_table(usages_since(tables, CUT).distinct().withColumn("split", split), os.path.join(work, "targets"))
    train = counted.filter("split = 'train'")
    if train.isEmpty():
        empty = F.lit(None).cast("double")
        return counted.select(KEY, "split", "actual", empty.alias("predicted"), empty.alias("stddev"))
    fit_forecaster(tables, train, CUT, work)
    found = forecast(tables, os.path.join(work, "model")).join(counted, KEY)
    return persist_table(found.select(KEY, "split", "actual", "predicted", "stddev"), os.path.join(work, "forecasts"))
