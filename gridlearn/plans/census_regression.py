"""Regression of census age from the other columns.

The numerical target is cut into equal-frequency parts on the training rows (ties
never split); every input is partitioned by MODL against the target part, and a
selective naive Bayes over those parts gives, for each row, a probability per target
part. The predictive distribution is the mixture of the parts, each uniform over its
value range (and over its range of normalized ranks for the rank-based prediction):

* mean = sum_j p_j mu_j, variance = sum_j p_j (s_j^2 + mu_j^2) - mean^2, with mu_j and
  s_j^2 the mean and variance of the training targets in part j;
* density at y = p_j(y) / width_j(y).

Everything the model holds is model-sized (bounds, part statistics, partitions and
weights) and is saved as tables with a JSON manifest.
"""

from __future__ import annotations

import json
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bayes
from ..operators.learning import fit_classifier
from ..operators.partition import equal_frequency_bounds
from ..operators.prepare import class_counts, supervised_partitions
from ..operators.sampling import in_sample
from ..session import new_work_dir, read_table
from .census import CATEGORICAL, NUMERICAL, TARGET

AGE = "age"
PARTS = 10
REG_NUMERIC = [c for c in NUMERICAL if c != AGE]
REG_CATEGORICAL = CATEGORICAL + [TARGET]
PART = "__age_part"

_MODELS: dict[tuple, str] = {}


class TargetParts:
    """Equal-frequency parts of a numerical target with their statistics."""

    def __init__(self, bounds: list[float], lo: float, hi: float, mean: list[float], var: list[float],
                 share: list[float]):
        self.bounds, self.lo, self.hi = bounds, lo, hi
        self.mean, self.var, self.share = mean, var, share

    @property
    def edges(self) -> list[float]:
        return [self.lo] + self.bounds + [self.hi]

    @property
    def cum_share(self) -> list[float]:
        return [0.0] + list(np.cumsum(self.share))

    def part(self, y: Column) -> Column:
        """1-based right-closed part of ``y``; values beyond the ends go to the end parts."""
        idx = F.lit(1)
        for b in self.bounds:
            idx = idx + (y > F.lit(b)).cast("int")
        return idx

    def to_json(self) -> dict:
        return self.__dict__

    @staticmethod
    def fit(train: DataFrame, y: str, parts: int = PARTS) -> TargetParts:
        counted = train.groupBy(F.lit(y).alias("variable"), F.col(y).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        got = equal_frequency_bounds(counted, parts).collect()  # one row of at most parts - 1 bounds
        bounds = sorted(got[0]["b"]) if got else []
        ext = train.agg(F.min(y).alias("mn"), F.max(y).alias("mx"),
                        F.max(F.abs(F.col(y) - F.floor(F.col(y)))).alias("frac")).first()
        pad = 1.0 if not ext["frac"] else (ext["mx"] - ext["mn"]) / 1000.0 or 1.0
        tp = TargetParts(bounds, float(ext["mn"]) - pad, float(ext["mx"]), [], [], [])
        stats = {r["p"]: r for r in train.groupBy(tp.part(F.col(y)).alias("p")).agg(
            F.count(F.lit(1)).alias("n"), F.avg(y).alias("m"), F.var_pop(y).alias("v")).collect()}
        n = sum(r["n"] for r in stats.values())
        for j in range(1, len(bounds) + 2):
            r = stats.get(j)
            tp.mean.append(float(r["m"]) if r else 0.0)
            tp.var.append(float(r["v"] or 0.0) if r else 0.0)
            tp.share.append(float(r["n"]) / n if r else 0.0)
        return tp


def _census_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census").filter(F.col(AGE).isNotNull())


def train_regressor(spark: SparkSession, data_dir: str, work_dir: str):
    """(classifier over target parts, target parts); rows with u(record_id, 1) >= 0.25 train."""
    rows = _census_rows(spark, data_dir)
    train = rows.filter(~in_sample("record_id", 25.0, 1))
    tp = TargetParts.fit(train, AGE)
    labeled = train.withColumn(PART, tp.part(F.col(AGE)).cast("string"))
    model = fit_classifier(labeled, PART, REG_NUMERIC, REG_CATEGORICAL, work_dir=work_dir)
    path = os.path.join(work_dir, "model")
    model.save(path, spark)
    spark.createDataFrame([(json.dumps(tp.to_json()),)], "target string").coalesce(1).write.mode(
        "overwrite").text(os.path.join(path, "target"))
    return model, tp


def age_model(spark: SparkSession, data_dir: str):
    k = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    if k not in _MODELS:
        work = new_work_dir(spark, "age-regressor")
        train_regressor(spark, data_dir, work)
        _MODELS[k] = work
    path = os.path.join(_MODELS[k], "model")
    model = bayes.Classifier.load(path, spark)
    d = json.loads("".join(r[0] for r in spark.read.text(os.path.join(path, "target")).collect()))
    return model, TargetParts(**d)


def _with_part_probabilities(rows: DataFrame, model: bayes.Classifier, tp: TargetParts,
                             *kept: str | Column) -> tuple[DataFrame, list[Column]]:
    """The ``kept`` columns of ``rows``, and the probability of each target part 1..J (0 for a
    part the model never saw). Parts of the inputs, scores and probabilities are columns one
    after another: written into each other, they would repeat every partition thousands of times.
    """
    places = rows.select(*kept, *[p.alias(f"__part_{i}") for i, p in enumerate(model.part_columns().values())])
    names = places.columns[:len(kept)]
    scores = model.log_scores({v.name: F.col(f"__part_{i}") for i, v in enumerate(model.variables)})
    scored = places.select(*names, *[s.alias(f"__score_{j}") for j, s in enumerate(scores)])
    shares = model.normalized([F.col(f"__score_{j}") for j in range(len(scores))])
    out = scored.select(*names, *[p.alias(f"__p_{c}") for c, p in zip(model.classes, shares)])
    return out, [F.col(f"__p_{j}") if str(j) in model.classes else F.lit(0.0) for j in range(1, len(tp.mean) + 1)]


def predictive_columns(ps: list[Column], tp: TargetParts, y: Column) -> dict[str, Column]:
    """Columns of the predictive distribution from the probabilities ``ps`` of the target parts."""
    mean = sum((p * F.lit(m) for p, m in zip(ps, tp.mean)), F.lit(0.0))
    second = sum((p * F.lit(v + m * m) for p, v, m in zip(ps, tp.var, tp.mean)), F.lit(0.0))
    edges = tp.edges
    widths = [max(edges[j + 1] - edges[j], 1e-12) for j in range(len(tp.mean))]
    part = tp.part(y)
    dens = F.lit(0.0)
    for j, (p, w) in enumerate(zip(ps, widths), start=1):
        dens = F.when(part == j, p / F.lit(w)).otherwise(dens)
    cum = tp.cum_share
    rw = [max(cum[j + 1] - cum[j], 1e-12) for j in range(len(tp.mean))]
    rmean = sum((p * F.lit((cum[j] + cum[j + 1]) / 2) for j, p in enumerate(ps)), F.lit(0.0))
    rsecond = sum((p * F.lit(rw[j] ** 2 / 12 + ((cum[j] + cum[j + 1]) / 2) ** 2) for j, p in enumerate(ps)),
                  F.lit(0.0))
    below = F.lit(0.0)
    cdf = F.lit(0.0)
    rdens = F.lit(0.0)
    for j, p in enumerate(ps, start=1):
        inside = F.least(F.greatest((y - F.lit(edges[j - 1])) / F.lit(widths[j - 1]), F.lit(0.0)), F.lit(1.0))
        cdf = F.when(part == j, below + p * inside).otherwise(cdf)
        rdens = F.when(part == j, p / F.lit(rw[j - 1])).otherwise(rdens)
        below = below + p
    return {
        "mean": mean, "stddev": F.sqrt(F.greatest(second - mean * mean, F.lit(0.0))), "density": dens,
        "rank_mean": rmean, "rank_stddev": F.sqrt(F.greatest(rsecond - rmean * rmean, F.lit(0.0))),
        "cumulative": cdf, "rank_density": rdens,
    }


def train_age_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, RMSE, MAE and mean negative log predictive density on train and test."""
    model, tp = age_model(spark, data_dir)
    split = F.when(in_sample("record_id", 25.0, 1), F.lit("test")).otherwise(F.lit("train"))
    rows, ps = _with_part_probabilities(_census_rows(spark, data_dir), model, tp, split.alias("split"), AGE)
    cols = predictive_columns(ps, tp, F.col(AGE))
    scored = rows.select("split", F.col(AGE).alias("y"), cols["mean"].alias("m"), cols["density"].alias("d"))
    e = F.col("m") - F.col("y")
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(-F.log(F.greatest(F.col("d"), F.lit(1e-300)))).alias("nlpd"))


def predict_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictive mean, standard deviation and density at the true age per census row."""
    model, tp = age_model(spark, data_dir)
    rows, ps = _with_part_probabilities(_census_rows(spark, data_dir), model, tp, "record_id", AGE)
    cols = predictive_columns(ps, tp, F.col(AGE))
    return rows.select(
        "record_id", cols["mean"].alias("mean"), cols["stddev"].alias("stddev"), cols["density"].alias("density"))


def predict_age_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-based predictive distribution per census row: mean and deviation of the
    normalized rank, cumulative probability and rank density at the true age."""
    model, tp = age_model(spark, data_dir)
    rows, ps = _with_part_probabilities(_census_rows(spark, data_dir), model, tp, "record_id", AGE)
    cols = predictive_columns(ps, tp, F.col(AGE))
    return rows.select(
        "record_id", cols["rank_mean"].alias("rank_mean"), cols["rank_stddev"].alias("rank_stddev"),
        cols["cumulative"].alias("cumulative_probability"), cols["rank_density"].alias("rank_density"))


def prepare_regression_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input, its MODL parts against the age target parts: the input-by-target-rank
    grid cells with counts, and the input's level."""
    rows = _census_rows(spark, data_dir)
    tp = TargetParts.fit(rows, AGE)
    labeled = rows.withColumn(PART, tp.part(F.col(AGE)).cast("string"))
    classes = class_counts(labeled, PART)
    parts = supervised_partitions(labeled, PART, REG_NUMERIC, REG_CATEGORICAL, classes=classes)
    names = [c for c, _ in classes]
    cum = tp.cum_share
    out = []
    for var, p in sorted(parts.items()):
        for i, row in enumerate(p.counts, start=1):
            for j, n in enumerate(row):
                if n:
                    t = int(names[j])
                    out.append((var, i, p.labels[i - 1] if i - 1 < len(p.labels) else "", t,
                                float(cum[t - 1]), float(cum[t]), int(n), float(p.level)))
    return spark.createDataFrame(out, "variable string, input_part int, input_label string, target_part int, "
                                      "rank_lower double, rank_upper double, count long, level double")
