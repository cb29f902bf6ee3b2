"""Selective naive Bayes: fitting weights, scoring, explanations.

A model is small, driver-held state: for each selected variable its partition (bounds
or value groups), its part-by-class training counts, its level and its weight, plus the
class counts. Scoring turns the model into Column expressions — part lookups, literal
arrays of log-probabilities and a log-sum-exp — so it runs on streaming DataFrames as
well. All are native, except lookups in partitions of many bounds or values.

Probabilities (N training rows, J classes, e = 1 / (N + 1), d = 0.5 / (J (N + 1))):

    P_k(i | j) = (n_ij + e) / (n_j + I_k e)
    p_j ∝ (n_j / N) * prod_k P_k(part_k | j) ^ w_k,   then   (p_j + d) / (1 + J d)

Weights are fitted by a box-constrained Newton method on the penalized training log
loss ``NLL(w) + sum_k w_k c_k``, with ``c_k`` the variable's description cost: one Spark
pass per iteration returns the loss, gradient and Hessian summed over all rows.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import modl
from .prepare import part_column, prior_cost
from ..functions.rules import numbers
from ..session import ship_package

#: Up to so many variables the fit of the weights uses the whole Hessian, beyond them its diagonal.
FULL_HESSIAN = 80


@dataclass
class Variable:
    name: str
    column: str
    partition: modl.Partition
    level: float
    weight: float = 1.0

    @property
    def counts(self) -> np.ndarray:
        return np.array(self.partition.counts, dtype=float)


@dataclass
class Classifier:
    target: str
    classes: list[str]           # by decreasing training frequency, then name
    class_counts: list[int]
    variables: list[Variable] = field(default_factory=list)
    informative: list[Variable] = field(default_factory=list)  # selected or not

    @property
    def n(self) -> float:
        return float(sum(self.class_counts))

    def log_cond(self, v: Variable) -> np.ndarray:
        """ln P(part | class): parts x classes."""
        e = 1.0 / (self.n + 1.0)
        cells = v.counts
        nj = np.array(self.class_counts, dtype=float)
        i = cells.shape[0]
        return np.log((cells + e) / (nj[None, :] + i * e))

    def log_prior(self) -> np.ndarray:
        nj = np.array(self.class_counts, dtype=float)
        return np.log(np.maximum(nj, 1e-300) / self.n)

    # ------------------------------------------------------------------ scoring
    def part_columns(self) -> dict[str, Column]:
        return {v.name: part_column(v.column, v.partition) for v in self.variables}

    def log_scores(self, parts: dict[str, Column]) -> list[Column]:
        out = []
        lp = self.log_prior()
        for j in range(len(self.classes)):
            s = F.lit(float(lp[j]))
            for v in self.variables:
                if v.weight <= 0:
                    continue
                table = self.log_cond(v)[:, j] * v.weight
                s = s + F.element_at(numbers(table), parts[v.name])
            out.append(s)
        return out

    def normalized(self, ls: list[Column]) -> list[Column]:
        """Class probabilities from log scores; with many classes, let these be columns of a table,
        since each is used many times."""
        jn = len(self.classes)
        d = 0.5 / (jn * (self.n + 1.0))
        mx = F.greatest(*ls) if jn > 1 else ls[0]
        ex = [F.exp(s - mx) for s in ls]
        tot = ex[0]
        for x in ex[1:]:
            tot = tot + x
        return [((x / tot) + d) / (1 + jn * d) for x in ex]

    def score(self, df: DataFrame, prefix: str = "prob_") -> DataFrame:
        """Add one probability column per class and ``predicted``; ties go to the class
        seen more often in training, then the smaller name."""
        # parts and log scores are columns of their own: written into the probabilities, they would repeat many times
        parts = {v.name: f"__part_{i}" for i, v in enumerate(self.variables)}
        placed = df.withColumns({parts[name]: p for name, p in self.part_columns().items()})
        scores = self.log_scores({name: F.col(p) for name, p in parts.items()})
        own = [f"__score_{j}" for j in range(len(scores))]
        scored = placed.withColumns(dict(zip(own, scores)))
        names = [f"{prefix}{c}" for c in self.classes]
        out = scored.withColumns(dict(zip(names, self.normalized([F.col(s) for s in own])))).drop(*parts.values(), *own)
        best = F.greatest(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
        pred = None
        for c, n in zip(self.classes, names):
            pred = F.when(F.col(n) == best, F.lit(c)) if pred is None else pred.when(F.col(n) == best, F.lit(c))
        return out.withColumn("predicted", pred)

    def check_input(self, df: DataFrame) -> None:
        """Reject a missing or mistyped input column; extra columns pass through."""
        types = dict(df.dtypes)
        for v in self.variables:
            if v.column not in types:
                raise ValueError(f"missing input column {v.column!r}")
            t = types[v.column]
            numeric = t in ("double", "float", "int", "bigint", "smallint", "tinyint") or t.startswith("decimal")
            if v.partition.kind == "numerical" and not numeric:
                raise ValueError(f"column {v.column!r} must be numerical, found {t}")
            if v.partition.kind == "categorical" and t not in ("string", "boolean"):
                raise ValueError(f"column {v.column!r} must be categorical, found {t}")

    # ------------------------------------------------------------------ explanations
    def log_ratio(self, v: Variable, c: int) -> np.ndarray:
        """Per part: ln P(part | c) - ln P(part | not c)."""
        e = 1.0 / (self.n + 1.0)
        cells = v.counts
        nj = np.array(self.class_counts, dtype=float)
        i = cells.shape[0]
        pin = (cells[:, c] + e) / (nj[c] + i * e)
        rest = cells.sum(axis=1) - cells[:, c]
        pout = (rest + e) / (nj.sum() - nj[c] + i * e)
        return np.log(pin) - np.log(pout)

    def shapley_tables(self, c: int) -> dict[str, np.ndarray]:
        """Per variable and part: w (r(part) - E[r]), the expectation over training rows."""
        out = {}
        for v in self.variables:
            if v.weight <= 0:
                continue
            r = self.log_ratio(v, c)
            freq = v.counts.sum(axis=1)
            mean = float((freq * r).sum() / freq.sum())
            out[v.name] = v.weight * (r - mean)
        return out

    def shapley_columns(self, c: int, parts: dict[str, Column] | None = None) -> dict[str, Column]:
        parts = parts or self.part_columns()
        return {
            name: F.element_at(numbers(tab), parts[name])
            for name, tab in self.shapley_tables(c).items()
        }

    # ------------------------------------------------------------------ persistence
    def save(self, path: str, spark) -> None:
        """Model tables as Parquet plus a JSON manifest; only model-sized state."""
        manifest = {
            "target": self.target, "classes": self.classes, "class_counts": self.class_counts,
            "variables": [_var_json(v) for v in self.variables],
            "informative": [_var_json(v) for v in self.informative],
        }
        spark.createDataFrame(
            [(v.name, v.column, v.partition.kind, float(v.level), float(v.weight)) for v in self.variables],
            "variable string, column string, kind string, level double, weight double",
        ).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "variables"))
        spark.createDataFrame(
            [(v.name, i + 1, self.classes[j], int(n)) for v in self.variables
             for i, row in enumerate(v.partition.counts) for j, n in enumerate(row)],
            "variable string, part int, class string, count long",
        ).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "cells"))
        text = json.dumps(manifest)
        spark.createDataFrame([(text,)], "manifest string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "manifest"))

    @staticmethod
    def load(path: str, spark) -> Classifier:
        text = "".join(r[0] for r in spark.read.text(os.path.join(path, "manifest")).collect())
        m = json.loads(text)
        return Classifier(m["target"], m["classes"], m["class_counts"],
                          [_var_from(d) for d in m["variables"]], [_var_from(d) for d in m["informative"]])

    def report(self, spark) -> DataFrame:
        """(variable, level, weight, importance) of the selected variables."""
        rows = [(v.name, float(v.level), float(v.weight), math.sqrt(v.level * v.weight))
                for v in self.variables if v.weight > 0]
        return spark.createDataFrame(rows, "variable string, level double, weight double, importance double")


def _var_json(v: Variable) -> dict:
    return {"name": v.name, "column": v.column, "level": v.level, "weight": v.weight,
            "partition": asdict(v.partition)}


def _var_from(d: dict) -> Variable:
    return Variable(d["name"], d["column"], modl.Partition(**d["partition"]), d["level"], d["weight"])


# ---------------------------------------------------------------------- fitting
def _pass_fn(tables: list[np.ndarray], lprior: np.ndarray, trials: dict[int, tuple[np.ndarray, np.ndarray]]):
    """mapInPandas function: loss, gradient and Hessian of each trial, summed over a partition. A
    trial is a choice of variables, by their places in ``tables``, and their weights."""
    stacked = np.concatenate(tables)
    first = np.cumsum([0, *(len(t) for t in tables[:-1])]) - 1  # parts are numbered from 1

    def fn(batches):
        sums = {t: np.zeros(_sums_size(len(w))) for t, (_, w) in trials.items()}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            b, y = np.arange(len(pdf)), pdf["__yi"].to_numpy()
            parts = pdf[[f"__p{i}" for i in range(len(tables))]].to_numpy() + first  # B x K
            logs = [column[parts] for column in stacked.T.copy()]  # B x K per class
            true = stacked[parts, y[:, None]]
            for t, (chosen, w) in trials.items():
                ls, k = [x[:, chosen] for x in logs], len(w)
                s = np.stack([x @ w for x in ls], axis=1) + lprior
                s -= s.max(axis=1, keepdims=True)
                p = np.exp(s)
                p /= p.sum(axis=1, keepdims=True)
                weighted = [x * p[:, [j]] for j, x in enumerate(ls)]
                m = sum(weighted)  # E_p[L]
                sums[t][0] -= np.log(np.maximum(p[b, y], 1e-300)).sum()
                sums[t][1:1 + k] += (m - true[:, chosen]).sum(axis=0)
                if k <= FULL_HESSIAN:
                    sums[t][1 + k:] += (sum(x.T @ q for x, q in zip(ls, weighted)) - m.T @ m).ravel()
                else:
                    sums[t][1 + k:] += (sum((x * q).sum(axis=0) for x, q in zip(ls, weighted)) - (m * m).sum(axis=0))
        for t, vec in sums.items():
            yield pd.DataFrame({"t": t, "i": np.arange(len(vec)), "v": vec})

    return fn


def _sums_size(k: int) -> int:
    """Numbers of a loss, its gradient and its Hessian, or the diagonal of that for many variables."""
    return 1 + k + (k * k if k <= FULL_HESSIAN else k)


def _project_qp(g: np.ndarray, h: np.ndarray, w: np.ndarray, full: bool, iters: int = 200) -> np.ndarray:
    """Minimize g'd + d'Hd/2 subject to 0 <= w + d <= 1 by projected gradient."""
    d = np.zeros_like(w)
    if full:
        lip = max(float(np.linalg.eigvalsh((h + h.T) / 2).max()), 1e-9)
    else:
        lip = max(float(h.max()), 1e-9)
    for _ in range(iters):
        gd = g + (h @ d if full else h * d)
        d = np.clip(w + d - gd / lip, 0.0, 1.0) - w
    return d


def _newton(w: np.ndarray, penalties: np.ndarray, iters: int):
    """Steps of the fit: yields weights, is sent their loss, gradient and Hessian in one vector, and
    returns the weights found."""
    k = len(w)
    full = k <= FULL_HESSIAN

    def read(vec, w):
        hess = vec[1 + k:].reshape(k, k) if full else vec[1 + k:]
        return vec[0] + float(penalties @ w), vec[1:1 + k] + penalties, hess

    loss, grad, hess = read((yield w), w)
    mu, damping = 1e-3, 0.0
    for _ in range(iters):
        steepest = np.abs(np.diag(hess)).max() if full else np.abs(hess).max()
        hh = hess + (mu * steepest + damping) * (np.eye(k) if full else 1.0)
        d = _project_qp(grad, hh, w, full)
        if np.abs(d).max() < 1e-5:
            break
        w_new = np.clip(w + d, 0.0, 1.0)
        l2, g2, h2 = read((yield w_new), w_new)
        if l2 <= loss:
            if loss - l2 < 1e-7 * max(1.0, abs(loss)):
                w, loss, grad, hess = w_new, l2, g2, h2
                break
            w, loss, grad, hess = w_new, l2, g2, h2
            mu = max(mu / 4, 1e-6)
            damping /= 8
        else:
            mu *= 8
            # where the classes are told apart perfectly, the loss is flat here and steep beyond
            damping = max(8 * damping, np.abs(grad).max())
    return np.where(w < 1e-3, 0.0, w)


def fit_weights(encoded: DataFrame, model: Classifier, penalties: np.ndarray, iters: int = 12,
                choices: list[np.ndarray] | None = None, w0: np.ndarray | None = None) -> list[np.ndarray]:
    """Fit variable weights in [0, 1] on a table of part indexes ``__p0..`` and class index
    ``__yi``, for each choice of variables (by place; one choice of all by default), starting
    from ``w0`` when given. One Spark pass makes a step of every fit."""
    if not model.variables:
        return [np.zeros(0)]
    tables = [model.log_cond(v) for v in model.variables]
    lprior = model.log_prior()
    start = np.full(len(tables), 0.5) if w0 is None else np.clip(np.asarray(w0, dtype=float), 0.0, 1.0)
    choices = [np.arange(len(tables))] if choices is None else choices
    ship_package(encoded.sparkSession)
    fits = [_newton(start[c], penalties[c], iters) for c in choices]
    asked = {t: next(fit) for t, fit in enumerate(fits)}
    found = {}
    while asked:
        fn = _pass_fn(tables, lprior, {t: (choices[t], w) for t, w in asked.items()})
        sums = {t: np.zeros(_sums_size(len(w))) for t, w in asked.items()}
        for t, i, v in encoded.mapInPandas(fn, "t int, i int, v double").groupBy("t", "i").agg(F.sum("v")).collect():
            sums[t][i] = v
        for t, vec in sums.items():
            try:
                asked[t] = fits[t].send(vec)
            except StopIteration as end:
                found[t] = end.value
                del asked[t]
    return [found[t] for t in range(len(choices))]


def encode(df: DataFrame, model: Classifier) -> DataFrame:
    """Rows of known classes as class index ``__yi`` and part indexes ``__p0..`` of the model's variables."""
    parts = model.part_columns()
    yi = F.lit(None).cast("int")
    for j, c in enumerate(model.classes):
        yi = F.when(F.coalesce(F.col(model.target).cast("string"), F.lit("")) == c, F.lit(j)).otherwise(yi)
    return df.select(yi.alias("__yi"), *[parts[v.name].cast("int").alias(f"__p{i}")
                                         for i, v in enumerate(model.variables)]).filter(F.col("__yi").isNotNull())


def train(df: DataFrame, target: str, partitions: dict[str, modl.Partition], classes: list[tuple[str, int]],
          names: dict[str, str] | None = None, penalty_scale: float = 1.0, iters: int = 12,
          persist_dir: str | None = None) -> Classifier:
    """Selective naive Bayes over prepared variables with level > 0."""
    names = names or {}
    cls = [c for c, _ in classes]
    counts = [n for _, n in classes]
    informative = [Variable(names.get(c, c), c, p, p.level) for c, p in partitions.items() if p.level > 0]
    informative.sort(key=lambda v: (-v.level, v.name))
    model = Classifier(target, cls, counts, list(informative), list(informative))
    if not informative or len(cls) < 2:
        model.variables = []
        return model
    encoded = encode(df, model)
    if persist_dir:
        encoded.write.mode("overwrite").parquet(persist_dir)
        encoded = df.sparkSession.read.parquet(persist_dir)
    else:
        encoded = encoded.cache()
    pen = np.array([max(prior_cost(v.partition) - _null_prior(model), 0.0) for v in model.variables]) * penalty_scale
    w, = fit_weights(encoded, model, pen, iters)
    for v, wk in zip(model.variables, w):
        v.weight = float(min(1.0, wk))
    if not persist_dir:
        encoded.unpersist()
    model.variables = [v for v in model.variables if v.weight > 0]
    for v in model.informative:
        if v not in model.variables:
            v.weight = 0.0
    return model


def _null_prior(model: Classifier) -> float:
    from ..functions.costs import LN2, log_binomial

    jn = len(model.classes)
    return LN2 + log_binomial(model.n + jn - 1, jn - 1)


def refit_subsets(encoded: DataFrame, model: Classifier, subsets: list[list[str]]) -> list[Classifier]:
    """Refit the weights for each subset of the informative variables of ``model``, all subsets at
    once, on the table written by ``train``; the partitions stay as fitted. Weights start from
    those of ``model``."""
    place = {v.name: i for i, v in enumerate(model.informative)}
    whole = Classifier(model.target, model.classes, model.class_counts, model.informative)
    pen = np.array([max(prior_cost(v.partition) - _null_prior(model), 0.0) for v in model.informative])
    choices = [np.array([place[name] for name in names]) for names in subsets]
    weights = fit_weights(encoded, whole, pen, choices=choices, w0=np.array([v.weight or 0.5 for v in model.informative]))
    out = []
    for chosen, w in zip(choices, weights):
        kept = [replace(model.informative[i], weight=float(wk)) for i, wk in zip(chosen, w)]
        out.append(Classifier(model.target, model.classes, model.class_counts, [v for v in kept if v.weight > 0], kept))
    return out


def scores_of_all(encoded: DataFrame, models: list[Classifier], label: str) -> DataFrame:
    """(model, __yi, score): the probability of class ``label`` that each of ``models`` gives to each
    row of ``encoded``, the table of their common informative variables, which the first model has all."""
    place = {v.name: i for i, v in enumerate(models[0].informative)}
    c = models[0].classes.index(label)
    terms = [(m.log_prior(), [(place[v.name], m.log_cond(v) * v.weight) for v in m.variables]) for m in models]
    d = 0.5 / (len(models[0].classes) * (models[0].n + 1.0))

    def fn(batches):
        for pdf in batches:
            parts = {i: pdf[f"__p{i}"].to_numpy() - 1 for i in place.values()}
            for number, (prior, tables) in enumerate(terms):
                s = np.tile(prior, (len(pdf), 1))
                for i, table in tables:
                    s += table[parts[i]]
                p = np.exp(s - s.max(axis=1, keepdims=True))
                p = (p[:, c] / p.sum(axis=1) + d) / (1 + p.shape[1] * d)
                yield pd.DataFrame({"model": number, "__yi": pdf["__yi"], "score": p})

    ship_package(encoded.sparkSession)
    return encoded.mapInPandas(fn, "model int, __yi int, score double")
