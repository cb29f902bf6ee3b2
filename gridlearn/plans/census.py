"""Jobs on the census table: profiles, unsupervised partitions, derivation rules,
recodings, a naive Bayes scorer of income_class and its evaluation, and regression
metrics of a simple age predictor."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.costs import LN2, log_binomial, log_factorial, log_factorial_col
from ..functions.rules import cat
from ..operators import evaluate as ev
from ..operators import partition as part
from ..operators import ranks
from ..operators.bayes import Classifier, Variable
from ..operators.modl import Partition
from ..operators.sampling import stratified_split
from ..operators.unpivot import categorical_long, numeric_long
from ..session import read_table

NUMERICAL = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race",
               "sex", "native_country"]
TARGET = "income_class"


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


# --------------------------------------------------------------------------- profiles
def profile_numerical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct values, extremes, mean, population deviation and missing count per
    numerical column (all columns in one job)."""
    long_ = numeric_long(census(spark, data_dir), NUMERICAL)
    stats = long_.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"),
        F.count_if(F.col("value").isNull()).alias("missing"))
    distinct = long_.filter(F.col("value").isNotNull()).select("variable", "value").distinct() \
        .groupBy("variable").agg(F.count(F.lit(1)).alias("values"))
    return stats.join(distinct, "variable", "left").select(
        "variable", "rows", F.coalesce("values", F.lit(0)).alias("values"), "min", "max", "mean",
        "stddev", "missing")


PROFILE_NUMERICAL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' variable, count(*) rows, count(DISTINCT {c}) \"values\", min({c}) min, max({c}) max, "
    f"avg({c}) mean, stddev_pop({c}) stddev, count(*) - count({c}) missing FROM census"
    for c in NUMERICAL)


def profile_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, mode (ties to the smallest) and its frequency per categorical column."""
    long_ = categorical_long(census(spark, data_dir), CATEGORICAL + [TARGET])
    counted = long_.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("variable").agg(
        F.count(F.lit(1)).alias("values"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("m"),
    ).select("variable", "values", F.col("m.v").alias("mode"), (-F.col("m.neg")).alias("mode_frequency"))


PROFILE_CATEGORICAL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' variable, count(*) \"values\", arg_min(v, (-n, v)) mode, max(n) mode_frequency "
    f"FROM (SELECT coalesce({c}, '') v, count(*) n FROM census GROUP BY 1)"
    for c in CATEGORICAL + [TARGET])


# --------------------------------------------------------------------------- unsupervised
def discretize_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width right-closed intervals of age, hours_per_week and capital_gain."""
    long_ = numeric_long(census(spark, data_dir), ["age", "hours_per_week", "capital_gain"])
    return part.equal_width(long_, 10)


def discretize_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most ten equal-frequency intervals of age, hours_per_week and fnlwgt."""
    long_ = numeric_long(census(spark, data_dir), ["age", "hours_per_week", "fnlwgt"])
    return part.equal_frequency(long_, 10)


def group_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values as singletons, the others in a default group (10 groups)."""
    long_ = categorical_long(census(spark, data_dir), CATEGORICAL)
    return part.basic_grouping(long_, 10)


GROUP_FREQUENT_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' variable, v value,
      CAST(CASE WHEN nv <= 10 THEN r WHEN r < 10 THEN r ELSE 10 END AS INTEGER) "group", n count
    FROM (SELECT v, n, row_number() OVER (ORDER BY n DESC, v) r, count(*) OVER () nv
          FROM (SELECT coalesce({c}, '') v, count(*) n FROM census GROUP BY 1))"""
    for c in CATEGORICAL)


# --------------------------------------------------------------------------- rules
def age_band(age="age"):
    return rules.interval_index(F.col(age), [25, 35, 50, 65])


def edu_group(education="education"):
    e = F.col(education)
    return (F.when(e.isin("Bachelors", "Masters", "Doctorate"), 1)
            .when(e.isin("HS-grad", "Some-college", "Assoc"), 2).otherwise(3))


def census_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived columns from comparison, logic, conditional, switch, interval, group, cast and
    string rules."""
    df = census(spark, data_dir)
    band = age_band()
    gain, loss = F.col("capital_gain"), F.col("capital_loss")
    either = rules.logic_or(rules.num_gt(gain, F.lit(0.0)), rules.num_gt(loss, F.lit(0.0)))
    return df.select(
        "record_id",
        rules.num_ge("age", 40.0).alias("age_ge_40"),
        band.alias("age_band"),
        rules.switch(band, None, ["young", "adult", "mid", "senior", "old"]).alias("band_name"),
        edu_group().cast("int").alias("edu_group"),
        rules.cat_eq("marital_status", "Married").alias("married"),
        rules.if_then(either, gain - loss, F.lit(0.0)).alias("net_capital"),
        F.concat(F.lower(rules.cat("sex")), F.lit(":"), rules.as_categorical("education_num")).alias("tag"),
    )


CENSUS_RULE_COLUMNS_SQL = """
SELECT record_id,
  CASE WHEN age >= 40 THEN 1 ELSE 0 END age_ge_40,
  1 + (CASE WHEN age > 25 THEN 1 ELSE 0 END) + (CASE WHEN age > 35 THEN 1 ELSE 0 END)
    + (CASE WHEN age > 50 THEN 1 ELSE 0 END) + (CASE WHEN age > 65 THEN 1 ELSE 0 END) age_band,
  ['young','adult','mid','senior','old'][1 + (CASE WHEN age > 25 THEN 1 ELSE 0 END) + (CASE WHEN age > 35 THEN 1 ELSE 0 END)
    + (CASE WHEN age > 50 THEN 1 ELSE 0 END) + (CASE WHEN age > 65 THEN 1 ELSE 0 END)] band_name,
  CASE WHEN education IN ('Bachelors','Masters','Doctorate') THEN 1
       WHEN education IN ('HS-grad','Some-college','Assoc') THEN 2 ELSE 3 END edu_group,
  CASE WHEN marital_status = 'Married' THEN 1 ELSE 0 END married,
  CASE WHEN coalesce(capital_gain > 0, false) OR coalesce(capital_loss > 0, false)
       THEN capital_gain - capital_loss ELSE 0.0 END net_capital,
  lower(coalesce(sex, '')) || ':' || coalesce(CASE WHEN education_num = floor(education_num)
       THEN CAST(CAST(education_num AS BIGINT) AS VARCHAR) ELSE CAST(education_num AS VARCHAR) END, '') tag
FROM census
"""


def census_data_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band by income_class grid with cell counts (first dimension fastest)."""
    df = census(spark, data_dir)
    y = F.col(TARGET)
    c = F.when(y == "less", 1).when(y == "more", 2).otherwise(3)
    a = age_band()
    return df.groupBy(a.alias("a"), c.alias("c")).agg(F.count(F.lit(1)).alias("count")).select(
        (F.col("a") + 5 * (F.col("c") - 1)).cast("int").alias("cell"), F.col("a").cast("int").alias("a"),
        F.col("c").cast("int").alias("c"), "count")


CENSUS_DATA_GRID_SQL = """
SELECT CAST(a + 5 * (c - 1) AS INTEGER) cell, CAST(a AS INTEGER) a, CAST(c AS INTEGER) c, count(*) count FROM (
  SELECT 1 + (CASE WHEN age > 25 THEN 1 ELSE 0 END) + (CASE WHEN age > 35 THEN 1 ELSE 0 END)
    + (CASE WHEN age > 50 THEN 1 ELSE 0 END) + (CASE WHEN age > 65 THEN 1 ELSE 0 END) a,
    CASE WHEN income_class = 'less' THEN 1 WHEN income_class = 'more' THEN 2 ELSE 3 END c FROM census)
GROUP BY a, c
"""


def variable_data_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data cost of each categorical column with one part per value, and the null-model
    costs, from (variable, value, class) counts computed in one job."""
    df = census(spark, data_dir)
    long_ = categorical_long(df.withColumn("__y", cat(TARGET)), CATEGORICAL, ["__y"])
    cells = long_.groupBy("variable", "value", "__y").agg(F.count(F.lit(1)).alias("n"))
    per_value = cells.groupBy("variable", "value").agg(
        F.sum("n").alias("ni"), F.sum(log_factorial_col(F.col("n"))).alias("lcells"))
    per_var = per_value.groupBy("variable").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum(log_factorial_col(F.col("ni")) - F.col("lcells")).alias("data_cost"))
    classes = df.groupBy(cat(TARGET).alias("c")).count().collect()  # one row per class
    nj = np.array([r["count"] for r in classes], dtype=float)
    n, j = float(nj.sum()), len(nj)
    null_data = float(log_factorial(n) - np.sum(log_factorial(nj)))
    null_prep = float(log_binomial(n + j - 1, j - 1))
    return per_var.select("variable", "parts", "data_cost", F.lit(null_data).alias("null_data_cost"),
                          F.lit(null_prep).alias("null_preparation_cost"),
                          F.lit(LN2).alias("null_construction_cost"))


# --------------------------------------------------------------------------- recodings
def recode_center_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center-reduction and 0-1 normalization with constants fitted on all rows."""
    df = census(spark, data_dir)
    s = df.agg(*[f(c).alias(f"{n}_{c}") for c in ("age", "hours_per_week")
                 for n, f in (("m", F.avg), ("s", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).first()

    def center(c):
        sd = s[f"s_{c}"]
        return (F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(sd) if sd else F.lit(None).cast("double")

    def minmax(c):
        rng = (s[f"hi_{c}"] - s[f"lo_{c}"]) if s[f"hi_{c}"] is not None else 0
        return (F.col(c) - F.lit(s[f"lo_{c}"])) / F.lit(float(rng)) if rng else F.lit(None).cast("double")

    return df.select("record_id", center("age").alias("age_center"), minmax("age").alias("age_minmax"),
                     center("hours_per_week").alias("hours_center"),
                     minmax("hours_per_week").alias("hours_minmax"))


RECODE_CENTER_MIN_MAX_SQL = """
SELECT record_id,
  (age - (SELECT avg(age) FROM census)) / nullif((SELECT stddev_pop(age) FROM census), 0) age_center,
  (age - (SELECT min(age) FROM census)) / nullif((SELECT max(age) - min(age) FROM census), 0) age_minmax,
  (hours_per_week - (SELECT avg(hours_per_week) FROM census)) / nullif((SELECT stddev_pop(hours_per_week) FROM census), 0) hours_center,
  (hours_per_week - (SELECT min(hours_per_week) FROM census)) / nullif((SELECT max(hours_per_week) - min(hours_per_week) FROM census), 0) hours_minmax
FROM census
"""


def recode_rank_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean normalized rank of hours_per_week and fnlwgt: a join of each row with the
    value-rank table of its column."""
    df = census(spark, data_dir)
    out = df.select("record_id", "hours_per_week", "fnlwgt")
    for c, name in (("hours_per_week", "hours_rank"), ("fnlwgt", "fnlwgt_rank")):
        r = ranks.value_ranks(df, c).select(F.col(c).alias(f"__{c}"), F.col("rank").alias(name))
        out = out.join(r, out[c] == r[f"__{c}"], "left").drop(f"__{c}")
    return out.select("record_id", "hours_rank", "fnlwgt_rank")


RECODE_RANK_NORMALIZATION_SQL = """
WITH h AS (SELECT hours_per_week v, (count(*) OVER (ORDER BY hours_per_week RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             - count(*) OVER (PARTITION BY hours_per_week) / 2.0) / count(*) OVER () r
           FROM census WHERE hours_per_week IS NOT NULL),
f AS (SELECT fnlwgt v, (count(*) OVER (ORDER BY fnlwgt RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             - count(*) OVER (PARTITION BY fnlwgt) / 2.0) / count(*) OVER () r
      FROM census WHERE fnlwgt IS NOT NULL)
SELECT record_id, (SELECT any_value(r) FROM h WHERE h.v = c.hours_per_week) hours_rank,
       (SELECT any_value(r) FROM f WHERE f.v = c.fnlwgt) fnlwgt_rank
FROM census c
"""


def recode_pair_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell of the age-band x education-group grid of each row."""
    df = census(spark, data_dir)
    cell = (age_band() + 5 * (edu_group() - 1)).cast("int")
    return df.select("record_id", cell.alias("cell"), F.concat(F.lit("I"), cell.cast("string")).alias("cell_id"))


RECODE_PAIR_CELLS_SQL = """
SELECT record_id, CAST(a + 5 * (e - 1) AS INTEGER) cell, 'I' || CAST(a + 5 * (e - 1) AS VARCHAR) cell_id FROM (
  SELECT record_id, 1 + (CASE WHEN age > 25 THEN 1 ELSE 0 END) + (CASE WHEN age > 35 THEN 1 ELSE 0 END)
    + (CASE WHEN age > 50 THEN 1 ELSE 0 END) + (CASE WHEN age > 65 THEN 1 ELSE 0 END) a,
    CASE WHEN education IN ('Bachelors','Masters','Doctorate') THEN 1
         WHEN education IN ('HS-grad','Some-college','Assoc') THEN 2 ELSE 3 END e FROM census)
"""


def _conditional_log_tables(df: DataFrame, column: str, classes: list[str]):
    """Value -> [-ln P(value | class)] for each listed class, with e = 1 / (N + 1)."""
    cells = df.groupBy(cat(column).alias("v"), cat(TARGET).alias("y")).count().collect()  # values x classes
    n = sum(r["count"] for r in cells)
    nj = {}
    for r in cells:
        nj[r["y"]] = nj.get(r["y"], 0) + r["count"]
    values = sorted({r["v"] for r in cells})
    nij = {(r["v"], r["y"]): r["count"] for r in cells}
    e = 1.0 / (n + 1.0)
    i = len(values)
    return {v: [-math.log((nij.get((v, c), 0) + e) / (nj.get(c, 0) + i * e)) for c in classes] for v in values}


def recode_conditional_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """-ln P(workclass value | class) for classes 'more' and 'less'."""
    df = census(spark, data_dir)
    table = _conditional_log_tables(df, "workclass", ["more", "less"])
    m_more = F.create_map(*[x for v, t in table.items() for x in (F.lit(v), F.lit(t[0]))])
    m_less = F.create_map(*[x for v, t in table.items() for x in (F.lit(v), F.lit(t[1]))])
    w = cat("workclass")
    return df.select("record_id", F.element_at(m_more, w).alias("info_more"),
                     F.element_at(m_less, w).alias("info_less"))


RECODE_CONDITIONAL_INFO_SQL = """
WITH c AS (SELECT coalesce(workclass, '') v, coalesce(income_class, '') y, count(*) n FROM census GROUP BY 1, 2),
t AS (SELECT count(*) n FROM census), I AS (SELECT count(DISTINCT coalesce(workclass, '')) i FROM census),
nj AS (SELECT coalesce(income_class, '') y, count(*) n FROM census GROUP BY 1),
vals AS (SELECT DISTINCT v FROM c),
p AS (SELECT vals.v, k.y, -ln((coalesce(c.n, 0) + 1.0 / (t.n + 1)) / (coalesce(nj.n, 0) + I.i * 1.0 / (t.n + 1))) info
      FROM vals CROSS JOIN (SELECT 'more' y UNION ALL SELECT 'less') k CROSS JOIN t CROSS JOIN I
      LEFT JOIN c ON c.v = vals.v AND c.y = k.y LEFT JOIN nj ON nj.y = k.y)
SELECT record_id, pm.info info_more, pl.info info_less FROM census
JOIN p pm ON pm.v = coalesce(workclass, '') AND pm.y = 'more'
JOIN p pl ON pl.v = coalesce(workclass, '') AND pl.y = 'less'
"""


def _fmt_bound(x: float) -> str:
    return str(int(x)) if x == int(x) and abs(x) < 1e15 else repr(float(x))


def recode_part_ids_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part identifiers, labels and 0-1 indicators of the equal-width age parts and the
    basic workclass groups (both fitted on all rows; model-sized tables on the driver)."""
    df = census(spark, data_dir)
    ew = part.equal_width(numeric_long(df, ["age"]), 10).collect()
    nonnull = sorted(r["part"] for r in ew if r["part"] > 0)
    # all bounds of the partition, from the non-empty parts' edges
    ext = df.agg(F.min("age").alias("a"), F.max("age").alias("z")).first()
    a, z = ext["a"], ext["z"]
    if a is None:
        bounds = []
    elif a == z:
        bounds = []
    else:
        bounds = [a + k * (z - a) / 10 for k in range(1, 10)]
    nparts = len(bounds) + 1
    labels = []
    for p in range(1, nparts + 1):
        lo = "-inf" if p == 1 else _fmt_bound(bounds[p - 2])
        if p == nparts:
            labels.append(f"]{lo};+inf[")
        else:
            labels.append(f"]{lo};{_fmt_bound(bounds[p - 1])}]")
    age = F.col("age")
    pidx = F.when(age.isNull(), F.lit(0)).otherwise(
        1 + F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>"), lambda t: age > t)))
    label_arr = F.array(*[F.lit(x) for x in labels])
    groups = part.basic_grouping(categorical_long(df, ["workclass"]), 10).collect()
    gmap = {r["value"]: r["group"] for r in groups}
    by_group: dict[int, list[tuple[int, str]]] = {}
    for r in groups:
        by_group.setdefault(r["group"], []).append((-r["count"], r["value"]))
    glabel = {}
    for g, vals in by_group.items():
        vals.sort()
        shown = [v for _, v in vals[:3]]
        glabel[g] = "{" + ", ".join(shown) + (", ...}" if len(vals) > 3 else "}")
    w = cat("workclass")
    gid = rules.group_index(w, gmap, 10)
    gl = F.create_map(*[x for g, lab in glabel.items() for x in (F.lit(g), F.lit(lab))])
    dummies = F.transform(F.array(*[F.lit(p) for p in nonnull]).cast("array<int>"),
                          lambda p: (p == pidx).cast("int")) if nonnull else F.array().cast("array<int>")
    return df.select(
        "record_id",
        F.concat(F.lit("I"), pidx.cast("string")).alias("age_id"),
        F.when(age.isNull(), F.lit("Missing")).otherwise(F.element_at(label_arr, pidx)).alias("age_label"),
        F.concat(F.lit("I"), gid.cast("string")).alias("workclass_id"),
        F.element_at(gl, gid).alias("workclass_label"),
        dummies.alias("age_dummies"),
    )


# --------------------------------------------------------------------------- naive Bayes
NB_INPUTS = ["workclass", "education", "marital_status", "sex"]


def fit_value_naive_bayes(df: DataFrame, inputs: list[str], target: str) -> Classifier:
    """Unweighted naive Bayes with each value its own part; counts from one job."""
    long_ = categorical_long(df.withColumn("__y", cat(target)), inputs, ["__y"])
    cells = long_.groupBy("variable", "value", "__y").count().collect()  # values x classes: model-sized
    cls_rows = df.groupBy(cat(target).alias("c")).count().collect()
    classes = sorted(((r["c"], r["count"]) for r in cls_rows), key=lambda t: (-t[1], t[0]))
    names = [c for c, _ in classes]
    variables = []
    for v in inputs:
        vals = sorted({r["value"] for r in cells if r["variable"] == v})
        index = {x: i for i, x in enumerate(vals)}
        counts = [[0] * len(names) for _ in vals]
        for r in cells:
            if r["variable"] == v:
                counts[index[r["value"]]][names.index(r["__y"])] += r["count"]
        p = Partition("categorical", 0.0, 0.0, 0.0, groups={x: i + 1 for i, x in enumerate(vals)},
                      default_part=1, counts=counts, labels=["{" + x + "}" for x in vals])
        variables.append(Variable(v, v, p, 0.0, 1.0))
    return Classifier(target, names, [n for _, n in classes], variables, list(variables))


def _census_nb(spark, data_dir):
    df = census(spark, data_dir)
    model = fit_value_naive_bayes(df, NB_INPUTS, TARGET)
    return df, model


def nb_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    df, model = _census_nb(spark, data_dir)
    scored = model.score(df)
    for c in ("more", "less"):
        if c not in model.classes:
            scored = scored.withColumn(f"prob_{c}", F.lit(0.0))
    return scored


def naive_bayes_census_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes posterior of income_class from four categorical columns."""
    return nb_scored(spark, data_dir).select("record_id", "prob_more", "prob_less", "predicted")


def eval_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted AUC and compression of the naive Bayes scores."""
    scored = nb_scored(spark, data_dir)
    m = ev.classification_metrics(scored, TARGET, "predicted", ["more", "less"],
                                  {"more": "prob_more", "less": "prob_less"})
    return ev.metrics_frame(spark, m)


def eval_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = nb_scored(spark, data_dir).withColumn("__t", cat(TARGET))
    return ev.confusion(scored, "__t", "predicted")


def eval_lift_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gain curves of classes 'more' and 'less' at 1001 points."""
    scored = nb_scored(spark, data_dir).cache()
    out = None
    for c in ("more", "less"):
        g = ev.gain_curve(spark, scored, f"prob_{c}", F.col(TARGET) == c).select(
            F.lit(c).alias("class"), "point", "x", "gain", "optimal", "random")
        out = g if out is None else out.unionByName(g)
    return out


def eval_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of class 'more' at thresholds 0.1..0.9."""
    scored = nb_scored(spark, data_dir)
    pos = F.col(TARGET) == "more"
    pos = F.coalesce(pos, F.lit(False))
    aggs = []
    for k in range(1, 10):
        t = k / 10
        pred = F.col("prob_more") >= t
        aggs += [F.count_if(pred & pos).alias(f"tp{k}"), F.count_if(pred & ~pos).alias(f"fp{k}"),
                 F.count_if(~pred & pos).alias(f"fn{k}")]
    r = scored.agg(*aggs).first()
    rows = []
    for k in range(1, 10):
        tp, fp, fn = r[f"tp{k}"], r[f"fp{k}"], r[f"fn{k}"]
        rows.append((k / 10, tp, fp, fn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None))
    return spark.createDataFrame(rows, "threshold double, tp long, fp long, fn long, precision double, recall double")


def baseline_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority churn class with its share, and the mean census age."""
    accounts = read_table(spark, data_dir, "accounts")
    counts = accounts.groupBy(cat("churn").alias("c")).count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("c").alias("c"))).alias("m"),
                      F.sum("count").alias("t"))
    churn = best.select(F.lit("churn").alias("target"), F.col("m.c").alias("predicted_class"),
                        (-F.col("m.neg") / F.col("t")).alias("probability"),
                        F.lit(None).cast("double").alias("predicted_mean"))
    age = census(spark, data_dir).agg(F.avg("age").alias("m")).select(
        F.lit("age").alias("target"), F.lit(None).cast("string").alias("predicted_class"),
        F.lit(None).cast("double").alias("probability"), F.col("m").alias("predicted_mean"))
    return churn.unionByName(age)


BASELINE_PREDICTOR_SQL = """
SELECT 'churn' target, arg_min(c, (-n, c)) predicted_class, max(n) / sum(n) probability, CAST(NULL AS DOUBLE) predicted_mean
FROM (SELECT coalesce(churn, '') c, count(*) n FROM accounts GROUP BY 1)
UNION ALL SELECT 'age', NULL, NULL, avg(age) FROM census
"""


def split_stratified_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """25% test per income_class, ordered by key hash within the class."""
    df = census(spark, data_dir)
    out = stratified_split(df.select("record_id", TARGET), "record_id", TARGET, 0.25, 3)
    return out.select("record_id", cat(TARGET).alias("income_class"), "split")


SPLIT_STRATIFIED_CENSUS_SQL = """
WITH u AS (SELECT record_id, coalesce(income_class, '') income_class,
   CAST(('0x' || substr(md5(CAST(record_id AS VARCHAR) || ':3'), 1, 13))::UBIGINT AS DOUBLE) / 4503599627370496.0 u
   FROM census),
r AS (SELECT *, row_number() OVER (PARTITION BY income_class ORDER BY u, record_id) pos,
             count(*) OVER (PARTITION BY income_class) n FROM u)
SELECT record_id, income_class, CASE WHEN pos <= floor(0.25 * n + 0.5) THEN 'test' ELSE 'train' END split FROM r
"""


# --------------------------------------------------------------------------- regression metrics
def education_mean_predictions(df: DataFrame) -> DataFrame:
    """Rows with non-null age and the mean age of their education value."""
    rows = df.filter(F.col("age").isNotNull()).withColumn("__e", cat("education"))
    means = rows.groupBy("__e").agg(F.avg("age").alias("prediction"))
    return rows.join(means, "__e")


def eval_regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = education_mean_predictions(census(spark, data_dir))
    return ev.metrics_frame(spark, ev.regression_errors(scored, "age", "prediction"))


EVAL_REGRESSION_ERRORS_SQL = """
WITH r AS (SELECT age, avg(age) OVER (PARTITION BY coalesce(education, '')) p FROM census WHERE age IS NOT NULL)
SELECT 'rmse' metric, sqrt(avg((p - age) ^ 2)) value FROM r
UNION ALL SELECT 'mae', avg(abs(p - age)) FROM r
UNION ALL SELECT 'r2', 1 - sum((p - age) ^ 2) / sum((age - (SELECT avg(age) FROM r)) ^ 2) FROM r
"""


def eval_rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank RMSE and MAE: ranks of truth and prediction in the age distribution."""
    df = census(spark, data_dir)
    scored = education_mean_predictions(df)
    rk = ranks.value_ranks(df, "age")  # one row per distinct age
    bounds = ranks.sketch_bounds(rk, "age")
    # rank of an arbitrary value v: (count < v + count == v / 2) / N, from the rank table
    cum = rk.select(F.col("age").alias("v"), "below", "ties", "n")
    preds = scored.select(F.col("prediction").alias("v")).distinct()
    # a prediction value's rank: rows with smaller age = below of the first age >= v
    pv = preds.join(cum, "v", "left").select("v", F.col("below").alias("b_eq"), F.col("ties").alias("t_eq"))
    smaller = ranks.cumulative(
        cum.select("v", F.col("ties").alias("w")).unionByName(
            preds.join(cum.select("v"), "v", "left_anti").select("v", F.lit(0).cast("long").alias("w"))),
        "v", ["w"], bounds=bounds)
    pr = smaller.join(pv, "v").select(
        "v", ((F.col("below_w") + F.coalesce(F.col("t_eq"), F.lit(0)) / 2.0) / F.col("total_w")).alias("r_pred"))
    j = scored.join(rk.select("age", F.col("rank").alias("r_true")), "age").join(
        pr.withColumnRenamed("v", "prediction"), "prediction")
    d = F.col("r_pred") - F.col("r_true")
    r = j.agg(F.sqrt(F.avg(d * d)).alias("rank_rmse"), F.avg(F.abs(d)).alias("rank_mae")).first()
    return ev.metrics_frame(spark, {"rank_rmse": r["rank_rmse"], "rank_mae": r["rank_mae"]})


def eval_rec_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = education_mean_predictions(census(spark, data_dir))
    return ev.rec_curve(spark, scored, "age", "prediction", 1000)


EVAL_REC_CURVE_SQL = """
WITH r AS (SELECT abs(avg(age) OVER (PARTITION BY coalesce(education, '')) - age) e FROM census WHERE age IS NOT NULL),
m AS (SELECT max(e) M, count(*) N FROM r), p AS (SELECT range point FROM range(0, 1001))
SELECT CAST(point AS INTEGER) point, point * M / 1000.0 tolerance,
  CASE WHEN M = 0 THEN 1.0 ELSE (SELECT count(*) FROM r WHERE r.e <= point * M / 1000.0) / N END share
FROM p, m
"""


# --------------------------------------------------------------------------- sparse signals
def parse_sparse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long (signal_id, idx, value) rows of the well-formed feature blocks; malformed
    blocks are written to a quarantine table with their signal_id."""
    from ..session import new_work_dir
    from ..sources.sparse import parse_blocks

    signals = read_table(spark, data_dir, "signals")
    entries, quarantine = parse_blocks(signals, "signal_id", "features")
    quarantine.write.mode("overwrite").parquet(new_work_dir(spark, "signals-quarantine"))
    return entries


def write_sparse_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized blocks of the well-formed rows, written as a tab-separated file."""
    import os

    from ..session import new_work_dir
    from ..sources.sparse import format_block, well_formed

    signals = read_table(spark, data_dir, "signals")
    out = signals.filter(well_formed(F.col("features"))).select(
        "signal_id", format_block(F.col("features")).alias("block"), "label")
    path = os.path.join(new_work_dir(spark, "signals-sparse"), "signals.tsv")
    out.write.mode("overwrite").option("sep", "\t").option("header", True).csv(path)
    return spark.read.schema("signal_id long, block string, label string").option("sep", "\t") \
        .option("header", True).csv(path).na.fill({"block": ""})


PARSE_SPARSE_SIGNALS_SQL = r"""
WITH b AS (SELECT signal_id, trim(features, ' ') t FROM signals),
e AS (SELECT signal_id, unnest(string_split_regex(t, ' +')) e,
             generate_subscripts(string_split_regex(t, ' +'), 1) pos
      FROM b WHERE t IS NOT NULL AND t <> ''),
bad AS (SELECT DISTINCT signal_id FROM e
        WHERE NOT regexp_matches(e, '^0*[1-9][0-9]*:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
SELECT signal_id, CAST(split_part(e, ':', 1) AS BIGINT) idx,
       arg_max(CAST(split_part(e, ':', 2) AS DOUBLE), pos) value
FROM e WHERE signal_id NOT IN (SELECT signal_id FROM bad) GROUP BY 1, 2
"""
