"""Learned decision lists over text statistics, applied as native column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import SPACES, saved, word_array

#: Words of the windows in which repetition within a text is counted.
WINDOW = 8
#: What ``text_statistics`` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Ratios that the rules may test.
FEATURES = ("n_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share",
            "distinct_share")
#: Labelled rows that rules are learned from at most; they are chosen by a hash of the key.
MAX_LABELLED = 200_000
#: Thresholds tried per feature.
CUTS = 48


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts of COUNTS and the ratios of FEATURES for its whole texts.

    ``word_chars``: code points in words. ``n_symbols``: characters of ``#*$%&|<>``.
    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``: words
    in windows of 8 words that occur twice or more in the text, first occurrences included.
    Null and empty texts have 0 everywhere. Columns of ``df`` with these names are replaced.
    """
    df = df.drop(*COUNTS, *[f for f in FEATURES if f not in COUNTS])
    base = df.columns
    t = F.coalesce(F.col(text), F.lit(""))

    def removed(chars: str) -> Column:
        return F.length(t) - F.length(F.translate(t, chars, ""))

    lines = F.filter(F.split(t, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    out = df.withColumns({"_w": F.transform(word_array(t), lambda w: F.xxhash64(w)), "_lines": lines})
    # hashes of 2, then 4, then 8 consecutive words
    runs, length = F.col("_w"), 1
    while length < WINDOW:
        out = out.withColumn(f"_w{2 * length}", _joined(runs, length))
        length *= 2
        runs = F.col(f"_w{length}")
    out = out.withColumns({
        "n_words": F.size("_w").cast("long"),
        "word_chars": (F.length(t) - removed(SPACES)).cast("long"),
        "n_symbols": removed("#*$%&|<>").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0)
                           .otherwise(_covered(runs)).cast("long"),
        "_upper": removed("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "_digits": removed("0123456789"),
        "_n_lines": F.size("_lines"),
        "_distinct": F.size(F.array_distinct("_w")),
    })
    share = {
        "mean_word": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
        "dup_line_share": ("n_dup_lines", "_n_lines"), "repeat_share": ("n_repeat_words", "n_words"),
        "upper_share": ("_upper", "word_chars"), "digit_share": ("_digits", "word_chars"),
        "distinct_share": ("_distinct", "n_words"),
    }
    ratios = [F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(f) for f, (a, b) in share.items()]
    return out.select(*base, *COUNTS, *ratios)


def _joined(runs: Column, length: int) -> Column:
    """Hashes of runs of twice the length, from those of ``length`` words."""
    n = F.size(runs) - length
    return F.when(n > 0, F.zip_with(F.slice(runs, 1, F.greatest(n, F.lit(0))),
                                    F.slice(runs, length + 1, F.greatest(n, F.lit(0))),
                                    lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))


def _covered(runs: Column) -> Column:
    """Number of words in windows that occur twice or more: sorted by hash, equal windows
    are neighbours; their places, sorted, add 8 words each or the distance to the next."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rest = F.slice(placed, 2, F.greatest(F.size(runs) - 1, F.lit(0)))
    none = F.array().cast("array<int>")
    pairs = F.zip_with(placed, rest, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(none))
    places = F.sort_array(F.array_distinct(F.flatten(pairs)))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at"))
    return F.aggregate(places, start, lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW), i - s["at"])).alias("n"), i.alias("at")), lambda s: s["n"])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def learn_rules(rows: DataFrame, label: str, key: str, features: tuple[str, ...] = FEATURES, max_rules: int = 12,
                min_precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules that find the rows whose ``label`` is 1, by sequential covering.

    A rule starts empty. Each step adds the threshold test that gains most information
    over the rows that it still covers, until it covers no row with label 0 or no test
    gains. The rule is then cut back to the beginning that does best on rows kept apart
    (a third, by a hash of ``key``). It joins the list if its precision there reaches
    ``min_precision``; the rows it covers are set aside, and the next rule is learned from
    the rest. Thresholds are quantiles of each feature, so each step is one aggregation to
    a bounded number of counts. Null labels are left out; without both labels there are
    no rules.
    """
    part = F.pmod(F.xxhash64(F.lit("prune"), F.col(key)), F.lit(3)) == 0
    rows = rows.filter(F.col(label).isNotNull()).select(
        *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias("_y"), part.alias("_kept"))
    rows = saved(rows, "rule-rows")
    quantiles = rows.agg(*[F.percentile_approx(f, [i / CUTS for i in range(CUTS)], 10000).alias(f) for f in features])
    cuts = {f: sorted(set(q or [])) for f, q in quantiles.first().asDict().items()}
    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        rule = _grown(rows.filter(left & ~F.col("_kept")), cuts)
        rule = _pruned(rows.filter(left & F.col("_kept")), rule, min_precision)
        if not rule:
            break
        rules.append(rule)
        left = left & ~rule_column(rule)
    return rules


def _below(feature: str, cuts: list[float]) -> Column:
    """How many of the thresholds lie below the feature's value."""
    return F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda c: c < F.col(feature)))


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    rule: list[Condition] = []
    while True:
        covered = rows.filter(rule_column(tuple(rule)))
        tests = [Condition(f, above, c) for f, cs in cuts.items() for c in cs for above in (True, False)]
        # per feature, counts of both labels between neighbouring thresholds
        bins = F.explode(F.array(*[
            F.struct(F.lit(f).alias("f"), _below(f, cs).alias("b")) for f, cs in cuts.items() if cs])).alias("x")
        counts: dict[str, dict[int, tuple[int, int]]] = {}
        for r in covered.select(bins, "_y").groupBy("x.f", "x.b").agg(
                F.sum("_y").alias("p"), F.sum(1 - F.col("_y")).alias("n")).collect():
            counts.setdefault(r["f"], {})[r["b"]] = (r["p"], r["n"])
        if not counts:
            return tuple(rule)
        some = next(iter(counts.values()))
        p0, n0 = (sum(v[i] for v in some.values()) for i in (0, 1))
        if p0 == 0 or n0 == 0:
            return tuple(rule) if p0 else ()

        def gain(t: Condition) -> float:
            at = cuts[t.feature].index(t.threshold)
            side = [v for b, v in counts[t.feature].items() if (b > at) == t.above]
            p, n = sum(v[0] for v in side), sum(v[1] for v in side)
            return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0

        best = max(tests, key=gain)
        if gain(best) <= 1e-9:
            return tuple(rule)
        rule.append(best)


def _pruned(rows: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """The beginning of ``rule`` with the most covered rows of label 1 less those of label 0,
    among those precise enough; none if there is none."""
    if not rule:
        return ()
    sums = []
    for k in range(1, len(rule) + 1):
        hit = rule_column(rule[:k])
        sums += [F.sum(F.when(hit, F.col("_y"))).alias(f"p{k}"), F.sum(F.when(hit, 1 - F.col("_y"))).alias(f"n{k}")]
    r = rows.agg(*sums).first()
    found = [(r[f"p{k}"] - r[f"n{k}"], -k) for k in range(1, len(rule) + 1)
             if r[f"p{k}"] and r[f"p{k}"] >= min_precision * (r[f"p{k}"] + r[f"n{k}"])]
    return rule[:-max(found)[1]] if found else ()


def verdict(rules: list[Rule]) -> Column:
    """True unless a rule covers the row; rules are tested in order."""
    out = F
    for rule in rules:
        out = out.when(rule_column(rule), F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def base_failed() -> Column:
    """Too short (under 20 words), or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge_quality(stats: DataFrame, labels: DataFrame, key: str = "doc_id",
                  max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``stats`` (see ``text_statistics``; stored, as it is read several times) with
    ``base_failed`` and ``kept``, the verdict of rules learned from ``labels``.

    ``labels`` has the key and ``quality`` (0: to be rejected). At most about
    ``max_labelled`` labelled rows, by a hash of the key, teach the rules. Rows with a null
    or repeated key are judged like all others.
    """
    labels = labels.select(key, (1 - F.col("quality")).alias("_bad")).filter(F.col("_bad").isNotNull())
    share = min(1.0, max_labelled / max(1, labels.count()))
    labels = labels.filter(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000)
    labelled = stats.drop("_bad").join(labels, key).filter(~base_failed())
    rules = learn_rules(labelled, "_bad", key)
    return stats.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether it passes the base limits and the learned rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stats = saved(text_statistics(docs).drop("text"), "text-statistics")
    judged = judge_quality(stats, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
