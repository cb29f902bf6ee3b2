"""Find credentials in texts, with a random forest that removes false findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import saved, word_array

#: A finding has at least so many characters, a digit among them.
LEAST_CHARS = 12
#: Labelled findings that the forest is trained on at most, about.
MAX_LABELLED = 50_000
#: Entries of the dictionary: the most frequent sequences of three letters.
DICTIONARY = 3000

#: Words beside a finding, or in its path, that speak for or against a credential.
FOR = "(?i)key|token|secret|passw|pwd|auth|credential|bearer|api"
AGAINST = "(?i)commit|hash|sha|md5|digest|checksum|uuid|version|example|test|sample|fixture|order|phone|isbn"
FEATURES = ("n_chars", "transitions", "digit_share", "upper_share", "other_share", "distinct_share", "hex", "coverage",
            "near_for", "near_against", "assigned", "path_for", "path_against", "slashes", "at_sign")


def find_candidates(df: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of LEAST_CHARS characters or more that holds a digit and a letter:
    ``df``'s other columns, ``word`` (its place), ``finding`` (without quotes and punctuation
    around it), and the text ``before`` (two words) and ``after`` (one)."""
    others = [c for c in df.columns if c not in (text, "word", "finding", "before", "after", "_w", "_f")]
    words = df.select(*others, word_array(F.col(text)).alias("_w"))
    long = F.filter(F.transform("_w", lambda w, i: F.when(
        (F.length(w) >= LEAST_CHARS) & w.rlike("[0-9]") & w.rlike("[A-Za-z]"), i)), lambda i: i.isNotNull())

    def at(i: Column) -> Column:
        return F.coalesce(F.get(F.col("_w"), i), F.lit(""))

    found = F.transform(long, lambda i: F.struct(
        i.alias("word"), F.regexp_replace(at(i), "^[^A-Za-z0-9+/_=-]+|[^A-Za-z0-9+/_=-]+$", "").alias("finding"),
        F.concat_ws(" ", at(i - 2), at(i - 1)).alias("before"), at(i + 1).alias("after")))
    found = words.select(*others, F.explode(found).alias("_f")).select(*others, "_f.*")
    return found.filter(F.length("finding") >= LEAST_CHARS)


def letter_dictionary(df: DataFrame, text: str = "text") -> DataFrame:
    """The DICTIONARY most frequent sequences (``part``) of three letters a-z in the words of
    all texts. Words are counted first, so each distinct word is taken apart once."""
    words = df.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit("[a-z]{3,}"), 0)).alias("w"))
    words = words.groupBy(F.substring("w", 1, 40).alias("w")).count()
    parts = words.select(F.explode(_parts(F.col("w"))).alias("part"), "count").groupBy("part").agg(F.sum("count").alias("n"))
    return parts.orderBy(F.desc("n"), "part").limit(DICTIONARY).select("part")


def _parts(word: Column) -> Column:
    n = F.length(word) - 2
    return F.transform(F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")),
                       lambda i: F.lower(F.substring(word, i, 3)))


def finding_features(df: DataFrame, dictionary: DataFrame, path: str) -> DataFrame:
    """``df`` (``finding``, ``before``, ``after`` and a ``path`` column) with FEATURES."""
    f, n = F.col("finding"), F.length("finding")
    # letters a, upper case A, digits 9, others as they are; then one character per run
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(f, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    # DICTIONARY entries at most
    known = F.lit([r["part"] for r in dictionary.select("part").collect()]).cast("array<string>")
    parts = F.array_distinct(_parts(f))
    place = F.coalesce(F.col(path).cast("string"), F.lit(""))

    def share(pattern: str) -> Column:
        return F.regexp_count(f, F.lit(pattern)) / n

    def flag(condition: Column) -> Column:
        return F.coalesce(condition.cast("double"), F.lit(0.0))

    return df.withColumns({
        "n_chars": n.cast("double"), "transitions": (F.length(kinds) - 1) / n, "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"), "other_share": share("[^A-Za-z0-9]"),
        "distinct_share": F.size(F.array_distinct(F.split(f, ""))) / n, "hex": flag(f.rlike("^[0-9a-fA-F]+$")),
        "coverage": F.size(F.array_intersect(parts, known))
                    / F.greatest(F.size(parts), F.lit(1)),
        "near_for": flag(F.col("before").rlike(FOR)), "near_against": flag(F.concat_ws(" ", "before", "after").rlike(AGAINST)),
        "assigned": flag(F.col("before").rlike("[=:]\\s*$")), "path_for": flag(place.rlike("(?i)env|conf|secret|\\.ya?ml")),
        "path_against": flag(place.rlike(AGAINST)), "slashes": share("/"), "at_sign": flag(f.contains("@")),
    })


def scan_secrets(df: DataFrame, labelled: DataFrame, path: str, text: str = "text") -> DataFrame:
    """The findings of ``find_candidates`` in ``df`` with ``probability`` and ``is_secret``.

    ``labelled`` has findings of the same form (``finding``, ``before``, ``after``, ``path``) and
    their ``label``: 1 for a credential, 0 for a false finding. A random forest learns from
    MAX_LABELLED of them at most, about, chosen by a hash. It sees a finding's length, how
    often it changes between kinds of characters, how much of it is made of frequent letter
    sequences of the corpus, the words beside it and its path.

    Texts without findings give no row; null fields count as empty; repeated rows are judged
    each. Labels must be of both kinds.
    """
    dictionary = saved(letter_dictionary(df, text), "letter-sequences")
    labelled = labelled.filter("label is not null and finding is not null")
    use = min(1.0, MAX_LABELLED / max(1, labelled.count()))
    labelled = labelled.filter(F.pmod(F.xxhash64("finding", "before"), F.lit(1_000_000)) < use * 1_000_000)
    examples = finding_features(labelled, dictionary, "path").select(*FEATURES, F.col("label").cast("double").alias("label"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability",
                                    rawPredictionCol="_votes", predictionCol="_class", numTrees=24, maxDepth=6, seed=7)
    model = forest.fit(vector.transform(saved(examples, "labelled-findings")))
    found = find_candidates(df, text)
    judged = model.transform(vector.transform(finding_features(found, dictionary, path)))
    judged = judged.withColumn("probability", F.element_at(vector_to_array("_probability"), 2))
    return judged.select(*found.columns, "probability", (F.col("probability") >= 0.5).alias("is_secret"))
