"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and
read again before the next stage. All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlearn.llm.decontamination import find_leaks
from gridlearn.llm.frames import free_name, n_words, numbered, saved
from gridlearn.llm.mixing import cycled_weights, mix_sources
from gridlearn.llm.near_duplicates import near_duplicates
from gridlearn.llm.quality_rules import judge_quality, text_statistics
from gridlearn.llm.sharding import contiguous_shards
from gridlearn.session import read_table

SHARDS = 40
MAX_EPOCHS = 3.0


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base limits and the rules learned from the quality labels.

    Null, empty and short texts go; repeated rows are judged alike.
    """
    rows, row = numbered(docs)
    texts = rows.select(F.col(row).alias("row"), "doc_id", "text")
    stats = saved(text_statistics(texts).drop("text"), "document-statistics")
    bad = judge_quality(stats, read_table(spark, data_dir, "labels")).filter(~F.col("kept")).select(F.col("row").alias(row))
    return rows.join(bad, row, "left_anti").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, in the order in which they are stored.

    Of repeated rows one stays. Texts without words are no duplicates of each other and stay.
    """
    rows, row = numbered(docs)
    copies = near_duplicates(rows, key=row).filter(~F.col("kept")).select(row)
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    rows, row = numbered(docs)
    leaks = find_leaks(rows, read_table(spark, data_dir, "benchmark"), key=row).select(row).distinct()
    return rows.join(leaks, row, "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; a null source is one of its own."""
    mixed = mix_sources(docs, n_words(F.col("text")), cycled_weights(docs), MAX_EPOCHS, seed=17)
    time = free_name(docs, "_time")
    times = F.explode(F.sequence(F.lit(1), F.col("repetitions")))
    return mixed.filter("repetitions > 0").select(*docs.columns, times.alias(time)).drop(time)


def shard_by_size(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their ``size`` in bytes, ``shard`` and ``slot``."""
    return contiguous_shards(docs, SHARDS, F.coalesce(F.octet_length("text"), F.lit(0)))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("sharding", shard_by_size),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
