"""Streaming jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..streaming import jobs
from .census import NB_INPUTS, TARGET, census, fit_value_naive_bayes


def stream_calendar_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usages read as a stream, each row appended with its calendar features."""
    return jobs.stream_calendar_usages(spark, os.path.join(data_dir, "usages.parquet"))


def stream_score_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows scored as a stream by the naive Bayes fitted on the whole table."""
    model = fit_value_naive_bayes(census(spark, data_dir), NB_INPUTS, TARGET)
    return jobs.stream_scores(spark, os.path.join(data_dir, "census.parquet"), model, "record_id",
                              ["prob_more", "prob_less", "predicted"])


def upsert_account_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account usage counts maintained by merging usage batches into a keyed table."""
    return jobs.upsert_account_usage_counts(spark, os.path.join(data_dir, "usages.parquet"))
