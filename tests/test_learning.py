"""Regressor, trees and co-clustering reports on the census and usages tables."""

import os

import pytest
from pyspark.sql import functions as F

from gridlearn.operators.prepare import class_counts, supervised_partitions
from gridlearn.operators.sampling import in_sample
from gridlearn.plans import census_regression, coclusters

from .conftest import data_root


def test_regressor_beats_the_deviation_of_test_ages(spark):
    d = os.path.join(data_root(), "sf0.01")
    errs = {r["split"]: r for r in census_regression.train_age_regressor(spark, d).collect()}
    ages = spark.read.parquet(os.path.join(d, "census.parquet")).filter(F.col("age").isNotNull())
    sd = ages.filter(in_sample("record_id", 25.0, 1)).agg(F.stddev_pop("age")).first()[0]
    assert errs["test"]["rmse"] < sd
    for r in errs.values():
        assert r["rmse"] >= r["mae"] >= 0
    dist = census_regression.predict_age_distribution(spark, d)
    assert dist.filter((F.col("density") <= 0) | (F.col("stddev") < 0)).count() == 0


@pytest.mark.parametrize("job", [census_regression.predict_age_distribution, census_regression.train_age_regressor,
                                 census_regression.predict_age_rank])
def test_plans_of_age_predictions_write_each_partition_once(spark, job):
    plan = job(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert len(plan.toString()) < 200_000


def test_cluster_members_have_typicality_in_unit_range(spark):
    d = os.path.join(data_root(), "sf0.001")
    m = coclusters.cocluster_extract_members(spark, d)
    usages = spark.read.parquet(os.path.join(d, "usages.parquet"))
    assert m.count() == usages.select("account_id").distinct().count()
    assert m.filter((F.col("typicality") < 0) | (F.col("typicality") > 1)).count() == 0
    assigned = coclusters.assign_account_clusters(spark, d)
    assert assigned.count() == m.count()


def test_level_of_a_predictor_does_not_depend_on_its_number_of_values(spark):
    for values in (4000, 6000, 50_000):
        x = 2020 + F.pmod(F.xxhash64("id"), F.lit(values)) / values * 4
        df = spark.range(60_000).select(x.alias("year")).withColumn("y", (F.col("year") > 2021.7).cast("string"))
        part = supervised_partitions(df, "y", ["year"], [])["year"]
        assert part.level > 0.97 and len(part.counts) <= 3
