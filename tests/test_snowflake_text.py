"""Exports, letter tokens and sparse blocks on small examples."""

import os

from pyspark.sql import functions as F

from gridlearn.plans.snowflake import export_premium_snowflake
from gridlearn.plans.text import letter_tokens
from gridlearn.sources.sparse import parsed_entries


def test_export_counts_each_table_and_account_once(spark, sf001):
    got = export_premium_snowflake(spark, sf001).toPandas()
    assert not got.duplicated(["table", "account_id"]).any()
    read = {t: spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in got["table"].unique()}
    kept = read["accounts"].filter("segment = 'premium'").select("account_id")
    for name, table in read.items():
        assert got[got["table"] == name]["rows"].sum() == table.join(kept, "account_id", "left_semi").count()


def test_letter_tokens_map_letters_one_by_one(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İZMIR x1y",)], "t string")
    assert df.select(letter_tokens(F.col("t"))).first()[0] == ["οδοσ", "izmir", "x", "y"]


def test_last_value_of_a_repeated_index_stays(spark):
    df = spark.createDataFrame([("3:1 1:2 3:4  2:0",), ("",), (None,)], "b string")
    got = [[tuple(e) for e in r[0]] for r in df.select(parsed_entries(F.col("b"))).collect()]
    assert got == [[(1, 2.0), (2, 0.0), (3, 4.0)], [], []]
