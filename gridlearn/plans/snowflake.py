"""Jobs on the snowflake as a whole: key checks, summaries, samples, splits, exports,
sorting and global value ranks of usages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ranks
from ..operators.sampling import fold_of, in_sample, occurrence_number, split_label
from ..session import new_work_dir, read_table, read_tables
from ..sources.snowflake import Relation, Snowflake, check_keys, summarize

CHILD_TABLES = ("addresses", "subscriptions", "usages")


def account_snowflake(spark: SparkSession, data_dir: str) -> Snowflake:
    """The account snowflake specification over the tables of ``data_dir``."""
    t = read_tables(spark, data_dir, "accounts", "addresses", "subscriptions", "usages",
                    "cities", "countries", "products")
    return Snowflake(
        root=Relation("accounts", t["accounts"], ["account_id"]),
        children=[
            Relation("addresses", t["addresses"], ["account_id"], parent="accounts", entity=True),
            Relation("subscriptions", t["subscriptions"], ["account_id"], parent="accounts"),
            Relation("usages", t["usages"], ["account_id", "product_id"], parent="subscriptions"),
        ],
        lookups=[
            Relation("cities", t["cities"], ["city_id"], parent="addresses"),
            Relation("countries", t["countries"], ["country_id"], parent="cities"),
            Relation("products", t["products"], ["product_id"], parent="subscriptions"),
        ],
    )


def check_snowflake_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violation report of the account snowflake, written to the work folder."""
    sf = account_snowflake(spark, data_dir)
    usages = sf.table("usages")
    subs = sf.table("subscriptions")
    report = check_keys(sf, extra=[
        ("usages", "orphan_subscription", usages, subs, ["account_id", "product_id"]),
        ("usages", "missing_product", usages, sf.table("products"), ["product_id"]),
    ])
    out = new_work_dir(spark, "key-report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def summarize_multi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated snowflake specification summarized per data path."""
    sf = account_snowflake(spark, data_dir)
    return summarize(sf)


def export_premium_snowflake(spark: SparkSession, data_dir: str, segment: str = "premium") -> DataFrame:
    """Accounts of one segment with their addresses, subscriptions and usages.

    Children are restricted by a semi-join to the kept accounts, so no child row is
    multiplied; each table is written to its own path. The result counts the rows written
    per table and account.
    """
    t = read_tables(spark, data_dir, "accounts", *CHILD_TABLES)
    kept = t["accounts"].filter(F.col("segment") == F.lit(segment))
    keys = kept.select("account_id")
    out_dir = new_work_dir(spark, "export")
    parts = []
    for name in ("accounts",) + CHILD_TABLES:
        rows = kept if name == "accounts" else t[name].join(keys, "account_id", "left_semi")
        path = os.path.join(out_dir, name)
        rows.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        parts.append(
            written.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), "account_id", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_snowflake_train_test(spark: SparkSession, data_dir: str, test_share: float = 0.25,
                               seed: int = 1) -> DataFrame:
    """Train/test split of the accounts; children follow their account by key hash.

    Orphan children are dropped by a semi-join; the split flag is a function of the
    account key, so children need no join to learn their side. Train and test copies
    of each table are written to the work folder.
    """
    t = read_tables(spark, data_dir, "accounts", *CHILD_TABLES)
    keys = t["accounts"].select("account_id")
    out_dir = new_work_dir(spark, "split")
    parts = []
    for name in ("accounts",) + CHILD_TABLES:
        df = t[name] if name == "accounts" else t[name].join(keys, "account_id", "left_semi")
        flagged = df.withColumn("split", split_label("account_id", test_share, seed))
        for side in ("train", "test"):
            flagged.filter(F.col("split") == side).drop("split").write.mode("overwrite").parquet(
                os.path.join(out_dir, side, name))
        cols = df.columns
        parts.append(flagged.select(
            F.lit(name).alias("table"), "account_id",
            occurrence_number(flagged, cols).cast("long").alias("n"), "split"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_accounts_complement(spark: SparkSession, data_dir: str, percentage: float = 30.0,
                               seed: int = 7) -> DataFrame:
    """Key-hash sample flag of each account; include and exclude are complements."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select("account_id", "churn",
                           in_sample("account_id", percentage, seed).alias("in_sample"))


def assign_folds_accounts(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Cross-validation fold in 1..k of each account by key hash."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select("account_id", fold_of("account_id", k, seed).alias("fold"))


USAGE_SORT = ["account_id", "product_id", "usage_date", "usage_time", "received_at", "duration",
              "volume_mb", "channel"]


def sort_usages_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usages sorted by key, then all other columns (nulls first), with 1-based positions.

    The sort is a range-partitioned global sort. Positions are the row's index inside
    its sorted partition plus the sizes of the partitions before it; the sorted rows are
    checkpointed first so both passes see the same partitions.
    """
    usages = read_table(spark, data_dir, "usages")
    order = [F.col(c).asc_nulls_first() for c in USAGE_SORT]
    ids = usages.orderBy(*order).withColumns({
        "__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    from ..session import cut_lineage

    ids = cut_lineage(ids)
    sizes = ids.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__off"))
    # one row per partition: bounded, broadcast on purpose
    out = ids.join(F.broadcast(offsets), "__pid").select(
        (F.col("__off") + F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33) + 1)
        .alias("position"),
        "account_id", "product_id", "usage_date", "usage_time", "duration", "volume_mb",
        "channel", "received_at")
    path = new_work_dir(spark, "sorted-usages")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SORT_USAGES_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY account_id NULLS FIRST, product_id NULLS FIRST,
   usage_date NULLS FIRST, usage_time NULLS FIRST, received_at NULLS FIRST,
   duration NULLS FIRST, volume_mb NULLS FIRST, channel NULLS FIRST) position,
  account_id, product_id, usage_date, usage_time, duration, volume_mb, channel, received_at
FROM usages
"""


def duration_value_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rank of each distinct usage duration in the whole distribution."""
    usages = read_table(spark, data_dir, "usages")
    r = ranks.value_ranks(usages, "duration")
    return r.select("duration", "below", "ties", "rank")


DURATION_VALUE_RANK_SQL = """
WITH c AS (SELECT duration, count(*) ties FROM usages WHERE duration IS NOT NULL GROUP BY 1)
SELECT duration, CAST(coalesce(sum(ties) OVER (ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) below,
       ties,
       (coalesce(sum(ties) OVER (ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + ties / 2.0)
         / sum(ties) OVER () rank
FROM c
"""


def approx_equal_frequency_bounds(spark: SparkSession, data_dir: str, parts: int = 10) -> DataFrame:
    """Approximate decile bounds of usage duration from one mergeable sketch."""
    usages = read_table(spark, data_dir, "usages")
    probs = [k / parts for k in range(1, parts)]
    sk = usages.agg(F.percentile_approx("duration", probs, 10000).alias("b"))
    return sk.select(F.posexplode("b").alias("i", "bound")).select(
        (F.col("i") + 1).cast("int").alias("k"), F.col("bound").cast("double").alias("bound"))


ROLE_KEYS = {
    "accounts": ["account_id"], "addresses": ["account_id"], "subscriptions": ["account_id", "product_id"],
    "usages": ["account_id", "product_id"], "cities": ["city_id"], "countries": ["country_id"],
    "products": ["product_id"], "census": ["record_id"], "reviews": ["review_id"], "signals": ["signal_id"],
}
TEXT_LENGTH = 100


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning role of every column of the domain tables from its Spark type and, for
    strings, the longest value (more than 100 characters makes it text); keys are
    categorical. One aggregation per table gives every string column's longest value."""
    from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

    rows = []
    for table, keys in ROLE_KEYS.items():
        df = read_table(spark, data_dir, table)
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        lengths = df.agg(*[F.max(F.length(c)).alias(c) for c in strings]).first() if strings else None
        for f in df.schema.fields:
            t = f.dataType
            mx = lengths[f.name] if isinstance(t, StringType) else None
            if f.name in keys or isinstance(t, BooleanType):
                role = "categorical"
            elif isinstance(t, NumericType):
                role = "numerical"
            elif isinstance(t, DateType):
                role = "date"
            elif isinstance(t, (TimestampType, TimestampNTZType)):
                role = "timestamp"
            elif isinstance(t, StringType):
                role = "text" if (mx or 0) > TEXT_LENGTH else "categorical"
            else:
                role = "categorical"
            rows.append((table, f.name, role, int(mx) if mx is not None else None))
    return spark.createDataFrame(rows, "table string, column string, role string, max_length long")


def _u_sql(key: str, seed: int) -> str:
    """The key-hash uniform in DuckDB SQL."""
    return f"(CAST('0x' || substr(md5(CAST({key} AS VARCHAR) || ':{seed}'), 1, 13) AS UBIGINT) / 4503599627370496.0)"


SAMPLE_ACCOUNTS_COMPLEMENT_SQL = f"""
SELECT account_id, churn, {_u_sql('account_id', 7)} < 0.30 in_sample FROM accounts
"""

ASSIGN_FOLDS_ACCOUNTS_SQL = f"""
SELECT account_id, CAST(floor(5 * {_u_sql('account_id', 1)}) + 1 AS INTEGER) fold FROM accounts
"""

SPLIT_SNOWFLAKE_TRAIN_TEST_SQL = f"""
WITH a AS (SELECT account_id, CASE WHEN {_u_sql('account_id', 1)} < 0.25 THEN 'test' ELSE 'train' END split
           FROM accounts)
SELECT 'accounts' "table", account_id, row_number() OVER (PARTITION BY x.account_id, x.name, x.email, x.segment, x.signup_date, x.birth_year, x.monthly_income, x.churn) n, split
FROM accounts x JOIN a USING (account_id)
UNION ALL
SELECT 'addresses', account_id, row_number() OVER (PARTITION BY x.account_id, x.street_number, x.street_name, x.city_id), split
FROM addresses x JOIN a USING (account_id)
UNION ALL
SELECT 'subscriptions', account_id, row_number() OVER (PARTITION BY x.account_id, x.product_id, x.subscription_date, x.plan, x.monthly_fee), split
FROM subscriptions x JOIN a USING (account_id)
UNION ALL
SELECT 'usages', account_id, row_number() OVER (PARTITION BY x.account_id, x.product_id, x.usage_date, x.usage_time, x.duration, x.volume_mb, x.channel, x.received_at), split
FROM usages x JOIN a USING (account_id)
"""
