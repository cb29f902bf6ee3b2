"""Relational jobs over the account snowflake.

accounts (root) -> addresses (0..1), subscriptions (0..n) -> usages (0..n on
account_id, product_id); cities, countries and products are lookups. Each job reads
the tables from a folder of Parquet files and returns a lazy DataFrame.

Aggregates are computed on the child table first and then left-joined to the parent,
so childless parents stay and no parent row is ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..functions.rules import cat
from ..operators import aggregates as agg
from ..operators.partition import cumulative_by
from ..session import read_table


def _accounts_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts").select("account_id")


def channel_part(channel="channel"):
    """1 for 'mobile', 2 for 'web', 3 for anything else (null included)."""
    c = F.col(channel)
    return F.when(c == "mobile", 1).when(c == "web", 2).otherwise(3)


def duration_part(duration="duration"):
    """1 for null, 2 for <= 60, 3 for ]60, 600], 4 for > 600."""
    d = F.col(duration)
    return F.when(d.isNull(), 1).when(d <= 60, 2).when(d <= 600, 3).otherwise(4)


# ---------------------------------------------------------------------------
def account_address_city_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account with its 0..1 address and the chained city and country lookups.

    When an account has several address rows, the smallest
    (street_name, street_number, city_id), nulls first, is kept.
    """
    accounts = _accounts_keys(spark, data_dir)
    addresses = read_table(spark, data_dir, "addresses")
    cities = read_table(spark, data_dir, "cities")
    countries = read_table(spark, data_dir, "countries")
    first_address = addresses.groupBy("account_id").agg(
        F.min(F.struct("street_name", "street_number", "city_id")).alias("a")
    ).select("account_id", "a.street_number", "a.street_name", "a.city_id")
    city = cities.select("city_id", F.col("name").alias("city_name"), "country_id")
    country = countries.select("country_id", F.col("name").alias("country_name"))
    return (
        accounts.join(first_address, "account_id", "left")
        .join(city, "city_id", "left")
        .join(country, "country_id", "left")
        .select("account_id", "street_number", "street_name", "city_id", "city_name",
                "country_id", "country_name")
    )


ACCOUNT_ADDRESS_CITY_COUNTRY_SQL = """
WITH a AS (
  SELECT account_id, street_number, street_name, city_id,
         row_number() OVER (PARTITION BY account_id
           ORDER BY street_name NULLS FIRST, street_number NULLS FIRST, city_id NULLS FIRST) rn
  FROM addresses)
SELECT c.account_id, a.street_number, a.street_name, a.city_id, ci.name city_name,
       ci.country_id, co.name country_name
FROM accounts c LEFT JOIN a ON a.account_id = c.account_id AND a.rn = 1
LEFT JOIN cities ci ON ci.city_id = a.city_id
LEFT JOIN countries co ON co.country_id = ci.country_id
"""


# ---------------------------------------------------------------------------
def usage_summary(usages: DataFrame, keys: list[str]) -> DataFrame:
    """Count, distinct products, duration statistics and median, channel mode per key."""
    basic = usages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("usage_count"), *agg.numeric_stats("duration", "duration")
    )
    products = agg.group_count_distinct(usages, keys, "product_id", "product_count")
    median = agg.group_median(usages, keys, "duration", "duration_median")
    mode = agg.group_mode(usages, keys, cat("channel"), "channel_mode")
    return basic.join(products, keys, "left").join(median, keys, "left").join(mode, keys, "left")


def account_usage_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: usage count, distinct products, duration statistics, channel mode."""
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    summary = usage_summary(usages, ["account_id"])
    out = agg.attach(accounts, ["account_id"], summary,
                     zero=["usage_count", "product_count"], empty={"channel_mode": ""})
    return out.select(
        "account_id", "usage_count", "product_count", "duration_min", "duration_max",
        "duration_mean", "duration_median", "duration_stddev", "duration_sum", "channel_mode",
    )


ACCOUNT_USAGE_AGGREGATES_SQL = """
WITH m AS (
  SELECT account_id, ch FROM (
    SELECT account_id, coalesce(channel, '') ch, count(*) n,
           row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, coalesce(channel, '')) rn
    FROM usages GROUP BY account_id, coalesce(channel, '')) WHERE rn = 1),
s AS (
  SELECT account_id, count(*) usage_count, count(DISTINCT product_id) product_count,
         min(duration) duration_min, max(duration) duration_max, avg(duration) duration_mean,
         median(duration) duration_median, stddev_pop(duration) duration_stddev,
         sum(duration) duration_sum
  FROM usages GROUP BY account_id)
SELECT a.account_id, coalesce(s.usage_count, 0) usage_count,
       coalesce(s.product_count, 0) product_count, duration_min, duration_max,
       duration_mean, duration_median, duration_stddev, duration_sum,
       coalesce(m.ch, '') channel_mode
FROM accounts a LEFT JOIN s USING (account_id) LEFT JOIN m USING (account_id)
"""


# ---------------------------------------------------------------------------
def account_selection_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, aggregates of usages under predicates on the usage's own columns.

    All selections share one grouping of the usages (one shuffle).
    """
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    mobile = F.col("channel") == "mobile"
    long_ = F.col("duration") > 600
    late = cal.seconds_between("usage_date", "usage_time", "received_at") > 86400
    sel = usages.groupBy("account_id").agg(
        F.count_if(mobile).alias("mobile_count"),
        F.sum(F.when(mobile, F.col("duration"))).alias("mobile_duration_sum"),
        F.count_if(long_).alias("long_count"),
        F.count_if(late).alias("late_count"),
    )
    return agg.attach(accounts, ["account_id"], sel,
                      zero=["mobile_count", "long_count", "late_count"]).select(
        "account_id", "mobile_count", "mobile_duration_sum", "long_count", "late_count")


ACCOUNT_SELECTION_AGGREGATES_SQL = """
WITH s AS (
  SELECT account_id,
    count(*) FILTER (WHERE channel = 'mobile') mobile_count,
    sum(duration) FILTER (WHERE channel = 'mobile') mobile_duration_sum,
    count(*) FILTER (WHERE duration > 600) long_count,
    count(*) FILTER (WHERE (date_diff('day', usage_date, CAST(received_at AS DATE)) * 86400.0
        + extract(epoch FROM received_at - date_trunc('day', received_at)) - usage_time) > 86400) late_count
  FROM usages GROUP BY account_id)
SELECT a.account_id, coalesce(mobile_count, 0) mobile_count, mobile_duration_sum,
       coalesce(long_count, 0) long_count, coalesce(late_count, 0) late_count
FROM accounts a LEFT JOIN s USING (account_id)
"""


# ---------------------------------------------------------------------------
def approx_account_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and sketch median of usage duration per account (mergeable sketch,
    so a hot account is summarized by many tasks)."""
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    med = agg.group_approx_median(usages, ["account_id"], "duration")
    return agg.attach(accounts, ["account_id"], med, zero=["n"]).select(
        "account_id", F.col("n").cast("long").alias("n"), "median")


# ---------------------------------------------------------------------------
def subscription_nested_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregates over each account's subscriptions of aggregates over their usages."""
    accounts = _accounts_keys(spark, data_dir)
    subs = read_table(spark, data_dir, "subscriptions")
    usages = read_table(spark, data_dir, "usages")
    per_sub = usages.groupBy("account_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration").alias("mean_duration"))
    nested = (
        subs.join(per_sub, ["account_id", "product_id"], "left")
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("subscription_count"),
            F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("usage_total"),
            F.max("mean_duration").alias("max_mean_duration"),
            F.sum("monthly_fee").alias("fee_sum"),
        )
    )
    return agg.attach(accounts, ["account_id"], nested,
                      zero=["subscription_count", "usage_total"]).select(
        "account_id", "subscription_count", F.col("usage_total").cast("long").alias("usage_total"),
        "max_mean_duration", "fee_sum")


SUBSCRIPTION_NESTED_AGGREGATES_SQL = """
WITH u AS (SELECT account_id, product_id, count(*) n, avg(duration) m
           FROM usages GROUP BY account_id, product_id),
s AS (SELECT s.account_id, count(*) subscription_count, sum(coalesce(u.n, 0)) usage_total,
             max(u.m) max_mean_duration, sum(s.monthly_fee) fee_sum
      FROM subscriptions s LEFT JOIN u USING (account_id, product_id) GROUP BY s.account_id)
SELECT a.account_id, coalesce(subscription_count, 0) subscription_count,
       CAST(coalesce(usage_total, 0) AS BIGINT) usage_total, max_mean_duration, fee_sum
FROM accounts a LEFT JOIN s USING (account_id)
"""


# ---------------------------------------------------------------------------
def usage_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse per-account counts over the channel x duration grid (cell = c + 3 (d - 1))."""
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    cell = channel_part() + 3 * (duration_part() - 1)
    return (
        usages.join(accounts, "account_id", "left_semi")
        .groupBy("account_id", cell.cast("int").alias("cell"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


USAGE_PARTITION_COUNTS_SQL = """
SELECT account_id,
  CAST((CASE WHEN channel = 'mobile' THEN 1 WHEN channel = 'web' THEN 2 ELSE 3 END)
   + 3 * ((CASE WHEN duration IS NULL THEN 1 WHEN duration <= 60 THEN 2
                WHEN duration <= 600 THEN 3 ELSE 4 END) - 1) AS INTEGER) cell,
  count(*) count
FROM usages WHERE account_id IN (SELECT account_id FROM accounts)
GROUP BY 1, 2
"""


def usage_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (account, channel part): distinct products, product mode, duration stats."""
    accounts = _accounts_keys(spark, data_dir)
    usages = (
        read_table(spark, data_dir, "usages")
        .join(accounts, "account_id", "left_semi")
        .withColumn("c", channel_part().cast("int"))
    )
    keys = ["account_id", "c"]
    basic = usages.groupBy(*keys).agg(*agg.numeric_stats("duration", "duration"))
    products = agg.group_count_distinct(usages, keys, "product_id", "product_count")
    mode = agg.group_mode(usages, keys, F.col("product_id"), "product_mode")
    median = agg.group_median(usages, keys, "duration", "duration_median")
    out = basic.join(products, keys, "left").join(mode, keys, "left").join(median, keys, "left")
    return out.select(
        "account_id", "c", F.coalesce("product_count", F.lit(0)).alias("product_count"),
        "product_mode", "duration_mean", "duration_median", "duration_min", "duration_max",
        "duration_stddev", "duration_sum")


USAGE_PARTITION_STATS_SQL = """
WITH u AS (SELECT *, CAST(CASE WHEN channel = 'mobile' THEN 1 WHEN channel = 'web' THEN 2 ELSE 3 END AS INTEGER) c
           FROM usages WHERE account_id IN (SELECT account_id FROM accounts)),
m AS (SELECT account_id, c, product_id FROM (
        SELECT account_id, c, product_id,
               row_number() OVER (PARTITION BY account_id, c ORDER BY count(*) DESC, product_id) rn
        FROM u GROUP BY account_id, c, product_id) WHERE rn = 1)
SELECT account_id, c, count(DISTINCT u.product_id) product_count, any_value(m.product_id) product_mode,
       avg(duration) duration_mean, median(duration) duration_median, min(duration) duration_min,
       max(duration) duration_max, stddev_pop(duration) duration_stddev, sum(duration) duration_sum
FROM u JOIN m USING (account_id, c) GROUP BY account_id, c
"""


# ---------------------------------------------------------------------------
USAGE_ORDER = ["usage_date", "usage_time", "received_at", "product_id", "duration", "volume_mb", "channel"]


def usage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, aligned arrays of product_id and duration in time order.

    One sorted array of structs keeps the two vectors aligned. The array of a hot
    account is as long as its usages: the output itself is that large.
    """
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    vec = usages.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct(*USAGE_ORDER))).alias("v"))
    out = accounts.join(vec, "account_id", "left")
    empty_s = F.array().cast("array<string>")
    empty_d = F.array().cast("array<double>")
    return out.select(
        "account_id",
        F.coalesce(F.transform("v", lambda s: s["product_id"]), empty_s).alias("products"),
        F.coalesce(F.transform("v", lambda s: s["duration"]), empty_d).alias("durations"),
    )


USAGE_VECTORS_SQL = """
SELECT a.account_id,
  coalesce(list(u.product_id ORDER BY u.usage_date NULLS FIRST, u.usage_time NULLS FIRST,
     u.received_at NULLS FIRST, u.product_id NULLS FIRST, u.duration NULLS FIRST,
     u.volume_mb NULLS FIRST, u.channel NULLS FIRST) FILTER (WHERE u.account_id IS NOT NULL), []) products,
  coalesce(list(u.duration ORDER BY u.usage_date NULLS FIRST, u.usage_time NULLS FIRST,
     u.received_at NULLS FIRST, u.product_id NULLS FIRST, u.duration NULLS FIRST,
     u.volume_mb NULLS FIRST, u.channel NULLS FIRST) FILTER (WHERE u.account_id IS NOT NULL), []) durations
FROM accounts a LEFT JOIN usages u USING (account_id) GROUP BY a.account_id
"""


# ---------------------------------------------------------------------------
def usage_subscription_at_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usage key (account_id, product_id) with its subscription found by that key."""
    subs = read_table(spark, data_dir, "subscriptions")
    usages = read_table(spark, data_dir, "usages")
    keys = ["account_id", "product_id"]
    at_key = subs.groupBy(*keys).agg(F.min("subscription_date").alias("subscription_date"),
                                     F.lit(True).alias("matched"))
    per_day = usages.groupBy(*keys, "usage_date").agg(F.count(F.lit(1)).alias("n"))
    joined = per_day.join(at_key, keys, "left")
    return joined.groupBy(*keys).agg(
        F.sum("n").alias("usages"),
        F.coalesce(F.first("matched", ignorenulls=True), F.lit(False)).alias("matched"),
        F.first("subscription_date", ignorenulls=True).alias("subscription_date"),
        F.coalesce(F.sum(F.when(F.col("usage_date") < F.col("subscription_date"), F.col("n"))),
                   F.lit(0)).alias("before_count"),
    ).select(*keys, F.col("usages").cast("long").alias("usages"), "matched", "subscription_date",
             F.col("before_count").cast("long").alias("before_count"))


USAGE_SUBSCRIPTION_AT_KEY_SQL = """
WITH s AS (SELECT account_id, product_id, min(subscription_date) sd FROM subscriptions GROUP BY 1, 2)
SELECT u.account_id, u.product_id, count(*) usages, bool_or(s.account_id IS NOT NULL) matched,
       any_value(s.sd) subscription_date,
       count(*) FILTER (WHERE u.usage_date < s.sd) before_count
FROM usages u LEFT JOIN s USING (account_id, product_id) GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
def usage_above_account_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, usages whose duration exceeds the account's own mean duration.

    Usages are reduced to (account, duration) counts before the parent mean is joined
    back, so the second pass moves one row per distinct duration of an account.
    """
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages").filter(F.col("duration").isNotNull())
    counts = usages.groupBy("account_id", "duration").agg(F.count(F.lit(1)).alias("n"))
    means = usages.groupBy("account_id").agg(F.avg("duration").alias("mean_duration"))
    above = agg.spread_join(counts, means, ["account_id"], "duration").groupBy("account_id").agg(
        F.sum(F.when(F.col("duration") > F.col("mean_duration"), F.col("n"))).alias("above_count"))
    out = accounts.join(means, "account_id", "left").join(above, "account_id", "left")
    return out.select("account_id", "mean_duration",
                      F.coalesce(F.col("above_count"), F.lit(0)).cast("long").alias("above_count"))


USAGE_ABOVE_ACCOUNT_MEAN_SQL = """
WITH m AS (SELECT account_id, avg(duration) mean_duration FROM usages GROUP BY account_id)
SELECT a.account_id, m.mean_duration,
  (SELECT count(*) FROM usages u WHERE u.account_id = a.account_id AND u.duration > m.mean_duration) above_count
FROM accounts a LEFT JOIN m USING (account_id)
"""


# ---------------------------------------------------------------------------
def account_city_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account against the other accounts of its city: how many they are, their mean
    income, how many earn more, and their usages.

    Residents are summed up per city and per (city, income), and each account takes itself
    off, so residents never meet in pairs. A null income is lower than any number. Without
    an address in a known city an account has no peers.
    """
    income = read_table(spark, data_dir, "accounts").select("account_id", F.col("monthly_income").cast("double").alias("income"))
    home = account_address_city_country(spark, data_dir).select("account_id", "city_id").dropDuplicates(["account_id"])
    usages = read_table(spark, data_dir, "usages").groupBy("account_id").agg(F.count(F.lit(1)).alias("usages"))
    known = read_table(spark, data_dir, "cities").select("city_id", F.col("city_id").alias("city")).distinct()
    people = income.join(home, "account_id", "left").join(usages, "account_id", "left").join(known, "city_id", "left") \
        .fillna(0, ["usages"])
    residents = people.filter(F.col("city").isNotNull())
    cities = residents.groupBy("city").agg(
        F.count(F.lit(1)).alias("residents"), F.count("income").alias("earners"), F.sum("income").alias("earned"),
        F.sum("usages").alias("all_usages"))
    levels = residents.filter(F.col("income").isNotNull()).groupBy("city", "income").agg(F.count(F.lit(1)).alias("n"))
    upto = cumulative_by(levels, ["city"], "income", "n").select(
        "city", "income", (F.col("below") + F.col("n")).alias("upto"))
    out = people.join(cities, "city", "left").join(upto, ["city", "income"], "left")
    others = F.col("earners") - F.col("income").isNotNull().cast("long")
    zero = F.lit(0).cast("long")
    return out.select(
        "account_id", "city_id", F.coalesce(F.col("residents") - 1, zero).alias("peers"),
        F.when(others > 0, (F.col("earned") - F.coalesce("income", F.lit(0.0))) / others).alias("peer_income"),
        F.coalesce(F.col("earners") - F.coalesce("upto", zero), zero).alias("richer"),
        F.coalesce(F.col("all_usages") - F.col("usages"), zero).alias("peer_usages"))


ACCOUNT_CITY_PEERS_SQL = """
WITH home AS (SELECT account_id, city_id FROM addresses QUALIFY row_number() OVER (PARTITION BY account_id
        ORDER BY street_name NULLS FIRST, street_number NULLS FIRST, city_id NULLS FIRST) = 1),
u AS (SELECT account_id, count(*) n FROM usages GROUP BY 1),
p AS (SELECT a.account_id, a.monthly_income income, h.city_id, coalesce(u.n, 0) n,
        h.city_id IN (SELECT city_id FROM cities) known
      FROM accounts a LEFT JOIN home h USING (account_id) LEFT JOIN u USING (account_id))
SELECT p.account_id, any_value(p.city_id) city_id, count(q.account_id) peers, avg(q.income) peer_income,
  count(*) FILTER (WHERE q.income > p.income OR (p.income IS NULL AND q.income IS NOT NULL)) richer,
  coalesce(sum(q.n), 0) peer_usages
FROM p LEFT JOIN p q ON p.city_id = q.city_id AND p.known AND p.account_id <> q.account_id GROUP BY p.account_id
"""


# ---------------------------------------------------------------------------
def usage_selection_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of two selections of an account's usages and of their union."""
    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    a = F.col("channel") == "web"
    b = F.col("duration") > 600
    sel = usages.groupBy("account_id").agg(
        F.count_if(a).alias("web_count"), F.count_if(b).alias("long_count"),
        F.count_if(a | b).alias("union_count"))
    return agg.attach(accounts, ["account_id"], sel,
                      zero=["web_count", "long_count", "union_count"]).select(
        "account_id", "web_count", "long_count", "union_count")


USAGE_SELECTION_UNION_SQL = """
SELECT a.account_id,
  count(u.account_id) FILTER (WHERE u.channel = 'web') web_count,
  count(u.account_id) FILTER (WHERE u.duration > 600) long_count,
  count(u.account_id) FILTER (WHERE u.channel = 'web' OR u.duration > 600) union_count
FROM accounts a LEFT JOIN usages u USING (account_id) GROUP BY a.account_id
"""


def extract_usage_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root table of the distinct account keys of usages, with their row counts."""
    usages = read_table(spark, data_dir, "usages")
    return usages.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))


EXTRACT_USAGE_ACCOUNT_KEYS_SQL = "SELECT account_id, count(*) rows FROM usages GROUP BY account_id"


# ---------------------------------------------------------------------------
def calendar_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "day": cal.day("usage_date"),
        "weekday": cal.weekday("usage_date"),
        "yearday": cal.yearday("usage_date"),
        "decimal_time": cal.decimal_time("usage_time"),
        "decimal_weekday": cal.decimal_weekday("usage_date", "usage_time"),
        "decimal_year": cal.decimal_year("usage_date", "usage_time"),
        "received_date": cal.timestamp_date("received_at"),
        "received_time": cal.timestamp_time("received_at"),
    })


def usage_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and decimal-time features of each distinct (date, time, receipt)."""
    usages = read_table(spark, data_dir, "usages")
    keys = usages.select("usage_date", "usage_time", "received_at").distinct()
    return calendar_columns(keys)


USAGE_CALENDAR_FEATURES_SQL = """
SELECT DISTINCT usage_date, usage_time, received_at,
  CAST(dayofmonth(usage_date) AS INTEGER) "day", CAST(isodow(usage_date) AS INTEGER) weekday,
  CAST(dayofyear(usage_date) AS INTEGER) yearday,
  usage_time / 3600.0 decimal_time, isodow(usage_date) + usage_time / 86400.0 decimal_weekday,
  year(usage_date) + (dayofyear(usage_date) - 1 + usage_time / 86400.0)
     / dayofyear(make_date(year(usage_date), 12, 31)) decimal_year,
  CAST(received_at AS DATE) received_date,
  extract(epoch FROM received_at - date_trunc('day', received_at)) received_time
FROM usages
"""


def profile_target_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class frequencies and shares of the churn target."""
    accounts = read_table(spark, data_dir, "accounts")
    counts = accounts.groupBy(cat("churn").alias("churn")).agg(F.count(F.lit(1)).alias("count"))
    # one row per class: a window over the whole grouped result is a tiny single task
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("churn", "count", (F.col("count") / total).alias("share"))


PROFILE_TARGET_CLASSES_SQL = """
SELECT coalesce(churn, '') churn, count(*) count, count(*) / (SELECT count(*) FROM accounts) share
FROM accounts GROUP BY 1
"""


# ---------------------------------------------------------------------------
def construct_selection_features(spark: SparkSession, data_dir: str, top: int = 3, parts: int = 4) -> DataFrame:
    """Per account, counts of usages in data-driven selections: the ``top`` most frequent
    channel values and the equal-frequency duration parts (nulls in part 0).

    The selections are fitted with two small aggregations; the counts of every
    selection come from one grouping of usages by account, then unpivoted, so an
    account without usages gets zeros without any cross join.
    """
    from ..operators.construct import frequent_values
    from ..operators.partition import equal_frequency_bounds

    accounts = _accounts_keys(spark, data_dir)
    usages = read_table(spark, data_dir, "usages")
    all_keys = usages.select("account_id").distinct()
    channels = frequent_values(usages, "account_id", ["channel"], all_keys, top)["channel"]
    counted = usages.groupBy(F.lit("duration").alias("variable"), F.col("duration").alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    # one row holding at most parts - 1 bounds
    b = equal_frequency_bounds(counted, parts).collect()
    bounds = sorted(b[0]["b"]) if b else []
    d = F.col("duration")
    part = F.when(d.isNull(), F.lit(0)).otherwise(
        1 + sum((d > F.lit(x)).cast("int") for x in bounds) if bounds else F.lit(1))
    with_part = usages.select("account_id", cat("channel").alias("ch"), part.alias("p"))
    present = sorted(r["p"] for r in with_part.groupBy("p").count().collect())  # at most parts + 1 rows
    feats = {f"channel={v}": F.col("ch") == F.lit(v) for v in channels}
    feats.update({f"duration_part={k}": F.col("p") == F.lit(k) for k in present})
    ids = {name: f"f{i}" for i, name in enumerate(feats)}
    per_acc = with_part.groupBy("account_id").agg(*[F.count_if(c).alias(ids[n]) for n, c in feats.items()])
    wide = accounts.join(per_acc, "account_id", "left").select(
        "account_id", *[F.coalesce(F.col(ids[n]), F.lit(0)).cast("long").alias(n) for n in feats])
    return wide.unpivot(["account_id"], list(feats), "feature", "count")


CONSTRUCT_SELECTION_FEATURES_SQL = """
WITH ch AS (SELECT coalesce(channel, '') v, count(*) n FROM usages GROUP BY 1 ORDER BY n DESC, v LIMIT 3),
o AS (SELECT duration, row_number() OVER (ORDER BY duration) pos, count(*) OVER () tot
      FROM usages WHERE duration IS NOT NULL),
cand AS (SELECT DISTINCT duration b FROM o, range(1, 4) t(k) WHERE o.pos = ceil(k * o.tot / 4.0)),
bounds AS (SELECT b FROM cand WHERE b < (SELECT max(duration) FROM o)),
up AS (SELECT account_id, coalesce(channel, '') ch,
         CASE WHEN duration IS NULL THEN 0 ELSE 1 + (SELECT count(*) FROM bounds WHERE duration > b) END p
       FROM usages),
feats AS (SELECT 'channel=' || v f FROM ch UNION ALL SELECT DISTINCT 'duration_part=' || p FROM up),
hits AS (SELECT account_id, 'channel=' || ch f FROM up UNION ALL SELECT account_id, 'duration_part=' || p FROM up),
c AS (SELECT account_id, f, count(*) n FROM hits GROUP BY 1, 2)
SELECT a.account_id, feats.f feature, CAST(coalesce(c.n, 0) AS BIGINT) count
FROM accounts a CROSS JOIN feats LEFT JOIN c ON c.account_id = a.account_id AND c.f = feats.f
"""
