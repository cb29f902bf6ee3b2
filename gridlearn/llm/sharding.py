"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import read_table
from .frames import free_name, numbered, saved


#: Consecutive rows that are summed together: 2 to this power.
PART_BITS = 20


def contiguous_shards(df: DataFrame, shards: int, size: Column) -> DataFrame:
    """``df`` with ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in its shard).

    Rows keep the order in which they are stored. Each part of a million stored rows gives
    one total; their prefix sums are the parts' offsets, and a running sum inside a part
    gives every row its place among all bytes. A row goes to the shard in whose equal
    share of the bytes its middle lies, so a shard differs from its share by half a row
    at each end. No key is involved, so no key can make a shard or a task large. Only
    sizes are summed and sorted; the rows themselves stay where they are and find their
    shard and slot from the row with which each shard begins.

    A null size counts as 0; repeated rows stand side by side as rows of their own; an
    empty table gives an empty result; columns of ``df`` called ``size``, ``shard`` or
    ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    size = F.coalesce(size.cast("long"), F.lit(0))
    rows, row = numbered(df)
    sizes, parts = _sizes(rows.select(F.col(row).alias("row"), size.alias("size")))
    if not parts.filter("high - low >= n").isEmpty():
        # rows are missing from their files, so places in the files do not count them
        rows, row = numbered(saved(df, "shards"))
        sizes, parts = _sizes(rows.select(F.col(row).alias("row"), size.alias("size")))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(parts.select(
        "part", "low", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("at"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"), F.sum("total").over(Window.partitionBy()).alias("all"),
    ), "shard-parts")
    above = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("before") + F.coalesce(F.sum("size").over(above), F.lit(0)) + F.col("size") / 2
    share = F.when(F.col("all") > 0, F.floor(middle * shards / F.col("all"))).otherwise(0)
    placed = sizes.join(parts, "part").select(
        "row", (F.col("at") + F.col("row") - F.col("low")).alias("index"), F.least(share, F.lit(shards - 1)).cast("int").alias("shard"))
    # one row per shard
    begins = placed.groupBy("shard").agg(F.min("row").alias("row"), F.min("index").alias("index")).orderBy("shard").collect()

    part, begin, low, at = (free_name(rows, n) for n in ("_part", "_begin", "_low", "_at"))
    every = F.array(*[F.struct(F.lit(b["row"]).alias("row"), F.lit(b["shard"]).alias("shard"), F.lit(b["index"]).alias("index"))
                      for b in begins])
    if not begins:
        every = F.array().cast("array<struct<row: long, shard: int, index: long>>")
    # of the shards' first rows, those inside a part and the last one before it
    first = F.shiftleft("part", PART_BITS)
    last_before = F.array_max(F.filter(every, lambda b: b["row"] <= first))
    near = F.filter(every, lambda b: (b["row"] == last_before["row"]) | F.coalesce(
        (b["row"] > first) & (b["row"] < first + (1 << PART_BITS)), F.lit(False)))
    parts = parts.select(F.col("part").alias(part), F.col("low").alias(low), F.col("at").alias(at), near.alias(begin))
    # one row per million rows, or per file
    out = rows.withColumns({"size": size, part: F.shiftright(row, PART_BITS)}).join(F.broadcast(parts), part)
    own = F.array_max(F.filter(begin, lambda b: b["row"] <= F.col(row)))
    out = out.withColumn(begin, own)
    slot = F.col(at) + F.col(row) - F.col(low) - F.col(begin)["index"]
    kept = [c for c in df.columns if c.lower() not in ("size", "shard", "slot")]
    return out.select(*kept, "size", F.col(begin)["shard"].alias("shard"), slot.cast("long").alias("slot"))


def _sizes(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sizes of ``rows`` by number and part, and for each part its total, number of rows,
    first and last number."""
    sizes = saved(rows.withColumn("part", F.shiftright("row", PART_BITS)), "shard-sizes")
    return sizes, sizes.groupBy("part").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("n"),
                                            F.min("row").alias("low"), F.max("row").alias("high"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes (16 more than its text for each)."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return contiguous_shards(docs, 40, F.col("size") + 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
