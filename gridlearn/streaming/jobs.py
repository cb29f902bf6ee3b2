"""Structured Streaming jobs over tables arriving as files.

Each job reads its source folder with ``readStream`` (schema taken from the data, one
file per micro-batch at most), keeps its progress in a checkpoint folder under the
shared work folder, and runs with ``availableNow`` so it processes what has arrived and
stops; running it again with the same checkpoint resumes without losing or repeating
rows. File sinks commit each batch exactly once through their own log.

The keyed upsert uses ``foreachBatch``: every batch writes its keys, merged with those of
some batches before it, into a folder named by the batch id, so a batch replayed after a
failure overwrites its own folder instead of adding its rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..session import exists, is_dir, list_names, new_work_dir


def file_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the Parquet files at ``path``: a folder of arriving files, or one file
    (read through a glob, as the file source lists a folder or a pattern)."""
    schema = spark.read.parquet(path).schema
    if not is_dir(spark, path):
        head, tail = os.path.split(path.rstrip("/"))
        path = os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(stream: DataFrame, out: str, checkpoint: str, restarts: int = 1) -> None:
    """Append ``stream`` to the Parquet table ``out``; run once, then ``restarts`` more
    times from the same checkpoint (each run ends when the input is drained)."""
    for _ in range(1 + restarts):
        q = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
        run_to_end(q)


def calendar_stream(stream: DataFrame) -> DataFrame:
    return stream.select(
        "account_id", "product_id", "usage_date", "usage_time", "received_at",
        cal.weekday("usage_date").alias("weekday"), cal.yearday("usage_date").alias("yearday"),
        cal.decimal_time("usage_time").alias("decimal_time"))


def stream_calendar_usages(spark: SparkSession, source: str) -> DataFrame:
    """Calendar features appended for every usage row of the ``source`` folder."""
    work = new_work_dir(spark, "stream-calendar")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    append_stream(calendar_stream(file_stream(spark, source)), out, ckpt)
    return spark.read.parquet(out)


def stream_scores(spark: SparkSession, source: str, model, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``source`` scored by ``model`` (native expressions) as a stream."""
    work = new_work_dir(spark, "stream-scores")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    scored = model.score(file_stream(spark, source))
    for c in columns:
        if c not in scored.columns:
            scored = scored.withColumn(c, F.lit(0.0))
    append_stream(scored.select(key, *columns), out, ckpt)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- keyed upsert
def usage_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.sum("duration").alias("total_duration"),
                                        F.max("received_at").alias("last_received"))


def _merged(tables: list[DataFrame]) -> DataFrame:
    """Partial counts of several tables merged by key."""
    rows = tables[0]
    for t in tables[1:]:
        rows = rows.unionByName(t)
    return rows.groupBy("account_id").agg(F.sum("rows").alias("rows"), F.sum("total_duration").alias("total_duration"),
                                          F.max("last_received").alias("last_received"))


def _holders(first: int, end: int) -> list[int]:
    """The batches whose folders hold the batches from ``first`` up to, without, ``end``. The folder of
    batch ``b`` holds the last batches up to ``b``, as many as the greatest power of two that divides
    ``b + 1``; so each batch is written again only as often as the number of batches doubles."""
    out = []
    while end > first:
        out.append(end - 1)
        end &= end - 1
    return out


def upsert_stream(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, restarts: int = 1) -> str | None:
    """Merge each micro-batch into the keyed table ``table``; returns the folder of the table after
    the last batch, or None before any."""

    def merge_batch(batch: DataFrame, b: int) -> None:
        held = [spark.read.parquet(os.path.join(table, str(h))) for h in _holders(b & (b + 1), b)]
        counts = usage_counts(batch)
        (_merged([counts, *held]) if held else counts).write.mode("overwrite").parquet(os.path.join(table, str(b)))

    for _ in range(1 + restarts):
        q = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        run_to_end(q)
    done = [int(v) for v in list_names(spark, table) if v.isdigit() and exists(spark, os.path.join(table, v, "_SUCCESS"))]
    if not done:
        return None
    holders = _holders(0, max(done) + 1)
    if len(holders) == 1:
        return os.path.join(table, str(holders[0]))
    whole = os.path.join(table, f"until-{max(done)}")
    _merged([spark.read.parquet(os.path.join(table, str(h))) for h in holders]).write.mode("overwrite").parquet(whole)
    return whole


def upsert_account_usage_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per-account usage counts, duration total and last receipt, merged batch by batch."""
    work = new_work_dir(spark, "upsert-usages")
    latest = upsert_stream(spark, file_stream(spark, source), os.path.join(work, "table"),
                           os.path.join(work, "checkpoint"))
    if latest is None:
        return spark.createDataFrame([], "account_id string, rows long, total_duration double, "
                                         "last_received timestamp_ntz")
    return spark.read.parquet(latest)
