"""Small helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir, persist_table, ship_package

#: What separates words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\u000b\f\r"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back: computed once,
    and still there when executors are lost."""
    return persist_table(df, new_work_dir(df.sparkSession, label))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str = "row") -> tuple[DataFrame, str]:
    """``df`` with a unique row number that is the same each time it is computed, and the name
    of its column.

    Rows that come straight from files are numbered by file and place, so they need not be
    copied, and consecutive rows of a file have consecutive numbers. Other tables are saved
    first.
    """
    try:
        place = df.metadataColumn("_metadata")
        df.select(place["row_index"])
    except AnalysisException:
        df = saved(df, "numbered-rows")
        place = df.metadataColumn("_metadata")
    row, path, number = (free_name(df, n) for n in (name, "_path", "_number"))
    files = df.select(place["file_path"].alias(path)).distinct()
    files = saved(files.select(path, F.row_number().over(Window.orderBy(path)).alias(number)), "numbered-files")
    rows = df.withColumns({path: place["file_path"], row: place["row_index"]})
    # one row per file
    rows = rows.join(F.broadcast(files), path)
    return rows.select(*df.columns, (F.shiftleft(F.col(number).cast("long"), 40) + F.col(row)).alias(row)), row


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package available to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array; empty for null and for text without words."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(inner) > 0, F.split(inner, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def n_words(text: Column) -> Column:
    """Number of words of ``text``: each word is one match of a non-space run."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
