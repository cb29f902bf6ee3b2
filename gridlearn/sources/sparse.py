"""Sparse blocks of ``index:value`` pairs held in one text field.

A block is trimmed, split on runs of spaces, and each entry must be ``INDEX:VALUE``
with a positive integer index and a decimal value. Parsing and formatting are
row-local array expressions (no shuffle): a repeated index keeps its last value, and
malformed blocks go to a quarantine frame with their identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import shortest_decimal

ENTRY = r"^0*[1-9][0-9]*:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _entries(block: Column) -> Column:
    t = F.trim(block)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(F.split(t, " +"))


def well_formed(block: Column) -> Column:
    """True for null, empty and well-formed blocks."""
    return F.forall(_entries(block), lambda e: e.rlike(ENTRY))


def parsed_entries(block: Column) -> Column:
    """Array of (idx, value) structs by increasing index, last value of a repeated index."""
    items = F.transform(_entries(block), lambda e, i: F.struct(
        F.split(e, ":")[0].cast("long").alias("idx"), i.alias("pos"),
        F.split(e, ":")[1].cast("double").alias("value")))

    def last_of_each(s: Column) -> Column:
        kept = F.filter(s, lambda x, i: (i == F.size(s) - 1) | (F.element_at(s, i + 2)["idx"] != x["idx"]))
        return F.transform(kept, lambda x: F.struct(x["idx"].alias("idx"), x["value"].alias("value")))

    # as the argument of a lambda, the sorted array is computed once and not for each entry
    return F.element_at(F.transform(F.array(F.array_sort(items)), last_of_each), 1)


def parse_blocks(df: DataFrame, id_col: str, block_col: str) -> tuple[DataFrame, DataFrame]:
    """(entries, quarantine): long (id, idx, value) rows of well-formed blocks, and the
    (id, block) rows of malformed ones."""
    ok = well_formed(F.col(block_col))
    good = df.filter(ok).select(id_col, F.explode(parsed_entries(F.col(block_col))).alias("e"))
    entries = good.select(id_col, F.col("e.idx").alias("idx"), F.col("e.value").alias("value"))
    quarantine = df.filter(~ok).select(id_col, block_col)
    return entries, quarantine


def format_block(block: Column) -> Column:
    """Normalized text of a well-formed block: non-zero entries by increasing index."""
    nz = F.filter(parsed_entries(block), lambda x: x["value"] != 0)
    return F.array_join(F.transform(nz, lambda x: F.concat(x["idx"].cast("string"), F.lit(":"),
                                                            shortest_decimal(x["value"]))), " ")
