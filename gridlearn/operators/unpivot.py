"""Long (variable, value) form of several columns, so one job handles all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import cat


def numeric_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Rows (ids..., variable, value double) for each listed numerical column."""
    base = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return base.unpivot(list(ids), list(columns), "variable", "value")


def categorical_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Rows (ids..., variable, value string) with missing read as ''."""
    base = df.select(*ids, *[cat(c).alias(c) for c in columns])
    return base.unpivot(list(ids), list(columns), "variable", "value")
