"""Scalar derivation rules as native Spark Column expressions.

Conventions kept throughout the library:

* a missing number is lower than every number, and predicates return 0 or 1, never null;
* a missing category is the empty string;
* intervals are right-closed, ``]a;b]``, with unbounded outer intervals;
* part indexes are 1-based.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cat(c: str | Column) -> Column:
    """A categorical value with missing read as ''."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def key_hash_uniform(key: str | Column, seed: int) -> Column:
    """Repeatable uniform value in [0, 1) from a key and a seed.

    The first 13 hexadecimal digits (52 bits) of MD5(key + ':' + seed), divided by
    2^52. It depends only on the key text, never on partitioning or row order.
    """
    digest = F.md5(F.concat(col(key).cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").cast("double") / float(2**52)


# Comparison rules (numbers: missing lowest; result 0/1)
def num_ge(a: str | Column, b) -> Column:
    a, b = col(a), F.lit(b) if not isinstance(b, (str, Column)) else col(b)
    return (
        F.when(b.isNull(), F.lit(1))
        .when(a.isNull(), F.lit(0))
        .when(a >= b, F.lit(1))
        .otherwise(F.lit(0))
    )


def num_gt(a, b) -> Column:
    a, b = col(a), F.lit(b) if not isinstance(b, (str, Column)) else col(b)
    return (
        F.when(a.isNull(), F.lit(0))
        .when(b.isNull(), F.lit(1))
        .when(a > b, F.lit(1))
        .otherwise(F.lit(0))
    )


def num_eq(a, b) -> Column:
    a, b = col(a), F.lit(b) if not isinstance(b, (str, Column)) else col(b)
    return a.eqNullSafe(b).cast("int")


def cat_eq(a, value: str) -> Column:
    return (cat(a) == F.lit(value)).cast("int")


def logic_and(*preds: Column) -> Column:
    out = preds[0] == 1
    for p in preds[1:]:
        out = out & (p == 1)
    return out.cast("int")


def logic_or(*preds: Column) -> Column:
    out = preds[0] == 1
    for p in preds[1:]:
        out = out | (p == 1)
    return out.cast("int")


def logic_not(p: Column) -> Column:
    return (1 - p).cast("int")


def if_then(pred: Column, a: Column, b: Column) -> Column:
    return F.when(pred == 1, a).otherwise(b)


def switch(index: Column, default, values: Sequence) -> Column:
    """``SwitchC(index, default, v1, ...)``: the 1-based ``index``-th value, else default."""
    out = F.lit(default)
    expr = None
    for i, v in enumerate(values, start=1):
        expr = (F.when(index == i, F.lit(v)) if expr is None else expr.when(index == i, F.lit(v)))
    return expr.otherwise(out) if expr is not None else out


def interval_index(x: str | Column, bounds: Sequence[float]) -> Column:
    """1-based right-closed interval index: 1 + the number of bounds that ``x`` exceeds.

    A missing value gives 1, as missing sorts below every number. Built as a balanced
    tree of comparisons so deep bound lists stay cheap in generated code.
    """
    x = col(x)
    bounds = list(bounds)

    def build(lo: int, hi: int) -> Column:
        # index among bounds[lo:hi] -> parts lo+1 .. hi+1
        if lo == hi:
            return F.lit(lo + 1)
        mid = (lo + hi) // 2
        return F.when(x <= F.lit(float(bounds[mid])), build(lo, mid)).otherwise(build(mid + 1, hi))

    return F.when(x.isNull(), F.lit(1)).otherwise(build(0, len(bounds)))


def in_group(c: str | Column, values: Iterable[str]) -> Column:
    return cat(c).isin(list(values)).cast("int")


def group_index(c: str | Column, mapping: dict[str, int], default: int) -> Column:
    """1-based group of a categorical value from a value->group map, unseen values to default."""
    if not mapping:
        return F.lit(default)
    keys = list(mapping.keys())
    m = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(int(mapping[k])))])
    return F.coalesce(F.try_element_at(m, cat(c)), F.lit(default))


def as_categorical(x: str | Column) -> Column:
    """Number as text without a trailing '.0' for integral values; missing as ''."""
    x = col(x)
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.coalesce(
        F.when(integral, x.cast("long").cast("string")).otherwise(x.cast("string")), F.lit("")
    )


def numbers(values: Iterable[float]) -> Column:
    """A constant array of doubles, parsed from one text: a literal per number takes long to build."""
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def vector_at(vec: Column, i: Column) -> Column:
    return F.when(i >= 1, F.try_element_at(vec, i))


def shortest_decimal(x: str | Column) -> Column:
    """Shortest round-trip decimal text of a double, integral values without '.0'."""
    x = col(x)
    s = x.cast("string")
    return F.when(
        (x == F.floor(x)) & (F.abs(x) < F.lit(1e15)), x.cast("long").cast("string")
    ).otherwise(s)
