"""Multi-table datasets: a root table of statistical individuals, keyed child tables
(0..1 entities or 0..n tables) below it, and lookup tables reached by a foreign key.

A child relation joins its parent on the child's key columns, which must contain the
root key so every row can be traced to one individual. Lookup tables are joined on
their own key, read from a column of the referencing table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SpecificationError(ValueError):
    """Raised for an invalid multi-table specification."""


@dataclass
class Relation:
    name: str
    df: DataFrame
    keys: list[str]
    parent: str | None = None
    entity: bool = False  # 0..1 child when True, 0..n otherwise


@dataclass
class Snowflake:
    root: Relation
    children: list[Relation] = field(default_factory=list)
    lookups: list[Relation] = field(default_factory=list)

    def __post_init__(self):
        self.validate()

    def table(self, name: str) -> DataFrame:
        return self.relation(name).df

    def relation(self, name: str) -> Relation:
        for r in [self.root, *self.children, *self.lookups]:
            if r.name == name:
                return r
        raise KeyError(name)

    def path(self, name: str) -> str:
        r = self.relation(name)
        parts = [r.name]
        while r.parent is not None:
            r = self.relation(r.parent)
            parts.append(r.name)
        return "/".join(reversed(parts))

    def validate(self) -> None:
        names = [r.name for r in [self.root, *self.children, *self.lookups]]
        if len(set(names)) != len(names):
            raise SpecificationError("table names must be unique")
        if not self.root.keys:
            raise SpecificationError("the root table needs a key")
        for r in [self.root, *self.children, *self.lookups]:
            missing = [k for k in r.keys if k not in r.df.columns]
            if missing:
                raise SpecificationError(f"{r.name}: key columns {missing} not in the table")
        known = {self.root.name}
        for c in self.children:
            if c.parent not in known:
                raise SpecificationError(f"{c.name}: parent {c.parent!r} must be declared before it")
            if not set(self.root.keys) <= set(c.keys):
                raise SpecificationError(f"{c.name}: its key {c.keys} lacks the root key {self.root.keys}")
            parent = self.relation(c.parent)
            if not set(c.keys) <= set(parent.df.columns):
                raise SpecificationError(f"{c.name}: key {c.keys} not found in parent {c.parent}")
            known.add(c.name)
        for lk in self.lookups:
            if lk.parent not in names:
                raise SpecificationError(f"{lk.name}: unknown referencing table {lk.parent!r}")
            ref = self.relation(lk.parent)
            if not set(lk.keys) <= set(ref.df.columns):
                raise SpecificationError(f"{lk.name}: {ref.name} has no column {lk.keys}")


def _violations(bad: DataFrame, keys: list[str], table: str, check: str) -> DataFrame:
    key_text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return bad.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key_text).alias("keys"),
        F.coalesce(F.min(key_text), F.lit("")).alias("example"),
    ).select(F.lit(table).alias("table"), F.lit(check).alias("check"), "rows", "keys", "example")


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once (reduced to (key, count) first)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    return counts


def check_keys(sf: Snowflake, extra: list[tuple] = ()) -> DataFrame:
    """One row per check: duplicate root keys, several rows for 0..1 children, orphans
    of every child and missing lookups. ``extra`` adds
    ``(table, check, rows_df, reference_df, keys)`` anti-join checks."""
    out: list[DataFrame] = []
    root = sf.root
    dup = duplicate_rows(root.df, root.keys)
    out.append(_dup_report(dup, root.keys, root.name, "duplicate_key"))
    for c in sf.children:
        if c.entity:
            out.append(_dup_report(duplicate_rows(c.df, c.keys), c.keys, c.name, "multiple_rows"))
    for c in sf.children:
        ref = root.df.select(*root.keys).distinct()
        orphans = c.df.join(ref, root.keys, "left_anti")
        out.append(_violations(orphans, root.keys, c.name, "orphan"))
    for lk in sf.lookups:
        ref_table = sf.relation(lk.parent)
        fk = lk.keys
        present = ref_table.df.filter(F.col(fk[0]).isNotNull())
        missing = present.join(lk.df.select(*fk).distinct(), fk, "left_anti")
        out.append(_violations(missing, fk, ref_table.name, f"missing_{_singular(lk.name)}"))
    for table, check, rows_df, ref_df, keys in extra:
        missing = rows_df.join(ref_df.select(*keys).distinct(), keys, "left_anti")
        out.append(_violations(missing, keys, table, check))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def _singular(name: str) -> str:
    if name.endswith("ies"):
        return name[:-3] + "y"
    return name[:-1] if name.endswith("s") else name


def _dup_report(dup_counts: DataFrame, keys: list[str], table: str, check: str) -> DataFrame:
    key_text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
    return dup_counts.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.min(key_text), F.lit("")).alias("example"),
    ).select(F.lit(table).alias("table"), F.lit(check).alias("check"), "rows", "keys", "example")


def summarize(sf: Snowflake) -> DataFrame:
    """Rows, distinct keys, matched parents, largest fan-out and orphans per data path."""
    root = sf.root
    rows = []
    r = root.df.groupBy(*root.keys).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"))
    rows.append(r.select(F.lit(sf.path(root.name)).alias("path"), "rows", "distinct_keys",
                         F.lit(0).cast("long").alias("matched_parents"),
                         F.lit(0).cast("long").alias("max_fanout"),
                         F.lit(0).cast("long").alias("orphan_rows")))
    for c in sf.children:
        parent = sf.relation(c.parent)
        per_key = c.df.groupBy(*c.keys).agg(F.count(F.lit(1)).alias("__n"))
        parent_keys = parent.df.select(*c.keys).distinct().withColumn("__p", F.lit(True))
        joined = per_key.join(parent_keys, c.keys, "left")
        s = joined.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("__p").isNotNull()).alias("matched_parents"),
            F.coalesce(F.max(F.when(F.col("__p").isNotNull(), F.col("__n"))), F.lit(0)).cast("long")
            .alias("max_fanout"),
            F.coalesce(F.sum(F.when(F.col("__p").isNull(), F.col("__n"))), F.lit(0)).cast("long")
            .alias("orphan_rows"),
        )
        rows.append(s.select(F.lit(sf.path(c.name)).alias("path"), "rows", "distinct_keys",
                             "matched_parents", "max_fanout", "orphan_rows"))
    out = rows[0]
    for o in rows[1:]:
        out = out.unionByName(o)
    return out
