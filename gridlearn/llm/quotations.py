"""Rebuild conversations from messages that quote each other."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import map_batches, saved

_MARK = re.compile(r"^(?:[ \t]*>)+ ?")
#: A line that introduces a quotation, such as "On Monday, Ann wrote:".
_LEAD = re.compile(r"^(?:on|am|le|el)\b.{0,200}(?:wrote|schrieb|écrit|escribió)\s*:\s*$", re.IGNORECASE)


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, passage) for each run of lines of one level; level 0 is the writer's own.
    Marks and the lines that introduce a quotation are dropped."""
    out: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        mark = _MARK.match(line)
        level = mark.group().count(">") if mark else 0
        line = line[mark.end():] if mark else line
        if _LEAD.match(line):
            continue
        if out and out[-1][0] == level:
            out[-1][1].append(line)
        else:
            out.append((level, [line]))
    joined = [(level, "\n".join(lines).strip()) for level, lines in out]
    return [(level, passage) for level, passage in joined if passage]


def passage_hash(passage: str) -> int | None:
    """A hash of the passage's letters and digits in lower case: line breaks, spaces and
    punctuation may change in a quotation. None without any."""
    plain = "".join(c for c in passage.lower() if c.isalnum())
    return int.from_bytes(hashlib.blake2b(plain.encode(), digest_size=8).digest(), "little", signed=True) if plain else None


def _paragraphs(text: str) -> set[int]:
    """Hashes of what a reply may quote: the whole text, and each of its lines."""
    return {h for p in [text, *text.split("\n")] if (h := passage_hash(p)) is not None}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, quoted, offered = [], [], []
        for text in batch.column(1).to_pylist():
            found = passages(text or "")
            reply = "\n".join(p for level, p in found if level == 0)
            own.append(reply)
            # the message replied to is quoted at level 1
            first = {h for level, p in found if level == 1 for h in _paragraphs(p)}
            quoted.append(sorted(first))
            offered.append(sorted(_paragraphs(reply)))
        kind = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.string()), pa.array(quoted, kind),
                                          pa.array(offered, kind)], ["row", "reply", "quoted", "offered"])


def link_quotations(df: DataFrame, scope: str, order: str, text: str = "text") -> DataFrame:
    """``df``'s messages as conversations: the columns of ``df`` with ``text`` freed of quotations,
    ``row``, ``parent`` (the row replied to), ``thread`` (the first row of the conversation),
    ``depth`` (replies above it) and ``position`` (0, 1, ... in the order of ``order``).

    Quote marks are parsed at any depth. Passages quoted at the first level are hashed in
    normalised form and joined to the messages of the same ``scope`` (a list, forum or
    mailbox) that wrote them themselves. Of several, the parent is the latest one before the
    reply that wrote the most of the passages. A quotation takes the latest writer above it
    through a running maximum, so a sentence that everybody writes makes no pairs. Threads are found by following parents in doubling steps.

    Messages that quote nothing known begin a thread. Null text is a message without words.
    Rows with a null ``order`` come first in their scope; ties go by the row's number.
    """
    kept = [c for c in df.columns if c not in (text, "row", "parent", "thread", "depth", "position")]
    rows = saved(df.withColumn("row", F.monotonically_increasing_id()), "messages")
    parsed = map_batches(rows.select("row", text), _parse,
                         "row long, reply string, quoted array<long>, offered array<long>")
    parsed = saved(parsed.join(rows.select("row", F.col(scope).alias("scope"), F.struct(order, "row").alias("at")), "row"), "parsed-messages")

    # offers and quotations of a passage, in order: each quotation takes the latest offer above it
    offers = parsed.select("scope", F.explode("offered").alias("hash"), "at", F.col("at").alias("offer"))
    asks = parsed.select("scope", F.explode("quoted").alias("hash"), "at", F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"))
    # what a message quotes comes before what it writes, so none is its own parent
    above = Window.partitionBy("scope", "hash").orderBy("at", F.col("offer").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    found = offers.unionByName(asks).withColumn("latest", F.max("offer").over(above)).filter("offer is null and latest is not null")
    votes = found.groupBy("at.row", "latest").count()
    parents = votes.groupBy("row").agg(F.max(F.struct("count", "latest")).alias("best")).select(
        "row", F.col("best.latest.row").alias("parent"))

    tree = parsed.select("row").join(parents, "row", "left")
    steps = saved(tree.select("row", "parent", F.coalesce("parent", "row").alias("thread"),
                              F.col("parent").isNotNull().cast("long").alias("depth")), "threads")
    while True:
        up = steps.select(F.col("row").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        steps = saved(steps.join(up, "thread").select("row", "parent", F.col("next").alias("thread"),
                                                      (F.col("depth") + F.col("more")).alias("depth"), "more"), "threads")
        if steps.filter("more > 0").isEmpty():
            break
        steps = steps.drop("more")
    position = F.row_number().over(Window.partitionBy("thread").orderBy(order, "row")) - 1
    out = rows.select("row", *kept).join(steps.drop("more"), "row").join(parsed.select("row", F.col("reply").alias(text)), "row")
    return out.withColumn("position", position).select(*kept, text, "row", "parent", "thread", "depth", "position")
