"""Turn texts into fill-in-the-middle examples, streamed in pieces of bounded size.

A text is cut into prefix, middle and suffix at boundaries between units (a run of ASCII
letters, or one other character). Its example holds the parts in another order, each after
its mark, so that a model learns to write the middle from what surrounds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .frames import map_batches
from .words import as_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The marks that open the parts of an example, in the order in which the parts follow.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Place of a part in the text.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

#: Bytes in a piece, at most.
PIECE_BYTES = 1 << 18
#: Bytes of pieces handed on at once, about.
BATCH_BYTES = 4 << 20

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_OPENS = np.array([c & 0xC0 != 0x80 for c in range(256)])


@dataclass(frozen=True)
class Rates:
    """Of 100 texts, how many become examples, and how many of these start with the suffix."""

    examples: int = 90
    suffix_first: int = 20


def _unit_starts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Byte offsets at which the units of UTF-8 ``data`` start, a few megabytes at a time."""
    for at in range(0, len(data), BATCH_BYTES):
        block = data[max(0, at - 1):at + BATCH_BYTES]
        letter = _LETTER[block]
        opens = _OPENS[block]
        opens[1:] &= ~(letter[1:] & letter[:-1])
        if at:
            opens[0] = False
        yield np.flatnonzero(opens) + max(0, at - 1)


def _unit_offset(data: np.ndarray, unit: int) -> int:
    """Byte at which unit number ``unit`` starts; the length of ``data`` beyond the last."""
    for starts in _unit_starts(data):
        if unit < len(starts):
            return int(starts[unit])
        unit -= len(starts)
    return len(data)


def _characters(data: np.ndarray) -> int:
    return sum(int(_OPENS[data[at:at + BATCH_BYTES]].sum()) for at in range(0, len(data), BATCH_BYTES))


def _plan(text: bytes, draw: str, rates: Rates) -> tuple[tuple, list[bytes | memoryview]]:
    """A text's units, form, and characters in prefix and middle; and its marks and parts in output order.

    ``draw`` is a hexadecimal digest whose first four groups of 8 digits decide the two
    cuts, whether the text stays plain, and the order of the parts.
    """
    data = np.frombuffer(text, np.uint8)
    n = sum(len(starts) for starts in _unit_starts(data))
    h = [int(draw[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(mark in text for mark in PLACES) or h[2] % 100 >= rates.examples:
        return (n, "plain", None, None), [memoryview(text)]
    first, last = (_unit_offset(data, unit) for unit in sorted((h[0] % (n + 1), h[1] % (n + 1))))
    view = memoryview(text)
    parts = {PREFIX: view[:first], MIDDLE: view[first:last], SUFFIX: view[last:]}
    form = "spm" if h[3] % 100 < rates.suffix_first else "psm"
    facts = n, form, _characters(data[:first]), _characters(data[first:last])
    return facts, [x for mark in ORDERS[form] for x in (mark, parts[mark])]


def _cut(part: bytes | memoryview, size: int) -> Iterator[bytes]:
    for at in range(0, len(part), size):
        yield bytes(part[at:at + size])


class _Rows:
    """Rows gathered into Arrow batches of about BATCH_BYTES."""

    def __init__(self, key: pa.DataType, *fields: tuple[str, pa.DataType]):
        self.schema = pa.schema([("row", pa.int64()), *fields, ("key", key), ("n", pa.int64()), ("form", pa.string()),
                                 ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
        self.rows, self.bytes = [], 0

    def add(self, *row: Any, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.bytes += size + 64
        if self.bytes >= BATCH_BYTES:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
        self.rows, self.bytes = [], 0


_NO_FACTS = (None,) * 5


def _facts_schema(df: DataFrame, key: str) -> str:
    return f"key {df.schema[key].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long"


def _emit(rates: Rates, piece_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            out = out or _Rows(batch.schema.field(1).type, ("position", pa.int64()), ("piece", pa.binary()))
            rows, keys, draws = (batch.column(i).to_pylist() for i in range(3))
            for row, key, draw, text in zip(rows, keys, draws, as_bytes(batch.column(3))):
                facts, parts = _plan(text.as_py(), draw, rates)
                yield from out.add(row, 0, None, key, *facts)
                pieces = (piece for part in parts for piece in _cut(part, piece_bytes))
                for position, piece in enumerate(pieces, 1):
                    yield from out.add(row, position, piece, *_NO_FACTS, size=len(piece))
        if out:
            yield from out.rest()
    return run


def example_pieces(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   rates: Rates = Rates(), piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The examples of all texts of ``df`` as rows (``row``, ``position``, ``piece``), in order.

    Position 0 has no piece but what is known of the example: ``key``, its number ``n`` of
    units, its ``form`` (psm, spm, or plain for a text left as it is) and the characters in
    prefix and middle. The pieces after it, joined, are the example. All pieces of a text
    stand together in one partition, sorted by position, and none is longer than
    ``piece_bytes``, so a text of any length can be streamed.

    ``seed`` and ``key`` decide cuts and form, so rows with equal keys are cut alike (a null
    key counts as an empty one); each stays an example of its own. Texts that hold a mark
    stay plain, as do null and empty texts, which have no pieces. An empty table gives none.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = df.select(F.monotonically_increasing_id(), F.col(key), draw, F.col(text))
    pieces = map_batches(rows, _emit(rates, piece_bytes), "row long, position long, piece binary, " + _facts_schema(df, key))
    return pieces.repartition("row").sortWithinPartitions("row", "position")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple, Iterator[tuple]]]:
    """For each text, its row, the columns that lead it, and its pieces as they stream by."""
    rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
    for row, of_text in groupby(rows, lambda r: r[0]):
        yield row, next(of_text)[1:], of_text


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each example as it streams by, and give its pieces their places in the text.

    An example is read by its form and content alone: a mark opens the part it stands for.
    """
    first = next(batches, None)
    if first is None:
        return
    out = _Rows(first.schema.field("key").type, ("place", pa.int32()), ("position", pa.int64()), ("piece", pa.binary()),
                ("output_sha256", pa.string()))
    for row, (_, _, *facts), pieces in _groups(chain([first], batches)):
        digest, place, plain = hashlib.sha256(), 0, facts[2] == "plain"
        for _, position, piece, *_ in pieces:
            digest.update(piece)
            if not plain and piece in PLACES:
                place = PLACES[piece]
            else:
                yield from out.add(row, place, position, piece, None, *_NO_FACTS, size=len(piece))
        yield from out.add(row, -1, 0, None, digest.hexdigest(), *facts)
    yield from out.rest()


def restored_pieces(examples: DataFrame) -> DataFrame:
    """The texts behind ``examples`` (as :func:`example_pieces` returns them), as sorted pieces.

    Place -1 holds what is known of an example and its SHA-256; the pieces after it, joined,
    are the text. Pieces only change places inside their partition.
    """
    parts = map_batches(examples, _restore, "row long, place int, position long, piece binary, output_sha256 string, "
                        + _facts_schema(examples, "key"))
    return parts.sortWithinPartitions("row", "place", "position")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    out = _Rows(first.schema.field("key").type, ("output_sha256", pa.string()), ("restored_sha256", pa.string()))
    for row, (_, _, _, output, *facts), pieces in _groups(chain([first], batches)):
        digest = hashlib.sha256()
        for _, _, _, piece, *_ in pieces:
            digest.update(piece)
        yield from out.add(row, output, digest.hexdigest(), *facts)
    yield from out.rest()


def example_digests(examples: DataFrame) -> DataFrame:
    """One line for each of ``examples``: what is known of it, the SHA-256 of the example, and
    that of the text restored from it."""
    return map_batches(restored_pieces(examples), _digest, "row long, output_sha256 string, restored_sha256 string, "
                       + _facts_schema(examples, "key"))


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = next(batches, None)
    if first is None:
        return
    out = _Rows(first.schema.field("key").type, ("example", pa.string()))
    for row, (_, _, *facts), pieces in _groups(chain([first], batches)):
        example = b"".join(piece for _, _, piece, *_ in pieces)
        yield from out.add(row, example.decode(errors="replace"), *facts, size=len(example))
    yield from out.rest()


def example_texts(examples: DataFrame) -> DataFrame:
    """Each of ``examples`` as one text, to be written as training data."""
    return map_batches(examples, _join, "row long, example string, " + _facts_schema(examples, "key"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the example of every document, and of the text restored from it."""
    digests = example_digests(example_pieces(read_table(spark, data_dir, "documents")))
    return digests.select(F.col("key").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                          "restored_sha256")
