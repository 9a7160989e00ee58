"""Bringing equal parts of different documents together.

Operators that look for repeats work on parts, groups of documents small enough for
one task.  Each part sends what it looks for to meeting points, chosen by the
content, so equal content from all parts meets; the answers go back to the parts that asked.
A part sends equal content once, however many of its documents have it, so content
that very many documents share doesn't pile up.  Content for the same meeting
point travels as one binary value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a part.
PART_BYTES = 12 << 20
MESSAGE = "point int, part int, data binary"


class Parts:
    """The documents of a table, by parts, for several exchanges.

    ``key`` may be null or repeat; a null text counts as empty.  Other columns can be taken along.  There are as many parts as shuffle
    partitions, or ``least``, unless the texts need more.
    """

    def __init__(self, docs: DataFrame, key: str, text: str, *more: str, least: int | None = None):
        size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
        self.count = max(least or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)
        part = F.pmod(F.xxhash64(key, text), F.lit(self.count)).cast("int").alias("part")
        self.docs = docs.select(
            part, F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"),
            *(F.col(c).alias(f"more{i}") for i, c in enumerate(more)),
        ).repartition(self.count, "part")

    def send(self, work: Callable[[pa.Table], Iterable[tuple[int, bytes]]], answers: DataFrame | None = None) -> DataFrame:
        """Messages, pairs of point and data, that ``work`` makes from each part, and from the answers to it if given."""
        schema = pa.schema([("point", pa.int32()), ("part", pa.int32()), ("data", pa.binary())])

        def run(docs: pa.Table, found: pa.Table | None = None) -> pa.Table:
            if not len(docs):
                return schema.empty_table()
            part = docs["part"][0].as_py()
            messages = list(work(docs) if found is None else work(docs, found["data"].to_pylist()))
            return pa.table([[m[0] for m in messages], [part] * len(messages), [m[1] for m in messages]], schema=schema)

        if answers is None:
            return self.docs.groupBy("part").applyInArrow(lambda docs: run(docs), MESSAGE)
        return self.docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda docs, found: run(docs, found), MESSAGE)

    def finish(self, work: Callable[[pa.Table, list[bytes]], pa.Table], answers: DataFrame, schema: str) -> DataFrame:
        """Rows that ``work`` makes from each part and the answers to it."""

        def run(docs: pa.Table, found: pa.Table) -> pa.Table:
            return work(docs, found["data"].to_pylist())

        return self.docs.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(run, schema)


def meet(messages: DataFrame, work: Callable[[list[int], list[bytes]], Iterable[tuple[int, bytes]]]) -> DataFrame:
    """Answers, pairs of part and data, that ``work`` makes at each point from all messages to it."""
    schema = pa.schema([("part", pa.int32()), ("data", pa.binary())])

    def run(table: pa.Table) -> pa.Table:
        answers = list(work(table["part"].to_pylist(), table["data"].to_pylist()))
        return pa.table([[a[0] for a in answers], [a[1] for a in answers]], schema=schema)

    return messages.groupBy("point").applyInArrow(run, "part int, data binary")


def by_point(rows: np.ndarray, field: str, points: int) -> Iterable[tuple[int, bytes]]:
    """Messages with the rows of a structured array, dealt out by a hashed field."""
    point = (rows[field] >> np.uint64(20)) % np.uint64(points)
    order = np.argsort(point, kind="stable")
    rows, point = rows[order], point[order]
    cuts = [0, *(np.flatnonzero(np.diff(point)) + 1).tolist(), len(rows)]
    return [(int(point[a]), rows[a:b].tobytes()) for a, b in zip(cuts, cuts[1:]) if b > a]


def gathered(parts: list[int], data: list[bytes], kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The rows of all messages, and the part that each one came from."""
    rows = np.frombuffer(b"".join(data), kind)
    return rows, np.repeat(np.array(parts, np.int32), [len(d) // kind.itemsize for d in data])


def to_parts(parts: np.ndarray, rows: np.ndarray) -> Iterable[tuple[int, bytes]]:
    """Answers with the rows meant for each part."""
    order = np.argsort(parts, kind="stable")
    parts, rows = parts[order], rows[order]
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(rows)]
    return [(int(parts[a]), rows[a:b].tobytes()) for a, b in zip(cuts, cuts[1:]) if b > a]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash 64-bit numbers."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


FACTOR = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``slice_hash`` hashes any slice of the values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _power("up", len(values)), out=out[1:])
    return out


def slice_hash(totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Equal slices have equal hashes, wherever they stand."""
    return mix((totals[end] - totals[start]) * _power("down", len(totals))[start], 1)


def _power(way: str, n: int) -> np.ndarray:
    known = _powers.get(way)
    if known is None or len(known) < n:
        step = FACTOR if way == "up" else pow(FACTOR, -1, 1 << 64)
        known = np.full(max(n, 1 << 16), step, np.uint64)
        known[0] = 1
        _powers[way] = np.multiply.accumulate(known)
    return _powers[way][:n]
