"""Packing tokenised documents into sequences of a fixed length.

Documents are cut into pieces no longer than a sequence, and pieces are put
together so that as few sequences as possible are needed.  Which lengths go
together depends only on how many pieces have each length, a histogram with at
most one entry per token of a sequence, whatever the size of the corpus.  It is solved
as a configuration linear program: a configuration is a multiset of lengths
that fits into one sequence, and the program asks how often to use each one.
Prices for the lengths are adjusted by multiplicative weights, and a knapsack
dynamic program finds the configurations that are worth most at these prices.
Rounding turns the fractions into whole numbers, and the few pieces left are
packed longest first.  Spark then numbers the pieces of every length and looks
up their place, so pieces themselves never pass through the driver.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.byte_bpe import SPLIT
from cadenza.llm.corpus import map_texts, read_documents
from cadenza.sources.tables import fresh_root

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE = 1024
END_OF_DOCUMENT = 2
#: Price adjustments of the linear program, and how far each one goes.
ROUNDS, STEP = 60, 0.25
#: Groups in which the pieces of one length are numbered side by side.
GROUPS = 256


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's description, read on the driver; its size doesn't depend on the data."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        found = json.load(f)
    return json.dumps({"words": found["model"]["vocab"], "special": {t["content"]: t["id"] for t in found["added_tokens"] if t["special"]}})


@functools.lru_cache(1)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    # The file writes bytes as printable characters: those that print stand for themselves, the rest follow from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = json.loads(vocabulary)
    special = found["special"]
    ranks = {bytes(byte_of[c] for c in word): i for word, i in found["words"].items() if word not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(df: DataFrame, vocabulary: str, text: str = "text", size: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise texts and cut them into pieces: one row for each piece.

    Each text's ids are followed by ``end``, so a null or empty text is one piece of
    length 1.  The name of a special token in a text becomes that token, as in the tokenizer itself.  Only a
    document longer than ``size`` is cut; its first piece takes the remainder.  Adds ``piece, start,
    length, ids``.
    """

    def work(texts: list[str]) -> list[pa.Array]:
        encoding = _encoding(vocabulary)
        special = encoding.special_tokens_set

        def encode(t: str) -> list[int]:
            named = any(name in t for name in special)
            return encoding.encode(t, allowed_special="all") if named else encoding.encode_ordinary(t)

        all_ids, pieces, starts, lengths, counts = [], [], [], [], [0]
        for t in texts:
            ids = np.array([*encode(t), end], np.int32)
            cuts = np.array([0, *range(len(ids) % size or size, len(ids) + 1, size)])
            all_ids.append(ids)
            pieces.append(np.arange(len(cuts) - 1, dtype=np.int32))
            starts.append(cuts[:-1])
            lengths.append(np.diff(cuts))
            counts.append(len(cuts) - 1)
        length = np.concatenate(lengths)
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, length.cumsum()), pa.int32()), pa.array(np.concatenate(all_ids)))
        columns = [pa.array(np.concatenate(pieces)), pa.array(np.concatenate(starts)), pa.array(length), ids]
        rows = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"])
        return [pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)]

    added = ("piece", "start", "length", "ids")
    kept = [c for c in df.columns if c != text and c not in added]
    kind = "array<struct<piece: int, start: bigint, length: bigint, ids: array<int>>>"
    return map_texts(df.select(*kept, text), text, work, f"__pieces {kind}").select(*kept, F.inline("__pieces"))


def _worth(prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the most that each space up to ``size`` can hold at these prices, and the length to put in first."""
    lengths = np.flatnonzero(prices > 0)
    worth, first = np.zeros(size + 1), np.zeros(size + 1, int)
    for space in range(1, size + 1):
        fitting = lengths[: np.searchsorted(lengths, space, "right")]
        if len(fitting):
            values = worth[space - fitting] + prices[fitting]
            best = values.argmax()
            worth[space], first[space] = values[best], fitting[best]
    return worth, first


def configurations(counts: np.ndarray, rounds: int = ROUNDS, step: float = STEP) -> list[tuple[int, dict[int, int]]]:
    """How often to use which combination of lengths, covering every piece exactly once.

    ``counts[n]`` is the number of pieces of length n; the last entry belongs to the sequence length.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    chosen = [(int(left[size]), {size: 1})] if left[size] else []
    left[size] = 0
    wanted = np.flatnonzero(left)
    prices = np.arange(size + 1) / size * (left > 0)
    use: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(rounds if len(wanted) else 0):
        worth, first = _worth(prices, size)
        covered = np.zeros(size + 1)
        for n in wanted[prices[wanted] + worth[size - wanted] >= (1 - step / 10) * worth[size]]:
            parts, space = [int(n)], size - n
            while space and first[space]:
                parts.append(int(first[space]))
                space -= first[space]
            # No more of it than its scarcest length allows.
            times = step * min(left[x] / parts.count(x) for x in set(parts))
            use[tuple(sorted(parts, reverse=True))] += times
            np.add.at(covered, parts, times)
        prices[wanted] *= np.exp(-step * covered[wanted] / left[wanted])
        prices /= prices.max()

    total = sum(sum(parts) * times for parts, times in use.items())
    scale = (np.arange(size + 1) * left).sum() / total if total else 0
    fullest = sorted(use.items(), key=lambda x: (-sum(x[0]), -x[1], x[0]))
    # Fractions can be rounded up, down, or to none at all, which leaves everything to the last step.
    rounded = [_rounded(left.copy(), [(parts, how(times * scale)) for parts, times in fullest]) for how in (np.ceil, np.floor, np.zeros_like)]
    return chosen + min(rounded, key=lambda x: sum(times for times, _ in x))


def _rounded(left: np.ndarray, wanted: list[tuple[tuple[int, ...], float]]) -> list[tuple[int, dict[int, int]]]:
    """Use combinations as often as wanted while there are pieces for them, then fill sequences with the longest that fit."""
    chosen = []

    def take(parts: dict[int, int], most: float) -> None:
        times = int(min(most, *(left[n] // k for n, k in parts.items())))
        if times:
            chosen.append((times, parts))
            for n, k in parts.items():
                left[n] -= times * k

    for parts, times in wanted:
        take({n: parts.count(n) for n in parts}, times)
    while left.any():
        space, parts = len(left) - 1, {}
        for n in np.flatnonzero(left)[::-1]:
            if k := int(min(left[n], space // n)):
                parts[int(n)] = k
                space -= k * n
        take(parts, np.inf)
    return chosen


def pack(pieces: DataFrame, keys: list[str], size: int = SEQUENCE) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, without gaps.

    ``pieces`` has a ``length`` from 1 to ``size``; ``keys`` orders pieces of equal length.
    They may repeat or be null: every row still gets a place of its own.  The input is
    read several times, so it must give the same rows each time, as a table or a checkpoint does.
    """
    spark = pieces.sparkSession
    counts = np.zeros(size + 1, np.int64)
    # At most GROUPS rows for each length.
    group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).cast("int")
    sizes = pieces.groupBy("length", group.alias("__group")).count().collect()
    before = []
    for n, g, k in sorted((r[0], r[1], r[2]) for r in sizes):
        before.append((int(n), g, int(counts[n])))
        counts[n] += k
    places, first = [], 0
    taken: dict[int, int] = defaultdict(int)
    for times, parts in configurations(counts):
        offset = 0
        for n, k in parts.items():
            places.append((n, taken[n], taken[n] + times * k, first, k, offset))
            taken[n] += times * k
            offset += n * k
        first += times
    # Both tables are bounded by the sequence length and GROUPS.
    before = spark.createDataFrame(before, "length long, __group int, __before long")
    places = spark.createDataFrame(places, "length long, __from long, __to long, __first long, __each long, __offset long")
    places = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("__from", "__to", "__first", "__each", "__offset"))).alias("__places"))
    numbered = pieces.withColumn("__group", group).withColumn(
        "__i", F.row_number().over(Window.partitionBy("length", "__group").orderBy(*keys)) - 1
    )
    numbered = numbered.join(F.broadcast(before), ["length", "__group"]).withColumn("__i", F.col("__i") + F.col("__before"))
    placed = numbered.join(F.broadcast(places), "length").withColumn(
        "__p", F.filter("__places", lambda p: (p["__from"] <= F.col("__i")) & (F.col("__i") < p["__to"]))[0]
    )
    at = F.col("__i") - F.col("__p.__from")
    return placed.select(
        *(pieces[c] if c != "length" else F.col(c) for c in pieces.columns),
        (F.col("__p.__first") + F.floor(at / F.col("__p.__each"))).cast("long").alias("sequence_id"),
        (F.col("__p.__offset") + F.col("length") * (at % F.col("__p.__each"))).cast("long").alias("offset"),
    )


def pack_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokenise, cut and pack a table of documents; one row for each piece, with its ``ids``."""
    spark = documents.sparkSession
    # Files with columns of their own: counting and numbering pieces doesn't read their ids.
    out = f"{fresh_root(spark, 'pieces')}/pieces"
    cut(documents.select("doc_id", "text"), tokenizer_file(folder)).write.parquet(out)
    return pack(spark.read.parquet(out), ["doc_id", "piece"])


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as 32-bit numbers, lowest byte first."""
    at = pieces.columns.index("ids")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(at)
            flat, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield batch.set_column(at, "ids_crc32", sums)

    fields = [T.StructField("ids_crc32", T.LongType()) if f.name == "ids" else f for f in pieces.schema.fields]
    return pieces.mapInArrow(work, T.StructType(fields))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    return with_checksums(pack_documents(read_documents(spark, root)))
