"""Near duplicates by SimHash fingerprints of 64 bits.

Every shingle of a text has a 64-bit hash, and a fingerprint bit is set if most
of these hashes have it.  Texts whose fingerprints differ in few bits are linked.

Comparing all fingerprints would take the square of their number.  The bits are
therefore seen as segments on a ring, one more than the bits that may differ.
Going round the ring from some segment, the differences summed up
so far then stay within their share of the whole distance at every step: none in the first segment,
at most one in the first two, and so on.  So fingerprints are brought together in groups that share a segment
and half of the next one.  Where many do, as copies with small changes do, the bits that they don't share form a
smaller ring, and the group is divided by its segments in the same way, as often as needed.  In the groups
that are left, pairs that break the chain are dropped and the rest are compared in full.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.corpus import map_texts, read_documents
from cadenza.operators.components import connected_components

BITS = 64
#: Words in a shingle, and bits that linked fingerprints may differ in.
SHINGLE, DISTANCE = 3, 2
SEED = 42
#: Fingerprints in a group that is not divided any more.
GROUP = 32


def fingerprint(text: str, size: int = SHINGLE) -> int:
    """The fingerprint as a signed number; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    digest, n = xxhash.xxh64_intdigest, max(len(words) - size + 1, 1)
    set_bits = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        pairs = zip(starts[k : min(k + (1 << 16), n)], starts[k + size :] or starts[-1:])
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in pairs], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprints(df: DataFrame, text: str = "text", out: str = "fingerprint", size: int = SHINGLE) -> DataFrame:
    """Replace a text column by its fingerprint; a null text counts as empty."""

    def work(texts: list[str]) -> list[pa.Array]:
        return [pa.array([fingerprint(t, size) for t in texts], pa.int64())]

    return map_texts(df, text, work, f"{out} bigint")


def _bits(value: str | Column, start: int, size: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << size) - 1))


def _ring(bits: int, distance: int) -> list[tuple[int, int]]:
    """Start and size of each segment."""
    bounds = [bits * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _divided(groups: DataFrame, bits: int, distance: int) -> tuple[DataFrame, int]:
    """Divide groups by the lowest ``bits`` of ``rest``; returns them with the bits that their members don't share yet, and how many these are."""
    ring, ways, most = _ring(bits, distance), [], 0
    for i, (start, size) in enumerate(ring):
        after, length = ring[(i + 1) % len(ring)]
        half = length // 2
        for begin, width in ((after, half), (after + half, length - half)):
            left, at = F.lit(0).cast("long"), 0
            taken = sorted([(start, size), (begin, width)])
            for a, b in zip([0, *(x + n for x, n in taken)], [*(x for x, _ in taken), bits]):
                if b > a:
                    left = left.bitwiseOR(F.shiftleft(_bits("rest", a, b - a), at))
                    at += b - a
            most = max(most, at)
            shared = F.xxhash64("group", F.lit(len(ways)), _bits("rest", start, size), _bits("rest", begin, width))
            ways.append(F.struct(shared.alias("group"), left.alias("rest"), F.coalesce("turn", F.lit(i)).alias("turn")))
    return groups.select("f", F.explode(F.array(*ways)).alias("way")).select("f", "way.*"), most


def links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs ``a, b`` of fingerprints within the distance of each other, ``a`` the smaller one.

    ``values`` has one column of different fingerprints, without null.  Pairs may repeat.
    """
    if not 0 < distance < 8:
        raise ValueError("the distance must be between 1 and 7 bits")
    ring, differ = _ring(BITS, distance), F.col("a").bitwiseXOR(F.col("b"))
    chains = []
    for i in range(len(ring)):
        steps = [F.bit_count(_bits(differ, *ring[(i + k) % len(ring)])) for k in range(len(ring))]
        so_far = [sum(steps[1 : k + 1], steps[0]) <= distance * (k + 1) // len(ring) for k in range(len(ring))]
        chains.append(F.when(F.col("turn") == i, reduce(lambda a, b: a & b, so_far)))
    left, bits, found = values.toDF("f").select("f", F.lit(0).cast("long").alias("group"), F.col("f").alias("rest"), F.lit(None).cast("int").alias("turn")), BITS, []
    while True:
        groups, bits = _divided(left, bits, distance)
        sizes = groups.groupBy("group").count().where("count > 1")
        groups = groups.join(sizes, "group").checkpoint()
        last = bits <= 2 * len(ring)  # segments of a single bit; a group has 2 ** bits members at most
        near = groups if last else groups.where(F.col("count") <= GROUP)
        pairs = near.select("group", "turn", F.col("f").alias("a")).join(near.select("group", F.col("f").alias("b")), "group").where("a < b")
        found.append(pairs.where(F.coalesce(*chains)).where(F.bit_count(differ) <= distance).select("a", "b"))
        left = groups.where(F.col("count") > GROUP).drop("count")
        if last or left.isEmpty():
            return reduce(DataFrame.union, found)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id``, the smallest key that links lead to, for every row.

    Repeated rows get equal results.  A null key is ignored as a component's name unless
    the whole component has no other.  A null text counts as empty, and texts without words are linked with
    each other.
    """
    from cadenza.sources.tables import checkpoint_root

    checkpoint_root(df.sparkSession)
    found = fingerprints(df.select(key, text), text, size=size).checkpoint()
    values = found.groupBy("fingerprint").agg(F.min(key).alias("__first")).checkpoint()
    components = connected_components(links(values.select("fingerprint"), distance))
    values = values.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
    values = values.withColumn("component", F.coalesce("component", "fingerprint"))
    names = values.groupBy("component").agg(F.min("__first").alias("component_id"))
    return found.join(values.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id"
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    found = near_duplicates(read_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
