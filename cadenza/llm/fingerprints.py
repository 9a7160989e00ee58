"""SimHash fingerprints of documents, computed with built-in functions only.

Every word votes for or against each bit of the fingerprint by the bits of its
hash, with its length as the weight, so short frequent words count less.  Votes
for two bits are summed in one 64-bit number, which no text is long
enough to overflow, and the sums are taken on the side that reads the text, so only one row of sums for each
text is shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS, HALF = 64, 32
PAIR = 1 | 1 << HALF
WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def fingerprints(df: DataFrame, keys: list[str], text: str = "text", out: str = "fingerprint") -> DataFrame:
    """One row for each distinct ``keys``, with the fingerprint of its text as a signed number.

    A text without words, or a null one, has fingerprint 0.  If several rows share their keys, their words count together.
    """
    terms = df.select(*keys, F.explode_outer(F.split(F.coalesce(F.col(text), F.lit("")), WORDS)).alias("__term"))
    terms = terms.select(*keys, F.length("__term").cast("long").alias("__weight"), F.xxhash64("__term").alias("__hash"))
    votes = [
        F.sum(F.shiftrightunsigned("__hash", i).bitwiseAND(F.lit(PAIR)) * F.col("__weight")).alias(f"__v{i}") for i in range(HALF)
    ]
    sums = terms.groupBy(*keys).agg(F.sum("__weight").alias("__all"), *votes)

    def bit(i: int) -> Column:
        votes = F.shiftrightunsigned(f"__v{i % HALF}", HALF) if i >= HALF else F.col(f"__v{i}").bitwiseAND(F.lit((1 << HALF) - 1))
        return F.when(2 * votes > F.col("__all"), F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long")).otherwise(F.lit(0).cast("long"))

    return sums.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS))).alias(out))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within(queries: DataFrame, values: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """All pairs ``query, value, distance`` of fingerprints that differ in at most ``radius`` bits.

    Both tables have one column of fingerprints; repeats and nulls are ignored.  The bits
    are cut into blocks, and there is a table for each choice of blocks that can be free of differences, with
    these blocks in front as the key.  More blocks than ``radius + 2`` make
    longer keys and more tables.
    """
    n = blocks or radius + 2
    if n <= radius:
        raise ValueError("there must be more blocks than bits that may differ")
    cuts = [BITS * i // n for i in range(n + 1)]
    tables = []
    for t, equal in enumerate(combinations(range(n), n - radius)):
        mask = sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in equal)
        mask -= (mask >> BITS - 1) << BITS
        tables.append(F.struct(F.lit(t).alias("t"), F.col("f").bitwiseAND(F.lit(mask).cast("long")).alias("front")))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        return df.toDF("f").dropna().distinct().select(F.col("f").alias(name), F.explode(F.array(*tables)).alias("k")).select(name, "k.*")

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("value")))
    pairs = keyed(queries, "query").join(keyed(values, "value"), ["t", "front"])
    return pairs.select("query", "value", distance.cast("int").alias("distance")).where(F.col("distance") <= radius).distinct()
