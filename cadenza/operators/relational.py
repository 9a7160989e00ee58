"""Relational building blocks that need more than a single Spark call.

Everything here is a DataFrame-to-DataFrame function built from joins,
aggregates and scalar subqueries; none collects data to the Spark driver.
Join strategies are left to Catalyst and adaptive execution, which broadcast a
side only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, key: str, sub: DataFrame, sub_key: str) -> DataFrame:
    """``key NOT IN (SELECT sub_key FROM sub)`` with SQL's NULL rules.

    A plain anti join is not enough: one NULL in the subquery empties the
    result, and a NULL key survives only an empty subquery.  The subquery is
    reduced to its distinct keys before the anti join, and two global counts
    (rows and non-NULL keys) decide the NULL cases as scalar subqueries.
    """
    stats = sub.agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.count(F.col(sub_key)).alias("m")).alias("s")
    ).scalar()
    n, m = stats.getField("n"), stats.getField("m")
    keys = sub.where(F.col(sub_key).isNotNull()).select(F.col(sub_key).alias("__k")).distinct()
    kept = df.join(keys, F.col(key) == F.col("__k"), "left_anti")
    return kept.where((n == 0) | ((n == m) & F.col(key).isNotNull()))


def keep_equal_to_min(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the global minimum of ``col`` (all ties kept).

    The minimum is a scalar subquery evaluated once, so no single-partition
    window is needed.  If every value is NULL nothing is kept.
    """
    m = df.agg(F.min(col)).scalar()
    return df.where(F.col(col) == m)


def held_only(rows: DataFrame, parents: DataFrame, key: str, by: str, most: int = 1 << 18) -> DataFrame:
    """Rows whose ``key`` the parents hold, also if one key has a large share of the rows.

    A key with more than ``most`` rows is dealt over several tasks by its values of ``by``.  The list of such keys is
    short, at most one for each ``most`` rows, and is therefore broadcast.
    """
    wide = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("__parts")).where("__parts > 1")
    parts = F.coalesce("__parts", F.lit(1))
    dealt = rows.join(F.broadcast(wide), key, "left").withColumn("__part", F.pmod(F.xxhash64(by), parts).cast("int"))
    places = parents.select(key).distinct().join(F.broadcast(wide), key, "left").select(
        key, F.explode(F.sequence(F.lit(0), parts - 1)).alias("__part"))
    return dealt.join(places, [key, "__part"], "left_semi").select(*rows.columns)


def parts_for(*tables: DataFrame, most: int = 1 << 18) -> int:
    """How many parts to deal tables into so that each gets about ``most`` rows, however large the tables are.

    Spark's own number of partitions is fixed, and before a shuffle it aggregates whole pieces of a file, so what
    one task holds would grow with the table.  ``repartition`` by key into this many parts ahead of an aggregate avoids both.
    """
    return sum(t.count() for t in tables) // most + 1


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of an ordering; planned as a per-partition top-k."""
    return df.orderBy(*order).limit(k)


def nest_ordered(
    child: DataFrame,
    key: str,
    value: str,
    order: str,
    out: str,
    distinct_values: bool = True,
) -> DataFrame:
    """Fold child values into one ordered list per key.

    With ``distinct_values`` each value appears once, at the position of its
    smallest ``order``.  Values are first reduced per (key, value) with a
    partial aggregate, so the per-key list holds distinct values only.
    """
    if distinct_values:
        child = child.groupBy(key, value).agg(F.min(order).alias("__o"))
    else:
        child = child.select(key, value, F.col(order).alias("__o"))
    folded = child.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("__o").alias("o"), F.col(value).alias("v"))))
        .alias("__pairs")
    )
    return folded.select(key, F.transform("__pairs", lambda p: p["v"]).alias(out))


def count_or_zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("bigint").alias(col)
