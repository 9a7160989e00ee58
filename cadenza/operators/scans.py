"""Ordered scans per key that stay parallel when one key is hot.

A window partitioned by key puts every row of a key into one task.  When a
single key can hold a large share of the rows (one email, one client), these
scans split each key's timeline into buckets of ``BUCKET_SPAN`` order units:

* inside a (key, bucket) the scan is an ordinary window, and
* what earlier (or later) buckets contribute comes from a small table with
  one row per (key, bucket), scanned with a window per key.

Both windows see bounded groups, so a hot key spreads over as many tasks as
it has buckets.  The results are exact.  Keys may be NULL; NULL keys form one
group, as in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SPAN = 1 << 16


def _bucket(order: str, span: int) -> Column:
    return F.floor(F.col(order) / F.lit(span)).cast("bigint")


def _attach(rows: DataFrame, per_bucket: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Join per-(key, bucket) columns onto rows; NULL keys match each other."""
    renamed = per_bucket.select(
        *[F.col(k).alias(f"__ck{i}") for i, k in enumerate(keys)], F.col("__b").alias("__cb"), *cols)
    cond = [rows[k].eqNullSafe(renamed[f"__ck{i}"]) for i, k in enumerate(keys)]
    cond.append(rows["__b"] == renamed["__cb"])
    return rows.join(renamed, cond, "left").drop(*[f"__ck{i}" for i in range(len(keys))], "__cb")


def _by_bucket(keys: list[str], lo, hi) -> Window:
    return Window.partitionBy(*keys).orderBy("__b").rowsBetween(lo, hi)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                span: int | None = None) -> DataFrame:
    """Sum of ``value`` over the key's rows up to and including each row, in ``order``."""
    b = df.withColumn("__b", _bucket(order[0], span or BUCKET_SPAN))
    totals = b.groupBy(*keys, "__b").agg(F.sum(value).alias("__t"))
    carry = totals.select(
        *keys, "__b",
        F.coalesce(F.sum("__t").over(_by_bucket(keys, Window.unboundedPreceding, -1)), F.lit(0)).alias("__carry"))
    inside = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        _attach(b.withColumn("__in", F.sum(value).over(inside)), carry, keys, ["__carry"])
        .withColumn(out, F.col("__carry") + F.col("__in"))
        .drop("__b", "__in", "__carry")
    )


def last_before(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                span: int | None = None) -> DataFrame:
    """The last non-NULL ``value`` among the key's rows strictly before each row."""
    b = df.withColumn("__b", _bucket(order[0], span or BUCKET_SPAN))
    tails = b.where(F.col(value).isNotNull()).groupBy(*keys, "__b").agg(
        F.max_by(value, F.struct(*order)).alias("__last"))
    buckets = b.select(*keys, "__b").distinct()
    marks = _attach(buckets, tails, keys, ["__last"])
    carry = marks.select(
        *keys, "__b",
        F.last("__last", ignorenulls=True).over(_by_bucket(keys, Window.unboundedPreceding, -1)).alias("__carry"))
    inside = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        _attach(b.withColumn("__in", F.last(value, ignorenulls=True).over(inside)), carry, keys, ["__carry"])
        .withColumn(out, F.coalesce("__in", "__carry"))
        .drop("__b", "__in", "__carry")
    )


def next_after(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
               span: int | None = None) -> DataFrame:
    """The smallest non-NULL ``value`` among the key's rows strictly after each row.

    Rows are walked from the last to the first, so that each adds to what is known; a frame from
    the next row to the end would be read again for every row.
    """
    b = df.withColumn("__b", _bucket(order[0], span or BUCKET_SPAN))
    heads = b.groupBy(*keys, "__b").agg(F.min(value).alias("__m"))
    later = Window.partitionBy(*keys).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    carry = heads.select(*keys, "__b", F.min("__m").over(later).alias("__carry"))
    inside = Window.partitionBy(*keys, "__b").orderBy(*(F.desc(c) for c in order)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        _attach(b.withColumn("__in", F.min(value).over(inside)), carry, keys, ["__carry"])
        .withColumn(out, F.least("__in", "__carry"))
        .drop("__b", "__in", "__carry")
    )


def last_known(df: DataFrame, keys: list[str], order: list[str], values: list[str], span: int | None = None) -> DataFrame:
    """Fill each NULL in ``values`` with the last non-NULL value of the key's rows before it."""
    b = df.withColumn("__b", _bucket(order[0], span or BUCKET_SPAN))
    tails = b.groupBy(*keys, "__b").agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(f"__t{i}") for i, v in enumerate(values)])
    carry = tails.select(*keys, "__b", *[
        F.last(f"__t{i}", ignorenulls=True).over(_by_bucket(keys, Window.unboundedPreceding, -1)).alias(f"__c{i}")
        for i in range(len(values))])
    inside = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seen = b.withColumns({v: F.last(v, ignorenulls=True).over(inside) for v in values})
    carried = [f"__c{i}" for i in range(len(values))]
    return _attach(seen, carry, keys, carried).withColumns(
        {v: F.coalesce(v, f"__c{i}") for i, v in enumerate(values)}).drop("__b", *carried)
