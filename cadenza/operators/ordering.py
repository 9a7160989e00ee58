"""Global orderings without a single-partition window.

A ``row_number()`` over a whole table moves every row to one task.  These
operators range-partition the data instead, number rows inside each
partition, and add per-partition offsets taken from a table with one row per
partition (its size is bounded by the partition count, not by the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import checkpoint_root

ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def arrival_key(df: DataFrame) -> DataFrame:
    """Tag rows read from Parquet with their arrival position.

    The position is (file path, row index in the file): the order in which a
    log's rows were written, independent of how Spark splits the files.
    """
    return df.withColumn("__file", F.col("_metadata.file_path")).withColumn(
        "__row", F.col("_metadata.row_index")
    )


def _ranged(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    # Without a number given, small neighbouring partitions are merged, so that a short table isn't read
    # in hundreds of parts by every later step.  The numbering below reads the same partitions twice, so they are pinned
    # with a reliable checkpoint in the shared checkpoint folder.
    by = [partitions, *order] if partitions else order
    return df.repartitionByRange(*by).sortWithinPartitions(*order).checkpoint(eager=True)


def dense_positions(
    df: DataFrame, order: list[str], out: str = "position", start: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in the order of ``order`` (unique keys)."""
    ranged = _ranged(df, order, partitions)
    tagged = ranged.withColumn("__p", F.spark_partition_id()).withColumn(
        "__i", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__p",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    local = F.col("__i") - F.shiftleft(F.col("__p").cast("bigint"), ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "__p")
        .withColumn(out, (start_col + F.col("__off") + local + 1).cast("bigint"))
        .drop("__p", "__i", "__off")
    )


def previous_max(df: DataFrame, order: list[str], value: str, out: str = "previous_max",
                 partitions: int | None = None) -> DataFrame:
    """Add, to each row, the maximum of ``value`` over all rows before it in ``order``.

    Two passes: the per-partition maxima (one row per partition) give each
    partition its starting value, and a window within each partition carries the
    running maximum through its rows.  Nothing moves to a single task.
    """
    ranged = _ranged(df, order, partitions).withColumn("__p", F.spark_partition_id())
    maxima = ranged.groupBy("__p").agg(F.max(value).alias("__m"))
    seeds = maxima.select(
        "__p", F.max("__m").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)).alias("__seed")
    )
    seeded = ranged.join(F.broadcast(seeds), "__p")
    earlier = Window.partitionBy("__p").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return seeded.withColumn(out, F.greatest("__seed", F.max(value).over(earlier)).cast("bigint")).drop("__p", "__seed")
