"""Merging rows that stand for the same thing into one, with everything that refers to them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schema as S


def survivors(df: DataFrame, id: str, key: Column) -> DataFrame:
    """``merged, survivor`` for each row whose key others share, the survivor included: the lowest id stays.

    NULL and empty keys match nothing.
    """
    keyed = df.select(F.col(id).alias("merged"), key.alias("__key")).where("__key <> ''")
    groups = keyed.groupBy("__key").agg(F.min("merged").alias("survivor"), F.max("merged").alias("__last")).where("survivor < __last")
    return keyed.join(groups, "__key").select("merged", "survivor")


def merge(db: Mapping[str, DataFrame], name: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """The table without merged rows, and every table that refers to it with its references moved to the survivors.

    Survivors stay as stored.  Where the reference is part of a key, moved rows can become equal; these are kept once.
    """
    decl = S.table(name)
    gone = mapping.where("merged <> survivor")
    found = {name: db[name].join(gone, F.col(decl.key[0]) == F.col("merged"), "left_anti")}
    for child, ref in S.references():
        if ref.parent == name:
            rows = found.get(child.name, db[child.name])
            moved = rows.join(gone, F.col(ref.column) == F.col("merged"), "left").withColumn(ref.column, F.coalesce("survivor", ref.column))
            moved = moved.select(*child.column_names)
            found[child.name] = moved.distinct() if ref.column in child.key else moved
    return found
