"""How many rows violate each declared constraint of the catalogue, day by day while removals thin it out.

Auditing the tables again for every day would read them as often as there are days.  Instead each row gets the
day it goes, once, and each constraint becomes a few numbers: the rows that violate it at the start, and by how many that
changes on which day.  Summing these up gives every day's count.

A row that only lacks or overfills a column stops violating when it goes.  A shared key stops being
shared when all but one of its rows are gone.  A reference is broken from the day its last parent row goes, or
from the start, until the row itself goes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.functions.text import length_without_trailing_spaces
from cadenza.operators.relational import parts_for
from cadenza.plans.maintenance import removal_times
from cadenza.sources.tables import checkpoint_root

#: Days that stand for the start and for never.
START, NEVER = -(1 << 62), 1 << 62


def _named(df: DataFrame, table: str, kind: str, columns: str) -> DataFrame:
    """Changes of one constraint: ``day`` and ``more`` from a table that has them."""
    return df.select(
        F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_kind"), F.lit(columns).alias("columns"),
        F.col("day").cast("long").alias("day"), F.col("more").cast("long").alias("more"))


def _steps(*steps: tuple[Column, Column]) -> Column:
    """Rows of ``day`` and ``more`` from pairs of columns."""
    return F.inline(F.array(*(F.struct(day.cast("long").alias("day"), more.cast("long").alias("more")) for day, more in steps)))


def _rules(decl: S.Table) -> list[tuple[str, str, Column]]:
    """Required columns and length limits: kind, column, and whether a row violates them."""
    rules = [("not_null", c, F.col(c).isNull()) for c in decl.required]
    return rules + [("length", c, F.coalesce(length_without_trailing_spaces(c) > n, F.lit(False))) for c, n in decl.limits]


def _slim(rows: DataFrame, decl: S.Table, parts: int) -> DataFrame:
    """What the counts need of a table, written down because every constraint reads it: no texts but unique ones.

    It is dealt by primary key into parts of bounded size, so that what a task holds doesn't grow with the table.
    ``__shared`` marks the few rows whose key is incomplete or held by other rows too.
    """
    kept = dict.fromkeys([*decl.key, *decl.unique, *(r.column for r in decl.refs)])
    slim = rows.select(*kept, "__rm", *(bad.alias(f"__bad{i}") for i, (*_, bad) in enumerate(_rules(decl)))).repartition(parts, *decl.key)
    incomplete = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in decl.key))
    return slim.withColumn("__shared", incomplete | (F.count(F.lit(1)).over(Window.partitionBy(*decl.key)) > 1)).checkpoint()


def _row_rules(rows: DataFrame, decl: S.Table) -> DataFrame:
    """A row violates these rules until it goes."""
    rules = _rules(decl)
    counted = rows.groupBy("__rm").agg(*(F.count(F.when(F.col(f"__bad{i}"), 1)).alias(f"n{i}") for i in range(len(rules))))
    steps = [
        F.struct(
            F.lit(decl.name).alias("table_name"), F.lit(kind).alias("constraint_kind"), F.lit(c).alias("columns"),
            day.cast("long").alias("day"), more.cast("long").alias("more"))
        for i, (kind, c, _) in enumerate(rules)
        for day, more in ((F.lit(START), F.col(f"n{i}")), (F.coalesce("__rm", F.lit(NEVER)), -F.col(f"n{i}")))
    ]
    return counted.select(F.inline(F.array(*steps)))


def _shared(rows: DataFrame, decl: S.Table, kind: str, key: list[str]) -> DataFrame:
    """Rows that share a key, or have a NULL in it; for unique columns NULL doesn't count."""
    incomplete = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in key))
    if kind == "unique":
        rows = rows.where(~incomplete)
    same = Window.partitionBy(*key)
    counted = rows.groupBy(*key, "__rm").agg(F.count(F.lit(1)).alias("n"))
    bad = counted.withColumn("all", F.sum("n").over(same)).where((F.col("all") > 1) | incomplete)
    left = F.col("all") - F.sum("n").over(same.orderBy(F.asc_nulls_last("__rm")))
    bad = bad.withColumns({"left": left, "__alone": ~incomplete})

    def violating(n: Column) -> Column:
        return F.when(F.col("__alone") & (n <= 1), 0).otherwise(n)

    less = violating(F.col("left")) - violating(F.col("left") + F.col("n"))
    steps = bad.select(_steps((F.lit(START), F.col("n")), (F.coalesce("__rm", F.lit(NEVER)), less)))
    return _named(steps, decl.name, kind, ",".join(key))


def _broken(child: DataFrame, parent: DataFrame, decl: S.Table, ref: S.Ref, parts: int) -> DataFrame:
    """Rows whose reference names no row of the parent table."""
    counted = child.where(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias("__key"), "__rm").agg(F.count(F.lit(1)).alias("n"))
    held = parent.select(F.col(ref.parent_column).alias("__key"), "__rm").repartition(parts, "__key")
    held = held.groupBy("__key").agg(F.max(F.coalesce("__rm", F.lit(NEVER))).alias("__until"))
    starts, ends = F.coalesce("__until", F.lit(START)), F.coalesce("__rm", F.lit(NEVER))
    broken = counted.repartition(parts, "__key").join(held, "__key", "left").where(starts < ends)
    return _named(broken.select(_steps((starts, F.col("n")), (ends, -F.col("n")))), decl.name, "foreign_key", ref.column)


def health_by_day(db: Mapping[str, DataFrame], removals: DataFrame, day: str = "day") -> DataFrame:
    """``day, table_name, constraint_kind, columns, violating_rows`` after the removals of each day, zeros included.

    ``removals`` is the removal log with a whole number for the day.  A removal takes every row that names its id, whether or not
    the id's own table holds it.
    """
    checkpoint_root(removals.sparkSession)
    tagged = removal_times(db, removals, day, stored_only=False)
    parts_of = {t.name: parts_for(db[t.name]) for t in S.CATALOGUE}
    tagged = {t.name: _slim(tagged[t.name], t, parts_of[t.name]) for t in S.CATALOGUE}
    parts = []
    for t in S.CATALOGUE:
        parts.append(_row_rules(tagged[t.name], t))
        parts.append(_shared(tagged[t.name].where("__shared"), t, "primary_key", list(t.key)))
        parts += [_shared(tagged[t.name], t, "unique", [c]) for c in t.unique]
        parts += [_broken(tagged[t.name], tagged[r.parent], t, r, max(parts_of[t.name], parts_of[r.parent])) for r in t.refs]
    name = ["table_name", "constraint_kind", "columns"]
    constraints = F.array(*(
        F.struct(*(F.lit(x).alias(n) for x, n in zip((t.name, kind, columns), name)))
        for t in S.CATALOGUE
        for kind, columns in [*(("not_null", c) for c in t.required), *(("length", c) for c, _ in t.limits), ("primary_key", ",".join(t.key)),
                              *(("unique", c) for c in t.unique), *(("foreign_key", r.column) for r in t.refs)]
    ))
    wanted = removals.select(F.col(day).cast("long").alias("day")).distinct().select("day", F.inline(constraints), F.lit(0).cast("long").alias("more"), F.lit(1).alias("__wanted"))
    changes = reduce(DataFrame.unionByName, parts).withColumn("__wanted", F.lit(0)).unionByName(wanted)
    changes = changes.groupBy(*name, "day").agg(F.sum("more").alias("more"), F.max("__wanted").alias("__wanted"))
    so_far = F.sum("more").over(Window.partitionBy(*name).orderBy("day"))  # one row for each day
    return changes.withColumn("violating_rows", so_far).where("__wanted = 1").select("day", *name, "violating_rows")
