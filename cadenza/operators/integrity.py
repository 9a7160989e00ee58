"""Key and constraint checks as data jobs.

Parquet stores whatever it is given, so the declared constraints (required
columns, length limits, primary keys, unique columns and references) are
checked here by reading the data.  Each check returns the violating rows or
keys, so the same functions serve as audits and as gates before a write.

All checks are driven by the declarations in ``cadenza.schema`` and work for
any table listed there.  Every check is a single scan plus, where needed, one
partially aggregated shuffle: group counts are combined map-side, so a key that
holds a third of a table costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.functions.text import length_without_trailing_spaces

Db = Mapping[str, DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_columns(decl: S.Table) -> Column:
    """Array of the names of the required columns that are NULL in a row."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in decl.required]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def over_limit_columns(decl: S.Table) -> Column:
    """Array of (column, length) for the limited columns over their limit in a row."""
    items = [
        F.when(
            length_without_trailing_spaces(c) > n,
            F.struct(F.lit(c).alias("column_name"), length_without_trailing_spaces(c).alias("char_length")),
        )
        for c, n in decl.limits
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def not_null_violations(df: DataFrame, decl: S.Table) -> DataFrame:
    """One row per (stored row, required column that is NULL in it)."""
    any_null = F.lit(False)
    for c in decl.required:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).select(
        F.lit(decl.name).alias("table_name"),
        F.explode(null_columns(decl)).alias("column_name"),
        F.col(decl.first_column).cast("bigint").alias("row_key"),
    )


def length_violations(df: DataFrame, decl: S.Table) -> DataFrame:
    """One row per (stored row, text column longer than its declared limit)."""
    if not decl.limits:
        return None
    return (
        df.select(
            F.col(decl.first_column).cast("bigint").alias("row_key"),
            F.explode(over_limit_columns(decl)).alias("v"),
        )
        .select(
            F.lit(decl.name).alias("table_name"),
            F.col("v.column_name").alias("column_name"),
            "row_key",
            F.col("v.char_length").cast("int").alias("char_length"),
        )
    )


def bad_keys(df: DataFrame, decl: S.Table) -> DataFrame:
    """Key values held by several rows, or containing a NULL, with their ``row_count``; only key columns are shuffled."""
    has_null = F.lit(False)
    for k in decl.key:
        has_null = has_null | F.col(k).isNull()
    counted = df.groupBy(*decl.key).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return counted.where((F.col("row_count") > 1) | has_null)


def primary_key_groups(df: DataFrame, decl: S.Table) -> DataFrame:
    """Key values held by several rows, or containing a NULL, with how many different rows hold them.

    ``row_count`` is the number of stored rows with the key and ``distinct_rows``
    the number of different rows among them.  Whole rows are compared only for
    these keys, and exact copies collapse map-side.
    """
    bad = bad_keys(df, decl).select(*(F.col(k).alias(f"__{k}") for k in decl.key))
    same_key = F.lit(True)
    for k in decl.key:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"__{k}"))
    exact = df.join(bad, same_key, "left_semi").groupBy(*decl.column_names).agg(F.count(F.lit(1)).alias("__copies"))
    groups = exact.groupBy(*decl.key).agg(
        F.sum("__copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    key2 = F.col(decl.key[1]).cast("bigint") if len(decl.key) > 1 else F.lit(None).cast("bigint")
    return groups.select(
        F.lit(decl.name).alias("table_name"),
        F.col(decl.key[0]).cast("bigint").alias("key1"),
        key2.alias("key2"),
        "row_count",
        "distinct_rows",
    )


def unique_violations(df: DataFrame, decl: S.Table, column: str) -> DataFrame:
    """Non-NULL values of a unique column held by more than one row (exact match)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(decl.name).alias("table_name"), F.col(column).alias("value"), "row_count")
    )


def foreign_key_violations(child: DataFrame, parent: DataFrame, decl: S.Table, ref: S.Ref) -> DataFrame:
    """Non-NULL reference values that match no parent row, with their child row count.

    Child and parent values meet in one aggregate, combined map-side, so a hot value (one compilation
    holding a tenth of all links) is a few rows when shuffled, and a task holds each value once.
    """
    def values(df: DataFrame, column: str, children: int) -> DataFrame:
        return df.where(F.col(column).isNotNull()).select(
            F.col(column).alias("__value"), F.lit(children).alias("__children"), F.lit(1 - children).alias("__parents"))

    met = values(child, ref.column, 1).unionByName(values(parent, ref.parent_column, 0)).groupBy("__value").agg(
        F.sum("__children").alias("row_count"), F.sum("__parents").alias("__parents"))
    return met.where("__parents = 0").select(
        F.lit(decl.name).alias("child_table"),
        F.lit(ref.column).alias("fk_column"),
        F.col("__value").cast("bigint").alias("fk_value"),
        "row_count",
    )


# --- checks over a whole database --------------------------------------------


def _decls(names: Iterable[str] | None, default: tuple[S.Table, ...] = S.ALL_TABLES) -> list[S.Table]:
    return [S.table(n) for n in names] if names is not None else list(default)


def check_not_null(db: Db, names: Iterable[str] | None = None) -> DataFrame:
    return _union([not_null_violations(db[t.name], t) for t in _decls(names)])


def check_length(db: Db, names: Iterable[str] | None = None) -> DataFrame:
    parts = [length_violations(db[t.name], t) for t in _decls(names) if t.limits]
    return _union(parts)


def check_primary_key(db: Db, names: Iterable[str] | None = None) -> DataFrame:
    return _union([primary_key_groups(db[t.name], t) for t in _decls(names)])


def check_unique(db: Db, names: Iterable[str] | None = None) -> DataFrame:
    parts = [unique_violations(db[t.name], t, c) for t in _decls(names) for c in t.unique]
    return _union(parts)


def check_foreign_key(db: Db, names: Iterable[str] | None = None) -> DataFrame:
    parts = [
        foreign_key_violations(db[t.name], db[r.parent], t, r)
        for t in _decls(names) for r in t.refs
    ]
    return _union(parts)


def integrity_audit(db: Db, names: Iterable[str] | None = None) -> DataFrame:
    """Violating-row counts for every declared constraint, zeros included.

    NULL and length counts come from one aggregate per table; key, unique and
    reference counts are sums over the grouped checks.  Every part is a global
    aggregate, so each constraint yields exactly one row even when it holds.
    """
    parts: list[DataFrame] = []
    for t in _decls(names):
        df = db[t.name]
        rows = []
        aggs = []
        for i, c in enumerate(t.required):
            aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n{i}"))
            rows.append((F.lit("not_null"), F.lit(c), f"n{i}"))
        for i, (c, n) in enumerate(t.limits):
            aggs.append(F.sum(F.when(length_without_trailing_spaces(c) > n, 1).otherwise(0)).alias(f"l{i}"))
            rows.append((F.lit("length"), F.lit(c), f"l{i}"))
        per_row = df.agg(*aggs).select(
            F.inline(F.array(*[
                F.struct(
                    F.lit(t.name).alias("table_name"),
                    kind.alias("constraint_kind"),
                    col.alias("columns"),
                    F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias("violating_rows"),
                )
                for kind, col, a in rows
            ]))
        )
        parts.append(per_row)
        parts.append(
            bad_keys(df, t).agg(F.sum("row_count").alias("n")).select(
                F.lit(t.name).alias("table_name"),
                F.lit("primary_key").alias("constraint_kind"),
                F.lit(",".join(t.key)).alias("columns"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
            )
        )
        for c in t.unique:
            parts.append(
                unique_violations(df, t, c).agg(F.sum("row_count").alias("n")).select(
                    F.lit(t.name).alias("table_name"),
                    F.lit("unique").alias("constraint_kind"),
                    F.lit(c).alias("columns"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
                )
            )
        for r in t.refs:
            parts.append(
                foreign_key_violations(df, db[r.parent], t, r).agg(F.sum("row_count").alias("n")).select(
                    F.lit(t.name).alias("table_name"),
                    F.lit("foreign_key").alias("constraint_kind"),
                    F.lit(r.column).alias("columns"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
                )
            )
    return _union(parts)
