"""Constraint audits over the stored catalogue and directory.

``<check>_at(spark, root)`` runs one check over all ten tables under ``root``.
The ``*_SQL`` constants state the same checks in plain SQL, built from the
same declarations, as an independent statement for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza import schema as S
from cadenza.operators import integrity as I
from cadenza.sources.tables import Tables


def check_not_null_at(spark: SparkSession, root: str) -> DataFrame:
    return I.check_not_null(Tables(spark, root))


def check_length_at(spark: SparkSession, root: str) -> DataFrame:
    return I.check_length(Tables(spark, root))


def check_primary_key_at(spark: SparkSession, root: str) -> DataFrame:
    return I.check_primary_key(Tables(spark, root))


def check_unique_at(spark: SparkSession, root: str) -> DataFrame:
    return I.check_unique(Tables(spark, root))


def check_foreign_key_at(spark: SparkSession, root: str) -> DataFrame:
    return I.check_foreign_key(Tables(spark, root))


def integrity_audit_at(spark: SparkSession, root: str) -> DataFrame:
    return I.integrity_audit(Tables(spark, root))


# --- the same checks in SQL ---------------------------------------------------


def _not_null_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, CAST({t.first_column} AS BIGINT) AS row_key "
        f"FROM {t.name} WHERE {c} IS NULL"
        for t in S.ALL_TABLES for c in t.required
    )


def _length_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, CAST({t.first_column} AS BIGINT) AS row_key, "
        f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS char_length FROM {t.name} WHERE length(rtrim({c}, ' ')) > {n}"
        for t in S.ALL_TABLES for c, n in t.limits
    )


def _primary_key_sql() -> str:
    parts = []
    for t in S.ALL_TABLES:
        cols = ", ".join(t.column_names)
        k1 = t.key[0]
        k2 = t.key[1] if len(t.key) > 1 else "NULL"
        null_test = " OR ".join(f"{k} IS NULL" for k in t.key)
        group = ", ".join(t.key)
        parts.append(
            f"SELECT '{t.name}' AS table_name, CAST({k1} AS BIGINT) AS key1, CAST({k2} AS BIGINT) AS key2, "
            f"CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows "
            f"FROM (SELECT {cols}, count(*) AS c FROM {t.name} GROUP BY {cols}) "
            f"GROUP BY {group} HAVING sum(c) > 1 OR {null_test}"
        )
    return "\nUNION ALL\n".join(parts)


def _unique_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS table_name, {c} AS value, count(*) AS row_count FROM {t.name} "
        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t in S.ALL_TABLES for c in t.unique
    )


def _foreign_key_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t.name}' AS child_table, '{r.column}' AS fk_column, CAST({r.column} AS BIGINT) AS fk_value, "
        f"count(*) AS row_count FROM {t.name} WHERE {r.column} IS NOT NULL AND {r.column} NOT IN "
        f"(SELECT {r.parent_column} FROM {r.parent} WHERE {r.parent_column} IS NOT NULL) GROUP BY {r.column}"
        for t, r in S.references()
    )


def _audit_sql() -> str:
    parts = []
    for t in S.ALL_TABLES:
        for c in t.required:
            parts.append(f"SELECT '{t.name}', 'not_null', '{c}', (SELECT count(*) FROM {t.name} WHERE {c} IS NULL)")
        for c, n in t.limits:
            parts.append(
                f"SELECT '{t.name}', 'length', '{c}', "
                f"(SELECT count(*) FROM {t.name} WHERE length(rtrim({c}, ' ')) > {n})"
            )
        cols = ", ".join(t.column_names)
        group = ", ".join(t.key)
        null_test = " OR ".join(f"{k} IS NULL" for k in t.key)
        parts.append(
            f"SELECT '{t.name}', 'primary_key', '{','.join(t.key)}', (SELECT coalesce(sum(n), 0) FROM "
            f"(SELECT {group}, count(*) AS n FROM {t.name} GROUP BY {group} HAVING count(*) > 1 OR {null_test}))"
        )
        for c in t.unique:
            parts.append(
                f"SELECT '{t.name}', 'unique', '{c}', (SELECT coalesce(sum(n), 0) FROM "
                f"(SELECT {c}, count(*) AS n FROM {t.name} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"
            )
        for r in t.refs:
            parts.append(
                f"SELECT '{t.name}', 'foreign_key', '{r.column}', (SELECT count(*) FROM {t.name} "
                f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN "
                f"(SELECT {r.parent_column} FROM {r.parent} WHERE {r.parent_column} IS NOT NULL))"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT col0 AS table_name, col1 AS constraint_kind, col2 AS columns, "
        f"CAST(col3 AS BIGINT) AS violating_rows FROM ({body}) AS a(col0, col1, col2, col3)"
    )


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_LENGTH_SQL = _length_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEY_SQL = _foreign_key_sql()
INTEGRITY_AUDIT_SQL = _audit_sql()
