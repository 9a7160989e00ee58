"""Comparison helpers: run plain SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cadenza import schema as S


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in S.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    out = [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    con.close()
    return out


def same_bag(a, b):
    return Counter(a) == Counter(b)


#: Unicode's White_Space characters.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def lower(text):
    """Lower case, one character at a time."""
    return "".join("i" if c == "İ" else c.lower() for c in text)


def key_of(text):
    """Text without outer white space, with single spaces inside and in lower case."""
    spaced = "".join(" " if c in WHITE_SPACE else c for c in text)
    return lower(" ".join(word for word in spaced.split(" ") if word))


def most(df, metric):
    """The largest value that one step of a query's plan counted under ``metric`` when all its rows were read."""
    query = df._jdf.queryExecution()
    query.toRdd().count()

    def values(node):
        found = node.metrics().get(metric)
        if found.isDefined():
            yield found.get().value()
        kind = node.getClass().getSimpleName()
        inner = node.executedPlan() if kind == "AdaptiveSparkPlanExec" else node.plan() if kind.endswith("QueryStageExec") else None
        for child in [inner] if inner else [node.children().apply(i) for i in range(node.children().size())]:
            yield from values(child)

    return max(values(query.executedPlan()))
