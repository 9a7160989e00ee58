"""Constraint counts by day against a full audit of what is left after each day."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cadenza import schema as S
from cadenza.plans import health as H
from cadenza.sources.snapshots import Snapshots
from cadenza.streaming import logs as L
from data import data_dir
from helpers import norm, rows_of, same_bag


def audit(db):
    """Violating rows of each constraint, by counting."""
    for t in S.CATALOGUE:
        rows = db[t.name]
        for c in t.required:
            yield t.name, "not_null", c, sum(r[c] is None for r in rows)
        for c, n in t.limits:
            yield t.name, "length", c, sum(len((r[c] or "").rstrip(" ")) > n for r in rows)
        keys = Counter(tuple(r[k] for k in t.key) for r in rows)
        yield t.name, "primary_key", ",".join(t.key), sum(n for k, n in keys.items() if n > 1 or None in k)
        for c in t.unique:
            yield t.name, "unique", c, sum(n for k, n in Counter(r[c] for r in rows).items() if n > 1 and k is not None)
        for ref in t.refs:
            held = {r[ref.parent_column] for r in db[ref.parent]}
            yield t.name, "foreign_key", ref.column, sum(r[ref.column] is not None and r[ref.column] not in held for r in rows)


def remove(db, request):
    """Take out every row that names the id, and what hangs on it."""
    column = f"{request['kind']}_id"
    value = request[column]
    if value is None:
        return
    tracks = {r["track_id"] for r in db["tracks"] if r["album_id"] == value} if column == "album_id" else set()
    for name, rows in db.items():
        db[name] = [r for r in rows if r.get(column) != value and r.get("track_id") not in tracks]


def counts_by_date(root):
    db = {t.name: pq.read_table(f"{root}/{t.name}.parquet").to_pylist() for t in S.CATALOGUE}
    dates = {}
    for r in pq.read_table(f"{root}/removals.parquet").to_pylist():
        dates.setdefault(norm(r["requested_at"]).date(), []).append(r)
    for date, requests in sorted(dates.items()):
        for r in requests:
            remove(db, r)
        yield from ((date, *row) for row in audit(db))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_date_matches_a_full_audit(spark, scale):
    want = list(counts_by_date(data_dir(scale)))
    assert len(want) % 40 == 0 and same_bag(rows_of(L.catalogue_health_over_time_at(spark, data_dir(scale))), want)


def test_restart_counts_nothing_twice(spark, scratch, monkeypatch):
    root, log = data_dir("sf0.001"), f"{scratch}/tables/removals.parquet"
    os.makedirs(log)
    for t in S.CATALOGUE:
        os.symlink(f"{root}/{t.name}.parquet", f"{scratch}/tables/{t.name}.parquet")
    rows = pq.read_table(f"{root}/removals.parquet")
    pq.write_table(rows.slice(10), f"{log}/first.parquet")
    commit = Snapshots.commit

    def stop_after_commit(*args, **more):
        commit(*args, **more)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Snapshots, "commit", stop_after_commit)
        with pytest.raises(Exception, match="stopped"):
            L.catalogue_health_over_time(spark, f"{scratch}/tables", f"{scratch}/out")
    pq.write_table(rows.slice(0, 10), f"{log}/late.parquet")
    got = L.catalogue_health_over_time(spark, f"{scratch}/tables", f"{scratch}/out")
    assert Snapshots(spark, f"{scratch}/out", root).records("removals").count() == rows.num_rows
    assert same_bag(rows_of(got), list(counts_by_date(root)))


def test_tables_are_dealt_by_key(spark):
    """However many rows a table has, a task counts one part; rows that share a key or lack it are marked on the way."""
    rows = spark.createDataFrame([(i, 1, None) for i in (1, 2, 2, 3, 4, 5)] + [(None, 1, None)], "compilation_id long, track_id long, __rm long")
    slim = H._slim(rows, S.table("compilation_track"), 7)
    assert slim.rdd.getNumPartitions() == 7
    assert sorted(str(r.compilation_id) for r in slim.where("__shared").collect()) == ["2", "2", "None"]
