import os
import time

import pyarrow.parquet as pq
import pytest

import catalogue_model as CM
from cadenza import schema as S
from cadenza.plans.maintenance import apply_removal_log, apply_removals
from cadenza.sources.snapshots import Snapshots
from cadenza.sources.tables import Tables, fresh_root
from cadenza.streaming import logs as L
from data import data_dir
from directory_model import simulate
from helpers import duck, rows_of, same_bag


def arrival_requests(path_files):
    seen, reqs = set(), []
    for f in path_files:
        for r in pq.read_table(f).to_pylist():
            if r["seq"] not in seen:
                seen.add(r["seq"])
                reqs.append(r)
    return reqs


def split_log(src_root, dst_root, name, parts):
    """Copy the small tables and split one log into ``parts`` files, in arrival order."""
    os.makedirs(dst_root, exist_ok=True)
    for t in list(S.ALL_TABLES) + [S.CONTACT_REQUESTS, S.REMOVALS]:
        if t.name != name:
            pq.write_table(pq.read_table(f"{src_root}/{t.name}.parquet"), f"{dst_root}/{t.name}.parquet")
    table = pq.read_table(f"{src_root}/{name}.parquet")
    folder = f"{dst_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        files.append(f"{folder}/part-{i:03d}.parquet")
    return table, step, files


def test_stream_matches_sequential_model(spark):
    root = data_dir("sf0.001")
    contacts = [tuple(r.values()) for r in pq.read_table(f"{root}/contacts.parquet").to_pylist()]
    phones = [tuple(r.values()) for r in pq.read_table(f"{root}/phones.parquet").to_pylist()]
    reqs = arrival_requests([f"{root}/contact_requests.parquet"])
    want, _, _ = simulate(contacts, phones, reqs)
    got = rows_of(L.stream_contact_requests(spark, root))
    assert {r[0]: r[:3] + r[4:] for r in got} == {k: v[:3] + v[4:5] for k, v in want.items()}


def test_stream_resumes_without_repeating(spark, scratch):
    src = data_dir("sf0.001")
    dst = os.path.join(scratch, "tables")
    table, step, files = split_log(src, dst, "contact_requests", 3)
    # First run sees two of the three files, the second run the third as well.
    for i in range(2):
        pq.write_table(table.slice(i * step, step), files[i])
        # Files are picked up by modification time, so the first must be older than the second.
        os.utime(files[i], (time.time() - 60 + i,) * 2)
    out = fresh_root(spark, "test-stream")
    L.stream_contact_requests(spark, dst, out)
    pq.write_table(table.slice(2 * step, step), files[2])
    got = rows_of(L.stream_contact_requests(spark, dst, out))
    contacts = [tuple(r.values()) for r in pq.read_table(f"{src}/contacts.parquet").to_pylist()]
    phones = [tuple(r.values()) for r in pq.read_table(f"{src}/phones.parquet").to_pylist()]
    # Each batch's new ids start above its own state, so compare all but the id of adds.
    want, _, _ = simulate(contacts, phones, arrival_requests(files))
    assert len(got) == len(want)
    assert {r[0]: (r[1], r[2], r[4]) for r in got} == {k: (v[1], v[2], v[4]) for k, v in want.items()}


def test_removal_stream_matches_model(spark):
    root = data_dir("odd")
    db = CM.load(root, [t.name for t in S.CATALOGUE])
    removals = pq.read_table(f"{root}/removals.parquet").to_pylist()
    want = {}
    for r in removals:
        ident = r[CM.KIND[r["kind"]][1]]
        ok, n = CM.remove(db, r["kind"], ident) if ident is not None else (False, 0)
        want[r["seq"]] = (r["seq"], r["kind"], "ok" if ok else "not_found", n)
    got = {r[0]: r for r in rows_of(L.stream_removals(spark, root))}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_request_counts_per_hour(spark, scale):
    root = data_dir(scale)
    want = duck(root, """
        SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS window_start, op, count(DISTINCT seq)
        FROM contact_requests GROUP BY ALL""")
    got = rows_of(L.request_counts_per_hour(spark, root))
    assert same_bag(got, want)


@pytest.mark.parametrize("run, log", [(L.stream_contact_requests, "contact_requests"), (L.stream_removals, "removals")])
def test_stop_between_the_commit_and_the_end_of_a_batch(spark, scratch, monkeypatch, run, log):
    """The batch comes again and is not applied twice; changes merged after every batch leave the same tables."""
    root, out = data_dir("sf0.001"), f"{scratch}/stream"
    names = [t.name for t in (S.DIRECTORY if log == "contact_requests" else S.CATALOGUE)]
    commit = Snapshots.commit

    def commit_and_stop(*args, **more):
        commit(*args, **more)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Snapshots, "commit", commit_and_stop)
        with pytest.raises(Exception, match="stopped"):
            run(spark, root, out)
    again = run(spark, root, out)
    monkeypatch.setattr(L, "COMPACTED", 1)
    whole = run(spark, root, f"{scratch}/whole")
    assert same_bag(rows_of(again), rows_of(whole)) and again.count() == again.select("seq").distinct().count()
    stores = [Snapshots(spark, o, root) for o in (out, f"{scratch}/whole")]
    assert [[e.whole for e in s.entries()] for s in stores] == [[False], [False, True]]
    for name in names:
        assert same_bag(*(rows_of(s[name]) for s in stores))


def test_removal_log_resumes(spark, scratch, monkeypatch):
    root, out = data_dir("odd"), f"{scratch}/removals"
    remaining, outcomes = apply_removals(Tables(spark, root), Tables(spark, root)["removals"])

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("commit", "compact"):
        with monkeypatch.context() as m:
            m.setattr(Snapshots, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                apply_removal_log(spark, root, out)
    for _ in range(2):
        assert same_bag(rows_of(apply_removal_log(spark, root, out)), rows_of(outcomes))
    for name, df in remaining.items():
        assert same_bag(rows_of(Snapshots(spark, out, root)[name]), rows_of(df))


@pytest.mark.parametrize("run, log", [
    (L.request_counts_per_hour, "contact_requests"), (L.stream_contact_requests, "contact_requests"), (L.stream_removals, "removals")])
def test_all_waiting_files_form_one_batch(spark, scratch, run, log):
    table, step, files = split_log(data_dir("sf0.001"), f"{scratch}/tables", log, 3)
    for i, f in enumerate(files):
        pq.write_table(table.slice(i * step, step), f)
    out = f"{scratch}/stream"
    run(spark, f"{scratch}/tables", out)
    assert len(Snapshots(spark, out, f"{scratch}/tables").entries()) == 1
