"""Jobs that change the directory: what they commit, and what is left after a stop at any point."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cadenza import schema as S
from cadenza.plans import changes as C
from cadenza.sources import snapshots
from cadenza.sources.snapshots import Snapshots
from cadenza.sources.tables import Tables, write_table
from data import data_dir
from directory_model import simulate
from helpers import norm, rows_of, same_bag
from test_requests import load


def state(contacts, phones):
    """What the tables hold, but for new ids, which are open: no positive number."""
    assert len({c[0] for c in contacts}) == len(contacts) and len({p[0] for p in phones}) == len(phones)
    return Counter(c[1:] for c in contacts), Counter((p[1] if p[1] is None or p[1] > 0 else 0, p[2]) for p in phones)


def stored_state(store, at=None):
    return state(rows_of(store.table("contacts", at)), rows_of(store.table("phones", at)))


@pytest.fixture(scope="module")
def expected():
    """One row per day, and the state after each, by applying one request after the other."""
    contacts, phones, requests = load(data_dir("sf0.001"))
    days = defaultdict(list)
    for r in requests:
        days[norm(r["requested_at"]).date()].append(r)
    rows, states, so_far = [], {}, []
    for day, batch in sorted(days.items()):
        so_far += batch
        out, c, p = simulate(contacts, phones, so_far)
        rows.append((day, len(batch), sum(out[r["seq"]][2] == "ok" for r in batch), len(c), len(p)))
        states[(day - dt.date(1970, 1, 1)).days] = state(c, p)
    return rows, states


def days_of(store):
    return sorted((dt.date(1970, 1, 1) + dt.timedelta(r.day), r.requests, r.requests_ok, r.contacts_after, r.phones_after)
                  for r in store.records("days").collect())


def test_days_match_one_request_at_a_time(spark, expected):
    rows, states = expected
    store = C.commit_days(spark, data_dir("sf0.001"))
    assert days_of(store) == rows
    for day in [*list(states)[::90], max(states)]:
        assert stored_state(store, day) == states[day]
    written = store.spark.read.parquet(f"{store.entries()[0].folder}/contacts.parquet").count()
    assert written < Tables(spark, data_dir("sf0.001"))["contacts"].count() * 2


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", [2, 3, 4, 5, 9])
def test_a_stop_between_any_two_writes(spark, scratch, monkeypatch, expected, stop_at):
    """Each run is stopped before its n-th write; readers see whole days only, and the next run finishes."""
    rows, states = expected
    root, out = data_dir("sf0.001"), f"{scratch}/days"
    n_days, left = len(rows) // 2 + 1, [stop_at]

    def counted(write):
        def run(*args, **more):
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return write(*args, **more)
        return run

    with monkeypatch.context() as m:
        m.setattr(C, "write_table", counted(write_table))
        m.setattr(Snapshots, "commit", counted(Snapshots.commit))
        with pytest.raises(Stopped):
            C.commit_days(spark, root, out, n_days)
    seen = Snapshots(spark, out, root)
    committed = 0 if stop_at <= 5 else n_days
    assert (days_of(seen) if committed else []) == rows[:committed]
    if committed:
        assert stored_state(seen) == states[seen.until()]
    else:
        assert same_bag(rows_of(seen["contacts"]), rows_of(Tables(spark, root)["contacts"]))
    if stop_at in (5, 9):
        again = C.commit_days(spark, root, out)
        assert days_of(again) == rows
        assert stored_state(again) == states[max(states)]


def test_late_requests_join_the_next_day(spark, scratch):
    # Clients and requests are made up for the test.
    def at(day):
        return dt.datetime(2026, 1, day, 12)

    first = [(1, "add", None, "A", "A", None, None, None, at(1)), (3, "add", None, "C", "C", None, None, None, at(3))]
    late = [(2, "add", None, "B", "B", None, None, None, at(2))]
    schema = C.read_table(spark, data_dir("sf0.001"), "contact_requests").schema
    tables = Tables(spark, data_dir("sf0.001"))
    for name in ("contacts", "phones"):
        write_table(tables[name].limit(0), scratch, name)
    spark.createDataFrame(first, schema).write.parquet(f"{scratch}/contact_requests.parquet")
    C.commit_days(spark, scratch, f"{scratch}/out")
    spark.createDataFrame(late, schema).write.mode("append").parquet(f"{scratch}/contact_requests.parquet")
    for _ in range(2):
        store = C.commit_days(spark, scratch, f"{scratch}/out")
        assert [(r[0].day, *r[1:]) for r in days_of(store)] == [(1, 1, 1, 1, 0), (3, 1, 1, 2, 0), (4, 1, 1, 3, 0)]


def test_whole_log_resumes(spark, scratch, monkeypatch):
    root, out = data_dir("sf0.001"), f"{scratch}/log"
    want, contacts, phones = simulate(*load(root))

    def stop(*_):
        raise Stopped

    monkeypatch.setattr(Snapshots, "compact", stop)
    with pytest.raises(Stopped):
        C.apply_contact_requests(spark, root, out)
    monkeypatch.undo()
    for _ in range(2):
        got = rows_of(C.apply_contact_requests(spark, root, out))
        assert {r[0]: r for r in got} == {k: v[:5] for k, v in want.items()} and len(got) == len(want)
    store = Snapshots(spark, out, root)
    assert [e.whole for e in store.entries()] == [False, True]
    assert same_bag(rows_of(store["contacts"]), contacts) and same_bag(rows_of(store["phones"]), phones)


def test_rows_that_come_back(spark, scratch):
    """A row that goes and comes again, read as of every moment, before and after compaction."""
    struct = Tables(spark, data_dir("sf0.001"))["phones"].schema
    row, other = (1, 1, "+7"), (2, None, None)
    write_table(spark.createDataFrame([row, row, other], struct), scratch, "phones")
    store = Snapshots(spark, f"{scratch}/log", scratch)
    for at, came, went in [(1, None, row), (2, row, None), (5, (3, 3, "3"), other), (6, None, row)]:
        parts = [None if r is None else spark.createDataFrame([(*r, at)], "phone_id long, client_id long, phone_number string, __at long") for r in (came, went)]
        folder = store.folder()
        write_table(snapshots.changes(*parts), folder, "phones")
        store.commit(folder, at, ["phones"])
        if at == 2:
            store.compact(["phones"])
    counts = [store.table("phones", at).count() for at in range(7)]
    assert counts == [3, 1, 2, 2, 2, 2, 1] and rows_of(store["phones"]) == [(3, 3, "3")]
    with pytest.raises(ValueError):
        store.commit(store.folder(), 6, ["phones"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_one_request_at_a_time(spark, scale):
    contacts, phones, requests = load(data_dir(scale))
    out, _, _ = simulate(contacts, phones, requests)
    named = [c[0] for c in contacts] + [p[1] for p in phones] + [r["client_id"] for r in requests]
    next_id = max(i for i in named if i is not None)
    live = {c[0]: [(*c[1:], None, None)] for c in contacts}
    ended = []
    for r in requests:
        if out[r["seq"]][2] != "ok" or r["op"] not in ("add", "change", "delete"):
            continue
        mark, client = (r["seq"], r["requested_at"]), r["client_id"]
        if r["op"] == "add":
            next_id += 1
            live[next_id] = [(r["first_name"], r["last_name"], r["email"], *mark)]
            continue
        versions = live[client]
        ended.append((client, len(versions), *versions[-1], *mark))
        if r["op"] == "delete":
            del live[client]
        else:
            old = versions[-1]
            versions.append((*(r[c] or old[i] for i, c in enumerate(("first_name", "last_name", "email"))), *mark))
    want = ended + [(k, len(v), *v[-1], None, None) for k, v in live.items()]
    assert same_bag(rows_of(C.client_history_at(spark, data_dir(scale))), [tuple(norm(x) for x in r) for r in want])


def test_history_reads_the_log_once(spark, scratch):
    """What follows the first step reads each request without its copies, not the log."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = {
        "contacts": [(1, "Ann", "Lee", "ann@mail.test")],
        "phones": [(1, 1, "+1")],
        "contact_requests": [(1, "change", 1, "Anna", None, None, None, None, at)] * 2,
    }
    for name, made_up in rows.items():
        write_table(spark.createDataFrame(made_up, S.table(name).struct), scratch, name)
    found = C.client_history_at(spark, scratch)
    assert sorted(r[:6] for r in rows_of(found)) == [(1, 1, "Ann", "Lee", "ann@mail.test", None), (1, 2, "Anna", "Lee", "ann@mail.test", 1)]
    assert not any("contact_requests" in file for file in found.inputFiles())


def test_copies_of_requests_are_removed_once(spark, scratch, monkeypatch):
    """The steps that apply a log read it as written down, without looking for copies again."""
    plans = []
    monkeypatch.setattr(C, "commit_requests", lambda store, requests, at: plans.append(requests._jdf.queryExecution().executedPlan().toString()))
    C.apply_log(spark, data_dir("sf0.001"), f"{scratch}/log")
    assert len(plans) == 1 and "Aggregate" not in plans[0] and "Exchange" not in plans[0]
