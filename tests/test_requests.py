import pyarrow.parquet as pq
import pytest

from cadenza.plans import requests as Q
from cadenza.plans.directory import distinct_requests
from cadenza.sources.tables import Tables
from data import data_dir
from directory_model import simulate
from helpers import rows_of, same_bag


def load(root, op=None):
    contacts = [tuple(r.values()) for r in pq.read_table(f"{root}/contacts.parquet").to_pylist()]
    phones = [tuple(r.values()) for r in pq.read_table(f"{root}/phones.parquet").to_pylist()]
    reqs, seen = [], set()
    for r in pq.read_table(f"{root}/contact_requests.parquet").to_pylist():
        if r["seq"] in seen or (op and r["op"] != op):
            continue
        seen.add(r["seq"])
        reqs.append(r)
    reqs.sort(key=lambda r: r["seq"])
    return contacts, phones, reqs


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("op", [None, "add", "change", "delete_phone", "delete", "add_phone"])
def test_matches_sequential_model(spark, scale, op):
    root = data_dir(scale)
    contacts, phones, reqs = load(root, op)
    want, want_contacts, want_phones = simulate(contacts, phones, reqs)
    db = Tables(spark, root)
    applied = Q.apply_requests(db["contacts"], db["phones"], distinct_requests(db["contact_requests"], op))
    got = {r[0]: r for r in rows_of(applied.outcomes.drop("ord"))}
    assert got == want
    assert same_bag(rows_of(applied.contacts), want_contacts)
    assert same_bag(rows_of(applied.phones), want_phones)


def test_email_chain_within_batch(spark):
    # Made-up clients for the test: one email passes from client to client.
    contacts = spark.createDataFrame(
        [(1, "A", "A", "x@t"), (2, "B", "B", "y@t"), (3, "C", "C", None)],
        "client_id long, first_name string, last_name string, email string")
    phones = spark.createDataFrame([(1, 1, "+7000")], "phone_id long, client_id long, phone_number string")
    reqs = spark.createDataFrame(
        [
            (1, "change", 3, None, None, "x@t", None, None),   # x@t held by 1 -> unique
            (2, "change", 1, None, None, "z@t", None, None),   # 1 frees x@t
            (3, "change", 3, None, None, "x@t", None, None),   # now ok
            (4, "add", None, "D", "D", "x@t", None, ["1", "2"]),  # held by 3 -> unique
            (5, "delete", 3, None, None, None, None, None),    # frees x@t
            (6, "add", None, "D", "D", "x@t", None, ["1", "2"]),  # ok
            (7, "change", 2, None, None, "", None, None),      # nothing supplied
            (8, "delete_phone", 1, None, None, None, "+7000", None),
            (9, "delete_phone", 1, None, None, None, "+7000", None),
        ],
        "seq long, op string, client_id long, first_name string, last_name string, email string, "
        "phone_number string, phones array<string>")
    applied = Q.apply_requests(contacts, phones, reqs)
    got = {r[0]: (r[2], r[4]) for r in rows_of(applied.outcomes)}
    assert got == {1: ("unique", 0), 2: ("ok", 1), 3: ("ok", 1), 4: ("unique", 0), 5: ("ok", 1),
                   6: ("ok", 3), 7: ("noop", 0), 8: ("ok", 1), 9: ("not_found", 0)}


def test_repartitioned_input_changes_nothing(spark):
    root = data_dir("sf0.001")
    db = Tables(spark, root)
    reqs = distinct_requests(db["contact_requests"])
    one = Q.apply_requests(db["contacts"], db["phones"], reqs)
    many = Q.apply_requests(db["contacts"].repartition(3), db["phones"].repartition(5), reqs.repartition(7))
    assert same_bag(rows_of(one.outcomes), rows_of(many.outcomes))
    assert same_bag(rows_of(one.contacts), rows_of(many.contacts))
    assert same_bag(rows_of(one.phones), rows_of(many.phones))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_small_buckets_give_the_same_result(spark, monkeypatch, scale):
    from cadenza.operators import scans
    monkeypatch.setattr(scans, "BUCKET_SPAN", 5)
    root = data_dir(scale)
    contacts, phones, reqs = load(root)
    want, want_contacts, want_phones = simulate(contacts, phones, reqs)
    db = Tables(spark, root)
    applied = Q.apply_requests(db["contacts"], db["phones"], distinct_requests(db["contact_requests"]))
    assert {r[0]: r for r in rows_of(applied.outcomes.drop("ord"))} == want
    assert same_bag(rows_of(applied.phones), want_phones)


def test_later_runs_cannot_hit_new_clients_by_chance(spark):
    # Made-up clients and requests for the test: the delete names the id that follows the highest one.
    contacts = spark.createDataFrame([(1, "A", "A", None)], "client_id long, first_name string, last_name string, email string")
    phones = spark.createDataFrame([], "phone_id long, client_id long, phone_number string")
    schema = ("seq long, op string, client_id long, first_name string, last_name string, email string, "
              "phone_number string, phones array<string>")
    add = (1, "add", None, "B", "B", None, None, None)
    delete = (2, "delete", 2, None, None, None, None, None)
    add_again = (3, "add", None, "C", "C", None, None, None)

    whole = Q.apply_requests(contacts, phones, spark.createDataFrame([add, delete, add_again], schema))
    first = Q.apply_requests(contacts, phones, spark.createDataFrame([add], schema))
    second = Q.apply_requests(first.contacts, first.phones, spark.createDataFrame([delete, add_again], schema))

    def statuses(*runs):
        return sorted((r["seq"], r["status"]) for run in runs for r in run.outcomes.collect())

    assert statuses(first, second) == statuses(whole) == [(1, "ok"), (2, "not_found"), (3, "ok")]
    ids = [r["client_id"] for r in second.contacts.collect()]
    assert len(ids) == len(set(ids)) == 3


@pytest.mark.parametrize("replayed", [10**6, 5])
def test_long_chains_settle_in_few_rounds(spark, monkeypatch, replayed):
    """Each client takes the email that the one before has just given up.  All clients are made up for the test."""
    n = 1000 if replayed > 5 else 6
    monkeypatch.setattr(Q, "REPLAYED", replayed)
    contacts = [(i, "A", "A", f"{i}@t") for i in range(1, n + 1)] + [(n + 1, "B", "B", "5@t"), (n + 2, "B", "B", None)]
    changes = [(i, i, f"{i - 1}@t" if i > 1 else "free@t") for i in range(1, n + 1)] + [(n + 1, 3, "7@t"), (n + 2, n + 2, "9@t"), (n + 3, 4, "4@t")]
    reqs = [{"seq": s, "op": "change", "client_id": c, "first_name": None, "last_name": None, "email": e, "phone_number": None, "phones": None}
            for s, c, e in changes]
    reqs.insert(7, {**reqs[0], "seq": n + 9, "op": "delete", "client_id": n + 1, "email": None})
    reqs += [{**reqs[0], "seq": n + 10 + i, "op": "add", "client_id": None, "first_name": "C", "last_name": "C", "email": e}
             for i, e in enumerate(["free@t", f"{n}@t", f"{n}@t", ""])]
    reqs.sort(key=lambda r: r["seq"])
    schema = "seq long, op string, client_id long, first_name string, last_name string, email string, phone_number string, phones array<string>"
    applied = Q.apply_requests(
        spark.createDataFrame(contacts, "client_id long, first_name string, last_name string, email string"),
        spark.createDataFrame([], "phone_id long, client_id long, phone_number string"), spark.createDataFrame(reqs, schema))
    want, want_contacts, _ = simulate(contacts, [], reqs)
    assert {r[0]: r for r in rows_of(applied.outcomes.drop("ord"))} == want
    assert same_bag(rows_of(applied.contacts), want_contacts)
    assert applied.rounds <= (4 if replayed > 5 else 20)


def test_only_shared_emails_are_decided_in_order(spark):
    """Two clients swap over one email, the others ask for emails of their own.  All clients are made up for the test."""
    contacts = [(i, "A", "A", f"{i}@t") for i in range(1, 8)]
    none = {"first_name": None, "last_name": None, "phone_number": None, "phones": None}
    asked = [(1, 2, "1@t"), (2, 1, "own@t"), (3, 2, "1@t"), (4, 3, "third@t"), (5, 3, "3@t"), (6, 4, "4@t"), (7, 5, "2@t")]
    reqs = [{"seq": s, "op": "change", "client_id": c, "email": e, **none} for s, c, e in asked]
    schema = "seq long, op string, client_id long, first_name string, last_name string, email string, phone_number string, phones array<string>"
    applied = Q.apply_requests(
        spark.createDataFrame(contacts, "client_id long, first_name string, last_name string, email string"),
        spark.createDataFrame([], "phone_id long, client_id long, phone_number string"), spark.createDataFrame(reqs, schema))
    want, _, _ = simulate(contacts, [], reqs)
    assert {r[0]: r for r in rows_of(applied.outcomes.drop("ord"))} == want
    assert applied.rounds == 0
