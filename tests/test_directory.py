import pyarrow.parquet as pq
import pytest

from cadenza.plans import directory as D
from cadenza.sources.tables import Tables
from data import data_dir
from helpers import duck, rows_of, same_bag

CASES = [
    ("find_clients", D.find_clients, D.FIND_CLIENTS_SQL),
    ("list_clients_detailed", D.list_clients_detailed, D.LIST_CLIENTS_DETAILED_SQL),
    ("duplicate_contact_emails", D.duplicate_contact_emails, D.DUPLICATE_CONTACT_EMAILS_SQL),
    ("duplicate_artist_names", D.duplicate_artist_names, D.DUPLICATE_ARTIST_NAMES_SQL),
    ("insert_children", D.insert_children, D.INSERT_CHILDREN_SQL),
    ("assign_ids", D.assign_ids, D.ASSIGN_IDS_SQL),
    ("duplicate_client_phones", D.duplicate_client_phones, D.DUPLICATE_CLIENT_PHONES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, fn, sql):
    root = data_dir(scale)
    got = rows_of(fn(Tables(spark, root)))
    want = duck(root, sql)
    assert same_bag(got, want)


def test_list_is_ordered_by_client(spark):
    got = rows_of(D.list_clients_detailed(Tables(spark, data_dir("odd"))))
    ids = [r[0] for r in got]
    assert ids == sorted(ids)


def test_find_clients_without_criteria_is_empty(spark):
    db = Tables(spark, data_dir("sf0.001"))
    assert D.find_clients(db, None, "", None, None).count() == 0


def test_find_clients_percent_matches_every_email(spark):
    db = Tables(spark, data_dir("sf0.001"))
    got = D.find_clients(db, last_name=None, phone=None, email="%").count()
    assert got == db["contacts"].where("email IS NOT NULL").count()


def brute_force_arrival(root):
    seqs = pq.read_table(f"{root}/contact_requests.parquet", columns=["seq"]).column("seq").to_pylist()
    copies, late, best = {}, {}, None
    for s in seqs:
        if s not in copies:
            late[s] = best is not None and best > s
            copies[s] = 0
        copies[s] += 1
        best = s if best is None else max(best, s)
    return sorted((s, copies[s], late[s]) for s in copies)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_arrival_audit_brute_force(spark, scale):
    root = data_dir(scale)
    got = sorted(rows_of(D.request_arrival_audit_at(spark, root)))
    assert got == brute_force_arrival(root)


def test_arrival_audit_many_partitions(spark):
    root = data_dir("sf0.01")
    log = D.read_log(spark, root, "contact_requests")
    got = sorted(rows_of(D.request_arrival_audit_from(log.repartition(5))))
    assert got == brute_force_arrival(root)


def test_phone_key_joins_spellings(spark):
    # Made-up numbers in three spellings of one line and one other line.
    df = spark.createDataFrame([(1, 5, "+7 (912) 345-67-89"), (2, 5, "89123456789"), (3, 5, "+79123456789"),
                                (4, 5, "+380441234567"), (5, 6, "89123456789")],
                               "phone_id long, client_id long, phone_number string")
    got = rows_of(D.duplicate_client_phones({"phones": df}))
    assert got == [(5, "79123456789", (1, 2, 3), 3, 3)]


def test_a_foreign_number_is_not_a_domestic_one(spark):
    # Made-up numbers: the first two are one number, the third belongs to another country.
    rows = [(1, 1, "89123456789"), (2, 1, "+7 912 345-67-89"), (3, 1, "+89123456789")]
    db = {"phones": spark.createDataFrame(rows, "phone_id long, client_id long, phone_number string")}
    assert [r["phone_ids"] for r in D.duplicate_client_phones(db).collect()] == [[1, 2]]
