"""The directory walk-through from an empty directory, as successive batches.

Names, emails and numbers are made up for the test.
"""

from cadenza import schema as S
from cadenza.plans import directory as D
from cadenza.plans import requests as Q
from helpers import rows_of

SCHEMA = ("seq long, op string, client_id long, first_name string, last_name string, email string, "
          "phone_number string, phones array<string>")


def run(spark, state, rows):
    reqs = spark.createDataFrame(rows, SCHEMA)
    applied = Q.apply_requests(state["contacts"], state["phones"], reqs)
    outcomes = {r[0]: r for r in rows_of(applied.outcomes.drop("ord"))}
    state = {"contacts": applied.contacts.checkpoint(), "phones": applied.phones.checkpoint()}
    return state, outcomes


def listing(state):
    return {r[0]: r[4] for r in rows_of(D.list_clients_detailed(state))}


def test_walk_through(spark):
    state = {"contacts": spark.createDataFrame([], S.CONTACTS.struct),
             "phones": spark.createDataFrame([], S.PHONES.struct)}
    state, out = run(spark, state, [
        (1, "add", None, "Ivan", "Petrov", "ivan@example.test", None, ["+79001112233", "+79004445566"]),
        (2, "add", None, "Anna", "Smirnova", "anna@example.test", None, ["+79007778899"]),
        (3, "add", None, "Oleg", "Ivanov", None, None, None),
    ])
    assert [out[s][2] for s in (1, 2, 3)] == ["ok", "ok", "ok"]
    ids = [out[s][3] for s in (1, 2, 3)]
    assert len(set(ids)) == 3
    assert [len(listing(state)[i]) for i in ids] == [2, 1, 0]

    state, out = run(spark, state, [(4, "add_phone", ids[2], None, None, None, "+79990001122", None)])
    assert out[4][2] == "ok"
    state, out = run(spark, state, [(5, "change", ids[0], None, None, "ivan.new@example.test", None, None)])
    assert out[5][2:] == ("ok", ids[0], 1, 0)
    state, out = run(spark, state, [(6, "delete_phone", ids[0], None, None, None, "+79004445566", None)])
    assert out[6][2:5] == ("ok", ids[0], 1)
    assert [len(listing(state)[i]) for i in ids] == [1, 1, 1]

    by_name = rows_of(D.find_clients(state, last_name="petrov", phone=None))
    assert by_name == [(ids[0], "Ivan", "Petrov", "ivan.new@example.test")]
    by_phone = rows_of(D.find_clients(state, last_name=None, phone="7778899"))
    assert [r[0] for r in by_phone] == [ids[1]]

    state, out = run(spark, state, [(7, "delete", ids[1], None, None, None, None, None)])
    assert out[7][2:] == ("ok", ids[1], 1, 1)
    assert listing(state) == {ids[0]: ("+79001112233",), ids[2]: ("+79990001122",)}
