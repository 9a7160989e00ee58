"""Random request batches, checked against the one-request-at-a-time model.

All names, emails and numbers here are made up for the test; a small pool of
emails and numbers makes clashes, hand-overs and repeated deletes common.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cadenza.plans import requests as Q
from directory_model import simulate
from helpers import rows_of, same_bag

EMAILS = st.sampled_from([None, "", "a@x", "A@x", "b@x", "c@x", "a@x "])
NAMES = st.sampled_from([None, "", "Ann", "Bo", "x" * 101])
NUMBERS = st.sampled_from([None, "", "+1", "+2", "+3", "1" * 21])
CLIENTS = st.sampled_from([None, 1, 2, 3, 4, 99])

REQUEST = st.one_of(
    st.fixed_dictionaries({"op": st.just("add"), "client_id": st.none(), "first_name": NAMES,
                           "last_name": NAMES, "email": EMAILS, "phone_number": st.none(),
                           "phones": st.one_of(st.none(), st.lists(NUMBERS, max_size=3))}),
    st.fixed_dictionaries({"op": st.just("change"), "client_id": CLIENTS, "first_name": NAMES,
                           "last_name": NAMES, "email": EMAILS, "phone_number": st.none(), "phones": st.none()}),
    st.fixed_dictionaries({"op": st.sampled_from(["add_phone", "delete_phone"]), "client_id": CLIENTS,
                           "first_name": st.none(), "last_name": st.none(), "email": st.none(),
                           "phone_number": NUMBERS, "phones": st.none()}),
    st.fixed_dictionaries({"op": st.just("delete"), "client_id": CLIENTS, "first_name": st.none(),
                           "last_name": st.none(), "email": st.none(), "phone_number": st.none(),
                           "phones": st.none()}),
)

CONTACTS = [(1, "Ann", "Lee", "a@x"), (2, "Bo", "Ng", "b@x"), (3, "Cy", "Oh", None), (4, "Di", "Po", "a@x")]
PHONES = [(1, 1, "+1"), (2, 1, "+1"), (3, 2, "+2"), (4, 99, "+3")]
COLUMNS = ["seq", "op", "client_id", "first_name", "last_name", "email", "phone_number", "phones"]
SCHEMA = ("seq long, op string, client_id long, first_name string, last_name string, email string, "
          "phone_number string, phones array<string>")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(REQUEST, min_size=1, max_size=25))
def test_random_batches_match_model(spark, batch):
    reqs = [dict(r, seq=i + 1) for i, r in enumerate(batch)]
    want, want_contacts, want_phones = simulate(CONTACTS, PHONES, reqs)
    contacts = spark.createDataFrame(CONTACTS, "client_id long, first_name string, last_name string, email string")
    phones = spark.createDataFrame(PHONES, "phone_id long, client_id long, phone_number string")
    df = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in reqs], SCHEMA)
    applied = Q.apply_requests(contacts, phones, df)
    assert {r[0]: r for r in rows_of(applied.outcomes.drop("ord"))} == want
    assert same_bag(rows_of(applied.contacts), want_contacts)
    assert same_bag(rows_of(applied.phones), want_phones)
