"""Applying the directory's request log to contacts and phones.

A request log is applied one request at a time in a given order: each
request sees the state every earlier request left.  Replaying it row by row
would put the whole log in one task, so the sequential result is computed
with joins, windows and aggregates instead:

* A client exists at time t if it was stored and its first delete request
  comes after t.  New clients get negative ids, below every id stored or
  named, so existence depends on nothing but the deletes and is one aggregate.
* Every phone row (stored or added) lives from its creation until the first
  matching delete_phone after it, or until its client's delete.  One window
  per (client, number) finds that moment, and counting rows per removing
  request gives each request's ``rows_affected``.
* Email uniqueness couples clients: a change or an add is refused while
  another client holds the email.  Most emails have one client only, and requests
  for them are accepted.  The others, with the clients that meet there, fall into
  connected components, and each is replayed in order by one task.  A component too
  large for that is solved as a fixed point: holding intervals are rebuilt from the
  current guess and swept per email in time order, the guess is replaced by the
  answers, and the loop repeats until it stops changing.  Each answer depends only
  on earlier requests, so after k rounds the first k candidates are settled and the
  fixed point is exactly the sequential result.

The per-key scans (per email, client, or client and number) are bucketed by
time (``cadenza.operators.scans``), so one email or client holding a large
share of the log still spreads over many tasks.

Statuses: ``ok``, ``noop``, ``not_null``, ``too_long``, ``unique``,
``foreign_key``, ``not_found``.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.functions.text import length_without_trailing_spaces, supplied
from cadenza.operators.components import connected_components
from cadenza.operators.scans import last_before, next_after, running_sum
from cadenza.plans.directory import distinct_requests
from cadenza.sources.tables import Tables, checkpoint_root, written_down

FAR_PAST = -(2**62)
FAR_FUTURE = 2**62

#: Rows of a component that one task replays at most, and rows up to which small components are replayed together.
REPLAYED, TOGETHER = 200_000, 20_000

NAME_LIMIT = dict(S.CONTACTS.limits)["first_name"]
EMAIL_LIMIT = dict(S.CONTACTS.limits)["email"]
PHONE_LIMIT = dict(S.PHONES.limits)["phone_number"]


@dataclass
class Applied:
    """Result of applying requests: the new tables and one outcome per request.

    ``settled`` holds the requests with their ``ord``, ``status`` and, for accepted adds, the new
    ``client_id``.  ``phone_lives`` holds every phone row that the requests created or may have removed, with
    the moments ``created`` (``FAR_PAST`` for stored rows) and ``removed_at``.
    """

    contacts: DataFrame
    phones: DataFrame
    outcomes: DataFrame
    rounds: int
    settled: DataFrame
    phone_lives: DataFrame


def _too_long(col: str, limit: int) -> Column:
    return F.coalesce(length_without_trailing_spaces(col) > limit, F.lit(False))


def _row_checks(r: DataFrame) -> DataFrame:
    """Checks that need only the request itself, in the order they apply."""
    op = F.col("op")
    any_null_phone = F.coalesce(F.exists("phones", lambda x: x.isNull()), F.lit(False))
    any_long_phone = F.coalesce(
        F.exists("phones", lambda x: length_without_trailing_spaces(x) > PHONE_LIMIT), F.lit(False)
    )
    nothing = ~(supplied("first_name") | supplied("last_name") | supplied("email"))
    add = (
        F.when(F.col("first_name").isNull() | F.col("last_name").isNull() | any_null_phone, "not_null")
        .when(_too_long("first_name", NAME_LIMIT) | _too_long("last_name", NAME_LIMIT)
              | _too_long("email", EMAIL_LIMIT) | any_long_phone, "too_long")
        .when(F.col("email").isNotNull(), "candidate")
        .otherwise("ok")
    )
    add_phone = (
        F.when(F.col("client_id").isNull() | F.col("phone_number").isNull(), "not_null")
        .when(_too_long("phone_number", PHONE_LIMIT), "too_long")
        .when(~F.col("exists_now"), "foreign_key")
        .otherwise("ok")
    )
    change = (
        F.when(nothing, "noop")
        .when(~F.col("exists_now"), "not_found")
        .when((supplied("first_name") & _too_long("first_name", NAME_LIMIT))
              | (supplied("last_name") & _too_long("last_name", NAME_LIMIT))
              | (supplied("email") & _too_long("email", EMAIL_LIMIT)), "too_long")
        .when(supplied("email"), "candidate")
        .otherwise("ok")
    )
    delete = F.when(F.col("known") & (F.col("ord") == F.col("del_ord")), "ok").otherwise("not_found")
    status = (
        F.when(op == "add", add).when(op == "add_phone", add_phone).when(op == "change", change)
        .when(op == "delete", delete).when(op == "delete_phone", F.lit("pending"))
        .otherwise(F.lit("not_found"))
    )
    return r.withColumn("pre", status)


def _holders_sweep(intervals: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (email, ord), the number of intervals with start < ord <= end.

    Intervals become +1 and -1 events; a running sum per email in time order,
    with a query sorted before events at its own time, counts the holders.
    One pass per email, no pairs of rows are formed.
    """
    plus = intervals.select("email", F.col("start").alias("t"), F.lit(1).alias("typ"),
                            F.lit(1).alias("delta"), F.lit(None).cast("bigint").alias("seq"))
    minus = intervals.where(F.col("end") < FAR_FUTURE).select(
        "email", F.col("end").alias("t"), F.lit(1).alias("typ"), F.lit(-1).alias("delta"),
        F.lit(None).cast("bigint").alias("seq"))
    asks = queries.select("email", F.col("ord").alias("t"), F.lit(0).alias("typ"),
                          F.lit(0).alias("delta"), "seq")
    swept = running_sum(plus.unionByName(minus).unionByName(asks), ["email"], ["t", "typ"], "delta", "holders")
    return swept.where(F.col("typ") == 0).select("seq", "holders")


def _contested(cands: DataFrame, cstate: DataFrame) -> DataFrame:
    """Emails that a request asks for and somebody else asks for or holds from the start.

    Every other request for an email is accepted, whatever happens to the rest.
    """
    is_add = F.col("op") == "add"
    sides = cands.select("email", F.when(~is_add, F.col("client_id")).alias("client"), is_add.cast("int").alias("new"), F.lit(1).alias("ask"))
    sides = sides.unionByName(cstate.where(F.col("email0").isNotNull()).select(
        F.col("email0").alias("email"), F.col("client_id").alias("client"), F.lit(0).alias("new"), F.lit(0).alias("ask")))
    found = sides.groupBy("email").agg(
        F.max("ask").alias("ask"), F.sum("new").alias("new"), F.min("client").alias("low"), F.max("client").alias("high"))
    clients = F.when(F.col("low").isNull(), 0).when(F.col("low") == F.col("high"), 1).otherwise(2)
    return found.where((F.col("ask") == 1) & (F.col("new") + clients > 1)).select("email").checkpoint()


def _chains(cands: DataFrame, cstate: DataFrame) -> DataFrame:
    """Everything that decides who gets a contested email, with the ``component`` it belongs to.

    These are the requests for such emails, all email changes of the clients that ask for or hold one, and those clients as they
    are stored, without a ``seq``.  Contested emails can only touch each other through a client, so components are settled independently.
    """
    contested = _contested(cands, cstate)
    changes, adds = cands.where(F.col("op") == "change"), cands.where(F.col("op") == "add")
    named = changes.select("client_id", "email").unionByName(cstate.select("client_id", F.col("email0").alias("email")))
    met = named.join(contested, "email", "left_semi").select("client_id", F.xxhash64("email").alias("id")).checkpoint()
    clients = met.groupBy("client_id").agg(F.min("id").alias("id"))
    links = met.join(clients.withColumnRenamed("id", "first"), "client_id").where("id <> first").select("first", "id")
    groups = connected_components(links).checkpoint()

    def placed(df: DataFrame) -> DataFrame:
        return df.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).drop("id")

    clients = placed(clients).checkpoint()
    stored = cstate.join(clients, "client_id").select(
        F.lit(None).cast("bigint").alias("seq"), F.col("del_ord").alias("ord"), F.lit(None).cast("string").alias("op"),
        "client_id", F.col("email0").alias("email"), "component")
    adds = placed(adds.join(contested, "email", "left_semi").withColumn("id", F.xxhash64("email")))
    return changes.join(clients, "client_id").unionByName(adds).unionByName(stored).checkpoint()


def _replay(rows: pa.Table) -> pa.Table:
    """Decide the candidates of some components one after the other."""
    own: dict[int, str | None] = {}
    held: dict[str, set] = {}
    gone, asks = [], []
    for r in rows.to_pylist():
        if r["seq"] is not None:
            asks.append(r)
            continue
        own[r["client_id"]] = r["email"]
        held.setdefault(r["email"], set()).add(r["client_id"])
        if r["ord"] is not None:
            gone.append((r["ord"], r["client_id"]))
    gone.sort(reverse=True)
    answers = []
    for r in sorted(asks, key=lambda r: r["ord"]):
        while gone and gone[-1][0] < r["ord"]:
            client = gone.pop()[1]
            held[own[client]].discard(client)
        client = r["client_id"] if r["op"] == "change" else ("new", r["ord"])
        others = held.setdefault(r["email"], set()) - {client}
        if not others:
            if client in own:
                held[own[client]].discard(client)
            own[client] = r["email"]
            held[r["email"]].add(client)
        answers.append((r["seq"], not others))
    return pa.table([pa.array([a[k] for a in answers], t) for k, t in ((0, pa.int64()), (1, pa.bool_()))], names=["seq", "ok"])


def _refused(cands: DataFrame, cstate: DataFrame) -> tuple[DataFrame, int]:
    """The ``seq`` of each email-bearing add and change that is refused (see module notes), and the rounds it took.

    Components are replayed in order, many small ones by one task, unless they have more than ``REPLAYED`` rows; those go through rounds.
    """
    rows = _chains(cands, cstate)
    large = rows.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > REPLAYED).select("component").checkpoint()
    some, rounds = not large.isEmpty(), 0
    small = rows.join(F.broadcast(large), "component", "left_anti") if some else rows
    tasks = rows.count() // TOGETHER + 1
    small = small.withColumn("task", F.pmod("component", F.lit(tasks))).repartition(tasks, "task")
    answers = small.groupBy("task").applyInArrow(_replay, "seq long, ok boolean")
    if some:
        asks = rows.where(F.col("seq").isNotNull()).join(F.broadcast(large), "component", "left_semi").drop("component")
        more, rounds = _resolve_in_rounds(asks, cstate)
        answers = answers.unionByName(more)
    return answers.where("not ok").select("seq").checkpoint(), rounds


def _resolve_in_rounds(cands: DataFrame, cstate: DataFrame) -> tuple[DataFrame, int]:
    """Accept or refuse requests for emails, all at once and again until no answer changes."""
    emails = cands.select("email").distinct()
    # Stored holders of the emails in question; the rest of the directory cannot clash.
    stored = (
        cstate.where(F.col("email0").isNotNull())
        .join(emails.withColumnRenamed("email", "email0"), "email0", "left_semi")
        .select("client_id", F.col("email0").alias("email"), "del_ord")
    )
    changes = cands.where(F.col("op") == "change")
    ok = cands.select("seq", F.lit(True).alias("ok")).checkpoint(eager=True)
    if ok.limit(1).count() == 0:
        return ok, 0
    # Without email changes no client's email moves, so the per-client scans
    # (interval ends, own email) are skipped and stored emails hold until deletion.
    any_changes = changes.limit(1).count() > 0
    rounds = 0
    while True:
        rounds += 1
        cur = cands.join(ok, "seq")
        ok_changes = cur.where((F.col("op") == "change") & F.col("ok")).select("client_id", "ord", "email")
        ok_adds = cur.where((F.col("op") == "add") & F.col("ok")).select("ord", "email")
        add_iv = ok_adds.select(F.lit(None).cast("bigint").alias("client_id"), "email",
                                F.col("ord").alias("start"), F.lit(FAR_FUTURE).alias("end"))
        if any_changes:
            dels = cstate.select("client_id", "del_ord")
            change_iv = (
                next_after(ok_changes.withColumn("__v", F.col("ord")), ["client_id"], ["ord"], "__v", "next")
                .join(dels, "client_id", "left")
                .select("client_id", "email", F.col("ord").alias("start"),
                        F.coalesce(F.least("next", "del_ord"), F.lit(FAR_FUTURE)).alias("end"))
            )
            first_change = ok_changes.groupBy("client_id").agg(F.min("ord").alias("first"))
            stored_iv = stored.join(first_change, "client_id", "left").select(
                "client_id", "email", F.lit(FAR_PAST).alias("start"),
                F.coalesce(F.least("first", "del_ord"), F.lit(FAR_FUTURE)).alias("end"))
            intervals = stored_iv.unionByName(change_iv).unionByName(add_iv)

            # The requesting client's own email just before its request.
            own_rows = ok_changes.select("client_id", "ord", F.lit(1).alias("typ"), "email",
                                         F.lit(None).cast("bigint").alias("seq")).unionByName(
                changes.select("client_id", "ord", F.lit(0).alias("typ"),
                               F.lit(None).cast("string").alias("email"), "seq"))
            own = (
                last_before(own_rows, ["client_id"], ["ord", "typ"], "email", "last_email")
                .where(F.col("typ") == 0)
                .join(cstate.select("client_id", "email0"), "client_id", "left")
                .select("seq", F.coalesce("last_email", "email0").alias("own_email"))
            )
        else:
            stored_iv = stored.select(
                "client_id", "email", F.lit(FAR_PAST).alias("start"),
                F.coalesce(F.col("del_ord"), F.lit(FAR_FUTURE)).alias("end"))
            intervals = stored_iv.unionByName(add_iv)
            own = cands.select("seq", F.lit(None).cast("string").alias("own_email"))
        holders = _holders_sweep(intervals, cands)
        answer = (
            cands.join(holders, "seq", "left").join(own, "seq", "left")
            .select("seq", (
                F.coalesce(F.col("holders"), F.lit(0))
                - F.when(F.col("own_email") == F.col("email"), 1).otherwise(0) <= 0
            ).alias("ok"))
        )
        answer = written_down(answer, "emails")
        changed = answer.join(ok.withColumnRenamed("ok", "was"), "seq").where(F.col("ok") != F.col("was")).select("seq")
        ok = answer
        if changed.isEmpty():
            return ok, rounds


def apply_requests(
    contacts: DataFrame, phones: DataFrame, requests: DataFrame, order: str = "seq"
) -> Applied:
    """Apply requests in the order of column ``order`` (unique per request).

    ``requests`` must hold one row per ``seq``.  Returns the resulting
    contacts and phones and, per request, ``seq, op, status, client_id,
    rows_affected, phones_removed``.
    """
    spark = requests.sparkSession
    checkpoint_root(spark)
    r = requests.withColumn("ord", F.col(order).cast("bigint"))

    # New clients count down from zero, or from the lowest id stored or named.  Ids from
    # outside are positive, so a log split into several runs can't hit a new client by chance.
    client_base = (
        contacts.select(F.col("client_id").alias("i"))
        .unionByName(r.select(F.col("client_id").alias("i")))
        .agg(F.least(F.min("i"), F.lit(0)).alias("m")).select("m").scalar()
    )
    phone_base = phones.agg((F.coalesce(F.max("phone_id"), F.lit(0)) + 1).alias("m")).select("m").scalar()
    width = r.agg(F.coalesce(F.max(F.size("phones")), F.lit(0)).alias("w")).select(
        (F.greatest(F.col("w"), F.lit(0)) + 1).alias("w")).scalar()

    dels = (
        r.where((F.col("op") == "delete") & F.col("client_id").isNotNull())
        .groupBy("client_id").agg(F.min("ord").alias("del_ord"))
    )
    stored = contacts.where(F.col("client_id").isNotNull()).dropDuplicates(["client_id"])
    cstate = (
        stored.select("client_id", F.col("email").alias("email0"))
        .join(dels, "client_id", "left")
    )
    cstate = written_down(cstate, "clients")
    rc = (
        r.join(cstate.select("client_id", F.lit(True).alias("known"), "del_ord"), "client_id", "left")
        .withColumn("known", F.coalesce("known", F.lit(False)))
        .withColumn("exists_now", F.col("known") & (F.col("del_ord").isNull() | (F.col("ord") < F.col("del_ord"))))
    )
    rc = written_down(_row_checks(rc), "checked")

    # --- email acceptance -----------------------------------------------------
    cands = rc.where(F.col("pre") == "candidate").select("seq", "ord", "op", "client_id", "email")
    refused, rounds = _refused(cands, cstate)
    settled = written_down(rc.join(refused.withColumn("refused", F.lit(True)), "seq", "left").withColumn(
        "status",
        F.when(F.col("pre") == "candidate", F.when(F.col("refused"), "unique").otherwise("ok"))
        .otherwise(F.col("pre")),
    ).drop("refused"), "settled")

    # --- phone rows and their removal ---------------------------------------
    added_phones = settled.where((F.col("op") == "add_phone") & (F.col("status") == "ok")).select(
        (phone_base + F.col("seq") * width).alias("phone_id"), "client_id", "phone_number",
        F.col("ord").alias("created"))
    dp = settled.where((F.col("op") == "delete_phone") & F.col("client_id").isNotNull()
                       & F.col("phone_number").isNotNull())
    # Phone rows of clients that no request deletes anything from stay as they are.
    losing = dp.select("client_id").unionByName(dels.select("client_id")).distinct()
    items = phones.join(losing, "client_id", "left_semi").select(
        "phone_id", "client_id", "phone_number", F.lit(FAR_PAST).alias("created")).unionByName(added_phones)
    timeline = items.select("phone_id", "client_id", "phone_number", F.col("created").alias("t"),
                            F.lit(1).alias("is_item")).unionByName(
        dp.select(F.lit(None).cast("bigint").alias("phone_id"), "client_id", "phone_number",
                  F.col("ord").alias("t"), F.lit(0).alias("is_item")))
    if dp.limit(1).count() > 0:
        events = timeline.withColumn("__v", F.when(F.col("is_item") == 0, F.col("t")))
        scanned = next_after(events, ["client_id", "phone_number"], ["t"], "__v", "next_dp")
    else:
        # No number is deleted one by one, so the per-number scan (a shuffle of
        # every phone row) is not needed.
        scanned = timeline.withColumn("next_dp", F.lit(None).cast("bigint"))
    fates = written_down(
        scanned.where(F.col("is_item") == 1).withColumnRenamed("t", "created")
        .join(cstate.select("client_id", "del_ord"), "client_id", "left")
        .withColumn("removed_at", F.least("next_dp", "del_ord")),
        "phones",
    )
    by_dp = fates.where(F.col("removed_at") == F.col("next_dp")).groupBy(
        F.col("next_dp").alias("ord")).agg(F.count(F.lit(1)).alias("n_dp"))
    by_delete = fates.where(F.col("removed_at") == F.col("del_ord")).groupBy(
        F.col("del_ord").alias("ord")).agg(F.count(F.lit(1)).alias("n_del"))

    # --- outcomes ---------------------------------------------------------------
    out = settled.join(by_dp, "ord", "left").join(by_delete, "ord", "left")
    n_dp = F.coalesce(F.col("n_dp"), F.lit(0))
    status = F.when(F.col("op") == "delete_phone", F.when(n_dp > 0, "ok").otherwise("not_found")).otherwise(
        F.col("status"))
    is_ok = status == "ok"
    new_id = client_base - 1 - F.col("seq")
    rows = (
        F.when(~is_ok, 0)
        .when(F.col("op") == "add", 1 + F.greatest(F.coalesce(F.size("phones"), F.lit(0)), F.lit(0)))
        .when(F.col("op") == "delete_phone", n_dp)
        .otherwise(1)
    )
    outcomes = written_down(out.select(
        "seq", "op", status.alias("status"),
        F.when(F.col("op") == "add", F.when(is_ok, new_id)).otherwise(F.col("client_id")).cast("bigint").alias("client_id"),
        rows.cast("bigint").alias("rows_affected"),
        F.when((F.col("op") == "delete") & is_ok, F.coalesce(F.col("n_del"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("phones_removed"),
        "ord",
    ), "outcomes")

    # --- resulting tables -------------------------------------------------------
    ok_adds = settled.where((F.col("op") == "add") & (F.col("status") == "ok"))
    new_clients = ok_adds.select(new_id.alias("client_id"), "first_name", "last_name", "email")
    new_client_phones = ok_adds.select(
        "seq", "ord", new_id.alias("client_id"), F.posexplode("phones").alias("pos", "phone_number")
    ).select((phone_base + F.col("seq") * width + F.col("pos")).alias("phone_id"), "client_id", "phone_number",
             F.col("ord").alias("created"))
    ok_changes = settled.where((F.col("op") == "change") & (F.col("status") == "ok"))
    latest = ok_changes.groupBy("client_id").agg(*[
        F.max_by(F.col(c), F.when(supplied(c), F.col("ord"))).alias("new_" + c)
        for c in ("first_name", "last_name", "email")
    ])
    kept = stored.join(cstate.where(F.col("del_ord").isNotNull()).select("client_id"), "client_id", "left_anti")
    new_contacts = (
        kept.join(latest, "client_id", "left")
        .select("client_id", *[F.coalesce(F.col("new_" + c), F.col(c)).alias(c)
                               for c in ("first_name", "last_name", "email")])
        .unionByName(new_clients)
    )
    lives = fates.select("phone_id", "client_id", "phone_number", "created", "removed_at").unionByName(
        new_client_phones.withColumn("removed_at", F.lit(None).cast("bigint")))
    went = fates.where(F.col("removed_at").isNotNull() & (F.col("created") == FAR_PAST)).select(
        F.col("phone_id").alias("__id"), F.col("client_id").alias("__client"), F.col("phone_number").alias("__number"))
    same_row = (F.col("phone_id").eqNullSafe(F.col("__id")) & F.col("client_id").eqNullSafe(F.col("__client"))
                & F.col("phone_number").eqNullSafe(F.col("__number")))
    new_phones = phones.select("phone_id", "client_id", "phone_number").join(went, same_row, "left_anti").unionByName(
        lives.where(F.col("removed_at").isNull() & (F.col("created") > FAR_PAST)).drop("created", "removed_at"))
    settled = settled.withColumn("client_id", F.when((F.col("op") == "add") & (F.col("status") == "ok"), new_id)
                                 .otherwise(F.col("client_id")).cast("bigint"))
    return Applied(new_contacts, new_phones, outcomes, rounds, settled, lives)


def request_outcome_summary_at(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of the whole request log by operation and status; no table is written."""
    db = Tables(spark, root)
    requests = written_down(distinct_requests(db["contact_requests"]), "requests")
    applied = apply_requests(db["contacts"], db["phones"], requests)
    return applied.outcomes.groupBy("op", "status").agg(F.count(F.lit(1)).alias("requests"))
