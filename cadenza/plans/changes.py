"""Jobs that change the directory, and what they leave behind.

``apply_requests`` says what a log of requests does to the tables.  The jobs here write it down: only the
rows that come and go, together with one outcome for each request, and all of it visible at once (see
``cadenza.sources.snapshots``).  The outcomes are the record of what has been applied, so a job that
is started again with the same ``out`` goes on where the last commit stood, and no request is applied twice or left out.

``client_history`` lists all versions of all clients instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.text import supplied
from cadenza.operators.ordering import dense_positions
from cadenza.operators.scans import last_known, next_after, running_sum
from cadenza.plans.directory import distinct_requests
from cadenza.plans.requests import FAR_PAST, Applied, apply_requests
from cadenza.sources.snapshots import Snapshots, changes
from cadenza.sources.tables import Tables, fresh_root, read_table, write_table, written_down

FIELDS = ["first_name", "last_name", "email"]
TABLES = ["contacts", "phones"]
#: Bits that hold the place of a request within its day.
TURN_BITS = 40


def contact_versions(contacts: DataFrame, applied: Applied) -> DataFrame:
    """Every version of the clients that requests added, changed or deleted: its values, ``start`` and ``end``.

    Both are the ``ord`` of a request; ``start`` is ``FAR_PAST`` for stored rows and ``end`` is NULL while a version holds.
    """
    done = applied.settled.where(F.col("status") == "ok")
    begun = done.where(F.col("op") == "add").select("client_id", *FIELDS, F.col("ord").alias("start")).unionByName(
        done.where(F.col("op") == "change").select(
            "client_id", *(F.when(supplied(c), F.col(c)).alias(c) for c in FIELDS), F.col("ord").alias("start")))
    gone = done.where(F.col("op") == "delete").select("client_id", F.col("ord").alias("gone"))
    touched = begun.select("client_id").unionByName(gone.select("client_id")).distinct()
    stored = contacts.join(touched, "client_id", "left_semi").select("client_id", *FIELDS, F.lit(FAR_PAST).alias("start"))
    versions = last_known(stored.unionByName(begun), ["client_id"], ["start"], FIELDS)
    versions = next_after(versions.withColumn("__v", F.col("start")), ["client_id"], ["start"], "__v", "next")
    return versions.join(gone, "client_id", "left").select("client_id", *FIELDS, "start", F.least("next", "gone").alias("end"))


def _directory_changes(contacts: DataFrame, applied: Applied, at: Callable[[str], Column]) -> dict[str, DataFrame]:
    """Rows of contacts and phones that come and go; ``at`` turns an ``ord`` into the time of the change.

    What comes and goes at the same time leaves no trace.
    """
    lives = {
        "contacts": contact_versions(contacts, applied),
        "phones": applied.phone_lives.withColumnsRenamed({"created": "start", "removed_at": "end"}),
    }
    found = {}
    for name, df in lives.items():
        came = F.when(F.col("start") > FAR_PAST, at("start"))
        df = df.withColumns({"__came": came, "__went": F.when(F.col("end").isNotNull(), at("end"))}).drop("start", "end")
        df = df.where("__came is null or __went is null or __came < __went")
        found[name] = changes(
            df.where("__came is not null").drop("__went").withColumnRenamed("__came", "__at"),
            df.where("__went is not null").drop("__came").withColumnRenamed("__went", "__at"),
        )
    return found


def _outstanding(store: Snapshots, requests: DataFrame) -> DataFrame:
    """Requests without a committed outcome."""
    done = store.records("outcomes")
    return requests if done is None else requests.join(done.select("seq"), "seq", "left_anti")


# --- one commit for a whole log ------------------------------------------------------


def commit_requests(store: Snapshots, requests: DataFrame, at: int, order: str = "seq") -> None:
    """Apply requests to the directory of a snapshot log and make all that they change visible at once."""
    contacts = store["contacts"]
    applied = apply_requests(contacts, store["phones"], requests, order)
    folder = store.folder()
    for name, df in _directory_changes(contacts, applied, lambda _: F.lit(at).cast("bigint")).items():
        write_table(df, folder, name)
    write_table(applied.outcomes.drop("ord"), folder, "outcomes")
    store.commit(folder, at, [*TABLES, "outcomes"])


def apply_log(spark: SparkSession, root: str, out: str | None = None, op: str | None = None) -> Snapshots:
    """Apply the requests of one kind, or all, to the directory under ``root``, in ``seq`` order, and commit them together.

    Requests that arrive later are applied by the next call with the same ``out``, after those already committed.
    """
    store = Snapshots(spark, out or fresh_root(spark, f"directory-{op or 'all'}"), root)
    todo = _outstanding(store, distinct_requests(read_table(spark, root, "contact_requests"), op))
    todo, last = written_down(todo, "requests"), store.until()
    if last is None or not todo.isEmpty():
        commit_requests(store, todo, (last or 0) + 1)
    return store


def apply_contact_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the whole log, write the resulting tables and return one outcome per request."""
    store = apply_log(spark, root, out)
    if not store.entries()[-1].whole:
        store.compact(TABLES)
    return store.records("outcomes").select("seq", "op", "status", "client_id", "rows_affected")


def apply_contact_requests_at(spark: SparkSession, root: str) -> DataFrame:
    return apply_contact_requests(spark, root)


def add_clients_at(spark: SparkSession, root: str) -> DataFrame:
    """Append the clients and phones that add requests ask for."""
    return apply_log(spark, root, op="add").records("outcomes").select("seq", "status", "client_id", "rows_affected")


def add_phones_at(spark: SparkSession, root: str) -> DataFrame:
    """Append single phone numbers."""
    return apply_log(spark, root, op="add_phone").records("outcomes").select("seq", "status", "rows_affected")


def change_clients_at(spark: SparkSession, root: str) -> DataFrame:
    """Change names and emails."""
    return apply_log(spark, root, op="change").records("outcomes").select("seq", "status", "rows_affected")


def delete_phones_at(spark: SparkSession, root: str) -> DataFrame:
    """Remove phone numbers from clients."""
    return apply_log(spark, root, op="delete_phone").records("outcomes").select("seq", "status", "rows_affected")


def delete_clients_at(spark: SparkSession, root: str) -> DataFrame:
    """Remove clients with their phones."""
    return apply_log(spark, root, op="delete").records("outcomes").select("seq", "status", "rows_affected", "phones_removed")


# --- daily batches -----------------------------------------------------------------


def utc_day(col: str) -> Column:
    """Days from 1970-01-01 to a moment's date in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(col) / 86_400)


def commit_days(spark: SparkSession, root: str, out: str | None = None, days_at_once: int | None = None) -> Snapshots:
    """Apply the request log day by day; a day's contacts, phones and outcomes become visible together.

    Changes are stamped with their day, so the returned tables can be read as of the end of any day.  All days that
    wait are computed in one pass, or ``days_at_once`` of them, which commits them together.  A committed day never
    changes: a request that arrives after its day was committed is applied with the first day after the last one.
    """
    store = Snapshots(spark, out or fresh_root(spark, "directory-days"), root)
    log = written_down(distinct_requests(read_table(spark, root, "contact_requests")).withColumn("day", utc_day("requested_at")), "requests")
    while True:
        last, todo = store.until(), _outstanding(store, log)
        if last is not None:
            todo = todo.withColumn("day", F.greatest("day", F.lit(last + 1)))
        if days_at_once:
            until = todo.select("day").distinct().orderBy("day").limit(days_at_once).agg(F.max("day")).first()[0]
            todo = todo.where(F.col("day") <= F.lit(until))
        else:
            until = todo.agg(F.max("day")).first()[0]
        if until is None:
            return store
        _commit_days(store, todo, until)


def _commit_days(store: Snapshots, todo: DataFrame, until: int) -> None:
    contacts, phones = store["contacts"], store["phones"]
    before = {"contacts": contacts.count(), "phones": phones.count()}
    turns = dense_positions(todo, ["day", "seq"], out="turn")
    turns = turns.withColumn("turn", F.shiftleft("day", TURN_BITS) + F.col("turn"))
    applied = apply_requests(contacts, phones, turns, order="turn")

    def day(col: str) -> Column:
        return F.shiftright(col, TURN_BITS)

    folder = store.folder()
    outcomes = applied.outcomes.withColumn("day", day("ord")).drop("ord")
    write_table(outcomes, folder, "outcomes")
    days = outcomes.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("status") == "ok", 1)).alias("requests_ok"))
    so_far = Window.orderBy("day")  # one row for each day
    for name, df in _directory_changes(contacts, applied, day).items():
        write_table(df, folder, name)
        written = store.spark.read.parquet(f"{folder}/{name}.parquet")
        more = written.groupBy(F.col("__at").alias("day")).agg(F.sum(F.when(F.col("__gone"), -1).otherwise(1)).alias("more"))
        days = days.join(more, "day", "left").withColumn(
            f"{name}_after", F.lit(before[name]) + F.sum(F.coalesce("more", F.lit(0))).over(so_far)).drop("more")
    write_table(days.coalesce(1), folder, "days")
    store.commit(folder, until, [*TABLES, "outcomes", "days"])


def commit_directory_days_at(spark: SparkSession, root: str) -> DataFrame:
    """Requests and table sizes of each committed day."""
    days = commit_days(spark, root).records("days")
    if days is None:
        return spark.createDataFrame([], "batch_date date, requests bigint, requests_ok bigint, clients_after bigint, phones_after bigint")
    return days.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("batch_date"), "requests", "requests_ok",
        F.col("contacts_after").alias("clients_after"), "phones_after")


# --- history ---------------------------------------------------------------------------


def client_history(db: Mapping[str, DataFrame]) -> DataFrame:
    """Every version of every client: its values, and the requests that started and ended it.

    New clients are numbered in ``seq`` order from the highest id that any table names.
    """
    requests = written_down(distinct_requests(db["contact_requests"]), "requests")
    applied = apply_requests(db["contacts"], db["phones"], requests)
    top = max(db[t].agg(F.coalesce(F.max("client_id"), F.lit(0))).first()[0] for t in ("contacts", "phones", "contact_requests"))
    added = applied.settled.where((F.col("op") == "add") & (F.col("status") == "ok")).select("client_id", "seq")
    ids = dense_positions(added, ["seq"], out="new_id", start=top).drop("seq")
    versions = contact_versions(db["contacts"], applied).checkpoint()
    versions = running_sum(versions.withColumn("__one", F.lit(1)), ["client_id"], ["start"], "__one", "version")
    when = requests.select("seq", "requested_at")
    touched = (
        versions.join(when.withColumnsRenamed({"seq": "start", "requested_at": "valid_from"}), "start", "left")
        .join(when.withColumnsRenamed({"seq": "end", "requested_at": "valid_to"}), "end", "left")
        .join(ids, "client_id", "left")
        .select(
            F.coalesce("new_id", "client_id").alias("client_id"), F.col("version").cast("int").alias("version"), *FIELDS,
            F.when(F.col("start") > FAR_PAST, F.col("start")).alias("from_seq"), "valid_from",
            F.col("end").alias("to_seq"), "valid_to")
    )
    still = db["contacts"].join(versions.select("client_id").distinct(), "client_id", "left_anti").select(
        "client_id", F.lit(1).alias("version"), *FIELDS,
        *(F.lit(None).cast(kind).alias(c) for c, kind in (("from_seq", "bigint"), ("valid_from", "timestamp"), ("to_seq", "bigint"), ("valid_to", "timestamp"))))
    return touched.unionByName(still)


def client_history_at(spark: SparkSession, root: str) -> DataFrame:
    return client_history(Tables(spark, root))
