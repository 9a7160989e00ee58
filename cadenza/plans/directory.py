"""Reads and reports over the client directory and its request log.

``contacts`` holds clients and ``phones`` their numbers; ``contact_requests``
is the log of directory changes, in arrival order.  The functions here read
and summarise them; the changes themselves are applied by
``cadenza.plans.requests``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.text import (
    collapse_white_space,
    ilike_contains,
    lower_chars,
    strip_white_space,
    supplied,
)
from cadenza.operators.ordering import arrival_key, dense_positions, previous_max
from cadenza.operators.relational import nest_ordered
from cadenza.sources.tables import Tables, conform, table_path
from cadenza import schema as S

Db = Mapping[str, DataFrame]


def distinct_requests(requests: DataFrame, op: str | None = None) -> DataFrame:
    """One row per request ``seq``; redelivered copies are identical, so any copy will do."""
    if op is not None:
        requests = requests.where(F.col("op") == op)
    return requests.dropDuplicates(["seq"])


# --- search -------------------------------------------------------------------

FIND_CLIENTS_SQL = """
SELECT c.client_id, c.first_name, c.last_name, c.email FROM contacts c
WHERE lower(c.last_name) LIKE '%' || lower('ковылин') || '%'
  AND EXISTS (SELECT 1 FROM phones p WHERE p.client_id = c.client_id
              AND lower(p.phone_number) LIKE '%' || lower('900') || '%')
"""


def find_clients(
    db: Db,
    first_name: str | None = None,
    last_name: str | None = "ковылин",
    email: str | None = None,
    phone: str | None = "900",
) -> DataFrame:
    """Clients matching every supplied criterion as a case-insensitive substring.

    ``None`` and ``''`` mean "not supplied"; with nothing supplied the result
    is empty.  ``%`` and ``_`` in a criterion are wildcards.  The phone
    criterion is a semi join, so a client with several matching numbers
    appears once.
    """
    contacts = db["contacts"].select("client_id", "first_name", "last_name", "email")
    given = {k: v for k, v in
             {"first_name": first_name, "last_name": last_name, "email": email}.items() if v}
    if not given and not phone:
        return contacts.where(F.lit(False))
    for col, value in given.items():
        contacts = contacts.where(ilike_contains(col, value))
    if phone:
        hits = db["phones"].where(ilike_contains("phone_number", phone)).select("client_id").distinct()
        contacts = contacts.join(hits, "client_id", "left_semi")
    return contacts


def find_clients_at(spark: SparkSession, root: str) -> DataFrame:
    return find_clients(Tables(spark, root))


# --- listing ------------------------------------------------------------------

LIST_CLIENTS_DETAILED_SQL = """
WITH numbers AS (
    SELECT client_id, phone_number, min(phone_id) AS first_id FROM phones
    WHERE phone_number IS NOT NULL AND phone_number <> '' AND client_id IS NOT NULL
    GROUP BY client_id, phone_number),
folded AS (
    SELECT client_id, list(phone_number ORDER BY first_id) AS phones FROM numbers GROUP BY client_id)
SELECT c.client_id, c.first_name, c.last_name, c.email, coalesce(f.phones, []::VARCHAR[]) AS phones
FROM contacts c LEFT JOIN folded f ON c.client_id = f.client_id
ORDER BY c.client_id
"""


def list_clients_detailed(db: Db) -> DataFrame:
    """Every client with its distinct phone numbers, in order of first phone id."""
    numbers = db["phones"].where(
        supplied("phone_number") & F.col("client_id").isNotNull()
    )
    folded = nest_ordered(numbers, "client_id", "phone_number", "phone_id", "phones")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (
        db["contacts"].join(folded, "client_id", "left")
        .select("client_id", "first_name", "last_name", "email",
                F.coalesce(F.col("phones"), empty).alias("phones"))
        .orderBy("client_id")
    )


def list_clients_detailed_at(spark: SparkSession, root: str) -> DataFrame:
    return list_clients_detailed(Tables(spark, root))


# --- clean-up candidates --------------------------------------------------------

_WS_SQL = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

DUPLICATE_CONTACT_EMAILS_SQL = f"""
WITH k AS (
    SELECT client_id, lower(regexp_replace(email, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')) AS email_key
    FROM contacts WHERE email IS NOT NULL)
SELECT email_key, list(client_id ORDER BY client_id) AS client_ids, count(*) AS client_count
FROM k WHERE email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""


def duplicate_contact_emails(db: Db) -> DataFrame:
    """Groups of clients whose emails agree once outer white space and case are ignored."""
    keyed = db["contacts"].select(
        "client_id", lower_chars(strip_white_space("email")).alias("email_key")
    ).where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return (
        keyed.groupBy("email_key")
        .agg(F.array_sort(F.collect_list("client_id")).alias("client_ids"),
             F.count(F.lit(1)).alias("client_count"))
        .where(F.col("client_count") >= 2)
    )


def duplicate_contact_emails_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_contact_emails(Tables(spark, root))


DUPLICATE_ARTIST_NAMES_SQL = f"""
WITH k AS (
    SELECT artist_id, lower(regexp_replace(regexp_replace(name, '{_WS_SQL}+', ' ', 'g'),
                                           '^ +| +$', '', 'g')) AS name_key
    FROM artists WHERE name IS NOT NULL)
SELECT name_key, list(artist_id ORDER BY artist_id) AS artist_ids, count(*) AS artist_count
FROM k WHERE name_key <> '' GROUP BY name_key HAVING count(*) >= 2
"""


def duplicate_artist_names(db: Db) -> DataFrame:
    """Artists whose names agree once white space runs and case are normalised."""
    keyed = db["artists"].select(
        "artist_id", lower_chars(collapse_white_space("name")).alias("name_key")
    ).where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_list("artist_id")).alias("artist_ids"),
             F.count(F.lit(1)).alias("artist_count"))
        .where(F.col("artist_count") >= 2)
    )


def duplicate_artist_names_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_artist_names(Tables(spark, root))


DUPLICATE_CLIENT_PHONES_SQL = """
WITH k AS (
    SELECT client_id, phone_id, phone_number, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM phones WHERE client_id IS NOT NULL AND phone_number IS NOT NULL),
n AS (
    SELECT client_id, phone_id, phone_number,
           CASE WHEN length(digits) = 11 AND digits[1] = '8' AND ltrim(phone_number) NOT LIKE '+%' THEN '7' || digits[2:] ELSE digits END AS phone_key
    FROM k)
SELECT client_id, phone_key, list(phone_id ORDER BY phone_id) AS phone_ids, count(*) AS phone_count,
       count(DISTINCT phone_number) AS formats
FROM n WHERE phone_key <> '' GROUP BY client_id, phone_key HAVING count(*) >= 2
"""


def phone_key(col: str) -> Column:
    """Digits of a phone number, with a domestic 11-digit '8...' written as '7...' unless it starts with a plus.

    '+7 (912) 345-67-89', '89123456789' and '+79123456789' share one key.
    """
    digits = F.regexp_replace(F.col(col), "[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("8") & ~F.ltrim(F.col(col)).startswith("+"),
                  F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)


def duplicate_client_phones(db: Db) -> DataFrame:
    """Phone rows of one client that hold the same number, however it is written.

    One row per (client, number key) held by two or more phone rows, with the
    phone ids and how many different spellings occur, for directory clean-up.
    """
    keyed = db["phones"].where(F.col("client_id").isNotNull() & F.col("phone_number").isNotNull()).select(
        "client_id", "phone_id", "phone_number", phone_key("phone_number").alias("phone_key"))
    return (
        keyed.where(F.col("phone_key") != "")
        .groupBy("client_id", "phone_key")
        .agg(F.array_sort(F.collect_list("phone_id")).alias("phone_ids"),
             F.count(F.lit(1)).alias("phone_count"),
             F.countDistinct("phone_number").alias("formats"))
        .where(F.col("phone_count") >= 2)
    )


def duplicate_client_phones_at(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_client_phones(Tables(spark, root))


# --- request log ------------------------------------------------------------------

INSERT_CHILDREN_SQL = """
WITH adds AS (SELECT DISTINCT ON (seq) seq, phones FROM contact_requests WHERE op = 'add')
SELECT seq, CAST(generate_subscripts(phones, 1) - 1 AS INTEGER) AS position, unnest(phones) AS phone_number
FROM adds WHERE phones IS NOT NULL AND len(phones) > 0
"""


def child_rows(df: DataFrame, key: str, array_col: str, value: str) -> DataFrame:
    """One row per list element, with its 0-based position; NULL or empty lists give none."""
    return df.select(key, F.posexplode(array_col).alias("position", value))


def insert_children(db: Db) -> DataFrame:
    """Phone rows that the add requests would create, in list order, repeats kept."""
    adds = distinct_requests(db["contact_requests"], "add")
    return child_rows(adds, "seq", "phones", "phone_number").select(
        "seq", F.col("position").cast("int"), "phone_number"
    )


def insert_children_at(spark: SparkSession, root: str) -> DataFrame:
    return insert_children(Tables(spark, root))


ASSIGN_IDS_SQL = """
WITH adds AS (SELECT DISTINCT seq FROM contact_requests WHERE op = 'add')
SELECT seq, (SELECT coalesce(max(client_id), 0) FROM contacts) + row_number() OVER (ORDER BY seq) AS client_id
FROM adds
"""


def assign_ids(db: Db) -> DataFrame:
    """New client ids for the add requests: one after the highest stored id, in seq order.

    Rows are numbered without a global window: range partitions by seq, a
    per-partition count and per-partition offsets.
    """
    adds = db["contact_requests"].where(F.col("op") == "add").select("seq").distinct()
    top = db["contacts"].agg(F.coalesce(F.max("client_id"), F.lit(0)).alias("m")).select("m").scalar()
    return dense_positions(adds, ["seq"], out="client_id", start=top)


def assign_ids_at(spark: SparkSession, root: str) -> DataFrame:
    return assign_ids(Tables(spark, root))


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A log table with its declared columns plus its arrival position."""
    raw = arrival_key(spark.read.parquet(table_path(root, name)))
    return conform(raw, S.table(name), keep=("__file", "__row"))


def request_arrival_audit_from(requests: DataFrame) -> DataFrame:
    """Per request: how many copies arrived and whether it came after a later-issued one.

    ``requests`` carries its arrival position in ``__file`` and ``__row``.
    """
    scanned = previous_max(requests.select("seq", "__file", "__row"), ["__file", "__row"], "seq", "__before")
    return scanned.groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("__before", F.struct("__file", "__row")).alias("__first_before"),
    ).select(
        "seq", "copies", F.coalesce(F.col("__first_before") > F.col("seq"), F.lit(False)).alias("late")
    )


def request_arrival_audit_at(spark: SparkSession, root: str) -> DataFrame:
    return request_arrival_audit_from(read_log(spark, root, "contact_requests"))
