"""Maintaining the catalogue and directory as tables: removals with cascades,
orphan clean-up, validated loads and all-or-nothing bulk inserts.

Every job reads its input tables, writes its results under a fresh folder
and never writes over its input.  Written tables are read back by the next
step, which keeps query plans short and lets a restarted job rely on what is
already committed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.functions.text import length_without_trailing_spaces
from cadenza.sources.snapshots import Snapshots
from cadenza.sources.tables import Tables, fresh_root, read_table, table_path, write_table

Db = Mapping[str, DataFrame]

# Which table and id column each removal kind names.
REMOVAL_TARGETS = {
    "album": ("albums", "album_id"),
    "track": ("tracks", "track_id"),
    "artist": ("artists", "artist_id"),
    "compilation": ("compilations", "compilation_id"),
    "genre": ("genres", "genre_id"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _side_by_side(name: str, first: DataFrame, first_col: str, second: DataFrame, second_col: str) -> DataFrame:
    """One row holding the row counts of two tables, from one aggregate over their union."""
    tagged = first.select(F.lit(1).alias("__a"), F.lit(0).alias("__b")).unionByName(
        second.select(F.lit(0).alias("__a"), F.lit(1).alias("__b")))
    return tagged.agg(
        F.coalesce(F.sum("__a"), F.lit(0)).cast("bigint").alias(first_col),
        F.coalesce(F.sum("__b"), F.lit(0)).cast("bigint").alias(second_col),
    ).select(F.lit(name).alias("table_name"), first_col, second_col)


# --- removals with cascades ----------------------------------------------------


def removal_times(db: Db, removals: DataFrame, order: str = "seq", stored_only: bool = True) -> dict[str, DataFrame]:
    """Each catalogue row tagged with ``__rm``: the order value of the request that removes it.

    Rows only disappear, so a row goes at the first request that reaches it,
    directly or through a cascade, and a request reaches a dependant only when
    it removes the parent row itself.  For every entity that means the first
    request naming an id its table holds; links and tracks take the earliest
    of their parents' times.  ``__rm`` is NULL for rows that stay.

    With ``stored_only=False`` a request also reaches rows that name an id which its own table never held.
    """
    r = removals.select("kind", *[c for _, c in REMOVAL_TARGETS.values()], F.col(order).alias("__ord"))

    def first(kind: str) -> DataFrame:
        table, col = REMOVAL_TARGETS[kind]
        named = r.where((F.col("kind") == kind) & F.col(col).isNotNull()).groupBy(col).agg(F.min("__ord").alias(f"__{kind}"))
        if not stored_only:
            return named
        held = db[table].select(col).where(F.col(col).isNotNull()).distinct()
        return named.join(held, col, "left_semi")

    album, track, artist, comp, genre = (first(k) for k in ("album", "track", "artist", "compilation", "genre"))
    tagged = {
        "albums": db["albums"].join(album, "album_id", "left").withColumn("__rm", F.col("__album")),
        "artists": db["artists"].join(artist, "artist_id", "left").withColumn("__rm", F.col("__artist")),
        "genres": db["genres"].join(genre, "genre_id", "left").withColumn("__rm", F.col("__genre")),
        "compilations": db["compilations"].join(comp, "compilation_id", "left")
        .withColumn("__rm", F.col("__compilation")),
        "tracks": db["tracks"].join(track, "track_id", "left").join(album, "album_id", "left")
        .withColumn("__rm", F.least("__track", "__album")),
        "artist_genre": db["artist_genre"].join(artist, "artist_id", "left").join(genre, "genre_id", "left")
        .withColumn("__rm", F.least("__artist", "__genre")),
        "artist_album": db["artist_album"].join(artist, "artist_id", "left").join(album, "album_id", "left")
        .withColumn("__rm", F.least("__artist", "__album")),
    }
    track_gone = (
        tagged["tracks"].where(F.col("__rm").isNotNull()).select("track_id", "__rm").union(track)
        .groupBy("track_id").agg(F.min("__rm").alias("__track_gone"))
    )
    tagged["compilation_track"] = (
        db["compilation_track"].join(comp, "compilation_id", "left").join(track_gone, "track_id", "left")
        .withColumn("__rm", F.least("__compilation", "__track_gone"))
    )
    return {t.name: tagged[t.name].select(*t.column_names, "__rm") for t in S.CATALOGUE}


def removal_outcomes(gone: dict[str, DataFrame], removals: DataFrame, order: str = "seq") -> DataFrame:
    """One outcome per request from the removed rows of each table, tagged with ``__rm``.

    ``ok`` means the named table held the id when the request ran.
    """
    counts = _union([
        df.groupBy("__rm").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("table_name"), F.col("__rm").alias("__ord"), "n")
        for name, df in gone.items()
    ])
    named = F.create_map(*[x for k, (t, _) in REMOVAL_TARGETS.items() for x in (F.lit(k), F.lit(t))])
    per_request = removals.select("seq", "kind", F.col(order).alias("__ord")).join(counts, "__ord", "left")
    return per_request.groupBy("seq", "kind").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_deleted"),
        F.coalesce(F.sum(F.when(F.col("table_name") == named[F.col("kind")], F.col("n"))), F.lit(0)).alias("__named"),
    ).select("seq", "kind", F.when(F.col("__named") > 0, "ok").otherwise("not_found").alias("status"),
             "rows_deleted")


def apply_removals(db: Db, removals: DataFrame, order: str = "seq") -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply removal requests in the order of ``order``, with cascades.

    Returns the eight resulting tables and one outcome per request:
    ``seq, kind, status, rows_deleted``.
    """
    tagged = removal_times(db, removals, order)
    gone = {name: df.where(F.col("__rm").isNotNull()) for name, df in tagged.items()}
    remaining = {name: df.where(F.col("__rm").isNull()).drop("__rm") for name, df in tagged.items()}
    return remaining, removal_outcomes(gone, removals, order)


def commit_removals(store: Snapshots, removals: DataFrame, at: int, order: str = "seq") -> None:
    """Apply removal requests to the tables of a snapshot log; only the removed rows are written, all at once visible."""
    folder, gone = store.folder(), {}
    for name, df in removal_times(store, removals, order).items():
        removed = df.where(F.col("__rm").isNotNull()).withColumns({"__at": F.lit(at).cast("bigint"), "__gone": F.lit(True)})
        gone[name] = store.spark.read.parquet(write_table(removed, folder, name))
    write_table(removal_outcomes(gone, removals, order), folder, "outcomes")
    store.commit(folder, at, [*gone, "outcomes"])


def apply_removal_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the removal log in seq order, write the eight resulting tables and return one outcome per request.

    Started again with the same ``out`` it goes on after the last commit, with the requests that have no outcome yet.
    """
    store = Snapshots(spark, out or fresh_root(spark, "removals"), root)
    todo, done = read_table(spark, root, "removals"), store.records("outcomes")
    if done is not None:
        todo = todo.join(done.select("seq"), "seq", "left_anti")
    if done is None or not todo.isEmpty():
        commit_removals(store, todo, (store.until() or 0) + 1)
    if not store.entries()[-1].whole:
        store.compact([t.name for t in S.CATALOGUE])
    return store.records("outcomes")


def apply_removals_at(spark: SparkSession, root: str) -> DataFrame:
    return apply_removal_log(spark, root)


def cascade_delete(db: Db, album_ids: DataFrame) -> dict[str, DataFrame]:
    """Delete the given albums with their tracks, those tracks' compilation links
    and the albums' artist links; every other row stays."""
    requests = album_ids.select(
        F.lit("album").alias("kind"), F.col("album_id"),
        *[F.lit(None).cast("bigint").alias(c) for k, (_, c) in REMOVAL_TARGETS.items() if k != "album"],
        F.lit(0).cast("bigint").alias("seq"),
    )
    remaining, _ = apply_removals(db, requests)
    return remaining


def cascade_delete_at(spark: SparkSession, root: str) -> DataFrame:
    """Delete every album named by an album removal; report rows before and after per table."""
    db = Tables(spark, root)
    doomed = db["removals"].where(F.col("kind") == "album").select("album_id").where(
        F.col("album_id").isNotNull()).distinct()
    remaining = cascade_delete(db, doomed)
    out = fresh_root(spark, "cascade")
    parts = []
    for t in S.CATALOGUE:
        write_table(remaining[t.name], out, t.name)
        after = spark.read.parquet(table_path(out, t.name))
        parts.append(_side_by_side(t.name, db[t.name], "rows_before", after, "rows_after"))
    return _union(parts)


# --- orphans -----------------------------------------------------------------------


def _mark_refs(df: DataFrame, decl: S.Table, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``__orphan``: some non-NULL reference of the row has no parent row."""
    orphan = F.lit(False)
    for i, ref in enumerate(decl.refs):
        keys = (
            parents[ref.parent].select(F.col(ref.parent_column).alias(f"__k{i}"))
            .where(F.col(f"__k{i}").isNotNull()).distinct().withColumn(f"__hit{i}", F.lit(True))
        )
        df = df.join(keys, F.col(ref.column) == F.col(f"__k{i}"), "left").drop(f"__k{i}")
        orphan = orphan | (F.col(ref.column).isNotNull() & F.col(f"__hit{i}").isNull())
    return df.withColumn("__orphan", orphan).drop(*[f"__hit{i}" for i in range(len(decl.refs))])


def _parents_first(tables: tuple[S.Table, ...]) -> bool:
    seen: set[str] = set()
    for t in tables:
        if any(r.parent not in seen and r.parent != t.name for r in t.refs):
            return False
        seen.add(t.name)
    return True


def orphan_sweep(spark: SparkSession, db: Db, out: str, tables: tuple[S.Table, ...] = S.ALL_TABLES) -> DataFrame:
    """Remove rows whose non-NULL reference names no remaining parent, until nothing changes.

    When every parent is listed before its children (true for the declared
    schemas) one pass in that order reaches the fixed point, because each
    table is filtered against its parents' final rows.  Otherwise passes repeat
    until one removes nothing.  Kept rows and removed rows (with the table
    they came from) are written under ``out``.
    """
    current: dict[str, DataFrame] = {t.name: db[t.name] for t in tables}
    removed: dict[str, list[DataFrame]] = {t.name: [] for t in tables}
    one_pass = _parents_first(tables)
    generation = 0
    while True:
        generation += 1
        changed = False
        for t in tables:
            if not t.refs:
                continue
            marked = _mark_refs(current[t.name], t, current)
            gen_root = f"{out}/_pass{generation}"
            write_table(marked, gen_root, t.name)
            marked = spark.read.parquet(table_path(gen_root, t.name))
            gone = marked.where("__orphan").drop("__orphan")
            removed[t.name].append(gone)
            current[t.name] = marked.where(~F.col("__orphan")).drop("__orphan")
            if not one_pass and gone.limit(1).count() > 0:
                changed = True
        if one_pass or not changed:
            break
    parts = []
    for t in tables:
        write_table(current[t.name], out, t.name)
        if removed[t.name]:
            write_table(_union(removed[t.name]), f"{out}/quarantine", t.name)
            gone = spark.read.parquet(table_path(f"{out}/quarantine", t.name))
        else:
            gone = db[t.name].where(F.lit(False))
        parts.append(_side_by_side(t.name, db[t.name], "rows_before", gone, "rows_removed"))
    return _union(parts)


def orphan_sweep_at(spark: SparkSession, root: str) -> DataFrame:
    return orphan_sweep(spark, Tables(spark, root), fresh_root(spark, "orphan-sweep"))


# --- validated loads ------------------------------------------------------------------


def _over_limit(decl: S.Table) -> Column:
    bad = F.lit(False)
    for c, n in decl.limits:
        bad = bad | F.coalesce(length_without_trailing_spaces(c) > n, F.lit(False))
    return bad


def _any_null(cols: list[str]) -> Column:
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    return bad


def validate_table(df: DataFrame, decl: S.Table, parents: Mapping[str, DataFrame],
                   unique_by_lowest_key: bool = True) -> DataFrame:
    """Distinct stored rows with ``__copies`` and ``__rule``, the first rule they fail.

    Rules, in order: ``not_null``, ``too_long``, ``primary_key`` (the key is
    shared with a different row; all such rows fail), ``unique`` (the value is
    held by a row with a lower key) and ``foreign_key`` (no accepted parent).
    Exact copies are folded into one row with a count first.
    """
    rows = df.groupBy(*decl.column_names).agg(F.count(F.lit(1)).alias("__copies"))
    rows = rows.withColumn("__variants", F.count(F.lit(1)).over(Window.partitionBy(*decl.key)))
    unique_bad = F.lit(False)
    for i, c in enumerate(decl.unique if unique_by_lowest_key else ()):
        lowest = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.min(decl.key[0]).alias(f"__low{i}"))
        rows = rows.join(lowest, c, "left")
        unique_bad = unique_bad | (F.col(f"__low{i}") < F.col(decl.key[0]))
    rows = _mark_refs(rows, decl, parents) if decl.refs else rows.withColumn("__orphan", F.lit(False))
    rule = (
        F.when(_any_null(decl.required), "not_null")
        .when(_over_limit(decl), "too_long")
        .when(F.col("__variants") > 1, "primary_key")
        .when(F.coalesce(unique_bad, F.lit(False)), "unique")
        .when(F.col("__orphan"), "foreign_key")
    )
    return rows.withColumn("__rule", rule).select(*decl.column_names, "__copies", "__rule")


def _clip(decl: S.Table) -> list[Column]:
    limits = dict(decl.limits)
    return [
        (F.substring(F.col(c), 1, limits[c]) if c in limits else F.col(c)).alias(c)
        for c in decl.column_names
    ]


def load_tables(spark: SparkSession, db: Db, tables: tuple[S.Table, ...], out: str) -> DataFrame:
    """Validate tables parents first, write accepted rows and quarantine the rest.

    Accepted rows are written once each, with text clipped to its limit (only
    trailing spaces can lie beyond it); rejected rows go to
    ``out/quarantine/<table>`` with the rule they failed.  Children are checked
    against the accepted parents as written, so rejections cascade.
    """
    accepted: dict[str, DataFrame] = {}
    parts = []
    for t in tables:
        checked = validate_table(db[t.name], t, accepted)
        write_table(checked, f"{out}/_checked", t.name)
        checked = spark.read.parquet(table_path(f"{out}/_checked", t.name))
        good = checked.where(F.col("__rule").isNull())
        write_table(good.select(*_clip(t)), out, t.name)
        accepted[t.name] = read_table(spark, out, t.name)
        bad = checked.where(F.col("__rule").isNotNull())
        write_table(
            bad.select(*t.column_names, F.col("__rule").alias("rule"),
                       F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__one"))
            .drop("__one"),
            f"{out}/quarantine", t.name,
        )
        parts.append(checked.agg(
            F.sum("__copies").cast("bigint").alias("rows_read"),
            F.count(F.when(F.col("__rule").isNull(), 1)).cast("bigint").alias("rows_accepted"),
            F.coalesce(F.sum(F.when(F.col("__rule").isNull(), F.col("__copies") - 1)), F.lit(0))
            .cast("bigint").alias("rows_duplicate"),
            F.coalesce(F.sum(F.when(F.col("__rule").isNotNull(), F.col("__copies"))), F.lit(0))
            .cast("bigint").alias("rows_rejected"),
        ).select(F.lit(t.name).alias("table_name"), F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                 "rows_accepted", "rows_duplicate", "rows_rejected"))
    return _union(parts)


def load_catalogue_at(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(spark, Tables(spark, root), S.CATALOGUE, fresh_root(spark, "catalogue"))


def load_directory_at(spark: SparkSession, root: str) -> DataFrame:
    return load_tables(spark, Tables(spark, root), S.DIRECTORY, fresh_root(spark, "directory-load"))


# --- all-or-nothing bulk insert ----------------------------------------------------------


def statement_violations(df: DataFrame, decl: S.Table, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Offered rows that would make a one-statement insert fail, with ``__bad``.

    A row is bad if a required column is NULL, a text is over its limit, its
    key or a unique value occurs in more than one offered row, or a reference
    names no row of the parent as loaded.
    """
    rows = df.withColumn("__kn", F.count(F.lit(1)).over(Window.partitionBy(*decl.key)))
    bad = _any_null(decl.required) | _over_limit(decl) | (F.col("__kn") > 1)
    for i, c in enumerate(decl.unique):
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"__u{i}"))
        rows = rows.join(counts, c, "left")
        bad = bad | F.coalesce(F.col(f"__u{i}") > 1, F.lit(False))
    if decl.refs:
        rows = _mark_refs(rows, decl, parents)
        bad = bad | F.col("__orphan")
    return rows.withColumn("__bad", bad)


def bulk_insert(spark: SparkSession, db: Db, out: str, tables: tuple[S.Table, ...] = S.CATALOGUE) -> DataFrame:
    """Load tables into an empty database one statement per table, parents first.

    Any bad row rejects its whole table, and a rejected parent loads as an
    empty table for its children.  Each table's decision is one count.
    """
    loaded: dict[str, DataFrame] = {}
    report = []
    for t in tables:
        offered = db[t.name]
        checked = statement_violations(offered, t, loaded)
        stats = checked.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("__bad"), 1)).alias("bad")).first()
        ok = stats["bad"] == 0
        if ok:
            write_table(offered, out, t.name)
            loaded[t.name] = read_table(spark, out, t.name)
        else:
            loaded[t.name] = spark.createDataFrame([], t.struct)
        report.append((t.name, int(stats["n"]), int(stats["bad"]), ok))
    return spark.createDataFrame(
        report, "table_name string, rows_offered bigint, violating_rows bigint, accepted boolean")


def bulk_insert_at(spark: SparkSession, root: str) -> DataFrame:
    return bulk_insert(spark, Tables(spark, root), fresh_root(spark, "bulk-insert"))
