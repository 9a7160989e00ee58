"""Merging duplicate artists and clients, and exporting albums as nested documents.

The jobs write the merged tables to a new folder and return what happened to each member of a group.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schema as S
from cadenza.functions.text import collapse_white_space, length_without_trailing_spaces, lower_chars, strip_white_space
from cadenza.operators.merging import merge, survivors
from cadenza.operators.relational import held_only
from cadenza.sources.tables import Tables, fresh_root, read_table, table_path, write_tables, written_down

Db = Mapping[str, DataFrame]


def _written(spark: SparkSession, db: Db, name: str, key: Column, out: str | None) -> tuple[DataFrame, str]:
    """Merge the rows of a table that share a key; returns who went where, and the folder of the new tables."""
    out = out or fresh_root(spark, f"merged-{name}")
    mapping = survivors(db[name], db[name].columns[0], key).checkpoint()
    write_tables(merge(db, name, mapping), out)
    return mapping, out


def artist_merge_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge artists whose names agree but for white space and case, and move their genre and album links.

    One row per member of a group, with the links that the survivor has in the end.
    """
    mapping, out = _written(spark, Tables(spark, root), "artists", lower_chars(collapse_white_space("name")), out)
    for name, count in (("artist_genre", "genre_count"), ("artist_album", "album_count")):
        linked = read_table(spark, out, name).groupBy(F.col("artist_id").alias("survivor")).agg(F.count(F.lit(1)).alias(count))
        mapping = mapping.join(linked, "survivor", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return mapping.select(F.col("merged").alias("artist_id"), F.col("survivor").alias("surviving_artist_id"), "genre_count", "album_count")


def artist_merge_plan_at(spark: SparkSession, root: str) -> DataFrame:
    return artist_merge_plan(spark, root)


def client_merge_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge clients whose emails agree but for outer white space and case, and move their phones.

    One row per member of a group, with the phones that leave it and those that the survivor has in the end.
    """
    db = Tables(spark, root)
    mapping, out = _written(spark, db, "contacts", lower_chars(strip_white_space("email")), out)

    def phones(df: DataFrame, client: str, count: str) -> DataFrame:
        return df.groupBy(F.col("client_id").alias(client)).agg(F.count(F.lit(1)).alias(count))

    found = mapping.join(phones(db["phones"], "merged", "had"), "merged", "left").join(
        phones(read_table(spark, out, "phones"), "survivor", "has"), "survivor", "left")
    return found.select(
        F.col("merged").alias("client_id"), F.col("survivor").alias("surviving_client_id"),
        F.when(F.col("merged") == F.col("survivor"), 0).otherwise(F.coalesce("had", F.lit(0))).cast("bigint").alias("phones_moved"),
        F.coalesce("has", F.lit(0)).alias("phones_after"))


def client_merge_plan_at(spark: SparkSession, root: str) -> DataFrame:
    return client_merge_plan(spark, root)


def delivery_fates(delivered: DataFrame, tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """What happens to each delivered track when it is merged into the catalogue: ``status`` and ``held_as``, the id it ends up under.

    A track is recognised by its album and its title, but for white space and case.  The first rule that fits decides: ``not_null``,
    ``too_long``, ``foreign_key`` (no such album), ``known``, ``primary_key`` (another track has the id), ``repeated`` (the delivery holds it under a lower
    id) and ``added``.
    """
    key = lower_chars(collapse_white_space("title")).alias("__key")
    title = ["album_id", "__key"]
    held = tracks.select("album_id", key, "track_id").where("__key <> ''").groupBy(*title).agg(F.min("track_id").alias("__held"))
    rows = delivered.dropDuplicates(["track_id"]).select(*S.TRACKS.column_names, key)
    rows = (
        rows.join(albums.select("album_id", F.lit(True).alias("__album")).distinct(), "album_id", "left").join(held, title, "left")
        .join(tracks.select("track_id", F.lit(True).alias("__taken")).distinct(), "track_id", "left")
    )
    rows = rows.withColumn(
        "status",
        F.when(F.col("title").isNull() | F.col("album_id").isNull(), "not_null")
        .when(length_without_trailing_spaces("title") > dict(S.TRACKS.limits)["title"], "too_long")
        .when(F.col("__album").isNull(), "foreign_key").when(F.col("__held").isNotNull(), "known").when(F.col("__taken"), "primary_key"))
    new = rows.where("status is null and __key <> ''").groupBy(*title).agg(F.min("track_id").alias("__first"))
    added = F.coalesce("__first", "track_id")
    status = F.coalesce("status", F.when(added < F.col("track_id"), "repeated").otherwise("added"))
    return rows.join(new, title, "left").select(
        *S.TRACKS.column_names, status.alias("status"),
        F.when(F.col("status") == "known", F.col("__held")).when(F.col("status").isNull(), added).alias("held_as"))


def merge_track_delivery(spark: SparkSession, root: str, delivery: str = "archive_tracks", out: str | None = None) -> DataFrame:
    """Merge a delivery of tracks into the catalogue: write the tracks as stored with the added ones, and the rejected rows apart.

    Merging the same delivery into the result again adds nothing.  Returns the fate of each delivered id.
    """
    db, out = Tables(spark, root), out or fresh_root(spark, "merged-tracks")
    delivered = spark.read.schema(S.TRACKS.struct).parquet(table_path(root, delivery))
    fates = written_down(delivery_fates(delivered, db["tracks"], db["albums"]), "fates")
    added = fates.where("status = 'added'").select(*S.TRACKS.column_names)
    rejected = fates.where(F.col("status").isin("not_null", "too_long", "foreign_key", "primary_key")).drop("held_as")
    write_tables({"tracks": db["tracks"].unionByName(added), "quarantine": rejected}, out)
    return fates.select("track_id", "status", "held_as")


def merge_track_delivery_at(spark: SparkSession, root: str) -> DataFrame:
    return merge_track_delivery(spark, root)


def album_documents(db: Db) -> DataFrame:
    """One document per distinct albums row, with its artists and its tracks as lists, ordered by id.

    Each list is folded by album before it meets the albums, so artists and tracks never multiply.
    """
    artists = db["artist_album"].distinct().join(db["artists"], "artist_id").groupBy("album_id").agg(
        F.array_sort(F.collect_set(F.struct("artist_id", "name"))).alias("artists"))
    on = held_only(db["compilation_track"], db["compilations"], "compilation_id", by="track_id").distinct()
    on = on.groupBy("track_id").agg(F.count(F.lit(1)).alias("compilation_count"))
    tracks = db["tracks"].where(F.col("album_id").isNotNull()).distinct().join(on, "track_id", "left").groupBy("album_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "track_id", "title", "duration_seconds", F.coalesce("compilation_count", F.lit(0)).alias("compilation_count")))).alias("tracks"))
    found = db["albums"].distinct().join(artists, "album_id", "left").join(tracks, "album_id", "left")
    return found.select(
        "album_id", "title", "release_year",
        *(F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("artists", "tracks")))


def album_documents_at(spark: SparkSession, root: str) -> DataFrame:
    return album_documents(Tables(spark, root))
