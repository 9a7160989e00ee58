"""Declared schemas of the music catalogue and the client directory.

Parquet enforces none of these declarations, so every key, length limit,
uniqueness rule and reference is written down here once, and the integrity,
loading and maintenance jobs read them from here instead of hard-coding
table names.  Tables are listed parents first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = True
    max_chars: int | None = None


@dataclass(frozen=True)
class Ref:
    """A foreign key: ``column`` of the child names ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    refs: tuple[Ref, ...] = ()
    generated_key: bool = field(default=False)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def first_column(self) -> str:
        return self.columns[0].name

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_chars) for c in self.columns if c.max_chars is not None]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])


LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()

GENRES = Table(
    "genres",
    (Col("genre_id", LONG), Col("name", STR, max_chars=50)),
    key=("genre_id",), unique=("name",), generated_key=True,
)
ARTISTS = Table(
    "artists",
    (Col("artist_id", LONG), Col("name", STR, max_chars=100)),
    key=("artist_id",), generated_key=True,
)
ARTIST_GENRE = Table(
    "artist_genre",
    (Col("artist_id", LONG), Col("genre_id", LONG)),
    key=("artist_id", "genre_id"),
    refs=(Ref("artist_id", "artists", "artist_id"), Ref("genre_id", "genres", "genre_id")),
)
ALBUMS = Table(
    "albums",
    (Col("album_id", LONG), Col("title", STR, max_chars=255), Col("release_year", INT)),
    key=("album_id",), generated_key=True,
)
ARTIST_ALBUM = Table(
    "artist_album",
    (Col("artist_id", LONG), Col("album_id", LONG)),
    key=("artist_id", "album_id"),
    refs=(Ref("artist_id", "artists", "artist_id"), Ref("album_id", "albums", "album_id")),
)
TRACKS = Table(
    "tracks",
    (
        Col("track_id", LONG),
        Col("title", STR, max_chars=255),
        Col("duration_seconds", INT, required=False),
        Col("album_id", LONG),
    ),
    key=("track_id",), refs=(Ref("album_id", "albums", "album_id"),), generated_key=True,
)
COMPILATIONS = Table(
    "compilations",
    (Col("compilation_id", LONG), Col("title", STR, max_chars=255), Col("release_year", INT)),
    key=("compilation_id",), generated_key=True,
)
COMPILATION_TRACK = Table(
    "compilation_track",
    (Col("compilation_id", LONG), Col("track_id", LONG)),
    key=("compilation_id", "track_id"),
    refs=(
        Ref("compilation_id", "compilations", "compilation_id"),
        Ref("track_id", "tracks", "track_id"),
    ),
)
CONTACTS = Table(
    "contacts",
    (
        Col("client_id", LONG),
        Col("first_name", STR, max_chars=100),
        Col("last_name", STR, max_chars=100),
        Col("email", STR, required=False, max_chars=255),
    ),
    key=("client_id",), unique=("email",), generated_key=True,
)
PHONES = Table(
    "phones",
    (Col("phone_id", LONG), Col("client_id", LONG), Col("phone_number", STR, max_chars=20)),
    key=("phone_id",), refs=(Ref("client_id", "contacts", "client_id"),), generated_key=True,
)

CATALOGUE: tuple[Table, ...] = (
    GENRES, ARTISTS, ARTIST_GENRE, ALBUMS, ARTIST_ALBUM, TRACKS, COMPILATIONS, COMPILATION_TRACK,
)
DIRECTORY: tuple[Table, ...] = (CONTACTS, PHONES)
ALL_TABLES: tuple[Table, ...] = CATALOGUE + DIRECTORY

# Logs that drive the batch and streaming maintenance jobs.
CONTACT_REQUESTS = Table(
    "contact_requests",
    (
        Col("seq", LONG),
        Col("op", STR),
        Col("client_id", LONG, required=False),
        Col("first_name", STR, required=False),
        Col("last_name", STR, required=False),
        Col("email", STR, required=False),
        Col("phone_number", STR, required=False),
        Col("phones", T.ArrayType(STR), required=False),
        Col("requested_at", T.TimestampType()),
    ),
    key=("seq",),
)
REMOVALS = Table(
    "removals",
    (
        Col("seq", LONG),
        Col("kind", STR),
        Col("artist_id", LONG, required=False),
        Col("genre_id", LONG, required=False),
        Col("album_id", LONG, required=False),
        Col("track_id", LONG, required=False),
        Col("compilation_id", LONG, required=False),
        Col("requested_at", T.TimestampType()),
    ),
    key=("seq",),
)

TABLES: dict[str, Table] = {t.name: t for t in ALL_TABLES + (CONTACT_REQUESTS, REMOVALS)}


def table(name: str) -> Table:
    return TABLES[name]


def references(tables: tuple[Table, ...] = ALL_TABLES) -> list[tuple[Table, Ref]]:
    """Every declared reference as (child table, reference), parents first."""
    return [(t, r) for t in tables for r in t.refs]
