"""Reading and writing the catalogue and directory tables.

Each table is one Parquet dataset, ``<root>/<name>.parquet``.  Reads apply the
declared column names and types, so later jobs never depend on what a writer
happened to store.  Writes always go to a fresh location: Parquet has no
UPDATE or DELETE, so a job that changes a table writes the new version next
to the old one and never over its own input.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schema as S


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, decl: S.Table, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    A declared column missing from the data reads as NULL; undeclared columns
    are dropped, except those named in ``keep``.  Values are not changed.
    """
    present = set(df.columns)
    cols = []
    for c in decl.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols, *keep)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared table with its declared schema.

    Files of one folder may differ in their columns: each fills what it has, and the rest reads as NULL.
    """
    return spark.read.schema(S.table(name).struct).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """The declared tables under one root, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.root = root
        self._names = list(names) if names is not None else list(S.TABLES)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints.

    Jobs keep intermediate and output tables there unless the caller gives
    another location.  It must be set (``spark.checkpoint.dir``); a machine-local
    temporary folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_root(spark: SparkSession, label: str, base: str | None = None) -> str:
    """A new, unused folder for one run of a job."""
    parent = (base or checkpoint_root(spark)).rstrip("/")
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write one table to a location that must not exist yet.

    Spark's file committer makes the table visible only once every task has
    finished, so a failed run leaves no partial table behind.
    """
    path = table_path(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def written_down(df: DataFrame, label: str = "step") -> DataFrame:
    """The same rows, written to the shared folder and read again.

    Unlike after a checkpoint, Spark then knows their real size.  Loops need that: its estimates
    multiply with every join, and after some twenty rounds the numbers alone fill the driver's memory.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


MANIFEST = "_manifest"


def write_tables(db: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Persist tables under a fresh root and report the rows written.

    Each table becomes visible only when all its tasks have finished; the set
    becomes complete only when the manifest ``<out_root>/_manifest.parquet``
    is written, last, so a reader treats a folder without it as unfinished.
    Returns the manifest: ``table_name, rows_written``, counted from the
    written files so it describes exactly what later reads will see.
    """
    if not db:
        raise ValueError("no tables to write")
    parts = []
    for name, df in db.items():
        path = write_table(df, out_root, name)
        parts.append(
            df.sparkSession.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("table_name"), "rows_written")
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    write_table(report.coalesce(1), out_root, MANIFEST)
    return report.sparkSession.read.parquet(table_path(out_root, MANIFEST))


def create_tables(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> Tables:
    """Create every declared table that is missing under ``root``; keep the rest.

    Existing tables are left exactly as they are (``CREATE TABLE IF NOT EXISTS``).
    """
    wanted = list(names) if names is not None else [t.name for t in S.ALL_TABLES]
    for name in wanted:
        decl = S.table(name)
        spark.createDataFrame([], decl.struct).write.mode("ignore").parquet(table_path(root, name))
    return Tables(spark, root, wanted)


def write_tables_at(spark: SparkSession, root: str) -> DataFrame:
    """Copy all ten catalogue and directory tables to a fresh folder."""
    tables = Tables(spark, root)
    out = fresh_root(spark, "tables")
    return write_tables({t.name: tables[t.name] for t in S.ALL_TABLES}, out)


def scan_tracks_at(spark: SparkSession, root: str) -> DataFrame:
    """The tracks table as later jobs see it: declared names and types."""
    return read_table(spark, root, "tracks")
