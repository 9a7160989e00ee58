"""Tables that change together, kept as a start and a log of changes.

Parquet files can't be changed in place, and several tables can't be written in one step.  A job
therefore writes everything that belongs together into a new folder, where no reader looks yet, and then
appends one small entry to a log.  That entry makes all of it visible at once: whoever reads before
sees the old state of every table, whoever reads after it the new one.  A job that is stopped before
has changed nothing, and finds out from the log where to go on.

What is written is as large as the change, not as the tables.  A change lists the rows that go and the
rows that come; equal rows share their fate.  Reading merges the changes into the tables
that the log starts from.  ``compact`` writes merged tables, from which later reads start.

Every change carries a whole number, its time, and later entries have later times, so that any earlier
state can be read as well.  One job at a time may write to a log.  Folders without an entry are left
over from stopped jobs; they, and what stands before the last compaction, may be removed once nobody reads them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza import schema as S
from cadenza.sources.tables import fresh_root, read_table, table_path, write_table

ENTRY = "number long, folder string, until long, tables array<string>, whole boolean"
FIRST = -(1 << 62)


def changes(came: DataFrame | None, went: DataFrame | None) -> DataFrame:
    """Rows that come and rows that go, both with a column ``__at``, as one table."""
    parts = [df.withColumn("__gone", F.lit(gone)) for df, gone in ((came, False), (went, True)) if df is not None]
    return reduce(DataFrame.unionByName, parts)


class Snapshots:
    """States of the tables under ``start``, with all changes under ``out``."""

    def __init__(self, spark: SparkSession, out: str, start: str):
        self.spark, self.out, self.start = spark, out.rstrip("/"), start

    def entries(self) -> list[Row]:
        """The log, one row for each commit."""
        try:
            rows = self.spark.read.schema(ENTRY).parquet(f"{self.out}/log").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda r: r.number)

    def until(self) -> int | None:
        """The time of the last committed change."""
        return max((e.until for e in self.entries()), default=None)

    def folder(self) -> str:
        """A new folder for what the next commit makes visible."""
        return fresh_root(self.spark, "commit", self.out)

    def commit(self, folder: str, until: int, tables: list[str], whole: bool = False) -> None:
        """Make the tables written to ``folder`` visible, with changes up to the time ``until``.

        The entry is a single file that appears in one step.  ``whole`` says that the folder holds the merged tables, not changes.
        """
        last = self.entries()[-1:]
        if last and until < last[0].until + (not whole):
            raise ValueError(f"changes up to {last[0].until} are committed already")
        entry = (last[0].number + 1 if last else 0, folder, until, tables, whole)
        self.spark.createDataFrame([entry], ENTRY).coalesce(1).write.mode("append").parquet(f"{self.out}/log")

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str, at: int | None = None) -> DataFrame:
        """A declared table after the last commit, or as it was at an earlier time."""
        base, paths = self.start, []
        for e in self.entries():
            if name in e.tables:
                if e.whole and (at is None or e.until <= at):
                    base, paths = e.folder, []
                elif not e.whole:
                    paths.append(table_path(e.folder, name))
        rows = read_table(self.spark, base, name)
        if not paths:
            return rows
        struct = T.StructType([*S.table(name).struct, T.StructField("__at", T.LongType()), T.StructField("__gone", T.BooleanType())])
        changed = self.spark.read.schema(struct).parquet(*paths)
        if at is not None:
            changed = changed.where(F.col("__at") <= at)
        names = S.table(name).column_names
        went = changed.where("__gone").groupBy(*(F.col(c).alias(f"__{c}") for c in names)).agg(F.max("__at").alias("__end"))
        all_rows = rows.withColumn("__at", F.lit(FIRST)).unionByName(changed.where("not __gone").drop("__gone"))
        equal = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in names))
        return all_rows.join(went, equal & (F.col("__at") < F.col("__end")), "left_anti").select(*names)

    def records(self, name: str) -> DataFrame | None:
        """Everything that commits have appended to a table that only grows, or None."""
        paths = [table_path(e.folder, name) for e in self.entries() if name in e.tables]
        return self.spark.read.parquet(*paths) if paths else None

    def compact(self, names: list[str]) -> None:
        """Write the merged tables, for later reads to start from."""
        until = self.until()
        if until is not None:
            folder = self.folder()
            for name in names:
                write_table(self.table(name), folder, name)
            self.commit(folder, until, names, whole=True)
