"""Applying the directory and removal logs as streams.

The logs are read with Structured Streaming's file source, so new files are
picked up as they land.  Rows are applied in arrival order: file path, then
row position in the file.  Each micro-batch is handled in ``foreachBatch``:

1. keep the first arrival of every request id that has no outcome yet,
2. apply the batch with the same engine as the batch jobs, ordered by
   arrival, and
3. write the rows that come and go, with the batch's outcomes, and make all of it visible with
   one entry in a snapshot log, stamped with the batch's number.

If a run stops before the entry, nothing has happened and the restarted query applies the batch; if it
stops between the entry and Spark's own record of the batch, the batch comes again and is skipped.  All of this lives under
the output folder, which should be shared storage (by default a new folder under ``spark.checkpoint.dir``).
Every ``COMPACTED`` batches the changes are merged into whole tables, which later batches read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cadenza import schema as S
from cadenza.operators.ordering import dense_positions
from cadenza.plans.changes import TABLES, commit_requests, utc_day
from cadenza.plans.health import health_by_day
from cadenza.plans.maintenance import commit_removals
from cadenza.sources.snapshots import Snapshots
from cadenza.sources.tables import Tables, conform, fresh_root, table_path, write_table

#: Batches after which changes are merged into whole tables.
COMPACTED = 20


def _committed(store: Snapshots, batch_id: int) -> bool:
    """Whether a batch was committed before a stop, and comes again."""
    last = store.until()
    return last is not None and last >= batch_id


def _stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None) -> DataFrame:
    """The log as a file stream; the table may be one file or a folder of files.

    A batch takes all files that wait, or ``files_per_batch`` of them.  Every batch has a cost of its own, however
    little it brings, so a log of many files would otherwise take as many times as long.
    """
    decl = S.table(name)
    path = table_path(root, name)
    # A glob path (here matching just the table's own name) lets the file
    # source take either a single file or a folder that new files land in.
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(decl.struct)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(pattern)
    tagged = raw.select("*", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__row"))
    return conform(tagged, decl, keep=("__file", "__row"))


def _first_arrivals(batch_df: DataFrame, applied: DataFrame | None) -> DataFrame:
    """First arrival of each seq in the batch, minus seqs applied by earlier batches."""
    first = batch_df.groupBy("seq").agg(F.min(F.struct("__file", "__row")).alias("__first"))
    rows = batch_df.join(first, "seq").where(
        (F.col("__file") == F.col("__first.__file")) & (F.col("__row") == F.col("__first.__row"))
    ).drop("__first").dropDuplicates(["seq"])
    if applied is not None:
        rows = rows.join(applied.select("seq"), "seq", "left_anti")
    return rows


def _run(spark: SparkSession, root: str, log: str, names: list[str], out: str,
         commit: Callable[[Snapshots, DataFrame, int, str], None], files_per_batch: int | None) -> DataFrame:
    def handle(batch_df: DataFrame, batch_id: int) -> None:
        store = Snapshots(batch_df.sparkSession, out, root)
        if _committed(store, batch_id):
            return
        fresh = _first_arrivals(batch_df, store.records("outcomes"))
        commit(store, dense_positions(fresh, ["__file", "__row"], out="arrival"), batch_id, "arrival")
        if all(not e.whole for e in store.entries()[-COMPACTED:]) and len(store.entries()) >= COMPACTED:
            store.compact(names)

    _run_available(_stream(spark, root, log, files_per_batch).writeStream.foreachBatch(handle), out)
    outcomes = Snapshots(spark, out, root).records("outcomes")
    if outcomes is None:
        raise RuntimeError(f"no batch of {log} has been applied")
    return outcomes


def _run_available(writer: DataStreamWriter, out: str) -> None:
    """Run a stream over everything that has arrived, going on from its checkpoint."""
    writer.option("checkpointLocation", f"{out}/_stream").trigger(availableNow=True).start().awaitTermination()


def stream_contact_requests(spark: SparkSession, root: str, out: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Apply ``contact_requests`` as a stream against ``contacts`` and ``phones`` under ``root``.

    Returns the outcome of every applied request once all available files
    are processed.  Calling it again with the same ``out`` resumes the stream.
    """
    out = out or fresh_root(spark, "directory-stream")
    found = _run(spark, root, "contact_requests", TABLES, out, commit_requests, files_per_batch)
    return found.select("seq", "op", "status", "client_id", "rows_affected")


def stream_contact_requests_at(spark: SparkSession, root: str) -> DataFrame:
    return stream_contact_requests(spark, root)


def stream_removals(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the ``removals`` log as a stream against the catalogue under ``root``."""
    out = out or fresh_root(spark, "removals-stream")
    names = [t.name for t in S.CATALOGUE]
    return _run(spark, root, "removals", names, out, commit_removals, files_per_batch)


def stream_removals_at(spark: SparkSession, root: str) -> DataFrame:
    return stream_removals(spark, root)


def catalogue_health_over_time(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Violating rows of each catalogue constraint after each date's removals, with the ``removals`` log read as a stream.

    Every batch commits the removals it has read, once, and the counts follow from all of them, so neither late rows nor
    restarts change a result.  Calling it again with the same ``out`` reads what has arrived since.
    """
    out = out or fresh_root(spark, "catalogue-health")
    store = Snapshots(spark, out, root)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if _committed(store, batch_id):
            return
        folder = store.folder()
        write_table(batch_df.withColumn("day", utc_day("requested_at")).drop("__file", "__row"), folder, "removals")
        store.commit(folder, batch_id, ["removals"])

    _run_available(_stream(spark, root, "removals", files_per_batch).writeStream.foreachBatch(handle), out)
    removals = store.records("removals")
    if removals is None:
        raise RuntimeError("no batch of removals has been read")
    return health_by_day(Tables(spark, root), removals).withColumn("removal_date", F.date_from_unix_date(F.col("day").cast("int"))).select(
        "removal_date", "table_name", "constraint_kind", "columns", "violating_rows")


def catalogue_health_over_time_at(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_health_over_time(spark, root)


def request_counts_per_hour(spark: SparkSession, root: str, out: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Requests per operation in hourly UTC windows of ``requested_at``, each seq once.

    Redelivered copies are dropped by streaming deduplication on ``seq``.  No
    watermark is set because a late row must still count however late it
    arrives; the deduplication state therefore keeps every seq seen, which a
    RocksDB state store holds on disk.  The hourly counts are small (hours x
    operations) and are written whole after each batch.
    """
    out = out or fresh_root(spark, "request-counts")
    counts = (
        _stream(spark, root, "contact_requests", files_per_batch)
        .dropDuplicates(["seq"])
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "op", "requests")
    )

    store = Snapshots(spark, out, root)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if not _committed(store, batch_id):
            folder = store.folder()
            write_table(batch_df, folder, "counts")
            store.commit(folder, batch_id, ["counts"])

    _run_available(counts.writeStream.outputMode("complete").foreachBatch(handle), out)
    if not store.entries():
        raise RuntimeError("no batch of contact_requests has been counted")
    return spark.read.parquet(table_path(store.entries()[-1].folder, "counts"))


def request_counts_per_hour_at(spark: SparkSession, root: str) -> DataFrame:
    return request_counts_per_hour(spark, root)
