"""Reading corpus tables and moving texts through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cadenza.sources.tables import table_path

#: Bytes of text that one step of a Python task works on at a time; only a single longer text exceeds it.
STEP_BYTES = 4 << 20


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def steps(texts: list[str], limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, column: str, work: Callable[[list[str]], list[pa.Array]], added: str) -> DataFrame:
    """Add the columns ``added`` (a DDL list), which ``work`` makes from a list of texts.

    A null text counts as empty.  ``column`` itself is dropped, all others are kept.
    """
    from pyspark.sql import types as T

    new = T._parse_datatype_string(added)
    kept = [f for f in df.schema.fields if f.name != column and f.name not in new.names]
    df = df.select(*(df[f.name] for f in kept), df[column].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(len(kept)).to_pylist()]
            for a, b in steps(texts):
                rest = [batch.column(i).slice(a, b - a) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(rest + work(texts[a:b]), names=[f.name for f in kept] + new.names)

    return df.mapInArrow(run, T.StructType(kept + new.fields))
