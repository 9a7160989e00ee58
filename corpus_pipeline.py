"""Preparing a corpus for training: filter, deduplicate, mask and pack its documents.

``run`` applies the stages to the table of documents.  What each stage
returns is written to the shared folder and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import near_duplicates, packing, quality, repeated_bytes, secrets
from cadenza.llm.corpus import read_documents
from cadenza.sources.tables import fresh_root


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject, and lines that they remove from the others.

    Null and empty texts are rejected.  Each row is judged on its own, so repeated rows share their fate.
    """
    judged = quality.judge(docs).where("kept")
    return _measured(judged.withColumn("text", F.col("cleaned")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first one with the smallest id, or without any if none has an id.

    Ids may repeat or be null, so rows are told apart by a number, which is written down to stay the same.
    """
    out = fresh_root(spark, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(f"{out}/documents")
    rows = spark.read.parquet(f"{out}/documents")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.col("__row").alias("row")).alias("place")
    groups = near_duplicates.near_duplicates(rows.select(place, "text"), key="place")
    first = groups.where("place <=> component_id").select(F.col("place.row").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take long strings that stand more than once out of all texts but one.

    Null texts become empty.  Rows stay, also those that repeat others, whose texts become empty.
    """
    return _measured(repeated_bytes.keep_one_copy(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials by a mark.  Null and empty texts stay as they are, and equal texts equal."""
    return _measured(secrets.mask(docs))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and give each piece a place in a training sequence.

    A null or empty text is one piece that only holds the end of a document.  Repeated rows are packed one by one.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", remove_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed pieces."""
    docs, out = read_documents(spark, root), fresh_root(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
