from collections import Counter

import pytest
from pyspark.sql import functions as F
from cadenza.plans import directory as D
from cadenza.operators import integrity as I
from cadenza.operators.relational import held_only
from cadenza.sources.tables import Tables
from data import data_dir

QUERIES = [
    
    
    
    
    D.find_clients, D.list_clients_detailed, D.duplicate_contact_emails, D.duplicate_artist_names,
    D.insert_children, I.check_not_null, I.check_length, I.check_primary_key, I.check_unique,
    I.check_foreign_key, I.integrity_audit,
    
    
    
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_cartesian_products_or_python_udfs(spark, fn):
    text = plan(fn(Tables(spark, data_dir("sf0.001"))))
    for word in FORBIDDEN:
        assert word not in text


def test_references_are_checked_without_a_join(spark):
    assert "Join" not in plan(I.check_foreign_key(Tables(spark, data_dir("sf0.001"))))


def test_rows_of_a_common_key_are_dealt_over_tasks(spark):
    links = spark.range(4000).select(F.when(F.col("id") < 3000, 1).when(F.col("id") < 3990, F.col("id") % 90).alias("list"), F.col("id").alias("item"))
    lists = spark.createDataFrame([(1,), (1,), (2,), (None,), (5000,)], "list long")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        found = held_only(links, lists, "list", by="item", most=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["item"] for r in found) == [i for i in range(3990) if i < 3000 or i % 90 in (1, 2)]
    assert max(Counter(r["task"] for r in found).values()) < 1500
