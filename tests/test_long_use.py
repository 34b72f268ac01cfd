"""Repeated runs: late files, other teams' tables, changed settings."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tablewright import Pipeline, catalog
from tablewright.operators.quality import ExpectationFailed
from tablewright.sources import generated as gen
from tablewright.sources.landed import stream_deliveries


def deliver(spark, folder, first, days_old=0):
    """Land ten rows in one file, as if written some days ago."""
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    spark.range(first, first + 10).coalesce(1).write.mode("append").parquet(folder)
    when = time.time() - days_old * 86400
    for name in set(os.listdir(folder)) - before:
        os.utime(f"{folder}/{name}", (when, when))


def test_files_with_old_times_are_read(spark, root):
    landing = f"{root}/landing"
    deliver(spark, landing, 0)
    spark.sql("CREATE DATABASE IF NOT EXISTS outside")
    spark.sql("DROP TABLE IF EXISTS outside.numbers")
    spark.sql(f"CREATE TABLE outside.numbers (id BIGINT) USING parquet LOCATION '{landing}'")

    def run():
        p = Pipeline(spark, f"{root}/p")
        p.source("landed", lambda context: stream_deliveries(context.spark, landing, "id BIGINT"))
        p.add_append_only_table("from_files", "landed")
        p.add_append_only_table("from_catalog", "numbers", source_schema="outside")
        p.add_append_only_table("from_table", "from_files")
        p.run()
        return [sorted(r.id for r in p.read(name).collect()) for name in ("from_files", "from_catalog", "from_table")]

    assert run() == [list(range(10))] * 3
    deliver(spark, landing, 10, days_old=30)
    assert run() == [list(range(20))] * 3


def test_other_tables_in_the_database_are_left_alone(spark, root):
    spark.sql("CREATE DATABASE IF NOT EXISTS live")
    spark.sql("DROP TABLE IF EXISTS live.other_team")
    spark.sql(f"CREATE TABLE live.other_team USING parquet LOCATION '{root}/other' AS SELECT 7 AS n")
    first = Pipeline(spark, f"{root}/a")
    first.table("stale", lambda context: context.spark.range(3))
    first.run()
    second = Pipeline(spark, f"{root}/b")
    second.table("fresh", lambda context: context.spark.range(3))
    second.run()
    assert spark.table("live.other_team").collect()[0].n == 7
    assert not spark.catalog.tableExists("live.stale")
    with pytest.raises(ValueError, match="not made by this library"):
        catalog.publish(spark, "live.other_team", spark.range(1).schema, f"{root}/b/x")
    spark.sql("DROP TABLE live.other_team")


def history(spark, root, rows, schema="id INT, ingesttime INT", **fields):
    landing = f"{root}/landing"
    spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
    p = Pipeline(spark, f"{root}/p")
    p.source("changes", lambda context: stream_deliveries(context.spark, landing, schema))
    p.add({"parent_template": "upsert", "target_table_name": "h", "source_table_name": "changes", **fields})
    p.run()
    return p.read("h")


def test_another_bucket_count_is_refused(spark, root):
    history(spark, root, [(n, 1) for n in range(20)], buckets=16)
    with pytest.raises(Exception, match="16 buckets, not 12"):
        history(spark, root, [(n, 2) for n in range(20)], buckets=12)
    found = history(spark, root, [(1, 3)], buckets=16)
    assert found.where("valid_to IS NULL").count() == 20


def test_drop_rules_remove_null_sequences_before_they_are_refused(spark, root):
    rule = {"expect_all_or_drop": {"has_time": "ingesttime IS NOT NULL"}}
    assert history(spark, root, [(1, 1), (1, None), (2, 5)], **rule).count() == 2


def test_a_bad_row_without_delivery_number_stops_the_update(spark, root):
    landing = f"{root}/landing"
    spark.createDataFrame([(1, 0), (None, None), (3, 1)], "id INT, delivery INT").write.parquet(landing)
    p = Pipeline(spark, f"{root}/p")
    p.source("rows", lambda context: stream_deliveries(context.spark, landing, "id INT, delivery INT"))
    p.add({"parent_template": "append_only", "target_table_name": "s", "source_table_name": "rows",
           "expect_all_or_fail": {"has_id": "id IS NOT NULL"}, "delivery_column": "delivery"})
    with pytest.raises(ExpectationFailed, match="delivery is NULL"):
        p.run()
    assert spark.table("live.s").count() == 0


def test_random_columns_share_nothing_between_partitions(spark):
    drawn = gen.add_random_ints(spark.range(0, 4000, 1, 4), {"a": (1, 10000), "b": (1, 10000)}, seed=3)
    parts = drawn.groupBy(F.spark_partition_id().alias("p")).agg(F.collect_list("a").alias("a"), F.collect_list("b").alias("b"))
    rows = {r.p: r for r in parts.collect()}
    for p in range(4):
        for q in range(4):
            assert sum(x == y for x, y in zip(rows[p].a, rows[q].b, strict=True)) < 10
    assert drawn.collect() == drawn.collect()
