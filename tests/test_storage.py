"""How much tables shuffle and store."""

from pyspark.sql import functions as F

from tablewright import Pipeline
from tablewright.operators.history import build_history
from tablewright.operators.quality import RuleSet
from tablewright.sources.landed import stream_deliveries
from tablewright.streaming.sinks import HistorySink

SCHEMA = "id INT, name STRING, ingesttime INT"


def landed_pipeline(spark, root):
    rows = [(n % 7, f"n{n}", n * 31 % 100) for n in range(100)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/landing")
    p = Pipeline(spark, root)
    return p.source("changes", lambda context: stream_deliveries(context.spark, f"{root}/landing", SCHEMA))


def test_changes_are_dealt_once(spark, capsys):
    build_history(spark.createDataFrame([(1, "a", 5), (1, "b", 9)], SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_ties_are_settled_where_versions_are_linked(spark, capsys):
    build_history(spark.createDataFrame([(1, "a", 5), (1, "b", 5)], SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate" not in plan


def test_history_files_are_in_order_of_time(spark, root):
    p = landed_pipeline(spark, root)
    p.add({"parent_template": "upsert", "target_table_name": "h", "source_table_name": "changes", "buckets": 1})
    p.run()
    stored = p.read("h").select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("place"), "ingesttime")
    files = {}
    for row in sorted(stored.collect(), key=lambda row: row.place):
        files.setdefault(row.file, []).append(row.ingesttime)
    assert sum(map(len, files.values())) == 100
    assert all(times == sorted(times) for times in files.values())


def test_a_delivery_is_read_once(spark, root):
    seen = spark.sparkContext.accumulator(0)

    def count(key):
        seen.add(1)
        return key

    rows = spark.createDataFrame([(n % 7, f"n{n}", n) for n in range(100)], SCHEMA)
    sink = HistorySink(spark, "h", root, "", RuleSet(drop={"late": "ingesttime >= 10"}), None, buckets=4)
    sink.prepare(rows.schema)
    sink.process(rows.withColumn("id", F.udf(count, "int")("id")), 0)
    assert seen.value == 100
    assert spark.read.parquet(sink.history_path).count() == 90


def test_append_tables_are_stored_compactly(spark, root):
    p = landed_pipeline(spark, root).add_append_only_table("a", "changes")
    p.run()
    assert all(".zstd." in file for file in p.read("a").inputFiles())


def test_refreshed_tables_are_stored_compactly(spark, root):
    p = Pipeline(spark, root).table("m", lambda context: context.spark.range(9))
    p.run()
    assert all(".zstd." in file for file in p.read("m").inputFiles())
