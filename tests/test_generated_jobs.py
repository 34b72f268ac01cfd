"""Jobs whose values are random or clock-based: checked by their laws and by
exact round trips on the columns they must keep."""

from pyspark.sql import functions as F

from tablewright.jobs import table_jobs
from tablewright.sources.landed import read_landed


def test_demo_streaming_source_laws(spark, small):
    out = table_jobs.demo_streaming_source(spark, small)
    assert out.columns == ["timestamp", "value", "ingesttime", "id"]
    feed = read_landed(spark, small, "change_feed")
    assert out.count() == feed.count()
    assert out.select("timestamp").exceptAll(feed.select("timestamp")).count() == 0
    assert feed.select("timestamp").exceptAll(out.select("timestamp")).count() == 0
    bad = out.where("value NOT BETWEEN 1 AND 10 OR id NOT BETWEEN 1 AND 10000 OR ingesttime IS NULL")
    assert bad.count() == 0
    assert out.select("ingesttime").distinct().count() == 1


def test_stream_fanout_flags(spark, small):
    out = table_jobs.stream_fanout_shared_source(spark, small)
    assert out.count() == read_landed(spark, small, "change_feed").count()
    flags = out.agg(
        F.count_if(~F.col("in_table_1")), F.count_if(~F.col("in_table_5")),
        F.count_if(F.col("in_table_2") != (F.col("value") < 50)),
    ).first()
    assert tuple(flags) == (0, 0, 0)


def test_add_random_ints_keeps_other_columns(spark, small):
    out = table_jobs.add_random_ints(spark, small)
    source = read_landed(spark, small, "ext_changes")
    kept = ["change_id", "ingesttime", "committed_at"]
    assert out.select(*kept).exceptAll(source.select(*kept)).count() == 0
    assert source.select(*kept).exceptAll(out.select(*kept)).count() == 0
    assert out.where("id NOT BETWEEN 1 AND 10000 OR value NOT BETWEEN 1 AND 10 OR id IS NULL").count() == 0
    again = table_jobs.add_random_ints(spark, small)
    assert out.exceptAll(again).count() == 0


def test_add_ingest_time_keeps_ids_and_values(spark, small):
    out = table_jobs.add_ingest_time(spark, small)
    source = read_landed(spark, small, "ext_values")
    assert out.columns == ["id", "value", "ingesttime"]
    assert out.select("id", "value").exceptAll(source.select("id", "value")).count() == 0
    assert source.select("id", "value").exceptAll(out.select("id", "value")).count() == 0
    assert out.where("ingesttime IS NULL").count() == 0
