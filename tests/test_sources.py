import datetime as dt

from pyspark.sql import functions as F

from tablewright import Pipeline
from tablewright.sources import generated as gen


def test_seed_table_keeps_declared_types_for_all_null_columns(spark):
    df = gen.seed_table(spark, [(1, None, None), (2, None, None)], "id BIGINT, value INT, ingesttime STRING")
    assert df.schema.simpleString() == "struct<id:bigint,value:int,ingesttime:string>"
    assert all(f.nullable for f in df.schema.fields)


def test_conform_casts_and_replaces(spark):
    df = spark.createDataFrame([("7", 1.0, "x")], "id STRING, value DOUBLE, ingesttime STRING")
    out = gen.conform(df, "id BIGINT, value INT, ingesttime STRING", {"ingesttime": F.lit("t0")})
    assert [tuple(r) for r in out.collect()] == [(7, 1, "t0")]


def test_random_ints_are_in_range_independent_and_repeatable(spark):
    base = spark.range(20000).repartition(4)
    a = gen.add_random_ints(base, {"id": (1, 10000), "value": (1, 10)}, seed=3)
    b = gen.add_random_ints(base, {"id": (1, 10000), "value": (1, 10)}, seed=3)
    stats = a.agg(F.min("value"), F.max("value"), F.min("id"), F.max("id"), F.count_if(F.col("id").isNull()),
                  F.corr("id", "value")).first()
    assert (stats[0], stats[1]) == (1, 10) and stats[2] >= 1 and stats[3] <= 10000 and stats[4] == 0
    assert abs(stats[5]) < 0.05
    assert a.exceptAll(b).count() == 0


def test_ingest_time_is_one_value_per_micro_batch(spark, root):
    landing = f"{root}/landing"
    spark.range(100).selectExpr("id", "CAST(id AS INT) AS value", "'x' AS ingesttime").write.parquet(landing)
    start = dt.datetime.now(dt.timezone.utc)
    p = Pipeline(spark, f"{root}/p")
    p.table(
        "stamped",
        lambda context: gen.add_ingest_time(
            context.spark.readStream.schema("id BIGINT, value INT, ingesttime STRING").parquet(landing)
        ),
    )
    p.run()
    out = p.read("stamped")
    assert out.schema["ingesttime"].dataType.typeName() == "timestamp"
    times = out.selectExpr("unix_micros(ingesttime) / 1e6 AS at").distinct().collect()
    assert len(times) == 1
    assert start.timestamp() - 0.01 <= times[0].at <= dt.datetime.now(dt.timezone.utc).timestamp()


def test_rate_source_gives_bounded_batches(spark, root):
    p = Pipeline(spark, root)
    p.table("generated", lambda context: gen.demo_stream(gen.rate_stream(context.spark, 50), seed=1))
    p.run()
    out = p.read("generated")
    assert out.columns == ["timestamp", "value", "ingesttime", "id"]
    assert out.count() > 0
    assert out.where("value < 1 OR value > 10 OR id < 1 OR id > 10000").count() == 0
