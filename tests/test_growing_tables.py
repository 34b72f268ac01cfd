import json

import pytest

from tablewright import Pipeline, catalog
from tablewright.plans.specs import SpecError
from tablewright.sources.landed import stream_deliveries
from tests.helpers import normalize, rows


def landed(root, name, schema):
    return lambda context: stream_deliveries(context.spark, f"{root}/landing/{name}", schema)


def land(spark, root, name, values, schema):
    spark.createDataFrame(values, schema).coalesce(1).write.mode("append").parquet(f"{root}/landing/{name}")


def test_sources_and_columns_join_in_later(spark, root):
    land(spark, root, "a", [(1,), (1,)], "x INT")
    land(spark, root, "b", [(5, "b")], "x INT, y STRING")

    def run(sources, schema):
        p = Pipeline(spark, root)
        p.source("a", landed(root, "a", schema)).source("b", landed(root, "b", "x INT, y STRING"))
        columns = {"source_table_names": sources, "source_column": "origin"}
        p.add({"type": "append_only", "target_table_name": "both", **columns})
        p.run()
        return normalize(rows(p.read("both")))

    assert run(["a"], "x INT") == normalize([("a", 1), ("a", 1)])
    assert run(["b", "a"], "x INT") == normalize([("a", 1, None), ("a", 1, None), ("b", 5, "b")])
    land(spark, root, "a", [(2, "new")], "x INT, y STRING")
    want = normalize([("a", 1, None), ("a", 1, None), ("a", 2, "new"), ("b", 5, "b")])
    assert run(["a", "b"], "x INT, y STRING") == want
    assert run(["a", "b"], "x INT, y STRING") == want
    with pytest.raises(SpecError, match="was int and is now bigint"):
        run(["a"], "x BIGINT")


def test_refresh_rebuilds_a_table_and_what_is_streamed_from_it(spark, root):
    land(spark, root, "feed", [(1, 5, 10), (1, 60, 20), (2, 7, 10)], "id INT, value INT, ingesttime INT")

    def run(rule, **options):
        p = Pipeline(spark, root)
        p.source("feed", landed(root, "feed", "id INT, value INT, ingesttime INT"))
        p.add_append_only_table("plain", "feed")
        p.add_append_only_table("checked", "feed", expect_all_or_drop={"r": rule}, quarantine_table="rejected")
        p.add({"type": "upsert", "target_table_name": "versions", "source_table_name": "checked"})
        p.add({"type": "sql", "target_table_name": "copy", "sql_query": "SELECT id FROM live.checked"})
        p.run(**options)
        files = {name: set(p.read(name).inputFiles()) for name in ("plain", "checked")}
        return {r.table_name: r.row_count for r in p.row_counts().collect()}, files

    first, files = run("value < 50")
    assert first == {"plain": 3, "checked": 2, "rejected": 1, "versions": 2, "copy": 2}
    with pytest.raises(Exception, match="no_such_column"):
        run("no_such_column < 6", refresh=["checked"])
    assert spark.table("live.checked").count() == 2
    second, new_files = run("value < 6", refresh=["checked"])
    assert second == {"plain": 3, "checked": 1, "rejected": 2, "versions": 1, "copy": 1}
    assert new_files["plain"] == files["plain"] and not new_files["checked"] & files["checked"]
    land(spark, root, "feed", [(3, 1, 5)], "id INT, value INT, ingesttime INT")
    assert run("value < 6")[0] == {"plain": 4, "checked": 2, "rejected": 2, "versions": 2, "copy": 2}


def test_a_bad_spec_file_is_named_and_nothing_declared(spark, root):
    good = {"parent_template": "sql_template", "target_table_name": "good", "sql_query": "SELECT 1 AS one"}

    def write(name, text):
        spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.text(f"{root}/specs/{name}")

    write("a_good", json.dumps([good, {**good, "target_table_name": "{x}"}], indent=1))
    p = Pipeline(spark, root)
    assert p.extend_from_files(f"{root}/specs").table_names == ["good", "{x}"]
    for name, bad in {"b": json.dumps({**good, "type": "unknown"}), "c": json.dumps({"type": "sql", "sql_query": "x"}), "d": "{", "e": json.dumps(good)}.items():
        write(f"{name}/z_bad", bad)
        write(f"{name}/a_good", json.dumps(good))
        p = Pipeline(spark, root)
        with pytest.raises(SpecError, match="z_bad"):
            p.extend_from_files(f"{root}/specs/{name}")
        assert p.table_names == []


def test_an_outside_table_is_used_as_it_is(spark, root):
    spark.sql("CREATE DATABASE IF NOT EXISTS outside_db")
    spark.sql("DROP TABLE IF EXISTS outside_db.lookup")
    spark.sql(f"CREATE TABLE outside_db.lookup USING parquet LOCATION '{root}/lookup' AS SELECT 7 AS id")
    catalog.register_landed(spark, "outside_db.lookup", f"{root}/elsewhere", "x.parquet")
    assert rows(spark.table("outside_db.lookup")) == [(7,)]
