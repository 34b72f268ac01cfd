import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablewright import ExpectationFailed, Pipeline, RuleSet
from tablewright.operators import quality as q

SCHEMA = "id INT, value INT"
ROWS = [(1, 10), (2, 49), (3, 50), (4, None), (None, 70)]


def build(spark, root, rules, rows=ROWS, name="t"):
    p = Pipeline(spark, root)
    data = spark.createDataFrame(rows, SCHEMA)
    p.table(name, lambda context: data, rules=rules)
    return p


def counts(p):
    log = p.quality_log(this_run=True)
    return {(r.rule, r.mode): (r.passed, r.failed) for r in log.collect()}


def test_warn_keeps_all_rows_and_counts_null_as_violation(spark, root):
    p = build(spark, root, RuleSet(warn={"small": "value < 50"}))
    p.run()
    assert p.read("t").count() == 5
    assert counts(p) == {("small", "warn"): (2, 3)}


def test_drop_keeps_only_true_rows(spark, root):
    p = build(spark, root, RuleSet(drop={"small": "value < 50"}))
    p.run()
    assert sorted(r.id for r in p.read("t").collect()) == [1, 2]


def test_two_drop_rules(spark, root):
    p = build(spark, root, RuleSet(drop={"small": "value < 50", "big_id": "id > 1"}))
    p.run()
    assert [r.id for r in p.read("t").collect()] == [2]


def test_fail_names_rule_and_keeps_previous_contents(spark, root):
    good = build(spark, root, RuleSet(fail={"small": "value < 50"}), rows=[(1, 1)])
    good.run()
    bad = build(spark, root, RuleSet(fail={"small": "value < 50"}))
    with pytest.raises(ExpectationFailed) as info:
        bad.run()
    assert info.value.table == "t" and info.value.rule == "small"
    assert [tuple(r) for r in spark.table("live.t").collect()] == [(1, 1)]


def test_fail_fires_even_when_drop_removes_the_row(spark, root):
    p = build(spark, root, RuleSet(drop={"small": "value < 50"}, fail={"has_id": "id IS NOT NULL"}))
    with pytest.raises(ExpectationFailed, match="has_id"):
        p.run()


def test_fail_fires_on_parquet_input_despite_pushdown(spark, root):
    path = f"{root}/input"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    p = Pipeline(spark, f"{root}/p")
    p.table(
        "t",
        lambda context: context.spark.read.parquet(path),
        rules=RuleSet(drop={"negative": "value < 0"}, fail={"small": "value < 50"}),
    )
    with pytest.raises(ExpectationFailed, match="small"):
        p.run()


def test_empty_input_gives_empty_table_and_zero_counts(spark, root):
    p = build(spark, root, RuleSet(warn={"w": "value < 1"}, drop={"d": "value < 50"}, fail={"f": "id > 0"}), rows=[])
    p.run()
    out = p.read("t")
    assert out.count() == 0 and out.schema.simpleString() == "struct<id:int,value:int>"
    assert counts(p) == {("w", "warn"): (0, 0), ("d", "drop"): (0, 0), ("f", "fail"): (0, 0)}


def test_quarantine_and_kept_partition_the_input(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    rules = {"small": "value < 50", "has_id": "id IS NOT NULL"}
    rejected = {(r.id, r.value): r.failed_rules for r in q.quarantine(df, rules).collect()}
    assert rejected == {(3, 50): ["small"], (4, None): ["small"], (None, 70): ["has_id", "small"]}
    assert q.kept(df, rules).count() + len(rejected) == len(ROWS)


def test_rules_on_a_stream_count_per_batch_and_drop(spark, root):
    landing = f"{root}/landing"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(landing)
    p = Pipeline(spark, f"{root}/p")
    p.source("rows", lambda context: context.spark.readStream.schema(SCHEMA).parquet(landing))
    p.add({"parent_template": "append_only", "target_table_name": "s", "source_table_name": "rows",
           "expect_all": {"has_id": "id IS NOT NULL"}, "expect_all_or_drop": {"small": "value < 50"}})
    p.run()
    assert sorted(r.id for r in p.read("s").collect()) == [1, 2]
    assert counts(p) == {("has_id", "warn"): (4, 1), ("small", "drop"): (2, 3)}


def test_delivery_column_commits_deliveries_before_the_first_bad_one(spark, root):
    rows = [(1, 0), (2, 0), (3, 1), (None, 2), (5, 2), (6, 3)]
    landing = f"{root}/landing"
    spark.createDataFrame(rows, "id INT, delivery INT").write.parquet(landing)

    def pipeline():
        p = Pipeline(spark, f"{root}/p")
        p.source("rows", lambda context: context.spark.readStream.schema("id INT, delivery INT").parquet(landing))
        p.add({"parent_template": "append_only", "target_table_name": "s", "source_table_name": "rows",
               "expect_all_or_fail": {"has_id": "id IS NOT NULL"}, "delivery_column": "delivery"})
        return p

    for _ in range(2):
        with pytest.raises(ExpectationFailed, match="has_id"):
            pipeline().run()
        assert sorted(r.id for r in spark.table("live.s").collect()) == [1, 2, 3]


def test_predicate_columns_are_counted_before_pruning(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    obs = Observation("o")
    rules = RuleSet(fail={"has_id": "id IS NOT NULL"})
    with pytest.raises(Exception, match="has_id"):
        q.enforce(df, "t", rules, obs).select(F.col("value")).collect()
