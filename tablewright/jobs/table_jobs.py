"""Jobs for each table kind: append copies, SQL tables, custom functions,
stored batch tables and the generated inputs.

Every job reads the landed tables in ``folder`` and builds its tables under a
fresh storage root; the returned DataFrame reads the stored result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import catalog
from ..functions.joins import left_columns_join
from ..plans.runner import Context, Pipeline
from ..plans.specs import append_only_template, sql_template, upsert_template
from ..session import new_storage_root
from ..sources import generated as gen
from ..sources.landed import read_landed, stream_landed
from .common import landed_stream, new_pipeline
from .demo import demo_specs, register_lookup, source_database

CHANGE_COLUMNS = ["timestamp", "value", "ingesttime", "id", "batch_id", "payload"]


def _chain(spark: SparkSession, folder: str, label: str, *, accepted: bool = True, copy: bool = True):
    """A pipeline with ``streaming_source`` and the demo's bronze tables 1
    and 2 (each optional)."""
    p = new_pipeline(spark, label)
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    specs = demo_specs(source_database(spark))
    if copy:
        p.add(specs[0])
    if accepted:
        p.add(specs[1])
    return p


def bronze_copy_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only copy of the change stream (``bronze_table_1``)."""
    p = _chain(spark, folder, "bronze-copy", accepted=False)
    p.run()
    return p.read("bronze_table_1")


def bronze_valid_value_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append table keeping rows that pass ``value < 50`` (``bronze_table_2``)."""
    p = _chain(spark, folder, "bronze-valid", copy=False)
    p.run()
    return p.read("bronze_table_2")


def bronze_external_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Append copy of the outside table ``mv_source_1`` in the configured
    source database (``bronze_table_3``)."""
    db = register_lookup(spark, folder)
    p = new_pipeline(spark, "bronze-external")
    p.add(demo_specs(db)[2])
    p.run()
    return p.read("bronze_table_3")


def bronze_shorthand_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Append copy declared with the one-call shorthand."""
    p = new_pipeline(spark, "bronze-shorthand")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add_append_only_table(
        "function_added_bronze_table_5", "streaming_source", comment="Bronze table added by the shorthand builder"
    )
    p.run()
    return p.read("function_added_bronze_table_5")


def silver_fixed_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Materialized ``SELECT * FROM live.bronze_table_2`` (``silver_table_2``)."""
    p = _chain(spark, folder, "silver-fixed-sql", copy=False)
    p.add(demo_specs(source_database(spark))[4])
    p.run()
    return p.read("silver_table_2")


def silver_param_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Materialized parameterized SQL over ``bronze_table_2`` (``silver_table_3``)."""
    p = _chain(spark, folder, "silver-param-sql", copy=False)
    p.add(demo_specs(source_database(spark))[5])
    p.run()
    return p.read("silver_table_3")


def silver_custom_join(spark: SparkSession, folder: str) -> DataFrame:
    """Custom join of ``bronze_table_1`` to the outside lookup (``silver_table_4``)."""
    db = register_lookup(spark, folder)
    p = _chain(spark, folder, "silver-custom-join", accepted=False)
    p.add(demo_specs(db)[6])
    p.run()
    return p.read("silver_table_4")


def read_stream_internal(spark: SparkSession, folder: str) -> DataFrame:
    """An append table fed incrementally by ``bronze_table_1`` of the same run."""
    p = _chain(spark, folder, "read-stream-internal", accepted=False)
    p.add(
        {
            "parent_template": append_only_template,
            "target_table_name": "bronze_copy",
            "source_table_name": "bronze_table_1",
            "source_schema": "live",
            "comment": "Copy of bronze_table_1",
        }
    )
    p.run()
    return p.read("bronze_copy")


def read_stream_external(spark: SparkSession, folder: str) -> DataFrame:
    """An append table fed incrementally by an outside catalog table
    addressed as ``schema.table``."""
    db = source_database(spark)
    catalog.register_landed(spark, f"{db}.ext_changes", folder, "ext_changes.parquet")
    p = new_pipeline(spark, "read-stream-external")
    p.add(
        {
            "parent_template": append_only_template,
            "target_table_name": "changes_copy",
            "source_table_name": "ext_changes",
            "source_schema": db,
            "comment": "Copy of the outside change table",
        }
    )
    p.run()
    return p.read("changes_copy")


def read_batch_internal(spark: SparkSession, folder: str) -> DataFrame:
    """A materialized table holding a snapshot of streaming ``bronze_table_2``."""
    p = _chain(spark, folder, "read-batch-internal", copy=False)
    p.table("bronze_snapshot", lambda context: context.read("bronze_table_2"), comment="Snapshot of bronze_table_2")
    p.run()
    return p.read("bronze_snapshot")


def read_batch_external(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot of an outside catalog table read by its qualified name."""
    db = source_database(spark)
    catalog.register_landed(spark, f"{db}.ext_values", folder, "ext_values.parquet")
    p = new_pipeline(spark, "read-batch-external")
    p.table("lookup_snapshot", lambda context: context.read(f"{db}.ext_values"), comment="Snapshot of ext_values")
    p.run()
    return p.read("lookup_snapshot")


def table_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Store ``ext_changes`` as table ``t`` with a comment and the default
    quality property, and read it back by name."""
    p = new_pipeline(spark, "materialize")
    p.table("t", lambda context: read_landed(context.spark, folder, "ext_changes"), comment="external changes")
    p.run()
    return spark.table(f"{catalog.LIVE}.t")


def add_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    """``ext_values`` read as a stream with ``ingesttime`` replaced by the
    processing time of the micro-batch that carried each row."""
    p = new_pipeline(spark, "ingest-time")
    p.table("stamped_values", lambda context: gen.add_ingest_time(stream_landed(context.spark, folder, "ext_values")))
    p.run()
    return p.read("stamped_values")


RANDOM_SEED = 20260302


def add_random_ints(spark: SparkSession, folder: str, seed: int = RANDOM_SEED) -> DataFrame:
    """``ext_changes`` with ``id`` replaced by a random integer in 1..10000
    and ``value`` by one in 1..10."""
    changes = read_landed(spark, folder, "ext_changes")
    out = gen.add_random_ints(changes, {"id": (1, 10000), "value": (1, 10)}, seed=seed, types={"id": "bigint"})
    return out.select("change_id", "id", "value", "ingesttime", "committed_at")


# The seed table's declared schema and its one load-time text.
SEED_SCHEMA = "id BIGINT, value INT, ingesttime STRING"
SEED_TIME_TEXT = "2024-01-01 00:00:00"


def source_inline_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Seed table ``mv_source`` typed by its declared schema, with one load
    time text in every row.  The rows come from ``ext_values``; they are
    conformed on the executors rather than collected, so the job scales with
    the table (``seed_table`` builds the same from literal rows)."""
    p = new_pipeline(spark, "seed")
    p.table(
        "mv_source",
        lambda context: gen.conform(
            read_landed(context.spark, folder, "ext_values"), SEED_SCHEMA, {"ingesttime": F.lit(SEED_TIME_TEXT)}
        ),
    )
    p.run()
    return p.read("mv_source")


def demo_streaming_source(spark: SparkSession, folder: str) -> DataFrame:
    """The demo's generated stream: each ``change_feed`` row becomes
    ``(timestamp, value 1..10, ingesttime, id 1..10000)``, stored once."""
    p = new_pipeline(spark, "demo-source")
    p.table("streaming_source", lambda context: gen.demo_stream(stream_landed(context.spark, folder, "change_feed")))
    p.run()
    return p.read("streaming_source")


def stream_fanout_shared_source(spark: SparkSession, folder: str) -> DataFrame:
    """Three append tables fed by one stored generated stream; each generated
    row with flags telling which tables hold it."""
    p = new_pipeline(spark, "fanout")
    p.table("streaming_source", lambda context: gen.demo_stream(stream_landed(context.spark, folder, "change_feed")))
    specs = demo_specs(source_database(spark))
    p.add(specs[0])
    p.add(specs[1])
    p.add_append_only_table("function_added_bronze_table_5", "streaming_source", comment="Shorthand copy")
    p.run()
    cols = ["timestamp", "value", "ingesttime", "id"]
    source = p.read("streaming_source")
    numbered = source.withColumn("_k", F.row_number().over(_same_rows(cols)))
    out = numbered
    for flag, table in (("in_table_1", "bronze_table_1"), ("in_table_2", "bronze_table_2"), ("in_table_5", "function_added_bronze_table_5")):
        counts = p.read(table).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        out = out.join(counts, cols, "left").withColumn(flag, F.coalesce(F.col("_k") <= F.col("_n"), F.lit(False))).drop("_n")
    return out.select(*cols, "in_table_1", "in_table_2", "in_table_5")


def _same_rows(cols):
    return Window.partitionBy(*cols).orderBy(*cols)


def sql_params_literal_braces(spark: SparkSession, folder: str) -> DataFrame:
    """SQL table text with doubled braces and an unused argument."""
    p = _chain(spark, folder, "sql-braces", accepted=False)
    p.add(
        {
            "parent_template": sql_template,
            "target_table_name": "brace_count",
            "sql_query": "SELECT '{{x}}' AS s, count(*) AS n FROM {t}",
            "args": {"t": "live.bronze_table_1", "unused": "2"},
        }
    )
    p.run()
    return p.read("brace_count")


def param_threshold_mv(spark: SparkSession, folder: str) -> DataFrame:
    """SQL table whose source table and threshold are both parameters."""
    p = _chain(spark, folder, "param-threshold", accepted=False)
    p.add(
        {
            "parent_template": sql_template,
            "target_table_name": "below_threshold",
            "sql_query": "SELECT * FROM {t} WHERE value < {n}",
            "args": {"t": "live.bronze_table_1", "n": "10"},
        }
    )
    p.run()
    return p.read("below_threshold")


def value_counts_mv(spark: SparkSession, folder: str) -> DataFrame:
    """Materialized count of accepted rows per value."""
    p = _chain(spark, folder, "value-counts", copy=False)
    p.add(
        {
            "parent_template": sql_template,
            "target_table_name": "value_counts",
            "sql_query": "SELECT value, count(*) AS n FROM live.bronze_table_2 GROUP BY value",
        }
    )
    p.run()
    return p.read("value_counts")


def table_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Custom join table with the drop rule ``small: value < 50`` applied to
    the function's result."""
    db = register_lookup(spark, folder)
    p = _chain(spark, folder, "table-custom", accepted=False)
    p.add(
        {
            "type": "CUSTOM",
            "target_table_name": "joined_small",
            "source_table_names": ["bronze_table_1", f"{db}.mv_source_1"],
            "function": "lookup_join",
            "expect_all_or_drop": {"small": "value < 50"},
        }
    )
    p.run()
    return p.read("joined_small")


def stream_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming append table joining each new change row to the outside
    lookup (a static table) on ``id``; keeps the change's ``id`` and
    ``value``."""
    db = register_lookup(spark, folder)
    p = new_pipeline(spark, "stream-lookup")
    p.source("streaming_source", landed_stream(folder, "change_feed"))

    def joined(context: Context) -> DataFrame:
        return left_columns_join(context.read_stream("streaming_source"), context.read(f"{db}.mv_source_1"))

    p.table("lookup_joined", joined, comment="Change rows matched to the lookup")
    p.run()
    return p.read("lookup_joined")


TEMPLATE_RULE_OVERRIDE_TEMPLATE = {**append_only_template, "expect_all_or_drop": {"positive": "value > 0"}}


def template_rule_override(spark: SparkSession, folder: str) -> DataFrame:
    """A child spec's drop rules replace its template's whole rule dict."""
    p = new_pipeline(spark, "template-override")
    p.source("change_feed", landed_stream(folder, "change_feed"))
    p.add(
        {
            "parent_template": TEMPLATE_RULE_OVERRIDE_TEMPLATE,
            "target_table_name": "t",
            "source_table_name": "change_feed",
            "expect_all_or_drop": {"small": "value < 50"},
        }
    )
    p.run()
    return p.read("t")


def sql_table_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """SQL table with a drop rule on missing ids and a warn rule on large
    values."""
    p = _chain(spark, folder, "sql-rules", accepted=False)
    p.add(
        {
            "parent_template": sql_template,
            "target_table_name": "checked_sql",
            "sql_query": "SELECT id, value, ingesttime FROM live.bronze_table_1",
            "expect_all_or_drop": {"has_id": "id IS NOT NULL"},
            "expect_all_criteria": {"small": "value < 50"},
        }
    )
    p.run()
    return p.read("checked_sql")


# DuckDB statements of the results above, over views named after the landed
# tables.
CHANGE_FEED_SQL = "SELECT timestamp, value, ingesttime, id, batch_id, payload FROM change_feed"
ACCEPTED_ROWS_SQL = CHANGE_FEED_SQL + " WHERE value < 50"
BELOW_TEN_SQL = CHANGE_FEED_SQL + " WHERE value < 10"
EXT_VALUES_SQL = "SELECT id, value, ingesttime FROM ext_values"
EXT_CHANGES_SQL = "SELECT change_id, id, value, ingesttime, committed_at FROM ext_changes"
LOOKUP_JOIN_SQL = "SELECT c.id, c.value FROM change_feed c JOIN ext_values e ON c.id = e.id"
SMALL_LOOKUP_JOIN_SQL = LOOKUP_JOIN_SQL + " WHERE c.value < 50"
SEED_ROWS_SQL = f"SELECT id, value, '{SEED_TIME_TEXT}' AS ingesttime FROM ext_values"
BRACES_SQL = "SELECT '{x}' AS s, count(*) AS n FROM change_feed"
VALUE_COUNTS_SQL = "SELECT value, count(*) AS n FROM change_feed WHERE value < 50 GROUP BY value"
CHECKED_SQL_SQL = "SELECT id, value, ingesttime FROM change_feed WHERE id IS NOT NULL"


ALL_CHANGES_SQL = """
SELECT 'change_feed' AS source_name, id, value, ingesttime FROM change_feed
UNION ALL SELECT 'ext_changes', id, value, ingesttime FROM ext_changes
"""


def append_several_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All changes of both systems in one append table.  The outside one joins in
    after the first run, which neither repeats nor removes what is stored."""
    catalog.register_landed(spark, "source_db.ext_changes", folder, "ext_changes.parquet")
    root = new_storage_root(spark, "several-sources")
    for sources in (["change_feed"], ["change_feed", "source_db.ext_changes"], ["change_feed", "source_db.ext_changes"]):
        p = Pipeline(spark, root)
        p.source("change_feed", landed_stream(folder, "change_feed"))
        p.add(
            {
                "parent_template": append_only_template,
                "target_table_name": "all_changes",
                "source_table_names": sources,
                "source_column": "source_name",
                "columns": ["id", "value", "ingesttime"],
                "comment": "Changes of every source system",
            }
        )
        p.run()
    return p.read("all_changes")


def _rebuilt_counts(where: str) -> str:
    accepted = f"FROM change_feed WHERE {where}"
    return f"""
SELECT 'bronze_table_1' AS table_name, (SELECT count(*) FROM change_feed) AS n
UNION ALL SELECT 'bronze_table_2', (SELECT count(*) {accepted})
UNION ALL SELECT 'silver_table_1', (SELECT count(*) FROM (SELECT DISTINCT id, ingesttime {accepted}))
"""


REBUILD_SQL = f"""
SELECT table_name, a.n AS rows_before, b.n AS rows_after
FROM ({_rebuilt_counts('value < 50')}) a JOIN ({_rebuilt_counts('value < 10')}) b USING (table_name)
"""


def rebuild_after_rule_change(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows do tables have before and after a stricter rule?  The table
    with the rule and the history made from it are rebuilt, the plain copy is not."""
    root = new_storage_root(spark, "rule-change")
    counts = []
    for rule, refresh in (("value < 50", []), ("value < 10", ["bronze_table_2"])):
        p = Pipeline(spark, root)
        p.source("streaming_source", landed_stream(folder, "change_feed"))
        p.add_append_only_table("bronze_table_1", "streaming_source", comment="Every change row")
        p.add_append_only_table("bronze_table_2", "streaming_source", comment="Accepted rows", expect_all_or_drop={"accepted": rule})
        p.add({"parent_template": upsert_template, "target_table_name": "silver_table_1", "source_table_name": "bronze_table_2"})
        p.run(refresh=refresh)
        counts.append({row.table_name: row.row_count for row in p.row_counts().collect()})
    before, after = counts
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in before], "table_name STRING, rows_before BIGINT, rows_after BIGINT"
    )
