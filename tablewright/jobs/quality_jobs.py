"""Data-quality jobs: rule modes, their counts and the rows they reject.

Rules are ``name: SQL predicate``; a row passes only when the predicate is
TRUE.  Counts come from the quality log the runner appends to while writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import ExpectationFailed
from ..plans.specs import append_only_template
from .common import landed_stream, new_pipeline

# Rules of the combined-modes table.
COMBINED_RULES = {
    "expect_all_criteria": {"tiny": "value < 10"},
    "expect_all_or_drop": {"small": "value < 50", "has_id": "id IS NOT NULL"},
    "expect_all_or_fail": {"stamped": "ingesttime IS NOT NULL"},
}

# Rules of the checked copy of the outside lookup.
CHECKED_EXT_RULES = {
    "expect_all_criteria": {"has_time": "ingesttime IS NOT NULL AND trim(ingesttime) <> ''"},
    "expect_all_or_drop": {"has_id": "id IS NOT NULL"},
}


def _append(name: str, source: str, comment: str, **rules) -> dict:
    return {
        "parent_template": append_only_template,
        "target_table_name": name,
        "source_table_name": source,
        "comment": comment,
        **rules,
    }


def _run_counts(pipeline, table: str | None = None) -> DataFrame:
    """Rule counts of the last run, summed per table and rule."""
    log = pipeline.quality_log(this_run=True)
    if table is not None:
        log = log.where(F.col("table_name") == table)
    return log.groupBy("table_name", "rule", "mode").agg(
        F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")
    )


def expect_warn(spark: SparkSession, folder: str) -> DataFrame:
    """Warn rules keep every row; per rule: passed, failed and rows written."""
    p = new_pipeline(spark, "expect-warn")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add(
        _append(
            "warned",
            "streaming_source",
            "All rows, violations counted",
            expect_all_criteria={"small": "value < 50", "has_id": "id IS NOT NULL"},
        )
    )
    p.run()
    written = p.read("warned").count()
    return _run_counts(p, "warned").select("rule", "passed", "failed", F.lit(written).cast("bigint").alias("written"))


def expect_combined(spark: SparkSession, folder: str) -> DataFrame:
    """Warn, drop and fail rules on one append table."""
    p = new_pipeline(spark, "expect-combined")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add(_append("combined", "streaming_source", "Checked rows", **COMBINED_RULES))
    p.run()
    return p.read("combined")


def expect_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Fail rule ``has_id`` on an append table fed one delivery per
    ``batch_id``: deliveries before the first one with a NULL id are
    committed, then the update stops.  Returns the table afterwards."""
    p = new_pipeline(spark, "expect-fail")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add(
        _append(
            "guarded",
            "streaming_source",
            "Rows must carry an id",
            expect_all_or_fail={"has_id": "id IS NOT NULL"},
            delivery_column="batch_id",
        )
    )
    try:
        p.run()
    except ExpectationFailed:
        pass
    return p.read("guarded")


def expect_fail_despite_drop(spark: SparkSession, folder: str) -> DataFrame:
    """A fail rule fires on every input row even when a drop rule would
    remove them all; the failed update commits nothing."""
    p = new_pipeline(spark, "fail-despite-drop")
    p.source("landed", landed_stream(folder, "change_feed"))
    p.add(
        _append(
            "huge_values",
            "landed",
            "Very large values",
            expect_all_or_drop={"huge": "value >= 1000"},
            expect_all_or_fail={"has_id": "id IS NOT NULL"},
        )
    )
    try:
        p.run()
    except ExpectationFailed:
        pass
    return p.read("huge_values")


def external_values_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Append copy of the outside lookup, dropping rows without id and
    counting rows without a time text."""
    p = new_pipeline(spark, "ext-checked")
    p.source("ext_values", landed_stream(folder, "ext_values"))
    p.add(_append("checked_ext", "ext_values", "Lookup rows with an id", **CHECKED_EXT_RULES))
    p.run()
    return p.read("checked_ext")


def quality_metrics_log(spark: SparkSession, folder: str) -> DataFrame:
    """One run over three checked tables; the run's rule log per table and
    rule."""
    p = new_pipeline(spark, "quality-log")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.source("ext_values", landed_stream(folder, "ext_values"))
    p.add(_append("bronze_table_2", "streaming_source", "Accepted rows", expect_all_or_drop={"small": "value < 50"}))
    p.add(_append("checked_ext", "ext_values", "Lookup rows with an id", **CHECKED_EXT_RULES))
    p.add(_append("combined", "streaming_source", "Checked rows", **COMBINED_RULES))
    p.run()
    return _run_counts(p)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows rejected by drop rules, kept in a side table with the names of
    the rules they broke."""
    p = new_pipeline(spark, "quarantine")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add(
        _append(
            "accepted",
            "streaming_source",
            "Rows with an id and a small value",
            expect_all_or_drop={"small": "value < 50", "has_id": "id IS NOT NULL"},
            quarantine_table="rejected",
        )
    )
    p.run()
    return p.read("rejected")


def streaming_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of ``bronze_table_2`` for every delivered ``batch_id``."""
    p = new_pipeline(spark, "stream-metrics")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add(
        _append(
            "bronze_table_2",
            "streaming_source",
            "Accepted rows",
            expect_all_or_drop={"small": "value < 50"},
            delivery_column="batch_id",
        )
    )
    p.run()
    log = p.quality_log(this_run=True).where(F.col("table_name") == "bronze_table_2")
    return log.groupBy(F.col("delivery").alias("batch_id"), "rule").agg(
        F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed")
    )


# DuckDB statements of the results above, over views named after the landed
# tables.
_ROWS = "SELECT timestamp, value, ingesttime, id, batch_id, payload FROM change_feed"

EXPECT_WARN_SQL = """
SELECT 'small' AS rule, count(*) FILTER (value < 50) AS passed,
       count(*) FILTER ((value < 50) IS NOT TRUE) AS failed, count(*) AS written FROM change_feed
UNION ALL
SELECT 'has_id', count(*) FILTER (id IS NOT NULL), count(*) FILTER (id IS NULL), count(*) FROM change_feed
"""

EXPECT_COMBINED_SQL = _ROWS + " WHERE value < 50 AND id IS NOT NULL"

EXPECT_FAIL_SQL = (
    _ROWS
    + " WHERE batch_id < coalesce((SELECT min(batch_id) FROM change_feed WHERE id IS NULL), 9223372036854775807)"
)

NO_ROWS_SQL = _ROWS + " WHERE (SELECT count(*) FROM change_feed WHERE id IS NULL) = 0 AND value >= 1000"

EXT_WITH_ID_SQL = "SELECT id, value, ingesttime FROM ext_values WHERE id IS NOT NULL"

QUALITY_LOG_SQL = """
SELECT 'bronze_table_2' AS table_name, 'small' AS rule, 'drop' AS mode,
       count(*) FILTER (value < 50) AS passed, count(*) FILTER ((value < 50) IS NOT TRUE) AS failed
FROM change_feed
UNION ALL
SELECT 'checked_ext', 'has_time', 'warn',
       count(*) FILTER (ingesttime IS NOT NULL AND trim(ingesttime) <> ''),
       count(*) FILTER ((ingesttime IS NOT NULL AND trim(ingesttime) <> '') IS NOT TRUE)
FROM ext_values
UNION ALL
SELECT 'checked_ext', 'has_id', 'drop', count(*) FILTER (id IS NOT NULL), count(*) FILTER (id IS NULL) FROM ext_values
UNION ALL
SELECT 'combined', 'tiny', 'warn', count(*) FILTER (value < 10), count(*) FILTER ((value < 10) IS NOT TRUE)
FROM change_feed
UNION ALL
SELECT 'combined', 'small', 'drop', count(*) FILTER (value < 50), count(*) FILTER ((value < 50) IS NOT TRUE)
FROM change_feed
UNION ALL
SELECT 'combined', 'has_id', 'drop', count(*) FILTER (id IS NOT NULL), count(*) FILTER (id IS NULL) FROM change_feed
UNION ALL
SELECT 'combined', 'stamped', 'fail', count(*) FILTER (ingesttime IS NOT NULL), count(*) FILTER (ingesttime IS NULL)
FROM change_feed
"""

QUARANTINE_SQL = """
SELECT timestamp, value, ingesttime, id, batch_id, payload,
       list_sort(list_filter([CASE WHEN id IS NULL THEN 'has_id' END,
                              CASE WHEN (value < 50) IS NOT TRUE THEN 'small' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM change_feed WHERE id IS NULL OR (value < 50) IS NOT TRUE
"""

RULE_METRICS_SQL = """
SELECT batch_id, 'small' AS rule, count(*) FILTER (value < 50) AS passed,
       count(*) FILTER ((value < 50) IS NOT TRUE) AS failed
FROM change_feed GROUP BY batch_id
"""
