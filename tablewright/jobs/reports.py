"""Reports over the change stream for the people who run the tables.

* ``late_change_report``: per delivery, how many accepted changes landed in
  the middle of a key's history (their sequence is below the key's latest
  sequence from earlier deliveries) and how many keys that rewrites.  This
  sizes the history rebuilds that late data causes.
* ``quality_rule_trend``: pass and fail counts and the pass rate of the
  demo's rules per UTC day, to watch data quality drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hist
from ..operators import quality as q
from ..sources.landed import read_landed
from ..streaming.aggregates import utc_day
from .common import VALID_VALUE_RULE


def late_changes(changes: DataFrame, key: str = "id", sequence: str = "ingesttime", delivery: str = "batch_id") -> DataFrame:
    """Per delivery: ``accepted_rows``, ``mid_history_rows`` (rows whose
    sequence is below the key's greatest sequence in earlier deliveries) and
    ``keys_rewritten`` (distinct keys with such rows; a NULL key counts as
    one key).

    Rows are first reduced to one row per ``(key, delivery)`` with map-side
    partial aggregation; the running maximum over earlier deliveries is
    skew-safe (:func:`history.with_prior_max`)."""
    per_delivery = changes.groupBy(key, delivery).agg(F.max(sequence).alias("_latest"))
    prior = hist.with_prior_max(per_delivery, [key], delivery, "_latest", "_prior")
    marked = (
        changes.groupBy(key, delivery, sequence)
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(prior.select(F.col(key).alias("_k"), F.col(delivery).alias("_d"), "_prior"),
              (F.col(key).eqNullSafe(F.col("_k"))) & (F.col(delivery) == F.col("_d")), "left")
        .withColumn("_late", F.col(sequence) < F.col("_prior"))
    )
    return marked.groupBy(delivery).agg(
        F.sum("_n").cast("bigint").alias("accepted_rows"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).cast("bigint").alias("mid_history_rows"),
        F.countDistinct(F.when(F.col("_late"), F.struct(F.col(key)))).cast("bigint").alias("keys_rewritten"),
    )


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late-change report over the accepted rows of ``change_feed``."""
    accepted = q.kept(read_landed(spark, folder, "change_feed"), VALID_VALUE_RULE)
    return late_changes(accepted)


LATE_CHANGE_REPORT_SQL = """
WITH acc AS (SELECT * FROM change_feed WHERE value < 50),
per AS (SELECT id, batch_id, max(ingesttime) AS latest FROM acc GROUP BY id, batch_id),
prior AS (
  SELECT id, batch_id,
         max(latest) OVER (PARTITION BY id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM per)
SELECT a.batch_id, count(*) AS accepted_rows,
       count(*) FILTER (a.ingesttime < p.prior) AS mid_history_rows,
       count(DISTINCT CASE WHEN a.ingesttime < p.prior THEN coalesce(CAST(a.id AS VARCHAR), 'null') END) AS keys_rewritten
FROM acc a JOIN prior p ON a.id IS NOT DISTINCT FROM p.id AND a.batch_id = p.batch_id
GROUP BY a.batch_id
"""

# The rules whose daily trend is reported: the demo's accepted-value rule and
# a rule on missing ids.
TREND_RULES = q.RuleSet(drop=dict(VALID_VALUE_RULE), warn={"has_id": "id IS NOT NULL"})


def rule_trend(df: DataFrame, table: str, rules: q.RuleSet, time: str = "ingesttime") -> DataFrame:
    """Per UTC day of ``time`` and rule: mode, passed, failed and pass rate."""
    counts = q.metrics_by(df.withColumn("day", utc_day(time)), table, rules, "day")
    total = F.col("passed") + F.col("failed")
    return counts.select(
        "day",
        "rule",
        "mode",
        F.col("passed").cast("bigint").alias("passed"),
        F.col("failed").cast("bigint").alias("failed"),
        F.when(total > 0, F.col("passed") / total).cast("double").alias("pass_rate"),
    )


def quality_rule_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pass rates of the trend rules over ``change_feed``."""
    return rule_trend(read_landed(spark, folder, "change_feed"), "change_feed", TREND_RULES)


QUALITY_RULE_TREND_SQL = """
SELECT day, rule, mode, passed, failed, passed / (passed + failed) AS pass_rate FROM (
  SELECT CAST(ingesttime AT TIME ZONE 'UTC' AS DATE) AS day, 'has_id' AS rule, 'warn' AS mode,
         count(*) FILTER (id IS NOT NULL) AS passed, count(*) FILTER (id IS NULL) AS failed
  FROM change_feed GROUP BY 1
  UNION ALL
  SELECT CAST(ingesttime AT TIME ZONE 'UTC' AS DATE), 'valid_value_streaming', 'drop',
         count(*) FILTER (value < 50), count(*) FILTER ((value < 50) IS NOT TRUE)
  FROM change_feed GROUP BY 1)
"""
