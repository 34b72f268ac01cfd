"""Monitoring jobs over the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.landed import read_landed
from ..streaming import aggregates as agg
from .common import VALID_VALUE_RULE, landed_stream, new_pipeline
from ..plans.specs import append_only_template

DELIVERY_COUNTS_SQL = """
SELECT batch_id, count(*) AS rows, count(*) FILTER (id IS NULL) AS null_ids,
       count(*) FILTER (ingesttime < latest) AS late_rows
FROM (SELECT *, max(ingesttime) OVER (PARTITION BY batch_id) AS latest FROM change_feed)
GROUP BY batch_id
"""


def delivery_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered micro-batch number: rows, rows without id and late rows,
    kept as a streaming aggregate table."""
    p = new_pipeline(spark, "delivery-counts")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.table(
        "delivery_counts",
        lambda context: agg.delivery_partials(context.read_stream("streaming_source")),
        comment="Rows, rows without id and late rows per delivery",
        output_mode="complete",
        finalize=agg.finalize_delivery_counts,
    )
    p.run()
    return p.read("delivery_counts")


def windowed_value_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows per ten-minute window of generation time, finalized by
    a one-hour watermark."""
    p = new_pipeline(spark, "windowed-counts")
    p.source("streaming_source", landed_stream(folder, "change_feed"))
    p.add(
        {
            "parent_template": append_only_template,
            "target_table_name": "bronze_table_2",
            "source_table_name": "streaming_source",
            "expect_all_or_drop": dict(VALID_VALUE_RULE),
        }
    )
    p.table(
        "windowed_counts",
        lambda context: agg.windowed_counts(context.read_stream("bronze_table_2")),
        comment="Accepted rows per ten-minute window",
    )
    p.run()
    return p.read("windowed_counts")


DAILY_DISTINCT_IDS_SQL = """
SELECT CAST(ingesttime AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       CAST(count(DISTINCT id) AS DOUBLE) AS distinct_ids
FROM change_feed GROUP BY 1
"""


def daily_distinct_ids_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ids per UTC day of processing time."""
    return agg.daily_distinct_ids(read_landed(spark, folder, "change_feed"))
