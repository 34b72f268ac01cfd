"""Shared pieces of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.runner import Pipeline
from ..session import new_storage_root
from ..sources.landed import stream_landed

# The demo's drop rule on accepted values.
VALID_VALUE_RULE = {"valid_value_streaming": "value < 50"}


def new_pipeline(spark: SparkSession, label: str, root: str | None = None, **options) -> Pipeline:
    """A pipeline storing its tables under ``root``, where a later run goes on
    from what an earlier one has read; by default under a fresh folder of the
    session's checkpoint directory."""
    return Pipeline(spark, root or new_storage_root(spark, label), **options)


def landed_stream(folder: str, name: str):
    """A source builder streaming landed table ``name`` from ``folder``."""

    def build(context) -> DataFrame:
        return stream_landed(context.spark, folder, name)

    return build
