"""Profiles of tables: what each column holds, to choose quality rules by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_COLUMNS = ["column_name", "rows", "nulls", "distinct_values", "least", "greatest"]


def utc_text(moment: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, whatever the
    session's time zone."""
    micros = F.unix_micros(moment)
    seconds = F.floor(micros / F.lit(1_000_000)).cast("decimal(18,6)")
    whole = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row per column of ``df``: ``column_name, rows, nulls,
    distinct_values, least, greatest``.

    Distinct non-NULL values are estimated with relative standard deviation
    ``rsd``.  The least and greatest values are compared in the column's own type
    (text by code point) and given as text.  Columns need a type that can be
    ordered.  The table is read once and only one row per task is shuffled.
    """
    names = df.columns
    columns = [F.col(f"`{name}`") for name in names]
    found = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.struct(
                F.count(column).alias("filled"),
                F.approx_count_distinct(column, rsd).cast("double").alias("distinct_values"),
                F.min(column).alias("least"),
                F.max(column).alias("greatest"),
            ).alias(f"_{i}")
            for i, column in enumerate(columns)
        ],
    )

    def text(i: int, end: str) -> Column:
        value = F.col(f"_{i}.{end}")
        return utc_text(value) if isinstance(df.schema[i].dataType, T.TimestampType) else value.cast("string")

    lines = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col(f"_{i}.filled")).alias("nulls"),
            F.col(f"_{i}.distinct_values"),
            text(i, "least").alias("least"),
            text(i, "greatest").alias("greatest"),
        )
        for i, name in enumerate(names)
    ]
    return found.select(F.explode(F.array(*lines)).alias("line")).select("line.*")
