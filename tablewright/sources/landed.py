"""Landed input tables, read as a batch or as a stream with declared schemas.

Landed data is Parquet in a folder.  A table is ``<folder>/<name>.parquet``, which
is one file or, as Spark writes it, a folder of files; or it is a folder
``<folder>/<name>/`` of files that new deliveries add to.  Streams are always read
with the declared schema (a file stream cannot infer one safely).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the landed tables.
CHANGE_FEED_SCHEMA = (
    "timestamp TIMESTAMP, value INT, ingesttime TIMESTAMP, id BIGINT, batch_id BIGINT, payload STRING"
)
EXT_VALUES_SCHEMA = "id BIGINT, value INT, ingesttime STRING"
EXT_CHANGES_SCHEMA = "change_id BIGINT, id BIGINT, value INT, ingesttime TIMESTAMP, committed_at TIMESTAMP"
CDC_CHANGES_SCHEMA = (
    "change_id BIGINT, op STRING, id BIGINT, value INT, name STRING, ingesttime TIMESTAMP, committed_at TIMESTAMP"
)

# Spark's file streams skip files much older than the newest one seen.  Copied
# and backfilled files keep their old times, so no age is too old here.
MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "change_feed": CHANGE_FEED_SCHEMA,
    "ext_values": EXT_VALUES_SCHEMA,
    "ext_changes": EXT_CHANGES_SCHEMA,
    "cdc_changes": CDC_CHANGES_SCHEMA,
}


def _schema(name: str, schema: str | None) -> str:
    if schema is not None:
        return schema
    if name in SCHEMAS:
        return SCHEMAS[name]
    raise ValueError(f"no declared schema for landed table {name!r}; pass one")


def read_landed(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Batch read of landed table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.schema(_schema(name, schema)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def file_or_folder(path: str) -> str:
    """A pattern that only ``path`` matches.  A stream source named by its plain
    path must be a folder; named by a pattern, it may be a single file too."""
    return f"{path[:-1]}[{path[-1]}]"


def stream_landed(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of landed table ``name`` stored as ``folder/name.parquet``."""
    reader = spark.readStream.schema(_schema(name, schema)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(file_or_folder(f"{folder.rstrip('/')}/{name}.parquet"))


def stream_deliveries(
    spark: SparkSession,
    folder: str,
    schema: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of a folder that deliveries add Parquet files to."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.rstrip("/"))
