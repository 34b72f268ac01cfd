"""Generated inputs and derived columns.

* :func:`rate_stream`: Spark's rate source, one bounded micro-batch per run;
* :func:`seed_table`: a small table from literal rows and an explicit schema;
* :func:`conform`: any DataFrame cast to an explicit nullable schema;
* :func:`add_ingest_time`: stamp rows with the processing time;
* :func:`add_random_ints`: add or replace uniform random integer columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rate_stream(spark: SparkSession, rows_per_batch: int = 10, *, partitions: int | None = None) -> DataFrame:
    """Generated ``(timestamp, value)`` stream.  ``rate-micro-batch`` emits
    ``rows_per_batch`` rows per micro-batch, so a triggered run is bounded and
    does not depend on the wall clock."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load()


def _as_schema(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema


def seed_table(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows (tuples or dicts).  Columns are typed
    by ``schema``, not inferred, so an all-NULL column keeps its type."""
    return spark.createDataFrame(list(rows), _as_schema(spark, schema), verifySchema=True)


def conform(df: DataFrame, schema: T.StructType | str, replace: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` cast to ``schema`` (nullable columns in schema order).  Columns
    named in ``replace`` take the given expression instead."""
    replace = dict(replace or {})
    cols = []
    for f in _as_schema(df.sparkSession, schema).fields:
        source = replace[f.name] if f.name in replace else F.col(f.name)
        cols.append(source.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def add_ingest_time(df: DataFrame, column: str = "ingesttime") -> DataFrame:
    """Set ``column`` to the processing time.  On a stream, every row of one
    micro-batch gets the same time, and times never decrease between
    micro-batches."""
    return df.withColumn(column, F.current_timestamp())


def random_int(low: int, high: int, seed: int | None = None) -> Column:
    """A uniform random integer in ``low..high`` (never NULL)."""
    rnd = F.rand(seed) if seed is not None else F.rand()
    return F.floor(rnd * F.lit(high - low + 1) + F.lit(low)).cast("int")


def add_random_ints(
    df: DataFrame,
    ranges: Mapping[str, tuple[int, int]],
    *,
    seed: int | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add or replace integer columns with uniform random values.

    ``ranges`` maps column name to ``(low, high)``.  Each column draws from its
    own generator.  Spark adds the partition number to a seed, so the columns'
    seeds lie far apart, which keeps them independent in every partition; the same
    seed and input partitioning give the same values.
    """
    types = dict(types or {})
    out = df
    for i, (name, (low, high)) in enumerate(ranges.items()):
        col = random_int(low, high, None if seed is None else seed + (i << 32))
        out = out.withColumn(name, col.cast(types.get(name, "int")))
    return out


def demo_stream(stream: DataFrame, *, seed: int | None = None) -> DataFrame:
    """Shape a stream like the demo's generated source: the row's
    ``timestamp``, a random ``value`` in 1..10, the processing time as
    ``ingesttime`` and a random ``id`` in 1..10000."""
    stamped = add_ingest_time(stream.select("timestamp"))
    shaped = add_random_ints(stamped, {"value": (1, 10), "id": (1, 10000)}, seed=seed)
    return shaped.select("timestamp", "value", "ingesttime", "id")
