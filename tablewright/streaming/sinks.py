"""Streaming table writers.

Every streaming table is fed by a triggered (``availableNow``) query with its
own checkpoint, and written through ``foreachBatch``.  Each micro-batch lands
in a folder named after its batch id and is written with overwrite, so a batch
replayed after a crash replaces its own output instead of adding a copy.  The
table folder is the union of its batch folders.

Inside a micro-batch the writer applies the table's quality rules on one scan
(counts through ``Observation``) and appends the counts to the quality log.
Two optional behaviours read the batch's source a second time:

* ``delivery_column``: the batch is a sequence of deliveries numbered by that
  column.  Rule counts are kept per delivery, and a broken fail rule commits
  the deliveries before the first bad one, then stops the update.
* ``quarantine_path``: rows broken by drop rules go to a side table with the
  names of the rules they broke.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import history as hist
from ..operators import quality as q
from ..operators.current import build_current

LOG_SCHEMA = (
    "run_id STRING, table_name STRING, rule STRING, mode STRING, batch_id BIGINT, "
    "delivery BIGINT, passed BIGINT, failed BIGINT"
)

# Stored tables are written once and read often; this takes a quarter less room
# than Spark's default.
COMPRESSION = "zstd"


def batch_folder(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output inside a table folder."""
    return f"{path}/batch-{batch_id:012d}"


class QualityLog:
    """Append-only log of rule counts, one row per table, rule and batch (or
    delivery), stored as Parquet.

    Per-batch counts observed on the driver are a handful of numbers; they are
    buffered and written in one small file when the run ends (``flush``).
    Per-delivery counts are DataFrames and are written as they come.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: str):
        self.spark = spark
        self.path = path
        self.run_id = run_id
        self._pending: list[tuple] = []
        self._written = False

    def append_rows(self, rows: Sequence[dict], batch_id: int | None = None) -> None:
        self._pending.extend(
            (self.run_id, r["table_name"], r["rule"], r["mode"], batch_id, None, r["passed"], r["failed"])
            for r in rows
        )

    def flush(self) -> bool:
        """Write the buffered rows; True when the log has any rows."""
        if self._pending:
            records, self._pending = self._pending, []
            self.spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
            self._written = True
        return self._written

    def append_frame(self, df: DataFrame, batch_id: int, delivery: str) -> None:
        """Append per-delivery counts from :func:`quality.metrics_by`."""
        out = df.select(
            F.lit(self.run_id).alias("run_id"),
            "table_name",
            "rule",
            "mode",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.col(delivery).cast("bigint").alias("delivery"),
            F.col("passed").cast("bigint"),
            F.col("failed").cast("bigint"),
        )
        out.write.mode("append").parquet(self.path)
        self._written = True

    def read(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)


def run_triggered(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    output_mode: str = "append",
) -> None:
    """Run ``process`` over every micro-batch available now, then stop.

    An exception raised by ``process`` is re-raised here unchanged.
    """
    failure: list[BaseException] = []

    def guarded(df: DataFrame, batch_id: int) -> None:
        try:
            process(df, batch_id)
        except BaseException as error:
            failure.append(error)
            raise

    query = (
        stream.writeStream.foreachBatch(guarded)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if failure:
            cause = failure[0]
            raise (q.failure_from(cause) or cause) from None
        raise q.failure_from(error) or error
    if failure:
        raise q.failure_from(failure[0]) or failure[0]


class AppendSink:
    """Writes a stream into an append-only table folder, exactly once per
    micro-batch, with the table's quality rules."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        checkpoint: str,
        rules: q.RuleSet,
        log: QualityLog | None,
        *,
        delivery_column: str | None = None,
        quarantine_path: str | None = None,
    ):
        self.spark = spark
        self.table = table
        self.path = path
        self.checkpoint = checkpoint
        self.rules = rules
        self.log = log
        self.delivery_column = delivery_column
        self.quarantine_path = quarantine_path
        self.batches = 0

    def run(self, stream: DataFrame) -> None:
        run_triggered(stream, self.process, self.checkpoint, self.table)

    def process(self, df: DataFrame, batch_id: int) -> None:
        self.batches += 1
        out = batch_folder(self.path, batch_id)
        if not self.rules:
            df.write.mode("overwrite").option("compression", COMPRESSION).parquet(out)
            return
        if self.delivery_column is not None:
            self._process_deliveries(df, batch_id, out)
            return
        observation = Observation(f"rules_{uuid.uuid4().hex}")
        kept = q.enforce(df, self.table, self.rules, observation)
        kept.write.mode("overwrite").option("compression", COMPRESSION).parquet(out)
        if self.log is not None:
            self.log.append_rows(q.observed_metrics(self.table, self.rules, observation.get), batch_id)
        self._quarantine(df, batch_id)

    def _quarantine(self, df: DataFrame, batch_id: int) -> None:
        if self.quarantine_path is not None and self.rules.drop:
            q.quarantine(df, self.rules.drop).write.mode("overwrite").parquet(batch_folder(self.quarantine_path, batch_id))

    def _process_deliveries(self, df: DataFrame, batch_id: int, out: str) -> None:
        column = self.delivery_column
        scope = committed = df
        failure = None
        if self.rules.fail:
            broken = {name: ~q.passes(rule) for name, rule in self.rules.fail.items()}
            # reads only the columns that the rules and the delivery number need
            found = df.agg(
                *(F.min(F.when(bad, F.col(column))).alias(f"first {name}") for name, bad in broken.items()),
                *(F.count_if(bad & F.col(column).isNull()).alias(f"unnumbered {name}") for name, bad in broken.items()),
            ).first()
            unnumbered = [name for name in broken if found[f"unnumbered {name}"]]
            numbered = [(found[f"first {name}"], name) for name in broken if found[f"first {name}"] is not None]
            if unnumbered:  # it may belong to any delivery, so none is known to be good
                committed = df.where(F.lit(False))
                failure = q.ExpectationFailed(self.table, unnumbered[0], f"broken where {column} is NULL")
            elif numbered:
                first, name = min(numbered)
                scope, committed = df.where(F.col(column) <= F.lit(first)), df.where(F.col(column) < F.lit(first))
                failure = q.ExpectationFailed(self.table, name, f"first broken at {column} = {first}")
        if self.log is not None:
            self.log.append_frame(q.metrics_by(scope, self.table, self.rules, column), batch_id, column)
        q.kept(committed, self.rules.drop).write.mode("overwrite").option("compression", COMPRESSION).parquet(out)
        self._quarantine(committed, batch_id)
        if failure is not None:
            raise failure


class SnapshotSink:
    """Stores the complete result of a streaming aggregation.

    The query runs in ``complete`` output mode, so Spark keeps the aggregation
    state in the checkpoint and hands over the whole current result each
    micro-batch.  Each result (optionally passed through ``finalize``) is
    written to a fresh version folder and published only when complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        checkpoint: str,
        publish: Callable[[DataFrame, str], None],
        finalize: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.table = table
        self.path = path
        self.checkpoint = checkpoint
        self.publish = publish
        self.finalize = finalize

    def run(self, stream: DataFrame) -> None:
        run_triggered(stream, self.process, self.checkpoint, self.table, output_mode="complete")

    def process(self, df: DataFrame, batch_id: int) -> None:
        out = self.finalize(df) if self.finalize is not None else df
        version = f"{self.path}/v-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        out.write.mode("errorifexists").parquet(version)
        self.publish(out, version)


class HistorySink:
    """Keeps a type-2 history table up to date from a change stream.

    Storage, under the table folder:

    * ``changes/_bucket=b/``: accepted changes as delivered, partitioned by a
      hash bucket of the key;
    * ``history/_bucket=b/``: the versions of the keys in bucket ``b``.

    Each micro-batch appends its changes, then rebuilds the history of the
    buckets it touched from all their stored changes and replaces exactly
    those bucket folders (dynamic partition overwrite).  The job never reads
    what it overwrites.  Replays only add duplicate changes, which the rebuild
    collapses, so the history does not depend on batch splits, order or
    replays.  With ``tracked`` columns, only their changes open a version.

    Changes for which ``delete_when`` holds close their key's version.  Those for
    which ``truncate_when`` holds close all versions; they are stored in a bucket
    of their own, which every rebuild reads, and touch all other buckets.

    With ``scd_type`` 1 the table keeps only the current row of each key, in which
    NULLs may leave columns as they were (``ignore_null_updates``).
    """

    BUCKET = "_bucket"
    TRUNCATES = -1

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        checkpoint: str,
        rules: q.RuleSet,
        log: QualityLog | None,
        *,
        keys: Sequence[str] = ("id",),
        sequence: str = "ingesttime",
        buckets: int = 16,
        slices: int = hist.DEFAULT_SLICES,
        tracked: Sequence[str] = (),
        delete_when: str | None = None,
        truncate_when: str | None = None,
        scd_type: int = 2,
        ignore_null_updates: bool = False,
    ):
        if tracked and (delete_when or truncate_when or scd_type == 1):
            raise ValueError(f"history table {table!r}: tracked columns do not go with deletes, truncates or current rows")
        if ignore_null_updates and scd_type != 1:
            raise ValueError(f"history table {table!r}: only a table of current rows can ignore NULLs in updates")
        self.spark = spark
        self.table = table
        self.path = path
        self.checkpoint = checkpoint
        self.rules = rules
        self.log = log
        self.tracked = list(tracked)
        self.delete_when = delete_when
        self.truncate_when = truncate_when
        self.scd_type = scd_type
        self.ignore_null_updates = ignore_null_updates
        self.keys = list(keys)
        self.sequence = sequence
        self.buckets = buckets
        self.slices = slices
        self.changes_path = f"{path}/changes"
        self.history_path = f"{path}/history"
        self._changes_schema = None

    def run(self, stream: DataFrame) -> None:
        hist.check_input(stream.columns, [*self.keys, *self.tracked], self.sequence)
        self.prepare(stream.schema)
        run_triggered(stream, self.process, self.checkpoint, self.table)

    def prepare(self, schema: T.StructType) -> None:
        """Get ready for :meth:`process` on changes of this schema."""
        self._changes_schema = T.StructType([*schema.fields, T.StructField(self.BUCKET, T.IntegerType())])
        self._check_layout()

    def _check_layout(self) -> None:
        """Refuse another number of buckets than the stored table has: a key's
        old and new changes would lie in different buckets."""
        path = f"{self.path}/layout"
        try:
            stored = self.spark.read.schema("buckets INT").parquet(path).first()
        except AnalysisException:
            stored = None
        if stored is None:
            self.spark.createDataFrame([(self.buckets,)], "buckets INT").coalesce(1).write.mode("overwrite").parquet(path)
        elif stored.buckets != self.buckets:
            raise ValueError(
                f"history table {self.table!r} is stored in {stored.buckets} buckets, not {self.buckets}; "
                "keep the number or rebuild the table"
            )

    def history_schema(self, source_schema: T.StructType) -> T.StructType:
        if self.scd_type == 1:
            return source_schema
        seq_type = source_schema[self.sequence].dataType
        return T.StructType(
            [*source_schema.fields, T.StructField(hist.VALID_FROM, seq_type), T.StructField(hist.VALID_TO, seq_type)]
        )

    def _key_bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _bucket(self) -> F.Column:
        own = self._key_bucket()
        return own if self.truncate_when is None else F.when(F.expr(self.truncate_when), self.TRUNCATES).otherwise(own)

    def process(self, df: DataFrame, batch_id: int) -> None:
        null_seq = F.lit(f"history table '{self.table}': sequence column '{self.sequence}' is NULL")
        # Buckets of this delivery (a superset when rules drop rows): at most
        # ``buckets`` integers, taken on the scan that feeds the write.
        delivered = Observation(f"delivered_{uuid.uuid4().hex}")
        dealt = df.withColumn(self.BUCKET, self._bucket()).observe(delivered, F.collect_set(self.BUCKET).alias("buckets"))
        observation = Observation(f"rules_{uuid.uuid4().hex}") if self.rules else None
        kept = q.enforce(dealt, self.table, self.rules, observation)  # a drop rule may remove NULL sequences
        accepted = kept.where(F.when(F.col(self.sequence).isNull(), F.raise_error(null_seq)).otherwise(F.lit(True)))
        # Accepted changes are stored as they come: no shuffle at ingest.  The
        # rebuild collapses ties and repeats.
        stored = accepted.write.mode("append").option("compression", COMPRESSION)
        stored.partitionBy(self.BUCKET).parquet(self.changes_path)
        if self.log is not None and observation is not None:
            self.log.append_rows(q.observed_metrics(self.table, self.rules, observation.get), batch_id)
        touched = delivered.get["buckets"]
        if not touched:
            return
        if self.TRUNCATES in touched:
            touched = list(range(self.buckets))
        stored = (
            self.spark.read.schema(self._changes_schema)
            .parquet(self.changes_path)
            .where(F.col(self.BUCKET).isin([*touched, self.TRUNCATES] if self.truncate_when else touched))
        )
        if self.scd_type == 1:
            rebuilt = build_current(
                stored.drop(self.BUCKET),
                self.keys,
                self.sequence,
                delete_when=self.delete_when,
                truncate_when=self.truncate_when,
                ignore_null_updates=self.ignore_null_updates,
            ).withColumn(self.BUCKET, self._key_bucket())
        elif self.tracked:
            rebuilt = hist.build_value_history(stored, self.keys, self.sequence, self.tracked, slices=self.slices)
        elif self.delete_when or self.truncate_when:
            rebuilt = hist.build_deletable_history(
                stored, self.keys, self.sequence, delete_when=self.delete_when, truncate_when=self.truncate_when, slices=self.slices
            )
        else:
            rebuilt = hist.build_history(stored, self.keys, self.sequence, slices=self.slices)
        written = Observation(f"buckets_{uuid.uuid4().hex}")
        # Rows of one time have much in common, so files in its order are small.
        (
            rebuilt.observe(written, F.collect_set(self.BUCKET).alias("buckets"))
            .sortWithinPartitions(self.BUCKET, self.sequence)
            .write.mode("overwrite")
            .option("compression", COMPRESSION)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.BUCKET)
            .parquet(self.history_path)
        )
        # A late removal can take a bucket's last version, which the write above
        # leaves in place as it has no row for that bucket.
        for bucket in set(touched) - set(written.get["buckets"]) if self.delete_when or self.scd_type == 1 else ():
            rebuilt.drop(self.BUCKET).limit(0).write.mode("overwrite").parquet(f"{self.history_path}/{self.BUCKET}={bucket}")
