"""Type-2 history of a source that delivers full snapshots instead of changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import history as hist
from ..operators.quality import RuleSet
from .sinks import HistorySink


class SnapshotHistory:
    """A stored history that is updated snapshot by snapshot.

    Each snapshot is compared with the open versions.  What it adds, changes or
    lacks is stored as changes and goes into the history like any other change:
    unchanged keys add no rows, a missing key closes its version, and one that
    returns opens a new one after a gap.

    ``schema`` holds the snapshot's columns and ``time`` the type of the times
    that snapshots are taken at.  A NULL key is one ordinary key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *, keys: Sequence[str] = ("id",), time: str = "TIMESTAMP", buckets: int = 16):
        self.spark = spark
        self.keys = list(keys)
        self.columns = T.StructType.fromDDL(schema).fieldNames()
        self.time = time
        self.applied_path = f"{path}/applied"
        changes = T.StructType.fromDDL(f"op STRING, {schema}, at {time}")
        self.sink = HistorySink(
            spark, "snapshots", path, "", RuleSet(), None, keys=keys, sequence="at", buckets=buckets, delete_when="op = 'DELETE'"
        )
        self.sink.prepare(changes)
        self.schema = self.sink.history_schema(changes)
        for folder, columns in ((self.sink.history_path, self.schema), (self.applied_path, f"at {time}")):
            spark.createDataFrame([], columns).coalesce(1).write.mode("ignore").parquet(f"{folder}/_schema")

    def read(self) -> DataFrame:
        """All versions: the snapshot's columns, ``valid_from`` and ``valid_to``."""
        files = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return files.parquet(self.sink.history_path).select(*self.columns, hist.VALID_FROM, hist.VALID_TO)

    def apply(self, snapshot: DataFrame, at) -> None:
        """Take on the full ``snapshot`` taken ``at``; it has one row per key.

        Snapshots are taken on in order.  The last one may be applied again, as
        after a crash, and an earlier one is refused.
        """
        applied = self.spark.read.schema(f"at {self.time}").option("recursiveFileLookup", "true").parquet(self.applied_path)
        time = F.lit(at).cast(self.time)
        last, late, number = applied.agg(F.max("at"), F.max("at") > time, F.count("*")).first()
        if late:
            raise ValueError(f"a snapshot of {last} is already part of the history; one of {at} comes too late")
        # what was there just before, as a crash may have left part of this very snapshot
        before = self.read().where((F.col(hist.VALID_FROM) < time) & F.coalesce(F.col(hist.VALID_TO) >= time, F.lit(True)))
        self.sink.process(hist.snapshot_changes(before, snapshot.select(*self.columns), self.keys, time), number)
        self.spark.range(1).select(time.alias("at")).write.mode("append").parquet(self.applied_path)
