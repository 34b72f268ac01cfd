"""Run a list of table specs as Spark jobs.

``Pipeline`` holds an ordered list of tables: inputs declared in code
(``source``, ``table``) and spec dicts (``add``, ``extend``,
``add_append_only_table``).  ``run()`` builds them in declared order:

* ``append_only``: a triggered stream from an earlier table of the run or an
  outside catalog table into an append table (:class:`AppendSink`);
* ``apply_changes``: a triggered stream into a type-2 history table
  (:class:`HistorySink`), keyed by ``keys`` (default ``["id"]``) and sequenced
  by ``sequence_by`` (default ``"ingesttime"``); with ``tracked_columns``, only
  their changes open a version; changes for which the SQL condition
  ``delete_when`` or ``truncate_when`` holds close their key's version or all;
  with ``stored_as_scd_type`` 1, only the current row of each key is kept;
* ``sql_table``: ``spark.sql`` over the filled-in text, stored as a
  materialized table (or an append table when the query is a stream);
* ``CUSTOM``: a registered user function ``f(context, spec)`` returning a
  DataFrame, stored the same way.

Tables live under ``root`` with one checkpoint per streaming table and are
registered in the ``live`` database, so SQL can name them.  A batch table is
written to a fresh folder and published only when complete.  The first table
that fails stops the run; tables built before it stay committed.  Running again
resumes every stream from its checkpoint, so nothing is appended twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import catalog
from ..functions.registry import FunctionRegistry, default_registry
from ..operators import history as hist
from ..operators import quality as q
from ..sources.landed import MAX_FILE_AGE
from ..streaming.sinks import COMPRESSION, LOG_SCHEMA, AppendSink, HistorySink, QualityLog, SnapshotSink
from . import specs as S
from .sql_text import fill_sql

FUNCTION = "FUNCTION"
SOURCE = "SOURCE"
QUALITY_LOG_TABLE = "quality_log"
GENERATIONS = "table_name STRING, suffix STRING, number BIGINT"


class TableError(RuntimeError):
    """Building a table failed for a reason other than a broken rule."""

    def __init__(self, table: str, cause: BaseException):
        self.table = table
        self.cause = cause
        super().__init__(f"table '{table}' failed: {cause}")


@dataclass
class TableState:
    name: str
    kind: str  # "append", "history", "materialized" or "source"
    path: str | None = None
    schema: StructType | None = None
    build: Callable | None = None
    has_files: bool = False


@dataclass
class RunReport:
    """What a run did: one status per declared table, and the run's id."""

    run_id: str
    status: dict[str, str] = field(default_factory=dict)
    error: BaseException | None = None


class Context:
    """What a user function sees: the session, its spec's pipeline and reads
    by table name (``x``, ``live.x`` for tables of the run, ``db.x`` for
    outside catalog tables)."""

    def __init__(self, pipeline: Pipeline):
        self.pipeline = pipeline
        self.spark = pipeline.spark

    def read(self, name: str) -> DataFrame:
        return self.pipeline.read(name)

    def read_stream(self, name: str) -> DataFrame:
        return self.pipeline.read_stream(name)


class Pipeline:
    """An ordered set of tables built by Spark jobs under one storage root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        functions: FunctionRegistry | None = None,
        templates: Mapping[str, Mapping] | None = None,
        history_buckets: int = 16,
        history_slices: int = hist.DEFAULT_SLICES,
        quality: str = "bronze",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.functions = functions if functions is not None else default_registry
        self.templates = dict(templates or {})
        self.history_buckets = history_buckets
        self.history_slices = history_slices
        self.quality = quality
        self._entries: list[dict] = []
        self._names: set[str] = set()
        self._built: dict[str, TableState] = {}
        self._generations: dict[str, str] = {}
        self._refreshed: set[str] = set()
        self.report: RunReport | None = None
        self.log: QualityLog | None = None

    # declaration -------------------------------------------------------

    def _declare(self, entry: dict) -> None:
        names = [entry["target_table_name"]]
        if entry.get("quarantine_table"):
            names.append(entry["quarantine_table"])
        for name in names:
            if name.lower() in self._names:
                raise S.SpecError(f"table {name!r} is declared twice; a table has one writer")
        self._names.update(n.lower() for n in names)
        self._entries.append(entry)

    def add(self, spec: Mapping) -> Pipeline:
        """Declare one table from a spec dict (templates are resolved now)."""
        self._declare(S.normalize(spec, self.templates))
        return self

    def extend(self, spec_list: Iterable[Mapping]) -> Pipeline:
        for spec in spec_list:
            self.add(spec)
        return self

    def extend_from_files(self, path: str) -> Pipeline:
        """Declare the specs in all JSON files under ``path``.  All are checked
        first: a bad one raises an error that names its file, and none is
        declared."""
        found, names = [], set(self._names)
        for file, spec in S.read_specs(self.spark, path):
            try:
                entry = S.normalize(spec, self.templates)
                if entry["type"] == S.CUSTOM:
                    self.functions.get(entry["function"])
                if entry["target_table_name"].lower() in names:
                    raise S.SpecError(f"table {entry['target_table_name']!r} is declared twice; a table has one writer")
            except Exception as error:
                raise S.SpecError(f"{file}: {error}") from error
            names.add(entry["target_table_name"].lower())
            found.append(entry)
        for entry in found:
            self._declare(entry)
        return self

    def add_append_only_table(self, target_table_name: str, source_table_name: str, **options) -> Pipeline:
        """Declare an append table in one call; keyword options are forwarded
        into the spec."""
        return self.add(S.append_table_spec(target_table_name, source_table_name, **options))

    def source(self, name: str, build: Callable[[Context], DataFrame]) -> Pipeline:
        """Declare a named input that is not stored: every reader gets a fresh
        ``build(context)``.  Use it for deterministic inputs such as landed
        files."""
        self._declare({"type": SOURCE, "target_table_name": name, "_build": build})
        return self

    def table(
        self,
        name: str,
        build: Callable[[Context], DataFrame],
        *,
        comment: str = "",
        rules: q.RuleSet | None = None,
        quality: str | None = None,
        output_mode: str = "append",
        finalize: Callable[[DataFrame], DataFrame] | None = None,
        quarantine_table: str | None = None,
        delivery_column: str | None = None,
    ) -> Pipeline:
        """Declare a table built by ``build(context)`` and stored: a stream
        becomes an append table, a batch result a materialized table.  Storing
        a generated stream once gives every reader the same rows.

        A streaming aggregation without a watermark uses
        ``output_mode="complete"``: Spark keeps its state in the checkpoint
        and the table holds the current result, optionally passed through
        ``finalize``."""
        rules = rules or q.RuleSet()
        self._declare(
            {
                "type": FUNCTION,
                "target_table_name": name,
                "_build": build,
                "comment": comment,
                "output_mode": output_mode,
                "_finalize": finalize,
                **({"quarantine_table": quarantine_table} if quarantine_table else {}),
                **({"delivery_column": delivery_column} if delivery_column else {}),
                "expect_all_criteria": dict(rules.warn),
                "expect_all_or_drop": dict(rules.drop),
                "expect_all_or_fail": dict(rules.fail),
                **({"quality": quality} if quality else {}),
            }
        )
        return self

    @property
    def table_names(self) -> list[str]:
        return [e["target_table_name"] for e in self._entries if e["type"] != SOURCE]

    # storage -----------------------------------------------------------

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name.lower()}{self._generations.get(name.lower(), '')}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name.lower()}{self._generations.get(name.lower(), '')}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/quality_log"

    def quality_log(self, *, this_run: bool = False) -> DataFrame:
        """Rule counts logged by runs of this pipeline (all runs, or the last):
        ``run_id, table_name, rule, mode, batch_id, delivery, passed,
        failed``.  Also readable as table ``live.quality_log``."""
        log = QualityLog(self.spark, self.log_path, "")
        try:
            df = log.read()
            df.schema
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        if this_run and self.report is not None:
            df = df.where(F.col("run_id") == self.report.run_id)
        return df

    # reads -------------------------------------------------------------

    def _state(self, name: str) -> TableState:
        database, bare = catalog.split_name(name)
        if database is not None and not catalog.is_live(database):
            raise KeyError(name)
        key = bare.lower()
        if key in self._built:
            return self._built[key]
        if key in self._names:
            raise S.SpecError(f"table {bare!r} is read before it is built; declare it earlier")
        raise S.SpecError(f"table {bare!r} is not part of this pipeline")

    def _is_internal(self, name: str) -> bool:
        database, _ = catalog.split_name(name)
        return database is None or catalog.is_live(database)

    def read(self, name: str) -> DataFrame:
        """Batch snapshot of a table of the run, or of an outside table."""
        if not self._is_internal(name):
            return self.spark.read.table(name)
        state = self._state(name)
        if state.kind == SOURCE.lower():
            df = state.build(Context(self))
            if df.isStreaming:
                raise S.SpecError(f"input {state.name!r} is a stream; store it with table() to read a snapshot")
            return df
        if state.kind == "history":
            return self.spark.read.schema(state.schema).option("recursiveFileLookup", "true").parquet(
                f"{state.path}/history"
            )
        return self.spark.table(f"{catalog.LIVE}.{state.name}")

    def read_stream(self, name: str) -> DataFrame:
        """Incremental read of an append table of the run, or of an outside
        append-only catalog table."""
        if not self._is_internal(name):
            return self.spark.readStream.option("maxFileAge", MAX_FILE_AGE).table(name)
        state = self._state(name)
        if state.kind == SOURCE.lower():
            df = state.build(Context(self))
            if not df.isStreaming:
                raise S.SpecError(f"input {state.name!r} is not a stream")
            return df
        if state.kind != "append":
            raise S.SpecError(
                f"table {state.name!r} is a {state.kind} table and is rewritten on refresh; it cannot feed a stream"
            )
        if not state.has_files:
            self._prepare_folder(state.path, state.schema)
            state.has_files = True
        return (
            self.spark.readStream.schema(state.schema)
            .option("recursiveFileLookup", "true")
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(state.path)
        )

    # run ---------------------------------------------------------------

    def _read_generations(self) -> dict[str, str]:
        """The suffixes of the folders in which refreshed tables lie now."""
        try:
            rows = self.spark.read.schema(GENERATIONS).parquet(f"{self.root}/generations").collect()
        except AnalysisException:
            return {}
        return {row.table_name: row.suffix for row in sorted(rows, key=lambda row: row.number)}

    def _dependents(self, names: Iterable[str]) -> set[str]:
        """``names`` and the streaming tables that are built from them.  Batch
        tables are built anew on every run anyway."""
        found = {name.lower() for name in names}
        if unknown := found - self._names:
            raise S.SpecError(f"cannot refresh {sorted(unknown)}: not part of this pipeline")
        for entry in self._entries:
            sources = [entry.get("source_table_name"), *(entry.get("source_table_names") or [])]
            inside = {catalog.split_name(name)[1].lower() for name in sources if name and self._is_internal(name)}
            if entry["type"] in (S.APPEND, S.HISTORY) and catalog.is_live(entry.get("source_schema") or "LIVE") and inside & found:
                found.add(entry["target_table_name"].lower())
            if entry["target_table_name"].lower() in found and entry.get("quarantine_table"):
                found.add(entry["quarantine_table"].lower())
        return found

    def run(self, refresh: Iterable[str] = ()) -> RunReport:
        """Build every table in declared order; the first failure stops the
        run and is raised after the report is filled in.

        Tables named in ``refresh``, and those streamed from them, are built anew
        from all their input, as after a changed rule.  Each stays readable as it
        was until its new contents are complete; if the run fails, the next one
        goes on from the old contents.
        """
        run_id = uuid.uuid4().hex
        self.report = RunReport(run_id)
        self.log = QualityLog(self.spark, self.log_path, run_id)
        self._built = {}
        self._refreshed = self._dependents(refresh)
        before = self._read_generations()
        self._generations = before | {name: f"-{run_id[:12]}" for name in self._refreshed}
        catalog.ensure_database(self.spark, catalog.LIVE)
        catalog.drop_entries(self.spark, catalog.LIVE, self._names | {QUALITY_LOG_TABLE}, self.root)
        try:
            for entry in self._entries:
                name = entry["target_table_name"]
                try:
                    self._build(entry)
                except BaseException as error:
                    self.report.status[name] = "failed"
                    failure = q.failure_from(error)
                    if failure is None and not isinstance(error, S.SpecError):
                        failure = TableError(name, error)
                    self.report.error = failure or error
                    raise (failure or error) from error
                self.report.status[name] = "done"
            if self._refreshed:
                now = time.time_ns()
                made = self.spark.createDataFrame([(n, self._generations[n], now) for n in sorted(self._refreshed)], GENERATIONS)
                made.coalesce(1).write.mode("append").parquet(f"{self.root}/generations")
        finally:
            if self.log.flush():
                self._publish_log()
        return self.report

    def _publish_log(self) -> None:
        if QUALITY_LOG_TABLE in self._names:
            return
        catalog.publish(
            self.spark,
            f"{catalog.LIVE}.{QUALITY_LOG_TABLE}",
            self.spark.createDataFrame([], LOG_SCHEMA).schema,
            self.log_path,
            comment="rule counts of every run",
            properties={"quality": "log"},
        )

    def _properties(self, entry: Mapping) -> dict[str, str]:
        props = {"quality": entry.get("quality", self.quality)}
        props.update({str(k): str(v) for k, v in (entry.get("table_properties") or {}).items()})
        return props

    def _build(self, entry: dict) -> None:
        kind = entry["type"]
        name = entry["target_table_name"]
        if kind == SOURCE:
            self._built[name.lower()] = TableState(name, "source", build=entry["_build"])
            return
        context = Context(self)
        if kind == S.APPEND and entry.get("source_table_names"):
            self._write_append(entry, self._source_streams(entry))
        elif kind == S.APPEND:
            self._write(entry, self._source_stream(entry))
        elif kind == S.HISTORY:
            self._write_history(entry, self._source_stream(entry))
        elif kind == S.SQL:
            text = fill_sql(entry["sql_query"], entry.get("args") or {})
            self._write(entry, self.spark.sql(text))
        elif kind == S.CUSTOM:
            function = self.functions.get(entry["function"])
            self._write(entry, function(context, dict(entry)))
        elif kind == FUNCTION:
            self._write(entry, entry["_build"](context))
        else:
            raise S.SpecError(f"table {name!r} has unknown type {kind!r}")

    def _source_streams(self, entry: Mapping) -> dict[str, DataFrame]:
        """The streams of an append table with several sources, by the sources'
        names: the ``columns`` of the spec, and the name as ``source_column``."""
        streams = {}
        for source in entry["source_table_names"]:
            stream = self._source_stream({**entry, "source_table_name": source})
            tag = catalog.split_name(source)[1]
            if tag.lower() in map(str.lower, streams):
                raise S.SpecError(f"table {entry['target_table_name']!r} has two sources named {tag!r}")
            columns = [F.col(f"`{c}`") for c in entry.get("columns") or stream.columns]
            if entry.get("source_column"):
                columns.insert(0, F.lit(tag).alias(entry["source_column"]))
            streams[tag] = stream.select(*columns)
        return streams

    def _grown_schema(self, name: str, streams: Iterable[DataFrame]) -> StructType:
        """The columns that an append table has stored so far and those that its
        streams bring along now; stored rows read NULL in new columns."""
        path = f"{self.root}/schemas/{name.lower()}{self._generations.get(name.lower(), '')}"
        try:
            stored = self.spark.read.parquet(path).schema
        except AnalysisException:
            stored = StructType()
        fields = {f.name.lower(): f for f in stored}
        for field_ in [f for stream in streams for f in stream.schema]:
            known = fields.setdefault(field_.name.lower(), field_)
            if known.dataType != field_.dataType:
                raise S.SpecError(
                    f"table {name!r}: column {field_.name!r} was {known.dataType.simpleString()} and is now {field_.dataType.simpleString()}"
                )
        if len(fields) > len(stored):
            self.spark.createDataFrame([], StructType(list(fields.values()))).coalesce(1).write.mode("overwrite").parquet(path)
        return StructType(list(fields.values()))

    def _source_stream(self, entry: Mapping) -> DataFrame:
        source = entry["source_table_name"]
        schema_name = entry.get("source_schema") or "LIVE"
        database, _ = catalog.split_name(source)
        if database is None and not catalog.is_live(schema_name):
            source = f"{schema_name}.{source}"
        return self.read_stream(source)

    def _write(self, entry: Mapping, df: DataFrame) -> None:
        if df.isStreaming and entry.get("output_mode", "append") == "complete":
            self._write_snapshot(entry, df)
        elif df.isStreaming:
            self._write_append(entry, {"": df})
        else:
            self._write_materialized(entry, df)

    def _write_snapshot(self, entry: Mapping, stream: DataFrame) -> None:
        name = entry["target_table_name"]
        if q.RuleSet.from_spec(entry):
            raise S.SpecError(f"table {name!r}: rules apply to rows, not to a complete aggregate result")

        def publish(result: DataFrame, version: str) -> None:
            catalog.publish(
                self.spark,
                f"{catalog.LIVE}.{name}",
                result.schema,
                version,
                comment=entry.get("comment", ""),
                properties=self._properties(entry),
            )
            self._built[name.lower()] = TableState(name, "materialized", version, result.schema)

        sink = SnapshotSink(
            self.spark, name, self.table_path(name), self.checkpoint_path(name), publish, entry.get("_finalize")
        )
        sink.run(stream)
        if name.lower() not in self._built:
            if not self.spark.catalog.tableExists(f"{catalog.LIVE}.{name}"):
                raise S.SpecError(f"table {name!r} has no result yet: its stream delivered no batch")
            self._built[name.lower()] = TableState(name, "materialized", None, self.spark.table(f"{catalog.LIVE}.{name}").schema)

    def _write_append(self, entry: Mapping, streams: dict[str, DataFrame]) -> None:
        """Run the streams one after the other, each with its own checkpoint and
        its own folder of the table (the unnamed one uses the table's)."""
        name = entry["target_table_name"]
        path = self.table_path(name)
        rules = q.RuleSet.from_spec(entry)
        schema = self._grown_schema(name, streams.values())
        quarantine_name = entry.get("quarantine_table")
        quarantine_path = self.table_path(quarantine_name) if quarantine_name else None
        if quarantine_path:
            qschema = q.quarantine(self.spark.createDataFrame([], schema), rules.drop).schema

        def publish() -> None:
            properties = self._properties(entry)
            catalog.publish(self.spark, f"{catalog.LIVE}.{name}", schema, path, comment=entry.get("comment", ""), properties=properties)

        refreshed = name.lower() in self._refreshed
        if not refreshed:
            publish()
        state = TableState(name, "append", path, schema)
        self._built[name.lower()] = state
        done = False
        try:
            for source, stream in streams.items():
                inside = f"/{source.lower()}" if source else ""
                sink = AppendSink(
                    self.spark,
                    name,
                    path + inside,
                    self.checkpoint_path(name) + inside,
                    rules,
                    self.log,
                    delivery_column=entry.get("delivery_column"),
                    quarantine_path=quarantine_path + inside if quarantine_path else None,
                )
                sink.run(stream)
                state.has_files = state.has_files or sink.batches > 0
            done = True
        finally:
            if not refreshed:
                self.spark.catalog.refreshTable(f"{catalog.LIVE}.{name}")
            elif done:
                if not state.has_files:
                    self._prepare_folder(path, schema)
                publish()
            if quarantine_path and (done or not refreshed):
                catalog.publish(
                    self.spark,
                    f"{catalog.LIVE}.{quarantine_name}",
                    qschema,
                    quarantine_path,
                    comment=f"rows of {name} rejected by drop rules",
                    properties={"quality": "quarantine"},
                )
                self._built[quarantine_name.lower()] = TableState(quarantine_name, "append", quarantine_path, qschema)

    def _write_history(self, entry: Mapping, stream: DataFrame) -> None:
        name = entry["target_table_name"]
        path = self.table_path(name)
        keys = list(entry.get("keys") or ["id"])
        sequence = entry.get("sequence_by") or "ingesttime"
        sink = HistorySink(
            self.spark,
            name,
            path,
            self.checkpoint_path(name),
            q.RuleSet.from_spec(entry),
            self.log,
            keys=keys,
            sequence=sequence,
            buckets=int(entry.get("buckets") or self.history_buckets),
            slices=self.history_slices,
            tracked=entry.get("tracked_columns") or (),
            delete_when=entry.get("delete_when"),
            truncate_when=entry.get("truncate_when"),
            scd_type=int(entry.get("stored_as_scd_type") or 2),
            ignore_null_updates=bool(entry.get("ignore_null_updates")),
        )
        hist.check_input(stream.columns, keys, sequence)
        schema = sink.history_schema(stream.schema)

        def publish() -> None:
            properties = self._properties(entry)
            catalog.publish(
                self.spark, f"{catalog.LIVE}.{name}", schema, sink.history_path, comment=entry.get("comment", ""), properties=properties
            )

        self._built[name.lower()] = TableState(name, "history", path, schema)
        if name.lower() in self._refreshed:
            sink.run(stream)
            publish()
            return
        publish()
        try:
            sink.run(stream)
        finally:
            self.spark.catalog.refreshTable(f"{catalog.LIVE}.{name}")

    def _write_materialized(self, entry: Mapping, df: DataFrame) -> None:
        name = entry["target_table_name"]
        rules = q.RuleSet.from_spec(entry)
        version = f"{self.table_path(name)}/v-{self.report.run_id}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"rules_{uuid.uuid4().hex}") if rules else None
        out = q.enforce(df, name, rules, observation)
        out.write.mode("errorifexists").option("compression", COMPRESSION).parquet(version)
        if observation is not None:
            self.log.append_rows(q.observed_metrics(name, rules, observation.get))
        catalog.publish(
            self.spark,
            f"{catalog.LIVE}.{name}",
            out.schema,
            version,
            comment=entry.get("comment", ""),
            properties=self._properties(entry),
        )
        self._built[name.lower()] = TableState(name, "materialized", version, out.schema)

    def _prepare_folder(self, path: str, schema: StructType) -> None:
        """Make sure a table folder exists (holding a hidden, empty schema
        file) so a stream can start on it before its first batch lands."""
        self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{path}/_schema")

    # results -----------------------------------------------------------

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """``(table_name, row_count)`` for the given tables (default: all
        tables built by the last run)."""
        names = list(names) if names is not None else [s.name for s in self._built.values() if s.kind != "source"]
        frames = [
            self.read(n).groupBy().count().select(F.lit(n).alias("table_name"), F.col("count").alias("row_count"))
            for n in names
        ]
        if not frames:
            return self.spark.createDataFrame([], "table_name STRING, row_count BIGINT")
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out
