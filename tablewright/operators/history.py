"""Type-2 history ("SCD2") from a change stream, and queries over it.

A history table holds one version per distinct ``(key, sequence)`` of the
accepted changes: the change's columns, ``valid_from`` (its sequence) and
``valid_to`` (the next greater sequence of the same key, NULL for the current
version).  Intervals are half-open and meet without gaps.  A NULL key is one
ordinary key.  When different changes tie on ``(key, sequence)`` the version
keeps the greatest of them by the remaining columns in schema order, NULLs
lowest, so the result never depends on arrival order, batch splits or
replays.

Most keys have few changes.  These are dealt by key once, and both the ties and
the "next sequence of the same key" are settled where they lie.

Skew: one key may carry a large share of all changes.  Ties of such heavy keys
are collapsed with a grouped ``max`` that Spark pre-aggregates on the map side,
so their repeats never cross the shuffle.  The next sequence is then computed per
``(key, slice)``, where a slice is one of a fixed number of equal ranges of the
sequence; one summary row per ``(key, slice)`` links each slice to the key's next
one.  No task ever holds a heavy key's whole history.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
DEFAULT_SLICES = 1024
# A key with more rows than this is split into slices; others keep one window.
DEFAULT_HEAVY_ROWS = 1_000_000
# At most this many heavy keys are listed; beyond it every key is sliced.
MAX_HEAVY_KEYS = 10_000

_SLICE = "_hs"
_IK = "_ik"


def check_input(columns: Sequence[str], keys: Sequence[str], sequence: str) -> None:
    """Reject inputs that lack the key or sequence or already carry the
    interval columns."""
    missing = [c for c in [*keys, sequence] if c not in columns]
    if missing:
        raise ValueError(f"history input lacks column(s) {missing}")
    clash = [c for c in (VALID_FROM, VALID_TO) if c in columns]
    if clash:
        raise ValueError(f"history input already has column(s) {clash}")


def collapse_versions(df: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """One row per distinct ``(keys, sequence)``; ties keep the greatest row by
    the remaining columns in schema order (NULLs lowest).  Column order is
    kept."""
    cols = df.columns
    others = [c for c in cols if c not in keys and c != sequence]
    if not others:
        return df.select(*cols).distinct()
    grouped = df.groupBy(*keys, sequence).agg(F.max(F.struct(*others)).alias("_row"))
    return grouped.select(
        *[F.col(c) if (c in keys or c == sequence) else F.col("_row").getField(c).alias(c) for c in cols]
    )


def _ordinal(dtype: T.DataType, column: Column) -> Column | None:
    """An integer that never decreases as ``column`` grows (it may tie), or
    None when there is none.  Slices only need that, so a timestamp without
    time zone uses its date part, which needs no session time zone."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(column)
    if isinstance(dtype, T.TimestampNTZType):
        return F.unix_date(F.to_date(column)).cast("long")
    if isinstance(dtype, T.DateType):
        return F.unix_date(column).cast("long")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return column.cast("long")
    return None


def _slice(df: DataFrame, order: str, slices: int, bounds: tuple[int, int] | None) -> Column:
    """Slice number of each row: one of ``slices`` equal ranges of the
    ordinal of ``order`` (a single slice when it has no ordinal)."""
    ordinal = _ordinal(df.schema[order].dataType, F.col(order))
    if ordinal is None:
        return F.lit(0).cast("long")
    if bounds is None:
        row = df.agg(F.min(ordinal), F.max(ordinal)).first()
        bounds = (row[0], row[1]) if row is not None and row[0] is not None else (0, 0)
    lo, hi = bounds
    width = max(1, math.ceil((hi - lo + 1) / max(1, slices)))
    return F.floor((ordinal - F.lit(lo)) / F.lit(width)).cast("long")


def _markers(df: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> list[Column]:
    """Columns that shape a marker row like a row of ``df``: the ``keys``
    as they are, ``values`` where given, NULL elsewhere."""
    cols = []
    for f in df.schema.fields:
        if f.name in values:
            cols.append(values[f.name].cast(f.dataType).alias(f.name))
        elif f.name in keys:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return cols


def heavy_keys(source: DataFrame, keys: Sequence[str], threshold: int, limit: int = MAX_HEAVY_KEYS) -> DataFrame | None:
    """Keys with more than ``threshold`` rows in ``source``, as a small
    DataFrame of key columns, or None when there are more than ``limit`` of
    them.  One grouped count with map-side partial aggregation; at most
    ``limit + 1`` keys reach the driver, so the result has a proven size
    bound and may be broadcast."""
    keys = list(keys)
    heavy = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > F.lit(threshold))
        .select(*keys)
    )
    found = heavy.limit(limit + 1).collect()
    if len(found) > limit:
        return None
    schema = T.StructType([source.schema[k] for k in keys])
    return source.sparkSession.createDataFrame(found, schema)


def _mark_heavy(df: DataFrame, keys: Sequence[str], heavy: DataFrame | None) -> DataFrame:
    """Add boolean ``_heavy``: the row's key is in ``heavy`` (every key when
    ``heavy`` is None).  A NULL key matches a NULL in ``heavy``."""
    if heavy is None:
        return df.withColumn("_heavy", F.lit(True))
    flagged = heavy.select(*[F.col(k).alias(f"_hk_{i}") for i, k in enumerate(keys)]).withColumn("_heavy", F.lit(True))
    cond = None
    for i, k in enumerate(keys):
        term = df[k].eqNullSafe(flagged[f"_hk_{i}"])
        cond = term if cond is None else cond & term
    joined = df.join(F.broadcast(flagged), cond, "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(flagged["_heavy"], F.lit(False)).alias("_heavy"))


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    *,
    slices: int = DEFAULT_SLICES,
    bounds: tuple[int, int] | None = None,
    heavy_rows: int = DEFAULT_HEAVY_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add column ``out``: the next greater value of ``order`` among rows of
    the same key (NULL for the last).  Rows must be distinct on
    ``(keys, order)``; a NULL key is one key.

    Equivalent to ``lead(order) OVER (PARTITION BY keys ORDER BY order)`` but
    skew-safe.  Keys with more than ``heavy_rows`` rows (counted in
    ``counted``, default ``df``) are split into ``slices`` equal ranges of
    ``order`` and windowed per ``(key, slice)``; one summary row per slice
    finds the first value of the key's next non-empty slice and is added back
    to its slice as a marker row sorting after the slice's own rows, so one
    ``lead`` gives every row its answer.  Other keys keep one window each.
    ``heavy_rows=0`` slices every key.
    """
    keys = list(keys)
    heavy = heavy_keys(counted if counted is not None else df, keys, heavy_rows) if heavy_rows > 0 else None
    if heavy is not None and heavy.isEmpty():
        return df.withColumn(out, F.lead(order).over(Window.partitionBy(*keys).orderBy(order)))
    base = _mark_heavy(df, keys, heavy)
    slice_of = _slice(base.where("_heavy") if heavy is not None else base, order, slices, bounds)
    base = base.withColumn(_SLICE, F.when(F.col("_heavy"), slice_of).otherwise(F.lit(0).cast("long")))
    base = base.withColumn("_marker", F.lit(False))
    starts = base.where("_heavy").groupBy(*keys, _SLICE).agg(F.min(order).alias("_start"))
    following = starts.withColumn("_next_start", F.lead("_start").over(Window.partitionBy(*keys).orderBy(_SLICE)))
    markers = following.where(F.col("_next_start").isNotNull()).select(
        *_markers(base, keys + [_SLICE], {order: F.col("_next_start"), "_marker": F.lit(True), "_heavy": F.lit(True)})
    )
    within = Window.partitionBy(*keys, _SLICE).orderBy(order)
    led = base.unionByName(markers).withColumn(out, F.lead(order).over(within))
    return led.where(~F.col("_marker")).select(*[F.col(c) for c in df.columns], F.col(out))


def build_history(
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    sequence: str = "ingesttime",
    *,
    slices: int = DEFAULT_SLICES,
    heavy_rows: int = DEFAULT_HEAVY_ROWS,
) -> DataFrame:
    """Type-2 history of ``changes``: its columns plus ``valid_from`` and
    ``valid_to``, one row per distinct ``(keys, sequence)``.

    A NULL sequence is an error; rows are otherwise taken as given (apply
    quality rules first).
    """
    keys = list(keys)
    check_input(changes.columns, keys, sequence)
    checked = changes.where(
        F.when(F.col(sequence).isNull(), F.raise_error(F.lit(f"history sequence '{sequence}' is NULL"))).otherwise(
            F.lit(True)
        )
    )
    heavy = heavy_keys(changes, keys, heavy_rows) if heavy_rows > 0 else None
    parts = []
    if heavy is not None:
        light = checked
        if not heavy.isEmpty():
            marked = _mark_heavy(checked, keys, heavy)
            light, checked = marked.where(~F.col("_heavy")).drop("_heavy"), marked.where("_heavy").drop("_heavy")
        # Ties lie side by side in this order, the greatest last: only its next
        # row has another sequence.
        others = [c for c in changes.columns if c not in keys and c != sequence]
        ordered = Window.partitionBy(*keys).orderBy(sequence, *others)
        led = light.repartition(*keys).withColumn(VALID_TO, F.lead(sequence).over(ordered))
        parts.append(led.where(F.col(VALID_TO).isNull() | (F.col(VALID_TO) > F.col(sequence))))
    if heavy is None or not heavy.isEmpty():
        versions = collapse_versions(checked, keys, sequence)
        parts.append(with_next(versions, keys, sequence, VALID_TO, slices=slices, heavy_rows=0))
    return reduce(DataFrame.unionByName, parts).select(
        *[F.col(c) for c in changes.columns],
        F.col(sequence).alias(VALID_FROM),
        F.col(VALID_TO),
    )


def build_value_history(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    *,
    slices: int = DEFAULT_SLICES,
    heavy_rows: int = DEFAULT_HEAVY_ROWS,
) -> DataFrame:
    """Type-2 history that opens a version only when a ``tracked`` column
    changes (NULL counts as a value).

    Each version carries the columns of its latest change; ``valid_from`` is
    the sequence of its first one and ``valid_to`` the start of the key's next
    version.  Ties, repeats and NULL keys are treated as in
    :func:`build_history`, and a NULL sequence is an error.
    """
    keys, columns = list(keys), changes.columns
    options = {"slices": slices, "heavy_rows": heavy_rows}
    history = build_history(changes, keys, sequence, **options)
    change = F.struct(sequence, *[c for c in columns if c not in keys and c != sequence])
    rows = history.select(*keys, F.col(VALID_FROM), change.alias("_change"))
    rows = with_prior_max(rows, keys, VALID_FROM, "_change", "_before", **options)
    same = [F.lit(True)] + [F.col("_change")[c].eqNullSafe(F.col("_before")[c]) for c in tracked if c not in keys]
    opens = F.col("_before").isNull() | ~reduce(and_, same)
    # A version is closed by the start of the next one, which knows the change
    # before it; the open version has the key's latest change.
    starts = rows.where(opens).select(*keys, F.col(VALID_FROM), "_before")
    starts = with_prior_max(starts, keys, VALID_FROM, VALID_FROM, "_opened", **options)
    closed = starts.where(F.col("_opened").isNotNull()).select(
        *keys, F.col("_before").alias("_change"), F.col("_opened").alias(VALID_FROM), F.col(VALID_FROM).alias(VALID_TO)
    )
    latest = rows.groupBy(*keys).agg(
        F.max("_change").alias("_change"), F.max(F.when(opens, F.col(VALID_FROM))).alias(VALID_FROM)
    )
    still_open = latest.withColumn(VALID_TO, F.lit(None).cast(history.schema[VALID_TO].dataType))
    return closed.unionByName(still_open).select(
        *[F.col(c) if c in keys else F.col("_change")[c].alias(c) for c in columns], VALID_FROM, VALID_TO
    )


def holds(condition: str | None) -> Column:
    """The SQL ``condition`` as a column; NULL and no condition are false."""
    return F.lit(False) if condition is None else F.coalesce(F.expr(condition), F.lit(False))


def next_mark(df: DataFrame, order: str, marks: DataFrame, out: str, *, slices: int = DEFAULT_SLICES) -> DataFrame:
    """Add column ``out``: the smallest value of ``marks`` (one column, typed like
    ``order``) that is greater than ``order``, or NULL.

    The marks are kept by slices of their range, each with the first mark of the
    slices after it, so a row meets only the marks of its own slice.
    """
    name = marks.columns[0]
    marks = marks.where(F.col(name).isNotNull()).distinct()
    ordinal = _ordinal(df.schema[order].dataType, F.col(name))
    low, high = (marks.agg(F.min(ordinal), F.max(ordinal)).first() if ordinal is not None else (0, 0))
    if low is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[order].dataType))
    bounds = (low, high)
    every = df.sparkSession.range(-1, slices + 1).select(F.col("id").alias("_mark_slice"))
    own = marks.groupBy(_slice(df.select(F.col(order).alias(name)), name, slices, bounds).alias("_mark_slice"))
    own = own.agg(F.collect_list(name).alias("_marks"))
    after = Window.orderBy("_mark_slice").rowsBetween(1, Window.unboundedFollowing)
    table = every.join(own, "_mark_slice", "left").withColumn("_after", F.min(F.array_min("_marks")).over(after))
    place = F.greatest(F.lit(-1), F.least(F.lit(slices), _slice(df, order, slices, bounds))).cast("long")
    inside = F.array_min(F.filter("_marks", lambda mark: mark > F.col(order)))
    found = df.withColumn("_mark_slice", place).join(table, "_mark_slice", "left")
    return found.select(*[F.col(c) for c in df.columns], F.coalesce(inside, "_after").alias(out))


def build_deletable_history(
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    sequence: str = "ingesttime",
    *,
    delete_when: str | None = None,
    truncate_when: str | None = None,
    slices: int = DEFAULT_SLICES,
    heavy_rows: int = DEFAULT_HEAVY_ROWS,
) -> DataFrame:
    """Type-2 history of ``changes`` some of which remove rows.

    A change for which ``delete_when`` holds closes its key's version and opens
    none; one for which ``truncate_when`` holds closes all versions that began
    before it, whatever its own key.  The key's next change opens a version
    again, which leaves a gap.  Among changes that tie on key and sequence, the
    greatest counts, delete or not (see :func:`collapse_versions`); it comes
    after a truncate of the same sequence.
    """
    truncates = holds(truncate_when)
    history = build_history(changes.where(~truncates), keys, sequence, slices=slices, heavy_rows=heavy_rows)
    history = history.where(~holds(delete_when))
    if truncate_when is None:
        return history
    marked = next_mark(history, VALID_FROM, changes.where(truncates).select(sequence), "_truncated", slices=slices)
    return marked.withColumn(VALID_TO, F.least(VALID_TO, "_truncated")).drop("_truncated")


def valid_versions(rows: DataFrame, history: DataFrame, keys: Sequence[str], at: str, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with the version of ``history`` that was valid for the row's
    ``keys`` at its time ``at``: ``columns`` maps the names of new columns to
    those of the history.

    Every row stays, once; the new columns are NULL where no version was valid
    and where a key is NULL.  A version is valid from ``valid_from`` on and before
    ``valid_to``; versions of a key must not overlap.

    Only the distinct times of each key meet its versions, in a running maximum
    that splits keys with very many of them (see :func:`with_prior_max`).
    """
    keys = list(keys)
    known = reduce(and_, [F.col(f"`{k}`").isNotNull() for k in keys])
    carried = [F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(columns.values())]
    version = F.struct(VALID_FROM, VALID_TO, *carried)
    starts = history.where(known).select(*keys, F.col(VALID_FROM).alias("_at"), version.alias("_version"))
    times = rows.where(known & F.col(at).isNotNull()).select(*keys, F.col(at).alias("_at")).distinct()
    times = times.withColumn("_version", F.lit(None).cast(starts.schema["_version"].dataType))
    points = starts.unionByName(times).groupBy(*keys, "_at").agg(F.max("_version").alias("_version"))
    points = with_prior_max(points, keys, "_at", "_version", "_before")
    points = points.select(*keys, "_at", F.coalesce("_version", "_before").alias("_version"))
    points = points.where(F.col("_version").isNotNull())
    same = [rows[k] == points[k] for k in keys] + [rows[at] == points["_at"]]
    joined = rows.join(points, reduce(and_, same), "left")
    ended = points["_version"][VALID_TO] <= rows[at]
    new = [F.when(ended, None).otherwise(points["_version"][f"c{n}"]).alias(name) for n, name in enumerate(columns)]
    return joined.select(*[rows[f"`{c}`"] for c in rows.columns], *new)


def snapshot_changes(current: DataFrame, snapshot: DataFrame, keys: Sequence[str], at: Column) -> DataFrame:
    """What a full ``snapshot`` changes against the ``current`` rows: ``op``
    (``UPSERT`` for new and changed rows, ``DELETE`` for missing ones), the
    snapshot's columns and ``at`` as column ``at``.  NULL equals NULL, in keys
    and values.  Both sides have one row per key."""
    columns = snapshot.columns
    old = current.select(F.struct(*columns).alias("_old"))
    new = snapshot.select(F.struct(*columns).alias("_new"))
    same = reduce(and_, [F.col(f"_old.{k}").eqNullSafe(F.col(f"_new.{k}")) for k in keys])
    joined = old.join(new, same, "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    row = lambda c: F.when(F.col("_new").isNull(), F.col(f"_old.{c}")).otherwise(F.col(f"_new.{c}")).alias(c)
    op = F.when(F.col("_new").isNull(), "DELETE").otherwise("UPSERT")
    return joined.select(op.alias("op"), *[row(c) for c in columns], at.alias("at"))


def current_state(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The open version of every key."""
    current = history.where(F.col(VALID_TO).isNull())
    return current if columns is None else current.select(*columns)


def as_of(history: DataFrame, instant, columns: Sequence[str] | None = None) -> DataFrame:
    """The version of every key valid at ``instant``; keys whose first version
    starts later are absent."""
    at = F.lit(instant)
    valid = history.where((F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > at)))
    return valid if columns is None else valid.select(*columns)


def key_summary(history: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per key: number of versions, first start and start of the open version."""
    return history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(VALID_FROM).alias("first_from"),
        F.max(F.when(F.col(VALID_TO).isNull(), F.col(VALID_FROM))).alias("current_from"),
    )


def integrity_violations(history: DataFrame, keys: Sequence[str] = ("id",), *, slices: int = DEFAULT_SLICES) -> DataFrame:
    """One row per violation of the history laws: ``keys``, ``valid_from`` of
    the offending version (NULL when a key lacks an open version) and
    ``problem``, one of ``no_open_version``, ``many_open_versions``,
    ``duplicate_start``, ``gap_or_overlap`` or ``bad_interval``.  A correct
    history gives no rows."""
    keys = list(keys)
    key = F.struct(*[F.col(k) for k in keys]).alias(_IK)
    h = history.select(*keys, VALID_FROM, VALID_TO).withColumn(_IK, key)
    null_from = F.lit(None).cast(history.schema[VALID_FROM].dataType)

    opens = h.groupBy(_IK).agg(F.count_if(F.col(VALID_TO).isNull()).alias("_opens"))
    no_open = opens.where(F.col("_opens") == 0).select(
        *[F.col(_IK).getField(k).alias(k) for k in keys], null_from.alias(VALID_FROM), F.lit("no_open_version").alias("problem")
    )
    many_open = (
        h.where(F.col(VALID_TO).isNull())
        .join(opens.where(F.col("_opens") > 1), _IK, "left_semi")
        .select(*keys, VALID_FROM, F.lit("many_open_versions").alias("problem"))
    )
    dup = (
        h.groupBy(_IK, VALID_FROM)
        .count()
        .where(F.col("count") > 1)
        .select(*[F.col(_IK).getField(k).alias(k) for k in keys], VALID_FROM, F.lit("duplicate_start").alias("problem"))
    )
    starts = h.select(_IK, VALID_FROM).distinct()
    nexted = with_next(starts, [_IK], VALID_FROM, "_next_from", slices=slices)
    gaps = (
        h.join(nexted, [_IK, VALID_FROM], "left")
        .where(~F.col(VALID_TO).eqNullSafe(F.col("_next_from")))
        .select(*keys, VALID_FROM, F.lit("gap_or_overlap").alias("problem"))
    )
    bad = h.where(F.col(VALID_TO) <= F.col(VALID_FROM)).select(*keys, VALID_FROM, F.lit("bad_interval").alias("problem"))
    return no_open.unionByName(many_open).unionByName(dup).unionByName(gaps).unionByName(bad)


def with_prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    *,
    slices: int = DEFAULT_SLICES,
    heavy_rows: int = DEFAULT_HEAVY_ROWS,
) -> DataFrame:
    """Add column ``out``: the greatest ``value`` among rows of the same key
    with a smaller ``order`` (NULL when there is none).  Rows must be distinct
    on ``(keys, order)``; a NULL key is one key.

    Skew-safe like :func:`with_next`: heavy keys get a running maximum per
    ``(key, slice)``, where each slice first receives a marker row holding the
    maximum of the key's earlier slices.
    """
    keys = list(keys)
    heavy = heavy_keys(df, keys, heavy_rows) if heavy_rows > 0 else None
    if heavy is not None and heavy.isEmpty():
        plain = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value).over(plain))
    base = _mark_heavy(df, keys, heavy)
    slice_of = _slice(base.where("_heavy") if heavy is not None else base, order, slices, None)
    base = base.withColumn(_SLICE, F.when(F.col("_heavy"), slice_of).otherwise(F.lit(0).cast("long")))
    base = base.withColumn("_marker", F.lit(False))
    before = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        base.where("_heavy")
        .groupBy(*keys, _SLICE)
        .agg(F.max(value).alias("_slice_max"))
        .withColumn("_prior_slices", F.max("_slice_max").over(before))
        .where(F.col("_prior_slices").isNotNull())
    )
    markers = summary.select(
        *_markers(base, keys + [_SLICE], {value: F.col("_prior_slices"), "_marker": F.lit(True), "_heavy": F.lit(True)})
    )
    earlier = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(F.col("_marker").desc(), F.col(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = base.unionByName(markers).withColumn(out, F.max(value).over(earlier))
    return running.where(~F.col("_marker")).select(*[F.col(c) for c in df.columns], F.col(out))
