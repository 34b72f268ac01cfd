"""Join helpers usable as table functions.

``left_columns_join`` is an inner equality join that keeps only named columns
of the left side.  It is not a semi join: every matching right row yields a
row, so repeated right keys multiply left rows.  NULL keys never match.

Strategy is left to Spark: the smaller side is broadcast only when its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (Spark's own
size check); otherwise both sides are shuffled on the key and adaptive query
execution splits a skewed key's partition (``spark.sql.adaptive.skewJoin``),
so a hot key does not land in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from .registry import default_registry


def left_columns_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = ("id",),
    columns: Sequence[str] = ("id", "value"),
) -> DataFrame:
    """Inner join on ``on``; the result has the left side's ``columns``."""
    on = list(on)
    l = left.alias("l")
    r = right.select(*on).alias("r")
    cond = None
    for key in on:
        term = l[key] == r[key]
        cond = term if cond is None else cond & term
    return l.join(r, cond, "inner").select(*[l[c] for c in columns])


@default_registry.register("lookup_join")
def lookup_join(context, spec: Mapping) -> DataFrame:
    """Join the first of ``source_table_names`` (a table of the run) to the
    second (any table, typically an outside lookup) on ``id``; keep the left
    ``id`` and ``value``.  ``join_keys`` and ``columns`` in the spec override
    the defaults."""
    names = spec["source_table_names"]
    left = context.read(names[0])
    right = context.read(names[1])
    return left_columns_join(
        left,
        right,
        on=spec.get("join_keys") or ("id",),
        columns=spec.get("columns") or ("id", "value"),
    )
