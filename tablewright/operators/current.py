"""The current rows of a keyed table, from a log of changes in any order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .history import check_input, collapse_versions, holds


def build_current(
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    sequence: str = "ingesttime",
    *,
    delete_when: str | None = None,
    truncate_when: str | None = None,
    ignore_null_updates: bool = False,
) -> DataFrame:
    """One row per key that is present after all ``changes``, with their columns.

    ``delete_when`` and ``truncate_when`` are conditions on changes that remove
    their key, or every key.  With ``ignore_null_updates``, a NULL leaves a
    column as it was: the column holds its latest other value since the key was
    last removed.  A NULL key is a key like any other.  Changes that tie on key
    and sequence count once, as in a history, and come after a truncate of the
    same sequence.

    A column's latest value counts if it is newer than the last removal, so each
    key needs only greatest values.  These are found before the shuffle, so a key
    with very many changes does not land in one task.
    """
    check_input(changes.columns, keys, sequence)
    removes, truncates = holds(delete_when), holds(truncate_when)
    truncated = None if truncate_when is None else changes.where(truncates).agg(F.max(sequence)).first()[0]
    counted = collapse_versions(changes.where(~truncates), keys, sequence)
    others = [c for c in changes.columns if c not in keys and c != sequence]

    def filled(name: str) -> Column:
        return F.when(~removes & (F.col(f"`{name}`").isNotNull() | F.lit(not ignore_null_updates)), F.col(sequence))

    found = counted.groupBy(*keys).agg(
        F.max(F.when(removes, F.col(sequence))).alias("_removed"),
        F.max(F.when(~removes, F.col(sequence))).alias("_changed"),
        *[F.max(filled(name)).alias(f"_at_{i}") for i, name in enumerate(others)],
        *[F.max_by(F.col(f"`{name}`"), filled(name)).alias(f"_last_{i}") for i, name in enumerate(others)],
    )

    def remains(moment: str) -> Column:
        checks = [F.col(moment).isNotNull(), F.col("_removed").isNull() | (F.col(moment) > F.col("_removed"))]
        if truncated is not None:
            checks.append(F.col(moment) >= F.lit(truncated))
        return reduce(Column.__and__, checks)

    values = {name: F.when(remains(f"_at_{i}"), F.col(f"_last_{i}")) for i, name in enumerate(others)}
    values |= {name: F.col(f"`{name}`") for name in keys} | {sequence: F.col("_changed")}
    return found.where(remains("_changed")).select(*[values[c].alias(c) for c in changes.columns])
