"""Data-quality rules ("expectations") on DataFrames.

A rule is a name mapped to a SQL predicate.  A row passes a rule only when the
predicate is TRUE; FALSE and NULL are both violations.  Rules come in three
modes:

* ``warn`` keeps every row and only counts violations;
* ``drop`` keeps only rows that pass every drop rule;
* ``fail`` stops the update when any row breaks the rule.

Every rule sees every input row.  The counts are taken with ``observe`` on the
same scan that feeds the write, and the filter is a single ``CASE`` whose fail
branches call ``raise_error``.  Keeping both in one plan matters: a separate
raising filter after a drop filter, or a check placed in a column that column
pruning removes, can be optimised away.  Predicates must be deterministic
because the counts and the filter evaluate them separately.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

MODES = ("warn", "drop", "fail")

_FAIL_MARK = "expectation broken"
_FAIL_PATTERN = re.compile(r"expectation broken: table '([^']*)' rule '([^']*)'")


class ExpectationFailed(RuntimeError):
    """A fail-mode rule was broken; the table's update was not committed."""

    def __init__(self, table: str, rule: str, detail: str | None = None):
        self.table = table
        self.rule = rule
        msg = f"{_FAIL_MARK}: table '{table}' rule '{rule}'"
        super().__init__(msg if detail is None else f"{msg} ({detail})")


def failure_from(error: BaseException) -> ExpectationFailed | None:
    """Recover an ``ExpectationFailed`` from a Spark error raised by a task."""
    if isinstance(error, ExpectationFailed):
        return error
    match = _FAIL_PATTERN.search(str(error))
    if match:
        return ExpectationFailed(match.group(1), match.group(2))
    return None


@dataclass(frozen=True)
class RuleSet:
    """The three rule dictionaries of one table."""

    warn: Mapping[str, str] = field(default_factory=dict)
    drop: Mapping[str, str] = field(default_factory=dict)
    fail: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_spec(cls, spec: Mapping) -> RuleSet:
        """Read the rule fields of a table spec.

        ``expect_all_criteria`` and ``expect_all`` both name warn rules.
        """
        warn = dict(spec.get("expect_all") or {})
        warn.update(spec.get("expect_all_criteria") or {})
        return cls(
            warn=warn,
            drop=dict(spec.get("expect_all_or_drop") or {}),
            fail=dict(spec.get("expect_all_or_fail") or {}),
        )

    def __bool__(self) -> bool:
        return bool(self.warn or self.drop or self.fail)

    def items(self) -> Iterator[tuple[str, str, str]]:
        """Yield ``(mode, rule, predicate)`` in mode order, then rule order."""
        for mode in MODES:
            for name, predicate in getattr(self, mode).items():
                yield mode, name, predicate


def passes(predicate: str) -> Column:
    """TRUE where the predicate holds; NULL counts as a violation."""
    return F.coalesce(F.expr(predicate).cast("boolean"), F.lit(False))


def _metric_name(index: int, outcome: str) -> str:
    return f"rule{index}_{outcome}"


def metric_columns(rules: RuleSet) -> list[Column]:
    """One passed and one failed count per rule, for ``observe``."""
    cols = []
    for i, (_, _, predicate) in enumerate(rules.items()):
        ok = passes(predicate)
        cols.append(F.count_if(ok).alias(_metric_name(i, "passed")))
        cols.append(F.count_if(~ok).alias(_metric_name(i, "failed")))
    return cols


def guard_condition(table: str, rules: RuleSet) -> Column | None:
    """The single filter that raises on a broken fail rule, else keeps rows
    passing all drop rules.  ``None`` when there is nothing to filter."""
    keep: Column = F.lit(True)
    for predicate in rules.drop.values():
        keep = keep & passes(predicate)
    if not rules.fail and not rules.drop:
        return None
    cond = None
    for name, predicate in rules.fail.items():
        message = F.lit(f"{_FAIL_MARK}: table '{table}' rule '{name}'")
        broken = ~passes(predicate)
        cond = F.when(broken, F.raise_error(message)) if cond is None else cond.when(broken, F.raise_error(message))
    if cond is None:
        return keep
    return cond.otherwise(keep)


def enforce(df: DataFrame, table: str, rules: RuleSet, observation: Observation | None = None) -> DataFrame:
    """Apply ``rules`` to ``df`` for table ``table``.

    With an ``observation``, the per-rule counts over all input rows are
    collected on the same scan; read them with :func:`observed_metrics` after
    the action.  Without rules the DataFrame is returned unchanged.
    """
    if not rules:
        return df
    if observation is not None:
        df = df.observe(observation, *metric_columns(rules))
    cond = guard_condition(table, rules)
    return df if cond is None else df.where(cond)


def observed_metrics(table: str, rules: RuleSet, values: Mapping[str, int]) -> list[dict]:
    """Turn observed counts into ``(table_name, rule, mode, passed, failed)`` rows."""
    rows = []
    for i, (mode, name, _) in enumerate(rules.items()):
        rows.append(
            {
                "table_name": table,
                "rule": name,
                "mode": mode,
                "passed": int(values.get(_metric_name(i, "passed")) or 0),
                "failed": int(values.get(_metric_name(i, "failed")) or 0),
            }
        )
    return rows


def metrics_by(df: DataFrame, table: str, rules: RuleSet, key: str) -> DataFrame:
    """Per-rule counts for every value of column ``key`` (for example the
    delivery number), as rows ``(key, table_name, rule, mode, passed, failed)``.

    A grouped aggregation with map-side partial counts, so a hot key value
    costs no more than a cold one.
    """
    aggs = []
    entries = []
    for i, (mode, name, predicate) in enumerate(rules.items()):
        ok = passes(predicate)
        aggs.append(F.count_if(ok).alias(f"p{i}"))
        aggs.append(F.count_if(~ok).alias(f"f{i}"))
        entries.append(
            F.struct(
                F.lit(name).alias("rule"),
                F.lit(mode).alias("mode"),
                F.col(f"p{i}").alias("passed"),
                F.col(f"f{i}").alias("failed"),
            )
        )
    grouped = df.groupBy(key).agg(*aggs)
    return grouped.select(
        F.col(key), F.lit(table).alias("table_name"), F.inline(F.array(*entries))
    )


def failed_rules(rules: Mapping[str, str]) -> Column:
    """Sorted names of the rules a row breaks (an empty array when none)."""
    names = [F.when(~passes(p), F.lit(n)) for n, p in rules.items()]
    if not names:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*names)))


def quarantine(df: DataFrame, drop_rules: Mapping[str, str]) -> DataFrame:
    """Rows breaking at least one drop rule, with column ``failed_rules``."""
    return df.withColumn("failed_rules", failed_rules(drop_rules)).where(F.size("failed_rules") > 0)


def kept(df: DataFrame, drop_rules: Mapping[str, str]) -> DataFrame:
    """Rows passing every drop rule."""
    keep = F.lit(True)
    for predicate in drop_rules.values():
        keep = keep & passes(predicate)
    return df.where(keep)
