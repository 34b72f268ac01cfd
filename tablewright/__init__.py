"""tablewright: configuration-driven table jobs on Apache Spark.

Describe tables as short specs (optionally inheriting from templates) and
build them with DataFrames, Spark SQL and Structured Streaming: append-only
streaming tables, type-2 history tables that place late changes correctly,
materialized SQL tables with optional text parameters, and tables computed by
your own DataFrame functions.  Any table can carry data-quality rules that
count violations, drop bad rows or stop the update.
"""

from .operators.quality import ExpectationFailed, RuleSet
from .plans.runner import Context, Pipeline, RunReport, TableError
from .plans.specs import SpecError, append_only_template, sql_template, upsert_template

__all__ = [
    "Context",
    "ExpectationFailed",
    "Pipeline",
    "RuleSet",
    "RunReport",
    "SpecError",
    "TableError",
    "append_only_template",
    "sql_template",
    "upsert_template",
]
