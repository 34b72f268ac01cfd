"""Table specs and templates.

A spec is a plain dict (so it can come straight from ``json.load``) with a
``type``, a ``target_table_name`` and per-type fields.  A spec may name a
``parent_template`` (a dict, or the name of a stock template) whose fields it
inherits; the child's fields win and the merge is shallow, so a child's rule
dict replaces the template's whole rule dict.  Templates may themselves have a
parent.  Neither the spec nor the template is modified.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

APPEND = "append_only"
HISTORY = "apply_changes"
SQL = "sql_table"
CUSTOM = "CUSTOM"

TYPE_ALIASES = {
    "append_only": APPEND,
    "append": APPEND,
    "apply_changes": HISTORY,
    "upsert": HISTORY,
    "scd2": HISTORY,
    "sql_table": SQL,
    "sql": SQL,
    "custom": CUSTOM,
}

# Stock templates: defaults of the three built-in table kinds.
append_only_template = {
    "type": "append_only",
    "target_schema": "LIVE",
    "source_schema": "LIVE",
    "expect_all_criteria": {},
    "expect_all_or_drop": {},
    "expect_all_or_fail": {},
}

upsert_template = {
    "type": "apply_changes",
    "target_schema": "LIVE",
    "source_schema": "LIVE",
    "expect_all_criteria": {},
    "expect_all_or_drop": {},
    "expect_all_or_fail": {},
}

sql_template = {
    "type": "sql_table",
    "sql_query": "",
    "args": {},
    "target_schema": "LIVE",
    "source_schema": "LIVE",
    "expect_all_criteria": {},
    "expect_all_or_drop": {},
    "expect_all_or_fail": {},
}

TEMPLATES = {
    "append_only": append_only_template,
    "append_only_template": append_only_template,
    "upsert": upsert_template,
    "upsert_template": upsert_template,
    "apply_changes": upsert_template,
    "sql_table": sql_template,
    "sql_template": sql_template,
}


class SpecError(ValueError):
    """A table spec is malformed or refers to something unknown."""


def _template(ref, templates: Mapping[str, Mapping]) -> Mapping:
    if isinstance(ref, Mapping):
        return ref
    if isinstance(ref, str) and ref in templates:
        return templates[ref]
    raise SpecError(f"unknown parent_template {ref!r}")


def resolve(spec: Mapping, templates: Mapping[str, Mapping] | None = None) -> dict:
    """Return a new, flat spec with inherited fields filled in.

    Follows the parent chain; at each level the child's fields win.  Nested
    values are copied, so changing the result never changes a template.
    """
    templates = TEMPLATES if templates is None else {**TEMPLATES, **templates}
    chain = []
    current: Mapping | None = spec
    seen = set()
    while current is not None:
        if id(current) in seen:
            raise SpecError("parent_template chain has a cycle")
        seen.add(id(current))
        chain.append(current)
        parent = current.get("parent_template")
        current = None if parent is None else _template(parent, templates)
    merged: dict = {}
    for level in reversed(chain):
        for key, value in level.items():
            if key != "parent_template":
                merged[key] = copy.deepcopy(value)
    return merged


def normalize(spec: Mapping, templates: Mapping[str, Mapping] | None = None) -> dict:
    """Resolve templates, check required fields and canonicalise ``type``."""
    flat = resolve(spec, templates)
    name = flat.get("target_table_name")
    if not name or not isinstance(name, str):
        raise SpecError(f"spec lacks target_table_name: {spec!r}")
    kind = flat.get("type")
    if kind is None:
        raise SpecError(f"table {name!r} has no type")
    canonical = TYPE_ALIASES.get(kind, TYPE_ALIASES.get(str(kind).lower()))
    if canonical is None:
        raise SpecError(f"table {name!r} has unknown type {kind!r}")
    flat["type"] = canonical
    target_schema = flat.get("target_schema", "LIVE")
    if str(target_schema).lower() != "live":
        raise SpecError(f"table {name!r}: target_schema must be LIVE, got {target_schema!r}")
    several = canonical == APPEND and flat.get("source_table_names")
    if canonical in (APPEND, HISTORY) and not flat.get("source_table_name") and not several:
        raise SpecError(f"table {name!r} of type {canonical} needs source_table_name")
    if canonical == HISTORY and str(flat.get("stored_as_scd_type") or 2) not in ("1", "2"):
        raise SpecError(f"table {name!r}: stored_as_scd_type must be 1 or 2, got {flat['stored_as_scd_type']!r}")
    if canonical == SQL and not flat.get("sql_query"):
        raise SpecError(f"table {name!r} needs sql_query")
    if canonical == SQL and str(flat.get("source_schema", "LIVE")).lower() != "live":
        raise SpecError(
            f"table {name!r}: a SQL table names its sources in its text; source_schema must be LIVE, "
            f"got {flat['source_schema']!r}"
        )
    if canonical == CUSTOM and not flat.get("function"):
        raise SpecError(f"table {name!r} needs function")
    flat.setdefault("comment", "")
    flat.setdefault("source_schema", "LIVE")
    return flat


def append_table_spec(target_table_name: str, source_table_name: str, **options) -> dict:
    """A one-call append-table spec on the stock append template; every
    keyword option is kept in the spec."""
    spec = {
        "parent_template": append_only_template,
        "target_table_name": target_table_name,
        "source_table_name": source_table_name,
    }
    spec.update(options)
    return spec


def read_specs(spark: SparkSession, path: str) -> list[tuple[str, Mapping]]:
    """The specs in all JSON files under ``path``, each with its file's name and
    in the order of these.  A file holds one spec or a list of them."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    found = []
    for name, text in sorted(files.select("_metadata.file_path", "value").collect()):
        try:
            content = json.loads(text)
        except ValueError as error:
            raise SpecError(f"{name}: no valid JSON: {error}") from error
        for spec in content if isinstance(content, list) else [content]:
            if not isinstance(spec, Mapping):
                raise SpecError(f"{name}: a spec must be an object, got {spec!r}")
            found.append((name, spec))
    return found
