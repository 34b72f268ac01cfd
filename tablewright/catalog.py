"""Catalog entries for stored tables.

Every table the library writes is a Parquet folder registered in the session
catalog under an explicit location, so SQL can name it (``live.x``) and a new
session can re-register it from storage.  Tables are read with recursive file
lookup: an append table is a folder of per-batch subfolders and a history table
a folder of per-bucket subfolders, and readers see the union of their files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from .sources.landed import file_or_folder

LIVE = "live"

# Marks the entries that this library made; no other is ever replaced or dropped.
OWN_MARK = "tablewright.owned"

# Locations this process published, by lower-case qualified name.
_published: dict[str, str] = {}


def split_name(name: str) -> tuple[str | None, str]:
    """Split ``db.table`` into its parts; a bare name has no database."""
    parts = name.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def is_live(database: str | None) -> bool:
    """True for the pipeline's own namespace, in any letter case."""
    return database is not None and database.lower() == LIVE


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")


def publish(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    *,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    recursive: bool = True,
) -> None:
    """Point catalog entry ``name`` at ``location``.

    An existing entry with the same schema is repointed with ``SET LOCATION``,
    which readers see as one switch from the old data to the new; otherwise
    the entry is re-created.  Comment and properties are stored on the entry.
    A table of that name that something else made is refused, not replaced.
    """
    database, _ = split_name(name)
    if database:
        ensure_database(spark, database)
    ident = _ident(name)
    same = False
    if spark.catalog.tableExists(name):
        if name.lower() not in _published and not is_own(spark, name):
            raise ValueError(f"table {name} exists and was not made by this library")
        current = spark.table(name).schema
        same = [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in schema]
    if same:
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {_quote(location)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {ident}")
        options = "OPTIONS (recursiveFileLookup 'true') " if recursive else ""
        spark.sql(
            f"CREATE TABLE {ident} ({schema.toDDL()}) USING parquet {options}"
            f"LOCATION {_quote(location)} TBLPROPERTIES ({_quote(OWN_MARK)} = 'true')"
        )
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {ident} IS {_quote(comment)}")
    if properties:
        props = ", ".join(f"{_quote(k)} = {_quote(str(v))}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {ident} SET TBLPROPERTIES ({props})")
    spark.catalog.refreshTable(name)
    _published[name.lower()] = location


def register_landed(spark: SparkSession, name: str, directory: str, file_name: str) -> None:
    """Register the landed Parquet in ``directory`` whose name matches
    ``file_name``, files or folders of files, as an outside catalog table,
    readable as a batch or as a stream.

    A table of that name that something else made is used as it is."""
    database, _ = split_name(name)
    if database:
        ensure_database(spark, database)
    ident = _ident(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "VIEW" or not is_own(spark, name):
            return
        spark.sql(f"DROP TABLE {ident}")
    location = file_or_folder(f"{directory.rstrip('/')}/{file_name}")
    spark.sql(
        f"CREATE TABLE {ident} USING parquet LOCATION {_quote(location)} "
        f"TBLPROPERTIES ({_quote(OWN_MARK)} = 'true')"
    )


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The stored comment of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").collect()
    for row in rows:
        if row[0] == "Comment":
            return row[1]
    return None


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The stored properties of a catalog table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").collect()
    return {r[0]: r[1] for r in rows}


def is_own(spark: SparkSession, name: str) -> bool:
    """True for a catalog table that this library made."""
    return table_properties(spark, name).get(OWN_MARK) == "true"


def _plain(location: str) -> str:
    for prefix in ("file://", "file:"):
        if location.startswith(prefix):
            location = location[len(prefix):]
    return "/" + location.lstrip("/") if location.startswith("/") else location


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table (None for a view)."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(name)}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def drop_entries(spark: SparkSession, database: str, keep: set[str], root: str) -> None:
    """Drop this library's catalog entries of ``database`` unless they are
    named in ``keep`` and stored under ``root``.

    Tables and views that something else made are left alone.  Entries point at external locations, so their data stays; this only stops
    a stale name of another job from resolving, while a table of this job
    stays readable until it is rebuilt.  Locations this process published are
    remembered, so only entries of unknown origin need a catalog lookup.
    """
    if not spark.catalog.databaseExists(database):
        return
    base = _plain(root).rstrip("/") + "/"
    for row in spark.sql(f"SHOW TABLES IN {_ident(database)}").collect():
        if row.isTemporary:
            continue
        name = row.tableName
        full = f"{database}.{name}".lower()
        if name.lower() in keep:
            location = _published.get(full)
            if location is None:
                location = table_location(spark, full)
            if location is not None and _plain(location).startswith(base):
                continue
        if full not in _published and (spark.catalog.getTable(full).tableType == "VIEW" or not is_own(spark, full)):
            continue
        spark.sql(f"DROP TABLE IF EXISTS {_ident(database)}.`{name}`")
        _published.pop(full, None)
