import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from tablewright.functions.json_text import json_object
from tablewright.operators.current import build_current
from tablewright.operators.profile import profile
from tablewright.operators.quality import RuleSet
from tablewright.plans.specs import SpecError, normalize as normalize_spec, upsert_template
from tablewright.streaming.sinks import HistorySink
from tests.helpers import normalize, rows


# Made-up change log: partial updates, a return after a delete, a truncate, a tie
# that an emptier change wins, a NULL key
LOG = [
    (1, "insert", 1, 10, "a", 10),
    (2, "update", 1, None, "b", 20),
    (3, "delete", 2, None, None, 30),
    (4, "insert", 2, 20, "c", 25),
    (5, "update", 2, None, "d", 40),
    (6, "insert", None, 7, None, 12),
    (7, "insert", 3, 30, "e", 11),
    (8, "update", 3, None, None, 11),
    (9, "insert", 4, 40, "f", 3),
    (10, "truncate", None, None, None, 5),
    (11, "insert", 5, 50, "g", 5),
    (12, None, 4, None, None, 6),
]
LOG_SCHEMA = "change INT, op STRING, id INT, value INT, name STRING, at BIGINT"
WHEN = {"delete_when": "op = 'delete'", "truncate_when": "op = 'truncate'", "ignore_null_updates": True}
PRESENT = [(1, 10, "b", 20), (2, None, "d", 40), (None, 7, None, 12), (3, None, None, 11), (4, None, None, 6), (5, 50, "g", 5)]


def test_nulls_keep_or_clear_columns(spark):
    log = spark.createDataFrame(LOG * 2, LOG_SCHEMA)
    kept = build_current(log, sequence="at", **WHEN).select("id", "value", "name", "at")
    assert normalize(rows(kept)) == normalize(PRESENT)
    cleared = build_current(log, sequence="at", **WHEN | {"ignore_null_updates": False}).where("id = 1")
    assert rows(cleared.select("value", "name")) == [(None, "b")]
    assert build_current(log.limit(0), sequence="at", **WHEN).count() == 0


@pytest.mark.parametrize("order", [range(12), range(11, -1, -1), [8, 0, 2, 5, 6, 10, 4, 1, 3, 9, 7, 11]])
def test_current_rows_do_not_depend_on_deliveries(spark, root, order):
    sink = HistorySink(spark, "mirror", root, f"{root}/c", RuleSet(), None, sequence="at", buckets=4, scd_type=1, **WHEN)
    sink.prepare(spark.createDataFrame(LOG, LOG_SCHEMA).schema)
    for number, part in enumerate([*itertools.batched(order, 4), tuple(order)[:3]]):  # the last one is a replay
        sink.process(spark.createDataFrame([LOG[at] for at in part], LOG_SCHEMA), number)
    got = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(sink.history_path)
    assert normalize(rows(got.select("id", "value", "name", "at"))) == normalize(PRESENT)


def test_a_late_truncate_empties_the_table(spark, root):
    sink = HistorySink(spark, "mirror", root, f"{root}/c", RuleSet(), None, sequence="at", buckets=4, scd_type=1, truncate_when="op = 'truncate'")
    sink.prepare(spark.createDataFrame(LOG, LOG_SCHEMA).schema)
    sink.process(spark.createDataFrame([row for row in LOG if row[1] == "insert"], LOG_SCHEMA), 0)
    sink.process(spark.createDataFrame([(13, "truncate", None, None, None, 99)], LOG_SCHEMA), 1)
    assert spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(sink.history_path).count() == 0


def test_specs_name_a_known_kind_of_history():
    spec = {"parent_template": upsert_template, "target_table_name": "t", "source_table_name": "s"}
    assert normalize_spec(spec | {"stored_as_scd_type": "1"})["type"] == "apply_changes"
    with pytest.raises(SpecError, match="stored_as_scd_type"):
        normalize_spec(spec | {"stored_as_scd_type": 3})


# Made-up payloads with what each gives: the fields, or None if it cannot be read
PAYLOADS = {
    '{"src": "a", "lvl": 3, "ok": true, "tags": ["x", null, "y"], "other": {"src": "no"}}': ("a", 3, True, ["x", None, "y"]),
    ' \t\r\n{"src": "", "lvl": -9223372036854775808}\n': ("", -(2**63), None, None),
    '{"src": "\\u00e4\\ud83d\\ude00\\n", "SRC": "b"}': ("ä😀\n", None, None, None),
    '{"src": "\\ud83d"}': ("�", None, None, None),
    '{"lvl": ' + "9" * 5000 + ', "src": 5, "ok": "true", "tags": "x"}': (None, None, None, None),
    "{}": (None, None, None, None),
    '{"src": "a"} {"src": "b"}': None,
    '{"src": "a"': None,
    '{"src": NaN}': None,
    '{"src": "line\nbreak"}': None,
    "{'src': 'a'}": None,
    '{"lvl": 01}': None,
    '{"a": 1,}': None,
    '\u00a0{"a": 1}': None,
    '["src"]': None,
    "null": None,
    "": None,
    '{"a": ' + "[" * 100_000: None,
}


def test_json_is_read_whole_or_not_at_all(spark):
    df = spark.createDataFrame([(text,) for text in [*PAYLOADS, None]], "text STRING")
    found = df.select("text", json_object(F.col("text"), "src STRING, lvl BIGINT, ok BOOLEAN, tags ARRAY<STRING>").alias("o"))
    assert {r.text: None if r.o is None else tuple(r.o) for r in found.collect()} == PAYLOADS | {None: None}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_profile_of_odd_columns(spark, zone):
    moment = dt.datetime(2026, 3, 8, 7, 30, 0, 5, tzinfo=dt.timezone.utc)
    data = [(None, "", None, moment), (-5, "b", None, None), (10, "B ", None, moment), (10, "é", None, moment)]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r[0]: tuple(r)[1:] for r in profile(spark.createDataFrame(data, "`a.b` INT, t STRING, n STRING, m TIMESTAMP")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = "2026-03-08 07:30:00.000005"
    assert got == {"a.b": (4, 1, 2, "-5", "10"), "t": (4, 0, 4, "", "é"), "n": (4, 4, 0, None, None), "m": (4, 1, 1, at, at)}
