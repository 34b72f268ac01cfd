import itertools

import pytest
from pyspark.sql import functions as F
from tablewright.operators import history as hist
from tablewright.operators.quality import RuleSet
from tablewright.streaming.sinks import HistorySink
from tests.helpers import normalize, rows

SCHEMA = "change INT, op STRING, id INT, ingesttime BIGINT"
# Made-up change log: deletes, a return, a late change after a delete, a NULL key,
# a tie that a delete wins, two truncates
CHANGES = [
    (1, "insert", 1, 10),
    (2, "delete", 1, 20),
    (3, None, 1, 40),
    (4, "update", 1, 15),
    (5, "insert", 2, 12),
    (6, "truncate", None, 30),
    (7, "insert", None, 5),
    (8, "insert", 3, 30),
    (9, "insert", 4, 7),
    (10, "delete", 4, 7),
    (11, "truncate", 3, 90),
    (12, "insert", 5, 95),
]
EXPECTED = [
    (1, "insert", 1, 10, 10, 15),
    (4, "update", 1, 15, 15, 20),
    (3, None, 1, 40, 40, 90),
    (5, "insert", 2, 12, 12, 30),
    (7, "insert", None, 5, 5, 30),
    (8, "insert", 3, 30, 30, 90),
    (12, "insert", 5, 95, 95, None),
]
WHEN = {"delete_when": "op = 'delete'", "truncate_when": "op = 'truncate'"}


@pytest.mark.parametrize("heavy_rows, slices", [(0, 3), (10**6, 1024)])
def test_removals_close_versions(spark, heavy_rows, slices):
    df = spark.createDataFrame(CHANGES * 2, SCHEMA)
    got = hist.build_deletable_history(df, **WHEN, heavy_rows=heavy_rows, slices=slices)
    assert normalize(rows(got)) == normalize(EXPECTED)
    assert hist.build_deletable_history(df.limit(0), **WHEN).count() == 0


@pytest.mark.parametrize("order", [list(range(12)), list(range(11, -1, -1)), [8, 0, 2, 5, 6, 10, 4, 1, 3, 9, 7, 11]])
def test_any_order_of_deliveries_gives_the_same_table(spark, root, order):
    sink = HistorySink(spark, "log", root, f"{root}/c", RuleSet(), None, buckets=4, **WHEN)
    df = spark.createDataFrame(CHANGES, SCHEMA)
    sink.prepare(df.schema)
    for number, part in enumerate(itertools.batched(order, 4)):
        delivery = spark.createDataFrame([CHANGES[at] for at in part], SCHEMA)
        sink.process(delivery, number)
    sink.process(delivery, number)  # a replay
    got = spark.read.schema(sink.history_schema(df.schema)).option("recursiveFileLookup", "true").parquet(sink.history_path)
    assert normalize(rows(got)) == normalize(EXPECTED)


def test_next_mark_finds_the_first_greater_one(spark):
    values = spark.createDataFrame([(n,) for n in range(-3, 40)], "at BIGINT")
    marks = [0, 1, 7, 7, 8, 30, None]
    for slices in (1, 3, 1000):
        got = hist.next_mark(values, "at", spark.createDataFrame([(m,) for m in marks], "m BIGINT"), "next", slices=slices)
        assert rows(got) == rows(
            spark.createDataFrame([(n, min((m for m in marks if m is not None and m > n), default=None)) for n in range(-3, 40)], "a BIGINT, b BIGINT")
        )


def instants(df):
    """``df`` with its times in microseconds, as the other side is compared."""
    return df.select(*[F.unix_micros(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes])


def test_no_version_is_valid_in_a_gap(spark):
    history = spark.createDataFrame([(1, "a", 10, 20), (1, "b", 30, None), (None, "c", 0, None)], "id INT, v STRING, valid_from INT, valid_to INT")
    events = spark.createDataFrame([(1, t) for t in (5, 10, 19, 20, 25, 30, 99, 99)] + [(None, 10), (1, None), (2, 10)], "id INT, t INT")
    got = hist.valid_versions(events, history, ["id"], "t", {"v": "v"})
    want = [(1, 5, None), (1, 10, "a"), (1, 19, "a"), (1, 20, None), (1, 25, None), (1, 30, "b"), (1, 99, "b"), (1, 99, "b")]
    assert normalize(rows(got)) == normalize(want + [(None, 10, None), (1, None, None), (2, 10, None)])


def test_a_snapshot_differs_from_current_rows_by_its_changes(spark):
    now = spark.createDataFrame([(1, 5), (2, None), (3, 7), (None, 1)], "id INT, value INT")
    new = spark.createDataFrame([(1, 5), (2, 4), (None, 1), (9, None)], "id INT, value INT")
    got = hist.snapshot_changes(now, new, ["id"], F.lit(3))
    assert normalize(rows(got)) == normalize([("UPSERT", 2, 4, 3), ("DELETE", 3, 7, 3), ("UPSERT", 9, None, 3)])
