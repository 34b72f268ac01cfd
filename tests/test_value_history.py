import pytest

from tablewright import Pipeline
from tablewright.operators import history as hist
from tests.helpers import normalize, rows

SCHEMA = "id INT, value INT, note STRING, ingesttime BIGINT"
CHANGES = [
    (1, 5, "a", 10),
    (1, 5, "b", 20),
    (1, 7, "c", 30),
    (1, 5, "d", 40),
    (1, None, "e", 50),
    (1, None, "f", 60),
    (2, 1, None, 10),
    (None, 3, "g", 10),
    (None, 3, "h", 99),
]
# id, value, note and ingesttime of the latest change, valid_from, valid_to
EXPECTED = [
    (1, 5, "b", 20, 10, 30),
    (1, 7, "c", 30, 30, 40),
    (1, 5, "d", 40, 40, 50),
    (1, None, "f", 60, 50, None),
    (2, 1, None, 10, 10, None),
    (None, 3, "h", 99, 10, None),
]


@pytest.mark.parametrize("heavy_rows", [0, 10**6])
def test_only_tracked_changes_open_versions(spark, heavy_rows):
    df = spark.createDataFrame(CHANGES * 2, SCHEMA)
    got = hist.build_value_history(df, ["id"], "ingesttime", ["value"], slices=3, heavy_rows=heavy_rows)
    assert normalize(rows(got)) == normalize(EXPECTED)
    assert hist.build_value_history(df.limit(0), ["id"], "ingesttime", ["value"]).count() == 0


@pytest.mark.parametrize("step", [1, -1])
def test_late_changes_split_and_join_versions(spark, root, step):
    # each order lands a change between two that looked like neighbours before
    for part in (CHANGES[::2], CHANGES[1::2], CHANGES[:3])[::step]:
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{root}/landing")
        p = Pipeline(spark, root, history_buckets=4)
        p.source("changes", lambda context: context.spark.readStream.schema(SCHEMA).parquet(f"{root}/landing"))
        p.add({"type": "upsert", "target_table_name": "h", "source_table_name": "changes", "tracked_columns": ["value"]})
        p.run()
    assert normalize(rows(p.read("h"))) == normalize(EXPECTED)
