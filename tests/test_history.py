import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright import Pipeline
from tablewright.operators import history as hist

SCHEMA = "id INT, value INT, ingesttime BIGINT"
BATCHES = [
    [(1, 10, 100), (1, 30, 300), (2, 5, 100)],
    [(1, 20, 200), (2, 5, 200), (3, 8, 100)],
    [(1, 30, 300), (3, 7, 100), (1, 1, 50), (None, 9, 100)],
]
EXPECTED = sorted(
    [
        (1, 1, 50, 50, 100),
        (1, 10, 100, 100, 200),
        (1, 20, 200, 200, 300),
        (1, 30, 300, 300, None),
        (2, 5, 100, 100, 200),
        (2, 5, 200, 200, None),
        (3, 8, 100, 100, None),
        (None, 9, 100, 100, None),
    ],
    key=str,
)


def as_rows(df):
    return sorted((tuple(r) for r in df.select("id", "value", "ingesttime", "valid_from", "valid_to").collect()), key=str)


def deliver_and_run(spark, root, batches):
    landing = f"{root}/landing"
    p = None
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).write.mode("append").parquet(landing)
        p = Pipeline(spark, root, history_buckets=4)
        p.source("changes", lambda context: context.spark.readStream.schema(SCHEMA).parquet(landing))
        p.add({"parent_template": "upsert_template", "target_table_name": "h", "source_table_name": "changes"})
        p.run()
    return p.read("h")


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_any_delivery_order_gives_the_same_history(spark, root, order):
    assert as_rows(deliver_and_run(spark, root, [BATCHES[i] for i in order])) == EXPECTED


def test_replayed_delivery_changes_nothing(spark, root):
    assert as_rows(deliver_and_run(spark, root, [BATCHES[0], BATCHES[1], BATCHES[2], BATCHES[0] + BATCHES[1]])) == EXPECTED


@pytest.mark.parametrize("heavy_rows", [0, 2, 10**6])
def test_batch_form_matches(spark, heavy_rows):
    df = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    assert as_rows(hist.build_history(df, slices=3, heavy_rows=heavy_rows)) == EXPECTED


def test_null_sequence_raises_and_leaves_history_unchanged(spark, root):
    landing = f"{root}/landing"
    before = as_rows(deliver_and_run(spark, root, BATCHES))
    spark.createDataFrame([(4, 1, None)], SCHEMA).write.mode("append").parquet(landing)
    p = Pipeline(spark, root, history_buckets=4)
    p.source("changes", lambda context: context.spark.readStream.schema(SCHEMA).parquet(landing))
    p.add({"parent_template": "upsert_template", "target_table_name": "h", "source_table_name": "changes"})
    with pytest.raises(Exception, match="NULL"):
        p.run()
    assert as_rows(spark.table("live.h")) == before


def test_interval_columns_in_input_are_rejected(spark):
    df = spark.createDataFrame([(1, 1, 1)], "id INT, valid_from INT, ingesttime INT")
    with pytest.raises(ValueError, match="valid_from"):
        hist.build_history(df)


def test_ties_keep_the_greatest_row_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, 100, 5, None), (1, 100, 5, "b"), (1, 100, None, "z"), (1, 200, 1, "a")],
        "id INT, ingesttime INT, value INT, note STRING",
    )
    out = sorted(tuple(r) for r in hist.build_history(df).collect())
    assert out == [(1, 100, 5, "b", 100, 200), (1, 200, 1, "a", 200, None)]


def test_heavy_and_light_keys_settle_ties_alike(spark):
    schema = "value INT, id INT, note STRING, ingesttime INT, at TIMESTAMP"
    rows = [(v, k, n, s, None) for v in (None, 3, 1) for k in (None, 1) for n in ("", None, "b") for s in (20, 10)]
    df = spark.createDataFrame([*rows, *rows[::-1], (None, 2, None, 5, None), (None, 2, None, 5, None)], schema)
    light, heavy = (sorted(map(tuple, hist.build_history(df, heavy_rows=n).collect()), key=str) for n in (10**6, 0))
    assert light == heavy
    assert len(light) == 5 and {r[:3] for r in light} == {(3, None, "b"), (3, 1, "b"), (None, 2, None)}


def naive_lead(df, keys, order):
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("nxt", F.lead(order).over(w))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.integers(0, 400)), min_size=1, max_size=60),
    st.integers(1, 9),
    st.sampled_from([0, 3, 10**6]),
)
def test_sliced_next_equals_plain_lead(spark, pairs, slices, heavy_rows):
    df = spark.createDataFrame(sorted(set(pairs), key=str), "k INT, s BIGINT")
    got = sorted(
        map(tuple, hist.with_next(df, ["k"], "s", "nxt", slices=slices, heavy_rows=heavy_rows).collect()), key=str
    )
    want = sorted(map(tuple, naive_lead(df, ["k"], "s").collect()), key=str)
    assert got == want


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 9), st.integers(0, 30)), min_size=1, max_size=25
    ),
    st.randoms(use_true_random=False),
)
def test_split_and_replay_laws(spark, changes, rnd):
    """Any split and replay of deliveries gives the batch history; every key
    has one open version and its intervals meet."""
    from tablewright.session import new_storage_root

    batches = [[] for _ in range(rnd.randint(1, 3))]
    for row in changes:
        batches[rnd.randrange(len(batches))].append(row)
    if rnd.random() < 0.5:
        batches.append(list(changes[: len(changes) // 2]))
    batches = [b for b in batches if b]
    root = new_storage_root(spark, "prop")
    got = deliver_and_run(spark, root, batches)
    want = hist.build_history(spark.createDataFrame(changes, SCHEMA))
    assert as_rows(got) == as_rows(want)
    assert hist.integrity_violations(got).count() == 0
    keys = {r[0] for r in changes}
    assert got.where("valid_to IS NULL").count() == len(keys)


def test_integrity_check_reports_broken_histories(spark):
    df = spark.createDataFrame(
        [(1, 10, 20), (1, 20, None), (2, 10, 30), (2, 20, None), (3, 10, 10), (3, 10, None), (4, 5, 6)],
        "id INT, valid_from INT, valid_to INT",
    )
    found = sorted(((r.id, r.valid_from, r.problem) for r in hist.integrity_violations(df).collect()), key=str)
    assert (2, 10, "gap_or_overlap") in found
    assert (3, 10, "duplicate_start") in found
    assert (3, 10, "bad_interval") in found
    assert (4, None, "no_open_version") in found
    assert not [f for f in found if f[0] == 1]


def test_current_state_as_of_and_summary(spark):
    df = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    h = hist.build_history(df)
    assert sorted(map(tuple, hist.current_state(h, ["id", "value"]).collect()), key=str) == sorted(
        [(1, 30), (2, 5), (3, 8), (None, 9)], key=str
    )
    assert sorted(map(tuple, hist.as_of(h, 150, ["id", "value"]).collect()), key=str) == sorted(
        [(1, 10), (2, 5), (3, 8), (None, 9)], key=str
    )
    summary = {r.id: (r.versions, r.first_from, r.current_from) for r in hist.key_summary(h).collect()}
    assert summary == {1: (4, 50, 300), 2: (2, 100, 200), 3: (1, 100, 100), None: (1, 100, 100)}


def test_random_shuffles_of_a_larger_feed(spark, root, small):
    from tablewright.sources.landed import read_landed

    feed = read_landed(spark, small, "change_feed").where("value < 50")
    want = as_rows(hist.build_history(feed))
    rnd = random.Random(7)
    parts = [rnd.randrange(3) for _ in range(10080)]
    part_of = F.element_at(F.array(*[F.lit(p) for p in parts]), (F.col("batch_id") + 1).cast("int"))
    landing = f"{root}/landing"
    for k in (2, 0, 1):
        feed.where(part_of == k).write.mode("append").parquet(landing)
        p = Pipeline(spark, root, history_buckets=8)
        p.source("changes", lambda context: context.spark.readStream.schema(feed.schema).parquet(landing))
        p.add({"parent_template": "upsert_template", "target_table_name": "h", "source_table_name": "changes"})
        p.run()
    assert as_rows(p.read("h")) == want


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 200), st.integers(-5, 5)), min_size=1, max_size=50),
    st.integers(1, 7),
    st.sampled_from([0, 3, 10**6]),
)
def test_sliced_prior_max_equals_plain_window(spark, triples, slices, heavy_rows):
    seen = {}
    for k, s, v in triples:
        seen[(k, s)] = v
    df = spark.createDataFrame([(k, s, v) for (k, s), v in seen.items()], "k INT, s BIGINT, v INT")
    got = sorted(
        map(tuple, hist.with_prior_max(df, ["k"], "s", "v", "p", slices=slices, heavy_rows=heavy_rows).collect()),
        key=str,
    )
    w = Window.partitionBy("k").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    want = sorted(map(tuple, df.withColumn("p", F.max("v").over(w)).collect()), key=str)
    assert got == want


def test_history_on_timestamp_without_time_zone(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 8, 1, 30)
    rows_ = [(1, i, base + dt.timedelta(minutes=37 * i)) for i in range(40)] + [(None, 1, base)]
    df = spark.createDataFrame(rows_, "id INT, value INT, ingesttime TIMESTAMP_NTZ")
    got = sorted(map(tuple, hist.build_history(df, slices=5, heavy_rows=0).select("id", "value", "valid_to").collect()), key=str)
    w = Window.partitionBy("id").orderBy("ingesttime")
    want = sorted(
        map(tuple, df.withColumn("valid_to", F.lead("ingesttime").over(w)).select("id", "value", "valid_to").collect()),
        key=str,
    )
    assert got == want
