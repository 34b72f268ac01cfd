import datetime as dt

import duckdb

from tablewright.jobs import monitoring

from .helpers import duck_rows, rows


def test_delivery_counts_match_brute_force(spark, small):
    got = rows(monitoring.delivery_counts_stream(spark, small))
    assert got == duck_rows(monitoring.DELIVERY_COUNTS_SQL, small)


def test_daily_distinct_ids_within_five_percent(spark, small):
    got = {r.day: (r.rows, r.distinct_ids) for r in monitoring.daily_distinct_ids_approx(spark, small).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = con.execute(
        f"SELECT CAST(ingesttime AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT id) "
        f"FROM '{small}/change_feed.parquet' GROUP BY 1"
    ).fetchall()
    assert len(exact) == len(got)
    for day, n, distinct in exact:
        assert got[day][0] == n
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_windowed_counts_sum_to_accepted_rows_in_closed_windows(spark, small):
    out = monitoring.windowed_value_counts_stream(spark, small)
    assert out.columns == ["window_start", "window_end", "rows", "value_sum"]
    assert out.where("rows <= 0").count() == 0
    total = out.agg({"rows": "sum"}).first()[0]
    accepted = duck_rows("SELECT count(*) FROM change_feed WHERE value < 50", small)[0][0]
    assert 0 < total <= accepted
