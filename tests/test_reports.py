import datetime as dt

from tablewright.jobs import reports

from .helpers import duck_rows, rows


def test_late_changes_on_hand_built_rows(spark):
    def t(m):
        return dt.datetime(2026, 3, 2, 0, m, tzinfo=dt.timezone.utc)

    data = [
        (1, t(5), 0), (1, t(5), 0), (2, t(5), 0),
        (1, t(3), 1), (1, t(9), 1), (None, t(1), 1),
        (None, t(0), 2), (2, t(4), 2), (2, t(6), 2),
    ]
    df = spark.createDataFrame(data, "id BIGINT, ingesttime TIMESTAMP, batch_id BIGINT")
    got = {r.batch_id: (r.accepted_rows, r.mid_history_rows, r.keys_rewritten) for r in reports.late_changes(df).collect()}
    assert got == {0: (3, 0, 0), 1: (3, 1, 1), 2: (3, 2, 2)}


def test_late_change_report_matches_duckdb(spark, small):
    assert rows(reports.late_change_report(spark, small)) == duck_rows(reports.LATE_CHANGE_REPORT_SQL, small)


def test_rule_trend_counts_cover_every_row(spark, small):
    out = reports.quality_rule_trend(spark, small)
    totals = {r.rule: r.total for r in out.groupBy("rule").agg({"passed": "sum", "failed": "sum"}).selectExpr("rule", "`sum(passed)` + `sum(failed)` AS total").collect()}
    assert totals == {"valid_value_streaming": 5400, "has_id": 5400}
    assert out.where("pass_rate < 0 OR pass_rate > 1").count() == 0
