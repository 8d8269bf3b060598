"""Month-to-date, month close scores, year to date and the mart upserts."""

import datetime as dt
from decimal import Decimal

from habitlake.functions import time as TM
from habitlake.operators import facts as FA
from habitlake.operators import marts as MA
from habitlake.operators import render as RE
from tests.builders import HABITS, UTC, frame, plan_text


def facts(spark, rows):
    return frame(spark, "habits_logs", [(dt.date.fromisoformat(d), Decimal(v), h, u, i) for d, v, h, u, i in rows])


def scores(spark, fact_rows, habits=HABITS, month="202602"):
    groups = MA.month_groups(facts(spark, fact_rows), frame(spark, "habits", habits), [month])
    return MA.scored_groups(groups)


def test_mean_uses_unrounded_value(spark):
    rows = [("2026-02-01", "7", 4, 1, 1), ("2026-02-02", "7", 4, 1, 2), ("2026-02-03", "8", 4, 1, 3)]
    r = MA.monthly_compliance(scores(spark, rows)).collect()[0]
    assert (r.final_value, r.compliance_ratio) == (Decimal("7.33"), Decimal("91.67"))


def test_null_zero_and_out_of_range_targets(spark):
    habits = [(1, "gym", "d", None, True), (2, "leer", "d", 0, True), (3, "ingles", "d", 1, True),
              (4, "dormir", "h", 8, True)]
    rows = [("2026-02-01", "1", 1, 1, 1), ("2026-02-01", "1", 2, 1, 2), ("2026-02-01", "10", 3, 1, 3),
            ("2026-02-01", "8", 4, 2, 4)]
    scored = scores(spark, rows, habits)
    ok = {(r.user_id, r.habit_id): r for r in MA.monthly_compliance(scored).collect()}
    bad = {(r.user_id, r.habit_id): r.reason for r in MA.compliance_rejects(scored).collect()}
    assert ok[(1, 1)].compliance_ratio is None and ok[(1, 1)].target_value is None
    assert bad == {(1, 2): "zero_target", (1, 3): "ratio_out_of_range"}
    assert ok[(2, 4)].compliance_ratio == Decimal("100.00")


def test_unknown_habit_ids_dropped_from_scores_but_summed_in_progress(spark):
    rows = [("2026-02-01", "1", 11, 1, 1), ("2026-02-02", "1", 1, 1, 2), ("2026-01-31", "1", 1, 1, 3)]
    assert {r.habit_id for r in MA.monthly_compliance(scores(spark, rows)).collect()} == {1}
    mtd = {r.habit_id: r.mtd_value for r in MA.month_to_date(facts(spark, rows), ["202602"]).collect()}
    assert mtd == {11: Decimal("1.00"), 1: Decimal("1.00")}


def report(spark, rows):
    return frame(spark, "monthly_report", [
        (m, h, Decimal("1"), Decimal("1"), None if r is None else Decimal(r), dt.datetime(2026, 3, 1, tzinfo=UTC), u)
        for m, h, r, u in rows
    ])


def ytd(spark, rows, month="202602"):
    return {r.user_id: (r.ytd_ratio, r.current_ratio)
            for r in MA.year_to_date(report(spark, rows), frame(spark, "habits", HABITS), month).collect()}


def test_year_to_date_current_ratio_rules(spark):
    got = ytd(spark, [("202601", 1, "50", 1), ("202602", 1, "-25", 1),
                      ("202602", 1, "-25", 2),
                      ("202602", 1, None, 3),
                      ("202512", 1, "10", 4), ("202603", 1, "10", 4), ("202601", 1, "30", 4)])
    assert got[1] == (Decimal("12.50"), Decimal("0.00"))
    assert got[2] == (Decimal("-25.00"), Decimal("-25.00"))
    assert got[3] == (None, None)
    assert got[4] == (Decimal("30.00"), Decimal("0.00"))


def test_bar_heights_and_labels(spark):
    rows = [(i, "gym", None if r is None else Decimal(r), Decimal("0")) for i, r in
            enumerate([None, "0", "29", "57", "150", "58", "-3"])]
    metrics = RE.chart_metrics(spark.createDataFrame(
        rows, "user_id bigint, name string, ytd_ratio decimal(5,2), current_ratio decimal(5,2)")).collect()
    got = {r.user_id: (r.year_height, r.year_label) for r in metrics}
    assert [got[i] for i in range(7)] == [(1, "0.0%"), (1, "0.0%"), (28, "29.0%"), (56, "57.0%"), (150, "150.0%"),
                                          (57, "58.0%"), (1, "-3.0%")]


def test_display_name_is_capitalised_and_escaped(spark):
    rows = [(1, "leer LIBROS", Decimal("1"), Decimal("1")), (2, "a<b", Decimal("1"), Decimal("1"))]
    metrics = RE.chart_metrics(spark.createDataFrame(
        rows, "user_id bigint, name string, ytd_ratio decimal(5,2), current_ratio decimal(5,2)")).collect()
    assert {r.user_id: r.display_name for r in metrics} == {1: "Leer libros", 2: "A&lt;b"}


def test_report_upsert_keeps_created_at_and_takes_new_target(spark):
    created = dt.datetime(2026, 3, 1, 5, tzinfo=UTC)
    stored = frame(spark, "monthly_report", [
        ("202602", 1, Decimal("2"), Decimal("12"), Decimal("16.67"), created, 1),
        ("202601", 1, Decimal("1"), Decimal("12"), Decimal("8.33"), created, 1),
    ])
    habits = [(1, "gym", "d", 10, True)]
    new = MA.monthly_compliance(scores(spark, [("2026-02-01", "1", 1, 1, 1), ("2026-02-02", "1", 1, 1, 2),
                                               ("2026-02-03", "1", 1, 2, 3)], habits))
    later = TM.instant_literal("2026-03-06T05:00:00Z")
    out = {(r.user_id, r.month_date): r for r in MA.upsert_report(stored, new, later).collect()}
    assert out[(1, "202602")].compliance_ratio == Decimal("20.00")
    assert out[(1, "202602")].target_value == Decimal("10.00")
    assert out[(1, "202602")].created_at.replace(tzinfo=None) == created.replace(tzinfo=None)
    assert out[(1, "202601")].compliance_ratio == Decimal("8.33")
    assert out[(2, "202602")].created_at.replace(tzinfo=None) == dt.datetime(2026, 3, 6, 5)


def test_progress_upsert_keeps_other_rows(spark):
    stamp = dt.datetime(2026, 2, 20, tzinfo=UTC)
    stored = frame(spark, "monthly_progress", [("202602", 1, Decimal("5"), stamp, 1), ("202602", 2, Decimal("3"), stamp, 1),
                                               ("202601", 1, Decimal("9"), stamp, 1)])
    totals = MA.month_to_date(facts(spark, [("2026-02-01", "1", 1, 1, 1)]), ["202602"])
    out = {(r.month_date, r.habit_id): r.mtd_value for r in
           MA.upsert_progress(stored, totals, TM.instant_literal("2026-03-01T09:00:00Z")).collect()}
    assert out == {("202602", 1): Decimal("1.00"), ("202602", 2): Decimal("3.00"), ("202601", 1): Decimal("9.00")}


def test_target_months(spark):
    instants = spark.createDataFrame(
        [(dt.datetime.fromisoformat(s).replace(tzinfo=UTC),) for s in
         ["2026-02-01 08:59:59", "2026-02-01 09:00:00", "2026-01-01 00:00:00", "2026-02-05 00:00:00",
          "2026-02-06 00:00:00"]], "as_of timestamp")
    got = [(r.progress_month, r.close_month) for r in MA.target_months(instants).orderBy("as_of").collect()]
    assert got == [("202512", "202512"), ("202601", "202601"), ("202602", "202601"), ("202602", "202601"),
                   ("202602", "202602")]
    assert TM.progress_month_of("2026-02-01T08:59:59Z") == "202601"
    assert TM.close_month_of("2026-02-06T00:00:00Z") == "202602"


def test_current_facts_resolves_repeats(spark):
    rows = [("2026-02-01", "1", 1, 1, None), ("2026-02-01", "0", 1, 1, 5), ("2026-02-01", "0", 1, 1, 5),
            ("2026-02-02", "1", 1, 1, None), ("2026-02-02", "0", 1, 1, None)]
    out = {str(r.date): (r.value, r.update_id) for r in FA.current_facts(facts(spark, rows)).collect()}
    assert out == {"2026-02-01": (Decimal("0.00"), 5), "2026-02-02": (Decimal("1.00"), None)}


def test_month_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "habits_logs.parquet")
    facts(spark, [("2026-02-01", "1", 1, 1, 1)]).write.parquet(path)
    df = MA.month_to_date(spark.read.parquet(path), ["202602"])
    plan = plan_text(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date,2026-02-01)" in plan
