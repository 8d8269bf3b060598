"""Tracing, rule previews, replies, reminders, cohorts, dropout risk and load gates. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from habitlake.operators import analytics as AN
from habitlake.operators import facts as FA
from habitlake.plans import jobs as JB
from habitlake.plans import queries as Q
from habitlake.plans.store import Warehouse
from habitlake.session import checkpoint_root, use_utc
from habitlake.sources.tables import Tables
from tests.builders import HABITS, UTC, frame, raw_row, update, write_tables

TIME = dt.datetime(2026, 2, 9, tzinfo=UTC)


def day(n, month=2, year=2026):
    return dt.date(year, month, n)


def sent(i, n, text, **k):
    return update(i, i, f"2026-02-{n:02} 15:00:00", text, **k)


def fact(date, user, habit=1, value=1):
    return (date, Decimal(value), habit, user, 1)


def facts(spark, rows):
    return frame(spark, "habits_logs", rows)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def given(spark, tmp_path):
    use_utc(spark)
    later = dt.datetime(2026, 2, 10, tzinfo=UTC)
    return write_tables(spark, str(tmp_path / "given"), {"habits": HABITS, "raw_events": [
        raw_row("b", sent(1, 1, "gym ✅"), "run 1", TIME), raw_row("a", sent(1, 1, "gym ✅"), "run 2", later),
        raw_row("c", sent(2, 2, "gym ✅"), "run 1", TIME), raw_row("d", sent(3, 2, "gym ❌"), "run 1", TIME),
        raw_row("e", sent(4, 3, "leer ✅"), "run 1", TIME), raw_row("f", sent(5, 3, "Leer ❌"), "run 1", TIME),
        raw_row("g", sent(6, 4, "dormí 7"), "run 1", TIME)],
        "habits_logs": [fact(day(1), 1), fact(day(2), 1), fact(day(5), 1)]})


def test_facts_are_traced_to_the_row_that_landed_first(spark, given):
    one, none = Decimal("1.00"), Decimal("0.00")
    assert found(Q.trace_facts(spark, given)) == sorted([
        (1, day(1), 1, one, one, "confirmed", "b", "run 1"), (1, day(2), 1, one, none, "different", "d", "run 1"),
        (1, day(3), 2, None, one, "unloaded", "e", "run 1"), (1, day(5), 1, one, None, "untraced", None, None)], key=str)


def test_preview_shows_only_changed_facts(spark, given, data_root):
    assert found(Q.preview_rules(spark, given)) == [(1, day(3), 2, Decimal("1.00"), Decimal("0.00")), (1, day(4), 4, None, Decimal("7.00"))]
    assert Q.preview_rules_for(spark, os.path.join(data_root, "sf0.001"), ["gym", "leer", "ingles", "dormir"]).count() == 0


def test_trace_covers_both_sides_of_the_shared_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = Q.trace_facts(spark, d).agg(F.count("stored_value"), F.count("replayed_value"), F.count("*")).first()
    assert (rows[0], rows[1]) == (Q.current_facts(spark, d).count(), Q.daily_facts(spark, d).count())


def test_reminders_name_due_habits_and_replace_those_of_the_day(spark, tmp_path):
    use_utc(spark)
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite("habits", frame(spark, "habits", HABITS))
    wh.overwrite("habits_logs", facts(spark, [
        fact(day(27), 1), fact(day(25), 1, 2), fact(day(28), 1, 2, 0), fact(day(26), 1, 4), fact(day(27), 2, 3), fact(day(20), 3),
        fact(day(21), 4), fact(day(1, 3), 4)]))
    for _ in range(2):
        rows = JB.reminder_outbox(wh, day(28)).collect()
        assert sorted((r.user_id, r.habit_ids, r.last_date) for r in rows) == [(1, [1, 4], day(27)), (4, [1], day(21))]
    assert all(name in {r.user_id: r.message for r in rows}[1] for name in ("gym", "dormir"))
    JB.reminder_outbox(wh, day(1, 3))
    assert wh.read("reminders").where("day = '2026-02-28'").count() == 2


def test_cohorts_show_empty_months_and_returning_users(spark):
    rows = AN.retention_cohorts(facts(spark, [fact(day(3, 11, 2025), 1), fact(day(9, 11, 2025), 1), fact(day(3, 1), 1),
                                              fact(day(4, 11, 2025), 2), fact(day(4, 1), 3)]))
    assert found(rows) == [("202511", 0, 2, 2, 1.0), ("202511", 1, 2, 0, 0.0), ("202511", 2, 2, 1, 0.5), ("202601", 0, 1, 1, 1.0)]
    assert AN.retention_cohorts(facts(spark, [])).count() == 0


def test_dropout_scores_ignore_the_future_and_beat_the_mean(spark, data_root, tmp_path):
    use_utc(spark)
    wh = Warehouse.seed(spark, os.path.join(data_root, "sf0.1"), str(tmp_path), ["habits_logs"])
    scores = {r.user_id: r for r in JB.dropout_risk(wh, day(31, 1)).collect()}
    share = sum(r.stopped for r in scores.values()) / len(scores)
    assert len(scores) > 1000 and sum((r.score - r.stopped) ** 2 for r in scores.values()) / len(scores) < share * (1 - share)
    wh.overwrite("habits_logs", wh.read("habits_logs").where("date <= '2026-01-31'"))
    again = {r.user_id: r for r in JB.dropout_risk(wh, day(31, 1), fit=False).collect()}
    assert again.keys() == scores.keys() and all(r.stopped and r.score == scores[u].score for u, r in again.items())
    refit = JB.dropout_risk(wh, day(31, 1)).collect()
    assert all(abs(r.score - scores[r.user_id].score) < 1e-6 for r in refit)


def test_broken_constraints_keep_a_month_open(spark, tmp_path):
    use_utc(spark)
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite("habits", frame(spark, "habits", HABITS))
    wh.overwrite("habits_logs", facts(spark, [fact(day(3), 1), fact(day(3), 1, 99)]))
    with pytest.raises(JB.ConstraintsBroken):
        JB.month_close(wh, None, "202602", blocking=[("habits_logs", "orphan")])
    assert wh.read("monthly_report").count() == 0
    wh.overwrite("habits_logs", wh.read("habits_logs").where("habit_id = 1"))
    assert JB.month_close(wh, "2026-03-01T05:00:00Z", "202602", blocking=[("habits_logs", "orphan")]).count() == 1


def test_loose_rows_are_stored_with_declared_types(spark, tmp_path):
    use_utc(spark)
    checkpoint_root(spark)
    wh = Warehouse(spark, str(tmp_path))
    loose = spark.createDataFrame([("3", "gym", "days", "x", None), (None, "leer", None, "20", "false")],
                                  "habit_id string, name string, unit string, monthly_target string, is_active string")
    summary = {r.column_name: (r.cast_failures, r.defaults_filled) for r in JB.conform_table(wh, "habits", loose, TIME).collect()}
    assert summary["monthly_target"] == (1, 0) and summary["is_active"] == (0, 1) and summary["habit_id"] == (0, 1)
    assert found(wh.read("habits")) == [(3, "gym", "days", None, True), (4, "leer", None, 20, False)]
