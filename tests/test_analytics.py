"""Approximate aggregates against exact ones, global numbering against a sort, and small analytics cases."""

import datetime as dt
import json
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from habitlake.operators import analytics as AN
from habitlake.operators import facts as FA
from habitlake.operators import ingest as IG
from habitlake.operators import interpret as IN
from habitlake.operators import checks as CK
from habitlake.operators.ranking import global_row_number
from habitlake.functions import time as TM
from habitlake.sources import feed as FD
from habitlake.sources.tables import Tables
from tests.builders import HABITS, UTC, frame, page, update


def test_global_row_number_is_a_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).repartition(7)
    ranked = {r.k: r.row_number for r in global_row_number(df, "k", partitions=5).collect()}
    assert [ranked[k] for k in sorted(ranked)] == list(range(1, len(ranked) + 1))


def test_drain_polls_by_brute_force(spark):
    ids = [3, 9, 10, 11, 40, 41, 42, 100, 101, 250]
    updates = spark.createDataFrame([(i,) for i in ids], "update_id bigint")
    polls = [tuple(r) for r in IG.drain_polls(updates, 3).orderBy("poll").collect()]
    expected, cursor, poll = [], None, 0
    while True:
        taken = sorted(i for i in ids if cursor is None or i >= cursor)[:3]
        if not taken:
            break
        poll += 1
        cursor = max(taken) + 1
        expected.append((poll, min(taken), max(taken), len(taken), cursor))
    assert polls == expected


def test_approximate_users_and_quantiles_within_bounds(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    rows = IN.message_fields(t.raw_events).withColumn("month_date", TM.month_key(TM.local_date(F.col("sent_at"))))
    approx = {r.month_date: r.active_users for r in AN.approx_active_users(rows).collect()}
    exact = {r.month_date: r.n for r in rows.where("has_text").groupBy("month_date")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    facts = FA.current_facts(t.habits_logs)
    q = {r.month_date: r for r in AN.approx_quantiles(facts, t.habits, "dormir").collect()}
    values = {}
    for r in facts.join(t.habits.where("name = 'dormir'").select("habit_id"), "habit_id").collect():
        values.setdefault(r.date.strftime("%Y%m"), []).append(r.value)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[month].n == n
        for p, got in ((0.5, q[month].p50), (0.9, q[month].p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(pos - target) <= 0.01 * n + 1e-9 for pos in positions)


def test_ignored_edits_compare_readings(spark):
    # Made-up feed with edits of landed messages.
    edits = [
        update(10, 1, "2026-03-01 15:00:00", "dormir 6", kind="edited_message"),
        update(11, 2, "2026-03-01 15:00:00", "gym ✅", kind="edited_message"),
        update(12, 3, "2026-03-01 15:00:00", "gym", kind="edited_message"),
    ]
    pages = frame(spark, "feed_pages", [page(1, dt.datetime(2026, 3, 2, tzinfo=UTC), edits)])
    updates = FD.unnest_updates(FD.parse_pages(pages))
    text_rows = spark.createDataFrame([(1, "1", 5, "dormir 8"), (1, "1", 4, "dormir 7"), (1, "2", 6, "gym ✅"),
                                       (1, "3", 7, "gym ✅")],
                                      "user_id bigint, message_id string, update_id bigint, text string")
    out = {r.update_id: tuple(r)[3:] for r in AN.ignored_edits(updates, text_rows).collect()}
    assert out == {10: ("dormir", 7, "dormir", 6), 12: ("gym", 1, "gym", 0)}


def test_stale_months_and_late_arrivals(spark):
    closed = dt.datetime(2026, 3, 1, 5, tzinfo=UTC)
    report = frame(spark, "monthly_report", [("202602", 1, Decimal(1), Decimal(1), Decimal(1), closed, 1),
                                             ("202602", 2, Decimal(1), Decimal(1), Decimal(1),
                                              closed + dt.timedelta(days=3), 1)])
    candidates = spark.createDataFrame([
        (1, dt.date(2026, 2, 28), dt.datetime(2026, 3, 2, 2, tzinfo=UTC)),
        (1, dt.date(2026, 2, 27), dt.datetime(2026, 2, 28, 2, tzinfo=UTC)),
        (1, dt.date(2026, 3, 1), dt.datetime(2026, 3, 2, 2, tzinfo=UTC)),
    ], "user_id bigint, date date, received_at timestamp")
    out = CK.stale_months(candidates, report).collect()
    assert [(r.user_id, r.month_date, r.late_facts) for r in out] == [(1, "202602", 1)]


def test_forecast_learns_completion_from_closed_months(spark):
    habits = frame(spark, "habits", HABITS)
    rows, reports = [], []
    for month, days in (("202601", 31), ("202602", 28)):
        y, m = int(month[:4]), int(month[4:])
        for d in range(1, days + 1):
            rows.append((dt.date(y, m, d), Decimal(1), 1, 1, d))
        reports.append((month, 1, Decimal(days), Decimal(12), Decimal(0), dt.datetime(2026, m, 28, tzinfo=UTC), 1))
    for d in range(1, 11):
        rows.append((dt.date(2026, 3, d), Decimal(1), 1, 1, 100 + d))
    out = AN.month_end_forecast(frame(spark, "habits_logs", rows), habits, frame(spark, "monthly_report", reports),
                                "202603", 10).collect()
    assert len(out) == 1
    r = out[0]
    assert r.method == "history" and r.mtd_value == Decimal("10.00")
    assert abs(float(r.projected_value) - 10 * (31 + 28) / 20) < 0.01
    assert json.dumps(r.asDict(), default=str)


def test_forecast_beats_pace_on_a_held_out_month(spark, data_root):
    from habitlake.operators import marts as MA

    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    facts = FA.current_facts(t.habits_logs)
    month, day = "202602", 14
    scored = MA.final_values(MA.month_groups(facts, t.habits, [month]))
    truth = scored.select("user_id", "habit_id", F.col("final_value").alias("truth"))
    history = t.monthly_report.where(F.col("month_date") < month)
    forecast = AN.month_end_forecast(facts, t.habits, history, month, day)
    joined = forecast.join(truth, ["user_id", "habit_id"]).join(t.habits.select("habit_id", "name"), "habit_id")
    pace = F.when(F.col("name") == "dormir", F.col("mtd_value") / F.col("logged_days")).otherwise(
        F.col("mtd_value") * 28 / day)
    errors = joined.select(F.avg(F.abs(F.col("projected_value") - F.col("truth"))).alias("model"),
                           F.avg(F.abs(pace - F.col("truth"))).alias("pace"), F.count("*").alias("n")).collect()[0]
    assert errors.n > 50
    assert errors.model < errors.pace


def test_target_suggestions_match_an_exact_median(spark, data_root):
    from habitlake.operators import marts as MA

    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    facts = FA.current_facts(t.habits_logs)
    got = {r.habit_id: r for r in AN.target_suggestions(facts, t.habits, "202603", 3).collect()}
    finals = MA.final_values(MA.month_groups(facts, t.habits, ["202512", "202601", "202602"])).collect()
    by_habit = {}
    for r in finals:
        by_habit.setdefault(r.habit_id, []).append(r.final_value)
    assert set(got) == set(by_habit)
    for habit_id, values in by_habit.items():
        values.sort()
        n = len(values)
        assert got[habit_id].user_months == n
        positions = [i + 1 for i, v in enumerate(values) if v == got[habit_id].median_final]
        assert any(abs(p - math.ceil(0.5 * n)) <= 0.01 * n + 1e-9 for p in positions)
