"""A message landed after its month was closed: the fact exists, the month is flagged, a restatement scores it."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from habitlake.operators import checks as CK
from habitlake.operators import interpret as IN
from habitlake.plans import jobs as JB
from habitlake.plans.store import Warehouse
from tests.builders import HABITS, UTC, frame, page, update

READ_DONE = "\U0001F4DA leer ✅"


def test_late_message_needs_restating(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite("habits", frame(spark, "habits", HABITS))
    early = [update(1, 1, "2026-01-10 15:00:00", "gym ✅"), update(2, 2, "2026-01-20 15:00:00", READ_DONE)]
    late = [update(3, 3, "2026-02-01 02:59:59", READ_DONE)]  # 2026-01-31 locally
    JB.land_feed(wh, frame(spark, "feed_pages", [page(1, dt.datetime(2026, 1, 31, tzinfo=UTC), early)]),
                 None, "run-1", "2026-01-31T02:00:00Z")
    JB.load_run_facts(wh, "run-1")
    JB.month_close(wh, "2026-02-05T05:00:00Z")
    report = {(r.month_date, r.habit_id): r.final_value for r in wh.read("monthly_report").collect()}
    assert report == {("202601", 1): Decimal("1.00"), ("202601", 2): Decimal("1.00")}

    JB.land_feed(wh, frame(spark, "feed_pages", [page(2, dt.datetime(2026, 2, 6, tzinfo=UTC), late)]),
                 wh.load_cursor(), "run-2", "2026-02-06T02:00:00Z")
    JB.load_run_facts(wh, "run-2")
    facts = {(str(r.date), r.habit_id) for r in wh.read("habits_logs").collect()}
    assert ("2026-01-31", 2) in facts
    assert {(r.month_date, r.habit_id): r.final_value for r in wh.read("monthly_report").collect()} == report

    rows = IN.interpret_raw(wh.read("raw_events"), wh.read("habits"))
    candidates = rows.where(F.col("status") == "candidate").select(
        "user_id", F.col("local_date").alias("date"), "received_at")
    stale = [(r.month_date, r.late_facts) for r in CK.stale_months(candidates, wh.read("monthly_report")).collect()]
    assert stale == [("202601", 1)]

    JB.restate_months(wh, ["202601"], "2026-02-07T05:00:00Z")
    restated = {(r.month_date, r.habit_id): (r.final_value, r.created_at) for r in wh.read("monthly_report").collect()}
    assert restated[("202601", 2)][0] == Decimal("2.00")
    assert restated[("202601", 2)][1].replace(tzinfo=None) == dt.datetime(2026, 2, 5, 5)
