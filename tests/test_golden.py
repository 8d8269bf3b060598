"""A one-user scenario whose results were derived by hand from the interpretation rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from habitlake.plans import jobs as JB
from habitlake.plans.store import Warehouse
from habitlake.operators import marts as MA
from habitlake.operators import render as RE
from tests.builders import HABITS, UTC, frame, page, update

GYM_DONE, GYM_NOT = "\U0001F3CB️ gym ✅", "\U0001F3CB️ gym ❌"

UPDATES = [
    update(1, 1, "2026-01-10 15:00:00", GYM_DONE),
    update(2, 2, "2026-01-11 15:00:00", GYM_DONE),
    update(3, 3, "2026-01-11 16:00:00", GYM_NOT),
    update(4, 4, "2026-01-12 15:00:00", "dormir 7.5"),
    update(5, 5, "2026-01-13 15:00:00", "dormir 8"),
    update(6, 6, "2026-01-13 16:00:00", "dormir 1000"),
    update(7, 7, "2026-01-14 15:00:00", "dormir 7,5"),
    update(8, 8, "2026-02-01 02:59:59", "\U0001F4DA leer ✅"),
    update(9, 9, "2026-02-01 03:00:00", GYM_DONE),
    update(10, 10, "2026-02-02 15:00:00", "leer y gym ✅"),
    update(11, 11, "2026-02-03 15:00:00", "Gym ✅"),
    update(12, 12, "2026-02-03 16:00:00", "\U0001F5E3️ ingles ✅"),
    update(13, 13, "2026-02-04 15:00:00", "inglés ✅"),
    update(14, 14, "2026-02-04 16:00:00", "dormir 7"),
    update(15, 15, "2026-02-05 15:00:00", "dormir 7.9"),
    update(16, 16, "2026-02-06 15:00:00", "dormir 8"),
    update(17, 17, "2026-02-07 15:00:00", "dormir nan"),
    update(18, 18, "2026-02-07 16:00:00", None),
    update(19, 16, "2026-02-06 15:00:00", "dormir 5", kind="edited_message"),
    update(20, 1, "2026-01-10 15:00:00", GYM_NOT),
]

AS_OF = "2026-03-01T05:00:00Z"


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    wh = Warehouse(spark, root)
    wh.overwrite("habits", frame(spark, "habits", HABITS))
    wh.overwrite("recipients", frame(spark, "recipients", [(1, "  Someone@Example.test ")]))
    pages = frame(spark, "feed_pages", [page(1, dt.datetime(2026, 2, 8, tzinfo=UTC), UPDATES)])
    landed = JB.land_feed(wh, pages, None, "run-1", "2026-02-08T02:00:00Z")
    facts = JB.load_run_facts(wh, "run-1")
    JB.restate_months(wh, ["202601", "202602"], AS_OF)
    return wh, landed, facts


def test_landing_counts_and_cursor(loaded):
    wh, landed, _ = loaded
    assert landed.count() == 18
    assert wh.read("raw_events").count() == 18
    assert wh.load_cursor() == 21
    kept = wh.read("raw_events").where(F.col("message_id") == "1").select("update_id").collect()
    assert [r.update_id for r in kept] == [1]


def test_facts(loaded):
    _, _, facts = loaded
    got = {(str(r.date), r.habit_id): r.value for r in facts.collect()}
    expected = {
        ("2026-01-10", 1): 1, ("2026-01-11", 1): 0, ("2026-01-12", 4): 7, ("2026-01-13", 4): 8,
        ("2026-01-14", 4): 0, ("2026-01-31", 2): 1, ("2026-02-01", 1): 1, ("2026-02-02", 1): 1,
        ("2026-02-03", 3): 1, ("2026-02-04", 4): 7, ("2026-02-05", 4): 7, ("2026-02-06", 4): 8,
    }
    assert {k: int(v) for k, v in got.items()} == expected


def test_marts(loaded):
    wh, _, _ = loaded
    progress = {(r.month_date, r.habit_id): r.mtd_value for r in wh.read("monthly_progress").collect()}
    report = {(r.month_date, r.habit_id): (r.final_value, r.compliance_ratio) for r in wh.read("monthly_report").collect()}
    expected = {
        ("202601", 1): ("1.00", "1.00", "8.33"),
        ("202601", 2): ("1.00", "1.00", "5.00"),
        ("202601", 4): ("15.00", "5.00", "62.50"),
        ("202602", 1): ("2.00", "2.00", "16.67"),
        ("202602", 3): ("1.00", "1.00", "12.50"),
        ("202602", 4): ("22.00", "7.33", "91.67"),
    }
    assert set(progress) == set(expected) == set(report)
    for key, (mtd, final, ratio) in expected.items():
        assert progress[key] == Decimal(mtd)
        assert report[key] == (Decimal(final), Decimal(ratio))


def test_year_to_date_report(loaded):
    wh, _, _ = loaded
    ytd = MA.year_to_date(wh.read("monthly_report"), wh.read("habits"), "202602")
    metrics = {r.name: r for r in RE.chart_metrics(ytd).collect()}
    expected = {
        "dormir": ("77.09%", "91.67%", 77, 91),
        "gym": ("12.5%", "16.67%", 12, 16),
        "ingles": ("12.5%", "12.5%", 12, 12),
        "leer": ("5.0%", "0.0%", 5, 1),
    }
    assert {n: (m.year_label, m.month_label, m.year_height, m.month_height) for n, m in metrics.items()} == expected
    outbox = JB.monthly_mailing(wh, AS_OF).collect()
    assert len(outbox) == 1
    mail = outbox[0]
    assert mail.sender == mail.recipient == "Someone@Example.test"
    html = mail.html
    positions = [html.index(f">{name}<") for name in ("Dormir", "Gym", "Ingles", "Leer")]
    assert positions == sorted(positions)
