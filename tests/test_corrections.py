"""Edited messages, the history of facts and repaired tables. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from habitlake.operators import facts as FA
from habitlake.operators import interpret as IN
from habitlake.plans import jobs as JB
from habitlake.plans.store import Warehouse
from habitlake.session import checkpoint_root, use_utc
from tests.builders import HABITS, UTC, frame, page, raw_row, update

AS_OF = "2026-03-01T09:00:00Z"


def at(hour):
    return dt.datetime(2026, 2, 9, hour, tzinfo=UTC)


def day(n, month=2):
    return dt.date(2026, month, n)


def sent(i, n, text, **k):
    return update(i, k.pop("message", i), f"2026-02-{n:02} 15:00:00", text, **k)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def wh(spark, tmp_path):
    use_utc(spark)
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite("habits", frame(spark, "habits", HABITS))
    return wh


def test_edits_correct_and_withdraw_facts(spark, wh):
    wh.overwrite("raw_events", frame(spark, "raw_events", [
        raw_row("a", sent(1, 1, "gym ✅"), "r", at(1)), raw_row("b", sent(2, 1, "gym ❌"), "r", at(1)),
        raw_row("c", sent(3, 2, "dormir 7"), "r", at(1)), raw_row("d", sent(4, 3, "leer ✅"), "r", at(1)),
        raw_row("e", sent(5, 4, "nada"), "r", at(1)),
        raw_row("old edit", sent(6, 2, "dormir 5", message=3, kind="edited_message"), "r", at(1), user_id=0, message_id="0")]))
    wh.overwrite("habits_logs", FA.latest_facts(IN.candidate_facts(IN.interpret_raw(wh.read("raw_events"), wh.read("habits")))).unionByName(
        frame(spark, "habits_logs", [(day(20, 1), Decimal(1), 1, 1, 1)])))
    edited = lambda i, message, n, text, **k: sent(i, n, text, message=message, kind="edited_message", **k)
    pages = frame(spark, "feed_pages", [page(1, at(2), [
        edited(11, 2, 1, "me equivoqué"),  # the message before it counts again
        edited(13, 3, 2, "dormir 8"), edited(12, 3, 2, "dormir 6"),  # the last edit counts
        edited(14, 4, 3, "hola"), edited(15, 5, 4, "ingles ✅"), edited(16, 99, 4, "gym ✅"), edited(17, 1, 1, None),
        edited(18, 4, 3, "leer ✅", chat_id=7), sent(20, 5, "gym ✅")])])
    expected = sorted([(1, day(1), 1, Decimal("0.00"), Decimal("1.00")), (1, day(2), 4, Decimal("7.00"), Decimal("8.00")),
                       (1, day(3), 2, Decimal("1.00"), None), (1, day(4), 3, None, Decimal("1.00"))], key=str)
    for _ in range(2):
        assert found(JB.apply_edits(wh, pages, None, "now", AS_OF)) == expected
        assert found(wh.read("habits_logs")) == sorted([
            (day(20, 1), Decimal("1.00"), 1, 1, 1), (day(1), Decimal("1.00"), 1, 1, 1), (day(2), Decimal("8.00"), 4, 1, 3),
            (day(4), Decimal("1.00"), 3, 1, 5)], key=str)
        assert wh.read("raw_events").count() == 7


def test_a_month_whose_only_fact_is_withdrawn_is_emptied(spark, wh):
    wh.overwrite("raw_events", frame(spark, "raw_events", [raw_row("a", sent(1, 1, "gym ✅"), "r", at(1))]))
    wh.overwrite("habits_logs", frame(spark, "habits_logs", [(day(1), Decimal(1), 1, 1, 1)]))
    pages = frame(spark, "feed_pages", [page(1, at(2), [sent(2, 1, "no", message=1, kind="edited_message")])])
    assert JB.apply_edits(wh, pages, None, "now", AS_OF).count() == 1
    assert wh.read("habits_logs").count() == 0


def test_history_holds_each_value_until_a_greater_update_lands(spark, wh):
    wh.overwrite("raw_events", frame(spark, "raw_events", [
        raw_row("a", sent(5, 1, "dormir 5"), "1", at(1)), raw_row("b", sent(3, 1, "dormir 3"), "2", at(2)),
        raw_row("c", sent(7, 1, "dormir 7"), "2", at(2)), raw_row("d", sent(8, 1, "dormir 7"), "3", at(3)),
        raw_row("e", sent(5, 1, "dormir 5"), "3", at(3)), raw_row("f", sent(6, 1, "dormir 6"), "2", at(2)),
        raw_row("g", sent(9, 2, "gym ✅"), "3", at(3)), raw_row("h", sent(10, 2, "hola"), "3", at(3))]))
    value = lambda v: Decimal(f"{v}.00")
    rows = [(1, day(1), 4, at(1), at(2), value(5), 5), (1, day(1), 4, at(2), at(3), value(7), 7),
            (1, day(1), 4, at(3), None, value(7), 8), (1, day(2), 1, at(3), None, value(1), 9)]
    micros = lambda df: found(df.withColumn("valid_from", F.unix_micros("valid_from")).withColumn("valid_to", F.unix_micros("valid_to")))
    stamp = lambda t: None if t is None else int(t.timestamp()) * 1_000_000
    expected = sorted([(*r[:3], stamp(r[3]), stamp(r[4]), *r[5:]) for r in rows], key=str)
    assert micros(JB.record_history(wh)) == expected
    # a history that starts with the first run and is extended by each load comes to the same
    checkpoint_root(spark)
    full = wh.read("raw_events").checkpoint()
    wh.overwrite("raw_events", full.where("run_id = '1'"))
    JB.record_history(wh)
    wh.overwrite("raw_events", full)
    for run in ("3", "2", "2"):
        JB.load_run_facts(wh, run)
    assert micros(wh.read("fact_history")) == expected
    holding = wh.read("fact_history").where("valid_to is null").select("user_id", "date", "habit_id", "value", "update_id")
    assert found(holding) == found(wh.read("habits_logs").where("update_id > 5").select(*holding.columns))


def test_repair_sets_aside_what_breaks_keys_and_references(spark, wh):
    one, two = Decimal("1.00"), Decimal("2.00")
    logs = [(day(1), one, 1, 1, 5), (day(1), one, 1, 1, 5), (day(1), two, 1, 1, 4), (day(1), two, 1, 1, None),
            (day(2), one, 3, 1, 6), (day(2), one, 99, 1, 7), (day(2), one, 99, 1, 7)]
    progress = [("202602", 1, one, at(1), 1), ("202602", 1, one, at(1), 1), ("202613", 1, one, at(1), 1), ("202602\n", 1, one, at(1), 1),
                ("2026", 99, one, at(1), 2)]
    report = [("202602", 1, one, two, one, at(1), 1)]
    for name, rows in (("habits_logs", logs), ("monthly_progress", progress), ("monthly_report", report)):
        wh.overwrite(name, frame(spark, name, rows))
    assert found(JB.repair_tables(wh)) == sorted([
        ("habits_logs", 1, "2026-02-01", 1, "repeated_key", 3), ("habits_logs", 1, "2026-02-02", 99, "unknown_habit", 2),
        ("monthly_progress", 1, "202613", 1, "bad_month", 1), ("monthly_progress", 1, "202602\n", 1, "bad_month", 1),
        ("monthly_progress", 2, "2026", 99, "unknown_habit", 1)], key=str)
    assert found(wh.read("habits_logs")) == sorted([logs[0], logs[4]], key=str)
    assert [wh.read(n).count() for n in ("monthly_progress", "monthly_report")] == [2, 1]
    whole = wh.read("set_aside").where("reason = 'repeated_key' and row like '%\"update_id\":null%'").collect()
    assert len(whole) == 1 and '"value":2.00' in whole[0].row
    assert JB.repair_tables(wh).count() == 0
    # a habit leaves the dimension: the next refresh sets its totals aside, once however often it runs
    wh.overwrite("habits", wh.read("habits").where("habit_id <> 3"))
    for _ in range(2):
        JB.refresh_progress(wh, ["202602"], AS_OF)
    assert wh.read("monthly_progress").where("habit_id = 3").count() == 0
    assert wh.read("set_aside").where("habit_id = 3").select("table_name", "reason", "copies").collect() == [
        ("monthly_progress", "unknown_habit", 1)]


def test_repair_of_empty_tables(spark, wh):
    assert JB.repair_tables(wh).count() == 0
