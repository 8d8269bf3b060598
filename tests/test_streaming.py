"""Streaming landing and fact maintenance equal their batch forms, across restarts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from habitlake.plans import jobs as JB
from habitlake.plans.store import Warehouse
from habitlake.session import use_utc
from habitlake.sources.tables import Tables
from tests.builders import HABITS, UTC, frame, raw_row, update, write_tables

COLS = ["message_id", "user_id", "update_id", "data_source"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch):
    """Tables whose RAW has a file for each of 20 messages, and the names of the tables whose months get replaced."""
    use_utc(spark)
    raw = [raw_row(f"r{i}", update(i, i, f"2026-03-{i:02} 15:00:00", "gym ✅"), "run", dt.datetime(2026, 3, 30, tzinfo=UTC))
           for i in range(1, 21)]
    given = write_tables(spark, str(tmp_path / "given"), {"raw_events": [], "habits": HABITS, "monthly_progress": [], "habits_logs": [
        (dt.date(2026, 3, 1), Decimal("0.00"), 1, 1, None)]})
    frame(spark, "raw_events", raw).repartition(20, "raw_event_id").write.mode("append").option("maxRecordsPerFile", 1).parquet(
        f"{given}/raw_events.parquet")
    writes, replace = [], Warehouse.replace_months
    monkeypatch.setattr(Warehouse, "replace_months", lambda wh, name, *rest: (writes.append(name), replace(wh, name, *rest))[1])
    return given, writes


def test_merging_shuffles_the_stored_facts_once(spark, tmp_path, monkeypatch, capsys):
    fact = lambda day, value, update_id: (dt.date(2026, 3, day), None if value is None else Decimal(value), 1, 1, update_id)
    wh = Warehouse(spark, str(tmp_path))
    wh.append("habits_logs", frame(spark, "habits_logs", [
        fact(1, 0, None), fact(1, 1, None), fact(2, 1, 5), fact(2, 0, 7), fact(3, None, 9), fact(4, 1, 5)]))
    replace = Warehouse.replace_months
    monkeypatch.setattr(Warehouse, "replace_months", lambda wh, name, df, *rest: (df.explain(), replace(wh, name, df, *rest)))
    merged = JB.upsert_fact_months(wh, frame(spark, "habits_logs", [fact(2, 1, 7), fact(3, 1, 2), fact(4, 0, 6), fact(5, 1, 1)]))
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted((r.date.day, r.value, r.update_id) for r in merged.collect()) == [
        (1, 1, None), (2, 0, 7), (3, 1, 2), (4, 0, 6), (5, 1, 1)]
