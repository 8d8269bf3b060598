"""Validation checks on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from habitlake.functions import time as TM
from habitlake.operators import checks as CK
from habitlake.operators import conform as CF
from tests.builders import HABITS, frame

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_domain_orphans_duplicates_and_summary(spark):
    habits = frame(spark, "habits", HABITS + [(9, "x" * 51, None, None, None), (10, "gym", "d", 1, True)])
    logs = frame(spark, "habits_logs", [
        (dt.date(2026, 2, 1), Decimal("1"), 1, 1, 1), (dt.date(2026, 2, 1), Decimal("1"), 1, 1, 1),
        (dt.date(2026, 2, 1), Decimal("0"), 1, 1, 2), (dt.date(2026, 2, 2), Decimal("1"), 11, 1, 3),
        (None, Decimal("1"), 1, 2, 4),
    ])
    progress = frame(spark, "monthly_progress", [("2026-2", 1, Decimal("1"), T0, 1), ("202613", 1, Decimal("1"), T0, 1)])
    tables = {"habits": habits, "habits_logs": logs, "monthly_progress": progress}
    domain = {(r.table_name, r.rule): r.violations for r in CK.domain_violations(tables).collect()}
    assert domain == {("habits", "long_name"): 1, ("habits_logs", "null_key"): 1, ("monthly_progress", "bad_month"): 2}
    orphans = {(r.table_name, r.habit_id): r.rows for r in CK.orphan_rows(tables, habits).collect()}
    assert orphans == {("habits_logs", 11): 1}
    dups = {(r.table_name, r.key_name, r.key_value): (r.rows, r.distinct_rows)
            for r in CK.duplicate_keys(tables).collect()}
    assert dups == {("habits_logs", "user_id|date|habit_id", "1|2026-02-01|1"): (3, 2), ("habits", "name", "gym"): (2, 2)}
    summary = {(r.table_name, r.check_name): r["count"] for r in CK.constraint_violations(
        CK.domain_violations(tables), CK.orphan_rows(tables, habits), CK.duplicate_keys(tables)).collect()}
    assert summary[("habits_logs", "orphan")] == 1
    assert summary[("habits_logs", "duplicate:user_id|date|habit_id")] == 1
    assert summary[("habits", "domain:long_name")] == 1


def test_conform_round_trip_and_defaults(spark):
    loose = spark.createDataFrame(
        [("1", "gym", "days", "12", "true"), (None, "leer", None, "x", None), (None, "agua", "l", "3", "0")],
        "habit_id string, name string, unit string, monthly_target string, is_active string")
    out = {r.name: r for r in CF.conform(loose, "habits", TM.instant_literal("2026-03-01T00:00:00Z")).collect()}
    assert out["gym"].habit_id == 1 and out["gym"].monthly_target == 12 and out["gym"].is_active is True
    assert {out["agua"].habit_id, out["leer"].habit_id} == {2, 3}
    assert out["agua"].habit_id == 2
    assert out["leer"].monthly_target is None and out["leer"]._bad_monthly_target
    assert out["leer"].is_active is True and out["leer"]._default_is_active
    assert out["agua"].is_active is False
    typed = frame(spark, "habits", HABITS)
    same = CF.conformed_rows(typed, "habits", TM.instant_literal("2026-03-01T00:00:00Z"))
    assert sorted(tuple(r) for r in same.collect()) == sorted(HABITS)
