"""Laws that hold on the shared tables: outcome partition, user independence, outbox uniqueness, pruning."""

import os

from pyspark.sql import functions as F

from habitlake.operators import facts as FA
from habitlake.operators import interpret as IN
from habitlake.plans import jobs as JB
from habitlake.plans import queries as Q
from habitlake.plans.store import Warehouse
from habitlake.sources.tables import Tables
from tests.builders import plan_text


def test_outcomes_partition_raw(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    outcomes = Q.update_outcomes(spark, d)
    raw = Tables(spark, d).raw_events
    assert outcomes.count() == raw.count() == outcomes.select("raw_event_id").distinct().count()
    summary = Q.reject_summary(spark, d)
    per_run = {r.run_id: r.n for r in raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    summed = {r.run_id: r.n for r in summary.groupBy("run_id").agg(F.sum("rows").alias("n")).collect()}
    assert per_run == summed


def test_users_do_not_affect_each_other(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    raw = t.raw_events
    users = [r.user_id for r in raw.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    whole = FA.latest_facts(IN.candidate_facts(IN.interpret_raw(raw, t.habits))).where(F.col("user_id").isin(*users))
    alone = FA.latest_facts(IN.candidate_facts(IN.interpret_raw(raw.where(F.col("user_id").isin(*users)), t.habits)))
    assert sorted(tuple(r) for r in whole.collect()) == sorted(tuple(r) for r in alone.collect())


def test_mailing_twice_keeps_one_row_per_user_and_month(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    wh = Warehouse.seed(spark, d, str(tmp_path), ["monthly_report", "habits", "recipients"])
    first = JB.monthly_mailing(wh, "2026-03-01T05:00:00Z").count()
    second = JB.monthly_mailing(wh, "2026-03-01T05:00:00Z")
    assert second.count() == first
    assert second.groupBy("user_id", "month_date").count().where("count > 1").count() == 0
    valid = Q.recipient_addresses(spark, d).where("valid").count()
    assert first == valid


def test_month_partitions_are_pruned(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    wh = Warehouse.seed(spark, d, str(tmp_path), ["habits_logs"])
    plan = plan_text(wh.read_months("habits_logs", ["202602"]))  # a given table has no partitions: dates reach its scan
    assert "GreaterThanOrEqual(date,2026-02-01)" in plan.split("PushedFilters")[1].split("\n")[0]
    wh.overwrite("habits_logs", wh.read("habits_logs"))
    plan = plan_text(wh.read_months("habits_logs", ["202602"]))
    assert "202602" in plan.split("PartitionFilters")[1].split("\n")[0]


def test_landed_row_ids_are_new_unique_uuids_and_repeatable(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    stamped = Q.stamp_raw(spark, d)
    ids = [r.raw_event_id for r in stamped.select("raw_event_id").collect()]
    assert ids and len(ids) == len(set(ids))
    pattern = r"^[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    assert stamped.where(~F.col("raw_event_id").rlike(pattern)).count() == 0
    existing = Tables(spark, d).raw_events.select("raw_event_id")
    assert stamped.join(existing, "raw_event_id", "left_semi").count() == 0
    again = sorted(r.raw_event_id for r in Q.stamp_raw(spark, d).select("raw_event_id").collect())
    assert again == sorted(ids)
