"""Cases in which one odd input or a retry must not lose or change other rows. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from habitlake.functions import json as J
from habitlake.operators import interpret as IN
from habitlake.plans import jobs as JB
from habitlake.plans.store import Warehouse
from habitlake.session import use_utc

HABITS = "habit_id int, name string, unit string, monthly_target int, is_active boolean"


def habits(spark):
    return spark.createDataFrame([(4, "dormir", "hours", 8, True)], HABITS)


@pytest.mark.parametrize("truncate", [True, False])
def test_extreme_numbers_are_rejected_and_others_go_on(spark, truncate):
    from dataclasses import replace

    from habitlake.config import DEFAULT_RULES_CONFIG

    use_utc(spark)
    texts = ["dormir 7", "dormir -9223372036854775808", "dormir 9223372036854775807", "dormir 1000000"]
    fields = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, update_id long").withColumn(
        "sent_at", F.lit("2026-01-02 12:00:00").cast("timestamp"))
    rows = IN.interpret_fields(fields, habits(spark), replace(DEFAULT_RULES_CONFIG, truncate=truncate)).orderBy("update_id").collect()
    assert [r.reason for r in rows] == [None] + ["out_of_range"] * 3
    assert float(rows[0].value) == 7


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert not wh.exists("raw_events")
    (tmp_path / "raw_events").mkdir()
    (tmp_path / "raw_events" / "part-0.parquet").write_bytes(b"no parquet")  # a damaged file, made for the test
    with pytest.raises(Exception):
        wh.read("raw_events").collect()


def test_rejects_survive_a_retry_and_leave_when_corrected(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    row = lambda *items: spark.createDataFrame([("update", i, "x") for i in items], "source string, item string, reason string")
    wh.add_run_rejects("r", row("1", "2"))
    wh.add_run_rejects("r", row())
    assert wh.read("rejects").count() == 2
    wh.replace_run_rejects("r", row())
    assert wh.read("rejects").count() == 0


def test_outbox_month_empties_when_no_address_is_left(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    mail = spark.createDataFrame([(1, "202601", "a@b.test", "a@b.test", "s", "h"), (1, "202602", "a@b.test", "a@b.test", "s", "h")],
                                 "user_id long, month_date string, sender string, recipient string, subject string, html string")
    wh.replace_months("outbox", mail)
    wh.replace_months("outbox", mail.limit(0), ["202602"])
    assert [r.month_date for r in wh.read("outbox").collect()] == ["202601"]


def test_marts_of_forty_months_are_rebuilt(spark, tmp_path):
    use_utc(spark)
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite("habits", habits(spark))
    wh.overwrite("habits_logs", spark.range(40).select(
        F.add_months(F.lit("2022-01-05").cast("date"), F.col("id").cast("int")).alias("date"), F.lit(7).cast("decimal(5,2)").alias("value"),
        F.lit(4).alias("habit_id"), F.lit(1).cast("long").alias("user_id"), F.col("id").alias("update_id")))
    JB.rebuild_marts(wh, "2026-03-01T05:00:00Z")
    assert wh.read("monthly_report").count() == wh.read("monthly_progress").count() == 40


def test_repeated_json_keys_keep_the_last_value(spark):
    use_utc(spark)
    row = spark.createDataFrame([('{"a": 1, "a": 2}',)], "t string").select(
        F.try_variant_get(J.parse("t"), "$.a", "int").alias("a")).first()
    assert row.a == 2
