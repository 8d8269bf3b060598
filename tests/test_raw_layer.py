"""RAW by day of receipt, and the table of landed message keys. Messages are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from habitlake.plans import jobs as JB
from habitlake.plans.store import ChangedRows, Warehouse
from habitlake.session import use_utc
from tests.builders import UTC, page, raw_row, update, write_tables

RUN, AS_OF = "scheduled__2026-04-14T02:00:00+00:00", "2026-04-15T02:00:00Z"


def at(day, hour=2):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture
def small(spark, tmp_path):
    """Three messages in RAW, one of them twice, and a feed with a known, a new and a repeated message."""
    use_utc(spark)
    sent = lambda n, **k: update(n, n, "2026-01-05 15:00:00", "gym ✅", **k)
    return write_tables(spark, str(tmp_path / "given"), {
        "raw_events": [raw_row("b", sent(1), "run 2", at(3)), raw_row("a", sent(1), "run 1", at(2)),
                       raw_row("c", sent(2), "run 2", at(3)), raw_row("d", sent(3), "run 2", at(4), user_id=0)],
        "feed_pages": [page(1, at(6), [sent(2), sent(7), sent(8)]), page(2, at(7), [sent(8), sent(9)])]})


def test_a_changed_table_never_replaces_the_old_one(spark, small, tmp_path):
    wh = Warehouse.seed(spark, small, str(tmp_path / "wh"), ["raw_events"])
    with pytest.raises(ChangedRows):
        wh.overwrite("raw_events", wh.read("raw_events").where("message_id != '2'"), same_rows=True)
    assert wh.read("raw_events").count() == 4


def test_an_emptied_month_stays_empty(spark, tmp_path):
    use_utc(spark)
    fact = lambda month: (dt.date(2026, month, 3), 1, 1, 1, 1)
    given = write_tables(spark, str(tmp_path / "given"), {"habits_logs": []})
    spark.createDataFrame([fact(1), fact(2)], "date date, value int, habit_id int, user_id long, update_id long").withColumn(
        "value", F.col("value").cast("decimal(5,2)")).write.mode("overwrite").parquet(f"{given}/habits_logs.parquet")
    wh = Warehouse.seed(spark, given, str(tmp_path / "wh"), ["habits_logs"])
    wh.replace_months("habits_logs", wh.read("habits_logs").limit(0), ["202601"])
    assert [r.date.month for r in wh.read("habits_logs").collect()] == [2]
    assert wh.read_months("habits_logs", ["202601"]).count() == 0
