"""Daily load retries, restarts at every write, idempotence and replay equivalences on the smallest tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from habitlake.operators import facts as FA
from habitlake.operators import ingest as IG
from habitlake.operators import interpret as IN
from habitlake.plans import jobs as JB
from habitlake.plans import queries as Q
from habitlake.plans.store import Warehouse
from habitlake.session import use_utc
from habitlake.sources import feed as FD
from habitlake.sources.tables import Tables
from tests.builders import frame, page, update

RUN = "scheduled__2026-04-14T02:00:00+00:00"
AS_OF = "2026-04-15T02:00:00Z"
TABLES = ["raw_events", "habits", "habits_logs", "monthly_progress", "monthly_report", "recipients"]


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def snapshot(wh):
    raw = sorted(tuple(r) for r in wh.read("raw_events").drop("raw_event_id").collect())
    logs = sorted(tuple(r) for r in FA.current_facts(wh.read("habits_logs")).collect())
    progress = sorted(tuple(r) for r in wh.read("monthly_progress").drop("last_updated_at").collect())
    return raw, logs, progress, wh.load_cursor()


@pytest.fixture(scope="module")
def uninterrupted(spark, data_root, tmp_path_factory):
    wh = Warehouse.seed(spark, small(data_root), str(tmp_path_factory.mktemp("once")), TABLES)
    pages = Tables(spark, small(data_root)).feed_pages
    result = sorted(tuple(r) for r in JB.daily_load(wh, pages, None, RUN, AS_OF).collect())
    return wh, result, snapshot(wh)


def test_second_run_changes_nothing(spark, data_root, uninterrupted):
    wh, result, state = uninterrupted
    pages = Tables(spark, small(data_root)).feed_pages
    again = sorted(tuple(r) for r in JB.daily_load(wh, pages, None, RUN, AS_OF).collect())
    assert again == result
    assert snapshot(wh) == state


@pytest.mark.parametrize("stop", JB.STOP_POINTS)
def test_rerun_after_stop_equals_one_run(spark, data_root, tmp_path, uninterrupted, stop):
    _, result, state = uninterrupted
    wh = Warehouse.seed(spark, small(data_root), str(tmp_path), TABLES)
    pages = Tables(spark, small(data_root)).feed_pages
    with pytest.raises(JB.JobStopped):
        JB.daily_load(wh, pages, None, RUN, AS_OF, stop_after=stop)
    if stop == "before_raw_write":
        assert wh.load_cursor() is None
    rerun = sorted(tuple(r) for r in JB.daily_load(wh, pages, wh.load_cursor(), RUN, AS_OF).collect())
    assert rerun == result
    assert snapshot(wh) == state


def test_daily_load_matches_current_facts_plus_run(spark, data_root, uninterrupted):
    _, result, _ = uninterrupted
    t = Tables(spark, small(data_root))
    stored = {(r.user_id, r.date, r.habit_id): r for r in FA.current_facts(t.habits_logs).collect()}
    keys = {(r[3], r[0], r[2]) for r in result}
    assert set(stored) <= keys


def test_replay_in_run_order_equals_replay(spark, data_root):
    rows = IN.interpret_raw(Tables(spark, small(data_root)).raw_events, Tables(spark, small(data_root)).habits)
    folded = sorted(tuple(r) for r in FA.fold_runs_in_order(rows).collect())
    replay = sorted(tuple(r) for r in FA.latest_facts(IN.candidate_facts(rows)).collect())
    assert folded == replay


def test_sequential_run_loads_equal_replay(spark, data_root, tmp_path):
    t = Tables(spark, small(data_root))
    wh = Warehouse.seed(spark, small(data_root), str(tmp_path), ["raw_events", "habits"])
    runs = [r.run_id for r in t.raw_events.groupBy("run_id").agg(F.min("received_at").alias("f"))
            .orderBy("f", "run_id").collect()]
    for run in runs[:8]:
        JB.load_run_facts(wh, run)
    partial = wh.read("raw_events").where(F.col("run_id").isin(*runs[:8]))
    expected = FA.latest_facts(IN.candidate_facts(IN.interpret_raw(partial, t.habits)))
    got = sorted(tuple(r) for r in FA.current_facts(wh.read("habits_logs")).collect())
    assert got == sorted(tuple(r) for r in expected.collect())


def test_landing_twice_appends_nothing(spark, data_root, tmp_path):
    wh = Warehouse.seed(spark, small(data_root), str(tmp_path), ["raw_events"])
    pages = Tables(spark, small(data_root)).feed_pages
    first = JB.land_feed(wh, pages, None, RUN, AS_OF).count()
    assert first > 0
    assert JB.land_feed(wh, pages, None, RUN, AS_OF).count() == 0
    assert wh.read("raw_events").count() == Tables(spark, small(data_root)).raw_events.count() + first


def test_failed_poll_changes_no_cursor(spark, tmp_path):
    import datetime as dt

    from tests.builders import frame

    wh = Warehouse(spark, str(tmp_path))
    # Made-up failed poll responses.
    pages = frame(spark, "feed_pages", [
        (1, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 5, 409, '{"ok": false, "error_code": 409}'),
        (2, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 5, 502, "<html>Bad Gateway</html>"),
    ])
    assert JB.land_feed(wh, pages, 5, "run", AS_OF).count() == 0
    assert wh.load_cursor() == 5
    rejects = {(r.item, r.reason) for r in wh.read("rejects").collect()}
    assert rejects == {("1", "not_ok"), ("2", "not_json")}


def test_query_functions_return_declared_columns(spark, data_root):
    d = small(data_root)
    assert Q.daily_facts(spark, d).columns == ["date", "value", "habit_id", "user_id", "update_id"]
    assert Q.monthly_compliance(spark, d).columns == [
        "user_id", "month_date", "habit_id", "final_value", "target_value", "compliance_ratio"]


def test_landing_finds_new_messages_without_moving_payloads(spark, tmp_path):
    use_utc(spark)
    sent = lambda i, message, text: update(i, message, "2026-01-06 09:00:00", text)  # made up for the test
    at = lambda h: dt.datetime(2026, 1, 6, h, tzinfo=dt.timezone.utc)
    first = page(1, at(9), [sent(1, 1, "gym"), sent(2, 2, "a"), sent(2, 3, "b"), sent(5, 1, "later")])
    pages = frame(spark, "feed_pages", [first, first, page(2, at(10), [sent(1, 1, "gym again"), sent(4, 4, "leer")])])
    polled = FD.unnest_updates(FD.parse_pages(FD.distinct_pages(pages)), with_keys=True)
    expected = sorted((r.message_id, r.update_id, r.payload) for r in IG.first_per_message(polled).collect())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for landed in (expected, []):
        rows = JB.land_feed(wh, pages, None, "run", "2026-01-07T02:00:00Z").collect()
        assert sorted((r.message_id, r.update_id, r.payload) for r in rows) == landed
        assert "payload" not in spark.read.parquet(f"{wh.root}/_staging/updates").columns
