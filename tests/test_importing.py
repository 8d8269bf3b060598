"""Import of a dump of RAW rows. All lines are made up for the tests."""

import datetime as dt
import json

import pytest

from habitlake.plans import importing as IM
from habitlake.plans.store import Warehouse
from habitlake.session import use_utc
from tests.builders import HABITS, UTC, frame, raw_row, update

ID = "0f8fad5b-d9cb-469f-a165-70867728950E"
AS_OF = dt.datetime(2026, 4, 15, 2, tzinfo=UTC)


def lines():
    sent = lambda i, text="gym ✅", **k: json.dumps(update(i, i, "2024-07-02 15:00:00", text) | k)
    t = "2024-07-03 02:00:14"
    return [  # row id, time, payload, then the expected outcome and reason
        (ID, f"{t}.123456", sent(1), "landed", None), (ID[:-1], t, sent(2), "rejected", "bad_row_id"),
        (None, "03/07/2024 02:00:14", sent(3), "rejected", "bad_time"), (None, "2024-02-30 02:00:14", sent(3), "rejected", "bad_time"),
        (None, None, sent(3), "landed", None), (ID, t, None, "rejected", "bad_payload"), (ID, t, sent(4)[:-9], "rejected", "bad_payload"),
        (ID, t, f"[{sent(4)}]", "rejected", "bad_payload"), (ID, t, sent(4).replace("message", "edited_message", 1), "rejected", "no_message"),
        (ID, t, sent(1), "repeated", None), (ID, t, sent(5), "known", None), (ID, t, sent(5), "known", None),
        (ID, t, sent(6, update_id="six"), "landed", "bad_update_id"), (ID, t, sent(7, "dormir 7"), "landed", None),
        (ID, t, sent(8, "hola"), "landed", None)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("stop", [None, "upsert_fact_months", "append_raw"])
def test_every_line_has_an_outcome_and_no_retry_loses_one(spark, tmp_path, monkeypatch, stop):
    use_utc(spark)
    given = lines()
    table = frame(spark, "raw_export", [(i, r[0], r[1], None, "0", "old run", r[2]) for i, r in enumerate(given)])
    wh = Warehouse(spark, str(tmp_path))
    wh.overwrite("habits", frame(spark, "habits", HABITS))
    wh.append("raw_events", frame(spark, "raw_events", [raw_row("k", update(5, 5, "2024-07-02 15:00:00", "gym"), "new run", AS_OF)]))
    if stop:
        with monkeypatch.context() as broken:
            def fail(*_):
                raise RuntimeError("stopped for the test")
            broken.setattr(IM.JB if stop == "upsert_fact_months" else IM.RL, stop, fail)
            with pytest.raises(RuntimeError):
                IM.import_raw_export(wh, table, AS_OF)
    found = sorted(IM.import_raw_export(wh, table, AS_OF).collect())
    assert [(r.outcome, r.reason) for r in found] == [r[3:] for r in given]
    assert found[0].received_at.microsecond == 123456 and (found[4].user_id, found[4].message_id) == (1, "3")
    assert found[1].received_at is found[1].user_id is found[1].message_id is None
    raw = {r.message_id: r for r in wh.read("raw_events").collect()}
    assert sorted(raw) == ["1", "3", "5", "6", "7", "8"] and wh.read("raw_events").count() == 6
    assert raw["1"].raw_event_id == ID and len(raw["3"].raw_event_id) == 36 and raw["3"].data_source == "telegram"
    assert sorted((r.habit_id, int(r.value), r.update_id) for r in wh.read("habits_logs").collect()) == [(1, 1, 3), (4, 7, 7)]
    assert {r.outcome for r in IM.import_raw_export(wh, table, AS_OF).collect()} == {"known", "rejected"}
    assert wh.read("raw_events").count() == 6
    assert wh.read("rejects").where("run_id = 'export'").count() == 8
