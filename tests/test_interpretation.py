"""Message interpretation rules, one text at a time."""

import datetime as dt

import pytest

from habitlake.operators import interpret as IN
from tests.builders import HABITS, frame, plan_text

SENT = dt.datetime(2026, 1, 10, 15, 0, tzinfo=dt.timezone.utc)

# text -> (habit, stored value or None, reject reason or None)
CASES = {
    "gym": ("gym", 0, None),
    "gym ❌ ✅": ("gym", 1, None),
    "gymnasium ✅": ("gym", 1, None),
    "leer antes de dormir": ("leer", 0, None),
    "leer y gym ✅": ("gym", 1, None),
    "dormir": ("dormir", 0, None),
    "dormir 8h": ("dormir", 0, None),
    "\U0001F634 dormir 8": ("dormir", 0, None),
    "dormir  8": ("dormir", 0, None),
    "dormir 8d": ("dormir", 0, None),
    "dormir 0x1p3": ("dormir", 0, None),
    "dormir 7,5": ("dormir", 0, None),
    "dormir ８": ("dormir", 0, None),
    "hoy 8 dormir": ("dormir", 8, None),
    "dormir 1e1": ("dormir", 10, None),
    "dormir 1_0": ("dormir", 10, None),
    "dormir -2.7": ("dormir", -2, None),
    "dormir 999.9": ("dormir", 999, None),
    "dormir 7.9": ("dormir", 7, None),
    "dormir inf": ("dormir", None, "not_a_number"),
    "dormir -nan": ("dormir", None, "not_a_number"),
    "dormir 1e400": ("dormir", None, "not_finite"),
    "dormir 1e19": ("dormir", None, "not_finite"),
    "dormir 1000": ("dormir", None, "out_of_range"),
    "hola": (None, None, None),
    "": (None, None, None),
    "Gym ✅": (None, None, None),
    "GYM": (None, None, None),
    "inglés ✅": (None, None, None),
    "dormí 7": (None, None, None),
    "gymkana": ("gym", 0, None),
    # the six keyboard strings
    "\U0001F3CB️ gym ✅": ("gym", 1, None),
    "\U0001F3CB️ gym ❌": ("gym", 0, None),
    "\U0001F4DA leer ✅": ("leer", 1, None),
    "\U0001F4DA leer ❌": ("leer", 0, None),
    "\U0001F5E3️ ingles ✅": ("ingles", 1, None),
    "\U0001F5E3️ ingles ❌": ("ingles", 0, None),
}


@pytest.fixture(scope="module")
def interpreted(spark):
    rows = [(str(i), 1, i + 1, text, SENT) for i, text in enumerate(CASES)]
    fields = spark.createDataFrame(rows, "raw_event_id string, user_id bigint, update_id bigint, text string, "
                                         "sent_at timestamp")
    out = IN.interpret_fields(fields, frame(spark, "habits", HABITS)).collect()
    texts = list(CASES)
    return {texts[int(r.raw_event_id)]: r for r in out}


@pytest.mark.parametrize("text", list(CASES))
def test_text_rule(interpreted, text):
    habit, value, reason = CASES[text]
    row = interpreted[text]
    assert row.habit == habit
    assert row.reason == reason
    if value is None:
        assert row.status in ("rejected", "no_match")
    else:
        assert row.status == "candidate"
        assert int(row.value) == value


def test_unknown_keyword_rejects_without_trying_next_rule(spark):
    habits = frame(spark, "habits", [h for h in HABITS if h[1] != "gym"])
    fields = spark.createDataFrame([("a", 1, 1, "gym leer ✅", SENT)],
                                   "raw_event_id string, user_id bigint, update_id bigint, text string, sent_at timestamp")
    row = IN.interpret_fields(fields, habits).collect()[0]
    assert (row.habit, row.habit_id, row.reason) == ("gym", None, "unknown_habit")


def test_local_day_boundary(spark):
    fields = spark.createDataFrame(
        [("a", 1, 1, "gym", dt.datetime(2026, 2, 1, 2, 59, 59, tzinfo=dt.timezone.utc)),
         ("b", 1, 2, "gym", dt.datetime(2026, 2, 1, 3, 0, 0, tzinfo=dt.timezone.utc))],
        "raw_event_id string, user_id bigint, update_id bigint, text string, sent_at timestamp")
    out = {r.raw_event_id: (str(r.local_date), r.month_date)
           for r in IN.interpret_fields(fields, frame(spark, "habits", HABITS)).collect()}
    assert out == {"a": ("2026-01-31", "202601"), "b": ("2026-02-01", "202602")}


def test_payload_field_typing(spark):
    # Made-up payloads covering quoted ids, float dates, missing keys and invalid JSON.
    payloads = {
        "quoted": '{"update_id": 7, "message": {"message_id": "7", "date": "1768057200", "text": "gym"}}',
        "quoted_update": '{"update_id": "7", "message": {"message_id": 7, "date": 1768057200, "text": "gym"}}',
        "float_date": '{"update_id": 7, "message": {"message_id": 7, "date": 1768057200.5, "text": "gym"}}',
        "caption": '{"update_id": 7, "message": {"message_id": 7, "date": 1768057200, "caption": "gym"}}',
        "edited": '{"update_id": 7, "edited_message": {"message_id": 7, "date": 1768057200, "text": "gym"}}',
        "number_text": '{"update_id": 7, "message": {"message_id": 7, "date": 1768057200, "text": 5}}',
        "cut": '{"update_id": 7, "message": {"message_id": 7, "da',
        "escaped": '{"update_id": 7, "message": {"message_id": 7, "date": 1768057200, "text": "\\ud83d\\udcd6 leer \\u2705"}}',
    }
    raw = spark.createDataFrame([(k, p) for k, p in payloads.items()], "raw_event_id string, payload string")
    rows = {r.raw_event_id: r for r in IN.message_fields(raw).collect()}
    assert rows["quoted"].has_text and rows["quoted"].sent_at is not None and rows["quoted"].update_id == 7
    assert rows["quoted_update"].update_id is None
    assert rows["float_date"].sent_at is None
    assert not rows["caption"].has_text and not rows["edited"].has_text and not rows["number_text"].has_text
    assert not rows["cut"].has_text
    assert rows["escaped"].text == "\U0001F4D6 leer ✅"


def test_no_python_evaluation_in_plan(spark):
    fields = spark.createDataFrame([("a", 1, 1, "gym", SENT)],
                                   "raw_event_id string, user_id bigint, update_id bigint, text string, sent_at timestamp")
    plan = plan_text(IN.interpret_fields(fields, frame(spark, "habits", HABITS)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
