"""Sleep and other habits, group standings and suggested keywords. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from habitlake.operators import insights as IS
from habitlake.operators import interpret as IN
from habitlake.session import use_utc
from tests.builders import HABITS, UTC, frame, raw_row, update

TIME = dt.datetime(2026, 2, 9, tzinfo=UTC)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_habits_are_compared_between_rested_and_short_days(spark):
    day = lambda n: dt.date(2026, 2, n)
    fact = lambda n, habit, value, user=1: (day(n), Decimal(value), habit, user, 1)
    facts = frame(spark, "habits_logs", [
        fact(1, 4, 8), fact(2, 4, 9), fact(3, 4, 7), fact(4, 4, 0),  # day 4 isn't known
        fact(1, 1, 1), fact(2, 1, 0), fact(3, 1, 0), fact(4, 1, 1), fact(5, 1, 1), fact(1, 77, 1), fact(1, 1, 1, user=2)])
    habits = frame(spark, "habits", HABITS)
    columns = ["user_id", "habit_id", "rested_days", "rested_done", "short_days", "short_done", "effect"]
    assert found(IS.sleep_effect(facts, habits).select(*columns)) == [(1, 1, 2, 1, 1, 0, 0.5), (1, 77, 1, 1, 0, 0, None)]
    assert IS.sleep_effect(facts, habits.where("habit_id <> 4")).count() == 0
    assert IS.sleep_effect(facts, frame(spark, "habits", [(4, "dormir", "hours", None, True)])).count() == 0


def test_members_of_a_group_are_ranked_by_their_own_messages(spark):
    use_utc(spark)

    def said(i, sender, text, day=3, chat=-5):
        u = update(i, i, f"2026-02-{day:02} 15:00:00", text, chat_id=chat)
        u["message"]["from"]["id"] = sender
        return raw_row(str(i), u, "r", TIME, user_id=chat)

    raw = frame(spark, "raw_events", [
        said(1, 10, "gym ✅"), said(2, 11, "gym ❌"), said(3, "12", "gym ✅"), said(4, 11, "gym ✅", day=4), said(5, 11, "gym ✅", day=5),
        said(6, 10, "dormir 7"), said(7, 10, "dormir 8", day=4), said(8, 10, "gym ✅", chat=-6), said(9, 10, "gym ✅", chat=10),
        said(10, 10, "gym ✅", chat=0), said(11, "someone", "gym ✅")])
    number = lambda v: Decimal(v).quantize(Decimal("0.01"))
    assert found(IS.group_standings(raw, frame(spark, "habits", HABITS), "202602")) == sorted([
        (-5, 11, 1, number(2), 3, 1), (-5, 10, 1, number(1), 1, 2), (-5, 12, 1, number(1), 1, 2), (-5, 10, 4, number("7.5"), 2, 1),
        (-6, 10, 1, number(1), 1, 1)], key=str)
    assert IS.group_standings(raw, frame(spark, "habits", HABITS), "202603").count() == 0


def test_keywords_are_suggested_from_words_close_to_one(spark):
    use_utc(spark)
    texts = ["Leer✅2 Leer", "inglés!", "Inglés", "dormí 7", "GYMM hola", "gyymm", "👟gim", "", "leer"]
    raw = frame(spark, "raw_events", [
        raw_row(str(i), update(i, i, "2026-02-03 15:00:00", t), "r", TIME, user_id=i % 2) for i, t in enumerate(texts)]
        + [raw_row("x", update(50, 50, "2026-02-03 15:00:00", "Leer"), "r", TIME, user_id=0)])
    read = IN.interpret_raw(raw, frame(spark, "habits", HABITS))
    assert found(IS.suggest_rules(read)) == sorted([
        ("Leer", "leer", 0, 2, 1), ("inglés", "ingles", 0, 1, 1), ("Inglés", "ingles", 0, 1, 1), ("dormí", "dormir", 1, 1, 1),
        ("GYMM", "gym", 1, 1, 1), ("gim", "gym", 1, 1, 1)], key=str)
    assert {r.word for r in IS.suggest_rules(read, slips=2).collect()} >= {"gyymm"}
