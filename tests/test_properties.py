"""Properties of the fact upsert: order, split and partitioning never change the result."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from habitlake.operators import facts as FA
from tests.builders import frame

KEYS = st.tuples(st.integers(1, 3), st.integers(0, 4), st.integers(1, 2))
FACT = st.tuples(KEYS, st.integers(1, 30), st.integers(-3, 9))


def rows_of(facts):
    out = []
    for (user, day, habit), update_id, value in facts:
        out.append((dt.date(2026, 2, 1) + dt.timedelta(days=day), Decimal(value), habit, user, update_id))
    return out


def reduce_by_hand(rows):
    best = {}
    for d, v, h, u, i in rows:
        k = (u, d, h)
        if k not in best or (i, v) > (best[k][4], best[k][1]):
            best[k] = (d, v, h, u, i)
    return sorted(best.values())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FACT, max_size=25), st.integers(0, 25), st.integers(1, 5))
def test_upserting_any_split_equals_one_reduction(spark, facts, cut, partitions):
    rows = rows_of(facts)
    first, second = rows[:cut], rows[cut:]
    stored = FA.latest_facts(frame(spark, "habits_logs", first).repartition(partitions))
    merged = FA.merge_facts(stored, FA.latest_facts(frame(spark, "habits_logs", second)))
    again = FA.merge_facts(merged, FA.latest_facts(frame(spark, "habits_logs", second)))
    expected = reduce_by_hand(rows)
    assert sorted(tuple(r) for r in merged.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_stored_null_update_id_loses_and_equal_id_keeps_stored(spark):
    stored = frame(spark, "habits_logs", [(dt.date(2026, 2, 1), Decimal(1), 1, 1, None),
                                          (dt.date(2026, 2, 2), Decimal(1), 1, 1, 5)])
    new = frame(spark, "habits_logs", [(dt.date(2026, 2, 1), Decimal(0), 1, 1, 2),
                                       (dt.date(2026, 2, 2), Decimal(0), 1, 1, 5)])
    out = {str(r.date): (r.value, r.update_id) for r in FA.merge_facts(stored, new).collect()}
    assert out == {"2026-02-01": (Decimal("0.00"), 2), "2026-02-02": (Decimal("1.00"), 5)}
