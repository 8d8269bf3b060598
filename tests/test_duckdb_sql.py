"""Spark queries against DuckDB statements of the same results, on the shared tables."""

import os

import pytest

from habitlake.plans import queries as Q
from habitlake.plans import duckdb_sql as R
from tests import compare as C

PAIRS = {
    "message_fields": R.MESSAGE_FIELDS_SQL,
    "classify_messages": R.CLASSIFY_MESSAGES_SQL,
    "sleep_values": R.SLEEP_VALUES_SQL,
    "interpreted_facts": R.INTERPRETED_FACTS_SQL,
    "daily_facts": R.DAILY_FACTS_SQL,
    "rejected_rows": R.REJECTED_ROWS_SQL,
    "update_outcomes": R.UPDATE_OUTCOMES_SQL,
    "unmatched_texts": R.UNMATCHED_TEXTS_SQL,
    "late_arrivals": R.LATE_ARRIVALS_SQL,
    "current_facts": R.CURRENT_FACTS_SQL,
    "month_to_date": R.MONTH_TO_DATE_SQL,
    "monthly_final_values": R.MONTHLY_FINAL_VALUES_SQL,
    "monthly_compliance": R.MONTHLY_COMPLIANCE_SQL,
    "compliance_rejects": R.COMPLIANCE_REJECTS_SQL,
    "year_to_date": R.YEAR_TO_DATE_SQL,
    "chart_metrics": R.CHART_METRICS_SQL,
    "daily_activity": R.DAILY_ACTIVITY_SQL,
    "progress_drift": R.PROGRESS_DRIFT_SQL,
    "orphan_rows": R.ORPHAN_ROWS_SQL,
    "recipient_addresses": R.RECIPIENT_ADDRESSES_SQL,
    "monthly_ratio_pivot": R.MONTHLY_RATIO_PIVOT_SQL,
    "target_months": R.TARGET_MONTHS_SQL,
    "response_rejects": R.RESPONSE_REJECTS_SQL,
    "next_cursor": R.NEXT_CURSOR_SQL,
    "non_message_updates": R.NON_MESSAGE_UPDATES_SQL,
    "first_per_message": R.FIRST_PER_MESSAGE_SQL,
    "new_messages": R.NEW_MESSAGES_SQL,
    "feed_health": R.FEED_HEALTH_SQL,
    "drain_feed": R.DRAIN_FEED_SQL,
    "reject_summary": R.REJECT_SUMMARY_SQL,
    "stale_months": R.STALE_MONTHS_SQL,
    "report_drift": R.REPORT_DRIFT_SQL,
    "duplicate_keys": R.DUPLICATE_KEYS_SQL,
    "domain_violations": R.DOMAIN_VIOLATIONS_SQL,
    "habit_streaks": R.HABIT_STREAKS_SQL,
    "weekday_profile": R.WEEKDAY_PROFILE_SQL,
    "ignored_edits": R.IGNORED_EDITS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, data_dir, name):
    con = C.duck(data_dir)
    got = C.rows_of_spark(getattr(Q, name)(spark, data_dir))
    want = C.rows_of_duck(con, PAIRS[name])
    assert got == want, C.diff(got, want)
