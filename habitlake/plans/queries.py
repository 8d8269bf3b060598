"""Ready-made queries: each takes (spark, data_dir) and returns a DataFrame.

They read the stored tables of ``data_dir`` and apply the operators with the
default parameters of the daily and monthly jobs. Functions with more
parameters live next to them (``*_for``) for callers who need other values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.config import DEFAULT_RULES_CONFIG, DEFAULT_SCORING
from habitlake.functions import time as TM
from habitlake.operators import analytics as AN
from habitlake.operators import checks as CK
from habitlake.operators import conform as CF
from habitlake.operators import facts as FA
from habitlake.operators import interpret as IN
from habitlake.operators import ingest as IG
from habitlake.operators import insights as IS
from habitlake.operators import marts as MA
from habitlake.operators import render as RE
from habitlake.plans import erasure as ER
from habitlake.plans import importing as IM
from habitlake.plans import jobs as JB
from habitlake.plans.store import Warehouse
from habitlake.session import checkpoint_root, scratch_path, use_utc
from habitlake.sources import feed as FD
from habitlake.sources.tables import Tables, table_path

DEFAULT_MONTH = "202602"


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def interpreted(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return IN.interpret_raw(t.raw_events, t.habits, DEFAULT_RULES_CONFIG)


# -- interpretation -------------------------------------------------------------------------------

def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send time, text and chat of every landed text message."""
    t = _tables(spark, data_dir)
    fields = IN.message_fields(t.raw_events)
    return fields.where(F.col("has_text")).select(
        "raw_event_id", "user_id", "message_id", "update_id", "sent_at", "text"
    )


def local_message_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local calendar day and month key of each text message."""
    t = _tables(spark, data_dir)
    fields = IN.message_fields(t.raw_events).where(F.col("has_text"))
    return fields.select(
        "raw_event_id", "sent_at",
        TM.local_date(F.col("sent_at")).alias("local_date"),
        TM.month_key(TM.local_date(F.col("sent_at"))).alias("month_date"),
    )


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Habit of each text message by the first matching keyword rule."""
    return IN.classified_rows(interpreted(spark, data_dir))


def checkmark_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done / not-done value of messages about done habits."""
    return IN.checkmark_rows(interpreted(spark, data_dir))


def sleep_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured value of sleep messages under the lenient number rules."""
    return IN.sleep_rows(interpreted(spark, data_dir))


def resolve_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension id of each classified message; unknown names are rejected."""
    return IN.resolved_rows(interpreted(spark, data_dir))


def interpreted_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate daily facts: local date, habit id and truncated value."""
    return IN.candidate_facts(interpreted(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text messages that cannot become facts, with their first reason."""
    return IN.rejected_payloads(interpreted(spark, data_dir))


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per user, local day and habit from all of RAW: the greatest update_id wins."""
    return FA.latest_facts(IN.candidate_facts(interpreted(spark, data_dir)))


def shared_outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW interpreted once into compact columns and checkpointed, for queries that read it several times."""
    checkpoint_root(spark)
    return IN.outcome_rows(interpreted(spark, data_dir)).checkpoint()


def update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every landed payload: fact, superseded, filtered or rejected."""
    rows = shared_outcome_rows(spark, data_dir)
    outcomes = FA.update_outcomes(rows, FA.latest_facts(IN.candidate_facts(rows)))
    return outcomes.select("raw_event_id", "outcome", "reason")


def trace_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored or replayed fact with the landed message behind it, and whether both sides agree."""
    t = _tables(spark, data_dir)
    return FA.trace(FA.current_facts(t.habits_logs), FA.traced_facts(interpreted(spark, data_dir)))


#: Other spellings of the keywords: (keyword, habit), in the order in which they are tried.
PROPOSED_RULES = (("gym", "gym"), ("Gym", "gym"), ("gimnasio", "gym"), ("leer", "leer"), ("Leer", "leer"), ("ingles", "ingles"),
                  ("inglés", "ingles"), ("INGLES", "ingles"), ("dormir", "dormir"), ("dormí", "dormir"))


def preview_rules_for(spark: SparkSession, data_dir: str, keywords: Sequence[str | tuple[str, str]]) -> DataFrame:
    t = _tables(spark, data_dir)
    checkpoint_root(spark)
    proposed = replace(DEFAULT_RULES_CONFIG, keywords=tuple(keywords))
    facts = IN.interpret_twice(t.raw_events, t.habits, DEFAULT_RULES_CONFIG, proposed).checkpoint()
    return FA.changed_facts(FA.latest_facts(facts.where("not proposed")), FA.latest_facts(facts.where("proposed")))


def preview_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts that would change if all of RAW were read with more spellings of the keywords. Nothing is written."""
    return preview_rules_for(spark, data_dir, PROPOSED_RULES)


def current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily facts, one row per key, repeated and conflicting rows resolved."""
    return FA.current_facts(_tables(spark, data_dir).habits_logs)


# -- marts ----------------------------------------------------------------------------------------

def month_to_date_for(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, data_dir)
    return MA.month_to_date(FA.current_facts(t.habits_logs), [month])


def month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date sums per user and habit for the default month."""
    return month_to_date_for(spark, data_dir)


def scored_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, data_dir)
    groups = MA.month_groups(FA.current_facts(t.habits_logs), t.habits, [month])
    return MA.scored_groups(groups, DEFAULT_SCORING)


def monthly_final_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value per user and habit: the mean for averaged habits, else the sum."""
    return scored_month(spark, data_dir).select(
        "user_id", "month_date", "habit_id", "final_value", F.col("n").alias("logged_days")
    )


def monthly_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month score against target, as the month close stores it."""
    return MA.monthly_compliance(scored_month(spark, data_dir))


def compliance_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month scores that cannot be stored (zero target, ratio out of range)."""
    return MA.compliance_rejects(scored_month(spark, data_dir))


def year_to_date_for(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, data_dir)
    return MA.year_to_date(t.monthly_report, t.habits, month)


def year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored ratio over the year to date and the month's ratio, per user and habit name."""
    return year_to_date_for(spark, data_dir)


def target_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh month and close month of each poll instant taken as a run instant."""
    t = _tables(spark, data_dir)
    return MA.target_months(t.feed_pages.select(F.col("polled_at").alias("as_of")).distinct())


# -- feed and landing -----------------------------------------------------------------------------

DEFAULT_RUN_ID = "scheduled__2026-04-14T02:00:00+00:00"
DEFAULT_LAND_AS_OF = "2026-04-15T02:00:00Z"


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_pages(FD.distinct_pages(_tables(spark, data_dir).feed_pages))


def unnest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered update, kept whole as JSON text."""
    return FD.unnest_updates(parsed_pages(spark, data_dir))


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll responses that yield no updates, with the reason."""
    return FD.page_rejects(parsed_pages(spark, data_dir))


def updates_since_cursor_for(spark: SparkSession, data_dir: str, cursor: int | None = None) -> DataFrame:
    return IG.since_cursor(unnest_responses(spark, data_dir), cursor)


def updates_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates a poll from the (absent) cursor returns: all of them."""
    return updates_since_cursor_for(spark, data_dir, None)


def next_cursor_for(spark: SparkSession, data_dir: str, cursor: int | None = None) -> DataFrame:
    return IG.next_cursor(updates_since_cursor_for(spark, data_dir, cursor), cursor)


def next_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor to save after a batch read with no cursor."""
    return next_cursor_for(spark, data_dir, None)


def keyed_updates(spark: SparkSession, data_dir: str, cursor: int | None = None) -> DataFrame:
    return IG.since_cursor(FD.unnest_updates(parsed_pages(spark, data_dir), with_keys=True), cursor)


def non_message_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered updates without a message id, rejected instead of landed."""
    return IG.non_message_updates(keyed_updates(spark, data_dir))


def first_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """First update of each chat message in the batch, with its number of copies."""
    return IG.first_per_message(keyed_updates(spark, data_dir)).select("user_id", "message_id", "update_id", "copies")


def _fresh_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy of each batch message not yet in RAW; the batch is checkpointed once and read by each step."""
    checkpoint_root(spark)
    firsts = IG.first_per_message(keyed_updates(spark, data_dir)).checkpoint()
    return IG.new_messages(firsts, _tables(spark, data_dir).raw_events)


def new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch messages whose chat and message id are not yet in RAW."""
    return _fresh_messages(spark, data_dir).select("user_id", "message_id", "update_id")


def stamp_raw_for(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN_ID,
                  as_of: str = DEFAULT_LAND_AS_OF) -> DataFrame:
    return IG.stamp_raw(_fresh_messages(spark, data_dir), run_id, TM.instant_literal(as_of))


def stamp_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW rows for the new messages of the feed."""
    return stamp_raw_for(spark, data_dir)


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """RAW after insert-if-absent of the feed's new messages, appended to a copy of raw_events."""
    wh = scratch_warehouse(spark, data_dir, "land-raw", ["raw_events"])
    JB.land_feed(wh, _tables(spark, data_dir).feed_pages, None, DEFAULT_RUN_ID, DEFAULT_LAND_AS_OF)
    return wh.read("raw_events").select("received_at", "data_source", "message_id", "run_id", "user_id", "update_id")


def run_payloads_for(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    raw = _tables(spark, data_dir).raw_events
    run_id = run_id or JB.latest_run(raw)
    return raw.where(F.col("run_id") == F.lit(run_id)).select("raw_event_id", "user_id", "update_id", "payload")


def run_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads landed by the latest run."""
    return run_payloads_for(spark, data_dir)


def drain_feed_for(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return IG.drain_polls(unnest_responses(spark, data_dir), limit)


def drain_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls of 100 updates that drain the feed from no cursor."""
    checkpoint_root(spark)
    return drain_feed_for(spark, data_dir)


# -- report rendering -----------------------------------------------------------------------------

def chart_metrics_for(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return RE.chart_metrics(year_to_date_for(spark, data_dir, month))


def chart_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar labels and heights of the year-to-date report rows."""
    return chart_metrics_for(spark, data_dir)


def habit_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HTML block per user and habit."""
    return RE.habit_blocks(chart_metrics(spark, data_dir))


def report_documents_for(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, data_dir)
    return RE.report_documents(RE.habit_blocks(chart_metrics_for(spark, data_dir, month)), t.recipients, month)


def report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HTML page per recipient user for the default month."""
    return report_documents_for(spark, data_dir)


def recipient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned report addresses and whether each can receive mail."""
    return RE.recipient_addresses(_tables(spark, data_dir).recipients)


def report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mails of the default month written to the outbox, one per valid recipient."""
    wh = scratch_warehouse(spark, data_dir, "outbox", ["monthly_report", "habits", "recipients"])
    return JB.monthly_mailing(wh, None, month=DEFAULT_MONTH)


# -- jobs over a scratch copy of the tables -------------------------------------------------------

ALL_TABLES = ["feed_pages", "raw_events", "raw_export", "habits", "habits_logs", "monthly_progress", "monthly_report", "recipients"]
DEFAULT_FORGOTTEN = (5281904377, -1002193846551)
DAILY_TABLES = ["raw_events", "habits", "habits_logs", "monthly_progress"]


def scratch_warehouse(spark: SparkSession, data_dir: str, label: str, tables: list[str] | None = None) -> Warehouse:
    """A new warehouse in the shared checkpoint folder, seeded with the tables of ``data_dir``."""
    use_utc(spark)
    return Warehouse.seed(spark, data_dir, scratch_path(spark, label), ALL_TABLES if tables is None else tables)


def land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing step: appends the feed's new messages to RAW and saves the cursor; returns the appended rows."""
    wh = scratch_warehouse(spark, data_dir, "land-feed", ["raw_events"])
    return JB.land_feed(wh, _tables(spark, data_dir).feed_pages, None, DEFAULT_RUN_ID, DEFAULT_LAND_AS_OF)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily job end to end; returns the final habits_logs."""
    wh = scratch_warehouse(spark, data_dir, "daily-load", DAILY_TABLES)
    return JB.daily_load(wh, _tables(spark, data_dir).feed_pages, None, DEFAULT_RUN_ID, DEFAULT_LAND_AS_OF)


def daily_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily job stopped at each of its writes in turn and run again with the same run id."""
    wh = scratch_warehouse(spark, data_dir, "daily-load-rerun", DAILY_TABLES)
    pages = _tables(spark, data_dir).feed_pages
    for point in JB.STOP_POINTS:
        try:
            JB.daily_load(wh, pages, None, DEFAULT_RUN_ID, DEFAULT_LAND_AS_OF, stop_after=point)
        except JB.JobStopped:
            continue
    return JB.daily_load(wh, pages, None, DEFAULT_RUN_ID, DEFAULT_LAND_AS_OF)


def import_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """An older deployment's RAW dump landed in RAW and the facts; returns what became of every line."""
    wh = scratch_warehouse(spark, data_dir, "import-export", ["raw_events", "habits", "habits_logs"])
    return IM.import_raw_export(wh, _tables(spark, data_dir).raw_export, DEFAULT_LAND_AS_OF)


def forget_users_for(spark: SparkSession, data_dir: str, users: Sequence[int]) -> DataFrame:
    return ER.forget_users(scratch_warehouse(spark, data_dir, "forget-users"), users)


def forget_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two users erased from every table; returns the rows removed, changed and left in each."""
    return forget_users_for(spark, data_dir, DEFAULT_FORGOTTEN)


def apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily facts corrected after users edited their messages: the value without and with the edits."""
    wh = scratch_warehouse(spark, data_dir, "apply-edits", ["raw_events", "habits", "habits_logs"])
    return JB.apply_edits(wh, _tables(spark, data_dir).feed_pages, None, DEFAULT_RUN_ID, DEFAULT_LAND_AS_OF)


def fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each daily fact has had, and when it held."""
    return JB.record_history(scratch_warehouse(spark, data_dir, "fact-history", ["raw_events", "habits"]))


def load_run_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert of the latest run's facts; returns the stored rows of the keys it produced."""
    wh = scratch_warehouse(spark, data_dir, "load-run-facts", ["raw_events", "habits", "habits_logs"])
    return JB.load_run_facts(wh)


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """habits_logs after upserting the latest run's facts (a newer update wins), as written."""
    wh = scratch_warehouse(spark, data_dir, "upsert-facts", ["raw_events", "habits", "habits_logs"])
    JB.load_run_facts(wh)
    return FA.current_facts(wh.read("habits_logs"))


def upsert_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """monthly_progress after merging the default month's totals, stamped with the refresh instant."""
    wh = scratch_warehouse(spark, data_dir, "upsert-progress", ["habits_logs", "monthly_progress"])
    JB.refresh_progress(wh, [DEFAULT_MONTH], "2026-03-01T09:00:00Z")
    return wh.read("monthly_progress")


def upsert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """monthly_report after merging the default month's scores."""
    wh = scratch_warehouse(spark, data_dir, "upsert-report", ["habits_logs", "habits", "monthly_report"])
    JB.close_months(wh, [DEFAULT_MONTH], "2026-03-06T05:00:00Z")
    return wh.read("monthly_report")


def refresh_month_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily progress refresh for the as-of month; returns the whole monthly_progress."""
    wh = scratch_warehouse(spark, data_dir, "refresh-progress", ["habits_logs", "monthly_progress"])
    JB.refresh_month_progress(wh, "2026-03-01T09:00:00Z")
    return wh.read("monthly_progress")


def month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month close of the as-of instant's close month; returns the whole monthly_report."""
    wh = scratch_warehouse(spark, data_dir, "month-close", ["habits_logs", "habits", "monthly_report"])
    return JB.month_close(wh, "2026-03-01T05:00:00Z")


def monthly_mailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date report pages for the close month written to the outbox."""
    wh = scratch_warehouse(spark, data_dir, "mailing", ["monthly_report", "habits", "recipients"])
    return JB.monthly_mailing(wh, "2026-03-01T05:00:00Z")


def replay_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """All daily facts rebuilt from the whole RAW layer (habits_logs overwritten)."""
    wh = scratch_warehouse(spark, data_dir, "replay", ["raw_events", "habits", "habits_logs"])
    return JB.replay_raw(wh).select(*FA.FACT_COLUMNS)


def restate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress and scores recomputed for January and February 2026; returns monthly_report."""
    wh = scratch_warehouse(spark, data_dir, "restate",
                           ["habits_logs", "habits", "monthly_progress", "monthly_report"])
    return JB.restate_months(wh, ["202601", "202602"], "2026-04-15T05:00:00Z")


def rebuild_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts backfilled for every month with facts; returns monthly_progress."""
    wh = scratch_warehouse(spark, data_dir, "rebuild",
                           ["habits_logs", "habits", "monthly_progress", "monthly_report"])
    return JB.rebuild_marts(wh, "2026-04-15T05:00:00Z")


# -- validation and audits ------------------------------------------------------------------------

CHECKED_TABLES = ["raw_events", "habits", "habits_logs", "monthly_progress", "monthly_report"]


def _checked(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, data_dir)
    return {name: getattr(t, name) for name in CHECKED_TABLES}


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values breaking declared column domains, counted per table and rule."""
    return CK.domain_violations(_checked(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and mart rows pointing at a habit id missing from the dimension."""
    tables = _checked(spark, data_dir)
    return CK.orphan_rows(tables, tables["habits"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one row in tables whose keys should be unique."""
    return CK.duplicate_keys(_checked(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary of domain, reference and uniqueness failures per table and check, written for load gates."""
    return JB.write_violations(scratch_warehouse(spark, data_dir, "violations", CHECKED_TABLES))


def repair_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and marts repaired; returns how many rows were set aside, for each key and reason."""
    return JB.repair_tables(scratch_warehouse(spark, data_dir, "repair", ["habits", *CK.REFERENCING]))


def conform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five tables read with the types of their files and written in their declared ones.

    Returns, for each column, the values lost by the cast and the defaults filled.
    """
    wh = scratch_warehouse(spark, data_dir, "conform", [])
    return reduce(DataFrame.unionByName, [
        JB.conform_table(wh, name, spark.read.parquet(table_path(data_dir, name)), "2026-04-15T05:00:00Z") for name in CHECKED_TABLES])


def progress_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored month-to-date totals that differ from a recomputation from the stored facts."""
    t = _tables(spark, data_dir)
    return CK.progress_drift(t.monthly_progress, MA.month_to_date(FA.current_facts(t.habits_logs), None))


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored month scores that differ from a recomputation with today's facts and targets."""
    t = _tables(spark, data_dir)
    report = t.monthly_report
    scored = MA.scored_groups(MA.month_groups(FA.current_facts(t.habits_logs), t.habits, None))
    stored_months = report.select("month_date").distinct()
    recomputed = MA.monthly_compliance(scored).join(F.broadcast(stored_months), "month_date", "left_semi")
    return CK.report_drift(report, recomputed)


def stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed months that received facts after they were scored."""
    t = _tables(spark, data_dir)
    rows = IN.interpret_raw(t.raw_events, t.habits)
    candidates = rows.where(F.col("status") == "candidate").select(
        "user_id", F.col("local_date").alias("date"), "received_at")
    return CK.stale_months(candidates, t.monthly_report)


# -- analytics ------------------------------------------------------------------------------------

def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payloads per landing run, outcome and reason."""
    rows = shared_outcome_rows(spark, data_dir)
    outcomes = FA.update_outcomes(rows, FA.latest_facts(IN.candidate_facts(rows)))
    return AN.reject_summary(outcomes)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing delay of messages per local send day."""
    t = _tables(spark, data_dir)
    rows = IN.message_fields(t.raw_events).withColumn("local_date", TM.local_date(F.col("sent_at")))
    return AN.late_arrivals(rows)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, facts, done facts and totals per local day and habit."""
    return AN.daily_activity(FA.current_facts(_tables(spark, data_dir).habits_logs))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll quality per UTC day."""
    return AN.feed_health(parsed_pages(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per local month of text messages."""
    t = _tables(spark, data_dir)
    rows = IN.message_fields(t.raw_events).withColumn(
        "month_date", TM.month_key(TM.local_date(F.col("sent_at"))))
    return AN.approx_active_users(rows)


def approx_sleep_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of logged sleep hours per month."""
    t = _tables(spark, data_dir)
    return AN.approx_quantiles(FA.current_facts(t.habits_logs), t.habits, DEFAULT_RULES_CONFIG.measured_habit)


def unmatched_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts that matched no habit rule, by how often and by how many users."""
    return AN.unmatched_texts(interpreted(spark, data_dir))


def monthly_ratio_pivot_for(spark: SparkSession, data_dir: str, year: str = "2025") -> DataFrame:
    t = _tables(spark, data_dir)
    return AN.monthly_ratio_pivot(t.monthly_report, t.habits, year)


def monthly_ratio_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored compliance ratios of 2025 side by side, one column per month."""
    return monthly_ratio_pivot_for(spark, data_dir)


def ignored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed edits that would change the fact of the landed original message."""
    t = _tables(spark, data_dir)
    text_rows = IN.message_fields(t.raw_events).where(F.col("has_text")).select(
        "user_id", "message_id", "update_id", "text")
    return AN.ignored_edits(unnest_responses(spark, data_dir), text_rows)


def month_end_forecast_for(spark: SparkSession, data_dir: str, month: str | None = None,
                           as_of_day: int | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    facts = FA.current_facts(t.habits_logs)
    if month is None or as_of_day is None:
        last = facts.agg(F.max("date").alias("d")).collect()[0].d
        month = month or last.strftime("%Y%m")
        as_of_day = as_of_day or last.day
    return AN.month_end_forecast(facts, t.habits, t.monthly_report, month, as_of_day)


def month_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-month forecast for the latest month with facts, as of its latest logged day."""
    return month_end_forecast_for(spark, data_dir)


def replay_runs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts after applying every landing run in landing order, from an empty fact table."""
    t = _tables(spark, data_dir)
    checkpoint_root(spark)
    return FA.fold_runs_in_order(IN.interpret_raw(t.raw_events, t.habits))


# -- streaming ------------------------------------------------------------------------------------


def habit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and latest run of consecutive done days per user and habit, from the stored facts."""
    return AN.habit_streaks(FA.current_facts(_tables(spark, data_dir).habits_logs))


def weekday_profile_for(spark: SparkSession, data_dir: str, year: str = "2025") -> DataFrame:
    return AN.weekday_profile(FA.current_facts(_tables(spark, data_dir).habits_logs), year)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done share per user, habit and local weekday over 2025, from the stored facts."""
    return weekday_profile_for(spark, data_dir)


def target_suggestions_for(spark: SparkSession, data_dir: str, month: str = "202603", months: int = 3) -> DataFrame:
    t = _tables(spark, data_dir)
    return AN.target_suggestions(FA.current_facts(t.habits_logs), t.habits, month, months)


def target_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per habit, the monthly value the median user reached in the three months before March 2026."""
    return target_suggestions_for(spark, data_dir)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users still logging, by the month they started and the months since."""
    return AN.retention_cohorts(FA.current_facts(_tables(spark, data_dir).habits_logs))


def sleep_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often users keep their other habits on days after enough sleep."""
    t = _tables(spark, data_dir)
    return IS.sleep_effect(FA.current_facts(t.habits_logs), t.habits)


def group_standings_for(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    t = _tables(spark, data_dir)
    return IS.group_standings(t.raw_events, t.habits, month)


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the members of each group chat did in the default month."""
    return group_standings_for(spark, data_dir)


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of unmatched messages that are one slip or less away from a keyword, to be tried with ``preview_rules``."""
    return IS.suggest_rules(interpreted(spark, data_dir))


def reminder_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reminders of 28 February 2026 for habits that users logged in the week before but not on that day."""
    return JB.reminder_outbox(scratch_warehouse(spark, data_dir, "reminders", ["habits", "habits_logs"]), dt.date(2026, 2, 28))


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each user active by 31 January 2026 logs nothing in the four weeks after, by a model saved for later days."""
    wh = scratch_warehouse(spark, data_dir, "dropout", ["habits_logs"])
    return JB.dropout_risk(wh, dt.date(2026, 1, 31))
