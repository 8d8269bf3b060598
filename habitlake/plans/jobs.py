"""The daily and monthly jobs over a ``Warehouse``.

Daily load (safe to retry with the same run id):
  1. land: feed pages from the cursor -> one RAW row per new chat message,
     appended; the next cursor is saved only after the append succeeded.
  2. load the run: RAW rows of that run -> daily facts, upserted into
     habits_logs for the months they touch (facts are read back from RAW by
     run id, so a retry after a stop still builds them).
  3. refresh month-to-date progress for the as-of month.
Month close: score the close month and upsert monthly_report.
Monthly mailing: year-to-date report pages written to the outbox.
Replay, restate and rebuild recompute facts and marts from what is stored.

No job reads the wall clock: run instants are parameters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.config import DEFAULT_RULES_CONFIG, DEFAULT_SCORING, Rules, Scoring
from habitlake.functions import time as TM
from habitlake.operators import analytics as AN
from habitlake.operators import checks as CK
from habitlake.operators import conform as CF
from habitlake.operators import edits as ED
from habitlake.operators import facts as FA
from habitlake.operators import ingest as IG
from habitlake.operators import interpret as IN
from habitlake.operators import marts as MA
from habitlake.operators import render as RE
from habitlake.operators import repair as RP
from habitlake.plans import raw_layer as RL
from habitlake.plans.store import Warehouse
from habitlake.sources import feed as FD

Instant = str | dt.datetime

# Points at which a daily load can be stopped on purpose, in order.
STOP_POINTS = ("before_raw_write", "raw_append", "cursor_save", "facts_upsert", "progress_upsert")


class JobStopped(RuntimeError):
    """Raised when a job is stopped at a requested point (used to exercise restarts)."""


class ConstraintsBroken(RuntimeError):
    """Stored tables break constraints that a job depends on."""


def _checkpoint(stop_after: str | None, point: str) -> None:
    if stop_after == point:
        raise JobStopped(point)


def _months_of(facts: DataFrame) -> list[str]:
    """Distinct yyyyMM months of fact dates (a handful of values per run)."""
    rows = facts.select(TM.month_key(F.col("date")).alias("m")).distinct().collect()
    return sorted(r.m for r in rows if r.m is not None)


# -- landing --------------------------------------------------------------------------------------

def land_feed(wh: Warehouse, pages: DataFrame, cursor: int | None, run_id: str, as_of: Instant,
              stop_after: str | None = None) -> DataFrame:
    """Append new feed messages to raw_events and save the next cursor; returns the appended rows.

    Unreadable pages and non-message updates are quarantined under the run id.
    Landing again with the same inputs appends nothing, because every message
    key already in RAW is skipped. New messages are found by their keys, and only
    their payloads are shuffled and written. Copies of a page need no step of their
    own, as each update is kept once.
    """
    parsed = wh.stage(FD.parse_pages(pages).drop("body"), "pages")
    keyed = wh.stage(IG.since_cursor(FD.update_keys(parsed), cursor), "updates")
    fresh = wh.stage(RL.new_messages(wh, IG.first_update_ids(keyed)), "new-updates")
    stamped = wh.stage(IG.stamp_raw(FD.with_payloads(fresh, parsed), run_id, TM.instant_literal(as_of)), "landed")
    rejects = FD.page_rejects(parsed).select(
        F.lit("page").alias("source"), F.col("page_id").cast("string").alias("item"), "reason"
    ).unionByName(
        IG.non_message_updates(keyed).select(
            F.lit("update").alias("source"), F.col("update_id").cast("string").alias("item"), "reason"
        )
    )
    wh.add_run_rejects(f"{run_id}#feed", rejects)
    _checkpoint(stop_after, "before_raw_write")
    RL.append_raw(wh, stamped, [(run_id, TM.parse_instant(as_of).astimezone(dt.timezone.utc).date())])
    _checkpoint(stop_after, "raw_append")
    wh.save_cursor(IG.next_cursor(keyed, cursor))
    _checkpoint(stop_after, "cursor_save")
    return stamped


# -- facts ----------------------------------------------------------------------------------------

def store_months(wh: Warehouse, name: str, rows: DataFrame, months: Sequence[str], may_empty: bool = False) -> None:
    """Replace ``months`` of a table; with ``may_empty`` some of them may have no row left.

    Once tables were repaired, rows that would break one again are set aside instead.
    """
    if not wh.exists("set_aside"):
        return wh.replace_months(name, rows, months if may_empty else ())
    habits, batch = wh.read("habits"), f"{_stored_as(wh, name)}-loads"
    aside = wh.stage(RP.breaking_rows(name, rows, habits), "set-aside")
    before = wh.read("set_aside").where(F.col("batch") == batch).drop("batch")
    wh.replace_partition("set_aside", batch, before.unionByName(aside).distinct())
    wh.replace_months(name, RP.sound_rows(name, rows, habits), months)


def _stored_as(wh: Warehouse, name: str) -> str:
    """Name of the table's folder, which changes when the whole table is replaced."""
    return wh.path(name).rsplit("/", 1)[-1]


def repair_tables(wh: Warehouse) -> DataFrame:
    """Set aside the rows that break a key or reference of the facts and marts; returns how many, for each key and reason.

    They stay in table ``set_aside``. A table is replaced only after its rows were set aside there, under the name of the
    version that held them, so a repair that stopped can run again. From then on loads set such rows aside too.
    """
    habits, batches = wh.read("habits"), []
    for name in CK.REFERENCING:
        batches.append(_stored_as(wh, name))
        rows = wh.read(name)
        wh.replace_partition("set_aside", batches[-1], RP.breaking_rows(name, rows, habits))
        if not wh.read("set_aside").where(F.col("batch") == batches[-1]).isEmpty():
            wh.overwrite(name, RP.sound_rows(name, rows, habits))
    return RP.summary(wh.read("set_aside").where(F.col("batch").isin(batches)))


def _landed_facts(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status") == "candidate").select(
        "user_id", F.col("local_date").alias("date"), "habit_id", "value", "update_id", F.col("received_at").alias("valid_from"))


def record_history(wh: Warehouse, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Write every value that each fact has had, from all of RAW. From then on loads extend the table."""
    wh.overwrite("fact_history", FA.fact_periods(_landed_facts(IN.interpret_raw(wh.read("raw_events"), wh.read("habits"), rules))))
    return wh.read("fact_history")


def extend_history(wh: Warehouse, rows: DataFrame) -> None:
    """Add the candidate facts of one load to ``fact_history``, if that is kept. Adding them again changes nothing."""
    if not wh.exists("fact_history"):
        return
    new = _landed_facts(rows)
    if months := _months_of(new):
        old = wh.read_months("fact_history", months).drop("valid_to")
        wh.replace_months("fact_history", FA.fact_periods(old.unionByName(new)))


def apply_edits(wh: Warehouse, pages: DataFrame, cursor: int | None, run_id: str, as_of: Instant,
                rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Land the feed, then correct the stored facts of edited messages; returns the facts that edits change.

    Only the days of edited messages are read again. A fact whose message no longer gives one is withdrawn, and an earlier
    message of that day may count again. Applying the same edits again changes nothing.
    """
    land_feed(wh, pages, cursor, run_id, as_of)
    raw, habits = wh.read("raw_events"), wh.read("habits")
    polled = FD.unnest_updates(FD.parse_pages(FD.distinct_pages(pages)))
    edits = wh.stage(ED.latest_edits(polled.select("payload").unionByName(raw.select("payload"))), "edits")
    texts = ED.dated_texts(IN.message_fields(raw), rules)
    days = wh.stage(ED.edited_days(texts, edits), "edited-days")
    read = wh.stage(ED.read_both_ways(texts, days, edits, habits, rules), "edited-facts")
    new = FA.latest_facts(read.where("edited"))
    changed = FA.changed_facts(FA.latest_facts(read.where("not edited")), new)
    if months := _months_of(changed):
        stored = FA.current_facts(wh.read_months("habits_logs", months))
        kept = stored.join(changed, FA.FACT_KEY, "left_anti")
        corrected = kept.unionByName(new.join(changed, FA.FACT_KEY, "left_semi").select(*kept.columns))
        store_months(wh, "habits_logs", corrected, months, may_empty=True)
    return changed


def upsert_fact_months(wh: Warehouse, new: DataFrame) -> DataFrame:
    """Merge reduced facts into habits_logs, rewriting only the months they touch; returns the merged rows."""
    months = _months_of(new)
    if not months:
        return new.limit(0)
    merged = FA.merge_facts(wh.read_months("habits_logs", months), new)
    store_months(wh, "habits_logs", merged, months)
    return wh.read_months("habits_logs", months)


def load_run_facts(wh: Warehouse, run_id: str | None = None, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Interpret one run's payloads and upsert the facts; returns the stored rows of the keys it produced."""
    run_id = run_id or latest_run(wh.read("raw_events"))
    rows = wh.stage(IN.outcome_rows(IN.interpret_raw(wh.read_run(run_id), wh.read("habits"), rules)), "run-rows")
    new = wh.stage(FA.latest_facts(IN.candidate_facts(rows)), "run-facts")
    wh.replace_run_rejects(f"{run_id}#facts", IN.payload_quarantine(rows))
    extend_history(wh, rows)
    merged = upsert_fact_months(wh, new)
    return FA.merged_keys_only(FA.current_facts(merged), new)


def latest_run(raw: DataFrame) -> str | None:
    """run_id of the most recently received RAW row (ties: the greatest run_id)."""
    row = raw.agg(F.max(F.struct("received_at", "run_id")).alias("w")).collect()[0].w
    return row.run_id if row is not None else None


# -- marts ----------------------------------------------------------------------------------------

def refresh_progress(wh: Warehouse, months: Sequence[str], as_of: Instant) -> DataFrame:
    """Upsert month-to-date totals of ``months`` into monthly_progress; returns those months' rows."""
    months = list(months)
    totals = MA.month_to_date(FA.current_facts(wh.read_months("habits_logs", months)), months)
    stored = wh.read_months("monthly_progress", months)
    merged = MA.upsert_progress(stored, totals, TM.instant_literal(as_of))
    store_months(wh, "monthly_progress", merged, months)
    return wh.read_months("monthly_progress", months)


def refresh_month_progress(wh: Warehouse, as_of: Instant) -> DataFrame:
    """Daily refresh: the progress month of ``as_of`` only."""
    return refresh_progress(wh, [TM.progress_month_of(as_of)], as_of)


def close_months(wh: Warehouse, months: Sequence[str], as_of: Instant, scoring: Scoring = DEFAULT_SCORING
                 ) -> DataFrame:
    """Score ``months`` and upsert monthly_report; rejected groups are quarantined. Returns those months' rows."""
    months = list(months)
    facts = FA.current_facts(wh.read_months("habits_logs", months))
    scored = wh.stage(MA.scored_groups(MA.month_groups(facts, wh.read("habits"), months), scoring), "scores")
    stamp = TM.instant_literal(as_of)
    stored = wh.read_months("monthly_report", months)
    merged = MA.upsert_report(stored, MA.monthly_compliance(scored), stamp)
    rejects = MA.compliance_rejects(scored).select(
        F.lit("score").alias("source"),
        F.concat_ws("|", F.col("user_id").cast("string"), "month_date", F.col("habit_id").cast("string")).alias("item"),
        "reason", F.concat(F.lit("close#"), "month_date").alias("run_id"),
    )
    wh.replace_rejects([f"close#{m}" for m in months], rejects)
    store_months(wh, "monthly_report", merged, months)
    return wh.read_months("monthly_report", months)


def month_close(wh: Warehouse, as_of: Instant, month: str | None = None, scoring: Scoring = DEFAULT_SCORING,
                blocking: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Close the month of ``as_of`` (or ``month``); returns the whole monthly_report.

    With ``blocking`` checks (see ``require_clean``) the tables are checked first, and the month stays open if one fails.
    """
    if blocking:
        write_violations(wh)
        require_clean(wh, blocking)
    close_months(wh, [month or TM.close_month_of(as_of)], as_of, scoring)
    return wh.read("monthly_report")


def restate_months(wh: Warehouse, months: Sequence[str], as_of: Instant, scoring: Scoring = DEFAULT_SCORING
                   ) -> DataFrame:
    """Recompute progress and scores of explicit months; returns the whole monthly_report."""
    months = sorted(set(months))
    if months:
        refresh_progress(wh, months, as_of)
        close_months(wh, months, as_of, scoring)
    return wh.read("monthly_report")


def rebuild_marts(wh: Warehouse, as_of: Instant, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Restate every month that has stored facts; returns the whole monthly_progress."""
    restate_months(wh, _months_of(wh.read("habits_logs")), as_of, scoring)
    return wh.read("monthly_progress")


def conform_table(wh: Warehouse, name: str, rows: DataFrame, as_of: Instant) -> DataFrame:
    """Store loosely typed ``rows`` as table ``name`` with its declared types and defaults.

    Returns, for each column, how many values didn't fit and how many defaults were filled.
    """
    conformed = CF.conform(rows, name, TM.instant_literal(as_of)).checkpoint()
    wh.overwrite(name, conformed)
    return CF.conform_summary(conformed, name)


def dropout_risk(wh: Warehouse, day: dt.date, fit: bool = True) -> DataFrame:
    """Score the users active by ``day``. The model is fitted and saved first, or with ``fit`` false the saved one is used."""
    from pyspark.ml import PipelineModel

    facts = FA.current_facts(wh.read("habits_logs"))
    path = f"{wh.root}/_models/dropout"
    if fit:
        AN.fit_dropout_model(facts, day).write().overwrite().save(path)
    return AN.dropout_risk(facts, PipelineModel.load(path), day)


def write_violations(wh: Warehouse) -> DataFrame:
    """Check all stored tables and keep the summary as table ``violations``: (table_name, check_name, count)."""
    tables = {name: wh.read(name) for name in ("raw_events", "habits", "habits_logs", "monthly_progress", "monthly_report")}
    wh.overwrite("violations", CK.constraint_violations(
        CK.domain_violations(tables), CK.orphan_rows(tables, tables["habits"]), CK.duplicate_keys(tables)))
    return wh.read("violations")


def require_clean(wh: Warehouse, blocking: Sequence[tuple[str, str]]) -> None:
    """Raise ``ConstraintsBroken`` if the last ``write_violations`` found any of the ``blocking`` (table, check name) pairs."""
    found = [tuple(r) for r in wh.read("violations").collect()]  # a row for each check at most
    if broken := [r for r in found if r[:2] in set(blocking)]:
        raise ConstraintsBroken(broken)


def reminder_outbox(wh: Warehouse, day: dt.date, look_back: int = 7) -> DataFrame:
    """Write the reminders of one local day, replacing those written for it before; returns them."""
    facts = wh.read_months("habits_logs", sorted({(day - dt.timedelta(k)).strftime("%Y%m") for k in range(look_back + 1)}))
    wh.replace_partition("reminders", day.isoformat(), AN.reminders(FA.current_facts(facts), wh.read("habits"), day, look_back))
    return wh.read("reminders").where(F.col("day") == F.lit(day)).drop("day")


def monthly_mailing(wh: Warehouse, as_of: Instant | None, month: str | None = None) -> DataFrame:
    """Render the close month's report (or ``month``'s) for every recipient with a valid address into the outbox.

    Running it again for the same month replaces that month's outbox rows.
    """
    month = month or TM.close_month_of(as_of)
    ytd = MA.year_to_date(wh.read("monthly_report"), wh.read("habits"), month)
    recipients = wh.read("recipients")
    documents = RE.report_documents(RE.habit_blocks(RE.chart_metrics(ytd)), recipients, month)
    addresses = RE.recipient_addresses(recipients)
    outbox = RE.report_outbox(documents, addresses)
    invalid = addresses.where(~F.col("valid")).select(
        F.lit("recipient").alias("source"), F.col("user_id").cast("string").alias("item"),
        F.lit("invalid_address").alias("reason"),
    )
    wh.replace_run_rejects(f"mailing#{month}", invalid)
    wh.replace_months("outbox", outbox, [month])
    return wh.read_months("outbox", [month])


# -- composite ------------------------------------------------------------------------------------

def daily_load(wh: Warehouse, pages: DataFrame, cursor: int | None, run_id: str, as_of: Instant,
               rules: Rules = DEFAULT_RULES_CONFIG, stop_after: str | None = None) -> DataFrame:
    """Land, load the run's facts, refresh the as-of month's progress; returns the final habits_logs.

    ``stop_after`` names a point of ``STOP_POINTS`` at which to stop with
    ``JobStopped``; running again with the same run id completes the load.
    """
    land_feed(wh, pages, cursor, run_id, as_of, stop_after)
    load_run_facts(wh, run_id, rules)
    _checkpoint(stop_after, "facts_upsert")
    refresh_month_progress(wh, as_of)
    _checkpoint(stop_after, "progress_upsert")
    return FA.current_facts(wh.read("habits_logs"))


def replay_raw(wh: Warehouse, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Rebuild habits_logs from the whole RAW layer; returns the rebuilt facts."""
    raw = wh.read("raw_events")
    rows = wh.stage(IN.outcome_rows(IN.interpret_raw(raw, wh.read("habits"), rules)), "replay-rows")
    facts = wh.stage(FA.latest_facts(IN.candidate_facts(rows)), "replay")
    wh.replace_run_rejects("replay", IN.payload_quarantine(rows))
    wh.overwrite("habits_logs", facts)
    return wh.read("habits_logs")
