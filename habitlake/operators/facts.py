"""Daily fact reduction, the stored-fact view and the keyed fact upsert.

A fact key is (user_id, date, habit_id). "Latest" always means the greatest
update_id, never scan or arrival order, so replaying an old run cannot undo a
newer value and results do not depend on partitioning. All reductions are
``groupBy`` aggregates with partial (map-side) aggregation, so a hot user or
day is pre-reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FACT_KEY = ["user_id", "date", "habit_id"]
FACT_COLUMNS = ["date", "value", "habit_id", "user_id", "update_id"]


# Winner selection packs (update_id, stored flag, value) into one exact decimal ordering key, so the
# reductions run as hash aggregates (max_by) instead of sorting on a struct:
#   key = update_id * 10^7 + stored * 10^6 + (value in hundredths + 500000)
# A NULL update_id takes a value below every bigint, so it ranks lowest.
_ID_SCALE = 10**7
_FLAG_SCALE = 10**6
_VALUE_OFFSET = 500_000
_NO_ID = -(2**63) - 1


def _high_part(key: Column, scale: int) -> Column:
    """Exact integer ``key div scale`` for a decimal key whose low part is non-negative."""
    return ((key - F.pmod(key, F.lit(scale))) / F.lit(scale)).cast("decimal(38,0)")


def _no_id() -> Column:
    return F.lit(str(_NO_ID)).cast("decimal(38,0)")


def _rank_key(stored: Column | None = None) -> Column:
    uid = F.coalesce(F.col("update_id").cast("decimal(38,0)"), _no_id())
    flag = (stored if stored is not None else F.lit(0)).cast("decimal(38,0)")
    slot = ((F.col("value") * 100).cast("long") + _VALUE_OFFSET).cast("decimal(38,0)")
    return uid * F.lit(_ID_SCALE) + flag * F.lit(_FLAG_SCALE) + slot


def _reduce(rows: DataFrame, key: Column, by: Sequence[str] = ("date", "habit_id", "user_id")) -> DataFrame:
    # The id leads the key, so the winner's is the greatest. Taking it directly is much cheaper than unpacking the key.
    valued_id = F.when(F.col("value").isNotNull(), F.col("update_id"))
    return rows.groupBy(*by).agg(F.max_by("value", key).alias("value"), F.max(valued_id).alias("update_id")).select(
        by[0], "value", *by[1:], "update_id")


def latest_facts(candidates: DataFrame, by: Sequence[str] = ("date", "habit_id", "user_id")) -> DataFrame:
    """One fact per key: the candidate with the greatest update_id (ties: the greatest value)."""
    return _reduce(candidates, _rank_key(), by)


HISTORY_COLUMNS = [*FACT_KEY, "valid_from", "valid_to", "value", "update_id"]


def fact_periods(landed: DataFrame) -> DataFrame:
    """Every value that a fact has had, and from when until when it held.

    ``landed`` are candidate facts with the instant ``valid_from`` at which each landed. An update takes over when it lands,
    unless a greater one has landed by then. One that landed repeatedly counts at its earliest. Periods are valid input too:
    joined with candidates of later loads they give the same result as all candidates at once.
    """
    once = landed.groupBy(*FACT_KEY, "update_id").agg(
        F.min(F.struct("valid_from", (-F.col("value")).alias("v"))).alias("first")).select(
        *FACT_KEY, "update_id", "first.valid_from", (-F.col("first.v")).cast("decimal(5,2)").alias("value"))
    key = Window.partitionBy(*FACT_KEY)
    arrival = key.orderBy("valid_from", F.desc("update_id"))
    before = F.max("update_id").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    held = once.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("update_id") > F.col("_before")))
    return held.withColumn("valid_to", F.lead("valid_from").over(key.orderBy("valid_from"))).select(*HISTORY_COLUMNS)


def current_facts(logs: DataFrame) -> DataFrame:
    """Stored facts as one row per key: greatest update_id (NULL lowest), then greatest value."""
    return _reduce(logs, _rank_key())


def merge_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` facts into ``old``, whose repeated rows count as in ``current_facts``.

    A new row wins when its update_id is greater than the stored one or the
    stored one is NULL; on an equal update_id the stored row stays. Keys only
    in one side keep their row. Empty ``new`` leaves ``old`` as it is.
    """
    tagged = old.select(*FACT_COLUMNS, F.lit(1).alias("stored")).unionByName(
        new.select(*FACT_COLUMNS, F.lit(0).alias("stored"))
    )
    return _reduce(tagged, _rank_key(F.col("stored")))


def merged_keys_only(merged: DataFrame, new: DataFrame) -> DataFrame:
    """The merged rows of the keys that ``new`` produced."""
    return merged.join(new.select(*FACT_KEY).distinct(), FACT_KEY, "left_semi").select(*FACT_COLUMNS)


def traced_facts(interpreted: DataFrame) -> DataFrame:
    """The facts of ``latest_facts`` with the RAW row behind each: that of its update, the first if it landed repeatedly."""
    landed = interpreted.where(F.col("status") == "candidate").withColumnRenamed("local_date", "date").groupBy(
        *FACT_KEY, "update_id").agg(F.max("value").alias("value"), F.min(F.struct("received_at", "raw_event_id", "run_id")).alias("row"))
    return landed.groupBy(*FACT_KEY).agg(F.max_by(F.struct("value", "row"), "update_id").alias("w")).select(
        *FACT_KEY, "w.value", "w.row.raw_event_id", "w.row.run_id")


def trace(stored: DataFrame, traced: DataFrame) -> DataFrame:
    """Every fact that is stored or follows from RAW, both values, and whether they agree.

    ``status`` is confirmed, different, untraced (no landed message explains the stored fact) or unloaded (not stored).
    """
    both = stored.select(*FACT_KEY, F.col("value").alias("stored_value")).join(
        traced.withColumnRenamed("value", "replayed_value"), FACT_KEY, "full")
    status = (F.when(F.col("replayed_value").isNull(), "untraced").when(F.col("stored_value").isNull(), "unloaded")
              .when(F.col("stored_value") == F.col("replayed_value"), "confirmed").otherwise("different"))
    return both.select(*FACT_KEY, "stored_value", "replayed_value", status.alias("status"), "raw_event_id", "run_id")


def changed_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose value differs between two sets of facts, or that only one of them has."""
    both = old.select(*FACT_KEY, F.col("value").alias("old_value")).join(
        new.select(*FACT_KEY, F.col("value").alias("new_value")), FACT_KEY, "full")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def update_outcomes(interpreted: DataFrame, facts: DataFrame) -> DataFrame:
    """Every RAW row as exactly one of fact, superseded, filtered (no_text/no_match) or rejected."""
    kept = facts.select(*FACT_KEY, F.col("update_id").alias("kept_update_id"))
    candidates = (
        interpreted.where(F.col("status") == "candidate")
        .select("raw_event_id", "run_id", "user_id", F.col("local_date").alias("date"), "habit_id", "update_id")
        .join(kept, FACT_KEY, "left")
        .select(
            "raw_event_id", "run_id",
            F.when(F.col("update_id") == F.col("kept_update_id"), F.lit("fact"))
            .otherwise(F.lit("superseded")).alias("outcome"),
            F.lit(None).cast("string").alias("reason"),
        )
    )
    others = interpreted.where(F.col("status") != "candidate").select(
        "raw_event_id", "run_id",
        F.when(F.col("status") == "rejected", F.lit("rejected")).otherwise(F.lit("filtered")).alias("outcome"),
        F.when(F.col("status") == "rejected", F.col("reason")).otherwise(F.col("status")).alias("reason"),
    )
    return candidates.unionByName(others)


def fold_runs_in_order(interpreted: DataFrame) -> DataFrame:
    """Facts after upserting each landing run in turn, runs ordered by first receipt then run_id.

    Upserting run after run keeps, per key, the greatest update_id, and on an
    equal update_id the row of the earlier run. That fold is computed in one
    pass: each run is reduced on its own, runs are numbered in landing order
    (one small row per run), and per key the winner is the greatest
    (update_id, earliest run).
    """
    from habitlake.operators.joins import small_side
    from habitlake.operators.ranking import global_row_number

    runs = interpreted.groupBy("run_id").agg(F.min("received_at").alias("_first"))
    ordered = global_row_number(
        runs.withColumn("_order_key", F.struct("_first", "run_id")), "_order_key", out_col="_run_order"
    ).select("run_id", "_run_order")
    candidates = interpreted.where(F.col("status") == "candidate").select(
        "run_id", "user_id", F.col("local_date").alias("date"), "habit_id", "update_id", "value")
    per_run = candidates.groupBy("run_id", *FACT_KEY).agg(
        F.max_by("value", _rank_key()).alias("value"), F.max(_rank_key()).alias("_k"))
    per_run = per_run.withColumn("update_id", _high_part(F.col("_k"), _ID_SCALE).cast("long"))
    run_slots = 10**13
    later_first = (F.col("update_id").cast("decimal(38,0)") * F.lit(run_slots)
                   + (F.lit(run_slots - 1) - F.col("_run_order")).cast("decimal(38,0)"))
    grouped = per_run.join(small_side(ordered), "run_id").groupBy(*FACT_KEY).agg(
        F.max_by("value", later_first).alias("value"), F.max(later_first).alias("_k"))
    return grouped.select("date", "value", "habit_id", "user_id",
                          _high_part(F.col("_k"), run_slots).cast("long").alias("update_id"))
