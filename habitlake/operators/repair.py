"""Rows of the facts and marts that break a declared key or reference, told apart from the sound ones.

A row breaks its table for the first reason that applies: ``unknown_habit`` (its habit isn't in the dimension), ``bad_month``
(marts: not a yyyyMM month) or ``repeated_key`` (facts: another row, or another copy of this one, holds the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.operators.facts import FACT_COLUMNS, FACT_KEY, current_facts
from habitlake.operators.joins import small_side

MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def _reason(name: str) -> Column:
    reason = F.when(F.col("_known").isNull(), "unknown_habit")
    if name == "habits_logs":
        return reason
    return reason.when(~F.coalesce(F.col("month_date").rlike(MONTH), F.lit(False)), "bad_month")


def _marked(name: str, rows: DataFrame, habits: DataFrame) -> DataFrame:
    known = habits.select("habit_id").distinct().withColumn("_known", F.lit(True))
    return rows.join(small_side(known), "habit_id", "left").select(*rows.columns, _reason(name).alias("reason"))


def _repeated(facts: DataFrame) -> DataFrame:
    """Facts that give way to another row of their key, with the number of copies that do."""
    keys = facts.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    theirs = facts.join(small_side(keys), FACT_KEY, "left_semi")
    kept = current_facts(theirs).select(*FACT_KEY, F.col("value").alias("_value"), F.col("update_id").alias("_update"))
    stays = F.col("value").eqNullSafe(F.col("_value")) & F.col("update_id").eqNullSafe(F.col("_update"))
    return theirs.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).join(small_side(kept), FACT_KEY).withColumn(
        "copies", F.col("copies") - stays.cast("int")).where("copies > 0").select(
        *FACT_COLUMNS, F.lit("repeated_key").alias("reason"), "copies")


def breaking_rows(name: str, rows: DataFrame, habits: DataFrame) -> DataFrame:
    """The rows to set aside, each distinct one once, whole as JSON in ``row`` and with its number of ``copies``."""
    marked = _marked(name, rows, habits)
    broken = marked.where(F.col("reason").isNotNull()).groupBy(*marked.columns).agg(F.count(F.lit(1)).alias("copies"))
    if name == "habits_logs":
        broken = broken.unionByName(_repeated(marked.where(F.col("reason").isNull()).drop("reason")))
    period = F.col("date").cast("string") if name == "habits_logs" else F.col("month_date")
    return broken.select(F.lit(name).alias("table_name"), "user_id", period.alias("period"), "habit_id", "reason",
                         F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row"), "copies")


def sound_rows(name: str, rows: DataFrame, habits: DataFrame) -> DataFrame:
    """All other rows, with all their values."""
    sound = _marked(name, rows, habits).where(F.col("reason").isNull()).drop("reason")
    return current_facts(sound) if name == "habits_logs" else sound


def summary(aside: DataFrame) -> DataFrame:
    return aside.groupBy("table_name", "user_id", "period", "habit_id", "reason").agg(F.sum("copies").alias("rows"))
