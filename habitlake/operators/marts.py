"""Month-to-date progress, the month close score, year to date, and the mart upserts.

Scores are computed exactly on integer hundredths (see ``functions.numbers``):
a mean is rounded from the unrounded sum, and the ratio uses the unrounded
mean, so 7, 7, 8 against a target of 8 gives 91.67.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.config import DEFAULT_SCORING, RATIO_LIMIT, Scoring
from habitlake.functions import numbers as N
from habitlake.functions import time as TM
from habitlake.operators.joins import small_side

MART_KEY = ["user_id", "month_date", "habit_id"]
PROGRESS_COLUMNS = ["month_date", "habit_id", "mtd_value", "last_updated_at", "user_id"]
REPORT_COLUMNS = ["month_date", "habit_id", "final_value", "target_value", "compliance_ratio", "created_at", "user_id"]


def facts_in_months(facts: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """Facts of the given yyyyMM months (all when None), filtered as date ranges so scans prune."""
    if months is None:
        return facts
    cond = None
    for month in sorted(set(months)):
        c = TM.in_month(F.col("date"), month)
        cond = c if cond is None else (cond | c)
    return facts.where(cond) if cond is not None else facts.limit(0)


def month_to_date(facts: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """Sum of values per (user_id, month, habit_id); every habit summed, ids missing from habits kept."""
    return (
        facts_in_months(facts, months)
        .groupBy("user_id", TM.month_key(F.col("date")).alias("month_date"), "habit_id")
        .agg(F.sum("value").cast("decimal(18,2)").alias("mtd_value"))
        .select("month_date", "habit_id", "mtd_value", "user_id")
    )


def month_groups(facts: DataFrame, habits: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """Per (user_id, month_date, habit_id): s = sum, n = logged days, with name and target.

    Facts whose habit id is missing from the dimension are dropped (inner join);
    inactive habits are kept.
    """
    dim = small_side(habits.select("habit_id", "name", "monthly_target"))
    return (
        facts_in_months(facts, months)
        .groupBy("user_id", TM.month_key(F.col("date")).alias("month_date"), "habit_id")
        .agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
        .join(dim, "habit_id", "inner")
    )


def _is_averaged(scoring: Scoring) -> Column:
    names = list(scoring.averaged_habits)
    return F.col("name").isin(*names) if names else F.lit(False)


def final_values(groups: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """final_value: mean over logged days (rounded to 2 places) for averaged habits, else the sum."""
    return groups.withColumn(
        "final_value",
        F.when(_is_averaged(scoring), N.mean_2dp(F.col("s"), F.col("n")))
        .otherwise(F.col("s").cast("decimal(18,2)")),
    )


def scored_groups(groups: DataFrame, scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Adds final_value, target_value, compliance_ratio and reject reason (zero_target, ratio_out_of_range)."""
    divisor = F.when(_is_averaged(scoring), F.col("n")).otherwise(F.lit(1)).cast("long")
    target = F.col("monthly_target").cast("long")
    ratio_cents = N.ratio_2dp(F.col("s"), divisor, target)
    scored = (
        final_values(groups, scoring)
        .withColumn("target_value", F.col("monthly_target").cast("decimal(18,2)"))
        .withColumn("_ratio_cents", F.when(target.isNotNull() & (target != 0), ratio_cents))
        .withColumn(
            "reason",
            F.when(target == 0, F.lit("zero_target"))
            .when(F.abs(F.col("_ratio_cents")) >= RATIO_LIMIT * 100, F.lit("ratio_out_of_range")),
        )
        .withColumn(
            "compliance_ratio",
            F.when(F.col("reason").isNull(), N.hundredths(F.col("_ratio_cents"), 5)),
        )
        .drop("_ratio_cents")
    )
    return scored


def monthly_compliance(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("reason").isNull()).select(
        "user_id", "month_date", "habit_id", "final_value", "target_value", "compliance_ratio"
    )


def compliance_rejects(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("reason").isNotNull()).select("user_id", "month_date", "habit_id", "reason")


def year_to_date(report: DataFrame, habits: DataFrame, month: str) -> DataFrame:
    """Per (user_id, name): mean stored ratio from January to ``month`` and the ``month`` ratio.

    current_ratio is max(ratio if month_date = M else 0): a negative or NULL
    current ratio shows 0 when an earlier month exists; a lone NULL stays NULL.
    """
    dim = small_side(habits.select("habit_id", "name"))
    rows = report.where(F.col("month_date").between(F.lit(month[:4] + "01"), F.lit(month))).join(dim, "habit_id")
    ratio = F.col("compliance_ratio")
    return rows.groupBy("user_id", "name").agg(
        N.hundredths(N.round_div(F.sum(N.cents(ratio)), F.count(ratio)), 5).alias("ytd_ratio"),
        F.max(F.when(F.col("month_date") == F.lit(month), ratio).otherwise(F.lit(0).cast("decimal(5,2)")))
        .cast("decimal(5,2)").alias("current_ratio"),
    )


def upsert_progress(stored: DataFrame, totals: DataFrame, as_of: Column) -> DataFrame:
    """Refreshed keys take the new total and ``as_of``; every other stored row stays."""
    new = totals.select("month_date", "habit_id", "mtd_value", as_of.alias("last_updated_at"), "user_id")
    kept = stored.select(*PROGRESS_COLUMNS).join(new.select(*MART_KEY), MART_KEY, "left_anti")
    return kept.unionByName(new).select(*PROGRESS_COLUMNS)


def upsert_report(stored: DataFrame, scores: DataFrame, as_of: Column) -> DataFrame:
    """Scored keys take value, target and ratio (a NULL overwrites) and keep created_at; new keys get ``as_of``."""
    stored = stored.select(*REPORT_COLUMNS)
    created = stored.groupBy(*MART_KEY).agg(F.min("created_at").alias("created_at"))
    new = (
        scores.select(*MART_KEY, "final_value", "target_value", "compliance_ratio")
        .join(created, MART_KEY, "left")
        .withColumn("created_at", F.coalesce(F.col("created_at"), as_of))
        .select(*REPORT_COLUMNS)
    )
    kept = stored.join(scores.select(*MART_KEY), MART_KEY, "left_anti")
    return kept.unionByName(new).select(*REPORT_COLUMNS)


def target_months(instants: DataFrame, column: str = "as_of") -> DataFrame:
    """Progress refresh month and close month of each run instant."""
    return instants.select(
        F.col(column).alias("as_of"),
        TM.progress_month(F.col(column)).alias("progress_month"),
        TM.close_month(F.col(column)).alias("close_month"),
    )
