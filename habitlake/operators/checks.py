"""Table validation: column domains, references to the dimension, key uniqueness, and mart drift.

Parquet has no constraints, so the declared ones are checked as aggregates
that can gate a load. Each check is one grouped pass per table; duplicate
detection first finds the repeated keys and only then looks at the whole rows
of those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.config import VALUE_LIMIT
from habitlake.operators.facts import FACT_KEY
from habitlake.operators.joins import small_side
from habitlake.operators.marts import MART_KEY

VALID_MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])$"

NULL_KEYS: dict[str, list[str]] = {
    "raw_events": ["raw_event_id"],
    "habits": ["habit_id"],
    "habits_logs": ["user_id", "date", "habit_id"],
    "monthly_progress": ["user_id", "month_date", "habit_id"],
    "monthly_report": ["user_id", "month_date", "habit_id"],
}

# (table, rule, column, maximum length in characters)
LENGTH_RULES = [
    ("raw_events", "long_data_source", "data_source", 50),
    ("raw_events", "long_message_id", "message_id", 100),
    ("raw_events", "long_run_id", "run_id", 255),
    ("habits", "long_name", "name", 50),
    ("habits", "long_unit", "unit", 50),
]

UNIQUE_KEYS: dict[str, list[tuple[str, list[str]]]] = {
    "raw_events": [("raw_event_id", ["raw_event_id"]), ("user_id|message_id", ["user_id", "message_id"])],
    "habits": [("habit_id", ["habit_id"]), ("name", ["name"])],
    "habits_logs": [("user_id|date|habit_id", FACT_KEY)],
    "monthly_progress": [("user_id|month_date|habit_id", MART_KEY)],
    "monthly_report": [("user_id|month_date|habit_id", MART_KEY)],
}

REFERENCING = ("habits_logs", "monthly_progress", "monthly_report")


def _domain_rules(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    null_key = None
    for c in NULL_KEYS.get(table, []):
        null_key = F.col(c).isNull() if null_key is None else (null_key | F.col(c).isNull())
    if null_key is not None:
        rules.append(("null_key", null_key))
    for t, rule, column, limit in LENGTH_RULES:
        if t == table:
            rules.append((rule, F.length(F.col(column)) > limit))
    if table == "habits_logs":
        rules.append(("value_range", F.abs(F.col("value")) > F.lit(VALUE_LIMIT).cast("decimal(5,2)")))
    if table == "monthly_report":
        rules.append(("ratio_range", F.abs(F.col("compliance_ratio")) > F.lit(VALUE_LIMIT).cast("decimal(5,2)")))
    if table in ("monthly_progress", "monthly_report"):
        rules.append(("bad_month", F.col("month_date").isNull() | ~F.col("month_date").rlike(VALID_MONTH)))
    return rules


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, rule) with violating rows, counted with repeats."""
    parts = []
    for table, df in tables.items():
        rules = _domain_rules(table)
        if not rules:
            continue
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules])
        stack = F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule, _ in rules
        ])).alias("r")
        parts.append(counts.select(F.lit(table).alias("table_name"), stack).select(
            "table_name", "r.rule", "r.violations"))
    return _union(parts).where(F.col("violations") > 0)


def orphan_rows(tables: dict[str, DataFrame], habits: DataFrame) -> DataFrame:
    """Rows pointing at a habit id missing from the dimension (or NULL), per (table_name, habit_id)."""
    dim = small_side(habits.select("habit_id").where(F.col("habit_id").isNotNull()).distinct())
    parts = []
    for table in REFERENCING:
        if table not in tables:
            continue
        ids = tables[table].groupBy("habit_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(ids.join(dim, "habit_id", "left_anti").select(F.lit(table).alias("table_name"), "habit_id",
                                                                     "rows"))
    return _union(parts)


def _key_text(columns: Sequence[str], df: DataFrame) -> Column:
    parts = []
    for c in columns:
        dtype = df.schema[c].dataType.simpleString()
        parts.append(F.date_format(F.col(c), "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string"))
    return F.concat_ws("|", *parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys held by two or more rows: rows = their count, distinct_rows = distinct whole rows among them."""
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        if table not in tables:
            continue
        df = tables[table]
        for key_name, columns in keys:
            present = df
            for c in columns:
                present = present.where(F.col(c).isNotNull())
            repeated = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            whole = present.join(repeated.select(*columns), columns, "left_semi")
            distinct_rows = whole.groupBy(*df.columns).agg(F.lit(1).alias("_one")).groupBy(*columns).agg(
                F.count(F.lit(1)).alias("distinct_rows"))
            parts.append(
                repeated.join(distinct_rows, columns).select(
                    F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    _key_text(columns, df).alias("key_value"), "rows", "distinct_rows",
                )
            )
    return _union(parts)


def constraint_violations(domain: DataFrame, orphans: DataFrame, duplicates: DataFrame) -> DataFrame:
    """One validation summary: count per (table_name, check_name), only where count > 0."""
    d = domain.select("table_name", F.concat(F.lit("domain:"), "rule").alias("check_name"),
                      F.col("violations").alias("count"))
    o = orphans.groupBy("table_name").agg(F.sum("rows").alias("count")).select(
        "table_name", F.lit("orphan").alias("check_name"), "count")
    u = duplicates.groupBy("table_name", "key_name").agg(F.count(F.lit(1)).alias("count")).select(
        "table_name", F.concat(F.lit("duplicate:"), "key_name").alias("check_name"), "count")
    return d.unionByName(o).unionByName(u).where(F.col("count") > 0).select(
        "table_name", "check_name", F.col("count").cast("long").alias("count"))


def progress_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored month-to-date totals against recomputed ones: missing, stale or different keys."""
    s = stored.groupBy(*MART_KEY).agg(F.max("mtd_value").alias("stored"))
    r = recomputed.select(*MART_KEY, F.col("mtd_value").alias("recomputed"))
    joined = s.join(r, MART_KEY, "full_outer")
    status = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("recomputed").isNull(), F.lit("stale"))
        .when(F.col("stored") != F.col("recomputed"), F.lit("different"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *MART_KEY, F.col("stored").cast("decimal(18,2)"), F.col("recomputed").cast("decimal(18,2)"), "status")


def report_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored month scores against recomputed ones (two NULLs equal): missing, stale or different keys."""
    cols = ["final_value", "target_value", "compliance_ratio"]
    s = stored.groupBy(*MART_KEY).agg(F.max(F.struct(*cols)).alias("s")).withColumn("_s", F.lit(True))
    r = recomputed.select(*MART_KEY, F.struct(*cols).alias("r"), F.lit(True).alias("_r"))
    joined = s.join(r, MART_KEY, "full_outer")
    same = None
    for c in cols:
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}"))
        same = eq if same is None else (same & eq)
    status = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_r").isNull(), F.lit("stale"))
        .when(~same, F.lit("different"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *MART_KEY,
        F.col("s.compliance_ratio").cast("decimal(5,2)").alias("stored_ratio"),
        F.col("r.compliance_ratio").cast("decimal(5,2)").alias("recomputed_ratio"),
        "status",
    )


def stale_months(candidates: DataFrame, report: DataFrame) -> DataFrame:
    """Closed (user, month) pairs that received facts after they were first scored."""
    closed = report.groupBy("user_id", "month_date").agg(F.min("created_at").alias("closed_at"))
    # Facts of one landing run share their receipt time: count them per run before joining, so a
    # heavy user contributes one row per run and month instead of one per fact.
    late = candidates.groupBy("user_id", F.date_format("date", "yyyyMM").alias("month_date"), "received_at").agg(
        F.count(F.lit(1)).alias("_facts"))
    return (
        late.join(closed, ["user_id", "month_date"])
        .where(F.col("received_at") > F.col("closed_at"))
        .groupBy("user_id", "month_date")
        .agg(F.sum("_facts").alias("late_facts"), F.max("received_at").alias("last_received_at"),
             F.max("closed_at").alias("closed_at"))
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
