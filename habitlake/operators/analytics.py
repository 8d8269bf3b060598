"""Operational and product analytics over RAW, the feed, the facts and the marts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.config import DEFAULT_RULES_CONFIG, DEFAULT_SCORING, Rules, Scoring
from habitlake.functions import json as J
from habitlake.functions import time as TM
from habitlake.operators.interpret import read_text
from habitlake.operators.joins import fits_broadcast, small_side
from habitlake.sources import feed as FD

MICROS_PER_HOUR = 3_600_000_000

#: Users who logged anything in so many days count as active, and as stopped if they log nothing in the next RISK_DAYS.
ACTIVE_DAYS, RISK_DAYS = 84, 28
RISK_SPANS = (7, 14, 28, 84)


def reject_summary(outcomes: DataFrame) -> DataFrame:
    """Landed payloads per (run_id, outcome, reason)."""
    return outcomes.groupBy("run_id", "outcome", "reason").agg(F.count(F.lit(1)).alias("rows"))


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per local send day: messages, those landed over 24 hours after sending, and the largest delay in hours."""
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) / F.lit(float(MICROS_PER_HOUR))
    return (
        rows.where(F.col("has_text") & F.col("sent_at").isNotNull())
        .withColumn("_delay", delay)
        .groupBy("local_date")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("_delay") > 24).alias("late_messages"),
             F.max("_delay").alias("max_delay_hours"))
    )


def daily_activity(facts: DataFrame) -> DataFrame:
    """Per (date, habit_id) of the one-row-per-key facts: users, facts, done facts and total value.

    A key holds one fact, so the number of facts of a (date, habit) equals its
    number of distinct users; no distinct aggregation is needed.
    """
    return facts.groupBy("date", "habit_id").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.lit(1)).alias("logged"),
        F.count_if(F.col("value") > 0).alias("done"),
        F.sum("value").cast("decimal(18,2)").alias("total_value"),
    )


def feed_health(parsed: DataFrame) -> DataFrame:
    """Per UTC day of polling: pages, failed and empty polls, updates delivered, distinct and re-delivered."""
    day = F.to_date(F.col("polled_at"))
    pages = parsed.withColumn("day", day).groupBy("day").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("page_state") != "ok").alias("failed"),
        F.count_if((F.col("page_state") == "ok") & (F.size("_result") == 0)).alias("empty"),
    )
    per_update = FD.delivered_updates(parsed).groupBy(day.alias("day"), "update_id").agg(
        F.count(F.lit(1)).alias("_copies"))
    updates = per_update.groupBy("day").agg(
        F.sum("_copies").alias("updates"), F.count(F.lit(1)).alias("distinct_updates"))
    return (
        pages.join(updates, "day", "left")
        .select(
            "day", "pages", "failed", "empty",
            F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("updates"),
            F.coalesce(F.col("distinct_updates"), F.lit(0)).cast("long").alias("distinct_updates"),
        )
        .withColumn("redelivered", F.col("updates") - F.col("distinct_updates"))
    )


def approx_active_users(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per local month of text messages: exact message count and HyperLogLog++ distinct users."""
    return rows.where(F.col("has_text")).groupBy("month_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("user_id", rsd=relative_error).alias("active_users"),
    )


def approx_quantiles(facts: DataFrame, habits: DataFrame, habit_name: str, accuracy: int = 10_000) -> DataFrame:
    """Per month: count, approximate median and 90th percentile of one habit's values."""
    ids = small_side(habits.where(F.col("name") == F.lit(habit_name)).select("habit_id").distinct())
    values = facts.join(ids, "habit_id", "left_semi")
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return values.groupBy(TM.month_key(F.col("date")).alias("month_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("month_date", "n", F.col("_q")[0].cast("decimal(5,2)").alias("p50"),
             F.col("_q")[1].cast("decimal(5,2)").alias("p90"))


def unmatched_texts(rows: DataFrame) -> DataFrame:
    """Texts that matched no rule, with how many messages and users sent them (texts kept whole)."""
    return rows.where(F.col("status") == "no_match").groupBy("text").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("user_id").alias("users")
    )


def monthly_ratio_pivot(report: DataFrame, habits: DataFrame, year: str) -> DataFrame:
    """Stored ratio per (user_id, name) and month of ``year``, one column per month."""
    dim = small_side(habits.select("habit_id", "name"))
    cells = (
        report.where(F.col("month_date").startswith(F.lit(year)))
        .join(dim, "habit_id")
        .groupBy("user_id", "name", "month_date")
        .agg(F.max("compliance_ratio").alias("ratio"))
    )
    month = F.substring(F.col("month_date"), 5, 2)
    columns = [
        F.max(F.when(month == F.lit(f"{m:02d}"), F.col("ratio"))).cast("decimal(5,2)").alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return cells.groupBy("user_id", "name").agg(*columns, F.count(F.lit(1)).alias("months"))


def ignored_edits(updates: DataFrame, text_rows: DataFrame, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Edits of landed messages whose habit or value would differ from the original's.

    ``updates`` are unnested feed updates; ``text_rows`` are RAW rows with
    message text (stored user_id and message_id, payload update_id, text).
    RAW is only semi-joined against the (small, checked) set of edited keys.
    """
    p = F.col("_p")
    edits = (
        updates.where(F.col("kind") == "edited_message")
        .withColumn("_p", J.parse(F.col("payload")))
        .select(
            "update_id",
            F.coalesce(F.try_variant_get(p, "$.edited_message.chat.id", "bigint"), F.lit(0).cast("long"))
            .alias("user_id"),
            J.id_text_at(p, "$.edited_message.message_id").alias("message_id"),
            J.string_at(p, "$.edited_message.text").alias("new_text"),
        )
        .where(F.col("message_id").isNotNull() & F.col("new_text").isNotNull())
    )
    keys = edits.select("user_id", "message_id").distinct()
    keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    originals = (
        text_rows.join(keys, ["user_id", "message_id"], "left_semi")
        .groupBy("user_id", "message_id")
        .agg(F.min(F.struct(F.col("update_id").isNull().alias("_unknown"), "update_id", "text")).alias("o"))
        .select("user_id", "message_id", F.col("o.text").alias("old_text"))
    )
    joined = edits.join(originals, ["user_id", "message_id"])
    read = read_text(read_text(joined, "old_text", "old_", rules), "new_text", "new_", rules)
    same = F.col("old_habit").eqNullSafe(F.col("new_habit")) & F.col("old_value").eqNullSafe(F.col("new_value"))
    return read.where(~same).select("update_id", "user_id", "message_id", "old_habit", "old_value", "new_habit",
                                    "new_value")


def month_end_forecast(facts: DataFrame, habits: DataFrame, report: DataFrame, month: str, as_of_day: int,
                       scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Forecast end-of-month value and compliance per user and habit from the first ``as_of_day`` days.

    Model, learned per habit from closed months (the months of ``report``
    before ``month``): the ratio of the month's final value, as the month
    close computes it from the stored facts, to the month-to-date figure at the
    same day of month (sum for summed habits, mean for averaged ones), pooled
    over users and months. Stored scores are not used as targets because they
    can be stale against the facts; on the shared tables the learned ratio
    beats plain pace extrapolation on every held-out month tried. A habit
    without history is projected at its current pace (sums scaled by days in
    month / days elapsed, means kept).
    """
    from habitlake.operators import marts as MA

    dim = small_side(habits.select("habit_id", "name", "monthly_target"))
    averaged = F.col("name").isin(*scoring.averaged_habits) if scoring.averaged_habits else F.lit(False)
    early = facts.where(F.dayofmonth("date") <= F.lit(int(as_of_day)))
    partial = early.groupBy("user_id", TM.month_key(F.col("date")).alias("month_date"), "habit_id").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    partial = partial.join(dim, "habit_id")
    so_far = F.when(averaged, F.col("s") / F.col("n")).otherwise(F.col("s")).cast("double")

    closed = report.where(F.col("month_date") < F.lit(month)).select("month_date").distinct()
    finals = (
        MA.final_values(MA.month_groups(facts, habits, None), scoring)
        .join(small_side(closed), "month_date", "left_semi")
        .select("user_id", "month_date", "habit_id", "final_value")
    )
    history = (
        partial.where(F.col("month_date") < F.lit(month))
        .join(finals, ["user_id", "month_date", "habit_id"])
        .groupBy("habit_id")
        .agg(F.try_divide(F.sum(F.col("final_value").cast("double")), F.sum(so_far)).alias("factor"),
             F.count(F.lit(1)).alias("training_rows"))
        .where(F.col("factor").isNotNull() & ~F.isnan("factor"))
    )
    first, nxt = TM.month_bounds(month)
    days_in_month = (nxt - first).days
    elapsed = min(int(as_of_day), days_in_month)
    pace = F.when(averaged, F.lit(1.0)).otherwise(F.lit(days_in_month / elapsed))
    current = partial.where(F.col("month_date") == F.lit(month)).join(small_side(history), "habit_id", "left")
    projected = so_far * F.coalesce(F.col("factor"), pace)
    target = F.col("monthly_target").cast("double")
    return current.select(
        "user_id", "month_date", "habit_id",
        F.lit(int(as_of_day)).alias("as_of_day"),
        F.col("s").cast("decimal(18,2)").alias("mtd_value"),
        F.col("n").alias("logged_days"),
        F.round(projected, 2).cast("decimal(18,2)").alias("projected_value"),
        F.when(target.isNotNull() & (target != 0), F.round(projected / target * 100, 2)).cast("decimal(9,2)")
        .alias("forecast_ratio"),
        F.when(F.col("factor").isNotNull(), F.lit("history")).otherwise(F.lit("pace")).alias("method"),
        F.coalesce(F.col("training_rows"), F.lit(0)).alias("training_rows"),
    )


def habit_streaks(facts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per user and habit: the longest and the latest run of consecutive days with a value above 0.

    Gaps and islands: among done days of one (user, habit), ``date - row number``
    is constant within a run of consecutive days. The window covers one user's
    days of one habit, so its size is bounded by the calendar, not by traffic.
    ``current_streak`` is the latest run's length when it reaches ``as_of``'s
    day or the day before (a streak still alive), else 0; without ``as_of`` the
    latest run counts.
    """
    from pyspark.sql import Window

    done = facts.where(F.col("value") > 0).select("user_id", "habit_id", "date")
    order = Window.partitionBy("user_id", "habit_id").orderBy("date")
    islands = done.withColumn("_island", F.date_sub(F.col("date"), F.row_number().over(order).cast("int")))
    runs = islands.groupBy("user_id", "habit_id", "_island").agg(
        F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("days"))
    latest = F.max_by("days", "end")
    last_end = F.max("end")
    per = runs.groupBy("user_id", "habit_id").agg(
        F.max("days").alias("longest_streak"), latest.alias("_latest"), last_end.alias("last_done"),
        F.count(F.lit(1)).alias("streaks"))
    if as_of is None:
        alive = F.lit(True)
    else:
        alive = F.col("last_done") >= F.date_sub(F.lit(as_of).cast("date"), 1)
    return per.select(
        "user_id", "habit_id", "longest_streak",
        F.when(alive, F.col("_latest")).otherwise(F.lit(0)).cast("long").alias("current_streak"),
        "last_done", "streaks",
    )


def weekday_profile(facts: DataFrame, year: str) -> DataFrame:
    """Per user, habit and ISO weekday (1 = Monday) of one year: logged days, done days and done share in percent.

    Shows which weekdays a habit tends to slip on. The share is rounded half
    away from zero to 2 places on integers, like the month scores.
    """
    from habitlake.functions import numbers as N

    first, nxt = f"{year}-01-01", f"{int(year) + 1}-01-01"
    rows = facts.where((F.col("date") >= F.lit(first).cast("date")) & (F.col("date") < F.lit(nxt).cast("date")))
    iso_weekday = (F.dayofweek("date") + 5) % 7 + 1
    grouped = rows.groupBy("user_id", "habit_id", iso_weekday.alias("weekday")).agg(
        F.count(F.lit(1)).alias("logged"), F.count_if(F.col("value") > 0).alias("done"))
    return grouped.withColumn(
        "done_share", N.hundredths(N.round_div(F.col("done") * 10000, F.col("logged")), 5))


def target_suggestions(facts: DataFrame, habits: DataFrame, month: str, months: int = 3,
                       scoring: Scoring = DEFAULT_SCORING, accuracy: int = 10_000) -> DataFrame:
    """Per habit: the final value the median user reached over the ``months`` months before ``month``.

    Final values are computed from the stored facts as the month close does
    (sum, or mean for averaged habits) per user and month; the median over all
    (user, month) pairs comes from a percentile sketch, so the work stays
    distributed however many users a habit has. ``suggested_target`` rounds it
    half up to a whole number, next to today's target.
    """
    from habitlake.operators import marts as MA

    first, _ = TM.month_bounds(month)
    y, m = first.year, first.month
    window = []
    for _ in range(int(months)):
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
        window.append(f"{y:04d}{m:02d}")
    finals = MA.final_values(MA.month_groups(facts, habits, window), scoring)
    return finals.groupBy("habit_id", "name", "monthly_target").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.countDistinct("user_id").alias("users"),
        F.percentile_approx("final_value", 0.5, accuracy).cast("decimal(18,2)").alias("median_final"),
    ).select(
        "habit_id", "name", F.col("monthly_target").alias("current_target"), "user_months", "users",
        "median_final", F.round(F.col("median_final"), 0).cast("int").alias("suggested_target"),
    )


def retention_cohorts(facts: DataFrame) -> DataFrame:
    """How many of the users who started in a month logged anything in each month since, months without any included."""
    month = F.year("date") * 12 + F.month("date") - 1
    active = facts.select("user_id", month.alias("month")).distinct()
    started = active.groupBy("user_id").agg(F.min("month").alias("start"))
    counts = active.join(started, "user_id").groupBy("start", (F.col("month") - F.col("start")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active"))
    last = facts.agg(F.max(month)).first()[0] or 0
    grid = started.groupBy("start").agg(F.count(F.lit(1)).alias("users")).select(
        "start", "users", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("start"))).alias("months_since"))
    active_count = F.coalesce("active", F.lit(0).cast("long"))
    cohort = F.concat(F.floor(F.col("start") / 12).cast("string"), F.lpad((F.col("start") % 12 + 1).cast("string"), 2, "0"))
    return grid.join(counts, ["start", "months_since"], "left").select(
        cohort.alias("cohort"), "months_since", "users", active_count.alias("active"), (active_count / F.col("users")).alias("share"))


def reminders(facts: DataFrame, habits: DataFrame, day: dt.date, look_back: int) -> DataFrame:
    """Active habits that a user logged in the ``look_back`` days before ``day`` but not on it, with a text that names them."""
    near = facts.where(F.col("date").between(F.lit(day - dt.timedelta(look_back)), F.lit(day)))
    last = near.groupBy("user_id", "habit_id").agg(F.max("date").alias("last_date")).where(F.col("last_date") < F.lit(day))
    active = habits.where(F.coalesce("is_active", F.lit(True))).groupBy("habit_id").agg(F.min("name").alias("name"))
    due = last.join(small_side(active), "habit_id").groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("habit_id", "name"))).alias("due"), F.max("last_date").alias("last_date"))
    return due.select("user_id", F.col("due.habit_id").alias("habit_ids"), "last_date",
                      F.concat(F.lit("Hoy todavía no anotaste: "), F.concat_ws(", ", F.col("due.name"))).alias("message"))


def _habits_of_logging(facts: DataFrame, day: dt.date) -> DataFrame:
    """Each user active in the 84 days up to ``day``: when they last logged and on how many days of the last 7, 14, 28 and 84."""
    age = F.date_diff(F.lit(day), "date")
    days = facts.where(age.between(0, ACTIVE_DAYS - 1)).select("user_id", "date", age.alias("age")).distinct()
    within = [F.count_if(F.col("age") < n).cast("double").alias(f"days_{n}") for n in RISK_SPANS]
    return days.groupBy("user_id").agg(F.max("date").alias("last_date"), F.min("age").cast("double").alias("silent"), *within)


def _stopped(users: DataFrame, facts: DataFrame, day: dt.date) -> DataFrame:
    after = F.date_diff("date", F.lit(day))
    later = facts.where(after.between(1, RISK_DAYS)).select("user_id", F.lit(False).alias("stopped")).distinct()
    return users.join(later, "user_id", "left").withColumn("stopped", F.coalesce("stopped", F.lit(True)))


def fit_dropout_model(facts: DataFrame, day: dt.date, snapshots: int = 4):
    """A logistic regression on who stopped after earlier days, each ``RISK_DAYS`` apart. Facts after ``day`` aren't read."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler

    known = facts.where(F.col("date") <= F.lit(day))
    days = [day - dt.timedelta(RISK_DAYS * k) for k in range(1, snapshots + 1)]
    examples = reduce(DataFrame.unionByName, [_stopped(_habits_of_logging(known, d), known, d) for d in days])
    steps = [Bucketizer(splits=[0, 1, 2, 4, 7, 14, 28, 56, float("inf")], inputCol="silent", outputCol="silence"),
             OneHotEncoder(inputCol="silence", outputCol="silence_is", handleInvalid="keep"),
             VectorAssembler(inputCols=["silence_is", *[f"days_{n}" for n in RISK_SPANS]], outputCol="features"),
             LogisticRegression(labelCol="label", regParam=0.001)]
    return Pipeline(stages=steps).fit(examples.withColumn("label", F.col("stopped").cast("double")))


def dropout_risk(facts: DataFrame, model, day: dt.date) -> DataFrame:
    """The estimated probability that a user logs nothing in the ``RISK_DAYS`` after ``day``, and whether that came true."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(_habits_of_logging(facts, day)).withColumn("score", vector_to_array("probability")[1])
    return _stopped(scored, facts, day).select("user_id", "last_date", "score", "stopped")
