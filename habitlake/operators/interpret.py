"""Interpretation of landed payloads into candidate daily facts.

One pass over RAW rows computes, per payload: the message fields, the local
day, the habit by keyword rule, the dimension id, the value and, for payloads
that cannot become a fact, exactly one reject reason. Everything is a
built-in column expression plus one broadcast join to the small habit
dimension, so it runs inside whole-stage code generation with no Python
evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.config import DEFAULT_RULES_CONFIG, VALUE_LIMIT, Rules
from habitlake.functions import json as J
from habitlake.functions import text as T
from habitlake.functions import time as TM
from habitlake.functions.numbers import truncate_to_long
from habitlake.operators.joins import small_side, spread

# Epoch seconds that Spark timestamps can hold (years 0001 to 9999).
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799

# Reject reasons in the order they are tested.
REASONS = ("bad_update_id", "bad_date", "unknown_habit", "not_a_number", "not_finite", "out_of_range")


def epoch_to_instant(epoch: Column) -> Column:
    """Epoch seconds -> timestamp; NULL outside the representable range."""
    return F.when(epoch.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(epoch))


def message_fields(raw: DataFrame) -> DataFrame:
    """Add the fields of a landed update: update_id, sent_at, text and whether it is a text message.

    Keeps the input columns; ``update_id`` is the payload's. ``has_text`` is true only for a ``message``
    object with a string ``text`` (the empty string counts); edits, other
    update kinds and captions have no text. Each JSON node is extracted once,
    in its own projection, and typed from that single value.
    """
    keep = [c for c in raw.columns if c not in ("update_id", "text", "has_text", "sent_at")]
    parsed = spread(raw).withColumn("_v", J.parse(F.col("payload")))
    nodes = parsed.select(
        *keep,
        J.node(F.col("_v"), "$.update_id").alias("_uid"),
        J.node(F.col("_v"), "$.message.text").alias("_text"),
        J.node(F.col("_v"), "$.message.date").alias("_date"),
    )
    typed = nodes.select(
        *keep, "_uid", "_text", "_date",
        J.json_type(F.col("_uid")).alias("_uid_t"),
        J.json_type(F.col("_text")).alias("_text_t"),
        J.json_type(F.col("_date")).alias("_date_t"),
    )
    integer = list(J.INTEGER_TYPES)
    date_text = F.try_variant_get(F.col("_date"), "$", "string")
    epoch = (
        F.when(F.col("_date_t").isin(*integer), F.try_variant_get(F.col("_date"), "$", "bigint"))
        .when((F.col("_date_t") == "STRING") & date_text.rlike("^[0-9]+$"), date_text.try_cast("bigint"))
    )
    fields = typed.select(
        *keep,
        F.when(F.col("_text_t") == "STRING", F.try_variant_get(F.col("_text"), "$", "string")).alias("text"),
        F.when(F.col("_uid_t").isin(*integer), F.try_variant_get(F.col("_uid"), "$", "bigint")).alias("update_id"),
        epoch.alias("_epoch"),
    )
    return fields.select(
        *keep, "text", F.col("text").isNotNull().alias("has_text"), "update_id",
        epoch_to_instant(F.col("_epoch")).alias("sent_at"),
    )


def habit_dimension(habits: DataFrame) -> DataFrame:
    """name -> habit_id lookup, one row per exact name (the smallest id if a name repeats)."""
    return (
        habits.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("habit_id").alias("habit_id"))
    )


def interpret_fields(fields: DataFrame, habits: DataFrame, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Classify and value messages given ``text``, ``sent_at`` and ``update_id`` columns.

    Adds: local_date, month_date, habit, habit_id, mark_value, token, outcome,
    number, value (decimal(5,2)), reason (first reject reason) and status
    ('candidate', 'rejected', 'no_text', 'no_match').
    """
    text = F.col("text")
    with_habit = (
        fields.withColumn("local_date", TM.local_date(F.col("sent_at"), rules.time_zone))
        .withColumn("month_date", TM.month_key(F.col("local_date")))
        .withColumn("habit", F.when(text.isNotNull(), T.classify(text, rules.keywords)))
    )
    dim = small_side(habit_dimension(habits).withColumnRenamed("name", "habit"))
    joined = with_habit.join(dim, "habit", "left")

    habit = F.col("habit")
    is_done = habit.isin(*rules.done_habits) if rules.done_habits else F.lit(False)
    is_measured = habit == F.lit(rules.measured_habit)
    valued = (
        joined.withColumn("mark_value", F.when(is_done, T.mark_value(text, rules.mark)))
        .withColumn("token", F.when(is_measured, T.second_token(text)))
        .withColumn("outcome", F.when(is_measured, T.number_outcome(F.col("token"))))
        .withColumn("number", F.when(is_measured, T.lenient_number(F.col("token"), F.col("outcome"))))
    )
    if rules.truncate:
        whole = F.when(is_done, F.col("mark_value").cast("long")).when(is_measured, truncate_to_long(F.col("number")))
        finite = whole.isNotNull()
    else:
        exact = F.when(is_done, F.col("mark_value").cast("double")).otherwise(F.col("number"))
        finite = exact.isNotNull() & ~F.isnan(exact) & (F.abs(exact) < float("inf"))
        whole = exact.try_cast("decimal(7,2)")  # NULL when it is far out of range
    limit = F.lit(VALUE_LIMIT).cast("decimal(5,2)")
    in_range = F.coalesce(whole.between(-limit, limit), F.lit(False))
    value = F.when(finite & in_range, whole.cast("decimal(5,2)"))

    matched = habit.isNotNull()
    reason = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(F.col("update_id").isNull(), F.lit("bad_update_id"))
        .when(F.col("sent_at").isNull(), F.lit("bad_date"))
        .when(~matched, F.lit(None).cast("string"))
        .when(F.col("habit_id").isNull(), F.lit("unknown_habit"))
        .when(F.col("outcome") == "reject", F.lit("not_a_number"))
        .when(~finite, F.lit("not_finite"))
        .when(~in_range, F.lit("out_of_range"))
    )
    return (
        valued.withColumn("value", value)
        .withColumn("reason", reason)
        .withColumn(
            "status",
            F.when(text.isNull(), F.lit("no_text"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .when(~matched, F.lit("no_match"))
            .otherwise(F.lit("candidate")),
        )
    )


def interpret_raw(raw: DataFrame, habits: DataFrame, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """RAW rows -> one interpreted row per RAW row (see ``interpret_fields``)."""
    return interpret_fields(message_fields(raw), habits, rules)


def interpret_twice(raw: DataFrame, habits: DataFrame, present: Rules, proposed: Rules) -> DataFrame:
    """Candidate facts of RAW under two sets of rules, told apart by ``proposed``. Each payload is parsed once."""
    fields = message_fields(raw).select("user_id", "update_id", "sent_at", "text")
    read = F.struct("status", F.col("local_date").alias("date"), "habit_id", "value")
    once = interpret_fields(fields, habits, present).select(*fields.columns, read.alias("old"))
    twice = interpret_fields(once, habits, proposed).select("user_id", "update_id", F.explode(F.array(
        F.struct(F.lit(False).alias("proposed"), F.col("old").alias("fact")),
        F.struct(F.lit(True).alias("proposed"), read.alias("fact")))).alias("r"))
    return twice.where(F.col("r.fact.status") == "candidate").select("user_id", "update_id", "r.proposed", "r.fact.date",
                                                                     "r.fact.habit_id", "r.fact.value")


def replies(interpreted: DataFrame) -> DataFrame:
    """What to answer to each text message of a known chat: what was stored, or why nothing was."""
    stored, status = F.col("status") == "candidate", F.col("status")
    outcome = F.when(stored, "stored").when(status == "rejected", "rejected").otherwise("not_understood")
    reply = (F.when(stored, F.concat_ws(" ", F.lit("Anotado:"), "habit", F.col("local_date").cast("string"), F.lit("="),
                                        F.col("value").cast("int").cast("string")))
             .when(status == "rejected", F.concat(F.lit("No pude anotar tu mensaje: "), "reason"))
             .otherwise("No entendí tu mensaje. Nombrá un hábito, por ejemplo: gym"))
    only = lambda c: F.when(stored, F.col(c))
    return interpreted.where(F.col("has_text") & (F.col("user_id") != 0)).select(
        "user_id", "message_id", outcome.alias("outcome"), F.when(status == "rejected", F.col("reason")).alias("reason"),
        only("habit_id").alias("habit_id"), only("local_date").alias("date"), only("value").alias("value"), reply.alias("reply"))


def with_text(interpreted: DataFrame) -> DataFrame:
    return interpreted.where(F.col("has_text"))


def message_field_rows(interpreted: DataFrame) -> DataFrame:
    return with_text(interpreted).select("raw_event_id", "user_id", "message_id", "update_id", "sent_at", "text")


def local_day_rows(interpreted: DataFrame) -> DataFrame:
    return with_text(interpreted).select("raw_event_id", "sent_at", "local_date", "month_date")


def classified_rows(interpreted: DataFrame) -> DataFrame:
    return with_text(interpreted).select("raw_event_id", "habit")


def checkmark_rows(interpreted: DataFrame) -> DataFrame:
    return interpreted.where(F.col("mark_value").isNotNull()).select(
        "raw_event_id", "habit", F.col("mark_value").cast("int").alias("value")
    )


def sleep_rows(interpreted: DataFrame, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    return interpreted.where(F.col("habit") == rules.measured_habit).select(
        "raw_event_id", "token", "outcome", "number"
    )


def resolved_rows(interpreted: DataFrame) -> DataFrame:
    return interpreted.where(F.col("habit").isNotNull()).select(
        "raw_event_id", "habit", "habit_id", F.col("habit_id").isNull().alias("rejected")
    )


def candidate_facts(interpreted: DataFrame) -> DataFrame:
    """Recognised messages that become candidate daily facts."""
    return interpreted.where(F.col("status") == "candidate").select(
        "raw_event_id", "user_id", "update_id", F.col("local_date").alias("date"), "habit_id", "value"
    )


def rejected_payloads(interpreted: DataFrame) -> DataFrame:
    """Payloads quarantined with their first reject reason."""
    return interpreted.where(F.col("status") == "rejected").select("raw_event_id", "user_id", "update_id", "reason")


def read_text(df: DataFrame, text_col: str, prefix: str, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Adds ``<prefix>habit`` and ``<prefix>value`` (bigint) read from one text column.

    The value is the done mark for done habits or the truncated lenient number
    for the measured habit; a rejected or non-finite number gives NULL. No
    dimension lookup is made.
    """
    text = F.col(text_col)
    habit = T.classify(text, rules.keywords)
    token = T.second_token(text)
    outcome = T.number_outcome(token)
    number = T.lenient_number(token, outcome)
    is_done = habit.isin(*rules.done_habits) if rules.done_habits else F.lit(False)
    value = (
        F.when(is_done, T.mark_value(text, rules.mark).cast("long"))
        .when(habit == F.lit(rules.measured_habit), truncate_to_long(number))
    )
    return df.withColumn(f"{prefix}habit", F.when(text.isNotNull(), habit)).withColumn(
        f"{prefix}value", F.when(text.isNotNull(), value)
    )


OUTCOME_COLUMNS = ["raw_event_id", "run_id", "received_at", "user_id", "message_id", "update_id", "local_date",
                   "habit_id", "value", "status", "reason"]


def outcome_rows(interpreted: DataFrame) -> DataFrame:
    """The compact columns that fact reduction and outcome accounting need (no payload, no text).

    Checkpointing these once lets several consumers share one parse of RAW.
    """
    return interpreted.select(*OUTCOME_COLUMNS)


def payload_quarantine(interpreted: DataFrame) -> DataFrame:
    """Rejected payloads as quarantine rows (source, item, reason), the item being "user_id|message_id"."""
    return interpreted.where(F.col("status") == "rejected").select(
        F.lit("payload").alias("source"),
        F.concat_ws("|", F.col("user_id").cast("string"), F.col("message_id")).alias("item"),
        "reason",
    )
