"""Messages that users edited after sending them, and the daily facts that follow from the new texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.config import DEFAULT_RULES_CONFIG, Rules
from habitlake.functions import json as J
from habitlake.functions import time as TM
from habitlake.operators.interpret import interpret_fields
from habitlake.operators.joins import small_side

MESSAGE = ["user_id", "message_id"]


def may_be_edit(payload: Column) -> Column:
    """False only for JSON text without the key ``edited_message``, which escapes could hide. Spares parsing the rest."""
    return payload.contains("edited_message") | payload.contains("\\u")


def latest_edits(updates: DataFrame) -> DataFrame:
    """The text that each edited message has now: (user_id, message_id, new_text), by the edit with the greatest update_id.

    ``updates`` hold the update as JSON text in ``payload``. Edits without a chat, a message id or a text are left out.
    """
    p = F.col("_p")
    edits = updates.where(may_be_edit(F.col("payload"))).select(J.parse("payload").alias("_p")).where(
        ~J.is_object(J.node(p, "$.message"))).select(
        F.try_variant_get(p, "$.edited_message.chat.id", "bigint").alias("user_id"),
        J.id_text_at(p, "$.edited_message.message_id").alias("message_id"),
        J.integer_at(p, "$.update_id").alias("update_id"), J.string_at(p, "$.edited_message.text").alias("new_text"))
    return edits.dropna().groupBy(*MESSAGE).agg(F.max(F.struct("update_id", "new_text")).alias("w")).select(
        *MESSAGE, "w.new_text")


def dated_texts(fields: DataFrame, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Text messages with their local day, from ``message_fields``."""
    return fields.where(F.col("has_text")).select(
        *MESSAGE, "update_id", "sent_at", "text", TM.local_date(F.col("sent_at"), rules.time_zone).alias("day"))


def edited_days(texts: DataFrame, edits: DataFrame) -> DataFrame:
    """The users and local days of edited messages: an edit can change no other day's facts."""
    return texts.join(small_side(edits), MESSAGE, "left_semi").select("user_id", "day").distinct()


def read_both_ways(texts: DataFrame, days: DataFrame, edits: DataFrame, habits: DataFrame,
                   rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Candidate facts of ``days`` from the texts as sent (``edited`` false) and from those that count now (true)."""
    now = texts.join(small_side(days), ["user_id", "day"], "left_semi").join(small_side(edits), MESSAGE, "left")
    both = now.select("user_id", "update_id", "sent_at", F.inline(F.array(
        F.struct(F.lit(False).alias("edited"), F.col("text")),
        F.struct(F.lit(True).alias("edited"), F.coalesce("new_text", "text").alias("text")))))
    return interpret_fields(both, habits, rules).where(F.col("status") == "candidate").select(
        "edited", "user_id", F.col("local_date").alias("date"), "habit_id", "value", "update_id")
