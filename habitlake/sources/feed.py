"""The chat update feed as landed poll responses (``feed_pages``).

Each page body is the JSON response of one poll: ``{"ok": true, "result":
[update, ...]}``. Pages are parsed with Spark's VARIANT type, updates are
exploded to one row each and kept whole as JSON text. Repeated polls and
overlapping pages deliver the same update more than once; ``unnest_updates``
keeps one copy per update_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.functions import json as J
from habitlake.operators.joins import small_side, spread

PAGE_COLUMNS = ["page_id", "polled_at", "request_offset", "status", "body"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Repeated rows of one page_id are copies of one landed page: keep one."""
    return pages.select(*PAGE_COLUMNS).dropDuplicates(["page_id"])


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``page_state`` ('ok', 'not_json', 'not_ok', 'no_result'), error_code and the result array."""
    v = F.col("_v")
    parsed = spread(pages).withColumn("_v", J.parse(F.col("body")))
    ok = J.is_true(J.node(v, "$.ok"))
    result = J.node(v, "$.result")
    state = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~J.is_object(v) | ~ok, F.lit("not_ok"))
        .when(~J.is_array(result), F.lit("no_result"))
        .otherwise(F.lit("ok"))
    )
    return (
        parsed.withColumn("page_state", state)
        .withColumn("error_code", J.integer_at(v, "$.error_code").try_cast("int"))
        .withColumn("_result", F.when(F.col("page_state") == "ok", F.try_variant_get(v, "$.result", "array<variant>")))
        .drop("_v")
    )


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Pages that yield no updates because the poll failed or the body cannot be read."""
    return parsed.where(F.col("page_state") != "ok").select(
        "page_id", "polled_at", "status", F.col("page_state").alias("reason"), "error_code"
    )


def delivered_updates(parsed: DataFrame, with_repeats: bool = False) -> DataFrame:
    """Every update element of every readable page (repeats included).

    Columns: page_id, polled_at, update_id, kind, payload (the update as JSON
    text) and the chat message key: user_id (message.chat.id, 0 if absent),
    message_id (as text) and has_message_id (a ``message`` object holding a
    message_id). Fields are read from the already parsed element. With
    ``with_repeats``, ``repeats`` tells whether the page has an update_id twice.
    """
    u = F.col("_u")
    ids = F.transform("_result", lambda x: F.try_variant_get(x, "$.update_id", "bigint"))
    page = ["page_id", "polled_at", *(["repeats"] if with_repeats else [])]
    pages = parsed.where(F.col("page_state") == "ok")
    pages = pages.withColumn("repeats", F.size(F.array_distinct(ids)) < F.size(ids)) if with_repeats else pages
    exploded = pages.select(*page, F.explode("_result").alias("_u"))
    nodes = exploded.select(
        *page, "_u",
        J.json_type(u).alias("_u_t"),
        J.json_type(J.node(u, "$.update_id")).alias("_uid_t"),
        J.json_type(J.node(u, "$.message")).alias("_msg_t"),
        J.has_key(u, "$.edited_message").alias("_edited"),
        J.node(u, "$.message.message_id").alias("_mid"),
    )
    kind = (
        F.when(F.col("_msg_t").startswith("OBJECT"), F.lit("message"))
        .when(F.col("_edited"), F.lit("edited_message"))
        .otherwise(F.lit("other"))
    )
    mid_t = J.json_type(F.col("_mid"))
    message_id = F.when(F.col("_msg_t").startswith("OBJECT"), F.when(
        mid_t.isin(*J.INTEGER_TYPES), F.try_variant_get(F.col("_mid"), "$", "bigint").cast("string")
    ).when(mid_t == "STRING", F.try_variant_get(F.col("_mid"), "$", "string")))
    return (
        nodes.where(F.col("_u_t").startswith("OBJECT") & F.col("_uid_t").isin(*J.INTEGER_TYPES))
        .select(
            *page,
            F.try_variant_get(u, "$.update_id", "bigint").alias("update_id"),
            kind.alias("kind"),
            J.to_text(u).alias("payload"),
            F.coalesce(F.try_variant_get(u, "$.message.chat.id", "bigint"), F.lit(0).cast("long")).alias("user_id"),
            message_id.alias("message_id"),
        )
        .withColumn("has_message_id", F.col("message_id").isNotNull())
    )


def unnest_updates(parsed: DataFrame, with_keys: bool = False) -> DataFrame:
    """One row per update_id, from the page with the latest polled_at (ties: greatest page_id).

    With ``with_keys`` the chat message key columns of ``delivered_updates`` are kept.
    """
    delivered = delivered_updates(parsed)
    extra = ["user_id", "message_id", "has_message_id"] if with_keys else []
    winner = F.max(F.struct("polled_at", "page_id", "kind", "payload", *extra)).alias("w")
    return delivered.groupBy("update_id").agg(winner).select(
        "update_id", F.col("w.kind").alias("kind"), F.col("w.page_id").alias("page_id"),
        F.col("w.payload").alias("payload"), *[F.col(f"w.{c}").alias(c) for c in extra],
    )


def update_keys(parsed: DataFrame) -> DataFrame:
    """The rows of ``unnest_updates`` with the chat message key but without payload, so that no payload is shuffled.

    Only where one page has an update_id twice does the payload decide between them.
    """
    keys = ["user_id", "message_id", "has_message_id"]
    tie = F.when(F.col("repeats"), F.col("payload")).alias("tie")
    winner = F.max(F.struct("polled_at", "page_id", "kind", tie, *keys)).alias("w")
    return delivered_updates(parsed, with_repeats=True).groupBy("update_id").agg(winner).select(
        "update_id", "w.kind", *(f"w.{c}" for c in keys))


def with_payloads(messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """``messages`` (user_id, message_id, update_id) with the payloads that ``unnest_updates`` has for these updates."""
    key = ["user_id", "message_id", "update_id"]
    winner = F.max(F.struct("polled_at", "page_id", "kind", "payload")).alias("w")
    return delivered_updates(parsed).where(F.col("has_message_id")).join(small_side(messages.select(*key)), key).groupBy(*key).agg(
        winner).select(*key, "w.payload")


def message_keys(updates: DataFrame) -> DataFrame:
    """Adds user_id (message.chat.id, 0 if absent), message_id (as text) and has_message_id to updates."""
    if {"user_id", "message_id", "has_message_id"} <= set(updates.columns):
        return updates
    v = F.col("_p")
    return (
        updates.withColumn("_p", J.parse(F.col("payload")))
        .withColumn("message_id", F.when(F.col("kind") == "message", J.id_text_at(v, "$.message.message_id")))
        .withColumn("has_message_id", F.col("message_id").isNotNull())
        .withColumn("user_id", F.coalesce(F.try_variant_get(v, "$.message.chat.id", "bigint"), F.lit(0).cast("long")))
        .drop("_p")
    )
