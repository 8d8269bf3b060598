"""Landing the feed into RAW: cursor, message dedup and insert-if-absent.

Landing is keyed by chat message, (user_id, message_id): the first update of a
message wins within a batch, and a message already in RAW is never landed
again, whatever its age. The RAW table is only read for its two key columns
and, for a small batch, semi-joined against the broadcast batch keys, so RAW
is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.config import DATA_SOURCE
from habitlake.operators.joins import new_keys
from habitlake.operators.ranking import global_row_number

RAW_COLUMNS = ["raw_event_id", "received_at", "data_source", "message_id", "run_id", "payload", "user_id",
               "update_id"]
MESSAGE_KEY = ["user_id", "message_id"]


def since_cursor(updates: DataFrame, cursor: int | None) -> DataFrame:
    """Updates at or after the cursor; all of them when there is no cursor."""
    return updates if cursor is None else updates.where(F.col("update_id") >= F.lit(int(cursor)))


def next_cursor(updates: DataFrame, cursor: int | None) -> DataFrame:
    """One row: updates = count, next_cursor = greatest update_id + 1 (the given cursor when empty)."""
    return updates.agg(
        F.coalesce(F.max("update_id") + 1, F.lit(cursor).cast("long")).alias("next_cursor"),
        F.count(F.lit(1)).alias("updates"),
    )


def non_message_updates(keyed: DataFrame) -> DataFrame:
    """Updates with no message object holding a message_id: rejected, never landed."""
    return keyed.where(~F.col("has_message_id")).select("update_id", "kind", F.lit("no_message").alias("reason"))


def first_per_message(keyed: DataFrame) -> DataFrame:
    """One row per (user_id, message_id): the smallest update_id and how many updates share the key."""
    return (
        keyed.where(F.col("has_message_id"))
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(F.struct("update_id", "payload")).alias("w"), F.count(F.lit(1)).alias("copies"))
        .select(*MESSAGE_KEY, F.col("w.update_id").alias("update_id"), "copies", F.col("w.payload").alias("payload"))
    )


def first_update_ids(keyed: DataFrame) -> DataFrame:
    """The rows of ``first_per_message`` without payload: the smallest update_id of each (user_id, message_id)."""
    return keyed.where(F.col("has_message_id")).groupBy(*MESSAGE_KEY).agg(F.min("update_id").alias("update_id"))


def first_polled(delivered: DataFrame) -> DataFrame:
    """One row per (user_id, message_id): the update polled first (then the smallest page_id, then update_id)."""
    order = ["polled_at", "page_id", "update_id"]
    return (
        delivered.where(F.col("has_message_id"))
        .groupBy(*MESSAGE_KEY)
        .agg(F.min(F.struct(F.col("polled_at").isNull(), *order, "payload")).alias("w"))  # an unknown time comes last
        .select(*MESSAGE_KEY, "w.update_id", "w.payload")
    )


def new_messages(firsts: DataFrame, raw: DataFrame) -> DataFrame:
    """Batch messages whose (user_id, message_id) is in no RAW row, of any run or age."""
    return new_keys(firsts, raw.select(*MESSAGE_KEY), MESSAGE_KEY)


def raw_event_uuid(run_id: Column, user_id: Column, message_id: Column) -> Column:
    """Name-based UUID (MD5, version 3 layout) of the run and message key.

    A message is landed at most once, so the id is unique; being derived from
    the row, a retried task writes the same id again.
    """
    h = F.md5(F.concat_ws("|", F.lit("raw_events"), run_id, user_id.cast("string"), message_id))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("3"), F.substring(h, 14, 3)),
        F.concat(
            F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8))),
            F.substring(h, 18, 3),
        ),
        F.substring(h, 21, 12),
    )


def stamp_raw(messages: DataFrame, run_id: str, received_at: Column, data_source: str = DATA_SOURCE) -> DataFrame:
    """RAW rows for new messages: source, message id, run id, row id, receipt time and whole payload."""
    run = F.lit(run_id)
    return messages.select(
        raw_event_uuid(run, F.col("user_id"), F.col("message_id")).alias("raw_event_id"),
        received_at.alias("received_at"),
        F.lit(data_source).alias("data_source"),
        "message_id",
        run.alias("run_id"),
        "payload",
        "user_id",
        "update_id",
    )


def drain_polls(updates: DataFrame, limit: int) -> DataFrame:
    """Polls of at most ``limit`` updates following the cursor from none until the feed is drained.

    Poll k takes the updates ranked (k-1)*limit+1 .. k*limit in update_id order.
    """
    ranked = global_row_number(updates.select("update_id"), "update_id", out_col="_rank")
    poll = (F.floor((F.col("_rank") - 1) / F.lit(int(limit))) + 1).cast("long")
    return (
        ranked.groupBy(poll.alias("poll"))
        .agg(F.min("update_id").alias("first_update_id"), F.max("update_id").alias("last_update_id"),
             F.count(F.lit(1)).alias("updates"))
        .select("poll", "first_update_id", "last_update_id", "updates",
                (F.col("last_update_id") + 1).alias("next_cursor"))
    )
