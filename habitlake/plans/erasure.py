"""Erasing users from every stored table, as they may demand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlake.functions import json as J
from habitlake.plans.store import Warehouse

#: Tables with a user column; those of the first group are reported.
OF_USERS = ("habits_logs", "monthly_progress", "monthly_report", "recipients")
DERIVED_OF_USERS = ("outbox", "landed_keys", "replies", "reminders", "fact_history", "set_aside")


def concerns(update: Column, users: Sequence[int]) -> Column:
    """An update (VARIANT) whose message, edit or other event has a chat or a sender among ``users``."""
    def listed(event: Column, path: str) -> Column:
        named = F.try_variant_get(event, path, "string").isin(*map(str, users))
        return F.coalesce(named, F.lit(False)) | F.coalesce(F.try_variant_get(event, path, "bigint").isin(*users), F.lit(False))

    events = F.map_values(F.try_variant_get(update, "$", "map<string, variant>"))
    return F.coalesce(F.exists(events, lambda e: listed(e, "$.chat.id") | listed(e, "$.from.id")), F.lit(False))


def mentions(text: Column, users: Sequence[int]) -> Column:
    """An id of ``users`` occurs in the text. Only such texts need parsing."""
    return F.coalesce(reduce(Column.__or__, [text.contains(str(u)) for u in users]), F.lit(False))


def without_their_updates(pages: DataFrame, users: Sequence[int]) -> DataFrame:
    """Pages with ``gone`` (the whole row goes), ``changed`` (updates were taken out of the body) and ``update_ids`` (theirs).

    A page that isn't valid JSON goes if it mentions a user. Other pages keep their body as it is.
    """
    v, every = F.col("_v"), F.col("_updates")
    parsed = pages.withColumn("_v", F.when(mentions(F.col("body"), users), J.parse("body"))).withColumn(
        "_updates", F.try_variant_get(v, "$.result", "array<variant>"))
    theirs = F.filter(every, lambda u: concerns(u, users))
    others = F.filter(every, lambda u: ~concerns(u, users))
    rest = F.map_filter(F.try_variant_get(v, "$", "map<string, variant>"), lambda k, _: k != "result")
    body = F.to_json(F.map_concat(rest, F.create_map(F.lit("result"), F.parse_json(F.to_json(others)))))
    return (parsed.withColumn("update_ids", F.transform(theirs, lambda u: F.try_variant_get(u, "$.update_id", "string")))
            .withColumn("gone", mentions(F.col("body"), users) & v.isNull())
            .withColumn("changed", F.coalesce(F.size("update_ids") > 0, F.lit(False)))
            .withColumn("body", F.when(F.col("changed"), body).otherwise(F.col("body"))).drop("_v", "_updates"))


def of_their_updates(rows: DataFrame, users: Sequence[int]) -> Column:
    """A row whose ``payload`` is an update of ``users``, or isn't valid JSON and mentions one of them."""
    payload = F.when(mentions(F.col("payload"), users), J.parse("payload"))
    own = mentions(F.col("payload"), users) & (payload.isNull() | concerns(payload, users))
    return own | F.col("user_id").isin(*users) if "user_id" in rows.columns else own


def forget_users(wh: Warehouse, users: Sequence[int]) -> DataFrame:
    """Take ``users`` out of every table of the warehouse; returns what was removed from each given one.

    Each table is replaced as a whole once its new version is complete. Older versions and staged rows are emptied last.
    After a stop, running it again does what is left. Tables that the warehouse only reads from another folder stay as they
    are there, and the warehouse no longer reads them. Folders that a stream reads its input from aren't touched either.
    """
    users, spark, report = sorted(set(users)), wh.spark, []
    if not users:
        raise ValueError("no users given")
    none = F.lit(False)
    pages = without_their_updates(wh.read("feed_pages"), users)
    raw, lines = wh.read("raw_events"), wh.read("raw_export")
    marked = {"feed_pages": pages, "raw_events": raw.withColumn("gone", of_their_updates(raw, users)).withColumn("changed", none),
              "raw_export": lines.withColumn("gone", of_their_updates(lines, users)).withColumn("changed", none)}
    for name in (*OF_USERS, *DERIVED_OF_USERS):
        if name in OF_USERS or wh.exists(name):
            marked[name] = wh.read(name).withColumn("gone", F.coalesce(F.col("user_id").isin(*users), none)).withColumn("changed", none)
    if wh.exists("rejects"):  # items are "user|...", or the id of an update or page
        ids = [pages.select(F.lit("update").alias("source"), F.explode("update_ids").alias("item")),
               pages.where("gone").select(F.lit("page").alias("source"), F.col("page_id").cast("string").alias("item"))]
        rejects = wh.read("rejects")
        known = ids[0].unionByName(ids[1]).distinct().withColumn("theirs", F.lit(True))
        named = F.col("source").isin("payload", "score", "recipient") & F.substring_index("item", "|", 1).isin(*map(str, users))
        marked["rejects"] = rejects.join(known, ["source", "item"], "left").withColumn(
            "gone", F.coalesce(named | F.col("theirs"), none)).withColumn("changed", none)
    # pages tell which rejects are theirs, so they are replaced last
    for name in sorted(marked, key=lambda n: n == "feed_pages"):
        gone, changed, rows = marked[name].agg(F.count_if("gone"), F.count_if("changed"), F.count(F.lit(1))).first()
        if gone or changed:
            wh.overwrite(name, marked[name].where(~F.col("gone")))
        if name not in (*DERIVED_OF_USERS, "rejects"):
            report.append((name, gone, changed, rows - gone))
    wh.erase_old_copies()
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_changed bigint, rows_left bigint")
