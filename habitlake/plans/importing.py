"""Taking over the RAW rows of an older deployment from a dump of loosely typed text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.config import DATA_SOURCE, DEFAULT_RULES_CONFIG, Rules
from habitlake.functions import json as J
from habitlake.functions import time as TM
from habitlake.operators import facts as FA
from habitlake.operators import ingest as IG
from habitlake.operators import interpret as IN
from habitlake.plans import jobs as JB
from habitlake.plans import raw_layer as RL
from habitlake.plans.store import Warehouse
from habitlake.sources.feed import message_keys

UUID = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def typed_lines(lines: DataFrame, as_of: JB.Instant) -> DataFrame:
    """Lines with a typed ``received_at``, their message key, and ``bad``: the first reason why a line can't be taken over.

    A missing row id, time or source is filled; one that is there but can't be read makes the line bad.
    """
    v = F.col("_v")
    time = F.when(F.col("received_at").rlike(UTC_TIME), F.col("received_at").try_cast("timestamp"))
    parsed = lines.withColumn("_v", J.parse("payload")).withColumn(
        "kind", F.when(J.is_object(J.node(v, "$.message")), F.lit("message"))).withColumn("is_object", J.is_object(v)).drop("_v")
    bad = (F.when(F.col("raw_event_id").isNotNull() & ~F.col("raw_event_id").rlike(UUID), "bad_row_id")
           .when(F.col("received_at").isNotNull() & time.isNull(), "bad_time")
           .when(~F.col("is_object"), "bad_payload").when(~F.col("has_message_id"), "no_message"))
    keyed = message_keys(parsed.drop("message_id")).withColumn("bad", bad).withColumn(
        "received_at", F.coalesce(time, TM.instant_literal(as_of)))
    new_id = IG.raw_event_uuid(F.concat_ws("|", F.lit("export"), "line_no", "run_id"), F.col("user_id"), F.col("message_id"))
    return keyed.withColumn("raw_event_id", F.coalesce("raw_event_id", new_id)).withColumn(
        "data_source", F.coalesce("data_source", F.lit(DATA_SOURCE)))


def import_raw_export(wh: Warehouse, lines: DataFrame, as_of: JB.Instant, rules: Rules = DEFAULT_RULES_CONFIG) -> DataFrame:
    """Land the lines of a dump in RAW, each chat message once, and load their facts; returns what became of every line.

    ``outcome`` is landed, known (RAW had the message before), repeated (an earlier line holds it) or rejected. ``reason``
    tells why a line was rejected, or why a landed one gives no fact. Bad lines are quarantined under the run "export".

    Facts are merged before the RAW rows are appended. Merging them again changes nothing, so after a stop at any point the
    next attempt still finds the lines new and completes both; after the append nothing is left to do.
    """
    typed = wh.stage(typed_lines(lines, as_of), "export-lines")
    good = typed.where(F.col("bad").isNull())
    firsts = good.groupBy(*IG.MESSAGE_KEY).agg(F.min("line_no").alias("line_no"))
    new = wh.stage(RL.new_messages(wh, firsts), "export-new")
    landing = good.join(new.select("line_no"), "line_no", "left_semi")
    read = IN.interpret_raw(landing, wh.read("habits"), rules)
    fields = read.select("line_no", F.col("update_id").alias("own_update_id"), "local_date", "habit_id", "value", "status", "reason")
    outcomes = wh.stage(
        typed.join(new.select(*IG.MESSAGE_KEY, F.lit(True).alias("message_new")), IG.MESSAGE_KEY, "left").join(fields, "line_no", "left").select(
            "line_no", F.when(F.col("bad").isNotNull(), "rejected").when(F.col("status").isNotNull(), "landed")
            .when(F.col("message_new"), "repeated").otherwise("known").alias("outcome"),
            F.coalesce("bad", F.when(F.col("status") == "rejected", F.col("reason"))).alias("reason"),
            *[F.when(F.col("bad").isNull(), F.col(c)).alias(c) for c in ("received_at", "user_id", "message_id")],
            "raw_event_id", "data_source", "run_id", "payload", F.col("own_update_id").alias("update_id"), "local_date", "habit_id",
            "value", "status"), "export-outcomes")
    rejected = outcomes.where(F.col("reason").isNotNull()).select(
        F.lit("export").alias("source"), F.col("line_no").cast("string").alias("item"), "reason")
    wh.add_run_rejects("export", rejected)
    landed = outcomes.where(F.col("outcome") == "landed")
    JB.extend_history(wh, landed)
    JB.upsert_fact_months(wh, FA.latest_facts(IN.candidate_facts(landed)))
    days = landed.select("run_id", F.to_date("received_at").alias("day")).distinct().collect()  # one row for each run
    if days:
        RL.append_raw(wh, landed.select(*IG.RAW_COLUMNS), [(r.run_id, r.day) for r in days])
    return outcomes.select("line_no", "outcome", "reason", "received_at", "user_id", "message_id")
