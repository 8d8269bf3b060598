"""What users and chat groups can learn from their own habits, and which keywords their messages suggest."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from habitlake.config import DEFAULT_RULES_CONFIG, DEFAULT_SCORING, Rules, Scoring
from habitlake.functions import json as J
from habitlake.functions import time as TM
from habitlake.operators import marts as MA
from habitlake.operators.facts import latest_facts
from habitlake.operators.interpret import interpret_raw
from habitlake.operators.joins import small_side


def sleep_effect(facts: DataFrame, habits: DataFrame, sleep: str = DEFAULT_RULES_CONFIG.measured_habit) -> DataFrame:
    """How much more often a user keeps each other habit on days after enough sleep than on days after too little.

    Enough is the sleep habit's target. A value of 0 or less also stands for an unreadable number, so such days are left out,
    as are days on which the other habit wasn't logged. ``effect`` is NULL if only one kind of day is known.
    """
    goal = habits.where(F.col("name") == sleep).agg(F.min(F.struct("habit_id", "monthly_target")).alias("g")).where(
        F.col("g.monthly_target").isNotNull()).select(F.col("g.habit_id").alias("_sleep"), F.col("g.monthly_target").alias("_target"))
    tagged = facts.crossJoin(F.broadcast(goal))  # one row at most
    nights = tagged.where((F.col("habit_id") == F.col("_sleep")) & (F.col("value") > 0)).select(
        "user_id", "date", (F.col("value") >= F.col("_target")).alias("rested"))
    others = tagged.where(F.col("habit_id") != F.col("_sleep")).select("user_id", "date", "habit_id", (F.col("value") > 0).alias("done"))
    counts = others.join(nights, ["user_id", "date"]).groupBy("user_id", "habit_id").agg(
        F.count_if("rested").alias("rested_days"), F.count_if(F.col("rested") & F.col("done")).alias("rested_done"),
        F.count_if(~F.col("rested")).alias("short_days"), F.count_if(~F.col("rested") & F.col("done")).alias("short_done"))
    share = lambda kind: F.try_divide(F.col(f"{kind}_done").cast("double"), F.col(f"{kind}_days").cast("double"))
    return counts.withColumn("effect", share("rested") - share("short"))


def group_standings(raw: DataFrame, habits: DataFrame, month: str, rules: Rules = DEFAULT_RULES_CONFIG,
                    scoring: Scoring = DEFAULT_SCORING) -> DataFrame:
    """Each group chat's members in one month: their final value for each habit and their place in the group.

    All members of a group share its chat id, so facts are made for each sender. Private chats, where both ids are equal, give no rows.
    """
    sender = J.id_text_at(J.parse("payload"), "$.message.from.id").try_cast("bigint")
    groups = raw.where(F.col("user_id") != 0).withColumn("member_id", sender).where(F.col("member_id") != F.col("user_id"))
    read = interpret_raw(groups, habits, rules).where((F.col("status") == "candidate") & TM.in_month(F.col("local_date"), month))
    member = ["user_id", "member_id", "habit_id"]
    facts = latest_facts(read.select(*member, F.col("local_date").alias("date"), "value", "update_id"), [*member, "date"])
    totals = facts.groupBy(*member).agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    values = MA.final_values(totals.join(small_side(habits.select("habit_id", "name")), "habit_id"), scoring)
    best_first = Window.partitionBy("user_id", "habit_id").orderBy(F.desc("final_value"))
    return values.select(*member, "final_value", F.col("n").alias("logged_days"), F.rank().over(best_first).cast("long").alias("place"))


@F.pandas_udf(StringType())
def plain_letters(words: pd.Series) -> pd.Series:
    """Words in lower case and without accents. Spark has no function that decomposes letters."""
    return words.map(lambda w: "".join(c for c in unicodedata.normalize("NFD", w) if unicodedata.category(c)[0] != "M").lower())


def suggest_rules(interpreted: DataFrame, slips: int = 1, keywords: Sequence[str] = DEFAULT_RULES_CONFIG.keywords) -> DataFrame:
    """Words of messages that matched no rule and are at most ``slips`` letters away from a keyword, accents and case aside.

    Each word is compared once, however many messages hold it.
    """
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"(\p{L}[\p{L}\p{M}]*)")))
    held = interpreted.where(F.col("status") == "no_match").select("user_id", F.explode(words).alias("word"))
    counts = held.groupBy("word", "user_id").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("users"))
    nearest = F.least(*[F.struct(F.levenshtein("_plain", F.lit(k)).alias("slips"), F.lit(i).alias("i"), F.lit(k).alias("habit"))
                        for i, k in enumerate(keywords)])
    return counts.withColumn("_plain", plain_letters("word")).withColumn("_near", nearest).where(
        F.col("_near.slips") <= slips).select("word", "_near.habit", "_near.slips", "messages", "users")
