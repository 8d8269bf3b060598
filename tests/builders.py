"""Small hand-built tables for tests. The chat updates and addresses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from habitlake.sources.tables import SCHEMAS

UTC = dt.timezone.utc

# The habit dimension used by the tests.
HABITS = [
    (1, "gym", "days", 12, True),
    (2, "leer", "days", 20, True),
    (3, "ingles", "days", 8, False),
    (4, "dormir", "hours", 8, True),
]


def epoch(text: str) -> int:
    """'2026-01-10 15:00:00' (UTC) -> epoch seconds."""
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def update(update_id: int, message_id, sent: str, text: str | None, chat_id: int = 1,
           kind: str = "message") -> dict:
    message = {"message_id": message_id, "from": {"id": chat_id}, "chat": {"id": chat_id, "type": "private"},
               "date": epoch(sent)}
    if text is not None:
        message["text"] = text
    return {"update_id": update_id, kind: message}


def page(page_id: int, polled_at: dt.datetime, updates: list[dict], offset=None, status=200) -> tuple:
    body = json.dumps({"ok": True, "result": updates}, ensure_ascii=False)
    return (page_id, polled_at, offset, status, body)


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write hand-built tables as ``<folder>/<name>.parquet``; returns the folder."""
    for name, rows in tables.items():
        frame(spark, name, rows).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def raw_row(raw_event_id: str, update: dict, run_id: str, received_at: dt.datetime, user_id: int = 1,
            message_id: str | None = None, update_id: int | None = None) -> tuple:
    payload = json.dumps(update)
    mid = message_id
    if mid is None and "message" in update:
        mid = str(update["message"]["message_id"])
    return (raw_event_id, received_at, "telegram", mid or "0", run_id, payload, user_id,
            update_id if update_id is not None else update.get("update_id"))


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan of ``df``."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()
