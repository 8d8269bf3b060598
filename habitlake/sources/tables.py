"""Schemas of the stored tables and typed readers.

Tables are Parquet folders or files named after the table under one data
directory. Reading with the declared schema keeps types stable (a partition
column such as ``month_date`` would otherwise read back as an integer).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "feed_pages": "page_id bigint, polled_at timestamp, request_offset bigint, status int, body string",
    "raw_events": (
        "raw_event_id string, received_at timestamp, data_source string, message_id string, run_id string, "
        "payload string, user_id bigint, update_id bigint"
    ),
    "habits": "habit_id int, name string, unit string, monthly_target int, is_active boolean",
    "habits_logs": "date date, value decimal(5,2), habit_id int, user_id bigint, update_id bigint",
    "monthly_progress": (
        "month_date string, habit_id int, mtd_value decimal(18,2), last_updated_at timestamp, user_id bigint"
    ),
    "monthly_report": (
        "month_date string, habit_id int, final_value decimal(18,2), target_value decimal(18,2), "
        "compliance_ratio decimal(5,2), created_at timestamp, user_id bigint"
    ),
    "recipients": "user_id bigint, email string",
    "raw_export": (
        "line_no bigint, raw_event_id string, received_at string, data_source string, message_id string, "
        "run_id string, payload string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

COLUMNS: dict[str, list[str]] = {
    name: [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", ddl)] for name, ddl in SCHEMAS.items()
}

KEYS: dict[str, list[str]] = {
    "habits_logs": ["user_id", "date", "habit_id"],
    "monthly_progress": ["user_id", "month_date", "habit_id"],
    "monthly_report": ["user_id", "month_date", "habit_id"],
    "raw_events": ["user_id", "message_id"],
    "recipients": ["user_id"],
    "habits": ["habit_id"],
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table under a data directory (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema and column order."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)).select(*COLUMNS[name])


class Tables:
    """Lazy access to the tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
