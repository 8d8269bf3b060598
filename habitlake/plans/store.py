"""Parquet layout of the stored tables and the write patterns the jobs use.

* ``raw_events`` is append-only and partitioned by the UTC day of receipt. ``landings`` logs on
  which days a run received rows, so one run is read without the other days' rows.
* ``landed_keys`` holds the chat messages that are in ``raw_events``, dealt into buckets by their key.
* ``habits_logs``, ``monthly_progress``, ``monthly_report`` and the outbox are
  partitioned by month (``month_date``). An upsert merges the touched months
  with their stored rows, writes the merged rows to a staging folder first and
  then replaces only those month partitions (dynamic partition overwrite), so
  a failed job leaves the table as it was and untouched months are never
  rewritten.
* A table that is replaced as a whole gets a new folder. ``versions`` names the folder in force, and a row is added
  there only when the new one is complete, so a failed job leaves the old table as it was.
* A warehouse can stand on the stored tables of another folder. It reads those in
  place and writes only new RAW rows and replaced months to its own folder.
* The feed cursor is a one-row table written after the RAW append succeeds.
* Quarantined rows go to ``rejects``, partitioned by the run that produced
  them, and are replaced when that run is retried.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitlake.functions import time as TM
from habitlake.sources.tables import COLUMNS, SCHEMAS, read_table

FILES_PER_MONTH = 16
MONTH_PARTITIONED = ("habits_logs", "monthly_progress", "monthly_report", "outbox", "fact_history")
DATED = ("habits_logs", "fact_history")  # their month follows from ``date``
KEY_BUCKETS = 64

#: Partition columns: those that a table doesn't declare are derived from its rows.
PARTITIONS = {**dict.fromkeys(MONTH_PARTITIONED, "month_date"), "raw_events": "received_day", "landed_keys": "bucket",
              "rejects": "run_id", "replies": "run_id", "reminders": "day", "set_aside": "batch"}
DERIVED = {**dict.fromkeys(DATED, "month_date string"), "raw_events": "received_day date", "landed_keys": "bucket int"}

EXTRA_SCHEMAS = {
    "outbox": "user_id bigint, month_date string, sender string, recipient string, subject string, html string",
    "rejects": "source string, item string, reason string, run_id string",
    "cursor": "next_cursor bigint",
    "replies": "user_id bigint, message_id string, outcome string, reason string, habit_id int, date date, "
               "value decimal(5,2), reply string, run_id string",
    "reminders": "user_id bigint, habit_ids array<int>, last_date date, message string, day date",
    "fact_history": "user_id bigint, date date, habit_id int, valid_from timestamp, valid_to timestamp, value decimal(5,2), update_id bigint",
    "set_aside": "table_name string, user_id bigint, period string, habit_id int, reason string, row string, copies bigint, batch string",
    "violations": "table_name string, check_name string, count bigint",
    "landed_keys": "user_id bigint, message_id string, run_id string, received_at timestamp, landed bigint",
    "landings": "attempt string, run_id string, received_day date, keyed boolean",
    "versions": "table_name string, version int",
    "emptied_months": "table_name string, month_date string",
}


#: Steps whose rows are staged, besides the tables themselves. Each step overwrites what its last run staged.
STEPS = ("pages", "updates", "new-updates", "landed", "run-rows", "run-facts", "replay-rows", "replay", "scores", "missing-keys",
         "missing-keys-new", "stream-pages", "stream-updates", "stream-landed", "stream-rows", "stream-facts", "export-lines", "export-new",
         "export-outcomes", "edits", "edited-days", "edited-facts", "set-aside")


def _ddl(name: str) -> str:
    ddl = SCHEMAS.get(name) or EXTRA_SCHEMAS[name]
    return f"{ddl}, {DERIVED[name]}" if name in DERIVED else ddl


def _columns(name: str) -> list[str]:
    if name in COLUMNS:
        return COLUMNS[name]
    return StructType.fromDDL(EXTRA_SCHEMAS[name]).names


def _month(name: str) -> Column:
    return TM.month_key(F.col("date")) if name in DATED else F.col("month_date")


def key_bucket() -> Column:
    """Bucket of a chat message in ``landed_keys``."""
    return F.pmod(F.xxhash64("user_id", "message_id"), F.lit(KEY_BUCKETS)).cast("int")


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and a sum over their hashes: equal for tables that hold the same rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first())


class ChangedRows(RuntimeError):
    """A rewritten table doesn't hold the rows of the old one."""


def _by_month(df: DataFrame) -> DataFrame:
    """Rows dealt by month and user, so that a month gets a few files rather than one from every task."""
    return df.repartition("month_date", F.pmod(F.hash("user_id"), F.lit(FILES_PER_MONTH)))


class Warehouse:
    """The stored tables of one deployment under a root folder (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None, base_tables: Iterable[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self._base = set(base_tables)
        self._present: set[str] = set()
        self._versions: dict[str, int] | None = None

    # -- locations ------------------------------------------------------------------------------
    def path(self, name: str) -> str:
        version = 0 if name == "versions" else self._version(name)
        return f"{self.root}/{name}-v{version}" if version else f"{self.root}/{name}"

    def _version(self, name: str) -> int:
        """How often the whole table has been replaced."""
        if self._versions is None:
            self._versions = {}
            if self.exists("versions"):
                rows = self.read("versions").groupBy("table_name").agg(F.max("version").alias("version")).collect()
                self._versions = {r.table_name: r.version for r in rows}
        return self._versions.get(name, 0)

    def _stands_on_base(self, name: str) -> bool:
        return name in self._base and not self._version(name)

    def exists(self, name: str) -> bool:
        """Whether this warehouse has written the table (tables are never removed, so a yes is remembered).

        Only a missing folder means no. Any other failure to read is raised: taken for an empty table, it would let an
        upsert replace stored months with new rows alone.
        """
        if name in self._present:
            return True
        try:
            self.spark.read.schema(_ddl(name)).parquet(self.path(name)).limit(0).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        self._present.add(name)
        return True

    # -- reads ----------------------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The table with its declared columns (partition columns dropped when not declared)."""
        own = self._own(name)
        if not self._stands_on_base(name):
            return self.spark.createDataFrame([], _ddl(name)).select(*_columns(name)) if own is None else own.select(
                *_columns(name))
        base = read_table(self.spark, self.base_dir, name)
        if own is None:
            return base
        if name in MONTH_PARTITIONED:
            replaced = {r.month_date for r in own.select("month_date").distinct().collect()}  # a row for each month
            replaced |= self._emptied(name)
            base = base.where(~_month(name).isin(*replaced) | _month(name).isNull()) if replaced else base
        return base.unionByName(own.select(*_columns(name)))

    def _emptied(self, name: str) -> set[str]:
        """Months whose rows were all taken away: they hold no row that could tell so."""
        if not self.exists("emptied_months"):
            return set()
        return {r.month_date for r in self.read("emptied_months").where(F.col("table_name") == name).distinct().collect()}

    def _own(self, name: str) -> DataFrame | None:
        """What this warehouse has written of the table, marker rows included only where months are counted."""
        if not self.exists(name):
            return None
        rows = self.spark.read.schema(_ddl(name)).parquet(self.path(name))
        return rows.where(F.col("source").isNotNull()) if name == "rejects" else rows

    def read_months(self, name: str, months: list[str]) -> DataFrame:
        """Rows of the given month partitions only (partition pruning on month_date)."""
        own = self._own(name)
        if self._stands_on_base(name):
            rows = self.read(name)
            if name != "habits_logs":
                return rows.where(F.col("month_date").isin(*months))
            spans = [TM.month_bounds(m) for m in months]  # ranges of dates reach the scan; months of dates don't
            inside = F.lit(False)
            for first, after in spans:
                inside = inside | ((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(after)))
            return rows.where(inside)
        if own is None:
            return self.read(name)
        return own.where(F.col("month_date").isin(*months)).select(*_columns(name))

    def run_days(self, *run_ids: str) -> list | None:
        """UTC days on which these runs may have received rows; None if no run is logged."""
        if not self.exists("landings"):
            return None
        rows = self.read("landings").where(F.col("run_id").isin(*run_ids)).select("received_day").distinct().collect()
        return [r.received_day for r in rows]

    def read_run(self, *run_ids: str) -> DataFrame:
        """RAW rows of one run, or several: only the days on which they received any are read."""
        mine = F.col("run_id").isin(*run_ids)
        own, days = self._own("raw_events"), self.run_days(*run_ids)
        if own is None or days is None:
            return self.read("raw_events").where(mine)
        rows = own.where(F.col("received_day").isin(*days) & mine if days else F.lit(False)).select(*_columns("raw_events"))
        if self._stands_on_base("raw_events"):
            rows = read_table(self.spark, self.base_dir, "raw_events").where(mine).unionByName(rows)
        return rows

    def read_keys(self, buckets: list[int]) -> DataFrame:
        """The landed message keys in some buckets."""
        return self._own("landed_keys").where(F.col("bucket").isin(*buckets)).select(*_columns("landed_keys"))

    # -- writes ---------------------------------------------------------------------------------
    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to the staging folder of ``label`` and read it back, cutting its lineage.

        Each step of a job stages under its own label; the next run of that
        step overwrites the folder, so staging space stays bounded and no job
        has to delete anything.
        """
        if label not in (*STEPS, *SCHEMAS, *EXTRA_SCHEMAS):
            raise ValueError(f"unknown step {label}")  # what is staged must be found again when users are erased
        location = f"{self.root}/_staging/{label}"
        df.write.mode("overwrite").parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def _with_partition(self, name: str, df: DataFrame) -> DataFrame:
        derived = {**dict.fromkeys(DATED, TM.month_key(F.col("date"))), "raw_events": F.to_date("received_at"), "landed_keys": key_bucket()}
        own = [derived[name].alias(PARTITIONS[name])] if name in derived else []
        return df.select(*_columns(name), *own)

    def _write(self, name: str, df: DataFrame, mode: str, path: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
        if name in PARTITIONS:
            writer = writer.partitionBy(PARTITIONS[name])
        writer.parquet(path)

    def append(self, name: str, df: DataFrame) -> None:
        rows = self._with_partition(name, df)
        if name in DERIVED and name not in DATED:
            rows = rows.hint("rebalance", PARTITIONS[name])  # a few files of even size for each partition
        self._write(name, rows, "append", self.path(name))

    def overwrite(self, name: str, df: DataFrame, same_rows: bool = False) -> None:
        """Replace the whole table. ``df`` may read the old one, which stays in force until the new one is complete.

        With ``same_rows`` the new table must hold exactly the rows of the old one, or ``ChangedRows`` is raised and the old
        one stays.
        """
        version = self._version(name) + 1
        path = f"{self.root}/{name}-v{version}"
        rows = self._with_partition(name, df)
        if name in DERIVED:
            rows = rows.hint("rebalance", PARTITIONS[name])
        if name == "raw_events":
            rows = rows.sortWithinPartitions("received_day", "run_id")
        self._write(name, rows, "overwrite", path)
        if same_rows:
            written = self.spark.read.schema(_ddl(name)).parquet(path).select(*_columns(name))
            if fingerprint(written) != fingerprint(self.read(name)):
                raise ChangedRows(name)
        self.append("versions", self.spark.createDataFrame([(name, version)], EXTRA_SCHEMAS["versions"]).coalesce(1))
        self._versions[name] = version
        self._present.add(name)

    def log_landing(self, days: Iterable[tuple]) -> str:
        """Note, before rows are appended to RAW, which run receives them on which day. Returns the name of this attempt."""
        attempt = uuid.uuid4().hex
        self.append("landings", self.spark.createDataFrame(
            [(attempt, run_id, day, False) for run_id, day in days], EXTRA_SCHEMAS["landings"]).coalesce(1))
        return attempt

    def erase_old_copies(self) -> None:
        """Empty all staged rows and the replaced versions of every table, which may hold rows that the tables no longer do."""
        tables = [*SCHEMAS, *EXTRA_SCHEMAS]
        places = [f"{self.root}/_staging/{label}" for label in (*STEPS, *tables)]
        for name in tables:
            places += [f"{self.root}/{name}-v{v}" if v else f"{self.root}/{name}" for v in range(self._version(name))]
        for place in places:
            try:
                self.spark.read.schema("erased boolean").parquet(place)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            self._write("", self.spark.createDataFrame([], "erased boolean"), "overwrite", place)

    def log_keyed(self, attempts: Iterable[str]) -> None:
        """Note that the messages of these landings are in ``landed_keys``."""
        if rows := [(a, None, None, True) for a in attempts]:
            self.append("landings", self.spark.createDataFrame(rows, EXTRA_SCHEMAS["landings"]).coalesce(1))

    def replace_months(self, name: str, df: DataFrame, months: Iterable[str] = ()) -> None:
        """Replace the month partitions present in ``df`` with its rows; other months stay.

        Of ``months``, those without a row are emptied.
        """
        staged = self.stage(self._with_partition(name, df), name)
        if months := set(months):
            full = {r.month_date for r in staged.select("month_date").distinct().collect()}
            for month in months - full:
                (staged.drop("month_date").limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
                 .parquet(f"{self.path(name)}/month_date={month}"))
            if months - full and self._stands_on_base(name):
                self.append("emptied_months", self.spark.createDataFrame(
                    [(name, m) for m in sorted(months - full)], EXTRA_SCHEMAS["emptied_months"]).coalesce(1))
        (_by_month(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month_date").parquet(self.path(name)))

    def replace_partition(self, name: str, value: str, df: DataFrame) -> None:
        """Replace the rows of one partition (a day, a run), also by none."""
        rows = self.stage(df.select(*[c for c in _columns(name) if c != PARTITIONS[name]]), name)
        self._write("", rows, "overwrite", f"{self.path(name)}/{PARTITIONS[name]}={value}")

    def add_run_replies(self, run_id: str, replies: DataFrame) -> None:
        """Answers of one stream batch. A batch that runs again keeps those that it wrote before."""
        before = self.read("replies").where(F.col("run_id") == F.lit(run_id)).drop("run_id")
        new = replies.join(before, ["user_id", "message_id"], "left_anti")
        self.replace_partition("replies", run_id, before.unionByName(new))

    def replace_run_rejects(self, run_id: str, rejects: DataFrame) -> None:
        """Quarantine rows of one run (source, item, reason), replacing what a retry of it wrote before."""
        self.replace_rejects([run_id], rejects.withColumn("run_id", F.lit(run_id)))

    def add_run_rejects(self, run_id: str, rejects: DataFrame) -> None:
        """Quarantine rows of one run, keeping those that an earlier attempt at it found.

        A retry of a landing no longer sees what is landed already, so what it finds is only a part.
        """
        columns = ["source", "item", "reason"]
        before = self.read("rejects").where(F.col("run_id") == F.lit(run_id)).select(*columns)
        self.replace_run_rejects(run_id, before.unionByName(rejects.select(*columns)).distinct())

    def replace_rejects(self, run_ids: Iterable[str], rejects: DataFrame) -> None:
        """Replace the quarantine rows of all ``run_ids`` with ``rejects`` (source, item, reason, run_id).

        A marker row without a source goes to each run, so a run that rejects nothing any more loses its old rows.
        """
        markers = self.spark.createDataFrame([(None, None, None, r) for r in run_ids], EXTRA_SCHEMAS["rejects"])
        staged = self.stage(rejects.select("source", "item", "reason", "run_id").unionByName(markers), "rejects")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.path("rejects")))

    # -- cursor ---------------------------------------------------------------------------------
    def save_cursor(self, cursor_row: DataFrame) -> None:
        """Store the next cursor (a one-row DataFrame); NULL keeps no cursor."""
        cursor_row.select(F.col("next_cursor").cast("long")).coalesce(1).write.mode("overwrite").parquet(
            self.path("cursor")
        )

    def load_cursor(self) -> int | None:
        if not self.exists("cursor"):
            return None
        rows = self.read("cursor").limit(1).collect()
        return rows[0][0] if rows else None

    # -- setup ----------------------------------------------------------------------------------
    @classmethod
    def seed(cls, spark: SparkSession, data_dir: str, root: str, tables: list[str]) -> "Warehouse":
        """A warehouse that stands on ``tables`` of a data directory, which stay as they are."""
        return cls(spark, root, data_dir, tables)
