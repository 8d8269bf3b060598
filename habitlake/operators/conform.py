"""Conform loosely typed rows to a stored table's schema.

Columns are cast with ``try_cast`` to the declared types (a value that does
not fit becomes NULL and is counted), missing columns are added as NULL, and
the declared defaults are filled: generated row ids, receipt and creation
times, the active flag, and new dimension ids after the largest existing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from habitlake.operators.ranking import global_row_number
from habitlake.sources.tables import COLUMNS, SCHEMAS


def _declared(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def cast_columns(df: DataFrame, table: str) -> DataFrame:
    """Declared columns in declared order and types; ``_bad_<col>`` flags a value lost by the cast."""
    out = []
    flags = []
    for field in _declared(table).fields:
        if field.name in df.columns:
            src = F.col(field.name)
            src_type = df.schema[field.name].dataType
            if src_type == field.dataType:
                cast = src
            elif src_type.simpleString() == "string" and field.dataType.simpleString() == "boolean":
                low = F.lower(F.trim(src))
                cast = F.when(low.isin("true", "t", "1", "yes"), F.lit(True)).when(
                    low.isin("false", "f", "0", "no"), F.lit(False))
            else:
                cast = src.try_cast(field.dataType)
            out.append(cast.alias(field.name))
            flags.append((src.isNotNull() & cast.isNull()).alias(f"_bad_{field.name}"))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            flags.append(F.lit(False).alias(f"_bad_{field.name}"))
    return df.select(*out, *flags)


def _fill(col: str, default: Column) -> tuple[Column, Column]:
    return F.coalesce(F.col(col), default).alias(col), F.col(col).isNull().alias(f"_default_{col}")


def fill_defaults(df: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Declared defaults for NULL cells; ``_default_<col>`` marks a filled cell."""
    fills: dict[str, Column] = {}
    if table == "raw_events":
        fills = {"raw_event_id": F.expr("uuid()"), "received_at": as_of}
    elif table == "habits":
        fills = {"is_active": F.lit(True)}
    elif table == "monthly_report":
        fills = {"created_at": as_of}
    if table == "habits":
        df = _serial_ids(df)
    cols = []
    marks = []
    for c in df.columns:
        if c in fills:
            value, mark = _fill(c, fills[c])
            cols.append(value)
            marks.append(mark)
        else:
            cols.append(F.col(c))
    return df.select(*cols, *marks)


def _serial_ids(habits: DataFrame) -> DataFrame:
    """Give rows without a habit_id new ids after the largest existing one, in name order."""
    known = habits.where(F.col("habit_id").isNotNull()).withColumn("_default_habit_id", F.lit(False))
    missing = habits.where(F.col("habit_id").isNull())
    top = habits.agg(F.coalesce(F.max("habit_id"), F.lit(0)).alias("_top")).collect()[0]["_top"]
    numbered = global_row_number(missing, "name", out_col="_n")
    assigned = numbered.withColumn("habit_id", (F.lit(int(top)) + F.col("_n")).cast("int")).withColumn(
        "_default_habit_id", F.lit(True)).drop("_n")
    return known.unionByName(assigned.select(*known.columns))


def conform(df: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Rows of ``df`` conformed to ``table``'s schema with defaults filled, plus flag columns.

    Flags: ``_bad_<col>`` (a value that did not fit the declared type) and
    ``_default_<col>`` (a default was filled).
    """
    return fill_defaults(cast_columns(df, table), table, as_of)


def conformed_rows(df: DataFrame, table: str, as_of: Column) -> DataFrame:
    """Only the declared columns of the conformed rows."""
    return conform(df, table, as_of).select(*COLUMNS[table])


def conform_summary(conformed: DataFrame, table: str) -> DataFrame:
    """Per column: rows, values lost by the cast and defaults filled."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in COLUMNS[table]:
        bad = f"_bad_{c}"
        filled = f"_default_{c}"
        aggs.append(F.count_if(F.col(bad)).alias(bad) if bad in conformed.columns else F.lit(0).alias(bad))
        aggs.append(F.count_if(F.col(filled)).alias(filled) if filled in conformed.columns else
                    F.lit(0).alias(filled))
    totals = conformed.agg(*aggs)
    items = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_bad_{c}").cast("long").alias("cast_failures"),
                 F.col(f"_default_{c}").cast("long").alias("defaults_filled"))
        for c in COLUMNS[table]
    ])).alias("c")
    return totals.select(F.lit(table).alias("table_name"), "rows", items).select(
        "table_name", "c.column_name", "rows", "c.cast_failures", "c.defaults_filled")
