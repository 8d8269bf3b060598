"""Distributed global row numbering.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task. Instead, rows are range-partitioned and sorted within partitions; each
partition's size is counted (one small row per partition), the sizes are
turned into start offsets, and a row's number is its partition's offset plus
its position inside the partition. Every step runs in parallel and only the
per-partition counts are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitlake.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id() = partition index << 33 | position


def global_row_number(df: DataFrame, order_col: str, partitions: int | None = None,
                      out_col: str = "row_number") -> DataFrame:
    """Adds ``out_col`` = 1-based position of each row in ascending ``order_col`` order.

    Ties are numbered in an arbitrary but consistent order. The sorted,
    numbered partitions are checkpointed so both passes see the same layout.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mono"), _POSITION_BITS))
        .withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part"), _POSITION_BITS))
        .checkpoint()
    )
    sizes = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    return (
        laid_out.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, F.col("_offset") + F.col("_pos") + 1)
        .drop("_mono", "_part", "_pos", "_offset")
    )
