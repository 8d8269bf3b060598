"""Join helpers that keep the large side in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.config import MAX_BROADCAST_ROWS


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Each task counts its own; no rows are gathered."""
    return df.count() <= max_rows


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is checked to be small; unmarked otherwise.

    Beyond the bound the join falls back to a shuffle join chosen by the optimizer.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def new_keys(batch: DataFrame, existing: DataFrame, keys: Sequence[str],
             max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``batch`` whose key matches no row of ``existing`` (a left anti join).

    When the batch is small, the large table is only scanned for its key
    columns and semi-joined against the broadcast batch keys, so it is never
    shuffled; the anti join then runs between two small inputs.
    """
    keys = list(keys)
    existing_keys = existing.select(*keys)
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys, max_rows):
        present = existing_keys.join(F.broadcast(batch_keys.distinct()), keys, "left_semi").distinct()
        return batch.join(F.broadcast(present), keys, "left_anti")
    return batch.join(existing_keys, keys, "left_anti")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions than cores.

    A few large files (or one file with a single row group) would otherwise
    put all JSON parsing in one or two tasks. A scan that is already wide
    enough, as on a large table, is left as it is and costs no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
