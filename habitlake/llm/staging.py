"""Written intermediate tables: results that several later steps read are computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlake.session import scratch_path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    The copy cuts the lineage and survives lost executors, as every machine can read it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
