"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads all that the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlake.llm import byte_network, packing, quality_rules, sketch_dedup
from habitlake.llm.staging import read_table, stage

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("quality classifier", byte_network.keep_good),
    ("near duplicates", sketch_dedup.keep_one_of_each),
    ("packing", packing.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. Each result is written as Parquet and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
