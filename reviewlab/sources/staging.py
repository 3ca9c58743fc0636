"""Intermediate tables written below the shared checkpoint folder.

A table with several consumers (scored facts feeding two profile
aggregations and a join, or a training set scanned by an iterative solver)
is written once as Parquet and read back. That computes it once, cuts the
lineage so a lost executor only re-reads files, and gives consumers a
columnar scan with pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.session import work_folder


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root; read it back."""
    path = work_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
