"""A stored table into which micro-batches are merged, each exactly once.

Rows lie in buckets by the hash of their key. A batch reads and writes anew only the buckets
that it has keys in, into a folder of its own. A manifest then names the current folder of every
bucket. It is a single file that appears at once, so a reader sees all of a batch or nothing, and a
batch that stopped halfway leaves only a folder that nobody reads. Folders of replaced
buckets stay until you remove them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewlab.sources.tables import read_if_there

MANIFEST = "batch_id long, buckets int, bucket int, folder string"
NO_BUCKET = -1  # a manifest row that only tells which batch came last


def _manifest(spark: SparkSession, table: str) -> list[Row]:
    """The latest manifest: one row for each bucket, and one more."""
    stored = read_if_there(spark, f"{table}/manifest", MANIFEST)
    if stored is None:
        return []
    return stored.where(F.col("batch_id") == stored.select(F.max("batch_id")).scalar()).collect()


def _read(spark: SparkSession, table: str, buckets: Iterable[Row], schema: str) -> DataFrame:
    paths = [f"{table}/{b.folder}/bucket={b.bucket}" for b in buckets if b.bucket != NO_BUCKET]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merged_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's current rows, with the columns of ``schema``; empty before the first batch."""
    return _read(spark, table, _manifest(spark, table), schema)


def merge_batch(spark: SparkSession, table: str, batch_id: int, rows: DataFrame, key: str, schema: str,
                combine: Callable[[DataFrame, list[str]], DataFrame], buckets: int = 16) -> None:
    """Merge ``rows`` into ``table`` by ``key``; a batch that was merged before changes nothing.

    ``combine`` gets the stored and new rows of some buckets, with the columns of ``schema`` and bucket, and the columns to
    group by; what it returns replaces them. Both lie together already, so grouping moves no rows.
    The first batch fixes the number of buckets: choose it so that one fits into a task.
    """
    manifest = _manifest(spark, table)
    if manifest and manifest[0].batch_id >= batch_id:
        return
    buckets = manifest[0].buckets if manifest else buckets
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows = rows.persist()
    try:
        touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        stored = _read(spark, table, (b for b in manifest if b.bucket in touched), schema)
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        together = stored.unionByName(rows).withColumn("bucket", bucket).repartition("bucket")
        combine(together, ["bucket", key]).write.partitionBy("bucket").parquet(f"{table}/{folder}")
    finally:
        rows.unpersist()
    files = spark.read.schema(schema).parquet(f"{table}/{folder}").inputFiles()
    written = {int(b) for file in files for b in re.findall(r"/bucket=(\d+)/", file)}
    current = [(batch_id, buckets, b.bucket, b.folder) for b in manifest if b.bucket not in {*touched, NO_BUCKET}]
    current += [(batch_id, buckets, b, folder) for b in (*written, NO_BUCKET)]
    spark.createDataFrame(current, MANIFEST).coalesce(1).write.mode("append").parquet(f"{table}/manifest")
