"""Which reviews a micro-batch changes, from a log of the versions that were current before.

The log has a partition for each batch, with the records that became current in it. A batch reads
only earlier partitions, so it finds the same changes when it is run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions.calendar import day_of
from reviewlab.operators.cleaning import current_reviews
from reviewlab.sources.tables import read_if_there

LOG = ("review_id string, ingested_at timestamp_ntz, stars double, text string, text_hash long, "
       "date string, business_id string, batch_id long")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows in its own partition; a batch that is run again replaces them."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that batches before this one stored."""
    stored = read_if_there(spark, path, schema)
    return (spark.createDataFrame([], schema) if stored is None else stored).where(F.col("batch_id") < batch_id)


def _newer(new: Column, old: Column) -> Column:
    """Greater in the order of versions, nulls lowest; null where only the texts can tell."""
    unlike = F.when(~new["ingested_at"].eqNullSafe(old["ingested_at"]), "ingested_at").when(
        ~new["stars"].eqNullSafe(old["stars"]), "stars")
    later = F.when(unlike == "ingested_at", F.coalesce(new["ingested_at"] > old["ingested_at"], old["ingested_at"].isNull()))
    return later.when(unlike == "stars", F.coalesce(new["stars"] > old["stars"], old["stars"].isNull())).when(
        new["text_hash"].eqNullSafe(old["text_hash"]), False)


def log_new_versions(spark: SparkSession, batch: DataFrame, batch_id: int, log: str) -> DataFrame:
    """Store which records of ``batch`` become their review's current version, and return by how much
    they change the reviews: the new version with sign 1 and the one it replaces with sign -1.

    Columns: review_date, business_id, stars, sign. Texts are read again only for reviews whose old and new
    version arrived at the same time with the same stars and differ in their text.
    """
    fields = ["ingested_at", "stars", "text_hash", "date", "business_id"]
    new = current_reviews(batch).select(
        F.col("review_id").alias("id"), "text", F.struct(
            "ingested_at", "stars", F.xxhash64("text", F.col("text").isNull()).alias("text_hash"), "date",
            "business_id").alias("new"))
    logged = earlier_batches(spark, log, LOG, batch_id)
    last = F.max_by(F.struct(*fields, "batch_id"), "batch_id").alias("old")
    known = logged.join(new.select("id").distinct(), F.col("review_id").eqNullSafe(F.col("id")), "left_semi")
    both = new.join(known.groupBy("review_id").agg(last), F.col("id").eqNullSafe(F.col("review_id")), "left")
    both = both.withColumn("newer", F.when(F.col("old").isNull(), True).otherwise(_newer(F.col("new"), F.col("old"))))
    both = both.persist()
    try:
        won = both.where("newer")
        tied = both.where("newer IS NULL")
        if not tied.isEmpty():
            texts = logged.select(F.col("review_id").alias("old_id"), F.col("text").alias("old_text"),
                                  F.col("batch_id").alias("old_batch"))
            greater = F.coalesce(F.col("text") > F.col("old_text"), F.col("old_text").isNull())
            won = won.union(tied.join(texts, F.col("id").eqNullSafe(F.col("old_id"))
                                      & (F.col("old.batch_id") == F.col("old_batch")))
                            .where(greater).select(*both.columns))
        write_batch(won.select(F.col("id").alias("review_id"), "text", "new.*"), log, batch_id)
    finally:
        both.unpersist()
    # What was written is read back with the version before it, so both follow from the log alone.
    written = read_if_there(spark, log, LOG).where(F.col("batch_id") <= batch_id).drop("text")
    changed = written.where(F.col("batch_id") == batch_id).select(F.col("review_id").alias("id"))
    order = Window.partitionBy("review_id").orderBy(F.desc("batch_id"))
    return (written.join(changed, F.col("review_id").eqNullSafe(F.col("id")), "left_semi")
            .withColumn("age", F.row_number().over(order)).where("age <= 2")
            .select(day_of("date").alias("review_date"), "business_id", "stars",
                    F.when(F.col("age") == 1, 1).otherwise(-1).alias("sign")))
