"""Streaming jobs over a landing folder of review records.

Spark's checkpoint records which files belong to which micro-batch. Each batch is an ordinary
DataFrame, so everything it does is relational, and what it stores can be read as it is: a batch that is
run again after a stop stores the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab import schemas
from reviewlab.operators.cleaning import VERSION_COLUMNS, version_order
from reviewlab.operators.prepare import FACT_COLUMNS, prepare_reviews
from reviewlab.streaming.merged_table import merge_batch, merged_rows
from reviewlab.streaming.versions import earlier_batches, log_new_versions, write_batch


def run_batches(spark: SparkSession, landing: str, checkpoint: str, store: Callable[[DataFrame, int], None],
                files_per_batch: int | None = None) -> None:
    """Hand all records that have arrived since the last run to ``store``, then stop.

    Oldest files come first: ``files_per_batch`` files per micro-batch, or all that wait.
    """
    reader = spark.readStream.schema(schemas.REVIEWS).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(landing).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dedupe_reviews(spark: SparkSession, landing: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Append each review's first arrival to ``out`` exactly once.

    The ids that have been passed on are kept beside the checkpoint. Records are expected in order of
    arrival; within a micro-batch, ties go to the smallest stars, then text, nulls lowest.
    """
    seen = f"{checkpoint}/seen-reviews"
    first = Window.partitionBy("review_id").orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_COLUMNS])

    def store(batch: DataFrame, batch_id: int) -> None:
        known = earlier_batches(spark, seen, "id string, batch_id long", batch_id)
        new = (batch.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
               .join(known, F.col("review_id").eqNullSafe(F.col("id")), "left_anti"))
        write_batch(new, out, batch_id)
        passed_on = spark.read.parquet(out).where(F.col("batch_id") == batch_id)
        write_batch(passed_on.select(F.col("review_id").alias("id")), seen, batch_id)

    run_batches(spark, landing, checkpoint, store, files_per_batch)
    return spark.read.schema(schemas.REVIEWS).parquet(out).select(*schemas.REVIEWS.names)


def _keep_totals(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None,
                 key: str, sums: dict[str, Column], derived: dict[str, Column]) -> None:
    """Keep sums over the current versions of all reviews in ``table``, one row for each key."""
    kind = {"review_date": "date", "business_id": "string"}[key]
    schema = ", ".join([f"{key} {kind}", *[f"{name} double" for name in sums]])

    def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
        totals = rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
        return totals.where(f"{next(iter(sums))} != 0").withColumns(derived)

    def store(batch: DataFrame, batch_id: int) -> None:
        changes = log_new_versions(spark, batch, batch_id, f"{checkpoint}/versions")
        changed = changes.groupBy(key).agg(*[F.sum(c).cast("double").alias(name) for name, c in sums.items()])
        merge_batch(spark, table, batch_id, changed, key, schema, add_up)

    run_batches(spark, landing, checkpoint, store, files_per_batch)


def reviews_per_day(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep per-day counts of current reviews in ``table``.

    Re-deliveries change nothing; an edit moves a review only when its date changed.
    """
    _keep_totals(spark, landing, table, checkpoint, files_per_batch, "review_date", {"n": F.col("sign")},
                 {"count": F.col("n").cast("long")})
    return merged_rows(spark, table, "review_date date, count long")


def business_rating(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Keep per-business review counts and mean stars of current reviews in ``table``."""
    rated = F.col("stars").isNotNull()
    _keep_totals(spark, landing, table, checkpoint, files_per_batch, "business_id",
                 {"n": F.col("sign"), "star_n": F.when(rated, F.col("sign")).otherwise(0),
                  "star_sum": F.when(rated, F.col("sign") * F.col("stars")).otherwise(0.0)},
                 {"reviews": F.col("n").cast("long"),
                  "average_stars": F.when(F.col("star_n") > 0, F.col("star_sum") / F.col("star_n"))})
    return merged_rows(spark, table, "business_id string, reviews long, average_stars double")


LOOKED_UP = "business_star_rating double, categories string, review_count long, average_user_rating double, joined boolean"
STORED_REVIEWS = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in schemas.REVIEWS.fields], LOOKED_UP])


def current_facts(spark: SparkSession, table: str) -> DataFrame:
    """The fact table as it stands after the last merged batch."""
    stored = merged_rows(spark, table, STORED_REVIEWS).where("joined")
    return prepare_reviews(stored, carry=("business_star_rating", "categories", "review_count",
                                          "average_user_rating")).select(*FACT_COLUMNS)


def upsert_review_facts(spark: SparkSession, landing: str, restaurants: DataFrame, users: DataFrame, table: str,
                        checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge arrival batches into the fact table by review_id.

    Restaurants and users are static tables. A record that finds neither is stored too, as not joined,
    so that it still replaces an earlier version that did.
    """
    def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(*version_order())
        return rows.withColumn("_version", F.row_number().over(order)).where("_version = 1").drop("_version")

    def store(batch: DataFrame, batch_id: int) -> None:
        found = (batch.join(restaurants.withColumn("_r", F.lit(True)), "business_id", "left")
                 .join(users.withColumn("_u", F.lit(True)), "user_id", "left")
                 .withColumn("joined", F.col("_r").isNotNull() & F.col("_u").isNotNull()).drop("_r", "_u"))
        merge_batch(spark, table, batch_id, found, "review_id", STORED_REVIEWS, latest)

    run_batches(spark, landing, checkpoint, store, files_per_batch)
    return current_facts(spark, table)
