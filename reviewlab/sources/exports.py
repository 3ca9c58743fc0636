"""Raw exports delivered as JSON lines, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab import schemas

# Entity name -> (declared schema, id field).
ENTITIES = {
    "business": (schemas.BUSINESSES, "business_id"),
    "user": (schemas.REVIEWERS, "user_id"),
    "review": (schemas.REVIEWS, "review_id"),
}

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_entities(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Scan one export of JSON lines with its declared schema (no inference
    pass). A field missing from an object loads as null; a line that is not
    one object fails the job, an array of objects included. Blank lines are passed over."""
    schema, _ = ENTITIES[entity]
    options = {"mode": "FAILFAST", "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}
    lines = spark.read.text(path).where(F.trim("value") != "")
    record = F.from_json("value", schema, options)
    return lines.select(record.alias("record")).select("record.*")


def write_entities(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records as JSON lines in the format :func:`read_entities` reads."""
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(path)


def ingest_exports(spark: SparkSession, exports: dict[str, str], out_dir: str,
                   mode: str = "overwrite") -> DataFrame:
    """Load each entity's export into a typed Parquet table under ``out_dir``.

    Returns one row per entity: records loaded and records with a null id,
    counted from the written tables in one aggregation each.
    """
    counts = []
    for entity, path in exports.items():
        _, id_field = ENTITIES[entity]
        target = f"{out_dir.rstrip('/')}/{entity}"
        read_entities(spark, path, entity).write.mode(mode).parquet(target)
        loaded = spark.read.parquet(target)
        counts.append(loaded.agg(F.lit(entity).alias("entity"),
                                 F.count(F.lit(1)).alias("rows"),
                                 F.count(F.when(F.col(id_field).isNull(), 1)).alias("null_ids")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
