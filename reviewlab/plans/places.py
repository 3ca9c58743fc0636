"""Jobs about where restaurants are: one name for each place, and the nearest of a kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import places as ops
from reviewlab.operators.prepare import is_restaurant
from reviewlab.plans.market import kinds_sql
from reviewlab.session import work_folder
from reviewlab.sources.tables import load_table


def resolve_places(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every spelling of a city with the place it means, misspellings included; written to ``out``."""
    path = out or work_folder(spark, "places")
    ops.resolve_places(spark, load_table(spark, data_dir, "businesses")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def nearest_alternatives(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every restaurant, the ``k`` nearest open restaurants of the same kind, however far away."""
    return ops.nearest_of_a_kind(spark, load_table(spark, data_dir, "businesses").where(is_restaurant()), k)


# --- Reference SQL (DuckDB) --------------------------------------------------

NEAREST_ALTERNATIVES_SQL = """
WITH r AS (
  SELECT business_id, is_open, latitude, longitude,
         """ + kinds_sql("'', 'restaurants', 'food'") + """ AS kinds
  FROM businesses WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT a.business_id, b.business_id AS alternative_id, 2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
  FROM r a JOIN r b ON a.business_id <> b.business_id AND b.is_open = 1 AND list_has_any(a.kinds, b.kinds))
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY km, alternative_id) AS INTEGER)
         AS rank, alternative_id, km
FROM near QUALIFY rank <= 5
"""
