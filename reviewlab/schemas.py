"""Declared schemas of the raw records and of the stage tables.

Raw exports are read with these schemas, never inferred, so a scan needs no
extra pass and a missing field loads as null.
"""

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("RestaurantsTakeOut", T.StringType()),
    T.StructField("RestaurantsPriceRange2", T.StringType()),
    T.StructField("WiFi", T.StringType()),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", ATTRIBUTES),
    T.StructField("categories", T.StringType()),
])

REVIEWERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("joined_at", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("elite", T.StringType()),
    T.StructField("average_stars", T.DoubleType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
    T.StructField("kind", T.StringType()),
])

RATING_PREDICTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

# The review fact table: one current review of a restaurant by a known user.
FACTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_user_rating", T.DoubleType()),
    T.StructField("business_star_rating", T.DoubleType()),
    T.StructField("length_of_review_text", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("review_star_rating", T.DoubleType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("review_text", T.StringType()),
])

RAW = {
    "businesses": BUSINESSES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "lexicon": LEXICON,
    "rating_predictions": RATING_PREDICTIONS,
}
