"""Where to open which kind of restaurant, and what guests like about each kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.functions.sentiment import TOKEN_PATTERN
from reviewlab.functions.text import tag_list

EARTH_RADIUS_KM = 6371.0


def kinds(categories: str = "categories", ignored: tuple[str, ...] = ()) -> Column:
    """Distinct non-empty tags of a business, without the ``ignored`` ones."""
    return F.array_distinct(F.filter(tag_list(categories), lambda t: ~t.isin("", *ignored)))


def city_category_gaps(restaurants: DataFrame, reviews: DataFrame, popular: int = 10) -> DataFrame:
    """Tags among a state's ``popular`` most reviewed that a city has fewer of than its share.

    ``restaurants`` has business_id, state, city and categories; ``reviews`` one row per review
    with its business_id. Reviews are counted per restaurant before they meet any tag, so a busy
    restaurant weighs no more than another in the later steps.
    """
    places = (restaurants.where(F.col("state").isNotNull() & F.col("city").isNotNull())
              .select("business_id", "state", "city", kinds(ignored=("restaurants",)).alias("kinds")))
    per_restaurant = reviews.groupBy("business_id").agg(F.count("*").alias("reviews"))
    tagged = (places.join(per_restaurant, "business_id", "left")
              .select("state", "city", "reviews", F.explode("kinds").alias("category")))
    in_city = (tagged.groupBy("state", "city", "category")
               .agg(F.count("*").alias("restaurants"), F.sum("reviews").alias("reviews")))
    by_reviews = Window.partitionBy("state").orderBy(F.desc("state_reviews"), "category")
    favourites = (in_city.groupBy("state", "category")
                  .agg(F.sum("reviews").alias("state_reviews"),
                       F.sum("restaurants").alias("state_tagged"))
                  .where("state_reviews > 0").withColumn("_rank", F.row_number().over(by_reviews))
                  .where(F.col("_rank") <= popular).drop("_rank"))
    cities = (places.groupBy("state", "city").agg(F.count("*").alias("city_total"))
              .withColumn("state_total", F.sum("city_total").over(Window.partitionBy("state"))))

    have = F.coalesce("restaurants", F.lit(0).cast("long"))
    share = F.col("city_total") * F.col("state_tagged")  # whole numbers compare without rounding
    missing = share - have * F.col("state_total")
    return (cities.join(favourites, "state")
            .join(in_city.drop("reviews"), ["state", "city", "category"], "left")
            .where(missing > 0)
            .select("state", "city", "category", "state_reviews", have.alias("restaurants"),
                    (share / F.col("state_total")).alias("expected"),
                    (missing / F.col("state_total")).alias("_gap"))
            .orderBy(F.desc("_gap"), "state", "city", "category").drop("_gap"))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    def half_sine(a, b):
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    h = half_sine(lat, other_lat) + (F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
                                     * half_sine(lon, other_lon))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearby_competition(restaurants: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Per restaurant, the others of its kind within ``within_km``.

    Places lie in cubes of that edge length around the Earth's centre. Two places that
    near are in the same or touching cubes, at the poles and the date line too, so each
    restaurant is compared with those of 27 cubes only, nearly all of them empty.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = (restaurants.where("is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL")
              .select("business_id", "stars", "latitude", "longitude",
                      kinds(ignored=("restaurants", "food")).alias("kinds"),
                      *[F.floor(v * EARTH_RADIUS_KM / within_km).alias(c) for c, v in axes.items()]))
    around = placed.select("business_id", "latitude", "longitude", "kinds", "x", "y", "z")
    for axis in axes:
        steps = F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        around = around.withColumn(axis, steps)
    other = placed.select(F.col("business_id").alias("other_id"), F.col("stars").alias("other_stars"),
                          F.col("latitude").alias("other_lat"), F.col("longitude").alias("other_lon"),
                          F.col("kinds").alias("other_kinds"), "x", "y", "z")
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
    met = (around.join(other, ["x", "y", "z"])
           .where((F.col("business_id") != F.col("other_id"))
                  & F.arrays_overlap("kinds", "other_kinds"))
           .withColumn("km", km).where(F.col("km") <= within_km)
           .groupBy("business_id")
           .agg(F.count("*").alias("competitors"), F.avg("other_stars").alias("average_stars"),
                F.min("km").alias("nearest_km")))
    return (placed.select("business_id").join(met, "business_id", "left")
            .select("business_id", F.coalesce("competitors", F.lit(0).cast("long")).alias("competitors"),
                    "average_stars", "nearest_km"))


def praise_and_complaints(facts: DataFrame, top: int = 10) -> DataFrame:
    """Per tag, the words most typical of its good (4 stars up) and its bad (2 down) reviews.

    Words are counted per whole category string first. Far fewer rows than words times
    tags are then spread over the tags.
    """
    high, low = F.col("review_star_rating") >= 4, F.col("review_star_rating") <= 2
    words = F.array_distinct(F.transform(
        F.regexp_extract_all("review_text", F.lit(TOKEN_PATTERN), 0), F.lower))
    judged = (facts.where(F.col("review_text").isNotNull() & F.col("categories").isNotNull()
                          & (high | low))
              .select("categories", high.cast("long").alias("high"), low.cast("long").alias("low"),
                      "review_text"))

    def per_tag(counted: DataFrame, *keys: str) -> DataFrame:
        sums = [F.sum("high").alias("high"), F.sum("low").alias("low")]
        return (counted.groupBy("categories", *keys).agg(*sums)
                .withColumn("category", F.explode(kinds()))
                .groupBy("category", *keys).agg(*sums))

    totals = (per_tag(judged).where("high > 0 AND low > 0")
              .select("category", F.col("high").alias("all_high"), F.col("low").alias("all_low")))
    used = per_tag(judged.select("categories", "high", "low", F.explode(words).alias("word")), "word")
    shares = (used.join(totals, "category")
              .withColumn("high_share", F.col("high") / F.col("all_high"))
              .withColumn("low_share", F.col("low") / F.col("all_low"))
              .withColumn("lift", F.round(F.col("high_share") - F.col("low_share"), 6))
              .where("lift != 0")
              .withColumn("side", F.when(F.col("lift") > 0, "praise").otherwise("complaint")))
    order = Window.partitionBy("category", "side").orderBy(F.desc(F.abs("lift")), "word")
    return (shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("category", "side", "rank", "word", "high_share", "low_share", "lift"))
