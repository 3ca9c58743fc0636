"""Market jobs: gaps in a city's offer, competition nearby, praise and complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlab.operators import market as ops
from reviewlab.operators.locations import restaurant_locations
from reviewlab.operators.prepare import is_restaurant
from reviewlab.plans.base import EDGE_SPACE_RE, FACTS_CTE, current_columns_of, facts_of
from reviewlab.sources.reports import write_report
from reviewlab.sources.tables import load_table


def city_category_gaps(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Categories popular in the state but scarce in a city, the widest gap first."""
    users = load_table(spark, data_dir, "reviewers").select("user_id")
    reviews = current_columns_of(spark, data_dir, "user_id", "business_id")
    df = ops.city_category_gaps(restaurant_locations(load_table(spark, data_dir, "businesses")),
                                reviews.join(users, "user_id", "left_semi"))
    if out:
        write_report(df, out)
    return df


def nearby_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open restaurants of the same kind within 2 km of each open restaurant."""
    return ops.nearby_competition(load_table(spark, data_dir, "businesses").where(is_restaurant()))


def category_praise_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set a category's good reviews apart from its bad ones."""
    return ops.praise_and_complaints(facts_of(spark, data_dir))


# --- Reference SQL (DuckDB) --------------------------------------------------

def kinds_sql(ignored: str) -> str:
    """Distinct tags of a business without the quoted, comma-separated ``ignored`` ones."""
    return ("list_filter(list_distinct(list_transform(string_split(categories, ','), "
            "lambda t: lower(regexp_replace(t, '" + EDGE_SPACE_RE + "', '', 'g')))), "
            "lambda t: t NOT IN (" + ignored + "))")


CITY_CATEGORY_GAPS_SQL = "WITH " + FACTS_CTE + """,
places AS (
  SELECT business_id, lower(state) AS state, lower(city) AS city,
         """ + kinds_sql("'', 'restaurants'") + """ AS kinds
  FROM businesses WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL
    AND state IS NOT NULL AND city IS NOT NULL),
tagged AS (SELECT business_id, state, city, unnest(kinds) AS category FROM places),
popular AS (
  SELECT t.state, t.category, count(*) AS state_reviews
  FROM tagged t JOIN facts f ON f.business_id = t.business_id GROUP BY t.state, t.category
  QUALIFY row_number() OVER (PARTITION BY t.state ORDER BY count(*) DESC, t.category) <= 10),
pairs AS (
  SELECT c.state, c.city, p.category, p.state_reviews,
         (SELECT count(*) FROM tagged t WHERE t.state = c.state AND t.city = c.city
            AND t.category = p.category) AS restaurants,
         c.n AS city_total,
         (SELECT count(*) FROM places s WHERE s.state = c.state) AS state_total,
         (SELECT count(*) FROM tagged t WHERE t.state = c.state AND t.category = p.category)
           AS state_tagged
  FROM (SELECT state, city, count(*) AS n FROM places GROUP BY ALL) c
  JOIN popular p ON p.state = c.state)
SELECT state, city, category, state_reviews, restaurants,
       city_total * state_tagged / state_total AS expected
FROM pairs WHERE restaurants * state_total < city_total * state_tagged
ORDER BY (city_total * state_tagged - restaurants * state_total) / state_total DESC,
         state, city, category
"""

NEARBY_COMPETITION_SQL = """
WITH r AS (
  SELECT business_id, stars, latitude, longitude,
         """ + kinds_sql("'', 'restaurants', 'food'") + """ AS kinds
  FROM businesses WHERE struct_extract(attributes, 'RestaurantsTakeOut') IS NOT NULL
    AND is_open = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT a.business_id, b.stars, 2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(a.latitude - b.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) AS km
  FROM r a JOIN r b ON a.business_id <> b.business_id AND list_has_any(a.kinds, b.kinds))
SELECT r.business_id, count(km) AS competitors, avg(near.stars) AS average_stars,
       min(km) AS nearest_km
FROM r LEFT JOIN near ON near.business_id = r.business_id AND km <= 2
GROUP BY r.business_id
"""

CATEGORY_PRAISE_COMPLAINTS_SQL = "WITH " + FACTS_CTE + """,
judged AS (
  SELECT review_id, review_star_rating >= 4 AS high, review_text,
         """ + kinds_sql("''") + """ AS kinds
  FROM facts WHERE review_text IS NOT NULL AND (review_star_rating >= 4 OR review_star_rating <= 2)),
tagged AS (SELECT review_id, high, review_text, unnest(kinds) AS category FROM judged),
totals AS (
  SELECT category, count(*) FILTER (WHERE high) AS h, count(*) FILTER (WHERE NOT high) AS l
  FROM tagged GROUP BY category),
words AS (
  SELECT category, high, unnest(list_distinct(list_transform(
           regexp_extract_all(review_text, '[\\p{L}'']+'), lambda w: lower(w)))) AS word FROM tagged),
shares AS (
  SELECT category, word, count(*) FILTER (WHERE high) / any_value(h) AS high_share,
         count(*) FILTER (WHERE NOT high) / any_value(l) AS low_share
  FROM words JOIN totals USING (category) WHERE h > 0 AND l > 0 GROUP BY category, word),
lifts AS (SELECT *, round(high_share - low_share, 6) AS lift FROM shares),
sides AS (SELECT *, CASE WHEN lift > 0 THEN 'praise' ELSE 'complaint' END AS side
          FROM lifts WHERE lift <> 0)
SELECT category, side, CAST(row_number() OVER (PARTITION BY category, side
         ORDER BY abs(lift) DESC, word) AS INTEGER) AS rank, word, high_share, low_share, lift
FROM sides QUALIFY rank <= 10
"""
