"""One place for all spellings of a city, and the nearest restaurants of a kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlab.functions.text import UNICODE_SPACE, strip_unicode_space
from reviewlab.operators.components import connected_components
from reviewlab.operators.market import EARTH_RADIUS_KM, distance_km, kinds
from reviewlab.operators.numbering import number_rows
from reviewlab.sources.staging import stage_table


def place_name(text: Column | str) -> Column:
    """Lower-cased text without surrounding white space and with single spaces inside."""
    return F.lower(F.regexp_replace(strip_unicode_space(text), f"{UNICODE_SPACE}+", " "))


def _with_one_left_out(name: Column) -> Column:
    """The name and all texts that leave out one of its characters.

    Two names that one insertion, deletion or replacement turns into each other have one in common.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), cut))


def resolve_places(spark: SparkSession, businesses: DataFrame, shortest: int = 5,
                   within_km: float = 25.0) -> DataFrame:
    """One row per spelling (state, city): how many businesses have it, and its place.

    Names are compared without case and surrounding white space. Names of a state that are one character
    apart, at least ``shortest`` characters long and close to each other on the map are one place, also through other
    names. A place is called by its name with most businesses, ties by the smallest. Only names
    that share a way of leaving out one character are compared.
    """
    spelled = (businesses.where("state IS NOT NULL AND city IS NOT NULL")
               .withColumns({"place_state": place_name("state"), "name": place_name("city")}))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    names = stage_table(spark, spelled.groupBy("place_state", "name").agg(
        F.count("*").alias("n"), F.avg(F.when(located, F.col("latitude"))).alias("latitude"),
        F.avg(F.when(located, F.col("longitude"))).alias("longitude"))
        .withColumn("node", F.to_json(F.array("place_state", "name"))), "place-names")
    keyed = (names.where((F.length("name") >= shortest) & F.col("latitude").isNotNull())
             .withColumn("key", F.explode(_with_one_left_out(F.col("name")))))
    other = keyed.select("place_state", "key", *[F.col(c).alias(f"other_{c}")
                                                 for c in ("name", "node", "latitude", "longitude")])
    km = distance_km(*[F.col(c) for c in ("latitude", "longitude", "other_latitude", "other_longitude")])
    links = (keyed.join(other, ["place_state", "key"])
             .where((F.col("name") < F.col("other_name"))
                    & (F.levenshtein("name", "other_name") <= 1) & (km <= within_km))
             .select(F.col("node").alias("a"), F.col("other_node").alias("b")))
    groups = connected_components(spark, links)
    grouped = (names.select("place_state", "name", "n", "node").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    called = grouped.groupBy("component").agg(
        F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("place"))
    resolved = grouped.join(called, "component").select("place_state", "name", "place")
    return (spelled.groupBy("state", "city", "place_state", "name").agg(F.count("*").alias("businesses"))
            .join(resolved, ["place_state", "name"])
            .select("state", "city", "businesses", "place_state", "place"))


AXES = ["x", "y", "z"]
FINEST_BITS = 21  # the finest cubes have an edge of 6 m
FINEST_KM = 2 * EARTH_RADIUS_KM / 2**FINEST_BITS
AT_ONCE = 10_000


def _on_curve() -> Column:
    """A place's position on a curve that leaves no cube before it has been to all places in it."""
    def side(axis: str, cubes: Column) -> Column:
        return F.floor(F.col(axis) / (cubes * FINEST_KM)) % 2

    sizes = F.array(*[F.lit(1 << bit) for bit in reversed(range(FINEST_BITS))])
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda passed, cubes: (
        passed * 8 + side("x", cubes) * 4 + side("y", cubes) * 2 + side("z", cubes)))


def _reach(spark: SparkSession, tagged: DataFrame, k: int) -> DataFrame:
    """Per business_id, a distance (km) within which it has ``k`` open others of one of its kinds.

    It is the distance of the ``k``-th nearest among the ``k`` before and the ``k`` after it on the curve.
    Without as many others of any kind it is more than the way around the Earth.
    """
    placed = number_rows(spark, tagged, ["kind"], ["curve", "business_id", "latitude", "longitude"],
                         counted=F.col("open"))
    block = F.floor(F.col("place") / AT_ONCE)
    blocks = F.array_distinct(F.array(*[F.floor((F.col("place") + i) / AT_ONCE) for i in (-k, 0, k)]))
    around = Window.partitionBy("kind", "block").orderBy("place").rangeBetween(-k, k)
    others = F.collect_list(F.when(F.col("open"), F.struct("business_id", "latitude", "longitude"))).over(around)
    near = (placed.withColumn("block", F.explode(blocks)).withColumn("others", others)
            .where(F.col("block") == block))
    km = F.transform(F.filter("others", lambda o: o["business_id"] != F.col("business_id")), lambda o: distance_km(
        F.col("latitude"), F.col("longitude"), o["latitude"], o["longitude"]))
    # A little more than the distance, so that rounding never leaves out the last of the k.
    reach = F.min(F.get(F.array_sort(km), F.lit(k - 1))) * (1 + 1e-9) + 1e-6
    return near.groupBy("business_id").agg(F.coalesce(reach, F.lit(8 * EARTH_RADIUS_KM)).alias("reach"))


def near_pairs(spark: SparkSession, restaurants: DataFrame, k: int, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Pairs of a restaurant and an open one that shares a tag: the ``k`` nearest and few others.

    Columns: business_id, alternative_id, km. Places lie in cubes around the Earth's centre, so the poles and the
    date line make no difference. Each restaurant first learns how far it has to look, and then looks into the
    up to eight cubes of about that size that it can reach. So it meets few others in dense cities too. Of those that
    share a spot and a tag only the ``k + 1`` smallest ids are met, as no more can be among anyone's nearest.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    tagged = (restaurants.where("latitude IS NOT NULL AND longitude IS NOT NULL")
              .select("business_id", "is_open", "latitude", "longitude", F.explode(kinds(ignored=ignored)).alias("kind"))
              .groupBy("business_id", "latitude", "longitude", "kind")
              .agg(F.coalesce(F.max(F.col("is_open") == 1), F.lit(False)).alias("open"))
              .withColumns({axis: (v + 1) * EARTH_RADIUS_KM for axis, v in axes.items()}))
    tagged = stage_table(spark, tagged.withColumn("curve", _on_curve()), "tagged-restaurants")

    edge = FINEST_KM * F.pow(F.lit(2.0), F.col("level"))
    looking = tagged.join(_reach(spark, tagged, k), "business_id").withColumn(
        "level", F.greatest(F.lit(0), F.ceil(F.log2(2 * F.col("reach") / FINEST_KM))))
    looking = stage_table(spark, looking.drop("open", "curve"), "looking-restaurants")
    asked = looking
    for axis in AXES:
        first, last = [F.floor((F.col(axis) + sign * F.col("reach")) / edge) for sign in (-1, 1)]
        asked = asked.withColumn(axis, F.explode(F.sequence(first, last)))
    at_spot = Window.partitionBy("kind", "latitude", "longitude").orderBy("business_id")
    others = (tagged.where("open").withColumn("_n", F.row_number().over(at_spot)).where(F.col("_n") <= k + 1)
              .join(looking.select("kind", "level").distinct(), "kind")
              .select("kind", "level", F.col("business_id").alias("alternative_id"), F.col("latitude").alias("other_lat"),
                      F.col("longitude").alias("other_lon"), *[F.floor(F.col(axis) / edge).alias(axis) for axis in AXES]))
    km = distance_km(F.col("latitude"), F.col("longitude"), F.col("other_lat"), F.col("other_lon"))
    return (asked.join(others, ["kind", "level", *AXES]).where("business_id != alternative_id")
            .withColumn("km", km).where("km <= reach").select("business_id", "alternative_id", "km").distinct())


def nearest_of_a_kind(spark: SparkSession, restaurants: DataFrame, k: int = 5,
                      ignored: tuple[str, ...] = ("restaurants", "food")) -> DataFrame:
    """The ``k`` nearest open restaurants that share a tag with each restaurant, at any distance.

    Columns: business_id, rank, alternative_id, km; ties go to the smaller alternative_id.
    """
    order = Window.partitionBy("business_id").orderBy("km", "alternative_id")
    return (near_pairs(spark, restaurants, k, ignored).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("business_id", "rank", "alternative_id", "km"))
