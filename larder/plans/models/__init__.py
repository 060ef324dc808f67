"""Learned groupings and factors: delivery zones, taste and recipe-view factors, similar recipes.

- ``delivery_zones``: k-means over located customers' points on the unit sphere, with
  each distinct point weighted by its customers, so the fit runs over at most one row
  per place;
- ``tag_affinity_model``: implicit-feedback ALS over standing survey answers, then the
  best-scored tags each customer has not named;
- ``recipe_view_factors``: implicit-feedback ALS over which recipes each session views;
  the recipe factors place recipes viewed together near each other;
- ``approx_similar_recipes``: pairs of recipes with very similar tag sets, found by
  MinHash banding (built from ``transform``/``xxhash64``), then scored exactly.

The estimators are Spark ML's; ids are mapped to compact integers before ALS, since its
ids must fit an ``int``.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import haversine_m, meters_to_miles, unit_xyz
from larder.functions.text import lower_key
from larder.operators.ranking import top_n_per_group
from larder.operators.sequence import number_within
from larder.plans.clickstream import kinds
from larder.plans.places import geocode_addresses
from larder.session import ensure_checkpoint_root, stored
from larder.sources import load


ID_BUCKETS = 4096
# Recipes of one tag set that are paired with others in one go.
RECIPES_PER_BLOCK = 1000


def compact_ids(ids: DataFrame, column: str, index: str) -> DataFrame:
    """Distinct values of ``column`` numbered 0, 1, ... as ``int``, stored once for every later use.

    The number follows from the values alone (hash bucket, then value), so it doesn't depend
    on partitions. More than 2^31 values don't fit and raise an error.
    """
    ensure_checkpoint_root(ids.sparkSession)
    bucket = F.pmod(F.xxhash64(column), F.lit(ID_BUCKETS))
    numbered = number_within(ids.select(column).distinct(), [], [F.col(column)], bucket, index)
    return numbered.withColumn(index, F.col(index) - 1).checkpoint()


# ---------------------------------------------------------------------------
# Delivery zones


def _customer_points(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Each located customer at the point of their lowest-id located address."""
    located = geocode_addresses(addresses, cities).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    first = top_n_per_group(located, "customer_id", [F.col("address_id").asc(), F.col("lat").asc(), F.col("lon").asc()], 1, "_r")
    return first.select("customer_id", "lat", "lon")


def delivery_zones(addresses: DataFrame, cities: DataFrame, zones: int = 20, seed: int = 7) -> DataFrame:
    """Located customers grouped into ``zones`` delivery zones, with each zone's centre."""
    people = _customer_points(addresses, cities)
    x, y, z = unit_xyz("lat", "lon")
    weighted = people.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("w")).withColumns(
        {"x": x, "y": y, "z": z}
    )
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features")
    model = KMeans(k=zones, seed=seed, weightCol="w", featuresCol="features", predictionCol="zone").fit(
        features.transform(weighted)
    )
    centres = [
        (i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
        for i, c in enumerate(model.clusterCenters())
    ]
    centre_df = people.sparkSession.createDataFrame(centres, "zone int, zone_lat double, zone_lon double")
    assigned = model.transform(features.transform(people.withColumns({"x": x, "y": y, "z": z})))
    out = assigned.join(F.broadcast(centre_df), "zone")
    return out.select(
        "customer_id",
        "zone",
        "lat",
        "lon",
        "zone_lat",
        "zone_lon",
        meters_to_miles(haversine_m("lat", "lon", "zone_lat", "zone_lon")).alias("miles_to_centre"),
    )


# ---------------------------------------------------------------------------
# Factor models


def _fit_implicit(ratings: DataFrame, rank: int, seed: int):
    als = ALS(
        rank=rank,
        maxIter=10,
        regParam=0.05,
        implicitPrefs=True,
        alpha=10.0,
        userCol="u",
        itemCol="i",
        ratingCol="r",
        coldStartStrategy="drop",
        seed=seed,
    )
    return als.fit(ratings)


def tag_affinity_model(survey: DataFrame, tags: DataFrame, top: int = 5, rank: int = 8, seed: int = 7) -> DataFrame:
    """Per customer, the ``top`` catalogue tags they most likely like but have not named."""
    answers = survey.where(F.col("is_active")).join(tags.select("tag_id"), "tag_id")
    users = compact_ids(answers, "customer_id", "u")
    items = compact_ids(tags, "tag_id", "i")
    ratings = (
        answers.groupBy("customer_id", "tag_id").agg(F.count(F.lit(1)).cast("float").alias("r"))
        .join(users, "customer_id")
        .join(items, "tag_id")
    )
    model = _fit_implicit(ratings, rank, seed)
    named = survey.select("customer_id", "tag_id").distinct()
    # A customer's best tags include at most the ones they named, so this many leave ``top`` others.
    most_named = named.join(items, "tag_id").groupBy("customer_id").count().agg(F.max("count")).first()[0] or 0
    scored = model.recommendForAllUsers(top + most_named).select("u", F.explode("recommendations").alias("rec"))
    scored = scored.select("u", F.col("rec.i").alias("i"), F.col("rec.rating").alias("score"))
    scored = scored.join(users, "u").join(items, "i").join(named, ["customer_id", "tag_id"], "left_anti")
    best = top_n_per_group(scored, "customer_id", [F.col("score").desc(), F.col("tag_id").asc()], top, "rank")
    return best.join(tags.select("tag_id", "tag_property"), "tag_id").select(
        "customer_id", F.col("rank").cast("int"), "tag_id", "tag_property", F.col("score").cast("double")
    )


def recipe_view_factors(events: DataFrame, recipes: DataFrame, rank: int = 8, seed: int = 7) -> DataFrame:
    """Latent factors per recipe learned from which recipes sessions view together."""
    views = kinds(events, "view_recipe").where(
        F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull()
    ).join(recipes.select("recipe_id"), "recipe_id")
    # Stored, so that the log is read and parsed once, not for every numbering.
    views = stored(views.groupBy("session_id", "recipe_id").agg(F.count(F.lit(1)).cast("float").alias("r")))
    users = compact_ids(views, "session_id", "u")
    items = compact_ids(views, "recipe_id", "i")
    ratings = views.join(users, "session_id").join(items, "recipe_id")
    model = _fit_implicit(ratings, rank, seed)
    return model.itemFactors.select(F.col("id").alias("i"), "features").join(items, "i").select(
        "recipe_id", F.col("features").alias("factors")
    )


# ---------------------------------------------------------------------------
# Similar recipes by MinHash banding


def tag_sets(recipes: DataFrame) -> DataFrame:
    """Each recipe's distinct cleaned tags (trimmed, lower-cased), non-empty sets only."""
    tags = recipes.select("recipe_id", F.explode("tag_list").alias("t")).where(F.col("t").isNotNull())
    tags = tags.select("recipe_id", lower_key("t").alias("t")).where(F.col("t") != "")
    return tags.groupBy("recipe_id").agg(F.array_sort(F.collect_set("t")).alias("tags"))


def min_hash(labels: str, seed: int) -> Column:
    """The smallest hash of a label under hash function number ``seed``."""
    return F.array_min(F.transform(labels, lambda label: F.xxhash64(F.lit(seed), label)))


def _similar_sets(sets: DataFrame, threshold: float, bands: int, rows_per_band: int) -> DataFrame:
    """Pairs of tag sets that share a band and are similar enough, each pair once and a set with itself."""
    hashes = [min_hash("tags", seed) for seed in range(bands * rows_per_band)]
    buckets = [F.xxhash64(F.lit(b), *hashes[b * rows_per_band : (b + 1) * rows_per_band]) for b in range(bands)]
    keyed = sets.select("set_id", "tags", "blocks", F.explode(F.array(*buckets)).alias("bucket"))
    a, b = (keyed.select("bucket", *(F.col(c).alias(f"{side}_{c}") for c in sets.columns)) for side in "ab")
    shared = F.size(F.array_intersect("a_tags", "b_tags"))
    jaccard = shared / (F.size("a_tags") + F.size("b_tags") - shared)
    return (
        a.join(b, "bucket")
        .where(F.col("a_set_id") <= F.col("b_set_id"))
        .select("a_set_id", "a_blocks", "b_set_id", "b_blocks", jaccard.alias("approx_similarity"))
        .where(F.col("approx_similarity") >= threshold)
        .distinct()
    )


def approx_similar_recipes(
    recipes: DataFrame, threshold: float = 0.5, bands: int = 16, rows_per_band: int = 6
) -> DataFrame:
    """Recipe pairs whose tag sets have Jaccard similarity at least ``threshold``.

    Identical tag sets are handled once: recipes are grouped by their set, the sets are
    banded with ``bands`` x ``rows_per_band`` MinHash values, sets sharing a band bucket
    become candidates, and candidates are scored exactly. A pair with similarity ``s``
    is found with probability ``1 - (1 - s**rows_per_band)**bands`` (0.992 at s = 0.8).
    Six values per band keep buckets small: a popular tag is the minimum of all six
    hashes for only ``1 / size**6`` of the sets carrying it, so no bucket gathers a large
    share of unrelated recipes.
    """
    sets = tag_sets(recipes).withColumn("set_id", F.xxhash64("tags"))
    blocks = F.ceil(F.count(F.lit(1)) / RECIPES_PER_BLOCK).cast("int").alias("blocks")
    distinct_sets = stored(sets.groupBy("set_id").agg(F.first("tags").alias("tags"), blocks))
    similar_sets = _similar_sets(distinct_sets, threshold, bands, rows_per_band)
    # A set's recipes travel in blocks, and pairs of recipes are only made from two blocks in place.
    block = F.pmod(F.xxhash64("recipe_id"), "blocks").cast("int").alias("block")
    holders = (
        sets.select("recipe_id", "set_id")
        .join(distinct_sets.select("set_id", "blocks"), "set_id")
        .groupBy("set_id", block)
        .agg(F.collect_list("recipe_id").alias("holders"))
    )
    a, b = (holders.select(*(F.col(c).alias(f"{side}_{c}") for c in holders.columns)) for side in "ab")
    pairs = (
        similar_sets.withColumn("a_block", F.explode(F.sequence(F.lit(0), F.col("a_blocks") - 1)))
        .withColumn("b_block", F.explode(F.sequence(F.lit(0), F.col("b_blocks") - 1)))
        .join(a, ["a_set_id", "a_block"])
        .join(b, ["b_set_id", "b_block"])
        .select("a_set_id", "b_set_id", "approx_similarity", "b_holders", F.explode("a_holders").alias("ra"))
        .select("a_set_id", "b_set_id", "approx_similarity", "ra", F.explode("b_holders").alias("rb"))
    )
    # Recipes of one set meet in both orders, recipes of two sets only once.
    once = (F.col("a_set_id") != F.col("b_set_id")) | (F.col("ra") < F.col("rb"))
    return pairs.where(once).select(
        F.least("ra", "rb").alias("recipe_a"), F.greatest("ra", "rb").alias("recipe_b"), "approx_similarity"
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables


def run_delivery_zones(spark: SparkSession, base: str) -> DataFrame:
    return delivery_zones(load(spark, base, "customer_address"), load(spark, base, "us_cities"))


def run_tag_affinity_model(spark, base):
    return tag_affinity_model(load(spark, base, "customer_survey"), load(spark, base, "recipe_tags"))


def run_recipe_view_factors(spark, base):
    return recipe_view_factors(load(spark, base, "website_activity"), load(spark, base, "recipe"))


def run_approx_similar_recipes(spark, base):
    return approx_similar_recipes(load(spark, base, "recipe"))
