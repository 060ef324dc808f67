"""Taste-survey and recipe-tag reports.

Survey answers say that a customer likes a tag (``customer_survey``: customer, tag,
whether the answer still stands); tags have labels (``recipe_tags``); recipes carry
lists of tag labels (``recipe.tag_list``). The reports rank each customer's labels,
count answers per tag and customer, match labels to recipes, and find tags that go
together.

Per-customer rankings keep only ranks 1 to 3 through ``WindowGroupLimit``, so a
customer with a huge number of answers sends a handful of rows per map task through
the shuffle. The location-filtered preference pivot (``customer_top_preferences``)
repeats each answer once per matching address point, as the report is defined; it
computes that repetition arithmetically (slot ``p`` holds rank ``ceil(p / m)`` for a
customer with ``m`` matching points) instead of materialising the repeated join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import lower_key
from larder.operators.ranking import top_n_per_group
from larder.plans import plain_sql
from larder.plans.places import geocode_addresses
from larder.sources import default_table_root, load, publish_and_read

PREF_COLUMNS = ["customer_id", "email", "first_name", "pref_1", "pref_2", "pref_3"]


def sql(name: str) -> str:
    return plain_sql(__name__, name)


def ranked_customer_tags(survey: DataFrame, tags: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's first ``n`` answer labels by code point, one row per rank (repeats kept)."""
    labelled = survey.select("customer_id", "tag_id").join(tags.select("tag_id", "tag_property"), "tag_id")
    ranked = top_n_per_group(labelled, "customer_id", [F.col("tag_property").asc()], n, "rank")
    return ranked.select("customer_id", F.col("rank").cast("int"), "tag_property")


def _pivot(ranked: DataFrame, customers: DataFrame, slot_rank=None) -> DataFrame:
    """Labels of ranks into ``pref_1..3``; ``slot_rank(p)`` says which rank fills slot ``p``."""
    slot_rank = slot_rank or (lambda p: F.lit(p))
    slots = [F.max(F.when(F.col("rank") == slot_rank(p), F.col("tag_property"))).alias(f"pref_{p}") for p in (1, 2, 3)]
    keys = [c for c in ranked.columns if c not in ("rank", "tag_property")]
    pivoted = ranked.groupBy(*keys).agg(*slots)
    return pivoted.join(customers.select("customer_id", "email", "first_name"), "customer_id").select(*PREF_COLUMNS)


def customer_preferences_all(survey: DataFrame, tags: DataFrame, customers: DataFrame) -> DataFrame:
    """First three labels in columns for every customer with answers, no location filter."""
    return _pivot(ranked_customer_tags(survey, tags), customers)


def customer_top_preferences(
    customers: DataFrame, addresses: DataFrame, cities: DataFrame, survey: DataFrame, tags: DataFrame
) -> DataFrame:
    """First three labels for locatable customers, each answer repeated per matching point.

    A customer with ``m`` (address, distinct gazetteer row) matches sees every answer
    ``m`` times, so slot ``p`` holds the label of rank ``ceil(p / m)``.
    """
    matches = geocode_addresses(addresses, cities).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m"))
    ranked = ranked_customer_tags(survey, tags).join(matches, "customer_id")
    return _pivot(ranked, customers, lambda p: F.ceil(F.lit(p) / F.col("_m"))).select(*PREF_COLUMNS)


def tag_lists(recipes: DataFrame) -> DataFrame:
    """(recipe_id, tag) for every non-NULL element of every tag list, exactly as stored."""
    return recipes.select("recipe_id", F.explode("tag_list").alias("tag")).where(F.col("tag").isNotNull())


def recipes_by_tag(recipes: DataFrame) -> DataFrame:
    """Per stored tag label: distinct recipes carrying it and the lowest such recipe id."""
    return tag_lists(recipes).groupBy("tag").agg(
        F.count_distinct("recipe_id").alias("recipes"), F.min("recipe_id").alias("first_recipe_id")
    )


def suggest_recipe(
    customers: DataFrame, addresses: DataFrame, cities: DataFrame, survey: DataFrame, tags: DataFrame, recipes: DataFrame
) -> DataFrame:
    """For each customer with preferences, the lowest-id recipe tagged exactly with ``pref_1``."""
    prefs = customer_top_preferences(customers, addresses, cities, survey, tags).select("customer_id", "pref_1")
    first = recipes_by_tag(recipes).select(F.col("tag").alias("pref_1"), F.col("first_recipe_id").alias("recipe_id"))
    names = recipes.select("recipe_id", "recipe_name")
    return prefs.join(first, "pref_1", "left").join(names, "recipe_id", "left").select(
        "customer_id", "pref_1", "recipe_id", "recipe_name"
    )


def recipe_tag_pairs(recipes: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (recipe, cleaned tag) pairs, flagged when the tag catalogue lacks the tag."""
    pairs = tag_lists(recipes).select("recipe_id", lower_key("tag").alias("tag")).where(F.col("tag") != "").distinct()
    catalogue = tags.select(lower_key("tag_property").alias("tag")).distinct().withColumn("in_catalog", F.lit(True))
    return pairs.join(catalogue, "tag", "left").select(
        "recipe_id", "tag", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


def tag_popularity(tags: DataFrame, survey: DataFrame, recipes: DataFrame) -> DataFrame:
    """Per tag: standing answers, customers giving them, and recipes carrying the exact label."""
    answers = survey.where(F.col("is_active")).groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("active_answers"), F.count_distinct("customer_id").alias("customers")
    )
    carried = recipes_by_tag(recipes).select(F.col("tag").alias("tag_property"), "recipes")
    out = tags.select("tag_id", "tag_property").join(answers, "tag_id", "left").join(carried, "tag_property", "left")
    return out.select(
        "tag_id",
        "tag_property",
        F.coalesce("active_answers", F.lit(0)).alias("active_answers"),
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("recipes", F.lit(0)).alias("recipes"),
    )


def tag_cooccurrence(survey: DataFrame) -> DataFrame:
    """Customers holding standing answers for both tags of each pair (tag_a < tag_b).

    Customers are grouped by their exact set of tags first, so pairs are generated once
    per distinct set (weighted by its customers) and a customer with many repeated
    answers contributes at most (distinct tags)^2 pairs, never one per answer.
    """
    sets = survey.where(F.col("is_active")).groupBy("customer_id").agg(F.array_sort(F.collect_set("tag_id")).alias("tags"))
    weighted = sets.groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    a = weighted.select("n", "tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = a.select("n", "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.sum("n").cast("bigint").alias("customers"))


def customer_profile(
    customers: DataFrame, addresses: DataFrame, cities: DataFrame, survey: DataFrame
) -> DataFrame:
    """One row per customer: address counts, placeable addresses and answer counts."""
    addr = addresses.groupBy("customer_id").agg(F.count(F.lit(1)).alias("addresses"))
    located = (
        geocode_addresses(addresses, cities)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("address_id").alias("located_addresses"))
    )
    answers = survey.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(F.col("is_active")).alias("active_answers"),
        F.count_distinct(F.when(F.col("is_active"), F.col("tag_id"))).alias("distinct_tags"),
    )
    out = customers.join(addr, "customer_id", "left").join(located, "customer_id", "left").join(answers, "customer_id", "left")
    counts = ["addresses", "located_addresses", "answers", "active_answers", "distinct_tags"]
    return out.select(
        "customer_id", "first_name", "last_name", "email", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load(spark, base, n) for n in names]


def run_ranked_customer_tags(spark, base):
    return ranked_customer_tags(*_t(spark, base, "customer_survey", "recipe_tags"))


def run_customer_preferences_all(spark, base):
    return customer_preferences_all(*_t(spark, base, "customer_survey", "recipe_tags", "customer_data"))


def run_customer_top_preferences(spark, base):
    return customer_top_preferences(
        *_t(spark, base, "customer_data", "customer_address", "us_cities", "customer_survey", "recipe_tags")
    )


def run_suggest_recipe(spark, base):
    return suggest_recipe(
        *_t(spark, base, "customer_data", "customer_address", "us_cities", "customer_survey", "recipe_tags", "recipe")
    )


def run_recipes_by_tag(spark, base):
    return recipes_by_tag(*_t(spark, base, "recipe"))


def run_recipe_tag_pairs(spark, base):
    return recipe_tag_pairs(*_t(spark, base, "recipe", "recipe_tags"))


def publish_recipe_tag_pairs(spark, base, table_root):
    return publish_and_read(run_recipe_tag_pairs(spark, base), table_root, "recipe_tag_pairs")


def run_tag_popularity(spark, base):
    return tag_popularity(*_t(spark, base, "recipe_tags", "customer_survey", "recipe"))


def run_tag_cooccurrence(spark, base):
    return tag_cooccurrence(*_t(spark, base, "customer_survey"))


def run_customer_profile(spark, base):
    return customer_profile(*_t(spark, base, "customer_data", "customer_address", "us_cities", "customer_survey"))


def publish_customer_profile(spark, base, table_root):
    """Write a new version of the profile table; readers of the latest version see it replaced."""
    return publish_and_read(run_customer_profile(spark, base), table_root, "customer_profile")


# Writing jobs: publish under the session's shared table root and return the stored rows.


def save_recipe_tag_pairs(spark, base):
    return publish_recipe_tag_pairs(spark, base, default_table_root(spark))


def save_customer_profile(spark, base):
    return publish_customer_profile(spark, base, default_table_root(spark))
