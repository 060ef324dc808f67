"""Recipe suggestions from tastes and tags.

``personal_menu`` suggests to each customer the recipes that suit most of their standing
tastes; ``similar_recipes`` names, for each recipe, the recipes with the most similar tags.
Both rank once per distinct set of labels and then hand the answer to all who hold that set,
so a taste or tag set that very many share costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import lower_key
from larder.operators.ranking import top_n_per_group
from larder.plans.clickstream import recipe_view_totals
from larder.session import stored
from larder.sources import load


def recipe_labels(recipes: DataFrame) -> DataFrame:
    """``recipe_id`` and its distinct cleaned tags in order; NULL and empty tags are dropped."""
    cleaned = F.transform("tag_list", lower_key)
    labels = F.array_sort(F.array_distinct(F.filter(cleaned, lambda tag: tag != "")))
    return recipes.select("recipe_id", F.coalesce(labels, F.array().cast("array<string>")).alias("labels"))


def customer_likes(survey: DataFrame, tags: DataFrame) -> DataFrame:
    """``customer_id`` and the distinct cleaned labels of the customer's standing answers."""
    known = tags.select("tag_id", lower_key("tag_property").alias("label")).where(F.col("label") != "")
    liked = survey.where("is_active").join(known, "tag_id")
    return liked.groupBy("customer_id").agg(F.array_sort(F.collect_set("label")).alias("labels"))


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame
