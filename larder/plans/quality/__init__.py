"""Data-quality reports: table profiles and quarantines of rows that jobs cannot use.

Quarantines keep the offending rows as they are, with a reason, so they can be fixed
upstream; the ``publish_*`` jobs write them as tables next to the clean outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import lower_key
from larder.plans import plain_sql
from larder.sources import default_table_root, RAW_TABLES, load, publish_and_read

# Longest plausible preparation time, in minutes (one week).
MAX_MINUTES = 10_080


def sql(name: str) -> str:
    return plain_sql(__name__, name)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows and NULLs per top-level column of one table, from a single scan.

    A struct or list counts as NULL only when the whole value is NULL.
    """
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    per_column = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return row.select(F.lit(name).alias("table_name"), "_rows", F.explode(per_column).alias("_c")).select(
        "table_name", "_c.column_name", F.col("_rows").alias("rows"), "_c.nulls"
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and NULL counts for every column of every given table."""
    return reduce(DataFrame.unionByName, [column_profile(n, df) for n, df in tables.items()])


def survey_integrity(survey: DataFrame, customers: DataFrame, tags: DataFrame) -> DataFrame:
    """Survey answers naming a missing customer, a missing tag, or both (repeats kept)."""
    known_tags = tags.select("tag_id").distinct().withColumn("_known", F.lit(True))
    marked = survey.join(known_tags, "tag_id", "left").withColumn("_no_tag", F.col("_known").isNull())
    ids = customers.select("customer_id")
    # Semi and anti joins need no distinct customer ids, which lets Spark split a busy customer.
    strangers = marked.join(ids, "customer_id", "left_anti").withColumn(
        "reason", F.when(F.col("_no_tag"), "unknown_customer_and_tag").otherwise("unknown_customer")
    )
    others = marked.where("_no_tag").join(ids, "customer_id", "left_semi").withColumn("reason", F.lit("unknown_tag"))
    return strangers.unionByName(others).select("customer_id", "tag_id", "is_active", "reason")


def recipe_catalog_validation(recipes: DataFrame, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Recipes with no usable tag or an implausible preparation time, one row per reason."""
    no_tags = F.coalesce(F.size(F.filter("tag_list", lambda t: t.isNotNull())) == 0, F.lit(True))
    bad_minutes = F.col("minutes").isNull() | (F.col("minutes") <= 0) | (F.col("minutes") > max_minutes)
    reasons = F.array_compact(
        F.array(F.when(no_tags, F.lit("no_tags")), F.when(bad_minutes, F.lit("bad_minutes")))
    )
    return recipes.select("recipe_id", "recipe_name", "minutes", F.explode(reasons).alias("reason"))


def shared_emails(customers: DataFrame) -> DataFrame:
    """Cleaned email addresses held by two or more customers."""
    e = customers.select("customer_id", lower_key("email").alias("email")).where(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    return (
        e.groupBy("email")
        .agg(F.count_distinct("customer_id").alias("customers"), F.min("customer_id").alias("first_customer_id"))
        .where(F.col("customers") >= 2)
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame


def run_raw_table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile the raw tables; fails if a stored schema differs from its declaration."""
    return raw_table_profile({n: load(spark, base, n, strict=True) for n in RAW_TABLES})


def run_survey_integrity(spark, base):
    return survey_integrity(load(spark, base, "customer_survey"), load(spark, base, "customer_data"), load(spark, base, "recipe_tags"))


def publish_survey_integrity(spark, base, table_root):
    return publish_and_read(run_survey_integrity(spark, base), table_root, "quarantine_survey")


def run_recipe_catalog_validation(spark, base):
    return recipe_catalog_validation(load(spark, base, "recipe"))


def publish_recipe_catalog_validation(spark, base, table_root):
    return publish_and_read(run_recipe_catalog_validation(spark, base), table_root, "quarantine_recipes")


def run_shared_emails(spark, base):
    return shared_emails(load(spark, base, "customer_data"))


# Writing jobs: publish under the session's shared table root and return the stored rows.


def save_survey_integrity(spark, base):
    return publish_survey_integrity(spark, base, default_table_root(spark))


def save_recipe_catalog_validation(spark, base):
    return publish_recipe_catalog_validation(spark, base, default_table_root(spark))
