import pytest
from pyspark.sql import functions as F

from larder.plans import quality, tastes
from larder.sources import SchemaMismatch, check_schema
from support import assert_same_rows

TASTES = [
    "recipes_by_tag",
    "recipe_tag_pairs",
    "tag_popularity",
    "tag_cooccurrence",
]
QUALITY = ["survey_integrity", "recipe_catalog_validation", "shared_emails", "raw_table_profile"]


@pytest.mark.parametrize("name", TASTES)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_tastes_match_plain_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(tastes, f"run_{name}")(spark, base), base, tastes.sql(name))


@pytest.mark.parametrize("name", QUALITY)
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quality_matches_plain_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same_rows(getattr(quality, f"run_{name}")(spark, base), base, quality.sql(name))


def test_repeated_matches_fill_slots_with_first_label(spark):
    customers = spark.createDataFrame([(1, "a@x", "Ann")], "customer_id bigint, first_name string, email string").select(
        "customer_id", "email", "first_name"
    )
    addresses = spark.createDataFrame(
        [(10, 1, " chicago ", "IL"), (11, 1, "CHICAGO", "il")],
        "address_id bigint, customer_id bigint, customer_city string, customer_state string",
    )
    cities = spark.createDataFrame(
        [("CHICAGO", "IL", (41.0, -87.0))], "city_name string, state_abbr string, geo_location struct<lat: double, lon: double>"
    )
    survey = spark.createDataFrame([(1, 1, True), (1, 2, False)], "customer_id bigint, tag_id bigint, is_active boolean")
    tags = spark.createDataFrame([(1, "b"), (2, "a")], "tag_id bigint, tag_property string")
    row = tastes.customer_top_preferences(customers, addresses, cities, survey, tags).collect()[0]
    # two matching addresses repeat each answer: a, a, b
    assert (row.pref_1, row.pref_2, row.pref_3) == ("a", "a", "b")


def test_schema_check_rejects_a_changed_table(spark, sf001, scratch_dir):
    import os

    path = os.path.join(scratch_dir, "changed")
    spark.range(3).withColumnRenamed("id", "tag_id").write.parquet(os.path.join(path, "recipe_tags.parquet"))
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, "recipe_tags")
    check_schema(spark, sf001, "recipe_tags")


def test_publish_writes_new_versions(spark, sf001, scratch_dir):
    import os

    from larder.sources import read_latest

    root = os.path.join(scratch_dir, "tables")
    first = tastes.publish_customer_profile(spark, sf001, root).count()
    second = tastes.publish_customer_profile(spark, sf001, root).count()
    assert first == second == read_latest(spark, root, "customer_profile").count()
    assert len(os.listdir(os.path.join(root, "customer_profile"))) == 2
