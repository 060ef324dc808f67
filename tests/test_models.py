import itertools
import math

import pytest
from pyspark.sql import functions as F

from larder.plans import models


def test_similar_recipes_meet_recall_and_precision(spark, sf01):
    from larder.sources import load

    recipes = load(spark, sf01, "recipe")
    sets = {r.recipe_id: set(r.tags) for r in models.tag_sets(recipes).collect()}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if s >= 0.5:
            truth[(a, b)] = s
    got = {(r.recipe_a, r.recipe_b): r.approx_similarity for r in models.approx_similar_recipes(recipes).collect()}
    assert all(truth.get(k) is not None and abs(v - truth[k]) <= 0.1 for k, v in got.items())
    strong = [k for k, v in truth.items() if v >= 0.8]
    assert sum(k in got for k in strong) >= 0.9 * len(strong)


def test_min_hashes_with_different_seeds_differ(spark):
    sets = spark.range(200).selectExpr("transform(sequence(1, 6), n -> concat('t', id * 7 + n)) AS tags")
    hashes = sets.select(*(models.min_hash("tags", seed).alias(str(seed)) for seed in range(4))).collect()
    assert all(len(set(row)) == 4 for row in hashes)


def test_recipes_that_share_a_tag_set_are_paired_once(spark, monkeypatch):
    monkeypatch.setattr(models, "RECIPES_PER_BLOCK", 4)
    rows = [(i, ["Soup ", "vegan"]) for i in range(30)] + [(30 + i, ["fish", None, ""]) for i in range(3)] + [(40, None)]
    recipes = spark.createDataFrame(rows, "recipe_id long, tag_list array<string>")
    got = [tuple(r) for r in models.approx_similar_recipes(recipes).collect()]
    want = [(a, b, 1.0) for group in (range(30), range(30, 33)) for a, b in itertools.combinations(group, 2)]
    assert sorted(got) == want


def test_tag_affinity_recovers_held_out_tags(spark):
    # made-up answers: two taste groups, each customer names two of their group's three tags
    rows = []
    for c in range(60):
        group = [1, 2, 3] if c % 2 == 0 else [4, 5, 6]
        held_out = group[c % 3]
        rows += [(1000 + c, t, True) for t in group if t != held_out]
    survey = spark.createDataFrame(rows, "customer_id bigint, tag_id bigint, is_active boolean")
    tags = spark.createDataFrame([(t, f"tag{t}") for t in range(1, 7)], "tag_id bigint, tag_property string")
    recs = models.tag_affinity_model(survey, tags, top=1).collect()
    hits = 0
    for r in recs:
        c = r.customer_id - 1000
        group = [1, 2, 3] if c % 2 == 0 else [4, 5, 6]
        hits += r.tag_id == group[c % 3]
        assert r.tag_id not in [t for t in group if t != group[c % 3]]
    assert len(recs) == 60 and hits >= 48


def test_recipe_factors_place_co_viewed_recipes_together(spark):
    import datetime as dt

    # made-up sessions: recipes 1-3 are viewed together, and 4-6 together
    rows, eid = [], 0
    for s in range(80):
        group = [1, 2, 3] if s % 2 == 0 else [4, 5, 6]
        for r in group:
            eid += 1
            rows.append((eid, f"s{s}", dt.datetime(2026, 6, 1, 12, 0, eid % 60), f'{{"event":"view_recipe","recipe_id":{r}}}'))
    events = spark.createDataFrame(rows, "event_id bigint, session_id string, event_timestamp timestamp_ntz, event_details string")
    recipes = spark.createDataFrame([(r, f"r{r}") for r in range(1, 7)], "recipe_id bigint, recipe_name string")
    f = {r.recipe_id: r.factors for r in models.recipe_view_factors(events, recipes).collect()}

    def cos(a, b):
        dot = sum(x * y for x, y in zip(f[a], f[b]))
        return dot / (math.sqrt(sum(x * x for x in f[a])) * math.sqrt(sum(y * y for y in f[b])))

    assert cos(1, 2) > cos(1, 4) and cos(5, 6) > cos(3, 6)


def test_delivery_zones_cover_each_located_customer_once(spark, sf01):
    out = models.run_delivery_zones(spark, sf01)
    rows = out.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert len({r.zone for r in rows}) == 20
    mean_lat = sum(r.lat for r in rows) / len(rows)
    mean_lon = sum(r.lon for r in rows) / len(rows)
    spread = out.select(
        F.avg("miles_to_centre").alias("zoned"),
        F.avg(
            F.expr(f"2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat - {mean_lat}) / 2), 2) + cos(radians(lat)) * cos(radians({mean_lat})) * pow(sin(radians(lon - {mean_lon}) / 2), 2))) / 1609")
        ).alias("overall"),
    ).collect()[0]
    assert spread.zoned < 0.5 * spread.overall


def test_compact_ids_follow_from_the_values_alone(spark):
    ids = spark.range(500).selectExpr("concat('s', id % 300) AS name")
    one, many = (
        {r.name: r.i for r in models.compact_ids(ids.repartition(n), "name", "i").collect()} for n in (1, 7)
    )
    assert one == many and sorted(one.values()) == list(range(300))
