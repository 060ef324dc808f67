"""Jobs compared with plain Python over the same stored rows."""

import collections
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from larder.plans import clickstream, orders, places, quality, tastes
from larder.sources import load, load_lineitem, load_orders, read_latest


@pytest.fixture(params=["sf01", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def rows_of(spark, base, *names):
    return [load(spark, base, name).collect() for name in names]


def same(got, want):
    """Equal as bags of rows; floating-point values may differ in their last digits."""
    flat = lambda rows: sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in rows), key=repr)
    assert flat(got) == flat(want)


def miles(a, b):
    if a is None or b is None or None in (*a, *b):
        return None
    (la1, lo1), (la2, lo2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h))) / 1609


def rounded(x):
    return None if x is None else float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP))


def supplier_places(spark, base):
    """(supplier row, point) for every gazetteer row that matches without trimming."""
    suppliers, cities = rows_of(spark, base, "supplier_info", "us_cities")
    named = collections.defaultdict(list)
    for c in cities:
        named[c.city_name.lower(), c.state_abbr.lower()].append(c.geo_location and tuple(c.geo_location))
    return [
        (s, point)
        for s in suppliers
        if s.supplier_city is not None and s.supplier_state is not None
        for point in named.get((s.supplier_city.lower(), s.supplier_state.lower()), [])
    ]


def address_places(spark, base):
    """(address row, point) for every distinct gazetteer row that matches the trimmed text."""
    addresses, cities = rows_of(spark, base, "customer_address", "us_cities")
    named = collections.defaultdict(list)
    for name, state, point in {(c.city_name, c.state_abbr, c.geo_location and tuple(c.geo_location)) for c in cities}:
        named[name.strip(" ").lower(), state.strip(" ").lower()].append(point)
    return [
        (a, point)
        for a in addresses
        if a.customer_city is not None and a.customer_state is not None
        for point in named.get((a.customer_city.strip(" ").lower(), a.customer_state.strip(" ").lower()), [])
    ]


def test_suppliers_at_their_places(spark, base):
    want = [(*s, *(point or (None, None))) for s, point in supplier_places(spark, base)]
    same(places.run_geocode_suppliers(spark, base).collect(), want)


def test_nearest_supplier_of_each_address(spark, base):
    sites = {(s.supplier_id, point) for s, point in supplier_places(spark, base)}
    best = {}
    for address, point in address_places(spark, base):
        for supplier, site in sites:
            far = rounded(miles(point, site))
            option = (far is None, far or 0, supplier, far)
            key = (address.address_id, address.customer_id)
            best[key] = min(best.get(key, option), option)
    got = places.run_nearest_supplier_per_address(spark, base).collect()
    same(got, [(*key, option[2], option[3]) for key, option in best.items()])


def test_reach_of_each_supplier(spark, base):
    sites = supplier_places(spark, base)
    reached = {s.supplier_id: set() for s, _ in sites}
    homes = address_places(spark, base)
    for s, site in sites:
        reached[s.supplier_id] |= {
            (a.address_id, a.customer_id) for a, home in homes if (far := miles(home, site)) is not None and far <= 50
        }
    want = [(s, len({a for a, _ in near}), len({c for _, c in near})) for s, near in reached.items()]
    same(places.run_suppliers_within_radius(spark, base).collect(), want)


def test_load_of_suppliers_and_gaps_of_states(spark, base):
    nearest = places.run_nearest_supplier(spark, base).collect()
    by_supplier, by_state = collections.defaultdict(list), collections.defaultdict(list)
    for r in nearest:
        by_supplier[r.supplier_id].append(r.distance_in_miles)
        by_state[r.customer_state.strip(" ").upper()].append(r.distance_in_miles)
    mean = lambda known: sum(known) / len(known) if known else None
    known = lambda far: [x for x in far if x is not None]
    same(
        places.run_supplier_customer_load(spark, base).collect(),
        [(s, len(far), mean(known(far))) for s, far in by_supplier.items()],
    )
    same(
        places.run_supplier_gaps(spark, base).collect(),
        [(s, len(far), sum(x > 100 for x in known(far)), max(known(far), default=None), mean(known(far))) for s, far in by_state.items()],
    )


def first_labels(spark, base):
    survey, tags = rows_of(spark, base, "customer_survey", "recipe_tags")
    label = {t.tag_id: t.tag_property for t in tags}
    named = collections.defaultdict(list)
    for answer in survey:
        if answer.tag_id in label:
            named[answer.customer_id].append(label[answer.tag_id])
    return {customer: sorted(labels)[:3] for customer, labels in named.items()}


def test_first_labels_in_rows_and_columns(spark, base):
    first = first_labels(spark, base)
    want = [(c, at, label) for c, labels in first.items() for at, label in enumerate(labels, 1)]
    same(tastes.run_ranked_customer_tags(spark, base).collect(), want)
    (customers,) = rows_of(spark, base, "customer_data")
    wide = [
        (c.customer_id, c.email, c.first_name, *(first[c.customer_id] + [None, None])[:3]) for c in customers if c.customer_id in first
    ]
    same(tastes.run_customer_preferences_all(spark, base).select("customer_id", "email", "first_name", "pref_1", "pref_2", "pref_3").collect(), wide)


def test_suggested_recipe_is_the_first_with_the_exact_label(spark, base):
    (recipes,) = rows_of(spark, base, "recipe")
    want = []
    for r in tastes.run_customer_top_preferences(spark, base).collect():
        tagged = [x for x in recipes if r.pref_1 is not None and r.pref_1 in (x.tag_list or [])]
        first = min(tagged, key=lambda x: x.recipe_id, default=None)
        want.append((r.customer_id, r.pref_1, first and first.recipe_id, first and first.recipe_name))
    same(tastes.run_suggest_recipe(spark, base).collect(), want)


def test_urgent_lines_and_their_ranks(spark, base):
    wanted = {c.c_custkey for c in load(spark, base, "customer").collect() if (c.c_mktsegment or "").upper() == "AUTOMOBILE"}
    urgent = {o.o_orderkey: o for o in load_orders(spark, base).collect() if (o.o_orderpriority or "").upper() == "1-URGENT" and o.o_custkey in wanted}
    lines = [
        (urgent[x.l_orderkey].o_custkey, x.l_orderkey, urgent[x.l_orderkey].o_orderdate, x.l_partkey, x.l_quantity, x.l_extendedprice)
        for x in load_lineitem(spark, base).collect()
        if x.l_orderkey in urgent
    ]
    same(orders.run_urgent_automobile_lines(spark, base).collect(), lines)
    prices = collections.defaultdict(list)
    for line in lines:
        prices[line[0]].append(line[5])
    place = lambda line: 1 + sum(p is not None and (line[5] is None or p > line[5]) for p in prices[line[0]])
    same(orders.run_urgent_line_price_rank(spark, base).collect(), [(*x, place(x)) for x in lines if place(x) <= 3])


def test_web_metrics_by_walking_through_sessions(spark, base):
    (events,) = rows_of(spark, base, "website_activity")
    sessions = collections.defaultdict(list)
    for e in events:
        sessions[e.session_id].append(e)
    positions, first, spans = [], {}, []
    second = lambda t: t.replace(microsecond=0)
    for rows in sessions.values():
        for at, e in enumerate(sorted(rows, key=lambda e: (e.event_timestamp, e.event_id)), 1):
            text = (e.event_details or "").lower()
            if any(text[i : i + 4] == "view" and text[i + 5 : i + 11] == "recipe" for i in range(len(text))):
                positions.append(e.event_id)
                first[e.event_id] = min(at, first.get(e.event_id, at))
        low = high = None
        by_id = collections.defaultdict(list)
        for e in rows:
            by_id[e.event_id].append(e.event_timestamp)
        for event_id in sorted(by_id):
            low = min(by_id[event_id] + ([low] if low else []))
            high = max(by_id[event_id] + ([high] if high else []))
            spans += [int((second(high) - second(low)).total_seconds())] * len(by_id[event_id])
    mean = lambda total, n: float((Decimal(total) / n).quantize(Decimal("0.1"), ROUND_HALF_UP))
    want = (mean(sum(spans), len(spans)), mean(sum(first[i] for i in positions), len(positions)))
    assert tuple(clickstream.run_session_metrics(spark, base).first()) == want


def test_saving_jobs_store_their_quarantines(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/quarantines"
    jobs = {
        "quarantine_survey": (quality.publish_survey_integrity, quality.run_survey_integrity),
        "quarantine_recipes": (quality.publish_recipe_catalog_validation, quality.run_recipe_catalog_validation),
        "quarantine_activity": (clickstream.publish_malformed_payloads, clickstream.run_malformed_payloads),
        "quarantine_unlocatable_addresses": (places.publish_unlocatable_addresses, places.run_unlocatable_addresses),
    }
    for name, (publish, run) in jobs.items():
        publish(spark, sf001, root)
        stored = read_latest(spark, root, name).collect()
        assert stored
        same(stored, run(spark, sf001).collect())
    clickstream.publish_recipe_view_counts(spark, sf001, root)
    invalid = clickstream.invalid_recipe_payloads(load(spark, sf001, "website_activity")).collect()
    same(read_latest(spark, root, "quarantine_recipe_payloads").collect(), invalid)
