"""Place lookups and distance reports: geocoding, nearest suppliers, coverage, watch lists.

Places come from the gazetteer ``us_cities``: upper-case names with a
``struct<lat, lon>`` point, not unique by name or even by row. Each report states how it
matches free-typed address text to it, because the matching rules differ on purpose:

- customer addresses match the *distinct* gazetteer rows on space-trimmed, lower-cased
  city and state (``geocode_addresses``);
- suppliers match *all* gazetteer rows on lower-cased text without trimming
  (``geocode_suppliers``), so a padded supplier city finds no place;
- the watched-place report looks points up with a left join on trimmed upper-case text
  (``lookup_address_points``), keeping repeated gazetteer rows.

The gazetteer is a fixed-size table (one row per named place), so its joins are planned
as broadcasts by Spark's size check; where it is not small the same joins run as
sort-merge joins and adaptive execution splits a hot place such as ``CHICAGO IL``.

Distances run over de-duplicated points: customers and suppliers sit at gazetteer
points, so the neighbour search works on at most one row per place and side, however
many customers a place has (see ``larder.operators.nearest``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.geo import haversine_m, meters_to_miles, miles_2dp, whole_miles
from larder.functions.text import full_name, lower_key, trim_spaces, upper_key
from larder.operators.components import connected
from larder.operators.nearest import knn_candidates, within_radii, within_radius
from larder.operators.ranking import top_n_per_group
from larder.operators.spelling import within_edits
from larder.plans import plain_sql
from larder.session import ensure_checkpoint_root
from larder.sources import default_table_root, inline_values, load, publish_and_read

# Watched places of the affected-customers report: lower-case (city, state) pairs.
WATCHED_PLACES = (
    ("concord", "ky"),
    ("georgetown", "ky"),
    ("ashland", "ky"),
    ("oakland", "ca"),
    ("pleasant hill", "ca"),
    ("arlington", "tx"),
    ("brownsville", "tx"),
)
# Anchor places distances are measured to: (report column prefix, city_name, state_abbr).
ANCHORS = (("chicago", "CHICAGO", "IL"), ("gary", "GARY", "IN"))


def sql(name: str) -> str:
    return plain_sql(__name__, name)


def _full(lat: str = "lat", lon: str = "lon"):
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


# ---------------------------------------------------------------------------
# Gazetteer views


def distinct_cities(cities: DataFrame) -> DataFrame:
    """Each distinct (name, state, point) once; two NULL points are equal."""
    d = cities.select("city_name", "state_abbr", "geo_location").distinct()
    return d.select("city_name", "state_abbr", F.col("geo_location.lat").alias("lat"), F.col("geo_location.lon").alias("lon"))


def ambiguous_places(cities: DataFrame) -> DataFrame:
    """Names listed more than once, with their row count and distinct points (NULL is one)."""
    return (
        cities.groupBy("city_name", "state_abbr")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (
                F.count_distinct("geo_location")
                + F.max(F.when(F.col("geo_location").isNull(), 1).otherwise(0))
            ).alias("distinct_points"),
        )
        .where(F.col("rows") > 1)
    )


# ---------------------------------------------------------------------------
# Matching addresses and suppliers to places


def geocode(
    df: DataFrame,
    cities: DataFrame,
    city: str,
    state: str,
    how: str = "inner",
    fold: str = "lower",
    trim: bool = True,
    distinct_places: bool = False,
) -> DataFrame:
    """``df`` with ``lat, lon`` of every gazetteer row whose name and state match its text.

    Both sides are case-folded with ``fold`` (``lower`` or ``upper``) and, with ``trim``,
    stripped of U+0020 at both ends. ``distinct_places`` matches the gazetteer without its
    repeated rows; otherwise every stored row counts. ``how="left"`` keeps unmatched rows
    with a NULL point. NULL text never matches.
    """
    case = F.lower if fold == "lower" else F.upper
    key = (lambda c: case(trim_spaces(c))) if trim else (lambda c: case(F.col(c)))
    source = distinct_cities(cities) if distinct_places else cities.select(
        "city_name", "state_abbr", F.col("geo_location.lat").alias("lat"), F.col("geo_location.lon").alias("lon")
    )
    places = source.select(key("city_name").alias("_city"), key("state_abbr").alias("_state"), "lat", "lon")
    keyed = df.withColumns({"_city": key(city), "_state": key(state)})
    return keyed.join(places, ["_city", "_state"], how).drop("_city", "_state")


ADDRESS_COLUMNS = ["address_id", "customer_id", "customer_city", "customer_state", "lat", "lon"]


def geocode_addresses(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Addresses with every distinct gazetteer point matching their cleaned city and state."""
    return geocode(addresses, cities, "customer_city", "customer_state", distinct_places=True).select(*ADDRESS_COLUMNS)


def geocode_suppliers(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """Suppliers with every gazetteer row (repeats kept) matching lower-cased, untrimmed text."""
    return geocode(suppliers, cities, "supplier_city", "supplier_state", trim=False).select(
        "supplier_id", "supplier_name", "supplier_city", "supplier_state", "lat", "lon"
    )


def lookup_address_points(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Every address with each matching gazetteer row's point (upper-cased, trimmed keys).

    Repeated gazetteer rows repeat the address; an address with no match keeps one row
    with a NULL point.
    """
    return geocode(addresses, cities, "customer_city", "customer_state", how="left", fold="upper").select(
        *ADDRESS_COLUMNS
    )


def standardized_addresses(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Addresses with trimmed upper-case place keys and whether the gazetteer knows them."""
    known = cities.select(
        upper_key("city_name").alias("clean_city"), upper_key("state_abbr").alias("clean_state")
    ).distinct().withColumn("_known", F.lit(True))
    a = addresses.withColumns({"clean_city": upper_key("customer_city"), "clean_state": upper_key("customer_state")})
    return a.join(known, ["clean_city", "clean_state"], "left").select(
        "address_id",
        "customer_id",
        "customer_city",
        "customer_state",
        "clean_city",
        "clean_state",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_place"),
    )


def unlocatable_addresses(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Addresses that cannot be put on the map, with the reason.

    ``missing_place``: NULL city or state; ``no_match``: no gazetteer row matches the
    cleaned text; ``no_point``: rows match but none has a full point.
    """
    keys = (
        cities.select(
            lower_key("city_name").alias("_city"),
            lower_key("state_abbr").alias("_state"),
            (F.col("geo_location.lat").isNotNull() & F.col("geo_location.lon").isNotNull()).alias("_full"),
        )
        .groupBy("_city", "_state")
        .agg(F.bool_or("_full").alias("_has_point"))
    )
    a = addresses.withColumns({"_city": lower_key("customer_city"), "_state": lower_key("customer_state")})
    j = a.join(keys, ["_city", "_state"], "left")
    reason = (
        F.when(F.col("customer_city").isNull() | F.col("customer_state").isNull(), "missing_place")
        .when(F.col("_has_point").isNull(), "no_match")
        .when(~F.col("_has_point"), "no_point")
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("address_id", "customer_id", "customer_city", "customer_state", "reason")
    )


def misspelt_places(addresses: DataFrame, cities: DataFrame, edits: int = 2) -> DataFrame:
    """The intended place of every address whose city matches no place of the gazetteer.

    Candidates are names of the address's state at most ``edits`` single-character edits away.
    ``edits`` is the smallest distance found, ``candidates`` how many names have it, and
    ``suggested_city`` the first of them by code point. Addresses without a candidate stay,
    with NULLs and 0. Each distinct spelling is looked up once, however many addresses have it.
    """
    lost = unlocatable_addresses(addresses, cities).where(F.col("reason") == "no_match").drop("reason")
    lost = lost.withColumns({"group": lower_key("customer_state"), "text": lower_key("customer_city")})
    names = cities.select(lower_key("state_abbr").alias("group"), lower_key("city_name").alias("name")).distinct()
    found = within_edits(lost.select("group", "text").distinct(), names, edits)
    nearest = (
        found.groupBy("group", "text", "edits")
        .agg(F.min("name").alias("suggested_city"), F.count(F.lit(1)).alias("candidates"))
        .groupBy("group", "text")
        .agg(F.min(F.struct("edits", "suggested_city", "candidates")).alias("best"))
    )
    return lost.join(nearest, ["group", "text"], "left").select(
        "address_id",
        "customer_id",
        "customer_city",
        "customer_state",
        "best.suggested_city",
        F.col("best.edits").cast("int").alias("edits"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def customers_per_place(addresses: DataFrame, cities: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct addresses and customers per gazetteer (name, state), after cleaning address text.

    With ``approximate`` the customer count is a HyperLogLog++ estimate (1% error), which
    needs no shuffle of customer ids per place.
    """
    places = cities.select("city_name", "state_abbr").distinct().withColumns(
        {"_city": F.lower("city_name"), "_state": F.lower("state_abbr")}
    )
    a = addresses.select(
        "address_id", "customer_id", lower_key("customer_city").alias("_city"), lower_key("customer_state").alias("_state")
    )
    j = a.join(places, ["_city", "_state"])
    if approximate:
        return j.groupBy("city_name", "state_abbr").agg(
            F.approx_count_distinct("customer_id", 0.01).alias("approx_customers")
        )
    return j.groupBy("city_name", "state_abbr").agg(
        F.count_distinct("address_id").alias("addresses"), F.count_distinct("customer_id").alias("customers")
    )


def watched_place_addresses(spark: SparkSession, addresses: DataFrame, places: Sequence[tuple[str, str]] = WATCHED_PLACES) -> DataFrame:
    """Addresses whose cleaned city and state equal a watched (city, state) pair."""
    watch = F.broadcast(inline_values(spark, places, "watched_city string, watched_state string"))
    a = addresses.withColumns({"_city": lower_key("customer_city"), "_state": lower_key("customer_state")})
    return a.join(
        watch, (F.col("_city") == F.col("watched_city")) & (F.col("_state") == F.col("watched_state"))
    ).select("address_id", "customer_id", "customer_city", "customer_state", "watched_city", "watched_state")


def customer_households(customers: DataFrame, addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """The household of every customer: accounts that share an email, or a name and a place.

    Links carry on from account to account. ``household_id`` is the smallest customer id of
    the household and ``accounts`` its size. All accounts with one email are linked to the
    smallest of them only, so a widely shared email costs one link an account.
    """
    people = customers.select(
        "customer_id", lower_key("email").alias("email"), lower_key("first_name").alias("first"), lower_key("last_name").alias("last")
    )
    homes = standardized_addresses(addresses, cities).where("known_place").select("customer_id", "clean_city", "clean_state")
    named = people.where("first <> '' and last <> ''").join(homes.distinct(), "customer_id")

    def star(rows: DataFrame, *keys: str) -> DataFrame:
        smallest = rows.groupBy(*keys).agg(F.min("customer_id").alias("other"))
        return rows.join(smallest, [*keys]).select(F.col("customer_id").alias("id"), "other")

    links = star(people.where("email <> ''"), "email").unionByName(star(named, "first", "last", "clean_city", "clean_state"))
    roots = connected(links).select(F.col("id").alias("customer_id"), "root")
    placed = customers.select("customer_id").join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("household_id")
    )
    sizes = placed.groupBy("household_id").agg(F.count_distinct("customer_id").alias("accounts"))
    return placed.join(sizes, "household_id").select("customer_id", "household_id", "accounts")


# ---------------------------------------------------------------------------
# Anchors


def anchor_point(cities: DataFrame, city: str, state: str) -> DataFrame:
    """One-row relation with the anchor's point: the lowest (lat, lon) among exact-name rows."""
    rows = cities.where((F.col("city_name") == city) & (F.col("state_abbr") == state))
    return rows.select(F.col("geo_location.lat").alias("a_lat"), F.col("geo_location.lon").alias("a_lon")).orderBy(
        F.col("a_lat").asc_nulls_last(), F.col("a_lon").asc_nulls_last()
    ).limit(1)


def with_anchor_miles(df: DataFrame, cities: DataFrame, anchors=ANCHORS) -> DataFrame:
    """Add ``<prefix>_distance_miles`` (whole miles) from ``lat, lon`` to each anchor.

    Each anchor is a one-row relation attached to every row (broadcast); a missing anchor
    empties the result.
    """
    out = df
    for prefix, city, state in anchors:
        a = anchor_point(cities, city, state)
        out = out.crossJoin(F.broadcast(a)).withColumn(
            f"{prefix}_distance_miles", whole_miles(haversine_m("lat", "lon", "a_lat", "a_lon"))
        ).drop("a_lat", "a_lon")
    return out


def customer_anchor_distances(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Whole-mile distances from every address's looked-up point to the two anchors."""
    pts = lookup_address_points(addresses, cities)
    return with_anchor_miles(pts, cities).select(
        "address_id", "customer_id", "lat", "lon", "chicago_distance_miles", "gary_distance_miles"
    )


def active_answer_counts(survey: DataFrame) -> DataFrame:
    """Standing (``is_active`` true) survey answers per customer, repeats counted."""
    return survey.where(F.col("is_active")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("food_pref_count"))


def affected_customers(
    spark: SparkSession,
    addresses: DataFrame,
    customers: DataFrame,
    cities: DataFrame,
    survey: DataFrame,
    places: Sequence[tuple[str, str]] = WATCHED_PLACES,
    anchors=ANCHORS,
) -> DataFrame:
    """Customers at watched places with their standing-answer count and anchor distances."""
    watched = watched_place_addresses(spark, addresses, places)
    people = watched.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
    people = people.withColumn("customer_name", full_name("first_name", "last_name"))
    located = geocode(people, cities, "customer_city", "customer_state", how="left", fold="upper")
    measured = with_anchor_miles(located, cities, anchors)
    return measured.join(active_answer_counts(survey), "customer_id").select(
        "customer_name",
        "customer_city",
        "customer_state",
        "food_pref_count",
        *[f"{prefix}_distance_miles" for prefix, _, _ in anchors],
    )


# ---------------------------------------------------------------------------
# Nearest suppliers


def _supplier_points(suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    return geocode_suppliers(suppliers, cities)


def _point_candidates(address_points: DataFrame, supplier_points: DataFrame, k: int) -> DataFrame:
    """Per distinct full address point, candidate suppliers with unrounded metres."""
    q = address_points.where(_full()).select(F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")).distinct()
    t = supplier_points.where(_full()).select(
        "supplier_id", F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")
    ).distinct()
    # Suppliers at one point are equally far, so only the k lowest ids there can be chosen.
    t = top_n_per_group(t, ["t_lat", "t_lon"], [F.col("supplier_id").asc()], k, "_r").drop("_r")
    return knn_candidates(q, t, "supplier_id", k=k)


def _best_per_point(address_points: DataFrame, supplier_points: DataFrame, k: int, rounded: bool = True) -> DataFrame:
    """Per full address point, its ``k`` best distinct suppliers by (distance, supplier_id)."""
    c = _point_candidates(address_points, supplier_points, k)
    if k == 1:
        # The best row overall is the best supplier; no per-supplier minimum is needed.
        per_supplier = c
    else:
        per_supplier = c.groupBy("q_lat", "q_lon", "supplier_id").agg(F.min("distance_m").alias("distance_m"))
    per_supplier = per_supplier.withColumn("miles", miles_2dp("distance_m") if rounded else meters_to_miles("distance_m"))
    return top_n_per_group(
        per_supplier, ["q_lat", "q_lon"], [F.col("miles").asc(), F.col("supplier_id").asc()], k, "point_rank"
    ).select(F.col("q_lat").alias("lat"), F.col("q_lon").alias("lon"), "supplier_id", "miles", "distance_m")


def _nearest_for(placed: DataFrame, key: str, supplier_points: DataFrame) -> DataFrame:
    """Nearest (address, supplier) per ``key`` among ``placed`` address-point rows, with the address columns.

    Ranking is by rounded miles (NULL last), then supplier id, then address id. A row
    whose point is not full has a NULL distance to every supplier, so it pairs with the
    lowest placed supplier id; with no placed supplier at all there is no result.
    """
    best = _best_per_point(placed, supplier_points, 1)
    lowest = supplier_points.agg(F.min("supplier_id").alias("_lowest")).where(F.col("_lowest").isNotNull())
    scored = (
        placed.join(best, ["lat", "lon"], "left")
        .crossJoin(F.broadcast(lowest))
        .withColumn("supplier_id", F.coalesce("supplier_id", "_lowest"))
    )
    keep = [c for c in placed.columns if c not in ("lat", "lon")]
    order = [F.col("miles").asc_nulls_last(), F.col("supplier_id").asc(), F.col("address_id").asc()]
    return top_n_per_group(scored, key, order, 1, "_r").select(
        *keep, "supplier_id", F.col("miles").alias("distance_in_miles")
    )


def nearest_supplier(customers: DataFrame, addresses: DataFrame, suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """For every customer with a placed address, the nearest placed supplier over their addresses."""
    chosen = _nearest_for(geocode_addresses(addresses, cities), "customer_id", _supplier_points(suppliers, cities))
    sup = suppliers.select("supplier_id", "supplier_name", "supplier_city", "supplier_state")
    people = customers.select("customer_id", "first_name", "last_name")
    out = chosen.join(people, "customer_id").join(sup, "supplier_id")
    return out.select(
        "customer_id",
        "first_name",
        "last_name",
        "customer_city",
        "customer_state",
        "supplier_id",
        "supplier_name",
        "supplier_city",
        "supplier_state",
        "distance_in_miles",
    ).orderBy(F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last())


def nearest_supplier_per_address(addresses: DataFrame, suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """For every placed address, the nearest placed supplier and the distance in miles."""
    placed = geocode_addresses(addresses, cities)
    sp = _supplier_points(suppliers, cities)
    chosen = _nearest_for(placed, "address_id", sp)
    return chosen.select("address_id", "customer_id", "supplier_id", "distance_in_miles")


def k_nearest_suppliers(addresses: DataFrame, suppliers: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Per customer with a placed address, the ``k`` nearest distinct suppliers, ranked.

    A supplier's distance to a customer is its smallest rounded distance over the
    customer's points; pairs with a NULL distance are left out.
    """
    placed = geocode_addresses(addresses, cities)
    sp = _supplier_points(suppliers, cities)
    best = _best_per_point(placed, sp, k)
    per_customer = (
        placed.where(_full())
        .select("customer_id", "lat", "lon")
        .distinct()
        .join(best, ["lat", "lon"])
        .groupBy("customer_id", "supplier_id")
        .agg(F.min("miles").alias("distance_in_miles"))
    )
    return top_n_per_group(
        per_customer, "customer_id", [F.col("distance_in_miles").asc(), F.col("supplier_id").asc()], k, "rank"
    ).select("customer_id", F.col("rank").cast("int").alias("rank"), "supplier_id", "distance_in_miles")


def approx_nearest_supplier(addresses: DataFrame, suppliers: DataFrame, cities: DataFrame) -> DataFrame:
    """A nearest supplier per located customer, found by the cell search (never all pairs).

    The search is exact; the distance is the true distance rounded to two decimals.
    """
    placed = geocode_addresses(addresses, cities)
    sp = _supplier_points(suppliers, cities)
    best = _best_per_point(placed, sp, 1, rounded=False)
    per_customer = placed.where(_full()).select("customer_id", "lat", "lon").distinct().join(best, ["lat", "lon"])
    top = top_n_per_group(per_customer, "customer_id", [F.col("miles").asc(), F.col("supplier_id").asc()], 1, "_r")
    return top.select("customer_id", "supplier_id", F.round(F.col("miles"), 2).alias("distance_in_miles"))


def supplier_customer_load(nearest: DataFrame) -> DataFrame:
    """Customers per supplier as their nearest, with the mean distance (NULLs ignored).

    Distances have two decimals, so they are summed exactly and divided once: the mean
    does not depend on the order partial sums arrive in.
    """
    exact = F.col("distance_in_miles").cast("decimal(20,2)")
    return nearest.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.sum(exact).cast("double") / F.count(exact)).alias("avg_distance_miles"),
    )


def _point_sets(placed: DataFrame, owner: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Owners of points grouped by the set of points they have.

    Returns the set of each owner (``owner``, ``set_id``), the owners per set (``set_id``,
    ``n``) and the points per set (``set_id``, ``q_lat``, ``q_lon``). Two 64-bit hashes and
    the number of points stand for a set, so no row ever holds all points of an owner.
    """
    own = placed.select(owner, F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")).distinct()
    owners = own.groupBy(owner).agg(
        F.struct(
            F.bit_xor(F.xxhash64("q_lat", "q_lon")).alias("a"),
            F.bit_xor(F.xxhash64("q_lon", "q_lat")).alias("b"),
            F.count(F.lit(1)).alias("points"),
        ).alias("set_id")
    )
    sets = owners.groupBy("set_id").agg(F.min(owner).alias(owner), F.count(F.lit(1)).alias("n"))
    points = own.join(sets, owner).select("set_id", "q_lat", "q_lon")
    return owners, sets.select("set_id", "n"), points


def suppliers_within_radius(addresses: DataFrame, suppliers: DataFrame, cities: DataFrame, radius_miles: float = 50.0) -> DataFrame:
    """Per placed supplier, distinct addresses and customers with a point within ``radius_miles``.

    Addresses, customers and suppliers are each grouped by the set of full points they
    have. The radius join runs over distinct points and the counting over pairs of sets,
    so a place with a million customers or suppliers counts once.
    """
    placed = geocode_addresses(addresses, cities).where(_full())
    sp = _supplier_points(suppliers, cities)
    site_of, _, site_points = _point_sets(sp.where(_full()), "supplier_id")
    result = sp.select("supplier_id").distinct().join(site_of.withColumnRenamed("set_id", "site"), "supplier_id", "left")

    q = placed.select(F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")).distinct()
    t = site_points.select(F.col("set_id").alias("site"), F.col("q_lat").alias("t_lat"), F.col("q_lon").alias("t_lon"))
    reach = within_radius(q, t, radius_miles).select("site", "q_lat", "q_lon").distinct()
    for owner, column in (("address_id", "addresses"), ("customer_id", "customers")):
        _, sets, points = _point_sets(placed, owner)
        covered = reach.join(points, ["q_lat", "q_lon"]).select("site", "set_id").distinct()
        counts = covered.join(sets, "set_id").groupBy("site").agg(F.sum("n").alias(column))
        result = result.join(counts, "site", "left")
    return result.select(
        "supplier_id",
        F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
    )


def supplier_gaps(nearest: DataFrame, far_miles: float = 100.0) -> DataFrame:
    """Per customer state (trimmed, upper-cased), customers far from their nearest supplier.

    Starts from ``nearest_supplier`` rows: ``customers`` placed, ``far_customers`` whose
    distance exceeds ``far_miles`` (NULL distances are not far), ``max_distance_miles``
    and ``avg_distance_miles`` over known distances. It shows where a new site would help.
    """
    return nearest.groupBy(upper_key("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("distance_in_miles") > F.lit(far_miles)).alias("far_customers"),
        F.max("distance_in_miles").alias("max_distance_miles"),
        (F.sum(F.col("distance_in_miles").cast("decimal(20,2)")).cast("double") / F.count("distance_in_miles")).alias(
            "avg_distance_miles"
        ),
    )


# ---------------------------------------------------------------------------
# Greedy site selection


def supplier_site_selection(
    customers: DataFrame, addresses: DataFrame, suppliers: DataFrame, cities: DataFrame, k: int = 5
) -> DataFrame:
    """Add ``k`` sites one at a time, each the gazetteer place that most cuts total distance.

    A customer's cost is the unrounded miles from its nearest point to its nearest site.
    Customers with the same set of points are one weighted row, and places at one point are
    one candidate under its lowest name. A candidate only helps customers whose cost exceeds
    their distance to it. Costs never rise, so these pairs are searched and stored once, and
    every step picks the largest gain among them. Gains are summed as decimals, which makes
    ties exact.

    With no supplier placed, every cost starts infinite and the first step compares every
    point set with every candidate; the gazetteer bounds both sides.
    """
    spark = customers.sparkSession
    ensure_checkpoint_root(spark)
    placed = geocode_addresses(addresses, cities).where(_full()).join(customers.select("customer_id"), "customer_id", "left_semi")
    _, sets, members = _point_sets(placed, "customer_id")
    members = members.checkpoint()
    candidates = distinct_cities(cities).where(_full()).groupBy(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")).agg(
        F.min(F.struct("city_name", "state_abbr")).alias("place")
    ).checkpoint()
    sites = geocode_suppliers(suppliers, cities).where(_full()).select(
        F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")
    ).distinct().withColumn("site", F.struct("t_lat", "t_lon"))
    near = knn_candidates(members.select("q_lat", "q_lon").distinct(), sites, "site", k=1)
    near = near.groupBy("q_lat", "q_lon").agg(F.min(meters_to_miles("distance_m")).alias("miles"))
    # A NULL cost means no site yet (infinite); that holds for all customers or for none.
    costs = members.join(near, ["q_lat", "q_lon"], "left").groupBy("set_id").agg(F.min("miles").alias("cost"))
    costs = costs.join(sets, "set_id").checkpoint()

    def helpful_pairs() -> DataFrame:
        radius = members.join(costs, "set_id").groupBy("q_lat", "q_lon").agg(F.max("cost").alias("radius_miles"))
        found = within_radii(radius, candidates.select("t_lat", "t_lon"), "radius_miles")
        return members.join(found, ["q_lat", "q_lon"]).groupBy("set_id", "t_lat", "t_lon").agg(
            F.min(meters_to_miles("distance_m")).alias("miles")
        )

    exact = "decimal(38,12)"
    by_name = [F.col(c).asc() for c in ("place", "t_lat", "t_lon")]
    chosen, stored = [], None
    for step in range(1, k + 1):
        if stored is None and not costs.where(F.col("cost").isNotNull()).isEmpty():
            stored = helpful_pairs().checkpoint()
        pairs = helpful_pairs() if stored is None else stored
        helped = pairs.join(costs, "set_id").where(F.col("cost").isNull() | (F.col("miles") < F.col("cost")))
        gain = F.sum((F.col("n") * (F.coalesce("cost", F.lit(0.0)) - F.col("miles"))).cast(exact))
        scored = helped.groupBy("t_lat", "t_lon").agg(gain.alias("gain")).join(candidates, ["t_lat", "t_lon"])
        best = scored.orderBy(F.col("gain").desc(), *by_name).limit(1).collect() or candidates.orderBy(*by_name).limit(1).collect()
        if not best:
            break
        w = best[0]
        at_site = pairs.where((F.col("t_lat") == w.t_lat) & (F.col("t_lon") == w.t_lon)).select("set_id", "miles")
        costs = costs.join(at_site, "set_id", "left").select("set_id", "n", F.least("cost", "miles").alias("cost")).checkpoint()
        total = costs.agg(F.sum((F.col("n") * F.col("cost")).cast(exact))).first()[0]
        chosen.append((step, *w.place, w.t_lat, w.t_lon, float(total) if total is not None else None))
    return spark.createDataFrame(
        chosen, "step int, city_name string, state_abbr string, lat double, lon double, total_miles double"
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load(spark, base, n) for n in names]


def run_distinct_cities(spark, base):
    return distinct_cities(*_t(spark, base, "us_cities"))


def run_ambiguous_places(spark, base):
    return ambiguous_places(*_t(spark, base, "us_cities"))


def run_geocode_addresses(spark, base):
    return geocode_addresses(*_t(spark, base, "customer_address", "us_cities"))


def publish_geocode_addresses(spark, base, table_root):
    return publish_and_read(run_geocode_addresses(spark, base), table_root, "geocode_addresses")


def run_geocode_suppliers(spark, base):
    return geocode_suppliers(*_t(spark, base, "supplier_info", "us_cities"))


def run_lookup_address_points(spark, base):
    return lookup_address_points(*_t(spark, base, "customer_address", "us_cities"))


def run_standardized_addresses(spark, base):
    return standardized_addresses(*_t(spark, base, "customer_address", "us_cities"))


def publish_standardized_addresses(spark, base, table_root):
    return publish_and_read(run_standardized_addresses(spark, base), table_root, "standardized_addresses")


def run_unlocatable_addresses(spark, base):
    return unlocatable_addresses(*_t(spark, base, "customer_address", "us_cities"))


def publish_unlocatable_addresses(spark, base, table_root):
    return publish_and_read(run_unlocatable_addresses(spark, base), table_root, "quarantine_unlocatable_addresses")


def run_customer_households(spark, base):
    return customer_households(*(load(spark, base, name) for name in ("customer_data", "customer_address", "us_cities")))


def run_misspelt_places(spark, base):
    return misspelt_places(load(spark, base, "customer_address"), load(spark, base, "us_cities"))


def run_customers_per_place(spark, base):
    return customers_per_place(*_t(spark, base, "customer_address", "us_cities"))


def run_approx_customers_per_place(spark, base):
    return customers_per_place(*_t(spark, base, "customer_address", "us_cities"), approximate=True)


def run_watched_place_addresses(spark, base):
    return watched_place_addresses(spark, *_t(spark, base, "customer_address"))


def run_customer_anchor_distances(spark, base):
    return customer_anchor_distances(*_t(spark, base, "customer_address", "us_cities"))


def run_active_answer_counts(spark, base):
    return active_answer_counts(*_t(spark, base, "customer_survey"))


def run_affected_customers(spark, base):
    return affected_customers(spark, *_t(spark, base, "customer_address", "customer_data", "us_cities", "customer_survey"))


def run_nearest_supplier(spark, base):
    return nearest_supplier(*_t(spark, base, "customer_data", "customer_address", "supplier_info", "us_cities"))


def run_nearest_supplier_per_address(spark, base):
    return nearest_supplier_per_address(*_t(spark, base, "customer_address", "supplier_info", "us_cities"))


def run_k_nearest_suppliers(spark, base):
    return k_nearest_suppliers(*_t(spark, base, "customer_address", "supplier_info", "us_cities"))


def run_approx_nearest_supplier(spark, base):
    return approx_nearest_supplier(*_t(spark, base, "customer_address", "supplier_info", "us_cities"))


def run_supplier_customer_load(spark, base):
    return supplier_customer_load(run_nearest_supplier(spark, base))


def run_suppliers_within_radius(spark, base):
    return suppliers_within_radius(*_t(spark, base, "customer_address", "supplier_info", "us_cities"))


def run_supplier_site_selection(spark, base):
    return supplier_site_selection(*_t(spark, base, "customer_data", "customer_address", "supplier_info", "us_cities"))


def run_supplier_gaps(spark, base):
    return supplier_gaps(run_nearest_supplier(spark, base))


# Writing jobs: publish under the session's shared table root and return the stored rows.


def save_geocode_addresses(spark, base):
    return publish_geocode_addresses(spark, base, default_table_root(spark))


def save_standardized_addresses(spark, base):
    return publish_standardized_addresses(spark, base, default_table_root(spark))


def save_unlocatable_addresses(spark, base):
    return publish_unlocatable_addresses(spark, base, default_table_root(spark))
