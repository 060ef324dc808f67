"""Web-session analytics over the website event log.

The log (``website_activity``) has one row per *delivered* event: an event can arrive
twice as an exact copy, late, with a NULL session, or with a payload that is not JSON.
Two kinds of jobs read it:

- the two headline web metrics (``session_metrics`` and its parts ``event_positions``,
  ``first_view_positions``, ``running_session_span``, plus ``recipe_view_counts``) keep
  every delivered row, as the metrics were defined over the raw log;
- every other report first keeps one row per ``event_id`` (``dedupe_activity``), then
  reads the payload's JSON fields (``payload_fields``).

One automated session holds a large share of all events, so nothing here partitions a
window by session alone: per-session orderings go through ``larder.operators.sequence``
(bucketed along time or id), and per-session summaries are plain aggregations, which
combine partial results before the shuffle. Events are joined to summaries of a session's
minute, never to one row for the whole session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.payload import (
    event_kind,
    field_text,
    field_whole_number,
    is_object_text,
    literal_text,
    may_mention,
    parse,
)
from larder.functions.text import normalise_phrase
from larder.functions.timing import epoch_seconds, mean_1dp, seconds_between
from larder.operators.ranking import top_k, top_n_per_group
from larder.operators.sequence import (
    BUCKET_SECONDS,
    id_bucket,
    next_in_order,
    number_within,
    running_extent,
    split_on_gaps,
    time_bucket,
)
from larder.plans import plain_sql
from larder.session import stored
from larder.sources import default_table_root, load, publish_and_read

EVENT_COLUMNS = ["event_id", "session_id", "event_timestamp", "event_details"]
# Pattern of the headline recipe-view metric; ``_`` matches any one character.
VIEW_PATTERN = "%view_recipe%"
# Pattern selecting payloads that mention recipes at all.
RECIPE_PATTERN = "%recipe%"
# Idle time that ends a visit.
VISIT_GAP_SECONDS = 30 * 60


def sql(name: str) -> str:
    return plain_sql(__name__, name)


def _in_time(events: DataFrame, bucket_unit: str) -> Column:
    return time_bucket("event_timestamp", bucket_unit)


# ---------------------------------------------------------------------------
# The headline metrics, over every delivered row


def event_positions(events: DataFrame, bucket_unit: str = "minute") -> DataFrame:
    """Every delivered row numbered within its session by (timestamp, event id).

    Copies of one event take consecutive numbers; NULL-session rows form one session.
    """
    numbered = number_within(
        events.select("event_id", "session_id", "event_timestamp", "event_details"),
        "session_id",
        [F.col("event_timestamp"), F.col("event_id")],
        _in_time(events, bucket_unit),
        "event_position",
    )
    return numbered


def first_view_positions(events: DataFrame, pattern: str = VIEW_PATTERN, bucket_unit: str = "minute") -> DataFrame:
    """Per recipe-view row, the smallest position among view rows sharing its event id."""
    views = event_positions(events, bucket_unit).where(F.col("event_details").ilike(pattern))
    w = Window.partitionBy("event_id")
    return views.select("event_id", "session_id", F.min("event_position").over(w).alias("first_view_pos"))


def running_session_span(events: DataFrame, id_width: int = 1 << 20) -> DataFrame:
    """Per row, earliest and latest time among session rows whose id is at most its own."""
    spans = running_extent(
        events.select("event_id", "session_id", "event_timestamp"),
        "session_id",
        "event_id",
        "event_timestamp",
        id_bucket("event_id", id_width),
        "first_session_event",
        "last_session_event",
    )
    return spans.select(
        "event_id",
        "session_id",
        "first_session_event",
        "last_session_event",
        seconds_between("first_session_event", "last_session_event").alias("span_seconds"),
    )


def session_metrics(events: DataFrame, pattern: str = VIEW_PATTERN) -> DataFrame:
    """One row: mean running session span and mean first position of recipe-view rows.

    Both are defined over raw delivered rows and rounded half up to one decimal.
    """
    span = running_session_span(events).agg(
        F.sum(F.col("span_seconds").cast("decimal(38,0)")).alias("_s"), F.count("span_seconds").alias("_n")
    )
    views = first_view_positions(events, pattern).agg(
        F.sum(F.col("first_view_pos").cast("decimal(38,0)")).alias("_vs"), F.count("first_view_pos").alias("_vn")
    )
    both = span.crossJoin(views)
    return both.select(
        mean_1dp("_s", "_n").alias("avg_session_duration"),
        mean_1dp("_vs", "_vn").alias("avg_searches_to_recipe_view"),
    )


def recipe_payload_counts(events: DataFrame, pattern: str = RECIPE_PATTERN) -> DataFrame:
    """Distinct payload texts mentioning recipes, each parsed once, with row counts."""
    texts = events.where(F.col("event_details").ilike(pattern)).groupBy("event_details").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return texts.withColumn("_valid", parse("event_details").isNotNull()).withColumn(
        "recipe_id", literal_text("event_details", "recipe_id")
    )


def recipe_view_counts(events: DataFrame, pattern: str = RECIPE_PATTERN) -> DataFrame:
    """Per distinct payload text mentioning recipe: the recipe id it carries and its rows."""
    counted = recipe_payload_counts(events, pattern)
    return counted.select(
        F.col("event_details").alias("json_payload"),
        "recipe_id",
        F.when(F.col("recipe_id").isNotNull(), F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("recipe_views"),
    )


def invalid_recipe_payloads(events: DataFrame, pattern: str = RECIPE_PATTERN) -> DataFrame:
    """Distinct payload texts mentioning recipe that are not valid JSON, with their rows."""
    counted = recipe_payload_counts(events, pattern)
    return counted.where(~F.col("_valid")).select(F.col("event_details").alias("json_payload"), F.col("_rows").alias("rows"))


def most_viewed_recipe(view_counts: DataFrame) -> DataFrame:
    """The recipe id text with the most views over payload variants; ties to the smallest id."""
    per_recipe = view_counts.where(F.col("recipe_id").isNotNull()).groupBy("recipe_id").agg(
        F.sum("recipe_views").cast("bigint").alias("recipe_views")
    )
    return top_k(per_recipe, [F.col("recipe_views").desc(), F.col("recipe_id").asc()], 1)


def unique_sessions(events: DataFrame) -> DataFrame:
    """Number of distinct non-NULL session ids."""
    return events.agg(F.count_distinct("session_id").alias("total_unique_sessions"))


# ---------------------------------------------------------------------------
# Clean events


def dedupe_activity(events: DataFrame) -> DataFrame:
    """One row per event id; copies are identical, so any copy is the event."""
    return events.dropDuplicates(["event_id"]).select(*EVENT_COLUMNS)


def payload_fields(events: DataFrame) -> DataFrame:
    """De-duplicated events with their payload parsed into typed fields.

    ``valid`` is true for JSON object text; all fields are NULL otherwise.
    """
    return parsed_fields(checked(dedupe_activity(events)))


def checked(events: DataFrame) -> DataFrame:
    """Events with ``_valid``: whether their payload is JSON object text."""
    return events.withColumn("_valid", is_object_text("event_details"))


def parsed_fields(events: DataFrame) -> DataFrame:
    """The typed payload fields of ``checked`` events."""
    v = F.when(F.col("_valid"), parse("event_details"))
    return events.withColumn("_v", v).select(
        "event_id",
        "session_id",
        "event_timestamp",
        F.col("_valid").alias("valid"),
        field_text("_v", "event").alias("event"),
        field_text("_v", "page").alias("page"),
        field_text("_v", "query").alias("query"),
        field_whole_number("_v", "recipe_id").alias("recipe_id"),
    )


def malformed_payloads(events: DataFrame) -> DataFrame:
    """De-duplicated events whose payload is missing or not a JSON object, with the reason."""
    return rejected(checked(dedupe_activity(events)))


def rejected(events: DataFrame) -> DataFrame:
    """The ``checked`` events whose payload can't be used, with the reason."""
    reason = F.when(F.col("event_details").isNull(), "missing").when(~F.col("_valid"), "invalid")
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")


def kinds(events: DataFrame, *only: str) -> DataFrame:
    """De-duplicated events with ``kind`` (lower-cased ``event`` key) and ``recipe_id``.

    ``only`` names the kinds to keep; all by default. Copies of an event are identical, so
    payloads are parsed and dropped first and only the small columns are shuffled.
    """
    if only:
        events = events.where(may_mention("event_details", *only))
    parsed = events.withColumn("_v", parse("event_details")).select(
        "event_id",
        "session_id",
        "event_timestamp",
        event_kind("_v").alias("kind"),
        field_whole_number("_v", "recipe_id").alias("recipe_id"),
    )
    return (parsed.where(F.col("kind").isin(*only)) if only else parsed).distinct()


def event_type_counts(events: DataFrame) -> DataFrame:
    """Events and distinct sessions per event kind (NULL kind included)."""
    return kinds(events).groupBy(F.col("kind").alias("event_kind")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions")
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Per calendar day: events, distinct sessions, recipe views and searches."""
    k = kinds(events)
    return k.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("kind") == "view_recipe").alias("views"),
        F.count_if(F.col("kind") == "search").alias("searches"),
    )


def approx_daily_sessions(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per day, an estimate of distinct sessions (HyperLogLog++, relative error ``rsd``).

    Days hold few sessions, where a 2% bound leaves no room for error, so the default
    sketch is large enough to count small days exactly.
    """
    return events.where(F.col("session_id").isNotNull()).groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).alias("approx_sessions")
    )


def approx_unique_sessions(events: DataFrame, rsd: float = 0.004) -> DataFrame:
    """An estimate of distinct non-NULL sessions in one pass, with no shuffle of ids."""
    return events.agg(F.approx_count_distinct("session_id", rsd).alias("approx_sessions"))


def session_durations(events: DataFrame) -> DataFrame:
    """Per non-NULL session: events, first and last time, whole seconds between them."""
    d = dedupe_activity(events).where(F.col("session_id").isNotNull())
    s = d.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return s.withColumn("duration_seconds", seconds_between("first_event", "last_event"))


def approx_session_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of session duration (values of the data)."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return session_durations(events).agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_seconds"),
        F.col("_q")[2].cast("bigint").alias("p99_seconds"),
    )


def top_sessions_by_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sessions with the most distinct events, ranked (ties by session id)."""
    counts = session_durations(events).select("session_id", "events")
    best = top_k(counts, [F.col("events").desc(), F.col("session_id").asc()], n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("session_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "session_id", "events")


def searches_before_first_view(events: DataFrame) -> DataFrame:
    """Per session with a recipe view: position of the first view and searches before it.

    Events are counted per session and minute. Whole minutes before the first view add up;
    single events are compared only within the minute of the view, so a session that holds
    much of the log spreads over its minutes.
    """
    return _before_first_view(kinds(events))


def _before_first_view(events: DataFrame) -> DataFrame:
    minute = F.coalesce(time_bucket("event_timestamp"), F.lit(-(1 << 62)))
    k = events.where(F.col("session_id").isNotNull()).select(
        "session_id", minute.alias("minute"), F.struct("event_timestamp", "event_id").alias("at"), "kind"
    )
    counts = (F.count(F.lit(1)).alias("earlier"), F.count_if(F.col("kind") == "search").alias("searches"))
    per_minute = k.groupBy("session_id", "minute").agg(
        *counts, F.min(F.when(F.col("kind") == "view_recipe", F.col("at"))).alias("view")
    )
    first = per_minute.where(F.col("view").isNotNull()).groupBy("session_id").agg(
        F.min(F.struct("view", "minute")).alias("first")
    ).select("session_id", "first.view", F.col("first.minute").alias("view_minute"))
    whole = per_minute.drop("view").join(first, "session_id").where(F.col("minute") < F.col("view_minute"))
    within = k.join(first.withColumnRenamed("view_minute", "minute"), ["session_id", "minute"]).where(F.col("at") < F.col("view"))
    none = first.select("session_id", F.lit(0).cast("bigint").alias("earlier"), F.lit(0).cast("bigint").alias("searches"))
    parts = whole.select("session_id", "earlier", "searches").unionByName(within.groupBy("session_id").agg(*counts))
    return parts.unionByName(none).groupBy("session_id").agg(
        (F.sum("earlier") + 1).cast("int").alias("first_view_position"), F.sum("searches").alias("searches_before")
    )


def session_metrics_corrected(events: DataFrame) -> DataFrame:
    """Sessions, mean session duration and mean searches before the first view, per session."""
    # Copies of an event don't change when a session begins and ends.
    spans = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event")
    )
    durations = spans.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(seconds_between("first_event", "last_event").cast("decimal(38,0)")).alias("_ds"),
    )
    searches = _before_first_view(kinds(events, "search", "view_recipe")).agg(
        F.sum(F.col("searches_before").cast("decimal(38,0)")).alias("_ss"), F.count(F.lit(1)).alias("_sn")
    )
    return durations.crossJoin(searches).select(
        "sessions", mean_1dp("_ds", "sessions").alias("avg_session_duration"), mean_1dp("_ss", "_sn").alias("avg_searches_to_recipe_view")
    )


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions that search, view, save, and save after their first view."""
    k = kinds(events).where(F.col("session_id").isNotNull())
    at = F.struct("event_timestamp", "event_id")
    per_session = k.groupBy("session_id").agg(
        F.max(F.col("kind") == "search").alias("s"),
        F.min(F.when(F.col("kind") == "view_recipe", at)).alias("fv"),
        F.max(F.when(F.col("kind") == "save_recipe", at)).alias("ls"),
    )
    return per_session.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("s")).alias("with_search"),
        F.count_if(F.col("fv").isNotNull()).alias("with_view"),
        F.count_if(F.col("ls").isNotNull()).alias("with_save"),
        F.count_if(F.col("ls") > F.col("fv")).alias("view_then_save"),
    )


def recipe_view_totals(events: DataFrame, recipes: DataFrame) -> DataFrame:
    """Views per recipe id over payload variants, viewing sessions, and whether it exists."""
    views = kinds(events, "view_recipe").where(F.col("recipe_id").isNotNull())
    totals = views.groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("session_id").alias("sessions")
    )
    known = recipes.select("recipe_id").distinct().withColumn("known", F.lit(True))
    return totals.join(known, "recipe_id", "left").select(
        "recipe_id", "views", "sessions", F.coalesce("known", F.lit(False)).alias("known")
    )


def approx_top_recipes(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed recipes with their view counts, ranked.

    Counts are exact (one aggregation of de-duplicated views, combined before the
    shuffle), so they are within any tolerance an estimate would need.
    """
    views = kinds(events, "view_recipe").where(F.col("recipe_id").isNotNull())
    counts = views.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("approx_views"))
    best = top_k(counts, [F.col("approx_views").desc(), F.col("recipe_id").asc()], n)
    rank = F.row_number().over(Window.orderBy(F.col("approx_views").desc(), F.col("recipe_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "recipe_id", "approx_views")


def recipe_save_rate(events: DataFrame) -> DataFrame:
    """Per recipe id: views, saves and saves per view."""
    k = kinds(events, "view_recipe", "save_recipe").where(F.col("recipe_id").isNotNull())
    c = k.groupBy("recipe_id").agg(
        F.count_if(F.col("kind") == "view_recipe").alias("views"),
        F.count_if(F.col("kind") == "save_recipe").alias("saves"),
    )
    return c.withColumn("save_rate", F.when(F.col("views") > 0, F.col("saves") / F.col("views")))


def searches(events: DataFrame) -> DataFrame:
    """De-duplicated searches: ``event_id``, ``session_id`` and the normalised ``phrase``.

    Searches whose query is not a text, or has nothing but white space, are left out.
    """
    k = events.withColumn("_v", parse("event_details")).where(event_kind("_v") == "search")
    q = k.select("event_id", "session_id", search_phrase("_v").alias("phrase")).dropDuplicates(["event_id"])
    return q.where(F.col("phrase") != "")


def search_phrase(variant: str) -> Column:
    """The payload's query with case and spacing normalised; NULL if it is not a text."""
    is_text = F.schema_of_variant(F.try_variant_get(variant, "$.query", "variant")) == F.lit("STRING")
    return F.when(is_text, normalise_phrase(field_text(variant, "query")))


def popular_searches(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent normalised search phrases with searches and sessions."""
    q = searches(events)
    counts = q.groupBy("phrase").agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions"))
    best = top_k(counts, [F.col("searches").desc(), F.col("phrase").asc()], n)
    rank = F.row_number().over(Window.orderBy(F.col("searches").desc(), F.col("phrase").asc()))
    return best.select(rank.cast("int").alias("rank"), "phrase", "searches", "sessions")


def next_viewed_recipes(events: DataFrame, n: int = 5, bucket_unit: str = "minute") -> DataFrame:
    """Per recipe, the ``n`` recipes most often viewed next in the same session."""
    views = kinds(events).where(
        (F.col("kind") == "view_recipe") & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull()
    ).select("session_id", "event_timestamp", "event_id", "recipe_id")
    chained = next_in_order(
        views, "session_id", ["event_timestamp", "event_id"], "recipe_id", time_bucket("event_timestamp", bucket_unit), "to_recipe_id"
    )
    moves = chained.where(F.col("to_recipe_id").isNotNull() & (F.col("to_recipe_id") != F.col("recipe_id")))
    counts = moves.groupBy(F.col("recipe_id").alias("from_recipe_id"), "to_recipe_id").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    ranked = top_n_per_group(
        counts, "from_recipe_id", [F.col("transitions").desc(), F.col("to_recipe_id").asc()], n, "rank"
    )
    return ranked.select("from_recipe_id", F.col("rank").cast("int"), "to_recipe_id", "transitions")


def recipe_view_paths(events: DataFrame, n: int = 20, bucket_unit: str = "minute") -> DataFrame:
    """The ``n`` most common runs of three consecutive recipe views within a session.

    Views as in ``next_viewed_recipes`` (de-duplicated, with a recipe id, NULL session
    ignored), ordered by time then event id. Every view with two following views gives
    one path (repeats of a recipe allowed); paths are counted with the sessions they
    occur in, ranked by count, then by the three recipe ids.
    """
    views = kinds(events).where(
        (F.col("kind") == "view_recipe") & F.col("recipe_id").isNotNull() & F.col("session_id").isNotNull()
    ).select("session_id", "event_timestamp", "event_id", "recipe_id")
    order = ["event_timestamp", "event_id"]
    bucket = time_bucket("event_timestamp", bucket_unit)
    one = next_in_order(views, "session_id", order, "recipe_id", bucket, "recipe_2")
    two = next_in_order(one, "session_id", order, "recipe_2", bucket, "recipe_3")
    paths = two.where(F.col("recipe_3").isNotNull()).groupBy(F.col("recipe_id").alias("recipe_1"), "recipe_2", "recipe_3").agg(
        F.count(F.lit(1)).alias("paths"), F.count_distinct("session_id").alias("sessions")
    )
    order_by = [F.col("paths").desc(), F.col("recipe_1").asc(), F.col("recipe_2").asc(), F.col("recipe_3").asc()]
    best = top_k(paths, order_by, n)
    return best.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("rank"), "recipe_1", "recipe_2", "recipe_3", "paths", "sessions")


def inactivity_sessions(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, bucket_unit: str = "minute", copies: bool = True
) -> DataFrame:
    """Visits: runs of a session's events with no silence longer than the gap.

    ``copies=False`` says that every event comes once, so that copies need not be looked for.
    """
    # Events between two multiples of the gap always belong together, so they are one piece.
    # Copies of an event are identical: they meet in its piece, and one shuffle serves both steps.
    at = F.col("event_timestamp")
    piece = F.floor(epoch_seconds(at) / gap_seconds) if gap_seconds else at
    keys = ["session_id", "piece", "untimed"]
    dealt = (
        events.where(F.col("session_id").isNotNull())
        .select("session_id", "event_id", at, piece.alias("piece"), F.when(at.isNull(), F.col("event_id")).alias("untimed"))
        .repartition(*keys)
    )
    once = dealt.dropDuplicates([*keys, "event_id"]) if copies else dealt
    pieces = (
        once.groupBy(*keys)
        .agg(F.min(at).alias("visit_start"), F.max(at).alias("visit_end"), F.count(F.lit(1)).alias("events"))
        .drop("piece", "untimed")
    )
    if gap_seconds >= BUCKET_SECONDS[bucket_unit]:
        # A session has no more pieces than buckets, so buckets would not make its windows smaller.
        split = split_on_gaps(pieces, "session_id", "visit_start", gap_seconds, None, end="visit_end")
    else:
        bucket = time_bucket("visit_start", bucket_unit)
        split = split_on_gaps(stored(pieces), "session_id", "visit_start", gap_seconds, bucket, end="visit_end")
    return split.groupBy("session_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events")
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame


def _events(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "website_activity")


def run_event_positions(spark, base):
    return event_positions(_events(spark, base)).select("event_id", "session_id", "event_timestamp", "event_position")


def run_first_view_positions(spark, base):
    return first_view_positions(_events(spark, base))


def run_running_session_span(spark, base):
    return running_session_span(_events(spark, base))


def run_session_metrics(spark, base):
    return session_metrics(_events(spark, base))


def run_recipe_view_counts(spark, base):
    return recipe_view_counts(_events(spark, base))


def publish_recipe_view_counts(spark, base, table_root):
    """Write the counts and, as a quarantine, the payload texts that are not valid JSON."""
    events = _events(spark, base)
    publish_and_read(invalid_recipe_payloads(events), table_root, "quarantine_recipe_payloads")
    return publish_and_read(recipe_view_counts(events), table_root, "recipe_view_counts")


def run_most_viewed_recipe(spark, base):
    return most_viewed_recipe(run_recipe_view_counts(spark, base))


def run_unique_sessions(spark, base):
    return unique_sessions(_events(spark, base))


def run_dedupe_activity(spark, base):
    return dedupe_activity(_events(spark, base))


def publish_dedupe_activity(spark, base, table_root):
    return publish_and_read(run_dedupe_activity(spark, base), table_root, "activity_clean")


def run_payload_fields(spark, base):
    return payload_fields(_events(spark, base))


def publish_payload_fields(spark, base, table_root):
    return publish_and_read(run_payload_fields(spark, base), table_root, "activity_fields")


def run_malformed_payloads(spark, base):
    return malformed_payloads(_events(spark, base))


def publish_malformed_payloads(spark, base, table_root):
    return publish_and_read(run_malformed_payloads(spark, base), table_root, "quarantine_activity")


def run_event_type_counts(spark, base):
    return event_type_counts(_events(spark, base))


def run_daily_activity(spark, base):
    return daily_activity(_events(spark, base))


def run_approx_daily_sessions(spark, base):
    return approx_daily_sessions(_events(spark, base))


def run_approx_unique_sessions(spark, base):
    return approx_unique_sessions(_events(spark, base))


def run_session_durations(spark, base):
    return session_durations(_events(spark, base))


def run_approx_session_duration_quantiles(spark, base):
    return approx_session_duration_quantiles(_events(spark, base))


def run_top_sessions_by_events(spark, base):
    return top_sessions_by_events(_events(spark, base))


def run_searches_before_first_view(spark, base):
    return searches_before_first_view(_events(spark, base))


def run_session_metrics_corrected(spark, base):
    return session_metrics_corrected(_events(spark, base))


def run_session_funnel(spark, base):
    return session_funnel(_events(spark, base))


def run_recipe_view_totals(spark, base):
    return recipe_view_totals(_events(spark, base), load(spark, base, "recipe"))


def run_approx_top_recipes(spark, base):
    return approx_top_recipes(_events(spark, base))


def run_recipe_save_rate(spark, base):
    return recipe_save_rate(_events(spark, base))


def run_popular_searches(spark, base):
    return popular_searches(_events(spark, base))


def run_next_viewed_recipes(spark, base):
    return next_viewed_recipes(_events(spark, base))


def run_recipe_view_paths(spark, base):
    return recipe_view_paths(_events(spark, base))


def run_inactivity_sessions(spark, base):
    return inactivity_sessions(_events(spark, base))


# Writing jobs: publish under the session's shared table root and return the stored rows.


def save_dedupe_activity(spark, base):
    return publish_dedupe_activity(spark, base, default_table_root(spark))


def save_payload_fields(spark, base):
    return publish_payload_fields(spark, base, default_table_root(spark))


def save_malformed_payloads(spark, base):
    return publish_malformed_payloads(spark, base, default_table_root(spark))


def save_recipe_view_counts(spark, base):
    return publish_recipe_view_counts(spark, base, default_table_root(spark))
