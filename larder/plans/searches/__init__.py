"""What visitors search for, whether the catalogue answers it, and where it leads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.payload import event_kind, field_whole_number, parse
from larder.operators.ranking import top_n_per_group
from larder.operators.sequence import next_in_order, time_bucket
from larder.plans import plain_sql
from larder.plans.clickstream import search_phrase, searches
from larder.session import stored
from larder.sources import load

# A word: letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Longest word sets whose subsets are looked up: of a search, and of a recipe's words that are searched for.
MOST_ASKED = 14
MOST_HELD = 10


def sql(name: str) -> str:
    return plain_sql(__name__, name)


def all_words(text: Column) -> Column:
    """The lower-cased words of a text, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def distinct_words(text: Column) -> Column:
    """The distinct lower-cased words of a text, in order."""
    return F.array_sort(F.array_distinct(all_words(text)))


def recipe_words(recipes: DataFrame) -> DataFrame:
    """Each distinct set of words that a recipe's name and tags make up."""
    text = F.concat_ws(" ", "recipe_name", F.filter("tag_list", lambda tag: tag.isNotNull()))
    return recipes.select(distinct_words(text).alias("held")).distinct()


def answered(asked: DataFrame, held: DataFrame) -> DataFrame:
    """The word sets (``words``) for which some set in ``held`` has every word.

    Each asked set enters an index of the held sets by its two rarest words, so it meets only
    sets that have both. One word needs no comparison at all, and with two the pair decides.
    """
    asked = asked.select("words").distinct().withColumn("query", F.xxhash64("words"))
    each = held.select(F.explode("held").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarest = (
        asked.select("query", F.explode("words").alias("word"))
        .join(each, "word", "left")
        .groupBy("query")
        .agg(F.min(F.coalesce("holders", F.lit(0))).alias("least"), F.array_sort(F.collect_list(F.struct("holders", "word"))).alias("by_rarity"))
        .where(F.col("least") > 0)
        .select("query", F.array_sort(F.transform(F.slice("by_rarity", 1, 2), lambda x: x["word"])).alias("pair"))
        .join(asked, "query")
    )
    single = rarest.where(F.size("words") == 1).select("words")
    several = rarest.where(F.size("words") > 1)
    entries = several.select(F.get("pair", F.lit(0)).alias("first"), F.get("pair", F.lit(1)).alias("second")).distinct()
    # Only words that open an entry are spread out, each with the words that follow it.
    opening = held.select("held", F.posexplode("held").alias("at", "first")).join(entries.select("first").distinct(), "first")
    pairs = opening.select("held", "first", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("second"))
    met = pairs.join(entries, ["first", "second"])
    two = several.where(F.size("words") == 2)
    by_pair = two.join(
        met.select(F.array("first", "second").alias("pair")).distinct(), "pair", "left_semi"
    ).select("words")
    more = several.where(F.size("words") > 2).join(met.select(F.array("first", "second").alias("pair"), "held"), "pair")
    whole = more.where(F.size(F.array_except("words", "held")) == 0).select("words").distinct()
    return single.unionByName(by_pair).unionByName(whole)


def unmet_searches(events: DataFrame, recipes: DataFrame) -> DataFrame:
    """Search phrases of which no recipe has every word in its name and tags, with their demand.

    Words match whole, whatever their order; phrases without a word are left out.
    """
    phrases = searches(events).groupBy("phrase").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("session_id").alias("sessions")
    )
    # Stored, so that the log is read once however often the phrases are.
    demand = stored(phrases.withColumn("words", distinct_words(F.col("phrase"))).where(F.size("words") > 0))
    return demand.join(answered(demand, recipe_words(recipes)), "words", "left_anti").select("phrase", "searches", "sessions")


def word_matches(recipes: DataFrame) -> DataFrame:
    """How well each recipe matches each word of its name, tags and description (BM25).

    Rare words, words used often and short texts match better.
    """
    text = F.concat_ws(" ", "recipe_name", F.filter("tag_list", lambda tag: tag.isNotNull()), "description")
    texts = recipes.select("recipe_id", all_words(text).alias("words")).withColumn("length", F.size("words"))
    n_recipes, mean_length = texts.agg(F.count(F.lit(1)), F.avg("length")).first()
    used = texts.select("recipe_id", "length", F.explode("words").alias("word")).groupBy("recipe_id", "length", "word").agg(
        F.count(F.lit(1)).alias("times")
    )
    holders = used.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (n_recipes - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    # No text has a word if the mean is 0.
    dampened = F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length or 1.0)
    return used.join(holders, "word").select("recipe_id", "word", (rarity * 2.2 * F.col("times") / dampened).alias("match"))


def _added_up(sets: DataFrame, held: DataFrame) -> DataFrame:
    """The score of every recipe for every word set (``query``) it shares a word with."""
    # The word sets are small, what they meet is not: a fixed number keeps them spread out.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sets.repartition(tasks, "query")
        .select("query", F.explode("words").alias("word"))
        .join(held.select("recipe_id", F.inline("held")), "word")
        .groupBy("query", "recipe_id")
        .agg(F.round(F.sum("match"), 4).alias("score"))
    )


def _looked_up(sets: DataFrame, held: DataFrame, n: int) -> DataFrame:
    """Scores that hold each word set's ``n`` best recipes, from the best of every subset of words.

    A recipe that shares exactly the words S with a set is among the best recipes for S, or
    enough better ones have S too. Other recipes can come with a lower score than they have.
    """
    part = "filter(held, (x, at) -> getbit(mask, at) = 1)"
    scored = held.select(
        "recipe_id", F.explode(F.expr(f"transform(sequence(1, shiftleft(1, size(held)) - 1), mask -> {part})")).alias("part")
    ).select(
        "recipe_id",
        F.xxhash64("part.word").alias("subset"),
        F.round(F.aggregate("part.match", F.lit(0.0), lambda total, match: total + match), 4).alias("score"),
    )
    best = top_n_per_group(scored, "subset", [F.desc("score"), F.col("recipe_id")], n, "_at").groupBy("subset").agg(
        F.collect_list(F.struct("recipe_id", "score")).alias("best")
    )
    # No recipe has more of the words than this, so larger subsets need no look.
    most = held.agg(F.max(F.size("held"))).first()[0] or 0
    masks = f"filter(sequence(1, shiftleft(1, size(words)) - 1), mask -> bit_count(mask) <= {most})"
    subsets = F.expr(f"transform({masks}, mask -> xxhash64(filter(words, (word, at) -> getbit(mask, at) = 1)))")
    met = sets.select("query", F.explode(subsets).alias("subset")).join(best, "subset").select("query", "best")
    # The short lists travel whole, and are only spread out where all those of a word set are together.
    spread = met.repartition("query").select("query", F.inline("best"))
    return spread.groupBy("query", "recipe_id").agg(F.max("score").alias("score"))


def best_matches(asked: DataFrame, matches: DataFrame, n: int) -> DataFrame:
    """The ``n`` recipes that match each distinct word set in ``asked`` (``words``) best.

    The best recipes are listed for every set of words that a recipe has and looked up for
    every subset of an asked set, so the work grows with recipes and word sets, not with their
    product. Only the long ones on either side are added up word by word.
    """
    sets = stored(asked.select("words").distinct().withColumn("query", F.xxhash64("words")))
    words = sets.select(F.explode("words").alias("word")).distinct()
    per_word = matches.join(words, "word").groupBy("recipe_id", "word").agg(F.sum("match").alias("match"))
    held = stored(per_word.groupBy("recipe_id").agg(F.array_sort(F.collect_list(F.struct("word", "match"))).alias("held")))
    few_asked, few_held = F.size("words") <= MOST_ASKED, F.size("held") <= MOST_HELD
    totals = (
        _looked_up(sets.where(few_asked), held.where(few_held), n)
        .unionByName(_added_up(sets.where(few_asked), held.where(~few_held)))
        .unionByName(_added_up(sets.where(~few_asked), held))
    )
    best = top_n_per_group(totals, "query", [F.desc("score"), F.col("recipe_id")], n)
    return best.join(sets, "query").select("words", "rank", "recipe_id", "score")


def search_results(events: DataFrame, recipes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best matching recipes for every phrase that visitors search for.

    Phrases of the same words share their results. Phrases that no recipe matches have no row.
    """
    phrases = stored(searches(events).select("phrase").distinct().withColumn("words", distinct_words(F.col("phrase"))))
    asked = phrases.where(F.size("words") > 0).select("words").distinct()
    found = best_matches(asked, stored(word_matches(recipes)), n)
    return phrases.join(found, "words").select("phrase", "rank", "recipe_id", "score")


def search_outcomes(events: DataFrame, bucket_unit: str = "minute") -> DataFrame:
    """Per phrase: searches, how many lead to a recipe view, and the recipe they lead to most.

    A search leads to the first view after it in its session, unless another search comes
    first. So the next search or view of the session decides; other events don't matter. Busy
    sessions are ordered minute by minute.
    """
    steps = (
        events.where(F.col("session_id").isNotNull())
        .withColumn("_v", parse("event_details"))
        .withColumn("_kind", event_kind("_v"))
        .where(F.col("_kind").isin("search", "view_recipe"))
        .select(
            "event_id",
            "session_id",
            "event_timestamp",
            (F.col("_kind") == "search").alias("is_search"),
            F.when(F.col("_kind") == "search", search_phrase("_v")).alias("phrase"),
            # Text, so that a search is a step of its own and not a missing one.
            F.when(F.col("_kind") == "search", "search").otherwise(field_whole_number("_v", "recipe_id").cast("string")).alias("step"),
        )
        .where(F.col("step").isNotNull())
        .dropDuplicates(["event_id"])
    )
    bucket = time_bucket("event_timestamp", bucket_unit)
    followed = next_in_order(stored(steps), "session_id", ["event_timestamp", "event_id"], "step", bucket, "next_step")
    led = followed.where("is_search and phrase <> ''").select(
        "phrase", F.when(F.col("next_step") != "search", F.col("next_step").cast("bigint")).alias("recipe_id")
    )
    per_recipe = led.groupBy("phrase", "recipe_id").agg(F.count(F.lit(1)).alias("times"))
    viewed = F.col("recipe_id").isNotNull()
    return per_recipe.groupBy("phrase").agg(
        F.sum("times").cast("bigint").alias("searches"),
        F.coalesce(F.sum(F.when(viewed, F.col("times"))), F.lit(0)).cast("bigint").alias("led_to_view"),
        F.min(F.when(viewed, F.struct(-F.col("times"), "recipe_id")))["recipe_id"].alias("top_recipe_id"),
    )


# ---------------------------------------------------------------------------
# Jobs over stored tables: (spark, folder of Parquet tables) -> DataFrame


def run_unmet_searches(spark: SparkSession, base: str) -> DataFrame:
    return unmet_searches(load(spark, base, "website_activity"), load(spark, base, "recipe"))


def run_search_results(spark: SparkSession, base: str) -> DataFrame:
    return search_results(load(spark, base, "website_activity"), load(spark, base, "recipe"))


def run_search_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return search_outcomes(load(spark, base, "website_activity"))
