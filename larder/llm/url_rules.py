"""Allow or block pages by address.

A curated list decides the pages it names. For the rest, association rules are mined: each
page that the list decides is one transaction, made of the tokens of its address and its
verdict. FP-growth finds the token combinations that are frequent and almost always blocked.
An inverted index from token to rules then finds the rules whose tokens an address holds.

Everything runs as DataFrame expressions. Matching needs no shuffle: the index is a constant
whose size the support threshold bounds, whatever the number of pages.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import read_table

ALLOW = "allow"
BLOCK = "block"
# A mined combination must cover this share of the decided pages and be blocked this often.
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.95
INDEX_TYPE = "map<string, array<struct<rule: int, size: int>>>"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


LISTED = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns(
        {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))}
    )


def listed_rule(rules: tuple[UrlRule, ...], value: str) -> Column:
    """``value`` (``name`` or ``verdict``) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        found = F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, value)).otherwise(found)
    return found


def words_of(part: str) -> Column:
    """Letter and digit runs of a column, marked with its name."""
    words = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.concat(F.lit(part + ":"), word))


def address_tokens() -> Column:
    return F.array_distinct(F.concat(words_of("host"), words_of("path")))


@dataclass(frozen=True)
class MinedRules:
    """Combinations of items that mark blocked pages.

    ``items`` names the item of each token that matters. Tokens which always come together
    share an item, since any of them says as much as all.
    """

    items: dict[str, str]
    combinations: list[list[str]]


def items_of(tokens: Column, items: dict[str, str]) -> Column:
    """The distinct items of ``tokens``; tokens without one are passed over."""
    lookup = F.from_json(F.lit(json.dumps(items)), "map<string, string>")
    return F.array_distinct(F.filter(F.transform(tokens, lambda token: lookup[token]), lambda item: item.isNotNull()))


def mine_block_rules(
    decided: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> MinedRules:
    """Token combinations that mark blocked pages, from ``tokens`` and ``verdict`` columns.

    A combination that holds a smaller one is left out. So a token that suffices alone needs no
    mining, nor does one that all pages have or that too few blocked pages have. Tokens of
    exactly the same pages are mined as one item; otherwise every subset of a shared path would
    be a combination. The support threshold bounds the tokens left, whatever the number of pages.
    """
    blocked = F.col("verdict") == BLOCK
    # Sums of two hashes over a token's pages tell which tokens have the same pages.
    marks = [F.xxhash64("tokens", "verdict", F.lit(seed)).cast("decimal(20,0)").alias(f"mark{seed}") for seed in (1, 2)]
    n_pages = decided.count()
    frequent = (
        decided.select(F.explode("tokens").alias("token"), blocked.cast("int").alias("blocked"), *marks)
        .groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("blocked").alias("blocked"),
            F.struct(F.sum("mark1"), F.sum("mark2")).alias("same_pages"),
        )
        .where(F.col("blocked") >= min_support * n_pages)
        .groupBy("same_pages", "pages", "blocked")
        .agg(F.array_sort(F.collect_list("token")).alias("tokens"))
        .collect()
    )
    items = {token: row.tokens[0] for row in frequent for token in row.tokens}
    alone = {row.tokens[0] for row in frequent if row.blocked >= min_confidence * row.pages}
    everywhere = {row.tokens[0] for row in frequent if row.pages == n_pages}
    open_items = {token: item for token, item in items.items() if item not in alone | everywhere}
    shortest = [{item} for item in sorted(alone)]
    if len(set(open_items.values())) > 1:
        label = F.concat(F.lit("verdict:"), "verdict")
        transactions = decided.select(F.array_append(items_of(F.col("tokens"), open_items), label).alias("items"))
        model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(transactions)
        rules = model.associationRules.where(F.col("consequent")[0] == f"verdict:{BLOCK}").select("antecedent")
        for found in sorted((sorted(row.antecedent) for row in rules.collect()), key=lambda t: (len(t), t)):
            if not any(held <= set(found) for held in shortest):
                shortest.append(set(found))
    return MinedRules(items, [sorted(combination) for combination in shortest])


def matches_any(tokens: Column, combinations: list[list[str]]) -> Column:
    """Whether ``tokens`` hold all tokens of some combination, by an inverted index."""
    if not combinations:
        return F.lit(False)
    index: dict[str, list[dict[str, int]]] = {}
    for number, combination in enumerate(combinations):
        for token in combination:
            index.setdefault(token, []).append({"rule": number, "size": len(combination)})
    lookup = F.from_json(F.lit(json.dumps(index)), INDEX_TYPE)
    hits = F.flatten(F.filter(F.transform(tokens, lambda token: lookup[token]), lambda found: found.isNotNull()))
    return F.exists(hits, lambda hit: F.size(F.filter(hits, lambda other: other["rule"] == hit["rule"])) == hit["size"])


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = LISTED, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    Every row stays. Pages without a rule are blocked when a mined combination matches and
    allowed otherwise; so are NULL addresses and those without a ``://``, whose host and path
    are empty. Columns that already have one of the four names are replaced.
    """
    judged = with_host_and_path(pages, url).withColumns(
        {"rule": listed_rule(rules, "name"), "verdict": listed_rule(rules, "verdict")}
    )
    decided = judged.where(F.col("verdict").isNotNull()).select(address_tokens().alias("tokens"), "verdict")
    mined = mine_block_rules(decided)
    found = matches_any(items_of(address_tokens(), mined.items), mined.combinations)
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(found, BLOCK).otherwise(ALLOW)))


def run_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, listed rule and verdict of every page."""
    return judge_pages(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
