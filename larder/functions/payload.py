"""Fields of the JSON event payloads, read with Spark's variant functions.

``try_parse_json`` turns text into a ``VARIANT`` (NULL when the text is not JSON);
``variant_get`` reads a top-level key, case-sensitively, and casts it. A JSON string
read as text gives its content and a JSON number its digits, so ``"7"`` and ``7`` agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """The JSON value that the text holds, NULL when it is not exactly one value.

    The parser stops after the first value, whatever follows. So the text is read as the first
    element of a list, with its own hash behind it. A text does not hold its own hash (one in
    2**64 would): if the list's second element is the hash, the text neither closed the list
    nor added to it. An object that repeats a key is not valid.
    """
    own_hash = F.xxhash64(_col(text))
    listed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(","), own_hash.cast("string"), F.lit("]")))
    alone = F.try_variant_get(listed, "$[1]", "bigint") == own_hash
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def may_mention(text, *names: str) -> Column:
    """False only for payloads that hold none of the ASCII ``names``, in any case; spares parsing them.

    Escapes and other letters can stand for the letters of a name, so texts with them may.
    """
    return _col(text).rlike("(?i)" + "|".join([*names, r"\\", r"[^\x00-\x7F]"]))


def is_object_text(text) -> Column:
    """True when the text is one JSON object (not NULL, empty, truncated or a bare value)."""
    t = _col(text)
    return F.coalesce(parse(t).isNotNull() & t.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


# A string, a bracket, a colon or comma, or a run of anything else (a number or name).
JSON_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{}:,]|[^\s"\[\]{}:,]++'


def written_value(text, key: str) -> Column:
    """The token that stands after top-level ``key`` in the text of a JSON object."""

    def step(state: Column, token: Column) -> Column:
        change = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        is_key = (state["depth"] == 1) & (token == f'"{key}"')
        return F.struct(
            (state["depth"] + change).alias("depth"),
            F.when(is_key, 1).when((state["place"] == 1) & (token == ":"), 2).otherwise(0).alias("place"),
            F.coalesce(state["value"], F.when(state["place"] == 2, token)).alias("value"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("place"), F.lit(None).cast("string").alias("value"))
    tokens = F.regexp_extract_all(_col(text), F.lit(JSON_TOKEN), F.lit(0))
    return F.aggregate(tokens, start, step, lambda state: state["value"])


def literal_text(text, key: str) -> Column:
    """Top-level ``key`` of the payload as it is written: a number keeps its digits.

    The parser normalises numbers (``7.50`` gives 7.5), so they are read from the text.
    """
    value = F.try_variant_get(parse(text), f"$.{key}", "variant")
    as_text = F.try_variant_get(value, "$", "string")
    is_number = as_text.isNotNull() & F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, F.coalesce(written_value(text, key), as_text)).otherwise(as_text)


def field_text(variant, key: str) -> Column:
    """Top-level ``key`` as text; NULL when missing or JSON null (objects give their JSON)."""
    return F.try_variant_get(_col(variant), f"$.{key}", "string")


def field_whole_number(variant, key: str) -> Column:
    """Top-level ``key`` as ``bigint`` when it is a string or number holding a whole number."""
    return F.trim(field_text(variant, key)).try_cast("bigint")


def event_kind(variant) -> Column:
    """Lower-cased top-level ``event`` key."""
    return F.lower(field_text(variant, "event"))
