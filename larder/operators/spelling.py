"""Names within a few edits of a text, found by equality joins instead of all pairs.

A name is cut into one piece more than the edits allowed. Edits can spoil all pieces but one,
so a text within that distance holds one piece unchanged, shifted by no more places than there
are edits. Names are indexed by their pieces, and each text looks up its own substrings of the
right length near the right place. The number of keys depends on the edits allowed, not on the
length of the text. The exact distance then decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _piece(at: str, length: str, pieces: int) -> tuple[str, str]:
    """SQL for where piece ``at`` of a name of ``length`` characters starts (from 0) and ends."""
    return f"({at} * {length} div {pieces})", f"(({at} + 1) * {length} div {pieces})"


def within_edits(texts: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """Pairs of a text and a name of the same group at most ``edits`` apart, with the distance.

    ``texts`` has distinct rows of ``group`` and ``text``, ``names`` of ``group`` and ``name``.
    Result: ``group``, ``text``, ``name``, ``edits``, each pair once. An edit inserts, deletes
    or replaces one code point. NULLs match nothing.
    """
    pieces = edits + 1
    start, end = _piece("piece", "length(name)", pieces)
    indexed = names.select("group", "name", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")).select(
        "group",
        "name",
        F.length("name").alias("length"),
        "piece",
        F.expr(f"substring(name, cast({start} + 1 as int), cast({end} - {start} as int))").alias("part"),
    )
    start, end = _piece("piece", "length", pieces)
    places = (
        texts.select("group", "text", F.explode(F.expr(f"sequence(greatest(length(text) - {edits}, 0), length(text) + {edits})")).alias("length"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(edits))))
        .withColumn("shift", F.explode(F.sequence(F.lit(-edits), F.lit(edits))))
        .withColumns({"start": F.expr(f"cast({start} as int) + shift"), "size": F.expr(f"cast({end} - {start} as int)")})
        .where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("text")))
    )
    asked = places.select(
        "group", "text", "length", "piece", F.expr("substring(text, start + 1, size)").alias("part")
    ).distinct()
    near = asked.join(indexed, ["group", "length", "piece", "part"]).select("group", "text", "name").distinct()
    return near.withColumn("edits", F.levenshtein("text", "name", edits)).where(F.col("edits") >= 0)
