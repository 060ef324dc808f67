"""Find and mask credentials in texts, with DataFrame expressions alone.

Three patterns name known forms: assignments such as ``token = ...``, cloud access keys and
long runs of hexadecimal digits. Secrets of unknown form stand out by their randomness. Each
long candidate string is scanned with a sliding window whose Shannon entropy is kept up to
date from the counts of its characters: one character enters, one leaves, and only their two
terms change. The threshold depends on the candidate's character class. Long words and slugs
have as much entropy as short keys, so a window must also hold many neighbours that words and
numbers seldom have. Strings that are random but harmless, such as UUIDs, are on an allow list.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import read_table

KEY_NAME = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""({KEY_NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8
# Long enough matches of AKIA[A-Z0-9]+ (16 characters) and [0-9a-f]+ (32 characters).
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Random but harmless parts of a candidate: UUIDs and the sample keys of cloud manuals.
ALLOWED = (
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYz?EXAMPLEKEY",
    r"je7MtGbClwBF/2Zp9Utk/h3yCo8nvbEXAMPLEKEY",
)

# Letters that follow each letter in words: 98% of the letter pairs of a vocabulary of
# European languages, and the order of the alphabet.
FOLLOWERS = (
    "a:bcdfghiklmnprstuvwyz b:aceilorsu c:acdehiklorstuy d:adegilorsuvy "
    "e:abcdefghiklmnopqrstuvwxy f:aefgilortu g:aeghilnorsu h:aeinortuy i:abcdefgjklmnoprstvxz "
    "j:aekou k:aeilnos l:adefiklmostuvy m:abeimnopsuy n:acdefgiklnostuvy "
    "o:abcdefgiklmnoprstuvwy p:aehilopqrstu q:ru r:abcdefgiklmnoprstuvy s:acehiklmopstuwy "
    "t:acehilorstuwy u:abcdefgilmnprstv v:aeiow w:aehinosx x:eipty y:aeilmnopsz z:aei"
)


def odd_neighbours() -> str:
    """A pattern for each character whose next one seldom follows it in words and numbers."""
    rare = []
    for entry in FOLLOWERS.split():
        letter, usual = entry.split(":")
        rare.append(f"{letter}(?=[{''.join(sorted(set(string.ascii_lowercase) - set(usual)))}])")
    return rf"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|(?i:{'|'.join(rare)})"


@dataclass(frozen=True)
class CharacterClass:
    """Parts of candidates that fit ``pattern``, and when a window of them is suspect.

    ``alphabet`` holds every character such a part can have. ``bits`` of entropy a character
    and ``odd`` pairs of neighbours are what about 99 of 100 random windows reach.
    """

    pattern: str
    alphabet: str
    bits: float
    odd: int


# Every candidate fits the second or the third class as a whole; hexadecimal parts are also
# judged alone, since their few letters give less entropy. Mixed case counts as one case does,
# because a key in one case may be joined to a path in another.
SYMBOLS = "+/_=-"
CLASSES = (
    CharacterClass(r"(?<![0-9A-Za-z])([0-9a-f]{20,}|[0-9A-F]{20,})(?![0-9A-Za-z])", string.hexdigits, 2.9, 4),
    CharacterClass(r"^([^A-Z]+|[^a-z]+)$", string.digits + string.ascii_letters + SYMBOLS, 3.4, 7),
    CharacterClass(r"^(?=.*[a-z])(?=.*[A-Z]).+$", string.digits + string.ascii_letters + SYMBOLS, 3.4, 8),
)
KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<start: int, kind: int, end: int>>"
MASK = "[secret]"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def spans_of(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of spans, in code points.

    The pieces between the matches and the matches themselves alternate, so their running
    lengths are the positions. Matches whose ``group`` has under ``least`` characters are
    dropped afterwards.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern), F.lit(1), F.size(matches)).alias("before"),
        matches.alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        spans = F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    found = F.aggregate(parts, nothing, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def highest_entropy(candidate: Column, alphabet: str, window: int = WINDOW) -> Column:
    """The most bits a character that any window of ``candidate`` has.

    With counts c over a window of W characters the entropy is log2(W) - sum(c log2 c) / W.
    When the window moves on, only the terms of the entering and the leaving character change.
    """
    term = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)))
    entering = F.transform(F.split(candidate, ""), lambda letter: F.position(letter, F.lit(alphabet)))
    n = F.length(candidate)
    moves = F.arrays_zip(
        entering.alias("enters"),
        F.concat(F.array_repeat(F.lit(0), window), F.slice(entering, F.lit(1), n - window)).alias("leaves"),
        F.transform(F.sequence(F.lit(1), n), lambda filled: filled >= window).alias("full"),
    )

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        count_in = state["counts"][enters - 1]
        count_out = state["counts"][leaves - 1]
        change = term[count_in + 1] - term[count_in]
        change += F.when(leaves > 0, term[count_out - 1] - term[count_out]).otherwise(0.0)
        total = F.when(enters == leaves, state["total"]).otherwise(state["total"] + change)
        counts = F.transform(
            state["counts"],
            lambda count, at: count + (at + 1 == enters).cast("int") - (at + 1 == leaves).cast("int"),
        )
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            F.when(move["full"], F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(window * math.log2(window)).alias("lowest"),
    )
    return F.aggregate(moves, start, step, lambda state: math.log2(window) - state["lowest"] / window)


def has_odd_window(candidate: Column, least: int, window: int = WINDOW) -> Column:
    """Whether some window of ``candidate`` holds ``least`` pairs of odd neighbours."""
    marks = F.split(F.regexp_replace(candidate, odd_neighbours(), "!"), "")
    places = F.array_compact(F.transform(marks, lambda mark, at: F.when(mark == "!", at)))
    later = F.slice(places, F.lit(least), F.length(candidate))
    near = F.zip_with(places, later, lambda first, last: F.coalesce(last - first < window - 1, F.lit(False)))
    return F.exists(near, lambda both: both)


def looks_random(candidate: Column) -> Column:
    """Whether a part of a candidate is too random for its character class.

    A gap of one window takes the place of what is on the allow list.
    """
    for pattern in ALLOWED:
        candidate = F.regexp_replace(candidate, pattern, "-" * WINDOW)
    suspect = F.lit(False)
    for kind in CLASSES:
        parts = F.regexp_extract_all(candidate, F.lit(kind.pattern), F.lit(0))
        suspect = suspect | F.exists(
            parts,
            lambda part: F.when(
                has_odd_window(part, kind.odd), highest_entropy(part, kind.alphabet) >= kind.bits
            ).otherwise(False),
        )
    return suspect


def random_spans(text: Column, named: Column) -> Column:
    """Spans of random strings outside the ``named`` ones.

    A named secret is cut out of the candidate that it touches, and what is left on either
    side is judged on its own, so a key beside a known one is not missed. Candidates are judged
    as they are matched; only those that may hold a secret get a position.
    """
    matches = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    parts = F.arrays_zip(F.slice(F.split(text, CANDIDATE), F.lit(1), F.size(matches)).alias("before"), matches.alias("match"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        suspect = part["match"].rlike(f"{ACCESS}|{HEX}|{KEY_NAME}") | looks_random(part["match"])
        found = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(
            end.alias("at"), F.when(suspect, F.array_append(state["found"], found)).otherwise(state["found"]).alias("found")
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, match: string>>").alias("found"))

    def outside(span: Column) -> Column:
        near = F.filter(named, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        starts = F.array_distinct(F.concat(F.array(span["start"]), F.transform(near, lambda s: s["end"])))
        free = F.filter(starts, lambda at: ~F.exists(near, lambda s: (s["start"] <= at) & (at < s["end"])))
        next_named = lambda at: F.array_min(F.transform(near, lambda s: F.when(s["start"] >= at, s["start"])))
        pieces = F.transform(
            free,
            lambda at: F.struct(
                at.alias("start"),
                F.lit(KINDS.index("entropy")).alias("kind"),
                F.coalesce(next_named(at), span["end"]).alias("end"),
            ),
        )
        piece_text = lambda piece: F.substring(
            span["match"], piece["start"] - span["start"] + 1, piece["end"] - piece["start"]
        )
        return F.filter(pieces, lambda piece: (piece["end"] - piece["start"] >= WINDOW) & looks_random(piece_text(piece)))

    candidates = F.aggregate(parts, nothing, step, lambda state: state["found"])
    return F.flatten(F.transform(candidates, outside)).cast(SPANS)


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` to each row: spans sorted by start, then by kind.

    A span has ``start`` and ``end`` in code points (end exclusive) and ``kind``, an index
    into ``KINDS``. Spans of the named patterns may overlap each other; random strings are
    reported only outside them. Every row stays; NULL and empty texts have no spans. A column
    that is already named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    named = F.concat(
        spans_of(body, ASSIGN, "assign", group=2, least=MIN_ASSIGNED),
        spans_of(body, ACCESS, "access"),
        spans_of(body, HEX, "hex"),
    )
    random = F.when(body.rlike(CANDIDATE), random_spans(body, F.col("secrets"))).otherwise(no_spans())
    return documents.withColumn("secrets", named).withColumn("secrets", F.array_sort(F.concat("secrets", random)))


def mask_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret in ``text`` by a fixed mark; other columns and rows stay.

    Overlapping spans give one mark. Texts without a secret, NULL included, are unchanged.
    """
    body = F.col("body")

    def step(state: Column, span: Column) -> Column:
        clear = F.concat(state["done"], F.substring(body, state["at"] + 1, span["start"] - state["at"]), F.lit(MASK))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], clear).otherwise(state["done"]).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(
        "secrets", start, step, lambda state: F.concat(state["done"], F.substring(body, state["at"] + 1, F.length(body)))
    )
    # The columns travel as one, so that none of them can clash with the spans.
    found = find_secrets(documents.select(F.struct(*documents.columns).alias("document"), F.col(text).alias("body")), "body")
    clean = F.when(F.size("secrets") > 0, masked).otherwise(body)
    return found.select(*(clean.alias(c) if c == text else F.col("document")[c].alias(c) for c in documents.columns))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", kinds[span["kind"]], span["start"], span["end"])), ","
    )


def count_kind(kind: str) -> Column:
    of_kind = F.filter("secrets", lambda span: span["kind"] == KINDS.index(kind))
    return F.size(of_kind).cast("long")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the named kinds, their digest, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("secrets", lambda span: span["kind"] < KINDS.index("entropy"))
    return found.select(
        "doc_id",
        count_kind("assign").alias("n_assign"),
        count_kind("access").alias("n_access"),
        count_kind("hex").alias("n_hex"),
        F.sha2(span_list(named), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )
