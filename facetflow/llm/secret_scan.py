"""Finding secrets in texts: known shapes, and strings too random to be words.

Candidate strings are searched with a sliding window whose Shannon entropy is kept up to
date by counting the character that enters and the one that leaves.  Each character class
has a threshold of its own, and an allow-list suppresses strings known to be harmless.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}+"
#: Strings that are searched for random windows.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Characters of a long string that are searched before the next ones.
PIECE = 500
#: Characters of a class, and the bits per character from which a window of it is random.
#: Random windows have about 3.5 bits in hexadecimal and 4.0 in the larger classes.
CLASSES = (
    ("0123456789abcdef", 3.0),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3.6),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 3.6),
    ("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.8),
)
#: Harmless strings: words and numbers alone, UUIDs, and placeholders of documentation.
ALLOWED = (
    r"^[A-Za-z+/_=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|x{6,}",
)


def spans(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` as an array of (start, end, match), in code points."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["before"])
        end = begin + F.char_length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match")))).alias("found"))

    pairs = F.zip_with(matches, F.slice(between, 1, F.greatest(F.size(matches), F.lit(0))), lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(empty)


def highest_entropy(string: Column, characters: str) -> Column:
    """Bits per character of the string's most random window of ``WINDOW`` characters.

    With n of a character in the window, the entropy is log2(WINDOW) less the sum of
    n * log2(n) / WINDOW; only two terms of that sum change from window to window.
    """
    terms = F.array(*[F.lit(n * _log2(n)) for n in range(WINDOW + 2)])

    def step(places: Column, state: Column, at: Column) -> Column:
        into = F.get(places, at - 1)
        out = F.when(at > WINDOW, F.get(places, at - 1 - WINDOW)).otherwise(0)
        left = F.when(out > 0, F.get(state["counts"], out - 1)).otherwise(0)
        less = F.when(out > 0, F.get(terms, left - 1) - F.get(terms, left)).otherwise(0.0)
        held = F.get(state["counts"], into - 1) - F.when(into == out, 1).otherwise(0)
        total = state["total"] + less + F.get(terms, held + 1) - F.get(terms, held)
        counts = F.transform(state["counts"], lambda n, i: n + (i == into - 1).cast("int") - (i == out - 1).cast("int"))
        lowest = F.when(at >= WINDOW, F.least(state["lowest"], total)).otherwise(state["lowest"])
        return F.struct(counts.alias("counts"), total.alias("total"), lowest.alias("lowest"))

    start = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("total"), F.lit(WINDOW * _log2(WINDOW)).alias("lowest"))
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(characters), c))
    search = lambda places: F.aggregate(F.sequence(F.lit(1), F.char_length(string)), start, lambda s, at: step(places, s, at), lambda s: _log2(WINDOW) - s["lowest"] / WINDOW)
    return F.element_at(F.transform(F.array(places), search), 1)  # cut into characters only once


def _log2(n: int) -> float:
    return log2(n) if n else 0.0


def pieces(string: Column) -> Column:
    """The string in pieces that overlap so that every window lies in one of them."""
    return F.regexp_extract_all(string, F.lit(f"(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))


def is_random(string: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Whether a window of the string is as random as keys of its character class are.

    The search ends at the first piece that has such a window, and takes time in
    proportion to the length of the string at most.
    """
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | string.rlike(pattern)
    by_class = F.when(harmless, F.lit(False))
    for characters, bits in CLASSES:
        by_class = by_class.when(string.rlike(f"^[{characters.replace('-', '')}-]+$" if "-" in characters else f"^[{characters}]+$"), F.exists(pieces(string), _has_entropy(characters, bits)))
    return by_class.otherwise(F.lit(False))


def _has_entropy(characters: str, bits: float):
    return lambda piece: highest_entropy(piece, characters) >= bits


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row (doc_id, secrets) for each row of ``docs``.

    ``secrets`` is an array of (start, kind_no, end, kind, match) in order of start, then
    of kind: assign (a value of 12 or more characters given to a name like "password"),
    access (key ids of 18 or more characters), hex (16 or more hexadecimal digits) and
    random (any other string with a window of high entropy).  Positions are code points,
    the end exclusive.  Null and empty texts have none, repeated rows the same ones, and
    an empty table gives no rows.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select(
        "doc_id",
        F.filter(spans(F.col("text"), ASSIGN), lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 12).alias("assign"),
        F.filter(spans(F.col("text"), ACCESS), lambda s: F.char_length(s["match"]) >= 18).alias("access"),
        spans(F.col("text"), HEX).alias("hex"),
        spans(F.col("text"), CANDIDATE).alias("random"),
    )
    known = F.concat("assign", "access", "hex")
    apart = F.filter("random", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & is_random(s["match"], allowed))
    columns = {"assign": F.col("assign"), "access": F.col("access"), "hex": F.col("hex"), "random": apart}
    named = [_named(column, kind, number) for number, (kind, column) in enumerate(columns.items())]
    return found.select("doc_id", F.array_sort(F.concat(*named)).alias("secrets"))


def _named(found: Column, kind: str, number: int) -> Column:
    fields = lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["match"].alias("match"))
    return F.transform(found, fields)


def of_kind(found: Column, kind: str) -> Column:
    """The spans of one kind."""
    return F.filter(found, lambda s: s["kind"] == kind)


def listed(found: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
