"""Text analysis: Unicode letter-and-digit terms, lower-cased, with no stemming or stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters (\p{L}) and digits (\p{N}).
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """array<string> of the terms of ``text`` in order, each lower-cased by Unicode rules.

    Terms are cut before lower-casing, so a letter whose lower-case form is not a single
    letter never splits a term.
    """
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


def analyze_query(query: str) -> list[str]:
    """Distinct query terms in first-seen order, by the same rule as :func:`terms`."""
    import regex

    seen: dict[str, None] = {}
    for match in regex.finditer(TERM_PATTERN, query):
        seen.setdefault(match.group(0).lower(), None)
    return list(seen)


def term_count(arr: Column, term: str) -> Column:
    """Occurrences of ``term`` in a term array."""
    return F.size(F.filter(arr, lambda t: t == F.lit(term)))
