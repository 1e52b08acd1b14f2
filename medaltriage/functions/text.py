"""Column expressions for text: Unicode stripping, tokens, substring rules, LIKE."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode separators (spaces, line and
# paragraph separators), the ASCII controls tab to carriage return, file/group/record/
# unit separators and NEL.  Zero-width space (U+200B) is not white space.
WHITESPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# A word token: a maximal run of Unicode letters, digits and underscore.
WORD_TOKEN = r"[\p{L}\p{N}_]+"


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def squeeze_unicode(text: Column) -> Column:
    """Strip, then make every inner run of white space a single space."""
    return F.regexp_replace(strip_unicode(text), rf"{WHITESPACE_CLASS}+", " ")


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains any of ``needles`` (False for an empty list)."""
    if not needles:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [text.contains(n) for n in needles])


def first_matching_rule(text: Column, rules: list[tuple[str, list[str]]],
                        default: str, extra: list[tuple[str, Column]] | None = None) -> Column:
    """Label of the first rule whose substrings occur in ``text``, else ``default``.

    ``extra`` adds (label, condition) pairs tested right after the rule with that label.
    """
    extra = extra or []
    branches = []
    for label, needles in rules:
        condition = contains_any(text, needles)
        for extra_label, extra_condition in extra:
            if extra_label == label:
                condition = condition | extra_condition
        branches.append((condition, label))
    result = F.lit(default)
    for condition, label in reversed(branches):
        result = F.when(F.coalesce(condition, F.lit(False)), F.lit(label)).otherwise(result)
    return result


def like_any_literal(columns: list[Column], keywords: list[str]) -> Column:
    """Any of ``keywords`` is a ``LIKE '%kw%'`` hit on any column, as plain LIKE predicates.

    Case-sensitive; ``_`` in a keyword matches one character and ``%`` any run.  NULL
    fields never match, and an empty keyword list matches every row."""
    if not keywords:
        return F.lit(True)
    hits = [F.coalesce(c.like(f"%{kw}%"), F.lit(False)) for kw in keywords for c in columns]
    return reduce(lambda a, b: a | b, hits)


def word_tokens(text: Column) -> Column:
    """Word tokens of the lower-cased text, in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)


def keywords(text: Column, stop_words: list[str], min_length: int, limit: int) -> Column:
    """The first ``limit`` tokens that are not stop words and have ``min_length`` or more
    characters; repeats stay.  NULL text gives an empty array."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    kept = F.filter(F.coalesce(word_tokens(text), F.array().cast("array<string>")),
                    lambda t: (F.length(t) >= min_length) & ~F.array_contains(stops, t))
    return F.slice(kept, 1, limit)
