"""Tokenising rules for free text, search keywords and posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of space, tab, carriage return, line feed and form feed.
# Other Unicode spaces (no-break space, vertical tab, ...) are part of a word.
WHITESPACE_RUN = "[ \\t\\r\\n\\f]+"

# A tag token contains "#tag" followed by digits somewhere inside it.
HASHTAG_PATTERN = "#tag[0-9]+"


def tokens(text: Column) -> Column:
    """Array of the words of ``text``: split on whitespace runs, empty pieces dropped.

    Words are case-sensitive and keep punctuation and accents; a null text has
    no words (an empty array).
    """
    parts = F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN)
    return F.filter(parts, lambda w: w != F.lit(""))


def keywords(joined: Column) -> Column:
    """Array of the ``+``-joined keywords of a search, empty pieces dropped."""
    return F.filter(F.split(F.coalesce(joined, F.lit("")), "\\+"), lambda w: w != F.lit(""))


def tag_tokens(text: Column, pattern: str = HASHTAG_PATTERN) -> Column:
    """The tokens of ``text`` that contain a match of ``pattern`` (case-sensitive)."""
    return F.filter(tokens(text), lambda w: w.rlike(pattern))


def non_space_length(text: Column) -> Column:
    """Number of code points of ``text`` other than U+0020; 0 for null."""
    return F.coalesce(F.char_length(F.replace(text, F.lit(" "), F.lit(""))), F.lit(0)).cast("bigint")
