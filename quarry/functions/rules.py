"""Validation rules and derived values for the raw logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTEN_COUNTS = ("local_plays", "radio_plays", "skips")


def valid_listen() -> Column:
    """A listening log line is usable when it names a track and every count is a non-negative number."""
    ok = F.col("track_id").isNotNull()
    for name in LISTEN_COUNTS:
        ok = ok & F.col(name).isNotNull() & (F.col(name) >= 0)
    return ok


def plays() -> Column:
    """Local plus radio plays of a listening line."""
    return F.col("local_plays") + F.col("radio_plays")


def valid_session() -> Column:
    """A listening session is usable when it has an end that is not before its start."""
    return F.col("end_s").isNotNull() & F.col("start_s").isNotNull() & (F.col("end_s") >= F.col("start_s"))


def session_seconds() -> Column:
    """Seconds listened in a session."""
    return F.col("end_s") - F.col("start_s")


def to_cents(amount: Column) -> Column:
    """Money as a double, rounded half-up to whole cents, as a 64-bit integer."""
    return (F.round(amount.cast("decimal(38,10)"), 2) * 100).cast("bigint")


def cents_to_money(cents: Column) -> Column:
    """Whole cents back to an exact two-decimal amount."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(20,2)")


# A badge id made only of ASCII digits, once surrounding white space is removed,
# belongs to a season card; anything else is a ticket.
CARD_ID_PATTERN = r"\A\s*[0-9]+\s*\z"


def badge_key(badge_id: Column) -> Column:
    """Badge id with surrounding white space removed."""
    return F.regexp_replace(badge_id, "^\\s+|\\s+$", "")


def is_card(badge_id: Column) -> Column:
    """True for season cards, false for tickets, null for a missing badge id."""
    return badge_id.rlike(CARD_ID_PATTERN)
