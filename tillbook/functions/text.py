"""Column helpers for parsing sync cursors, normalizing card numbers and mapping codes to labels."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    lit,
    ltrim,
    translate,
    trim,
    when,
)

from tillbook.rules import STATUS_TEXTS

# A cursor is a date and a time separated by a comma or a space. A zero date or year 1 means never synced.
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[, ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_NEVER_SYNCED_PATTERN = r"\A(0000-00-00|0001-)"


def cursor_time(text: Column) -> Column:
    """Parse a cursor string as a timestamp, returning null if it is invalid or means never synced."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_TIMESTAMP_PATTERN) & (trimmed >= "0002"),
        translate(trimmed, ",", " ").try_cast("timestamp_ntz"),
    )


def classify_cursor(text: Column) -> Column:
    """Classify a cursor string as ``valid``, ``never`` or ``invalid``. Null input returns null."""
    trimmed = trim(text)
    return (
        when(cursor_time(text).isNotNull(), "valid")
        .when(
            trimmed.rlike(_TIMESTAMP_PATTERN) & trimmed.rlike(_NEVER_SYNCED_PATTERN),
            "never",
        )
        .when(text.isNotNull(), "invalid")
    )


def plain_card_number(card_number: Column) -> Column:
    """Trim padding, uppercase ASCII letters and strip leading zeros. Homoglyphs are left unchanged."""
    trimmed = btrim(card_number, lit(" \t"))
    return ltrim(
        translate(trimmed, string.ascii_lowercase, string.ascii_uppercase), lit("0")
    )


def decode(code: Column, labels: Mapping, default: str | None = None) -> Column:
    """Map a code to its label using a small lookup table."""
    matches = [when(code == key, label) for key, label in labels.items()]
    return coalesce(*matches, lit(default))


def status_label(status: Column) -> Column:
    """A shop status as in ``4 [connection error]``; null for a null status."""
    return concat(
        status.cast("string"),
        lit(" ["),
        decode(status, STATUS_TEXTS, "unknown"),
        lit("]"),
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
