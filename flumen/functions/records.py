"""Person records: the text ``<id> <name> <email>``, one space between fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The id of a typed row: an optional sign and ASCII digits, nothing else.
INT_ID = r"\A[+-]?[0-9]+\z"


def record_fields(value: Column | str) -> Column:
    """Fields of a record: trailing U+0020 spaces removed, then split at every space.

    A leading or doubled space gives an empty field; tabs and carriage returns
    are ordinary characters.  Null stays null.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.split(F.rtrim(c), " ")


def has_three_fields(fields: Column) -> Column:
    """True when the record has at least id, name and email (null is false)."""
    return F.coalesce(F.size(fields) >= 3, F.lit(False))


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when absent."""
    return F.get(fields, i)


def parse_int_id(text: Column) -> Column:
    """32-bit id from text: ``'007'`` and ``'+7'`` give 7; anything else is null."""
    return F.when(text.rlike(INT_ID), text.try_cast("int"))
