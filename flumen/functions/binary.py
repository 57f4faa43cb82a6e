"""Byte-to-text decoding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, each maximal invalid sequence becoming one U+FFFD.

    Never fails and never trims; valid UTF-8 round-trips exactly; null stays null.
    """
    c = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(data: Column | str) -> Column:
    c = F.col(data) if isinstance(data, str) else data
    return F.is_valid_utf8(c.cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.encode(c, "UTF-8")
