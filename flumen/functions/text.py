"""Word, blank-line and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A word is a maximal run of ASCII letters and apostrophes; case is kept and
# every other character (digits, underscores, accented letters) separates words.
ASCII_WORD = "[a-zA-Z']+"
# Letters only, with apostrophes separating words.
ASCII_LETTERS = "[a-zA-Z]+"
# A word of any script: a run of Unicode letters (category L) or apostrophes.
UNICODE_WORD = r"[\p{L}']+"
# A blank line: every character at or below U+0020, the empty line included.
BLANK_LINE = r"\A[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Array of the words of ``line``; null lines give null (no words)."""
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def is_blank(line: Column | str) -> Column:
    """True when all characters are at or below U+0020 (Java ``trim()`` empties it)."""
    return _col(line).rlike(BLANK_LINE)


def full_match(text: Column | str, pattern: str) -> Column:
    """True when the whole of ``text`` matches ``pattern``.

    ``\\A`` and ``\\z`` anchor at the true ends, so neither a longer word nor a
    trailing line break can match.
    """
    return _col(text).rlike(r"\A(?:" + pattern + r")\z")


def format_count(word: Column | str, n: Column | str) -> Column:
    """The text ``'word: n'``."""
    return F.concat(_col(word), F.lit(": "), _col(n).cast("string"))


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
