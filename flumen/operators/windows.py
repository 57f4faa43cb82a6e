"""Event-time windows: placing rows in tumbling windows and counting within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flumen.functions.text import ASCII_WORD
from flumen.functions.time import TEN_MINUTES, tumbling
from flumen.operators.words import count_words

BOUNDS = ["window_start", "window_end"]


def assign_windows(df: DataFrame, ts_col: str = "ts", size: str = TEN_MINUTES,
                   keep: list[str] | None = None) -> DataFrame:
    """Add the half-open, epoch-aligned window ``[window_start, window_end)`` of ``ts_col``.

    Rows with a null time have no window and are left out.
    """
    cols = keep if keep is not None else df.columns
    w = tumbling(ts_col, size)
    return (df.where(F.col(ts_col).isNotNull())
            .select(*cols, w.start.alias("window_start"), w.end.alias("window_end")))


def windowed_word_counts(lines: DataFrame, ts_col: str = "ts", size: str = TEN_MINUTES,
                         text_col: str = "value", pattern: str = ASCII_WORD) -> DataFrame:
    """Word counts per window; all words of a line share the line's window.

    One exchange keyed by (window, word), partially aggregated before it.
    """
    windowed = assign_windows(lines, ts_col, size, keep=[text_col])
    return count_words(windowed, text_col, by=tuple(BOUNDS), pattern=pattern)


def late_lines(lines: DataFrame, size: str = TEN_MINUTES, delay_ms: int = 0,
               ts_col: str = "ts", arrived_col: str = "arrived_at") -> DataFrame:
    """Per window: lines, lines arriving at or after ``window_end + delay`` and the
    greatest lateness past ``window_end`` among them, in milliseconds."""
    windowed = assign_windows(lines, ts_col, size, keep=[arrived_col])
    past_end = F.unix_millis(arrived_col) - F.unix_millis("window_end")
    late = past_end >= F.lit(delay_ms)
    return windowed.groupBy(*BOUNDS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max(F.when(late, past_end)).alias("max_lateness_ms"))
