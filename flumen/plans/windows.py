"""Queries over timestamped lines ``timed_lines`` (line_id, ts, arrived_at, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flumen.functions.time import TEN_MINUTES, stand_in_time, to_epoch_ms
from flumen.operators import windows as Wn
from flumen.operators.words import count_words, top_words_per_group
from flumen.sources.tables import read_table

DEFAULT_START = "2026-03-02T00:00:00Z"
ONE_HOUR_MS = 3_600_000


def timed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "timed_lines")


def deliveries(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("ts", "arrived_at", "value")) -> DataFrame:
    """Timed lines with redeliveries removed: rows sharing ``line_id`` are one line.

    A redelivery is an exact copy, so a whole-row ``distinct`` over ``line_id``
    and the needed ``columns`` removes it with a hash aggregate (no sort).
    """
    return timed_lines(spark, folder).select("line_id", *columns).distinct()


def tumbling_window(spark: SparkSession, folder: str, size: str = TEN_MINUTES) -> DataFrame:
    """Every timed line (copies included) with the window holding its time."""
    return Wn.assign_windows(timed_lines(spark, folder), "ts", size, keep=["line_id", "ts"])


_DUCK_BUCKET = "time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')"

TUMBLING_WINDOW_SQL = f"""
SELECT line_id, ts, {_DUCK_BUCKET} AS window_start, {_DUCK_BUCKET} + INTERVAL 10 MINUTE AS window_end
FROM timed_lines WHERE ts IS NOT NULL
"""


def windowed_count(spark: SparkSession, folder: str, size: str = TEN_MINUTES) -> DataFrame:
    """Word counts per window over every delivered line."""
    return Wn.windowed_word_counts(timed_lines(spark, folder), "ts", size)


def _duck_window_counts(source: str) -> str:
    return f"""
SELECT {_DUCK_BUCKET} AS window_start, {_DUCK_BUCKET} + INTERVAL 10 MINUTE AS window_end, word, count(*) AS n
FROM (SELECT ts, unnest(regexp_extract_all(value, '[a-zA-Z'']+')) AS word FROM {source} WHERE ts IS NOT NULL)
GROUP BY ALL
"""


WINDOW_WORD_COUNTS_SQL = _duck_window_counts("timed_lines")
_DUCK_DELIVERIES = "(SELECT DISTINCT ON (line_id) * FROM timed_lines)"


def late_line_report(spark: SparkSession, folder: str, size: str = TEN_MINUTES,
                     delay_ms: int = 0) -> DataFrame:
    """Per window: lines, lines a streaming count would drop as late, greatest lateness."""
    return Wn.late_lines(deliveries(spark, folder, ("ts", "arrived_at")), size, delay_ms)


LATE_LINE_REPORT_SQL = f"""
WITH w AS (SELECT {_DUCK_BUCKET} AS window_start, {_DUCK_BUCKET} + INTERVAL 10 MINUTE AS window_end, arrived_at
           FROM {_DUCK_DELIVERIES} WHERE ts IS NOT NULL)
SELECT window_start, window_end, count(*) AS lines,
       count(*) FILTER (WHERE arrived_at >= window_end) AS late_lines,
       max((epoch_us(arrived_at) - epoch_us(window_end)) // 1000) FILTER (WHERE arrived_at >= window_end) AS max_lateness_ms
FROM w GROUP BY ALL
"""


def window_top_words(spark: SparkSession, folder: str, k: int = 3, size: str = TEN_MINUTES) -> DataFrame:
    """The k most frequent words of each window (ties by word), ranked from 1."""
    counts = Wn.windowed_word_counts(deliveries(spark, folder), "ts", size)
    return top_words_per_group(counts, Wn.BOUNDS, k)


WINDOW_TOP_WORDS_SQL = f"""
SELECT * FROM (
  SELECT window_start, window_end,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM ({_duck_window_counts(_DUCK_DELIVERIES)})) WHERE rank <= 3
"""


def event_time_counts(spark: SparkSession, folder: str, size: str = TEN_MINUTES) -> DataFrame:
    """Word counts per window, each redelivered line counted once."""
    return Wn.windowed_word_counts(deliveries(spark, folder), "ts", size)


EVENT_TIME_COUNTS_SQL = _duck_window_counts(_DUCK_DELIVERIES)


def assign_timestamps(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                      end: str | None = None) -> DataFrame:
    """Each text line with a stand-in event time in ``[start, end)`` (default one hour),
    from the MD5 of ``'<path>:<line_no>'``, so reruns give the same times."""
    min_ms = to_epoch_ms(start)
    max_ms = to_epoch_ms(end) if end else min_ms + ONE_HOUR_MS
    lines = read_table(spark, folder, "text_lines")
    key = F.concat_ws(":", "path", F.col("line_no").cast("string"))
    return lines.select("path", "line_no", "value", stand_in_time(key, min_ms, max_ms).alias("ts"))


ASSIGN_TIMESTAMPS_SQL = """
SELECT path, line_no, value,
       make_timestamptz((1772409600000 + ('0x' || substr(md5(path || ':' || line_no), 1, 15))::BIGINT
                         % 3600000) * 1000) AS ts
FROM text_lines
"""


def trending_words_job(spark: SparkSession, folder: str, size: str = TEN_MINUTES, back: int = 6, least: int = 5,
                       factor: float = 3) -> DataFrame:
    """Words that a window uses at least ``factor`` times as often as the ``back`` windows before it did on average.

    A word needs ``least`` occurrences in the window.  Windows without ``back``
    windows of history are left out; every line counts once, however late.
    """
    lines = Wn.assign_windows(deliveries(spark, folder, ("ts", "value")), "ts", size, keep=["value"])
    start, end = F.unix_micros("window_start"), F.unix_micros("window_end")
    counts = count_words(lines, by=tuple(Wn.BOUNDS)).withColumns({"start": start, "step": end - start})
    bounds = lines.agg(F.min("window_start").alias("first"), F.max(end - start).alias("step")).first()
    if bounds["step"] is None:
        return counts.select("window_start", "word", "n", F.col("n").alias("n_before"))
    # A word has at most one row per window, so that even a frequent one is a small group.
    before = Window.partitionBy("word").orderBy("start").rangeBetween(-back * bounds["step"], -1)
    found = counts.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    history = start - F.unix_micros(F.lit(bounds["first"])) >= F.lit(back * bounds["step"])
    return (found.where(history & (F.col("n") >= least) & (F.col("n") * back >= F.col("n_before") * factor))
            .select("window_start", "word", "n", "n_before"))
