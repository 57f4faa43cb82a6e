"""End-to-end batch jobs: word counts to text folders, windowed folders and
catalog tables; record files to the relational table; documents; quarantine.

A job writes its output and returns what it wrote, read back from storage,
together with its counters.  The ``*_job`` functions of ``(spark, folder)``
run a job over a folder's tables with output under the shared checkpoint
folder and return the read-back result.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from flumen.functions.binary import is_valid_utf8, utf8_text
from flumen.functions.records import field as record_field, has_three_fields, parse_int_id
from flumen.functions.records import record_fields
from flumen.functions.time import TEN_MINUTES, stand_in_time, to_epoch_ms
from flumen.operators import checks
from flumen.operators import windows as Wn
from flumen.operators import words as W
from flumen.operators.records import to_documents, to_typed_rows, typed_rows_and_problems
from flumen.session import scratch_dir, staged
from flumen.sinks.documents import DocumentCollection
from flumen.sinks.relational import append_by_position, append_once, create_table, declared_columns
from flumen.sinks.text import (add_to_windows, parse_count_lines, read_windowed_text, write_text,
                               write_windowed_text)
from flumen.sources.kafka import POSITION, distinct_messages, messages_from_table, of_topic
from flumen.sources.tables import read_table
from flumen.sources.text import text_scan

log = logging.getLogger("flumen.jobs")

DEFAULT_PATTERN = "Flourish|stomach"
DEFAULT_START = "2026-03-02T00:00:00Z"
ONE_HOUR_MS = 3_600_000


@dataclass
class JobResult:
    output: DataFrame
    counters: dict[str, int] = field(default_factory=dict)


def _report(job: str, counters: dict[str, int]) -> None:
    for name, value in counters.items():
        log.info("%s counter %s = %s", job, name, value)


# ---------------------------------------------------------------- word counts

def word_count(spark: SparkSession, lines: DataFrame, out_dir: str,
               count_blank_lines: bool = True) -> JobResult:
    """Count every word of ``lines.value`` and write ``'word: n'`` lines to ``out_dir``.

    With ``count_blank_lines`` the ``emptyLines`` counter is gathered while
    the lines flow into the count (no extra pass over the data).
    """
    obs = Observation("word_count") if count_blank_lines else None
    if obs is not None:
        lines = W.observe_blank_lines(lines, obs)
    write_text(W.format_counts(W.count_words(lines)), out_dir, col="line")
    counters = {"emptyLines": int(obs.get["emptyLines"])} if obs is not None else {}
    _report("word_count", counters)
    return JobResult(parse_count_lines(text_scan(spark, out_dir)), counters)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of ``text_lines`` written as text; returns the counts read back."""
    lines = read_table(spark, folder, "text_lines").select("value")
    return word_count(spark, lines, scratch_dir(spark, "word-count")).output


def minimal_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest word count: no counters, just ``'word: n'`` lines written."""
    lines = read_table(spark, folder, "text_lines").select("value")
    return word_count(spark, lines, scratch_dir(spark, "minimal-word-count"),
                      count_blank_lines=False).output


def filtered_word_count(lines: DataFrame, pattern: str = DEFAULT_PATTERN,
                        expected: DataFrame | None = None) -> JobResult:
    """Word counts kept only for words matching ``pattern`` as a whole.

    Counters: ``emptyLines``, ``matchedWords`` and ``unmatchedWords`` (distinct
    words kept and dropped).  With ``expected`` the job fails with
    ``checks.BagMismatch`` unless the kept counts equal it as a bag.
    """
    blank_obs, match_obs = Observation("blank_lines"), Observation("matches")
    counts = W.count_words(W.observe_blank_lines(lines, blank_obs))
    kept = W.regex_filter(W.observe_matches(counts, pattern, match_obs), pattern)
    kept = kept.persist()
    kept.count()
    counters = {"emptyLines": int(blank_obs.get["emptyLines"]),
                "matchedWords": int(match_obs.get["matchedWords"]),
                "unmatchedWords": int(match_obs.get["unmatchedWords"])}
    _report("filtered_word_count", counters)
    if expected is not None:
        checks.assert_same_bag(kept, expected)
    return JobResult(kept, counters)


def filtered_word_count_job(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN,
                            expected: DataFrame | None = None) -> DataFrame:
    """Counts of the words of ``text_lines`` matching ``pattern``, with match counters;
    fails unless they equal ``expected``, where that is given."""
    lines = read_table(spark, folder, "text_lines").select("value")
    return filtered_word_count(lines, pattern, expected).output


def windowed_word_count(spark: SparkSession, lines: DataFrame, out_dir: str, size: str = TEN_MINUTES,
                        shards: int = 3, ts_col: str = "ts", count_blank_lines: bool = True) -> JobResult:
    """Count words per window of ``ts_col`` and write each window's ``'word: n'``
    lines into its own dated folder, at most ``shards`` files each."""
    obs = Observation("windowed_word_count") if count_blank_lines else None
    if obs is not None:
        lines = W.observe_blank_lines(lines, obs)
    counts = Wn.windowed_word_counts(lines, ts_col, size)
    formatted = counts.select(*Wn.BOUNDS, F.concat("word", F.lit(": "), F.col("n").cast("string")).alias("line"))
    write_windowed_text(formatted, out_dir, col="line", shards=shards)
    counters = {"emptyLines": int(obs.get["emptyLines"])} if obs is not None else {}
    _report("windowed_word_count", counters)
    return JobResult(parse_count_lines(read_windowed_text(spark, out_dir)), counters)


def windowed_word_count_job(spark: SparkSession, folder: str, start: str = DEFAULT_START,
                            range_ms: int = ONE_HOUR_MS, size: str = TEN_MINUTES, shards: int = 3) -> DataFrame:
    """Text lines get stand-in times within one hour of ``start``; words are counted
    per ten-minute window and written per dated window folder."""
    lines = read_table(spark, folder, "text_lines")
    min_ms = to_epoch_ms(start)
    key = F.concat_ws(":", "path", F.col("line_no").cast("string"))
    timed = lines.select("value", stand_in_time(key, min_ms, min_ms + range_ms).alias("ts"))
    return windowed_word_count(spark, timed, scratch_dir(spark, "windowed-word-count"),
                               size, shards).output


def event_time_window_count_job(spark: SparkSession, folder: str, size: str = TEN_MINUTES,
                                shards: int = 3) -> DataFrame:
    """Words of timed lines per event-time window, each redelivered line counted once,
    written per dated window folder."""
    lines = read_table(spark, folder, "timed_lines").select("line_id", "ts", "value").distinct()
    return windowed_word_count(spark, lines.select("value", "ts"), scratch_dir(spark, "event-time-count"),
                               size, shards, count_blank_lines=False).output


def late_window_repair_job(spark: SparkSession, folder: str, size: str = TEN_MINUTES, delay_ms: int = 0,
                           shards: int = 3, work: str | None = None) -> DataFrame:
    """Publish word counts per window without late lines, then add the late lines to the windows they touch.

    A line is late when it arrives ``delay_ms`` or more after its window
    ended.  Returns the corrected counts next to the published ones.  Folders
    of other windows stay as they were published.
    """
    work = work or scratch_dir(spark, "window-repair")
    lines = read_table(spark, folder, "timed_lines").select("line_id", "ts", "arrived_at", "value").distinct()
    placed = Wn.assign_windows(lines, "ts", size, keep=["arrived_at", "value"])
    late = F.unix_micros("arrived_at") - F.unix_micros("window_end") >= F.lit(1000 * delay_ms)
    counts = lambda rows: W.count_words(rows, by=tuple(Wn.BOUNDS))
    published = counts(placed.where(~late)).select(*Wn.BOUNDS, F.concat_ws(": ", "word", "n").alias("line"))
    write_windowed_text(published, f"{work}/windows", col="line", shards=shards)
    return add_to_windows(counts(placed.where(late)), f"{work}/windows", f"{work}/repair", shards)


def guarded_table_append(counts: DataFrame, table: str, columns: list[tuple[str, str, bool]],
                         location: str | None = None) -> None:
    """Append rows to catalog table ``table`` (``db.name``), creating the database and
    table when missing; refuse, writing nothing, when the table's columns differ."""
    spark = counts.sparkSession
    if "." in table:
        db = table.split(".")[0]
        if location:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{n}` {t}" for n, t, _ in columns)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet")
    actual = [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]
    wanted = [(n, spark.sql(f"SELECT CAST(NULL AS {t}) AS c").schema[0].dataType.simpleString())
              for n, t, _ in columns]
    if actual != wanted:
        raise ValueError(f"table {table} has columns {actual}, expected {wanted}; nothing written")
    counts.select(*[n for n, _, _ in columns]).write.insertInto(table)


def guarded_table_append_job(spark: SparkSession, folder: str, table: str = "word_counts",
                             database: str | None = None) -> DataFrame:
    """Append the word counts of ``text_lines`` to a catalog table declared in
    ``target_columns``; returns the appended rows.  ``database`` may hold the table already;
    without it, the job makes a database of its own."""
    columns = declared_columns(read_table(spark, folder, "target_columns"), table)
    counts = staged(W.count_words(read_table(spark, folder, "text_lines").select("value")), "word-counts")
    location = scratch_dir(spark, "catalog")
    db = database or "flumen_" + location.rsplit("-", 1)[-1][:12]
    guarded_table_append(counts, f"{db}.{table}", columns, location)
    return counts


# ---------------------------------------------------------------- text sinks

def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every text line to sharded files; returns the lines read back."""
    out = scratch_dir(spark, "text-sink")
    write_text(read_table(spark, folder, "text_lines"), out, col="value")
    return text_scan(spark, out)


def windowed_text_sink(spark: SparkSession, folder: str, size: str = TEN_MINUTES, shards: int = 3) -> DataFrame:
    """Write timed lines into one dated folder per window (at most ``shards`` files
    each); returns the rows read back with their window bounds."""
    lines = Wn.assign_windows(read_table(spark, folder, "timed_lines"), "ts", size, keep=["value"])
    out = scratch_dir(spark, "windowed-text")
    write_windowed_text(lines, out, col="value", shards=shards)
    return read_windowed_text(spark, out)


# ---------------------------------------------------------------- records

def load_record_lines(lines: DataFrame, table: str, quarantine_dir: str) -> JobResult:
    """Append well-formed person lines to relational ``table`` by position; lines
    that cannot be typed go to ``quarantine_dir`` with path, line_no, value and reason."""
    checked = typed_rows_and_problems(lines).persist()
    try:
        good = checked.where(F.col("reason").isNull()).select(
            F.col("_id").alias("id"), F.col("_name").alias("name"), F.col("_email").alias("email"))
        append_by_position(good, table)
        bad = checked.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason")
        bad.write.mode("append").parquet(quarantine_dir)
    finally:
        checked.unpersist()
    return JobResult(lines.sparkSession.table(table))


def document_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a document per record line into an empty collection; returns the collection."""
    docs = to_documents(read_table(spark, folder, "record_lines")).select("doc.*")
    collection = DocumentCollection(spark, scratch_dir(spark, "documents"))
    collection.insert(docs)
    return collection.read()


RECORD_DOCUMENTS_SQL = """
WITH s AS (SELECT string_split(rtrim(value, ' '), ' ') AS f FROM record_lines)
SELECT f[1] AS id, f[2] AS name, f[3] AS email FROM s WHERE len(f) >= 3
"""


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Messages with the first reason they cannot be loaded: ``null_value``,
    ``invalid_utf8``, ``too_few_fields`` or ``bad_id``; loadable ones have none."""
    text = utf8_text("value")
    parts = record_fields(text)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~is_valid_utf8("value"), F.lit("invalid_utf8"))
              .when(~has_three_fields(parts), F.lit("too_few_fields"))
              .when(parse_int_id(record_field(parts, 0)).isNull(), F.lit("bad_id")))
    return messages.select("topic", "partition", "offset", text.alias("value"), reason.alias("reason"))


def malformed_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Person-record messages that cannot be loaded, written to a quarantine table with a reason."""
    msgs = distinct_messages(of_topic(messages_from_table(spark, folder), "user-records", "user-records-retry"),
                             ["value"])
    out = scratch_dir(spark, "quarantine")
    quarantine_reasons(msgs).where(F.col("reason").isNotNull()).write.parquet(out)
    return spark.read.parquet(out)


def create_declared_table(spark: SparkSession, target_columns: DataFrame, table_name: str,
                          qualified_name: str, location: str, by_load: bool = False) -> None:
    """Create catalog table ``qualified_name`` with the columns declared for ``table_name``."""
    create_table(spark, qualified_name, declared_columns(target_columns, table_name), location, by_load=by_load)


def append_person_messages_once(messages: DataFrame, table: str, ledger_dir: str, staging_dir: str) -> None:
    """Append the well-formed person records of ``messages`` to relational ``table``
    so that no message (topic, partition, offset) is ever written twice, however
    often it is delivered or the job rerun."""
    typed = to_typed_rows(messages.select(*POSITION, utf8_text("value").alias("value")), keep=tuple(POSITION))
    append_once(typed.select(*POSITION, "id", "name", "email"), table, ledger_dir, staging_dir)


# DuckDB statements of what the jobs above return.
_DUCK_COUNT_WORDS = ("SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(value, '[a-zA-Z'']+')) "
                     "AS word FROM text_lines) GROUP BY word")
WORD_COUNTS_SQL = _DUCK_COUNT_WORDS
PATTERN_WORD_COUNTS_SQL = (f"SELECT word, n FROM ({_DUCK_COUNT_WORDS}) "
                               f"WHERE regexp_full_match(word, '{DEFAULT_PATTERN}')")
TEXT_LINE_VALUES_SQL = "SELECT value FROM text_lines"
_DUCK_BUCKET = "time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')"
WINDOWED_LINE_VALUES_SQL = f"""
SELECT {_DUCK_BUCKET} AS window_start, {_DUCK_BUCKET} + INTERVAL 10 MINUTE AS window_end, value
FROM timed_lines WHERE ts IS NOT NULL
"""
DEDUPLICATED_WINDOW_WORD_COUNTS_SQL = f"""
SELECT {_DUCK_BUCKET} AS window_start, {_DUCK_BUCKET} + INTERVAL 10 MINUTE AS window_end, word, count(*) AS n
FROM (SELECT ts, unnest(regexp_extract_all(value, '[a-zA-Z'']+')) AS word
      FROM (SELECT DISTINCT ON (line_id) * FROM timed_lines) WHERE ts IS NOT NULL)
GROUP BY ALL
"""
STAND_IN_TIME_WINDOW_WORD_COUNTS_SQL = """
WITH t AS (SELECT make_timestamptz((1772409600000 + ('0x' || substr(md5(path || ':' || line_no), 1, 15))::BIGINT
                                    % 3600000) * 1000) AS ts, value FROM text_lines),
b AS (SELECT time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
             unnest(regexp_extract_all(value, '[a-zA-Z'']+')) AS word FROM t)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, word, count(*) AS n FROM b GROUP BY ALL
"""


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Person-record messages that cannot be loaded, counted per topic, partition and
    reason, with the offset range they span: where and why ingestion rejects data."""
    msgs = distinct_messages(of_topic(messages_from_table(spark, folder), "user-records", "user-records-retry"),
                             ["value"])
    bad = quarantine_reasons(msgs).where(F.col("reason").isNotNull())
    return bad.groupBy("topic", "partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))
