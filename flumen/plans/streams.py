"""Streaming queries over the tables of a folder, each read as a file stream.

Each function runs its job with an ``availableNow`` trigger (everything
present, then stop), keeping checkpoints and outputs under the shared
checkpoint folder, and returns the job's output read back from its sink.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from flumen.functions.binary import utf8_text
from flumen.operators.cells import CELL, cells_to_rows
from flumen.operators.checks import assert_same_bag
from flumen.plans.cells import store_over
from flumen.plans.jobs import DEFAULT_PATTERN
from flumen.plans.windows import event_time_counts
from flumen.session import scratch_dir
from flumen.sinks.cells import CellStore
from flumen.sinks.documents import DocumentCollection
from flumen.sinks.text import parse_count_lines, read_windowed_text
from flumen.sources.kafka import messages_from_table, of_topic
from flumen.sources.tables import stream_table
from flumen.streaming import jobs
from flumen.streaming.counters import counter_totals

log = logging.getLogger("flumen.streams")

PERSON_TOPIC = "user-records"
LOG_TOPIC = "audit-lines"
TIMED_LINES_SCHEMA = "line_id bigint, ts timestamp, arrived_at timestamp, value string"
RECORD_LINES_SCHEMA = "path string, line_no bigint, value string"


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows a stream wrote into per-batch folders (folder names add no columns)."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def _wait(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def topic_stream(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return of_topic(messages_from_table(spark, folder, streaming=True), topic)


def stream_to_console_job(spark: SparkSession, folder: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """Print every message value of ``topic`` as it streams in; returns the printed values."""
    work = scratch_dir(spark, "console-stream")
    _wait(jobs.console(topic_stream(spark, folder, topic), f"{work}/checkpoint", f"{work}/printed"))
    return read_batches(spark, f"{work}/printed", "value string")


def stream_to_wide_column_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream person records into the wide-column store; returns its live cells afterwards."""
    store = store_over(spark, folder)
    work = scratch_dir(spark, "cells-stream")
    for q in jobs.to_wide_column(topic_stream(spark, folder, PERSON_TOPIC), store,
                                 f"{work}/checkpoint", f"{work}/quarantine"):
        _wait(q)
    return store.live().select(*CELL, "value")


def stream_to_document_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream person records into an empty document collection; returns the collection."""
    work = scratch_dir(spark, "documents-stream")
    collection = DocumentCollection(spark, f"{work}/collection")
    _wait(jobs.to_documents(topic_stream(spark, folder, PERSON_TOPIC), collection,
                            f"{work}/checkpoint", f"{work}/quarantine"))
    return collection.read()


def fan_out_to_two_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the person topic once and write each well-formed record to both stores;
    returns the rows both received (the document collection)."""
    work = scratch_dir(spark, "fan-out")
    store = CellStore(spark, f"{work}/cells")
    collection = DocumentCollection(spark, f"{work}/collection")
    _wait(jobs.fan_out(topic_stream(spark, folder, PERSON_TOPIC), store, collection, f"{work}/checkpoint"))
    return collection.read()


def external_store_delivery_job(spark: SparkSession, folder: str, writers: dict[str, jobs.Writer] | None = None,
                                work: str | None = None) -> DataFrame | None:
    """Stream person records into three stores through ``writers`` (``wide_column``, ``relational``, ``documents``).

    Without writers, the stores are tables of files, and what they hold
    afterwards is returned as (store, id, name, email).
    """
    work = work or scratch_dir(spark, "delivery")
    messages = topic_stream(spark, folder, PERSON_TOPIC)
    if writers:
        _wait(jobs.to_external_stores(messages, **writers, checkpoint=f"{work}/checkpoint",
                                      quarantine_dir=f"{work}/quarantine"))
        return None
    store, collection = CellStore(spark, f"{work}/cells"), DocumentCollection(spark, f"{work}/collection")
    _wait(jobs.to_external_stores(
        messages, lambda rows, batch: store.put(rows, order_col="_order", batch_id=batch),
        lambda rows, batch: rows.write.mode("overwrite").parquet(jobs.batch_folder(f"{work}/people", batch)),
        collection.insert, f"{work}/checkpoint", f"{work}/quarantine"))
    held = {"wide_column": cells_to_rows(store.versions()), "document": collection.read(),
            "relational": read_batches(spark, f"{work}/people", "id int, name string, email string")}
    parts = [rows.select(F.lit(name).alias("store"), F.col("id").cast("string").alias("id"), "name", "email")
             for name, rows in held.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merge_stream_and_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the person topic's values with the exported record lines read as a
    file stream; every row printed, duplicates kept."""
    work = scratch_dir(spark, "merge")
    files = stream_table(spark, folder, "record_lines", spark_schema(spark, RECORD_LINES_SCHEMA))
    _wait(jobs.merge_with_files(topic_stream(spark, folder, PERSON_TOPIC), files,
                                f"{work}/checkpoint", f"{work}/printed"))
    return read_batches(spark, f"{work}/printed", "value string")


def spark_schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def stream_windowed_count_job(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Word counts per ten-minute window of timed lines read as a stream; each
    window is written to its dated folder once the watermark passes it.
    Returns the written counts read back from the folders."""
    work = scratch_dir(spark, "windowed-stream")
    lines = stream_table(spark, folder, "timed_lines", spark_schema(spark, TIMED_LINES_SCHEMA))
    for query in (jobs.windowed_count_folders(lines, f"{work}/out", f"{work}/checkpoint", delay=delay),
                  jobs.blank_line_counter(lines, f"{work}/counters", f"{work}/checkpoint-lines")):
        _wait(query)
    log.info("windowed stream counters %s", counter_totals(spark, f"{work}/counters"))
    try:
        return parse_count_lines(read_windowed_text(spark, f"{work}/out"))
    except AnalysisException:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, word string, n bigint")


def running_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over timed lines arriving as a stream (every delivery counts)."""
    work = scratch_dir(spark, "running-count")
    lines = stream_table(spark, folder, "timed_lines", spark_schema(spark, TIMED_LINES_SCHEMA))
    _wait(jobs.running_word_counts(lines, f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_running_counts(spark, f"{work}/out")


def topic_word_count_stream(spark: SparkSession, folder: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Word counts over the text values of a log topic read as a stream, redelivered copies counted once."""
    work = scratch_dir(spark, "topic-count")
    _wait(jobs.message_word_counts(topic_stream(spark, folder, topic), f"{work}/out", f"{work}/checkpoint"))
    return jobs.read_message_word_counts(spark, f"{work}/out")


def topic_archive_job(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive all topics as they stream in, every message once; returns the archive.

    A later run with the same ``archive`` folder goes on where the last one stopped.
    """
    archive = archive or f"{scratch_dir(spark, 'archive')}/messages"
    _wait(jobs.archive(messages_from_table(spark, folder, streaming=True), archive, f"{archive}-checkpoint"))
    return jobs.read_archive(spark, archive)


def stream_counters_job(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN,
                        work: str | None = None) -> DataFrame:
    """Blank lines and distinct words that match ``pattern`` or not, over text lines arriving as a stream.

    A later run with the same ``work`` folder goes on counting.
    """
    work = work or scratch_dir(spark, "counters")
    lines = stream_table(spark, folder, "text_lines", spark_schema(spark, RECORD_LINES_SCHEMA))
    for query in (jobs.blank_line_counter(lines, f"{work}/lines", f"{work}/checkpoint-lines"),
                  jobs.word_match_counter(lines, f"{work}/words", f"{work}/checkpoint-words", pattern)):
        _wait(query)
    totals = counter_totals(spark, f"{work}/lines", f"{work}/words")
    return spark.createDataFrame([(name, totals.get(name, 0)) for name in ("emptyLines", "matchedWords", "unmatchedWords")],
                                 "counter string, n bigint")


def stream_batch_agreement(spark: SparkSession, folder: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """Differences between the topic decoded as a stream and read at once.

    The stream is run twice on one checkpoint; the restart must add nothing.
    Fails when they differ.  Rows: ``side`` ('stream_only' or 'batch_only') and
    ``value``; none when equal.
    """
    work = scratch_dir(spark, "agreement")
    for _ in range(2):
        _wait(jobs.record_values(topic_stream(spark, folder, topic), f"{work}/out", f"{work}/checkpoint"))
    streamed = spark.read.schema("value string").parquet(f"{work}/out")
    batch = of_topic(messages_from_table(spark, folder), topic).select(utf8_text("value").alias("value"))
    diff = assert_same_bag(streamed, batch)
    return diff.select(F.when(F.col("side") == "surplus", "stream_only").otherwise("batch_only").alias("side"),
                       "value")


TIMED_LINE_WORD_COUNTS_SQL = ("SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(value, "
                                 "'[a-zA-Z'']+')) AS word FROM timed_lines) GROUP BY word")
NO_DIFFERENCES_SQL = "SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS value WHERE false"


def stream_late_drop_report(spark: SparkSession, folder: str, delay: str = "0 seconds") -> DataFrame:
    """Per window: word occurrences counted in batch versus emitted by the
    watermarked stream, the difference the stream dropped as late, and whether
    the stream emitted the window at all (windows still open when the input
    ends are not)."""
    streamed = stream_windowed_count_job(spark, folder, delay)
    batch = event_time_counts(spark, folder)
    keys = ["window_start", "window_end"]
    b = batch.groupBy(*keys).agg(F.sum("n").alias("batch_words"))
    s = streamed.groupBy(*keys).agg(F.sum("n").alias("stream_words"))
    joined = b.join(s, keys, "full")
    return joined.select(*keys, F.coalesce("batch_words", F.lit(0)).cast("bigint").alias("batch_words"),
                         F.coalesce("stream_words", F.lit(0)).cast("bigint").alias("stream_words"),
                         (F.coalesce("batch_words", F.lit(0)) - F.coalesce("stream_words", F.lit(0)))
                         .cast("bigint").alias("dropped_words"),
                         F.col("stream_words").isNotNull().alias("emitted"))
