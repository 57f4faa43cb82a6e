"""Streaming ingestion of person records and text, as ``foreachBatch`` jobs.

Every job keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  Sinks run inside ``foreachBatch``:
each micro-batch is an ordinary DataFrame, written with batch writers.  A
message that is delivered again, in the same batch or a later one, counts
once: a ledger beside the checkpoint holds the positions of earlier batches.
Delivery is at least once: a batch replayed after a crash replaces its own
earlier attempt.  File-backed outputs (documents, cells, quarantine, printed
records) have a ``batch_id=<n>`` folder per micro-batch, relational tables a
``load`` partition; a table without that column may get a replayed batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.functions.binary import utf8_text
from flumen.functions.records import field, has_three_fields, parse_int_id, record_fields
from flumen.functions.text import ASCII_WORD, words
from flumen.functions.time import TEN_MINUTES, tumbling, utc_wall_clock
from flumen.operators.records import person_cells, record_problem, to_typed_rows, typed_rows_and_problems
from flumen.operators.words import blank_line_count, count_words, match_counts
from flumen.sinks.cells import CellStore
from flumen.sinks.console import print_lines
from flumen.sinks.documents import DocumentCollection
from flumen.sinks.keyed import DELETED, KeyedTable
from flumen.sinks.relational import append_by_position, load_name
from flumen.sinks.text import write_windowed_text
from flumen.sources.kafka import MESSAGE_SCHEMA, POSITION
from flumen.sources.tables import is_directory
from flumen.streaming.counters import add_counts
from flumen.streaming.ledger import BatchTables, first_deliveries, newest_per_key
from flumen.streaming.runner import start

# Fills a store with the rows of a micro-batch, given the rows and the batch's id.
Writer = Callable[[DataFrame, int], None]


def _person_fields(batch: DataFrame) -> DataFrame:
    """Decoded value, its fields 1-3 and a reason for messages that cannot be stored.

    Decoding and splitting are steps of their own, so that each runs once a row.
    """
    split = (batch.select(*POSITION, utf8_text("value").alias("value"))
             .withColumn("parts", record_fields("value")))
    parts = F.col("parts")
    rid = field(parts, 0)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~has_three_fields(parts), F.lit("too_few_fields"))
              .when(rid == "", F.lit("empty_id")))
    return split.select(*POSITION, "value", rid.alias("id"), field(parts, 1).alias("name"),
                        field(parts, 2).alias("email"), reason.alias("reason"))


def batch_folder(folder: str, batch_id: int) -> str:
    """Where a micro-batch writes: replays of a batch overwrite their own folder."""
    return f"{folder}/batch_id={batch_id}"


def _positions(checkpoint: str) -> str:
    """Where a job keeps the positions it has handled: beside its checkpoint."""
    return f"{checkpoint.rstrip('/')}-positions"


def _quarantine(rows: DataFrame, quarantine_dir: str | None, batch_id: int) -> None:
    if quarantine_dir:
        (rows.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")
         .write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id)))


def console(messages: DataFrame, checkpoint: str, record_dir: str | None = None,
            trigger: dict | None = None):
    """Print every message value (``null`` for tombstones) as it arrives.

    ``record_dir`` optionally keeps the printed values as text-valued Parquet.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, ["value"], _positions(checkpoint), batch_id)
        try:
            values = fresh.select(utf8_text("value").alias("value"))
            print_lines(values, "value")
            if record_dir:
                values.write.mode("overwrite").parquet(batch_folder(record_dir, batch_id))
        finally:
            fresh.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def to_wide_column(messages: DataFrame, store: CellStore, checkpoint: str,
                   quarantine_dir: str | None = None, trigger: dict | None = None):
    """Person records into the wide-column store: row key the id as written,
    cells ``info:name`` and ``info:email``; per row key the message with the
    greatest (offset, partition) wins, across all micro-batches.

    The winner per row key lives in the streaming state (one row per key,
    partially aggregated before the state store, so a hot key costs one row
    per task).  In update mode a batch emits only keys whose winner changed,
    and those cells are written with a newer version.  Malformed messages
    are quarantined by a second query with its own checkpoint.  Returns the
    started queries.
    """
    rows = _person_fields(messages)
    winners = (rows.where(F.col("reason").isNull())
               .groupBy("id").agg(F.max(F.struct("offset", "partition", "name", "email")).alias("w")))

    def write_cells(df: DataFrame, batch_id: int) -> None:
        writes = df.select(F.struct("w.offset", "w.partition").alias("_order"),
                           F.encode("id", "UTF-8").alias("row_key"),
                           person_cells(F.col("w.name"), F.col("w.email")).alias("cells"))
        store.put(writes, order_col="_order", batch_id=batch_id)

    queries = [start(winners.writeStream.outputMode("update").foreachBatch(write_cells),
                     f"{checkpoint}/cells", trigger)]
    if quarantine_dir:
        queries.append(_quarantine_stream(rows, quarantine_dir, f"{checkpoint}/quarantine", trigger))
    return queries


def _quarantine_stream(rows: DataFrame, quarantine_dir: str, checkpoint: str, trigger: dict | None):
    """Set aside the messages that have a ``reason``, each one once."""
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, ["value", "reason"], _positions(checkpoint), batch_id)
        try:
            _quarantine(fresh, quarantine_dir, batch_id)
        finally:
            fresh.unpersist()
    return start(rows.where(F.col("reason").isNotNull()).writeStream.foreachBatch(batch), checkpoint, trigger)


def _person_changes(messages: DataFrame) -> DataFrame:
    """Each message as a person's new row or deletion, or with a reason why it is neither."""
    text, gone = utf8_text("value"), F.col("value").isNull()
    parts, key = record_fields(text), parse_int_id(utf8_text("key"))
    reason = F.when(gone, F.when(key.isNull(), F.lit("no_id"))).otherwise(record_problem(text, parts))
    return messages.select(*POSITION, text.alias("value"),
                           F.when(gone, key).otherwise(parse_int_id(field(parts, 0))).alias("id"),
                           field(parts, 1).alias("name"), field(parts, 2).alias("email"),
                           gone.alias(DELETED), reason.alias("reason"))


def to_current_people(messages: DataFrame, people: KeyedTable, checkpoint: str,
                      quarantine_dir: str | None = None, trigger: dict | None = None):
    """Keep a table of people current: the newest record of an id replaces its rows, a
    message without a value deletes them.

    Per id the message with the greatest (offset, partition) wins, across all
    micro-batches; the streaming state holds one winner per id.  A batch
    changes the table in one step, and a replayed batch is left out.  Messages
    that are neither a record nor a deletion are set aside by a second query
    with its own checkpoint.  Returns the started queries.
    """
    rows = _person_changes(messages)
    winners = (rows.where(F.col("reason").isNull()).groupBy("id")
               .agg(F.max(F.struct("offset", "partition", DELETED, "name", "email")).alias("last")))

    def batch(df: DataFrame, batch_id: int) -> None:
        changes = df.select("id", "last.name", "last.email", f"last.{DELETED}").persist()
        try:
            people.apply(changes, checkpoint, batch_id)
        finally:
            changes.unpersist()

    queries = [start(winners.writeStream.outputMode("update").foreachBatch(batch), f"{checkpoint}/people", trigger)]
    if quarantine_dir:
        queries.append(_quarantine_stream(rows, quarantine_dir, f"{checkpoint}/quarantine", trigger))
    return queries


ARCHIVED = ["topic", "partition", "offset", "day", "key", "value", "timestamp", "timestampType"]


def archive(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Every message once and byte for byte into Parquet files, in a folder per topic and UTC day.

    A late message goes to the folder of its own day.  ``read_archive`` gives
    the messages back in the layout of their topic.
    """
    columns = [c for c in MESSAGE_SCHEMA.names if c not in POSITION]

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, columns, _positions(checkpoint), batch_id)
        try:
            dated = fresh.select("*", utc_wall_clock(F.col("timestamp")).cast("date").alias("day"), F.lit(batch_id).alias("batch_id"))
            # A rebalanced write gives a large day several files and small days one.
            (dated.hint("rebalance", "topic", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("topic", "day", "batch_id").parquet(folder))
        finally:
            fresh.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived messages, with the ``day`` of each."""
    kinds = {f.name: f.dataType.simpleString() for f in MESSAGE_SCHEMA} | {"day": "date"}
    schema = ", ".join(f"{c} {kinds[c]}" for c in ARCHIVED)
    if not is_directory(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(folder).select(*ARCHIVED)


def to_relational(messages: DataFrame, table: str, checkpoint: str,
                  quarantine_dir: str | None = None, trigger: dict | None = None):
    """Person records into relational ``table`` as typed rows bound by position.

    The target's columns are read before the stream starts, so a missing
    table fails the job before any write.
    """
    spark = messages.sparkSession
    spark.table(table).columns

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, ["value"], _positions(checkpoint), batch_id)
        checked = typed_rows_and_problems(fresh.select(*POSITION, utf8_text("value").alias("value"))).persist()
        try:
            if quarantine_dir:
                (checked.where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")
                 .write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id)))
            good = checked.where(F.col("reason").isNull()).select(
                F.col("_id").alias("id"), F.col("_name").alias("name"), F.col("_email").alias("email"))
            append_by_position(good, table, load_name(checkpoint, batch_id))
            spark.catalog.refreshTable(table)  # the batch runs in a session of its own
        finally:
            checked.unpersist()
            fresh.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def to_documents(messages: DataFrame, collection: DocumentCollection, checkpoint: str,
                 quarantine_dir: str | None = None, trigger: dict | None = None):
    """Person records into a document collection, one new document per well-formed
    message (id kept as literal text, even empty); others are quarantined."""
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, ["value"], _positions(checkpoint), batch_id)
        rows = _person_fields(fresh).persist()
        try:
            bad = F.col("reason").isNotNull() & (F.col("reason") != "empty_id")
            if quarantine_dir:
                (rows.where(bad).select(*POSITION, "value", "reason")
                 .write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id)))
            collection.insert(rows.where(~bad | F.col("reason").isNull()), batch_id)
        finally:
            rows.unpersist()
            fresh.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def to_external_stores(messages: DataFrame, wide_column: Writer, relational: Writer, documents: Writer,
                       checkpoint: str, quarantine_dir: str | None = None, trigger: dict | None = None):
    """Person records into three stores, each through a writer that the caller supplies.

    A writer is called with a DataFrame and the micro-batch's id, once per
    batch, and again with the same id if the batch is replayed:

    * ``wide_column``: ``_order, row_key, cells``, one row per row key whose
      newest message arrived in this batch (as ``write_with_client`` takes);
    * ``relational``: ``id INT, name, email`` (as ``jdbc_append_by_position`` takes);
    * ``documents``: ``id, name, email`` as text (as ``insert_with_client`` takes).

    Malformed messages reach no store and are set aside in ``quarantine_dir``.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = first_deliveries(df, ["value"], _positions(checkpoint), batch_id, _person_fields)
        good = rows.where(F.col("reason").isNull() | (F.col("reason") == "empty_id"))
        newest = newest_per_key(good.where(F.col("id") != "").select("id", "offset", "partition", "name", "email"),
                                "id", f"{checkpoint.rstrip('/')}-newest", batch_id)
        try:
            if quarantine_dir:
                (rows.where(F.col("reason") != "empty_id").select(*POSITION, "value", "reason")
                 .write.mode("overwrite").parquet(batch_folder(quarantine_dir, batch_id)))
            wide_column(newest.select(F.struct("offset", "partition").alias("_order"),
                                      F.encode("id", "UTF-8").alias("row_key"),
                                      person_cells(F.col("name"), F.col("email")).alias("cells")), batch_id)
            relational(to_typed_rows(good, fields=F.array("id", "name", "email")), batch_id)
            documents(good.select("id", "name", "email"), batch_id)
        finally:
            newest.unpersist()
            rows.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def fan_out(messages: DataFrame, store: CellStore, collection: DocumentCollection, checkpoint: str,
            trigger: dict | None = None):
    """Each well-formed person record to both the wide-column store and the
    document collection; the batch is read once and cached for both writes.

    An older message of a row key that arrives in a later batch becomes a
    document, but leaves the newer cells as they are."""
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, ["value"], _positions(checkpoint), batch_id)
        rows = _person_fields(fresh).where(F.col("reason").isNull()).persist()
        newest = newest_per_key(rows.select("id", "offset", "partition", "name", "email"), "id",
                                f"{checkpoint.rstrip('/')}-newest", batch_id)
        try:
            writes = newest.select(F.struct("offset", "partition").alias("_order"),
                                 F.encode("id", "UTF-8").alias("row_key"),
                                 person_cells(F.col("name"), F.col("email")).alias("cells"))
            store.put(writes, order_col="_order", batch_id=batch_id)
            collection.insert(rows, batch_id)
        finally:
            for held in (newest, rows, fresh):
                held.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def merge_with_files(messages: DataFrame, file_lines: DataFrame, checkpoint: str,
                     record_dir: str | None = None, trigger: dict | None = None):
    """One stream of the topic's non-null values and the lines of a file stream,
    duplicates kept, each row printed; one checkpoint covers both sources."""
    topic_values = messages.where(F.col("value").isNotNull()).select(
        *POSITION, utf8_text("value").alias("value"))
    lines = file_lines.select(F.lit(None).cast("string").alias("topic"),
                              F.lit(None).cast("int").alias("partition"),
                              F.lit(None).cast("bigint").alias("offset"), "value")
    merged = topic_values.unionByName(lines)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()  # both branches below read it
        fresh = first_deliveries(df.where(F.col("topic").isNotNull()), ["value"], _positions(checkpoint), batch_id)
        values = fresh.select("value").unionByName(df.where(F.col("topic").isNull()).select("value")).persist()
        try:
            print_lines(values, "value")
            if record_dir:
                values.write.mode("overwrite").parquet(batch_folder(record_dir, batch_id))
        finally:
            for held in (values, fresh, df):
                held.unpersist()
    return start(merged.writeStream.foreachBatch(batch), checkpoint, trigger)


def windowed_counts(lines: DataFrame, out_dir: str, checkpoint: str, size: str = TEN_MINUTES,
                    delay: str = "0 seconds", ts_col: str = "ts", dedup_col: str | None = "line_id",
                    trigger: dict | None = None):
    """Word counts per event-time window, each window emitted once the watermark
    (greatest time seen minus ``delay``) passes its end; later lines are dropped.

    Redeliveries sharing ``dedup_col`` are removed within the watermark, so
    the deduplication state is bounded too.  ``blank_line_counter`` counts the
    blank lines among the same input.
    """
    src = lines.where(F.col(ts_col).isNotNull()).withWatermark(ts_col, delay)
    if dedup_col:
        src = src.dropDuplicatesWithinWatermark([dedup_col])
    counts = (src.select(tumbling(ts_col, size).alias("w"), F.explode(words("value")).alias("word"))
              .groupBy("w", "word").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"))
    return start(counts.writeStream.outputMode("append").format("parquet").option("path", out_dir),
                 checkpoint, trigger)


def windowed_count_folders(lines: DataFrame, out_dir: str, checkpoint: str, size: str = TEN_MINUTES,
                           delay: str = "0 seconds", shards: int = 3, ts_col: str = "ts",
                           dedup_col: str | None = "line_id", trigger: dict | None = None):
    """Windowed word counts of a stream written as ``'word: n'`` lines into one
    dated folder per window (at most ``shards`` files),
    each window written once its watermark passes.  A replayed batch rewrites
    the same window folders."""
    src = lines.where(F.col(ts_col).isNotNull()).withWatermark(ts_col, delay)
    if dedup_col:
        src = src.dropDuplicatesWithinWatermark([dedup_col])
    counts = (src.select(tumbling(ts_col, size).alias("w"), F.explode(words("value")).alias("word"))
              .groupBy("w", "word").agg(F.count(F.lit(1)).alias("n")))

    def batch(df: DataFrame, batch_id: int) -> None:
        formatted = df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                              F.concat("word", F.lit(": "), F.col("n").cast("string")).alias("line"))
        write_windowed_text(formatted, out_dir, col="line", shards=shards, replace_windows=True)
    return start(counts.writeStream.outputMode("append").foreachBatch(batch), checkpoint, trigger)


def blank_line_counter(lines: DataFrame, counters: str, checkpoint: str, text_col: str = "value",
                       trigger: dict | None = None):
    """Count the blank lines of a stream as ``emptyLines`` in the counters file ``counters``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        add_counts(df.sparkSession, counters, batch_id, blank_line_count(df, text_col).first().asDict())
    return start(lines.select(text_col).writeStream.foreachBatch(batch), checkpoint, trigger)


def word_match_counter(lines: DataFrame, counters: str, checkpoint: str, word_pattern: str, text_col: str = "value",
                       pattern: str = ASCII_WORD, trigger: dict | None = None):
    """Count the distinct words of a stream that match ``word_pattern`` as a whole, and the others.

    A word counts once, in the batch that brings it first; the streaming state
    holds the words seen.  The counters are ``matchedWords`` and ``unmatchedWords``.
    """
    found = lines.select(F.explode(words(text_col, pattern)).alias("word")).dropDuplicates(["word"])

    def batch(df: DataFrame, batch_id: int) -> None:
        add_counts(df.sparkSession, counters, batch_id, match_counts(df, word_pattern).first().asDict())
    return start(found.writeStream.foreachBatch(batch), checkpoint, trigger)


def _count_tables(spark: SparkSession, out_dir: str, merge=F.max) -> BatchTables:
    return BatchTables(spark, out_dir, "word string, n bigint", lambda rows: rows.groupBy("word").agg(merge("n").alias("n")))


def running_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, text_col: str = "value",
                        pattern: str = ASCII_WORD, trigger: dict | None = None):
    """A running count of every word, kept in the checkpoint's state store.

    Each batch writes only the words whose count it changed, into a folder of
    its own, so readers never find the table missing; ``read_running_counts``
    gives the current count of every word.
    """
    counts = (lines.select(F.explode(words(text_col, pattern)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def batch(df: DataFrame, batch_id: int) -> None:
        tables = _count_tables(df.sparkSession, out_dir)
        tables.before(batch_id)  # merges old batches from time to time
        tables.write(df, batch_id)
    return start(counts.writeStream.outputMode("update").foreachBatch(batch), checkpoint, trigger)


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest count of every word; counts only grow, so that is the greatest."""
    return _count_tables(spark, out_dir).read()


def message_word_counts(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Word counts over the text values of a topic, each message once however often it comes.

    Each batch writes the counts of its own new messages;
    ``read_message_word_counts`` adds them up.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, ["value"], _positions(checkpoint), batch_id)
        try:
            tables = _count_tables(df.sparkSession, out_dir, F.sum)
            tables.before(batch_id)
            tables.write(count_words(fresh.select(utf8_text("value").alias("value"))), batch_id)
        finally:
            fresh.unpersist()
    return start(messages.writeStream.foreachBatch(batch), checkpoint, trigger)


def read_message_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _count_tables(spark, out_dir, F.sum).read()


def record_values(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Every decoded message value, copies included, appended batch by batch."""
    values = messages.select(utf8_text("value").alias("value"))
    return start(values.writeStream.format("parquet").option("path", out_dir), checkpoint, trigger)
