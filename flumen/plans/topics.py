"""Queries over the message-log dump ``topic_messages`` and the consumer log ``offset_commits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.functions.binary import utf8_text
from flumen.functions.records import field, has_three_fields, parse_int_id, record_fields
from flumen.functions.time import TEN_MINUTES, tumbling
from flumen.operators import topics as ops
from flumen.operators.history import person_periods
from flumen.operators.records import to_typed_rows
from flumen.operators.sketches import distinct_estimate
from flumen.sinks.console import print_lines
from flumen.sources.kafka import distinct_messages, messages_from_table, of_topic
from flumen.session import scratch_dir
from flumen.sources.progress import ProgressLog, resume
from flumen.sources.tables import read_table, table_path

PERSON_TOPIC = "user-records"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages_from_table(spark, folder)


def kafka_decode(spark: SparkSession, folder: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """One topic's messages with key and value decoded to text, keeping their log position."""
    msgs = distinct_messages(of_topic(_messages(spark, folder), topic), ["key", "value"])
    return msgs.select("partition", "offset", utf8_text("key").alias("key"),
                       utf8_text("value").alias("value"))


def message_values(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded value of every message, copies included; everything else dropped."""
    return _messages(spark, folder).select(utf8_text("value").alias("value"))


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Print the decoded value of every message (``null`` for tombstones), no row cap.

    Returns the printed lines as rows.
    """
    lines = _messages(spark, folder).select(
        F.coalesce(utf8_text("value"), F.lit("null")).alias("line"))
    print_lines(lines, "line")
    return lines


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once and how many copies each has."""
    return ops.duplicate_positions(_messages(spark, folder))


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM topic_messages
GROUP BY ALL HAVING count(*) > 1
"""


def key_skew_report(spark: SparkSession, folder: str, topic: str = PERSON_TOPIC,
                    k: int = 20) -> DataFrame:
    """The k keys carrying most of a topic's messages, with their share.

    The total is a scalar subquery over the per-key counts, whose shuffle
    Spark reuses for the main plan; the top-k is a per-task top-k plus a
    merge, so no task holds all keys.
    """
    msgs = distinct_messages(of_topic(_messages(spark, folder), topic), ["key"]).select("key")
    counts = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col("key").asc_nulls_last()).limit(k)
    return top.select("key", "n", (F.col("n") / total).alias("share"))


KEY_SKEW_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") key FROM topic_messages
           WHERE topic = 'user-records'),
c AS (SELECT key, count(*) AS n FROM m GROUP BY key)
SELECT key, n, n / (SELECT count(*) FROM m) AS share FROM c
ORDER BY n DESC, key ASC NULLS LAST LIMIT 20
"""


def late_message_report(spark: SparkSession, folder: str, delay_ms: int = 600_000) -> DataFrame:
    """Messages more than ``delay_ms`` older than the latest time seen before them in their partition."""
    return ops.late_messages(_messages(spark, folder), delay_ms)


LATE_MESSAGE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
s AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM m)
SELECT topic, "partition", "offset", "timestamp", max_before,
       (epoch_us(max_before) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM s WHERE "timestamp" < max_before - INTERVAL 10 MINUTE
"""


def partition_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: messages, offset range, time range, null values and null keys."""
    return ops.partition_summary(_messages(spark, folder))


PARTITION_TIME_RANGES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", max("timestamp") AS ts,
                  bool_or(value IS NULL) AS nv, bool_or(key IS NULL) AS nk
           FROM topic_messages GROUP BY ALL)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER (WHERE nv) AS null_values, count(*) FILTER (WHERE nk) AS null_keys
FROM m GROUP BY ALL
"""


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return ops.offset_gaps(_messages(spark, folder))


OFFSET_GAP_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM m)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far a stopped consumer's committed progress trails the end of each partition."""
    return ops.consumer_lag(_messages(spark, folder), read_table(spark, folder, "offset_commits"))


CONSUMER_LAG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
c AS (SELECT topic, "partition", arg_max(end_offset, batch_id) AS committed FROM offset_commits
      WHERE committed_at IS NOT NULL GROUP BY ALL)
SELECT topic, "partition", max("offset") + 1 AS log_end, any_value(committed) AS committed,
       max("offset") + 1 - any_value(committed) AS lag_offsets,
       count(*) FILTER (WHERE committed IS NULL OR "offset" >= committed) AS pending_messages
FROM m LEFT JOIN c USING (topic, "partition") GROUP BY topic, "partition"
"""


def topic_compaction(spark: SparkSession, folder: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """The latest value per key (greatest offset, then partition); tombstoned keys removed."""
    msgs = of_topic(_messages(spark, folder), topic).where(F.col("key").isNotNull())
    latest = ops.latest_per_key(msgs, ["key"], ["value"])
    return latest.where(F.col("value").isNotNull()).select("key", "value", "partition", "offset")


TOPIC_COMPACTION_SQL = """
WITH l AS (SELECT key, value, "partition", "offset" FROM topic_messages
           WHERE topic = 'user-records' AND key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) = 1)
SELECT key, value, "partition", "offset" FROM l WHERE value IS NOT NULL
"""


def _person_messages(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    """Person-record messages with their value split into ``parts``.

    ``dedup`` removes redelivered copies; steps that only take maxima (which
    copies cannot change) skip it and save a shuffle.
    """
    msgs = of_topic(_messages(spark, folder), PERSON_TOPIC)
    if dedup:
        msgs = distinct_messages(msgs, ["timestamp", "key", "value"])
    text = utf8_text("value")
    return msgs.select("partition", "offset", "timestamp", "key",
                       record_fields(text).alias("parts"))


def _well_formed(df: DataFrame) -> DataFrame:
    parts = F.col("parts")
    return (df.withColumn("id", parse_int_id(field(parts, 0)))
            .where(has_three_fields(parts) & F.col("id").isNotNull()))


def latest_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Current name and email per person id; the greatest (offset, partition) wins."""
    people = _well_formed(_person_messages(spark, folder, dedup=False)).select(
        "id", "partition", "offset", field(F.col("parts"), 1).alias("name"),
        field(F.col("parts"), 2).alias("email"))
    return ops.latest_per_key(people, ["id"], ["name", "email"]).select(
        "id", "name", "email", "partition", "offset")


def person_history_job(spark: SparkSession, folder: str, topic: str = PERSON_TOPIC) -> DataFrame:
    """Per person id, which name and email held from when to when, by producer time."""
    place = ("timestamp", "offset", "partition")
    values = of_topic(_messages(spark, folder), topic).select(*place, utf8_text("value").alias("value"))
    return person_periods(to_typed_rows(values, keep=place))


def messages_per_window(spark: SparkSession, folder: str, size: str = TEN_MINUTES) -> DataFrame:
    """Messages, distinct keys and tombstones per topic and window of producer time."""
    msgs = _messages(spark, folder).withColumn("tombstone", F.col("value").isNull())
    msgs = distinct_messages(msgs, ["timestamp", "key", "tombstone"])
    w = tumbling("timestamp", size)
    out = msgs.groupBy("topic", w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
        F.count_if("tombstone").alias("null_values"))
    return out.select("topic", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "messages", "keys", "null_values")


MESSAGES_PER_WINDOW_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, time_bucket(INTERVAL 10 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 MINUTE AS window_end,
       count(*) AS messages, count(DISTINCT key) AS keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM m GROUP BY ALL
"""


def _timed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Producer time and person id of each well-formed message; ids are parsed before
    copies are removed, so that no message text is shuffled."""
    people = _well_formed(_person_messages(spark, folder, dedup=False))
    return people.select("partition", "offset", "timestamp", "id").distinct()


def distinct_ids_per_window(spark: SparkSession, folder: str, size: str = TEN_MINUTES) -> DataFrame:
    """Well-formed messages and distinct person ids per window of producer time."""
    people = _timed_ids(spark, folder)
    out = people.groupBy(tumbling("timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("distinct_ids"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "distinct_ids")


def approx_distinct_ids_per_window(spark: SparkSession, folder: str, size: str = TEN_MINUTES) -> DataFrame:
    """Estimated distinct person ids per window from Theta sketches.

    Exact up to 16,384 ids per window, about 0.8% relative standard error
    above; sketches merge map-side, so a window's state stays bounded
    whatever its traffic.
    """
    people = _timed_ids(spark, folder)
    out = people.groupBy(tumbling("timestamp", size).alias("w")).agg(
        distinct_estimate("id").alias("distinct_ids_est"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "distinct_ids_est")


def restart_from_commits_job(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Messages a restarted consumer must process: those at or after each
    partition's last committed end offset (a planned, uncommitted batch is read again).

    The new batch is recorded in ``log_dir``, so that the next restart with the
    same folder goes on after it."""
    work = scratch_dir(spark, "resume")
    log = ProgressLog(spark, log_dir or f"{work}/log", history=[table_path(folder, "offset_commits")])
    todo = resume(_messages(spark, folder), log, f"{work}/staged")
    return todo.select("topic", "partition", "offset", utf8_text("value").alias("value"))
