"""Reports over a message log in Kafka's column layout.

Topic partitions are few and can be very large (one may hold a third of all
messages), so nothing here windows or groups by a whole partition at once:
offset-ordered scans run per *offset bucket* (``offset // bucket_size``) with
a small per-bucket summary carrying state across bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flumen.sources.kafka import POSITION

PARTITION = ["topic", "partition"]
# Rows per offset bucket: bounds the rows one window task sorts.
DEFAULT_BUCKET = 1 << 20


def duplicate_positions(messages: DataFrame) -> DataFrame:
    """Positions (topic, partition, offset) delivered more than once, with ``copies``."""
    return (messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per partition: distinct messages, offset and time ranges, null values and keys.

    Two aggregation levels: first per position (which also removes copies and
    spreads a hot partition over all tasks), then per partition on the much
    smaller result.
    """
    per_pos = messages.groupBy(*POSITION).agg(
        F.max("timestamp").alias("ts"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"))
    return per_pos.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.sum("null_key").cast("bigint").alias("null_keys"))


def offset_gaps(messages: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Missing offset ranges between consecutive distinct offsets of each partition.

    Gaps inside an offset bucket come from ``lead`` within the bucket; gaps
    that straddle buckets come from the per-bucket min/max summary.
    """
    b = F.floor(F.col("offset") / F.lit(bucket_size)).alias("bucket")
    pos = messages.select(*PARTITION, "offset", b)
    w = Window.partitionBy(*PARTITION, "bucket").orderBy("offset")
    inner = (pos.withColumn("next", F.lead("offset").over(w))
             .where(F.col("next") - F.col("offset") > 1)
             .select(*PARTITION, F.col("offset").alias("a"), F.col("next").alias("b")))
    buckets = pos.groupBy(*PARTITION, "bucket").agg(F.min("offset").alias("lo"),
                                                    F.max("offset").alias("hi"))
    wb = Window.partitionBy(*PARTITION).orderBy("bucket")
    across = (buckets.withColumn("next_lo", F.lead("lo").over(wb))
              .where(F.col("next_lo") - F.col("hi") > 1)
              .select(*PARTITION, F.col("hi").alias("a"), F.col("next_lo").alias("b")))
    gaps = inner.unionByName(across).distinct()
    return gaps.select(*PARTITION, (F.col("a") + 1).alias("gap_start"),
                       (F.col("b") - 1).alias("gap_end"),
                       (F.col("b") - F.col("a") - 1).alias("missing"))


def late_messages(messages: DataFrame, delay_ms: int,
                  bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Messages whose time is more than ``delay_ms`` before the latest time seen
    earlier (smaller offset) in their partition.

    ``max_before`` is a prefix maximum in offset order, computed as the
    maximum of earlier buckets (a small summary, joined back) and of earlier
    offsets in the same bucket (a range frame, so copies of a message never
    count as earlier).
    """
    b = F.floor(F.col("offset") / F.lit(bucket_size))
    msgs = messages.select(*PARTITION, "offset", "timestamp", b.alias("bucket"))
    per_bucket = msgs.groupBy(*PARTITION, "bucket").agg(F.max("timestamp").alias("bucket_max"))
    wb = Window.partitionBy(*PARTITION).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*PARTITION, "bucket", F.max("bucket_max").over(wb).alias("prior_max"))
    w = (Window.partitionBy(*PARTITION, "bucket").orderBy("offset")
         .rangeBetween(Window.unboundedPreceding, -1))
    scanned = (msgs.join(prior, [*PARTITION, "bucket"], "left")
               .withColumn("local_max", F.max("timestamp").over(w)))
    max_before = F.greatest("prior_max", "local_max")
    late = (scanned.withColumn("max_before", max_before)
            .where(F.col("timestamp") < F.col("max_before") - F.expr(f"INTERVAL {int(delay_ms)} MILLISECONDS"))
            .distinct())
    lateness = (F.unix_millis("max_before") - F.unix_millis("timestamp")).alias("lateness_ms")
    return late.select(*POSITION, "timestamp", "max_before", lateness)


def latest_committed(commits: DataFrame) -> DataFrame:
    """Per partition: ``committed``, the end offset of the committed batch with the greatest id."""
    done = commits.where(F.col("committed_at").isNotNull())
    return done.groupBy(*PARTITION).agg(
        F.max_by("end_offset", "batch_id").alias("committed"),
        F.max("batch_id").alias("last_batch"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition of the log: end, committed offset, lag and pending messages.

    The commit summary has one row per partition; AQE broadcasts it when its
    measured size is small, and falls back to a shuffle join otherwise.
    """
    positions = messages.select(*POSITION).distinct()
    joined = positions.join(latest_committed(commits).drop("last_batch"), PARTITION, "left")
    pending = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
    out = joined.groupBy(*PARTITION).agg(
        (F.max("offset") + 1).alias("log_end"),
        F.first("committed", ignorenulls=True).alias("committed"),
        F.count_if(pending).alias("pending_messages"))
    return out.select(*PARTITION, "log_end", "committed",
                      (F.col("log_end") - F.col("committed")).alias("lag_offsets"),
                      "pending_messages")


def resume_messages(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages at or after each partition's committed position (all of an
    uncommitted partition), one row per position.

    The resume offsets, one per topic partition, become a filter of the scan,
    so handled messages are skipped in the files instead of joined."""
    done = F.lit(False)
    for row in latest_committed(commits).collect():
        done = done | ((F.col("topic") == row["topic"]) & (F.col("partition") == row["partition"])
                       & (F.col("offset") < row["committed"]))
    return messages.where(~done).distinct()


def latest_per_key(messages: DataFrame, key_cols: list[str], payload: list[str]) -> DataFrame:
    """For each key the message with the greatest (offset, partition), with ``payload``.

    ``max`` of a struct aggregates partially on every task, so a hot key costs
    one row per task in the shuffle.
    """
    best = F.max(F.struct("offset", "partition", *payload)).alias("_best")
    return (messages.groupBy(*key_cols).agg(best)
            .select(*key_cols, *[F.col(f"_best.{c}").alias(c) for c in payload],
                    F.col("_best.partition").alias("partition"),
                    F.col("_best.offset").alias("offset")))
