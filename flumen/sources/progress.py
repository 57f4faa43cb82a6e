"""A stream consumer's progress log: one row per micro-batch and partition.

Rows are ``(batch_id, topic, partition, start_offset, end_offset,
committed_at)``; ``committed_at`` is null for a batch that was planned but
never committed.  The log is a set of Parquet folders: earlier history
(read-only) plus a folder that new entries are appended to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from flumen.operators.topics import PARTITION, latest_committed, resume_messages

LOG_SCHEMA = ("batch_id bigint, topic string, partition int, start_offset bigint, "
              "end_offset bigint, committed_at timestamp")


class ProgressLog:
    def __init__(self, spark: SparkSession, append_path: str, history: Iterable[str] = ()):
        self.spark = spark
        self.append_path = append_path
        self.history = list(history)

    def entries(self) -> DataFrame:
        frames = [self.spark.read.parquet(p).select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")])
                  for p in self.history]
        try:
            frames.append(self.spark.read.schema(LOG_SCHEMA).parquet(self.append_path))
        except AnalysisException:
            pass
        if not frames:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, entries: DataFrame) -> None:
        entries.select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")]).write.mode("append").parquet(
            self.append_path)


def resume(messages: DataFrame, log: ProgressLog, staging_dir: str) -> DataFrame:
    """The messages a restarted consumer processes, recorded as a new committed batch.

    Each partition resumes at the end offset of its last committed batch
    (a planned but uncommitted batch is read again; partitions missing from
    the log start at their first message).  The messages are staged to
    ``staging_dir`` (a written table, so retries see the same rows), then one
    log entry per partition is appended with the next batch id.
    """
    spark = messages.sparkSession
    entries = log.entries()
    todo = resume_messages(messages, entries)
    todo.write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    last = entries.agg(F.max("batch_id")).first()[0]
    next_batch = 0 if last is None else last + 1
    committed = dt.datetime.now(dt.timezone.utc)
    resumed_at = latest_committed(entries).select(*PARTITION, "committed")
    new_entries = (staged.groupBy(*PARTITION).agg(F.min("offset").alias("first"),
                                                  (F.max("offset") + 1).alias("end_offset"))
                   .join(resumed_at, PARTITION, "left"))
    log.append(new_entries.select(F.lit(next_batch).cast("bigint").alias("batch_id"), *PARTITION,
                                  F.coalesce("committed", "first").alias("start_offset"), "end_offset",
                                  F.lit(committed).cast("timestamp").alias("committed_at")))
    return staged
