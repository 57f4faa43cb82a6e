"""What earlier micro-batches of a stream have handled, kept on shared storage.

Handled messages are not listed one by one.  Each range of 32,768 offsets of a
topic partition is one row with a bit per offset, so that a log of a billion
messages takes about 30,000 rows, and most of these hold equal bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flumen.sources.kafka import POSITION, distinct_messages
from flumen.sources.tables import folder_names, is_directory

# So many batches leave a folder each before these are merged into one.
MERGE_EVERY = 16


class BatchTables:
    """Rows that each micro-batch leaves for later ones and for readers.

    A batch writes a folder of its own, which a replay replaces.  Every
    ``MERGE_EVERY`` batches all rows so far are merged into one table, so that a
    batch or reader opens a limited number of folders however long the stream
    has run.  A batch sees only what earlier batches left, so a replayed one
    ignores its own first attempt.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.schema, self.merge = spark, folder.rstrip("/"), schema, merge

    def _read(self, names: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in names]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def _names(self, base: int, end: int) -> list[str]:
        names = [f"before={base}"] * (base > 0) + [f"batch_id={i}" for i in range(base, end)]
        return [name for name in names if is_directory(self.spark, f"{self.folder}/{name}/")]

    def before(self, batch_id: int) -> DataFrame:
        """The merged rows of all batches before ``batch_id``."""
        base = batch_id - batch_id % MERGE_EVERY
        if base == batch_id > 0:
            merged = self.merge(self._read(self._names(base - MERGE_EVERY, base)))
            merged.write.mode("overwrite").parquet(f"{self.folder}/before={base}")
            return self._read([f"before={base}"])
        return self.merge(self._read(self._names(base, batch_id)))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """The merged rows of all batches."""
        batches = [int(name.split("=")[1]) for name in folder_names(self.spark, self.folder) if name.startswith("batch_id=")]
        last = max(batches, default=-1)
        # The table before the last batch's stretch was complete when that batch began.
        base = last - last % MERGE_EVERY if last >= 0 else 0
        return self.merge(self._read(self._names(base, last + 1)))


def _bit(seen: Column, offset: Column) -> Column:
    """Whether the bit of ``offset`` is set in its range's ``seen``."""
    place = F.bitmap_bit_position(offset)
    byte = F.conv(F.hex(F.substring(seen, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


RANGE = ["topic", "partition", "range"]


def handled_offsets(spark: SparkSession, folder: str) -> BatchTables:
    """The ledger of handled messages in ``folder``: ``topic``, ``partition``, ``range`` and the bits ``seen``."""
    return BatchTables(spark, folder, "topic string, partition int, range bigint, seen binary",
                       lambda rows: rows.groupBy(*RANGE).agg(F.bitmap_or_agg("seen").alias("seen")))


def unhandled(df: DataFrame, columns: list[str], ledger: BatchTables, batch_id: int,
              prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The messages of a micro-batch that no earlier batch handled, one row per position.

    The result is persisted, so that the source is read once; the caller
    unpersists it.  With ``prepare``, a row-wise step that keeps the positions,
    its rows are persisted instead.  Handled messages leave before copies are
    removed, so a repeated batch is not shuffled.  Of the ledger, only ranges
    that the batch touches are used.
    """
    prepare = prepare or (lambda rows: rows)
    if batch_id == 0:  # nothing was handled before
        return prepare(distinct_messages(df, columns)).persist()
    batch = df.select(*POSITION, *columns, F.bitmap_bucket_number("offset").alias("range")).persist()
    ends = batch.agg(F.min("range").alias("low"), F.max("range").alias("high")).first()
    seen = ledger.before(batch_id)
    if ends["low"] is not None:
        seen = seen.where(F.col("range").between(ends["low"], ends["high"]))
    known = F.col("seen").isNotNull() & _bit(F.col("seen"), F.col("offset"))
    fresh = prepare(distinct_messages(batch.join(seen, RANGE, "left").where(~known), columns)).persist()
    fresh.count()
    batch.unpersist()
    return fresh


def mark_handled(messages: DataFrame, ledger: BatchTables, batch_id: int) -> None:
    """Enter the positions of ``messages`` as handled by a batch."""
    ledger.write(messages.withColumn("range", F.bitmap_bucket_number("offset")).groupBy(*RANGE)
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen")), batch_id)


def first_deliveries(df: DataFrame, columns: list[str], folder: str, batch_id: int,
                     prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``unhandled`` messages of a micro-batch, entered as handled at once.

    For sinks that replace a replayed batch's output: the replay gets the
    same messages again.
    """
    ledger = handled_offsets(df.sparkSession, folder)
    fresh = unhandled(df, columns, ledger, batch_id, prepare)
    mark_handled(fresh, ledger, batch_id)
    return fresh


def newest_per_key(rows: DataFrame, key: str, folder: str, batch_id: int) -> DataFrame:
    """Of each ``key`` the row with the greatest (offset, partition), unless an earlier batch had a greater one."""
    others = [c for c in rows.columns if c not in ("offset", "partition", key)]
    newest = (rows.groupBy(key).agg(F.max(F.struct("offset", "partition", *others)).alias("row"))
              .select(key, "row.*"))
    order = F.max(F.struct("offset", "partition")).alias("last")
    tables = BatchTables(rows.sparkSession, folder, f"{key} string, partition int, offset bigint",
                         lambda held: held.groupBy(key).agg(order).select(key, "last.partition", "last.offset"))
    if batch_id > 0:
        before = tables.before(batch_id).select(key, F.struct("offset", "partition").alias("_before"))
        newest = (newest.join(before, key, "left")
                  .where(F.col("_before").isNull() | (F.struct("offset", "partition") > F.col("_before")))
                  .drop("_before"))
    newest = newest.persist()
    tables.write(newest.select(key, "partition", "offset"), batch_id)
    return newest
