"""Wide-column sinks.

``CellStore`` keeps a store as Parquet cell versions: existing content (any
number of read-only version folders) plus a folder this store appends new Put
versions to.  Readers resolve live values with ``operators.cells.live_cells``.
What the store wrote is newer than its existing content, whatever that is dated;
the time of its last write is kept beside its folder.  A write thus reads no cells.
``write_with_client`` sends resolved cells to an external wide-column
database through a client the caller supplies, in batches per partition.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from flumen.operators.cells import (CELL, as_put_versions, explode_writes, live_cells,
                                    resolve_writes)
from flumen.sources.notes import read_note, write_note

VERSION_SCHEMA = ("row_key binary, family string, qualifier string, version timestamp, "
                  "kind string, value binary")


class CellStore:
    """A wide-column table that upserts by row key and keeps cell versions."""

    def __init__(self, spark: SparkSession, write_path: str, base_paths: Iterable[str] = ()):
        self.spark = spark
        self.write_path = write_path
        self.base_paths = list(base_paths)

    def _written(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(VERSION_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(self.write_path))
        except AnalysisException:
            return None

    def versions(self) -> DataFrame:
        """Every stored cell version, and whether this store wrote it."""
        frames = [self.spark.read.parquet(p).select(*CELL, "version", "kind", "value", F.lit(False).alias("written"))
                  for p in self.base_paths]
        written = self._written()
        if written is not None:
            frames.append(written.withColumn("written", F.lit(True)))
        if not frames:
            return self.spark.createDataFrame([], f"{VERSION_SCHEMA}, written boolean")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def live(self) -> DataFrame:
        """Live cells ``(row_key, family, qualifier, value, version)``."""
        return live_cells(self.versions(), rank="written")

    def next_version(self) -> dt.datetime:
        """Write time for the next batch: now, and always after the store's last write."""
        clock = f"{self.write_path.rstrip('/')}-clock"
        millis = max(time.time_ns() // 1_000_000, (read_note(self.spark, clock) or 0) + 1)
        write_note(self.spark, clock, millis)
        return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(milliseconds=millis)

    def put_cells(self, cells: DataFrame, order_col: str = "seq", batch_id: int | None = None) -> None:
        """Apply cell writes ``(order_col, row_key, family, qualifier, value)``.

        Per cell the write with the greatest ``order_col`` wins; all winners of
        one call share one version, newer than anything written before.
        Replaying the same writes leaves the same live values; with
        ``batch_id`` a replayed stream batch also replaces its earlier attempt.
        """
        resolved = resolve_writes(cells, order_col)
        version = F.lit(self.next_version()).cast("timestamp")
        target = (f"{self.write_path}/batch_id={batch_id}" if batch_id is not None
                  else f"{self.write_path}/put-{uuid.uuid4().hex}")
        as_put_versions(resolved, version).write.mode("overwrite").parquet(target)

    def put(self, writes: DataFrame, order_col: str = "seq", batch_id: int | None = None) -> None:
        """Apply writes ``(order_col, row_key, cells[])``."""
        self.put_cells(explode_writes(writes, order_col), order_col, batch_id)


def write_with_client(writes: DataFrame, make_client: Callable[[], object],
                      order_col: str = "seq", batch_size: int = 1000) -> None:
    """Send resolved cells to an external store, one client per partition.

    ``make_client()`` returns an object with ``put(rows)`` taking a list of
    ``(row_key, family, qualifier, value)`` tuples and ``close()``.  The
    winner per cell is picked in Spark first, so each cell is sent once.
    """
    resolved = resolve_writes(explode_writes(writes, order_col), order_col)

    def send(rows):
        client = make_client()
        try:
            batch = []
            for r in rows:
                batch.append((bytes(r["row_key"]), r["family"], r["qualifier"],
                              None if r["value"] is None else bytes(r["value"])))
                if len(batch) >= batch_size:
                    client.put(batch)
                    batch = []
            if batch:
                client.put(batch)
        finally:
            client.close()

    resolved.foreachPartition(send)
