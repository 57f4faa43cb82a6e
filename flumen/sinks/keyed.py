"""A relational table whose rows are replaced and deleted by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flumen.sources.notes import read_note, write_note
from flumen.sources.tables import folder_names

DELETED = "deleted"


class KeyedTable:
    """Rows in Parquet buckets by key, of which a change rewrites only the touched ones.

    Each change writes new versions of its buckets beside the old ones, then
    switches to all of them in one step by replacing a note that names the
    version of every bucket.  Readers thus see all of a change or none of it,
    and a job that stops between both writes leaves the table as it was.
    Files of former versions stay until an administrator removes them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int = 64):
        self.spark, self.folder, self.schema, self.key = spark, folder.rstrip("/"), schema, key
        self.buckets = buckets

    def _state(self) -> dict:
        return read_note(self.spark, f"{self.folder}/current") or {
            "buckets": self.buckets, "version": 0, "versions": {}, "applied": {}}

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def _rows(self, versions: dict[str, int]) -> DataFrame:
        """The rows of the given version of each bucket."""
        paths = [f"{self.folder}/version={version}/bucket={bucket}" for bucket, version in versions.items()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def read(self) -> DataFrame:
        """All rows, as of the last complete change."""
        return self._rows(self._state()["versions"])

    def apply(self, changes: DataFrame, writer: str = "", batch_id: int | None = None) -> None:
        """Replace all rows of each key in ``changes`` by its row there, or by none if it is ``deleted``.

        ``changes`` has the table's columns and ``deleted``, and one row per key.
        Rows of other keys, null keys included, stay as they are.  A batch
        that ``writer`` applied before is left out.
        """
        state = self._state()
        if batch_id is not None and state["applied"].get(writer, -1) >= batch_id:
            return
        bucket = self._bucket(state["buckets"]).alias("bucket")
        touched = [r["bucket"] for r in changes.select(bucket).distinct().collect()]
        current = self._rows({b: v for b, v in state["versions"].items() if int(b) in touched})
        kept = current.join(changes.select(self.key), self.key, "left_anti").select(*current.columns)
        added = changes.where(~F.col(DELETED)).select(*current.columns)
        self._switch(kept.unionByName(added), touched, state, writer, batch_id)

    def load(self, rows: DataFrame) -> None:
        """Fill the table with ``rows``; keys may repeat.  What it held before is gone."""
        state = self._state()
        self._switch(rows, list(range(state["buckets"])), state, "", None)

    def _switch(self, rows: DataFrame, touched: list[int], state: dict, writer: str, batch_id: int | None) -> None:
        version = state["version"] + 1
        path = f"{self.folder}/version={version}"
        bucket = self._bucket(state["buckets"])
        # A rebalanced write splits a bucket that holds a hot key over several files.
        (rows.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path))
        versions = {b: v for b, v in state["versions"].items() if int(b) not in touched}
        versions |= {name.split("=")[1]: version for name in folder_names(self.spark, path) if name.startswith("bucket=")}
        applied = state["applied"] | ({writer: batch_id} if batch_id is not None else {})
        write_note(self.spark, f"{self.folder}/current", {"buckets": state["buckets"], "version": version,
                                                           "versions": versions, "applied": applied})
