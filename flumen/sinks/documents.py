"""Document-collection sinks: every inserted document is a new one."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

DOCUMENT_SCHEMA = "id string, name string, email string"


class DocumentCollection:
    """A collection stored as Parquet documents; ``id`` is data, not identity."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def insert(self, docs: DataFrame, batch_id: int | None = None) -> None:
        """Add every document as a new one, repeated ids included (no upsert).

        With ``batch_id`` (a stream's micro-batch id) the batch's documents
        replace any earlier attempt of the same batch, so a replayed batch
        is stored once.
        """
        target = (f"{self.path}/batch_id={batch_id}" if batch_id is not None
                  else f"{self.path}/insert-{uuid.uuid4().hex}")
        docs.select("id", "name", "email").write.mode("overwrite").parquet(target)

    def read(self) -> DataFrame:
        try:
            return (self.spark.read.schema(DOCUMENT_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(self.path))
        except AnalysisException:
            return self.spark.createDataFrame([], DOCUMENT_SCHEMA)


def insert_with_client(docs: DataFrame, make_client: Callable[[], object],
                       batch_size: int = 1000) -> None:
    """Insert documents through ``make_client()`` (``insert_many(list[dict])``, ``close()``),
    one client and batched inserts per partition."""
    def send(rows):
        client = make_client()
        try:
            batch = []
            for r in rows:
                batch.append({"id": r["id"], "name": r["name"], "email": r["email"]})
                if len(batch) >= batch_size:
                    client.insert_many(batch)
                    batch = []
            if batch:
                client.insert_many(batch)
        finally:
            client.close()

    docs.select("id", "name", "email").foreachPartition(send)
