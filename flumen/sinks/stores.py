"""External stores as Spark data sources, written all or nothing.

``register_store(spark, "people_db", make_client)`` makes a store known to the
session.  Rows then reach it with ``df.write.format("people_db")`` or
``df.writeStream.format("people_db")``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Protocol

from pyspark.sql import Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage


class Client(Protocol):
    """A connection to a store that can hold rows back until they are published."""

    def stage(self, part: str, rows: list[tuple]) -> None:
        """Take rows of one task, still invisible to readers."""

    def publish(self, parts: list[str], batch_id: int | None) -> None:
        """Show the rows of the given tasks at once.  Rows published before with the same
        ``batch_id`` are replaced, as Spark repeats a micro-batch after a crash."""

    def discard(self, parts: list[str]) -> None:
        """Forget the rows of the given tasks."""

    def close(self) -> None: ...


@dataclass
class _Part(WriterCommitMessage):
    name: str


class _Write:
    """One write: tasks stage their rows, the driver then publishes or discards all of them.

    What a lost executor staged stays in the store, but is never published.
    """

    def __init__(self, make_client: Callable[[], Client], batch_size: int):
        self.make_client, self.batch_size = make_client, batch_size

    def write(self, rows: Iterator[Row]) -> _Part:
        # An attempt has a name of its own: only the one that Spark accepts is published.
        client, part = self.make_client(), uuid.uuid4().hex
        try:
            while batch := [tuple(row) for row in islice(rows, self.batch_size)]:
                client.stage(part, batch)
        except Exception:
            client.discard([part])
            raise
        finally:
            client.close()
        return _Part(part)

    def _publish(self, messages: list[_Part | None], batch_id: int | None = None) -> None:
        client = self.make_client()
        try:
            client.publish([m.name for m in messages if m], batch_id)
        finally:
            client.close()

    def _discard(self, messages: list[_Part | None]) -> None:
        client = self.make_client()
        try:
            client.discard([m.name for m in messages if m])
        finally:
            client.close()


class _BatchWrite(_Write, DataSourceWriter):
    def commit(self, messages: list[_Part | None]) -> None:
        self._publish(messages)

    def abort(self, messages: list[_Part | None]) -> None:
        self._discard(messages)


class _StreamWrite(_Write, DataSourceStreamWriter):
    def commit(self, messages: list[_Part | None], batchId: int) -> None:
        self._publish(messages, batchId)

    def abort(self, messages: list[_Part | None], batchId: int) -> None:
        self._discard(messages)


def register_store(spark: SparkSession, name: str, make_client: Callable[[], Client], batch_size: int = 1000) -> None:
    """Make ``name`` a format that writes through clients of ``make_client``.

    Tasks send up to ``batch_size`` rows at a time.  If a task fails for good,
    nothing of the write (or of the stream's micro-batch) becomes visible.
    """
    class Store(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema, overwrite):
            return _BatchWrite(make_client, batch_size)

        def streamWriter(self, schema, overwrite):
            return _StreamWrite(make_client, batch_size)

    spark.dataSource.register(Store)
