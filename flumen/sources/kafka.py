"""Message-log topics in the column layout of Spark's Kafka source.

``read_topic`` opens a real topic.  Everything downstream works on the layout
``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT`` and so also runs on a dump of a topic
stored as Parquet (``messages_from_table``), batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from flumen.functions.binary import utf8_text
from flumen.sources.tables import read_table, stream_table

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

POSITION = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               streaming: bool = True, starting_offsets: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Open ``topic`` with Spark's Kafka connector (needs the connector on the classpath).

    Streams start at the latest offset unless told otherwise, as a consumer
    without a group position does.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if streaming or starting_offsets != "latest":
        reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def messages_from_table(spark: SparkSession, folder: str, name: str = "topic_messages",
                        streaming: bool = False) -> DataFrame:
    """A dump of broker records stored as Parquet, read as a table or a stream."""
    if streaming:
        return stream_table(spark, folder, name, MESSAGE_SCHEMA)
    return read_table(spark, folder, name)


def of_topic(messages: DataFrame, *topics: str) -> DataFrame:
    """Only the messages of the given topics (pushed into the scan as a filter)."""
    if len(topics) == 1:
        return messages.where(F.col("topic") == topics[0])
    return messages.where(F.col("topic").isin(*topics))


def distinct_messages(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per log position, with the position and ``columns`` (default: all).

    A log redelivers a message as an exact copy of its record, so removing
    whole-row duplicates equals keeping one row per (topic, partition,
    offset).  Whole-row ``distinct`` plans as a hash aggregate keyed by the
    columns themselves (no sort, no per-column buffers), deduplicating
    map-side before the shuffle; positions are unique, so the exchange is
    balanced even when one message key is hot.
    """
    wanted = columns if columns is not None else messages.columns
    cols = [c for c in POSITION if c in messages.columns] + [c for c in wanted if c not in POSITION]
    return messages.select(*cols).distinct()


def decode_messages(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """Keys and values decoded from bytes to text (U+FFFD for invalid UTF-8)."""
    cols = []
    if keep_position:
        cols = [c for c in ("topic", "partition", "offset", "timestamp") if c in messages.columns]
    return messages.select(*cols, utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def message_values(messages: DataFrame) -> DataFrame:
    """Only the value of each key/value message, decoded as text."""
    return messages.select(utf8_text("value").alias("value"))
