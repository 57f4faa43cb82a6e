"""Shared steps of the document operators: row keys, staged tables and connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flumen.operators.groups import connected
from flumen.session import scratch_dir, staged

__all__ = ["connected", "given_id", "key_of", "keyed", "numbered", "small_footprint", "staged", "staged_for", "text_of"]

MADE_KEYS = 1 << 62
BATCH_BYTES = 1_000_000


def key_of(id_col: str, text_col: str) -> Column:
    """A long that names a row: its id, which must be below 2^62.

    A row without an id gets a key above that, made from its text, so it takes
    part like any other row; ``given_id`` turns keys back into ids.
    """
    made = F.lit(MADE_KEYS) + F.pmod(F.xxhash64(text_of(text_col)), F.lit(MADE_KEYS))
    return F.coalesce(F.col(id_col).cast("long"), made)


def text_of(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key`` and ``text`` (empty for null) of every row."""
    return docs.select(key_of(id_col, text_col).alias("key"), text_of(text_col).alias("text"))


def given_id(key: str) -> Column:
    """The id behind a key; null where the row had none."""
    return F.when(F.col(key) < MADE_KEYS, F.col(key))


@contextmanager
def staged_for(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``staged`` for the steps of a ``with`` block: its files are deleted at the end.

    What the block leaves behind must be written or collected, not read from the table later.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_footprint(spark: SparkSession) -> Iterator[None]:
    """Let the queries of a ``with`` block take less disk and memory.

    Spark deletes the shuffle files of each query as soon as it ends, and hands rows to Python in small batches.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, block_rows: int = 2048) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``, without gathering a group in one task.

    Rows are dealt into blocks of about ``block_rows`` by a hash of ``order``
    and numbered there; the sizes of a group's blocks give each block its
    first number.  Rows equal in ``order`` take successive numbers.
    """
    blocks = df.count() // block_rows + 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    first = (dealt.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_first"))
             .withColumn("_first", F.coalesce(F.sum("_first").over(before), F.lit(0))))
    within = F.row_number().over(Window.partitionBy(*group, "_block").orderBy(*order)) - 1
    return (dealt.withColumn(name, within).join(first, [*group, "_block"])
            .withColumn(name, F.col("_first") + F.col(name)).drop("_block", "_first"))
