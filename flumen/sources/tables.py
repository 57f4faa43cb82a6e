"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def _on_storage(spark: SparkSession, path: str):
    """The cluster's file system and the path as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    fs, hpath = _on_storage(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _on_storage(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly in ``path``; none if it does not exist."""
    fs, hpath = _on_storage(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(hpath) if x.isDirectory()] if fs.exists(hpath) else []


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table's files as a stream (new files are picked up as they land).

    A table stored as a folder of part files is streamed from that folder; a
    single-file table is picked out of ``folder`` by file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
