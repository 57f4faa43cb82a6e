"""Text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def text_scan(spark: SparkSession, path: str | list[str], with_path: bool = False,
              line_sep: str | None = "\n") -> DataFrame:
    """One row ``value`` per line of every file named by ``path`` (a file, folder or glob).

    Lines end at ``line_sep`` (a line feed by default, so a carriage return
    inside a line is kept; ``None`` also splits at ``\r`` and ``\r\n``).
    Empty lines give empty values.  Large files are split by Spark into
    ``spark.sql.files.maxPartitionBytes`` chunks.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(paths)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("path"), "value")
    return df


def text_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = False,
                line_sep: str | None = "\n") -> DataFrame:
    """Lines of the text files of ``folder`` as a stream; ``glob`` filters file
    names, ``recursive`` also reads files in sub-folders."""
    reader = spark.readStream.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
