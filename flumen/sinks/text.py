"""Text-file sinks: plain sharded files and one folder per event-time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flumen.functions.time import dated_bound, parse_dated_bound
from flumen.sources.tables import is_directory, is_file

WINDOW_DIR = "window"


def write_text(df: DataFrame, out_dir: str, col: str = "value") -> None:
    """Write ``col`` as one line per row into sharded files under ``out_dir``.

    The folder must not yet hold data; every task writes its own shard.
    """
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(out_dir)


def window_folder(start: F.Column, end: F.Column) -> F.Column:
    """Folder name of a window: both UTC bounds dated, ``yyyyMMdd'T'HHmmss-yyyyMMdd'T'HHmmss``."""
    return F.concat(dated_bound(start), F.lit("-"), dated_bound(end))


def write_windowed_text(df: DataFrame, out_dir: str, col: str = "value", shards: int = 3,
                        start_col: str = "window_start", end_col: str = "window_end",
                        replace_windows: bool = False) -> None:
    """Write lines into one folder per window holding at most ``shards`` files.

    Input without window bounds is refused.  Rows go to shard
    ``pmod(xxhash64(line), shards)``; one exchange on (window, shard) puts each
    window-shard in exactly one task, so a window gets at most ``shards``
    files and empty shards get none.  The exchange keeps
    ``spark.sql.shuffle.partitions`` writer tasks (an explicit count, which
    adaptive execution does not merge), so many windows are written in
    parallel.  ``replace_windows`` rewrites the folders of the windows
    present and leaves all others (dynamic partition overwrite), so writing
    the same windows again replaces them instead of adding files.
    """
    if start_col not in df.columns or end_col not in df.columns:
        raise ValueError("windowed text sink needs windowed input "
                         f"(columns {start_col!r} and {end_col!r})")
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = df.select(window_folder(F.col(start_col), F.col(end_col)).alias(WINDOW_DIR),
                     F.col(col).alias("value"))
    rows = rows.withColumn("_shard", F.pmod(F.xxhash64("value"), F.lit(shards)))
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.repartition(writers, WINDOW_DIR, "_shard").drop("_shard").write.partitionBy(WINDOW_DIR)
    if replace_windows:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists")
    writer.text(out_dir)


def _window_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    if not is_directory(spark, out_dir):
        return spark.createDataFrame([], f"value string, {WINDOW_DIR} string")
    return spark.read.schema(f"value string, {WINDOW_DIR} string").text(out_dir, lineSep="\n")


def _bounds() -> list[Column]:
    """The bounds of a window, from its folder's name."""
    bounds = F.split(F.col(WINDOW_DIR), "-")
    return [parse_dated_bound(F.get(bounds, i)).alias(name) for i, name in enumerate(("window_start", "window_end"))]


def read_windowed_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows written by ``write_windowed_text``: window bounds parsed from the folder names."""
    return spark.read.schema(f"value string, {WINDOW_DIR} string").text(out_dir, lineSep="\n").select(*_bounds(), "value")


def parse_count_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Turn ``'word: n'`` lines back into ``(word, n)`` (the count follows the last ``': '``)."""
    text = F.col(col)
    m = F.regexp_extract(text, r"\A(.*): ([0-9]+)\z", 1)
    n = F.regexp_extract(text, r"\A(.*): ([0-9]+)\z", 2)
    return lines.select(*[c for c in lines.columns if c != col], m.alias("word"), n.cast("bigint").alias("n"))


def add_to_windows(added: DataFrame, out_dir: str, staging_dir: str, shards: int = 3) -> DataFrame:
    """Add word counts ``(window_start, window_end, word, n)`` to the published folders of their windows.

    Only the folders of these windows are read and replaced.  Returns each
    word whose count rises, with ``n_published`` (0 if it was absent) and
    ``n_corrected``.  The new content is written to ``staging_dir`` first: a
    run that stops while it replaces folders is completed by calling this
    again with the same ``staging_dir``, and adds nothing twice.
    """
    spark, window = added.sparkSession, window_folder(F.col("window_start"), F.col("window_end"))
    if not is_file(spark, f"{staging_dir}/corrected/_SUCCESS"):
        (added.select(window.alias(WINDOW_DIR), "word", F.col("n").alias("n_added")).where("n_added > 0")
         .write.mode("overwrite").parquet(f"{staging_dir}/added"))
        # The condition holds for all rows; with it Spark reads only the folders that the join needs.
        added = spark.read.parquet(f"{staging_dir}/added").where("n_added > 0")
        touched = added.select(WINDOW_DIR).distinct()
        published = parse_count_lines(_window_lines(spark, out_dir).join(touched, WINDOW_DIR, "left_semi"))
        count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
        (published.join(added, [WINDOW_DIR, "word"], "full")
         .select(WINDOW_DIR, "word", count("n").alias("n_published"), (count("n") + count("n_added")).alias("n_corrected"))
         .write.mode("overwrite").parquet(f"{staging_dir}/corrected"))
    corrected = spark.read.parquet(f"{staging_dir}/corrected").select(*_bounds(), "word", "n_published", "n_corrected")
    lines = corrected.select("window_start", "window_end", F.concat_ws(": ", "word", "n_corrected").alias("line"))
    write_windowed_text(lines, out_dir, col="line", shards=shards, replace_windows=True)
    return corrected.where("n_corrected > n_published")
