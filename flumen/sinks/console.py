"""Printing to standard output of the process that handles each row."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def _print_column(col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = sys.stdout
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(col)).to_pylist()
            out.write("".join(f"{'null' if v is None else v}\n" for v in values))
            out.flush()
            yield batch
    return run


def print_tap(df: DataFrame, col: str = "value") -> DataFrame:
    """Print ``col`` of every row as it passes and hand the rows on unchanged.

    Runs as an Arrow-batched ``mapInArrow`` stage on the executors; rows are
    printed by the task that handles them, never gathered on the driver.
    """
    return df.mapInArrow(_print_column(col), df.schema)


def print_lines(df: DataFrame, col: str = "value") -> None:
    """Print every row's ``col`` (``null`` for null), with no row cap, on the executors."""
    print_tap(df.select(col), col).write.format("noop").mode("overwrite").save()
