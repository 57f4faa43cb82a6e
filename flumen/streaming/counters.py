"""Counters of streams that stay exact over restarts and replayed batches."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flumen.sources.notes import read_note, write_note


def add_counts(spark: SparkSession, path: str, batch_id: int, counts: dict[str, int]) -> None:
    """Add what a micro-batch counted to the totals in the file ``path``.

    The file keeps the totals before and after the last batch, so that a
    replayed batch replaces what its first attempt added.
    """
    held = read_note(spark, path) or {"batch": -1, "before": {}, "after": {}}
    before = held["before"] if held["batch"] == batch_id else held["after"]
    after = {name: before.get(name, 0) + int(counts.get(name) or 0) for name in {**before, **counts}}
    write_note(spark, path, {"batch": batch_id, "before": before, "after": after})


def counter_totals(spark: SparkSession, *paths: str) -> dict[str, int]:
    """The totals in the given counter files; a file that is not there yet adds none."""
    totals: dict[str, int] = {}
    for path in paths:
        totals |= (read_note(spark, path) or {"after": {}})["after"]
    return totals
