"""The wide-column person store as a versioned cell table.

A store's content is a bag of cell versions ``(row_key, family, qualifier,
version, kind, value)``, ``kind`` being ``Put`` or ``DeleteColumn`` (which
hides that cell's Puts at its version and older).  A cell's live value is
its newest Put above its newest delete, ties between Puts going to the
greater value bytes.  Writing appends Put versions; reading resolves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CELL = ["row_key", "family", "qualifier"]
PUT = "Put"
DELETE = "DeleteColumn"


def explode_writes(writes: DataFrame, order_col: str | None = "seq") -> DataFrame:
    """Writes ``(row_key, cells[])`` as one row per cell, keeping ``order_col``."""
    keep = [order_col] if order_col else []
    return writes.select(*keep, "row_key", F.explode("cells").alias("c")).select(
        *keep, "row_key", "c.family", "c.qualifier", "c.value")


def resolve_writes(cells: DataFrame, order_col: str | Column = "seq") -> DataFrame:
    """One value per cell: the write with the greatest ``order_col`` wins.

    Partially aggregated on every task before the shuffle, so a hot row key
    ships one row per cell per task.
    """
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    return cells.groupBy(*CELL).agg(F.max_by("value", order).alias("value"))


def live_cells(versions: DataFrame, rank: str | None = None) -> DataFrame:
    """The live value and version of every cell that has one.

    One aggregation per cell: the greatest (version, value) Put and the
    greatest delete version; the Put is live only when strictly newer.  With
    ``rank``, versions of a greater rank are newer whatever their time.
    """
    kind, age = F.col("kind"), [rank, "version"] if rank else ["version"]
    best_put = F.max(F.when(kind == PUT, F.struct(*age, "value"))).alias("p")
    last_delete = F.max(F.when(kind == DELETE, F.struct(*age))).alias("d")
    per_cell = versions.groupBy(*CELL).agg(best_put, last_delete)
    newer = F.struct(*[F.col(f"p.{c}") for c in age]) > F.col("d")
    alive = F.col("p").isNotNull() & (F.col("d").isNull() | newer)
    return per_cell.where(alive).select(*CELL, F.col("p.value").alias("value"),
                                        F.col("p.version").alias("version"))


def as_put_versions(resolved: DataFrame, version: Column) -> DataFrame:
    """Resolved cell values as Put versions stamped with ``version``."""
    return resolved.select(*CELL, version.alias("version"), F.lit(PUT).alias("kind"), "value")


def cells_to_rows(versions: DataFrame, family: str = "info") -> DataFrame:
    """One row per row key with a live cell in ``family``: id, name and email text.

    Live cells are resolved first (aggregated per cell), then pivoted per row
    key; both aggregations combine partially on every task before their
    shuffle, so a row key with many versions never lands whole in one task.
    """
    live = live_cells(versions.where(F.col("family") == family))
    qual = F.col("qualifier")
    per_row = live.groupBy("row_key").agg(
        F.max(F.when(qual == "name", F.col("value"))).alias("name_b"),
        F.max(F.when(qual == "email", F.col("value"))).alias("email_b"))
    return per_row.select(
        F.make_valid_utf8(F.col("row_key").cast("string")).alias("id"),
        F.make_valid_utf8(F.col("name_b").cast("string")).alias("name"),
        F.make_valid_utf8(F.col("email_b").cast("string")).alias("email"))


def version_history(versions: DataFrame) -> DataFrame:
    """Per cell: stored Put and delete-marker versions, the time range they span,
    and whether the cell is live; the input for sizing store compaction."""
    kind = F.col("kind")
    per_cell = versions.groupBy(*CELL).agg(
        F.count_if(kind == PUT).alias("puts"),
        F.count_if(kind == DELETE).alias("deletes"),
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.max(F.when(kind == PUT, F.col("version"))).alias("_p"),
        F.max(F.when(kind == DELETE, F.col("version"))).alias("_d"))
    live = F.col("_p").isNotNull() & (F.col("_d").isNull() | (F.col("_p") > F.col("_d")))
    return per_cell.select(*CELL, "puts", "deletes", "first_version", "last_version", live.alias("live"))
