"""Shards of near equal size, cut from the metadata space of documents like a k-d tree.

Each step splits a cell in two at the weighted median of its widest dimension,
so that documents of one length and language stay together and every shard
gets the same share of all bytes.  The medians come from sums of sizes per
value, refined until the value at the median is light; only one row per cell
reaches the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flumen.llm.tables import given_id, key_of, numbered, staged, text_of

_DIGIT = 4096
# Digits that order documents with equal coordinates: texts first, so that equal
# texts are only separated where they are too heavy to stay together.
_TIES = ["text_high", "text_low", "row_high"]


def _digit(value: Column, shift: int) -> Column:
    return F.pmod(F.shiftright(value, shift), F.lit(_DIGIT)).cast("int")


def _place(axis: Column) -> Column:
    """A document's coordinates: that on its cell's axis, then the digits that break ties."""
    return F.array(F.when(axis == "length", F.col("length")).otherwise(F.col("group")), *_TIES)


def _table(spark: SparkSession, cells: list[dict], schema: str) -> DataFrame:
    """What the driver knows of each cell, one small row per cell, from a single literal."""
    held = F.from_json(F.lit(json.dumps(cells)), f"array<struct<cell int, {schema}>>")
    return F.broadcast(spark.range(1).select(F.inline(held)))


def _medians(rows: DataFrame, cells: dict[int, int], axes: dict[int, str], tolerance: float) -> dict[int, list[int]]:
    """For each cell, the least (coordinate, *ties) of its right part, cut off where it is exact enough."""
    weight = {r["cell"]: int(r["w"]) for r in rows.groupBy("cell").agg(F.sum("size").alias("w")).collect()}
    found: dict[int, list[int]] = {cell: [] for cell in cells if cell in weight}
    before = dict.fromkeys(found, 0)
    open_cells = set(found)
    for level in range(1 + len(_TIES)):
        if not open_cells:
            break
        goals = {cell: weight[cell] * ((cells[cell] + 1) // 2 / cells[cell]) - before[cell] for cell in open_cells}
        asked = _table(rows.sparkSession, [{"cell": cell, "axis": axes[cell], "known": found[cell], "goal": float(goals[cell])}
                                           for cell in open_cells], "axis string, known array<int>, goal double")
        here = rows.join(asked, "cell").withColumn("place", _place(F.col("axis")))
        sums = (here.where(F.slice("place", 1, level) == F.col("known")).groupBy("cell", F.get("place", F.lit(level)).alias("digit"))
                .agg(F.sum("size").alias("w"), F.first("goal").alias("goal")))
        running = F.sum("w").over(Window.partitionBy("cell").orderBy("digit"))
        at = (sums.withColumn("upto", running).where(F.col("upto") >= F.col("goal"))
              .groupBy("cell").agg(F.min(F.struct("digit", "w", "upto")).alias("at")))
        for row in at.select("cell", "at.*").collect():
            cell, value, heavy = row["cell"], row["digit"], int(row["w"])
            lower, left = int(row["upto"]) - heavy, goals[cell]
            if heavy <= tolerance * weight[cell] or level == len(_TIES):
                # The whole value goes to the side that it brings closer to the goal.
                found[cell].append(value + (row["upto"] - left <= left - lower))
                open_cells.discard(cell)
            else:
                found[cell].append(value)
                before[cell] += lower
    return found


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang",
                    tolerance: float = 0.002) -> DataFrame:
    """Deal documents into shards of near equal bytes: ``shards`` of them, or as many as hold ``target_bytes`` each.

    The dimensions are a document's length and its ``group_col``.  A
    document's size is its UTF-8 bytes plus one for its end.  Equal texts stay
    in one shard unless they are heavier than ``tolerance`` of a cell.
    Returns ``id_col``, ``size``, ``text_crc32``, ``shard`` (from 0) and
    ``slot`` (a gapless number from 0 within the shard).

    A null text has size 1.  A null group is a group.  Repeated rows are
    placed one by one.  A null id stays null.  Other columns are not read.
    """
    text = text_of(text_col)
    rows = docs.select(
        key_of(id_col, text_col).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("hash"),
        F.floor(F.log2(F.octet_length(text) + F.lit(2.0)) * 64).cast("int").alias("length"),
        F.pmod(F.xxhash64(F.col(group_col)), F.lit(_DIGIT)).cast("int").alias("group"))
    rows = staged(rows.select("key", "size", "text_crc32", "length", "group", _digit(F.col("hash"), 0).alias(_TIES[0]),
                              _digit(F.col("hash"), 12).alias(_TIES[1]), _digit(F.xxhash64("key"), 0).alias(_TIES[2]),
                              F.lit(0).alias("cell")), "sizes")
    if shards is None:
        if not target_bytes:
            raise ValueError("either a number of shards or their size is needed")
        shards = max(1, -(-int(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    cells = {0: shards}
    while any(count > 1 for count in cells.values()):
        whole = {cell: count for cell, count in cells.items() if count > 1}
        axes = _widest(rows)
        whole = {cell: count for cell, count in whole.items() if cell in axes}
        if not whole:
            break
        cuts = _medians(rows, whole, axes, tolerance)
        cells = {c: 1 for c, count in cells.items() if count == 1}
        asked = []
        for low, count in whole.items():
            half = (count + 1) // 2
            asked.append({"cell": low, "axis": axes[low], "cut": cuts[low], "half": half})
            cells |= {low: half, low + half: count - half}
        halved = rows.join(_table(rows.sparkSession, asked, "axis string, cut array<int>, half int"), "cell", "left")
        # A cell that is not cut has none of the three, and its rows stay.
        right = F.slice(_place(F.col("axis")), F.lit(1), F.size("cut")) >= F.col("cut")
        rows = staged(halved.withColumn("cell", F.col("cell") + F.when(right, F.col("half")).otherwise(0)).select(*rows.columns), "cells")
    placed = numbered(rows.select("key", "size", "text_crc32", F.col("cell").alias("shard")), ["shard"],
                      ["key", "text_crc32"], "slot")
    return placed.select(given_id("key").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long"))


def _widest(rows: DataFrame) -> dict[int, str]:
    """The dimension in which each cell is widest, as a share of all rows' extent."""
    ends = [f(name).alias(f"{name}_{f.__name__}") for name in ("length", "group") for f in (F.min, F.max)]
    found = [r.asDict() for r in rows.groupBy("cell").agg(*ends).collect()]

    def extent(name: str, some: list[dict]) -> int:
        return max(r[f"{name}_max"] for r in some) - min(r[f"{name}_min"] for r in some)

    return {r["cell"]: max(("length", "group"), key=lambda n: extent(n, [r]) / max(1, extent(n, found)))
            for r in found}


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as one folder of Parquet files per shard; ids must be unique and not null."""
    docs.join(placed.select(id_col, "shard"), id_col).write.partitionBy("shard").parquet(folder)
