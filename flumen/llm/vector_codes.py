"""Compression of vectors into short codes: one codebook entry for each part of a vector.

Vectors become integers, so that every sum and distance is exact and the codes
do not depend on how the rows are dealt to tasks.  The codebooks are trained by
rounds of assignment and averaging over all vectors:

1. A scan cuts the vectors into chunks of about a megabyte.  Within a chunk,
   each part is sorted along a Hilbert curve and cut into flat blocks of
   near vectors.  A block stores the box around them (least and greatest value
   per component) and their sum.  The blocks are written once.
2. In each round every task holds the codebooks, which have a fixed size.  The
   distances from a block's box to all entries leave a short list of entries:
   those that could be the nearest to some vector in the box.  Only these are
   compared with the block's vectors; a list of one takes the block's sum as
   it is.
3. Tasks return one count and sum per entry, whatever their number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import staged

BLOCK = 64
CHUNK_BYTES = 1_000_000
# Scaled components are held within these bounds, so that no sum of squares leaves 64 bits.
MOST = 1 << 27
# Up to this size all products and sums of a distance are exact as 64-bit floats, which multiply faster.
_FLOAT_EXACT = 1 << 20


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (row of integers) on a Hilbert curve through the box around all of them.

    The key has 64 bits; of points with more than 64 components the first 64 count.
    """
    points = points[:, :64].astype(np.int64)
    bits = 64 // points.shape[1]
    low, high = points.min(axis=0), points.max(axis=0)
    bits = min(bits, 16)
    axes = ((points - low << bits) // (high - low + 1)).T.astype(np.uint64)
    masks = [np.uint64(1 << bit) for bit in range(bits - 1, 0, -1)]
    for mask in masks:
        below = mask - np.uint64(1)
        for axis in axes:
            # Where the bit is set the first axis is mirrored below it, elsewhere both axes change places.
            upper = axis & mask > 0
            swapped = np.where(upper, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros(len(points), np.uint64)
    for mask in masks:
        flip ^= np.where(axes[-1] & mask > 0, mask - np.uint64(1), np.uint64(0))
    keys = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | (axis ^ flip) >> np.uint64(bit) & np.uint64(1)
    return keys


def _scaled(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row per vector."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(values, -MOST, MOST).astype(np.int32).reshape(-1, length)


def _sort_into_blocks(length: int, parts: int, scale: int):
    """Chunks of vectors with each part in blocks along a curve."""
    size = max(BLOCK, CHUNK_BYTES // (4 * length))

    def chunk(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        vectors = _scaled(table["vector"].chunk(0), length, scale)
        orders, values, boxes, sums = [], [], [], []
        starts = np.arange(0, len(vectors), BLOCK)
        for part in np.split(vectors, parts, axis=1):
            order = np.argsort(hilbert_keys(part), kind="stable")
            part = part[order]
            orders.append(order.astype(np.int32))
            values.append(part)
            boxes += [np.minimum.reduceat(part, starts), np.maximum.reduceat(part, starts)]
            sums.append(np.add.reduceat(part.astype(np.int64), starts))
        columns = [pa.ListArray.from_arrays(pa.array([0, len(vectors)], pa.int32()), table[name].chunk(0))
                   for name in ("id", "label")]
        packed = [pa.array([np.concatenate(x).tobytes()], pa.binary()) for x in (orders, values, boxes, sums)]
        return pa.record_batch(columns + packed, names=["ids", "labels", "orders", "vectors", "boxes", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while count + batch.num_rows >= size:
                yield chunk([*held, batch.slice(0, size - count)])
                batch, held, count = batch.slice(size - count), [], 0
            if batch.num_rows:
                held.append(batch)
                count += batch.num_rows
        if held:
            yield chunk(held)

    return run


def _nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the first of its nearest entries, and the squared distance to it."""
    peak = max(int(np.abs(vectors).max()), int(np.abs(entries).max()))
    kind = np.float64 if peak * peak * vectors.shape[1] < _FLOAT_EXACT ** 2 * 64 else np.int64
    vectors, entries = vectors.astype(kind), entries.astype(kind)
    # The vector's own square is the same for all entries and added last.
    far = (entries * entries).sum(axis=1) - 2 * (vectors @ entries.T)
    at = far.argmin(axis=1)
    return at, (far[np.arange(len(at)), at] + (vectors * vectors).sum(axis=1)).astype(np.int64)


def _short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per box, whether each entry can be the nearest one to a point in the box."""
    low, high, entries = (x.astype(np.int64) for x in (low[:, None], high[:, None], entries[None]))
    gap = np.maximum(np.maximum(low - entries, entries - high), 0)
    reach = np.maximum(np.abs(entries - low), np.abs(high - entries))
    return (gap * gap).sum(axis=2) <= (reach * reach).sum(axis=2).min(axis=1)[:, None]


class _Chunk:
    """A stored chunk: per part the order, vectors, boxes and sums of its blocks."""

    def __init__(self, row: dict, parts: int, width: int):
        self.size = len(row["ids"])
        blocks = -(-self.size // BLOCK)
        self.orders = np.frombuffer(row["orders"], np.int32).reshape(parts, self.size)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(parts, self.size, width)
        self.boxes = np.frombuffer(row["boxes"], np.int32).reshape(parts, 2, blocks, width)
        self.sums = np.frombuffer(row["sums"], np.int64).reshape(parts, blocks, width)

    def assign(self, part: int, entries: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Each block with its place and the short list of entries."""
        lists = _short_lists(*self.boxes[part], entries)
        for block, near in enumerate(lists):
            yield block, slice(block * BLOCK, min(self.size, (block + 1) * BLOCK)), np.flatnonzero(near)


def _chunks(batch: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, _Chunk]]:
    for i in range(batch.num_rows):
        row = batch.slice(i, 1)
        yield row, _Chunk({"ids": row["ids"][0]} | {name: row[name][0].as_buffer() for name in
                                                    ("orders", "vectors", "boxes", "sums")}, parts, width)


def _totals(books):
    """Count and sum of the vectors nearest to each entry, per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = books.value
        parts, size, width = entries.shape
        counts, totals = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for batch in batches:
            for _, chunk in _chunks(batch, parts, width):
                for part in range(parts):
                    for block, place, near in chunk.assign(part, entries[part]):
                        vectors = chunk.vectors[part, place]
                        if len(near) == 1:
                            counts[part, near] += len(vectors)
                            totals[part, near] += chunk.sums[part, block]
                            continue
                        at = near[_nearest(vectors, entries[part, near])[0]]
                        order = np.argsort(at, kind="stable")
                        used, first = np.unique(at[order], return_index=True)
                        counts[part, used] += np.diff(np.r_[first, len(at)])
                        totals[part, used] += np.add.reduceat(vectors[order].astype(np.int64), first)
        part, entry = np.nonzero(counts)
        yield pa.record_batch([part.astype(np.int32), entry.astype(np.int32), counts[part, entry],
                               *totals[part, entry].T.copy()],
                              names=["part", "entry", "n", *(f"s{i}" for i in range(width))])

    return run


def _codes(books):
    """The code and the error of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = books.value
        parts, _, width = entries.shape
        for batch in batches:
            for row, chunk in _chunks(batch, parts, width):
                codes, error = np.empty((chunk.size, parts), np.uint8), np.zeros(chunk.size, np.int64)
                for part in range(parts):
                    for _, place, near in chunk.assign(part, entries[part]):
                        at, far = _nearest(chunk.vectors[part, place], entries[part, near])
                        own = chunk.orders[part, place]
                        codes[own, part] = near[at]
                        error[own] += far
                text = codes.tobytes().hex()
                yield pa.record_batch([row["ids"].flatten(), row["labels"].flatten(),
                                       [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)], error],
                                      names=["id", "label", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks for the parts of all vectors and give every vector its code.

    A component ``x`` counts as ``floor(scale * x)``.  The codebooks start from
    the vectors with the least ids.  In each of ``rounds`` rounds every part
    goes to the nearest entry of its codebook (the first of equal ones), and
    an entry becomes the average of its parts, rounded down; entries without
    parts stay.

    Returns one row per vector: ``id_col``, ``label_col``, ``code`` (two
    hexadecimal digits per part), ``error`` (squared distance to the coded
    vector) and ``label_error`` (summed over equal labels, nulls together);
    and the codebooks as an array of part, entry and component.

    Left out are vectors that are null, hold null, NaN or infinite components,
    or differ in length from the vector with the least id.  Components beyond
    ``MOST / scale`` count as that bound.  Repeated rows stay repeated; a null
    id stays null and comes last among the ids.  Other columns are not read.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of two hexadecimal digits allows 1 to 256 entries")
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & finite))
    by_id = [F.col("id").asc_nulls_last(), F.col("vector")]
    least = rows.orderBy(*by_id).limit(1).select(F.size("vector")).first()
    length = least[0] if least else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    first = rows.orderBy(*by_id).limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    start = _scaled(first, length, scale).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1))

    label = rows.schema["label"].dataType.simpleString()
    key = rows.schema["id"].dataType.simpleString()
    blocks = staged(rows.mapInArrow(_sort_into_blocks(length, parts, scale),
                                    f"ids array<{key}>, labels array<{label}>, orders binary, vectors binary, "
                                    "boxes binary, sums binary"), "vector-blocks")
    width = length // parts
    sums = [f"s{i}" for i in range(width)]
    kinds = "part int, entry int, n long, " + ", ".join(f"{s} long" for s in sums)
    for _ in range(rounds if len(start) else 0):
        found = (blocks.select("ids", "orders", "vectors", "boxes", "sums")
                 .mapInArrow(_totals(spark.sparkContext.broadcast(books)), kinds)
                 .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)])).toArrow()
        part, entry, n = (found[c].to_numpy() for c in ("part", "entry", "n"))
        books = books.copy()
        books[part, entry] = np.stack([found[s].to_numpy() for s in sums], axis=1) // n[:, None]

    codes = staged(blocks.mapInArrow(_codes(spark.sparkContext.broadcast(books)),
                                     f"id {key}, label {label}, code string, error long"), "vector-codes")
    errors = staged(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    coded = codes.join(errors, codes["label"].eqNullSafe(errors["label"]))
    return coded.select(codes["id"].alias(id_col), codes["label"].alias(label_col), "code", "error", "label_error"), books
