"""Packing of tokenized documents into training sequences of one length.

Documents become token ids with an end mark.  Only documents longer than a
sequence are cut.  Which lengths share a sequence is decided once, from the
number of pieces of each length (at most ``capacity`` numbers, whatever the
corpus), by bin completion; the pieces then take their places by number, so
no task ever sees more than a block of them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flumen.llm.bin_completion import complete_bins
from flumen.llm.tables import given_id, keyed, numbered, staged
from flumen.llm.wordscan import chunks

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file.

    Its vocabulary writes printable bytes as themselves and the others as the
    characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _patient(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(path: str, text: str) -> list[int]:
    """The token ids of a text.

    ``byte_bpe`` is fast but gives up on white space of about a million
    characters; such texts go to the tokenizer that the file was made for.
    """
    try:
        return byte_bpe(path).encode(text, allowed_special="all")
    except ValueError:
        return _patient(path).encode(text, add_special_tokens=False).ids


def cut(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document of ``length`` tokens start; only the first may be short."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def _pieces(tokenizer: str, end_id: int, capacity: int, with_ids: bool):
    names = ["key", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows, all_ids = [], []
                for key, text in zip(part["key"].to_pylist(), part["text"].to_pylist()):
                    ids = np.array(token_ids(tokenizer, text) + [end_id], "<u4")
                    starts = cut(len(ids), capacity)
                    for piece, (start, past) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append((key, piece, start, past - start, crc32(ids[start:past].tobytes())))
                        if with_ids:
                            all_ids.append(ids[start:past].astype(np.int32))
                columns = [pa.array(x, kind) for x, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if with_ids:
                    ends = np.cumsum([0, *map(len, all_ids)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(all_ids)))
                yield pa.record_batch(columns, names=names)

    return run


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Per filling and item: (length, first number of that length, sequence of that number, offset), sorted."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for items, times in plan:
        offset = 0
        for length in items:
            number = taken.get(length, 0)
            rows.append((length, number, sequence, offset))
            taken[length] = number + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _seat(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = places.value.T
        order = (length << 48) + first
        for batch in batches:
            number = batch["number"].to_numpy()
            row = np.searchsorted(order, (batch["length"].to_numpy() << 48) + number, side="right") - 1
            kept = batch.drop_columns(["number"])
            yield pa.record_batch([*kept.columns, sequence[row] + number - first[row], offset[row]],
                                  names=[*kept.schema.names, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as bin completion finds.

    ``tokenizer`` is the JSON file of a byte-level BPE; ``end_id`` follows
    every document.  Returns one row per piece: ``id_col``, ``piece`` (from
    0), ``start`` (its document's ids before it), ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``ids`` if
    ``with_ids``, and its place: ``sequence_id`` and ``offset``.  Pieces fill
    a sequence from 0 without gaps.

    A null or empty text is its end mark alone.  Repeated rows are packed
    repeatedly.  A null id stays null.  Other columns are not read.
    """
    spark = docs.sparkSession
    kinds = "key long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = staged(keyed(docs, id_col, text_col).mapInArrow(_pieces(tokenizer, end_id, capacity, with_ids), kinds),
                    "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = spark.sparkContext.broadcast(_places(complete_bins(counts, capacity)))
    rows = numbered(pieces, ["length"], ["key", "piece"], "number")
    seated = rows.select(*pieces.columns, "number").mapInArrow(_seat(places), kinds + ", sequence_id long, offset long")
    return seated.withColumn("key", given_id("key")).withColumnRenamed("key", id_col)
