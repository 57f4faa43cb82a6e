"""Sampled segmentation of text into pieces of a SentencePiece vocabulary, and its exact inverse.

Training on several segmentations of the same text makes a model robust to
how words are cut.  All ways to write a text as pieces form a lattice.  A pass
forward sums the weights of all ways up to each place; a walk backward then
draws one way with its exact probability.  The draws depend on the row's key
alone, so a rerun or a retried task gives the same pieces.

The lattice falls apart wherever no piece holds the two bytes at a place
together, mostly between words.  These units repeat all the time, so each
distinct one is summed once per chunk, and all occurrences are drawn together.

The vocabulary file ranks its pieces by merge order and holds no frequencies.
A piece's weight follows from its rank by Zipf's law.  Bytes that no piece
covers are written as byte pieces, so every text has a segmentation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import given_id, keyed
from flumen.llm.wordscan import BYTE_VALUES, chunks, mix, powers, utf8

_BYTE_WEIGHT = -25.0
_CHUNK_BYTES = 3_000_000  # the more text, the more occurrences share a lattice
_BITMAP = np.uint64((1 << 22) - 1)


def _span_hashes(total: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((total[ends] - total[starts]) * down[starts])


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=total[1:])
    return total, down


class Pieces:
    """The pieces of a SentencePiece model as bytes, with a space where the file writes U+2581."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.bytes: list[bytes] = [b""] * count
        self.byte_ids = np.zeros(256, np.int32)
        normal = []
        for i in range(count):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = model.id_to_piece(i).replace("▁", " ").encode()
                normal.append(i)
        data = np.frombuffer(b"".join(self.bytes[i] for i in normal), np.uint8)
        ends = np.cumsum([len(self.bytes[i]) for i in normal])
        starts = np.r_[0, ends[:-1]]
        self.longest = int((ends - starts).max())
        hashes = _span_hashes(*_running(data), starts, ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(normal, np.int32)[order]
        self.bitmap = np.zeros(int(_BITMAP) + 1, bool)
        self.bitmap[self.hashes & _BITMAP] = True
        rank = np.array([-model.get_score(int(i)) for i in self.ids])
        self.weights = -np.log(rank - rank.min() + 3) - np.log(np.log(count))
        # Bytes that need a byte piece: those that are no piece by themselves.
        self.bare = np.ones(256, bool)
        self.bare[[self.bytes[i][0] for i in normal if len(self.bytes[i]) == 1]] = False
        # Which two bytes can stand side by side within a piece.
        self.joined = np.zeros((256, 256), bool)
        inside = np.ones(len(data), bool)
        inside[starts] = False
        at = np.flatnonzero(inside)
        self.joined[data[at - 1], data[at]] = True

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:]


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _lattice(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sharpness: float):
    """Edges of the lattices of some units, sorted by the node they end at.

    Unit ``u`` has a node after each of its bytes and one before them, from
    ``first[u]`` on.  Returns ``first``, and of each edge the node it starts
    at, its piece and the running sum of probabilities, which rises by 1 over
    the edges into one node; ``order`` numbers the nodes that have edges.
    """
    sizes = ends - starts
    first = np.cumsum(np.r_[0, sizes + 1])
    depth = (np.arange(first[-1]) - np.repeat(first[:-1], sizes + 1)).astype(np.int32)
    last = np.zeros(first[-1], bool)
    last[first[1:] - 1] = True
    node = np.flatnonzero(~last).astype(np.int32)
    place = depth[node]
    byte = (np.repeat(starts, sizes) + place).astype(np.int32)
    left = (np.repeat(sizes, sizes) - place).astype(np.int32)
    total, down = _running(data)
    bare = pieces.bare[data[byte]]
    begin, length = [node[bare]], [np.ones(bare.sum(), np.int32)]
    piece, weight = [pieces.byte_ids[data[byte[bare]]]], [np.full(bare.sum(), _BYTE_WEIGHT)]
    for size in range(1, pieces.longest + 1):
        fits = left >= size
        byte, node, left = byte[fits], node[fits], left[fits]
        if not len(byte):
            break
        hashes = _span_hashes(total, down, byte, byte + size)
        maybe = np.flatnonzero(pieces.bitmap[hashes & _BITMAP])
        which = np.minimum(np.searchsorted(pieces.hashes, hashes[maybe]), len(pieces.hashes) - 1)
        known = pieces.hashes[which] == hashes[maybe]
        maybe, which = maybe[known], which[known]
        begin.append(node[maybe])
        length.append(np.full(len(maybe), size, np.int32))
        piece.append(pieces.ids[which])
        weight.append(pieces.weights[which] * sharpness)
    begin, length, piece, weight = map(np.concatenate, (begin, length, piece, weight))
    end = begin + length
    by_end = np.argsort(end, kind="stable")
    begin, end, piece, weight = begin[by_end], end[by_end], piece[by_end], weight[by_end]
    del by_end, node, byte, left, length, total

    depth = depth[end]
    by_depth = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
    levels = np.searchsorted(depth[by_depth], np.arange(1, int(depth.max()) + 2))
    forward = np.zeros(first[-1])
    for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
        edges = by_depth[low:high]
        value, at = forward[begin[edges]] + weight[edges], end[edges]
        heads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        most = np.maximum.reduceat(value, heads)
        parts = np.exp(value - np.repeat(most, np.diff(np.r_[heads, len(at)])))
        forward[at[heads]] = most + np.log(np.add.reduceat(parts, heads))
    chance = np.exp(forward[begin] + weight - forward[end])
    order = np.zeros(first[-1], np.int64)
    heads = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
    order[end[heads]] = np.arange(len(heads))
    return first, begin, piece, np.cumsum(chance), order, np.r_[heads, len(end)]


def sample_pieces(pieces: Pieces, column: pa.Array, keys: np.ndarray, sharpness: float, seed: int) -> pa.ListArray:
    """One segmentation of each text, drawn with the randomness of its key."""
    raw, offsets = utf8(column)
    texts = len(offsets) - 1
    # A space goes before each text, as the vocabulary expects of a word.
    data = np.insert(raw, offsets[:-1], 32)
    offsets = offsets + np.arange(texts + 1)
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~pieces.joined[data[:-1], data[1:]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    _, sample, unit = np.unique(_span_hashes(*_running(data), starts, ends), return_index=True, return_inverse=True)
    first, begin, piece, chances, order, heads = _lattice(pieces, data, starts[sample], ends[sample], sharpness)

    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    number = (np.arange(len(unit)) - bounds[text]).astype(np.uint64)
    seeds = mix(mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed))[text] + number)
    active = np.argsort(unit)  # side by side, occurrences of a unit read the same part of the lattice
    node, origin = first[unit[active] + 1] - 1, first[unit[active]]
    drawn, count, step = [], np.zeros(len(unit), np.int64), 0
    while len(active):
        luck = (mix(seeds[active] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
        at = order[node]
        edge = np.clip(np.searchsorted(chances, at + luck, side="right"), heads[at], heads[at + 1] - 1)
        drawn.append((active, piece[edge]))
        count[active] += 1
        node = begin[edge]
        going = node > origin
        node, origin, active, step = node[going], origin[going], active[going], step + 1
    past = np.cumsum(count)
    ids = np.empty(int(past[-1]) if len(past) else 0, np.int32)
    for step, (which, found) in enumerate(drawn):
        ids[past[which] - 1 - step] = found
    return pa.ListArray.from_arrays(np.r_[0, past][bounds].astype(np.int32), ids)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text",
                 sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """Segment every text into pieces of the SentencePiece ``model`` file, at random but reproducibly.

    A segmentation is drawn with probability proportional to the product of
    its pieces' weights to the power ``sharpness``; a greater value favours
    few long pieces.  Returns ``id_col``, ``ids`` and ``restored``: whether
    decoding them gave the same text, as it always should.  ``decode_pieces``
    is the inverse.

    A null text counts as empty; an empty text is one space piece.  Repeated
    rows get the same pieces.  A row without an id is drawn by its text and
    keeps the null id.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for part in chunks(batch, size=_CHUNK_BYTES):
                ids = sample_pieces(pieces, part["text"], part["key"].to_numpy(), sharpness, seed)
                data, offsets = utf8(part["text"])
                ends = ids.offsets.to_numpy()
                same = [pieces.decode(ids.values[a:b].to_numpy()) == data[c:d].tobytes()
                        for a, b, c, d in zip(ends, ends[1:], offsets, offsets[1:])]
                yield pa.record_batch([part["key"], ids, pa.array(same)], names=["key", "ids", "restored"])

    found = keyed(docs, id_col, text_col).mapInArrow(run, "key long, ids array<int>, restored boolean")
    return found.select(given_id("key").alias(id_col), "ids", "restored")


def decode_pieces(encoded: DataFrame, model: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that each row's pieces spell.  Null ids give a null text."""
    @F.pandas_udf("string")
    def decode(ids):
        pieces = load_pieces(model)
        return ids.map(lambda x: None if x is None else pieces.decode(x).decode("utf-8", "replace"))

    return encoded.withColumn(name, decode(F.col(ids_col)))
