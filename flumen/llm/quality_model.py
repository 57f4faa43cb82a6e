"""A quality classifier from perplexity: an interpolated modified Kneser-Ney model of trusted text.

The model is trained on the whole text of all documents labelled good.
Documents that it finds more surprising than nearly all trusted ones of their
language are rejected: symbol noise, shouting, word salad and endless
repetition of rare words.

Every word belongs to its language, so one model holds all languages.  The
vocabulary is open and the model grows with the corpus; neither the driver
nor a task ever holds it all.  The surprise of a text is a sum over its words
and word pairs:

1. Pairs of trusted text are counted in shards, dealt by hash; each hands on
   sums per word and the pairs that are needed.  From these, each word and pair gets a *cost*: what it adds to the surprise of a text,
   compared with unknown words.  A pair seen once costs trusted texts nothing,
   as they are judged as if it had been seen once less; so such pairs are left
   out where a bitmap tells that no other text holds them.
2. The most frequent entries, up to a fixed number, are sent to every task.
   They would be the hot keys of a join.  So is a bitmap of fixed size that
   tells for most unknown words and pairs that the model lacks them.
3. All others are joined with the model in shards, dealt by hash.  Each shard hands
   back one row of sums per block of texts, and a block's sums are added up per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import small_footprint, staged, staged_for
from flumen.llm.wordscan import Words, chunks

# Labelled ids up to this many (80 MB) are sent to every task; more are joined by a shuffle.
SENT_IDS = 10_000_000
# The bitmap has 2 ** BITMAP_BITS words of 64 bits (16 MB).
BITMAP_BITS = 21
# Tasks hand on their bitmaps in so many compressed sections, which are merged apart from each other.
SECTIONS = 256
_START, _END = np.uint64(0x5DEECE66D1CE4E5B), np.uint64(0x2545F4914F6CDD1D)

# Pairs of so many bytes of trusted text are counted by one task at a time, and a
# task packs so many pairs before it hands them on.
SHARD_BYTES = 8_000_000
PACKED_PAIRS = 2_000_000
# Entries of the model and of texts are packed in such numbers.
PACKED_ENTRIES = 1_000_000
# A row holds so many packed entries at most (about 300 KB) and is handed on by itself: Spark copies
# each row several times, and large ones make an executor's memory grow.
ROW_ENTRIES = 20_000
# Texts of so many bytes are taken apart at a time, and counts handed on in batches of so many rows.
TEXT_BYTES = 500_000
COUNTED_ROWS = 20_000
# Entries of so many bytes of text are joined with the model by one task at a time.
JOINED_BYTES = 64_000_000

# ``cost`` is the change of surprise by an entry, ``unseen_cost`` the same had it
# been seen once less, which is how a trusted text is judged.  A pair's count is
# discounted by how often such counts are accidents; the single words get the rest,
# which is ``cut`` for the pairs after one word.
_COSTS = """
SELECT gram, pairs.n, float(-ln(1 + (pairs.n - CASE pairs.n WHEN 1 THEN {d1} WHEN 2 THEN {d2} ELSE {d3} END) / other)) AS cost,
       float(-ln(1 + CASE pairs.n WHEN 1 THEN 0 WHEN 2 THEN 1 - {d1} WHEN 3 THEN 2 - {d2} ELSE pairs.n - 1 - {d3} END / other))
         AS unseen_cost
FROM (
  SELECT gram, pairs.n, pairs.cut * (befores + 0.5) / {mass} AS other
  FROM {pairs} AS pairs JOIN {words} AS words USING (word)
) AS pairs
UNION ALL
SELECT word, greatest(n, total), float(-ln(2 * befores + 1) - ln(if(total > 0, cut / total, 1))),
       float(-ln(greatest(1, 2 * befores - 1)) - ln(if(total > 0, cut / total, 1)))
FROM {words}
"""
# Entries to join: a block of the model has costs and how frequent each entry is (``levels``);
# a block of texts has the place of each entry's text among the texts of ``block``.  The texts' own
# rows (``own``) and the sums of each shard meet again under ``block``.
_BLOCKS = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("size", pa.int64()),
                     *[(name, pa.binary()) for name in ("grams", "levels", "first", "second", "own")]])
_SUMMED = pa.schema([("block", pa.int64()), ("size", pa.int64()),
                     *[(name, pa.binary()) for name in ("texts", "cost", "unseen_cost", "own")]])
_SCORED = pa.schema([("key", pa.int64()), ("lang", pa.int64()), ("n_words", pa.int64()), ("cost", pa.float64()),
                     ("unseen_cost", pa.float64())])
_PACKED = "shard long, before binary, word binary, n binary, size long"
# Either a pair, or a shard's sums for one word: ``n`` times after ``befores`` different words,
# and ``total`` times before others, in ``pairs`` pairs of which some were seen one to four times.
_SUMS = ["befores", "total", "pairs", "once", "twice", "thrice", "fourfold"]
_COUNTED = pa.schema([(name, pa.int64()) for name in ("before", "word", "n", *_SUMS)])


def _columns(schema: pa.Schema) -> str:
    """The schema in Spark's words."""
    kinds = {pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def _sequences(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts with a mark before and after each text, the text of each, and words per text."""
    words = Words(part["text"])
    count = words.counts()
    text = np.repeat(np.arange(len(count)), count + 2)
    ends = np.cumsum(count + 2) - 1
    starts = ends - count - 1
    inner = np.ones(len(text), bool)
    inner[starts] = inner[ends] = False
    sequence = np.full(len(text), _START)
    sequence[ends] = _END
    sequence[inner] = words.hashes()
    sequence ^= part["lang"].to_numpy().view(np.uint64)[text]
    full = count[text] > 0
    return sequence[full], text[full], count


def _pairs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All words and marks that follow another one, after those that they follow."""
    sequence, text, _ = _sequences(part)
    inside = text[1:] == text[:-1]
    return sequence[:-1][inside], sequence[1:][inside]


def _distinct(before: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair once with its count, in the order of ``_gram``."""
    grams = _gram(before, word)
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][:len(grams)])
    return before[order[first]], word[order[first]], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _gram(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return before << np.uint64(1) ^ word


def _shard(grams: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes: even, whatever word is frequent."""
    return (grams >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)


def _spans(shard: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Shard, start and end of each run of entries that makes one row; ``shard`` is sorted."""
    edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True][:len(shard) + 1]).tolist()
    for start, end in zip(edges, edges[1:]):
        for first in range(start, end, ROW_ENTRIES):
            yield int(shard[start]), first, min(first + ROW_ENTRIES, end)


def _pack_pairs(shards: int):
    """Count the pairs of a task and hand them on as compressed rows for each shard."""

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        before, word = (np.concatenate(x) for x in zip(*held))
        held.clear()
        before, word, n = _distinct(before, word, np.ones(len(before), np.int64))
        shard = _shard(_gram(before, word), shards)
        order = np.lexsort((before, shard))  # equal words side by side compress well
        before, word, n = before[order], word[order], n[order]
        for number, start, end in _spans(shard):
            row = (number, _squeezed(np.diff(before[start:end], prepend=np.uint64(0))),
                   pa.compress(word[start:end].tobytes(), "zstd", asbytes=True), _squeezed(n[start:end]), end - start)
            yield pa.record_batch([pa.array([x]) for x in row], names=["shard", "before", "word", "n", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                pairs = _pairs(part)
                if len(pairs[0]):
                    held.append(pairs)
                    size += len(pairs[0])
                if size >= PACKED_PAIRS:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    return run


def _count_shard(bitmap):
    """Of one shard: the pairs seen more than once or marked by the bitmap, and sums over all pairs for each word."""

    def tables(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = len(next(iter(columns.values())))
        for start in range(0, size, COUNTED_ROWS):
            part = {name: x[start:start + COUNTED_ROWS].astype(np.int64, copy=False) for name, x in columns.items()}
            none = pa.nulls(min(COUNTED_ROWS, size - start), pa.int64())
            yield pa.record_batch([pa.array(part[x]) if x in part else none for x in _COUNTED.names], schema=_COUNTED)

    def run(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.cumsum(_restored(row["before"], row["size"], np.uint64), dtype=np.uint64),
                  np.frombuffer(pa.decompress(row["word"], 8 * row["size"], "zstd"), np.uint64),
                  _restored(row["n"], row["size"], np.int64))
                 for batch in blocks for row in batch.to_pylist()]
        before, word, n = (np.concatenate(x) for x in zip(*parts))
        del parts
        before, word, n = _distinct(before, word, n)
        used = np.flatnonzero((n > 1) | _marked(bitmap.value, _gram(before, word)))
        used = used[np.argsort(before[used])]
        yield from tables(before=before[used].view(np.int64), word=word[used].view(np.int64), n=n[used])
        names = np.unique(np.r_[before, word])
        first, second = np.searchsorted(names, before), np.searchsorted(names, word)
        del before, word, used
        size = len(names)
        seen = {name: np.bincount(first[n == i], minlength=size)
                for i, name in enumerate(("once", "twice", "thrice", "fourfold"), 1)}
        yield from tables(word=names.view(np.int64), n=np.bincount(second, n, size), befores=np.bincount(second, minlength=size),
                          total=np.bincount(first, n, size), pairs=np.bincount(first, minlength=size), **seen)

    return run


def _marked(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each entry's bit is set; true for every entry that the bitmap was made from."""
    return bits[grams >> np.uint64(64 - BITMAP_BITS)] >> (grams & np.uint64(63)) & np.uint64(1) > 0


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes side by side, then their second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def _restored(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(shards: int, grams: np.ndarray, block: int | None = None, **values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of entries of one shard, sorted, with the ``values`` of each entry."""
    order = np.argsort(grams)
    grams = grams[order]
    for shard, start, end in _spans(_shard(grams, shards)):
        row = {"shard": shard, "block": block, "size": end - start,
               "grams": _squeezed(np.diff(grams[start:end], prepend=np.uint64(0))),
               **{name: _squeezed(x[order[start:end]]) for name, x in values.items()}}
        yield pa.RecordBatch.from_pylist([row], schema=_BLOCKS)


def _grams_of(row: dict) -> np.ndarray:
    return np.cumsum(_restored(row["grams"], row["size"], np.uint64), dtype=np.uint64)


def _pack_model(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PACKED_ENTRIES:
                yield from packed(held)
                held, size = [], 0
        if size:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, n, cost, unseen_cost = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        levels = (8 * np.log2(np.maximum(n, 1))).astype(np.uint16)
        return _blocks(shards, gram.view(np.uint64), levels=levels, first=cost, second=unseen_cost)

    return run


def _pack_texts(frequent, bitmap, shards: int):
    """Each text with the cost of its frequent entries; its other entries, which are still to be joined, in blocks."""

    def packed(waiting: list[tuple[np.ndarray, np.ndarray]], own: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        texts = np.concatenate(own, axis=1)
        # Named by its texts, so a task that runs again gives its blocks the same names.
        block = int.from_bytes(blake2b(texts[0].tobytes(), digest_size=8).digest(), "little", signed=True)
        yield pa.RecordBatch.from_pylist([{"shard": block % shards, "block": block, "size": texts.shape[1], "own": texts.tobytes()}],
                                         schema=_BLOCKS)
        grams, text = (np.concatenate(x) for x in zip(*waiting))
        waiting.clear()
        if len(grams):
            yield from _blocks(shards, grams, block, first=text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (held, cost, unseen_cost), bits = frequent.value, bitmap.value
        waiting, own, size, texts = [], [], 0, 0
        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                sequence, text, count = _sequences(part)
                inside = text[1:] == text[:-1]
                grams = np.r_[sequence, _gram(sequence[:-1], sequence[1:])[inside]]
                text = np.r_[text, text[1:][inside]]
                there = _marked(bits, grams)
                grams, text = grams[there], text[there]
                at = np.searchsorted(held, grams)
                known = held[np.minimum(at, len(held) - 1)] == grams if len(held) else np.zeros(len(grams), bool)
                sums = [np.bincount(text[known], x[at[known]], len(count)) for x in (cost, unseen_cost)]
                own.append(np.stack([part["key"].to_numpy(), part["lang"].to_numpy(), count, *[x.view(np.int64) for x in sums]]))
                waiting.append((grams[~known], (text[~known] + texts).astype(np.uint32)))
                size += len(waiting[-1][0])
                texts += len(count)
                if size + texts >= PACKED_ENTRIES:
                    yield from packed(waiting, own)
                    waiting, own, size, texts = [], [], 0, 0
        if own:
            yield from packed(waiting, own)

    return run


def _join_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts, what each text's entries cost that belong to one shard of the model."""
    model, entries = [], []
    for batch in blocks:
        for row in batch.to_pylist():
            if row["own"] is not None:
                yield pa.RecordBatch.from_pylist([{x: row[x] for x in ("block", "size", "own")}], schema=_SUMMED)
            elif row["block"] is None:
                model.append([_grams_of(row), *[_restored(row[x], row["size"], np.float32) for x in ("first", "second")]])
            else:
                entries.append(row)
    if not model:
        return
    held, *costs = (np.concatenate(x) for x in zip(*model))
    del model
    order = np.argsort(held)
    held, costs = held[order], [x[order] for x in costs]
    for block, rows in groupby(sorted(entries, key=itemgetter("block")), itemgetter("block")):
        known = []
        for row in rows:
            grams = _grams_of(row)
            at = np.minimum(np.searchsorted(held, grams), len(held) - 1)
            found = held[at] == grams
            known.append((_restored(row["first"], row["size"], np.uint32)[found], at[found]))
        text, at = (np.concatenate(x) for x in zip(*known))
        some = np.flatnonzero(np.bincount(text))
        if len(some):
            sums = [_squeezed(np.bincount(text, x[at])[some]) for x in costs]
            yield pa.RecordBatch.from_pylist([{"block": block, "size": len(some), "texts": _squeezed(some.astype(np.uint32)),
                                               "cost": sums[0], "unseen_cost": sums[1]}], schema=_SUMMED)


def _sum_block(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of one block with the cost of all their entries."""
    own, copies, sums = None, 0, []
    for batch in parts:
        for row in batch.to_pylist():
            if row["own"] is None:
                sums.append(row)
            else:
                own = np.frombuffer(row["own"], np.int64).reshape(5, row["size"])
                copies += 1
    if own is None:
        raise RuntimeError("The rows of a table came in another order when a task ran again; write the table to files first.")
    totals = [np.zeros(own.shape[1]) for _ in range(2)]
    for row in sums:
        text = _restored(row["texts"], row["size"], np.uint32)
        for total, name in zip(totals, ("cost", "unseen_cost")):
            total[text] += _restored(row[name], row["size"], np.float64)
    # Blocks of the same texts share a name: each brought the same sums.
    yield pa.record_batch([*own[:3], *[x.view(np.float64) + total / copies for x, total in zip(own[3:], totals)]], schema=_SCORED)


@contextmanager
def _trained(texts: DataFrame, others: DataFrame, shards: int) -> Iterator[tuple[DataFrame, float]]:
    """The cost of every entry, packed for so many shards and staged for a ``with`` block, and the surprise of an unknown word.

    ``others`` are the texts to judge besides the trusted ``texts``.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(others, _grams_of_texts))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.mapInArrow(_pack_pairs(size // SHARD_BYTES + 1), _PACKED)
    counted = blocks.groupBy("shard").applyInArrow(_count_shard(bitmap), _columns(_COUNTED))
    with ExitStack() as later:
        with staged_for(counted, "pairs") as counted:
            sums = counted.where("before IS NULL").groupBy("word").agg(*[F.sum(x).alias(x) for x in ("n", *_SUMS)])
            words = later.enter_context(staged_for(sums, "words"))
            seen = words.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in _SUMS],
                             F.count_if(F.col("befores") > 0).alias("words")).first()
            share = (seen.once + 1) / (seen.once + 2 * seen.twice + 2)
            d1 = min(0.9, max(0.1, 1 - 2 * share * seen.twice / (seen.once + 1)))
            d2 = min(1.9, max(0.1, 2 - 3 * share * seen.thrice / (seen.twice + 1)))
            d3 = min(2.9, max(0.1, 3 - 4 * share * seen.fourfold / (seen.thrice + 1)))
            mass = seen.pairs + 0.5 * (seen.words + 1)
            words = words.withColumn("cut", F.expr(f"{d1}D * once + {d2}D * twice + {d3}D * (pairs - once - twice)"))
            cuts = words.select(F.col("word").alias("before"), F.col("cut").cast("float").alias("cut"))
            pairs = counted.where("before IS NOT NULL").select("before", "word", "n").join(cuts, "before")
            pairs = pairs.selectExpr("shiftleft(before, 1) ^ word AS gram", "word", "n", "cut")
            pairs = later.enter_context(staged_for(pairs, "known"))
        bitmap.destroy()
        costs = _COSTS.format(pairs="{pairs}", words="{words}", d1=f"{d1}D", d2=f"{d2}D", d3=f"{d3}D", mass=f"{mass}D")
        words = words.select("word", "n", "total", "befores", "cut")
        costs = texts.sparkSession.sql(costs, pairs=pairs, words=words)
        with staged_for(costs.mapInArrow(_pack_model(shards), _columns(_BLOCKS)), "costs") as packed:
            later.close()
            yield packed, float(np.log(2 * mass))


def _frequent(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries seen most often, at most ``most``, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.bincount(_restored(row["levels"], row["size"], np.uint16))
                yield pa.record_batch([np.arange(len(sizes)), sizes], names=["level", "size"])

    levels = model.mapInArrow(count, "level long, size long").groupBy("level").agg(F.sum("size").alias("size")).collect()
    least, size = 1 << 16, 0
    for level, more in sorted(levels, reverse=True):
        size += more
        if size > most:
            break
        least = level

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                some = _restored(row["levels"], row["size"], np.uint16) >= least
                yield pa.record_batch([_grams_of(row)[some].view(np.int64),
                                       *[_restored(row[x], row["size"], np.float32)[some] for x in ("first", "second")]],
                                      names=["gram", "cost", "unseen_cost"])

    found = model.mapInArrow(pick, "gram long, cost float, unseen_cost float").toArrow()
    grams = found["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], found["cost"].to_numpy()[order], found["unseen_cost"].to_numpy()[order]


def _grams_of_texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in chunks(batch, size=TEXT_BYTES):
        before, word = _pairs(part)
        yield _gram(before, word)


def _grams_of_model(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for row in batch.to_pylist():
        yield _grams_of(row)


def _grams_for_trusted(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Entries that cost a trusted text something: all but the pairs seen once."""
    for row in batch.to_pylist():
        yield _grams_of(row)[_restored(row["second"], row["size"], np.float32) != 0]


def _bitmap(rows: DataFrame, grams_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """One bit per entry, at a place that its number gives; its size does not depend on theirs."""
    size = (8 << BITMAP_BITS) // SECTIONS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << BITMAP_BITS, np.uint64)
        for batch in batches:
            for grams in grams_of(batch):
                place = (grams >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                np.bitwise_or.at(bits, place, np.uint64(1) << (grams & np.uint64(63)))
        for section, part in enumerate(np.split(bits, SECTIONS)):
            packed = pa.compress(part.tobytes(), "zstd", asbytes=True)
            yield pa.record_batch([pa.array([section], pa.int32()), pa.array([packed], pa.binary())], names=["section", "bits"])

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size // 8, np.uint64)
        for batch in parts:
            for part in batch["bits"]:
                bits |= np.frombuffer(pa.decompress(part.as_buffer(), size, "zstd"), np.uint64)
        yield pa.record_batch([batch["section"][:1], pa.array([bits.tobytes()], pa.binary())], names=["section", "bits"])

    kinds = "section int, bits binary"
    found = rows.mapInArrow(mark, kinds).groupBy("section").applyInArrow(merge, kinds).toArrow()
    bits = np.zeros((SECTIONS, size // 8), np.uint64)
    for section, part in zip(found["section"].to_pylist(), found["bits"]):
        bits[section] = np.frombuffer(part.as_buffer(), np.uint64)
    return bits.ravel()


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = 0.99, sent: int = 1_000_000) -> DataFrame:
    """Score every document by its perplexity and reject the least likely ones.

    ``trusted`` holds the ids (``id_col``) of good documents; all of their
    texts train the model.  A document is kept if its perplexity is at most
    the ``quantile`` of trusted texts of its language.  A trusted text is
    scored as if its words and pairs had been seen once less.  ``sent`` is the
    number of entries that every task holds; it does not change the result.

    Returns one row per document: ``row`` (a struct of all columns, whose
    names thus cannot clash), ``n_words``, ``perplexity`` and ``kept``.

    A null, empty or blank text has no perplexity and is rejected.  Where no
    trusted text covers a language, all its documents with words are kept.  A
    null language is a language of its own.  Equal texts of one language get
    equal results.  Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    ids = trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids
    key = F.xxhash64(text_col, lang_col).alias("key")
    parts = [key, F.xxhash64(lang_col).alias("lang"), F.col(text_col).alias("text")]
    good = docs.join(ids, id_col, "left_semi").select(*parts)

    with small_footprint(spark):
        size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        shards = size // JOINED_BYTES + 1
        others = docs.join(ids, id_col, "left_anti").select(*parts)
        with _trained(good, others, shards) as (model, unknown):
            sent_out = [spark.sparkContext.broadcast(_frequent(model, sent))]
            blocks = model.withColumn("levels", F.lit(None).cast("binary"))
            for texts, grams in ((good, _grams_for_trusted), (others, _grams_of_model)):
                sent_out.append(spark.sparkContext.broadcast(_bitmap(model, grams)))
                blocks = blocks.unionAll(texts.mapInArrow(_pack_texts(sent_out[0], sent_out[-1], shards), _columns(_BLOCKS)))
            summed = staged(blocks.groupBy("shard").applyInArrow(_join_shard, _columns(_SUMMED)), "summed")
            for value in sent_out:
                value.destroy()
        scored = summed.groupBy("block").applyInArrow(_sum_block, _columns(_SCORED))
        # Copies of a text add up under one key; their number cancels out.
        sums = scored.groupBy("key").agg(
            F.max("lang").alias("lang"), F.max("n_words").alias("n_words"), F.sum(F.col("n_words") + 1).alias("steps"),
            F.sum("cost").alias("cost"), F.sum("unseen_cost").alias("unseen_cost"))
        cost = F.when(F.col("seen"), F.col("unseen_cost")).otherwise(F.col("cost"))
        surprise = F.when(F.col("n_words") > 0, F.exp(unknown + cost / F.col("steps")))
        scores = staged(sums.join(good.select("key", F.lit(True).alias("seen")).distinct(), "key", "left")
                        .select("key", "lang", "n_words", "seen", surprise.alias("perplexity")), "scores")
        limits = scores.where("seen").groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
        limits = staged(limits, "limits")
    covered = F.col("limit").isNotNull()
    verdicts = scores.join(limits, "lang", "left").select(
        "key", "n_words", F.when(covered, F.col("perplexity")).alias("perplexity"),
        ((F.col("n_words") > 0) & (~covered | (F.col("perplexity") <= F.col("limit")))).alias("kept"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key)
    return rows.join(verdicts, "key").drop("key")


def keep_good(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    return judge_quality(docs, trusted, **options).where("kept").select("row.*")
