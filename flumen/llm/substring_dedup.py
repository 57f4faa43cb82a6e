"""Removal of passages that occur more than once, counted exactly over all documents.

A passage is ``window`` consecutive words.  Comparing every window with all
others would ship each word ``window`` times, so windows travel in packed
runs:

1. The *minimiser* of a window is the least hash among its short word groups.
   Equal windows have equal minimisers, and consecutive windows mostly share
   theirs.  A scan lists the runs of windows with one minimiser, without text.
2. A run whose minimiser occurs nowhere else holds no repeated window.  Only
   the other runs are cut from their texts, each as one packed string.
3. All runs of a minimiser meet in one bucket, where sorting their windows
   shows which occur more than once.  A minimiser with more than ``hot`` runs
   would overload its bucket; the windows of these runs are counted one by one
   with a partial aggregation instead.
4. Words under a repeated window are removed from the texts.

Copies of a whole document are found by a digest of their words, and only one
of those in a batch takes part in the steps above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from flumen.llm.tables import key_of, keyed, staged, text_of
from flumen.llm.wordscan import Words, chunks, mix, ngram_hashes, powers

GROUP_WORDS = 8
_PLACE = np.uint64((1 << 28) - 1)
_RUNS = pa.schema([("gram", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                   ("check", pa.int64())])
_PACKED = pa.schema([("gram", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("packed", pa.large_binary())])
_SPANS = pa.schema([("key", pa.int64()), ("first", pa.int32()), ("past", pa.int32())])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """A hash of the ``window`` words from each position on."""
    if len(words) < window:
        return words[:0]
    up, down = powers(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[window:] - total[:-window]) * down[:len(total) - window])


def _digests(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of the word sequence of each text."""
    up, down = powers(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:len(words)], out=total[1:])
    return mix((total[bounds[1:]] - total[bounds[:-1]]) * down[bounds[:-1]])


def _runs(window: int):
    """Runs of windows with one minimiser, and (with ``windows`` 0) length and digests of each text."""
    group = min(GROUP_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for part in chunks(batch):
                words = Words(part["text"])
                hashes, bounds, keys = words.hashes(), words.bounds, part["key"].to_numpy()
                sizes = np.diff(bounds)
                one, two = _digests(hashes, bounds), _digests(mix(hashes), bounds)
                long = sizes >= window
                yield pa.record_batch([one[long].view(np.int64), keys[long], sizes[long].astype(np.int32),
                                       np.zeros(long.sum(), np.int32), two[long].view(np.int64)], schema=_RUNS)
                fresh = long.copy()
                for i in np.flatnonzero(long).tolist():
                    mark = (one[i], two[i])
                    fresh[i] = mark not in seen
                    seen.add(mark)
                if not fresh.any():
                    continue
                # The low bits hold the place, so that the leftmost of equal groups counts
                # and a run ends where another occurrence takes over.
                groups = ngram_hashes(hashes, group)
                least = _least(groups & ~_PLACE | np.arange(len(groups), dtype=np.uint64), window - group + 1)
                least = (least & _PLACE).astype(np.int64)
                text = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
                place = np.arange(len(least)) - bounds[text]
                valid = np.flatnonzero(fresh[text] & (place + window <= sizes[text]))
                least, text, place = least[valid], text[valid], place[valid]
                first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])])
                yield pa.record_batch([groups[least[first]].view(np.int64), keys[text[first]], place[first].astype(np.int32),
                                       np.diff(np.r_[first, len(least)]).astype(np.int32),
                                       pa.nulls(len(first), pa.int64())], schema=_RUNS)

    return run


def _pack(window: int, hot: int):
    """Cut the runs out of their texts; the windows of a hot run become rows of their own, named by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                grams, keys, starts, packed = [], [], [], []
                for key, text, runs in zip(part["key"].to_pylist(), part["text"].to_pylist(),
                                           part["runs"].to_pylist()):
                    words = text.encode().split()
                    hashes = None
                    for row in runs:
                        start, windows = row["start"], row["windows"]
                        if row["count"] <= hot:
                            grams.append(row["gram"])
                            keys.append(key)
                            starts.append(start)
                            packed.append(b" ".join(words[start:start + windows + window - 1]))
                            continue
                        if hashes is None:
                            hashes = _window_hashes(Words(pa.array([text])).hashes(), window).view(np.int64)
                        grams += hashes[start:start + windows].tolist()
                        keys += [key] * windows
                        starts += range(start, start + windows)
                        packed += [None] * windows
                yield pa.record_batch([pa.array(grams, pa.int64()), pa.array(keys, pa.int64()),
                                       pa.array(starts, pa.int32()), pa.array(packed, pa.large_binary())],
                                      schema=_PACKED)

    return run


def _repeated(table: pa.Table, window: int) -> pa.RecordBatch:
    """The word spans under windows that occur more than once among complete buckets."""
    words = Words(table["packed"].combine_chunks().cast(pa.large_string()))
    bounds, sizes = words.bounds, np.diff(words.bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    windows = _window_hashes(words.hashes(), window)
    row = row[:len(windows)]
    place = np.arange(len(windows)) - bounds[row]
    valid = place + window <= sizes[row]
    row, place = row[valid], place[valid]
    marks = mix(table["gram"].to_numpy().view(np.uint64))[row] ^ windows[valid]
    order = np.argsort(marks, kind="stable")
    same = marks[order][1:] == marks[order][:-1]
    again = np.zeros(len(marks), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    found = np.flatnonzero(again)
    row, place = row[found], place[found]
    first = np.flatnonzero(np.r_[True, (np.diff(found) > 1) | (np.diff(row) > 0)]) if len(found) else found
    last = np.r_[first[1:], len(found)] - 1 if len(found) else found
    start = table["start"].to_numpy()[row]
    return pa.record_batch([table["key"].to_numpy()[row[first]], (start + place)[first].astype(np.int32),
                            ((start + place)[last] + window).astype(np.int32)], schema=_SPANS)


def _count(window: int, flush: int = 3_000_000):
    """Repeated windows per bucket, from rows sorted by bucket.  Buckets are taken together up to some megabytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < flush:
                continue
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))  # the last bucket may go on
            if whole:
                yield _repeated(table.slice(0, whole), window)
                table = table.slice(whole)
            held, size = table.to_batches(), table.nbytes
        if held:
            yield _repeated(pa.Table.from_batches(held), window)

    return run


def _keep(layout: bool):
    """Texts without the words of their spans; the column ``row`` goes along unchanged."""

    def kept(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
        words = text.split()
        if not spans:
            return (text if layout else b" ".join(words)), len(words), 0
        stay = np.ones(len(words) + 1, bool)
        for span in spans:
            stay[span["first"]:min(span["past"], len(words))] = False
        removed = len(words) - int(stay[:-1].sum())
        edges = np.flatnonzero(np.diff(np.r_[False, stay[:-1], False].astype(np.int8))).tolist()
        if not layout:
            return b" ".join(b" ".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2])), len(words), removed
        starts = np.r_[Words(pa.array([text.decode()])).starts, len(text)].tolist()
        return b"".join(text[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2])), len(words), removed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = [kept(text.encode(), spans) for text, spans
                        in zip(part["text"].to_pylist(), part["spans"].to_pylist())]
                yield pa.record_batch([part["row"], pa.array([x[0] for x in rows], pa.binary()).cast(pa.string()),
                                       pa.array([x[1] for x in rows], pa.int64()),
                                       pa.array([x[2] for x in rows], pa.int64())],
                                      names=["row", "text", "n_words", "n_removed"])

    return run


def repeated_spans(texts: DataFrame, window: int = 35, hot: int = 4096) -> DataFrame:
    """``(key, first, past)``: word spans of ``texts`` (key, text) whose windows all occur more than once.

    Words are runs without ASCII white space; ``first`` counts from 0 and
    ``past`` is the word after the span.  Spans may overlap.
    """
    runs = staged(texts.mapInArrow(_runs(window), "gram long, key long, start int, windows int, check long"), "runs")
    whole = runs.where("windows = 0").select("key", "gram", "check", F.col("start").alias("past"))
    copies = whole.groupBy("gram", "check", "past").agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    copies = whole.join(copies, ["gram", "check", "past"]).select("key", F.lit(0).alias("first"), "past")

    parts = runs.where("windows > 0").drop("check")
    # Staged, so that adaptive execution can split a minimiser that very many runs share.
    shared = staged(parts.groupBy("gram").agg(F.count(F.lit(1)).alias("count")).where("count > 1"), "shared")
    suspects = (parts.join(shared, "gram").groupBy("key")
                .agg(F.collect_list(F.struct("gram", "start", "windows", "count")).alias("runs")))
    packed = staged(texts.join(suspects, "key")
                    .mapInArrow(_pack(window, hot), "gram long, key long, start int, packed binary"), "packed")
    met = (packed.where("packed is not null").repartition("gram").sortWithinPartitions("gram")
           .mapInArrow(_count(window), "key long, first int, past int"))
    single = packed.where("packed is null").drop("packed")
    often = staged(single.groupBy("gram").agg(F.count(F.lit(1)).alias("count")).where("count > 1"), "often")
    single = single.join(often, "gram").select("key", F.col("start").alias("first"),
                                               (F.col("start") + window).alias("past"))
    return copies.unionByName(met).unionByName(single)


def _without_repeats(docs: DataFrame, carried: list[str], id_col: str, text_col: str, window: int, hot: int,
                     layout: bool) -> DataFrame:
    """``row`` (the carried columns), ``text``, ``n_words`` and ``n_removed`` of every row."""
    spans = (repeated_spans(keyed(docs, id_col, text_col), window, hot).groupBy("key")
             .agg(F.collect_set(F.struct("first", "past")).alias("spans")))
    row = F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row")
    rows = docs.select(key_of(id_col, text_col).alias("key"), text_of(text_col).alias("text"), row)
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return rows.join(spans, "key", "left").mapInArrow(_keep(layout), schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                   hot: int = 4096, layout: bool = True) -> DataFrame:
    """Remove every word under a ``window`` of words that also starts anywhere else, in any document.

    All occurrences go, the first included, and windows are judged on the
    input, not on what is left.  Returns one row per input row: ``id_col``,
    ``text`` (what is left), ``n_words`` (before) and ``n_removed``.  With
    ``layout`` the kept words keep the white space after them; without it,
    they are joined by single spaces.

    A null text counts as empty; texts shorter than the window stay whole.
    Repeated rows are repeats of each other.  A row with a null id is treated
    by its text and keeps the null id.  Other columns are not read.  An id
    must not stand for two different texts.
    """
    kept = _without_repeats(docs, [id_col], id_col, text_col, window, hot, layout)
    return kept.select(f"row.{id_col}", "text", "n_words", "n_removed")


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                 hot: int = 4096) -> DataFrame:
    """The rows and columns of ``docs``, with ``text_col`` as ``remove_repeats`` leaves it."""
    others = [c for c in docs.columns if c != text_col]
    kept = _without_repeats(docs, others, id_col, text_col, window, hot, True)
    return kept.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c)
                         for c in docs.columns])
