"""Near-duplicate texts by an exact n-gram Jaccard join over prefix trees.

Two documents link when their sets of word n-grams have a Jaccard similarity
of at least ``threshold``.  The join finds every such pair without comparing
all pairs:

1. One scan gives each text its set size and a digest of the set (equal sets
   are one class from then on), and the n-grams that are frequent anywhere.
2. All sets follow one global order: rare n-grams first, then by hash.  Two
   linked sets must share several n-grams among the first fifth or so of each
   (``_lead``).  Only those leading n-grams are shuffled.
3. Documents that meet at an n-gram join the *family* of the least document
   there.  A document stays in a family only where it shares enough leading
   n-grams to have a linked partner in it, which almost no unrelated document
   does.
4. The texts of a family meet in one task.  Their ordered sets form a trie; a
   walk over it counts the overlap with all other members once per shared
   branch, and leaves a branch as soon as no member can still reach the
   threshold.
5. Links between families are joined to connected groups.

A family larger than ``block`` members or ``block_words`` words is compared in
several tasks, so that memory stays bounded and no link is lost (``families``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from flumen.llm.families import connected_members
from flumen.llm.tables import given_id, keyed, staged
from flumen.llm.wordscan import Words, chunks, mix, ngram_hashes

# An n-gram is frequent from this share of all documents on; frequent n-grams
# come last in the global order.  At most 2 / FREQUENT times the mean set size
# of them exist, whatever the number of documents.
FREQUENT = 0.001
_FLUSH = 4_000_000


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted, distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    words = Words(column, lower=True)
    hashes, bounds = words.hashes(), words.bounds
    grams = ngram_hashes(hashes, n)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= n:
            sets.append(np.unique(grams[start:end - n + 1]))
        elif end > start:
            sets.append(ngram_hashes(hashes[start:end], end - start) ^ np.uint64(end - start))
        else:
            sets.append(hashes[:0])
    return sets


def _digest(grams: np.ndarray) -> int:
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) ^ np.uint64(len(grams))])).view(np.int64)[0])


def _needed(size, percent: int):
    """The least size of a set that can link with one of ``size`` n-grams."""
    return -(-percent * size // 100)


def _lead(size, percent: int):
    """How many leading n-grams a set of ``size`` shares with any linked set that is no smaller."""
    return 1 + size // 20


def _survey(n: int):
    """Size and digest of every set, and n-grams frequent within some million words."""
    schema = pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64()), ("class", pa.int64())])

    def frequent(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > max(4, FREQUENT * len(held))
        count = int(often.sum())
        return pa.record_batch([np.full(count, 1, np.int32), grams[often].view(np.int64),
                                counts[often].astype(np.int64), np.zeros(count, np.int64)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part["text"], n)
                yield pa.record_batch([np.zeros(len(sets), np.int32), part["key"],
                                       np.array([len(x) for x in sets], np.int64),
                                       np.array([_digest(x) for x in sets], np.int64)], schema=schema)
                held += sets
                size += sum(map(len, sets))
                if size > _FLUSH:
                    yield frequent(held)
                    held, size = [], 0
        if held:
            yield frequent(held)

    return run


def _leading(n: int, percent: int, frequent):
    """The leading n-grams of every distinct set of a batch, as (gram, key)."""
    schema = pa.schema([("gram", pa.int64()), ("key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams_often, counts_often = frequent.value
        for batch in batches:
            seen = set()
            for part in chunks(batch):
                grams, keys = [], []
                for key, grams_of in zip(part["key"].to_pylist(), shingle_sets(part["text"], n)):
                    size = len(grams_of)
                    mark = grams_of.tobytes() if size < 8 else (_digest(grams_of), size)
                    if not size or mark in seen:
                        continue
                    seen.add(mark)
                    first = min(size, size - _needed(size, percent) + _lead(size, percent))
                    if len(grams_often):
                        at = np.minimum(np.searchsorted(grams_often, grams_of), len(grams_often) - 1)
                        rank = np.where(grams_often[at] == grams_of, counts_often[at], 0)
                        if rank.any():
                            grams_of = grams_of[np.argsort(rank, kind="stable")]
                    grams.append(grams_of[:first])
                    keys.append(np.full(first, key, np.int64))
                if grams:
                    yield pa.record_batch([np.concatenate(grams).view(np.int64), np.concatenate(keys)], schema=schema)

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (gram, key): each document that meets another at an n-gram, with the least one there."""
    schema = pa.schema([("key", pa.int64()), ("anchor", pa.int64())])
    last_gram = last_anchor = None
    alone = False  # the last n-gram so far has one document, which is not yet passed on
    for batch in batches:
        grams, keys = batch["gram"].to_numpy(), batch["key"].to_numpy()
        if not len(grams):
            continue
        goes_on = last_gram is not None and grams[0] == last_gram
        first = np.r_[not goes_on, grams[1:] != grams[:-1]]
        starts = np.flatnonzero(first)
        group = np.cumsum(first) - 1
        anchors = np.where(group >= 0, keys[starts[np.maximum(group, 0)]] if len(starts) else 0,
                           last_anchor if goes_on else 0)
        sizes = np.diff(np.r_[starts, len(grams)])
        out = ~first
        out[starts[sizes > 1]] = True
        found_keys, found_anchors = keys[out], anchors[out]
        if goes_on and alone:
            found_keys, found_anchors = np.r_[last_anchor, found_keys], np.r_[last_anchor, found_anchors]
        if len(starts):
            alone, last_gram, last_anchor = bool(sizes[-1] == 1), grams[-1], keys[starts[-1]]
        else:
            alone = False
        yield pa.record_batch([found_keys.astype(np.int64), found_anchors.astype(np.int64)], schema=schema)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every range, one after the other."""
    shift = np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
    return shift + np.arange(len(shift))


def linked_groups(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first index of the group that links connect it to.

    With ``side``, only pairs on different sides are compared.
    """
    count = len(sets)
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(count), sizes)
    grams, rank, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Frequent n-grams first: near copies then share long branches near the root.
    order = np.empty(len(grams), np.int64)
    order[np.argsort(-often, kind="stable")] = np.arange(len(grams))
    rank = order[rank]
    by_gram = np.argsort(rank, kind="stable")
    members, begin = owner[by_gram], np.searchsorted(rank[by_gram], np.arange(len(grams) + 1))
    by_set = np.lexsort((rank, owner))
    paths = np.split(rank[by_set], np.cumsum(sizes)[:-1])
    turn = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    place = np.empty(count, np.int64)
    place[turn] = np.arange(count)
    shared = np.zeros(count, np.int64)  # length of the common start with the member before
    for i in range(1, count):
        a, b = paths[turn[i - 1]], paths[turn[i]]
        least = min(len(a), len(b))
        differ = np.flatnonzero(a[:least] != b[:least])
        shared[i] = differ[0] if len(differ) else least
    sizes_by_turn = sizes[turn]
    group = np.arange(count)

    branches = [(0, count, 0, np.zeros(count, np.int64), np.ones(count, bool))]
    while branches:
        low, high, depth, overlap, alive = branches.pop()
        path = paths[turn[low]]
        end = int(shared[low + 1:high].min()) if high - low > 1 else len(path)
        if end > depth:
            step = path[depth:end]
            found = members[_ranges(begin[step], begin[step + 1] - begin[step])]
            overlap = overlap + np.bincount(found, minlength=count)
        below = sizes_by_turn[low:high]
        # What is left of the longest path below, or of the other set, limits the overlap.
        most = overlap + np.minimum(int(below.max()) - end, sizes - overlap)
        least = int(below.min())
        alive = alive & ((100 + percent) * most >= percent * (least + sizes)) & (place >= low)
        if not alive.any():
            continue
        ended = low
        while ended < high and sizes_by_turn[ended] == end:
            one = turn[ended]
            linked = alive & ((100 + percent) * overlap >= percent * (end + sizes))
            if side is not None:
                linked &= side != side[one]
            linked[one] = True
            merged = np.unique(group[linked])
            if len(merged) > 1:
                group[np.isin(group, merged)] = merged[0]
            ended += 1
        if ended < high:
            cuts = [ended, *(np.flatnonzero(shared[ended + 1:high] == end) + ended + 1).tolist(), high]
            branches += [(a, b, end, overlap, alive) for a, b in zip(cuts, cuts[1:])]
    return group


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                          percent: int = 80, block: int = 2048, block_words: int = 2_000_000) -> DataFrame:
    """Group documents whose word n-gram sets are linked, directly or through others.

    Words are runs without ASCII white space, with A-Z in lower case.  Two
    documents link when ``100 * |intersection| >= percent * |union|``.  Returns
    one row per input row: ``id_col``, ``n_shingles`` (the set's size) and
    ``component_id`` (the least id in the group).

    A text with fewer than ``n`` words is one n-gram.  A null, empty or blank
    text has no n-gram and links with nothing.  Repeated rows stay repeated.  A
    row with a null id is grouped by its text and has the id null.  Other
    columns are not read.  An id must not stand for two different texts.
    """
    return linked_keys(docs, id_col, text_col, n, percent, block, block_words).select(
        given_id("key").alias(id_col), F.col("n").alias("n_shingles"), given_id("root").alias("component_id"))


def linked_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                percent: int = 80, block: int = 2048, block_words: int = 2_000_000) -> DataFrame:
    """The groups of ``near_duplicate_groups`` by row keys (``tables.key_of``), which are never null.

    Returns ``key``, ``n`` (n-grams) and ``root`` (the least key in the group) of every row.
    """
    spark = docs.sparkSession
    texts = keyed(docs, id_col, text_col)
    survey = staged(texts.mapInArrow(_survey(n), "kind int, key long, n long, class long"), "sets")
    sizes = survey.where("kind = 0").select("key", "n", "class")
    often = (survey.where("kind = 1").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") > F.lit(FREQUENT / 2 * sizes.count())).toArrow())
    grams = often["key"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    frequent = spark.sparkContext.broadcast((grams[order], often["n"].to_numpy()[order]))

    classes = sizes.where("n > 0").groupBy("class", "n").agg(F.min("key").alias("first"))
    meetings = (texts.mapInArrow(_leading(n, percent, frequent), "gram long, key long")
                .repartition("gram").sortWithinPartitions("gram", "key")
                .mapInArrow(_meet, "key long, anchor long")
                .groupBy("key", "anchor").agg(F.count(F.lit(1)).alias("met")))
    of_key = Window.partitionBy("key")
    # A linked pair shares at least ``least`` leading n-grams, spread over at
    # most ``families`` common families; one of these holds its part of them.
    least = F.lit(1) + F.floor(F.ceil(F.col("n") * percent / 100) / 20)
    first_of = sizes.join(classes, ["class", "n"]).select("key", "first", "n").distinct()
    attend = (meetings.withColumn("families", F.count(F.lit(1)).over(of_key))
              .join(first_of, "key").where(F.col("met") * F.col("families") >= least)
              .select(F.col("first").alias("key"), "n", "anchor")
              .join(first_of.select(F.col("key").alias("anchor"), F.col("first").alias("family")), "anchor")
              .select("key", "n", "family").distinct())
    groups = connected_members(texts, staged(attend, "families"), lambda column: shingle_sets(column, n),
                               lambda sets, apart: linked_groups(sets, percent, apart), block, block_words)
    groups = groups.withColumnRenamed("node", "first")

    return (sizes.join(classes, ["class", "n"], "left").join(groups, "first", "left")
            .withColumn("root", F.coalesce("root", "first", "key")).select("key", "n", "root"))
