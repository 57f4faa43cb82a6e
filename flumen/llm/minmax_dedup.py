"""Near-duplicate texts by min-max hashing, confirmed on full n-gram sets.

1. A scan gives each text its set of word n-grams, a digest of the set (equal
   sets are one class from then on) and a signature: under each of some
   permutations of all n-grams the least *and* the greatest member of the set.
   Either agrees between two sets as often as their Jaccard similarity says, so
   a permutation is computed half as often as with minima alone.
2. Signatures are cut into bands.  Sets that agree in a whole band meet in a
   bucket, and each joins the *family* of the least set there.  With the default
   bands, a pair at a similarity of 0.85 meets nowhere once in 10^10 times.
3. The texts of a family meet in one task, or in several of bounded size (see
   ``families``).  One set after the other is compared with all others there,
   but only as long as it stands outside the group that most belong to.  A
   family of near copies thus needs few comparisons.
4. Links are joined to connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.families import connected_members
from flumen.llm.ngram_join import shingle_sets
from flumen.llm.tables import given_id, keyed, staged
from flumen.llm.wordscan import chunks, mix, ngram_hashes


def signatures(sets: list[np.ndarray], permutations: int, band: int) -> np.ndarray:
    """Band hashes of each (non-empty) set, one row per set."""
    grams = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    least, greatest = np.empty((2, permutations, len(sets)), np.uint64)
    for i, factor in enumerate(factors):
        placed = grams * factor
        placed ^= placed >> np.uint64(32)
        least[i] = np.minimum.reduceat(placed, starts)
        greatest[i] = np.maximum.reduceat(placed, starts)
    values = np.concatenate([least, greatest])
    hashes = [ngram_hashes(values[i:i + band].T.ravel(), band)[::band] + np.uint64(i) for i in range(0, len(values), band)]
    return mix(np.stack(hashes, axis=1))


def _survey(n: int, permutations: int, band: int):
    """Size, digest and bands of every set; an empty set has no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part["text"], n)
                sizes = np.array([len(x) for x in sets], np.int64)
                digests = np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64)
                full = [x for x in sets if len(x)]
                bands = signatures(full, permutations, band).view(np.int64) if full else np.empty((0, 1), np.int64)
                ends = np.cumsum(np.r_[0, np.where(sizes > 0, bands.shape[1], 0)])
                yield pa.record_batch([part["key"], sizes, digests.view(np.int64),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel()))],
                                      names=["key", "n", "class", "bands"])

    return run


def group_sets(sets: list[np.ndarray], percent: int, apart: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first index of the group that links connect it to.

    The sets marked in ``apart`` are compared with all others.  Without it,
    those are the sets outside the largest group so far, beginning with the
    first one.  Two sets outside the group that remains are then always
    compared, and two sets inside it need not be.
    """
    count, sizes = len(sets), np.array([len(x) for x in sets])
    starts = np.cumsum(np.r_[0, sizes[:-1]])
    grams, rank = np.unique(np.concatenate(sets), return_inverse=True)
    group, compared = np.arange(count), np.zeros(count, bool)
    waiting = [] if apart is None else np.flatnonzero(apart).tolist()
    while True:
        if apart is None:
            largest = np.bincount(group).argmax()
            outside = np.flatnonzero(~compared & (group != largest)) if compared.any() else np.array([0])
            if not len(outside):
                return group
            one = int(outside[0])
        elif waiting:
            one = waiting.pop()
        else:
            return group
        compared[one] = True
        marked = np.zeros(len(grams), bool)
        marked[rank[starts[one]:starts[one] + sizes[one]]] = True
        shared = np.add.reduceat(marked[rank], starts, dtype=np.int64)
        merged = np.unique(group[100 * shared >= percent * (sizes + sizes[one] - shared)])
        if len(merged) > 1:
            group[np.isin(group, merged)] = merged[0]


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                           percent: int = 85, permutations: int = 64, band: int = 4, block: int = 2048,
                           block_words: int = 2_000_000) -> DataFrame:
    """Group documents whose word n-gram sets are alike, and mark one of each group as kept.

    Words are runs without ASCII white space, with A-Z in lower case.  Two
    documents link when ``100 * |intersection| >= percent * |union|``.  Returns
    one row per input row: ``id_col``, ``n_shingles`` (the set's size),
    ``component_id`` (the least id in the group) and ``kept`` (whether that is
    the row's own id).

    A lower ``percent`` needs shorter bands or more permutations.  A text with
    fewer than ``n`` words is one n-gram.  A null, empty or blank text has no
    n-gram and links with nothing.  Repeated rows stay repeated.  A row with a
    null id is grouped by its text and has the id null.  Other columns are not
    read.  An id must not stand for two different texts.
    """
    texts = keyed(docs, id_col, text_col)
    rows = staged(texts.mapInArrow(_survey(n, permutations, band), "key long, n long, class long, bands array<long>"), "signatures")
    classes = staged(rows.where("n > 0").groupBy("class", "n")
                     .agg(F.min(F.struct("key", "bands")).alias("least"), F.count(F.lit(1)).alias("copies"))
                     .select("class", "n", "copies", "least.*"), "classes")
    met = classes.select("key", "n", F.explode("bands").alias("bucket"))
    least = staged(met.groupBy("bucket").agg(F.min("key").alias("family"), F.count(F.lit(1)).alias("met"))
                   .where("met > 1").drop("met"), "buckets")
    members = staged(met.join(least, "bucket").select("key", "n", "family").distinct(), "families")
    groups = connected_members(texts, members, lambda column: shingle_sets(column, n),
                               lambda sets, apart: group_sets(sets, percent, apart), block, block_words)

    named = (classes.join(groups, classes["key"] == groups["node"], "left")
             .withColumn("root", F.coalesce("root", "key")).where("copies > 1 or root <> key").select("class", "n", "root"))
    found = rows.select("key", "n", "class").join(staged(named, "roots"), ["class", "n"], "left")
    return found.withColumn("root", F.coalesce("root", "key")).select(
        given_id("key").alias(id_col), F.col("n").alias("n_shingles"), given_id("root").alias("component_id"),
        (F.col("root") == F.col("key")).alias("kept"))
