"""Detection of passages that repeat themselves at once, such as loops of generated text.

A *run* is a stretch of words with a smallest period ``p`` (words ``p`` apart
are identical) that no neighbouring word extends.  Every run that holds its
period at least three times contains a *Lyndon root* twice in a row: a block of
``p`` words that is the longest Lyndon word at its place, under the order of
words or under the reverse order.  So all these runs follow from two Lyndon
arrays:

1. In a run of several periods, every short group of words comes again.  Groups
   that occur once in their text thus cut it into stretches, and no run is lost.
2. The first phase of a suffix sorter groups the positions of a stretch by the
   longest Lyndon word that starts there (``lyndon_array``), once for each
   order.
3. Roots whose block comes twice in a row are extended to both sides by longest
   common extensions, found from prefix hashes by bisection.

Texts are handled one by one inside a scan; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import text_of
from flumen.llm.wordscan import Words, chunks, mix, ngram_hashes, powers


def lyndon_array(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position of ``ranks``.

    Positions start in one group per rank (0, 1, ...).  Groups are taken from
    the greatest to the least.  The words at the positions of a taken group are
    complete; each is appended to the word at the nearest position before it
    that was not taken yet.  Positions of one group that got equally many words
    appended form a new group right above their old one, the more words the
    higher.
    """
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = list(ranks)
    free = list(range(len(ranks) + 1))  # leads from each place (from 1 on) to the nearest untaken one; 0 is none
    current = len(members) - 1
    while current >= 0:
        taken = [i for i in members[current] if group[i] == current]
        for i in taken:
            free[i + 1] = i
        appended: dict[int, int] = {}
        for i in taken:
            while free[i] != i:
                free[i] = i = free[free[i]]
            if i:
                appended[i - 1] = appended.get(i - 1, 0) + 1
        moves = list(appended.items())
        if len(taken) > len(moves):
            moves.sort(key=lambda move: -move[1])
        made: dict[tuple[int, int], int] = {}
        for i, times in moves:
            old = group[i]
            new = made.get((old, times))
            if new is None:
                new = made[old, times] = len(length)
                members.append([])
                length.append(length[old] + times * length[current])
                upper = above[old]
                below.append(old)
                above.append(upper)
                above[old] = below[upper] = new
            members[new].append(i)
            group[i] = new
        current = below[current]
    return [length[g] for g in group]


class _Blocks:
    """Hashes of any blocks of words, from sums over all words before."""

    def __init__(self, hashes: np.ndarray):
        self.up, self.down = powers(len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.up[:len(hashes)], out=self.sums[1:])

    def hash(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.down[start]

    def extension(self, one: np.ndarray, two: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from places ``one`` and ``two`` on (or before them) agree, up to ``most``."""
        low, high = np.zeros(len(one), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            same = self.hash(one - shift, middle) == self.hash(two - shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _stretches(hashes: np.ndarray, text: np.ndarray, group: int) -> list[tuple[int, int]]:
    """Where all groups of ``group`` words occur more than once in their text."""
    grams = ngram_hashes(hashes, group)
    if not len(grams):
        return []
    text, last = text[:len(grams)], text[len(text) - len(grams):]
    marks = mix(grams + mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(marks)
    same = marks[order][1:] == marks[order][:-1]
    again = np.zeros(len(marks), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= text == last
    joined = again[1:] & again[:-1] & (text[1:] == text[:-1])
    first, final = np.flatnonzero(again & ~np.r_[False, joined]), np.flatnonzero(again & ~np.r_[joined, False])
    return list(zip(first.tolist(), (final + group).tolist()))


def find_runs(hashes: np.ndarray, text: np.ndarray, periods: int, least: int) -> np.ndarray:
    """Runs of at least ``periods`` periods and ``least`` words among the words of some texts.

    ``text`` numbers the text of each word.  Returns rows of first word,
    length and period, sorted by first word and period.
    """
    # Each group of so many words has two places at least in every run, whatever its period.
    group = max(1, min(max(least, periods * p) - 2 * p + 1 for p in range(1, least + 1)))
    places, roots, lows, highs = [], [], [], []
    for start, past in _stretches(hashes, text, group):
        if past - start < max(least, periods):
            continue
        ranks = np.unique(hashes[start:past], return_inverse=True)[1]
        for order in (ranks, ranks.max() - ranks):
            root = np.array(lyndon_array(order.tolist()))
            place = np.flatnonzero(np.arange(len(root)) + 2 * root <= len(root))
            places.append(place + start)
            roots.append(root[place])
            lows.append(np.full(len(place), start))
            highs.append(np.full(len(place), past))
    if not places:
        return np.empty((0, 3), np.int64)
    place, root, low, high = (np.concatenate(x) for x in (places, roots, lows, highs))
    blocks = _Blocks(hashes)
    twice = blocks.hash(place, root) == blocks.hash(place + root, root)
    place, root, low, high = place[twice], root[twice], low[twice], high[twice]
    left = blocks.extension(place, place + root, place - low, back=True)
    right = blocks.extension(place, place + root, high - place - root)
    length = left + root + right
    long = length >= np.maximum(least, periods * root)
    found = np.stack([place - left, root, length], axis=1)[long]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def _runs_of_texts(periods: int, least: int):
    """The runs of each text, and its words without the repetitions."""
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = Words(part["text"])
                counts = words.counts()
                text = np.repeat(np.arange(len(counts)), counts)
                found = find_runs(words.hashes(), text, periods, least)
                owner = text[found[:, 0]]
                bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
                found[:, 0] -= words.bounds[owner]
                kept = []
                for i, body in enumerate(part["text"].to_pylist()):
                    left = body.encode().split()
                    if bounds[i] < bounds[i + 1]:
                        stay = np.ones(len(left), bool)
                        for start, length, period in found[bounds[i]:bounds[i + 1]].tolist():
                            stay[start + period:start + length] = False
                        left = [left[j] for j in np.flatnonzero(stay).tolist()]
                    kept.append(b" ".join(left))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in found.T.copy()], fields=list(run_type))
                yield pa.record_batch([part["id"], counts, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["id", "n_words", "runs", "text"])

    return run


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", periods: int = 4,
                  least: int = 6) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Words are stretches without ASCII white space.  Runs count from
    ``periods`` periods and ``least`` words on.  Returns one row per document:
    ``id_col``, ``n_words``, ``runs`` (array of ``start`` (word number from 0),
    ``length`` and ``period``, sorted by start and period) and ``text`` (the
    words left, joined by one space).  A word goes if any run holds it after
    that run's first period.

    A null, empty or blank text has no runs and an empty ``text``.  Repeated
    rows stay repeated; ids may be null.  Other columns are not read.
    """
    if periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    key = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
            .mapInArrow(_runs_of_texts(periods, least),
                        f"id {key}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
            .withColumnRenamed("id", id_col))
