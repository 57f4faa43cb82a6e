"""Fingerprints that follow the order of a text: Order MinHash over character groups.

Every group of ``GROUP`` bytes of a text gets a hash; equal groups are told
apart by their occurrence number.  For each of ``PARTS`` starting points on
the circle of hash values, the next two groups are selected, put back in text
order and hashed together.  Texts a few edits apart select mostly the same
pairs in the same order; texts that only share their vocabulary do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import given_id, keyed
from flumen.llm.wordscan import BYTE_VALUES, mix, powers

GROUP = 12
PARTS = 64
_STARTS = np.arange(PARTS, dtype=np.uint64) << np.uint64(58)


def fingerprint(text: bytes) -> np.ndarray:
    """``PARTS`` 16-bit numbers; an empty text has all zeros."""
    size = len(text)
    if not size:
        return np.zeros(PARTS, np.uint16)
    up, down = powers(size + 1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * up[:size], out=total[1:])
    group = min(GROUP, size)
    hashes = mix((total[group:] - total[:-group]) * down[:size - group + 1])
    # The place goes into the low bits, so that one sort yields order and place.
    bits = np.uint64(max(24, len(hashes).bit_length()))
    places = np.arange(len(hashes), dtype=np.uint64)
    ordered = np.sort(hashes >> bits << bits | places)
    same = np.r_[False, ordered[1:] >> bits == ordered[:-1] >> bits]
    if same.any():
        run = np.arange(len(ordered))
        number = run - np.maximum.accumulate(np.where(same, 0, run))
        again = mix((ordered >> bits) + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        mask = (np.uint64(1) << bits) - np.uint64(1)
        ordered = np.sort(np.where(same, again >> bits << bits | ordered & mask, ordered))
    first = np.searchsorted(ordered, _STARTS) % len(ordered)
    one, two = ordered[first], ordered[(first + 1) % len(ordered)]
    mask = (np.uint64(1) << bits) - np.uint64(1)
    swap = (one & mask) > (two & mask)
    one, two = np.where(swap, two, one) >> bits, np.where(swap, one, two) >> bits
    return (mix(mix(one) + two) >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """The share of equal parts, from 0 to 1."""
    return float(np.mean(one == two))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order, each text against its edited form and against the next text."""
    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None
    for batch in batches:
        rows = []
        for part, tail, key, text in zip(*(batch.column(c).to_pylist() for c in ("part", "tail", "key", "text"))):
            own = fingerprint(text.encode())
            if before and before[0] == part:
                _, last_key, last_text, last_own = before
                size = len(last_text)
                edited = (last_text[:size - size // 4] + text[:size // 4]).encode()
                other = fingerprint(edited)
                rows.append((last_key, size, sha256(edited).hexdigest(), last_own.tobytes().hex(),
                             other.tobytes().hex(), likeness(last_own, other), likeness(last_own, own)))
            before = None if tail else (part, key, text, own)
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=names)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       parts: int | None = None) -> DataFrame:
    """Fingerprint every document, an edited form of it and the next document, and compare them.

    The edited form has the last quarter of the characters replaced by the
    start of the next document, by ascending id; the first document follows
    the last.  Returns ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness from 0 to 1).

    Documents are dealt into ``parts`` ranges of ids (four per shuffle
    partition unless given), and the first document of a range is also sent
    to the range before it, so each text is shuffled once.

    A null text counts as empty.  Repeated rows follow each other.  Rows
    without an id come last and keep the null id.  Other columns are not read.
    """
    texts = keyed(docs, id_col, text_col)
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.min("key").alias("first"), F.percentile_approx(
        "key", [i / parts for i in range(1, parts)] or [0.5], 20 * parts).alias("cuts")).first()
    if cuts["first"] is None:
        starts = np.zeros(1, np.int64)
    else:
        starts = np.unique([cuts["first"], *cuts["cuts"]])

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, key.to_numpy(), side="right") - 1
        # Odd for the document that starts a range.
        return pd.Series(2 * at + (starts[at] == key.to_numpy())).astype("int32")

    part = F.floor(F.col("code") / 2).cast("int")
    here = F.struct(part.alias("part"), F.lit(False).alias("tail"))
    previous = F.struct(F.pmod(part - 1, F.lit(len(starts))).cast("int").alias("part"), F.lit(True).alias("tail"))
    seats = F.when(F.col("code") % 2 == 1, F.array(here, previous)).otherwise(F.array(here))
    rows = (texts.withColumn("code", part_of("key")).select("key", "text", F.inline(seats))
            .repartition("part").sortWithinPartitions("part", "tail", "key", "text"))
    found = rows.mapInArrow(_compare, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double")
    return found.withColumn("key", given_id("key")).withColumnRenamed("key", id_col)
