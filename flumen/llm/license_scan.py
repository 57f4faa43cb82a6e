"""License notices in documents, by an exact set-similarity join with license templates.

A passage carries a template's label when it holds at least ``contained`` of
the template's distinct words.  A passage is a sentence of any length, or a
run of up to twice the template's words, whatever line breaks, comment marks
and abbreviations stand in it; so notices wrapped over lines are found too.

Template words are put in one order, rarest in the whole corpus first.  A
passage that qualifies must hold one of the first few of them (prefix filter),
must be long enough (length filter), and is given up as soon as too many words
in that order are missing (positional filter).  So nearly all text is passed
over after one table lookup per word, and no qualifying passage is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import given_id, keyed
from flumen.llm.wordscan import ALNUM, Words, chunks

# Phrases whose consecutive words name a license by themselves.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

# Sentences of well-known license notices.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _hashes(text: str) -> list[int]:
    return Words(pa.array([text]), ALNUM, lower=True).hashes().tolist()


class _Vocabulary:
    """Quick lookup of a few words among very many: a bitmap first, then the sorted hashes."""

    def __init__(self, hashes: list[int]):
        self.hashes = np.unique(np.array(hashes, np.uint64))
        self.bitmap = np.zeros(1 << 16, bool)
        self.bitmap[self.hashes & np.uint64(0xFFFF)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known words, and which known word each is."""
        at = np.flatnonzero(self.bitmap[words & np.uint64(0xFFFF)])
        which = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        known = self.hashes[which] == words[at]
        return at[known], which[known]


def _frequencies(texts: DataFrame, vocabulary: _Vocabulary) -> dict[int, int]:
    """How often each word of the vocabulary occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.hashes), np.int64)
        for batch in batches:
            for part in chunks(batch):
                words = Words(part["text"], ALNUM, lower=True).hashes()
                total += np.bincount(vocabulary.find(words)[1], minlength=len(total))
        yield pa.record_batch([np.arange(len(total)), total], names=["word", "n"])

    rows = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(vocabulary.hashes[row["word"]]): row["n"] for row in rows.collect()}


def _sentence_breaks(words: Words) -> np.ndarray:
    """Offsets at which a sentence or line ends."""
    data = words.data
    space = np.isin(data, np.frombuffer(b" \t\r\n", np.uint8))
    stop = np.isin(data, np.frombuffer(b".!?", np.uint8))
    ends = data == 10
    ends[:-1] |= stop[:-1] & space[1:]
    return np.union1d(np.flatnonzero(ends), words.offsets)


def _held(order: list[int], needed: int, there: set[int]) -> int:
    """How many words of ``order`` are in ``there``; 0 if fewer than ``needed``."""
    missing = 0
    for word in order:
        missing += word not in there
        if missing > len(order) - needed:
            return 0
    return len(order) - missing


def _tightest(words: list[int], template: set[int], size: int, place: int) -> tuple[int, int, int]:
    """The run of at most ``size`` words around ``place`` that holds most of a template's words, the shortest of these.

    Returns how many it holds, and its first and last word.
    """
    latest: dict[int, int] = {}
    best = (0, 0, 0)
    for last, word in enumerate(words):
        if word in template:
            latest[word] = last
            near = [at for at in latest.values() if at > last - size]
            first = min(near)
            if first <= place <= last and (len(near), first - last) > (best[0], best[1] - best[2]):
                best = (len(near), first, last)
    return best


def _scan(templates: list[tuple[str, list[int], int, int]], phrases: list[tuple[str, list[int]]]):
    """``templates``: label, words with the rarest first, how many of them a passage must hold, and a run's most words."""
    kinds = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                ("score", pa.float64())]))
    schema = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64()), ("notices", kinds)])
    by_word: dict[int, list[int]] = {}
    for i, (_, order, needed, _) in enumerate(templates):
        for word in order[:len(order) - needed + 1]:
            by_word.setdefault(word, []).append(i)
    prefixes = _Vocabulary(list(by_word))

    def notices(words: Words, hashes: np.ndarray) -> dict[int, list[tuple[str, int, int, float]]]:
        found: dict[int, list[tuple[str, int, int, float]]] = {}
        at, which = prefixes.find(hashes)
        if not len(at):
            return found
        breaks = _sentence_breaks(words)
        ends = np.searchsorted(words.starts, breaks)
        sentence = np.searchsorted(ends, at, side="right")
        text = np.searchsorted(words.bounds, at, side="right") - 1
        seen = set()
        free = [0] * len(templates)  # the first word after each template's last notice
        for place, block, t, word in zip(at.tolist(), sentence.tolist(), text.tolist(), prefixes.hashes[which].tolist()):
            start, end = int(words.bounds[t]), int(words.bounds[t + 1])
            for i in by_word[word]:
                label, order, needed, size = templates[i]
                if place < free[i]:
                    continue
                best = (0, 0, 0)
                if (block, i) not in seen:
                    seen.add((block, i))
                    low = max(free[i], int(ends[block - 1]) if block else 0)
                    high = int(ends[block]) if block < len(ends) else len(words)
                    if high - low >= needed:
                        best = (_held(order, needed, set(hashes[low:high].tolist())), low, high - 1)
                low, high = max(start, free[i], place - size + 1), min(end, place + size)
                if best[0] < len(order) and high - low >= needed:
                    near = hashes[low:high].tolist()
                    if _held(order, needed, set(near)) > best[0]:
                        held, first, last = _tightest(near, set(order), size, place - low)
                        if held >= needed and held > best[0]:
                            best = (held, low + first, low + last)
                if best[0]:
                    free[i] = best[2] + 1
                    found.setdefault(t, []).append((label, best[1] - start, best[2] - start, best[0] / len(order)))
        return found

    def base(words: Words, hashes: np.ndarray) -> dict[int, list[tuple[str, int, int, float]]]:
        found: dict[int, list[tuple[str, int, int, float]]] = {}
        for label, phrase in phrases:
            at = np.flatnonzero(hashes == np.uint64(phrase[0]))
            at = at[at + len(phrase) <= len(hashes)]
            for i, word in enumerate(phrase[1:], 1):
                at = at[hashes[at + i] == np.uint64(word)]
            text = np.searchsorted(words.bounds, at, side="right") - 1
            inside = at + len(phrase) <= words.bounds[text + 1]
            for t, place in zip(text[inside].tolist(), (at - words.bounds[text])[inside].tolist()):
                found.setdefault(t, []).append((label, place, place + len(phrase) - 1, 1.0))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = Words(part["text"], ALNUM, lower=True)
                hashes = words.hashes()
                plain, similar = base(words, hashes), notices(words, hashes)
                rows = []
                for i, (key, size) in enumerate(zip(part["key"].to_pylist(), words.counts().tolist())):
                    own, more = plain.get(i, []), similar.get(i, [])
                    places, both = [x[1] for x in own], own + more
                    rows.append((key, size, len(own), min(places, default=None), max(places, default=None),
                                 ",".join(sorted({x[0] for x in own})), ",".join(sorted({x[0] for x in both})),
                                 max((x[3] for x in both), default=0.0),
                                 [dict(zip(("label", "first_word", "last_word", "score"), x)) for x in both]))
                yield pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*rows), schema)], schema=schema)

    return run


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[tuple[str, str]] = TEMPLATES, phrases: list[tuple[str, str]] = PHRASES,
                  contained: float = 0.9) -> DataFrame:
    """Find license phrases and notices in every document.

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    in lower case.  Returns ``id_col``; ``n_words``; ``n_base`` (places where a
    phrase's words follow each other) with the ``first_word`` and
    ``last_word`` at which one starts; ``base_labels`` of these; ``labels``
    (also those of template notices), both sorted and joined by commas;
    ``score`` (the greatest contained share of any label's words, 0 without
    labels); and ``notices`` (label, word span and share of each find).

    A null or empty text has no words and no labels.  Repeated rows are
    scanned alike.  A null id stays null.  Other columns are not read.
    """
    texts = keyed(docs, id_col, text_col)
    words = [(label, list(dict.fromkeys(_hashes(text)))) for label, text in templates]
    often = _frequencies(texts, _Vocabulary([w for _, own in words for w in own]))
    ordered = [(label, sorted(own, key=lambda w: (often.get(w, 0), w)), -int(-contained * len(own) // 1),
                2 * len(_hashes(text))) for (label, own), (_, text) in zip(words, templates)]
    found = texts.mapInArrow(
        _scan(ordered, [(label, _hashes(phrase)) for phrase, label in phrases]),
        "key long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notices array<struct<label: string, first_word: long, last_word: long, score: double>>")
    return found.withColumn("key", given_id("key")).withColumnRenamed("key", id_col)
