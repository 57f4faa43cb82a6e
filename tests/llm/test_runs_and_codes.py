"""Periodic runs, vector codes and min-max hashing against brute force, on small made-up tables."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flumen.llm.minmax_dedup import group_sets, near_duplicate_classes
from flumen.llm.periodic_runs import collapse_runs, lyndon_array
from flumen.llm.vector_codes import compress_vectors, hilbert_keys
from tests.llm.test_groups_and_passages import SCHEMA, corpus, expected_groups, words_of


def runs_of(words, periods, least):
    """Every run as (start, length, period), found by trying all periods."""
    found = []
    for p in range(1, len(words) // periods + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - start
            inside = words[start:start + length]
            smallest = all(inside[q:] != inside[:-q] for q in range(1, p))
            if end > start and length >= max(least, periods * p) and smallest:
                found.append((start, length, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def loops():
    """Texts over few words, most of them with a loop, made up for the test."""
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 60))]
        start, period = rng.randrange(len(words)), rng.randint(1, 7)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + ["", None, " \n ", "one", "é " * 7, "x y " * 50_000 + "end", "y" * 200_000]


def test_lyndon_array_equals_its_definition():
    rng = random.Random(5)
    for _ in range(400):
        word = [rng.randrange(3) for _ in range(rng.randint(0, 25))]
        ranks = [sorted(set(word)).index(x) for x in word]
        longest = [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]
        assert lyndon_array(ranks) == longest


@pytest.mark.parametrize("periods,least", [(4, 6), (3, 2)])
def test_runs_equal_brute_force(spark, periods, least):
    rows = [(i, text, "x", 1) for i, text in enumerate(loops())] + [(None, "a " * 9, None, 1), (3, loops()[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int").repartition(3)
    expected = []
    for key, text, *_ in rows:
        words = words_of(text)
        runs = runs_of(words, periods, least) if len(words) < 1000 else [(0, 100_000, 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((key, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = collapse_runs(docs, periods=periods, least=least)
    assert found.columns == ["doc_id", "n_words", "runs", "text"]
    assert Counter((r[0], r[1], tuple(map(tuple, r[2])), r[3]) for r in found.collect()) == Counter(expected)
    assert collapse_runs(docs.where("false")).count() == 0


def coded(rows, parts, entries, rounds):
    """Codes by id, errors and codebooks, computed with whole distance tables."""
    kept = sorted(((key, label, [int(np.floor(1024 * np.float64(np.float32(x)))) for x in vector]) for key, label, vector in rows
                   if vector and all(x is not None and np.isfinite(x) for x in vector)), key=lambda r: r[0])
    vectors = np.array([r[2] for r in kept]).reshape(len(kept), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        at = far.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if turn < rounds else ():
            mine = vectors[at[:, part] == entry, part]
            if len(mine):
                books[part, entry] = mine.sum(axis=0) // len(mine)
    errors = far.min(axis=2).sum(axis=1).tolist()
    sums = defaultdict(int)
    for (_, label, _), error in zip(kept, errors):
        sums[label] += error
    return {(key, label, bytes(code.tolist()).hex(), error, sums[label])
            for (key, label, _), code, error in zip(kept, at, errors)}, books


@pytest.mark.parametrize("size", [0.3, 3000.0])
def test_codes_equal_brute_force(spark, size):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 8)) * size
    rows = [(i, i % 3 or None, (centres[i % 9] + rng.normal(size=8) * size / 9).tolist()) for i in range(700)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(300)]
    rows += [(-1, 1, None), (-2, 1, [None] + [0.5] * 7), (-3, 1, [float("nan")] * 8), (-4, 2, [float("inf")] * 8), (-5, 2, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, code string")
    found, books = compress_vectors(table.repartition(5), entries=20, rounds=3)
    expected, expected_books = coded(rows, 4, 20, 3)
    assert (books == expected_books).all()
    assert found.count() == 1000 and set(map(tuple, found.collect())) == expected
    assert compress_vectors(table.where("false"))[0].count() == 0


def test_curve_visits_neighbours_one_after_the_other():
    points = np.array([(x, y) for x in range(16) for y in range(16)])
    # The box of 16 by 16 places is scaled up, so that every place keeps a key of its own.
    path = points[np.argsort(hilbert_keys(points))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [2048, 3])
def test_near_duplicates_equal_brute_force(spark, block):
    rows = corpus() + [(500, "road " * 100_000), (501, "road " * 90_000)]
    found = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    expected = expected_groups(rows, 85)
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_without_ids_and_of_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (None, None, 3)], SCHEMA + ", n int")
    found = near_duplicate_classes(docs).collect()
    assert Counter(map(tuple, found)) == Counter([(None, 26, 4, False), (4, 26, 4, True), (None, 0, None, True)])
    assert near_duplicate_classes(docs.where("false")).count() == 0


def test_a_family_is_grouped_with_few_comparisons():
    """Sets that only chains connect end in one group; a far set stays alone."""
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.r_[base[i:], base[:i] + np.uint64(1000)]) for i in range(0, 60, 3)] + [base + np.uint64(5000)]
    assert group_sets(sets, 90).tolist() == [0] * 20 + [20]
