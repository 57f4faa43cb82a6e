"""Near-duplicate groups and repeated passages against brute force, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from flumen.llm.ngram_join import near_duplicate_groups
from flumen.llm.substring_dedup import drop_repeats, remove_repeats
from flumen.llm.tables import connected

SCHEMA = "doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    """Copies, near copies, shared passages and periodic texts, made up for the test."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 180))) for _ in range(60)]
    for base in texts[:25]:
        edited = base.split()
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        texts.append(" ".join(edited))
    passage = " ".join(rng.choices(vocabulary, k=50))
    texts += [f"{texts[i]}\n{passage} {texts[i + 1]}" for i in range(8)]
    texts += ["again and again " * 40, "one " * 36, "one " * 35, "A b\tC", "a B c", "é ü ß", "", "  \n\t ", None, "x" * 5000]
    return list(enumerate(texts)) + [(3, texts[3])]


def expected_groups(rows, percent=80):
    sets = {}
    for key, text in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
        sets[key] = grams
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {key: (len(sets[key]), least[key]) for key in sets}


@pytest.mark.parametrize("block", [2048, 2])
def test_groups_equal_brute_force(spark, block):
    rows = corpus()
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    expected = expected_groups(rows)
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected


def test_groups_of_rows_without_ids_and_of_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    found = near_duplicate_groups(spark.createDataFrame([(None, text), (4, text), (None, None)], SCHEMA)).collect()
    assert Counter((r["doc_id"], r["n_shingles"]) for r in found) == Counter([(None, 26), (4, 26), (None, 0)])
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("hot", [4096, 1])
def test_repeats_equal_brute_force(spark, hot):
    rows = corpus()
    windows = Counter(tuple(w[i:i + 35]) for w in (words_of(t) for _, t in rows) for i in range(len(w) - 34))
    expected = defaultdict(list)
    for key, text in rows:
        words = words_of(text)
        stay = [True] * len(words)
        for i in range(len(words) - 34):
            if windows[tuple(words[i:i + 35])] > 1:
                stay[i:i + 35] = [False] * 35
        expected[key].append((len(words), stay.count(False), " ".join(w for w, s in zip(words, stay) if s)))
    found = defaultdict(list)
    for r in remove_repeats(spark.createDataFrame(rows, SCHEMA), hot=hot, layout=False).collect():
        found[r["doc_id"]].append((r["n_words"], r["n_removed"], r["text"]))
    assert found == expected


def test_dropping_repeats_keeps_columns_and_layout(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"First  line\n{passage}\n\tlast", "a", 0), (2, f"{passage} other", None, 1), (None, "kept  as it is ", "b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n_words int")
    found = drop_repeats(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=lambda r: r[3]) == [
        (1, "First  line\nlast", "a", 0), (2, "other", None, 1), (None, "kept  as it is ", "b", 2)]


def test_connected_finds_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r["node"]: r["root"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
