"""Line, license and fingerprint operators against their plain definitions, and all operators on very long texts."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from flumen.llm.fingerprints import compare_with_edits
from flumen.llm.license_scan import PHRASES, TEMPLATES, scan_licenses
from flumen.llm.line_dedup import drop_site_boilerplate
from flumen.llm.ngram_join import near_duplicate_groups
from flumen.llm.piece_sampling import decode_pieces, encode_texts
from flumen.llm.quality_model import judge_quality
from flumen.llm.quality_rules import judge_documents
from flumen.llm.queries import tokenizer_file
from flumen.llm.sharding import shard_documents
from flumen.llm.substring_dedup import remove_repeats

SPACES = " \t\n\x0b\x0c\r"
ALL_BITS = (1 << 64) - 1


def test_boilerplate_equals_its_definition(spark):
    rng = random.Random(2)
    lines = [f"line {i}" for i in range(60)] + ["", "  ", "É |"]
    rows = []
    for i in range(300):
        own = [rng.choice(["", " ", "\t"]) + lines[min(int(rng.expovariate(0.08)), 62)] for _ in range(rng.randint(0, 12))]
        rows.append((i, rng.choice([None, "\n".join(own)] if i % 9 == 0 else ["\n".join(own)]), rng.choice(["a", "a", "a", "b", None])))
    rows += rows[:40] + [(900, "alone", "tiny")]  # repeated rows are pages of their own
    pages, on = Counter(site for _, _, site in rows), Counter()
    for _, text, site in rows:
        on.update({(site, line.strip(SPACES)) for line in (text or "").split("\n")})
    expected = []
    for key, text, site in rows:
        if text is not None:
            text = "\n".join(x for x in text.split("\n") if not x.strip(SPACES)
                             or on[site, x.strip(SPACES)] < 5 or on[site, x.strip(SPACES)] <= 0.1 * pages[site])
        expected.append((key, text, site))
    found = drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def license_labels(text):
    """Labels of a text by trying every sentence and every run of words."""
    def words(part):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), part))

    own, found = words(text), set()
    for phrase, label in PHRASES:
        size = len(phrase.split())
        if any(own[i:i + size] == phrase.split() for i in range(len(own))):
            found.add(label)
    for label, template in TEMPLATES:
        wanted, size = set(words(template)), 2 * len(words(template))
        passages = [words(x) for x in re.split(r"\n|[.!?](?=[ \t\r\n])", text)]
        passages += [own[i:i + size] for i in range(len(own))]
        if any(len(wanted & set(x)) >= 0.9 * len(wanted) for x in passages):
            found.add(label)
    return ",".join(sorted(found))


def test_license_labels_equal_their_definition(spark):
    """Notices with words lost, added and moved over lines, made up for the test."""
    rng = random.Random(4)
    texts = []
    for i in range(400):
        words = ["start"] * rng.randint(0, 5)
        for _ in range(rng.randint(1, 3)):
            for word in rng.choice(TEMPLATES)[1].split():
                if rng.random() > i % 3 * 0.1:
                    words.append(word)
                while rng.random() < i % 4 * 0.15:
                    words.append(rng.choice(["the", "of", "license", "other.", "é", "--"]))
        texts.append("".join(word + rng.choice([" "] * 12 + ["\n", "\n# "]) for word in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()}
    assert found == {i: license_labels(text) for i, text in enumerate(texts)}
    assert 50 < sum(not labels for labels in found.values()) < 350  # both outcomes are tested


def spread(x):
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> shift) * factor & ALL_BITS
    return x ^ x >> 31


def order_fingerprint(text):
    """For each of 64 starting points: the next two character groups by hash, hashed in text order."""
    step, size = 0x9E3779B97F4A7C15, min(12, len(text))
    if not text:
        return "0000" * 64
    seen, groups = Counter(), []
    for at in range(len(text) - size + 1):
        value = sum(spread((b + 1) * step & ALL_BITS) * pow(step, j, 1 << 64) for j, b in enumerate(text[at:at + size]))
        top = spread(value & ALL_BITS) >> 24
        number = seen[top]
        seen[top] += 1
        groups.append((spread(top + number * step & ALL_BITS) >> 24 if number else top, at))
    groups.sort()
    parts = []
    for start in range(64):
        first = next((i for i, (top, _) in enumerate(groups) if top >= start << 34), 0)
        pair = sorted([groups[first], groups[(first + 1) % len(groups)]], key=lambda g: g[1])
        parts.append(spread(spread(pair[0][0]) + pair[1][0] & ALL_BITS) >> 48)
    return b"".join(x.to_bytes(2, "little") for x in parts).hex()


def test_fingerprints_equal_their_definition(spark):
    texts = ["", "a", "short", "twelve bytes", "é ü 日本語 and more text", "again and " * 30, "x" * 200,
             "A longer text, of which no group of characters comes twice: 0123456789."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["fingerprint"] for r in compare_with_edits(docs, parts=2).collect()}
    assert found == {i: order_fingerprint(text.encode()) for i, text in enumerate(texts)}


@pytest.fixture(scope="module")
def long_docs(spark):
    """A text of 300,000 words, the same with a word changed, one word of 200,000 letters, and a short text."""
    words = [f"w{i * 7919 % 300_007}" for i in range(300_000)]
    texts = [" ".join(words), " ".join(["other", *words[1:]]), "x" * 200_000, "A short text."]
    rows = [(i, text, "en", "s") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


def test_very_long_texts(spark, long_docs):
    sizes = [300_000, 300_000, 1, 3]

    def column(rows, name):
        return [r[name] for r in sorted(rows.collect(), key=lambda r: r["doc_id"])]

    groups = near_duplicate_groups(long_docs)
    assert column(groups, "component_id") == [0, 0, 2, 3]
    assert column(groups, "n_shingles") == [299_996, 299_996, 1, 1]
    repeats = remove_repeats(long_docs)
    assert column(repeats, "n_words") == sizes and column(repeats, "n_removed") == [299_999, 299_999, 0, 0]
    assert column(judge_documents(long_docs), "n_words") == sizes
    assert column(scan_licenses(long_docs), "n_words") == sizes
    near = column(compare_with_edits(long_docs), "near_next")
    assert near[0] > 0.9 > 0.1 > near[1]
    model = tokenizer_file("piece_bpe_32k.model")
    assert all(column(decode_pieces(encode_texts(long_docs, model), model), "restored"))
    assert column(shard_documents(long_docs, 2), "size")[2:] == [200_001, 14]
    assert drop_site_boilerplate(long_docs).exceptAll(long_docs).count() == 0
    judged = judge_quality(long_docs, long_docs.where("doc_id = 0")).select("row.doc_id", "n_words", "kept")
    assert column(judged, "n_words") == sizes and column(judged, "kept")[0]


def test_extra_columns_may_have_any_name(spark):
    """Names that the operators use themselves."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "en", 1, 2, "k", 3), (2, text + " more", "en", 4, 5, None, 6), (3, "one other text", "en", 7, 8, "k", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, key int, row int, root string, count int")
    judged = judge_quality(docs, docs.where("doc_id = 1"))
    assert sorted(tuple(r["row"]) for r in judged.collect()) == rows
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
