"""Packing, scans, rules, fingerprints, scores and shards of documents, on small made-up tables."""

import os
import re
import textwrap
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flumen.llm import quality_model
from flumen.llm.bin_completion import complete_bins, least_bins
from flumen.llm.fingerprints import compare_with_edits
from flumen.llm.license_scan import TEMPLATES, scan_licenses
from flumen.llm.line_dedup import drop_site_boilerplate
from flumen.llm.packing import pack_documents
from flumen.llm.piece_sampling import decode_pieces, encode_texts, load_pieces, sample_pieces
from flumen.llm.quality_model import judge_quality, keep_good
from flumen.llm.quality_rules import judge_documents
from flumen.llm.queries import tokenizer_file
from flumen.llm.sharding import shard_documents

TEXTS = ["The cat sat on the mat. " * 300, "a", "", None, "  \n ", "Ünï cödé ▁ 日本語 <|endoftext|> text.", "x" * 4000,
         "one two three one two three", "same line\nsame line\n\nother", "The cat sat on the mat. " * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, "s") for i, text in enumerate(TEXTS)] + [(None, "no id", "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_packing_holds_every_token_once(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, capacity=100, with_ids=True).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == crc32(np.array(r["ids"], "<u4").tobytes()) and len(r["ids"]) == r["length"]
    for key, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted(pieces[key], key=lambda r: r["piece"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for r in own for i in r["ids"]] == ids
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert all(r["length"] == 100 for r in own[1:]) and len(own) == -(-len(ids) // 100)
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 100
    assert pack_documents(empty, path).count() == 0


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000, "x" * 1_000_000])
def test_packing_takes_very_long_texts(spark, text):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    pieces = pack_documents(docs, path, with_ids=True).where("doc_id = 1").orderBy("piece").collect()
    assert [i for r in pieces for i in r["ids"]] == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("items,bins", [([6, 5, 5, 4, 4, 3, 3], 3), ([10] * 4, 4), ([7, 7, 3, 3, 2, 8], 3), ([], 0)])
def test_bin_completion_finds_the_fewest_bins(items, bins):
    counts = np.bincount(items, minlength=11) if items else np.zeros(11, int)
    plan = complete_bins(counts, 10)
    assert sum(times for _, times in plan) == bins >= least_bins(counts, 10)
    assert Counter(x for filling, times in plan for x in filling * times) == Counter(items)
    assert all(sum(filling) <= 10 for filling, _ in plan)


def test_bin_completion_fills_bins_with_many_short_items():
    few = np.bincount([11, 11, 11, 13, 13, 14, 14, 15, 17, 17, 17, 23, 23], minlength=101)
    many = np.bincount(np.random.default_rng(1).integers(100, 201, 3000), minlength=1025)
    for counts, capacity in ((few, 100), (many, 1024)):
        plan = complete_bins(counts, capacity)
        assert sum(times for _, times in plan) == least_bins(counts, capacity)
        held = Counter()
        for filling, times in plan:
            assert sum(filling) <= capacity
            held.update({x: n * times for x, n in Counter(filling).items()})
        assert held == {x: n for x, n in enumerate(counts.tolist()) if n}


def test_boilerplate_lines_go_per_site(spark):
    rows = [(i, f"Menu \nstory {i}\n\nshared", "a", i) for i in range(20)]
    rows += [(100 + i, f"story\nMenu {'' if i else 'x'}", "b" if i else None, i) for i in range(3)] + [(200, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines int")
    found = {r["doc_id"]: r["text"] for r in drop_site_boilerplate(docs).collect()}
    assert drop_site_boilerplate(docs).columns == docs.columns
    assert found == {i: f"story {i}\n" for i in range(20)} | {r[0]: r[1] for r in rows[20:]}
    assert drop_site_boilerplate(docs.where("false")).count() == 0


def test_license_phrases_and_notices(spark, docs, empty):
    texts = ["All rights\nRESERVED. all rights reserved", "Licensed under CC BY-NC 4.0.", "licensed under the MIT sun",
             "Text before. Licensed under the Apache License, Version 2.0. After.", "general public", None]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in rows}
    assert found == {0: (2, 0, 3, "reserved", "reserved"), 1: (1, 2, 2, "cc-by", "cc-by,cc-by-nc"),
                     2: (0, None, None, "", ""), 3: (0, None, None, "", "apache"), 4: (0, None, None, "", ""),
                     5: (0, None, None, "", "")}
    assert scan_licenses(docs).count() == len(TEXTS) + 1 and scan_licenses(empty).count() == 0


def test_every_license_template_is_found_plain_and_wrapped(spark):
    rows = []
    for label, text in TEMPLATES:
        wrapped = textwrap.wrap(text, 30)
        for form in (text, "\n".join(wrapped), "/*\n * " + "\n * ".join(wrapped) + "\n */\nint main() {}"):
            rows.append((len(rows), f"Some text before.\n\n{form}\n\nSome text after.", label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    for r in scan_licenses(docs).join(docs, "doc_id").collect():
        own = [n for n in r["notices"] if n["label"] == r["label"] and n["score"] == 1]
        assert own and r["label"] in r["labels"].split(","), r["text"]


def test_license_words_of_two_texts_or_far_apart_are_no_notice(spark):
    texts = ["Released under the", "MIT License", "Released under\n" + "other words\n" * 20 + "the MIT License",
             "Released under the\nMIT License\nReleased under the\nMIT License"]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    found = {r["doc_id"]: [(n["label"], n["first_word"], n["last_word"]) for n in r["notices"]] for r in rows}
    assert found == {0: [], 1: [], 2: [], 3: [("mit", 0, 4), ("mit", 5, 9)]}


def test_sampled_pieces_restore_every_text(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(docs, model)
    rows = decode_pieces(encoded, model).collect()
    assert all(r["restored"] for r in rows)
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)} | {None: "no id"}
    again = encode_texts(docs.repartition(5), model)
    assert sorted(map(str, again.collect())) == sorted(map(str, encoded.collect()))
    assert encode_texts(empty, model).count() == 0


def test_segmentations_are_drawn_by_their_weights():
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    weight = {pieces.bytes[i]: w for i, w in zip(pieces.ids, pieces.weights)}

    def ways(text):
        if not text:
            return {(): 1.0}
        return {(text[:i], *rest): np.exp(weight[text[:i]]) * p for i in range(1, len(text) + 1) if text[:i] in weight
                for rest, p in ways(text[i:]).items()}

    drawn = sample_pieces(pieces, pa.array(["there"] * 8000), np.arange(8000), 1.0, 0).to_pylist()
    counts = Counter(tuple(pieces.bytes[i] for i in ids) for ids in drawn)
    expected = ways(b" there")
    total = sum(expected.values())
    assert all(abs(counts[way] / 8000 - p / total) < 0.02 for way, p in expected.items())


def test_rule_measures_equal_brute_force(docs, empty):
    found = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for key, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), len(covered))
        r = found[key]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
    assert judge_documents(empty).count() == 0


def test_rules_keep_prose_and_reject_noise(spark):
    prose = " ".join(f"Once town{i} grew, people{i} built roads{i} towards hill{i}." for i in range(12))
    texts = [prose, re.sub(r"(\w+)", r"\1###", prose), "\n".join(f"Home {i} | About {i} | News {i} | Help {i}" for i in range(20)),
             prose + "\nAccept cookies"]
    rows = judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {0: True, 1: False, 2: False, 3: True}
    assert next(r["cleaned"] for r in rows if r["doc_id"] == 3) == prose


@pytest.mark.parametrize("parts", [1, 4])
def test_edited_forms_are_nearer_than_other_documents(spark, parts):
    texts = [" ".join(f"{chr(97 + i)}{j * (i + 3) % 997}" for j in range(200)) for i in range(9)] + [None, "é"]
    docs = spark.createDataFrame(list(enumerate(texts)) , "doc_id long, text string")
    rows = {r["doc_id"]: r for r in compare_with_edits(docs, parts=parts).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert rows[i]["edited_sha256"] == sha256(edited.encode()).hexdigest() and rows[i]["n_chars"] == len(text)
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (edited == text)
        if cut:
            assert rows[i]["near_edited"] > 0.2 > rows[i]["near_next"]
    assert compare_with_edits(docs.where("false"), parts=parts).count() == 0


def test_order_changes_a_fingerprint(spark):
    first, second = "a lot of words come first. " * 3, "then all the others follow. " * 3
    rows = compare_with_edits(spark.createDataFrame([(1, first + second), (2, second + first), (3, first + second)],
                                                    "doc_id long, text string"), parts=1).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert prints[1] == prints[3] != prints[2]


def test_quality_model_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = judge_quality(docs, labels.where("quality = 1 AND doc_id % 2 = 0")).select("row.doc_id", "kept")
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = {q: np.mean([r["kept"] for r in rows if r["quality"] == q]) for q in (0, 1)}
    assert kept[1] > 0.9 and kept[0] < 0.5


def _perplexity(text: str, trusted: list[str]) -> float:
    """Perplexity of a text that is not trusted, straight from the definition."""
    def pairs(words):
        return list(zip(["<s>", *words], [*words, "</s>"]))

    counts = Counter(pair for t in trusted for pair in pairs(t.split()))
    n1, n2, n3, n4 = (sum(n == i for n in counts.values()) for i in (1, 2, 3, 4))
    y = (n1 + 1) / (n1 + 2 * n2 + 2)
    d1 = min(0.9, max(0.1, 1 - 2 * y * n2 / (n1 + 1)))
    d2, d3 = min(1.9, max(0.1, 2 - 3 * y * n3 / (n2 + 1))), min(2.9, max(0.1, 3 - 4 * y * n4 / (n3 + 1)))
    befores = Counter(word for _, word in counts)
    total, cut = Counter(), Counter()
    for (before, _), n in counts.items():
        total[before] += n
        cut[before] += {1: d1, 2: d2}.get(n, d3)
    surprise = []
    for before, word in pairs(text.split()):
        n = counts[before, word]
        p = (befores[word] + 0.5) / (len(counts) + 0.5 * (len(befores) + 1))
        if total[before]:
            p = (n - min(n, {1: d1, 2: d2}.get(n, d3)) + cut[before] * p) / total[before]
        surprise.append(-np.log(p))
    return float(np.exp(np.mean(surprise)))


@pytest.mark.parametrize("sent", [1_000_000, 5])
def test_perplexity_follows_its_definition(spark, sent):
    words = "a b c d e f g".split()
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(words, 12, p=[.4, .2, .1, .1, .1, .05, .05])) for _ in range(20)]
    texts += ["a b zz a a b", "zz yy", "b a a a b c", "b a a a b c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' AS lang")
    found = judge_quality(docs, docs.where("doc_id < 10"), sent=sent).collect()
    assert len(found) == len(texts)
    for row in found:
        if row["row"]["doc_id"] >= 10:
            text = row["row"]["text"]
            assert row["n_words"] == len(text.split())
            assert row["perplexity"] == pytest.approx(_perplexity(text, texts[:10]), rel=1e-4)


def test_word_pairs_are_counted_in_little_memory():
    """Small batches, and few copies of the pairs of a shard."""
    words = np.random.default_rng(3).integers(0, 300_000, 1_000_000)  # made up for the test
    text = pa.record_batch([pa.array([" ".join(map(str, words))]), pa.array([7])], names=["text", "lang"])
    blocks = list(quality_model._pack_pairs(1)(iter([text])))
    bitmap = SimpleNamespace(value=np.zeros(1 << quality_model.BITMAP_BITS, np.uint64))
    tracemalloc.start()
    sizes = [(batch.nbytes, batch.num_rows) for batch in quality_model._count_shard(bitmap)(iter(blocks))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(rows for _, rows in sizes) > 280_000
    assert max(size for size, _ in sizes) < 10_000_000 and peak < 100_000_000


def test_packed_entries_are_handed_on_in_small_rows():
    """Also where one shard holds everything; the rows of a block of texts add up again."""
    words = np.random.default_rng(4).integers(0, 300_000, 100_000)  # made up for the test
    text = pa.record_batch([pa.array([" ".join(map(str, words))]), pa.array([7])], names=["text", "lang"])
    grams = np.arange(50_000, dtype=np.uint64) << np.uint64(48)
    costs = {"first": np.ones(50_000, np.float32), "second": np.full(50_000, 2, np.float32)}
    model = list(quality_model._blocks(1, grams, levels=np.zeros(50_000, np.uint16), **costs))
    texts = list(quality_model._blocks(1, grams, 9, first=np.arange(50_000, dtype=np.uint32) % 2))
    for batches in (list(quality_model._pack_pairs(1)(iter([text]))), model, texts):
        assert len(batches) > 2 and all(batch.num_rows == 1 and batch.nbytes < 500_000 for batch in batches)
    row, = [row for batch in quality_model._join_shard(iter(texts + model)) for row in batch.to_pylist()]
    assert (row["block"], row["size"]) == (9, 2)
    assert [quality_model._restored(row[x], 2, np.float64).tolist() for x in ("cost", "unseen_cost")] == [[25_000] * 2, [50_000] * 2]


def test_quality_model_without_trusted_text(docs, empty):
    kept = keep_good(docs, empty)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if (t or "").split()} | {None}
    assert keep_good(empty, docs).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark, docs, empty):
    rows = [(i, f"text {i % 700} " * (1 + i % 37), "en" if i % 3 else "de") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = shard_documents(table, 5).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = rows[r["doc_id"]][1].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, crc32(text))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert sorted(size) == list(range(5)) and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(found) == len(rows)
    assert sum(len(h) > 1 for h in homes.values()) < 20
    many = Counter()
    for r in shard_documents(table, target_bytes=sum(size.values()) // 1000).collect():
        many[r["shard"]] += r["size"]
    assert set(many) <= set(range(1001)) and len(many) > 900 and sum(many.values()) == sum(size.values())
    assert shard_documents(docs, 3).count() == len(TEXTS) + 1 and shard_documents(empty, 3).count() == 0
