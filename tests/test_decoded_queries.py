import json
import math

import pytest

from flumen.plans import jobs as J
from flumen.plans import records as R
from flumen.plans import streams as S
from flumen.plans import text as T
from flumen.plans import topics as K
from tests import brute as B
from tests.compare import assert_bags_equal


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_kafka_decode(spark, folder):
    assert_bags_equal(K.kafka_decode(spark, folder).collect(), B.kafka_decode(folder))


def test_message_values(spark, folder):
    expected = [(B.decode(r["value"]),) for r in B.rows(folder, "topic_messages")]
    assert_bags_equal(K.message_values(spark, folder).collect(), expected)


def test_console_sink_prints_every_row(spark, folder, capfd):
    got = K.console_sink(spark, folder).collect()
    expected = [(B.decode(r["value"]) if r["value"] is not None else "null",)
                for r in B.rows(folder, "topic_messages")]
    assert_bags_equal(got, expected)


def test_latest_record_per_id(spark, folder):
    assert_bags_equal(K.latest_record_per_id(spark, folder).collect(), B.latest_record_per_id(folder))


def test_distinct_ids_per_window(spark, folder):
    assert_bags_equal(K.distinct_ids_per_window(spark, folder).collect(), B.distinct_ids_per_window(folder))


def test_approx_distinct_ids_within_five_percent(spark, folder):
    exact = {s: d for s, e, m, d in B.distinct_ids_per_window(folder)}
    got = K.approx_distinct_ids_per_window(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[B.us(r["window_start"])]
        assert abs(r["distinct_ids_est"] - true) <= 0.05 * true


def test_malformed_record_quarantine(spark, folder):
    assert_bags_equal(J.malformed_record_quarantine(spark, folder).collect(), B.quarantine(folder))


def test_restart_from_commits(spark, folder):
    assert_bags_equal(K.restart_from_commits_job(spark, folder).collect(), B.resume(folder))


def test_to_documents_json_round_trips(spark, folder):
    got = R.to_documents(spark, folder).collect()
    expected = []
    for r in B.rows(folder, "record_lines"):
        f = B.fields(r["value"])
        if len(f) >= 3:
            expected.append((r["path"], r["line_no"], f[0], f[1], f[2]))
    assert_bags_equal([(g["path"], g["line_no"], *g["doc"]) for g in got], expected)
    for g in got:
        assert list(json.loads(g["json"]).items()) == [("id", g["doc"]["id"]), ("name", g["doc"]["name"]),
                                                       ("email", g["doc"]["email"])]


def test_unicode_word_count(spark, folder):
    got = {r["word"]: r["n"] for r in T.unicode_word_count(spark, folder).collect()}
    assert got == dict(B.unicode_word_counts(folder))


def test_approx_distinct_words(spark, folder):
    exact = len(B.word_counts(r["value"] for r in B.rows(folder, "text_lines")))
    est = T.approx_distinct_words(spark, folder).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, folder):
    counts = B.word_counts(r["value"] for r in B.rows(folder, "text_lines"))
    n_total = sum(counts.values())
    e = n_total / 10_000
    k = 100
    kth = sorted(counts.values(), reverse=True)[k - 1] if len(counts) >= k else 0
    got = {r["word"]: r["n_est"] for r in T.approx_top_words(spark, folder, k).collect()}
    assert len(got) <= k
    for w, est in got.items():
        assert abs(est - counts[w]) <= e
        assert counts[w] >= kth - 2 * e
    for w, c in counts.items():
        if c > kth + 2 * e:
            assert w in got


def test_line_sample_is_reproducible_and_sized(spark, folder):
    n = len(B.rows(folder, "text_lines"))
    for fraction in (0.01, 0.3):
        a = T.line_sample(spark, folder, fraction, seed=11).collect()
        b = T.line_sample(spark, folder, fraction, seed=11).collect()
        assert sorted(a) == sorted(b)
        assert len({(r["path"], r["line_no"]) for r in a}) == len(a)
        assert abs(len(a) - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction))


def test_stream_to_console(spark, folder):
    expected = [(B.decode(r["value"]),) for r in B.distinct_messages(folder, {"user-records"})]
    assert_bags_equal(S.stream_to_console_job(spark, folder).collect(), expected)


def test_stream_to_wide_column(spark, folder):
    assert_bags_equal(S.stream_to_wide_column_job(spark, folder).collect(), B.stream_wide_column(folder))


def test_stream_to_documents(spark, folder):
    expected = [(i, n, e) for _, _, i, n, e in B.person_rows(folder)]
    assert_bags_equal(S.stream_to_document_job(spark, folder).collect(), expected)


def test_fan_out(spark, folder):
    expected = [(i, n, e) for _, _, i, n, e in B.person_rows(folder, need_nonempty_id=True)]
    assert_bags_equal(S.fan_out_to_two_stores_job(spark, folder).collect(), expected)


def test_merge_stream_and_file(spark, folder):
    expected = [(B.decode(r["value"]),) for r in B.distinct_messages(folder, {"user-records"})
                if r["value"] is not None]
    expected += [(r["value"],) for r in B.rows(folder, "record_lines")]
    assert_bags_equal(S.merge_stream_and_file_job(spark, folder).collect(), expected)


def test_topic_word_count_stream(spark, folder):
    msgs = B.distinct_messages(folder, {"audit-lines"})
    expected = B.word_counts(B.decode(r["value"]) for r in msgs)
    got = {r["word"]: r["n"] for r in S.topic_word_count_stream(spark, folder).collect()}
    assert got == dict(expected)


def test_stream_batch_agreement_is_empty(spark, folder):
    assert S.stream_batch_agreement(spark, folder).count() == 0


def test_quarantine_summary(spark, folder):
    per = {}
    for topic, part, offset, _, reason in B.quarantine(folder):
        n, lo, hi = per.get((topic, part, reason), (0, offset, offset))
        per[(topic, part, reason)] = (n + 1, min(lo, offset), max(hi, offset))
    expected = [(*k, *v) for k, v in per.items()]
    assert_bags_equal(J.quarantine_summary(spark, folder).collect(), expected)


def test_stream_late_drop_report(spark, folder):
    from flumen.plans import windows as Wp
    rows = S.stream_late_drop_report(spark, folder).collect()
    batch = {}
    for r in Wp.event_time_counts(spark, folder).collect():
        batch[r["window_start"]] = batch.get(r["window_start"], 0) + r["n"]
    assert {r["window_start"]: r["batch_words"] for r in rows} == batch
    for r in rows:
        assert r["dropped_words"] == r["batch_words"] - r["stream_words"] >= 0
        assert r["emitted"] == (r["stream_words"] > 0)
    # the latest window is still open when the input ends
    last = max(rows, key=lambda r: r["window_start"])
    assert not last["emitted"]
