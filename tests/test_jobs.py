import os

import pytest

from flumen.operators.checks import BagMismatch
from flumen.plans import jobs as J
from flumen.session import scratch_dir
from tests.compare import assert_matches_sql

SQL_QUERIES = [
    ("word_count_job", J.word_count_job, J.WORD_COUNTS_SQL),
    ("minimal_word_count_job", J.minimal_word_count_job, J.WORD_COUNTS_SQL),
    ("filtered_word_count_job", J.filtered_word_count_job, J.PATTERN_WORD_COUNTS_SQL),
    ("guarded_table_append_job", J.guarded_table_append_job, J.WORD_COUNTS_SQL),
    ("text_sink", J.text_sink, J.TEXT_LINE_VALUES_SQL),
    ("windowed_text_sink", J.windowed_text_sink, J.WINDOWED_LINE_VALUES_SQL),
    ("event_time_window_count_job", J.event_time_window_count_job, J.DEDUPLICATED_WINDOW_WORD_COUNTS_SQL),
    ("windowed_word_count_job", J.windowed_word_count_job, J.STAND_IN_TIME_WINDOW_WORD_COUNTS_SQL),
    ("document_sink", J.document_sink, J.RECORD_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql, name)


def test_word_count_of_six_short_lines(spark):
    lines = spark.createDataFrame([("hi there",), ("hi",), ("hi sue bob",), ("hi sue",), ("",), ("bob hi",)],
                                  "value string")
    res = J.word_count(spark, lines, scratch_dir(spark, "t-wc"))
    got = {r["word"]: r["n"] for r in res.output.collect()}
    assert got == {"hi": 5, "there": 1, "sue": 2, "bob": 2}
    assert res.counters == {"emptyLines": 1}


def test_filtered_word_count_with_expected_bag(spark):
    lines = spark.createDataFrame([("stomach secret Flourish message Flourish here Flourish",)], "value string")
    expected = spark.createDataFrame([("Flourish", 3), ("stomach", 1)], "word string, n bigint")
    res = J.filtered_word_count(lines, "Flourish|stomach", expected)
    assert res.counters == {"emptyLines": 0, "matchedWords": 2, "unmatchedWords": 3}
    wrong = spark.createDataFrame([("Flourish", 2)], "word string, n bigint")
    with pytest.raises(BagMismatch) as err:
        J.filtered_word_count(lines, "Flourish|stomach", wrong)
    assert {r["word"] for r in err.value.surplus} == {"Flourish", "stomach"}
    assert [(r["word"], r["n"]) for r in err.value.missing] == [("Flourish", 2)]


def test_windowed_folders_are_dated_and_sharded(spark, sf001):
    lines = J.Wn.assign_windows(J.read_table(spark, sf001, "timed_lines"), "ts", keep=["value"])
    out = scratch_dir(spark, "t-windows")
    J.write_windowed_text(lines, out, shards=3)
    local = out.replace("file:", "")
    folders = os.listdir(local)
    windows = [d for d in folders if d.startswith("window=")]
    assert windows and all(len(d) == len("window=20260302T000000-20260302T001000") for d in windows)
    for d in windows:
        files = [f for f in os.listdir(os.path.join(local, d)) if f.startswith("part-")]
        assert 1 <= len(files) <= 3
    # the same clock time on two days gives two folders
    days = {d[7:15] for d in windows}
    assert len(days) > 1


def test_windowed_sink_refuses_unwindowed_input(spark):
    df = spark.createDataFrame([("a",)], "value string")
    with pytest.raises(ValueError):
        J.write_windowed_text(df, scratch_dir(spark, "t-refuse"))


def test_guarded_append_refuses_other_schema(spark, sf001):
    counts = spark.createDataFrame([("a", 1)], "word string, n bigint")
    loc = scratch_dir(spark, "t-guard")
    J.guarded_table_append(counts, "flumen_guard_t.word_counts", [("word", "STRING", False), ("n", "BIGINT", False)], loc)
    J.guarded_table_append(counts, "flumen_guard_t.word_counts", [("word", "STRING", False), ("n", "BIGINT", False)], loc)
    assert spark.table("flumen_guard_t.word_counts").count() == 2
    with pytest.raises(ValueError):
        J.guarded_table_append(counts.select("n", "word"), "flumen_guard_t.word_counts",
                               [("n", "BIGINT", False), ("word", "STRING", False)], loc)
    assert spark.table("flumen_guard_t.word_counts").count() == 2
