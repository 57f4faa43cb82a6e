"""Physical-plan shape: JVM-only expressions, one shuffle per count, pushdown."""

import pytest

from flumen.plans import cells as C
from flumen.plans import records as R
from flumen.plans import text as T
from flumen.plans import topics as K
from flumen.plans import windows as Wp

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", [T.tokenize, T.count_words, T.format_counts, T.regex_filter,
                                   R.split_records, R.to_typed_rows, R.to_documents, R.to_cells,
                                   R.to_cells_derived, K.kafka_decode, K.message_values,
                                   K.latest_record_per_id, Wp.windowed_count, C.latest_cell_state])
def test_no_python_in_column_steps(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert not any(node in p for node in PYTHON_NODES), p


def test_word_count_shuffles_once_with_partial_aggregation(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(T.count_words(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange hashpartitioning") == 1, p
    assert "partial_count" in p


def test_only_needed_columns_are_read(spark, sf001):
    p = plan(T.count_words(spark, sf001))
    assert "ReadSchema: struct<value:string>" in p, p


def test_topic_filter_reaches_the_scan(spark, sf001):
    p = plan(K.kafka_decode(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,user-records)]" in p, p


def test_top_k_is_a_bounded_sort(spark, sf001):
    p = plan(T.top_words(spark, sf001))
    assert "TakeOrderedAndProject" in p, p


def test_window_ranking_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(Wp.window_top_words(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p, p
