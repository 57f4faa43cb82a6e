import pytest

from flumen.plans import text as T
from tests.compare import assert_matches_sql

SQL_QUERIES = [
    ("tokenize", T.tokenize, T.TOKENIZE_SQL),
    ("count_words", T.count_words, T.COUNT_WORDS_SQL),
    ("count_per_element", T.count_per_element, T.COUNT_PER_ELEMENT_SQL),
    ("format_counts", T.format_counts, T.FORMAT_COUNTS_SQL),
    ("regex_filter", T.regex_filter, T.REGEX_FILTER_SQL),
    ("blank_line_metric", T.blank_line_metric, T.BLANK_LINE_METRIC_SQL),
    ("match_metrics", T.match_metrics, T.MATCH_METRICS_SQL),
    ("top_words", T.top_words, T.TOP_WORDS_SQL),
    ("vocabulary_size", T.vocabulary_size, T.VOCABULARY_SIZE_SQL),
    ("case_folded_word_count", T.case_folded_word_count, T.CASE_FOLDED_WORD_COUNT_SQL),
    ("word_count_per_file", T.word_count_per_file, T.WORD_COUNT_PER_FILE_SQL),
    ("line_stats_per_file", T.line_stats_per_file, T.LINE_STATS_PER_FILE_SQL),
    ("union_sources", T.union_sources, T.UNION_SOURCES_SQL),
    ("multiset_check", T.multiset_check, T.MULTISET_CHECK_SQL),
    ("text_search_index_job", T.text_search_index_job, T.TEXT_SEARCH_INDEX_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql, name)
