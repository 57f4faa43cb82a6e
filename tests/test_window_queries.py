import pytest

from flumen.plans import windows as Wp
from tests.compare import assert_matches_sql

SQL_QUERIES = [
    ("tumbling_window", Wp.tumbling_window, Wp.TUMBLING_WINDOW_SQL),
    ("windowed_count", Wp.windowed_count, Wp.WINDOW_WORD_COUNTS_SQL),
    ("late_line_report", Wp.late_line_report, Wp.LATE_LINE_REPORT_SQL),
    ("window_top_words", Wp.window_top_words, Wp.WINDOW_TOP_WORDS_SQL),
    ("event_time_counts", Wp.event_time_counts, Wp.EVENT_TIME_COUNTS_SQL),
    ("assign_timestamps", Wp.assign_timestamps, Wp.ASSIGN_TIMESTAMPS_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql, name)
