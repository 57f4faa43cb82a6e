import pytest

from flumen.plans import records as R
from flumen.plans import topics as K
from tests.compare import assert_matches_sql

SQL_QUERIES = [
    ("duplicate_message_report", K.duplicate_message_report, K.DUPLICATE_MESSAGE_REPORT_SQL),
    ("key_skew_report", K.key_skew_report, K.KEY_SKEW_REPORT_SQL),
    ("late_message_report", K.late_message_report, K.LATE_MESSAGE_REPORT_SQL),
    ("partition_time_ranges", K.partition_time_ranges, K.PARTITION_TIME_RANGES_SQL),
    ("offset_gap_report", K.offset_gap_report, K.OFFSET_GAP_REPORT_SQL),
    ("consumer_lag", K.consumer_lag, K.CONSUMER_LAG_SQL),
    ("topic_compaction", K.topic_compaction, K.TOPIC_COMPACTION_SQL),
    ("messages_per_window", K.messages_per_window, K.MESSAGES_PER_WINDOW_SQL),
    ("split_records", R.split_records, R.SPLIT_RECORDS_SQL),
    ("to_typed_rows", R.to_typed_rows, R.TO_TYPED_ROWS_SQL),
    ("to_cells", R.to_cells, R.TO_CELLS_SQL),
    ("to_cells_derived", R.to_cells_derived, R.TO_CELLS_DERIVED_SQL),
    ("print_tap", R.print_tap, R.PRINT_TAP_SQL),
    ("people_id_conflicts", R.people_id_conflicts, R.PEOPLE_ID_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql, name)
