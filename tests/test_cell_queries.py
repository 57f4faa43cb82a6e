import pytest

from flumen.plans import cells as C
from tests.compare import assert_matches_sql

SQL_QUERIES = [
    ("latest_cell_state", C.latest_cell_state, C.LIVE_CELLS_SQL),
    ("cells_to_rows", C.cells_to_rows, C.LIVE_PERSON_ROWS_SQL),
    ("keyed_upsert_job", C.keyed_upsert_job, C.LIVE_CELLS_AFTER_UPSERT_SQL),
    ("cell_store_merge", C.cell_store_merge, C.LIVE_CELLS_AFTER_UPSERT_SQL),
    ("wide_column_sink", C.wide_column_sink, C.UPSERTED_CELLS_SQL),
    ("cell_version_history", C.cell_version_history, C.CELL_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_QUERIES, ids=[q[0] for q in SQL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(query(spark, folder), folder, sql, name)
