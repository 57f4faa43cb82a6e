"""Jobs on the person topic: history, reconciliation and delivery to stores of the caller's choice."""

import pytest

from flumen.operators.history import person_periods
from flumen.plans import cells as C
from flumen.plans import streams as S
from flumen.plans import topics as K
from tests import brute as B
from tests.compare import assert_bags_equal


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def periods(records):
    """``records``: (id, name, email, time, offset, partition)."""
    moments = {}
    for i, name, email, time, *order in records:
        if time is not None:
            moments.setdefault(i, {}).setdefault(time, []).append((order, (name, email)))
    for i, times in moments.items():
        found = []
        for time in sorted(times):
            person = max(times[time])[1]
            if not found or found[-1][1] != person:
                found.append((time, person))
        for (start, person), end in zip(found, [t for t, _ in found[1:]] + [None]):
            yield i, start, end, *person


def test_person_history(spark, folder):
    records = []
    for r in B.distinct_messages(folder, {"user-records"}):
        fields = B.well_formed(r["value"])
        if fields:
            records.append((*fields, r["timestamp"], r["offset"], r["partition"]))
    assert_bags_equal(K.person_history_job(spark, folder).collect(), periods(records))


def test_history_over_hours_with_gaps_and_ties(spark):
    rows = [(1, "a", "x", 10, 0, 0), (1, "a", "x", 9000, 1, 0), (1, "b", "x", 9000, 1, 1), (1, "b", "x", 9001, 5, 0),
            (1, "b", "x", 90000, 6, 0), (1, "a", "x", 200000, 2, 0), (2, "a", "x", 10, 0, 1), (2, "z", "x", None, 9, 1)]
    df = spark.createDataFrame(rows, "id int, name string, email string, t long, offset long, partition int")
    got = person_periods(df.selectExpr("*", "timestamp_seconds(t) AS timestamp")).selectExpr(
        "id", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "name", "email").collect()
    assert_bags_equal(got, periods(rows))
    assert len(got) == 4


def test_store_reconciliation(spark, folder):
    newest = {}
    for offset, partition, i, name, email in B.person_rows(folder, need_nonempty_id=True):
        newest[i.encode()] = max(newest.get(i.encode(), ()), (offset, partition, name.encode(), email.encode()))
    live = B.live_cells(B.rows(folder, "cell_versions"))
    expected = []
    for key in newest.keys() | {k for k, family, q in live if family == "info" and q in ("name", "email")}:
        wanted = newest.get(key, (None,) * 4)[2:]
        stored = live.get((key, "info", "name")), live.get((key, "info", "email"))
        if wanted != stored:
            status = "missing" if stored == (None, None) else "surplus" if key not in newest else "different"
            expected.append((key, status, *wanted, *stored))
    assert_bags_equal(C.store_reconciliation_job(spark, folder).collect(), expected)


def delivered(folder):
    newest = {}
    for offset, partition, i, name, email in B.person_rows(folder):
        yield "document", i, name, email
        if B.int_id(i) is not None:
            yield "relational", str(B.int_id(i)), name, email
        if i:
            newest[i] = max(newest.get(i, ()), (offset, partition, name, email))
    for i, (_, _, name, email) in newest.items():
        yield "wide_column", i, name, email


def test_delivery_to_stores_of_files(spark, folder):
    assert_bags_equal(S.external_store_delivery_job(spark, folder).collect(), delivered(folder))


def test_delivery_through_given_writers(spark, odd, tmp_path):
    stores = {"wide_column": [], "relational": [], "document": []}

    def cells(rows, batch):
        for r in rows.collect():
            name, email = (bytes(c["value"]).decode() for c in r["cells"])
            stores["wide_column"].append((bytes(r["row_key"]).decode(), name, email))

    writers = {"wide_column": cells,
               "relational": lambda rows, batch: stores["relational"].extend((str(r[0]), r[1], r[2]) for r in rows.collect()),
               "documents": lambda rows, batch: stores["document"].extend(map(tuple, rows.collect()))}
    for _ in range(2):  # the second run finds nothing new
        S.external_store_delivery_job(spark, odd, writers, str(tmp_path))
        assert_bags_equal([(store, *row) for store, rows in stores.items() for row in rows], delivered(odd))
    malformed = S.read_batches(spark, f"{tmp_path}/quarantine", "offset long, reason string")
    assert malformed.count() == len(B.distinct_messages(odd, {"user-records"})) - len(B.person_rows(odd))
