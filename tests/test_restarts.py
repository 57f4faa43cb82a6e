"""Jobs that are stopped, run again or given the same messages again leave every row once.

The topics are made up for the tests.
"""

import datetime as dt

import pytest

from flumen.functions.time import dated_bound, parse_dated_bound
from flumen.operators.checks import bag_differences
from flumen.plans import streams
from flumen.plans.jobs import append_person_messages_once
from flumen.session import scratch_dir
from flumen.sinks import keyed, relational
from flumen.sinks.cells import CellStore
from flumen.sinks.keyed import KeyedTable
from flumen.sinks.relational import append_once, create_table
from flumen.sources.kafka import MESSAGE_SCHEMA
from flumen.sources.notes import read_note, write_note
from flumen.streaming import jobs, ledger
from flumen.streaming.counters import add_counts, counter_totals
from flumen.streaming.ledger import first_deliveries, handled_offsets, newest_per_key
from tests import brute as B
from tests.compare import assert_bags_equal

DAY = dt.datetime(2026, 3, 2, 23, 59, tzinfo=dt.timezone.utc)
PEOPLE = "id int, name string, email string"


def message(value, offset, partition=0, key=b"k", topic="user-records", time=DAY):
    return (key, value, topic, partition, offset, time, 0)


@pytest.fixture
def work(spark):
    return scratch_dir(spark, "t-restarts")


class Topic:
    """A topic to which a test adds messages between the runs of a job."""

    def __init__(self, spark, work):
        self.spark, self.folder = spark, f"{work}/topic"

    def add(self, *rows):
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def read(self):
        return self.spark.readStream.schema(MESSAGE_SCHEMA).parquet(self.folder)


def finish(queries):
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        assert query.exception() is None


def test_archive_keeps_bytes_and_stores_a_late_copy_once(spark, work):
    topic = Topic(spark, work)
    first = [message(b"\xff\x00 raw ", 40000), message(None, 1), message(b"", 2, topic="a/b=c", key=None)]
    second = [message(b"late", 3, time=DAY - dt.timedelta(days=3)), first[0], first[2]]
    for rows in (first, second, first):
        topic.add(*rows)
        finish(jobs.archive(topic.read(), f"{work}/archive", f"{work}/cp"))
    expected = [(t, p, o, time.date(), k, v, time, kind) for k, v, t, p, o, time, kind in [*first, second[0]]]
    assert_bags_equal(jobs.read_archive(spark, f"{work}/archive").collect(), expected)


def test_ledger_merges_old_batches_and_keeps_every_offset(spark, work, monkeypatch):
    monkeypatch.setattr(ledger, "MERGE_EVERY", 3)
    for batch in range(8):
        rows = spark.createDataFrame([message(b"x", batch * 30000 + i * 7) for i in range(5)], MESSAGE_SCHEMA)
        assert first_deliveries(rows, ["value"], work, batch).count() == 5
        last = newest_per_key(rows.selectExpr("'k' AS id", "offset", "partition"), "id", f"{work}-newest", batch)
        assert [r["offset"] for r in last.collect()] == [batch * 30000 + 28]
    assert handled_offsets(spark, work).read().selectExpr("sum(bitmap_count(seen))").first()[0] == 40
    again = spark.createDataFrame([message(b"x", i * 30000) for i in range(9)], MESSAGE_SCHEMA)
    assert [r["offset"] for r in first_deliveries(again, ["value"], work, 8).collect()] == [240000]


def test_a_malformed_message_in_two_batches_is_set_aside_once(spark, work):
    topic, store = Topic(spark, work), CellStore(spark, f"{work}/store")
    for _ in range(2):
        topic.add(message(b"bad", 7))
        finish(jobs.to_wide_column(topic.read(), store, f"{work}/cp", f"{work}/aside"))
    assert [r["value"] for r in spark.read.parquet(f"{work}/aside").collect()] == ["bad"]


def test_people_follow_the_newest_message(spark, work):
    topic, people = Topic(spark, work), KeyedTable(spark, f"{work}/people", PEOPLE, "id", buckets=3)
    people.load(spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "c", "z"), (None, "n", None), (None, "n", None), (9, "i", "j")], PEOPLE))
    runs = [[message(b"1 new x", 10), message(None, 11, key=b"2"), message(b"+03 three t more", 5), message(None, 6, key=b"no id")],
            [message(b"1 old x", 9), message(b"2 old x", 10), message(None, 12, key=b"3"), message(b"4 four f", 4, partition=1)],
            [message(b"1 new x", 10)]]
    expected = [[(1, "new", "x"), (3, "three", "t")], [(1, "new", "x"), (4, "four", "f")], [(1, "new", "x"), (4, "four", "f")]]
    for rows, changed in zip(runs, expected):
        topic.add(*rows)
        finish(jobs.to_current_people(topic.read(), people, f"{work}/cp", f"{work}/aside"))
        assert_bags_equal(people.read().collect(), [*changed, (None, "n", None), (None, "n", None), (9, "i", "j")])
    finish(jobs.to_current_people(topic.read(), people, f"{work}/cp-new"))  # the whole topic again
    assert_bags_equal(people.read().collect(), [*expected[-1], (None, "n", None), (None, "n", None), (9, "i", "j")])
    assert [r["reason"] for r in spark.read.parquet(f"{work}/aside").collect()] == ["no_id"]


def test_a_change_that_stops_before_the_switch_leaves_the_table(spark, work, monkeypatch):
    people = KeyedTable(spark, work, PEOPLE, "id", buckets=2)
    people.load(spark.createDataFrame([(i, "a", "x") for i in range(6)], PEOPLE))
    changes = spark.createDataFrame([(1, None, None, True), (2, "b", "y", False)], f"{PEOPLE}, deleted boolean")

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(keyed, "write_note", stop)
        with pytest.raises(RuntimeError):
            people.apply(changes, "w", 0)
    assert people.read().count() == 6
    for _ in range(2):  # the second time is a replay
        people.apply(changes, "w", 0)
        assert_bags_equal(people.read().collect(), [(i, "a", "x") for i in (0, 3, 4, 5)] + [(2, "b", "y")])
    people.apply(changes.selectExpr("cast(id + 3 AS int) AS id", "name", "email", "true AS deleted"), "w", 1)
    assert sorted(r["id"] for r in people.read().collect()) == [0, 2, 3]


@pytest.mark.parametrize("stopped", ["mark_handled", "write_note"])
def test_an_append_that_stops_after_its_insert_is_not_repeated(spark, work, monkeypatch, stopped):
    table = f"appended_{stopped}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table(spark, table, [("id", "INT", True), ("name", "STRING", True)], f"{work}/table", by_load=True)
    rows = [("t", 0, i, i, "a") for i in range(4)]
    frame = lambda rows: spark.createDataFrame(rows, "topic string, partition int, offset bigint, id int, name string")
    append_once(frame(rows[:2]), table, f"{work}/ledger", f"{work}/s0")

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(relational, stopped, stop)
        with pytest.raises(RuntimeError):
            append_once(frame(rows[:3]), table, f"{work}/ledger", f"{work}/s1")
    append_once(frame(rows), table, f"{work}/ledger", f"{work}/s2")
    append_once(frame(rows), table, f"{work}/ledger", f"{work}/s3")
    assert sorted(r["id"] for r in spark.table(table).collect()) == [0, 1, 2, 3]


def test_an_append_shuffles_new_messages_once_and_rereads_only_the_rows(spark, work, monkeypatch):
    table, plans = "appended_messages", []
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table(spark, table, [("id", "INT", True), ("name", "STRING", True), ("email", "STRING", True)], f"{work}/table", by_load=True)
    enter = relational.mark_handled

    def mark_handled(new, *place):
        plans.append(new._jdf.queryExecution().optimizedPlan().toString())
        enter(new, *place)
    monkeypatch.setattr(relational, "mark_handled", mark_handled)
    rows = [message(b"7 n e", 1), message(b"7 n e", 1), message(b"7 n e", 2), message(None, 3), message(b"", 4), message(b"x n e", 5)]
    for run in range(2):
        append_person_messages_once(spark.createDataFrame(rows, MESSAGE_SCHEMA), table, f"{work}/ledger", f"{work}/s{run}")
    assert_bags_equal(spark.table(table).select("id", "name", "email").collect(), [(7, "n", "e")] * 2)
    assert "InMemoryRelation" in plans[0]
    assert plans[0].split("Initial Plan")[-1].count("Exchange") == 1  # the plan that ran is listed before the planned one


def test_counters_go_on_after_a_restart_and_a_replay(spark, sf0001, work):
    for batch, n in ((0, 2), (1, 3), (1, 4), (2, 1)):
        add_counts(spark, f"{work}/counts", batch, {"lines": n})
    assert counter_totals(spark, f"{work}/counts", f"{work}/none") == {"lines": 7}
    lines = [r["value"] for r in B.rows(sf0001, "text_lines")]
    words = {w for line in lines for w in B.WORD.findall(line)}
    blank = sum(all(ord(c) <= 32 for c in line) for line in lines)
    for _ in range(2):
        found = dict(streams.stream_counters_job(spark, sf0001, "the|and", f"{work}/job").collect())
        assert found == {"emptyLines": blank, "matchedWords": len(words & {"the", "and"}),
                         "unmatchedWords": len(words - {"the", "and"})}


def test_a_store_is_written_without_being_read(spark, work):
    cells = spark.createDataFrame([(1, b"7", "info", "name", b"written")],
                                  "seq long, row_key binary, family string, qualifier string, value binary")
    CellStore(spark, f"{work}/cells", ["/no/such/folder"]).put_cells(cells)
    store = CellStore(spark, f"{work}/cells")
    assert store.next_version() < store.next_version()  # also within one millisecond
    write_note(spark, f"{work}/cells-clock", 4102444800000)  # the clock was set back
    assert store.next_version().year == 2100 and read_note(spark, f"{work}/cells-clock") == 4102444800001


def test_bags_are_compared_row_by_row_only_where_they_differ(spark):
    bag = spark.range(5000).selectExpr("id % 1000 AS id", "cast(null AS string) AS name")
    assert bag_differences(bag, bag.repartition(7)).count() == 0
    other = bag.where("id <> 3").unionByName(spark.createDataFrame([(3, None)] * 4 + [(5, "x")], bag.schema))
    for buckets in (1, 4096):
        found = bag_differences(bag, other, buckets).collect()
        assert sorted(map(tuple, found)) == [("missing", 5, "x"), ("surplus", 3, None)]


def test_window_bounds_keep_fractions_of_a_second(spark):
    times = [DAY + dt.timedelta(microseconds=x) for x in (0, 500_000, 1, 999_999, 120_000)]
    back = spark.createDataFrame([(t,) for t in times], "t timestamp").select("t", parse_dated_bound(dated_bound("t")).alias("back"))
    assert all(r["t"] == r["back"] for r in back.collect())
