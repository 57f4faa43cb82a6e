"""Messages that arrive again in a later micro-batch, after a restart or in a replay.

The topics are made up for the tests.
"""

import datetime as dt
import time

import pytest

from flumen.plans import jobs as batch_jobs
from flumen.plans import text, topics
from flumen.operators.checks import BagMismatch
from flumen.session import scratch_dir
from flumen.sinks.cells import CellStore
from flumen.sinks.documents import DocumentCollection
from flumen.sinks.relational import create_table
from flumen.sources.kafka import MESSAGE_SCHEMA
from flumen.streaming import jobs
from flumen.streaming.ledger import first_deliveries
from tests.compare import assert_bags_equal

TIME = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def message(value, offset, partition=0):
    return (b"k", value, "user-records", partition, offset, TIME, 0)


BATCHES = [[message(b"7 new x", 900), message(b"8 other y", 5)], [message(b"7 new x", 900), message(b"7 old z", 100)]]


@pytest.fixture
def work(spark):
    folder = scratch_dir(spark, "t-redelivery")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/part={i}")
        time.sleep(1.1)
    return folder


def topic(spark, work):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(f"{work}/in"))


VALUES = ["7 new x", "7 old z", "8 other y"]


def test_console_prints_each_message_once(spark, work):
    for _ in range(2):  # the second run is a restart to which old messages come again
        jobs.console(topic(spark, work), f"{work}/cp", f"{work}/out").awaitTermination()
        assert sorted(r["value"] for r in spark.read.parquet(f"{work}/out").collect()) == VALUES
        spark.createDataFrame(BATCHES[0], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in/part=9")


def test_documents_and_rows_are_written_once(spark, work):
    collection = DocumentCollection(spark, f"{work}/documents")
    table = "redelivered_people"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table(spark, table, [("id", "INT", True), ("name", "STRING", True), ("email", "STRING", True)], f"{work}/table")
    jobs.to_documents(topic(spark, work), collection, f"{work}/cp1").awaitTermination()
    jobs.to_relational(topic(spark, work), table, f"{work}/cp2").awaitTermination()
    assert sorted(" ".join(r) for r in collection.read().select("id", "name", "email").collect()) == VALUES
    assert sorted(f"{r[0]} {r[1]} {r[2]}" for r in spark.table(table).collect()) == VALUES


def test_fan_out_keeps_the_newest_cells(spark, work):
    store, collection = CellStore(spark, f"{work}/cells"), DocumentCollection(spark, f"{work}/documents")
    jobs.fan_out(topic(spark, work), store, collection, f"{work}/cp").awaitTermination()
    assert collection.read().count() == 3
    names = {bytes(r["row_key"]): bytes(r["value"]) for r in store.live().where("qualifier = 'name'").collect()}
    assert names == {b"7": b"new", b"8": b"other"}


def test_a_write_wins_over_a_cell_dated_later(spark, work):
    later = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(b"7", "info", "name", later, "Put", b"stored")],
                          "row_key binary, family string, qualifier string, version timestamp, kind string, value binary"
                          ).write.parquet(f"{work}/stored")
    store = CellStore(spark, f"{work}/written", [f"{work}/stored"])
    store.put_cells(spark.createDataFrame([(1, b"7", "info", "name", b"written")],
                                          "seq long, row_key binary, family string, qualifier string, value binary"))
    assert [bytes(r["value"]) for r in store.live().collect()] == [b"written"]


def test_merge_reads_the_topic_once(spark, work):
    spark.createDataFrame([("line",), ("line",)], "value string").coalesce(1).write.text(f"{work}/files")
    files = spark.readStream.text(f"{work}/files")
    jobs.merge_with_files(topic(spark, work), files, f"{work}/cp", f"{work}/out").awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(f"{work}/out").collect()) == [*VALUES, "line", "line"]


def test_a_replayed_batch_ignores_its_first_attempt(spark, work):
    rows = spark.createDataFrame(BATCHES[0], MESSAGE_SCHEMA)
    counts = [first_deliveries(rows, ["value"], f"{work}/ledger", batch).count() for batch in (3, 3, 4)]
    assert counts == [2, 2, 0]


def kept_plan(rows):
    """The plan of persisted rows, from the last step down to the scan."""
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_the_first_batch_is_kept_once_and_not_compared(spark, work):
    fresh = first_deliveries(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/in"), ["value"], f"{work}/ledger", 0)
    assert kept_plan(fresh).count("InMemoryRelation") == 1 and "Join" not in kept_plan(fresh)
    assert sorted(bytes(r["value"]).decode() for r in fresh.collect()) == VALUES


def test_handled_messages_leave_before_copies_are_removed(spark, work):
    frame = lambda rows: spark.createDataFrame(rows, MESSAGE_SCHEMA)
    first_deliveries(frame([message(b"a", 1), message(None, 70000)]), ["value"], f"{work}/ledger", 0)
    again = [message(b"a", 1), message(None, 70000), message(None, 2), message(None, 2), message(b"", 1, partition=1)]
    fresh = first_deliveries(frame(again * 2), ["value"], f"{work}/ledger", 1)
    assert kept_plan(fresh).index("HashAggregate") < kept_plan(fresh).index("Join")
    assert sorted((r["partition"], r["offset"], r["value"]) for r in fresh.collect()) == [(0, 2, None), (1, 1, b"")]
    assert first_deliveries(frame([]), ["value"], f"{work}/ledger", 2).count() == 0


def test_delivery_splits_a_message_once(spark, work):
    plans, rows = [], []

    def relational(df, batch):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        rows.extend(map(tuple, df.collect()))
    spark.createDataFrame([message(v, i) for i, v in enumerate([None, b"", b"+07 n e more ", b" n e", b"x n e", b"8 n"])],
                          MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{work}/odd")
    jobs.to_external_stores(spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/odd"), lambda df, batch: None, relational,
                            lambda df, batch: rows.extend(map(tuple, df.collect())), f"{work}/cp").awaitTermination()
    assert [p.count("split(") for p in plans] == [1]
    assert_bags_equal(rows, [(7, "n", "e"), ("+07", "n", "e"), ("", "n", "e"), ("x", "n", "e")])


def test_a_second_restart_has_nothing_left(spark, sf0001, work):
    assert topics.restart_from_commits_job(spark, sf0001, f"{work}/log").count() > 0
    assert topics.restart_from_commits_job(spark, sf0001, f"{work}/log").count() == 0


def test_jobs_fail_on_unexpected_results(spark, sf0001):
    with pytest.raises(BagMismatch):
        text.multiset_check(spark, sf0001, fail=True)
    kept = batch_jobs.filtered_word_count_job(spark, sf0001, "the")
    expected = spark.createDataFrame(kept.collect(), kept.schema)
    assert batch_jobs.filtered_word_count_job(spark, sf0001, "the", expected).count() == expected.count() > 0
    with pytest.raises(BagMismatch):
        batch_jobs.filtered_word_count_job(spark, sf0001, "the", expected.where("false"))
    spark.sql("CREATE DATABASE IF NOT EXISTS guarded")
    spark.sql("DROP TABLE IF EXISTS guarded.word_counts")
    spark.sql("CREATE TABLE guarded.word_counts (n BIGINT, word STRING) USING parquet")
    with pytest.raises(ValueError, match="nothing written"):
        batch_jobs.guarded_table_append_job(spark, sf0001, database="guarded")


def test_window_folders_keep_carriage_returns(spark, work):
    lines = spark.createDataFrame([("a\rb", TIME)], "value string, ts timestamp")
    batch_jobs.write_windowed_text(batch_jobs.Wn.assign_windows(lines, "ts", keep=["value"]), f"{work}/windows")
    assert [r["value"] for r in batch_jobs.read_windowed_text(spark, f"{work}/windows").collect()] == ["a\rb"]


def test_small_shuffles_of_window_reports(spark, sf0001):
    """No message value or line text goes through a shuffle that only counts."""
    plan = topics.messages_per_window(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [x for x in plan.split("\n") if "Exchange hashpartitioning" in x]
    assert exchanges and all("value#" not in x for x in exchanges)
