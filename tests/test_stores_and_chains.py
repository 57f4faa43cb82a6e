"""External stores written through Spark, configured chains, repaired windows and printed lines.

Messages and lines are made up for the tests.
"""

import json
import os
import subprocess
import sys
import textwrap
import uuid

import pytest

from flumen.plans import chain, jobs
from flumen.session import scratch_dir
from flumen.sinks.stores import register_store
from flumen.sinks.text import add_to_windows, parse_count_lines, read_windowed_text, write_windowed_text
from tests import brute as B
from tests.compare import assert_bags_equal
from tests.test_restarts import DAY, Topic, message

COUNTS = "window_start timestamp, window_end timestamp, word string, n bigint"


class FolderClient:
    """A stand-in for a database that can hold rows back, made up for the test."""

    def __init__(self, folder):
        self.folder = folder

    def stage(self, part, rows):
        with open(f"{self.folder}/{part}-{uuid.uuid4().hex}", "w") as file:
            json.dump(rows, file)
        if any("refused" in row for row in rows):
            raise ValueError("the store refuses a row")

    def _staged(self, parts):
        return [f"{self.folder}/{name}" for name in os.listdir(self.folder) if name.split("-")[0] in parts]

    def publish(self, parts, batch_id):
        rows = [row for path in self._staged(parts) for row in json.load(open(path))]
        with open(f"{self.folder}/shown-{uuid.uuid4().hex if batch_id is None else batch_id}", "w") as file:
            json.dump(rows, file)
        self.discard(parts)

    def discard(self, parts):
        for path in self._staged(parts):
            os.remove(path)

    def close(self):
        pass

    def shown(self):
        return sorted(tuple(row) for name in os.listdir(self.folder) if name.startswith("shown")
                      for row in json.load(open(f"{self.folder}/{name}")))

    def left(self):
        return [name for name in os.listdir(self.folder) if not name.startswith("shown")]


def test_a_store_shows_all_of_a_write_or_nothing(spark, tmp_path):
    folder = str(tmp_path / "store")
    os.makedirs(folder)
    register_store(spark, "folder_store", lambda: FolderClient(folder), batch_size=2)
    rows = [(str(i), f"n{i}") for i in range(7)]
    frame = lambda rows: spark.createDataFrame(rows, "id string, name string").repartition(3)
    frame(rows).write.format("folder_store").mode("append").save()
    assert FolderClient(folder).shown() == rows and not FolderClient(folder).left()
    with pytest.raises(Exception, match="refuses"):
        frame([*rows, ("8", "refused")]).write.format("folder_store").mode("append").save()
    assert FolderClient(folder).shown() == rows and not FolderClient(folder).left()


def test_a_stream_fills_a_store_batch_by_batch(spark, tmp_path):
    folder, source = str(tmp_path / "store"), str(tmp_path / "in")
    os.makedirs(folder)
    register_store(spark, "stream_store", lambda: FolderClient(folder))

    def run(rows):
        spark.createDataFrame(rows, "id string, name string").coalesce(1).write.mode("append").parquet(source)
        query = (spark.readStream.schema("id string, name string").parquet(source).writeStream.format("stream_store")
                 .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
        query.awaitTermination()
    run([("1", "a"), ("1", "a")])
    run([("2", "b")])
    with pytest.raises(Exception, match="refuses"):
        run([("3", "c"), ("4", "refused")])
    assert FolderClient(folder).shown() == [("1", "a"), ("1", "a"), ("2", "b")] and not FolderClient(folder).left()


def test_a_chain_merges_topic_and_text_files_once(spark):
    work = scratch_dir(spark, "t-chain")
    topic = Topic(spark, f"{work}/tables")
    topic.folder = f"{work}/tables/topic_messages.parquet"
    topic.add(message(b"1 a x", 1), message(b"1 a x", 1), message(b"bad", 2), message(None, 3), message(b" b y more", 4))
    lines = ["1 a x", "1 a x", "", "2 c\r z  "]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{work}/files/sub")
    sources = [{"kind": "topic", "topic": "user-records"}, {"kind": "text", "path": f"{work}/files"}]
    expected = [("1", "a", "x")] * 3 + [("", "b", "y"), ("2", "c\r", "z")]
    for i, order in enumerate((sources, sources[::-1])):
        config = {"name": "merge", "streaming": True, "sources": order, "steps": ["print", "to_documents"], "sink": {"kind": "documents"}}
        for _ in range(2):
            found = chain.stage_chain_job(spark, f"{work}/tables", "merge", [config], f"{work}/{i}")
            assert_bags_equal(found.collect(), expected)
            topic.add(message(b"1 a x", 1))  # comes again before the second run
        aside = spark.read.parquet(f"{work}/{i}/out-set-aside")
        assert sorted("null" if r["value"] is None else r["value"] for r in aside.collect()) == ["", "bad", "null"]
    with pytest.raises(ValueError, match="for a stream"):
        chain.run_chain(spark, work, config | {"steps": ["count_words"]}, f"{work}/x", f"{work}/y")


def test_the_first_batch_of_a_chain_is_not_compared_with_earlier_ones(spark, monkeypatch):
    work, plans = scratch_dir(spark, "t-chain-plan"), []
    topic = Topic(spark, f"{work}/tables")
    topic.folder = f"{work}/tables/topic_messages.parquet"
    topic.add(message(b"1 a x", 1), message(b"1 a x", 1), message(None, 2))
    deliver = chain.first_deliveries

    def first_deliveries(*args):
        fresh = deliver(*args)
        plans.append(fresh._jdf.queryExecution().optimizedPlan().toString())
        return fresh
    monkeypatch.setattr(chain, "first_deliveries", first_deliveries)
    config = {"name": "load", "streaming": True, "sources": [{"kind": "topic", "topic": "user-records"}],
              "steps": ["print", "to_documents"], "sink": {"kind": "documents"}}
    found = chain.stage_chain_job(spark, f"{work}/tables", "load", [config], f"{work}/out")
    assert_bags_equal(found.collect(), [("1", "a", "x")])
    assert ["Join" in p for p in plans] == [False]


def test_chains_give_exact_rows_and_the_last_line_wins_a_cell(spark, odd):
    records = [(r["path"], r["line_no"], B.fields(r["value"])) for r in B.rows(odd, "record_lines")]
    last = {}
    for path, line, fields in records:
        if len(fields) >= 3 and fields[0]:
            last[fields[0]] = max(last.get(fields[0], ()), (path, line, fields[1], fields[2]))
    cells = [(key.encode(), "info", name, value.encode()) for key, row in last.items()
             for name, value in zip(("name", "email"), row[2:])]
    found = chain.stage_chain_job(spark, odd, "files_to_cells").select("row_key", "family", "qualifier", "value")
    assert_bags_equal(found.collect(), cells)
    documents = [tuple(f[:3]) for _, _, f in records if len(f) >= 3]
    documents += [tuple(x[2:]) for x in B.person_rows(odd)]
    assert_bags_equal(chain.stage_chain_job(spark, odd).collect(), documents)


def test_late_lines_change_only_their_windows(spark):
    work = scratch_dir(spark, "t-repair")
    local, minute = f"{work}/windows".replace("file:", ""), 60
    at = lambda m: DAY.replace(hour=0, minute=m)
    window = lambda m: (at(m), at(m + 10))
    published = [(*window(0), "a", 2), (*window(10), "a", 1), (*window(10), "b", 1)]
    lines = spark.createDataFrame(published, COUNTS).selectExpr("*", "concat_ws(': ', word, n) AS line")
    write_windowed_text(lines, f"{work}/windows", col="line")
    times = lambda: {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, files in os.walk(local) for f in files if "window=" in d}
    before = times()
    added = spark.createDataFrame([(*window(10), "a", 2), (*window(10), "c", 1), (*window(30), "d", 1)], COUNTS)
    for _ in range(2):  # the second time completes a run that stopped
        changed = add_to_windows(added, f"{work}/windows", f"{work}/repair")
        assert_bags_equal(changed.collect(), [(*window(10), "a", 1, 3), (*window(10), "c", 0, 1), (*window(30), "d", 0, 1)])
        assert_bags_equal(parse_count_lines(read_windowed_text(spark, f"{work}/windows")).collect(),
                          [published[0], (*window(10), "a", 3), (*window(10), "b", 1), (*window(10), "c", 1), (*window(30), "d", 1)])
    after = times()
    kept = {path for path in before if after.get(path) == before[path]}
    assert kept == {path for path in before if "T000000-" in path}


def test_late_window_repair_over_all_lines(spark, odd):
    published, corrected = {}, {}
    for r in {r["line_id"]: r for r in B.rows(odd, "timed_lines")}.values():
        for word in B.WORD.findall(r["value"]) if r["ts"] else ():
            key = (*B.window_of(r["ts"]), word)
            corrected[key] = corrected.get(key, 0) + 1
            published[key] = published.get(key, 0) + (B.us(r["arrived_at"]) < key[1])
    assert_bags_equal(jobs.late_window_repair_job(spark, odd).collect(),
                      [(*key, published[key], n) for key, n in corrected.items() if n > published[key]])


def test_a_second_append_returns_its_own_rows(spark, sf0001):
    first = jobs.guarded_table_append_job(spark, sf0001, database="appended_twice").count()
    second = jobs.guarded_table_append_job(spark, sf0001, database="appended_twice")
    assert second.count() == first == second.select("word").distinct().count()
    assert spark.table("appended_twice.word_counts").count() % first == 0


PRINTING = """
import sys, tempfile
from pyspark.sql import functions as F
from flumen.session import build_session, ensure_checkpoint_dir
from flumen.sinks.console import print_lines, print_tap
from flumen.streaming import jobs
from flumen.sources.kafka import MESSAGE_SCHEMA
spark = build_session(master="local[2]", shuffle_partitions=2)
ensure_checkpoint_dir(spark, sys.argv[1])
lines = spark.createDataFrame([("one",), (None,), ("",), ("zwei é",)] + [("many",)] * 50, "value string").repartition(3)
print_lines(lines)
assert print_tap(lines.where("value = 'one'").withColumn("value", F.lit("tapped"))).collect()[0]["value"] == "tapped"
spark.createDataFrame([(None, b"streamed \\xff", "t", 0, 1, None, 0), (None, None, "t", 0, 2, None, 0)], MESSAGE_SCHEMA).write.parquet(sys.argv[1] + "/in")
jobs.console(spark.readStream.schema(MESSAGE_SCHEMA).parquet(sys.argv[1] + "/in"), sys.argv[1] + "/cp").awaitTermination()
"""


def test_printed_lines(tmp_path):
    """Tasks print, so the lines are read from the output of a process of its own."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(PRINTING), str(tmp_path)], cwd=root, timeout=300,
                          stdout=subprocess.PIPE, stderr=subprocess.STDOUT, env=os.environ | {"PYTHONIOENCODING": "utf-8"})
    assert done.returncode == 0, done.stdout.decode()[-2000:]
    printed = done.stdout.decode().split("\n")
    wanted = {"one": 1, "zwei é": 1, "many": 50, "tapped": 1, "streamed �": 1, "null": 2}
    assert {line: printed.count(line) for line in wanted} == wanted
