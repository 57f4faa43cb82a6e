"""Streams over several micro-batches: restarts, watermarks and chains."""

import datetime as dt
import time

from pyspark.sql import functions as F

from flumen.plans import chain
from flumen.session import scratch_dir
from flumen.sinks.cells import CellStore
from flumen.sources.kafka import MESSAGE_SCHEMA
from flumen.streaming import jobs
from flumen.streaming.counters import counter_totals

UTC = dt.timezone.utc
LINES = "line_id bigint, ts timestamp, arrived_at timestamp, value string"


def _write_files(spark, folder, batches, schema):
    # file streams take files in modification-time order; space the writes so the order is certain
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={i}")
        time.sleep(1.1)


def _stream(spark, folder, schema):
    return (spark.readStream.schema(spark.createDataFrame([], schema).schema)
            .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(folder))


def test_running_count_survives_restart(spark):
    work = scratch_dir(spark, "t-running")
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    batches = [[(1, t, t, "a b a"), (1, t, t, "a b a")], [(2, t, t, "b c")]]
    _write_files(spark, f"{work}/in", batches[:1], LINES)
    jobs.running_word_counts(_stream(spark, f"{work}/in", LINES), f"{work}/out", f"{work}/cp").awaitTermination()
    first = {r["word"]: r["n"] for r in jobs.read_running_counts(spark, f"{work}/out").collect()}
    assert first == {"a": 4, "b": 2}
    _write_files(spark, f"{work}/in2", batches[1:], LINES)
    spark.read.parquet(f"{work}/in2").write.mode("append").parquet(f"{work}/in/part=1")
    jobs.running_word_counts(_stream(spark, f"{work}/in", LINES), f"{work}/out", f"{work}/cp").awaitTermination()
    second = {r["word"]: r["n"] for r in jobs.read_running_counts(spark, f"{work}/out").collect()}
    assert second == {"a": 4, "b": 3, "c": 1}
    jobs.running_word_counts(_stream(spark, f"{work}/in", LINES), f"{work}/out", f"{work}/cp").awaitTermination()
    assert {r["word"]: r["n"] for r in jobs.read_running_counts(spark, f"{work}/out").collect()} == second


def test_windowed_stream_emits_closed_windows_and_drops_late_lines(spark):
    work = scratch_dir(spark, "t-wstream")
    t = lambda m: dt.datetime(2026, 3, 2, 0, m, tzinfo=UTC)
    batches = [[(1, t(1), t(1), "x y"), (2, t(2), t(2), "x"), (6, t(2), t(2), " \t")],
               [(3, t(25), t(25), "z")],
               [(5, t(31), t(31), "w")],
               [(4, t(3), t(32), "late")]]
    _write_files(spark, f"{work}/in", batches, LINES)
    q = jobs.windowed_counts(_stream(spark, f"{work}/in", LINES), f"{work}/out", f"{work}/cp")
    q.awaitTermination()
    jobs.blank_line_counter(_stream(spark, f"{work}/in", LINES), f"{work}/counters", f"{work}/cp2").awaitTermination()
    assert counter_totals(spark, f"{work}/counters") == {"emptyLines": 1}
    got = sorted((r["window_start"].minute, r["word"], r["n"]) for r in spark.read.parquet(f"{work}/out").collect())
    # a row is late against the previous batch's watermark: the line at 00:03 arrives after 00:31
    # was seen and is dropped; [00:30, 00:40) is still open when the input ends
    assert got == [(0, "x", 2), (0, "y", 1), (20, "z", 1)]


def test_wide_column_stream_replay_leaves_same_store(spark):
    work = scratch_dir(spark, "t-cells-replay")
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(b"1", b"1 a x", "user-records", 0, 5, t, 0), (b"1", b"1 b y", "user-records", 1, 3, t, 0),
            (None, b"bad", "user-records", 0, 6, t, 0), (None, None, "user-records", 0, 7, t, 0)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{work}/in")
    store = CellStore(spark, f"{work}/store")
    src = lambda: spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/in")
    [q.awaitTermination() for q in jobs.to_wide_column(src(), store, f"{work}/cp1", f"{work}/q")]
    first = sorted((bytes(r["row_key"]), r["qualifier"], bytes(r["value"])) for r in store.live().collect())
    assert first == [(b"1", "email", b"x"), (b"1", "name", b"a")]
    [q.awaitTermination() for q in jobs.to_wide_column(src(), store, f"{work}/cp2", f"{work}/q")]
    again = sorted((bytes(r["row_key"]), r["qualifier"], bytes(r["value"])) for r in store.live().collect())
    assert again == first
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{work}/q").collect())
    # the replayed batch 0 replaced its own quarantine output instead of adding to it
    assert reasons == ["null_value", "too_few_fields"]


def test_configured_chains(spark, sf001):
    words = chain.stage_chain_job(spark, sf001, "files_word_count")
    counts = {r["value"] for r in words.collect()}
    assert "the: " + str(spark.read.parquet(f"{sf001}/text_lines.parquet")
                          .select(F.explode(F.regexp_extract_all("value", F.lit("[a-zA-Z']+"), 0)).alias("w"))
                          .where("w = 'the'").count()) in counts
    cells = chain.stage_chain_job(spark, sf001, "files_to_cells")
    assert cells.count() > 0
    docs = chain.stage_chain_job(spark, sf001).collect()
    lines = spark.read.parquet(f"{sf001}/record_lines.parquet")
    assert len(docs) > lines.count()


def test_windowed_stream_writes_each_window_folder_once(spark):
    from flumen.sinks.text import parse_count_lines, read_windowed_text
    work = scratch_dir(spark, "t-wfolders")
    t = lambda m: dt.datetime(2026, 3, 2, 0, m, tzinfo=UTC)
    batches = [[(1, t(1), t(1), "x y"), (2, t(2), t(2), "x")], [(3, t(25), t(25), "z")], [(5, t(41), t(41), "w")]]
    _write_files(spark, f"{work}/in", batches, LINES)
    jobs.windowed_count_folders(_stream(spark, f"{work}/in", LINES), f"{work}/out", f"{work}/cp").awaitTermination()
    rows = lambda: sorted((r["window_start"].minute, r["word"], r["n"])
                          for r in parse_count_lines(read_windowed_text(spark, f"{work}/out")).collect())
    first = rows()
    assert first == [(0, "x", 2), (0, "y", 1), (20, "z", 1)]
    # a rerun from scratch replays every batch into the same folders: nothing is added
    jobs.windowed_count_folders(_stream(spark, f"{work}/in", LINES), f"{work}/out", f"{work}/cp2").awaitTermination()
    assert rows() == first


def test_text_files_as_batch_and_stream(spark):
    from flumen.sources.text import text_scan, text_stream
    work = scratch_dir(spark, "t-textfiles")
    spark.createDataFrame([("b a\r",), ("",), ("a",)], "value string").coalesce(1).write.text(f"{work}/in/one")
    time.sleep(1.1)
    spark.createDataFrame([("c a",)], "value string").coalesce(1).write.text(f"{work}/in/two")
    scanned = text_scan(spark, f"{work}/in/*/*.txt", with_path=True).collect()
    assert sorted(r["value"] for r in scanned) == ["", "a", "b a\r", "c a"]
    assert {r["path"].rsplit("/", 2)[-2] for r in scanned} == {"one", "two"}
    lines = text_stream(spark, f"{work}/in", max_files_per_trigger=1, recursive=True)
    jobs.running_word_counts(lines, f"{work}/out", f"{work}/cp").awaitTermination()
    assert {r["word"]: r["n"] for r in jobs.read_running_counts(spark, f"{work}/out").collect()} == {"a": 3, "b": 1, "c": 1}


def test_wide_column_stream_winner_holds_across_batches(spark):
    work = scratch_dir(spark, "t-cells-batches")
    t = dt.datetime(2026, 3, 2, tzinfo=UTC)
    first = [(b"7", b"7 late-offset x", "user-records", 0, 900, t, 0)]
    second = [(b"7", b"7 early-offset y", "user-records", 3, 100, t, 0),
              (b"8", b"8 only z", "user-records", 3, 101, t, 0)]
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{work}/in/part={i}")
        time.sleep(1.1)
    store = CellStore(spark, f"{work}/store")
    src = (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1")
           .option("recursiveFileLookup", "true").parquet(f"{work}/in"))
    queries = jobs.to_wide_column(src, store, f"{work}/cp")
    [q.awaitTermination() for q in queries]
    assert sum(1 for p in queries[0].recentProgress if p["numInputRows"] > 0) == 2
    live = sorted((bytes(r["row_key"]), r["qualifier"], bytes(r["value"])) for r in store.live().collect())
    # the message at offset 900 outranks the one at offset 100 that arrived later
    assert live == [(b"7", "email", b"x"), (b"7", "name", b"late-offset"),
                    (b"8", "email", b"z"), (b"8", "name", b"only")]
