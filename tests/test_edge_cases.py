"""Small hand-built inputs for the exact semantics of each step, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flumen.functions.binary import utf8_text
from flumen.functions.text import is_blank
from flumen.operators import cells as C
from flumen.operators import records as R
from flumen.operators import sets
from flumen.operators import topics as K
from flumen.operators import windows as Wn
from flumen.operators import words as W
from flumen.operators.checks import BagMismatch, assert_same_bag, bag_differences
from flumen.session import scratch_dir
from flumen.sinks.cells import CellStore
from flumen.sinks.documents import DocumentCollection
from flumen.sinks.relational import append_by_position, append_once, create_table
from flumen.sinks.text import read_windowed_text, write_windowed_text

UTC = dt.timezone.utc


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def words_of(spark, *values):
    return sorted(r["word"] for r in W.tokenize(lines(spark, *values)).collect())


def test_tokenizer_trims_and_skips_blank_lines(spark):
    assert words_of(spark, " some  input  words ") == ["input", "some", "words"]
    assert words_of(spark, " ") == []
    assert words_of(spark, " some ", " input", " words") == ["input", "some", "words"]


def test_words_keep_apostrophes_and_split_elsewhere(spark):
    assert words_of(spark, "don't 'tis '") == sorted(["don't", "'tis", "'"])
    assert words_of(spark, "café a1b x_y Hi hi") == sorted(["caf", "a", "b", "x", "y", "Hi", "hi"])
    assert words_of(spark, None, "", "’quoted’") == ["quoted"]


def test_formatted_counts_of_short_lines(spark):
    df = lines(spark, "hi there", "hi", "hi sue bob", "hi sue", "", "bob hi")
    got = sorted(r["line"] for r in W.format_counts(W.count_words(df)).collect())
    assert got == sorted(["hi: 5", "there: 1", "sue: 2", "bob: 2"])


def test_blank_lines(spark):
    df = lines(spark, "", " ", "\t", "\x01 \x1f", "123", " ", "　", "a", None)
    got = [r["b"] for r in df.select(is_blank("value").alias("b")).collect()]
    assert got == [True, True, True, True, False, False, False, False, None]
    assert W.blank_line_count(df).collect()[0]["emptyLines"] == 4


def test_whole_word_filter(spark):
    counts = spark.createDataFrame([("stomach", 1), ("stomachs", 2), ("Stomach", 3), ("Flourish", 4),
                                    ("FLOURISH", 5), ("stomach\n", 6)], "word string, n bigint")
    kept = sorted(r["word"] for r in W.regex_filter(counts, "Flourish|stomach").collect())
    assert kept == ["Flourish", "stomach"]
    m = W.match_counts(counts, "Flourish|stomach").collect()[0]
    assert (m["matchedWords"], m["unmatchedWords"]) == (2, 4)


def test_record_splitting(spark):
    df = lines(spark, "1 a b", "1 a b c", "1  a b", " 1 a", "1 a", "1 a ", "", "1\ta\tb", None, "1 a b   ")
    got = [tuple(r) for r in R.split_records(df).collect()]
    assert got == [("1", "a", "b", True), ("1", "a", "b", True), ("1", "", "a", True), ("", "1", "a", True),
                   (None, None, None, False), (None, None, None, False), (None, None, None, False),
                   (None, None, None, False), (None, None, None, False), ("1", "a", "b", True)]


def test_typed_ids(spark):
    ids = ["007", "+7", "-7", "x", "7.0", "2147483648", "7\t", "", "-2147483648", "٧"]
    df = lines(spark, *[f"{i} n e" for i in ids])
    got = {r["id"] for r in R.to_typed_rows(df).collect()}
    assert got == {7, -7, -2147483648}


def test_documents_keep_values_literal(spark):
    df = lines(spark, '1 a"b c', '2 {"x":1} \\e')
    docs = R.to_documents(df).collect()
    import json
    assert [json.loads(d["json"]) for d in docs] == [{"id": "1", "name": 'a"b', "email": "c"},
                                                     {"id": "2", "name": '{"x":1}', "email": "\\e"}]


def test_invalid_utf8_becomes_replacement(spark):
    df = spark.createDataFrame([(b"a\xff",), (b"\xe2\x82",), (None,)], "v binary")
    assert [r[0] for r in df.select(utf8_text("v")).collect()] == ["a�", "�", None]


def test_cells_and_derived_cells(spark):
    df = lines(spark, "007 Ann ann@x", " 1 a", "1 a")
    rows = R.to_cells(df).collect()
    assert len(rows) == 1 and bytes(rows[0]["row_key"]) == b"007"
    assert [(c["family"], c["qualifier"], bytes(c["value"])) for c in rows[0]["cells"]] == [
        ("info", "name", b"Ann"), ("info", "email", b"ann@x")]
    kv = spark.createDataFrame([("k ", "v", 1), ("k", None, 2)], "key string, value string, seq bigint")
    d = R.to_cells_derived(kv, "example.test").collect()
    assert len(d) == 1 and bytes(d[0]["row_key"]) == b"k "
    assert bytes(d[0]["cells"][1]["value"]) == b"v@example.test"
    with pytest.raises(ValueError):
        R.to_cells_derived(kv, "")


def test_latest_seq_wins_per_cell(spark):
    store = CellStore(spark, scratch_dir(spark, "t-upsert"))
    kv = spark.createDataFrame([("1", "a", 0), ("1", "b", 1)], "key string, value string, seq bigint")
    store.put(R.to_cells_derived(kv, "y"))
    live = {(bytes(r["row_key"]), r["qualifier"]): bytes(r["value"]) for r in store.live().collect()}
    assert live == {(b"1", "name"): b"b", (b"1", "email"): b"b@y"}
    store.put(R.to_cells_derived(kv, "y"))
    assert store.live().count() == 2


def test_delete_markers_hide_older_and_equal_versions(spark):
    t = lambda m: dt.datetime(2026, 3, 1, 0, m, tzinfo=UTC)
    rows = [(b"r", "info", "name", t(1), "Put", b"old"),
            (b"r", "info", "name", t(2), "DeleteColumn", None),
            (b"r", "info", "email", t(3), "Put", b"e1"),
            (b"r", "info", "email", t(3), "DeleteColumn", None),
            (b"s", "info", "name", t(1), "Put", b"a"),
            (b"s", "info", "name", t(1), "Put", b"\xff"),
            (b"s", "info", "name", t(0), "DeleteColumn", None),
            (b"s", "info", "name", t(1), "Put", b"a")]
    df = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, version timestamp, "
                                     "kind string, value binary")
    live = [(bytes(r["row_key"]), r["qualifier"], bytes(r["value"])) for r in C.live_cells(df).collect()]
    assert live == [(b"s", "name", b"\xff")]
    assert [tuple(r) for r in C.cells_to_rows(df).collect()] == [("s", "�", None)]


def test_windows_are_half_open_and_dated(spark):
    rows = [(1, dt.datetime(2026, 3, 2, 0, 9, 59, 999000, tzinfo=UTC), "a"),
            (2, dt.datetime(2026, 3, 2, 0, 10, 0, tzinfo=UTC), "b"),
            (3, dt.datetime(2026, 3, 3, 0, 5, tzinfo=UTC), "c"),
            (4, dt.datetime(2026, 3, 2, 0, 5, tzinfo=UTC), "d"),
            (5, None, "e")]
    df = spark.createDataFrame(rows, "line_id bigint, ts timestamp, value string")
    w = {r["line_id"]: (r["window_start"], r["window_end"]) for r in Wn.assign_windows(df).collect()}
    assert 5 not in w
    assert w[1][1] == w[2][0] and w[1][0] != w[2][0]
    assert w[3][0] != w[4][0]
    out = scratch_dir(spark, "t-wsink")
    write_windowed_text(Wn.assign_windows(df, keep=["value"]), out)
    back = sorted((r["window_start"], r["value"]) for r in read_windowed_text(spark, out).collect())
    assert [v for _, v in back] == ["a", "d", "b", "c"]


def test_late_lines(spark):
    t = lambda h, m, s=0: dt.datetime(2026, 3, 2, h, m, s, tzinfo=UTC)
    rows = [(1, t(0, 1), t(0, 2)), (2, t(0, 2), t(0, 10)), (3, t(0, 3), t(0, 15, 30))]
    df = spark.createDataFrame(rows, "line_id bigint, ts timestamp, arrived_at timestamp")
    r = Wn.late_lines(df).collect()[0]
    assert (r["lines"], r["late_lines"], r["max_lateness_ms"]) == (3, 2, 330_000)
    r = Wn.late_lines(df, delay_ms=60_000).collect()[0]
    assert (r["late_lines"], r["max_lateness_ms"]) == (1, 330_000)


def test_union_keeps_duplicates(spark):
    a, b = lines(spark, "x", "x"), lines(spark, "x", "y")
    assert sorted(r[0] for r in sets.union_all([a, b]).collect()) == ["x", "x", "x", "y"]


def test_bag_check(spark):
    a = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "word string, n bigint")
    e = spark.createDataFrame([("a", 1), ("c", 3)], "word string, n bigint")
    diff = sorted(tuple(r) for r in bag_differences(a, e).collect())
    assert diff == [("missing", "c", 3), ("surplus", "a", 1), ("surplus", "b", 2)]
    assert_same_bag(a, a)
    with pytest.raises(BagMismatch):
        assert_same_bag(a, e)


def test_top_words_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    assert [tuple(r) for r in W.top_words(counts, 3).collect()] == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_relational_append_binds_by_position(spark):
    loc = scratch_dir(spark, "t-rel")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS flumen_rel_t LOCATION '{loc}'")
    create_table(spark, "flumen_rel_t.people_swapped", [("name", "STRING", True), ("id", "INT", True),
                                                         ("email", "STRING", True)], loc + "/t")
    rows = spark.createDataFrame([("Ann", 1, "a@x"), ("Ann", 1, "a@x")], "n string, i int, e string")
    append_by_position(rows, "flumen_rel_t.people_swapped")
    assert spark.table("flumen_rel_t.people_swapped").count() == 2
    with pytest.raises(Exception):
        append_by_position(rows, "flumen_rel_t.missing_table")
    with pytest.raises(ValueError):
        append_by_position(rows.select("n", "i"), "flumen_rel_t.people_swapped")


def test_append_once_skips_replays(spark):
    loc = scratch_dir(spark, "t-once")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS flumen_once_t LOCATION '{loc}'")
    create_table(spark, "flumen_once_t.people", [("id", "INT", True), ("name", "STRING", True),
                                                 ("email", "STRING", True)], loc + "/people")
    batch = spark.createDataFrame([("t", 0, 1, 7, "a", "e"), ("t", 0, 1, 7, "a", "e"), ("t", 0, 2, 8, "b", "f")],
                                  "topic string, partition int, offset bigint, id int, name string, email string")
    append_once(batch, "flumen_once_t.people", loc + "/ledger", loc + "/s1")
    append_once(batch, "flumen_once_t.people", loc + "/ledger", loc + "/s2")
    assert sorted(tuple(r) for r in spark.table("flumen_once_t.people").collect()) == [(7, "a", "e"), (8, "b", "f")]


def test_documents_repeat_ids(spark):
    coll = DocumentCollection(spark, scratch_dir(spark, "t-docs"))
    docs = spark.createDataFrame([("1", "a", "x"), ("1", "b", "y")], "id string, name string, email string")
    coll.insert(docs)
    coll.insert(docs)
    assert coll.read().count() == 4


def _messages(spark, rows):
    return spark.createDataFrame(
        [(None, None, "t", p, o, dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=m), 0)
         for p, o, m in rows],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")


@pytest.mark.parametrize("bucket", [1, 3, 7, 1 << 20])
def test_offset_scans_agree_across_bucket_sizes(spark, bucket):
    # offsets with gaps, a copy, and one message an hour late
    rows = [(0, 10, 0), (0, 11, 5), (0, 14, 90), (0, 14, 90), (0, 15, 20), (0, 22, 95), (0, 23, 30),
            (1, 3, 1), (1, 9, 2), (1, 10, 0)]
    msgs = _messages(spark, rows)
    gaps = sorted(tuple(r) for r in K.offset_gaps(msgs, bucket_size=bucket).collect())
    assert gaps == [("t", 0, 12, 13, 2), ("t", 0, 16, 21, 6), ("t", 1, 4, 8, 5)]
    late = sorted((r["partition"], r["offset"], r["lateness_ms"])
                  for r in K.late_messages(msgs, 600_000, bucket_size=bucket).collect())
    assert late == [(0, 15, 70 * 60_000), (0, 23, 65 * 60_000)]


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from flumen.plans import jobs as J
    from flumen.plans import windows as Wp
    from tests.compare import spark_rows
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = (sorted(spark_rows(Wp.tumbling_window(spark, sf0001))),
               sorted(spark_rows(J.windowed_text_sink(spark, sf0001))),
               sorted(spark_rows(Wp.assign_timestamps(spark, sf0001))))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = (sorted(spark_rows(Wp.tumbling_window(spark, sf0001))),
                 sorted(spark_rows(J.windowed_text_sink(spark, sf0001))),
                 sorted(spark_rows(Wp.assign_timestamps(spark, sf0001))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def test_dated_bounds_across_daylight_saving_changes(spark):
    import datetime as dt
    from flumen.functions.time import dated_bound, parse_dated_bound
    # instants in and around the 2026 spring-forward and fall-back hours of several zones
    secs = [0, 1772934600, 1772935200, 1772938800, 1772964000, 1793491200, 1793494800, 1793498400, 4102444800]
    expected = [dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y%m%dT%H%M%S") for s in secs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["America/Los_Angeles", "Europe/London", "Australia/Lord_Howe", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([(s,) for s in secs], "s long").select(
                "s", dated_bound(F.timestamp_seconds("s")).alias("d"))
            rows = df.withColumn("back", F.unix_seconds(parse_dated_bound(F.col("d")))).collect()
            assert [r["d"] for r in rows] == expected, tz
            assert all(r["back"] == r["s"] for r in rows), tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
