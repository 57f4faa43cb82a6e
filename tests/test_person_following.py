"""Jobs that follow persons through topics, logs and stores, and trending words, against plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from flumen.operators.asof import last_before
from flumen.plans import people, windows
from flumen.session import scratch_dir
from flumen.sinks.keyed import KeyedTable
from tests import brute as B
from tests.compare import assert_bags_equal


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_audit_lines_name_their_user(spark, folder):
    records = defaultdict(list)
    for r in B.distinct_messages(folder, {"user-records"}):
        if fields := B.well_formed(r["value"]):
            records[fields[0]].append((r["timestamp"], r["offset"], r["partition"], *fields[1:]))
    expected = []
    for r in B.distinct_messages(folder, {"audit-lines"}):
        value = B.decode(r["value"])
        user = re.search("user ([0-9]+)", value or "", re.ASCII)
        user = B.int_id(user[1]) if user else None
        last = max((x for x in records[user] if x[0] <= r["timestamp"]), default=(None,) * 5)
        expected.append((r["partition"], r["offset"], r["timestamp"], value, user, *last[3:]))
    assert_bags_equal(people.audit_enrichment_job(spark, folder).collect(), expected)


def test_dead_letters_find_the_next_good_message(spark, folder):
    good, dead = defaultdict(list), []
    for r in B.distinct_messages(folder, {"user-records", "user-records-retry"}):
        place = (r["topic"], r["partition"], r["offset"])
        if r["value"] is not None and B.well_formed(r["value"]):
            good[r["key"]].append((r["timestamp"], *place))
        elif r["value"] is not None:
            dead.append((*place, r["key"], r["timestamp"]))
    expected = [(*d[:4], *min((g for g in good[d[3]] if d[3] is not None and g[0] > d[4]), default=(None,) * 4)[1:]) for d in dead]
    assert_bags_equal(people.dead_letter_recovery_job(spark, folder).collect(), expected)


@pytest.mark.parametrize("strict", [False, True])
def test_last_event_before_a_point(spark, strict):
    points = [(k, t) for k in ("a", "b", None) for t in range(0, 50, 3)]
    events = [("a", t, f"a{t}") for t in (-20, 3, 4, 30)] + [("b", 48, "b48")]
    found = last_before(spark.createDataFrame(points, "k string, at long"),
                        spark.createDataFrame(events, "k string, at long, name string").selectExpr("k", "at", "struct(name) AS event"),
                        "k", strict, span=10)
    best = lambda k, t: max(((e[1], e[2]) for e in events if e[0] == k and (e[1] < t or e[1] == t and not strict)), default=(0, None))[1]
    assert_bags_equal(found.select("k", "at", "event.name").collect(), [(k, t, best(k, t)) for k, t in points])


def test_ids_that_share_emails_are_one_person(spark, folder):
    ids = defaultdict(set)
    for r in B.distinct_messages(folder, {"user-records"}):
        if fields := B.well_formed(r["value"]):
            ids[fields[0]].add(re.sub("[A-Z]", lambda m: m[0].lower(), fields[2]))
    person = {i: i for i in ids}
    by_email = defaultdict(set)
    for i, emails in ids.items():
        for email in emails:
            by_email[email if "@" in email else (i, email)].add(i)
    changed = True
    while changed:
        changed = False
        for linked in by_email.values():
            least = min(person[i] for i in linked)
            for i in linked:
                changed |= person[i] != least
                person[i] = least
    sizes = Counter(person.values())
    assert_bags_equal(people.person_identity_groups_job(spark, folder).collect(), [(i, p, sizes[p]) for i, p in person.items()])


def test_deleted_persons_are_erased_everywhere(spark, folder):
    newest = {}
    for r in B.distinct_messages(folder, {"user-records"}):
        if (i := B.int_id(B.decode(r["key"]))) is not None:
            newest[i] = max(newest.get(i, (-1,)), (r["offset"], r["partition"], r["value"] is None))
    erased = {i for i, last in newest.items() if last[2]}
    lines = [(r, B.int_id(re.match(r"[ \t]*([^ \t]*)", r["value"])[1])) for r in B.rows(folder, "record_lines")]
    rows = [(r, r["id"]) for r in B.rows(folder, "people_rows")]
    cells = [(r, B.int_id(B.decode(r["row_key"]))) for r in B.rows(folder, "cell_versions")]
    places = [Counter(i for _, i in held if i in erased) for held in (lines, rows, cells)]
    table = KeyedTable(spark, scratch_dir(spark, "t-people"), "id int, name string, email string", "id", buckets=4)
    table.load(spark.read.parquet(f"{folder}/people_rows.parquet").select("id", "name", "email"))
    out = scratch_dir(spark, "t-erasure")
    assert_bags_equal(people.person_erasure_job(spark, folder, table, out).collect(), [(i, *(p[i] for p in places)) for i in erased])
    assert_bags_equal(table.read().collect(), [(r["id"], r["name"], r["email"]) for r, i in rows if i not in erased])
    assert spark.read.parquet(f"{out}/cells").count() == sum(i not in erased for _, i in cells)
    left = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{out}/files")
    assert_bags_equal(left.collect(), [(r["value"],) for r, i in lines if i not in erased])


@pytest.mark.parametrize("back,least,factor", [(6, 5, 3), (2, 1, 1)])
def test_trending_words(spark, folder, back, least, factor):
    counts, step = Counter(), B.TEN_MIN_US
    lines = [r for r in {r["line_id"]: r for r in B.rows(folder, "timed_lines")}.values() if r["ts"]]
    for r in lines:
        counts.update((B.window_of(r["ts"])[0], word) for word in B.WORD.findall(r["value"]))
    first, expected = min(B.window_of(r["ts"])[0] for r in lines), []
    for (start, word), n in counts.items():
        before = sum(counts.get((start - i * step, word), 0) for i in range(1, back + 1))
        if start - first >= back * step and n >= least and n * back >= factor * before:
            expected.append((start, word, n, before))
    assert_bags_equal(windows.trending_words_job(spark, folder, back=back, least=least, factor=factor).collect(), expected)
