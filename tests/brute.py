"""Plain-Python statements of query results, for checks DuckDB cannot express
(it rejects invalid UTF-8, which these queries must repair)."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import regex

WORD = re.compile(r"[a-zA-Z']+")
ID = re.compile(r"[+-]?[0-9]+")
TEN_MIN_US = 600_000_000


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def fields(text):
    return None if text is None else text.rstrip(" ").split(" ")


def int_id(text):
    if text is None or not ID.fullmatch(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def distinct_messages(folder, topics=None):
    seen = {}
    for r in rows(folder, "topic_messages"):
        if topics and r["topic"] not in topics:
            continue
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def us(t: dt.datetime) -> int:
    return int(round(t.timestamp() * 1_000_000))


def window_of(t):
    start = us(t) // TEN_MIN_US * TEN_MIN_US
    return start, start + TEN_MIN_US


def well_formed(value_bytes):
    f = fields(decode(value_bytes))
    if f is None or len(f) < 3:
        return None
    i = int_id(f[0])
    return None if i is None else (i, f[1], f[2])


def kafka_decode(folder, topic="user-records"):
    return [(r["partition"], r["offset"], decode(r["key"]), decode(r["value"]))
            for r in distinct_messages(folder, {topic})]


def latest_record_per_id(folder):
    best = {}
    for r in distinct_messages(folder, {"user-records"}):
        w = well_formed(r["value"])
        if w is None:
            continue
        order = (r["offset"], r["partition"])
        if w[0] not in best or order > best[w[0]][0]:
            best[w[0]] = (order, w)
    return [(i, w[1], w[2], o[1], o[0]) for i, (o, w) in best.items()]


def distinct_ids_per_window(folder):
    per = {}
    for r in distinct_messages(folder, {"user-records"}):
        w = well_formed(r["value"])
        if w is None:
            continue
        per.setdefault(window_of(r["timestamp"]), []).append(w[0])
    return [(s, e, len(ids), len(set(ids))) for (s, e), ids in per.items()]


def quarantine(folder):
    out = []
    for r in distinct_messages(folder, {"user-records", "user-records-retry"}):
        v = r["value"]
        reason = None
        if v is None:
            reason = "null_value"
        else:
            try:
                bytes(v).decode("utf-8")
                valid = True
            except UnicodeDecodeError:
                valid = False
            f = fields(decode(v))
            if not valid:
                reason = "invalid_utf8"
            elif len(f) < 3:
                reason = "too_few_fields"
            elif int_id(f[0]) is None:
                reason = "bad_id"
        if reason:
            out.append((r["topic"], r["partition"], r["offset"], decode(v), reason))
    return out


def resume(folder):
    done = {}
    for c in rows(folder, "offset_commits"):
        if c["committed_at"] is None:
            continue
        k = (c["topic"], c["partition"])
        if k not in done or c["batch_id"] > done[k][0]:
            done[k] = (c["batch_id"], c["end_offset"])
    out = []
    for r in distinct_messages(folder):
        k = (r["topic"], r["partition"])
        if k not in done or r["offset"] >= done[k][1]:
            out.append((r["topic"], r["partition"], r["offset"], decode(r["value"])))
    return out


def person_rows(folder, need_nonempty_id=False):
    """Decoded person fields of each distinct user-records message with >= 3 fields."""
    out = []
    for r in distinct_messages(folder, {"user-records"}):
        f = fields(decode(r["value"]))
        if f is None or len(f) < 3 or (need_nonempty_id and f[0] == ""):
            continue
        out.append((r["offset"], r["partition"], f[0], f[1], f[2]))
    return out


def live_cells(versions):
    cells = {}
    for v in versions:
        k = (bytes(v["row_key"]), v["family"], v["qualifier"])
        put, dele = cells.get(k, (None, None))
        if v["kind"] == "Put":
            value = None if v["value"] is None else bytes(v["value"])
            cand = (us(v["version"]), value is not None, value or b"")
            put = cand if put is None or cand > put else put
        else:
            t = us(v["version"])
            dele = t if dele is None or t > dele else dele
        cells[k] = (put, dele)
    return {k: (p[2] if p[1] else None) for k, (p, d) in cells.items()
            if p is not None and (d is None or p[0] > d)}


def stream_wide_column(folder):
    live = live_cells(rows(folder, "cell_versions"))
    best = {}
    for off, part, rid, name, email in person_rows(folder, need_nonempty_id=True):
        if rid not in best or (off, part) > best[rid][0]:
            best[rid] = ((off, part), name, email)
    for rid, (_, name, email) in best.items():
        live[(rid.encode(), "info", "name")] = name.encode()
        live[(rid.encode(), "info", "email")] = email.encode()
    return [(k[0], k[1], k[2], v) for k, v in live.items()]


def word_counts(texts, pattern=WORD):
    c = Counter()
    for t in texts:
        if t is not None:
            c.update(pattern.findall(t))
    return c


def unicode_word_counts(folder):
    pat = regex.compile(r"[\p{L}']+")
    return word_counts((unicodedata.normalize("NFC", r["value"]) for r in rows(folder, "text_lines")), pat)
