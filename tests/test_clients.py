"""Client-based writers to external stores, driven with a recording client."""

import json
import os
import uuid

from flumen.operators.records import to_cells_derived
from flumen.session import scratch_dir
from flumen.sinks.cells import write_with_client
from flumen.sinks.documents import insert_with_client


class RecordingClient:
    """A stand-in for a database client, made up for the test: it appends every
    call it receives to a file, one JSON line per call."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.out = open(self.path, "a")

    def put(self, rows):
        self.out.write(json.dumps([[r[0].decode(), r[1], r[2], r[3].decode()] for r in rows]) + "\n")

    def insert_many(self, docs):
        self.out.write(json.dumps(docs) + "\n")

    def close(self):
        self.out.close()


def calls(folder):
    out = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            out += [json.loads(line) for line in f]
    return out


def local(path):
    return path.replace("file:", "")


def test_cells_sent_once_per_cell_in_batches(spark):
    folder = local(scratch_dir(spark, "t-client-cells"))
    os.makedirs(folder)
    kv = spark.createDataFrame([("1", "a", 0), ("1", "b", 5), ("2", "c", 1)], "key string, value string, seq bigint")
    write_with_client(to_cells_derived(kv, "x.test"), lambda: RecordingClient(folder), batch_size=2)
    sent = [tuple(c) for batch in calls(folder) for c in batch]
    assert all(len(batch) <= 2 for batch in calls(folder))
    assert sorted(sent) == sorted([("1", "info", "name", "b"), ("1", "info", "email", "b@x.test"),
                                   ("2", "info", "name", "c"), ("2", "info", "email", "c@x.test")])


def test_documents_inserted_as_new(spark):
    folder = local(scratch_dir(spark, "t-client-docs"))
    os.makedirs(folder)
    docs = spark.createDataFrame([("1", "a", "x"), ("1", "a", "x")], "id string, name string, email string")
    insert_with_client(docs, lambda: RecordingClient(folder))
    sent = [d for batch in calls(folder) for d in batch]
    assert sent == [{"id": "1", "name": "a", "email": "x"}] * 2
