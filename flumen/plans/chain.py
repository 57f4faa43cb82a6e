"""Jobs assembled from configuration: sources, an ordered list of steps, a sink.

A chain is a plain dict::

    {"name": "...", "streaming": True,
     "sources": [{"kind": "topic", "topic": "user-records", "servers": "broker:9092"},
                 {"kind": "text", "path": "/data/exports"}],
     "steps": ["print", "to_documents"],
     "sink": {"kind": "documents"}}

Source kinds:

* ``topic``: a topic of the brokers in ``servers``, or without that of the
  dump in the job's folder of tables;
* ``text``: the lines of the text files under ``path``;
* ``table``: a column (``value`` unless ``column`` says otherwise) of a table of
  the job's folder.

Sources are merged with all their rows.  Each row has its text in ``value`` and
carries where it comes from through the row-wise steps to the sink, which has
three effects: a message that a topic delivers again counts once, of several
writes to one cell always the same one wins, and a replayed micro-batch
replaces its first attempt.  With ``"streaming": true`` the sources are opened as
streams under one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.functions.binary import utf8_text
from flumen.functions.records import has_three_fields, record_fields
from flumen.operators import records as R
from flumen.operators import sets
from flumen.operators import words as W
from flumen.session import scratch_dir
from flumen.sinks.cells import CellStore
from flumen.sinks.console import print_lines, print_tap
from flumen.sinks.documents import DocumentCollection
from flumen.sinks.relational import append_by_position, load_name
from flumen.sources.kafka import POSITION, distinct_messages, messages_from_table, of_topic, read_topic
from flumen.sources.tables import read_table, stream_table
from flumen.sources.text import text_scan, text_stream
from flumen.streaming.jobs import batch_folder
from flumen.streaming.ledger import first_deliveries
from flumen.streaming.runner import run_to_end

# Where a row comes from: a log position, or a file and the line's number where a table has one.
ORIGIN = [*POSITION, "file", "line"]

ROW_STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "non_null": lambda df: df.where(F.col("value").isNotNull()),
    "print": lambda df: print_tap(df, "value"),
    "split_records": lambda df: R.split_records(df, keep=tuple(ORIGIN)),
    "to_typed_rows": lambda df: R.to_typed_rows(df, keep=tuple(ORIGIN)),
    "to_documents": lambda df: R.to_documents(df, keep=tuple(ORIGIN)).select(*ORIGIN, "doc.*"),
    "to_cells": lambda df: R.to_cells(df, keep=(*ORIGIN, "value")),
}
# Steps over all rows at once, for chains that are not streams.
TABLE_STEPS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "count_words": lambda df: W.count_words(df),
    "format_counts": lambda df: W.format_counts(df).withColumnRenamed("line", "value"),
}
# Steps that need person records; lines that are none are set aside before them.
RECORD_STEPS = {"to_typed_rows", "to_documents", "to_cells"}


def _source(spark: SparkSession, folder: str, spec: dict, streaming: bool) -> DataFrame:
    kind, text = spec["kind"], utf8_text("value").alias("value")
    if kind == "topic":
        if "servers" in spec:
            rows = read_topic(spark, spec["servers"], spec["topic"], streaming, spec.get("start", "earliest"), spec.get("options"))
        else:
            rows = of_topic(messages_from_table(spark, folder, spec.get("table", "topic_messages"), streaming), spec["topic"])
        origin = [*POSITION, F.lit(None).alias("file"), F.lit(None).alias("line")]
    else:
        nowhere = [F.lit(None).cast(t).alias(c) for c, t in zip(POSITION, ("string", "int", "bigint"))]
        if kind == "text":
            rows = (text_stream(spark, spec["path"], recursive=True) if streaming
                    else text_scan(spark, spec["path"]))
            origin = [*nowhere, F.col("_metadata.file_path").alias("file"), F.lit(None).alias("line")]
        elif kind == "table":
            rows = read_table(spark, folder, spec["name"])
            if streaming:
                rows = stream_table(spark, folder, spec["name"], rows.schema)
            placed = {"path": "file", "line_no": "line"}
            origin = nowhere + [(F.col(c) if c in rows.columns else F.lit(None)).alias(name) for c, name in placed.items()]
            text = utf8_text(spec.get("column", "value")).alias("value")
        else:
            raise ValueError(f"unknown source kind {kind!r}")
    return rows.select(*origin, text).withColumns({"file": F.col("file").cast("string"), "line": F.col("line").cast("bigint")})


def _sink(spark: SparkSession, spec: dict, out: str, checkpoint: str | None) -> Callable[[DataFrame, int | None], None]:
    """Writes the rows of a whole run, or of a micro-batch so that its replay replaces them."""
    kind = spec["kind"]
    if kind == "documents":
        return DocumentCollection(spark, out).insert
    if kind == "cells":
        store = CellStore(spark, out)
        # A later message wins; a line wins over messages, and the later line over others.
        order = F.struct("file", "line", "offset", "partition", "value")
        return lambda df, batch_id: store.put(df.withColumn("seq", order), "seq", batch_id)
    if kind == "text":
        return lambda df, batch_id: (df.select("value").write.mode("errorifexists" if batch_id is None else "overwrite")
                                     .text(out if batch_id is None else batch_folder(out, batch_id)))
    if kind == "console":
        return lambda df, batch_id: print_lines(df, "value")
    if kind == "relational":
        return lambda df, batch_id: append_by_position(
            df.drop(*ORIGIN), spec["table"], None if batch_id is None else load_name(checkpoint, batch_id))
    raise ValueError(f"unknown sink kind {kind!r}")


def _set_aside(rows: DataFrame, folder: str, batch_id: int | None) -> None:
    """Keep the lines that are no person records, with their origin."""
    bad = rows.where(F.col("value").isNull() | ~has_three_fields(record_fields("value")))
    bad.write.mode("overwrite").parquet(batch_folder(folder, batch_id or 0))


def run_chain(spark: SparkSession, folder: str, chain: dict, out: str, checkpoint: str | None = None) -> None:
    """Run one configured chain over the tables of ``folder``, writing to ``out``.

    Lines that are no person records go to ``<out>-set-aside`` where a step
    needs records.  Chain, steps and sink are checked before anything is read.
    """
    streaming = bool(chain.get("streaming"))
    steps = ROW_STEPS if streaming else ROW_STEPS | TABLE_STEPS
    for step in chain["steps"]:
        if step not in steps:
            raise ValueError(f"unknown step {step!r}" + " for a stream" * (step in TABLE_STEPS))
    if streaming and not checkpoint:
        raise ValueError("a streaming chain needs a checkpoint folder")
    write = _sink(spark, chain["sink"], out, checkpoint)
    rows = sets.union_all([_source(spark, folder, s, streaming) for s in chain["sources"]])

    def process(messages: DataFrame, others: DataFrame, batch_id: int | None) -> None:
        df, held = messages.unionByName(others), []
        try:
            for step in chain["steps"]:
                if step in RECORD_STEPS:
                    held.append(df := df.persist())  # so that lines are not printed twice
                    _set_aside(df, f"{out}-set-aside", batch_id)
                df = df.transform(steps[step])
            write(df, batch_id)
        finally:
            for cached in held:
                cached.unpersist()

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        fresh = first_deliveries(df.where("topic IS NOT NULL"), ["value", "file", "line"], f"{checkpoint}-positions", batch_id)
        try:
            process(fresh, df.where("topic IS NULL"), batch_id)
        finally:
            fresh.unpersist()
            df.unpersist()

    if streaming:
        run_to_end(rows.writeStream.foreachBatch(batch), checkpoint)
    else:
        process(distinct_messages(rows.where("topic IS NOT NULL")), rows.where("topic IS NULL"), None)


# The configured chains of the person-record ingestion jobs.
PERSON_CHAINS = [
    {"name": "topic_to_console", "sources": [{"kind": "topic", "topic": "user-records"}],
     "steps": [], "sink": {"kind": "console"}},
    {"name": "topic_and_files_to_documents",
     "sources": [{"kind": "topic", "topic": "user-records"}, {"kind": "table", "name": "record_lines"}],
     "steps": ["print", "to_documents"], "sink": {"kind": "documents"},
     "streaming": True},
    {"name": "files_to_cells", "sources": [{"kind": "table", "name": "record_lines"}],
     "steps": ["to_cells"], "sink": {"kind": "cells"}},
    {"name": "files_word_count", "sources": [{"kind": "table", "name": "text_lines"}],
     "steps": ["count_words", "format_counts"], "sink": {"kind": "text"}},
]


def stage_chain_job(spark: SparkSession, folder: str, name: str = "topic_and_files_to_documents",
                    chains: list[dict] | None = None, work: str | None = None) -> DataFrame:
    """Run the chain called ``name`` from a configuration list; returns what its sink holds.

    The default merges the person topic with the exported record lines as one
    stream, prints every row and inserts a document per well-formed record.  A
    streaming chain goes on where it stopped when ``work`` is the same folder.
    """
    chosen = [c for c in (chains or PERSON_CHAINS) if c["name"] == name]
    if not chosen:
        raise ValueError(f"no chain named {name!r}")
    chain = chosen[0]
    work = work or scratch_dir(spark, "chain")
    run_chain(spark, folder, chain, f"{work}/out", f"{work}/checkpoint")
    kind = chain["sink"]["kind"]
    if kind == "documents":
        return DocumentCollection(spark, f"{work}/out").read()
    if kind == "cells":
        return CellStore(spark, f"{work}/out").live()
    if kind == "text":
        return spark.read.option("recursiveFileLookup", "true").text(f"{work}/out")
    return spark.createDataFrame([], "value string")
