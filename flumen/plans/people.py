"""Jobs that follow persons through the record topics, the audit log and the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.functions.binary import utf8_text
from flumen.functions.records import parse_int_id
from flumen.operators.asof import last_before
from flumen.operators.groups import connected
from flumen.operators.records import to_typed_rows, typed_rows_and_problems
from flumen.session import scratch_dir, staged
from flumen.sinks.keyed import DELETED, KeyedTable
from flumen.sources.kafka import POSITION, distinct_messages, messages_from_table, of_topic
from flumen.sources.tables import read_table

PERSON_TOPIC, RETRY_TOPIC, LOG_TOPIC = "user-records", "user-records-retry", "audit-lines"


def _messages(spark: SparkSession, folder: str, topics: tuple[str, ...], *columns: str) -> DataFrame:
    return distinct_messages(of_topic(messages_from_table(spark, folder), *topics), list(columns))


def audit_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of the audit log with the name and email that its user had when it was written.

    The user is the number after the first ``user `` that digits follow.
    """
    lines = _messages(spark, folder, (LOG_TOPIC,), "timestamp", "value").withColumn("value", utf8_text("value"))
    number = F.regexp_extract("value", "user ([0-9]+)", 1)
    lines = lines.select("partition", "offset", "timestamp", "value", parse_int_id(F.nullif(number, F.lit(""))).alias("user_id"),
                         F.unix_micros("timestamp").alias("at"))
    records = _messages(spark, folder, (PERSON_TOPIC,), "timestamp", "value").withColumn("value", utf8_text("value"))
    records = (to_typed_rows(records, keep=("offset", "partition", "timestamp"))
               .groupBy(F.col("id").alias("user_id"), F.unix_micros("timestamp").alias("at"))
               .agg(F.max(F.struct("offset", "partition", "name", "email")).alias("event")))
    return last_before(lines, records, "user_id").select(
        "partition", "offset", "timestamp", "value", "user_id", "event.name", "event.email")


def dead_letter_recovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each person message that could not be loaded, with the next good message of its key; null if it is lost."""
    messages = _messages(spark, folder, (PERSON_TOPIC, RETRY_TOPIC), "key", "timestamp", "value").where("value IS NOT NULL")
    checked = (typed_rows_and_problems(messages.withColumn("value", utf8_text("value")))
               # Time runs backwards, so that the next message is the last one before.
               .select(*POSITION, "key", (-F.unix_micros("timestamp")).alias("at"), F.col("reason").isNull().alias("good")))
    good = checked.where("good AND key IS NOT NULL").groupBy("key", "at").agg(F.min(F.struct(*POSITION)).alias("event"))
    return last_before(checked.where("NOT good").drop("good"), good, "key", strict=True).select(
        *POSITION, "key", *[F.col(f"event.{c}").alias(f"good_{c}") for c in POSITION])


def person_identity_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which ids belong to one person: ids that share an email, directly or through other ids.

    ASCII letters of emails compare without case; a text without ``@`` links nothing.
    """
    values = of_topic(messages_from_table(spark, folder), PERSON_TOPIC).select(utf8_text("value").alias("value"))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    known = staged(to_typed_rows(values).select("id", F.translate("email", upper, lower).alias("email")).distinct(), "emails")
    first = known.where(F.contains("email", F.lit("@"))).groupBy("email").agg(F.min("id").alias("b"))
    groups = connected(known.join(first, "email").select(F.col("id").alias("a"), "b"))
    people = (known.select("id").distinct().join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("root", "id").alias("person_id")))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return people.join(sizes, "person_id").select("id", "person_id", "n_ids")


def erased_people(messages: DataFrame) -> DataFrame:
    """The ids whose newest message, by its key, has no value."""
    named = messages.select(parse_int_id(utf8_text("key")).alias("id"), "offset", "partition", F.col("value").isNull().alias("gone"))
    return (named.where("id IS NOT NULL").groupBy("id").agg(F.max(F.struct("offset", "partition", "gone"))["gone"].alias("gone"))
            .where("gone").select("id"))


def erase_people(erased: DataFrame, lines: DataFrame, people: KeyedTable, cells: DataFrame, out: str) -> DataFrame:
    """Remove the persons ``erased`` (``id``) from exported files, the people table and the wide-column store.

    Writes the remaining file lines as text to ``<out>/files`` (a folder per
    path) and the remaining cell versions to ``<out>/cells``, and deletes the
    persons' rows from ``people``.  Returns per person what was removed:
    ``id, file_lines, table_rows, cells``.  A second run over the results
    removes nothing.
    """
    first_field = F.regexp_extract("value", r"^[ \t]*([^ \t]*)", 1)
    named = {"file_lines": lines.withColumn("id", parse_int_id(first_field)),
             "table_rows": people.read(),
             "cells": cells.withColumn("id", parse_int_id(utf8_text("row_key")))}
    found = [rows.join(erased, "id", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("n"))
             .select("id", F.lit(name).alias("place"), "n") for name, rows in named.items()]
    # Counted before anything is removed.
    counts = staged(found[0].unionByName(found[1]).unionByName(found[2]), "erased-counts")
    kept = {name: rows.join(erased, "id", "left_anti") for name, rows in named.items()}
    (kept["file_lines"].select("path", "line_no", "value").repartition("path").sortWithinPartitions("path", "line_no")
     .select("path", "value").write.partitionBy("path").text(f"{out}/files"))
    kept["cells"].select(*cells.columns).write.parquet(f"{out}/cells")
    people.apply(erased.select("id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("email"),
                               F.lit(True).alias(DELETED)))
    places = [F.coalesce(F.sum(F.when(F.col("place") == name, F.col("n"))), F.lit(0)).alias(name) for name in named]
    return erased.join(counts, "id", "left").groupBy("id").agg(*places)


def person_erasure_job(spark: SparkSession, folder: str, people: KeyedTable, out: str | None = None) -> DataFrame:
    """Erase everyone whom the person topic deletes from files, table and store; returns what was removed."""
    erased = staged(erased_people(of_topic(messages_from_table(spark, folder), PERSON_TOPIC)), "erased")
    return erase_people(erased, read_table(spark, folder, "record_lines"), people,
                        read_table(spark, folder, "cell_versions"), out or scratch_dir(spark, "erasure"))
