"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
each result as Parquet under the shared checkpoint folder and hands the
reread table to the next stage.  ``folder`` holds the tables ``documents`` and
``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.llm.line_dedup import drop_site_boilerplate
from flumen.llm.ngram_join import linked_keys
from flumen.llm.packing import pack_documents
from flumen.llm.quality_model import keep_good
from flumen.llm.queries import tokenizer_file, trusted_ids
from flumen.llm.substring_dedup import drop_repeats
from flumen.llm.tables import key_of, staged


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a language model of trusted text finds likely enough."""
    return keep_good(docs, trusted_ids(spark, folder))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_site_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id, or any if none has an id."""
    groups = staged(linked_keys(docs), "groups")
    if not groups.groupBy("key").count().where("count > 1").isEmpty():
        docs = docs.distinct()  # rows that the table holds more than once
        # Documents without ids and with one text share a key; texts without words are no copies.
        nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        one = docs.where(nameless).groupBy("text").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
        docs = docs.where(~nameless).unionByName(one)
    others = groups.where("key <> root").select("key")
    return docs.join(others, key_of("doc_id", "text") == others["key"], "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 words that occur more than once."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents with their token ids and places in sequences of 1024 tokens.

    A document whose text became empty is its end mark alone.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
