"""Ready-made queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.llm.fingerprints import compare_with_edits
from flumen.llm.license_scan import scan_licenses
from flumen.llm.line_dedup import drop_site_boilerplate
from flumen.llm.minmax_dedup import near_duplicate_classes
from flumen.llm.ngram_join import near_duplicate_groups
from flumen.llm.packing import pack_documents
from flumen.llm.periodic_runs import collapse_runs
from flumen.llm.piece_sampling import encode_texts
from flumen.llm.quality_model import judge_quality
from flumen.llm.quality_rules import judge_documents
from flumen.llm.sharding import shard_documents
from flumen.llm.substring_dedup import remove_repeats
from flumen.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The documents labelled as good text."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats on over a tenth of its pages."""
    return drop_site_boilerplate(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding restores its text."""
    encoded = encode_texts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.withColumn("n_pieces", F.size("ids"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    kept = remove_repeats(_table(spark, folder, "documents"), layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the line rules keep it."""
    return judge_documents(_table(spark, folder, "documents")).drop("cleaned")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint next to those of an edited form and of the next document."""
    return compare_with_edits(_table(spark, folder, "documents"))


def model_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    found = judge_quality(_table(spark, folder, "documents"), trusted_ids(spark, folder))
    return found.select("row.doc_id", "row.lang", "n_words", "perplexity", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 16 of near equal bytes."""
    return shard_documents(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85, and the one that stays."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs)
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # Runs are sorted by start and period, so that the first one of equal exponent stays.
    most = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
                       lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    return (found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(line, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256")))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding with its error, and a digest of the codebooks."""
    codes, books = compress_vectors(_table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
