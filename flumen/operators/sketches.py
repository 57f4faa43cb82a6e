"""Approximate word statistics in bounded memory, from Spark's sketch aggregates.

Every task builds one sketch of its rows.  The sketches of a group of tasks
are merged first, then those of all groups, so that no task merges one sketch
from every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Groups of tasks whose sketches are merged separately.
GROUPS = 64

# Theta sketches keep up to 2**14 hashes: exact below 16,384 distinct values,
# relative standard error about 1 / sqrt(16,384) = 0.8% above.
LG_NOMINAL_ENTRIES = 14

# A frequent-item sketch that tracks this many words keeps them in a table of
# 2**17 places, which puts every estimate within 3.5 / 2**17 = 1 / 37,000 of all words.
TRACKED_WORDS = 98_304


def distinct_estimate(col: str, lg_nominal_entries: int = LG_NOMINAL_ENTRIES):
    """Aggregate: estimated distinct values of ``col`` from a Theta sketch.

    Sketches are built per task and merged (partial aggregation), start small
    and grow to at most ``2**lg_nominal_entries`` hashes, so memory per group
    stays bounded however many rows or distinct values there are.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_nominal_entries)).cast("double")


def _by_task_group(words_df: DataFrame, col: str) -> DataFrame:
    return words_df.select(F.col(col).alias("word"), (F.spark_partition_id() % GROUPS).alias("group"))


def approx_distinct(words_df: DataFrame, col: str = "word",
                    lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """One row ``distinct_words_est``: estimated number of distinct values of ``col``."""
    merged = (_by_task_group(words_df, col).groupBy("group")
              .agg(F.theta_sketch_agg("word", lg_nominal_entries).alias("sketch"))
              .agg(F.theta_union_agg("sketch", lg_nominal_entries).alias("sketch")))
    return merged.select(F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("distinct_words_est"))


def approx_top(words_df: DataFrame, k: int = 100, tracked: int = TRACKED_WORDS, col: str = "word") -> DataFrame:
    """Up to ``k`` words with the greatest estimated counts, as ``(word, n_est)``.

    With the default ``tracked``, every estimate is within a ten-thousandth of
    the number of all words.
    """
    merged = (_by_task_group(words_df, col).groupBy("group")
              .agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
              .agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")))
    return (merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("top"))
            .select(F.col("top.item").alias("word"), F.col("top.count").alias("n_est")))
