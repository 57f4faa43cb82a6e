"""Bag operations: union of sources and reproducible sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; every row of every input is kept.

    All inputs must be batch or all streaming (Spark cannot mix them).
    """
    if not frames:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), frames)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the row and seed.

    The decision depends only on the row's content and the seed, never on
    partitioning or order, so reruns and retries pick the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    u = F.shiftright(h, 11).cast("double") / float(1 << 53)   # top 53 bits, signed
    u = F.when(u < 0, u + 1.0).otherwise(u)                   # into [0, 1)
    return df.where(u < F.lit(fraction))
