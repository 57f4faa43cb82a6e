"""Result checks: compare a collection with an expected bag of rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from flumen.session import scratch_dir, staged


class BagMismatch(AssertionError):
    """Raised when a collection differs from the expected bag.

    ``report`` is the folder that holds all differences; ``missing`` and
    ``surplus`` read its rows one after the other.
    """

    def __init__(self, spark: SparkSession, report: str):
        super().__init__(f"collection differs from the expected bag; all differences are in {report}")
        self.report, self._spark = report, spark

    def _side(self, side: str) -> Iterator[Row]:
        return self._spark.read.parquet(self.report).where(F.col("side") == side).toLocalIterator()

    @property
    def missing(self) -> Iterator[Row]:
        return self._side("missing")

    @property
    def surplus(self) -> Iterator[Row]:
        return self._side("surplus")


def _differing_buckets(actual: DataFrame, expected: DataFrame, buckets: int) -> DataFrame:
    """The buckets of rows (by hash) in which the bags differ, from sums that no order of rows changes."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        one, two = F.xxhash64(*df.columns), F.xxhash64(F.lit(1), *df.columns)
        # Sums of 32 bits each cannot overflow below two billion rows in a bucket.
        parts = [sign * F.shiftrightunsigned(one, 32), sign * one.bitwiseAND(0xFFFFFFFF),
                 sign * F.shiftrightunsigned(two, 32), sign * two.bitwiseAND(0xFFFFFFFF)]
        return df.select(F.pmod(one, F.lit(buckets)).alias("_bucket"), F.lit(sign).alias("s0"),
                         *[part.alias(f"s{i}") for i, part in enumerate(parts, 1)])
    sums = [F.sum(f"s{i}").alias(f"s{i}") for i in range(5)]
    both = signed(actual, 1).unionByName(signed(expected, -1)).groupBy("_bucket").agg(*sums)
    return both.where(" OR ".join(f"s{i} <> 0" for i in range(5))).select("_bucket")


def bag_differences(actual: DataFrame, expected: DataFrame, buckets: int = 4096) -> DataFrame:
    """Rows by multiplicity: ``side='missing'`` for copies only in expected,
    ``'surplus'`` for copies only in actual.  Equal bags give no rows.

    One aggregation of both bags finds the buckets of rows that differ; this
    runs at once.  Only the rows of those buckets are then compared, so equal
    bags are never shuffled.
    """
    cols = actual.columns
    expected = expected.select(*cols)
    differing = staged(_differing_buckets(actual, expected, buckets), "differing-buckets")
    if differing.isEmpty():
        return actual.where("false").select(F.lit("missing").alias("side"), *cols)
    actual, expected = (df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
                        .join(differing, "_bucket", "left_semi").select(*cols) for df in (actual, expected))
    missing = expected.exceptAll(actual).select(F.lit("missing").alias("side"), *cols)
    surplus = actual.exceptAll(expected).select(F.lit("surplus").alias("side"), *cols)
    return missing.unionByName(surplus)


def assert_same_bag(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Fail unless ``actual`` equals ``expected`` as a bag, after writing every difference to a report folder.

    Returns the (empty) report."""
    spark = actual.sparkSession
    report = scratch_dir(spark, "bag-differences")
    bag_differences(actual, expected).write.parquet(report)
    written = spark.read.parquet(report)
    if not written.isEmpty():
        raise BagMismatch(spark, report)
    return written
