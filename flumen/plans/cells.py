"""Queries and jobs on the wide-column person store (``cell_versions``, ``keyed_values``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.operators import cells as C
from flumen.functions.binary import utf8_bytes, utf8_text
from flumen.operators.records import split_records, to_cells_derived
from flumen.session import scratch_dir
from flumen.sinks.cells import CellStore
from flumen.sources.kafka import messages_from_table, of_topic
from flumen.sources.tables import read_table, table_path

EMAIL_DOMAIN = "example.test"


def latest_cell_state(spark: SparkSession, folder: str) -> DataFrame:
    """The live value and version of every cell of the store, honoring delete markers."""
    return C.live_cells(read_table(spark, folder, "cell_versions"))


_DUCK_LIVE = """
d AS (SELECT row_key, family, qualifier, max(version) FILTER (WHERE kind = 'DeleteColumn') AS d
      FROM cell_versions GROUP BY ALL),
p AS (SELECT row_key, family, qualifier, version, value FROM cell_versions WHERE kind = 'Put'
      QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                                 ORDER BY version DESC, value DESC) = 1),
live AS (SELECT p.* FROM p JOIN d USING (row_key, family, qualifier) WHERE d.d IS NULL OR p.version > d.d)
"""

LIVE_CELLS_SQL = f"""
WITH {_DUCK_LIVE}
SELECT row_key, family, qualifier, value, version FROM live
"""


def cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person row key: id, live name and live email."""
    return C.cells_to_rows(read_table(spark, folder, "cell_versions"))


LIVE_PERSON_ROWS_SQL = f"""
WITH {_DUCK_LIVE}
SELECT decode(row_key) AS id, decode(max(value) FILTER (WHERE qualifier = 'name')) AS name,
       decode(max(value) FILTER (WHERE qualifier = 'email')) AS email
FROM live WHERE family = 'info' GROUP BY row_key
"""


def store_over(spark: SparkSession, folder: str) -> CellStore:
    """The store whose current content is the folder's ``cell_versions``; new
    writes go to a fresh folder under the shared checkpoint folder."""
    return CellStore(spark, scratch_dir(spark, "cell-store"),
                     base_paths=[table_path(folder, "cell_versions")])


def keyed_upsert(pairs: DataFrame, store: CellStore, domain: str) -> None:
    """Upsert key/value pairs as a name cell and a ``name@domain`` email cell per key;
    the pair with the greatest ``seq`` wins per cell."""
    store.put(to_cells_derived(pairs, domain), order_col="seq")


def keyed_upsert_job(spark: SparkSession, folder: str, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Upsert ``keyed_values`` into the store and return its live cells afterwards."""
    store = store_over(spark, folder)
    keyed_upsert(read_table(spark, folder, "keyed_values"), store, domain)
    return store.live().select(*C.CELL, "value")


LIVE_CELLS_AFTER_UPSERT_SQL = f"""
WITH {_DUCK_LIVE},
w AS (SELECT encode(key) AS rk, value, seq FROM keyed_values WHERE value IS NOT NULL),
wc AS (SELECT rk AS row_key, 'info' AS family, 'name' AS qualifier, arg_max(encode(value), seq) AS value
       FROM w GROUP BY rk
       UNION ALL
       SELECT rk, 'info', 'email', arg_max(encode(value || '@{EMAIL_DOMAIN}'), seq) FROM w GROUP BY rk)
SELECT row_key, family, qualifier, value FROM wc
UNION ALL
SELECT row_key, family, qualifier, value FROM live l
WHERE NOT EXISTS (SELECT 1 FROM wc WHERE wc.row_key = l.row_key AND wc.family = l.family
                  AND wc.qualifier = l.qualifier)
"""


def cell_store_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge cell writes derived from ``keyed_values`` into the store: its new live state."""
    return keyed_upsert_job(spark, folder, EMAIL_DOMAIN)



def wide_column_sink(spark: SparkSession, folder: str, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Apply the writes of ``keyed_values`` to an empty table; the greatest ``seq`` wins per cell."""
    store = CellStore(spark, scratch_dir(spark, "cell-table"))
    keyed_upsert(read_table(spark, folder, "keyed_values"), store, domain)
    return store.live().select(*C.CELL, "value")


UPSERTED_CELLS_SQL = f"""
WITH w AS (SELECT encode(key) AS rk, value, seq FROM keyed_values WHERE value IS NOT NULL)
SELECT rk AS row_key, 'info' AS family, 'name' AS qualifier, arg_max(encode(value), seq) AS value
FROM w GROUP BY rk
UNION ALL
SELECT rk, 'info', 'email', arg_max(encode(value || '@{EMAIL_DOMAIN}'), seq) FROM w GROUP BY rk
"""


def cell_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell of the store: Put and delete versions kept, their time span, and liveness."""
    return C.version_history(read_table(spark, folder, "cell_versions"))


CELL_VERSION_HISTORY_SQL = """
SELECT row_key, family, qualifier,
       count(*) FILTER (WHERE kind = 'Put') AS puts,
       count(*) FILTER (WHERE kind = 'DeleteColumn') AS deletes,
       min(version) AS first_version, max(version) AS last_version,
       coalesce(max(version) FILTER (WHERE kind = 'Put') > max(version) FILTER (WHERE kind = 'DeleteColumn'),
                max(version) FILTER (WHERE kind = 'Put') IS NOT NULL) AS live
FROM cell_versions GROUP BY ALL
"""


def store_reconciliation_job(spark: SparkSession, folder: str, topic: str = "user-records") -> DataFrame:
    """People whose stored cells differ from the newest record in the topic that feeds the store.

    ``status`` is ``missing`` when the store has neither name nor email,
    ``surplus`` when no record gives the row key, else ``different``.
    """
    values = of_topic(messages_from_table(spark, folder), topic).select(
        "offset", "partition", utf8_text("value").alias("value"))
    expected = (split_records(values, keep=("offset", "partition")).where(F.col("ok") & (F.col("id") != ""))
                .groupBy("id").agg(F.max(F.struct("offset", "partition", "name", "email")).alias("last"))
                .select(utf8_bytes("id").alias("row_key"), utf8_bytes("last.name").alias("expected_name"),
                        utf8_bytes("last.email").alias("expected_email"), F.lit(True).alias("expected")))
    versions = read_table(spark, folder, "cell_versions").where("family = 'info' AND qualifier IN ('name', 'email')")
    stored = C.live_cells(versions).groupBy("row_key").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(f"stored_{q}") for q in ("name", "email")])
    differs = ~(F.col("expected_name").eqNullSafe(F.col("stored_name"))
                & F.col("expected_email").eqNullSafe(F.col("stored_email")))
    status = (F.when(F.col("stored_name").isNull() & F.col("stored_email").isNull(), "missing")
              .when(F.col("expected").isNull(), "surplus").otherwise("different"))
    return expected.join(stored, "row_key", "full").where(differs).select(
        "row_key", status.alias("status"), "expected_name", "expected_email", "stored_name", "stored_email")
