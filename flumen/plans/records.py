"""Queries over exported person files ``record_lines`` and the ``people_rows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.operators import records as R
from flumen.sinks.console import print_tap as print_rows
from flumen.sources.tables import read_table

EMAIL_DOMAIN = "example.test"
_LINE = ("path", "line_no")


def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_lines")


# Fields of a record line as DuckDB states them: trailing spaces off, split at each space.
_DUCK_FIELDS = "string_split(rtrim(value, ' '), ' ')"


def split_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split into id, name and email, with ``ok`` false for short lines."""
    return R.split_records(record_lines(spark, folder), keep=_LINE)


SPLIT_RECORDS_SQL = f"""
WITH s AS (SELECT path, line_no, {_DUCK_FIELDS} AS f FROM record_lines)
SELECT path, line_no, CASE WHEN len(f) >= 3 THEN f[1] END AS id,
       CASE WHEN len(f) >= 3 THEN f[2] END AS name, CASE WHEN len(f) >= 3 THEN f[3] END AS email,
       len(f) >= 3 AS ok FROM s
"""


def to_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed lines as ``(id INT, name, email)`` rows."""
    return R.to_typed_rows(record_lines(spark, folder), keep=_LINE)


TO_TYPED_ROWS_SQL = f"""
WITH s AS (SELECT path, line_no, {_DUCK_FIELDS} AS f FROM record_lines)
SELECT path, line_no, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS name, f[3] AS email FROM s
WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
"""


def to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A three-string document and its JSON text per line with at least three fields."""
    return R.to_documents(record_lines(spark, folder), keep=_LINE)


def to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """A wide-column write (row key, name and email cells) per record line."""
    return R.to_cells(record_lines(spark, folder), keep=_LINE)


TO_CELLS_SQL = f"""
WITH s AS (SELECT path, line_no, {_DUCK_FIELDS} AS f FROM record_lines)
SELECT path, line_no, encode(f[1]) AS row_key,
       [{{'family': 'info', 'qualifier': 'name', 'value': encode(f[2])}},
        {{'family': 'info', 'qualifier': 'email', 'value': encode(f[3])}}] AS cells
FROM s WHERE len(f) >= 3 AND f[1] <> ''
"""


def to_cells_derived(spark: SparkSession, folder: str, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Wide-column writes from key/value pairs: name cell and ``name@domain`` email cell."""
    return R.to_cells_derived(read_table(spark, folder, "keyed_values"), domain)


TO_CELLS_DERIVED_SQL = f"""
SELECT seq, encode(key) AS row_key,
       [{{'family': 'info', 'qualifier': 'name', 'value': encode(value)}},
        {{'family': 'info', 'qualifier': 'email', 'value': encode(value || '@{EMAIL_DOMAIN}')}}] AS cells
FROM keyed_values WHERE value IS NOT NULL
"""


def print_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines handed on unchanged, each value printed once by the task that handles it."""
    return print_rows(record_lines(spark, folder), "value")


PRINT_TAP_SQL = "SELECT path, line_no, value FROM record_lines"


def people_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the people table that carry more than one distinct name or email."""
    people = read_table(spark, folder, "people_rows").where(F.col("id").isNotNull())
    per_id = people.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.count_distinct("name").alias("n_names"),
                                      F.count_distinct("email").alias("n_emails"))
    return per_id.where((F.col("n_names") > 1) | (F.col("n_emails") > 1))


PEOPLE_ID_CONFLICTS_SQL = """
SELECT id, count(*) AS n_rows, count(DISTINCT name) AS n_names, count(DISTINCT email) AS n_emails
FROM people_rows WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT email) > 1
"""
