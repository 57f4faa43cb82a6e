"""Relational sinks: insert by column position into an existing table.

Targets are catalog tables (inserts bind by position) or JDBC tables.
Neither path creates a missing target; both read the target's columns first.

A catalog table may have a partition column ``load`` besides its declared
columns.  Its rows can be written by load, and writing a load again replaces it:
a job that stops after its insert and is run again leaves every row once.
"""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, functions as F

from flumen.sources.kafka import POSITION
from flumen.sources.notes import read_note, write_note
from flumen.streaming.ledger import handled_offsets, mark_handled, unhandled

LOAD = "load"

# Declared SQL types and the Spark type each is stored as.  Character types
# of any length are stored as STRING so long values are kept whole.
_TYPES = [
    (r"INT|INTEGER", "INT"),
    (r"BIGINT|LONG", "BIGINT"),
    (r"(VAR)?CHAR(\s*\(\s*\d+\s*\))?|STRING|TEXT|CLOB", "STRING"),
    (r"TIMESTAMP", "TIMESTAMP"),
    (r"BINARY|VARBINARY|BLOB|BYTES", "BINARY"),
    (r"BOOLEAN|BOOL", "BOOLEAN"),
    (r"DOUBLE|FLOAT8", "DOUBLE"),
]


def spark_type(declared: str) -> str:
    d = declared.strip().upper()
    for pattern, spark in _TYPES:
        if re.fullmatch(pattern, d):
            return spark
    raise ValueError(f"unsupported declared type {declared!r}")


def declared_columns(target_columns: DataFrame, table_name: str) -> list[tuple[str, str, bool]]:
    """The declared ``(column, spark type, nullable)`` of ``table_name`` in ordinal order.

    This is catalog metadata (a handful of rows), read once on the driver.
    """
    rows = (target_columns.where(F.col("table_name") == table_name)
            .orderBy("ordinal").select("column_name", "data_type", "is_nullable").collect())
    if not rows:
        raise ValueError(f"no declared columns for table {table_name!r}")
    return [(r["column_name"], spark_type(r["data_type"]), bool(r["is_nullable"])) for r in rows]


def create_table(spark: SparkSession, table: str, columns: list[tuple[str, str, bool]],
                 location: str, fmt: str = "parquet", by_load: bool = False) -> None:
    """Create a catalog table with the declared columns at ``location`` if it is missing.

    ``by_load`` adds the partition column ``load``.
    """
    cols = ", ".join(f"`{n}` {t}" + ("" if nullable else " NOT NULL") for n, t, nullable in columns)
    extra, parts = (f", {LOAD} STRING", f"PARTITIONED BY ({LOAD})") if by_load else ("", "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}{extra}) USING {fmt} {parts} LOCATION '{location}'")


def append_by_position(df: DataFrame, table: str, load: str | None = None) -> None:
    """Insert rows into an existing catalog table, binding values by position.

    Fails before writing when the table is missing or its column count
    differs from the rows'.  No upsert: repeated rows are all kept.  With
    ``load``, rows that the same load wrote before are replaced, if the table
    keeps its rows by load.
    """
    spark = df.sparkSession
    target = spark.table(table).columns            # raises if the table is missing
    by_load = target[-1] == LOAD and len(target) == len(df.columns) + 1
    if len(target) - by_load != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns, rows have {len(df.columns)}")
    if by_load:
        kind = "INTO" if load is None else "OVERWRITE"
        spark.sql(f"INSERT {kind} TABLE {table} PARTITION ({LOAD} = '{load or 'other'}') SELECT * FROM {{rows}}",
                  rows=df.toDF(*target[:-1]))
    else:
        df.toDF(*target).write.insertInto(table)
    spark.catalog.refreshTable(table)


def jdbc_append_by_position(df: DataFrame, url: str, table: str,
                            properties: dict[str, str], batch_size: int = 1000) -> None:
    """Insert rows into an existing JDBC table by position (never creates it).

    The target's columns are read first, which fails for a missing table;
    rows are renamed to them so Spark's by-name insert binds by position.
    """
    spark = df.sparkSession
    target = spark.read.jdbc(url, table, properties=properties).columns
    if len(target) != len(df.columns):
        raise ValueError(f"{table} has {len(target)} columns, rows have {len(df.columns)}")
    props = dict(properties, batchsize=str(batch_size))
    df.toDF(*target).write.jdbc(url, table, mode="append", properties=props)


def append_once(rows: DataFrame, table: str, ledger_dir: str, staging_dir: str) -> None:
    """Append rows to ``table`` so that a message whose ``topic, partition, offset`` was
    written before (in this run or an earlier one) is never written again.

    New rows are first written to ``staging_dir`` (cutting lineage, so a lost
    executor cannot change what gets appended) and their positions to
    ``ledger_dir``, then the rows to the table as one load.  Loads are numbered
    by the complete ones.  A run that stops in between is thus repeated under
    the same number by the next run, which ignores the positions entered under
    it and replaces its rows in a table that keeps its rows by load.  Rows
    sharing a position must be copies (as redeliveries are); each is written
    once.
    """
    spark = rows.sparkSession
    ledger = handled_offsets(spark, ledger_dir)
    number = (read_note(spark, f"{ledger_dir}/complete") or 0)
    new = unhandled(rows, [c for c in rows.columns if c not in POSITION], ledger, number)
    new.write.mode("errorifexists").parquet(staging_dir)
    mark_handled(new, ledger, number)
    new.unpersist()
    append_by_position(spark.read.parquet(staging_dir).drop(*POSITION), table, load_name(ledger_dir, number))
    write_note(spark, f"{ledger_dir}/complete", number + 1)


def load_name(writer: str, number: int) -> str:
    """The name of a load: who writes (a ledger or checkpoint folder), and its number."""
    return f"{sha256(writer.encode()).hexdigest()[:16]}-{number}"
