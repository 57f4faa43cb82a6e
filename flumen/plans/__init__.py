"""Ready-to-run queries and jobs.

Each query is a function ``(spark, folder)`` that reads the named Parquet
tables of ``folder`` and returns a DataFrame.  Where plain SQL can state the
same result, a DuckDB SQL text sits beside it as a constant ending in ``_SQL``;
the tests compare both.
"""
