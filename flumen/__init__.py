"""flumen: stream ingestion and text analytics on Spark.

Reads text files and message-log topics, turns delimited person records into
typed rows, documents or wide-column cells, merges sources, writes the results
to relational tables, document collections, a wide-column store or
window-partitioned text files, and counts words overall or per event-time
window with regex filters, in-flight counters and result checks.

Every step is a function of DataFrames built from Spark SQL expressions, so the
same step runs on a batch DataFrame and on a Structured Streaming DataFrame.
"""

__version__ = "0.1.0"
