"""Small facts that a job keeps between runs, each a JSON file on shared storage.

A note is replaced in one step: readers find the old text or the new one.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def read_note(spark: SparkSession, path: str):
    """What the note at ``path`` holds, or None if there is none."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(conf)
    if not system.exists(file):
        return None
    stream = system.open(file)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, value) -> None:
    """Replace the note at ``path``: the text is written beside it first, then renamed."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target, fresh = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.new")
    stream = target.getFileSystem(conf).create(fresh, True)
    try:
        stream.write(bytearray(json.dumps(value).encode()))
    finally:
        stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    target = target.getFileSystem(conf).makeQualified(target)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(
        target.getFileSystem(conf).makeQualified(fresh), target, options)
