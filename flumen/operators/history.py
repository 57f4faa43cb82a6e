"""Histories of people: which name and email held from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _beside(rows: DataFrame, value: Column, forward: bool) -> DataFrame:
    """Add ``_beside``: ``value`` of the same id's next (or previous) row in time.

    Rows are ordered within each hour, and hours are linked through one
    summary row each, so a person with very many rows isn't sorted in one task.
    """
    shift, nearest = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    within, across = (Window.partitionBy("id", *group).orderBy(by) for group, by in ((["_hour"], "timestamp"), ([], "_hour")))
    rows = rows.withColumn("_hour", F.floor(F.unix_seconds("timestamp") / 3600)).withColumn("_value", value)
    hours = (rows.groupBy("id", "_hour").agg(nearest("_value", "timestamp").alias("_edge"))
             .withColumn("_edge", shift("_edge").over(across)))
    return (rows.withColumn("_near", shift("_value").over(within)).join(hours, ["id", "_hour"])
            .withColumn("_beside", F.coalesce("_near", "_edge"))
            .drop("_hour", "_value", "_near", "_edge"))


def person_periods(records: DataFrame) -> DataFrame:
    """Periods ``(id, valid_from, valid_to, name, email)`` from typed records.

    ``records`` has id, name, email, timestamp, offset and partition.  Of an
    id's records at one time the greatest (offset, partition) counts.  Equal
    successive records form one period; the last one is open (null
    ``valid_to``).  Records without a timestamp are left out.
    """
    moments = (records.where(F.col("timestamp").isNotNull()).groupBy("id", "timestamp")
               .agg(F.max(F.struct("offset", "partition", "name", "email")).alias("last"))
               .select("id", "timestamp", "last.name", "last.email"))
    person = F.struct("name", "email")
    changes = _beside(moments, person, forward=False).where(~F.col("_beside").eqNullSafe(person)).drop("_beside")
    return _beside(changes, F.col("timestamp"), forward=True).select(
        "id", F.col("timestamp").alias("valid_from"), F.col("_beside").alias("valid_to"), "name", "email")
