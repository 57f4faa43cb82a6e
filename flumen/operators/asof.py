"""The nearest event before each point in time, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

HOUR = 3_600_000_000


def last_before(points: DataFrame, events: DataFrame, key: str, strict: bool = False, span: int = HOUR) -> DataFrame:
    """Add to each point ``event``: the event of the same ``key`` with the greatest ``at`` not above the point's.

    Both have ``key`` and ``at`` (a long, such as microseconds); ``events`` has
    at most one row per key and ``at``, with the struct ``event``.  With
    ``strict``, only events below the point's ``at`` count.  A point without
    such an event, or without a key, has null.

    Rows are sorted within a key's spans of time only, and one event per span
    is handed on to the spans after it, so that no task gets a whole hot key.
    """
    slot = F.floor(F.col("at") / span).alias("slot")
    named = points.where(F.col(key).isNotNull())
    rows = named.select(key, "at", slot, F.lit(not strict).alias("after"), F.struct(*points.columns).alias("point"))
    marks = events.select(key, "at", slot, F.lit(strict).alias("after"), "event")
    so_far = Window.partitionBy(key, "slot").orderBy("at", "after").rowsBetween(Window.unboundedPreceding, 0)
    within = (rows.unionByName(marks, allowMissingColumns=True)
              .withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("point IS NOT NULL"))

    newest = marks.groupBy(key, "slot").agg(F.max_by("event", "at").alias("event"))
    earlier = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (newest.unionByName(rows.select(key, "slot").distinct(), allowMissingColumns=True)
               .groupBy(key, "slot").agg(F.first("event", ignorenulls=True).alias("event"))
               .withColumn("carried", F.last("event", ignorenulls=True).over(earlier))
               .where("carried IS NOT NULL").select(key, "slot", "carried"))
    found = within.join(carried, [key, "slot"], "left").select("point.*", F.coalesce("event", "carried").alias("event"))
    return found.unionByName(points.where(F.col(key).isNull()), allowMissingColumns=True)
