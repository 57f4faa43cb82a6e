"""Comparison of large families of similar texts in parts of bounded size.

A family is a set of texts that may be linked with each other.  It is dealt
into parts, and its least text takes part in each.  Near copies are thus
connected within their parts, through that text.  Only members outside the
largest group that results are compared with the other parts, so the work
grows with the family's size, and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flumen.llm.tables import connected, staged
from flumen.llm.wordscan import chunks

# Given the sets of a task and, if only pairs on different sides count, the side of
# each: for each set, the first index of the group that links connect it to.
Grouping = Callable[[list[np.ndarray], np.ndarray | None], np.ndarray]


def _compare(texts: DataFrame, seats: DataFrame, sets_of, group: Grouping) -> DataFrame:
    """Links within each (family, part, other) of ``seats``, which also has ``key`` and ``apart``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        sets = [x for batch in table.combine_chunks().to_batches() for part in chunks(batch) for x in sets_of(part["text"])]
        keys, apart = table["key"].to_numpy(), table["apart"].to_numpy(zero_copy_only=False)
        groups = group(sets, apart if apart.any() else None)
        linked = groups != np.arange(len(keys))
        return pa.table([keys[linked], keys[groups[linked]]], schema=schema)

    held = seats.groupBy("key").agg(F.collect_set(F.struct("family", "part", "other", "apart")).alias("seats"))
    return (texts.join(held, "key").dropDuplicates(["key"]).select("key", "text", F.inline("seats"))
            .groupBy("family", "part", "other").applyInArrow(run, "a long, b long"))


def _across_parts(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Seats that compare members outside a family's largest group with all other parts of the family."""
    placed = staged(members.where("parts > 1").join(groups.withColumnRenamed("node", "key"), "key", "left")
                    .withColumn("root", F.coalesce("root", "key")), "placed")
    sizes = placed.groupBy("family", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("n", "root"))["root"].alias("largest"),
                                          F.count(F.lit(1)).alias("groups")).where("groups > 1").drop("groups")
    split = placed.join(largest, "family")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    outside = (split.where("root <> largest").select("key", "family", F.col("part").alias("other"), every.alias("part"))
               .where("part <> other"))
    pairs = outside.select("family", "part", "other").distinct()
    inside = split.select("key", "family", "part").join(pairs, ["family", "part"])
    return outside.withColumn("apart", F.lit(True)).unionByName(inside.withColumn("apart", F.lit(False)))


def connected_members(texts: DataFrame, members: DataFrame, sets_of: Callable[[pa.Array], list[np.ndarray]],
                      group: Grouping, block: int, block_words: int) -> DataFrame:
    """The groups (``node``, ``root``) that links within families connect.

    ``texts`` has ``key`` and ``text``, ``members`` the ``key``, ``family`` (the
    key of its least member) and set size ``n`` of each member.  A part holds
    about ``block`` members or ``block_words`` n-grams at the most.
    """
    large = staged(members.groupBy("family").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("words"))
                   .select("family", F.greatest(F.ceil(F.col("members") / block), F.ceil(F.col("words") / block_words))
                           .cast("int").alias("parts")).where("parts > 1"), "large-families")
    members = (members.join(large, "family", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
               .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    seats = members.withColumn("part", F.explode(F.when(F.col("key") == F.col("family"), every).otherwise(F.array("part"))))
    seats = seats.select("key", "family", "part", F.lit(0).alias("other"), F.lit(False).alias("apart"))
    links = staged(_compare(texts, seats, sets_of, group), "links")
    groups = connected(links)
    if large.isEmpty():
        return groups
    more = staged(_compare(texts, _across_parts(members, groups), sets_of, group), "links")
    return connected(links.unionByName(more))
