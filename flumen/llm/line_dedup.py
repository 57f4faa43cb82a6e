"""Removal of lines that a site repeats on many of its pages, in Spark SQL functions.

A menu, a footer or a notice stands on a large share of one site's pages,
while a line of its articles does not.  So lines are counted per site, each
page once, and compared with the site's number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flumen.llm.quality_rules import SPACES
from flumen.llm.tables import staged


def _mark(line: Column) -> Column:
    """96 bits that name a line: far smaller to shuffle than its text."""
    bare = F.btrim(line, F.lit(SPACES))
    return F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"))


def _marks(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return F.array_distinct(F.transform(lines, _mark))


def site_boilerplate(docs: DataFrame, site: Column, text: Column, ratio: float, least_pages: int) -> DataFrame:
    """``(site, lines)``: marks of the lines on more than ``ratio`` of a site's pages.

    A site has at most ``lines per page / ratio`` of them.
    """
    pages = docs.select(F.struct(site.alias("site")).alias("site"), text.alias("text"))
    total = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    found = (pages.select("site", F.explode(_marks(F.col("text"))).alias("line"))
             .groupBy("site", "line").agg(F.count(F.lit(1)).alias("on"))
             .where(F.col("on") >= least_pages))
    return (found.join(total, "site").where(F.col("on") > F.col("pages") * ratio)
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_site_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = 0.1,
                          least_pages: int = 5) -> DataFrame:
    """Remove every line that stands on more than ``ratio`` of its site's pages.

    Lines are compared without white space at their ends.  A line counts once
    per page, and only from ``least_pages`` pages on, since on a site of a few
    pages every line has a large share.  Returns the rows and columns of
    ``docs`` with ``text_col`` changed; blank lines stay, and a page of
    boilerplate alone keeps its row with an empty text.

    A null text stays null and counts as a page without lines.  Pages without
    a site are one site together.  Repeated rows are pages of their own.
    """
    lines = staged(site_boilerplate(docs, F.col(site_col), F.col(text_col), ratio, least_pages), "boilerplate")
    # The whole row travels as one column, so that its names cannot clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.struct(F.col(site_col).alias("site")).alias("site"))
    rows = rows.join(lines, "site", "left")
    text = F.col("row").getField(text_col)
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("lines", _mark(x))), "\n")
    text = F.when(F.col("lines").isNull(), text).otherwise(kept)
    return rows.select(*[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
