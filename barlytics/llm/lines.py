"""Removes lines that a site repeats on many of its pages.

Menus, notices and licence lines stand on a large share of a site's pages; text worth keeping does not.
For each site, the number of pages that contain a line is divided by the site's number of pages. Lines
above the ratio are boilerplate and are dropped from the pages of that site.

A passage that many near copies of a page share exceeds the ratio too. So that it is not lost, dropped lines that
are most of what a page says stay on one page, the one with the smallest id, unless nearly all pages have them. At most lines-per-page / ratio lines
of a site can exceed the ratio, so each site's list is short and travels to its pages as one array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.storage import stored

#: Share of a site's pages from which a line counts as boilerplate.
MAX_RATIO = 0.05
#: Pages that must hold a line before it can be boilerplate, so that two chance repeats on a small site stay.
MIN_PAGES = 3
#: Share of a page's characters from which its dropped lines are a passage of which one copy stays.
PASSAGE_SHARE = 0.75
#: Lines of one passage stand on similar numbers of pages, up to this factor. A menu around it stands on more.
PASSAGE_PAGES = 2
#: Share of a site's pages from which a line belongs to the site's frame and to no passage.
FRAME_RATIO = 0.9


def line_key(line: Column) -> Column:
    """128 bits that stand for a line, without blanks around it."""
    return F.unhex(F.md5(F.trim(line)))


def characters(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0), lambda total, x: total + x["size"])


def frequent_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """(``site``, ``line``, ``pages``, ``frame``): keys of the lines of each site that exceed the ratio, how many pages
    have them, and whether nearly all do."""
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("total")).withColumnRenamed("site", "of")
    counts = pages.select("site", F.explode("lines.key").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages"))
    often = counts.where(F.col("pages") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("of")))
    return often.where(F.col("pages") > max_ratio * F.col("total")).select(
        "site", "line", "pages", (F.col("pages") > FRAME_RATIO * F.col("total")).alias("frame")
    )


def passage(pages: DataFrame) -> Column:
    """Key of the frequent passage that is most of a page, NULL if there is none.

    Found lines carry their number of pages. Those on about as few pages as the rarest of them are one passage, named by
    that line. The page's other frequent lines do not count as what it says.
    """
    rarest = F.array_min("found.pages")
    own = F.filter("found", lambda x: x["pages"] <= PASSAGE_PAGES * rarest)
    said = characters(F.col("lines")) - characters(F.col("found")) + characters(own)
    name = F.array_min(F.transform("found", lambda x: F.struct(x["pages"], x["key"])))["key"]
    return F.when(characters(own) >= PASSAGE_SHARE * said, name)


def boilerplate(docs: DataFrame, text_col: str, site_col: str, id_col: str, max_ratio: float, min_pages: int) -> DataFrame:
    """(``site``, ``common``): each site's lines above the ratio, with the page that keeps the passage they name."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    lines = F.array_distinct(F.transform(lines, lambda x: F.struct(line_key(x).alias("key"), F.length(F.trim(x)).alias("size"))))
    pages = docs.select(F.col(f"`{site_col}`").alias("site"), page_name(F.col(f"`{id_col}`"), text).alias("page"), lines.alias("lines"))
    often = stored(frequent_lines(pages, max_ratio, min_pages), "frequent-lines")
    listed = often.groupBy(F.col("site").alias("of")).agg(F.collect_list("line").alias("keys"), F.collect_list("pages").alias("counts"))
    pages = pages.join(listed, F.col("site").eqNullSafe(F.col("of")))
    count = lambda x: F.get("counts", F.array_position("keys", x["key"]).cast("int") - 1)
    found = F.filter("lines", lambda x: F.array_contains("keys", x["key"]))
    found = F.transform(found, lambda x: F.struct(x["key"].alias("key"), x["size"].alias("size"), count(x).alias("pages")))
    pages = pages.select("site", "page", "lines", found.alias("found"))
    named = pages.select("site", "page", passage(pages).alias("name")).where("name is not null")
    first = named.groupBy(F.col("site").alias("of"), "name").agg(F.min("page").alias("keeper"))
    often = often.join(first, F.col("site").eqNullSafe(F.col("of")) & (F.col("line") == F.col("name")) & ~F.col("frame"), "left")
    return often.groupBy("site").agg(F.collect_list(F.struct(F.col("line").alias("key"), "pages", "keeper")).alias("common"))


def page_name(page_id: Column, text: Column) -> Column:
    """What tells pages apart and orders them: the id, those without one last, and then the text."""
    return F.struct(page_id.isNull().alias("without"), page_id.alias("id"), F.xxhash64(text).alias("text"))


def drop_boilerplate_lines(
    docs: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    id_col: str = "doc_id",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, and their number in ``lines_dropped``.

    A page on which every line is boilerplate stays, with no text but its blank lines, unless it is the one that keeps
    them. NULL texts stay NULL. Pages without a site are one site of their own. Repeated rows are pages of
    their own and are treated alike. A column named ``lines_dropped`` is replaced.
    """
    keep = [c for c in docs.columns if c != "lines_dropped"]
    common = stored(boilerplate(docs, text_col, site_col, id_col, max_ratio, min_pages), "boilerplate-lines")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    rows = rows.join(common, F.col(f"row.`{site_col}`").eqNullSafe(F.col("site")), "left")
    text = F.col(f"row.`{text_col}`")
    lines = F.split(text, "\n")
    page = page_name(F.col(f"row.`{id_col}`"), F.coalesce(text, F.lit("")))
    rows = rows.withColumn("kept_here", F.array_max(F.transform(F.filter("common", lambda x: x["keeper"] == page), lambda x: x["pages"])))
    some = F.col("common").isNotNull() & text.isNotNull()
    dropped = F.transform(F.filter("common", lambda x: F.col("kept_here").isNull() | (x["pages"] > PASSAGE_PAGES * F.col("kept_here"))), lambda x: x["key"])
    rows = rows.withColumn("dropped", dropped)
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("dropped", line_key(x)))
    rows = rows.withColumn("kept", F.when(some, kept))
    new_text = F.when(some, F.array_join("kept", "\n")).otherwise(text).alias(text_col)
    count = F.when(some, F.size(lines) - F.size("kept")).otherwise(0).alias("lines_dropped")
    return rows.select(*[new_text if c == text_col else F.col(f"row.`{c}`") for c in keep], count)
