"""Boilerplate lines, found by how many pages of their site repeat them.

A menu or a footer stands on a large share of a site's pages, while a sentence
of an article stands on one, however often other sites quote it. For each line
of a page, the share of the site's other pages that have the line too decides.

Copies of a page repeat its lines as well, but those are its content. Pages
that are equal or nearly equal count as one: each page draws a few of its
pairs of its lines, long lines more readily, and pages that draw a pair in
common belong together. Pages that share only a menu draw their own text instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.operators.spread import spread_join

#: A line is boilerplate if a larger share of the site's other pages have it.
MAX_SHARE = 0.02
#: Every site counts as having so many more pages without the line. On the smallest sites
#: a line then has to stand on most pages, and on large ones the number does not matter.
UNSEEN_PAGES = 48
#: Pairs of lines that each page draws to find its copies.
PAIRS = 6


def drawn_pairs(held: str) -> Column:
    """Hashes of ``PAIRS`` pairs of the lines in ``held``. A line may pair with itself; its chance grows with its weight."""

    def draw(k: int) -> Column:
        chance = lambda x: (F.shiftrightunsigned(F.xxhash64(x["line"], F.lit(k)), 11) + 1) / F.lit(float(1 << 53))
        ranked = F.transform(held, lambda x: F.struct((-F.log(chance(x)) / x["weight"]).alias("rank"), x["line"].alias("line")))
        return F.array_min(ranked)["line"]

    return F.array(*(F.xxhash64(draw(2 * k), draw(2 * k + 1)) for k in range(PAIRS)))


def differing_pages(pages: DataFrame) -> DataFrame:
    """``site, page, lines``: ``page`` is the same for equal and nearly equal pages of a site.

    ``pages`` has the hashed ``site`` and the array ``held`` of (line, weight), where long lines weigh much more.
    """
    drawing = pages.distinct().select("site", F.xxhash64("held.line").alias("own"), F.col("held.line").alias("lines"), drawn_pairs("held").alias("pairs"))
    # Pages without a line go only now, as a filter on computed lines would compute them twice.
    pages = stored(drawing, "page-lines").where(F.size("lines") > 0)
    drawn = pages.select("site", "own", F.posexplode("pairs").alias("draw", "pair"))
    common = drawn.groupBy("site", "draw", "pair").agg(F.min("own").alias("page"), F.max("own").alias("last")).where("page < last")
    copies = drawn.join(common, ["site", "draw", "pair"]).groupBy("site", "own").agg(F.min("page").alias("page"))
    return pages.join(copies, ["site", "own"], "left").select("site", F.coalesce("page", "own").alias("page"), "lines")


def boilerplate(pages: DataFrame, site: str, text: str, max_share: float = MAX_SHARE) -> DataFrame:
    """``site, lines``: hashes of the boilerplate lines of each site that has any; ``site`` is hashed too.

    Lines without a letter or digit, such as closing braces in code, are never
    boilerplate. Each page holds few lines, so at most (mean lines per page) /
    ``max_share`` lines of a site can exceed the share, however large it is.
    """
    held = F.transform(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[\p{L}\p{N}]")),
        lambda x: F.struct(F.xxhash64(x).alias("line"), F.pow(F.length(x), F.lit(4)).alias("weight")),
    )
    own = pages.select(F.xxhash64(site).alias("site"), F.array_distinct(held).alias("held"))
    differing = differing_pages(own)
    totals = differing.groupBy("site").agg(F.count_distinct("page").alias("n_pages"))
    others = F.col("n") - 1
    return (
        differing.select("site", "page", F.explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(F.count_distinct("page").alias("n"))
        .where("n > 1")
        .join(totals, "site")
        .where(others / (F.col("n_pages") - 1 + UNSEEN_PAGES) > max_share)
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and ``n_dropped_lines``.

    Blank lines stay, null texts stay null, and pages without a site count as
    one site. A page of boilerplate alone keeps an empty text. A column of
    ``pages`` named ``n_dropped_lines`` is replaced.
    """
    found = stored(boilerplate(pages, site, text, max_share), "boilerplate").select(F.col("site").alias("_site"), F.col("lines").alias("_known"))
    joined = spread_join(pages.withColumn("_site", F.xxhash64(site)), found, "_site", [text], "left")
    before = F.split(text, "\n")
    # The few boilerplate lines that a page holds are found first, so that its lines need not be compared with all those of the site.
    own = joined.withColumn("_own", F.array_intersect(F.transform(before, lambda x: F.xxhash64(x)), "_known"))
    cut = own.withColumn("_left", F.when(F.size("_own") > 0, F.filter(before, lambda x: ~F.array_contains("_own", F.xxhash64(x)))))
    dropped = F.when(F.col("_left").isNull(), 0).otherwise(F.size(before) - F.size("_left"))
    counted = cut.withColumn("n_dropped_lines", dropped)
    kept = F.when(F.col("_left").isNull(), F.col(text)).otherwise(F.array_join("_left", "\n")).alias(text)
    return counted.select(*(kept if c == text else F.col(c) for c in pages.columns if c != "n_dropped_lines"), "n_dropped_lines")
