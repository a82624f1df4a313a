"""Removal of boilerplate lines by how often a site repeats them.

For every site, the number of its pages that contain a line is divided by
the number of all its pages.  Lines above the boilerplate ratio go, such as
menus, footers and notices, while a line that many different sites quote once
stays.  A site has few such lines, at most a page's average number of lines
divided by the ratio, so they travel as one short list per site and each page
is cleaned where it lies; pages are never taken apart and put together again.

Defined cases: a line counts once per page; lines of ASCII white space only are
kept and never counted; a line stays unless two pages with different texts have
it, so copies of a page keep their text; pages without a site keep all lines; a
null text gives an empty one; repeated page rows are pages of their own; an
empty table gives an empty result.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.session import stage_table

MAX_RATIO = 0.2
WHITE = " \t\n\x0b\f\r"


def html_lines(html: Column) -> Column:
    """The text of a page with every tag turned into a line end."""
    return F.regexp_replace(html, r"<[^>]*>", "\n")


def drop_boilerplate_lines(
    pages: DataFrame,
    id_col: str,
    host: Column,
    text: Column,
    max_ratio: float = MAX_RATIO,
) -> DataFrame:
    """One row per page: id, host, text without boilerplate, n_lines and n_dropped (blank lines not counted)."""
    rows = stage_table(
        pages.select(F.col(id_col).alias("id"), host.alias("host"), F.coalesce(text, F.lit("")).alias("text")), "page-texts"
    )
    lines = F.split("text", "\n", -1)
    sited = rows.where("host != ''")
    digests = F.array_distinct(F.transform(F.filter(lines, _filled), _digest))
    by_line = sited.select("host", F.xxhash64("text").alias("page"), F.explode(digests).alias("line")).groupBy("host", "line")
    # Copies of one page say nothing about its lines.
    on_pages = by_line.agg(F.count(F.lit(1)).alias("n"), (F.min("page") != F.max("page")).alias("shared"))
    totals = sited.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    boilerplate = (
        on_pages.where("shared")
        .join(totals, "host")
        .where(F.col("n") > F.col("pages") * max_ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )
    joined = rows.join(stage_table(boilerplate, "boilerplate"), "host", "left")
    repeated = lambda line: _filled(line) & F.array_contains(F.col("boilerplate"), _digest(line))
    kept = F.when(F.col("boilerplate").isNull(), lines).otherwise(F.filter(lines, lambda line: ~repeated(line)))
    return joined.withColumn("kept", kept).select(
        "id",
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.size(F.filter(lines, _filled)).alias("n_lines"),
        (F.size(lines) - F.size("kept")).alias("n_dropped"),
    )


def _filled(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE)) != ""


def _digest(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(WHITE)))
