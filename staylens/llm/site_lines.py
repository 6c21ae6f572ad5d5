"""Drop lines that are boilerplate of their site.

A line is boilerplate of a site when more than ``max_share`` of the site's different page
texts (and at least ``min_pages``) contain it. Copies of one text count as one page:
otherwise a text copied often enough would lose all its lines. Lines are counted by hash
after each page's repeats are removed; copies and counts combine before they are shuffled,
so a text, site or line with a third of all rows costs no more than any other. A site has
fewer than (lines per page / ``max_share``) boilerplate lines, so they travel as one short
list per site.

Defined results: a null text stays null; pages without a site keep all lines; blank
lines stay; null texts count as one page together; a text that loses all its lines becomes
empty. Other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import has_word
from staylens.sources.scratch import written


def boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text", max_share: float = 0.1,
                min_pages: int = 5) -> DataFrame:
    """One row per site that has boilerplate: ``site`` and the hashes of its ``lines``."""
    pages = pages.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).where("site IS NOT NULL")
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), has_word), lambda line: F.xxhash64(line)))
    different = pages.select("site", F.xxhash64("text").alias("page"), F.coalesce(lines, F.array().cast("array<bigint>")).alias("lines")).distinct()
    # the null line of every page counts the pages
    counts = written(different.select("site", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "lines")).alias("line"))
                     .groupBy("site", "line").agg(F.count("*").alias("n"))
                     .where(F.col("line").isNull() | (F.col("n") >= min_pages)), "line-counts")
    total = counts.where("line IS NULL").select("site", F.col("n").alias("n_pages"))
    return (counts.where("line IS NOT NULL").join(total, "site").where(F.col("n") > max_share * F.col("n_pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site_col: str = "source", text_col: str = "text", max_share: float = 0.1,
                     min_pages: int = 5, dropped_col: str | None = None) -> DataFrame:
    """``pages`` without boilerplate lines; ``dropped_col`` names a column for how many
    lines each page lost."""
    found = written(boilerplate(pages, site_col, text_col, max_share, min_pages), "boilerplate")
    free = "_" * max(map(len, pages.columns))  # names longer than all others are free
    of_site, listed = f"{free}site", f"{free}lines"
    sites = found.select(F.col("site").alias(of_site), F.col("lines").alias(listed))
    joined = pages.join(sites, F.col(site_col) == F.col(of_site), "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(listed, F.xxhash64(line)))
    if dropped_col:
        joined = joined.withColumn(dropped_col, F.when(F.col(listed).isNull() | F.col(text_col).isNull(), 0)
                                   .otherwise(F.size(lines) - F.size(kept)))
    return joined.withColumn(text_col, F.when(F.col(listed).isNull(), F.col(text_col))
                             .otherwise(F.array_join(kept, "\n"))).drop(of_site, listed)
