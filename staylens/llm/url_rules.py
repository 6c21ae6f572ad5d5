"""Allow and block rules for URLs, matched by hashed expressions.

A rule is a host and a path start. It fits the host and all its subdomains. Each URL is
expanded into host-suffix and path-prefix expressions; only the shapes that rules have
(labels of the host, characters of the path) are built, which loses nothing. The
expressions join the rules on a short prefix of their SHA-256, the whole digest is then
confirmed, and the longest rule wins (of equal ones that with the longer host, then
the one that blocks).

Defined results: a null URL or one without ``://`` has an empty host and path and no
rule; a URL that no rule fits gets the default verdict; every input row gives one row.
Distinct URLs are judged once, so a URL that fills a third of the table costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import let

PREFIX_DIGITS = 8  # hexadecimal; few rules share a prefix


def _host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*+", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(after, r"^[^/?#]*+([^?#]*+)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow", prefix_digits: int = PREFIX_DIGITS) -> DataFrame:
    """``rules`` has the columns host, path and verdict (``allow`` or ``block``). Returns
    every row's id with ``host``, ``path``, ``rule`` (host and path of the rule that
    decided, else null) and ``verdict``."""
    rules = (rules.select("host", "path", "verdict").where("host IS NOT NULL AND path IS NOT NULL")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    rules = rules.select("host", "path", "verdict", digest.alias("digest"),
                         F.substring(digest, 1, prefix_digits).alias("prefix"))
    shapes = (rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
              .distinct().collect())

    urls = pages.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct()
    host, path = _host_and_path(F.col("url"))
    urls = urls.select("url", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")

    def expression(n: int, chars: int) -> Column:
        fits = (F.size(labels) >= n) & (F.length("path") >= chars)
        suffix = F.array_join(F.slice(labels, -n, n), ".")
        return F.when(fits, F.concat_ws("\n", suffix, F.substring("path", 1, chars)))

    expressions = F.filter(F.array(*(expression(s.labels, s.chars) for s in shapes)), lambda e: e.isNotNull())
    hashed = F.transform(expressions.cast("array<string>"), lambda e: let(
        F.sha2(e, 256), lambda d: F.struct(F.substring(d, 1, prefix_digits).alias("prefix"), d.alias("digest"))))
    candidates = urls.select("url", F.inline(hashed))
    of_prefix = rules.groupBy("prefix").agg(F.collect_list(F.struct("digest", "host", "path", "verdict")).alias("rules"))
    confirmed = F.filter("rules", lambda r: r.digest == F.col("digest"))
    matched = candidates.join(of_prefix, "prefix").select("url", F.explode(confirmed).alias("r"))
    rank = F.struct(F.length(F.concat("r.host", "r.path")), F.length("r.host"), F.col("r.verdict"),
                    F.concat("r.host", "r.path").alias("rule"))
    best = matched.groupBy("url").agg(F.max(rank).alias("best"))

    host, path = _host_and_path(F.col("url"))
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).join(best, "url", "left")
            .select(F.col("id").alias(id_col), F.coalesce(host, F.lit("")).alias("host"),
                    F.coalesce(path, F.lit("")).alias("path"), F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
