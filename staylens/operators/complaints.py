"""Words that guests complain with more than they used to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import text as tx
from staylens.operators.drift import PAIR
from staylens.operators.scoring import lexicon_score
from staylens.sources.scratch import written


def growing_complaints(counts: DataFrame, pairs: DataFrame, n: int = 5) -> DataFrame:
    """For each hotel aspect of ``pairs`` the ``n`` words whose share of complaints has grown
    most from the early to the late half of its months, weighted by how rare a word is among
    all complaints. ``counts`` says how often each sentence occurs per hotel aspect and month
    in all current reviews (``monthly.sentence_counts``), so a template that many guests use is
    scored and split into words once a month.
    """
    counted = counts.withColumn("complaint", lexicon_score(F.col("sentence")) < 0)
    start = tx.month_start(F.col("year_month"))
    counted = written(counted.withColumn("month", F.year(start) * 12 + F.month(start)), "sentence-counts")

    complaints = counted.filter("complaint")
    total = complaints.agg(F.sum("rows")).first()[0]
    words = F.explode(F.array_distinct(F.regexp_extract_all("sentence", F.lit("[a-z]+"), F.lit(0)))).alias("word")
    weights = complaints.select("rows", words).groupBy("word").agg(F.log(F.lit(total) / F.sum("rows")).alias("weight"))

    series = Window.partitionBy(*PAIR)
    months = counted.filter("month IS NOT NULL").groupBy(*PAIR, "month").agg(F.sum("rows").alias("rows"))
    early = 2 * F.col("month") <= F.col("span")
    halves = (months.join(pairs.select(*PAIR), PAIR, "left_semi")
              .withColumn("span", F.min("month").over(series) + F.max("month").over(series))
              .groupBy(*PAIR, "span").agg(F.sum(F.when(early, F.col("rows"))).alias("early_rows"),
                                          F.sum(F.when(~early, F.col("rows"))).alias("late_rows")))
    shares = (complaints.filter("month IS NOT NULL").join(halves, PAIR)
              .select(*PAIR, "early_rows", "late_rows", early.alias("early"), "rows", words)
              .groupBy(*PAIR, "early_rows", "late_rows", "word")
              .agg(F.sum(F.when(F.col("early"), F.col("rows")).otherwise(0)).alias("before"),
                   F.sum(F.when(F.col("early"), 0).otherwise(F.col("rows"))).alias("after"))
              .select(*PAIR, "word", (F.col("before") / F.col("early_rows")).alias("early_share"),
                      (F.col("after") / F.col("late_rows")).alias("late_share"))
              .filter("late_share > early_share"))
    rise = F.round((F.col("late_share") - F.col("early_share")) * F.col("weight"), 6)
    rank = F.row_number().over(series.orderBy(F.desc("rise"), "word"))
    return (shares.join(weights, "word").withColumn("rise", rise).filter("rise > 0").withColumn("rank", rank)
            .filter(F.col("rank") <= n).select(*PAIR, "rank", "word", "early_share", "late_share", "rise"))
