"""Weeks in which a hotel aspect draws far more complaints than in the weeks before.

The weekly counts are kept as the same kind of deltas as the monthly table: each review adds
itself to the week in which it arrived, with ``score_sum`` 1 if it complains. When a newer
version of a review arrives, what the old one added is taken back, so alerts that rested on it
disappear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens import config
from staylens.operators.monthly import CONTRIBUTIONS

WEEKS_BEFORE = 8
MIN_REVIEWS = 5
DAY_US = 86_400_000_000


def weekly_contributions(sentences: Column) -> Column:
    """What a review version adds, from its scored ``sentences``, hotel_id and ``ingested_us``
    (microseconds since 1970): one entry per aspect it mentions, under the Monday of its week
    in UTC; empty without a hotel."""
    day = F.floor(F.col("ingested_us") / F.lit(DAY_US)).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # 1970-01-01 was a Thursday

    def per_aspect(aspect):
        own = F.filter(sentences, lambda s: F.array_contains(s["aspects"], F.lit(aspect)))
        return F.struct(F.lit(aspect).alias("aspect"), monday.cast("string").alias("year_month"),
                        F.exists(own, lambda s: s["score"] < 0).cast("double").alias("score_sum"),
                        F.when(F.size(own) > 0, 1).otherwise(0).cast("long").alias("rows"))
    found = F.filter(F.array(*[per_aspect(a) for a in config.ASPECTS]), lambda c: c["rows"] > 0)
    return F.when(F.col("hotel_id").isNotNull(), found).otherwise(F.array().cast(CONTRIBUTIONS))


def alerts(sums: DataFrame) -> DataFrame:
    """Alerts of the summed weekly deltas: weeks whose share of complaints is more than two
    standard errors above the share expected from the ``WEEKS_BEFORE`` calendar weeks before.
    Both spans need ``MIN_REVIEWS`` reviews. A pair has one row per week."""
    monday = F.to_date("year_month")
    weeks = sums.select("hotel_id", "aspect", monday.alias("week_start"), F.floor(F.unix_date(monday) / 7).alias("week"),
                        "reviews", F.round("score_sum").cast("long").alias("complaints"))
    before = Window.partitionBy("hotel_id", "aspect").orderBy("week").rangeBetween(-WEEKS_BEFORE, -1)
    known = (weeks.withColumns({f"earlier_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("reviews", "complaints")})
             .filter((F.col("reviews") >= MIN_REVIEWS) & (F.col("earlier_reviews") >= MIN_REVIEWS))
             .withColumn("expected_share", (F.col("earlier_complaints") + 1) / (F.col("earlier_reviews") + 2)))
    share = F.col("expected_share")
    limit = share + 2 * F.sqrt(share * (1 - share) / F.col("reviews"))
    return known.filter(F.col("complaints") / F.col("reviews") - limit > 1e-9).select(
        "hotel_id", "aspect", "week_start", "reviews", "complaints", "earlier_reviews", "earlier_complaints", "expected_share")
