"""What reviewers think of a hotel's aspects: stances per review, contradictions between
reviews, and the praise that most reviews share.

Sentences are scored in place by the word-count scorer, so the per-review steps keep the
partitioning by review of the de-duplication. A busy hotel is aggregated in every task
before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import config
from staylens.functions import text as tx
from staylens.functions.profile import persona_tags
from staylens.operators import reviews as rv
from staylens.operators.curation import current_reviews
from staylens.operators.monthly import scored_sentences
from staylens.operators.scoring import aspects_and_score, lexicon_score

NO_SIDE = 1e-9  # a mean score this close to 0 takes no side


def scored_aspect_rows(reviews: DataFrame) -> DataFrame:
    """Aspect sentences of current reviews with a hotel, with ``score``."""
    # one generator gives both, so that no later filter on the score computes it again
    found = F.explode(tx.let(aspects_and_score(F.col("sentence")), lambda s: F.transform(
        s["aspects"], lambda aspect: F.struct(aspect.alias("aspect"), s["score"].alias("score"))))).alias("found")
    return (rv.sentences(rv.prepared_reviews(reviews, drop_null_hotel=True))
            .select("review_id", "hotel_id", "position", "year_month", "sentence", found)
            .select("review_id", "hotel_id", "position", "found.aspect", "year_month", "sentence", "found.score"))


def review_stances(reviews: DataFrame) -> DataFrame:
    """One row per review and aspect: ``stance`` (positive, negative or mixed) by the mean
    score of its sentences that take a side, and one sentence for each side."""
    mean = F.avg("score")
    return (scored_aspect_rows(reviews).filter(F.col("score") != 0.5)
            .groupBy("review_id", "hotel_id", "aspect", "year_month")
            .agg(F.when(mean > NO_SIDE, "positive").when(mean < -NO_SIDE, "negative").otherwise("mixed").alias("stance"),
                 F.min(F.when(F.col("score") > 0.5, F.col("sentence"))).alias("positive_quote"),
                 F.min(F.when(F.col("score") < -0.5, F.col("sentence"))).alias("negative_quote")))


def contradictions(stances: DataFrame) -> DataFrame:
    """Hotel aspects with at least one positive and one negative review: how the reviews
    split, in how many months both sides occur, and one sentence for each side."""
    sides = ("positive", "negative", "mixed")
    quotes = [F.min(f"{side}_quote").alias(f"{side}_quote") for side in sides[:2]]
    monthly = stances.groupBy("hotel_id", "aspect", "year_month").agg(
        *[F.count_if(F.col("stance") == side).alias(side) for side in sides], *quotes)
    both = (F.col("year_month") != config.UNKNOWN) & (F.col("positive") > 0) & (F.col("negative") > 0)
    total = monthly.groupBy("hotel_id", "aspect").agg(
        *[F.sum(side).alias(f"{side}_reviews") for side in sides], F.count_if(both).alias("months_both"), *quotes)
    smaller = F.least("positive_reviews", "negative_reviews")
    return total.filter(smaller > 0).select(
        "hotel_id", "aspect", *[f"{side}_reviews" for side in sides],
        (smaller / (F.col("positive_reviews") + F.col("negative_reviews"))).alias("minority_share"),
        "months_both", "positive_quote", "negative_quote")


def shared_praise(reviews: DataFrame, wanted: DataFrame) -> DataFrame:
    """For every (hotel_id, aspect) of ``wanted`` that has praise: the praise ``quote`` found
    in the most ``reviews`` of the hotel; ties go to the higher score, then to the first text.
    Sentences without an aspect count as 'general'."""
    cur = rv.prepared_reviews(reviews, drop_null_hotel=True).join(wanted.select("hotel_id").distinct(), "hotel_id", "left_semi")
    once = cur.select("hotel_id", F.explode(F.array_distinct(tx.split_sentences(F.col("cleaned_review_text")))).alias("sentence"))
    counts = once.groupBy("hotel_id", "sentence").agg(F.count(F.lit(1)).alias("reviews"))
    praise = (counts.withColumn("score", lexicon_score(F.col("sentence"))).filter("score > 0.5")
              .withColumn("aspect", F.explode(tx.aspect_tags(F.col("sentence"), keep_general=True))))
    best = F.min(F.struct((-F.col("reviews")).alias("reviews"), (-F.col("score")).alias("score"), "sentence")).alias("best")
    return (praise.groupBy("hotel_id", "aspect").agg(best)
            .select("hotel_id", "aspect", F.col("best.sentence").alias("quote"), (-F.col("best.reviews")).alias("reviews")))


def traveller_divide(reviews: DataFrame) -> DataFrame:
    """How each kind of traveller judges a hotel aspect, beside all other reviewers. Stances
    are those of ``review_stances``, taken from each review's own sentences, so that one
    small aggregation per hotel and aspect is all that is shuffled."""
    # cleaned in a projection of its own: the text is searched for every traveller cue, and
    # each search would otherwise clean it again
    text = F.col("cleaned_review_text")
    own = (current_reviews(reviews).filter("hotel_id IS NOT NULL")
           .select("hotel_id", tx.clean_text(F.col("review_text")).alias("cleaned_review_text"))
           .select("hotel_id", persona_tags(text).alias("types"), scored_sentences(text).alias("sentences")))

    def mean(aspect):
        scores = F.transform(F.filter("sentences", lambda s: F.array_contains(s.aspects, aspect) & (s.score != 0.5)), lambda s: s.score)
        return F.try_divide(F.aggregate(scores, F.lit(0.0), lambda total, score: total + score), F.size(scores))
    means = F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"), mean(a).alias("mean")) for a in config.ASPECTS]))
    sides = (own.select("hotel_id", "types", means.alias("m")).filter(F.abs("m.mean") > NO_SIDE)
             .select("hotel_id", "m.aspect", "types", (F.col("m.mean") > 0).alias("good")))

    types = [tag for tag, _ in config.PERSONA_CUES]
    of_type = {t: F.array_contains("types", t) for t in types}
    counts = sides.groupBy("hotel_id", "aspect").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("good").alias("positive"),
        F.array(*[F.struct(F.lit(t).alias("traveller_type"), F.count_if(of_type[t]).alias("reviews"),
                           F.count_if(of_type[t] & F.col("good")).alias("positive")) for t in types]).alias("by_type"))
    each = (counts.withColumn("t", F.explode("by_type"))
            .select("hotel_id", "aspect", "t.traveller_type", F.col("t.reviews").alias("type_reviews"),
                    (F.col("reviews") - F.col("t.reviews")).alias("other_reviews"), F.col("t.positive").alias("a"),
                    (F.col("positive") - F.col("t.positive")).alias("b"))
            .filter("type_reviews > 0 AND other_reviews > 0")
            .withColumns({"type_positive": F.col("a") / F.col("type_reviews"), "other_positive": F.col("b") / F.col("other_reviews")}))
    return each.select("hotel_id", "aspect", "traveller_type", "type_reviews", "other_reviews", "type_positive", "other_positive",
                       (F.col("type_positive") - F.col("other_positive")).alias("gap"),
                       ((F.col("type_positive") - 0.5) * (F.col("other_positive") - 0.5) < 0).alias("opposed"))
