"""Queries that go beyond fixed keyword lists and single slopes: matching and tagging
learned from the reviews, disagreement between reviewers, and what changed over time."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import (aspect_model, batch_scoring, change_points, complaints, curation, drift, monthly,
                                praise_match, recommend as rc, reviews as rv, scorer_check, season_test, stances)
from staylens.plans import recommend_stage
from staylens.sources import tables
from staylens.sources.scratch import written


def text_recommendations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` hotels whose praise is closest to the words of each traveller description."""
    reviews = tables.reviews(spark, data_dir)
    matches = praise_match.match_profiles(tables.profiles(spark, data_dir), reviews, n)
    names = rc.review_names(curation.current_reviews(reviews, ["hotel_id", "hotel_name"]))
    return matches.join(names, "hotel_id", "left").select(
        "profile_id", "rank", "hotel_id", F.coalesce("hotel_name", "hotel_id").alias("hotel_name"), "similarity")


def learned_aspect_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aspect of every distinct review sentence, learned from its words other than the
    aspect keywords, so that sentences without a keyword get one too."""
    sents = rv.sentences(rv.prepared_reviews(tables.reviews(spark, data_dir)))
    return aspect_model.learned_aspects(sents.select("sentence").distinct())


def scorer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count scorer and the trained classifier against human labels, on sentences
    that the classifier has not learned from."""
    return scorer_check.scorer_comparison(tables.labelled_sentences(spark, data_dir))


def aspect_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel aspects on which reviewers contradict each other, how evenly they split and
    whether both sides occur in the same months."""
    return stances.contradictions(stances.review_stances(tables.reviews(spark, data_dir)))


def recommendation_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every aspect that the evidence of a recommendation names: the praise that most
    reviews of the hotel share. Quotes are found per hotel, before profiles are joined."""
    r = recommend_stage.rank(spark, tables.profiles(spark, data_dir), tables.monthly_feed(spark, data_dir))
    lists = rc.hotel_score_lists(r.scores)
    named = written(lists.join(r.ranked, "hotel_id").select(
        "hit_code", "rank", "hotel_id", F.posexplode(F.transform(rc.strong_matches(), lambda m: m["aspect"])).alias("pos", "aspect")), "named-aspects")
    quotes = stances.shared_praise(tables.reviews(spark, data_dir), named)
    quoted = named.join(quotes, ["hotel_id", "aspect"], "left")
    return rc.join_profiles(r.features.select("profile_id", "hit_code"), quoted, r.vectors, 2 * r.n).select(
        "profile_id", "rank", "hotel_id", (F.col("pos") + 1).alias("aspect_order"), "aspect", "quote",
        F.coalesce("reviews", F.lit(0)).alias("reviews"))


def drift_changes(spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Hotel aspects whose trend direction or flagged season differs between a run over the
    reviews that had arrived before ``since`` and a run over all of them."""
    reviews = curation.current_before_and_now(tables.reviews(spark, data_dir), F.timestamp_seconds(F.lit(since.timestamp())))
    # both runs share most reviews, whose text is taken apart once
    tagged = rv.tag_aspects(rv.sentences(rv.prepared(reviews, drop_null_hotel=True, keep=("runs",))))
    table = written(monthly.monthly_sentiment(tagged, runs="runs"), "monthly")

    def summary(run: str) -> DataFrame:
        return drift.drift_summary(curation.distinct_feed(table.filter(F.col("run") == run).drop("run"))).select(
            "hotel_id", "aspect", F.col("trend_direction").alias(f"{run}_direction"),
            F.col("trend_slope").alias(f"{run}_slope"), F.col("flagged_season").alias(f"{run}_season"))

    both = summary("old").join(summary("new"), ["hotel_id", "aspect"], "full")
    same = F.col("old_direction").eqNullSafe(F.col("new_direction")) & F.col("old_season").eqNullSafe(F.col("new_season"))
    return both.filter(~same).select("hotel_id", "aspect", "old_direction", "new_direction", "old_slope", "new_slope",
                                     "old_season", "new_season")


def neutral_aware_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment with a neutral class: sentences that the word-count scorer is not
    sure about count as 0. The cut-off comes from human labels and is reported with its error."""
    threshold, error = scorer_check.trusted_confidence(tables.labelled_sentences(spark, data_dir))
    score = F.col("score")
    decided = F.abs(score) >= F.lit(threshold) if threshold is not None else F.lit(False)
    sents = rv.sentences(rv.prepared_reviews(tables.reviews(spark, data_dir), drop_null_hotel=True))
    return (batch_scoring.aspect_scores(sents, ["hotel_id", "year_month"]).groupBy("hotel_id", "aspect", "year_month")
            .agg(F.count_if(decided & (score > 0)).alias("positive"), F.count_if(~decided).alias("neutral"),
                 F.count_if(decided & (score < 0)).alias("negative"),
                 F.avg(F.when(decided, score).otherwise(0.0)).alias("avg_sentiment_score"))
            .withColumns({"threshold": F.lit(threshold).cast("double"), "threshold_error": F.lit(error).cast("double")}))


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the sentiment about a hotel aspect moved to a new level and stayed."""
    return change_points.change_points(drift.dated_feed(curation.distinct_feed(tables.monthly_feed(spark, data_dir))))


def significant_seasons(spark: SparkSession, data_dir: str, level: float = 0.05) -> DataFrame:
    """Hotel aspects whose seasons differ more than chance explains, beside the season that
    the drift summary flags. ``level`` bounds the expected share of false alarms."""
    feed = curation.distinct_feed(tables.monthly_feed(spark, data_dir))
    tests = season_test.adjusted_for_tests(season_test.season_differences(drift.dated_feed(feed)))
    flagged = drift.drift_summary(feed).select("hotel_id", "aspect", "flagged_season")
    return tests.join(flagged, ["hotel_id", "aspect"], "left").select(
        "hotel_id", "aspect", "months", "seasons", *[F.round(c, 6).alias(c) for c in ("h", "p_value", "q_value")],
        (F.col("q_value") <= level).alias("significant"), "flagged_season")


def traveller_type_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of traveller, such as families, who judge a hotel aspect differently from the
    other guests: the share of positive reviews on both sides."""
    return stances.traveller_divide(tables.reviews(spark, data_dir))


def decline_reasons(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every declining hotel aspect, the complaint words that have grown most."""
    # the text is taken apart once, for the trend and for the complaints
    keys = written(monthly.month_keys(rv.aspect_sentences(tables.reviews(spark, data_dir))), "month-keys")
    table = written(monthly.sentiment_of_keys(keys), "monthly")
    declining = drift.sentiment_trend(drift.dated_feed(curation.distinct_feed(table))).filter("trend_direction = 'declining'")
    return complaints.growing_complaints(monthly.sentence_counts(keys), declining, n)
