"""Queries of the recommendation stage: profiles and hotel scores to ranked hotels
with evidence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT_SETTINGS, Settings
from staylens.functions.fmt import plain_decimal
from staylens.operators import curation, profiles as pr, recommend as rc
from staylens.sources import tables


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.hotel_aspect_scores(curation.distinct_feed(tables.monthly_feed(spark, data_dir)))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_features(tables.profiles(spark, data_dir))


def hotel_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted overall score and total reviews per hotel and aspect."""
    return _scores(spark, data_dir)


def hotel_aspect_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hotel: five aspect scores side by side and total evidence."""
    return rc.hotel_aspect_matrix(_scores(spark, data_dir))


def profile_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect weights of every current profile from keyword hits."""
    return pr.profile_weights(_features(spark, data_dir))


def profile_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three travel dimensions per current profile."""
    return pr.profile_dims(_features(spark, data_dir))


def profile_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archetype slug and dimensions per current profile."""
    return pr.profile_archetypes(_features(spark, data_dir))


def profile_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the ranking shares between profiles: current profiles, distinct
    keyword-hit vectors (profiles with equal vectors get equal weights and one shared
    ranking), distinct archetypes, and profiles per ranked vector, the saving of
    ranking each vector once."""
    features = _features(spark, data_dir)
    return (features.agg(F.count(F.lit(1)).alias("profiles"),
                         F.count_distinct("hit_code").alias("distinct_hit_vectors"),
                         F.count_distinct("archetype").alias("distinct_archetypes"))
            .withColumn("profiles_per_vector", F.try_divide(F.col("profiles").cast("double"),
                                                            F.col("distinct_hit_vectors").cast("double"))))


def hotel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every hotel in the monthly table."""
    feed = tables.monthly_feed(spark, data_dir)
    current = curation.current_reviews(tables.reviews(spark, data_dir), ["hotel_id", "hotel_name"])
    return rc.hotel_names(current, feed)


@dataclass
class Ranking:
    """Intermediate results of one ranking run over given inputs."""

    features: DataFrame
    scores: DataFrame
    ranked: DataFrame
    vectors: int
    n: int


def rank(spark: SparkSession, profiles: DataFrame, feed: DataFrame,
         settings: Settings = DEFAULT_SETTINGS, n: int | None = None) -> Ranking:
    """Rank hotels for the distinct hit vectors of ``profiles`` over a raw monthly
    table ``feed``."""
    n = settings.top_n if n is None else n
    features = pr.profile_features(profiles, settings)
    scores = rc.hotel_aspect_scores(curation.distinct_feed(feed))
    matrix = rc.hotel_aspect_matrix(scores)
    codes, hits = rc.hit_vectors(features)
    ranked = rc.rank_hotels(spark, codes, hits, matrix, n)
    return Ranking(features, scores, ranked, max(len(codes), 1), n)


def _per_vector(r: Ranking, names: DataFrame | None, with_caveat: bool = False) -> DataFrame:
    return rc.vector_recommendations(r.ranked, rc.hotel_score_lists(r.scores), names, r.vectors * r.n, with_caveat)


def hotel_relevance_topn(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` hotels per current profile by weighted aspect relevance."""
    r = rank(spark, tables.profiles(spark, data_dir), tables.monthly_feed(spark, data_dir), n=n)
    return (rc.join_profiles(r.features, r.ranked, r.vectors, r.n)
            .select("profile_id", "rank", "hotel_id", "relevance", "total_reviews"))


def _evidence_rows(spark: SparkSession, data_dir: str, with_caveat: bool) -> DataFrame:
    r = rank(spark, tables.profiles(spark, data_dir), tables.monthly_feed(spark, data_dir))
    per_vector = _per_vector(r, None, with_caveat)
    return (rc.join_profiles(r.features, per_vector, r.vectors, r.n)
            .select("profile_id", "rank", "hotel_id", "evidence"))


def hotel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence text of every recommended hotel (two best positive aspects)."""
    return _evidence_rows(spark, data_dir, with_caveat=False)


def evidence_with_caveat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence text plus a caveat on strongly negative aspects the traveller
    weighs."""
    return _evidence_rows(spark, data_dir, with_caveat=True)


def recommendations(spark: SparkSession, profiles: DataFrame, feed: DataFrame, reviews: DataFrame,
                    nested: bool, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Recommendations of every current profile, flat (one row per rank) or nested
    (one row per profile)."""
    r = rank(spark, profiles, feed, settings)
    per_vector = _per_vector(r, rc.review_names(curation.current_reviews(reviews, ["hotel_id", "hotel_name"])))
    if nested:
        return rc.nested_recommendations(r.features, per_vector, r.vectors, r.n)
    return rc.flat_recommendations(r.features, per_vector, r.vectors, r.n)


def _inputs(spark: SparkSession, data_dir: str):
    return (tables.profiles(spark, data_dir), tables.monthly_feed(spark, data_dir),
            tables.reviews(spark, data_dir))


def recommendations_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per profile and recommended hotel."""
    return recommendations(spark, *_inputs(spark, data_dir), nested=False)


def hotel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested recommendations: one row per current profile with its top hotels."""
    return recommendations(spark, *_inputs(spark, data_dir), nested=True)


def cards_of(nested: DataFrame) -> DataFrame:
    """Markdown card per profile from nested recommendations."""
    hotel_block = F.transform(F.col("top_hotels"), lambda h: F.concat(
        F.lit("**#"), h["rank"].cast("string"), F.lit(" — "), h["hotel_name"], F.lit("** (relevance: "),
        plain_decimal(h["relevance_score"]), F.lit(")\n\n> "), h["evidence"], F.lit("\n\n")))
    card = F.concat(F.lit("### Recommendations for `"), F.col("profile_id"), F.lit("` — *"), F.col("archetype"),
                    F.lit("*\n\n**Priorities:** "), F.array_join("desired_dims", ", "), F.lit("\n\n"),
                    F.array_join(hotel_block, ""))
    return nested.select("profile_id", card.alias("card"))


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable Markdown recommendation card per profile."""
    return cards_of(hotel_recommendations(spark, data_dir))


def recommendation_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations serialised as one JSON object per profile."""
    nested = hotel_recommendations(spark, data_dir)
    return nested.select("profile_id", F.to_json(F.struct("profile_id", "archetype", "desired_dims",
                                                          "top_hotels")).alias("json"))


def _smallest_profiles(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """The ``k`` smallest profile ids (every id has one current version, so the
    ids alone decide)."""
    return tables.profiles(spark, data_dir).select("profile_id").distinct().orderBy("profile_id").limit(k)


def _of_profiles(spark: SparkSession, data_dir: str, ids: DataFrame, recommendations_path: str | None) -> DataFrame:
    """Flat recommendations of the profiles in ``ids`` (a handful): read from the stored
    recommendations, or ranked for these profiles only."""
    if recommendations_path is None:
        profiles, feed, reviews = _inputs(spark, data_dir)
        return recommendations(spark, profiles.join(F.broadcast(ids), "profile_id", "left_semi"), feed, reviews, nested=False)
    stored = tables.read_recommendations_json(spark, recommendations_path).join(F.broadcast(ids), "profile_id", "left_semi")
    return stored.select("profile_id", "archetype", "desired_dims", F.explode("top_hotels").alias("hotel")).select(
        "profile_id", "archetype", "desired_dims", "hotel.*").select(
        "profile_id", "archetype", "desired_dims", "rank", "hotel_id", "hotel_name", "relevance_score", "evidence")


def profile_lookup(spark: SparkSession, data_dir: str, profile_id: str | None = None,
                   recommendations_path: str | None = None) -> DataFrame:
    """Recommendations of one profile as rows (default: the smallest current id), stored at
    ``recommendations_path`` or made anew."""
    ids = (_smallest_profiles(spark, data_dir, 1) if profile_id is None
           else spark.createDataFrame([(profile_id,)], "profile_id string"))
    return _of_profiles(spark, data_dir, ids, recommendations_path).orderBy("rank")


def compare_profiles(spark: SparkSession, data_dir: str, profile_ids: list[str] | None = None,
                     recommendations_path: str | None = None) -> DataFrame:
    """Top three hotels of chosen profiles side by side (default: the two smallest
    current ids), stored at ``recommendations_path`` or made anew."""
    ids = (_smallest_profiles(spark, data_dir, 2) if profile_ids is None
           else spark.createDataFrame([(p,) for p in profile_ids], "profile_id string"))
    return (_of_profiles(spark, data_dir, ids, recommendations_path).filter(F.col("rank") <= 3)
            .select("profile_id", "archetype", "desired_dims", "rank", "hotel_name", "relevance_score", "evidence")
            .orderBy("profile_id", "rank"))


def profile_peek(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` current profiles by id, as sent."""
    cur = curation.first_current(tables.profiles(spark, data_dir), "profile_id", "updated_at", n)
    return cur.select("profile_id", "description")
