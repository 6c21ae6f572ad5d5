"""Recommendation stage: hotel aspect scores, ranking and evidence.

Ranking every profile against every hotel is the expensive part. Two facts keep it
small and free of a cross product:

* a profile's weights depend only on its vector of aspect keyword hits, and the
  number of such vectors is bounded by the keyword lists
  (``config.max_distinct_hit_vectors()``), whatever the number of profiles;
* the relevance of a hotel is linear in its five aspect scores.

So the distinct hit vectors (a bounded, small set) are shipped to every task of the
hotel matrix; each task keeps, per vector, only its best ``n`` hotels of each Arrow
batch, and a final per-vector top-n (with Catalyst's partial window group limit)
picks the global ranking. No profile-hotel pair is ever materialised, and results
are joined back to the profiles by hit code, with the bounded per-vector side
broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import config
from staylens.config import DEFAULT_SETTINGS, Settings
from staylens.functions.fmt import fixed, round_exact
from staylens.operators.profiles import HIT_COLUMNS, WEIGHT_COLUMNS

MATRIX_COLUMNS = list(config.ASPECTS)

# Largest per-vector result broadcast to the profile side (rows); above it the
# join back to profiles is a shuffle join with skew handling.
BROADCAST_ROW_LIMIT = 2_000_000


def hotel_aspect_scores(feed: DataFrame) -> DataFrame:
    """Review-weighted overall score and total reviews per (hotel_id, aspect) over
    all months of a de-duplicated monthly table."""
    return (feed.groupBy("hotel_id", "aspect")
                .agg(F.try_divide(F.sum(F.col("avg_sentiment_score") * F.col("review_count")),
                                  F.sum("review_count").cast("double")).alias("overall_aspect_score"),
                     F.sum("review_count").alias("total_reviews")))


def hotel_aspect_matrix(scores: DataFrame) -> DataFrame:
    """One row per hotel: the five aspect scores (0.0 when missing) and total
    reviews over all aspects, 'general' included (a fixed-value pivot)."""
    cols = [F.coalesce(F.max(F.when(F.col("aspect") == a, F.col("overall_aspect_score"))), F.lit(0.0)).alias(a)
            for a in config.ASPECTS]
    return scores.groupBy("hotel_id").agg(*cols, F.sum("total_reviews").alias("total_reviews"))


def review_names(current_reviews: DataFrame) -> DataFrame:
    """Per hotel: the name sent with its current review of smallest review_id among
    those with a name (partially aggregated per task, so a dominant hotel is one
    small group after the map side)."""
    return (current_reviews.filter(F.col("hotel_id").isNotNull() & F.col("hotel_name").isNotNull())
            .groupBy("hotel_id").agg(F.min_by("hotel_name", "review_id").alias("hotel_name")))


def hotel_names(current_reviews: DataFrame, feed_hotels: DataFrame) -> DataFrame:
    """Display name per hotel of ``feed_hotels``: its review name, or the id when
    no current review of it carries a name."""
    names = review_names(current_reviews)
    return (feed_hotels.select("hotel_id").distinct().join(names, "hotel_id", "left")
            .select("hotel_id", F.coalesce("hotel_name", "hotel_id").alias("hotel_name")))


# --- ranking -------------------------------------------------------------------------

_CANDIDATE_SCHEMA = T.StructType([
    T.StructField("hit_code", T.LongType()),
    T.StructField("hotel_id", T.StringType()),
    T.StructField("relevance", T.DoubleType()),
    T.StructField("total_reviews", T.LongType()),
] + [T.StructField(w, T.DoubleType()) for w in WEIGHT_COLUMNS])


def hit_vectors(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (hit_code, hits) of the profiles, checked against the bound."""
    rows = features.select("hit_code", *HIT_COLUMNS).distinct().collect()
    bound = config.max_distinct_hit_vectors()
    if len(rows) > bound:
        raise ValueError(f"{len(rows)} distinct hit vectors exceed the bound {bound}")
    codes = np.array([r[0] for r in rows], dtype=np.int64)
    hits = np.array([list(r[1:]) for r in rows], dtype=np.float64).reshape(len(rows), len(config.ASPECTS))
    return codes, hits


def weights_from_hits(hits: np.ndarray) -> np.ndarray:
    """Same arithmetic as the weight columns: hits / total, or 1/5 each."""
    total = hits.sum(axis=1, keepdims=True)
    even = np.full_like(hits, 1.0 / len(config.ASPECTS))
    safe = np.where(total == 0, 1.0, total)
    return np.where(total == 0, even, hits / safe)


def _batch_top_n(pdf: pd.DataFrame, codes: np.ndarray, weights: np.ndarray, n: int) -> pd.DataFrame:
    """Best ``n`` hotels of one batch for every weight vector.

    Rows are pre-ordered by (total_reviews desc, hotel_id asc), so with a stable
    order on relevance the row index is the full tie-break. Relevance is summed in
    aspect order, exactly as the SQL expression does.
    """
    pdf = pdf.sort_values(["total_reviews", "hotel_id"], ascending=[False, True], kind="mergesort")
    scores = pdf[MATRIX_COLUMNS].to_numpy(dtype=np.float64)
    ids = pdf["hotel_id"].to_numpy()
    totals = pdf["total_reviews"].to_numpy(dtype=np.int64)
    m = len(pdf)
    k = min(n, m)
    block = max(1, (1 << 21) // max(m, 1))
    out = []
    for start in range(0, len(codes), block):
        wb = weights[start:start + block]
        rel = scores[:, 0:1] * wb[None, :, 0]
        for a in range(1, scores.shape[1]):
            rel = rel + scores[:, a:a + 1] * wb[None, :, a]
        neg = -rel
        if m > k:
            kth = np.partition(neg, k - 1, axis=0)[k - 1]
            mask = neg <= kth[None, :]
        else:
            mask = np.ones_like(neg, dtype=bool)
        cols, rows = np.nonzero(mask.T)
        order = np.lexsort((rows, neg[rows, cols], cols))
        cols, rows = cols[order], rows[order]
        first = np.searchsorted(cols, cols, side="left")
        keep = (np.arange(len(cols)) - first) < k
        cols, rows = cols[keep], rows[keep]
        part = pd.DataFrame({
            "hit_code": codes[start + cols],
            "hotel_id": ids[rows],
            "relevance": rel[rows, cols],
            "total_reviews": totals[rows],
        })
        for i, w in enumerate(WEIGHT_COLUMNS):
            part[w] = wb[cols, i]
        out.append(part)
    return pd.concat(out, ignore_index=True)


def rank_hotels(spark: SparkSession, codes: np.ndarray, hits: np.ndarray, matrix: DataFrame,
                n: int = DEFAULT_SETTINGS.top_n) -> DataFrame:
    """Top ``n`` hotels per hit vector (``codes`` and ``hits`` from ``hit_vectors``):
    hit_code, rank, hotel_id, relevance, total_reviews and the vector's weights.

    relevance = w_cleanliness*cleanliness + ... + w_location*location (left to
    right); rank by relevance desc, total_reviews desc, hotel_id asc.
    """
    weights = weights_from_hits(hits)
    shared = spark.sparkContext.broadcast((codes, weights))

    def per_partition(batches):
        vec_codes, vec_weights = shared.value
        for pdf in batches:
            if len(pdf) and len(vec_codes):
                yield _batch_top_n(pdf, vec_codes, vec_weights, n)

    candidates = matrix.select("hotel_id", *MATRIX_COLUMNS, "total_reviews").mapInPandas(
        per_partition, _CANDIDATE_SCHEMA)
    order = Window.partitionBy("hit_code").orderBy(F.desc("relevance"), F.desc("total_reviews"), F.asc("hotel_id"))
    return (candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("hit_code", "rank", "hotel_id", "relevance", "total_reviews", *WEIGHT_COLUMNS))


# --- evidence ---------------------------------------------------------------------------

def hotel_score_lists(scores: DataFrame) -> DataFrame:
    """hotel_id -> array of (aspect, score) in aspect order (at most one entry per
    aspect)."""
    return (scores.groupBy("hotel_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("aspect"),
                                                      F.col("overall_aspect_score").alias("score"))))
                 .alias("aspect_scores")))


def _weight_of(aspect):
    w = F.lit(0.0)
    expr = None
    for a in config.ASPECTS:
        expr = (F.when(aspect == F.lit(a), F.col(f"w_{a}")) if expr is None
                else expr.when(aspect == F.lit(a), F.col(f"w_{a}")))
    return expr.otherwise(w)


def _items_text(items):
    return F.array_join(F.transform(items, lambda x: F.concat(x["aspect"], F.lit(" ("), fixed(x["score"], 2),
                                                              F.lit(")"))), ", ")


def _by_importance():
    """``aspect_scores`` of the row with the weights of its w_* columns: aspects in
    alphabetical order, stably ordered by weight*score descending ('general' weighs 0; -0.0
    equals 0.0)."""
    items = F.transform(F.col("aspect_scores"), lambda x: F.struct(
        x["aspect"].alias("aspect"), x["score"].alias("score"),
        _weight_of(x["aspect"]).alias("weight"),
        (_weight_of(x["aspect"]) * x["score"]).alias("product")))

    def by_product(left, right):
        return (F.when(left["product"] > right["product"], F.lit(-1))
                 .when(left["product"] < right["product"], F.lit(1))
                 .when(left["aspect"] < right["aspect"], F.lit(-1))
                 .when(left["aspect"] > right["aspect"], F.lit(1))
                 .otherwise(F.lit(0)))

    return F.array_sort(items, by_product)


def strong_matches(settings: Settings = DEFAULT_SETTINGS):
    """The aspects that the evidence names as strong matches, best first: the first two with
    score > 0."""
    return F.slice(F.filter(_by_importance(), lambda x: x["score"] > 0), 1, settings.top_n_aspects)


def evidence(with_caveat: bool = False, settings: Settings = DEFAULT_SETTINGS):
    """Evidence text from ``aspect_scores`` and the w_* columns of the row: the strong
    matches with two decimals. With ``with_caveat``, aspects with score below
    ``caveat_score`` and weight above ``caveat_weight`` are appended as a caveat.
    """
    ordered, positives = _by_importance(), strong_matches(settings)
    text = F.when(F.size(positives) > 0, F.concat(F.lit(config.EVIDENCE_PREFIX), _items_text(positives))) \
        .otherwise(F.lit(config.EVIDENCE_NONE))
    if not with_caveat:
        return text
    weak = F.filter(ordered, lambda x: (x["score"] < F.lit(settings.caveat_score))
                    & (x["weight"] > F.lit(settings.caveat_weight)))
    return F.when(F.size(weak) > 0, F.concat(text, F.lit(config.CAVEAT_PREFIX), _items_text(weak))).otherwise(text)


def vector_recommendations(ranked: DataFrame, score_lists: DataFrame, names: DataFrame | None,
                           ranked_rows: int, with_caveat: bool = False,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per (hit_code, rank): hotel, name (``review_names``; the id when missing or when
    ``names`` is None), rounded relevance and evidence.

    ``ranked`` holds at most ``ranked_rows`` (distinct hit vectors x n) rows. Within
    ``BROADCAST_ROW_LIMIT`` it is broadcast to the per-hotel lists and names (both
    keyed by hotel_id); above it the join shuffles on hotel_id, and a hotel ranked
    for many vectors is split by the skew-join handling.
    """
    if names is None:
        per_hotel = score_lists.withColumn("hotel_name", F.lit(None).cast("string"))
    else:
        per_hotel = score_lists.join(names, "hotel_id", "left")
    side = F.broadcast(ranked) if ranked_rows <= BROADCAST_ROW_LIMIT else ranked
    joined = per_hotel.join(side, "hotel_id")
    return joined.select(
        "hit_code", "rank", "hotel_id",
        F.coalesce("hotel_name", "hotel_id").alias("hotel_name"),
        "relevance", round_exact(F.col("relevance"), 4).alias("relevance_score"),
        "total_reviews",
        evidence(with_caveat, settings).alias("evidence"))


def join_profiles(features: DataFrame, per_vector: DataFrame, vectors: int, n: int) -> DataFrame:
    """Attach per-vector rows to every profile with that hit code. The per-vector side
    is broadcast when vectors x n is within ``BROADCAST_ROW_LIMIT``; profiles often
    share a few vectors, so a shuffle join on hit_code would be heavily skewed."""
    side = F.broadcast(per_vector) if vectors * n <= BROADCAST_ROW_LIMIT else per_vector
    return features.join(side, "hit_code")


def flat_recommendations(features: DataFrame, per_vector: DataFrame, vectors: int, n: int) -> DataFrame:
    return (join_profiles(features, per_vector, vectors, n)
            .select("profile_id", "archetype", "desired_dims", "rank", "hotel_id", "hotel_name",
                    "relevance_score", "evidence"))


def nested_recommendations(features: DataFrame, per_vector: DataFrame, vectors: int, n: int) -> DataFrame:
    """One row per profile with top_hotels as an array of structs in rank order
    (empty when no hotel has any score)."""
    hotels = (per_vector.groupBy("hit_code")
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col("rank").cast("int").alias("rank"), "hotel_id", "hotel_name", "relevance_score", "evidence")))
                  .alias("top_hotels")))
    side = F.broadcast(hotels) if vectors * n <= BROADCAST_ROW_LIMIT else hotels
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()), T.StructField("hotel_id", T.StringType()),
        T.StructField("hotel_name", T.StringType()), T.StructField("relevance_score", T.DoubleType()),
        T.StructField("evidence", T.StringType())])))
    return (features.join(side, "hit_code", "left")
            .select("profile_id", "archetype", "desired_dims",
                    F.coalesce("top_hotels", empty).alias("top_hotels")))
