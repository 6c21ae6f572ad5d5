"""DuckDB SQL stating what the cross-stage reports return (test oracle)."""

from __future__ import annotations

from staylens.plans import drift_sql, recommend_sql, review_sql

HOTEL_DASHBOARD = drift_sql._BASE + """,
scores AS (
  SELECT hotel_id, aspect, sum(avg_sentiment_score * review_count) / sum(review_count) AS overall_aspect_score,
         sum(review_count) AS total_reviews
  FROM feed GROUP BY hotel_id, aspect)
SELECT s.hotel_id, s.aspect, s.overall_aspect_score, s.total_reviews, m.trend_direction, m.trend_slope,
       m.flagged_season, m.deviation_magnitude
FROM scores s LEFT JOIN summary m USING (hotel_id, aspect)"""

STAGE_REPORT = drift_sql._BASE + """,
profiles AS (SELECT DISTINCT profile_id FROM traveler_profiles)
SELECT (SELECT count(*) FROM feed) AS monthly_rows,
       (SELECT count(*) FROM feed WHERE avg_sentiment_score > 0) AS positive_rows,
       (SELECT count(*) FROM feed WHERE avg_sentiment_score < 0) AS negative_rows,
       (SELECT count(*) FROM summary) AS summary_rows,
       (SELECT count(*) FROM summary WHERE trend_direction = 'improving') AS improving,
       (SELECT count(*) FROM summary WHERE trend_direction = 'stable') AS stable,
       (SELECT count(*) FROM summary WHERE trend_direction = 'declining') AS declining,
       (SELECT count(flagged_season) FROM summary) AS flagged,
       (SELECT count(*) FROM profiles) AS profiles"""

ENTITY_COUNTS = """
WITH reviews AS (SELECT DISTINCT review_id, first(hotel_id ORDER BY ingested_at DESC, hotel_id DESC NULLS LAST)
                   OVER (PARTITION BY review_id) AS hotel_id FROM hotel_reviews),
feed AS (SELECT DISTINCT * FROM aspect_monthly_feed),
profiles AS (SELECT DISTINCT profile_id FROM traveler_profiles)
SELECT (SELECT count(*) FROM reviews) AS reviews, (SELECT count(DISTINCT hotel_id) FROM reviews) AS review_hotels,
       (SELECT count(*) FROM feed) AS feed_rows, (SELECT count(DISTINCT hotel_id) FROM feed) AS feed_hotels,
       (SELECT count(*) FROM profiles) AS profiles,
       (SELECT list(profile_id ORDER BY profile_id) FROM (SELECT profile_id FROM profiles ORDER BY profile_id LIMIT 5))
         AS first_profiles"""



REVIEW_TO_DRIFT_RUN = review_sql.on_review_monthly(drift_sql.DRIFT_SUMMARY)

REVIEW_TO_RECOMMENDATION_RUN = review_sql.on_review_monthly(recommend_sql.RECOMMENDATIONS_FLAT)

STAGE_RUN_REPORT = f"""
WITH tagged AS ({review_sql.ASPECT_SENTENCES}), monthly AS ({review_sql.MONTHLY_ASPECT_SENTIMENT_LEXICON}),
summary AS ({REVIEW_TO_DRIFT_RUN}), recommended AS ({REVIEW_TO_RECOMMENDATION_RUN})
SELECT (SELECT count(DISTINCT review_id) FROM hotel_reviews) AS reviews, (SELECT count(*) FROM tagged) AS tagged_rows,
       (SELECT count(*) FROM monthly) AS monthly_rows,
       (SELECT count(*) FROM monthly WHERE year_month = 'Unknown') AS undated_rows,
       (SELECT count(*) FROM summary) AS summary_rows,
       (SELECT count(*) FROM summary WHERE trend_direction = 'improving') AS improving,
       (SELECT count(*) FROM summary WHERE trend_direction = 'stable') AS stable,
       (SELECT count(*) FROM summary WHERE trend_direction = 'declining') AS declining,
       (SELECT count(flagged_season) FROM summary) AS flagged_pairs,
       (SELECT count(DISTINCT profile_id) FROM traveler_profiles) AS profiles,
       (SELECT count(*) FROM recommended) AS recommended_hotels"""

HOTEL_AUDIENCE = recommend_sql._ALL + """,
kinds AS (SELECT hotel_id, archetype, count(*) AS n, count_if(rank = 1) AS firsts FROM flat GROUP BY hotel_id, archetype),
per_hotel AS (
  SELECT hotel_id, sum(n) AS profiles, sum(firsts) AS first_places, max(n) AS most,
         first(archetype ORDER BY n DESC, archetype) AS top_archetype
  FROM kinds GROUP BY hotel_id)
SELECT hotel_id, hotel_name, coalesce(profiles, 0) AS profiles, coalesce(first_places, 0) AS first_places,
       coalesce(profiles, 0)::DOUBLE / nullif((SELECT count(*) FROM features), 0) AS share, top_archetype,
       coalesce(most, 0) AS top_archetype_profiles
FROM names LEFT JOIN per_hotel USING (hotel_id)"""
