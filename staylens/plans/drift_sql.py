"""DuckDB SQL stating what the drift-stage queries return (test oracle over views
named like the input tables). The leave-one-out check is written as a self-join
of each pair's seasons, independently of the Spark plan's array expressions."""

from __future__ import annotations

from staylens.plans.review_sql import SEASON_OF

_BASE = r"""
WITH feed AS (SELECT DISTINCT * FROM aspect_monthly_feed),
dated AS (
  SELECT hotel_id, aspect, year_month, ms AS month_start, """ + SEASON_OF.format(m="month(ms)") + r""" AS season,
         avg_sentiment_score, review_count
  FROM (SELECT *, CASE WHEN regexp_matches(year_month, '^[0-9]{4}-[0-9]{2}$')
                       THEN try_strptime(year_month || '-01', '%Y-%m-%d')::DATE END AS ms FROM feed)
  WHERE ms IS NOT NULL),
idx AS (
  SELECT *, (year(month_start) * 12 + month(month_start))
            - min(year(month_start) * 12 + month(month_start)) OVER (PARTITION BY hotel_id, aspect) AS x
  FROM dated),
means AS (
  SELECT *, sum(review_count * x) OVER p / sum(review_count) OVER p AS xm,
         sum(review_count * avg_sentiment_score) OVER p / sum(review_count) OVER p AS ym
  FROM idx WINDOW p AS (PARTITION BY hotel_id, aspect)),
sums AS (
  SELECT hotel_id, aspect, sum(review_count * (x - xm) * (avg_sentiment_score - ym)) AS num,
         sum(review_count * (x - xm) * (x - xm)) AS den, count(*) AS months
  FROM means GROUP BY hotel_id, aspect),
trend AS (
  SELECT hotel_id, aspect, slope AS trend_slope,
         CASE WHEN slope > 0.01 THEN 'improving' WHEN slope < -0.01 THEN 'declining' ELSE 'stable' END
           AS trend_direction
  FROM (SELECT hotel_id, aspect, CASE WHEN months < 2 OR den = 0 THEN 0.0 ELSE num / den END AS slope FROM sums)),
season_avg AS (
  SELECT hotel_id, aspect, season, avg(avg_sentiment_score) AS season_avg_score, count(*) AS months
  FROM dated GROUP BY hotel_id, aspect, season),
loo AS (
  SELECT a.hotel_id, a.aspect, a.season, a.season_avg_score, count(b.season) AS k,
         avg(b.season_avg_score) AS m, stddev_samp(b.season_avg_score) AS s
  FROM season_avg a LEFT JOIN season_avg b
    ON a.hotel_id = b.hotel_id AND a.aspect = b.aspect AND a.season <> b.season
  GROUP BY a.hotel_id, a.aspect, a.season, a.season_avg_score),
deviation AS (
  SELECT hotel_id, aspect, season, season_avg_score,
         coalesce(k >= 2 AND s > 1e-9 AND abs(season_avg_score - m) > s + 1e-12, false) AS is_anomalous_season,
         CASE WHEN k > 0 THEN abs(season_avg_score - m) ELSE 0.0 END AS deviation_magnitude
  FROM loo),
flagged AS (
  SELECT hotel_id, aspect, season AS flagged_season, deviation_magnitude FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, aspect ORDER BY season) AS rn FROM (
      SELECT *, max(deviation_magnitude) OVER (PARTITION BY hotel_id, aspect) AS top
      FROM deviation WHERE is_anomalous_season) WHERE deviation_magnitude >= top - 1e-12) WHERE rn = 1),
summary AS (
  SELECT t.hotel_id, t.aspect, t.trend_direction, t.trend_slope, f.flagged_season,
         coalesce(f.deviation_magnitude, 0.0) AS deviation_magnitude
  FROM trend t LEFT JOIN flagged f USING (hotel_id, aspect))"""

FEED_CALENDAR = _BASE + "\nSELECT * FROM dated"

UNDATED_FEED_ROWS = r"""
WITH feed AS (SELECT DISTINCT * FROM aspect_monthly_feed)
SELECT aspect, count(*) AS rows, sum(review_count) AS reviews FROM feed
WHERE NOT coalesce(regexp_matches(year_month, '^[0-9]{4}-[0-9]{2}$')
                   AND try_strptime(year_month || '-01', '%Y-%m-%d') IS NOT NULL, false)
GROUP BY aspect"""

SENTIMENT_TREND = _BASE + "\nSELECT * FROM trend"
SEASON_AVERAGE = _BASE + "\nSELECT * FROM season_avg"
SEASONAL_DEVIATION = _BASE + "\nSELECT * FROM deviation"
MOST_ANOMALOUS_SEASON = _BASE + "\nSELECT * FROM flagged"
DRIFT_SUMMARY = _BASE + "\nSELECT * FROM summary ORDER BY hotel_id, aspect"

TREND_DIRECTION_COUNTS = _BASE + """
SELECT trend_direction, count(*) AS pairs FROM summary GROUP BY trend_direction ORDER BY pairs DESC, trend_direction"""

ANOMALY_TOTALS = _BASE + """
SELECT (SELECT count(*) FROM deviation WHERE is_anomalous_season) AS flagged_seasons,
       (SELECT count(*) FROM deviation) AS seasons,
       (SELECT count(*) FROM (SELECT DISTINCT hotel_id, aspect FROM deviation WHERE is_anomalous_season)) AS flagged_pairs,
       (SELECT count(*) FROM trend) AS trend_pairs,
       CASE WHEN (SELECT count(*) FROM trend) > 0 THEN
         (SELECT count(*) FROM (SELECT DISTINCT hotel_id, aspect FROM deviation WHERE is_anomalous_season))::DOUBLE
         / (SELECT count(*) FROM trend) END AS flagged_share"""

STEEPEST_DECLINES = _BASE + """
SELECT row_number() OVER (ORDER BY trend_slope, hotel_id, aspect)::INTEGER AS rank, hotel_id, aspect, trend_slope,
       trend_direction, flagged_season
FROM summary ORDER BY trend_slope, hotel_id, aspect LIMIT 10"""

PLOT_TARGET = _BASE + """
SELECT hotel_id, aspect, trend_slope, trend_direction FROM summary
ORDER BY trend_direction <> 'declining', trend_slope, hotel_id, aspect LIMIT 1"""

PLOT_SERIES = _BASE + """,
target AS (SELECT hotel_id, aspect FROM summary
           ORDER BY trend_direction <> 'declining', trend_slope, hotel_id, aspect LIMIT 1)
SELECT month_start, avg_sentiment_score, review_count, least(greatest(review_count * 15, 30), 300) AS marker_size
FROM dated JOIN target USING (hotel_id, aspect) ORDER BY month_start"""

FLAGGED_PAIRS = _BASE + """
SELECT count(flagged_season) AS flagged, count(*) AS total,
       CASE WHEN count(*) > 0 THEN count(flagged_season)::DOUBLE / count(*) END AS share FROM summary"""

SEASON_PROFILE_BY_ASPECT = _BASE + """
SELECT aspect, coalesce(flagged_season, 'none') AS flagged_season, count(*) AS pairs FROM summary GROUP BY ALL"""

SCORE_SUMMARY = """
WITH feed AS (SELECT DISTINCT * FROM aspect_monthly_feed)
SELECT count(avg_sentiment_score) AS count, avg(avg_sentiment_score) AS mean, stddev_samp(avg_sentiment_score) AS std,
       min(avg_sentiment_score) AS min, quantile_cont(avg_sentiment_score, 0.25) AS p25,
       quantile_cont(avg_sentiment_score, 0.5) AS p50, quantile_cont(avg_sentiment_score, 0.75) AS p75,
       max(avg_sentiment_score) AS max
FROM feed"""

SCORE_SIGN_COUNTS = """
WITH feed AS (SELECT DISTINCT * FROM aspect_monthly_feed)
SELECT count_if(avg_sentiment_score > 0) AS positive, count_if(avg_sentiment_score < 0) AS negative,
       count_if(avg_sentiment_score = 0) AS zero FROM feed"""

DECLINING_PAIRS_LATEST = _BASE + """,
span AS (
  SELECT hotel_id, aspect, count(*) AS months, min(year_month) AS first_month,
         arg_max(year_month, month_start) AS last_month, arg_max(avg_sentiment_score, month_start) AS last_score,
         arg_max(review_count, month_start) AS last_reviews
  FROM dated GROUP BY hotel_id, aspect)
SELECT s.hotel_id, s.aspect, s.trend_slope, p.months, p.first_month, p.last_month, p.last_score, p.last_reviews
FROM summary s JOIN span p USING (hotel_id, aspect) WHERE s.trend_direction = 'declining'"""
