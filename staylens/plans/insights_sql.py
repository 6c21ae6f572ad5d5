"""DuckDB SQL stating what the insight queries return (test oracle). Profiles and hotels are
compared pair by pair, which is what the Spark plans avoid."""

from __future__ import annotations

from staylens import config
from staylens.plans import recommend_sql, reports_sql, review_sql

_P, _N = (review_sql._count_words(words) for words in (config.LEXICON_POSITIVE, config.LEXICON_NEGATIVE))

TEXT_RECOMMENDATIONS = review_sql._PREFIX + f""",
praise AS (
  SELECT hotel_id, list_distinct(regexp_extract_all(sentence, '[a-z]+')) AS words
  FROM sentences WHERE hotel_id IS NOT NULL AND {_P} > {_N}),
hotel_words AS (SELECT hotel_id, word, count(*) AS n FROM (SELECT hotel_id, unnest(words) AS word FROM praise) GROUP BY ALL),
weights AS (SELECT word, ln((SELECT count(*) FROM praise) / sum(n)) AS weight FROM hotel_words GROUP BY word),
hotels AS (SELECT hotel_id, word, n * weight AS x FROM hotel_words JOIN weights USING (word)),
current_profiles AS (
  SELECT profile_id, description AS review_text FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, description DESC NULLS LAST) AS rn
    FROM traveler_profiles) WHERE rn = 1),
profile_words AS (
  SELECT profile_id, word, weight AS y
  FROM (SELECT profile_id, unnest(list_distinct(regexp_extract_all({review_sql.CLEANED}, '[a-z]+'))) AS word
        FROM current_profiles) JOIN weights USING (word)),
dots AS (SELECT profile_id, hotel_id, sum(x * y) AS dot FROM hotels JOIN profile_words USING (word) GROUP BY ALL),
similar_hotels AS (
  SELECT profile_id, hotel_id, round(dot / sqrt(h.s * p.s), 6) AS similarity
  FROM dots JOIN (SELECT hotel_id, sum(x * x) AS s FROM hotels GROUP BY ALL) h USING (hotel_id)
  JOIN (SELECT profile_id, sum(y * y) AS s FROM profile_words GROUP BY ALL) p USING (profile_id)
  WHERE dot > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY similarity DESC, hotel_id)::INTEGER AS rank
  FROM similar_hotels WHERE similarity > 0),
names AS (
  SELECT hotel_id, arg_min(hotel_name, review_id) AS hotel_name FROM current_reviews
  WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL GROUP BY hotel_id)
SELECT profile_id, rank, hotel_id, coalesce(hotel_name, hotel_id) AS hotel_name, similarity
FROM ranked LEFT JOIN names USING (hotel_id) WHERE rank <= 5"""

ASPECT_CONTRADICTIONS = review_sql._PREFIX + """,
stance AS (
  SELECT hotel_id, aspect, year_month, avg(sentiment_score) AS mean,
         min(CASE WHEN sentiment_score > 0.5 THEN sentence END) AS good,
         min(CASE WHEN sentiment_score < -0.5 THEN sentence END) AS bad
  FROM signed WHERE hotel_id IS NOT NULL AND sentiment_score <> 0.5
  GROUP BY review_id, hotel_id, aspect, year_month),
counted AS (
  SELECT hotel_id, aspect, count_if(mean > 1e-9) AS p, count_if(mean < -1e-9) AS n, count_if(abs(mean) <= 1e-9) AS m,
         min(good) AS good, min(bad) AS bad,
         len(list_intersect(coalesce(list(year_month) FILTER (WHERE mean > 1e-9 AND year_month <> 'Unknown'), []),
                            coalesce(list(year_month) FILTER (WHERE mean < -1e-9), []))) AS months
  FROM stance GROUP BY hotel_id, aspect)
SELECT hotel_id, aspect, p AS positive_reviews, n AS negative_reviews, m AS mixed_reviews,
       least(p, n) / (p + n) AS minority_share, months AS months_both, good AS positive_quote, bad AS negative_quote
FROM counted WHERE p > 0 AND n > 0"""

RECOMMENDATION_QUOTES = recommend_sql._ALL + ",\n" + review_sql.CURRENT_REVIEWS.strip() + "," + review_sql.PREPARED + f""",
strong AS (
  SELECT profile_id, rank, hotel_id, unnest(range(1, len(found) + 1))::INTEGER AS aspect_order, unnest(found) AS aspect
  FROM (SELECT profile_id, rank, hotel_id,
               list_transform(list_filter(items, lambda x: x.score > 0)[1:2], lambda x: x.aspect) AS found FROM lists)),
tagged AS (
  SELECT review_id, hotel_id, unnest(CASE WHEN len(aspects) = 0 THEN ['general'] ELSE aspects END) AS aspect, sentence,
         {_P} AS p, {_N} AS n
  FROM tags),
praise AS (
  SELECT hotel_id, aspect, sentence, count(DISTINCT review_id) AS reviews, max((p + 1) / (p + n + 2)) AS score
  FROM tagged WHERE p > n GROUP BY hotel_id, aspect, sentence),
quotes AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id, aspect ORDER BY reviews DESC, score DESC, sentence) AS place
                 FROM praise) WHERE place = 1)
SELECT profile_id, rank::INTEGER AS rank, s.hotel_id, aspect_order, s.aspect, sentence AS quote, coalesce(reviews, 0) AS reviews
FROM strong s LEFT JOIN quotes q ON q.hotel_id = s.hotel_id AND q.aspect = s.aspect"""

DRIFT_CHANGES = f"""
WITH later AS ({reports_sql.REVIEW_TO_DRIFT_RUN}),
earlier AS ({reports_sql.REVIEW_TO_DRIFT_RUN.replace(
    "FROM hotel_reviews", "FROM (SELECT * FROM hotel_reviews WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')")})
SELECT hotel_id, aspect, o.trend_direction AS old_direction, n.trend_direction AS new_direction, o.trend_slope AS old_slope,
       n.trend_slope AS new_slope, o.flagged_season AS old_season, n.flagged_season AS new_season
FROM earlier o FULL JOIN later n USING (hotel_id, aspect)
WHERE o.trend_direction IS DISTINCT FROM n.trend_direction OR o.flagged_season IS DISTINCT FROM n.flagged_season"""

NEUTRAL_AWARE_SENTIMENT = review_sql._PREFIX + f""",
labelled AS (
  SELECT upper(label) AS human, {review_sql.CLEANED.replace('review_text', 'sentence')} AS sentence FROM labelled_sentences
  WHERE upper(label) IN ('POSITIVE', 'NEGATIVE')),
judged AS (
  SELECT (greatest(p, n) + 1)::DOUBLE / (p + n + 2) AS confidence, (p >= n) <> (human = 'POSITIVE') AS wrong
  FROM (SELECT human, {_P} AS p, {_N} AS n FROM labelled)),
candidates AS (
  SELECT c.confidence, count_if(j.wrong) / count(*) AS error, count(*) AS decided
  FROM (SELECT DISTINCT confidence FROM judged WHERE confidence > 0.5) c JOIN judged j ON j.confidence >= c.confidence
  GROUP BY c.confidence),
best AS (
  SELECT confidence, error FROM candidates WHERE 2 * decided >= (SELECT count(*) FROM judged WHERE confidence > 0.5)
  ORDER BY error, confidence LIMIT 1)
SELECT hotel_id, aspect, year_month,
       count_if(sentiment_score >= (SELECT confidence FROM best)) AS positive,
       count_if(coalesce(abs(sentiment_score) < (SELECT confidence FROM best), true)) AS neutral,
       count_if(-sentiment_score >= (SELECT confidence FROM best)) AS negative,
       avg(CASE WHEN abs(sentiment_score) >= (SELECT confidence FROM best) THEN sentiment_score ELSE 0 END) AS avg_sentiment_score,
       (SELECT confidence FROM best) AS threshold, (SELECT error FROM best) AS threshold_error
FROM signed WHERE hotel_id IS NOT NULL GROUP BY hotel_id, aspect, year_month"""


TRAVELLER_TYPE_DIVIDE = review_sql._PREFIX + f""",
stance AS (
  SELECT review_id, hotel_id, aspect, avg(sentiment_score) > 0 AS good FROM signed
  WHERE hotel_id IS NOT NULL AND sentiment_score <> 0.5
  GROUP BY review_id, hotel_id, aspect HAVING abs(avg(sentiment_score)) > 1e-9),
cues AS (SELECT unnest({[tag for tag, _ in config.PERSONA_CUES]}) AS traveller_type,
                unnest({['|'.join(cues) for _, cues in config.PERSONA_CUES]}) AS cue),
marked AS (
  SELECT s.hotel_id, aspect, traveller_type, good, regexp_matches(cleaned_review_text, cue) AS own
  FROM stance s JOIN prepared p USING (review_id) CROSS JOIN cues),
shares AS (
  SELECT hotel_id, aspect, traveller_type, count_if(own) AS type_reviews, count_if(NOT own) AS other_reviews,
         avg(good::INTEGER) FILTER (WHERE own) AS type_positive, avg(good::INTEGER) FILTER (WHERE NOT own) AS other_positive
  FROM marked GROUP BY ALL)
SELECT *, type_positive - other_positive AS gap,
       (type_positive > 0.5 AND other_positive < 0.5) OR (type_positive < 0.5 AND other_positive > 0.5) AS opposed
FROM shares WHERE type_reviews > 0 AND other_reviews > 0"""

DECLINE_REASONS = review_sql._PREFIX + f""",
declining AS (SELECT hotel_id, aspect FROM ({reports_sql.REVIEW_TO_DRIFT_RUN}) WHERE trend_direction = 'declining'),
complaints AS (
  SELECT hotel_id, aspect, year_month, unnest(list_distinct(regexp_extract_all(sentence, '[a-z]+'))) AS word
  FROM signed WHERE sentiment_score < 0),
weights AS (
  SELECT word, ln((SELECT count(*) FROM signed WHERE sentiment_score < 0) / count(*)) AS weight FROM complaints GROUP BY word),
months AS (
  SELECT hotel_id, aspect, year_month, left(year_month, 4)::INTEGER * 12 + right(year_month, 2)::INTEGER AS m, count(*) AS n
  FROM signed JOIN declining USING (hotel_id, aspect) WHERE year_month <> 'Unknown' GROUP BY ALL),
halves AS (SELECT *, m <= (min(m) OVER p + max(m) OVER p) / 2 AS early FROM months WINDOW p AS (PARTITION BY hotel_id, aspect)),
sizes AS (SELECT hotel_id, aspect, sum(n) FILTER (WHERE early) AS a, sum(n) FILTER (WHERE NOT early) AS b FROM halves GROUP BY ALL),
shares AS (
  SELECT hotel_id, aspect, word, count_if(early) / any_value(a) AS early_share, count_if(NOT early) / any_value(b) AS late_share
  FROM complaints JOIN halves USING (hotel_id, aspect, year_month) JOIN sizes USING (hotel_id, aspect) GROUP BY ALL),
rises AS (
  SELECT hotel_id, aspect, word, early_share, late_share, round((late_share - early_share) * weight, 6) AS rise
  FROM shares JOIN weights USING (word)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hotel_id, aspect ORDER BY rise DESC, word)::INTEGER AS rank FROM rises WHERE rise > 0)
SELECT hotel_id, aspect, rank, word, early_share, late_share, rise FROM ranked WHERE rank <= 5"""
