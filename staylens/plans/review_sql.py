"""DuckDB SQL stating what the review-stage queries return.

Each constant is a complete query over views named like the input tables
(``hotel_reviews`` ...). They are written independently of the Spark plans and
serve as their test oracle. DuckDB's RE2 has no look-behind, so the sentence split
marks boundaries with a control character and then restores those that follow an
abbreviation; RE2's ``\\s`` is ASCII, so the other Unicode spaces are listed.
"""

from __future__ import annotations

from staylens import config

_WS = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"

CURRENT_REVIEWS = r"""
current_reviews AS (
  SELECT review_id, hotel_id, hotel_name, rating, review_date, review_text, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
                 hotel_id DESC NULLS LAST, hotel_name DESC NULLS LAST, rating DESC NULLS LAST,
                 review_date DESC NULLS LAST, review_text DESC NULLS LAST) AS rn
        FROM hotel_reviews) WHERE rn = 1)"""

CLEANED = (r"trim(regexp_replace(regexp_replace(lower(coalesce(review_text, '')), "
           r"'[^a-z0-9" + _WS + r".!?,''\-]', '', 'g'), '[" + _WS + r"]+', ' ', 'g'))")

STAY_DATE = r"""CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
  THEN coalesce(try_strptime(review_date, '%Y-%m-%d %H:%M:%S'), try_strptime(review_date, '%Y-%m-%d'))::DATE END"""

SEASON_OF = r"""CASE WHEN {m} IN (12, 1, 2) THEN 'Winter' WHEN {m} IN (3, 4, 5) THEN 'Spring'
  WHEN {m} IN (6, 7, 8) THEN 'Summer' WHEN {m} IN (9, 10, 11) THEN 'Autumn' ELSE 'Unknown' END"""

SPLIT = r"""list_filter(list_transform(string_split(
  regexp_replace(regexp_replace(cleaned_review_text, '([.!?])\s+', '\1' || chr(1), 'g'),
                 '\b(mr|dr|ms|vs|st|etc|e\.g|i\.e)\.' || chr(1), '\1. ', 'g'),
  chr(1)), lambda x: trim(x)), lambda x: x <> '')"""


def _tag_list() -> str:
    items = ", ".join(f"CASE WHEN regexp_matches(sentence, '(?i){p}') THEN '{a}' END"
                      for a, p in config.ASPECT_PATTERNS.items())
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _count_words(words) -> str:
    return r"len(regexp_extract_all(sentence, '\b(" + "|".join(words) + r")\b'))"


PREPARED = f"""
prepared AS (
  SELECT review_id, hotel_id, {CLEANED} AS cleaned_review_text,
         coalesce(strftime({STAY_DATE}, '%Y-%m'), 'Unknown') AS year_month
  FROM current_reviews),
split AS (
  SELECT review_id, hotel_id, year_month, {SPLIT} AS parts FROM prepared),
sentences AS (
  SELECT review_id, hotel_id, year_month, unnest(range(1, len(parts) + 1))::INTEGER AS position,
         unnest(parts) AS sentence
  FROM split),
tags AS (
  SELECT *, {_tag_list()} AS aspects FROM sentences),
aspect_rows AS (
  SELECT review_id, hotel_id, position, unnest(aspects) AS aspect, year_month, sentence FROM tags),
scored AS (
  SELECT sentence, {_count_words(config.LEXICON_POSITIVE)} AS p, {_count_words(config.LEXICON_NEGATIVE)} AS n
  FROM (SELECT DISTINCT sentence FROM aspect_rows)),
sentence_scores AS (
  SELECT sentence, CASE WHEN p >= n THEN 'POSITIVE' ELSE 'NEGATIVE' END AS label,
         (greatest(p, n) + 1)::DOUBLE / (p + n + 2) AS confidence FROM scored),
signed AS (
  SELECT a.*, CASE WHEN upper(s.label) = 'POSITIVE' THEN s.confidence ELSE -s.confidence END AS sentiment_score
  FROM aspect_rows a JOIN sentence_scores s USING (sentence))"""

_PREFIX = "WITH " + CURRENT_REVIEWS.strip() + "," + PREPARED

CLEAN_REVIEWS = "WITH " + CURRENT_REVIEWS.strip() + f"""
SELECT review_id, hotel_id, hotel_name, rating, review_text, {CLEANED} AS cleaned_review_text
FROM current_reviews"""

REVIEW_CALENDAR = f"""
WITH current_reviews AS (
  SELECT review_id, review_date FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, review_date DESC NULLS LAST) AS rn
    FROM hotel_reviews) WHERE rn = 1),
d AS (SELECT review_id, {STAY_DATE} AS stay_date FROM current_reviews)
SELECT review_id, stay_date, coalesce(year(stay_date), -1)::INTEGER AS year,
       coalesce(month(stay_date), -1)::INTEGER AS month, coalesce(quarter(stay_date), -1)::INTEGER AS quarter,
       {SEASON_OF.format(m='month(stay_date)')} AS season,
       coalesce(strftime(stay_date, '%Y-%m'), 'Unknown') AS year_month
FROM d"""

REVIEW_SENTENCES = _PREFIX + """
SELECT review_id, hotel_id, position, sentence FROM sentences"""

ASPECT_SENTENCES = _PREFIX + """
SELECT review_id, hotel_id, position, aspect, year_month, sentence FROM aspect_rows"""

ASPECT_SENTENCES_GENERAL = _PREFIX + """
SELECT review_id, hotel_id, position, unnest(CASE WHEN len(aspects) = 0 THEN ['general'] ELSE aspects END) AS aspect,
       year_month, sentence
FROM tags"""

DISTINCT_SENTENCE_SCORES = _PREFIX + """
SELECT sentence, label, confidence FROM sentence_scores"""

SIGNED_SENTENCE_SCORES = _PREFIX + """
SELECT review_id, hotel_id, position, aspect, year_month, sentence, sentiment_score FROM signed"""

_MONTHLY_SELECT = """
SELECT hotel_id, aspect, year_month, avg(sentiment_score) AS avg_sentiment_score,
       count(DISTINCT review_id) AS review_count
FROM signed WHERE hotel_id IS NOT NULL
GROUP BY hotel_id, aspect, year_month"""

MONTHLY_ASPECT_SENTIMENT_LEXICON = _PREFIX + _MONTHLY_SELECT


def on_review_monthly(query_sql: str) -> str:
    """A query over the monthly feed rewritten to read the review stage's own
    monthly output (CTE ``review_monthly``) instead."""
    body = query_sql.strip()
    if not body.startswith("WITH "):
        raise ValueError("expected a query that starts with WITH")
    return (_PREFIX + ",\nreview_monthly AS (" + _MONTHLY_SELECT + "),\n"
            + body[len("WITH "):].replace("aspect_monthly_feed", "review_monthly"))

MONTHLY_ASPECT_SENTIMENT_GENERAL = _PREFIX.replace(
    "SELECT review_id, hotel_id, position, unnest(aspects) AS aspect, year_month, sentence FROM tags",
    "SELECT review_id, hotel_id, position, unnest(CASE WHEN len(aspects) = 0 THEN ['general'] ELSE aspects END)"
    " AS aspect, year_month, sentence FROM tags") + _MONTHLY_SELECT

TAGGING_STATS = _PREFIX + """
SELECT count(*) AS records, count(DISTINCT sentence) AS distinct_sentences,
       CASE WHEN count(DISTINCT sentence) > 0 THEN count(*)::DOUBLE / count(DISTINCT sentence) END AS ratio
FROM aspect_rows"""

TEXT_DUPLICATION = "WITH " + CURRENT_REVIEWS.strip() + f"""
SELECT count(*) AS reviews,
       count(DISTINCT review_text) + max(CASE WHEN review_text IS NULL THEN 1 ELSE 0 END) AS distinct_texts,
       count(DISTINCT {CLEANED}) AS distinct_cleaned
FROM current_reviews"""

FIRST_N_REVIEWS = "WITH " + CURRENT_REVIEWS.strip() + """
SELECT * FROM current_reviews ORDER BY review_id LIMIT 1000"""

REVIEW_PREVIEW = "WITH " + CURRENT_REVIEWS.strip() + f"""
SELECT review_id, hotel_id, review_text, {CLEANED} AS cleaned_review_text,
       coalesce(strftime({STAY_DATE}, '%Y-%m'), 'Unknown') AS year_month
FROM current_reviews ORDER BY review_id LIMIT 5"""

REVIEW_NULL_COUNTS = """
WITH c AS (
  SELECT count(*) AS n, count(review_id) AS review_id, count(hotel_id) AS hotel_id, count(hotel_name) AS hotel_name,
         count(rating) AS rating, count(review_date) AS review_date, count(review_text) AS review_text,
         count(ingested_at) AS ingested_at
  FROM hotel_reviews)
SELECT column_name, n - filled AS nulls, n AS rows FROM (
  SELECT 'review_id' AS column_name, review_id AS filled, n FROM c UNION ALL
  SELECT 'hotel_id', hotel_id, n FROM c UNION ALL SELECT 'hotel_name', hotel_name, n FROM c UNION ALL
  SELECT 'rating', rating, n FROM c UNION ALL SELECT 'review_date', review_date, n FROM c UNION ALL
  SELECT 'review_text', review_text, n FROM c UNION ALL SELECT 'ingested_at', ingested_at, n FROM c)"""

RATING_DISTRIBUTION = """
WITH r AS (SELECT rating, count(*) AS reviews FROM hotel_reviews WHERE rating IS NOT NULL GROUP BY rating)
SELECT rating, reviews, reviews * 100.0 / sum(reviews) OVER () AS pct,
       repeat('#', floor(reviews * 100.0 / sum(reviews) OVER () / 2)::INTEGER) AS bar
FROM r ORDER BY rating"""

REVIEW_SHAPE = """
WITH n AS (SELECT count(*) AS rows FROM hotel_reviews)
SELECT column_name, data_type, position, rows, 7 AS columns
FROM (VALUES ('review_id', 'string', 1), ('hotel_id', 'string', 2), ('hotel_name', 'string', 3),
             ('rating', 'int', 4), ('review_date', 'string', 5), ('review_text', 'string', 6),
             ('ingested_at', 'timestamp', 7)) AS t(column_name, data_type, position), n"""

_VALIDATION = f"""
v AS (
  SELECT review_id, hotel_id, list_filter([
    CASE WHEN hotel_id IS NULL OR regexp_matches(hotel_id, '^[{_WS}]*$') THEN 'no_hotel' END,
    CASE WHEN {CLEANED} = '' THEN 'no_text' END,
    CASE WHEN ({STAY_DATE}) IS NULL THEN 'bad_date' END,
    CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating' END], lambda x: x IS NOT NULL) AS reasons
  FROM current_reviews)"""

REVIEW_VALIDATION = "WITH " + CURRENT_REVIEWS.strip() + "," + _VALIDATION + """
SELECT * FROM v WHERE len(reasons) > 0"""

VALIDATION_REASON_COUNTS = "WITH " + CURRENT_REVIEWS.strip() + "," + _VALIDATION + """,
t AS (
  SELECT count(*) AS current_reviews, count_if(list_contains(reasons, 'no_hotel')) AS no_hotel,
         count_if(list_contains(reasons, 'no_text')) AS no_text,
         count_if(list_contains(reasons, 'bad_date')) AS bad_date,
         count_if(list_contains(reasons, 'bad_rating')) AS bad_rating
  FROM v)
SELECT 'no_hotel' AS reason, no_hotel AS reviews, current_reviews,
       no_hotel * 100.0::DOUBLE / nullif(current_reviews, 0) AS pct FROM t
UNION ALL SELECT 'no_text', no_text, current_reviews, no_text * 100.0::DOUBLE / nullif(current_reviews, 0) FROM t
UNION ALL SELECT 'bad_date', bad_date, current_reviews, bad_date * 100.0::DOUBLE / nullif(current_reviews, 0) FROM t
UNION ALL SELECT 'bad_rating', bad_rating, current_reviews,
                 bad_rating * 100.0::DOUBLE / nullif(current_reviews, 0) FROM t"""

INGESTION_LAG = f"""
WITH current_reviews AS (
  SELECT review_id, review_date, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, review_date DESC NULLS LAST) AS rn
    FROM hotel_reviews) WHERE rn = 1),
d AS (SELECT timezone('UTC', ingested_at) AS ingested, {STAY_DATE} AS stay FROM current_reviews),
l AS (
  SELECT (year(ingested) * 12 + month(ingested) - year(stay) * 12 - month(stay))::INTEGER AS lag_months,
         count(*) AS reviews
  FROM d WHERE stay IS NOT NULL GROUP BY 1)
SELECT lag_months, reviews, reviews * 100.0::DOUBLE / (sum(reviews) OVER ())::DOUBLE AS pct,
       (sum(reviews) OVER (ORDER BY lag_months))::DOUBLE * 100.0::DOUBLE / (sum(reviews) OVER ())::DOUBLE
         AS cumulative_pct
FROM l ORDER BY lag_months"""

RATING_SENTIMENT_AGREEMENT = "WITH " + CURRENT_REVIEWS.strip() + f""",
prepared AS (SELECT review_id, rating, {CLEANED} AS cleaned_review_text FROM current_reviews),
s AS (SELECT review_id, rating, unnest({SPLIT}) AS sentence FROM prepared),
a AS (SELECT review_id, rating, {_count_words(config.LEXICON_POSITIVE)} AS p,
             {_count_words(config.LEXICON_NEGATIVE)} AS n
      FROM s WHERE len({_tag_list()}) > 0),
r AS (
  SELECT review_id, rating,
         avg(CASE WHEN p >= n THEN 1.0::DOUBLE ELSE -1.0::DOUBLE END * (greatest(p, n) + 1)::DOUBLE / (p + n + 2))
           AS sentiment
  FROM a GROUP BY review_id, rating)
SELECT rating, count(*) AS reviews, avg(sentiment) AS avg_review_sentiment,
       count_if(sentiment > 0) / count(*) AS positive_share
FROM r WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating"""
