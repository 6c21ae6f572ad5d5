"""DuckDB SQL stating what the recommendation-stage queries return (test oracle over
views named like the input tables). It ranks by brute force over every
profile-hotel pair, which is what the Spark plan avoids."""

from __future__ import annotations

from staylens import config

_TEXT = "lower(coalesce(description, ''))"


def _hits(keywords) -> str:
    return "(" + " + ".join(f"contains(t, '{k}')::INTEGER" for k in dict.fromkeys(keywords)) + ")"


def _dims() -> str:
    items = ", ".join(f"{{'neg': -{_hits(kws)}, 'ord': {i}, 'dim': '{d}'}}"
                      for i, (d, kws) in enumerate(config.DIMENSION_KEYWORDS.items()))
    return f"list_transform(list_sort(list_filter([{items}], lambda x: x.neg < 0))[1:3], lambda x: x.dim)"


def _tags() -> str:
    items = ", ".join("CASE WHEN " + " OR ".join(f"contains(t, '{c}')" for c in cues) + f" THEN '{tag}' END"
                      for tag, cues in config.PERSONA_CUES)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_A = config.ASPECTS

_PROFILES = f"""
WITH cur AS (
  SELECT profile_id, description FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, description DESC NULLS LAST) AS rn
    FROM traveler_profiles) WHERE rn = 1),
txt AS (SELECT profile_id, description, {_TEXT} AS t FROM cur),
hits AS (
  SELECT profile_id, t, {", ".join(f"{_hits(config.PROFILE_ASPECT_KEYWORDS[a])} AS h_{a}" for a in _A)},
         {_dims()} AS dims0, {_tags()} AS tags
  FROM txt),
prof AS (
  SELECT profile_id, {", ".join(f"h_{a}" for a in _A)}, ({" + ".join(f"h_{a}" for a in _A)}) AS total_hits,
         CASE WHEN len(dims0) = 0 THEN ['general'] ELSE dims0 END AS desired_dims, tags
  FROM hits),
features AS (
  SELECT profile_id, {", ".join(f"CASE WHEN total_hits = 0 THEN 0.2 ELSE h_{a}::DOUBLE / total_hits END AS w_{a}" for a in _A)},
         total_hits::INTEGER AS total_hits, desired_dims,
         CASE WHEN len(tags) > 0 THEN array_to_string((CASE WHEN list_contains(tags, split_part(desired_dims[1], '_', 1))
                    THEN tags ELSE list_append(tags, split_part(desired_dims[1], '_', 1)) END)[1:3], '_')
              ELSE array_to_string(desired_dims[1:2], '_') END AS archetype
  FROM prof)"""

_SCORES = """
feed AS (SELECT DISTINCT * FROM aspect_monthly_feed),
scores AS (
  SELECT hotel_id, aspect, sum(avg_sentiment_score * review_count) / sum(review_count) AS overall_aspect_score,
         sum(review_count) AS total_reviews
  FROM feed GROUP BY hotel_id, aspect),
matrix AS (
  SELECT hotel_id, """ + ", ".join(
    f"coalesce(max(CASE WHEN aspect = '{a}' THEN overall_aspect_score END), 0.0) AS {a}" for a in _A) + """,
         sum(total_reviews) AS total_reviews
  FROM scores GROUP BY hotel_id)"""

_RANKED = """,
pairs AS (
  SELECT f.*, m.hotel_id, m.total_reviews, """ + " + ".join(f"w_{a} * {a}" for a in _A) + """ AS relevance
  FROM features f, matrix m),
topn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id
                   ORDER BY relevance DESC, total_reviews DESC, hotel_id) AS rank FROM pairs) WHERE rank <= 5),
lists AS (
  SELECT t.profile_id, t.rank, t.hotel_id,
         list_sort(list(struct_pack(neg := -(CASE s.aspect """ + " ".join(
    f"WHEN '{a}' THEN t.w_{a}" for a in _A) + """ ELSE 0.0 END * s.overall_aspect_score) + 0.0,
                               aspect := s.aspect, score := s.overall_aspect_score,
                               w := CASE s.aspect """ + " ".join(f"WHEN '{a}' THEN t.w_{a}" for a in _A) + """ ELSE 0.0 END))) AS items
  FROM topn t JOIN scores s USING (hotel_id) GROUP BY t.profile_id, t.rank, t.hotel_id),
ev AS (
  SELECT profile_id, rank, hotel_id,
         CASE WHEN len(list_filter(items, lambda x: x.score > 0)) > 0 THEN 'Strong match on: ' || array_to_string(
              list_transform(list_filter(items, lambda x: x.score > 0)[1:2],
                             lambda x: x.aspect || ' (' || printf('%.2f', x.score) || ')'), ', ')
              ELSE 'No strongly positive aspects found for this profile''s priorities.' END AS evidence,
         list_transform(list_filter(items, lambda x: x.score < -0.5 AND x.w > 0.1),
                        lambda x: x.aspect || ' (' || printf('%.2f', x.score) || ')') AS weak
  FROM lists),
cur_reviews AS (
  SELECT review_id, hotel_id, hotel_name FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
             hotel_id DESC NULLS LAST, hotel_name DESC NULLS LAST) AS rn FROM hotel_reviews) WHERE rn = 1),
names AS (
  SELECT h.hotel_id, coalesce(n.hotel_name, h.hotel_id) AS hotel_name
  FROM (SELECT DISTINCT hotel_id FROM aspect_monthly_feed) h
  LEFT JOIN (SELECT hotel_id, arg_min(hotel_name, review_id) AS hotel_name FROM cur_reviews
             WHERE hotel_id IS NOT NULL AND hotel_name IS NOT NULL GROUP BY hotel_id) n USING (hotel_id)),
flat AS (
  SELECT f.profile_id, f.archetype, f.desired_dims, t.rank::INTEGER AS rank, t.hotel_id, n.hotel_name,
         printf('%.4f', t.relevance)::DOUBLE AS relevance_score, e.evidence
  FROM topn t JOIN features f USING (profile_id) JOIN ev e ON e.profile_id = t.profile_id AND e.rank = t.rank
  JOIN names n ON n.hotel_id = t.hotel_id)"""

_ALL = _PROFILES + "," + _SCORES + _RANKED

PROFILE_WEIGHTS = _PROFILES + "\nSELECT profile_id, " + ", ".join(f"w_{a}" for a in _A) + ", total_hits FROM features"
PROFILE_DIMS = _PROFILES + "\nSELECT profile_id, desired_dims FROM features"
PROFILE_ARCHETYPES = _PROFILES + "\nSELECT profile_id, archetype, desired_dims FROM features"
PROFILE_SHARING = _PROFILES + f"""
SELECT count(*) AS profiles, count(DISTINCT [{", ".join(f"p.h_{a}" for a in _A)}]) AS distinct_hit_vectors,
       count(DISTINCT f.archetype) AS distinct_archetypes,
       count(*)::DOUBLE / nullif(count(DISTINCT [{", ".join(f"p.h_{a}" for a in _A)}]), 0) AS profiles_per_vector
FROM prof p JOIN features f USING (profile_id)"""

HOTEL_ASPECT_SCORES = "WITH" + _SCORES + "\nSELECT * FROM scores"
HOTEL_ASPECT_MATRIX = "WITH" + _SCORES + "\nSELECT * FROM matrix"

HOTEL_NAMES = _ALL + "\nSELECT * FROM names"
HOTEL_RELEVANCE_TOPN = _ALL + "\nSELECT profile_id, rank::INTEGER AS rank, hotel_id, relevance, total_reviews FROM topn"
HOTEL_EVIDENCE = _ALL + "\nSELECT profile_id, rank::INTEGER AS rank, hotel_id, evidence FROM ev"
EVIDENCE_WITH_CAVEAT = _ALL + """
SELECT profile_id, rank::INTEGER AS rank, hotel_id,
       CASE WHEN len(weak) > 0 THEN evidence || ' | Caveat — weak on: ' || array_to_string(weak, ', ')
            ELSE evidence END AS evidence
FROM ev"""
RECOMMENDATIONS_FLAT = _ALL + "\nSELECT * FROM flat"

HOTEL_RECOMMENDATIONS = _ALL + """
SELECT f.profile_id, f.archetype, f.desired_dims,
       coalesce(list(struct_pack(rank := r.rank, hotel_id := r.hotel_id, hotel_name := r.hotel_name,
                                 relevance_score := r.relevance_score, evidence := r.evidence) ORDER BY r.rank)
                FILTER (WHERE r.rank IS NOT NULL), []) AS top_hotels
FROM features f LEFT JOIN flat r USING (profile_id)
GROUP BY f.profile_id, f.archetype, f.desired_dims"""

PROFILE_LOOKUP = _ALL + """
SELECT * FROM flat WHERE profile_id = (SELECT min(profile_id) FROM features) ORDER BY rank"""

COMPARE_PROFILES = _ALL + """
SELECT profile_id, archetype, desired_dims, rank, hotel_name, relevance_score, evidence FROM flat
WHERE rank <= 3 AND profile_id IN (SELECT profile_id FROM features ORDER BY profile_id LIMIT 2)
ORDER BY profile_id, rank"""

PROFILE_PEEK = _PROFILES + "\nSELECT profile_id, description FROM cur ORDER BY profile_id LIMIT 3"
