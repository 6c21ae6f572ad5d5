"""Vocabularies and thresholds of the review-analytics jobs.

The values below define the results: changing a word or a pattern changes which
sentences are tagged, how profiles are weighted and how hotels rank. They are kept
together here, in the order in which the jobs use them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five hotel aspects, in the order used for profile weights and relevance sums.
ASPECTS = ("cleanliness", "service", "amenities", "value", "location")

# Aspect name given to review sentences that match no aspect pattern, when kept.
GENERAL_ASPECT = "general"

# Review-sentence aspect patterns: whole-word, case-insensitive regular expressions
# searched anywhere in a cleaned sentence. In cleanliness, service and location the
# optional plural "s" follows every word; in amenities and value only the words that
# carry their own "s?" take a plural.
ASPECT_PATTERNS = {
    "cleanliness": r"\b(clean|dirty|dusty|spotless|hygienic|smell|neat|messy|stain|wash|sheets|bathroom)s?\b",
    "service": r"\b(service|staff|friendly|helpful|rude|check-in|check-out|desk|manager|hospitality)s?\b",
    "amenities": r"\b(pool|gym|wifi|internet|breakfast|parking|elevator|ac|heater|tv|beds?|rooms?|showers?)\b",
    "value": r"\b(price|cost|expensive|cheap|value|worth|money|affordable|overpriced|deals?)\b",
    "location": r"\b(location|near|close|walk|distance|view|noisy|street|subway|airport|downtown|area)s?\b",
}

# Sentence boundary in cleaned review text: whitespace after '.', '!' or '?', except
# after the abbreviations mr. dr. ms. vs. st. etc. e.g. i.e. standing at a word start.
SENTENCE_BOUNDARY = r"(?<=[.!?])\s+(?<!\b(?:mr|dr|ms|vs|st|etc|e\.g|i\.e)\.\s)"

# Word-count sentiment scorer: whole-word hits of these words in a sentence.
LEXICON_POSITIVE = ("spotless", "fresh", "friendly", "helpful", "great", "fast", "lovely", "close")
LEXICON_NEGATIVE = ("dirty", "stain", "rude", "broken", "closed", "overpriced", "noisy", "not", "nothing")

# Profile keywords per hotel aspect, matched as plain substrings of the lower-cased
# description (so "corporate" contains "rate" and "spacious" contains "spa").
PROFILE_ASPECT_KEYWORDS = {
    "cleanliness": ("clean", "hygienic", "spotless", "housekeeping", "fresh", "tidy"),
    "service": ("service", "staff", "helpful", "friendly", "hospitality", "front desk", "check-in", "attentive"),
    "amenities": ("wifi", "internet", "pool", "gym", "breakfast", "meeting", "desk", "kids", "connecting room",
                  "accessible", "step-free", "family-friendly", "workspace", "spa"),
    "value": ("budget", "afford", "price", "cost", "expense", "value", "cheap", "rate"),
    "location": ("central", "walk", "location", "safe", "safety", "quiet", "downtown", "culture",
                 "market", "street", "area", "district", "office"),
}

# Travel dimensions and their substring keywords, in declared order (the order breaks
# ties between dimensions with equal hits).
DIMENSION_KEYWORDS = {
    "safety": ("safe", "safety", "secure", "security", "well-lit"),
    "local_culture": ("culture", "local", "market", "artisan", "authentic", "neighborhood"),
    "location_central": ("central", "downtown", "walk", "walkable", "distance", "near", "office district"),
    "business_connectivity": ("wifi", "internet", "meeting", "desk", "workspace", "conference", "call"),
    "family_friendly": ("kids", "toddler", "family", "connecting room", "children", "child"),
    "budget_value": ("budget", "afford", "cheap", "value", "cost", "price", "expense"),
    "luxury_comfort": ("luxury", "indulgent", "refinement", "five-star", "premium"),
    "accessibility": ("accessible", "step-free", "wheelchair", "roll-in"),
    "quiet_relaxation": ("quiet", "peaceful", "relax", "spa", "soundproof"),
    "cleanliness_priority": ("clean", "hygienic", "spotless", "housekeeping"),
}

# Persona tags of the archetype slug, in slug order, each with the substrings that
# trigger it.
PERSONA_CUES = (
    ("solo", ("solo",)),
    ("female", ("female",)),
    ("corporate", ("corporate", "business", "road-warrior", "road warrior")),
    ("family", ("famil", "toddler", "kids", "children")),
    ("couple", ("couple", "honeymoon")),
    ("budget", ("budget",)),
)

# Meteorological seasons by calendar month.
SEASON_BY_MONTH = {
    12: "Winter", 1: "Winter", 2: "Winter",
    3: "Spring", 4: "Spring", 5: "Spring",
    6: "Summer", 7: "Summer", 8: "Summer",
    9: "Autumn", 10: "Autumn", 11: "Autumn",
}

UNKNOWN = "Unknown"

# Reasons a current review is quarantined by validation, in report order: no hotel
# id, no text left after cleaning, no valid stay date, no star rating from 1 to 5.
VALIDATION_REASONS = ("no_hotel", "no_text", "bad_date", "bad_rating")

# Evidence texts of a recommended hotel.
EVIDENCE_PREFIX = "Strong match on: "
EVIDENCE_NONE = "No strongly positive aspects found for this profile's priorities."
CAVEAT_PREFIX = " | Caveat — weak on: "


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the stages (defaults are the documented behaviour)."""

    slope_threshold: float = 0.01          # |slope| above this is improving/declining
    std_floor: float = 1e-9                # a spread of the other seasons at or below this is zero
    deviation_margin: float = 1e-12        # deviation must exceed the spread by more than this
    top_n: int = 5                         # hotels per profile
    top_n_aspects: int = 2                 # aspects named in the evidence
    max_dims: int = 3                      # travel dimensions per profile
    caveat_score: float = -0.5             # an aspect scoring below this is weak ...
    caveat_weight: float = 0.1             # ... when the traveller's weight is above this
    marker_min: int = 30                   # chart marker size bounds
    marker_max: int = 300
    marker_scale: int = 15
    aspects: tuple = field(default=ASPECTS)


DEFAULT_SETTINGS = Settings()


def max_distinct_hit_vectors() -> int:
    """Upper bound on distinct profile aspect-hit vectors.

    Each aspect's hit count lies in 0..len(keywords), so at most the product of
    (len + 1) over the five aspects distinct vectors exist, whatever the data size.
    This bounds what the recommendation stage ships to every task.
    """
    bound = 1
    for aspect in ASPECTS:
        bound *= len(PROFILE_ASPECT_KEYWORDS[aspect]) + 1
    return bound
