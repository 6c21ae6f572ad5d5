"""Text and calendar expressions of the review stage.

Everything here returns a ``Column`` built from Spark SQL functions, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens import config

# Characters kept by cleaning. They are listed one by one, because a regular expression looks
# up such a list in a table, while it compares every character with the ends of a range.
_KEPT = r"abcdefghijklmnopqrstuvwxyz0123456789 .!?,'\-"
_DROPPED = f"[^{_KEPT}]+"
# Whitespace other than the blank.  ``(?U)`` makes ``\s`` Unicode-aware (no-break space,
# U+0085, ...); U+001C..U+001F count as whitespace as well.
_OTHER_SPACE = rf"(?U)[^{_KEPT}](?<=[\s\x1c-\x1f])"

# Review dates: 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'; the parse rejects impossible
# calendar dates and times.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_MONTH_SHAPE = r"^[0-9]{4}-[0-9]{2}$"


def clean_text(text: Column) -> Column:
    """Normalise review text for matching: null -> '', lower-case, delete characters
    outside the kept set, collapse whitespace runs to one space, trim."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    kept = F.regexp_replace(F.regexp_replace(lowered, _OTHER_SPACE, " "), _DROPPED, "")
    return F.trim(F.regexp_replace(kept, "  +", " "))


def split_sentences(cleaned: Column) -> Column:
    """array<string> of the trimmed, non-empty sentences of cleaned text."""
    # cleaned text has no line breaks; splitting at one needs no regular expression
    parts = F.split(F.regexp_replace(cleaned, config.SENTENCE_BOUNDARY, "\n"), "\n")
    return F.filter(parts, lambda s: s != F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda v: use(v))[0]


def _whole_words(pattern: str) -> set[str]:
    """The words that a pattern like ``\\b(pool|beds?)s?\\b`` matches."""
    words, plural = re.fullmatch(r"\\b\((.+)\)(s\?)?\\b", pattern).groups()
    return {form for word in words.split("|") for form in
            ({word.removesuffix("s?"), word.removesuffix("s?") + "s"} if plural or word.endswith("s?") else {word})}


ASPECT_WORDS = {aspect: _whole_words(pattern) for aspect, pattern in config.ASPECT_PATTERNS.items()}
_KEYWORDS = set(config.LEXICON_POSITIVE + config.LEXICON_NEGATIVE).union(*ASPECT_WORDS.values())
_HYPHENATED = sorted(word for word in _KEYWORDS if "-" in word and not word.endswith("s"))


def _any_of(words) -> Callable[[Column], Column]:
    forms = sorted(word.replace("-", "_") for word in words)
    return lambda word: word.isin(forms)


def keywords(sentence: Column) -> Column:
    """array<string> of the aspect and sentiment words of a cleaned sentence, repeats included.
    The sentence is taken apart once and each word looked up, which costs far less than
    searching it for every list of words. Hyphens inside a keyword become underscores."""
    for word in _HYPHENATED:
        sentence = F.replace(sentence, F.lit(word), F.lit(word.replace("-", "_")))
    return F.filter(F.split(sentence, r"\W"), _any_of(_KEYWORDS))


def count_words(found: Column, words) -> Column:
    """How many of the ``keywords`` of a sentence are among ``words``."""
    return F.size(F.filter(found, _any_of(words)))


def aspects_of(found: Column) -> Column:
    """array<string> of the aspects that the ``keywords`` of a sentence belong to."""
    return F.array_compact(F.array(*[F.when(F.exists(found, _any_of(words)), F.lit(aspect))
                                     for aspect, words in ASPECT_WORDS.items()]))


def aspect_tags(sentence: Column, keep_general: bool = False) -> Column:
    """array<string> of the aspects whose words a cleaned sentence contains, in aspect
    order. With ``keep_general`` a sentence with none gets ['general']."""
    tags = let(keywords(sentence), aspects_of)
    if keep_general:
        return let(tags, lambda t: F.when(F.size(t) == 0, F.array(F.lit(config.GENERAL_ASPECT))).otherwise(t))
    return tags


def parse_stay_date(review_date: Column) -> Column:
    """Stay date of a review, or null when the text is not a real date (and time)."""
    # the length tells which format applies; a failed attempt costs far more than parsing
    ts = (F.when(F.length(review_date) > len("yyyy-MM-dd"), F.try_to_timestamp(review_date, F.lit("yyyy-MM-dd HH:mm:ss")))
           .otherwise(F.try_to_timestamp(review_date, F.lit("yyyy-MM-dd"))))
    return F.when(review_date.rlike(_DATE_SHAPE), F.to_date(ts))


def season_of_month(month: Column) -> Column:
    """Season of a calendar month (1..12); 'Unknown' otherwise."""
    return (F.when(month.isin(12, 1, 2), F.lit("Winter"))
             .when(month.isin(3, 4, 5), F.lit("Spring"))
             .when(month.isin(6, 7, 8), F.lit("Summer"))
             .when(month.isin(9, 10, 11), F.lit("Autumn"))
             .otherwise(F.lit(config.UNKNOWN)))


def calendar_columns(stay_date: Column) -> dict[str, Column]:
    """year, month, quarter (-1 when unknown), season and year_month label."""
    return {
        "year": F.coalesce(F.year(stay_date), F.lit(-1)),
        "month": F.coalesce(F.month(stay_date), F.lit(-1)),
        "quarter": F.coalesce(F.quarter(stay_date), F.lit(-1)),
        "season": season_of_month(F.month(stay_date)),
        "year_month": F.coalesce(F.date_format(stay_date, "yyyy-MM"), F.lit(config.UNKNOWN)),
    }


def month_index(date_or_time: Column) -> Column:
    """Calendar month number (year * 12 + month): the difference of two is the
    number of month boundaries between them."""
    return F.year(date_or_time) * 12 + F.month(date_or_time)


def month_start(year_month: Column) -> Column:
    """First day of a 'YYYY-MM' month; null for 'Unknown' or any other text."""
    # a cast costs far less than parsing by a format
    return F.when(year_month.rlike(_MONTH_SHAPE), F.concat(year_month, F.lit("-01")).try_cast("date"))


def whole_word_count(text: Column, words) -> Column:
    """Number of whole-word occurrences of any of ``words`` in ``text``."""
    # tried only where one of the words can start: the same matches, found faster
    pattern = rf"(?=[{''.join(sorted({word[0] for word in words}))}])\b(" + "|".join(words) + r")\b"
    return F.size(F.regexp_extract_all(text, F.lit(pattern), 0))
