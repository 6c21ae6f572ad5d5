"""Quality rules: a table of thresholds compiled into one projection.

A document passes when every ratio of ``RULES`` lies within its bounds. The thresholds
follow published web-corpus filters. Everything is built-in expressions, so the rules
run in the scan's own stage without a shuffle.

A rule counts only where it can tell something: stop words in the languages of
``STOP_WORDS``, word lengths in scripts that put spaces between words.

Defined results: a null text has no words and fails; a null or unlisted language, or a
table without a language column, leaves the stop-word rule out; rows are judged one by one,
so repeated rows get equal verdicts; extra columns are ignored by ``measure`` and kept by
``passing``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import has_word, let, window_hashes, words

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# frequent function words by language; a text may use those of any language here
STOP_WORDS = {
    "en": "the of and to in a is that it for was on are as with be by this from or",
    "de": "der die das und den von zu mit sich auf für ist ein eine nicht",
    "fr": "le la les des et en un une que est du dans pour pas",
    "es": "el los las y se del por con una su para es lo",
}
# letters of scripts without spaces between words
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


@dataclass(frozen=True)
class Rule:
    """``part / whole`` must lie between ``low`` and ``high``."""
    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("word_chars", "n_spaced_words", 2, 20),
    Rule("n_symbols", "n_words", 0, 0.1),
    Rule("n_dup_lines", "n_lines", 0, 0.3),
    Rule("n_stop_words", "n_listed_words", 0.02, 1),
)


def _repeated_words(tokens: Column) -> Column:
    """Words inside a window of ``REPEAT_WINDOW`` words that occurs at least twice."""
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False)))))
        starts = F.array_sort(F.transform(twice, lambda x: x.i))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda p, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - p, F.lit(REPEAT_WINDOW)))),
            F.lit(0), lambda total, n: total + n))
    return let(window_hashes(tokens, REPEAT_WINDOW), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes)))


def measures(text: Column, lang: Column, stop_words: dict[str, str] = STOP_WORDS) -> Column:
    """Struct of the counts that the rules use. ``n_spaced_words`` is 0 where most letters
    are of a script without spaces, ``n_listed_words`` where the language has no stop words
    here or a text of under 50 words may lack them by chance: a ratio to 0 passes."""
    text = F.coalesce(text, F.lit(""))
    listed = F.coalesce(F.lower(F.substring(lang, 1, 2)).isin(*stop_words), F.lit(False))
    common = " ".join(stop_words.values()).split()

    def counts(tokens: Column, lines: Column) -> Column:
        n_words = F.size(tokens)
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join(tokens, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            F.size(lines).alias("n_lines"),
            _repeated_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: w.isin(common))).alias("n_stop_words"),
            F.when((F.length(text) > 20 * n_words) & (2 * F.regexp_count(text, F.lit(UNSPACED)) > F.length(text)), 0)
            .otherwise(n_words).alias("n_spaced_words"),
            F.when(listed & (n_words >= 50), n_words).otherwise(0).alias("n_listed_words"))
    return let(words(text), lambda tokens: let(
        F.filter(F.split(text, "\n"), has_word), lambda lines: counts(tokens, lines)))


def _verdict(m: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
    kept = ~failed
    for rule in rules:
        part, whole = m[rule.part], m[rule.whole]
        kept = kept & ((whole == 0) | ((part >= rule.low * whole) & (part <= rule.high * whole)))
    return failed, kept


def _lang(docs: DataFrame, lang_col: str) -> Column:
    return F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row's id, its counts, ``base_failed`` (too short or repetitive) and ``kept``."""
    found = docs.select(F.col(id_col).alias("id"), measures(F.col(text_col), _lang(docs, lang_col)).alias("m"))
    failed, kept = _verdict(F.col("m"), rules)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")
    return found.select(F.col("id").alias(id_col), *(F.col(f"m.{c}").cast("long").alias(c) for c in columns),
                        failed.alias("base_failed"), kept.alias("kept"))


def passing(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    return docs.where(let(measures(F.col(text_col), _lang(docs, lang_col)), lambda m: _verdict(m, rules)[1]))
