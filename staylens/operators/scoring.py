"""Sentence sentiment scoring.

A scorer maps a DataFrame of distinct sentences ``[sentence]`` to
``[sentence, label, confidence]`` with label 'POSITIVE' or 'NEGATIVE'. Scoring runs
on distinct sentences only and the scores are joined back to every tagged row:
review text is highly repetitive, so this does the scoring work once per sentence.

The join back is an equi-join on the sentence text. Its build side (distinct
sentences) is not bounded by anything but the data, so it is left to adaptive
execution: broadcast when the measured scored side is small, otherwise a shuffle
join whose hot sentences (one template may sit in a large share of all rows) are
split by the skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens import config
from staylens.functions.text import aspects_of, count_words, keywords, let, whole_word_count


def distinct_sentences(tagged: DataFrame) -> DataFrame:
    """Distinct sentence texts of tagged rows (partial aggregation collapses
    repeated templates before the shuffle)."""
    return tagged.select("sentence").distinct()


def lexicon_hits(sentence: Column) -> tuple[Column, Column]:
    """Positive and negative whole-word hits of the word-count scorer."""
    return whole_word_count(sentence, config.LEXICON_POSITIVE), whole_word_count(sentence, config.LEXICON_NEGATIVE)


def lexicon_label(sentence: Column) -> tuple[Column, Column]:
    """(label, confidence) of the word-count scorer."""
    return label_of_hits(*lexicon_hits(sentence))


def label_of_hits(p: Column, n: Column) -> tuple[Column, Column]:
    """(label, confidence) for p positive and n negative hits: POSITIVE iff p >= n;
    confidence (max(p, n) + 1) / (p + n + 2)."""
    label = F.when(p >= n, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE"))
    confidence = (F.greatest(p, n) + 1).cast("double") / (p + n + 2).cast("double")
    return label, confidence


def lexicon_scorer(sentences: DataFrame) -> DataFrame:
    """The fixed word-count scorer, entirely in native expressions."""
    label, confidence = lexicon_label(F.col("sentence"))
    return sentences.select("sentence", label.alias("label"), confidence.alias("confidence"))


def signed_score(label: Column, confidence: Column) -> Column:
    """+confidence for a POSITIVE label (any case), else -confidence."""
    return F.when(F.upper(label) == F.lit("POSITIVE"), confidence).otherwise(-confidence)


def lexicon_score(sentence: Column) -> Column:
    """Signed score of the word-count scorer. The hits are counted into an array first, so
    that the text is searched once however often the score refers to them."""
    p, n = lexicon_hits(sentence)
    hits = F.array(F.struct(p.alias("p"), n.alias("n")))
    return F.transform(hits, lambda h: signed_score(*label_of_hits(h["p"], h["n"])))[0]


def aspects_and_score(sentence: Column) -> Column:
    """struct(aspects, score): the aspects that a cleaned sentence mentions and its signed score
    by the word-count scorer, from one search for keywords."""
    def judged(found):
        hits = F.struct(count_words(found, config.LEXICON_POSITIVE).alias("p"), count_words(found, config.LEXICON_NEGATIVE).alias("n"))
        score = let(hits, lambda h: signed_score(*label_of_hits(h["p"], h["n"])))
        return F.struct(aspects_of(found).alias("aspects"), score.alias("score"))

    return let(keywords(sentence), judged)


def attach_scores(tagged: DataFrame, scored: DataFrame) -> DataFrame:
    """Tagged rows with ``sentiment_score`` from the scored distinct sentences."""
    return (tagged.join(scored.select("sentence", signed_score(F.col("label"), F.col("confidence"))
                                      .alias("sentiment_score")), "sentence")
                  .select(*tagged.columns, "sentiment_score"))


def score_tagged(tagged: DataFrame, scorer=lexicon_scorer) -> DataFrame:
    """Score each distinct sentence once with ``scorer`` and attach the scores."""
    return attach_scores(tagged, scorer(distinct_sentences(tagged)))
