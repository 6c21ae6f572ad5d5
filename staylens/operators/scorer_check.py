"""Sentence scorers against human labels: how often they are right on sentences they have
not learned from, and from which confidence on the word-count scorer can be trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.text import clean_text
from staylens.operators import classifier
from staylens.operators.scoring import lexicon_scorer
from staylens.sources.scratch import written


def labelled_texts(labelled: DataFrame) -> DataFrame:
    """(sentence, human, rows): cleaned labelled sentences with the label in upper case and
    the number of rows; rows with another label than POSITIVE and NEGATIVE are left out."""
    return (labelled.select(clean_text(F.col("sentence")).alias("sentence"), F.upper("label").alias("human"))
            .filter(F.col("human").isin("POSITIVE", "NEGATIVE"))
            .groupBy("sentence", "human").agg(F.count(F.lit(1)).alias("rows")))


def held_out_labels(texts: DataFrame, folds: int = 5) -> DataFrame:
    """(sentence, label, confidence) of each distinct text from the trained classifier.
    Texts are dealt to ``folds`` by hash; each fold is scored by a model trained on the rest."""
    fold = F.pmod(F.xxhash64("sentence"), F.lit(folds))
    # both classes exist in every training set, however small
    empty = texts.sparkSession.createDataFrame([("", "POSITIVE"), ("", "NEGATIVE")], "sentence string, label string")

    def scored(k: int) -> DataFrame:
        others = texts.filter(fold != k).select("sentence", F.col("human").alias("label"), F.explode(F.sequence(F.lit(1), "rows")))
        model = classifier.train(others.select("sentence", "label").union(empty))
        return classifier.model_scorer(model)(texts.filter(fold == k).select("sentence").distinct())
    return reduce(DataFrame.union, [scored(k) for k in range(folds)])


def scorer_comparison(labelled: DataFrame, folds: int = 5) -> DataFrame:
    """Right and wrong labels of both scorers, POSITIVE being the class that is looked for."""
    texts = written(labelled_texts(labelled), "labelled-texts")

    def counts(scorer: str, scored: DataFrame) -> DataFrame:
        judged = texts.join(scored.select("sentence", "label"), "sentence")

        def rows(label: str, human: str):
            return F.coalesce(F.sum(F.when((F.col("label") == label) & (F.col("human") == human), F.col("rows"))), F.lit(0))
        return judged.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("sentences"),
                          rows("POSITIVE", "POSITIVE").alias("true_positive"), rows("POSITIVE", "NEGATIVE").alias("false_positive"),
                          rows("NEGATIVE", "NEGATIVE").alias("true_negative"), rows("NEGATIVE", "POSITIVE").alias("false_negative")
                          ).select(F.lit(scorer).alias("scorer"), "*", F.try_divide(
                              F.col("true_positive") + F.col("true_negative"), F.col("sentences")).alias("accuracy"))
    return (counts("word_count", lexicon_scorer(texts.select("sentence").distinct()))
            .union(counts("trained", held_out_labels(texts, folds))))


def trusted_confidence(labelled: DataFrame) -> tuple[float | None, float | None]:
    """The confidence from which the word-count scorer is wrong least often, and the share it
    gets wrong from there on. It must decide at least half of the sentences with any hit;
    equal errors go to the lower confidence. (None, None) without such a sentence.

    Only the distinct confidences, fractions of small hit counts, are compared."""
    texts = labelled_texts(labelled)
    scored = texts.join(lexicon_scorer(texts.select("sentence").distinct()), "sentence").filter("confidence > 0.5")
    per_value = scored.groupBy("confidence").agg(F.sum("rows").alias("rows"),
                                                 F.sum(F.when(F.col("label") != F.col("human"), F.col("rows")).otherwise(0)).alias("wrong"))
    above = Window.orderBy(F.desc("confidence"))
    decided = per_value.select("confidence", F.sum("rows").over(above).alias("rows"), F.sum("wrong").over(above).alias("wrong"),
                               F.sum("rows").over(Window.partitionBy()).alias("all_rows"))
    best = (decided.filter("2 * rows >= all_rows").select("confidence", (F.col("wrong") / F.col("rows")).alias("error"))
            .orderBy("error", "confidence").first())
    return (best["confidence"], best["error"]) if best else (None, None)
