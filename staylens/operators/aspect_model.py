"""Aspects of sentences learned from the words around the aspect keywords.

Sentences with keywords teach a naive Bayes model of the five aspects; the keywords
themselves are deleted first, so only the other words count. The sentences are dealt to
``folds`` by their remaining text. Each fold is judged by a model that learned from the other
folds, so no sentence is judged by a model that has seen it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens import config
from staylens.functions.text import aspect_tags
from staylens.sources.scratch import written

ASPECTS = sorted(config.ASPECTS)


@dataclass(frozen=True)
class AspectModelSettings:
    num_features: int = 1 << 14      # hashed words, and as many hashed word pairs
    folds: int = 3


def without_keywords(sentence: Column) -> Column:
    """The sentence with every part that matches an aspect pattern deleted."""
    return reduce(lambda text, pattern: F.regexp_replace(text, "(?i)" + pattern, " "), config.ASPECT_PATTERNS.values(), sentence)


def _pipeline(settings: AspectModelSettings) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^a-z0-9']+"),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        HashingTF(inputCol="tokens", outputCol="f_tokens", numFeatures=settings.num_features),
        HashingTF(inputCol="pairs", outputCol="f_pairs", numFeatures=settings.num_features),
        VectorAssembler(inputCols=["f_tokens", "f_pairs"], outputCol="features"),
        NaiveBayes()])


def learned_aspects(sentences: DataFrame, settings: AspectModelSettings = AspectModelSettings()) -> DataFrame:
    """(sentence, keyword_aspects, aspect, confidence) of distinct ``sentences``."""
    rest = without_keywords(F.col("sentence"))
    rows = written(sentences.select("sentence", F.sort_array(aspect_tags(F.col("sentence"))).alias("keyword_aspects"), rest.alias("text"),
                                    F.pmod(F.xxhash64(F.trim(F.regexp_replace(rest, "[^a-z0-9']+", " "))), F.lit(settings.folds)).alias("fold")),
                   "aspect-sentences")
    examples = rows.select("text", "fold", F.explode("keyword_aspects").alias("aspect")).select(
        "text", "fold", (F.array_position(F.array(*map(F.lit, ASPECTS)), F.col("aspect")) - 1).cast("double").alias("label"))
    # an empty sentence of each aspect, so that every model knows all of them
    empty = rows.sparkSession.createDataFrame([("", -1, float(i)) for i in range(len(ASPECTS))], "text string, fold bigint, label double")

    def judged(fold: int) -> DataFrame:
        model = _pipeline(settings).fit(examples.filter(F.col("fold") != fold).union(empty))
        chances = vector_to_array("probability")
        scored = model.transform(rows.filter(F.col("fold") == fold))
        return scored.select("sentence", "keyword_aspects",
                             F.get(F.array(*map(F.lit, ASPECTS)), F.col("prediction").cast("int")).alias("aspect"),
                             F.array_max(chances).alias("confidence"))
    return reduce(DataFrame.union, [judged(fold) for fold in range(settings.folds)])
