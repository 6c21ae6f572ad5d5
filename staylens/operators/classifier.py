"""Binary sentence sentiment classifier trained on labelled review sentences.

A Spark ML pipeline: the sentence is cleaned exactly like review text, split into
word tokens and word pairs, hashed into a sparse vector and fed to a logistic
regression. Training and scoring run on executors; probabilities are read with
``vector_to_array`` so no Python runs per row. The fitted pipeline is a scorer
with the same interface as the word-count scorer:
``DataFrame[sentence] -> DataFrame[sentence, label, confidence]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import clean_text


@dataclass(frozen=True)
class ClassifierSettings:
    num_features: int = 1 << 14      # hashed feature space per token kind (dense summaries
                                     # of this size are kept per training task)
    reg_param: float = 0.01
    max_iter: int = 25
    tol: float = 1e-4


def training_rows(labelled: DataFrame) -> DataFrame:
    """(text, label): cleaned sentence and 1.0 for POSITIVE, 0.0 for NEGATIVE (any
    case); rows with any other label are left out."""
    label = F.upper(F.trim(F.col("label")))
    return (labelled.select(clean_text(F.col("sentence")).alias("text"), label.alias("_label"))
            .filter(F.col("_label").isin("POSITIVE", "NEGATIVE"))
            .select("text", F.when(F.col("_label") == "POSITIVE", 1.0).otherwise(0.0).alias("label")))


def _pipeline(settings: ClassifierSettings) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^a-z0-9']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="tokens", outputCol="pairs")
    tf_tokens = HashingTF(inputCol="tokens", outputCol="f_tokens", numFeatures=settings.num_features)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="f_pairs", numFeatures=settings.num_features)
    features = VectorAssembler(inputCols=["f_tokens", "f_pairs"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=settings.reg_param,
                               maxIter=settings.max_iter, tol=settings.tol)
    return Pipeline(stages=[tokens, pairs, tf_tokens, tf_pairs, features, model])


def train(labelled: DataFrame, settings: ClassifierSettings = ClassifierSettings(),
          model_path: str | None = None) -> PipelineModel:
    """Fit the classifier; save it to ``model_path`` when given. Equal sentences with equal
    labels are one training row, weighted by their number."""
    rows = (training_rows(labelled).groupBy("text", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
            .sortWithinPartitions("text", "label"))  # same input, same model
    model = _pipeline(settings).fit(rows)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def load(model_path: str) -> PipelineModel:
    return PipelineModel.load(model_path)


def model_scorer(model: PipelineModel):
    """Scorer over distinct sentences (already cleaned review sentences)."""
    def score(sentences: DataFrame) -> DataFrame:
        scored = model.transform(sentences.withColumn("text", F.col("sentence")))
        p_positive = vector_to_array(F.col("probability"))[1]
        positive = p_positive >= F.lit(0.5)
        return scored.select(
            "sentence",
            F.when(positive, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")).alias("label"),
            F.when(positive, p_positive).otherwise(F.lit(1.0) - p_positive).alias("confidence"))
    return score


def majority_agreement(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of distinct cleaned training texts whose predicted label equals the
    majority label of that text (ties count as agreement)."""
    rows = training_rows(labelled)
    votes = rows.groupBy("text").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
    scored = model_scorer(model)(votes.select(F.col("text").alias("sentence"), "pos", "n"))
    judged = votes.join(scored.withColumnRenamed("sentence", "text"), "text")
    agree = (((F.col("label") == "POSITIVE") & (F.col("pos") * 2 >= F.col("n")))
             | ((F.col("label") == "NEGATIVE") & (F.col("pos") * 2 <= F.col("n"))))
    return judged.agg(F.avg(agree.cast("double"))).first()[0]
