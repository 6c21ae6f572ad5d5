"""Queries of the review stage: raw reviews to monthly aspect sentiment."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens import config
from staylens.functions import text as tx
from staylens.operators import classifier, curation, model_scorer, monthly, reviews as rv, scoring
from staylens.session import optional_checkpoint_dir
from staylens.sources import tables


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every review with its text normalised for matching."""
    return rv.clean_reviews(tables.reviews(spark, data_dir))


def review_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay date of every current review with year, month, quarter, season and
    year-month label ('Unknown' / -1 when the date is not valid)."""
    return rv.review_calendar(tables.reviews(spark, data_dir))


def review_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences of every current review, position 1.. in text order."""
    sents = rv.sentences(rv.prepared_reviews(tables.reviews(spark, data_dir)))
    return sents.select("review_id", "hotel_id", "position", "sentence")


def aspect_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review sentence tagged with each aspect it mentions (untagged dropped)."""
    return rv.aspect_sentences(tables.reviews(spark, data_dir))


def aspect_sentences_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect tagging that keeps untagged sentences under 'general'."""
    return rv.aspect_sentences(tables.reviews(spark, data_dir), keep_general=True)


def distinct_sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count sentiment of every distinct aspect sentence, scored once."""
    tagged = rv.aspect_sentences(tables.reviews(spark, data_dir))
    return scoring.lexicon_scorer(scoring.distinct_sentences(tagged))


def signed_sentence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aspect-sentence row with its signed sentiment score. The word-count scorer is
    an expression, so each row is scored where it stands: a join back from distinct
    sentences would send all rows of a common sentence to one task."""
    tagged = rv.aspect_sentences(tables.reviews(spark, data_dir))
    return tagged.withColumn("sentiment_score", scoring.lexicon_score(F.col("sentence")))


def monthly_from_reviews(reviews: DataFrame, scorer=scoring.lexicon_scorer, keep_general: bool = False) -> DataFrame:
    """Whole review stage on a reviews DataFrame: current versions, clean, date,
    split, tag, score each distinct sentence once, aggregate per month. With
    ``keep_general`` sentences without an aspect count under 'general'."""
    tagged = rv.aspect_sentences(reviews, keep_general=keep_general, drop_null_hotel=True)
    return monthly.monthly_sentiment(tagged, scorer)


def monthly_aspect_sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment per hotel, aspect and month with the word-count scorer."""
    return monthly_from_reviews(tables.reviews(spark, data_dir))


def monthly_aspect_sentiment_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment per hotel, aspect and month where sentences that mention
    no aspect are kept under 'general' (the layout of the monthly feed)."""
    return monthly_from_reviews(tables.reviews(spark, data_dir), keep_general=True)


def tagging_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect-sentence records, distinct sentences and their ratio (the saving of
    scoring each sentence once)."""
    tagged = rv.aspect_sentences(tables.reviews(spark, data_dir))
    return (tagged.agg(F.count(F.lit(1)).alias("records"),
                       F.count_distinct("sentence").alias("distinct_sentences"))
            .withColumn("ratio", F.try_divide(F.col("records").cast("double"),
                                              F.col("distinct_sentences").cast("double"))))


def approx_distinct_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagging statistics with a HyperLogLog estimate of distinct sentences: bounded
    memory per task however much text there is."""
    tagged = rv.aspect_sentences(tables.reviews(spark, data_dir))
    return (tagged.agg(F.count(F.lit(1)).alias("records"),
                       F.approx_count_distinct("sentence", 0.01).alias("distinct_sentences_approx"))
            .withColumn("ratio", F.try_divide(F.col("records").cast("double"),
                                              F.col("distinct_sentences_approx").cast("double"))))


def text_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews against distinct raw texts (null counts as one text) and
    distinct cleaned texts."""
    cleaned = rv.clean_reviews(tables.reviews(spark, data_dir))
    null_text = F.max(F.col("review_text").isNull().cast("long"))
    return cleaned.agg(F.count(F.lit(1)).alias("reviews"),
                       (F.count_distinct("review_text") + F.coalesce(null_text, F.lit(0))).alias("distinct_texts"),
                       F.count_distinct("cleaned_review_text").alias("distinct_cleaned"))


def first_n_reviews(spark: SparkSession, data_dir: str, n: int | None = 1000) -> DataFrame:
    """The ``n`` current reviews with the smallest review_id (all when n is None),
    for a quick trial run of the stage."""
    reviews = tables.reviews(spark, data_dir)
    if n is None:
        return curation.current_reviews(reviews)
    return curation.first_current(reviews, "review_id", "ingested_at", n)


def review_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few cleaned reviews beside their raw text."""
    reviews = tables.reviews(spark, data_dir)
    cur = curation.first_current(reviews, "review_id", "ingested_at", n)
    return cur.select("review_id", "hotel_id", "review_text",
                      tx.clean_text(F.col("review_text")).alias("cleaned_review_text"),
                      tx.calendar_columns(tx.parse_stay_date(F.col("review_date")))["year_month"]
                      .alias("year_month"))


def review_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw review input (one pass, unpivoted)."""
    reviews = tables.reviews(spark, data_dir)
    cols = reviews.columns
    counts = reviews.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in cols],
                         F.count(F.lit(1)).alias("_rows"))
    pairs = ", ".join(f"'{c}', coalesce(`{c}`, 0L)" for c in cols)
    return counts.select(F.expr(f"stack({len(cols)}, {pairs}) as (column_name, nulls)"),
                         F.col("_rows").alias("rows"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each star rating among rows with a rating, with a text bar."""
    reviews = tables.reviews(spark, data_dir).filter(F.col("rating").isNotNull())
    per_rating = reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))
    # one row per distinct rating value: the share's denominator is a tiny window
    total = F.sum("reviews").over(_whole())
    pct = F.col("reviews").cast("double") * F.lit(100.0) / total.cast("double")
    return (per_rating.withColumn("pct", pct)
            .withColumn("bar", F.repeat(F.lit("#"), F.floor(F.col("pct") / 2).cast("int")))
            .orderBy("rating"))


def _whole():
    return Window.partitionBy()


def review_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw review input with type, position, rows and column count."""
    reviews = tables.reviews(spark, data_dir)
    fields = reviews.schema.fields
    entries = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', {i + 1}" for i, f in enumerate(fields))
    return (reviews.agg(F.count(F.lit(1)).alias("rows"))
            .select(F.expr(f"stack({len(fields)}, {entries}) as (column_name, data_type, position)"), "rows")
            .select("column_name", "data_type", F.col("position").cast("int").alias("position"), "rows",
                    F.lit(len(fields)).alias("columns")))


def validation_reasons(reviews: DataFrame) -> DataFrame:
    """Current reviews with the reasons the sentiment stage cannot fully use them."""
    cur = curation.current_reviews(reviews)
    cleaned = tx.clean_text(F.col("review_text"))
    stay = tx.parse_stay_date(F.col("review_date"))
    checks = {
        "no_hotel": F.col("hotel_id").isNull() | F.col("hotel_id").rlike(r"^(?U)\s*$"),
        "no_text": cleaned == F.lit(""),
        "bad_date": stay.isNull(),
        "bad_rating": F.col("rating").isNull() | ~F.col("rating").between(1, 5),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in config.VALIDATION_REASONS]))
    return cur.select("review_id", "hotel_id", reasons.alias("reasons"))


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: current reviews failing a check, with reasons in order."""
    return validation_reasons(tables.reviews(spark, data_dir)).filter(F.size("reasons") > 0)


def validation_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reviews per quarantine reason (every reason listed, zeros included),
    with the number of current reviews and the reason's share of them in percent.

    One global aggregation with a counter per reason (partial counts per task, one
    row per task shuffled), then the single result row is unpivoted.
    """
    v = validation_reasons(tables.reviews(spark, data_dir))
    counts = v.agg(F.count(F.lit(1)).alias("current_reviews"),
                   *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in config.VALIDATION_REASONS])
    pairs = ", ".join(f"'{r}', `{r}`" for r in config.VALIDATION_REASONS)
    return (counts.select(F.expr(f"stack({len(config.VALIDATION_REASONS)}, {pairs}) as (reason, reviews)"),
                          "current_reviews")
            .withColumn("pct", F.try_divide(F.col("reviews") * F.lit(100.0), F.col("current_reviews"))))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late current reviews arrive: calendar months from the stay month to the
    month of ingestion, with reviews, share and cumulative share in percent.

    This is the figure to choose a streaming watermark from: the cumulative share at
    a lag is the part of the reviews that a watermark of that many months keeps.
    Reviews without a valid stay date are left out. The running total is a window
    over the aggregated lags only, at most one row per month of the date range.
    """
    cur = curation.current_reviews(tables.reviews(spark, data_dir), ["review_date"])
    stay = tx.parse_stay_date(F.col("review_date"))
    lag = (tx.month_index(F.col("ingested_at")) - tx.month_index(stay)).cast("int")
    per_lag = (cur.filter(stay.isNotNull()).groupBy(lag.alias("lag_months"))
               .agg(F.count(F.lit(1)).alias("reviews")))
    total = F.sum("reviews").over(_whole()).cast("double")
    running = F.sum("reviews").over(Window.orderBy("lag_months")).cast("double")
    return (per_lag.select("lag_months", "reviews",
                           (F.col("reviews") * F.lit(100.0) / total).alias("pct"),
                           (running * F.lit(100.0) / total).alias("cumulative_pct"))
            .orderBy("lag_months"))


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word-count scorer agrees with the stars: per star rating, the current
    reviews with at least one aspect sentence, the mean of their review sentiment
    (mean signed score of the review's sentences that mention an aspect, each
    sentence once) and the share of those reviews whose sentiment is positive.

    The scorer is a native expression, so it is applied in place instead of through
    distinct sentences and a join: the plan keeps the review_id partitioning of the
    de-duplication, the per-review mean needs no further shuffle, and only one
    partial row per rating and task reaches the final aggregation.
    """
    cur = curation.current_reviews(tables.reviews(spark, data_dir))
    sents = cur.select("review_id", "rating",
                       F.explode(tx.split_sentences(tx.clean_text(F.col("review_text")))).alias("sentence"))
    label, confidence = scoring.lexicon_label(F.col("sentence"))
    per_review = (sents.filter(F.size(tx.aspect_tags(F.col("sentence"))) > 0)
                  .groupBy("review_id", "rating")
                  .agg(F.avg(scoring.signed_score(label, confidence)).alias("sentiment")))
    return (per_review.filter(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.avg("sentiment").alias("avg_review_sentiment"),
                 (F.count_if(F.col("sentiment") > 0) / F.count(F.lit(1))).alias("positive_share"))
            .orderBy("rating"))


def approx_reviews_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviews and exact raw rows per hotel (HyperLogLog sketches with a
    standard error below 1 %, pre-aggregated in every task, so a dominant hotel costs no more
    than others). A sketch grows with the reviews it has seen: many small hotels take little
    memory. Ids are hashed first, since a sketch skips empty texts."""
    reviews = tables.reviews(spark, data_dir).filter(F.col("hotel_id").isNotNull())
    sketch = F.hll_sketch_agg(F.when(F.col("review_id").isNotNull(), F.xxhash64("review_id")), 14)
    return reviews.groupBy("hotel_id").agg(F.hll_sketch_estimate(sketch).alias("reviews_approx"),
                                           F.count(F.lit(1)).alias("rows"))


def trained_scorer(spark: SparkSession, data_dir: str):
    """Train the sentence classifier on the labelled sentences; the model is saved in a new
    folder under the checkpoint folder when one is configured."""
    base = optional_checkpoint_dir(spark)
    path = f"{base}/staylens-sentence-classifier-{uuid.uuid4().hex}" if base else None
    model = classifier.train(tables.labelled_sentences(spark, data_dir), model_path=path)
    return classifier.model_scorer(model)


def sentence_classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct aspect sentence scored once by the trained classifier."""
    scorer = trained_scorer(spark, data_dir)
    tagged = rv.aspect_sentences(tables.reviews(spark, data_dir))
    return scorer(scoring.distinct_sentences(tagged))


def trained_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sentiment per hotel, aspect and month with the trained classifier."""
    return monthly_from_reviews(tables.reviews(spark, data_dir), trained_scorer(spark, data_dir))


def model_sentence_scores(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Every distinct aspect sentence scored once by the exported pretrained model in
    ``model_dir``, in batches of 128."""
    scorer = model_scorer.batched_scorer(model_scorer.onnx_sentiment_loader(model_dir))
    tagged = rv.aspect_sentences(tables.reviews(spark, data_dir))
    return scorer(scoring.distinct_sentences(tagged))


def monthly_aspect_sentiment(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Whole review stage scored by the exported pretrained model in ``model_dir``."""
    scorer = model_scorer.batched_scorer(model_scorer.onnx_sentiment_loader(model_dir))
    return monthly_from_reviews(tables.reviews(spark, data_dir), scorer)
