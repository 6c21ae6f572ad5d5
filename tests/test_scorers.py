"""The trained classifier and the external-model scorer interface."""

from pyspark.sql import functions as F

from staylens.operators import classifier, model_scorer, monthly, reviews as rv, scoring
from staylens.sources import tables


def test_classifier_agrees_with_majority_labels_and_is_repeatable(spark, sf01):
    labelled = tables.labelled_sentences(spark, sf01)
    model = classifier.train(labelled)
    assert classifier.majority_agreement(model, labelled) >= 0.85
    tagged = rv.aspect_sentences(tables.reviews(spark, sf01))
    sentences = scoring.distinct_sentences(tagged)
    first = classifier.model_scorer(model)(sentences)
    rows = first.collect()
    assert len(rows) == sentences.count()
    assert all(r.label in ("POSITIVE", "NEGATIVE") and 0.5 <= r.confidence <= 1.0 for r in rows)
    again = classifier.model_scorer(classifier.train(labelled))(sentences).collect()
    assert sorted(rows) == sorted(again)


def test_saved_model_scores_the_same(spark, sf01, scratch):
    labelled = tables.labelled_sentences(spark, sf01)
    model = classifier.train(labelled, model_path=f"{scratch}/model")
    loaded = classifier.load(f"{scratch}/model")
    probe = spark.createDataFrame([("great value for the price.",), ("dirty sheets.",)], "sentence string")
    assert sorted(classifier.model_scorer(model)(probe).collect()) == \
        sorted(classifier.model_scorer(loaded)(probe).collect())


class CountingLoader:
    """Stand-in model made up for the test: POSITIVE iff the text has 'great'; writes
    every batch it receives to a file so the test can count calls."""

    def __init__(self, log_dir):
        self.log_dir = log_dir
        self.cache_key = ("counting", log_dir)

    def __call__(self):
        import os
        import uuid

        def run(texts):
            with open(os.path.join(self.log_dir, uuid.uuid4().hex), "w") as fh:
                fh.write("\n".join(texts))
            return [("positive" if "great" in t else "negative", 0.9) for t in texts]
        return run


def test_external_model_scores_each_distinct_sentence_once(spark, sf01, scratch):
    import os
    log_dir = os.path.join(scratch, "calls")
    os.makedirs(log_dir)
    scorer = model_scorer.batched_scorer(CountingLoader(log_dir), batch_size=16)
    tagged = rv.aspect_sentences(tables.reviews(spark, sf01), drop_null_hotel=True)
    result = monthly.monthly_sentiment(tagged, scorer, reuse=lambda keys: keys)
    rows = result.collect()
    assert rows
    seen = []
    for name in os.listdir(log_dir):
        with open(os.path.join(log_dir, name)) as fh:
            batch = fh.read().split("\n")
            assert len(batch) <= 16
            seen += batch
    distinct = {r.sentence for r in scoring.distinct_sentences(tagged).collect()}
    assert len(seen) == len(set(seen))
    assert set(seen) - {""} == distinct
    assert all(abs(r.avg_sentiment_score) <= 0.9 + 1e-12 for r in rows)


def test_a_sentence_is_searched_once_for_its_score(spark):
    rows = spark.createDataFrame([("Great, friendly and not noisy.",), ("rude",), ("",)], "sentence string")
    scored = rows.select(scoring.lexicon_score(F.lower("sentence")).alias("score"))
    assert scored._jdf.queryExecution().analyzed().toString().count("|friendly|helpful|great|") == 1
    assert [r.score for r in scored.collect()] == [0.5, -2 / 3, 0.5]
