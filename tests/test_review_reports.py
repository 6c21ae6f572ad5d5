"""Review reports on a few hand-built reviews whose results are worked out by hand:
quarantine counts per reason, arrival lag and agreement of sentiment with stars."""

import datetime as dt
import os

import pytest

from staylens import schemas
from staylens.plans import review_stage


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up reviews: a re-sent review, an exact repeat, a review with no hotel, text or
# rating, a blank hotel id with an impossible rating, and an abbreviation in text.
ROWS = [
    ("r1", "H1", "One", 5, "2023-01-15", "Great staff. Friendly service!", _t("2023-01-20 12:00:00")),
    ("r1", "H1", "One", 1, "2023-01-15", "Rude staff.", _t("2023-03-02 12:00:00")),
    ("r2", "H2", "Two", 3, "2021-02-30", "The pool was closed. Nice.", _t("2021-03-01 12:00:00")),
    ("r2", "H2", "Two", 3, "2021-02-30", "The pool was closed. Nice.", _t("2021-03-01 12:00:00")),
    ("r3", None, None, None, "2022-06-01 10:00:00", None, _t("2023-07-01 12:00:00")),
    ("r4", "  ", "Four", 7, "2022-12-31", "   ", _t("2022-12-31 12:00:00")),
    ("r5", "H1", "one ", 5, "2020-05-05", "Dr. Smith was near the subway. Lovely view.", _t("2020-05-06 12:00:00")),
]


@pytest.fixture()
def small_dir(spark, scratch):
    spark.createDataFrame(ROWS, schemas.HOTEL_REVIEWS).write.parquet(os.path.join(scratch, "hotel_reviews.parquet"))
    return scratch


def test_validation_reason_counts(spark, small_dir):
    rows = review_stage.validation_reason_counts(spark, small_dir).collect()
    assert [(r.reason, r.reviews, r.current_reviews) for r in rows] == [
        ("no_hotel", 2, 5), ("no_text", 2, 5), ("bad_date", 1, 5), ("bad_rating", 2, 5)]
    assert [r.pct for r in rows] == pytest.approx([40.0, 40.0, 20.0, 40.0])


def test_ingestion_lag(spark, small_dir):
    rows = [tuple(r) for r in review_stage.ingestion_lag(spark, small_dir).collect()]
    assert [r[:2] for r in rows] == [(0, 2), (2, 1), (13, 1)]
    assert [r[2] for r in rows] == pytest.approx([50.0, 25.0, 25.0])
    assert [r[3] for r in rows] == pytest.approx([50.0, 75.0, 100.0])


def test_rating_sentiment_agreement(spark, small_dir):
    rows = [tuple(r) for r in review_stage.rating_sentiment_agreement(spark, small_dir).collect()]
    # r1 now reads "rude staff." (-2/3); r2 has one aspect sentence with "closed"
    # (-2/3); r5 has "dr. smith was near the subway." (no lexicon word, +1/2) and
    # "lovely view." (+2/3)
    assert [r[:2] for r in rows] == [(1, 1), (3, 1), (5, 1)]
    assert [r[2] for r in rows] == pytest.approx([-2 / 3, -2 / 3, (1 / 2 + 2 / 3) / 2])
    assert [r[3] for r in rows] == [0.0, 0.0, 1.0]


def test_reports_of_empty_reviews(spark, scratch):
    spark.createDataFrame([], schemas.HOTEL_REVIEWS).write.parquet(os.path.join(scratch, "hotel_reviews.parquet"))
    counts = review_stage.validation_reason_counts(spark, scratch).collect()
    assert [(r.reviews, r.current_reviews, r.pct) for r in counts] == [(0, 0, None)] * 4
    assert review_stage.ingestion_lag(spark, scratch).count() == 0
    assert review_stage.rating_sentiment_agreement(spark, scratch).count() == 0
