"""Shape of the physical plans: no pair-forming joins, pruned scans, shared
shuffles."""

import contextlib
import inspect
import io

import pytest

from staylens.plans import drift_stage, recommend_stage, reports, review_stage, runs

MODULES = [review_stage, drift_stage, recommend_stage, reports, runs]
NEEDS_MODEL = {"model_sentence_scores", "monthly_aspect_sentiment"}


def _queries():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and returns_frame
                    and not name.startswith("_")
                    and name not in NEEDS_MODEL):
                yield pytest.param(fn, id=name)


def _plan(df, executed=False):
    if executed:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("query", list(_queries()))
def test_no_pair_forming_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_name_lookup_does_not_read_review_text(spark, sf001):
    plan = _plan(recommend_stage.hotel_names(spark, sf001))
    assert "review_text" not in plan


def _final_plan(plan: str) -> str:
    """The part of an adaptive plan that ran (the initial plan follows it)."""
    return plan.split("== Final Plan ==", 1)[-1].split("== Initial Plan ==", 1)[0]


def test_drift_stage_shuffles_the_feed_once(spark, sf001):
    final = _final_plan(_plan(drift_stage.drift_summary(spark, sf001), executed=True))
    shuffles = [line for line in final.splitlines() if line.lstrip(" :+-").startswith("Exchange hashpartitioning")]
    assert "ReusedExchange" in final
    assert len(shuffles) == 1 and "hashpartitioning(hotel_id" in shuffles[0]


def test_ranking_keeps_top_n_before_the_shuffle(spark, sf001):
    plan = _plan(recommend_stage.hotel_relevance_topn(spark, sf001))
    assert "MapInPandas" in plan and "WindowGroupLimit" in plan


def test_monthly_filters_reach_the_scan(spark, sf001):
    plan = _plan(review_stage.monthly_aspect_sentiment_lexicon(spark, sf001))
    assert "PushedFilters" in plan


def test_monthly_stream_keeps_keyed_state_per_review(spark, sf001):
    from staylens.streaming import jobs
    plan = _plan(jobs.monthly_deltas(jobs.review_stream(spark, f"{sf001}/hotel_reviews.parquet")))
    assert "FlatMapGroupsInPandasWithState" in plan
    assert "hashpartitioning(review_id" in plan
