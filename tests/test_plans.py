"""Physical plans: no Python in the hot path, broadcast word lists, pruned scans."""

from __future__ import annotations

import contextlib
import io

from reviewkit.plans import queries as Q


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_plan(spark, odd_dir):
    plan = _plan(Q.top_sentiment_businesses(spark, odd_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    # The review scan reads only the columns the query needs.
    assert "ReadSchema: struct<business_id:string,review_text:string>" in plan


def test_year_counts_do_not_read_text(spark, odd_dir):
    plan = _plan(Q.reviews_per_year(spark, odd_dir))
    assert "review_text" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_no_python_anywhere_in_batch_queries(spark, odd_dir):
    for name in ["review_polarity", "business_profile", "token_polarity", "tfidf_business_keywords",
                 "friends_shared_businesses", "median_degrees", "sentiment_ranking_job"]:
        plan = _plan(getattr(Q, name)(spark, odd_dir))
        assert "EvalPython" not in plan, name


def test_per_city_ranking_limits_before_the_shuffle(spark, odd_dir):
    plan = _plan(Q.top_businesses_per_city(spark, odd_dir))
    assert "WindowGroupLimit" in plan
