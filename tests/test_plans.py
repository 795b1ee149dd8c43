"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from cambio.plans import feed, ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _queries():
    for module in (ledger, feed):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                yield name, fn


QUERIES = sorted(_queries())


@pytest.mark.parametrize("name, query", QUERIES, ids=[q[0] for q in QUERIES])
def test_no_python_in_any_plan(spark, small, name, query):
    plan = _plan(query(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_day_filters_reach_the_scan(spark, small):
    plan = _plan(ledger.active_users(spark, small))
    assert plan.count("PushedFilters: [IsNotNull(event_timestamp), GreaterThanOrEqual(event_timestamp") == 2
    assert "ReadSchema: struct<event_timestamp:timestamp,user_id:string>" in plan


FEED_QUERIES = [q for q in QUERIES if q[1].__module__ == feed.__name__]


@pytest.mark.parametrize("name, query", FEED_QUERIES, ids=[q[0] for q in FEED_QUERIES])
def test_frames_are_parsed_at_most_once(spark, small, name, query):
    plan = _plan(query(spark, small))
    assert sum(plan.count(f"{f}(") for f in ("from_json", "parse_json", "get_json_object", "json_array_length", "json_tuple")) <= 1


def test_top_k_is_limited_before_the_shuffle(spark, small):
    for query in (ledger.top_deposits_per_currency, ledger.top_depositors_monthly):
        df = query(spark, small)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_anti_join_sees_distinct_keys(spark, small):
    plan = ledger.users_without_deposits(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [user_id" in plan


def test_gap_fill_has_one_row_per_book_and_second(spark, medium):
    filled = feed.fill_spread_gaps(spark, medium)
    assert filled.groupBy("book", "second").count().where("count > 1").count() == 0
    span = filled.groupBy("book").agg(
        F.count(F.lit(1)).alias("n"),
        (F.unix_seconds(F.max("second")) - F.unix_seconds(F.min("second")) + 1).alias("width"),
    )
    assert span.where(F.col("n") != F.col("width")).count() == 0


def _text_exchanges(plan: str) -> int:
    """Shuffles whose input carries the frames' text."""
    lines = plan.split("== Initial Plan ==")[0].splitlines()
    return sum("Exchange hashpartitioning(" in line and "value#" in line for line in lines)


def test_frame_text_is_not_a_shuffle_key(spark, small):
    assert _text_exchanges(_plan(feed.duplicate_frames(spark, small))) == 0
    assert _text_exchanges(_plan(feed.dedupe_messages(spark, small))) <= 1
