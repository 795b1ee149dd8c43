"""Approximate answers stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cambio.functions.ids import normalized
from cambio.functions.timeparts import utc_month
from cambio.plans import ledger


def _within(exact: dict, approx: dict, small: int = 10) -> None:
    assert set(exact) == set(approx)
    errors = []
    for key, want in exact.items():
        got = approx[key]
        if want <= small:
            assert got == want, (key, got, want)
        else:
            errors.append(abs(got - want) / want)
    assert all(e <= 0.10 for e in errors)
    if errors:
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_users_estimate(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r.day: r.qty for r in ledger.daily_active_users(spark, folder).collect()}
    approx = {r.day: r.qty_approx for r in ledger.approx_daily_active_users(spark, folder).collect()}
    _within(exact, approx)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_users_per_currency_estimate(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    d = spark.read.parquet(f"{folder}/deposits.parquet").where(
        F.col("user_id").isNotNull() & F.col("currency").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    exact = {
        (r.month, r.currency): r.n
        for r in d.groupBy(utc_month("event_timestamp").alias("month"), normalized("currency").alias("currency"))
        .agg(F.count_distinct(normalized("user_id")).alias("n"))
        .collect()
    }
    approx = {(r.month, r.currency): r.users_approx for r in ledger.approx_distinct_users_per_currency(spark, folder).collect()}
    _within(exact, approx)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{folder}/deposits.parquet").where(F.col("user_id").isNotNull())
    n = rows.count()
    exact = {r.u: r.c for r in rows.groupBy(normalized("user_id").alias("u")).agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.user_id: r.count_approx for r in ledger.heavy_hitter_accounts(spark, folder).collect()}
    for user, count in exact.items():
        if count >= 0.01 * n:
            assert user in got
        if count < 0.005 * n:
            assert user not in got
    for user, approx in got.items():
        assert abs(approx - exact[user]) <= 0.005 * n
