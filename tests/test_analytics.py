"""Sketch accuracy, forecasts, anomaly flags, classifier hold-out and plan shape."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from helpers import data

from ledgerlens.plans import audit, learning, loading, reports
from ledgerlens.schemas import FACT
from ledgerlens.sources.tables import FinTables


def within(estimate: int, exact: int) -> bool:
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


def test_forecast_equals_least_squares(spark):
    t = FinTables(spark, data("sf0.01"))
    yearly = reports.yearly_item(t, "Total Revenue")
    history: dict[str, list[tuple[int, float]]] = {}
    for r in yearly.collect():
        if r["amount"] is not None:
            history.setdefault(r["ticker"], []).append((r["year"], float(r["amount"])))
    got = {r["ticker"]: r for r in learning.forecast_revenue(yearly).collect()}
    assert set(got) == set(history)
    for ticker, points in history.items():
        recent = sorted(points)[-5:]
        last_year = recent[-1][0]
        if len(recent) >= 2:
            slope, intercept = np.polyfit([p[0] for p in recent], [p[1] for p in recent], 1)
            expected = intercept + slope * (last_year + 1)
        else:
            expected = recent[-1][1]
        assert got[ticker]["forecast_year"] == last_year + 1
        assert got[ticker]["forecast_revenue"] == pytest.approx(expected, rel=1e-6, abs=1.0)


def test_anomaly_flags_find_planted_slips(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # A made-up revenue series with one thousand-fold slip and one sign flip.
    amounts = [100, 104, 98, 101, 100_000, 103, -99, 102]
    rows = [
        (i, "X.JK", "income", "Total Revenue", dt.date(2015 + i, 12, 31), Decimal(a), at)
        for i, a in enumerate(amounts)
    ]
    flags = learning.flag_anomalies(spark.createDataFrame(rows, FACT))
    got = {r["period"].year: r["flag"] for r in flags.collect()}
    assert got == {2019: "unit_slip", 2021: "sign_flip"}


def test_sector_classifier_holdout_accuracy(spark):
    t = FinTables(spark, data("sf0.1"))
    model = learning.classify_sectors(t.raw_rows, t.sector_map)
    assert model.holdout_size > 0 and model.holdout_accuracy >= 0.75
    preds = model.predictions
    assert preds.count() == t.raw_rows.select("ticker").distinct().count()
    sectors = {r[0] for r in t.sector_map.select("sector").distinct().collect()}
    assert {r[0] for r in preds.select("predicted_sector").distinct().collect()} <= sectors


def test_clusters_cover_every_profiled_company(spark):
    t = FinTables(spark, data("sf0.01"))
    clusters = learning.company_clusters(spark, data("sf0.01"), k=4)
    profiled = learning.ratio_profiles(t.stored_facts, t.company_list, t.core_metric_map)
    assert clusters.count() == profiled.count()
    assert {r["cluster"] for r in clusters.collect()} <= set(range(4))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_push_filters(spark):
    base = data("sf0.001")
    for df in (
        reports.profitability_margin(spark, base),
        reports.total_assets_ranking(spark, base),
        loading.load_facts(spark, base),
        audit.line_item_coverage(spark, base),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
    trend = _plan(reports.revenue_income_trend(spark, base))
    assert "PushedFilters" in trend and "In(line_item" in trend


@pytest.mark.parametrize("job", [reports.total_assets_ranking, loading.load_facts, audit.rarest_partial_items])
def test_results_do_not_depend_on_partition_count(spark, job):
    base = data("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, job(spark, base).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
