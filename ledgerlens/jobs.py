"""Named jobs, each a function of (spark, tables folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.view import financials_view, register_financials_view
from ledgerlens.plans import (
    annual,
    audit,
    checks,
    companies,
    exports,
    extract,
    labels,
    learning,
    loading,
    merging,
    peers,
    performance,
    profiles,
    quality,
    refresh,
    reports,
    sectors,
)
from ledgerlens.sources.tables import TABLES, FinTables
from ledgerlens.streaming import landed, raw

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (
    reports, performance, annual, audit, extract, companies, loading, merging, checks, quality, sectors, profiles, peers, labels, learning, exports, refresh,
    landed, raw,
)


def available_jobs() -> dict[str, Job]:
    """Every public job function of the plan and streaming modules, by name."""
    found: dict[str, Job] = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def register_tables(spark: SparkSession, base_dir: str) -> list[str]:
    """Register every statement table and the serving view as temporary views for SQL."""
    t = FinTables(spark, base_dir)
    for name in TABLES:
        t.table(name).createOrReplaceTempView(name)
    register_financials_view(financials_view(t.stored_facts, t.company_list, t.sector_map, t.core_metric_map))
    return [*TABLES, "financials"]
