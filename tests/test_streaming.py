"""Streaming jobs: restart on the same checkpoint, late lines, withdrawal of failed companies.

Input tables are split into parts written one after another into a source
folder, so a second start of a query sees only the newly arrived files.
"""

from __future__ import annotations

from helpers import as_multiset, data, duck
from pyspark.sql import functions as F

from ledgerlens.plans import expected_sql
from ledgerlens.plans.extract import extract_rows
from ledgerlens.schemas import LANDED_LINE, RAW_ROW
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import read_latest
from ledgerlens.streaming.common import StreamPaths, run_available, table_stream
from ledgerlens.streaming.landed import (
    compact_latest_values,
    read_latest_values,
    start_landed_extract,
    start_landing_counts,
    start_latest_values,
)
from ledgerlens.streaming.raw import start_raw_dedup


def land(df, folder: str, part: int) -> None:
    df.coalesce(1).write.parquet(f"{folder}/part={part}")


def source(spark, folder: str, schema):
    return table_stream(spark, folder + "/*", schema, max_files_per_trigger=1)


def test_extract_withdraws_a_company_when_its_corrupt_line_arrives(spark, golden, scratch):
    t = FinTables(spark, golden)
    lines = t.landed
    src = f"{scratch}/landed"
    land(lines.where(F.col("corrupt_record").isNull()), src, 1)
    sink, query = start_landed_extract(source(spark, src, LANDED_LINE), t.company_list, f"{scratch}/job")
    run_available(query)
    first = {r["ticker"] for r in sink.result(spark).select("ticker").distinct().collect()}
    assert "EEEE.JK" in first
    land(lines.where(F.col("corrupt_record").isNotNull()), src, 2)
    sink, query = start_landed_extract(source(spark, src, LANDED_LINE), t.company_list, f"{scratch}/job")
    run_available(query)
    got = as_multiset(sink.result(spark).collect())
    assert got == as_multiset(extract_rows(lines, t.company_list).collect())


def test_extract_restart_neither_loses_nor_repeats_rows(spark, scratch):
    t = FinTables(spark, data("sf0.01"))
    src = f"{scratch}/landed"
    parts = [t.landed.where(F.pmod("landing_id", F.lit(3)) == k) for k in range(3)]
    land(parts[0], src, 0)
    land(parts[1], src, 1)
    sink, query = start_landed_extract(source(spark, src, LANDED_LINE), t.company_list, f"{scratch}/job")
    run_available(query)
    land(parts[2], src, 2)
    sink, query = start_landed_extract(source(spark, src, LANDED_LINE), t.company_list, f"{scratch}/job")
    run_available(query)
    assert as_multiset(sink.result(spark).collect()) == as_multiset(extract_rows(t.landed, t.company_list).collect())


def test_hourly_counts_include_late_lines(spark, scratch):
    base = data("sf0.01")
    landed = FinTables(spark, base).landed
    src = f"{scratch}/landed"
    cut = landed.approxQuantile("landing_id", [0.5], 0.0)[0]
    # Newer landings first, older (late) ones after a restart.
    land(landed.where(F.col("landing_id") > cut), src, 0)
    paths = StreamPaths.under(f"{scratch}/job")
    run_available(start_landing_counts(source(spark, src, LANDED_LINE), paths))
    land(landed.where(F.col("landing_id") <= cut), src, 1)
    run_available(start_landing_counts(source(spark, src, LANDED_LINE), paths))
    expected = duck(base).execute(expected_sql("stream_landing_counts_hourly")).fetchall()
    assert as_multiset(read_latest(spark, paths.output).collect()) == as_multiset(expected)


def test_latest_value_ignores_older_late_landings(spark, scratch):
    base = data("sf0.01")
    landed = FinTables(spark, base).landed
    src = f"{scratch}/landed"
    newest = landed.agg(F.max("fetched_at")).first()[0]
    land(landed.where(F.col("fetched_at") >= F.lit(newest) - F.expr("INTERVAL 20 DAYS")), src, 0)
    paths = StreamPaths.under(f"{scratch}/job")
    run_available(start_latest_values(source(spark, src, LANDED_LINE), paths))
    assert compact_latest_values(spark, paths.output) > 0
    land(landed.where(F.col("fetched_at") < F.lit(newest) - F.expr("INTERVAL 20 DAYS")), src, 1)
    run_available(start_latest_values(source(spark, src, LANDED_LINE), paths))
    expected = duck(base).execute(expected_sql("stream_latest_landed_value")).fetchall()
    assert as_multiset(read_latest_values(spark, paths.output).collect()) == as_multiset(expected)
    compact_latest_values(spark, paths.output)
    assert as_multiset(read_latest_values(spark, paths.output).collect()) == as_multiset(expected)


def test_dedup_restart_does_not_emit_a_row_twice(spark, scratch):
    base = data("odd")
    rows = FinTables(spark, base).raw_rows
    src = f"{scratch}/raw"
    land(rows.sample(fraction=0.5, seed=4), src, 0)
    paths = StreamPaths.under(f"{scratch}/job")
    run_available(start_raw_dedup(source(spark, src, RAW_ROW), paths))
    land(rows, src, 1)
    run_available(start_raw_dedup(source(spark, src, RAW_ROW), paths))
    got = spark.read.parquet(paths.output).collect()
    expected = duck(base).execute(expected_sql("stream_raw_dedup")).fetchall()
    assert as_multiset(got) == as_multiset(expected)
