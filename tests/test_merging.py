"""Restatement merge and guarded append against independent answers."""

from __future__ import annotations

from decimal import Decimal

from helpers import as_multiset, data, duck
from pyspark.sql import functions as F

from ledgerlens.plans.merging import append_actions, append_batch, landed_batch, merge_restatements
from ledgerlens.sources.tables import FinTables
from ledgerlens.sources.versioned import commit_version, read_latest

# The merge written as plain SQL: valid raw rows, the latest extraction per key
# when its values agree, then a full outer join with the stored facts.
MERGE_WITHOUT_IDS = """
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS d
    FROM raw_statement_rows
), valid AS (
    SELECT * FROM typed
    WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
      AND ticker IS NOT NULL AND line_item IS NOT NULL AND d IS NOT NULL
      AND length(ticker) <= 10 AND length(line_item) <= 150
      AND ticker IN (SELECT ticker FROM company_list)
), latest AS (
    SELECT ticker, statement_type, line_item, d AS period, min(value) AS lo, max(value) AS hi
    FROM (SELECT *, max(extracted_at) OVER (PARTITION BY ticker, statement_type, line_item, d) AS m FROM valid)
    WHERE extracted_at = m
    GROUP BY 1, 2, 3, 4
    HAVING min(value) = max(value)
), raw_value AS (
    SELECT ticker, statement_type, line_item, period, CAST(CAST(hi AS VARCHAR) AS DECIMAL(28,6)) AS v FROM latest
)
SELECT ticker, statement_type, line_item, period, coalesce(r.v, s.value) AS value,
       CASE WHEN s.id IS NULL THEN 'new'
            WHEN r.v IS NULL OR r.v = s.value THEN 'stored' ELSE 'updated' END AS origin
FROM stored_facts s FULL OUTER JOIN raw_value r USING (ticker, statement_type, line_item, period)
"""


def test_restatement_merge_matches_sql_and_keeps_ids(spark):
    base = data("sf0.01")
    t = FinTables(spark, base)
    merged = merge_restatements(t.raw_rows, t.company_list, t.stored_facts)
    got = merged.select("ticker", "statement_type", "line_item", "period", "value", "origin").collect()
    assert as_multiset(got) == as_multiset(duck(base).execute(MERGE_WITHOUT_IDS).fetchall())
    ids = merged.agg(F.count("*").alias("n"), F.countDistinct("id").alias("k"), F.count("id").alias("c")).first()
    assert ids["n"] == ids["k"] == ids["c"]
    kept = merged.where("origin != 'new'").join(t.stored_facts, ["id", "ticker", "statement_type", "line_item", "period"])
    assert kept.count() == t.stored_facts.count()
    top = t.stored_facts.agg(F.max("id")).first()[0]
    assert merged.where("origin = 'new'").where(F.col("id") <= top).count() == 0


def test_merge_is_the_same_on_a_rerun(spark):
    t = FinTables(spark, data("odd"))
    first = merge_restatements(t.raw_rows, t.company_list, t.stored_facts).collect()
    second = merge_restatements(t.raw_rows, t.company_list, t.stored_facts).collect()
    assert as_multiset(first) == as_multiset(second)


def test_append_rejects_conflicts_and_appends_each_key_once(spark, golden, scratch):
    t = FinTables(spark, golden)
    batch = landed_batch(t.landed, t.company_list)
    table = f"{scratch}/facts"
    commit_version(t.stored_facts.where(F.col("line_item") != "Total Assets"), table)

    stored = read_latest(spark, table)
    actions = append_actions(batch, stored)
    assert {r["action"] for r in actions.collect()} == {"skip", "append"}
    assert append_batch(actions, stored, table)
    after = read_latest(spark, table)
    assert after.count() == t.stored_facts.count()
    assert after.select("id").distinct().count() == after.count()

    rerun = append_actions(batch, after)
    assert {r["action"] for r in rerun.collect()} == {"skip"}
    assert append_batch(rerun, after, table)
    assert read_latest(spark, table).count() == t.stored_facts.count()

    changed = after.withColumn(
        "value", F.when(F.col("line_item") == "Net Income", F.col("value") + F.lit(Decimal(1))).otherwise(F.col("value"))
    )
    blocked = append_actions(batch, changed)
    assert blocked.where("action = 'conflict'").count() > 0
    assert not append_batch(blocked, changed, f"{scratch}/untouched")
