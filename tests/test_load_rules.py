"""Quarantine rules, accounting law, column functions and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from helpers import data

from ledgerlens.functions.columns import normalize_label, percent_label, strict_date, trillions_label
from ledgerlens.plans.loading import accounting, quarantined_rows, raw_facts
from ledgerlens.schemas import RAW_ROW
from ledgerlens.sources.csv_files import read_raw_csv
from ledgerlens.plans.exports import export_raw_csv
from ledgerlens.sources.tables import FinTables

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
INC = "income_statement_raw.csv"
LONG = "x" * 151


def raw(spark, rows):
    return spark.createDataFrame([r + (AT,) for r in rows], RAW_ROW)


def test_each_rule_and_its_order(spark):
    companies = spark.createDataFrame([("AAAA.JK", "A"), ("WARRANT-W.JK", "W")], "ticker string, company_name string")
    rows = [
        ("Revenue", "2024-12-31", None, "AAAA.JK", "A", INC),  # dropped: missing
        ("Revenue", "2024-12-31", math.nan, "AAAA.JK", "A", INC),  # dropped: NaN
        (None, "2024-12-31", 1.0, "AAAA.JK", "A", INC),  # null_required
        ("Revenue", "31/12/2024", math.inf, "AAAA.JK", "A", INC),  # bad_period before infinite_value
        ("Revenue", "2024-02-30", 1.0, "AAAA.JK", "A", INC),  # bad_period: no such day
        ("Revenue", "2024-12-31 00:00:00", 1.0, "AAAA.JK", "A", INC),  # bad_period: time suffix
        ("Revenue", "2023-12-31", -math.inf, "AAAA.JK", "A", INC),  # infinite_value
        ("Revenue", "2023-12-31", 1.0, "WARRANT-W.JK", "W", INC),  # too_long ticker
        (LONG, "2023-12-31", 1.0, "AAAA.JK", "A", INC),  # too_long label
        ("Revenue", "2023-12-31", 1.0, "ZZZZ.JK", "Z", INC),  # unknown_ticker
        ("Cost", "2022-12-31", 5.0, "AAAA.JK", "A", INC),  # key_conflict
        ("Cost", "2022-12-31", 6.0, "AAAA.JK", "A", INC),  # key_conflict
        ("Revenue ", "2022-12-31", 0.0, "AAAA.JK", "A", INC),  # loads: zero is real
        ("Revenue ", "2022-12-31", 0.0, "AAAA.JK", "A", INC),  # exact repeat
        ("revenue", "2022-12-31", -3.1234567, "AAAA.JK", "A", INC),  # other label: case matters
    ]
    df = raw(spark, rows)
    reasons = sorted(r["reason"] for r in quarantined_rows(df, companies).collect())
    assert reasons == sorted(
        ["null_required", "bad_period", "bad_period", "bad_period", "infinite_value", "too_long", "too_long"]
        + ["unknown_ticker", "key_conflict", "key_conflict"]
    )
    facts = {(r["line_item"], float(r["value"])) for r in raw_facts(df, companies).collect()}
    assert facts == {("Revenue ", 0.0), ("revenue", -3.123457)}
    (acc,) = accounting(df, companies).collect()
    assert (acc["raw_rows"], acc["dropped_missing"], acc["quarantined"], acc["loaded"], acc["repeats"]) == (15, 2, 10, 2, 1)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_accounting_law_on_table_sets(spark, table_set):
    t = FinTables(spark, data(table_set))
    for r in accounting(t.raw_rows, t.company_list).collect():
        assert r["raw_rows"] == r["dropped_missing"] + r["quarantined"] + r["loaded"] + r["repeats"]


def test_column_functions(spark):
    # Made-up labels with doubled, trailing and no-break spaces.
    df = spark.createDataFrame(
        [("2024-12-31", "  Net  Income ", 2.5e12, -6.0), ("2023-02-29", "NET income", -0.2e12, 0.14),
         ("2024-1-31", "Net Income", 0.0, None), (None, None, None, 0.0005)],
        "p string, label string, amount double, margin double",
    )
    got = df.select(
        strict_date("p").alias("d"), normalize_label("label").alias("n"),
        trillions_label("amount").alias("t"), percent_label("margin").alias("m"),
    ).collect()
    assert [r["d"] for r in got] == [dt.date(2024, 12, 31), None, None, None]
    assert [r["n"] for r in got] == ["net income", "net income", "net income", None]
    assert [r["t"] for r in got] == ["3 T", "-0 T", "0", None]
    assert [r["m"] for r in got] == ["-600.0%", "14.0%", None, "0.1%"]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up rows with text that needs quoting and values that must survive exactly.
    rows = [
        ('Beta "B", Tbk', "2024-12-31", 0.1 + 0.2, "A.JK", "x,y", INC),
        ("  spaced  ", "31/12/2024", math.nan, "A.JK", "", INC),
        ("line\nbreak", None, math.inf, "A.JK", "n", "cashflow_raw.csv"),
        ("Kas – neto", "2024-12-31", -math.inf, "A.JK", "n", "balance_sheet_raw.csv"),
        (None, "2024-12-31", None, "A.JK", "n", INC),
        ("", "2024-12-31", -0.0, "A.JK", "n", INC),
        ("\\N", "2024-12-31", 1.0, "A.JK", "\\\\N", INC),
        ("dup", "2024-12-31", 1e300, "A.JK", "n", INC),
        ("dup", "2024-12-31", 1e300, "A.JK", "n", INC),
    ]
    df = raw(spark, rows)
    back = export_raw_csv(df, f"{scratch}/csv")

    def key(r):
        v = r[2]
        return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in (r[0], r[1], v, r[3], r[4], r[5]))

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, rows), key=repr)


def test_csv_read_fails_on_malformed_value(spark, scratch):
    path = f"{scratch}/bad/source_file=income_statement_raw.csv"
    spark.createDataFrame([("Revenue,2024-12-31,abc,A.JK,A",)], "v string").write.text(path)
    with pytest.raises(Exception):
        read_raw_csv(spark, f"{scratch}/bad").collect()


def test_sources_for_wide_and_json_landings(spark, scratch):
    from ledgerlens.sources.csv_files import read_statement_csv
    from ledgerlens.sources.landed import read_landed_json, select_statement, unpivot_wide

    wide = spark.createDataFrame([("Total Revenue", 1.0, None), ("Net Income", None, 2.0)],
                                 "line_item string, `2024-12-31` double, `2025-12-31` double")
    long = {(r["line_item"], r["period"], r["value"]) for r in unpivot_wide(wide).collect()}
    assert long == {("Total Revenue", "2024-12-31", 1.0), ("Total Revenue", "2025-12-31", None),
                    ("Net Income", "2024-12-31", None), ("Net Income", "2025-12-31", 2.0)}
    assert unpivot_wide(wide.select("line_item")).count() == 0

    folder = f"{scratch}/landing/ticker=AAAA.JK/statement_type=income"
    # Made-up landing lines; the second one is deliberately cut off.
    spark.createDataFrame([('{"line_item": "Total Revenue", "cells": {"2024-12-31": 5.0}}',),
                           ('{"line_item": "Net Inc',)], "v string").coalesce(1).write.text(folder)
    lines = read_landed_json(spark, f"{scratch}/landing").collect()
    assert sorted((r["ticker"], r["corrupt_record"] is None) for r in lines) == [("AAAA.JK", False), ("AAAA.JK", True)]
    good = [r for r in lines if r["corrupt_record"] is None][0]
    assert [tuple(c) for c in good["cells"]] == [("2024-12-31", 5.0)]

    companies = spark.createDataFrame([("AAAA.JK", "A")], "ticker string, company_name string")
    with pytest.raises(ValueError):
        select_statement(spark.createDataFrame([], "ticker string, statement_type string"), companies, "equity")
    assert read_statement_csv(spark, f"{scratch}/absent.csv").count() == 0


def test_labels_match_a_decimal_reference_on_many_values(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(17)
    amounts = [Decimal(rng.randrange(-(10**17), 10**17)) / Decimal(10 ** rng.randrange(0, 7)) for _ in range(300)]
    amounts += [Decimal("500000000000"), Decimal("-500000000000"), Decimal("1499999999999.999999"), Decimal(0)]
    fractions = [rng.uniform(-10, 10) for _ in range(300)] + [0.0005, -0.0005, 0.14, -6.0]

    def trillions(v: Decimal) -> str:
        if v == 0:
            return "0"
        whole = (abs(v) / Decimal(10**12)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        return ("-" if v < 0 else "") + f"{int(whole):,} T"

    def percent(x: float) -> str:
        rounded = Decimal(repr(x * 100)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        return f"{abs(rounded) if rounded == 0 else rounded}%"

    df = spark.createDataFrame([(a,) for a in amounts], "amount decimal(38,6)")
    got = [r[0] for r in df.select(trillions_label("amount")).collect()]
    assert got == [trillions(a) for a in amounts]
    df = spark.createDataFrame([(x,) for x in fractions], "margin double")
    got = [r[0] for r in df.select(percent_label("margin")).collect()]
    assert got == [percent(x) for x in fractions]
