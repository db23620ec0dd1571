"""Registered grouping and preview jobs against brute force over real table sets."""

from __future__ import annotations

import itertools
import re

from helpers import as_multiset, data, duck
from test_operators import levenshtein

from ledgerlens.operators.similarity import jaccard_pairs
from ledgerlens.plans import peers, reports


def components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    root = {n: find(n) for n in nodes}
    size: dict[str, int] = {}
    for r in root.values():
        size[r] = size.get(r, 0) + 1
    return root, size


def test_label_groups_equal_brute_force(spark):
    base = data("sf0.01")
    labels = [r[0] for r in duck(base).execute(
        "SELECT DISTINCT line_item FROM raw_statement_rows WHERE line_item IS NOT NULL").fetchall()]

    def norm(s):
        return re.sub(r"[\s ]+", " ", s).strip().lower()

    nodes = sorted({norm(label) for label in labels})
    longs = [n for n in nodes if len(n) >= 8]
    pairs = [(a, b) for a, b in itertools.combinations(longs, 2) if abs(len(a) - len(b)) <= 2 and levenshtein(a, b) <= 2]
    root, size = components(nodes, pairs)
    expected = [(label, norm(label), root[norm(label)], size[root[norm(label)]]) for label in labels]
    assert as_multiset(peers.label_similarity_groups(spark, base).collect()) == as_multiset(expected)


def test_peer_groups_equal_brute_force(spark):
    base = data("sf0.1")
    rows = duck(base).execute("SELECT DISTINCT ticker, statement_type, line_item FROM stored_facts").fetchall()
    sets: dict[str, set] = {}
    for ticker, kind, item in rows:
        sets.setdefault(ticker, set()).add((kind, item))
    tickers = sorted(sets)
    pairs = [
        (a, b) for a, b in itertools.combinations(tickers, 2)
        if len(sets[a] & sets[b]) >= 0.9 * len(sets[a] | sets[b]) - 1e-9
    ]
    root, size = components(tickers, pairs)
    expected = [(t, root[t], size[root[t]], len(sets[t])) for t in tickers]
    assert as_multiset(peers.peer_company_groups(spark, base).collect()) == as_multiset(expected)


def test_only_one_of_the_companies_with_the_same_items_is_compared(spark, monkeypatch):
    rows = [(f"T{t:02d}", "income", f"Item {i}") for t in range(20) for i in range(10 if t < 15 else 11 if t < 18 else 5)]
    compared = []

    def pairs(items, *args):
        compared.extend(sorted(r[0] for r in items.select("ticker").distinct().collect()))
        return jaccard_pairs(items, *args)

    monkeypatch.setattr(peers, "jaccard_pairs", pairs)
    groups = peers.peer_groups(spark.createDataFrame(rows, "ticker string, statement_type string, line_item string")).collect()
    assert compared == ["T00", "T15", "T18"]
    assert {(r.ticker, r.group_id, r.group_size) for r in groups} == {
        (f"T{t:02d}", "T00" if t < 18 else "T18", 18 if t < 18 else 2) for t in range(20)
    }


def test_previews_are_distinct_view_rows(spark):
    base = data("odd")
    view = as_multiset(reports.financials(spark, base).collect())
    for job, n, core_only in ((reports.preview_rows, 20, False), (reports.preview_core_rows, 10, True)):
        got = as_multiset(job(spark, base).collect())
        assert len(got) == n and len(set(got)) == n
        assert all(row in view for row in got)
        assert all(row[7] for row in got) or not core_only


def test_peer_group_ratio_medians_within_rank_bounds(spark):
    import math

    base = data("sf0.01")
    groups = {r["ticker"]: r["group_id"] for r in peers.peer_company_groups(spark, base).collect()}
    values: dict[tuple, dict[str, list[float]]] = {}
    for r in reports.financial_ratios(spark, base).collect():
        if r["ticker"] not in groups:
            continue
        cell = values.setdefault((groups[r["ticker"]], r["period_year"]), {})
        for c in peers.RATIOS:
            if r[c] is not None:
                cell.setdefault(c, []).append(r[c])
    got = peers.peer_group_ratios(spark, base).collect()
    assert len(got) == len(values)
    for r in got:
        cell = values[(r["group_id"], r["period_year"])]
        for c in peers.RATIOS:
            ordered = sorted(cell.get(c, []))
            if not ordered:
                assert r[f"{c}_median"] is None
                continue
            n = len(ordered)
            lo = min(max(math.floor(0.49 * n), 1), n)
            hi = min(max(math.ceil(0.51 * n), 1), n)
            assert ordered[lo - 1] <= r[f"{c}_median"] <= ordered[hi - 1]
