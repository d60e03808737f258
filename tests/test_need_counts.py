"""Members counted by their features against plain loops, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from sourcemill.operators import need_counts, term_demand


def test_needs_are_answered_over_several_blocks(spark, monkeypatch):
    """With few members a block, the counts of all blocks add up; ids far apart take no more room than close ones."""
    monkeypatch.setattr(need_counts, "BITMAPS", 1)
    n = 70_000
    members = spark.range(n).selectExpr("id * 1000003 as id", "array('all', concat('a', id % 7), concat('b', id % 11)) as features")
    needs = [[["all"]], [["a1"], ["b2"]], [["a1", "a2"], ["all"]], [["a3", None]], [["unknown"]], [[], ["all"]]]
    want = [n, *(sum(test(i) for i in range(n)) for test in (lambda i: i % 7 == 1 and i % 11 == 2, lambda i: i % 7 in (1, 2), lambda i: i % 7 == 3)), 0, 0]
    asked = spark.createDataFrame([(need,) for need in needs], "needs array<array<string>>")
    found = {repr(row.needs): row.n for row in need_counts.count_meeting(asked, members).collect()}
    assert found == {repr(need): count for need, count in zip(needs, want)}


def test_suppliers_with_equal_offers_are_answered_once(spark, monkeypatch):
    """Buyers and searches made up for the test: a buyer is one member, however many texts for a term they searched for."""
    seen = []

    def counted(needs, members):
        seen.append((needs.count(), members.count()))
        return need_counts.count_meeting(needs, members)

    monkeypatch.setattr(term_demand, "count_meeting", counted)
    day = dt.datetime(2024, 1, 2)
    firms = spark.createDataFrame([(i, None) for i in range(9)], "id long, deleted_at timestamp_ntz")
    caps = spark.createDataFrame([(i, term, None) for i in range(8) for term in (1, 2)], "company_id long, capability_id long, deleted_at timestamp_ntz")
    terms = spark.createDataFrame(
        [(1, "Milling", ["mill", "cut"]), (2, "Turning", ["lathe"])], "pos int, name string, base_synonyms array<string>"
    ).selectExpr("*", "'metal' as cluster", "'process' as category", "'' as description", "base_synonyms as extra_synonyms", "cast(null as array<string>) as expands_to")
    texts = ["milling", "mill", "cut", "lathe", "unknown"]
    searches = spark.createDataFrame([(u * 10 + i, u * 10**9, text, day) for u in range(4) for i, text in enumerate(texts)], "id long, user_id long, query_text string, created_at timestamp_ntz")
    leads = spark.createDataFrame([(1, 3, day)], "id long, company_id long, created_at timestamp_ntz")
    found = term_demand.supplier_demand(firms, caps, terms, searches, leads, day, day + dt.timedelta(days=1)).collect()
    assert {tuple(row) for row in found} == {(i, 16, 4, int(i == 3)) for i in range(8)} | {(8, 0, 0, 0)}
    assert seen == [(1, 4)]
