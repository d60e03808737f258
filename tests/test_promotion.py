"""Promotion of staged companies: match, new and review, and the tables it writes. All companies are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from sourcemill.operators import promotion
from sourcemill.plans import promotion_jobs

STAGED = "source_row_id long, profile_id string, company_name string, registration_number string, website string"
FIRMS = "id long, country string, registration_number string, website string, deleted_at timestamp"


def decide(spark, staged, firms):
    rows = spark.createDataFrame(staged, STAGED).selectExpr(
        "'s' source_table", "*", "'MY' country", "lower(company_name) name_normalized", "nullif(website, '') domain"
    )
    result = promotion.promote(rows, spark.createDataFrame(firms, FIRMS))
    return {r.source_row_id: (r.action, r.firm_id, r.reason) for r in result.decisions.collect()}, result.new_firms.collect()


def test_staged_rows_match_existing_firms_or_go_to_review(spark):
    firms = [(1, "MY", "R1", "a.example", None), (2, "MY", "R2", "b.example", None), (3, "MY", None, "c.example", None), (4, "MY", None, "c.example", None)]
    staged = [(1, None, "A", "R1", "a.example"), (2, None, "B", None, "b.example"), (3, None, "C", None, "c.example"), (4, None, "D", "R9", "b.example"), (5, None, "E", "R1", "b.example")]
    found, new = decide(spark, staged, firms)
    assert found[1] == ("matched", 1, None) and found[2] == ("matched", 2, None) and not new
    assert found[3] == ("review", None, "domain_shared_by_several_firms")
    assert found[4] == ("review", None, "different_registration_on_domain")
    assert found[5] == ("review", None, "registration_and_domain_disagree")


def test_one_company_becomes_one_new_firm(spark):
    staged = [
        (1, "p1", "Twice Listed", None, None),
        (2, "p1", "Twice Listed", None, None),
        (3, None, "Shared Domain", "R5", "d.example"),
        (4, "p2", "Shared Domain Ltd", None, "d.example"),
        (5, None, "Doubt One", "R6", "e.example"),
        (6, None, "Doubt Two", "R7", "e.example"),
        (7, None, "Alone", None, None),
    ]
    found, new = decide(spark, staged, [(10, "MY", None, None, None)])
    assert found[1] == found[2] and found[3] == found[4] and len({found[i][1] for i in (1, 3, 7)}) == 3
    assert all(found[i][0] == "new" for i in (1, 2, 3, 4, 7)) and sorted(f.id for f in new) == [11, 12, 13]
    assert found[5] == found[6] == ("review", None, "different_registrations_in_new_group")


def test_written_tables_break_no_further_rule(spark, data_dir, scratch_dir):
    folder, out = f"{data_dir}/sf0.001", f"{scratch_dir}/promoted"
    promotion_jobs.run_supplier_promotion(spark, folder, out)
    before, after = (spark.read.parquet(f"{d}/firms.parquet").filter("deleted_at is null") for d in (folder, out))
    assert after.count() > before.count()
    for keys in (["domain"], ["country", "registration_number"]):
        repeated = lambda rows: rows.dropna(subset=keys).groupBy(*keys).count().filter("count > 1").count()
        assert repeated(after) <= repeated(before)
    sites = spark.read.parquet(f"{out}/firm_sites.parquet").filter("is_primary and deleted_at is null")
    old_sites = spark.read.parquet(f"{folder}/firm_sites.parquet").filter("is_primary and deleted_at is null")
    twice = lambda rows: rows.groupBy("company_id").count().filter("count > 1").count()
    assert sites.count() > old_sites.count() and twice(sites) == twice(old_sites)
    assert spark.read.parquet(f"{out}/firm_sources.parquet").filter(F.col("company_id").isNull()).count() == 0
