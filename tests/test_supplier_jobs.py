"""Supplier profiles, merged and purged firms, enriched companies, and the jobs that write them. All companies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sourcemill.operators import enriched_load, firm_merging, maintenance, pages, supply_records
from sourcemill.plans import firm_jobs, supplier_record_jobs
from sourcemill.sources.tables import read_table, table_path

AS_OF = dt.datetime(2024, 1, 31)
GONE = dt.datetime(2024, 1, 1)
FIRMS = "id long, legal_name string, country string, registration_number string, website string, deleted_at timestamp_ntz, updated_at timestamp_ntz"
SITES = "id long, company_id long, is_primary boolean, city string, geo_cluster string, deleted_at timestamp_ntz"
CAPS = "id long, company_id long, facility_id long, capability_id long, deleted_at timestamp_ntz"
CERTS = "id long, company_id long, facility_id long, cert_type string, expiry_date date, deleted_at timestamp_ntz"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_profiles_of_live_suppliers(spark):
    firms = spark.createDataFrame([(1, "A", "VN", None, None, None, None), (2, "B", "MY", None, None, None, None), (3, "C", "MY", None, None, GONE, None)], FIRMS)
    sites = spark.createDataFrame([(1, 1, None, "x", "x", None), (3, 1, True, "Hue", None, None), (4, 1, True, "y", "y", None), (5, 1, True, "z", "z", GONE)], SITES)
    caps = spark.createDataFrame([(1, 1, None, 7, None), (2, 1, 5, 7, None), (3, 1, None, 6, None), (4, 1, None, 99, None), (5, 2, None, 6, GONE)], CAPS)
    terms = spark.createDataFrame([(6, "welding"), (7, "Casting")], "pos int, name string")
    certs = spark.createDataFrame([(1, 1, None, "ISO", None, None), (2, 1, None, "old", AS_OF.date(), None)], CERTS)
    assert rows_of(supply_records.supplier_profiles(firms, sites, caps, terms, certs, AS_OF.date())) == [
        (1, "A", "VN", "Hue", None, 3, ["Casting", "welding"], ["ISO"]),
        (2, "B", "MY", None, None, 0, [], []),
    ]


def test_duplicate_firms_merge_unless_registrations_differ(spark):
    firms = spark.createDataFrame(
        [
            (1, "A", "VN", None, "a.example", None, None),
            (2, "A2", "VN", "r1", "www.a.example", None, None),  # survives: it has a registration
            (3, "B", "VN", "r2", "b.example", None, None),
            (4, "B2", "VN", "r3", "b.example", None, None),
            (5, "C", "VN", None, "c.example", None, None),
        ],
        FIRMS,
    )
    owned = {
        "firm_sites": spark.createDataFrame([(10, 1, True, "x", None, None), (11, 2, True, "y", None, None), (12, 3, True, "z", None, None)], SITES),
        "firm_caps": spark.createDataFrame([(20, 1, None, 7, None), (21, 2, None, 7, None), (22, 2, 5, 7, None), (23, 1, None, 7, GONE)], CAPS),
    }
    actions = firm_merging.merge_actions(firms, owned).checkpoint()
    assert rows_of(actions) == [
        ("firm_caps", 20, "moved", 2),
        ("firm_caps", 21, "retired", 2),
        ("firm_caps", 23, "moved", 2),
        ("firm_sites", 10, "moved", 2),
        ("firm_sites", 11, "demoted", 2),
        ("firms", 1, "merged", 2),
        ("firms", 3, "review", None),
        ("firms", 4, "review", None),
    ]
    after, audit = firm_merging.apply_actions(firms, "firms", actions, AS_OF)
    assert {r.id: (r.deleted_at, r.updated_at) for r in after.collect() if r.updated_at} == {1: (AS_OF, AS_OF)}
    assert rows_of(audit) == [("firms", 1, "deleted_at", None, "2024-01-31 00:00:00", "pipeline")]
    moved = {name: firm_merging.apply_actions(table, name, actions, AS_OF)[0] for name, table in owned.items()}
    assert {r.action for r in firm_merging.merge_actions(after, moved).collect()} == {"review"}


def test_purge_audit_keeps_every_value_that_goes(spark):
    firms = spark.createDataFrame([(1, ["Ă", "b"], GONE), (2, ["c"], None)], "id long, aliases array<string>, deleted_at timestamp_ntz")
    sites = spark.createDataFrame([(10, 1, True, "x", None, None)], SITES)
    caps = spark.createDataFrame([(20, 1, 10, 7, None), (21, 2, 10, 7, None), (22, 2, None, 7, None)], CAPS)
    certs = spark.createDataFrame([(30, 1, None, "", AS_OF.date(), None)], CERTS)
    claims = spark.createDataFrame([(40, 1), (41, 2)], "id long, company_id long")
    audit = maintenance.purge_audit(maintenance.SupplierTables(firms, sites, caps, certs, leads=claims), claims)
    assert rows_of(audit.select("table_name", "row_id", "field", "old_value")) == [
        ("firm_caps", 20, "capability_id", "7"),
        ("firm_caps", 20, "company_id", "1"),
        ("firm_caps", 20, "facility_id", "10"),
        ("firm_caps", 21, "facility_id", "10"),
        ("firm_certs", 30, "cert_type", ""),
        ("firm_certs", 30, "company_id", "1"),
        ("firm_certs", 30, "expiry_date", "2024-01-31"),
        ("firms", 1, "aliases", '["Ă","b"]'),
        ("firms", 1, "deleted_at", "2024-01-01 00:00:00"),
        ("ownership_claims", 40, "company_id", "1"),
    ]


def test_enriched_companies_share_a_domain(spark):
    queue = spark.createDataFrame(
        [(1, "A", "vn", "a.example"), (2, "A2", "MY", "http://www.a.example/x"), (3, "B", "VN", None), (4, "C", None, None), (5, "D", "VN", None)],
        "id long, company_name string, country string, website string",
    )
    named = '{"capabilities_passed": [{"term": "Casting"}, {"term": "casting"}, {"term": "All"}], "certifications": ["iso 9001", "own"]}'
    runs = spark.createDataFrame(
        [(1, 1, "no_signal", None, GONE), (2, 1, "passed", named, None), (3, 2, "passed", "{broken", GONE), (4, 3, "passed", "{}", GONE), (5, 4, "passed", "{}", GONE), (6, 5, "passed", "{}", GONE), (7, 5, "no_signal", "{}", GONE)],
        "id long, staging_row_id long, gate_result string, parsed_capabilities string, created_at timestamp_ntz",
    )
    terms = spark.createDataFrame([(7, "Casting", None), (8, "All", ["Casting"])], "pos int, name string, expands_to array<string>")
    firms = spark.createDataFrame([(50, "Old", "VN", None, "a.example", GONE, None), (52, "A", "VN", None, "a.example", None, None)], FIRMS)
    assert rows_of(enriched_load.enriched_companies(queue, runs, terms, firms)) == [
        (1, 52, "A", "VN", "a.example", [7], ["ISO_9001", "own"]),
        (3, None, "B", "VN", None, [], []),
    ]
    assert rows_of(enriched_load.rejected_rows(queue, runs)) == [(4, "C", "country_missing")]


def listing_page(category, number, links, fetched=GONE):
    html = "".join(f'<a href="mem_profile.php?id={p}&page={n}&lang={lang}">x</a>' for p, n, lang in links)
    return (f"archive/listing/{category}/p{number}.html", f"https://d.example/{category}/list.php?p={number}", "listing", category, number, None, html, fetched)


def test_saved_files_load_whole(spark, tmp_path):
    files = {
        "archive/index/all.html": "a\r\nb\x00\n",
        "archive/listing/003/p02.html": "",
        "archive/profiles/007.html": "é",
        "archive/members/page_3.html": "m",
        "archive/other.html": "o",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    assert rows_of(pages.load_page_archive(spark, str(tmp_path))) == [
        ("archive/index/all.html", "category_index", None, None, None, "a\r\nb\x00\n"),
        ("archive/listing/003/p02.html", "listing", "003", 2, None, ""),
        ("archive/members/page_3.html", "member_list", None, 3, None, "m"),
        ("archive/other.html", None, None, None, None, "o"),
        ("archive/profiles/007.html", "profile", None, None, "007", "é"),
    ]


def test_saved_files_are_listed_by_a_task(spark, tmp_path):
    """Planning a load looks at no file: an archive can have more of them than the driver can list in time."""
    (tmp_path / "first.html").write_text("1")
    loaded = pages.load_page_archive(spark, str(tmp_path))
    for name in ("second.html", "_hidden.html", ".hidden.html"):
        (tmp_path / name).write_text("2")
    assert rows_of(loaded.select("path", "html")) == [("first.html", "1"), ("second.html", "2")]


def test_purge_writes_tables_that_a_second_purge_leaves_alone(spark, data_dir, scratch_dir):
    firm_jobs.run_purge(spark, f"{data_dir}/sf0.001", scratch_dir)
    assert read_table(spark, scratch_dir, "audit_log").count() > 0
    assert firm_jobs.purge_deleted_firms(spark, scratch_dir).isEmpty()
    assert firm_jobs.purge_audit(spark, scratch_dir).isEmpty()


def test_merge_writes_tables_where_only_reviews_are_left(spark, data_dir, scratch_dir):
    firm_jobs.run_firm_merge(spark, f"{data_dir}/sf0.001", scratch_dir, AS_OF)
    assert firm_jobs.merge_duplicate_firms(spark, scratch_dir).filter("action != 'review'").isEmpty()


def test_identity_refresh_leaves_nothing_to_refresh(spark, data_dir, scratch_dir):
    firm_jobs.run_identity_refresh(spark, f"{data_dir}/sf0.001", scratch_dir)
    assert firm_jobs.identity_key_audit(spark, scratch_dir).isEmpty()


def test_enriched_load_adds_nothing_the_second_time(spark, data_dir, tmp_path):
    source, first, second = f"{data_dir}/sf0.001", str(tmp_path / "first"), str(tmp_path / "second")
    supplier_record_jobs.run_enriched_supplier_load(spark, source, first)
    for name in ("model_runs", "cap_terms"):
        read_table(spark, source, name).write.parquet(table_path(first, name))
    supplier_record_jobs.run_enriched_supplier_load(spark, first, second, loaded=read_table(spark, first, "loaded_companies"))
    for name in ("firms", "firm_sites", "firm_caps", "firm_certs"):
        assert read_table(spark, second, name).count() == read_table(spark, first, name).count() >= read_table(spark, source, name).count()
    assert read_table(spark, first, "firms").count() > read_table(spark, source, "firms").count()
