"""Claims under review, certificate types and sources, on made-up suppliers and users."""

from __future__ import annotations

from sourcemill.operators import claims, supply_records


def test_pending_claims_with_domains_and_rivals(spark):
    users = spark.createDataFrame([(1, "Ann@A.example", None), (2, "bob", None), (3, "eve@a.example", "2024-01-01")], "id long, email string, deleted_at string")
    firms = spark.createDataFrame([(7, "https://www.a.example/x", None), (8, None, None)], "id long, website string, deleted_at string")
    rows = [(1, 7, 1, "pending"), (2, 7, 2, "pending"), (3, 7, 1, "approved"), (4, 8, 3, "pending"), (5, 9, 1, "Pending"), (6, 99, 4, "pending")]
    found = claims.claim_review(spark.createDataFrame(rows, "id long, company_id long, user_id long, status string"), users, firms)
    assert sorted(map(tuple, found.collect())) == [
        (1, 7, 1, "a.example", "a.example", True, 2, False),
        (2, 7, 2, None, "a.example", False, 2, True),
        (4, 8, 3, None, None, False, 1, False),
        (6, 99, 4, None, None, False, 1, False),
    ]


def test_certificate_types_take_the_controlled_spelling(spark):
    rows = spark.createDataFrame([(1, "iso 9001"), (2, "ISO_9001"), (3, "ISO 9001:2015"), (4, "ul-508a")], "id long, cert_type string")
    found = sorted(map(tuple, supply_records.certificate_types(rows).collect()))
    assert found == [(1, "ISO_9001", True, True), (2, "ISO_9001", True, False), (3, "ISO 9001:2015", False, False), (4, "UL508A", True, True)]


def test_sources_of_live_suppliers(spark):
    firms = spark.createDataFrame([(1, " u1 ", None), (2, None, None), (3, "u3", "2024-01-01")], "id long, source_url string, deleted_at string")
    caps = spark.createDataFrame([(1, "u2", None), (2, "u1", None), (2, " ", None), (3, "u2", None), (2, "u5", "2024-01-01")], "company_id long, evidence_url string, deleted_at string")
    certs = spark.createDataFrame([(2, "u2", None)], "company_id long, certificate_url string, deleted_at string")
    assert sorted(map(tuple, supply_records.supplier_sources(firms, caps, certs).collect())) == [
        (1, "u1", "directory_listing", 2),
        (1, "u2", "cert_registry", 2),
        (2, "u1", "directory_listing", 2),
        (2, "u2", "cert_registry", 2),
    ]
