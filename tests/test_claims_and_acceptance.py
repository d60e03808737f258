"""Claim status and vocabulary acceptance on small hand-built rows, checked
against plain-Python brute force, and on the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Row

from sourcemill.operators import acceptance, claims
from sourcemill.plans import supplier_record_jobs

T0 = dt.datetime(2023, 1, 1)


def t(days: int) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


FIRMS = [
    # id, stored claim_status, last_verified
    (1, "unclaimed", None),
    (2, "claimed", t(10)),
    (3, "verified", t(1)),
    (4, "claimed", None),
    (5, "Claimed", None),
    (6, None, t(3)),
]
# id, company_id, user_id, status, requested_at, reviewed_at
CLAIMS = [
    (10, 2, 100, "approved", t(0), t(5)),
    (11, 3, 101, "approved", t(0), t(2)),
    (12, 4, 100, "approved", t(0), t(1)),
    (13, 4, 102, " Approved ", t(0), t(7)),  # odd casing and spaces
    (14, 5, 103, "pending", t(0), None),
    (15, 5, 104, "rejected", t(0), t(3)),
    (16, 99, 105, "approved", t(0), t(9)),  # a firm that does not exist
    (17, 6, 106, "approved", t(3), None),  # no review time: the request time counts
    (18, 6, 106, "approved", t(3), None),  # same decision time: the higher id wins
]
USERS = [100, 101, 102, 103, 104, 105, 106, 107]


def _frames(spark):
    firms = spark.createDataFrame(
        [Row(id=i, claim_status=s, last_verified=v) for i, s, v in FIRMS],
        "id bigint, claim_status string, last_verified timestamp_ntz",
    )
    rows = spark.createDataFrame(
        CLAIMS,
        "id bigint, company_id bigint, user_id bigint, status string, requested_at timestamp_ntz, reviewed_at timestamp_ntz",
    )
    users = spark.createDataFrame([(u,) for u in USERS], "user_id bigint")
    return firms, rows, users


def _latest(key_index: int, other_index: int):
    best: dict[int, tuple] = {}
    for c in CLAIMS:
        if c[3].strip().lower() != "approved":
            continue
        at = c[5] or c[4]
        key = c[key_index]
        if key not in best or (at, c[0]) > best[key][0]:
            best[key] = ((at, c[0]), c[other_index])
    return best


def test_firm_claim_status_matches_brute_force(spark):
    firms, rows, _ = _frames(spark)
    got = {r.id: (r.claim_status, r.owner_user_id, r.changed) for r in claims.firm_claim_status(firms, rows).collect()}
    latest = _latest(1, 2)
    want = {}
    for fid, stored, verified in FIRMS:
        if fid not in latest:
            status, owner = "unclaimed", None
        else:
            (at, _), owner = latest[fid]
            status = "verified" if verified is not None and verified >= at else "claimed"
        if stored == "verified":  # stays as it is
            status = "verified"
        want[fid] = (status, owner, stored != status)
    assert got == want
    assert got[4][1] == 102 and got[2][0] == "verified" and got[3][0] == "verified" and got[6][1] == 106


def test_user_companies_ignore_missing_firms(spark):
    firms, rows, users = _frames(spark)
    got = {r.user_id: r.company_id for r in claims.user_companies(users, rows, firms).collect()}
    known = {f[0] for f in FIRMS}
    on_firms = [c for c in CLAIMS if c[1] in known]
    best: dict[int, tuple] = {}
    for c in on_firms:
        if c[3].strip().lower() == "approved":
            key = ((c[5] or c[4]), c[0])
            if c[2] not in best or key > best[c[2]][0]:
                best[c[2]] = (key, c[1])
    want = {u: (best[u][1] if u in best else None) for u in USERS}
    assert got == want
    assert got[105] is None and got[100] == 2


VOCAB = [
    # name, synonyms, is_claimable
    ("CNC milling", ["milling"], True),
    ("Turning", [], True),
    ("Anodizing", ["anodising"], True),
    ("Metal", [], False),
]
# Made up for the test: labelled claims (sample, claim, term, hesitated, missing_term).
LABELS = [
    ("a", "mills parts", "CNC milling", None, None),
    ("a", "turns shafts", "turning", "CNC milling", None),
    ("b", "turned pins", "Turning ", "cnc  milling", None),
    ("b", "anodised", "anodising", None, None),
    ("c", "sinters powder", None, None, "Powder metallurgy"),
    ("c", "presses powder", None, None, "powder  metallurgy"),
    ("d", "sinter", None, None, "powder metallurgy"),
    ("d", "metal", "Metal", "Turning", None),
    ("e", "foam", None, None, "milling"),
    ("e", "foam 2", None, None, "milling"),
    ("e", "foam 3", None, None, "milling"),
    ("e", None, None, None, None),
]


def _norm(text):
    return None if text is None else " ".join(text.split()).lower()


def _vocab_frames(spark):
    vocabulary = spark.createDataFrame(VOCAB, "name string, synonyms array<string>, is_claimable boolean")
    labels = spark.createDataFrame(
        LABELS, "sample_id string, claim string, term string, hesitated string, missing_term string"
    )
    return labels, vocabulary


def _brute_force():
    known = {_norm(n) for n, syn, ok in VOCAB if ok for n in [n, *syn]}
    n_ok = sum(1 for row in LABELS if _norm(row[2]) in known)
    pairs = Counter(
        " | ".join(sorted([_norm(r[2]), _norm(r[3])]))
        for r in LABELS
        if r[2] is not None and r[3] is not None and _norm(r[2]) != _norm(r[3])
    )
    missing = Counter(_norm(r[4]) for r in LABELS if r[4] is not None and _norm(r[4]) not in known)
    findings = {("confused_pair", k, v) for k, v in pairs.items() if v > 1}
    findings |= {("missing_term", k, v) for k, v in missing.items() if v >= 3}
    return len(LABELS), n_ok, findings


def test_acceptance_matches_brute_force(spark):
    labels, vocabulary = _vocab_frames(spark)
    n, n_ok, findings = _brute_force()
    got = {(r.kind, r.item, r.n) for r in acceptance.acceptance_findings(labels, vocabulary).collect()}
    assert got == findings
    verdict = acceptance.vocabulary_acceptance(labels, vocabulary).collect()[0]
    assert (verdict.n_claims, verdict.n_classifiable) == (n, n_ok)
    assert verdict.n_confused_pairs == sum(1 for f in findings if f[0] == "confused_pair")
    assert verdict.n_missing_terms == sum(1 for f in findings if f[0] == "missing_term")
    assert verdict.passed is False
    # "milling" is a synonym, so it is never missing; "turning | cnc milling" repeats.
    assert ("confused_pair", "cnc milling | turning", 2) in findings


def test_acceptance_passes_a_clean_sample(spark):
    vocabulary = spark.createDataFrame(VOCAB, "name string, synonyms array<string>, is_claimable boolean")
    labels = spark.createDataFrame(
        [("a", "x", "Turning", None, None)] * 9 + [("b", "y", None, None, "foam")],
        "sample_id string, claim string, term string, hesitated string, missing_term string",
    )
    verdict = acceptance.vocabulary_acceptance(labels, vocabulary).collect()[0]
    assert verdict.classifiable_share == pytest.approx(0.9)
    assert verdict.passed is True


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_tables(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    status = supplier_record_jobs.claim_status(spark, base)
    firms = spark.read.parquet(f"{base}/firms.parquet")
    assert status.count() == firms.count()
    assert {r.claim_status for r in status.select("claim_status").distinct().collect()} <= {"unclaimed", "claimed", "verified"}
    verdict = supplier_record_jobs.vocabulary_acceptance(spark, base).collect()
    assert len(verdict) == 1
    assert verdict[0].n_claims == spark.read.parquet(f"{base}/labelled_claims.parquet").count()
