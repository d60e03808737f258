"""Jobs against plain loops over the same tables, on the smallest scale and on odd rows."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest
from sourcemill.operators.supply_records import CERTIFICATE_TYPES
from sourcemill.plans import enrichment_jobs, firm_jobs, supplier_record_jobs
from sourcemill.sources.tables import read_table

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


def spaced(text):
    return " ".join(text.split()).lower()


def certificate(name):
    plain = {t.replace("_", ""): t for t in CERTIFICATE_TYPES}
    return plain.get("".join(c for c in name if c.isalnum()).upper(), name)


def claims_of(folder):
    claims = {}
    for c in rows(folder, "firm_caps"):
        if c["deleted_at"] is None:
            claims.setdefault(c["company_id"], set()).add(c["capability_id"])
    return claims


@FOLDERS
def test_user_purge(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    tables = {name: rows(base, name) for name in firm_jobs.USER_TABLES}
    deleted = {u["id"] for u in tables["users"] if u["deleted_at"] is not None}
    gone = set(deleted)
    while True:
        kept = [r["verified_by"] for name in ("firm_caps", "firm_certs") for r in tables[name]]
        kept += [c["reviewed_by"] for c in tables["ownership_claims"] if c["user_id"] not in gone]
        if not gone & set(kept):
            break
        gone -= set(kept)
    want = {("users", u, "deleted" if u in gone else "blocked") for u in deleted}
    want |= {("ownership_claims", c["id"], "deleted") for c in tables["ownership_claims"] if c["user_id"] in gone}
    want |= {("buyer_profiles", b["user_id"], "deleted") for b in tables["buyer_profiles"] if b["user_id"] in gone}
    want |= {("leads", r["id"], "cleared") for r in tables["leads"] if r["buyer_user_id"] in gone}
    want |= {("search_log", r["id"], "cleared") for r in tables["search_log"] if r["user_id"] in gone}
    assert collected(firm_jobs.purge_deleted_users(spark, base)) == sorted(want, key=repr)


@FOLDERS
def test_enrichment_plan(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    sites = {s["url"]: s["fetched_at"] for s in rows(base, "site_cache") if s["markdown"] is not None and s["fetch_status"] == "ok"}
    runs = {}
    for r in rows(base, "model_runs"):
        runs.setdefault(r["staging_row_id"], []).append(r)
    want = []
    for q in rows(base, "enrich_batch"):
        if q["enrichment_status"] == "in_progress" or (q["staging_text"] is None and q["website"] not in sites):
            continue
        never = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        last = max(runs.get(q["id"], []), key=lambda r: (r["created_at"] is None, r["created_at"] or never, r["id"]), default=None)
        fetched = sites.get(q["website"])
        if last is None:
            want.append((q["id"], "never_run", None))
        elif last["gate_result"] in (None, "parse_failed", "api_error"):
            want.append((q["id"], "failed", last["id"]))
        elif last["prompt_version"] != "v2":
            want.append((q["id"], "other_prompt", last["id"]))
        elif fetched and last["created_at"] and fetched > last["created_at"]:
            want.append((q["id"], "new_text", last["id"]))
    assert collected(enrichment_jobs.enrichment_plan(spark, base)) == sorted(want, key=repr)


WHOLE = "max_envelope_mm max_turning_dia_mm machine_count press_capacity_tonnes press_tonnage_min press_tonnage_max press_count max_shot_weight_g cavitation_max".split()


def judged(name, value):
    """(status, new value) of one parameter."""
    decimal = name in ("tolerance_mm", "max_sheet_thickness_mm")
    if name in WHOLE or decimal:
        if value is None or (type(value) in (int, float) and (decimal or value == int(value))):
            return "ok", None
        text = value.strip() if isinstance(value, str) else ""
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?" if decimal else r"-?[0-9]+", text):
            number = float(text)
            return "converted", str(int(number)) if number == int(number) else repr(number)
        return "rejected", None
    fits = {
        **dict.fromkeys(["casting_process", "cleanroom_class"], isinstance(value, str)),
        **dict.fromkeys(["machine_brands", "materials_listed"], isinstance(value, list) and all(isinstance(x, str) for x in value)),
        "tooling_inhouse": isinstance(value, bool),
    }
    return ("unknown" if name not in fits else "ok" if value is None or fits[name] else "rejected"), None


@FOLDERS
def test_parameter_types(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    want = []
    for c in rows(base, "firm_caps"):
        if c["parameters"] is None:
            continue
        try:
            read = json.loads(c["parameters"])
        except ValueError:
            read = None
        if isinstance(read, dict):
            want += [(c["id"], name, *judged(name, value)) for name, value in read.items()]
        else:
            want.append((c["id"], None, "rejected", None))
    assert collected(supplier_record_jobs.parameter_types(spark, base)) == sorted(want, key=repr)
