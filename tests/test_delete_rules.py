"""Deletes under foreign-key rules, typed parameters and changed profiles, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sourcemill.operators import parameters, profile_history
from sourcemill.operators.delete_rules import BLOCK, CASCADE, CLEAR, ForeignKey, plan_delete
from sourcemill.plans import firm_jobs, supplier_record_jobs
from sourcemill.sources.tables import read_table

AS_OF = dt.datetime(2024, 1, 31)


def collected(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reviewers_stay_as_long_as_a_claim_that_they_reviewed(spark):
    rules = [ForeignKey("claims", "user_id", "users", CASCADE), ForeignKey("claims", "reviewed_by", "users", BLOCK), ForeignKey("notes", "claim_id", "claims", CLEAR)]
    tables = {
        "users": spark.createDataFrame([(i,) for i in range(1, 9)], "id long"),
        # 1 stays, so 2 does, and then 3. 4 and 5 reviewed each other, 6 themselves.
        "claims": spark.createDataFrame([(10, 1, 2), (11, 2, 3), (12, 4, 5), (13, 5, 4), (14, 6, 6), (15, 6, None), (16, 99, None)], "id long, user_id long, reviewed_by long"),
        "notes": spark.createDataFrame([(20, 12), (21, 10), (22, None), (23, 77)], "id long, claim_id long"),
    }
    deletion = plan_delete(tables, "users", spark.createDataFrame([(i,) for i in (2, 3, 4, 5, 6, 7)], "id long"), rules, {})
    assert collected(deletion.report(tables)) == sorted(
        [("users", i, "blocked") for i in (2, 3)] + [("users", i, "deleted") for i in (4, 5, 6, 7)] + [("claims", i, "deleted") for i in (12, 13, 14, 15)] + [("notes", 20, "cleared")], key=repr
    )
    after = {name: deletion.apply(name, table) for name, table in tables.items()}
    assert collected(after["users"]) == [(1,), (2,), (3,), (8,)]
    assert collected(after["notes"]) == [(20, None), (21, 10), (22, None), (23, 77)]
    again = plan_delete(after, "users", spark.createDataFrame([(2,), (3,)], "id long"), rules, {})
    assert collected(again.report(after)) == [("users", 2, "blocked"), ("users", 3, "blocked")]


def test_a_row_taken_along_by_two_others(spark):
    rules = [ForeignKey("links", "left", "nodes", CASCADE), ForeignKey("links", "right", "nodes", CASCADE), ForeignKey("pins", "link", "links", BLOCK)]
    tables = {
        "nodes": spark.createDataFrame([(i,) for i in range(1, 6)], "id long"),
        "links": spark.createDataFrame([(10, 1, 2), (11, 3, 4)], "id long, left long, right long"),
        "pins": spark.createDataFrame([(20, 10)], "id long, link long"),
    }
    deletion = plan_delete(tables, "nodes", tables["nodes"], rules, {})
    assert collected(deletion.report(tables)) == [("links", 11, "deleted"), ("nodes", 1, "blocked"), ("nodes", 2, "blocked"), ("nodes", 3, "deleted"), ("nodes", 4, "deleted"), ("nodes", 5, "deleted")]


def test_cascades_in_a_circle_are_refused(spark):
    rules = [ForeignKey("a", "r", "root", CASCADE), ForeignKey("a", "b", "b", CASCADE), ForeignKey("b", "a", "a", CASCADE)]
    table = spark.createDataFrame([(1, 1, 1, 1)], "id long, r long, a long, b long")
    with pytest.raises(ValueError, match="circle"):
        plan_delete({"root": table, "a": table, "b": table}, "root", table.select("id"), rules)


def test_user_purge_written_twice_changes_nothing_more(spark, data_dir, scratch_dir):
    base = f"{data_dir}/odd"
    firm_jobs.run_user_purge(spark, base, scratch_dir, AS_OF)
    report = firm_jobs.purge_deleted_users(spark, base).collect()
    after = {name: read_table(spark, scratch_dir if name not in ("firm_caps", "firm_certs") else base, name) for name in firm_jobs.USER_TABLES}
    assert {name: table.schema for name, table in after.items()} == {name: read_table(spark, base, name).schema for name in after}
    cleared = {r.row_id for r in report if (r.table_name, r.action) == ("leads", "cleared")}
    stamped = {r.id for r in after["leads"].filter(f"updated_at = timestamp_ntz'{AS_OF}' and buyer_user_id is null").collect()}
    assert cleared and cleared <= stamped
    again = firm_jobs.maintenance.plan_user_purge(after).report(after)
    assert collected(again) == sorted(tuple(r) for r in report if r.action == "blocked")


CAPS = "id long, parameters string, updated_at timestamp_ntz"


def test_parameters_of_every_kind(spark):
    odd = '{"press_count": "007", "press_count": " -12 ", "machine_count": 4.0, "tolerance_mm": "0.050", "max_envelope_mm": "4.0", "cleanroom_class": 7, "Tolerance_mm": "1", "tooling_inhouse": null, "machine_brands": []}'
    caps = spark.createDataFrame([(1, odd, None), (2, "[1]", None), (3, None, None), (4, "{}", None), (5, '{"press_count": 3, "note": "ü"}', None)], CAPS)
    assert collected(parameters.parameter_types(caps)) == sorted(
        [
            (1, "press_count", "converted", "-12"),
            (1, "machine_count", "ok", None),
            (1, "tolerance_mm", "converted", "0.05"),
            (1, "max_envelope_mm", "rejected", None),
            (1, "cleanroom_class", "rejected", None),
            (1, "Tolerance_mm", "unknown", None),
            (1, "tooling_inhouse", "ok", None),
            (1, "machine_brands", "ok", None),
            (2, None, "rejected", None),
            (5, "press_count", "ok", None),
            (5, "note", "unknown", None),
        ],
        key=repr,
    )
    typed, audit = parameters.with_parameter_types(caps, AS_OF)
    after = {r.id: (r.parameters, r.updated_at) for r in typed.collect()}
    assert after[1][1] == AS_OF and '"press_count":-12' in after[1][0] and '"tolerance_mm":0.05' in after[1][0] and '"tooling_inhouse":null' in after[1][0]
    assert {k: v for k, v in after.items() if k != 1} == {2: ("[1]", None), 3: (None, None), 4: ("{}", None), 5: ('{"press_count": 3, "note": "ü"}', None)}
    assert [(r.row_id, r.field) for r in audit.collect()] == [(1, "parameters")]
    assert parameters.parameter_types(typed).filter("status = 'converted'").isEmpty()


def test_written_parameters_keep_the_table(spark, data_dir, scratch_dir):
    supplier_record_jobs.run_parameter_types(spark, f"{data_dir}/odd", scratch_dir, AS_OF)
    before, after = read_table(spark, f"{data_dir}/odd", "firm_caps"), read_table(spark, scratch_dir, "firm_caps")
    assert after.schema == before.schema and after.count() == before.count()
    changed = supplier_record_jobs.parameter_types(spark, f"{data_dir}/odd").filter("status = 'converted'").select("id").distinct().count()
    assert changed and read_table(spark, scratch_dir, "audit_log").count() == changed


def page(**fields):
    cells = "".join(f'<tr><td><font color="#123456"><strong>{label.replace("_", " ")}</strong></font></td><td>:</td><td>{value}</td></tr>' for label, value in fields.items())
    return f"<table>{cells}</table>"


def test_profile_changes_between_fetches(spark):
    first, second, third, fourth = (dt.datetime(2024, 1, day) for day in (1, 2, 3, 4))
    fetches = [
        ("a", third, page(Company_name="New", Website="w.example")),
        ("a", first, page(Company_name="Old", Website="w.example", Employees="12 people")),
        ("a", first, page(Company_name="Old", Website="w.example", Employees="12 people")),
        ("a", second, ""),  # nothing was saved: passed over
        ("a", fourth, page(Company_name="new", Website="w.example")),
        ("b", first, page(Company_name="B")),
    ]
    pages = spark.createDataFrame([(path, when, "profile", html) for path, when, html in fetches], "path string, fetched_at timestamp, kind string, html string")
    found = {(r.path, r.fetched_at.day, r.field): (r.old_value, r.new_value) for r in profile_history.profile_changes(pages).collect()}
    assert found == {("a", 3, "company_name"): ("Old", "New"), ("a", 3, "employee_count"): ("12", None), ("a", 4, "company_name"): ("New", "new")}
