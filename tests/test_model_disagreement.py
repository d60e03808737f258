"""How much models disagree per company, on runs made up for the test."""

from __future__ import annotations

import json

from sourcemill.operators import model_compare

RUNS = "id long, staging_row_id long, model string, prompt_version string, gate_result string, parsed_capabilities string, cost_usd decimal(12,8), created_at timestamp"


def found(*terms, kind=None):
    return json.dumps({"capabilities_passed": [{"term": t} for t in terms], "company_type": kind})


def test_disagreement_of_companies_that_every_model_has_seen(spark):
    runs = [
        (1, 1, "a", "v2", "passed", found("Welding", "Casting"), None, None),
        (2, 1, "b", "v2", "no_signal", found(kind="maker"), None, None),
        (3, 2, "a", "v2", "passed", found("Casting", "Casting"), None, None),
        (4, 2, "b", "v2", "passed", found("Welding"), None, None),
        (5, 2, None, "v2", None, "{broken", None, None),
        (6, 3, "a", "v2", "passed", found("Casting"), None, None),  # b never saw this company
        (7, 3, "b", "v1", "passed", found("Casting"), None, None),
        (8, 1, "c", "v1", "passed", found("Casting"), None, None),
        (9, 9, "d", "v2", "passed", found("Casting"), None, None),  # no longer queued
        (10, 4, "a", "v2", "passed", found("Casting"), None, None),
        (11, 4, "b", "v2", "passed", found("Casting"), None, None),
    ]
    queue = spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Three"), (4, "Four")], "id long, company_name string")
    view = model_compare.enrichment_analysis(spark.createDataFrame(runs, RUNS), queue)
    got = [tuple(r)[:6] + (r.by_model,) for r in model_compare.model_disagreement(model_compare.cohort_runs(view)).collect()]
    assert got == [
        ("One", 2, 2, 2, 2, 2, {"a": "passed|2|||Casting,Welding", "b": "no_signal|0|maker||"}),
        # Casting twice and Welding once, in three runs.
        ("Two", 2, 1, 1, 3, 2, {"a": "passed|2|||Casting,Casting", "b": "passed|1|||Welding"}),
        ("Four", 2, 1, 1, 1, 0, {"a": "passed|1|||Casting", "b": "passed|1|||Casting"}),
    ]
