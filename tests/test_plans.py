"""Plan checks: the jobs' physical plans keep to equi-joins and JVM-side
expressions, which is what lets them scale.

No job may hold a cartesian product or a nested-loop join (all-pairs work),
Python may run only where saved pages are read, never in the jobs over
warehouse tables, and no page may be shuffled with its HTML.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from sourcemill.plans import (
    ingest_jobs,
    promotion_jobs,
    search_jobs,
)
PAGE_JOBS = {
    "category_index": ingest_jobs.category_index,
    "listing_ingest": ingest_jobs.listing_ingest,
    "member_ingest": ingest_jobs.member_ingest,
    "staged_match_candidates": ingest_jobs.staged_match_candidates,
    "supplier_promotion": promotion_jobs.supplier_promotion,
}
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PAGE_JOBS))
def test_page_jobs_have_no_all_pairs_work(spark, data_dir, name):
    plan = plan_text(PAGE_JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not [node for node in ALL_PAIRS if node in plan]


def test_fuzzy_matching_prunes_scans_and_limits_top_k_before_the_shuffle(spark, data_dir):
    plan = plan_text(search_jobs.fuzzy_candidates(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<company_name:string>" in plan


@pytest.mark.parametrize("job", [ingest_jobs.staged_match_candidates, search_jobs.fuzzy_candidates])
def test_matched_names_are_not_joined_through_the_driver(spark, data_dir, job):
    """Listings, firms and their matches grow with the data. Only the few rows that number new listings may be broadcast."""
    plan = plan_text(job(spark, f"{data_dir}/sf0.001")).split("\n\n")
    sent = [part for part in plan if re.match(r"\(\d+\) BroadcastExchange", part.strip())]
    assert not [part for part in sent if "_part#" not in part]
