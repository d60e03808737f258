"""Jobs over ownership claims, supplier profiles, certificates, sources, enriched companies and the labelled vocabulary sample."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcemill.operators import acceptance, claims, enriched_load, parameters, supply_records
from sourcemill.operators import vocabulary as vocab
from sourcemill.plans.firm_jobs import append_to_audit_log
from sourcemill.sources.tables import read_table, table_path

PROFILE_DATE = dt.date(2024, 1, 31)


def claim_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's claim status derived from approved claims, against its cached value."""
    return claims.firm_claim_status(read_table(spark, base_dir, "firms"), read_table(spark, base_dir, "ownership_claims"))


def user_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's company from their latest approved claim."""
    users = read_table(spark, base_dir, "users").select(F.col("id").alias("user_id"))
    return claims.user_companies(users, read_table(spark, base_dir, "ownership_claims"), read_table(spark, base_dir, "firms"))


def claim_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending ownership claims with what a reviewer needs: matching domains and rival claims."""
    return claims.claim_review(*(read_table(spark, base_dir, name) for name in ("ownership_claims", "users", "firms")))


def vocabulary_acceptance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pass or fail verdict of the built vocabulary on the hand-labelled claims."""
    return acceptance.vocabulary_acceptance(read_table(spark, base_dir, "labelled_claims"), vocab.build_vocabulary(read_table(spark, base_dir, "cap_terms")))


def acceptance_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confused term pairs and missing terms that fail the acceptance test."""
    return acceptance.acceptance_findings(read_table(spark, base_dir, "labelled_claims"), vocab.build_vocabulary(read_table(spark, base_dir, "cap_terms")))


def certificate_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every certificate with its type in the controlled spelling."""
    return supply_records.certificate_types(read_table(spark, base_dir, "firm_certs"))


def run_certificate_types(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Write the certificates in the controlled spelling and audit rows of what changed. Returns the types outside the list."""
    certs = read_table(spark, base_dir, "firm_certs")
    rewritten, audit = supply_records.with_certificate_types(certs, as_of)
    rewritten.write.parquet(table_path(out_dir, "firm_certs"))
    append_to_audit_log(audit, out_dir)
    return supply_records.unlisted_types(certs)


def parameter_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capability parameter checked against the parameter dictionary, with the number that its text holds."""
    return parameters.parameter_types(read_table(spark, base_dir, "firm_caps"))


def run_parameter_types(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.datetime) -> None:
    """Write the capability claims with typed parameters, and audit rows of what changed."""
    rewritten, audit = parameters.with_parameter_types(read_table(spark, base_dir, "firm_caps"), as_of)
    rewritten.write.parquet(table_path(out_dir, "firm_caps"))
    append_to_audit_log(audit, out_dir)


def run_supplier_sources(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.datetime, last_dir: str | None = None) -> None:
    """Write the tables ``sources`` and ``firm_sources``. Sources that the run before wrote to ``last_dir`` keep their ids."""
    known = read_table(spark, last_dir, "sources") if last_dir else None
    sources, links = supply_records.source_tables(supplier_sources(spark, base_dir), known, as_of)
    sources.write.parquet(table_path(out_dir, "sources"))
    links.write.parquet(table_path(out_dir, "firm_sources"))


def supplier_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The web pages that each live supplier's data came from."""
    return supply_records.supplier_sources(*(read_table(spark, base_dir, name) for name in ("firms", "firm_caps", "firm_certs")))


def supplier_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One searchable profile per live supplier."""
    tables = (read_table(spark, base_dir, name) for name in ("firms", "firm_sites", "firm_caps", "cap_terms", "firm_certs"))
    return supply_records.supplier_profiles(*tables, PROFILE_DATE)


def enriched_supplier_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The companies that enrichment has passed, with the firm, capabilities and certificates of each."""
    return enriched_load.enriched_companies(*(read_table(spark, base_dir, name) for name in ("enrich_batch", "model_runs", "cap_terms", "firms")))


def run_enriched_supplier_load(spark: SparkSession, base_dir: str, out_dir: str, loaded: DataFrame | None = None) -> None:
    """Load the enriched companies: write the grown supplier tables, the queue with its new statuses, the rejected rows, and
    ``loaded_companies``, which the next run takes as ``loaded``."""
    names = ("enrich_batch", "model_runs", "firms", "firm_sites", "firm_caps", "firm_certs")
    queue, runs, firms, sites, caps, certs = (read_table(spark, base_dir, name) for name in names)
    companies, new_firms = enriched_load.with_firm_ids(enriched_supplier_load(spark, base_dir), firms, loaded)
    added = {"firms": new_firms} | enriched_load.missing_records(companies, sites, caps, certs)
    for name, rows in added.items():
        table = read_table(spark, base_dir, name)
        table.unionByName(rows, allowMissingColumns=True).select(*table.columns).write.parquet(table_path(out_dir, name))
    enriched_load.queue_after(queue, runs).write.parquet(table_path(out_dir, "enrich_batch"))
    enriched_load.rejected_rows(queue, runs).write.parquet(table_path(out_dir, "enrichment_rejects"))
    companies.select("queue_id", "firm_id").write.parquet(table_path(out_dir, "loaded_companies"))
