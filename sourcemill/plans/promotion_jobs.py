"""Promotion of staged directory rows into the supplier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcemill.operators import promotion
from sourcemill.operators import vocabulary as vocab
from sourcemill.plans import ingest_jobs
from sourcemill.sources.tables import read_table, table_path


def staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = promotion.staged_companies(ingest_jobs.listing_ingest(spark, base_dir), ingest_jobs.member_ingest(spark, base_dir))
    return staged.checkpoint(eager=True)


def supplier_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged listing or member: matched to a firm, new firm, or held for review."""
    return promotion.promote(staged_rows(spark, base_dir), read_table(spark, base_dir, "firms")).decisions


def run_supplier_promotion(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Promote the staged rows and write the next firms, firm_sites, firm_caps, firm_certs and the firms' source links
    as tables under ``out_dir``, which must not hold them yet."""
    staged, firms = staged_rows(spark, base_dir), read_table(spark, base_dir, "firms")
    result = promotion.promote(staged, firms)
    promoted = promotion.promoted_rows(staged, result.decisions).checkpoint(eager=True)
    sites, caps, certs = (read_table(spark, base_dir, name) for name in ("firm_sites", "firm_caps", "firm_certs"))
    vocabulary = vocab.build_vocabulary(read_table(spark, base_dir, "cap_terms"))
    added = {
        "firms": (firms, result.new_firms),
        "firm_sites": (sites, promotion.primary_sites(promoted, sites)),
        "firm_caps": (caps, promotion.claimed_capabilities(promoted, caps, vocabulary)),
        "firm_certs": (certs, promotion.held_certificates(promoted, certs)),
    }
    for name, (table, rows) in added.items():
        table.unionByName(rows, allowMissingColumns=True).select(*table.columns).write.parquet(table_path(out_dir, name))
    promotion.source_links(promoted).write.parquet(table_path(out_dir, "firm_sources"))
