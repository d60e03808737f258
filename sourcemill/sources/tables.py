"""Warehouse tables stored as one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The supplier-data tables this library reads.
TABLES = (
    "dir_pages",
    "cap_terms",
    "firms",
    "firm_sites",
    "firm_caps",
    "firm_certs",
    "enrich_batch",
    "site_cache",
    "model_runs",
    "buyer_profiles",
    "search_log",
    "leads",
    "users",
    "ownership_claims",
    "labelled_claims",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
