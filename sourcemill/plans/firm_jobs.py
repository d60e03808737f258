"""Supplier-table maintenance jobs: identity keys, duplicate firms, the constraint
audit and the purge of soft-deleted firms.

Query functions return what a job would change. The ``run_*`` functions also write
the changed tables to a new folder and append to the audit log there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sourcemill.operators import firm_merging, identity, maintenance, quality
from sourcemill.plans._sql import load_sql
from sourcemill.sources.tables import read_table, table_path

OWNED_TABLES = ("firm_sites", "firm_caps", "firm_certs", "leads", "ownership_claims")


def firm_identity_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's recomputed normalised name and website domain."""
    return identity.identity_keys(read_table(spark, base_dir, "firms"))


def identity_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows for the fields the identity-key refresh changes."""
    _, audit = identity.refresh_identity_keys(read_table(spark, base_dir, "firms"))
    return audit


def append_to_audit_log(rows: DataFrame, out_dir: str) -> None:
    rows.write.mode("append").parquet(table_path(out_dir, "audit_log"))


def run_identity_refresh(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the firms with fresh identity keys, and audit rows of what changed."""
    refreshed, audit = identity.refresh_identity_keys(read_table(spark, base_dir, "firms"))
    refreshed.write.parquet(table_path(out_dir, "firms"))
    append_to_audit_log(audit, out_dir)


def firm_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live firms linked through a shared registration or domain, grouped transitively."""
    return identity.duplicate_groups(read_table(spark, base_dir, "firms"))


def merge_duplicate_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """What merging the duplicate firms changes in each table, and the firms held for review."""
    return firm_merging.merge_actions(read_table(spark, base_dir, "firms"), {name: read_table(spark, base_dir, name) for name in OWNED_TABLES})


def run_firm_merge(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.datetime) -> None:
    """Merge the duplicate firms and write all tables that hold them."""
    actions = merge_duplicate_firms(spark, base_dir).checkpoint(eager=True)
    for name in ("firms", *OWNED_TABLES):
        table, audit = firm_merging.apply_actions(read_table(spark, base_dir, name), name, actions, as_of)
        table.write.parquet(table_path(out_dir, name))
        append_to_audit_log(audit, out_dir)


def data_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key, allowed-value, length, range and reference violation."""
    return quality.supplier_audit(
        read_table(spark, base_dir, "firms"),
        read_table(spark, base_dir, "firm_sites"),
        read_table(spark, base_dir, "firm_caps"),
        read_table(spark, base_dir, "firm_certs"),
        read_table(spark, base_dir, "leads"),
        read_table(spark, base_dir, "cap_terms"),
    )


def supplier_tables(spark: SparkSession, base_dir: str) -> maintenance.SupplierTables:
    return maintenance.SupplierTables(
        firms=read_table(spark, base_dir, "firms"),
        sites=read_table(spark, base_dir, "firm_sites"),
        caps=read_table(spark, base_dir, "firm_caps"),
        certs=read_table(spark, base_dir, "firm_certs"),
        leads=read_table(spark, base_dir, "leads"),
    )


def purge_deleted_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the purge of soft-deleted firms deletes or clears."""
    _, report = maintenance.purge_deleted_firms(supplier_tables(spark, base_dir))
    return report


def purge_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The old value of every field that the purge of soft-deleted firms removes or clears."""
    return maintenance.purge_audit(supplier_tables(spark, base_dir), read_table(spark, base_dir, "ownership_claims"))


def run_purge(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Purge the soft-deleted firms and write all tables that held them. Returns the keys that are not unique afterwards."""
    tables, claims = supplier_tables(spark, base_dir), read_table(spark, base_dir, "ownership_claims")
    append_to_audit_log(maintenance.purge_audit(tables, claims), out_dir)
    maintenance.write_snapshot(maintenance.purge_deleted_firms(tables)[0], out_dir)
    gone = tables.firms.filter("deleted_at is not null").selectExpr("id as company_id")
    claims.join(gone, "company_id", "left_anti").select(*claims.columns).write.parquet(table_path(out_dir, "ownership_claims"))
    return quality.repeated_keys(*(read_table(spark, out_dir, name) for name in ("firms", "firm_sites", "firm_caps")))


USER_TABLES = ("users", "ownership_claims", "buyer_profiles", "leads", "search_log", "firm_caps", "firm_certs")


def purge_deleted_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that the purge of soft-deleted users deletes or clears, and the users whom other rows hold back."""
    tables = {name: read_table(spark, base_dir, name) for name in USER_TABLES}
    return maintenance.plan_user_purge(tables).report(tables)


def run_user_purge(spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.datetime) -> None:
    """Purge the soft-deleted users: write the tables that change, and audit rows of the ownership claims that go."""
    tables = {name: read_table(spark, base_dir, name) for name in USER_TABLES}
    purge = maintenance.plan_user_purge(tables)
    claims = tables["ownership_claims"].join(purge.gone["ownership_claims"].withColumnRenamed("key", "id"), "id", "left_semi")
    append_to_audit_log(maintenance.as_audit_rows(maintenance.deleted_values(claims, "ownership_claims")), out_dir)
    for name, table in tables.items():
        if name in purge.gone or purge.cleared_columns(name):
            maintenance.after_user_purge(purge, name, table, as_of).write.parquet(table_path(out_dir, name))


DATA_QUALITY_AUDIT_SQL = load_sql("data_quality_audit")
PURGE_DELETED_FIRMS_SQL = load_sql("purge_deleted_firms")
