"""Table maintenance: hard-deleting soft-deleted firms and users under the foreign-key rules, with an audit trail."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcemill.operators.delete_rules import Deletion, plan_delete
from sourcemill.operators.table_ops import touch_updated


@dataclass
class SupplierTables:
    firms: DataFrame
    sites: DataFrame
    caps: DataFrame
    certs: DataFrame
    leads: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {"firms": self.firms, "firm_sites": self.sites, "firm_caps": self.caps, "firm_certs": self.certs, "leads": self.leads}


def purge_deleted_firms(tables: SupplierTables) -> tuple[SupplierTables, DataFrame]:
    """Remove firms with a deletion time and apply the delete rules.

    Returns the next snapshots and one report row per affected row: 'deleted'
    for removed firms and cascaded children, 'facility_cleared' for claims and
    certificates whose site went away. Deletion wins over clearing. Children
    already soft-deleted are treated like live ones; rows pointing at missing
    parents are left alone.
    """
    named = tables.named()
    deletion = plan_delete(named, "firms", tables.firms.filter(F.col("deleted_at").isNotNull()).select("id"))
    return SupplierTables(*[deletion.apply(name, table) for name, table in named.items()]), deletion.report(named, cleared="facility_cleared")


def plan_user_purge(tables: Mapping[str, DataFrame]) -> Deletion:
    """The purge of users with a deletion time: their ownership claims and buyer profiles go too, and leads and searches
    lose their buyer. Users who verified or reviewed something that stays are held back."""
    return plan_delete(tables, "users", tables["users"].filter(F.col("deleted_at").isNotNull()).select("id"))


def after_user_purge(deletion: Deletion, name: str, table: DataFrame, as_of: dt.datetime) -> DataFrame:
    """A table after the purge of users, with changed rows stamped as updated where the table keeps that time."""
    after = deletion.apply(name, table)
    if not deletion.cleared_columns(name) or "updated_at" not in table.columns:
        return after
    stamped = touch_updated(after, deletion.cleared(name, table).select(F.col("row_id").alias("id")), ["id"], as_of)
    return stamped.select(*[F.col(field.name).cast(field.dataType) for field in table.schema])


def deleted_values(rows: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """(table_name, row_id, field, old_value) of each value in ``columns``, or in all but the id. NULL values leave no row."""
    lists = {field.name for field in rows.schema if field.dataType.typeName() == "array"}
    named = columns or [c for c in rows.columns if c != "id"]
    values = [F.struct(F.lit(c).alias("field"), (F.to_json(c) if c in lists else F.col(c).cast("string")).alias("old_value")) for c in named]
    return rows.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.inline(F.array(*values))).filter("old_value is not null")


def as_audit_rows(values: DataFrame) -> DataFrame:
    return values.withColumns({"new_value": F.lit(None).cast("string"), "change_source": F.lit("pipeline")})


def purge_audit(tables: SupplierTables, claims: DataFrame) -> DataFrame:
    """Audit rows of what the purge takes away: each value of the deleted firms, capability claims, certificates and
    ownership claims, and each site reference that it clears. NULL values leave no row."""
    gone = tables.firms.filter(F.col("deleted_at").isNotNull())
    gone_ids = gone.select(F.col("id").alias("company_id"))
    gone_sites = tables.sites.join(gone_ids, "company_id", "left_semi").select(F.col("id").alias("facility_id"))

    audit = deleted_values(gone, "firms")
    for name, rows in (("firm_caps", tables.caps), ("firm_certs", tables.certs), ("ownership_claims", claims)):
        audit = audit.union(deleted_values(rows.join(gone_ids, "company_id", "left_semi"), name))
    for name, rows in (("firm_caps", tables.caps), ("firm_certs", tables.certs)):
        cleared = rows.join(gone_ids, "company_id", "left_anti").join(gone_sites, "facility_id", "left_semi")
        audit = audit.union(deleted_values(cleared, name, ["facility_id"]))
    return as_audit_rows(audit)


def write_snapshot(tables: SupplierTables, folder: str) -> None:
    """Write each table of the snapshot to ``folder/<table>.parquet`` (a new folder per run)."""
    for name, df in tables.named().items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
