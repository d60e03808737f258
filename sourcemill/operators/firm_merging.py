"""Merging duplicate firms into one.

Every firm of a duplicate group points to its survivor, and the rows of the other tables follow with one join on the
firm's id. Groups whose firms have different registrations are left for review.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.functions.times import moment
from sourcemill.operators.identity import audit_diff, duplicate_groups
from sourcemill.operators.search import live


def survivors(firms: DataFrame) -> DataFrame:
    """(id, company_id): each firm of a duplicate group with the firm that survives, NULL where the group needs review.

    The survivor is the firm with the lowest id among those with a registration, or among all if none has one.
    """
    registered = F.col("registration_number").isNotNull()
    registration = F.when(registered, F.struct("country", "registration_number"))
    members = duplicate_groups(firms).select("id", "group_id").join(firms.select("id", "country", "registration_number"), "id")
    groups = members.groupBy("group_id").agg(
        F.min(registration).eqNullSafe(F.max(registration)).alias("agrees"),
        F.coalesce(F.min(F.when(registered, F.col("id"))), F.min("id")).alias("survivor"),
    )
    return members.join(groups, "group_id").select("id", F.when(F.col("agrees"), F.col("survivor")).alias("company_id"))


def merge_actions(firms: DataFrame, owned: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, action, company_id): all that merging the duplicate firms changes.

    ``owned`` holds the tables with a ``company_id``: firm_sites and firm_caps, and any others. A firm is 'merged' into
    ``company_id`` or held for 'review'; a row of another table is 'moved' there. Of a survivor's live primary sites all
    but the first are 'demoted', and of its live claims to the same capability at the same site all but the first 'retired'.
    """
    decided = survivors(firms).checkpoint(eager=True)
    target = decided.filter(F.col("company_id").isNotNull()).select(F.col("id").alias("company_id"), F.col("company_id").alias("survivor"))

    def actions(rows: DataFrame, table: str, action: Column | str) -> DataFrame:
        action = F.lit(action) if isinstance(action, str) else action
        return rows.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), action.alias("action"), F.col("survivor").alias("company_id"))

    def all_but_first(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.join(rows.groupBy(*keys).agg(F.min("id").alias("id")).select("id"), "id", "left_anti")

    changed = decided.withColumnRenamed("company_id", "survivor").filter("survivor is null or survivor != id")
    found = actions(changed, "firms", F.when(F.col("survivor").isNull(), "review").otherwise("merged"))
    followed = {name: rows.join(target, "company_id") for name, rows in owned.items()}
    for name, rows in followed.items():
        found = found.union(actions(rows.filter("company_id != survivor"), name, "moved"))
    primary = live(followed["firm_sites"]).filter("is_primary").select("id", "survivor")
    claims = live(followed["firm_caps"]).select("id", "survivor", "capability_id", "facility_id")
    return found.union(actions(all_but_first(primary, ["survivor"]), "firm_sites", "demoted")).union(
        actions(all_but_first(claims, ["survivor", "capability_id", "facility_id"]), "firm_caps", "retired")
    )


def apply_actions(table: DataFrame, name: str, actions: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(next snapshot of the table, audit rows of its changed fields) after ``merge_actions``. Changed rows get a new
    ``updated_at`` if they have one."""
    did = F.col("action")
    marks = actions.filter((F.col("table_name") == name) & (did != "review")).groupBy(F.col("row_id").alias("id")).agg(
        F.max(F.when(did == "moved", F.col("company_id"))).alias("_owner"),
        F.bool_or(did == "demoted").alias("_demoted"),
        F.bool_or(did.isin("merged", "retired")).alias("_deleted"),
    )
    new_values = {
        "company_id": F.coalesce("_owner", "company_id"),
        "is_primary": F.when(F.col("_demoted"), False).otherwise(F.col("is_primary")),
        "deleted_at": F.when(F.col("_deleted"), moment(as_of)).otherwise(F.col("deleted_at")),
        "updated_at": F.when(F.col("_demoted").isNotNull(), moment(as_of)).otherwise(F.col("updated_at")),
    }
    present = {c: value.cast(table.schema[c].dataType) for c, value in new_values.items() if c in table.columns}
    after = table.join(marks, "id", "left").withColumns(present).select(*table.columns)
    fields = [c for c in present if c != "updated_at"]
    return after, audit_diff(table, after, "id", fields, name, "pipeline")
