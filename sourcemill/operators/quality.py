"""Table constraints as data-quality jobs.

A database rejects a bad write; here a job reports every violation over whole tables as (table_name, row_id, rule). Each
table is read once for all rules about single rows and for its references, which are looked up together in one join. Keys
are counted together too, and only those that repeat are joined back to list their rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed values of the enumerated columns.
PRIMARY_OUTPUTS = [
    "machined_parts", "molded_parts", "stamped_parts", "cast_parts", "forged_parts",
    "tooling", "assemblies", "machines_equipment", "complete_products",
]
CLAIM_STATUSES = ["unclaimed", "claimed", "verified"]
EVIDENCE_TYPES = [
    "equipment_list", "website_claim", "customer_reference", "cert_required", "scraped_inference", "vendor_claimed",
]
LEAD_ORIGINS = ["listing_page", "search_results", "direct_link", "outbound"]
LEAD_STATUSES = ["new", "viewed", "responded", "closed", "spam"]
CAPABILITY_CATEGORIES = [
    "process", "capability_attribute", "material", "certification", "specialization", "equipment", "integration_scope",
]

# Column length limits of the supplier table.
FIRM_LENGTH_LIMITS = {"legal_name": 500, "domain": 255, "country": 2, "registration_number": 100}


# The column that identifies a row, where it isn't ``id``.
ROW_IDS = {"cap_terms": "pos"}
# The table that each column refers to.
REFERENCES = {
    "firm_sites": {"company_id": "firms"},
    "firm_caps": {"company_id": "firms", "facility_id": "firm_sites", "capability_id": "cap_terms"},
    "firm_certs": {"company_id": "firms", "facility_id": "firm_sites"},
    "leads": {"company_id": "firms"},
}


def not_in(column: str, allowed: Sequence[str]) -> dict[str, Column]:
    """The rule that a value is NULL or in the allowed list; comparison is case-sensitive."""
    return {f"enum_{column}": ~F.col(column).isin(*allowed)}


def outside(column: str, low: float, high: float) -> Column:
    return (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high))


def row_rules() -> dict[str, dict[str, Column]]:
    """Per table, the conditions under which a row breaks a rule. A condition that is NULL breaks none."""
    return {
        "firms": {
            **not_in("primary_output", PRIMARY_OUTPUTS),
            **not_in("claim_status", CLAIM_STATUSES),
            "range_confidence": outside("confidence_score", 0, 1),
            **{f"len_{column}": F.length(column) > limit for column, limit in FIRM_LENGTH_LIMITS.items()},
        },
        "firm_caps": {**not_in("evidence_type", EVIDENCE_TYPES), "range_confidence": outside("source_confidence", 0, 1)},
        "leads": {**not_in("origin", LEAD_ORIGINS), **not_in("status", LEAD_STATUSES)},
        "cap_terms": not_in("category", CAPABILITY_CATEGORIES),
    }


def key_rules() -> dict[str, dict[str, tuple[Column, list[Column]]]]:
    """Per table, the rows that a key covers and the values that no two of them may share."""
    live = F.col("deleted_at").isNull()
    claim = [F.col("company_id"), F.col("capability_id"), F.coalesce(F.col("facility_id"), F.lit(0))]
    return {
        "firms": {"uq_registration": (live, [F.col("country"), F.col("registration_number")]), "uq_domain": (live, [F.col("domain")])},
        "firm_sites": {"uq_primary_site": (live & F.col("is_primary"), [F.col("company_id")])},
        "firm_caps": {"uq_capability": (live, claim)},
    }


def _found(name: str, table: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """One row per entry that isn't NULL, with its table and row."""
    row_id = F.col(ROW_IDS.get(name, "id")).cast("bigint").alias("row_id")
    return table.select(F.lit(name).alias("table_name"), row_id, F.inline(F.array_compact(F.array(*entries))))


def row_violations(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Mapping[str, Column]], references: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Rows that break a rule of their table, or refer to a row that doesn't exist. Soft-deleted rows exist.

    A broken rule is carried as a reference to no table, which the lookup can't find either.
    """

    def entry(rule: str, parent: str, value: Column, when: Column) -> Column:
        return F.when(when, F.struct(F.lit(rule).alias("rule"), F.lit(parent).alias("parent"), value.cast("bigint").alias("value")))

    found = []
    for name, table in tables.items():
        entries = [entry(rule, "", F.col(ROW_IDS.get(name, "id")), broken) for rule, broken in rules.get(name, {}).items()]
        entries += [entry(f"fk_{c}", parent, F.col(c), F.col(c).isNotNull()) for c, parent in references.get(name, {}).items()]
        if entries:
            found.append(_found(name, table, entries))
    parents = sorted({parent for columns in references.values() for parent in columns.values()})
    known = [tables[p].select(F.lit(p).alias("parent"), F.col(ROW_IDS.get(p, "id")).cast("bigint").alias("value"), F.lit(True).alias("known")) for p in parents]
    # An outer join, because Spark would move an anti join into the union and read the parents once for each of its parts.
    looked_up = reduce(DataFrame.union, found).join(reduce(DataFrame.union, known), ["parent", "value"], "left")
    return looked_up.filter("known is null").select("table_name", "row_id", "rule")


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, Mapping[str, tuple[Column, list[Column]]]]) -> DataFrame:
    """Every row that shares a key with another; a key with a NULL part conflicts with none."""

    def entry(rule: str, covered: Column, parts: list[Column]) -> Column:
        complete = reduce(Column.__and__, [p.isNotNull() for p in parts], covered)
        return F.when(complete, F.struct(F.lit(rule).alias("rule"), F.array(*[p.cast("string") for p in parts]).alias("key")))

    entries = reduce(DataFrame.union, [_found(name, tables[name], [entry(rule, *key) for rule, key in rules.items()]) for name, rules in keys.items()])
    repeated = entries.groupBy("table_name", "rule", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return entries.join(repeated, ["table_name", "rule", "key"]).select("table_name", "row_id", "rule")


def repeated_keys(firms: DataFrame, sites: DataFrame, caps: DataFrame) -> DataFrame:
    """Live rows that share what must be unique: registration, domain, primary site or capability claim."""
    return key_violations({"firms": firms, "firm_sites": sites, "firm_caps": caps}, key_rules())


def supplier_audit(
    firms: DataFrame, sites: DataFrame, caps: DataFrame, certs: DataFrame, leads: DataFrame, terms: DataFrame
) -> DataFrame:
    """Every constraint violation across the supplier tables."""
    tables = {"firms": firms, "firm_sites": sites, "firm_caps": caps, "firm_certs": certs, "leads": leads, "cap_terms": terms}
    return row_violations(tables, row_rules(), REFERENCES).union(key_violations(tables, key_rules())).distinct()
