"""Firm identity: normalised names and domains, audit rows, and duplicate groups.

Duplicate groups are connected components of a firm-to-key graph. Instead of
emitting every pair inside a shared key, each firm links to the key itself
(its registration or its domain), and labels propagate firm -> key -> firm
until nothing changes. Each round is two grouped minimums and a join, and the
labels are checkpointed every round so the lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.functions.text import strip_accents
from sourcemill.operators.search import live

# Legal-form endings removed once from the end of a normalised name.
LEGAL_SUFFIXES = [
    "co ltd",
    "company limited",
    "joint stock company",
    "jsc",
    "sdn bhd",
    "berhad",
    "pte ltd",
    "llc",
    "corp",
    "manufacturing co",
]
# Legal-form beginnings removed once from the start of a normalised name.
LEGAL_PREFIXES = ["cong ty tnhh"]

NON_WORD_RUN = r"[^\p{L}\p{N}]+"


def normalise_name(col: Column, suffixes: Sequence[str] = LEGAL_SUFFIXES, prefixes: Sequence[str] = LEGAL_PREFIXES) -> Column:
    """Unaccented, lower-cased name with punctuation runs made single spaces and
    one legal suffix and one legal prefix removed; NULL when nothing is left."""
    base = F.trim(F.regexp_replace(F.lower(strip_accents(col)), NON_WORD_RUN, " "))
    suffix = "(^| )(" + "|".join(suffixes) + ")$"
    prefix = "^(" + "|".join(prefixes) + ")( |$)"
    cleaned = F.trim(F.regexp_replace(F.regexp_replace(base, suffix, ""), prefix, ""))
    return F.when(cleaned != F.lit(""), cleaned)


def website_domain(col: Column) -> Column:
    """Host of a website, lower-cased, without port or user, with one leading
    'www.' removed. A missing scheme counts as http; no host gives NULL."""
    url = F.lower(F.trim(col))
    with_scheme = F.when(url.rlike(r"^[a-z][a-z0-9+.\-]*://"), url).otherwise(F.concat(F.lit("http://"), url))
    netloc = F.regexp_extract(with_scheme, r"^[a-z][a-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(netloc, r"^.*@", ""), r":[^:\]]*$", "")
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != F.lit(""), host)


def identity_keys(firms: DataFrame) -> DataFrame:
    """(id, name_normalized, domain) recomputed from the legal name and website."""
    return firms.select(
        "id",
        normalise_name(F.col("legal_name")).alias("name_normalized"),
        website_domain(F.col("website")).alias("domain"),
    )


def audit_diff(
    before: DataFrame,
    after: DataFrame,
    key: str,
    fields: Sequence[str],
    table_name: str,
    change_source: str,
) -> DataFrame:
    """One audit row per (row, field) whose value changed; NULL against a value is a change."""
    a = after.select(key, *[F.col(f).alias(f"_new_{f}") for f in fields])
    joined = before.select(key, *fields).join(a, key)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f).cast("string").alias("old_value"),
                F.col(f"_new_{f}").cast("string").alias("new_value"),
            )
            for f in fields
        ]
    )
    return (
        joined.select(F.col(key).alias("row_id"), F.inline(entries))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            F.lit(table_name).alias("table_name"),
            "row_id",
            "field",
            "old_value",
            "new_value",
            F.lit(change_source).alias("change_source"),
        )
    )


def refresh_identity_keys(firms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(refreshed firms, audit rows) for the identity-key refresh."""
    keys = identity_keys(firms)
    refreshed = firms.drop("name_normalized", "domain").join(keys, "id").select(*firms.columns)
    audit = audit_diff(firms, keys, "id", ["name_normalized", "domain"], "firms", "pipeline")
    return refreshed, audit


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Components of a bipartite node-key graph: (node, component) with the
    component labelled by its smallest node. ``edges`` has columns node, key.

    Each round takes a per-key minimum, then a per-node minimum, then lets
    every node jump to its label's label (a label is always a node of the same
    component, so the jump is safe and halves long chains). A round that
    changes no label ends the loop; a graph that has not settled after
    ``max_rounds`` rounds raises instead of returning partial groups. Nodes
    and keys are never paired with each other beyond the given edges.
    """
    edges = edges.select("node", "key").distinct().checkpoint(eager=True)
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    for _ in range(max_rounds):
        key_min = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        node_min = edges.join(key_min, "key").groupBy("node").agg(F.min("klabel").alias("nlabel"))
        stepped = labels.join(node_min, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        targets = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        updated = (
            stepped.join(targets, "label", "left")
            .select("node", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
            .select("node", "label", (F.col("label") < F.col("old")).alias("_moved"))
            .checkpoint(eager=True)
        )
        settled = updated.filter(F.col("_moved")).isEmpty()
        labels = updated.drop("_moved")
        if settled:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"duplicate groups did not settle within {max_rounds} rounds")


def duplicate_groups(firms: DataFrame) -> DataFrame:
    """Live firms sharing a (country, registration) or a recomputed domain, grouped transitively.

    Returns (id, group_id, group_size, reason) for groups of two or more;
    reason says which kinds of shared key touch the firm.
    """
    alive = live(firms).select("id", "country", "registration_number", website_domain(F.col("website")).alias("domain"))
    reg = alive.filter(F.col("registration_number").isNotNull()).select(
        F.col("id").alias("node"), F.concat(F.lit("r\u0001"), F.col("country"), F.lit("\u0001"), F.col("registration_number")).alias("key")
    )
    dom = alive.filter(F.col("domain").isNotNull()).select(
        F.col("id").alias("node"), F.concat(F.lit("d\u0001"), F.col("domain")).alias("key")
    )
    links = reg.unionByName(dom)
    shared_keys = links.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("key")
    shared = links.join(shared_keys, "key", "left_semi")
    components = connected_components(shared)
    kinds = shared.groupBy(F.col("node").alias("id")).agg(
        F.max(F.col("key").startswith("r\u0001")).alias("_reg"),
        F.max(F.col("key").startswith("d\u0001")).alias("_dom"),
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        components.join(sizes, "component")
        .filter(F.col("group_size") >= 2)
        .select(F.col("node").alias("id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))
        .join(kinds, "id")
        .select(
            "id",
            "group_id",
            "group_size",
            F.when(F.col("_reg") & F.col("_dom"), "both").when(F.col("_reg"), "registration").otherwise("domain").alias("reason"),
        )
    )
