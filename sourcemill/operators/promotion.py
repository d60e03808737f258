"""Promotion of staged directory rows into the supplier tables.

Staged listings and members are matched to live firms first on
(country, registration number) and then on the website domain. Conflicting
matches go to review and are never merged. Unmatched rows that share a directory
profile, a registration or a domain become one new firm together, unless their
registrations differ. Matched and new firms get a primary site if they have none,
capabilities and certificates from their staged text, and links to the pages they
came from. Every match is an equi-join against one row per normalised key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcemill.operators import merge
from sourcemill.operators.identity import connected_components, normalise_name, website_domain
from sourcemill.operators.search import live

LISTING_COUNTRY = "VN"
MEMBER_COUNTRY = "MY"


def staged_companies(listing_rows: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Staged listings and members in one shape, with their identity keys."""
    listed = listing_rows.select(
        F.lit("staging_listings").alias("source_table"),
        F.col("id").alias("source_row_id"),
        "profile_id",
        F.col("raw_html_path").alias("source_path"),
        "company_name",
        F.lit(LISTING_COUNTRY).alias("country"),
        F.lit(None).cast("string").alias("registration_number"),
        "website",
        F.coalesce("office_address", "factory_address").alias("address"),
        "produce_list",
        "certifications",
    )
    member = member_rows.select(
        F.lit("staging_members").alias("source_table"),
        F.col("id").alias("source_row_id"),
        F.lit(None).cast("string").alias("profile_id"),
        F.col("raw_html_path").alias("source_path"),
        "company_name",
        F.lit(MEMBER_COUNTRY).alias("country"),
        F.col("registration_no").alias("registration_number"),
        "website",
        "address",
        F.lit(None).cast("string").alias("produce_list"),
        F.lit(None).cast("string").alias("certifications"),
    )
    return (
        listed.unionByName(member)
        .filter(F.col("company_name").isNotNull())
        .withColumn("name_normalized", normalise_name(F.col("company_name")))
        .withColumn("domain", website_domain(F.col("website")))
    )


ROW = ["source_table", "source_row_id"]


@dataclass
class Promotion:
    decisions: DataFrame  # source_table, source_row_id, action, firm_id, reason
    new_firms: DataFrame


def matches(staged: DataFrame, firms: DataFrame) -> DataFrame:
    """Each staged row with ``matched_id``, the live firm that it belongs to, or the ``reason`` why that is in doubt."""
    alive = live(firms).select("id", "country", "registration_number", website_domain(F.col("website")).alias("domain"))
    by_registration = alive.groupBy("country", "registration_number").agg(
        F.count("id").alias("reg_n"), F.min("id").alias("reg_id"), F.max("domain").alias("reg_domain")
    )
    by_domain = alive.groupBy("domain").agg(F.count("id").alias("dom_n"), F.min("id").alias("dom_id"), F.max("registration_number").alias("dom_reg"))
    joined = staged.join(by_registration, ["country", "registration_number"], "left").join(by_domain, "domain", "left")
    several, one = F.col("reg_n") > 1, F.col("reg_n") == 1
    reason = (
        F.when(several, "registration_matches_several_firms")
        .when(one & F.col("dom_n").isNotNull() & ~F.col("reg_domain").eqNullSafe(F.col("domain")), "registration_and_domain_disagree")
        .when(F.col("reg_n").isNull() & (F.col("dom_n") > 1), "domain_shared_by_several_firms")
        .when(F.col("reg_n").isNull() & (F.col("dom_reg") != F.col("registration_number")), "different_registration_on_domain")
    )
    return joined.select(*staged.columns, F.coalesce("reg_id", "dom_id").alias("matched_id"), reason.alias("reason"))


def new_groups(rows: DataFrame) -> DataFrame:
    """(source_table, source_row_id, group_key, registrations): unmatched rows, grouped transitively by what they share,
    and how many registrations their group has."""
    node = F.concat_ws("|", *ROW)
    keys = F.array(
        F.concat(F.lit("s|"), node),
        F.concat(F.lit("p|"), "profile_id"),
        F.concat(F.lit("r|"), "country", F.lit("|"), "registration_number"),
        F.concat(F.lit("d|"), "domain"),
    )
    edges = rows.select(node.alias("node"), F.explode(F.array_compact(keys)).alias("key"))
    groups = connected_components(edges).select("node", F.col("component").alias("group_key"))
    keyed = rows.select(*ROW, node.alias("node"), F.concat_ws("|", "country", "registration_number").alias("_r"), "registration_number").join(groups, "node")
    counted = keyed.groupBy("group_key").agg(F.count_distinct(F.when(F.col("registration_number").isNotNull(), F.col("_r"))).alias("registrations"))
    return keyed.select(*ROW, "group_key").join(counted, "group_key")


def promote(staged: DataFrame, firms: DataFrame) -> Promotion:
    """Decide match, new or review for each staged row, and build the new firms."""
    matched = matches(staged, firms).checkpoint(eager=True)
    unmatched = matched.filter(F.col("matched_id").isNull() & F.col("reason").isNull())
    grouped = unmatched.join(new_groups(unmatched), ROW).checkpoint(eager=True)
    doubtful = F.col("registrations") > 1
    leaders = (
        grouped.filter(~doubtful)
        .groupBy("group_key")
        .agg(
            F.min_by(F.struct("company_name", "name_normalized", "country"), F.struct(*ROW)).alias("first"),
            *[F.min_by(c, F.when(F.col(c).isNotNull(), F.struct(*ROW))).alias(c) for c in ("registration_number", "domain", "website")],
        )
        .select("group_key", "first.*", "registration_number", "domain", "website")
    )
    numbered = merge.assign_ids(firms, leaders, order_by=["group_key"]).checkpoint(eager=True)
    new_ids = grouped.join(numbered.select("group_key", F.col("id").alias("new_id")), "group_key", "left").select(*ROW, "new_id", doubtful.alias("doubtful"))
    review = F.coalesce("reason", F.when(F.col("doubtful"), "different_registrations_in_new_group"))
    decisions = (
        matched.join(new_ids, ROW, "left")
        .withColumn("reason", review)
        .select(
            *ROW,
            F.when(F.col("reason").isNotNull(), "review").when(F.col("matched_id").isNotNull(), "matched").otherwise("new").alias("action"),
            F.when(F.col("reason").isNull(), F.coalesce("matched_id", "new_id")).alias("firm_id"),
            "reason",
        )
    )
    new_firms = numbered.select(
        "id",
        F.col("company_name").alias("legal_name"),
        "name_normalized",
        "registration_number",
        "domain",
        "country",
        "website",
        F.lit("unclaimed").alias("claim_status"),
        F.lit(0.5).cast("decimal(3,2)").alias("confidence_score"),
    )
    return Promotion(decisions=decisions, new_firms=new_firms)


def promoted_rows(staged: DataFrame, decisions: DataFrame) -> DataFrame:
    """The staged rows that have a firm, with its id as ``company_id``."""
    return staged.join(decisions.filter(F.col("firm_id").isNotNull()).select(*ROW, F.col("firm_id").alias("company_id")), ROW)


def primary_sites(promoted: DataFrame, sites: DataFrame) -> DataFrame:
    """A primary site for each promoted firm that has an address but no live primary site."""
    has_one = live(sites).filter("is_primary").select("company_id")
    first = promoted.filter(F.col("address").isNotNull()).groupBy("company_id").agg(
        F.min_by(F.struct(F.col("company_name").alias("name"), "address", "country"), F.struct(*ROW)).alias("s")
    )
    wanted = first.select("company_id", "s.*", F.lit(True).alias("is_primary")).join(has_one, "company_id", "left_anti")
    return merge.assign_ids(sites, wanted, order_by=["company_id"])


def source_links(promoted: DataFrame) -> DataFrame:
    """(company_id, source_table, source_path): the saved pages that each firm's data came from."""
    return promoted.filter(F.col("source_path").isNotNull()).select("company_id", "source_table", "source_path").distinct()


def claimed_capabilities(promoted: DataFrame, caps: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Claimable terms in the firms' product lists that they do not have yet."""
    claimable = vocabulary.filter(F.col("is_claimable")).select(F.lower(F.col("name")).alias("_term"), F.col("pos").cast("bigint").alias("capability_id"))
    wanted = (
        promoted.select("company_id", F.explode(F.split("produce_list", ",")).alias("_p"))
        .select("company_id", F.lower(F.trim("_p")).alias("_term"))
        .join(claimable, "_term")
        .select("company_id", "capability_id")
        .distinct()
        .join(live(caps).filter(F.col("facility_id").isNull()).select("company_id", "capability_id"), ["company_id", "capability_id"], "left_anti")
    )
    return merge.assign_ids(caps, wanted, order_by=["company_id", "capability_id"]).withColumns(
        {
            "parameters": F.lit("{}"),
            "evidence_type": F.lit("scraped_inference"),
            "source_confidence": F.lit(0.5).cast("decimal(3,2)"),
        }
    )


def held_certificates(promoted: DataFrame, certs: DataFrame) -> DataFrame:
    """Certificates named in the firms' staged text that they do not have yet."""
    wanted = (
        promoted.select("company_id", F.explode(F.split("certifications", ",")).alias("_c"))
        .select("company_id", F.trim("_c").alias("cert_type"))
        .filter((F.col("cert_type") != F.lit("")) & (F.lower("cert_type") != F.lit("none")))
        .distinct()
        .join(live(certs).select("company_id", "cert_type"), ["company_id", "cert_type"], "left_anti")
    )
    return merge.assign_ids(certs, wanted, order_by=["company_id", "cert_type"])
