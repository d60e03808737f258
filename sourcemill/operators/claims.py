"""Ownership claims: the cached claim status of each firm and each user's company.

A claim moves from pending to approved or rejected. Approval links the
claiming user to the firm and marks the firm claimed; a firm whose data was
verified at or after that approval is verified. Both results are derived from
the approved claims alone, so re-deriving them after any change to the claims
gives the same caches (the firm table keeps a copy only for fast filtering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.operators.identity import website_domain
from sourcemill.operators.search import live

CLAIM_STATES = ("pending", "approved", "rejected")
FIRM_CLAIM_STATES = ("unclaimed", "claimed", "verified")


def _approved(claims: DataFrame) -> DataFrame:
    return claims.filter(F.lower(F.trim(F.col("status"))) == F.lit("approved"))


def _decided_at(claims: DataFrame) -> Column:
    """When a claim was decided: its review time, else its request time."""
    return F.coalesce(F.col("reviewed_at"), F.col("requested_at"))


def latest_approval(claims: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (company_id or user_id), the latest approved claim.

    The order is decision time, then claim id; ``max_by`` keeps the aggregation
    partial before the shuffle, so a firm or user with many claims stays cheap.
    """
    order = F.struct(_decided_at(claims).alias("at"), F.col("id").alias("id"))
    other = "user_id" if key == "company_id" else "company_id"
    return _approved(claims).groupBy(key).agg(
        F.max_by(F.struct(F.col(other).alias(other), F.col("id").alias("claim_id"), _decided_at(claims).alias("approved_at")), order).alias("c"),
        F.count(F.lit(1)).alias("n_approved"),
    ).select(key, f"c.{other}", "c.claim_id", "c.approved_at", "n_approved")


def firm_claim_status(firms: DataFrame, claims: DataFrame) -> DataFrame:
    """(id, claim_status, owner_user_id, approved_at, stored_claim_status, changed) per firm.

    A firm stored as verified stays so. Else it is unclaimed without an approved
    claim; verified when its ``last_verified`` is at or after the latest approval;
    claimed otherwise.
    ``changed`` tells whether the cached value on the firm row differs.
    """
    latest = latest_approval(claims, "company_id").withColumnRenamed("company_id", "id")
    status = (
        F.when(F.col("claim_status") == F.lit("verified"), F.lit("verified"))
        .when(F.col("claim_id").isNull(), F.lit("unclaimed"))
        .when(F.col("last_verified") >= F.col("approved_at"), F.lit("verified"))
        .otherwise(F.lit("claimed"))
    )
    return (
        firms.select("id", "claim_status", "last_verified")
        .join(latest, "id", "left")
        .select(
            "id",
            status.alias("derived_status"),
            F.col("user_id").alias("owner_user_id"),
            "approved_at",
            F.col("claim_status").alias("stored_claim_status"),
        )
        .select(
            "id",
            F.col("derived_status").alias("claim_status"),
            "owner_user_id",
            "approved_at",
            "stored_claim_status",
            (~F.col("stored_claim_status").eqNullSafe(F.col("derived_status"))).alias("changed"),
        )
    )


def user_companies(users: DataFrame, claims: DataFrame, firms: DataFrame) -> DataFrame:
    """(user_id, company_id, approved_at) per user: the firm of the user's latest
    approved claim on an existing firm, NULL for a user without one."""
    existing = firms.select(F.col("id").alias("company_id"))
    on_firms = claims.join(existing, "company_id", "left_semi")
    latest = latest_approval(on_firms, "user_id")
    return users.select("user_id").join(latest, "user_id", "left").select("user_id", "company_id", "approved_at")


def claim_review(claims: DataFrame, users: DataFrame, firms: DataFrame) -> DataFrame:
    """One row per pending claim: the domains of the claimant's email and of the firm's website, whether they are equal,
    how many claims on the firm are pending, and whether another user's claim on it has been approved.

    A missing or deleted user or firm has no domain.
    """
    email = F.col("email")
    domain = F.when(email.contains("@"), F.nullif(F.lower(F.substring_index(email, "@", -1)), F.lit("")))
    people = live(users).select(F.col("id").alias("user_id"), domain.alias("email_domain"))
    companies = live(firms).select(F.col("id").alias("company_id"), website_domain(F.col("website")).alias("company_domain"))
    per_firm = claims.groupBy("company_id").agg(
        F.count_if(F.col("status") == "pending").alias("n_pending"),
        F.min(F.when(F.col("status") == "approved", F.col("user_id"))).alias("_first"),
        F.max(F.when(F.col("status") == "approved", F.col("user_id"))).alias("_last"),
    )
    other = F.coalesce((F.col("_first") != F.col("user_id")) | (F.col("_last") != F.col("user_id")), F.lit(False))
    pending = claims.filter(F.col("status") == "pending").select("id", "company_id", "user_id")
    joined = pending.join(people, "user_id", "left").join(companies, "company_id", "left").join(per_firm, "company_id")
    matches = F.coalesce(F.col("email_domain") == F.col("company_domain"), F.lit(False))
    return joined.select(
        "id", "company_id", "user_id", "email_domain", "company_domain", matches.alias("domain_matches"), "n_pending", other.alias("has_other_owner")
    )
