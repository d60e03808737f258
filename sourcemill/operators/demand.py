"""Buyer demand reports over the search log and leads.

The search log may hold the same logged row twice (rows equal in id are
copies), so every report that counts searches first reduces the log to one
row per id. That reduction shuffles on id, and the joins to leads on
``search_id`` reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcemill.functions import jsonx
from sourcemill.functions.text import normalise_phrase
from sourcemill.operators.search import live
from sourcemill.operators.table_ops import left_join_present


def distinct_searches(searches: DataFrame) -> DataFrame:
    """One row per search id; logged repeats are exact copies."""
    return searches.dropDuplicates(["id"])


def search_demand(searches: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct buyers per (quarter, buyer country, query text as stored)."""
    known = searches.filter(F.col("user_id").isNotNull() & F.col("query_text").isNotNull())
    profiles = buyers.select(F.col("user_id"), F.col("country"))
    return (
        known.select("user_id", "query_text", "created_at")
        .join(profiles, "user_id", "left")
        .withColumn("quarter", F.date_trunc("quarter", F.col("created_at")).cast("date"))
        .groupBy("quarter", "country", "query_text")
        .agg(F.count_distinct("user_id").alias("n_buyers"))
        .select("quarter", "country", "query_text", F.col("n_buyers").cast("bigint"))
    )


def lead_attribution(leads: DataFrame, searches: DataFrame) -> DataFrame:
    """Leads per (firm, origin, search text behind them); NULLs group together."""
    texts = distinct_searches(searches.select("id", "query_text")).withColumnRenamed("id", "search_id")
    return (
        left_join_present(leads.select("company_id", "origin", "search_id"), texts, "search_id")
        .groupBy("company_id", "origin", "query_text")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def search_to_lead_conversion(searches: DataFrame, leads: DataFrame) -> DataFrame:
    """Per normalised query: searches, zero-result searches, distinct buyers and leads produced."""
    per_search = distinct_searches(
        searches.filter(F.col("query_text").isNotNull()).select("id", "user_id", "query_text", "results_count")
    ).withColumn("query", normalise_phrase(F.col("query_text")))
    leads_per_search = (
        leads.filter(F.col("search_id").isNotNull())
        .groupBy(F.col("search_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("_leads"))
    )
    return (
        per_search.join(leads_per_search, "id", "left")
        .groupBy("query")
        .agg(
            F.count(F.lit(1)).alias("n_searches"),
            F.count_if(F.col("results_count") == 0).alias("n_zero"),
            F.count_distinct("user_id").alias("n_buyers"),
            F.coalesce(F.sum("_leads"), F.lit(0)).alias("n_leads"),
        )
        .select(
            "query",
            F.col("n_searches").cast("bigint"),
            F.col("n_zero").cast("bigint"),
            F.col("n_buyers").cast("bigint"),
            F.col("n_leads").cast("bigint"),
        )
    )


def search_log_sessions(searches: DataFrame, leads: DataFrame) -> DataFrame:
    """Per session: searches, distinct queries, first and last time, and whether a lead followed."""
    per_search = distinct_searches(
        searches.filter(F.col("session_id").isNotNull()).select("id", "session_id", "query_text", "created_at")
    )
    led = leads.filter(F.col("search_id").isNotNull()).select(F.col("search_id").alias("id")).distinct()
    flagged = per_search.join(led.withColumn("_led", F.lit(True)), "id", "left")
    return flagged.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_searches"),
        F.count_distinct("query_text").cast("bigint").alias("n_queries"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.coalesce(F.max("_led"), F.lit(False)).alias("has_lead"),
    )


def capability_supply_demand(terms: DataFrame, caps: DataFrame, firms: DataFrame, searches: DataFrame) -> DataFrame:
    """Per vocabulary row: live suppliers claiming it, and searches filtering on it.

    A search filters on a term when its filters JSON has a ``capability_ids``
    list holding the term's position as a number.
    """
    suppliers = (
        live(caps)
        .select("company_id", "capability_id")
        .join(live(firms).select(F.col("id").alias("company_id")), "company_id", "left_semi")
        .groupBy("capability_id")
        .agg(F.count_distinct("company_id").alias("n_suppliers"))
    )
    doc = jsonx.parse(F.col("filters"))
    ids = F.try_variant_get(doc, "$.capability_ids", "array<variant>")
    wanted = (
        distinct_searches(searches.select("id", "filters", "results_count"))
        .select("id", "results_count", F.explode(F.coalesce(ids, F.array().cast("array<variant>"))).alias("v"))
        .filter(jsonx.is_number(F.col("v")))
        .select("id", "results_count", F.try_variant_get(F.col("v"), "$", "decimal(38,10)").alias("capability_id"))
        .filter(F.col("capability_id").isNotNull())
        .dropDuplicates(["id", "capability_id"])
        .groupBy("capability_id")
        .agg(
            F.count(F.lit(1)).alias("n_searches"),
            F.count_if(F.col("results_count") == 0).alias("n_zero"),
        )
    )
    base = terms.select("pos", "name")
    return (
        base.join(suppliers, base["pos"] == suppliers["capability_id"], "left")
        .drop("capability_id")
        .join(wanted, base["pos"].cast("decimal(38,10)") == wanted["capability_id"], "left")
        .select(
            "pos",
            "name",
            F.coalesce("n_suppliers", F.lit(0)).cast("bigint").alias("n_suppliers"),
            F.coalesce("n_searches", F.lit(0)).cast("bigint").alias("n_searches"),
            F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
        )
    )
