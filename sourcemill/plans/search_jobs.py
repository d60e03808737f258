"""Supplier search and buyer-demand jobs over a table folder.

The as-of date replaces the clock so that every run is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcemill.operators import demand, search, term_demand
from sourcemill.plans._sql import load_sql
from sourcemill.sources.tables import read_table

AS_OF_DATE = dt.date(2024, 1, 31)
AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)
SEARCH_COUNTRY = "MY"
SEARCH_CERT = "ISO_9001"
ALIAS_TERM = "All Machining"
QUARTER_START, QUARTER_END = dt.datetime(2023, 10, 1), dt.datetime(2024, 1, 1)


def _first_term(terms: DataFrame) -> str:
    """Name of the vocabulary row at position 1 (one value, read once)."""
    row = terms.filter(F.col("pos") == 1).select("name").first()
    return row["name"] if row else ""


def supplier_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live MY suppliers claiming the first vocabulary term with a current ISO_9001 certificate."""
    terms = read_table(spark, base_dir, "cap_terms")
    return search.supplier_search(
        read_table(spark, base_dir, "firms"),
        read_table(spark, base_dir, "firm_caps"),
        terms,
        read_table(spark, base_dir, "firm_certs"),
        SEARCH_COUNTRY,
        _first_term(terms),
        SEARCH_CERT,
        AS_OF_DATE,
    )


def alias_supplier_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier search for an alias term, fanned out to its child terms."""
    return search.alias_supplier_search(
        read_table(spark, base_dir, "firms"),
        read_table(spark, base_dir, "firm_caps"),
        read_table(spark, base_dir, "cap_terms"),
        read_table(spark, base_dir, "firm_certs"),
        SEARCH_COUNTRY,
        ALIAS_TERM,
        SEARCH_CERT,
        AS_OF_DATE,
    )


def current_certifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live certificates current on the as-of date."""
    certs = search.current_certifications(read_table(spark, base_dir, "firm_certs"), AS_OF_DATE)
    return certs.select("id", "company_id", "cert_type", "expiry_date")


def monthly_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's leads since the start of the as-of month."""
    return search.monthly_leads(read_table(spark, base_dir, "leads"), read_table(spark, base_dir, "firms"), AS_OF)


def zero_result_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 searches with no results in the 30 days before the as-of time."""
    return search.zero_result_searches(read_table(spark, base_dir, "search_log"), AS_OF)


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name and alias search tokens of every firm."""
    return search.search_index(read_table(spark, base_dir, "firms"))


def logged_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL query texts of the search log, as column ``query``."""
    log = read_table(spark, base_dir, "search_log")
    return log.filter(F.col("query_text").isNotNull()).select(F.col("query_text").alias("query")).distinct()


def text_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 20 live firms per logged query whose tokens contain every query token."""
    return search.text_search(read_table(spark, base_dir, "firms"), logged_queries(spark, base_dir))


def fuzzy_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most trigram-similar live firms for each queued company name."""
    batch = read_table(spark, base_dir, "enrich_batch")
    names = batch.select(F.col("company_name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    return search.fuzzy_candidates(names, read_table(spark, base_dir, "firms"))


def parameter_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed capability parameters and the large-tonnage facet, one row per claim."""
    return search.parameter_facets(read_table(spark, base_dir, "firm_caps"))


def large_press_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live suppliers with a press of 800 tonnes or more."""
    return search.large_press_suppliers(read_table(spark, base_dir, "firms"), read_table(spark, base_dir, "firm_caps"))


def search_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct buyers per quarter, buyer country and query text."""
    return demand.search_demand(read_table(spark, base_dir, "search_log"), read_table(spark, base_dir, "buyer_profiles"))


def lead_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leads per firm, origin and the search text behind them."""
    return demand.lead_attribution(read_table(spark, base_dir, "leads"), read_table(spark, base_dir, "search_log"))


def search_to_lead_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised query: searches, zero results, buyers and leads."""
    return demand.search_to_lead_conversion(read_table(spark, base_dir, "search_log"), read_table(spark, base_dir, "leads"))


def search_log_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search session: searches, distinct queries, time span and whether a lead followed."""
    return demand.search_log_sessions(read_table(spark, base_dir, "search_log"), read_table(spark, base_dir, "leads"))


def capability_supply_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vocabulary term: live suppliers against searches filtering on it."""
    return demand.capability_supply_demand(
        read_table(spark, base_dir, "cap_terms"),
        read_table(spark, base_dir, "firm_caps"),
        read_table(spark, base_dir, "firms"),
        read_table(spark, base_dir, "search_log"),
    )


def search_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each search that found nothing, run again: does the vocabulary lack its text, or do suppliers, or is the gap closed?"""
    tables = (read_table(spark, base_dir, name) for name in ("search_log", "cap_terms", "firms", "firm_caps", "firm_certs"))
    return term_demand.search_gaps(*tables, AS_OF_DATE)


def supplier_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live supplier: last quarter's searches for what it offers, the buyers behind them, and its leads."""
    tables = (read_table(spark, base_dir, name) for name in ("firms", "firm_caps", "cap_terms", "search_log", "leads"))
    return term_demand.supplier_demand(*tables, QUARTER_START, QUARTER_END)


SUPPLIER_SEARCH_SQL = load_sql("supplier_search")
ALIAS_SUPPLIER_SEARCH_SQL = load_sql("alias_supplier_search")
CURRENT_CERTIFICATIONS_SQL = load_sql("current_certifications")
MONTHLY_LEADS_SQL = load_sql("monthly_leads")
SEARCH_DEMAND_SQL = load_sql("search_demand")
LEAD_ATTRIBUTION_SQL = load_sql("lead_attribution")
SEARCH_TO_LEAD_CONVERSION_SQL = load_sql("search_to_lead_conversion")
SEARCH_LOG_SESSIONS_SQL = load_sql("search_log_sessions")
FUZZY_CANDIDATES_SQL = load_sql("fuzzy_candidates")
CAPABILITY_SUPPLY_DEMAND_SQL = load_sql("capability_supply_demand")
LARGE_PRESS_SUPPLIERS_SQL = load_sql("large_press_suppliers")
