"""Enrichment jobs: crawl freshness, model inputs, pricing, re-gating and tagging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcemill.operators import enrichment
from sourcemill.operators import vocabulary as vocab
from sourcemill.plans._sql import load_sql
from sourcemill.plans.model_comparison import PROMPT_VERSION
from sourcemill.sources.tables import read_table

AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0, tzinfo=dt.timezone.utc)
CRAWL_INTERVAL_DAYS = 30


def stale_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached site texts past the 30-day crawl interval or never fetched successfully."""
    return enrichment.stale_sources(read_table(spark, base_dir, "site_cache"), AS_OF, CRAWL_INTERVAL_DAYS)


def enrichment_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending queue rows with cached site text added."""
    return enrichment.enrichment_inputs(read_table(spark, base_dir, "enrich_batch"), read_table(spark, base_dir, "site_cache"))


def enrichment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The queued companies that need a new model run, and why."""
    return enrichment.enrichment_plan(*(read_table(spark, base_dir, name) for name in ("enrich_batch", "site_cache", "model_runs")), PROMPT_VERSION)


def price_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run priced from its tokens."""
    return enrichment.price_runs(read_table(spark, base_dir, "model_runs"), enrichment.price_table(spark))


def gate_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run re-gated from its assignments against the claimable vocabulary."""
    terms = read_table(spark, base_dir, "cap_terms")
    claimable = terms.filter(F.col("expands_to").isNull()).select("name")
    return enrichment.gate_assignments(read_table(spark, base_dir, "model_runs"), claimable)


def tag_capabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claimable terms and synonyms found in queue text, with evidence."""
    vocabulary = vocab.build_vocabulary(read_table(spark, base_dir, "cap_terms"))
    phrases = vocab.vocabulary_phrases(vocabulary, claimable_only=True)
    texts = read_table(spark, base_dir, "enrich_batch").select("id", F.col("staging_text").alias("text"))
    return enrichment.tag_capabilities(texts, phrases)


STALE_SOURCES_SQL = load_sql("stale_sources")
ENRICHMENT_INPUTS_SQL = load_sql("enrichment_inputs")
PRICE_RUNS_SQL = load_sql("price_runs")
