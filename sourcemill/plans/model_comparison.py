"""Jobs comparing extraction models over the run log and the enrichment queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sourcemill.operators import model_compare as mc
from sourcemill.plans._sql import load_sql
from sourcemill.sources.tables import read_table

PROMPT_VERSION = "v2"
PROJECT_TO = 5400


def cohort_latest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "model_runs")
    batch = read_table(spark, base_dir, "enrich_batch")
    return mc.cohort_runs(mc.enrichment_analysis(runs, batch), PROMPT_VERSION)


def model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model on the shared cohort: gates, yields, tokens, cost and the 5,400-company projection."""
    return mc.model_summary(cohort_latest_runs(spark, base_dir), PROJECT_TO)


def model_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort company: how much the models disagree, most contested first."""
    return mc.model_disagreement(cohort_latest_runs(spark, base_dir))


MODEL_SUMMARY_SQL = load_sql("model_summary")
