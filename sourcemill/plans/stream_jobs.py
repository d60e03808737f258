"""Streaming ingest jobs: saved pages drained into the staging tables as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sourcemill.plans.ingest_jobs import RUN_TIME
from sourcemill.session import scratch_path
from sourcemill.sources.tables import table_path
from sourcemill.streaming import incremental


def incremental_listing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing table after streaming every saved page file, in several micro-batches."""
    state = scratch_path(spark, f"incremental-listings-{uuid.uuid4().hex}")
    table = incremental.incremental_listing_ingest(spark, table_path(base_dir, "dir_pages"), state, RUN_TIME)
    return table.select(*incremental.LISTING_OUTPUT)


def incremental_member_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member table after streaming every saved page file, in several micro-batches."""
    state = scratch_path(spark, f"incremental-members-{uuid.uuid4().hex}")
    table = incremental.incremental_member_ingest(spark, table_path(base_dir, "dir_pages"), state, RUN_TIME)
    return table.select(*incremental.MEMBER_OUTPUT)
