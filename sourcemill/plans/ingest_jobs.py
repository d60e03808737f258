"""Directory ingest jobs: category index, listings, members, run reports, and the
enrichment queue and dedup candidates built from them.

Query functions return DataFrames against an empty staging table. The
``run_*`` functions do a full ingest run: they merge into the current
snapshot, write the next snapshot, the rejects and the run summary to new
folders, and return their paths.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sourcemill.operators import identity, listings, members, profile_history, search
from sourcemill.sources import side_files
from sourcemill.sources.tables import read_table

RUN_TIME = dt.datetime(2024, 1, 31, 0, 0, 0)


def dir_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dir_pages")


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category label-to-id index from saved category index pages."""
    pages = dir_pages(spark, base_dir).filter(F.col("kind") == F.lit("category_index"))
    return listings.category_index(pages)


def run_category_index(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Write the category index as one JSON object to a new folder, and return it as read back from there."""
    side_files.write_category_index(category_index(spark, base_dir), path)
    return side_files.read_category_index(spark, path)


def category_renumbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved category listings whose label has another id in the category index now, or none."""
    return listings.category_renumbering(dir_pages(spark, base_dir))


def crawl_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The supplier profile pages that the next crawl must fetch."""
    return listings.crawl_plan(dir_pages(spark, base_dir), RUN_TIME)


def profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed on each supplier's profile page from one crawl to the next."""
    return profile_history.profile_changes(dir_pages(spark, base_dir))


def _listing_ingest(spark: SparkSession, base_dir: str) -> tuple[listings.ListingRun, DataFrame, DataFrame]:
    run = listings.extract_listings(dir_pages(spark, base_dir))
    table, actions = listings.upsert_listings(None, run.rows, RUN_TIME)
    return run, table, actions


def listing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging listing table after one ingest run into an empty table."""
    _, table, _ = _listing_ingest(spark, base_dir)
    return table.select(*listings.STAGING_COLUMNS)


def listing_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-category counts of one listing ingest run."""
    run, _, actions = _listing_ingest(spark, base_dir)
    return listings.listing_run_stats(run, actions)


def listing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged listings against distinct profiles."""
    rows = listing_ingest(spark, base_dir)
    return rows.agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("profile_id").alias("n_companies")
    )


def batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run summaries in request order; a requested category without a summary shows as failed.

    The requested categories are the index rows in label order; the index has
    one row per directory category, so numbering it in one ordered window is cheap.
    """
    requested = category_index(spark, base_dir).withColumn(
        "request_pos", F.row_number().over(Window.orderBy("label")).cast("int")
    )
    stats = listing_run_stats(spark, base_dir)
    joined = requested.join(stats.drop("category_label"), "category_id", "left")
    status = (
        F.when(F.col("discovered").isNull(), "failed").when(F.col("failed") > 0, "partial").otherwise("ok")
    )
    return joined.select("request_pos", "category_id", "label", status.alias("status"), "discovered", "inserted", "updated", "failed")


def _member_ingest(spark: SparkSession, base_dir: str) -> tuple[members.MemberRun, DataFrame, DataFrame]:
    run = members.extract_members(dir_pages(spark, base_dir))
    table, actions = members.upsert_members(None, run.cards, RUN_TIME)
    return run, table, actions


def member_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staging member table after one ingest run into an empty table."""
    _, table, _ = _member_ingest(spark, base_dir)
    return table.select(*members.MEMBER_COLUMNS)


def member_run_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row summary of a member ingest run."""
    run, _, actions = _member_ingest(spark, base_dir)
    return members.member_run_stats(run, actions)


def enrichment_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment queue built from staged listings and members."""
    listed = listing_ingest(spark, base_dir).select(
        F.lit("staging_listings").alias("source_table"),
        F.col("id").alias("source_row_id"),
        F.lit("directory").alias("input_type"),
        "company_name",
        F.lit("VN").alias("country"),
        "website",
        F.when(
            F.col("business_description").isNotNull() | F.col("produce_list").isNotNull(),
            F.concat_ws("\n", "business_description", "produce_list"),
        ).alias("staging_text"),
    )
    member_rows = member_ingest(spark, base_dir).select(
        F.lit("staging_members").alias("source_table"),
        F.col("id").alias("source_row_id"),
        F.when(F.col("website").isNotNull() & (F.col("website") != F.lit("")), "domain_only").otherwise("directory").alias("input_type"),
        "company_name",
        F.lit("MY").alias("country"),
        "website",
        F.lit(None).cast("string").alias("staging_text"),
    )
    return (
        listed.unionByName(member_rows)
        .filter(F.col("company_name").isNotNull())
        .withColumn("enrichment_status", F.lit("pending"))
    )


def staged_match_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar existing firms for each staged listing, before promotion."""
    staged = listing_ingest(spark, base_dir).filter(F.col("company_name").isNotNull()).select(
        F.concat_ws("\u0001", "profile_id", "source_category_id").alias("key"),
        "profile_id",
        "source_category_id",
        identity.normalise_name(F.col("company_name")).alias("text"),
        identity.website_domain(F.col("website")).alias("staged_domain"),
    )
    firms = search.live(read_table(spark, base_dir, "firms")).select(
        "id",
        identity.normalise_name(F.col("legal_name")).alias("text"),
        identity.website_domain(F.col("website")).alias("firm_domain"),
    )
    best = search.nearest_texts(staged.select("key", "text"), firms.filter(F.col("text").isNotNull()).select("id", "text"), 5)
    return (
        best.join(staged.select("key", "profile_id", "source_category_id", "staged_domain").hint("merge"), "key")
        .join(firms.select("id", "firm_domain").hint("merge"), "id")
        .select(
            "profile_id",
            "source_category_id",
            "id",
            "sim",
            F.coalesce(F.col("staged_domain") == F.col("firm_domain"), F.lit(False)).alias("same_domain"),
        )
    )


@dataclass
class RunOutputs:
    table: str
    rejects: str
    summary: str


def run_listing_ingest(spark: SparkSession, pages: DataFrame, target: str | None, out_dir: str, as_of: dt.datetime) -> RunOutputs:
    """One listing ingest run: merge into the snapshot at ``target`` (None for a first
    run) and write the next snapshot, the rejects and one summary per category
    under ``out_dir``, which must not exist yet."""
    run = listings.extract_listings(pages)
    current = spark.read.parquet(target) if target else None
    table, actions = listings.upsert_listings(current, run.rows, as_of)
    out = RunOutputs(f"{out_dir}/staging_listings.parquet", f"{out_dir}/rejects.parquet", f"{out_dir}/summary.json")
    table.write.mode("errorifexists").parquet(out.table)
    run.rejects.write.mode("errorifexists").parquet(out.rejects)
    side_files.write_run_summaries(listings.listing_run_stats(run, actions), out.summary)
    return out


def run_member_ingest(spark: SparkSession, pages: DataFrame, target: str | None, out_dir: str, as_of: dt.datetime) -> RunOutputs:
    """One member ingest run, written like ``run_listing_ingest``; the summary lists failures."""
    run = members.extract_members(pages)
    current = spark.read.parquet(target) if target else None
    table, actions = members.upsert_members(current, run.cards, as_of)
    out = RunOutputs(f"{out_dir}/staging_members.parquet", f"{out_dir}/rejects.parquet", f"{out_dir}/summary.json")
    table.write.mode("errorifexists").parquet(out.table)
    rejects = run.rejected_cards.select(
        "page_no", F.col("raw_name").alias("detail"), F.lit("registration_not_found").alias("reason")
    ).unionByName(run.failed_pages.select("page_no", F.col("path").alias("detail"), "reason"))
    rejects.write.mode("errorifexists").parquet(out.rejects)
    side_files.write_run_summaries(members.member_run_stats(run, actions), out.summary)
    return out

