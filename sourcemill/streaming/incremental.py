"""Incremental ingest of saved pages with Structured Streaming.

Pages arrive as files in any order and in batches of any size. Each
micro-batch parses only its own pages into facts (page labels, profile
links, parsed profile records, member cards) and appends them under the
state folder, partitioned by batch id. What changes is then merged into the
last version of the staging table, which keeps the ids and statuses of its rows:

* listings: only categories touched by the batch are re-selected and
  replaced in the previous snapshot, so a late listing page still decides
  selection and an older profile fetch never replaces a newer one;
* members: the page cutoff spans the whole member list, so members are
  re-derived from the card facts (no HTML is parsed again) and compared with
  the table.

Only buckets with a changed row are written. Every write goes to a folder named
by the batch id and is overwritten when that batch is replayed, so a replay after a stop leaves the table unchanged.
The stream's own checkpoint lets a restart resume after the last committed
batch.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcemill.operators import listings, members
from sourcemill.streaming import snapshots

# A run takes the files of its source in about so many micro-batches. Each of them compares its rows with the table, so with a
# fixed number of files to a batch the work would grow with the square of the source.
BATCHES = 8

LISTING_OUTPUT = ["profile_id", "source_category_id", "company_name", "website", "phone", "contact_email", "raw_html_path"]
MEMBER_OUTPUT = ["registration_no", "company_name", "phone", "address", "website"]


def _append(df: DataFrame, folder: str, batch_id: int) -> T.StructType:
    """Write one batch's facts to their own partition; a replay overwrites it.

    Returns the stored schema: a batch without rows writes no data file, so
    readers take the schema from here rather than from the files.
    """
    stored = df.withColumn("batch_id", F.lit(batch_id))
    (
        stored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )
    return stored.schema


def _facts_upto(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).filter(F.col("batch_id") <= batch_id).drop("batch_id")


def table_before(spark: SparkSession, state: str, batch_id: int) -> DataFrame | None:
    """The staging table after the last finished batch before ``batch_id``, or None if there is no such batch."""
    version = snapshots.latest_before(spark, state, batch_id)
    return None if version is None else snapshots.read_version(spark, state, version)


def listing_batch(spark: SparkSession, batch: DataFrame, state: str, batch_id: int, as_of: dt.datetime) -> None:
    """Fold one micro-batch of pages into the listing facts and the staging snapshot."""
    facts = listings.listing_facts(batch)
    page_schema = _append(facts.listing_pages, f"{state}/facts/listing_pages", batch_id)
    link_schema = _append(facts.links, f"{state}/facts/links", batch_id)
    profile_schema = _append(facts.profiles, f"{state}/facts/profiles", batch_id)

    all_pages = _facts_upto(spark, f"{state}/facts/listing_pages", batch_id, page_schema)
    all_links = _facts_upto(spark, f"{state}/facts/links", batch_id, link_schema)
    all_profiles = _facts_upto(spark, f"{state}/facts/profiles", batch_id, profile_schema)
    this_batch = F.col("batch_id") == batch_id
    touched_profiles = (
        spark.read.schema(profile_schema).parquet(f"{state}/facts/profiles").filter(this_batch).select("profile_id").distinct()
    )
    touched = (
        spark.read.schema(page_schema).parquet(f"{state}/facts/listing_pages").filter(this_batch).select("category_id")
        .unionByName(all_links.join(touched_profiles, "profile_id", "left_semi").select("category_id"))
        .distinct()
    )
    scoped = listings.ListingFacts(
        listing_pages=all_pages.join(touched, "category_id", "left_semi"),
        links=all_links.join(touched, "category_id", "left_semi"),
        profiles=all_profiles,
    )
    rows = listings.assemble_listings(scoped).rows.drop("_fetched_at")
    scope = touched.select(F.col("category_id").alias("source_category_id"))
    snapshots.write_version(state, batch_id, rows, listings.LISTING_KEYS, "source_category_id", as_of, scope)


def member_batch(spark: SparkSession, batch: DataFrame, state: str, batch_id: int, as_of: dt.datetime) -> None:
    """Fold one micro-batch of member pages into the card facts and the member table."""
    cards = members.member_facts(batch)
    card_schema = _append(cards, f"{state}/facts/member_cards", batch_id)
    all_cards = _facts_upto(spark, f"{state}/facts/member_cards", batch_id, card_schema)
    rows = members.last_cards(members.members_from_cards(all_cards).cards)
    snapshots.write_version(state, batch_id, rows, ["registration_no"], "registration_no", as_of)


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a table stored as one file is watched
    through its parent folder with a name filter."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def _run_stream(
    spark: SparkSession,
    source: str,
    state: str,
    handler,
    max_files_per_trigger: int | None,
    as_of: dt.datetime,
) -> DataFrame:
    saved = spark.read.parquet(source)
    schema = saved.schema
    folder, glob = _stream_location(spark, source)
    at_once = max_files_per_trigger or max(1, math.ceil(len(saved.inputFiles()) / BATCHES))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", at_once)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(folder)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: handler(spark, df, state, batch_id, as_of))
        .option("checkpointLocation", f"{state}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if table_before(spark, state, 1 << 62) is None:  # no file has arrived yet: the table is empty
        handler(spark, spark.createDataFrame([], schema), state, -1, as_of)
    return table_before(spark, state, 1 << 62)


def incremental_listing_ingest(
    spark: SparkSession, source: str, state: str, as_of: dt.datetime, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the page files under ``source`` into the listing snapshot kept under ``state``.

    Re-running with the same ``state`` resumes after the last committed batch.
    """
    return _run_stream(spark, source, state, listing_batch, max_files_per_trigger, as_of)


def incremental_member_ingest(
    spark: SparkSession, source: str, state: str, as_of: dt.datetime, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the member-list page files under ``source`` into the member snapshot under ``state``."""
    return _run_stream(spark, source, state, member_batch, max_files_per_trigger, as_of)
