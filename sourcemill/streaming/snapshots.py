"""Versions of a keyed table, kept in hash buckets.

Each version has a folder with the buckets that it changed and a manifest that tells, for every bucket, which version's folder
holds it now. What a batch writes therefore grows with what it changes, not with the table, and older versions stay readable.

    snapshots/<version>/bucket=<number>/    rows of the changed buckets
    manifests/<version>/                    one line of JSON, complete once the folder has its _SUCCESS file
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcemill.functions.times import moment
from sourcemill.operators import merge

BUCKETS = 64


@dataclass
class Version:
    """Where the rows of a table are after one batch."""

    holders: dict[int, int]  # bucket -> the version whose folder has its rows
    largest_id: int
    schema: T.StructType
    buckets: int


def latest_before(spark: SparkSession, state: str, version: int) -> Version | None:
    """The last finished version before ``version``, or None if there is none.

    Only a missing folder means that; any other failure to read is raised.
    """
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = paths(f"{state}/manifests")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    done = [int(n) for n in names if n.removeprefix("-").isdecimal() and int(n) < version and files.exists(paths(folder, f"{n}/_SUCCESS"))]
    if not done:
        return None
    found = json.loads(spark.read.text(f"{state}/manifests/{max(done)}").first()[0])
    holders = {int(bucket): holder for bucket, holder in found["holders"].items()}
    return Version(holders, found["largest_id"], T.StructType.fromJson(found["schema"]), found["buckets"])


def read_version(spark: SparkSession, state: str, version: Version, buckets: set[int] | None = None) -> DataFrame:
    """The rows of a version, or only those of some buckets."""
    wanted = [(b, v) for b, v in sorted(version.holders.items()) if buckets is None or b in buckets]
    if not wanted:
        return spark.createDataFrame([], version.schema)
    return spark.read.schema(version.schema).parquet(*[f"{state}/snapshots/{holder}/bucket={bucket}" for bucket, holder in wanted])


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int").alias("bucket")


def _numbers(rows: DataFrame) -> set[int]:
    return {row.bucket for row in rows.select("bucket").distinct().collect()}


def write_version(
    state: str,
    version: int,
    rows: DataFrame,
    keys: list[str],
    bucket_by: str,
    as_of: dt.datetime,
    scope: DataFrame | None = None,
    buckets: int = BUCKETS,
) -> None:
    """Bring the table to ``rows`` as the given version, which replaces an earlier attempt at the same version.

    ``rows`` has one row per key and all columns but id, enrichment_status and scraped_at. A key that stays keeps its id and
    status, and its whole row if nothing changed. A new key gets the next id and status 'pending'; one that is gone is deleted.
    ``bucket_by`` is one of ``keys``. With ``scope``, some values of that column, only rows with such a value are replaced, and only their buckets read.
    """
    spark = rows.sparkSession
    before = latest_before(spark, state, version)
    buckets = before.buckets if before else buckets
    fields = rows.columns
    if before is None:
        whole = T.StructType([*rows.schema.fields, T.StructField("enrichment_status", T.StringType())])
        whole = whole.add("id", T.LongType()).add("scraped_at", T.TimestampType())
        before = Version({}, 0, T.StructType([T.StructField(f.name, f.dataType) for f in whole]), buckets)
    old = read_version(spark, state, before, None if scope is None else _numbers(scope.select(_bucket(bucket_by, buckets))))
    if scope is not None:
        rows = rows.unionByName(old.join(scope, bucket_by, "left_anti").select(*fields))

    new = rows.select(*keys, F.struct(*fields).alias("new"))
    known = old.select(*keys, F.struct(*fields).alias("old"), "id", "enrichment_status", "scraped_at")
    both = new.join(known, keys, "full_outer").withColumn("bucket", _bucket(bucket_by, buckets))
    both = both.withColumn("same", F.col("new").eqNullSafe(F.col("old"))).checkpoint(eager=True)  # three steps read it
    changed = _numbers(both.filter("not same"))
    filled = _write_buckets(f"{state}/snapshots/{version}", both, changed, keys, before.largest_id, as_of) if changed else {}
    manifest = {
        "holders": {b: v for b, v in before.holders.items() if b not in changed} | {b: version for b in filled},
        "largest_id": max([before.largest_id, *filled.values()]),
        "schema": before.schema.jsonValue(),
        "buckets": buckets,
    }
    spark.createDataFrame([(json.dumps(manifest),)], "line string").coalesce(1).write.mode("overwrite").text(f"{state}/manifests/{version}")


def _write_buckets(folder: str, both: DataFrame, changed: set[int], keys: list[str], largest_id: int, as_of: dt.datetime) -> dict[int, int]:
    """Write the changed buckets, and return the largest id in each that has rows left."""
    spark = both.sparkSession
    left = both.filter(F.col("bucket").isin(changed) & F.col("new").isNotNull())
    now = moment(as_of).cast("timestamp")
    stayed = left.filter("old is not null").select(
        "new.*", "enrichment_status", "id", F.when(F.col("same"), F.col("scraped_at")).otherwise(now).alias("scraped_at"), "bucket"
    )
    added = left.filter("old is null").select("new.*", F.lit("pending").alias("enrichment_status"), "bucket")
    added = merge.assign_ids(spark.range(largest_id, largest_id + 1), added, order_by=keys).withColumn("scraped_at", now)
    table = stayed.unionByName(added)
    table.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)

    written = spark.read.schema(table.schema).parquet(folder)
    return {row.bucket: row.id for row in written.groupBy("bucket").agg(F.max("id").alias("id")).collect()}
