"""What changes on supplier profile pages between crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcemill.operators import pages
from sourcemill.operators.listings import RECORD_COLUMNS, profile_records

FIELDS = [c for c in RECORD_COLUMNS if c != "raw_fields"]


def profile_changes(dir_pages: DataFrame) -> DataFrame:
    """(path, fetched_at, field, old_value, new_value): each field that differs from the page's fetch before.

    Pages without usable content are passed over, so the next usable fetch is compared with the last usable one. Values
    compare exactly, and a missing value differs from any other.
    """
    fetches = dir_pages.filter((F.col("kind") == "profile") & pages.failure_reason(F.col("html")).isNull()).select("path", "fetched_at", "html")
    records = pages.distinct_files(profile_records(fetches).filter("parse_error is null").select("path", "fetched_at", F.struct(*[F.col(c).cast("string").alias(c) for c in FIELDS]).alias("now")))
    before = F.lag("now").over(Window.partitionBy("path").orderBy("fetched_at"))
    values = [F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value")) for c in FIELDS]
    compared = records.withColumn("before", before).filter("before is not null").select("path", "fetched_at", F.inline(F.array(*values)))
    return compared.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
