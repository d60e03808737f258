"""Small JSON side files: the category index and ingest run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_category_index(index: DataFrame, path: str) -> None:
    """Write (label, category_id) rows as one JSON object whose keys are sorted labels.

    The index holds one entry per directory category, so it is gathered into a
    single object; the file is written once to a new folder.
    """
    entries = F.array_sort(F.collect_list(F.struct("label", "category_id")))
    doc = index.agg(F.to_json(F.map_from_entries(entries)).alias("value"))
    doc.coalesce(1).write.mode("errorifexists").text(path)


def read_category_index(spark: SparkSession, path: str) -> DataFrame:
    """(label, category_id) rows back from a file written by ``write_category_index``."""
    doc = spark.read.option("wholetext", True).text(path)
    return doc.select(F.explode(F.from_json("value", T.MapType(T.StringType(), T.StringType()))).alias("label", "category_id"))


def write_run_summaries(summaries: DataFrame, path: str) -> None:
    """Run summaries as JSON lines, nested failure lists included; a new folder per run."""
    summaries.write.mode("errorifexists").json(path)


def read_run_summaries(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
