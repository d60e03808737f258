"""A training corpus from raw documents: clean, de-duplicate, mix and pack.

``run(spark, folder)`` applies STAGES to the documents in ``folder``. Each stage's result is written as Parquet below the
session's checkpoint folder and read again by the next, so a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcemill.llm.mixing import mixed_documents
from sourcemill.llm.packing import packed
from sourcemill.llm.quality_rules import clean_documents
from sourcemill.llm.simhash import group_firsts
from sourcemill.llm.toxicity import fit_toxicity_model, toxicity
from sourcemill.session import scratch_path
from sourcemill.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted to the labelled ones, does not take for toxic."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), model) < 0.5)


def of_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return clean_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, and of several with that id, any one.

    Ids may be NULL, which come last, or repeat: documents are told apart by id and text together.
    """
    keyed = docs.select(F.concat_ws(" ", "doc_id", F.md5("text")).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = group_firsts(keyed.select("key", "row.doc_id", "row.text"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def of_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", of_quality),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", of_target_mix),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
