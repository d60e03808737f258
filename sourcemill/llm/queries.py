"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcemill.llm.collocations import collocations
from sourcemill.llm.common import fold
from sourcemill.llm.exact_search import top_k
from sourcemill.llm.language_id import fit_language_model, language
from sourcemill.llm.main_text import main_text
from sourcemill.llm.mixing import mixed
from sourcemill.llm.packing import packed
from sourcemill.llm.quality_rules import quality_report
from sourcemill.llm.repeated_passages import without_repeated_passages
from sourcemill.llm.simhash import hexadecimal, near_duplicates
from sourcemill.llm.toxicity import fit_toxicity_model, toxicity
from sourcemill.llm.whitening import whitened
from sourcemill.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_language_model(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = fit_toxicity_model(documents, labels.filter(fold(F.col("doc_id"), 5) != 0))
    scored = documents.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and the near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", hexadecimal(F.col("print")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict of the quality rules for every document."""
    return quality_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document lie in the training sequences, with a check sum of their ids."""
    pieces = packed(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and the shards that its copies go to."""
    mix = mixed(read_table(spark, folder, "documents"), carried=["doc_id"])
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", F.col("copies.shard").alias("shards"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations(read_table(spark, folder, "documents"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses as repeats of earlier passages, and a digest of the text left."""
    cleaned = without_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the sixteen leading principal components, scaled to unit variance."""
    return whitened(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
