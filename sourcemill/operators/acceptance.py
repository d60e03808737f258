"""Acceptance test of the vocabulary against a labelled sample of claims.

Each sample row is one claim a labeller classified: the term it was given
(NULL when no term fits), the other term the labeller hesitated over, and the
term the labeller would have needed when none fits. The vocabulary passes when
at least 90% of claims are classifiable, no pair of terms was confused more
than once, and no missing term was needed three or more times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcemill.functions.text import normalise_phrase
from sourcemill.operators.vocabulary import vocabulary_phrases

PASS_SHARE = 0.9
MAX_PAIR_CONFUSIONS = 1
MISSING_LIMIT = 3


def _known_phrases(vocabulary: DataFrame) -> DataFrame:
    """Normalised names and synonyms of claimable terms (a fixed-size seed)."""
    return (
        vocabulary_phrases(vocabulary, claimable_only=True)
        .select(normalise_phrase(F.col("phrase")).alias("phrase"))
        .distinct()
    )


def _classified(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    known = _known_phrases(vocabulary).withColumn("known", F.lit(True))
    return (
        labels.withColumn("phrase", normalise_phrase(F.col("term")))
        .join(known, "phrase", "left")
        .withColumn("classifiable", F.coalesce(F.col("known"), F.lit(False)))
        .drop("known")
    )


def acceptance_findings(
    labels: DataFrame,
    vocabulary: DataFrame,
    max_pair_confusions: int = MAX_PAIR_CONFUSIONS,
    missing_limit: int = MISSING_LIMIT,
) -> DataFrame:
    """(kind, item, n) for each failing finding.

    ``confused_pair``: two terms (in either order, as "a | b") the labeller
    hesitated between more than ``max_pair_confusions`` times.
    ``missing_term``: a phrase outside the vocabulary needed at least
    ``missing_limit`` times.
    """
    a, b = normalise_phrase(F.col("term")), normalise_phrase(F.col("hesitated"))
    pairs = (
        labels.filter(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.concat_ws(" | ", F.least(a, b), F.greatest(a, b)).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > max_pair_confusions)
        .select(F.lit("confused_pair").alias("kind"), "item", "n")
    )
    wanted = labels.select(normalise_phrase(F.col("missing_term")).alias("phrase")).filter(
        F.col("phrase").isNotNull() & (F.col("phrase") != F.lit(""))
    )
    missing = (
        wanted.join(_known_phrases(vocabulary), "phrase", "left_anti")
        .groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= missing_limit)
        .select(F.lit("missing_term").alias("kind"), F.col("phrase").alias("item"), "n")
    )
    return pairs.unionByName(missing)


def vocabulary_acceptance(
    labels: DataFrame,
    vocabulary: DataFrame,
    pass_share: float = PASS_SHARE,
    max_pair_confusions: int = MAX_PAIR_CONFUSIONS,
    missing_limit: int = MISSING_LIMIT,
) -> DataFrame:
    """One verdict row: n_claims, n_classifiable, classifiable_share,
    n_confused_pairs, n_missing_terms and passed.

    Claims and findings are stacked and summed in one global aggregation, so
    the sample is never gathered in one place.
    """
    claims = _classified(labels, vocabulary).select(
        F.lit(1).alias("claim"),
        F.col("classifiable").cast("int").alias("ok"),
        F.lit(0).alias("pair"),
        F.lit(0).alias("missing"),
    )
    findings = acceptance_findings(labels, vocabulary, max_pair_confusions, missing_limit).select(
        F.lit(0).alias("claim"),
        F.lit(0).alias("ok"),
        (F.col("kind") == F.lit("confused_pair")).cast("int").alias("pair"),
        (F.col("kind") == F.lit("missing_term")).cast("int").alias("missing"),
    )
    totals = claims.unionByName(findings).agg(
        F.coalesce(F.sum("claim"), F.lit(0)).cast("bigint").alias("n_claims"),
        F.coalesce(F.sum("ok"), F.lit(0)).cast("bigint").alias("n_classifiable"),
        F.coalesce(F.sum("pair"), F.lit(0)).cast("bigint").alias("n_confused_pairs"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("n_missing_terms"),
    )
    share = F.when(F.col("n_claims") > 0, F.col("n_classifiable") / F.col("n_claims"))
    return totals.select(
        "n_claims",
        "n_classifiable",
        share.alias("classifiable_share"),
        "n_confused_pairs",
        "n_missing_terms",
        (
            F.coalesce(share >= F.lit(pass_share), F.lit(False))
            & (F.col("n_confused_pairs") == 0)
            & (F.col("n_missing_terms") == 0)
        ).alias("passed"),
    )
