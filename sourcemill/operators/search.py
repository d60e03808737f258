"""Supplier search, text search and fuzzy dedup candidates.

Structured search is a chain of equi-joins on the company id after each side
is filtered to live, matching rows, so filters reach the Parquet scans before
any exchange. Text search avoids all-pairs comparisons: it picks the rarest
token of each query as join key (a postings join), then verifies candidates
exactly. Fuzzy matching compares blocks of names within tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcemill.functions.times import moment
from sourcemill.functions import jsonx
from sourcemill.functions.text import search_tokens, trigram_codes
from sourcemill.operators.nearest_sets import nearest_sets


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(F.col("deleted_at").isNull())


def current_certifications(certs: DataFrame, as_of: dt.date) -> DataFrame:
    """Live certificates with no expiry or an expiry after the as-of date.

    One expiring on the date itself is out; the issue date does not matter.
    """
    return live(certs).filter(F.col("expiry_date").isNull() | (F.col("expiry_date") > F.lit(as_of)))


def capability_ids_for(terms: DataFrame, names: DataFrame) -> DataFrame:
    """(capability_id, matched_term) for vocabulary rows whose name equals one of ``names.term``."""
    return terms.join(names, terms["name"] == names["term"], "inner").select(
        terms["pos"].cast("bigint").alias("capability_id"), names["term"].alias("matched_term")
    )


def supplier_search(
    firms: DataFrame,
    caps: DataFrame,
    terms: DataFrame,
    certs: DataFrame,
    country: str,
    term: str,
    cert_type: str,
    as_of: dt.date,
) -> DataFrame:
    """Live firms in a country claiming a capability and holding a current certificate.

    One row per (firm, claim, certificate): two site claims and two
    certificates give four rows. Ordered by confidence, highest first, NULL first.
    """
    wanted = terms.filter(F.col("name") == F.lit(term)).select(F.col("pos").cast("bigint").alias("capability_id"))
    claims = live(caps).join(wanted, "capability_id").select("company_id")
    current = current_certifications(certs, as_of).filter(F.col("cert_type") == F.lit(cert_type)).select("company_id")
    found = (
        live(firms)
        .filter(F.col("country") == F.lit(country))
        .select("id", "legal_name", "confidence_score")
        .join(claims, F.col("id") == claims["company_id"])
        .drop("company_id")
        .join(current, F.col("id") == current["company_id"])
        .drop("company_id")
    )
    return found.orderBy(F.col("confidence_score").desc_nulls_first())


def expand_term(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """Fan a vocabulary name out to (term, pos, child): an alias becomes its
    listed children in order, any other name itself."""
    return terms.select(
        F.col("name").alias(term_col),
        F.posexplode(F.coalesce(F.col("expands_to"), F.array(F.col("name")))).alias("pos", "child"),
    ).withColumn("pos", F.col("pos") + 1)


def alias_supplier_search(
    firms: DataFrame,
    caps: DataFrame,
    terms: DataFrame,
    certs: DataFrame,
    country: str,
    term: str,
    cert_type: str,
    as_of: dt.date,
) -> DataFrame:
    """Supplier search where the term may be an alias standing for several child terms.

    One row per firm and child term it claims, however many sites or
    certificates back it.
    """
    children = (
        expand_term(terms.filter(F.col("name") == F.lit(term)))
        .select(F.col("child").alias("term"))
        .distinct()
    )
    wanted = capability_ids_for(terms, children)
    claims = live(caps).join(wanted, "capability_id").select("company_id", "matched_term").distinct()
    current = current_certifications(certs, as_of).filter(F.col("cert_type") == F.lit(cert_type)).select("company_id")
    qualified = (
        live(firms)
        .filter(F.col("country") == F.lit(country))
        .select("id", "legal_name", "confidence_score")
        .join(current, F.col("id") == current["company_id"], "left_semi")
    )
    return qualified.join(claims, qualified["id"] == claims["company_id"]).select(
        "id", "legal_name", "matched_term", "confidence_score"
    )


def monthly_leads(leads: DataFrame, firms: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Leads per firm strictly after the start of the as-of month, zero included.

    Every status counts, spam too. Leads for unknown firms are ignored.
    """
    month_start = F.date_trunc("month", moment(as_of)).cast("timestamp_ntz")
    counts = (
        leads.filter(F.col("created_at") > month_start)
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        firms.select(F.col("id").alias("company_id"))
        .join(counts, "company_id", "left")
        .select("company_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def zero_result_searches(searches: DataFrame, as_of: dt.datetime, days: int = 30, top: int = 20) -> DataFrame:
    """The most frequent searches that found nothing in the trailing window.

    Filters group as JSON values (key order and spacing ignored, array order
    kept) and are returned in canonical form. Logged repeats count.
    """
    since = moment(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    grouped = (
        searches.filter((F.col("results_count") == 0) & (F.col("created_at") > since))
        .select("query_text", jsonx.canonical(F.col("filters")).alias("filters"))
        .groupBy("query_text", "filters")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    return grouped.orderBy(
        F.col("times").desc(), F.col("query_text").asc_nulls_first(), F.col("filters").asc_nulls_first()
    ).limit(top)


def search_index(firms: DataFrame) -> DataFrame:
    """Search tokens per firm from the unaccented legal name and, separately, the aliases."""
    return firms.select(
        "id",
        search_tokens(F.col("legal_name")).alias("name_tokens"),
        search_tokens(F.array_join(F.col("aliases"), " ")).alias("alias_tokens"),
    )


def text_search(firms: DataFrame, queries: DataFrame, limit: int = 20) -> DataFrame:
    """Up to ``limit`` live firms (lowest ids) whose tokens contain every query token.

    Each query is joined to firms through its rarest token only, then
    verified against the whole token list, so common tokens never fan out
    into a join of their own.
    """
    indexed = search_index(live(firms)).select(
        "id", F.array_distinct(F.concat("name_tokens", "alias_tokens")).alias("tokens")
    )
    postings = indexed.select("id", F.explode("tokens").alias("token"))
    frequency = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    q = queries.select("query", search_tokens(F.col("query")).alias("qtokens")).filter(F.size("qtokens") > 0)
    rarest = (
        q.select("query", "qtokens", F.explode("qtokens").alias("token"))
        .join(frequency, "token", "left")
        .withColumn("df", F.coalesce("df", F.lit(0)))
        .groupBy("query")
        .agg(F.first("qtokens").alias("qtokens"), F.min_by(F.struct("df", "token"), F.struct("df", "token")).alias("r"))
        .select("query", "qtokens", F.col("r.token").alias("token"))
    )
    candidates = rarest.join(postings, "token").select("query", "qtokens", "id")
    matches = (
        candidates.join(indexed, "id")
        .filter(F.forall("qtokens", lambda t: F.array_contains(F.col("tokens"), t)))
        .select("query", "id")
    )
    ranked = matches.withColumn("_rank", F.row_number().over(Window.partitionBy("query").orderBy("id")))
    names = firms.select("id", "legal_name")
    return ranked.filter(F.col("_rank") <= limit).join(names, "id").select("query", "id", "legal_name")


def trigram_sets(texts: DataFrame) -> DataFrame:
    """``texts`` with the trigrams of column ``text``, packed into sorted bigints, in its place; texts without any are left out.

    ``h1`` and ``h2`` are a 128-bit hash of the set, so that equal sets are compared once. Two sets share one by chance
    with a likelihood of about n^2 / 2^129.
    """
    sets = texts.withColumn("grams", F.array_sort(trigram_codes(F.col("text")))).drop("text").filter(F.size("grams") > 0)
    return sets.withColumns({"h1": F.xxhash64("grams"), "h2": F.xxhash64(F.lit("second seed"), "grams")})


# The similarities at which ``nearest_texts`` looks for matches, one after the other.
FALLING_STEPS = (0.6, 0.45, 0.3)


def nearest_texts(left: DataFrame, right: DataFrame, k: int = 5, steps: tuple[float, ...] = FALLING_STEPS) -> DataFrame:
    """(key, id, sim): the ``k`` texts of ``right`` (id, text) most similar to each of ``left`` (key, text), down to the last step."""
    same = ["h1", "h2"]
    named = trigram_sets(left)
    # Of the texts with equal trigrams, only the first k can be among the best.
    place = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    sets = trigram_sets(right).withColumn("_place", place).filter(F.col("_place") <= k).select("id", "grams").checkpoint(eager=True)
    best = nearest_sets(named.dropDuplicates(same).select(*same, "grams"), sets, k, steps)
    return named.select("key", *same).join(best.hint("merge"), same).select("key", "id", "sim")


def fuzzy_candidates(names: DataFrame, firms: DataFrame, k: int = 5) -> DataFrame:
    """For each incoming name, the ``k`` live firms with the most similar normalised name."""
    live_firms = live(firms).filter(F.col("name_normalized").isNotNull())
    best = nearest_texts(names.select(F.col("name").alias("key"), F.col("name").alias("text")), live_firms.select("id", F.col("name_normalized").alias("text")), k)
    return best.join(live_firms.select("id", "legal_name").hint("merge"), "id").select(
        F.col("key").alias("name"), "id", "legal_name", "sim"
    )


TONNAGE_FIELDS = ("press_capacity_tonnes", "press_tonnage_max")


def parameter_facets(caps: DataFrame, large_tonnes: int = 800, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Typed capability parameters lifted out of JSON, and the large-tonnage facet."""
    doc = jsonx.parse(F.col("parameters"))
    typed = caps.select(
        *keep,
        jsonx.whole_number(doc, "$.press_capacity_tonnes").alias("press_capacity_tonnes"),
        jsonx.whole_number(doc, "$.press_tonnage_max").alias("press_tonnage_max"),
        jsonx.whole_number(doc, "$.machine_count").alias("machine_count"),
        jsonx.whole_number(doc, "$.max_envelope_mm").alias("max_envelope_mm"),
        jsonx.number(doc, "$.tolerance_mm", "decimal(10,4)").alias("tolerance_mm"),
        jsonx.boolean(doc, "$.tooling_inhouse").alias("tooling_inhouse"),
        jsonx.string_list(doc, "$.machine_brands").alias("machine_brands"),
    )
    biggest = F.greatest(*[F.col(c) for c in TONNAGE_FIELDS])
    return typed.withColumn("large_tonnage", biggest >= F.lit(large_tonnes))


def large_press_suppliers(firms: DataFrame, caps: DataFrame, large_tonnes: int = 800) -> DataFrame:
    """Live firms with at least one live claim of a press at or above the size."""
    facets = parameter_facets(live(caps), large_tonnes, keep=("id", "company_id"))
    big = (
        facets.filter(F.col("large_tonnage"))
        .groupBy("company_id")
        .agg(
            F.max(F.greatest(*[F.col(c) for c in TONNAGE_FIELDS])).alias("max_tonnes"),
            F.count(F.lit(1)).alias("n_claims"),
        )
    )
    return (
        live(firms)
        .select("id", "legal_name", "country")
        .join(big, F.col("id") == big["company_id"])
        .select("id", "legal_name", "country", F.col("max_tonnes").cast("int"), F.col("n_claims").cast("bigint"))
    )
