"""What buyers' search texts ask for, against what suppliers offer.

A search text that equals a vocabulary name or synonym asks for that term. Searches are never paired with suppliers one by
one: equal searches are counted together, and so are suppliers that offer the same terms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.functions import jsonx
from sourcemill.functions.text import normalise_phrase
from sourcemill.functions.times import moment
from sourcemill.operators.demand import distinct_searches
from sourcemill.operators.need_counts import count_meeting
from sourcemill.operators.search import current_certifications, live
from sourcemill.operators.supply_records import controlled_type
from sourcemill.operators.table_ops import left_join_present
from sourcemill.operators.vocabulary import build_vocabulary


def asked_terms(terms: DataFrame) -> DataFrame:
    """(phrase, capability_ids) of the vocabulary: the terms that a phrase asks for. An alias asks for the terms that it
    expands to, and for none if the vocabulary lacks them."""
    vocabulary = build_vocabulary(terms).select("name", F.col("pos").cast("long").alias("pos"), "synonyms", "expands_to")
    named = vocabulary.filter("expands_to is null").select(F.explode(F.concat(F.array("name"), F.coalesce("synonyms", F.array().cast("array<string>")))).alias("phrase"), "pos")
    children = vocabulary.select(F.col("name").alias("child"), "pos")
    aliases = vocabulary.filter("expands_to is not null").select(F.col("name").alias("phrase"), F.explode_outer("expands_to").alias("child"))
    every = named.union(aliases.join(children, "child", "left").select("phrase", "pos"))
    return every.groupBy(normalise_phrase(F.col("phrase")).alias("phrase")).agg(F.array_sort(F.collect_set("pos")).alias("capability_ids"))


def _feature(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), value.cast("string"))


def _certificate(name: Column) -> Column:
    return _feature("certificate", F.coalesce(controlled_type(name), name))


def supplier_features(firms: DataFrame, caps: DataFrame, certs: DataFrame, as_of: dt.date) -> DataFrame:
    """(id, features): what a search can ask of a live supplier, as texts such as ``country:MY`` and ``capability:12``."""
    claimed = live(caps).select(F.col("company_id").alias("id"), _feature("capability", F.col("capability_id")).alias("feature"))
    certified = current_certifications(certs, as_of).select(F.col("company_id").alias("id"), _certificate(F.col("cert_type")).alias("feature"))
    offers = claimed.union(certified).groupBy("id").agg(F.collect_set("feature").alias("offers"))
    own = F.array_compact(F.array(_feature("country", F.col("country")), _feature("cluster", F.col("primary_cluster"))))
    return live(firms).select("id", own.alias("own")).join(offers, "id", "left").select("id", F.concat("own", F.coalesce("offers", F.array().cast("array<string>"))).alias("features"))


def search_needs(searches: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, known, needs) of each search: whether its text is in the vocabulary or blank, and what it needs.

    Each need is a list of features of which a supplier must have one. Filters that can't be read need nothing.
    """
    doc = jsonx.parse(F.col("filters"))

    def text(field: str) -> Column:
        value = F.try_variant_get(doc, f"$.{field}", "variant")
        return F.when(jsonx.kind(value) == "STRING", F.try_variant_get(value, "$", "string"))

    def each(items: Column, feature) -> Column:
        return F.coalesce(F.transform(items, lambda x: F.array(feature(x))), F.array().cast("array<array<string>>"))

    ids = jsonx.list_of(doc, "$.capability_ids", jsonx.is_whole, "long")
    types = jsonx.list_of(doc, "$.cert_types", lambda x: jsonx.kind(x) == "STRING", "string")
    single = F.array_compact(F.array(_feature("country", text("country")), _feature("cluster", text("cluster"))))
    filters = F.concat(F.transform(single, lambda x: F.array(x)), each(ids, lambda x: _feature("capability", x)), each(types, _certificate))
    phrase = F.nullif(normalise_phrase(F.col("query_text")), F.lit(""))
    read = searches.select("id", phrase.alias("phrase"), F.array_sort(F.array_distinct(filters)).alias("filters"))
    asked = left_join_present(read, asked_terms(terms), "phrase")
    any_term = F.array(F.transform("capability_ids", lambda x: _feature("capability", x)))
    known = F.col("phrase").isNull() | F.col("capability_ids").isNotNull()
    return asked.select("id", known.alias("known"), F.when(F.col("capability_ids").isNull(), F.col("filters")).otherwise(F.concat(any_term, "filters")).alias("needs"))


def matching_suppliers(needs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """(needs, n_suppliers) for distinct ``needs``: how many suppliers meet each of them."""
    everyone = suppliers.agg(F.count("id").alias("n_suppliers"))
    unrestricted = needs.filter(F.size("needs") == 0).select("needs", everyone.scalar().alias("n_suppliers"))
    return count_meeting(needs, suppliers).withColumnRenamed("n", "n_suppliers").union(unrestricted)


def search_gaps(searches: DataFrame, terms: DataFrame, firms: DataFrame, caps: DataFrame, certs: DataFrame, as_of: dt.date) -> DataFrame:
    """(id, gap, n_suppliers) of each search that found nothing.

    The gap is in the vocabulary if the search text is not in it, in the supply if no supplier meets the search today, and
    closed if some do.
    """
    empty = distinct_searches(searches.filter(F.col("results_count") == 0).select("id", "query_text", "filters"))
    wanted = search_needs(empty, terms).checkpoint(eager=True)
    counts = matching_suppliers(wanted.filter("known").select("needs").distinct(), supplier_features(firms, caps, certs, as_of))
    unknown = wanted.filter("not known").select("id", F.lit("vocabulary").alias("gap"), F.lit(None).cast("long").alias("n_suppliers"))
    n = F.coalesce("n_suppliers", F.lit(0).cast("long"))
    answered = wanted.filter("known").join(counts, "needs", "left").select("id", F.when(n == 0, "supply").otherwise("closed").alias("gap"), n.alias("n_suppliers"))
    return answered.union(unknown)


def supplier_demand(firms: DataFrame, caps: DataFrame, terms: DataFrame, searches: DataFrame, leads: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """(company_id, n_searches, n_buyers, n_leads) of each live supplier in a period: the searches for a term that it offers,
    the buyers behind them, and its leads.

    Searches that ask for the same terms are counted together, once for each set of terms that suppliers offer. So are
    buyers, but one who searches for several terms counts once.
    """

    def within(rows: DataFrame) -> DataFrame:
        return rows.filter((F.col("created_at") >= moment(since)) & (F.col("created_at") < moment(until)))

    asked = distinct_searches(within(searches).select("id", "user_id", "query_text")).withColumn("phrase", normalise_phrase(F.col("query_text")))
    asked = asked.join(asked_terms(terms), "phrase").select("user_id", F.col("capability_ids").cast("array<string>").alias("asked"))
    asked = asked.groupBy("asked", "user_id").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    buyers = asked.filter("user_id is not null").select(F.col("user_id").alias("id"), F.explode("asked").alias("term")).groupBy("id").agg(F.collect_set("term").alias("features"))

    searched = asked.groupBy("asked").agg(F.sum("n").alias("n")).select("asked", "n", F.explode("asked").alias("term"))
    claims = live(caps).select("company_id", F.col("capability_id").cast("string").alias("term")).join(searched.select("term").distinct(), "term", "left_semi")
    offers = claims.groupBy("company_id").agg(F.array_sort(F.collect_set("term")).alias("offer")).checkpoint(eager=True)
    distinct = offers.select("offer").distinct()
    matched = distinct.select("offer", F.explode("offer").alias("term")).join(searched, "term").groupBy("offer").agg(F.collect_set(F.struct("asked", "n")).alias("searches"))
    n_searches = matched.select("offer", F.aggregate("searches", F.lit(0).cast("long"), lambda total, s: total + s["n"]).alias("n_searches"))
    n_buyers = count_meeting(distinct.select(F.array("offer").alias("needs")), buyers).select(F.get("needs", F.lit(0)).alias("offer"), F.col("n").alias("n_buyers"))

    n_leads = within(leads).groupBy("company_id").agg(F.count("id").alias("n_leads"))
    found = live(firms).select(F.col("id").alias("company_id")).join(offers, "company_id", "left")
    found = left_join_present(left_join_present(found, n_searches, "offer"), n_buyers, "offer").join(n_leads, "company_id", "left")
    return found.select("company_id", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in ("n_searches", "n_buyers", "n_leads")])
