"""Certificates in the controlled spelling, the web pages behind each supplier's data, and searchable profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.operators import merge
from sourcemill.operators.identity import audit_diff
from sourcemill.operators.search import current_certifications, live
from sourcemill.operators.table_ops import touch_updated

# The controlled certificate types.
CERTIFICATE_TYPES = (
    "ISO_9001 IATF_16949 AS9100 ISO_13485 ASME_U ASME_U2 ASME_S NB_R ASME_IX UL508A UL_RECOGNIZED IPC_JSTD001 IEC_61439 "
    "ATEX_IECEX PED_CE FDA_REG NADCAP"
).split()


def letters_and_digits(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))


def controlled_type(name: Column) -> Column:
    """The controlled spelling of a certificate type, which it matches when only its letters and digits count; else NULL."""
    known = F.create_map(*[F.lit(x) for name in CERTIFICATE_TYPES for x in (name.replace("_", ""), name)])
    return F.try_element_at(known, letters_and_digits(name))


def certificate_types(certs: DataFrame) -> DataFrame:
    """(id, cert_type, is_listed, changed): each certificate's type in the controlled spelling; a type without
    one stays as it is."""
    found = controlled_type(F.col("cert_type"))
    return certs.select("id", F.coalesce(found, "cert_type").alias("cert_type"), found.isNotNull().alias("is_listed"), F.coalesce(found != F.col("cert_type"), F.lit(False)).alias("changed"))


def with_certificate_types(certs: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The certificates in the controlled spelling, changed ones stamped as updated, and one audit row for each of those."""
    types = certificate_types(certs)
    stamped = touch_updated(certs, types.filter("changed"), ["id"], as_of)
    rewritten = stamped.withColumn("cert_type", F.coalesce(controlled_type(F.col("cert_type")), "cert_type"))
    rewritten = rewritten.select(*[F.col(field.name).cast(field.dataType) for field in certs.schema])
    return rewritten, audit_diff(certs, rewritten, "id", ["cert_type"], "firm_certs", "certificate_types")


def unlisted_types(certs: DataFrame) -> DataFrame:
    """(cert_type, certificates): the types without a controlled spelling, most frequent first."""
    unlisted = certificate_types(certs).filter("not is_listed").groupBy("cert_type").agg(F.count("id").alias("certificates"))
    return unlisted.orderBy(F.col("certificates").desc(), "cert_type")


def source_tables(pairs: DataFrame, known: DataFrame | None, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The table of sources, one row and id per URL, and the links (company_id, source_id), from the result of ``supplier_sources``.

    Sources in ``known``, the table of the run before, keep their ids.
    """
    urls = pairs.select("url", "source_type", "companies_found").distinct()
    sources, _ = merge.upsert(known, urls, keys=["url"], seq=["source_type"], stamp=("updated_at", as_of))
    sources = sources.select("id", "url", "source_type", "companies_found", "updated_at").checkpoint(eager=True)
    return sources, pairs.join(sources.select("url", F.col("id").alias("source_id")), "url").select("company_id", "source_id")


def supplier_sources(firms: DataFrame, caps: DataFrame, certs: DataFrame) -> DataFrame:
    """(company_id, url, source_type, companies_found): the pages that live suppliers, and their live claims and
    certificates, name as their source."""

    def links(rows: DataFrame, company: str, url: str, rank: int) -> DataFrame:
        trimmed = F.regexp_replace(F.col(url), r"(?U)^\s+|\s+$", "")
        return live(rows).select(F.col(company).alias("company_id"), trimmed.alias("url"), F.lit(rank).alias("rank")).filter("url != ''")

    known = live(firms).select(F.col("id").alias("company_id"))
    later = links(certs, "company_id", "certificate_url", 1).union(links(caps, "company_id", "evidence_url", 2)).join(known, "company_id", "left_semi")
    pairs = links(firms, "id", "source_url", 0).union(later).groupBy("company_id", "url").agg(F.min("rank").alias("rank"))
    urls = pairs.groupBy("url").agg(F.min("rank").alias("rank"), F.count("company_id").alias("companies_found"))
    kind = F.when(F.col("rank") == 0, "directory_listing").when(F.col("rank") == 1, "cert_registry").otherwise("company_website")
    return pairs.drop("rank").join(urls, "url").select("company_id", "url", kind.alias("source_type"), "companies_found")


def supplier_profiles(firms: DataFrame, sites: DataFrame, caps: DataFrame, terms: DataFrame, certs: DataFrame, as_of: dt.date) -> DataFrame:
    """One searchable row per live supplier: name, country, place of the primary site, number of sites, and the sorted
    names of its capabilities and current certificates. What a supplier lacks is an empty list, zero sites or no place."""

    def names(rows: DataFrame, column: str, as_name: str) -> DataFrame:
        return rows.groupBy("company_id").agg(F.array_sort(F.collect_set(column)).alias(as_name))

    main = F.min_by(F.struct("city", "geo_cluster"), F.when(F.col("is_primary"), F.col("id")))
    places = live(sites).groupBy("company_id").agg(F.count("id").alias("n_sites"), main.alias("main"))
    claimed = live(caps).join(terms.select(F.col("pos").cast("long").alias("capability_id"), "name"), "capability_id")
    profiles = live(firms).select(F.col("id").alias("company_id"), "legal_name", "country")
    for found in (places, names(claimed, "name", "capabilities"), names(current_certifications(certs, as_of), "cert_type", "certifications")):
        profiles = profiles.join(found, "company_id", "left")
    none = F.array().cast("array<string>")
    return profiles.select(
        F.col("company_id").alias("id"),
        "legal_name",
        "country",
        "main.city",
        "main.geo_cluster",
        F.coalesce("n_sites", F.lit(0).cast("long")).alias("n_sites"),
        F.coalesce("capabilities", none).alias("capabilities"),
        F.coalesce("certifications", none).alias("certifications"),
    )
