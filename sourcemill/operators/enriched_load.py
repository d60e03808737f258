"""Loading enriched companies from the queue into the supplier tables.

A queue row counts by its newest extraction run. Rows that share a website domain are one company, which is an existing
live firm if one has that domain, and a new firm otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.operators import merge
from sourcemill.operators.identity import normalise_name, website_domain
from sourcemill.operators.search import live
from sourcemill.operators.supply_records import controlled_type

# The queue status that a run's gate result leads to.
STATUS_AFTER = {"passed": "enriched", "below_threshold": "low_confidence", "no_signal": "no_signal", "parse_failed": "failed", "api_error": "failed"}


def queue_runs(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """Queue rows that have a run, with the gate result and JSON of the newest: a NULL time counts as latest, ties go to the highest id."""
    order = F.struct(F.col("created_at").isNull(), "created_at", "id")
    newest = runs.groupBy(F.col("staging_row_id").alias("id")).agg(F.max_by(F.struct("gate_result", "parsed_capabilities"), order).alias("run"))
    return queue.join(newest, "id").select(*queue.columns, "run.*")


def texts(found: Column, field: str, path: str) -> Column:
    """The texts at ``path`` in each element of a JSON list; none if the list is absent."""
    items = F.try_variant_get(found, f"$.{field}", "array<variant>")
    return F.array_compact(F.transform(items, lambda item: F.try_variant_get(item, path, "string")))


def enriched_companies(queue: DataFrame, runs: DataFrame, terms: DataFrame, firms: DataFrame) -> DataFrame:
    """(queue_id, firm_id, legal_name, country, domain, capability_ids, cert_types): one row per company whose run passed.

    Rows without a country are rejected. ``queue_id`` is the company's first queue row, which names it; ``firm_id`` is
    NULL for a new firm. The lists are sorted, and empty where the runs name nothing known.
    """
    found = F.try_parse_json("parsed_capabilities")
    domain = website_domain(F.col("website"))
    rows = queue_runs(queue, runs).filter("gate_result = 'passed' and country is not null").select(
        "id",
        "company_name",
        F.upper("country").alias("country"),
        domain.alias("domain"),
        F.coalesce(F.concat(F.lit("domain "), domain), F.concat(F.lit("row "), "id")).alias("company"),
        texts(found, "capabilities_passed", "$.term").alias("terms"),
        texts(found, "certifications", "$").alias("certs"),
    )
    claimable = terms.filter(F.col("expands_to").isNull()).select(F.col("name").alias("term"), "pos")
    capabilities = (
        rows.select("company", F.explode("terms").alias("term")).join(claimable, "term").groupBy("company").agg(F.array_sort(F.collect_set("pos")).alias("capability_ids"))
    )
    held = F.coalesce(controlled_type(F.col("cert")), "cert")
    certificates = rows.select("company", F.explode("certs").alias("cert")).groupBy("company").agg(F.array_sort(F.collect_set(held)).alias("cert_types"))
    companies = rows.groupBy("company").agg(
        F.min("id").alias("queue_id"), F.min_by(F.struct("company_name", "country"), "id").alias("first"), F.min("domain").alias("domain")
    )
    known = live(firms).select("id", website_domain(F.col("website")).alias("domain")).groupBy("domain").agg(F.min("id").alias("firm_id"))
    return (
        companies.join(known, "domain", "left")
        .join(capabilities, "company", "left")
        .join(certificates, "company", "left")
        .select(
            "queue_id",
            "firm_id",
            F.col("first.company_name").alias("legal_name"),
            "first.country",
            "domain",
            F.coalesce("capability_ids", F.array().cast("array<int>")).alias("capability_ids"),
            F.coalesce("cert_types", F.array().cast("array<string>")).alias("cert_types"),
        )
    )


def with_firm_ids(companies: DataFrame, firms: DataFrame, loaded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(companies that all have a firm_id, new firms). ``loaded`` gives the (queue_id, firm_id) of earlier loads, so that a
    company without a website does not become a firm again."""
    if loaded is not None:
        earlier = loaded.select("queue_id", F.col("firm_id").alias("_earlier"))
        companies = companies.join(earlier, "queue_id", "left").withColumn("firm_id", F.coalesce("firm_id", "_earlier")).drop("_earlier")
    companies = companies.checkpoint(eager=True)
    fresh = merge.assign_ids(firms, companies.filter("firm_id is null").drop("firm_id"), order_by=["queue_id"]).checkpoint(eager=True)
    new_firms = fresh.select("id", "legal_name", normalise_name(F.col("legal_name")).alias("name_normalized"), "domain", F.col("domain").alias("website"), "country", F.lit("unclaimed").alias("claim_status"))
    return companies.filter("firm_id is not null").unionByName(fresh.withColumnRenamed("id", "firm_id")), new_firms


def missing_records(companies: DataFrame, sites: DataFrame, caps: DataFrame, certs: DataFrame) -> dict[str, DataFrame]:
    """The primary sites, capability claims and certificates that the companies' firms do not have yet, with new ids."""
    firm = F.col("firm_id").alias("company_id")
    site = companies.groupBy(firm).agg(F.min_by(F.struct(F.col("legal_name").alias("name"), "country"), "queue_id").alias("s"))
    wanted = {
        "firm_sites": (sites, site.select("company_id", "s.*", F.lit(True).alias("is_primary")), live(sites).filter("is_primary"), ["company_id"]),
        "firm_caps": (
            caps,
            companies.select(firm, F.explode(F.col("capability_ids").cast("array<long>")).alias("capability_id")).distinct().withColumn("evidence_type", F.lit("website_claim")),
            live(caps).filter("facility_id is null"),
            ["company_id", "capability_id"],
        ),
        "firm_certs": (certs, companies.select(firm, F.explode("cert_types").alias("cert_type")).distinct(), live(certs), ["company_id", "cert_type"]),
    }
    return {name: merge.assign_ids(table, rows.join(held.select(*keys), keys, "left_anti"), order_by=keys) for name, (table, rows, held, keys) in wanted.items()}


def queue_after(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """The queue with each row's status set from its newest run; rows without a run, or without a known result, keep theirs."""
    results = queue_runs(queue.select("id"), runs).select("id", "gate_result")
    after = F.create_map(*[F.lit(x) for pair in STATUS_AFTER.items() for x in pair])
    status = F.coalesce(F.try_element_at(after, F.col("gate_result")), "enrichment_status")
    return queue.join(results, "id", "left").withColumn("enrichment_status", status).select(*queue.columns)


def rejected_rows(queue: DataFrame, runs: DataFrame) -> DataFrame:
    """(id, company_name, reason): queue rows whose run passed but which cannot be loaded."""
    return queue_runs(queue, runs).filter("gate_result = 'passed' and country is null").select("id", "company_name", F.lit("country_missing").alias("reason"))
