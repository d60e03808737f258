"""Comparison of extraction models on yield, cost and disagreement.

Runs are logged one row per model call; re-runs add rows. The comparison
keeps each company's newest run per model, restricts to the companies every
model processed, and then either summarises per model or compares per company.
All steps are one lazy plan: a join to the queue, a window for the newest run,
a scalar subquery for the model count, and one aggregate per model or company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GATES = ("passed", "below_threshold", "no_signal", "parse_failed", "api_error")
LIST_FIELDS = {
    "n_passed": "capabilities_passed",
    "n_below": "capabilities_below",
    "n_unmatched": "unmatched_claims",
}


def json_list_length(parsed: Column, field: str) -> Column:
    """Length of a JSON list field; a missing key, NULL or non-list counts as 0."""
    items = F.try_variant_get(parsed, f"$.{field}", "array<variant>")
    return F.coalesce(F.size(items), F.lit(0))


def enrichment_analysis(runs: DataFrame, batch: DataFrame) -> DataFrame:
    """Each run with its queued company and the counts of its JSON lists.

    The join is on the queue row id alone; runs whose row id has no queue row
    drop out. The JSON document is parsed once per row into a variant.
    """
    parsed = F.try_parse_json(F.col("parsed_capabilities"))
    enriched = runs.withColumn("_parsed", parsed).withColumns(
        {name: json_list_length(F.col("_parsed"), field) for name, field in LIST_FIELDS.items()}
    )
    enriched = enriched.withColumn(
        "company_type", F.try_variant_get(F.col("_parsed"), "$.company_type", "string")
    ).withColumn(
        "passed_terms",
        F.array_sort(
            F.filter(
                F.transform(
                    F.coalesce(
                        F.try_variant_get(F.col("_parsed"), "$.capabilities_passed", "array<variant>"),
                        F.array().cast("array<variant>"),
                    ),
                    lambda item: F.try_variant_get(item, "$.term", "string"),
                ),
                lambda term: term.isNotNull(),
            )
        ),
    ).drop("_parsed")
    queue = batch.select(F.col("id").alias("_queue_id"), "company_name")
    return enriched.join(queue, enriched["staging_row_id"] == queue["_queue_id"], "inner").drop("_queue_id")


def latest_runs(view: DataFrame, prompt_version: str = "v2") -> DataFrame:
    """Newest run per (company name, model) for one prompt version.

    The prompt filter comes first. A NULL model is a group of its own, a NULL
    creation time counts as the newest, and ties go to the highest run id.
    """
    order = Window.partitionBy("company_name", "model").orderBy(
        F.col("created_at").desc_nulls_first(), F.col("id").desc()
    )
    return (
        view.filter(F.col("prompt_version") == F.lit(prompt_version))
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def cohort_runs(view: DataFrame, prompt_version: str = "v2") -> DataFrame:
    """The newest runs of the companies whose newest runs cover every distinct non-NULL model.

    Every model with a run has a newest run somewhere, so the models are counted before the newest runs are found.
    """
    n_models = view.filter(F.col("prompt_version") == F.lit(prompt_version)).select(F.count_distinct("model")).scalar()
    covered = F.size(F.collect_set("model").over(Window.partitionBy("company_name")))
    return latest_runs(view, prompt_version).withColumn("_models", covered).filter(F.col("_models") == n_models).drop("_models")


def _decimal_mean(col: Column, scale: int, out: str) -> Column:
    """Mean rounded half away from zero to ``scale`` places, computed in decimals."""
    mean = F.avg(col.cast("decimal(30,10)"))
    return F.round(mean, scale).cast(out)


def model_summary(runs: DataFrame, project_to: int = 5400) -> DataFrame:
    """One row per model over cohort runs: volume, gates, yields, tokens and cost."""
    gate_counts = {g: F.count_if(F.col("gate_result") == F.lit(g)).cast("bigint").alias(g) for g in GATES}
    total = F.sum("cost_usd").cast("decimal(26,8)")
    priced = F.count("cost_usd").cast("decimal(12,0)")
    return runs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_companies"),
        *gate_counts.values(),
        F.count("gate_result_note").alias("rows_with_note"),
        _decimal_mean(F.col("n_passed"), 2, "decimal(10,2)").alias("avg_passed"),
        _decimal_mean(F.col("n_below"), 2, "decimal(10,2)").alias("avg_below"),
        _decimal_mean(F.col("n_unmatched"), 2, "decimal(10,2)").alias("avg_unmatched"),
        _decimal_mean(F.col("input_tokens"), 0, "bigint").alias("avg_input_tokens"),
        _decimal_mean(F.col("output_tokens"), 0, "bigint").alias("avg_output_tokens"),
        _decimal_mean(F.col("reasoning_tokens"), 0, "bigint").alias("avg_reasoning_tokens"),
        F.round(F.try_divide(total, priced), 8).cast("decimal(20,8)").alias("avg_cost_usd"),
        F.round(F.sum("cost_usd"), 6).cast("decimal(20,6)").alias("total_cost_usd"),
        F.round(F.try_divide(total * F.lit(project_to), priced), 2).cast("decimal(20,2)").alias(f"projected_{project_to}_usd"),
        F.count_if(F.col("cost_usd").isNull()).cast("bigint").alias("cost_unknown_rows"),
    )


def with_contested_terms(companies: DataFrame) -> DataFrame:
    """Replace the columns ``terms`` (all terms of a company's runs) and ``n_runs`` by ``n_contested_terms``.

    Equal terms lie together once sorted, so the places where a term ends tell how often it occurs.
    """
    ends = F.filter(F.transform("terms", lambda term, i: F.when(~term.eqNullSafe(F.get("terms", i + 1)), i + 1)), lambda i: i.isNotNull())
    times = F.transform("ends", lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.lit(0)))
    contested = F.size(F.filter(times, lambda n: n != F.col("n_runs"))).cast("bigint")
    return companies.withColumn("terms", F.array_sort("terms")).withColumn("ends", ends).withColumn("n_contested_terms", contested).drop("terms", "ends", "n_runs")


def run_terms() -> dict[str, Column]:
    """The aggregates that ``with_contested_terms`` needs."""
    return {"terms": F.flatten(F.collect_list("passed_terms")), "n_runs": F.count(F.lit(1))}


def contested_terms(runs: DataFrame) -> DataFrame:
    """Per company, the number of terms whose occurrences differ from its run count.

    Occurrences are counted over all of the company's passed-term lists, so a
    term listed twice by one model and never by another is not contested.
    """
    return with_contested_terms(runs.groupBy("company_name").agg(*[value.alias(name) for name, value in run_terms().items()]))


def side_by_side_entry() -> Column:
    """'gate|n_passed|company_type|cost|terms' text for one run; NULL parts print empty."""
    parts = [
        F.coalesce(F.col("gate_result"), F.lit("")),
        F.size("passed_terms").cast("string"),
        F.coalesce(F.col("company_type"), F.lit("")),
        F.coalesce(F.col("cost_usd").cast("string"), F.lit("")),
        F.array_join("passed_terms", ","),
    ]
    return F.concat_ws("|", *parts)


def model_disagreement(runs: DataFrame) -> DataFrame:
    """Per cohort company: distinct gates, types and pass counts, contested terms, and a per-model map."""
    per_company = runs.groupBy("company_name").agg(
        F.size(F.collect_set("model")).cast("bigint").alias("n_models"),
        F.size(F.collect_set("gate_result")).cast("bigint").alias("n_gates"),
        # A NULL company type is a value of its own.
        F.size(F.collect_set(F.coalesce(F.col("company_type"), F.lit("\u0000null")))).cast("bigint").alias("n_types"),
        F.size(F.collect_set(F.size("passed_terms"))).cast("bigint").alias("n_pass_counts"),
        *[value.alias(name) for name, value in run_terms().items()],
        F.map_from_entries(
            F.array_sort(
                F.collect_list(
                    F.when(F.col("model").isNotNull(), F.struct(F.col("model"), side_by_side_entry()))
                )
            )
        ).alias("by_model"),
    )
    return (
        with_contested_terms(per_company)
        .select("company_name", "n_models", "n_gates", "n_types", "n_pass_counts", "n_contested_terms", "by_model")
        .orderBy(
            F.col("n_gates").desc(),
            F.col("n_contested_terms").desc(),
            F.col("n_pass_counts").desc(),
            F.col("company_name").asc(),
        )
    )
