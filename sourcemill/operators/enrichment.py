"""Enrichment data work: queue inputs, crawl freshness, pricing, gating and tagging.

The model call itself is outside this library; these jobs prepare its inputs
and check, price and summarise its outputs. Vocabulary lookups join on exact
names or token n-grams, and the vocabulary side is small enough for Spark to
broadcast by its measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sourcemill.functions.times import moment
from sourcemill.functions import jsonx
from sourcemill.functions.text import word_runs
from sourcemill.operators.table_ops import left_join_present

MICROS_PER_DAY = 86_400_000_000
PASS_CONFIDENCE = 0.7
BELOW_CONFIDENCE = 0.5
KEPT_GATES = ("parse_failed", "api_error")


def stale_sources(cache: DataFrame, as_of: dt.datetime, interval_days: int = 30) -> DataFrame:
    """Per cached URL: stale when never fetched, past the interval, or not fetched successfully.

    ``age_days`` is the whole number of days from the fetch to the as-of time, rounded down.
    """
    as_of_col = moment(as_of).cast("timestamp")
    diff = F.unix_micros(as_of_col) - F.unix_micros(F.col("fetched_at"))
    age = ((diff - F.pmod(diff, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    due = F.col("fetched_at") + F.make_dt_interval(F.lit(interval_days)) <= as_of_col
    status_bad = F.coalesce(F.col("fetch_status") != F.lit("ok"), F.lit(True))
    return cache.select(
        "url",
        (F.col("fetched_at").isNull() | due | status_bad).alias("is_stale"),
        age.alias("age_days"),
    )


def enrichment_inputs(queue: DataFrame, cache: DataFrame) -> DataFrame:
    """Pending queue rows with their cached site text and which inputs were present.

    The cache joins on the exact website text; only successful fetches with
    text count. Staging text and site text are joined by a blank line.
    """
    usable = cache.filter(F.col("markdown").isNotNull() & (F.col("fetch_status") == F.lit("ok"))).select(
        F.col("url").alias("website"), "markdown"
    )
    pending = queue.filter(F.col("enrichment_status") == F.lit("pending")).select("id", "website", "staging_text")
    joined = left_join_present(pending, usable, "website")
    text = F.concat_ws("\n\n", F.col("staging_text"), F.col("markdown"))
    return joined.select(
        "id",
        F.when(F.col("staging_text").isNull() & F.col("markdown").isNull(), F.lit(None).cast("string"))
        .otherwise(text)
        .alias("input_text"),
        F.coalesce(F.col("staging_text").isNotNull() & (F.col("staging_text") != F.lit("")), F.lit(False)).alias(
            "has_staging_text"
        ),
        F.col("markdown").isNotNull().alias("has_website_crawl"),
    )


def enrichment_plan(queue: DataFrame, cache: DataFrame, runs: DataFrame, prompt_version: str) -> DataFrame:
    """(id, reason, last_run_id): the queued companies with a text that need a model run.

    The last run decides: there is none, it failed, it used another prompt, or the site text is newer than it. Companies
    whose run is in progress are left out.
    """
    sites = cache.filter(F.col("markdown").isNotNull() & (F.col("fetch_status") == "ok")).select(F.col("url").alias("website"), "fetched_at", F.lit(True).alias("has_site"))
    waiting = queue.filter("enrichment_status != 'in_progress'").select("id", "website", F.col("staging_text").isNotNull().alias("has_text"))
    texts = left_join_present(waiting, sites, "website").filter("has_text or has_site").select("id", "fetched_at")
    # A run without a time counts as the latest.
    newest = F.max_by(F.struct("id", "gate_result", "prompt_version", "created_at"), F.struct(F.col("created_at").isNull(), "created_at", "id"))
    last = runs.groupBy(F.col("staging_row_id").alias("row_id")).agg(newest.alias("last"))
    reason = (
        F.when(F.col("last.id").isNull(), "never_run")
        .when(F.col("last.gate_result").isNull() | F.col("last.gate_result").isin(*KEPT_GATES), "failed")
        .when(~F.col("last.prompt_version").eqNullSafe(prompt_version), "other_prompt")
        .when(F.col("fetched_at") > F.col("last.created_at"), "new_text")
    )
    planned = texts.join(last, texts["id"] == last["row_id"], "left")
    return planned.select("id", reason.alias("reason"), F.col("last.id").alias("last_run_id")).filter("reason is not null")


# Prices in USD per million tokens: model, input price, output price.
MODEL_PRICES = [
    ("model_a", "0.15", "0.60"),
    ("model_b", "0.03", "0.15"),
    ("model_c", "0.80", "3.20"),
]
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("input_per_m", T.DecimalType(10, 4), False),
        T.StructField("output_per_m", T.DecimalType(10, 4), False),
    ]
)


def price_table(spark: SparkSession, prices: list[tuple[str, str, str]] = MODEL_PRICES) -> DataFrame:
    from decimal import Decimal

    return spark.createDataFrame([(m, Decimal(i), Decimal(o)) for m, i, o in prices], PRICE_SCHEMA)


def price_runs(runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost of each run from its tokens; unknown model or token count gives NULL cost and 'pricing_unknown'.

    Reasoning tokens are already inside output tokens and cache tokens are
    ignored.
    """
    joined = runs.select("id", "model", "input_tokens", "output_tokens", "gate_result_note").join(
        prices, "model", "left"
    )
    raw = (
        F.col("input_tokens").cast("decimal(20,0)") * F.col("input_per_m")
        + F.col("output_tokens").cast("decimal(20,0)") * F.col("output_per_m")
    ) / F.lit(1_000_000)
    cost = raw.cast("decimal(12,8)")
    return joined.select(
        "id",
        cost.alias("cost_usd"),
        F.when(cost.isNull(), F.lit("pricing_unknown")).otherwise(F.col("gate_result_note")).alias("gate_result_note"),
    )


def _assignments(runs: DataFrame) -> DataFrame:
    """(id, term, quoted, confidence) of each assignment; ``quoted`` tells whether its quote occurs in the input text."""
    doc = F.try_parse_json(F.col("parsed_capabilities"))

    def items(field: str) -> Column:
        return F.coalesce(F.try_variant_get(doc, f"$.{field}", "array<variant>"), F.array().cast("array<variant>"))

    def checked(item: Column) -> Column:
        quoted = F.instr(F.col("input_text"), F.try_variant_get(item, "$.quote", "string")) > 0
        return F.struct(
            F.try_variant_get(item, "$.term", "string").alias("term"),
            F.coalesce(quoted, F.lit(False)).alias("quoted"),
            jsonx.number(item, "$.confidence", "decimal(20,10)").alias("confidence"),
        )

    every = F.concat(items("capabilities_passed"), items("capabilities_below"))
    return runs.select("id", F.inline(F.transform(every, checked)))


def gate_assignments(runs: DataFrame, claimable_names: DataFrame) -> DataFrame:
    """Re-gate each run from its assignments.

    An assignment passes with a claimable term, a verbatim quote and
    confidence of at least 0.7, is below with the first two and at least 0.5,
    and is unmatched otherwise. A run passes if any assignment passes, is
    below threshold if any is below, else has no signal; parse failures and
    API errors keep their gate.
    """
    names = claimable_names.select(F.col("name").alias("term")).distinct().withColumn("_claimable", F.lit(True))
    graded = _assignments(runs).join(names, "term", "left")
    grounded = F.coalesce(F.col("_claimable"), F.lit(False)) & F.col("quoted")
    bucket = (
        F.when(grounded & (F.col("confidence") >= F.lit(PASS_CONFIDENCE)), "passed")
        .when(grounded & (F.col("confidence") >= F.lit(BELOW_CONFIDENCE)), "below")
        .otherwise("unmatched")
    )
    counts = (
        graded.withColumn("bucket", bucket)
        .groupBy("id")
        .agg(
            F.count_if(F.col("bucket") == "passed").alias("n_passed"),
            F.count_if(F.col("bucket") == "below").alias("n_below"),
            F.count_if(F.col("bucket") == "unmatched").alias("n_unmatched"),
        )
    )
    n_passed = F.coalesce(F.col("n_passed"), F.lit(0)).cast("int")
    n_below = F.coalesce(F.col("n_below"), F.lit(0)).cast("int")
    gate = (
        F.when(F.col("gate_result").isin(*KEPT_GATES), F.col("gate_result"))
        .when(n_passed > 0, "passed")
        .when(n_below > 0, "below_threshold")
        .otherwise("no_signal")
    )
    return runs.select("id", "gate_result").join(counts, "id", "left").select(
        "id",
        n_passed.alias("n_passed"),
        n_below.alias("n_below"),
        F.coalesce(F.col("n_unmatched"), F.lit(0)).cast("int").alias("n_unmatched"),
        gate.alias("gate"),
    )


# A token with the characters between it and the token before.
SPACED_TOKEN = r"[^\p{L}\p{N}]*[\p{L}\p{N}]+"
LEADING_GAP = r"^[^\p{L}\p{N}]+"
CHUNK_TOKENS = 256


def _token(spaced: Column) -> Column:
    return F.lower(F.regexp_replace(spaced, LEADING_GAP, ""))


def token_windows(texts: DataFrame, width: int) -> DataFrame:
    """(id, at, window): for every token of ``text``, its number and the ``width`` tokens from there on, each with its gap.

    A text is first cut into chunks, which overlap by less than a window, so that the work grows with its length only.
    """
    spaced = texts.select("id", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPACED_TOKEN), 0).alias("tokens"))
    chunk_starts = F.sequence(F.lit(0), F.size("tokens"), F.lit(CHUNK_TOKENS))
    chunks = F.transform(chunk_starts, lambda at: F.struct(at.alias("start"), F.slice("tokens", at + 1, CHUNK_TOKENS + width - 1).alias("tokens")))
    chunk = spaced.select("id", F.inline(chunks))
    places = F.slice(F.sequence(F.lit(0), F.lit(CHUNK_TOKENS)), 1, F.least(F.size("tokens"), F.lit(CHUNK_TOKENS)))
    windows = F.transform(places, lambda i: F.struct((F.col("start") + i).alias("at"), F.slice("tokens", i + 1, width).alias("window")))
    return chunk.select("id", F.inline(windows))


def tag_capabilities(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Claimable terms found in queue text, with the first matched words as evidence.

    ``texts`` has (id, text); ``phrases`` has (term, phrase). A phrase matches where its lower-cased tokens follow each other
    in the text. Only tokens that a phrase begins with are looked at further. The evidence is the text from the first
    character of the earliest match to its last; of several matches there, the longest.
    """
    wanted = phrases.select("term", F.transform(word_runs(F.col("phrase")), F.lower).alias("words")).filter(F.size("words") > 0).distinct()
    # One number from the phrase table: the longest phrase in tokens.
    longest = wanted.select(F.max(F.size("words"))).first()[0] or 1
    begun = token_windows(texts, longest).withColumn("head", _token(F.element_at("window", 1)))
    found = begun.join(wanted.withColumn("head", F.element_at("words", 1)), "head").withColumn("match", F.slice("window", 1, F.size("words")))
    found = found.filter(F.transform("match", _token) == F.col("words"))
    quote = F.regexp_replace(F.array_join("match", ""), LEADING_GAP, "")
    first = F.min(F.struct("at", (-F.size("words")).alias("length"), quote.alias("quote")))
    return found.groupBy("id", "term").agg(first.alias("first"), F.count("at").alias("n_matches")).select("id", "term", "first.quote", "n_matches")
