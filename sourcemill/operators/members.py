"""Member-list pages into the staging member table keyed on registration number.

Pages run from 1 to the page count shown on page 1, and stop before the first
page that parses but has no cards; unusable fetches are skipped and reported.
The registration number is split off the card name in the JVM with a single
``aggregate`` over the name's characters, scanning from the end with a
parenthesis depth counter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.operators import merge, pages

WS_STRIP = r"(?U)^\s+|\s+$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, WS_STRIP, "")


def looks_like_registration(inner: Column) -> Column:
    """A registration starts with a digit, or has one to four ASCII letters, an
    optional space and a digit, with no '/' or '.' anywhere."""
    starts_digit = inner.rlike(r"(?U)^\d")
    letter_form = ~inner.contains("/") & ~inner.contains(".") & inner.rlike(r"(?U)^[A-Za-z]{1,4}\s?\d")
    return F.coalesce((F.length(inner) > 0) & (starts_digit | letter_form), F.lit(False))


def _matching_open(name: Column) -> Column:
    """1-based position of the '(' that balances the final ')', or 0 when there is none."""
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("at"))

    def step(acc: Column, i: Column) -> Column:
        ch = F.substring(name, i, F.lit(1))
        opening = ch == F.lit("(")
        closing = ch == F.lit(")")
        depth = F.when(acc["at"] > 0, acc["depth"]).when(closing, acc["depth"] + 1).when(opening, acc["depth"] - 1).otherwise(acc["depth"])
        found = F.when(acc["at"] > 0, acc["at"]).when(opening & (acc["depth"] - 1 == 0), i).otherwise(F.lit(0))
        return F.struct(depth.alias("depth"), found.alias("at"))

    return F.aggregate(F.sequence(F.length(name), F.lit(1), F.lit(-1)), start, step)["at"]


def with_registration(df: DataFrame, raw_col: str) -> DataFrame:
    """Add company_name and registration_no split from a card name.

    The stripped name must end in ')'. The last balanced parenthesised group
    is the registration if it looks like one; one redundant outer pair of
    parentheses is removed first when what is inside still looks like one.
    Otherwise the result is the stripped name and NULL. Each step is its own
    projection so the character scan runs once per name.
    """
    staged = df.withColumn("_name", _strip(F.col(raw_col)))
    staged = staged.withColumn(
        "_at", F.when(F.col("_name").endswith(")"), _matching_open(F.col("_name"))).otherwise(F.lit(0))
    )
    n = F.length("_name")
    staged = staged.withColumn("_inner", _strip(F.substring(F.col("_name"), F.col("_at") + 1, n - F.col("_at") - 1)))
    inner = F.col("_inner")
    unwrapped = _strip(F.substring(inner, F.lit(2), F.length(inner) - 2))
    wrapped = inner.startswith("(") & inner.endswith(")") & (F.length(inner) >= 2)
    staged = staged.withColumn("_candidate", F.when(wrapped & looks_like_registration(unwrapped), unwrapped).otherwise(inner))
    ok = (F.col("_at") > 0) & looks_like_registration(F.col("_candidate"))
    return staged.withColumn("_ok", ok).select(
        *df.columns,
        F.when(F.col("_ok"), _strip(F.substring(F.col("_name"), F.lit(1), F.col("_at") - 1))).otherwise(F.col("_name")).alias("company_name"),
        F.when(F.col("_ok"), F.col("_candidate")).alias("registration_no"),
    )


@dataclass
class MemberRun:
    """Everything one member ingest produces."""

    cards: DataFrame  # accepted cards in page order: page_no, pos, registration_no, fields
    rejected_cards: DataFrame  # cards without a registration: page_no, pos, raw_name
    failed_pages: DataFrame  # page_no, path, reason of skipped pages within the cutoff
    parsed_pages: DataFrame  # page_no of pages parsed within the cutoff


def member_facts(dir_pages: DataFrame) -> DataFrame:
    """Member-list fetches as read: one row per card (or one per page without cards) with
    page_no, path, fetched_at, reason, total_pages, pos and the card fields."""
    reason = pages.failure_reason(F.col("html"))
    member_pages = dir_pages.filter(F.col("kind") == F.lit("member_list"))
    read = member_pages.select("page_no", "path", "fetched_at", reason.alias("reason"), pages.member_list(F.when(reason.isNull(), F.col("html"))).alias("_read"))
    each = pages.distinct_files(read).select(
        "page_no", "path", "fetched_at", "reason", "_read.total_pages", "_read.error", F.posexplode_outer("_read.cards").alias("pos", "_card")
    )
    return each.select("*", "_card.*").drop("_card")


def extract_members(dir_pages: DataFrame) -> MemberRun:
    """Apply the page cutoff and split every card of the pages inside it."""
    return members_from_cards(member_facts(dir_pages))


def members_from_cards(facts: DataFrame) -> MemberRun:
    """The member run from parsed fetches: the newest fetch per page number counts."""
    newest = facts.groupBy("page_no").agg(F.max(F.struct("fetched_at", "path")).alias("_n")).select(
        "page_no", F.col("_n.fetched_at").alias("fetched_at"), F.col("_n.path").alias("path")
    )
    per_page = facts.join(newest, ["page_no", "fetched_at", "path"], "left_semi")
    # Parsed cards feed several results; write them once so the HTML is parsed once.
    per_page = per_page.withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(F.col("error").isNotNull(), F.concat(F.lit("parse_error: "), F.col("error"))))
    ).checkpoint(eager=True)
    page_summary = per_page.groupBy("page_no", "path").agg(
        F.first("reason", ignorenulls=True).alias("reason"),
        F.count("pos").alias("n_cards"),
        F.max("total_pages").alias("total_pages"),
    )
    total = page_summary.filter(F.col("page_no") == 1).select(F.max("total_pages")).scalar()
    first_empty = page_summary.filter(F.col("reason").isNull() & (F.col("n_cards") == 0) & (F.col("page_no") >= 1)).select(F.min("page_no")).scalar()
    inside = (F.col("page_no") >= 1) & (total.isNull() | (F.col("page_no") <= total)) & (first_empty.isNull() | (F.col("page_no") < first_empty))
    kept_pages = page_summary.filter(inside).checkpoint(eager=True)
    cards = (
        per_page.filter(F.col("reason").isNull() & F.col("pos").isNotNull())
        .join(kept_pages.select("page_no"), "page_no", "left_semi")
    )
    # Split cards feed the merge, the rejects and the summary: keep them once.
    cards = with_registration(cards, "raw_name").checkpoint(eager=True)
    accepted = cards.filter(F.col("registration_no").isNotNull()).select(
        "page_no",
        "pos",
        pages.strip_nul(F.col("registration_no")).alias("registration_no"),
        pages.strip_nul(F.col("company_name")).alias("company_name"),
        pages.strip_nul(F.col("phone")).alias("phone"),
        pages.strip_nul(F.col("address")).alias("address"),
        pages.strip_nul(F.col("website")).alias("website"),
        F.col("path").alias("raw_html_path"),
        F.to_json(F.struct(pages.strip_nul(F.col("raw_name")).alias("raw_name"), pages.strip_nul(F.col("raw_html")).alias("raw_html"), F.col("page_no").alias("page"))).alias("raw"),
    )
    rejected = cards.filter(F.col("registration_no").isNull()).select("page_no", "pos", "raw_name")
    failed = kept_pages.filter(F.col("reason").isNotNull()).select("page_no", "path", "reason")
    parsed_ok = kept_pages.filter(F.col("reason").isNull()).select("page_no")
    return MemberRun(cards=accepted, rejected_cards=rejected, failed_pages=failed, parsed_pages=parsed_ok)


MEMBER_COLUMNS = ["registration_no", "company_name", "phone", "address", "website", "raw_html_path", "enrichment_status", "id"]


def last_cards(cards: DataFrame) -> DataFrame:
    """One card per registration_no: the last in page order."""
    order = ["page_no", "pos"]
    last = cards.groupBy("registration_no").agg(F.max_by(F.struct(*[c for c in cards.columns if c != "registration_no"]), F.struct(*order)).alias("card"))
    return last.select("registration_no", "card.*")


def upsert_members(target: DataFrame | None, cards: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Merge cards into the staging member table on registration_no; the last card in page order wins."""
    return merge.upsert(
        target,
        cards,
        keys=["registration_no"],
        seq=["page_no", "pos"],
        keep=("id", "enrichment_status"),
        defaults={"enrichment_status": "pending"},
        stamp=("scraped_at", as_of),
    )


def member_run_stats(run: MemberRun, actions: DataFrame) -> DataFrame:
    """One row: pages, failed page numbers, companies, inserts, updates, rejected cards and coverage."""
    def has(col: str) -> Column:
        return F.count_if(F.col(col).isNotNull() & (F.col(col) != F.lit("")))

    page_counts = run.parsed_pages.agg(F.count(F.lit(1)).alias("pages"))
    failed = run.failed_pages.agg(F.sort_array(F.collect_list(F.col("page_no").cast("int"))).alias("failed_pages"))
    rejected = run.rejected_cards.agg(F.count(F.lit(1)).alias("rejected"))
    acted = actions.agg(
        F.count_if(F.col("action") == "insert").alias("inserts"),
        F.count_if(F.col("action") == "update").alias("updates"),
    )
    cards = run.cards.agg(
        F.count(F.lit(1)).alias("companies"),
        has("phone").alias("with_phone"),
        has("address").alias("with_address"),
        has("website").alias("with_website"),
    )
    # Each side is a single-row aggregate, so these joins pair one row with one row.
    one = F.lit(1)
    row = page_counts.withColumn("_k", one)
    for part in (failed, cards, acted, rejected):
        row = row.join(part.withColumn("_k", one), "_k")
    return row.select(
        F.col("pages").cast("bigint"),
        "failed_pages",
        F.col("companies").cast("bigint"),
        F.col("inserts").cast("bigint"),
        F.col("updates").cast("bigint"),
        F.col("rejected").cast("bigint"),
        F.col("with_phone").cast("bigint"),
        F.col("with_address").cast("bigint"),
        F.col("with_website").cast("bigint"),
    )
