"""Saved directory pages: loading, de-duplication, stubs and raw-HTML extraction.

Links and page labels, which the directory renders verbatim, are read with JVM
regular expressions over the raw HTML. Only profiles and member cards cross to
Python. Pages are read where they are scanned: what is shuffled later is one
narrow row per page, never its HTML.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcemill.operators import page_reader
from sourcemill.session import shuffle_parallelism

# The page readers run in Python workers; shipping their modules with the task
# means that workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(page_reader)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STUB_MARKER = 'http-equiv = "refresh"'
STUB_MAX_CHARS = 500


# Where an archive keeps each kind of page, and the columns that its file names give.
ARCHIVE_LAYOUT = [
    ("category_index", r"^archive/index/[^/]+\.html$", []),
    ("listing", r"^archive/listing/([^/]+)/p(\d+)\.html$", ["category_id", "page_no"]),
    ("profile", r"^archive/profiles/([^/]+)\.html$", ["profile_id"]),
    ("member_list", r"^archive/members/page_(\d+)\.html$", ["page_no"]),
]
READ_TOGETHER = 16 << 20  # bytes of pages that a task holds at the same time


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given by path or URI, and the folder's path there."""
    system, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
    return system, root.rstrip("/")


def archived_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path): every file below ``folder``, relative to it. Hidden files and folders, named with a leading dot or underscore, are left out."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for _ in batches:
            waiting = [root]
            while waiting:
                entries = [e for e in system.get_file_info(fs.FileSelector(waiting.pop())) if not e.base_name.startswith((".", "_"))]
                waiting += [e.path for e in entries if e.type == fs.FileType.Directory]
                paths = [e.path[len(root) + 1 :] for e in entries if e.type == fs.FileType.File]
                yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return spark.range(0, 1, 1, 1).mapInArrow(listed, "path string")


def load_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(path, kind, category_id, page_no, profile_id, html): every file below ``folder``, whole and unchanged.

    Paths are relative to the folder. A file outside the layout has no kind. Empty files count, which Spark's own file
    readers skip. One task lists the names, since an archive can have more files than fit into the driver; all read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)

        def packed(paths: list[str], pages: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(pages, pa.string())], names=["path", "html"])

        for batch in batches:
            paths, pages, held = [], [], 0
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(f"{root}/{path}") as file:
                    page = file.read()
                paths.append(path)
                pages.append(page.decode(errors="replace"))
                held += len(page)
                if held >= READ_TOGETHER:
                    yield packed(paths, pages)
                    paths, pages, held = [], [], 0
            yield packed(paths, pages)

    pages = archived_files(spark, folder).repartition(shuffle_parallelism(spark)).mapInArrow(read, "path string, html string")

    kind, found = F.lit(None).cast("string"), {}
    for name, pattern, columns in ARCHIVE_LAYOUT:
        kind = F.when(F.col("path").rlike(pattern), name).otherwise(kind)
        for group, column in enumerate(columns, 1):
            value = F.nullif(F.regexp_extract("path", pattern, group), F.lit(""))
            found[column] = F.coalesce(found[column], value) if column in found else value
    return pages.select("path", kind.alias("kind"), found["category_id"].alias("category_id"), found["page_no"].try_cast("int").alias("page_no"), found["profile_id"].alias("profile_id"), "html")


def distinct_files(facts: DataFrame) -> DataFrame:
    """One row per (path, fetch time): files listed twice are exact copies."""
    return facts.dropDuplicates(["path", "fetched_at"])


def newest(facts: DataFrame, keys: list[str]) -> DataFrame:
    """The newest fetch per key: greatest fetch time, then greatest path. Exact copies of a file tie, and one stays."""
    row = F.max_by(F.struct(*facts.columns), F.struct("fetched_at", "path"))
    return facts.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(row.alias("_row")).select("_row.*")


def is_stub(html: Column) -> Column:
    """A redirect stub: the refresh marker in a page under 500 characters."""
    return F.coalesce(html.contains(STUB_MARKER) & (F.length(html) < STUB_MAX_CHARS), F.lit(False))


def failure_reason(html: Column) -> Column:
    """Why a fetched page cannot be used, or NULL when it can."""
    return (
        F.when(html.isNull(), "html_missing")
        .when(html == F.lit(""), "html_empty")
        .when(is_stub(html), "redirect_stub")
    )


def page_label(html: Column) -> Column:
    """The keywords meta tag, else the title up to its first vertical bar, stripped; else NULL."""
    keywords = F.nullif(F.regexp_extract(html, r'<meta(?=[^>]*\sname="keywords")[^>]*\scontent="([^"]*)"', 1), F.lit(""))
    title = F.nullif(F.regexp_extract(html, r"<title(?:\s[^>]*)?>([^<|]*)", 1), F.lit(""))
    return F.regexp_replace(F.coalesce(keywords, title), r"(?U)^\s+|\s+$", "")


# The first page of a category, linked by an anchor with any other attributes.
CATEGORY_LINK = r'<a(?=\s)[^>]*\shref="search_category\.php\?id=(\d+)&(?:amp;)?start=0"[^>]*>([^<]*)</a>'


def category_links(pages: DataFrame) -> DataFrame:
    """(path, fetched_at, pos, category_id, label) for every first-page category link.

    The label is the raw link text, stripped, without one trailing "(count)".
    """
    ids = F.regexp_extract_all(F.col("html"), F.lit(CATEGORY_LINK), 1)
    labels = F.regexp_extract_all(F.col("html"), F.lit(CATEGORY_LINK), 2)
    found = pages.select("path", "fetched_at", F.posexplode(F.arrays_zip(ids.alias("id"), labels.alias("raw"))).alias("pos", "m"))
    stripped = F.regexp_replace(F.col("m.raw"), r"(?U)^\s+|\s+$", "")
    label = F.regexp_replace(stripped, r"(?U)\s*\(\d+\)$", "")
    return found.select("path", "fetched_at", "pos", F.col("m.id").alias("category_id"), label.alias("label")).filter(
        F.col("label") != F.lit("")
    )


PROFILE_LINK = r'<a\s[^>]*?href="mem_profile\.php\?id=(\d+)&(?:amp;)?page=(\d+)&(?:amp;)?lang=(\w+)'


def profile_links(pages: DataFrame) -> DataFrame:
    """(path, fetched_at, category_id, page_no, pos, profile_id, page_id, lang) for every
    relative profile link; absolute links do not match."""
    html = F.col("html")
    zipped = F.arrays_zip(
        F.regexp_extract_all(html, F.lit(PROFILE_LINK), 1).alias("profile_id"),
        F.regexp_extract_all(html, F.lit(PROFILE_LINK), 2).alias("page_id"),
        F.regexp_extract_all(html, F.lit(PROFILE_LINK), 3).alias("lang"),
    )
    return pages.select("path", "fetched_at", "category_id", "page_no", F.posexplode(zipped).alias("pos", "m")).select(
        "path", "fetched_at", "category_id", "page_no", "pos", "m.profile_id", "m.page_id", "m.lang"
    )


PAIRS = "pairs array<struct<label: string, value: string>>, error string"
CARDS = (
    "total_pages long, cards array<struct<raw_name: string, phone: string, address: string, website: string, raw_html: string>>, error string"
)
PACKED_PAIRS = pa.struct({"pairs": pa.list_(pa.struct({"label": pa.string(), "value": pa.string()})), "error": pa.string()})
CARD_FIELDS = ("raw_name", "phone", "address", "website", "raw_html")
PACKED_CARDS = pa.struct({"total_pages": pa.int64(), "cards": pa.list_(pa.struct(dict.fromkeys(CARD_FIELDS, pa.string()))), "error": pa.string()})
PACKED_TOGETHER = 64  # pages whose results are Python objects at the same time


def read_pages(html: pa.Array, read, kind: pa.DataType) -> pa.Array:
    """What ``read`` gives for each page, as structs of type ``kind``.

    Results are packed every few pages: as Python objects they take several times the room of the pages.
    """
    parts = [html.slice(at, PACKED_TOGETHER) for at in range(0, len(html), PACKED_TOGETHER)]
    return pa.concat_arrays([pa.array([], kind), *(pa.array([read(page) for page in part.to_pylist()], kind) for part in parts)])


def read_profile(markup: str | None) -> dict:
    pairs, error = attempt(lambda: page_reader.ProfileReader().read(markup).pairs(), markup)
    return {"pairs": None if pairs is None else [{"label": label, "value": value} for label, value in pairs], "error": error}


def read_member_list(markup: str | None) -> dict:
    page, error = attempt(lambda: page_reader.MemberListReader().read(markup), markup)
    return {"total_pages": page.total_pages, "cards": page.named_cards(), "error": error} if page else {"error": error}


def profile_pairs(html: Column) -> Column:
    """(pairs, error): the label/value pairs of a profile page in page order; both NULL for a NULL page."""

    @F.arrow_udf(PAIRS)
    def read(batch: pa.Array) -> pa.Array:
        return read_pages(batch, read_profile, PACKED_PAIRS)

    return read(html)


def member_list(html: Column) -> Column:
    """(total_pages, cards, error) of a member-list page; all NULL for a NULL page."""

    @F.arrow_udf(CARDS)
    def read(batch: pa.Array) -> pa.Array:
        return read_pages(batch, read_member_list, PACKED_CARDS)

    return read(html)


def attempt(read, markup: str | None) -> tuple:
    """(what ``read`` gives, None), or (None, the error) for a page that cannot be read."""
    if markup is None:
        return None, None
    try:
        return read(), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def strip_nul(col: Column) -> Column:
    """Remove NUL characters, which text columns downstream cannot hold."""
    return F.replace(col, F.lit("\u0000"), F.lit(""))
