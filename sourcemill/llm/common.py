"""What several operators share: the word rule, label folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.session import ensure_checkpoint_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1`` for each key, from the CRC-32 of its text."""
    return F.crc32(key.cast("string")) % folds


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bounded_sample(rows: DataFrame, label: str, per_label: int, *by: str) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    A row is taken or left by the hash of the columns ``by``, so that a rerun takes the same rows. Only the labels'
    counts reach the driver.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / n)).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(*by), F.lit(1_000_000)) < share * 1_000_000)


def saved(frame: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder, with their lineage cut."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
