"""How many members of a table have what each of many needs asks for.

Who has a feature is kept as one bit per member. A need is then answered by joining a few rows of bits within a task, so no
need is ever paired with the members that meet it.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcemill.operators.merge import assign_ids
from sourcemill.session import shuffle_parallelism

# Bits are joined in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITMAP_BYTES = 4096  # of one of Spark's bitmaps
BITMAPS = 16  # of each feature that a task holds, for half a million members
NEEDS = 1 << 15  # that a task answers at once


def meeting(needs: list[list[str]], bits: dict[str, np.ndarray], nobody: np.ndarray) -> int:
    """How many members have at least one feature of every list."""
    met = ~nobody
    for options in needs:
        some = nobody
        for feature in options:
            some = some | bits.get(feature, nobody)
        met = met & some
    return int(np.bitwise_count(met).sum())


def count_meeting(needs: DataFrame, members: DataFrame) -> DataFrame:
    """(needs, n) for distinct ``needs``: how many of ``members`` (id, features) have at least one feature of each list in it.

    Needs without a list are not answered.
    """
    numbered = assign_ids(None, members.filter("id is not null"), ["id"], "number").select("number", F.explode("features").alias("feature"))
    bits = numbered.groupBy(F.bitmap_bucket_number("number").alias("bucket"), "feature").agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    bits = bits.checkpoint(eager=True)
    asked = needs.filter(F.size("needs") > 0).select("needs").checkpoint(eager=True)
    parts = (bits.agg(F.max("bucket")).first()[0] or 0) // BITMAPS + 1
    groups = max(math.ceil(asked.count() / NEEDS), math.ceil(shuffle_parallelism(needs.sparkSession) / parts))

    def dealt(rows: DataFrame, blocks: str) -> DataFrame:
        return rows.withColumn("block", F.explode(F.expr(blocks))).repartition(parts * groups, "block")

    left = dealt(asked, f"transform(sequence(0, {parts - 1}), part -> pmod(xxhash64(needs), {groups}) * {parts} + part)")
    right = dealt(bits, f"transform(sequence(0, {groups - 1}), g -> cast(g as long) * {parts} + bucket div {BITMAPS})")

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        nobody = np.zeros(BITMAPS * BITMAP_BYTES // 8, np.uint64)
        found: dict[str, np.ndarray] = {}
        if asked.num_rows:
            for bucket, feature, bitmap in zip(*(held[name].to_pylist() for name in ("bucket", "feature", "bits"))):
                words = found.setdefault(feature, nobody.copy()).reshape(BITMAPS, -1)
                words[bucket % BITMAPS] = np.frombuffer(bitmap, np.uint64)
        each = asked["needs"].to_pylist()
        counts = [meeting(needs, found, nobody) for needs in each]
        return pa.table([pa.array(each, pa.list_(pa.list_(pa.string()))), pa.array(counts, pa.int64())], names=["needs", "n"])

    counted = left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(answer, "needs array<array<string>>, n long")
    return counted.groupBy("needs").agg(F.sum("n").alias("n"))
