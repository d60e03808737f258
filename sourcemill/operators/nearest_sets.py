"""The most similar sets of one table for each set of another, by the elements that they share.

Both tables are dealt into blocks, and each task compares one block with one other. So what is shuffled grows with the sets
and the number of blocks, not with the pairs, which are never written. Within a task, frequent elements are compared as
bits, many at once. For the others, the block knows which sets hold them.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sourcemill.session import shuffle_parallelism

# Blocks are compared in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLACK = 1e-9
WORDS = 2  # 64 frequent elements in each
BLOCK = 1 << 16  # sets that a task holds of either table


class SetBlock:
    """Sets of whole numbers, none of them empty; ``sizes`` tells how many of ``elements`` belong to each."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, elements: np.ndarray) -> None:
        self.ids, self.sizes = ids, sizes
        self.values, places, counts = np.unique(elements, return_inverse=True, return_counts=True)
        holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(places, kind="stable")]
        self.holders = np.split(holders, np.cumsum(counts)[:-1])
        frequent = np.argsort(-counts, kind="stable")[: 64 * WORDS]
        self.bits = {int(value): divmod(at, 64) for at, value in enumerate(frequent)}
        self.masks = np.zeros((WORDS, len(ids)), np.uint64)
        for value, (word, bit) in self.bits.items():
            self.masks[word, self.holders[value]] |= np.uint64(1 << bit)

    def shared(self, wanted: np.ndarray) -> np.ndarray:
        """How many elements of ``wanted`` each set of the block holds."""
        at = np.minimum(np.searchsorted(self.values, wanted), len(self.values) - 1)
        masks, rare = [0] * WORDS, [np.empty(0, int)]
        for value in at[self.values[at] == wanted].tolist():
            if value in self.bits:
                word, bit = self.bits[value]
                masks[word] |= 1 << bit
            else:
                rare.append(self.holders[value])
        counts = np.bincount(np.concatenate(rare), minlength=len(self.ids))
        for held, mask in zip(self.masks, masks):
            if mask:
                counts += np.bitwise_count(held & np.uint64(mask))
        return counts

    def nearest(self, wanted: np.ndarray, k: int, steps: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, similarities) of the ``k`` sets most similar to ``wanted``, down to the last step; ties go to the smaller id.

        Few sets are very similar, so high similarities are looked at first.
        """
        counts, size = self.shared(wanted), len(wanted)
        for step in steps:
            near = np.flatnonzero(counts >= size * step - SLACK)
            both = counts[near]
            similar = both / (size + self.sizes[near] - both)
            near, similar = near[similar >= step], similar[similar >= step]
            if len(near) >= k:
                break
        best = np.lexsort((self.ids[near], -similar))[:k]
        return self.ids[near[best]], similar[best]


def nearest_sets(wanted: DataFrame, sets: DataFrame, k: int, steps: tuple[float, ...], block: int = BLOCK) -> DataFrame:
    """(h1, h2, id, sim): for each of ``wanted`` (h1, h2, grams), the ``k`` of ``sets`` (id, grams) with the highest Jaccard
    similarity, down to the last step. Ties go to the smaller id."""
    parts = max(1, math.ceil(sets.count() / block))
    groups = max(math.ceil(wanted.count() / block), math.ceil(shuffle_parallelism(sets.sparkSession) / parts), 1)

    def dealt(rows: DataFrame, number: str) -> DataFrame:
        return rows.withColumn("block", F.explode(F.expr(number))).repartition(parts * groups, "block")

    asked = dealt(wanted, f"transform(sequence(0, {parts - 1}), part -> pmod(h1, {groups}) * {parts} + part)")
    given = dealt(sets, f"transform(sequence(0, {groups - 1}), g -> cast(g as long) * {parts} + pmod(xxhash64(id), {parts}))")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, ids, similar = [], [], []
        if left.num_rows and right.num_rows:
            held = right["grams"].combine_chunks()
            found = SetBlock(right["id"].to_numpy(), held.value_lengths().to_numpy(), held.flatten().to_numpy())
            for row, grams in enumerate(left["grams"]):
                best, sims = found.nearest(grams.values.to_numpy(), k, steps)
                keys.append(np.full(len(best), row))
                ids.append(best)
                similar.append(sims)
        rows = np.concatenate([np.empty(0, int), *keys])
        columns = [left["h1"].to_numpy()[rows], left["h2"].to_numpy()[rows], np.concatenate([np.empty(0, int), *ids]), np.concatenate([np.empty(0), *similar])]
        return pa.table(columns, names=["h1", "h2", "id", "sim"])

    best = asked.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(compare, "h1 long, h2 long, id long, sim double")
    place = F.row_number().over(Window.partitionBy("h1", "h2").orderBy(F.col("sim").desc(), "id"))
    return best.withColumn("_rank", place).filter(F.col("_rank") <= k).drop("_rank")
