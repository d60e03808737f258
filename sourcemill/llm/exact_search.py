"""Exact top-k search by inner product with a pivot table.

Every vector's distances to a few pivots are computed once. For a query and a candidate, the largest difference between
their distances to a pivot is a lower bound of the distance between them, and so gives an upper bound of their inner
product. Each task evaluates its candidates in the order of that bound, and stops where no candidate left can reach the
results: nothing is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcemill.llm.common import saved

SCALE = 1024
PIVOTS = 24
QUERY_BLOCK = 2048  # queries sent to the tasks at once
CANDIDATE_BLOCK = 8192
STEP = 256  # candidates evaluated before the bound is looked at again


def whole_numbers(vector: Column) -> Column:
    """floor(1024 * x) of each component; NULL if the vector, or a component, is NULL or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: F.coalesce((F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x), F.lit(False)))
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * SCALE)))


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if largest < 2**53:
        return (one.astype(float) @ two.T.astype(float)).astype(np.int64)
    return one @ two.T


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows[:, None, :].astype(float) - pivots[None, :, :]) ** 2).sum(axis=2))


def usable(rows: DataFrame) -> DataFrame:
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("v"))
    return vectors.filter("vec_id is not null and v is not null")


class Results:
    """The best candidates of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.pivots, self.k = ids, queries, pivots, k
        self.to_pivots = distances(queries, pivots)
        self.squares = (queries.astype(float) ** 2).sum(axis=1)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]  # scores, vector ids

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        to_pivots, squares = distances(rows, self.pivots), (rows.astype(float) ** 2).sum(axis=1)
        for q, own in enumerate(self.ids):
            apart = np.abs(to_pivots - self.to_pivots[q]).max(axis=1, initial=0)
            bound = (squares + self.squares[q] - apart**2) / 2
            bound += 1e-9 * (squares + self.squares[q]) + 1e-6  # rounding must not hide a candidate
            order = np.argsort(-bound)
            scores, names = self.best[q]
            for at in range(0, len(order), STEP):
                if len(scores) == self.k and bound[order[at]] < scores[-1]:
                    break
                some = order[at : at + STEP]
                some = some[ids[some] != own]
                scores = np.concatenate([scores, products(self.queries[q : q + 1], rows[some])[0]])
                names = np.concatenate([names, ids[some]])
                first = np.lexsort((names, -scores))[: self.k]
                scores, names = scores[first], names[first]
            self.best[q] = scores, names

    def batch(self) -> pa.RecordBatch:
        lengths = [len(scores) for scores, _ in self.best]
        columns = [np.repeat(self.ids, lengths), *(np.concatenate([b[i] for b in self.best]) for i in (1, 0))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products, or all if there are fewer.

    Both tables have vec_id and embedding. Ties go to the smaller vec_id; a vector is no candidate for its own id. Vectors
    that are NULL or hold a NULL or non-finite component take no part, and missing components of a shorter one count as 0.
    A candidate row that is repeated counts each time. Queries reach the tasks in blocks of about ``query_block``, each of
    which passes over the candidates once.
    """
    spark = candidates.sparkSession
    asked = usable(queries).dropDuplicates(["vec_id"])
    size = asked.agg(F.count("vec_id"), F.max(F.size("v"))).first()
    dimensions = max(1, size[1] or 1)
    padded = F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), dimensions)), 1, dimensions)
    asked, given = asked.select("vec_id", padded.alias("v")), usable(candidates).select("vec_id", padded.alias("v"))
    pivot_rows = [row.v for row in given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    pivot_table = np.array(pivot_rows, float).reshape(-1, dimensions)
    blocks = max(1, math.ceil(size[0] / query_block))

    found = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").collect()
        sent = spark.sparkContext.broadcast((np.array([r.vec_id for r in rows], np.int64), np.array([r.v for r in rows], np.int64).reshape(-1, dimensions)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            results = Results(*sent.value, pivot_table, k)
            for batch in batches:
                for at in range(0, batch.num_rows, CANDIDATE_BLOCK):
                    part = batch.slice(at, CANDIDATE_BLOCK)
                    results.add(part.column(0).to_numpy(), part.column(1).flatten().to_numpy().reshape(-1, dimensions))
            if len(results.ids):
                yield results.batch()

        best = given.mapInArrow(search, "query_id long, vec_id long, score long")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
        best = best.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        found.append(best if blocks == 1 else saved(best))
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    return whole
