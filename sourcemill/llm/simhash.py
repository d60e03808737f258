"""SimHash near-duplicates: fingerprints, bit-sliced comparison and groups of linked documents.

Two fingerprints link when at most ``radius`` of their 64 bits differ. Such a pair agrees on all but ``radius`` of any
blocks that the bits are cut into, so with two blocks more than the radius it shares two whole blocks. Fingerprints are
therefore looked up by every pair of blocks, and compared only with those that share a pair.

Comparison is bit-sliced. Each group keeps one long integer for each of the 64 bit planes; a fingerprint is compared with
all others of the group at once by carry-save addition of the planes that differ, and the rest of the planes is skipped
once every distance is past the radius. A search through the group gives a tree of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.llm.common import ASCII_SPACE, saved
from sourcemill.session import shuffle_parallelism

BITS = 64
SEED = 42
GROUP_ROWS = 4096  # a larger group of fingerprints is cut into parts, and each two parts meet in one task
SPACES = bytes.maketrans(ASCII_SPACE.encode(), b" " * len(ASCII_SPACE))


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The majority of the hash bits of all word shingles, repeats included; 0 for a text without a word."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().translate(SPACES).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(parts) - span].tolist(), ends[span:].tolist())], np.uint64
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):  # bounds the unpacked bits of a very long text
        block = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of each whole text, as a signed number."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = np.array([fingerprint_of(x, shingle_words) for x in batch], np.uint64)
            yield pd.Series(found.view(np.int64))

    return simhash(text)


def hexadecimal(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def block_keys(value: Column, radius: int) -> Column:
    """Every pair of blocks of the bits: (pair number, the bits of both blocks)."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:])]
    signed = [int(np.array(one | two, np.uint64).astype(np.int64)) for one, two in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


class BitPlanes:
    """Fingerprints stored by bit: integer ``planes[b]`` holds bit b of every fingerprint."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.radius = radius
        self.prints = [int(x) for x in prints]
        bits = np.unpackbits(np.ascontiguousarray(prints.astype("<u8")).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in packed]

    def within(self, index: int, among: int) -> int:
        """Those of ``among`` (a set of positions, as bits) within the radius of one fingerprint."""
        value, counters = self.prints[index], self.radius.bit_length()
        start = (1 << counters) - 1 - self.radius  # so that the counters overflow one past the radius
        sums = [among if start >> c & 1 else 0 for c in range(counters)]
        near = among
        for bit, plane in enumerate(self.planes):
            carry = (~plane if value >> bit & 1 else plane) & near
            for c in range(counters):
                sums[c], carry = sums[c] ^ carry, sums[c] & carry
            near &= ~carry
            if not near:
                return 0
        return near

    def links(self) -> list[tuple[int, int]]:
        """A spanning tree of each connected group, as pairs (position of its root, position of a member)."""
        left, found = (1 << len(self.prints)) - 1, []
        while left:
            root = (left & -left).bit_length() - 1
            left &= left - 1
            waiting = [root]
            while waiting and left:
                near = self.within(waiting.pop(), left)
                left &= ~near
                while near:
                    member = (near & -near).bit_length() - 1
                    near &= near - 1
                    waiting.append(member)
                    found.append((root, member))
        return found


def grouped_links(radius: int):
    """Links within each run of rows that share a key; a run may go on in the next batch."""

    def links_of(nodes: np.ndarray, prints: np.ndarray) -> list[tuple[int, int]]:
        return [(int(nodes[a]), int(nodes[b])) for a, b in BitPlanes(prints.view(np.uint64), radius).links()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []
        last = None
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)])
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (4, 5)])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            out: list[tuple[int, int]] = []
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                key = tuple(keys[start]) if end > start else last
                if key != last and kept:
                    whole = np.concatenate(kept)
                    out += links_of(whole[:, 0], whole[:, 1].copy())
                    kept = []
                last = key
                kept.append(rows[start:end])
            yield _pairs(out)
        if kept:
            whole = np.concatenate(kept)
            yield _pairs(links_of(whole[:, 0], whole[:, 1].copy()))

    return read


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    one, two = (pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))
    return pa.RecordBatch.from_arrays([one, two], names=["one", "two"])


def near_links(prints: DataFrame, radius: int = 3, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (one, two) that connect all fingerprints within the radius of each other.

    ``prints`` has distinct fingerprints ``print`` with an id ``node`` each. The links connect what the pairs within
    the radius connect, but are far fewer than those pairs.
    """
    keyed = prints.select("node", "print", F.inline(block_keys(F.col("print"), radius)))
    sizes = keyed.groupBy("pair", "bits").agg(F.count("node").alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / group_rows).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = keyed.join(sizes, ["pair", "bits"]).withColumn("parts", parts).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meetings = met.select("pair", "bits", "own", other.alias("other"), "node", "print").select(
        "pair",
        "bits",
        F.least("own", "other").cast("long").alias("low"),
        F.greatest("own", "other").cast("long").alias("high"),
        "node",
        "print",
    )
    keys = ["pair", "bits", "low", "high"]
    together = meetings.withColumn("pair", F.col("pair").cast("long")).repartition(shuffle_parallelism(prints.sparkSession), *keys)
    return together.sortWithinPartitions(*keys, "node").mapInArrow(grouped_links(radius), "one long, two long").distinct()


def components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Each round ties a node's larger neighbours to the smallest node it knows, then its smaller ones likewise, until the
    links are stars around the smallest nodes. All links stay distributed; each round is written to the checkpoint folder.
    """

    def hang(edges: DataFrame) -> DataFrame:
        """Every neighbour of a node, and the node, tied to the smallest of them, where ``edges`` go from node to neighbour."""
        least = edges.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
        return edges.join(least, "node")

    edges = saved(links.select(F.greatest("one", "two").alias("node"), F.least("one", "two").alias("near")).filter("node != near").distinct())
    for _ in range(most_rounds):
        both = edges.union(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = hang(both).filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        small = hang(large)
        tied = small.select(F.col("near").alias("node"), F.col("least").alias("near")).union(small.select("node", F.col("least").alias("near")))
        after = saved(tied.filter("node != near").distinct())
        settled = after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty()
        edges = after
        if settled:
            roots = edges.select(F.col("near").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select("node", F.col("near").alias("component")).union(roots)
    raise RuntimeError(f"groups of near-duplicates did not settle within {most_rounds} rounds")


def group_firsts(rows: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(key) of one row in each near-duplicate group: the one with the smallest doc_id, NULL last, and then the smallest key.

    ``rows`` has (key, doc_id, text). Only the texts link rows, so a doc_id may be NULL or stand for several texts.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    prints = rows.select(order.alias("first"), fingerprint(F.col("text"), shingle_words).alias("print"))
    distinct = saved(prints.groupBy("print").agg(F.min("first").alias("first")))
    found = components(near_links(distinct.select(F.col("print").alias("node"), "print"), radius))
    grouped = distinct.withColumnRenamed("print", "node").join(found, "node", "left")
    return grouped.groupBy(F.coalesce("component", "node").alias("component")).agg(F.min("first").alias("first")).select("first.key")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, print, component_id) of every document.

    ``component_id`` is the smallest doc_id that links reach, the document's own included. Texts without a word have
    fingerprint 0 and link like any other. A repeated doc_id gives a row each time; NULL ids form no group of their own.
    """
    prints = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node")).filter("node is not null")
    found = components(near_links(distinct, radius))
    named = distinct.join(found, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")
