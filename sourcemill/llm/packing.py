"""Packing documents into training sequences of a fixed length.

A document's token ids, with an end id, are cut into full windows first. What is left of each document goes, longest
first, to the open sequence that it fills best: a segment tree over the free lengths finds the tightest one that holds it.
Each task packs the documents it reads, a few million tokens at a time, so that nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sourcemill.llm.tokens import shipped_tokenizer, slices, worker_encoder

SEQUENCE = 2048
END_ID = 1
POOL_TOKENS = 2_000_000  # packed together in a task
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenSequences:
    """The open sequences by free length; a segment tree counts them."""

    def __init__(self, longest: int) -> None:
        self.leaves = 1 << longest.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, free: int) -> None:
        if free:
            self.sequences[free].append(sequence)
            self._count(free, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Takes out the sequence with the least free length that holds ``length``: (sequence, its free length)."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger under the same parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.sequences[free].pop(), free


def best_fit(lengths: np.ndarray, longest: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, offset) of each piece, and the number of sequences, by best-fit decreasing."""
    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    left = OpenSequences(longest)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = left.tightest(length)
        if found is None:
            found = number, longest
            number += 1
        sequence[i], offset[i] = found[0], longest - found[1]
        left.put(found[0], found[1] - length)
    return sequence, offset, number


class Pool:
    """Documents waiting to be packed together."""

    def __init__(self, longest: int) -> None:
        self.longest, self.rows, self.tokens = longest, [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.rows.append((doc_id, ids))
        self.tokens += len(ids)

    def pack(self, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        """The pieces of all waiting documents, and the number of sequences they fill."""
        pieces = [(doc, at, ids[at : at + self.longest], len(ids)) for doc, ids in self.rows for at in range(0, len(ids), self.longest)]
        sequence, offset, number = best_fit(np.array([len(ids) for _, _, ids, _ in pieces], np.int64), self.longest)
        columns = [
            pa.array([p[0] for p in pieces], pa.int64()),
            pa.array([p[1] for p in pieces], pa.int64()),
            pa.array([len(p[2]) for p in pieces], pa.int64()),
            pa.array([p[2].astype("<u4").tobytes() for p in pieces], pa.binary()),
            pa.array([p[3] for p in pieces], pa.int64()),
            pa.array(sequence + first_sequence),
            pa.array(offset),
        ]
        self.rows, self.tokens = [], 0
        return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PIECES.split(", ")]), number


def packed(documents: DataFrame, longest: int = SEQUENCE, tokenizer_path: str | None = None, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """The pieces of all documents with their places in the sequences.

    doc_id; start and length of the piece in its document's ids; ids as little-endian unsigned 32-bit numbers; doc_tokens,
    the document's ids in all; sequence_id, and the piece's offset there. A NULL text counts as empty and has its end id
    only. Repeated rows are packed each time.
    """
    tokenizer = shipped_tokenizer(documents.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = worker_encoder(tokenizer), Pool(longest)
        sequences = TaskContext.get().partitionId() << 32  # the same in a task that runs again
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for start, texts in slices(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                for i in range(len(texts)):
                    pool.add(docs[start + i], np.concatenate([ids[bounds[i] : bounds[i + 1]], end]))
                    if pool.tokens >= pool_tokens:
                        out, number = pool.pack(sequences)
                        sequences += number
                        yield out
        if pool.rows:
            yield pool.pack(sequences)[0]

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
