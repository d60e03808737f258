"""Token counts of documents that are edited.

A document's pre-tokens lie in leaves of a few dozen words, under a segment tree that sums their characters and tokens.
An edit finds its leaves by the character sums. Only they are encoded again, with the next leaf where the edit took away
the white space between them, and the sums above them are updated. The rest of the document is not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sourcemill.llm.tokens import Encoder, shipped_tokenizer, slices, worker_encoder

LEAF_WORDS = 32
COUNTS = "doc_id long, tokens_before long, tokens_after long, chars_after long, chars_encoded_again long"


class SumTree:
    """Sums over a list of numbers, kept while single numbers change."""

    def __init__(self, values: list[int]) -> None:
        self.leaves = 1 << max(0, len(values) - 1).bit_length()
        self.sums = [0] * self.leaves + values + [0] * (self.leaves - len(values))
        for node in range(self.leaves - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def total(self) -> int:
        return self.sums[1]

    def __getitem__(self, leaf: int) -> int:
        return self.sums[leaf + self.leaves]

    def __setitem__(self, leaf: int, value: int) -> None:
        node = leaf + self.leaves
        change = value - self.sums[node]
        while node:
            self.sums[node] += change
            node >>= 1

    def find(self, position: int) -> tuple[int, int]:
        """(leaf, position in it) where the running sum passes ``position``; the last filled leaf for the end."""
        if position >= self.total() > 0:
            leaf, inside = self.find(self.total() - 1)
            return leaf, inside + 1
        node = 1
        while node < self.leaves:
            node *= 2
            if position >= self.sums[node]:
                position -= self.sums[node]
                node += 1
        return node - self.leaves, position


class EditedDocument:
    """A text whose token count follows its edits."""

    def __init__(self, text: str, leaf_chars: list[int], leaf_tokens: list[int]) -> None:
        self.text, self.chars, self.tokens = text, SumTree(leaf_chars), SumTree(leaf_tokens)
        self.starts = np.concatenate([[0], np.cumsum(leaf_chars)]).tolist()
        self.number = len(leaf_chars)
        self.changed: dict[int, str] = {}

    def leaf(self, i: int) -> str:
        return self.changed[i] if i in self.changed else self.text[self.starts[i] : self.starts[i + 1]]

    def edit(self, start: int, deleted: int, inserted: str) -> None:
        """Replaces ``deleted`` characters from ``start`` on; both are cut to the text's length."""
        start = min(max(0, start), self.chars.total())
        end = min(start + max(0, deleted), self.chars.total())
        first, inside = self.chars.find(start)
        last, inside_last = self.chars.find(end) if end > start else (first, inside)
        new = self.leaf(first)[:inside] + inserted + self.leaf(last)[inside_last:]
        while last + 1 < self.number and not new.endswith((" ", "\n")):
            last += 1
            new += self.leaf(last)
        for i in range(first, last + 1):
            self.changed[i] = new if i == first else ""
            self.chars[i] = len(self.changed[i])


def documents_with_leaves(texts: pa.Array, encoder: Encoder) -> list[EditedDocument]:
    """Every text with its leaves' characters and tokens."""
    places, bounds, words = encoder.words(texts)
    tokens = encoder.starts[places + 1] - encoder.starts[places]
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False) + 1  # with the white space after it
    found = []
    for text, start, end in zip(texts.to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if start == end:
            found.append(EditedDocument("", [0], [0]))
            continue
        cuts = np.arange(start, end, LEAF_WORDS)
        leaf_chars = np.add.reduceat(chars[:end], cuts).tolist()
        leaf_chars[-1] -= 1
        found.append(EditedDocument(text or "", leaf_chars, np.add.reduceat(tokens[:end], cuts).tolist()))
    return found


def edited_token_counts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The token count of each document before and after its edits.

    ``documents`` has doc_id, text and edits, a list of (start, deleted, inserted): at character ``start`` of the text as
    earlier edits left it, ``deleted`` characters give way to ``inserted``. Positions past the end mean the end. A NULL
    text counts as empty, NULL edits as none, an edit without a start as no edit. Returns doc_id, tokens_before,
    tokens_after, chars_after, and how many characters were encoded for the edits.
    """
    tokenizer = shipped_tokenizer(documents.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                found = documents_with_leaves(texts, encoder)
                before = [document.tokens.total() for document in found]
                for document, edits in zip(found, batch.column(2).slice(start, len(texts)).to_pylist()):
                    for edit in edits or []:
                        if edit and edit["start"] is not None:
                            document.edit(edit["start"], edit["deleted"] or 0, edit["inserted"] or "")
                dirty = [(document, leaf, text) for document in found for leaf, text in document.changed.items()]
                _, bounds = encoder.encode(pa.array([text for _, _, text in dirty], pa.string()))
                again = {id(document): 0 for document in found}
                for (document, leaf, text), tokens in zip(dirty, np.diff(bounds).tolist()):
                    document.tokens[leaf] = tokens
                    again[id(document)] += len(text)
                columns = [
                    batch.column(0).slice(start, len(texts)),
                    pa.array(before, pa.int64()),
                    pa.array([d.tokens.total() for d in found], pa.int64()),
                    pa.array([d.chars.total() for d in found], pa.int64()),
                    pa.array([again[id(d)] for d in found], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in COUNTS.split(", ")])

    edits = "cast(edits as array<struct<start: bigint, deleted: bigint, inserted: string>>) edits"
    return documents.selectExpr("cast(doc_id as long) doc_id", "text", edits).mapInArrow(count, COUNTS)
