"""Token ids of many texts at once, for tokenizers whose pre-tokens never span white space.

Corpora repeat their words, so each distinct word of a batch is encoded once and its ids are copied to wherever it stands.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER = "word_bpe_49k.json"
MOST_WORDS = 500_000  # kept by an encoder; beyond, it starts anew
BATCH_CHARS = 4_000_000


def shipped_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text, a few MB, sent to the tasks: executors need no copy of the file.

    Without a path it is ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def worker_encoder(sent: Broadcast) -> Encoder:
    """The encoder of this Python worker. It stays beside the broadcast file, so that later tasks know its words already."""
    if "encoder" not in sent.value:
        sent.value["encoder"] = Encoder(sent.value["file"])
    return sent.value["encoder"]


class Encoder:
    """Encodes texts by their distinct words."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.folds_case = self.same("A b", "a b")
        self.splits_marks = self.same("a, b. c", "a , b . c")
        self.forget()

    def same(self, one: str, two: str) -> bool:
        return self.tokenizer.encode(one, add_special_tokens=False).ids == self.tokenizer.encode(two, add_special_tokens=False).ids

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(MOST_WORDS + 1, np.int64)

    def learn(self, words: list[str]) -> None:
        known, end = len(self.place), self.starts[len(self.place)]
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            total = int(lengths.sum())
            if end + total > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty(max(total, len(self.ids)), np.uint32)])
            self.ids[end : end + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
            self.starts[known + 1 : known + 1 + len(part)] = end + np.cumsum(lengths)
            self.place.update(zip(part, range(known, known + len(part))))
            known, end = known + len(part), end + total

    def words(self, texts: pa.Array, apart: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """(place of each word's ids, first word of each text and the end, the words) of texts cut at spaces and line ends.

        Case is folded where the tokenizer does so too; ``apart`` also cuts a comma or full stop from the word before it.
        Either leaves fewer distinct words to encode. A text with the start of a special token keeps its case.
        """
        lines = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        if self.folds_case and not pc.any(pc.match_substring(lines, "<|")).as_py():
            lines = pc.ascii_lower(lines)
        if apart and self.splits_marks:
            lines = pc.replace_substring_regex(lines, r"(\pL)([.,]) ", r"\1 \2 ")
        split = pc.split_pattern(lines, " ")
        words = split.flatten()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.place]
        if len(self.place) + len(new) > MOST_WORDS:
            self.forget()
            new = distinct
            if len(new) > MOST_WORDS:
                self.starts = np.zeros(len(new) + 1, np.int64)
        self.learn(new)
        places = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        offsets = split.offsets.to_numpy()
        return places[coded.indices.to_numpy()] if len(words) else np.empty(0, np.int64), offsets - offsets[0], words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, where each text's ids start and the end) of the texts; NULL counts as empty."""
        places, first_words, _ = self.words(texts, apart=True)
        starts = self.starts[places]
        lengths = self.starts[places + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        shift = np.repeat((starts - ends[:-1]).astype(np.int32), lengths)
        ids = self.ids[shift + np.arange(ends[-1], dtype=np.int32)]
        return ids, ends[first_words]


def slices(texts: pa.Array, most_chars: int = BATCH_CHARS):
    """(start, part) of the texts, each part of about ``most_chars`` bytes, or of one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) if len(texts) else np.empty(0)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_chars, "right")))
        yield start, texts.slice(start, end - start)
        start = end
