"""Language identification with string kernels.

Two texts are as alike as the character n-grams they share: the blended-spectrum presence kernel counts the distinct
n-grams of one to three characters found in both, over the geometric mean of how many each has. A Nystrom approximation
replaces the full kernel matrix by the kernel against a few landmark texts, and a kernel ridge regression per language
(one versus rest) turns those values into scores. Texts are scored a block at a time with matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.llm.common import bounded_sample

UNDETERMINED = "und"
LONGEST_GRAM = 3
GRAM_BITS = 16  # n-grams are hashed to this many bits
BLOCK = 64  # texts in one matrix product


def letter_table() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class GramSets:
    """The set of hashed n-grams of a text, whatever its length; other characters than letters count as one space."""

    def __init__(self) -> None:
        self.is_letter = letter_table()
        self.seen = np.zeros(1 << GRAM_BITS, bool)

    def __call__(self, text: str | None) -> np.ndarray:
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.is_letter[codes]
        if not letters.any():
            return np.empty(0, np.int32)
        kept = letters.copy()
        kept[1:] |= letters[:-1]
        codes = np.where(letters, codes, np.uint32(32))[kept]
        gram = np.zeros(len(codes), np.uint32)
        for n in range(1, LONGEST_GRAM + 1):
            gram = gram[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
            self.seen[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)] = True
        found = np.flatnonzero(self.seen).astype(np.int32)
        self.seen[found] = False
        return found


@dataclass
class LanguageModel:
    languages: list[str]
    column: np.ndarray  # of each hashed n-gram in the landmark matrix, or -1
    landmarks: np.ndarray  # n-grams x landmarks, each column divided by the root of the landmark's n-grams
    weights: np.ndarray  # landmarks x languages

    def kernel(self, gram_sets: list[np.ndarray]) -> np.ndarray:
        present = np.zeros((len(gram_sets), len(self.landmarks)), np.float32)
        for row, grams in enumerate(gram_sets):
            at = self.column[grams]
            present[row, at[at >= 0]] = 1 / np.sqrt(max(1, len(grams)))
        return present @ self.landmarks

    def predict(self, gram_sets: list[np.ndarray]) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each set of n-grams; an empty set is undetermined, with score 0."""
        if not self.languages:
            return [UNDETERMINED] * len(gram_sets), np.zeros(len(gram_sets))
        votes = self.kernel(gram_sets) @ self.weights
        best = votes.argmax(axis=1)
        score = np.clip((votes[np.arange(len(best)), best].astype(float) + 1) / 2, 0, 1)
        empty = np.array([len(grams) == 0 for grams in gram_sets], bool)
        return [UNDETERMINED if e else self.languages[b] for b, e in zip(best, empty)], np.where(empty, 0, score)


def train(labels: list[str], gram_sets: list[np.ndarray], landmarks_per_language: int, ridge: float, seed: int = 7) -> LanguageModel:
    """Nystrom landmarks drawn evenly from the languages, then one ridge regression per language."""
    labels_, sets = np.array(labels, dtype=object), gram_sets
    languages = sorted(set(labels))
    column = np.full(1 << GRAM_BITS, -1, np.int32)
    if not languages:
        return LanguageModel([], column, np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    random = np.random.default_rng(seed)
    chosen = np.concatenate(
        [random.permutation(np.flatnonzero(labels_ == language))[:landmarks_per_language] for language in languages]
    )
    grams = np.unique(np.concatenate([sets[i] for i in chosen]))
    column[grams] = np.arange(len(grams))
    matrix = np.zeros((len(grams), len(chosen)), np.float32)
    for j, i in enumerate(chosen):
        matrix[column[sets[i]], j] = 1 / np.sqrt(len(sets[i]))
    model = LanguageModel(languages, column, matrix, np.zeros((len(chosen), len(languages)), np.float32))
    values, vectors = np.linalg.eigh(model.kernel([sets[i] for i in chosen]).astype(float))
    kept = values > values.max() * 1e-6
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = np.concatenate([model.kernel(sets[i : i + BLOCK]) for i in range(0, len(sets), BLOCK)]) @ whiten
    targets = np.where(labels_[:, None] == np.array(languages, dtype=object)[None, :], 1.0, -1.0)
    weight = 1 / np.array([(labels_ == label).sum() for label in labels_])  # each language counts alike
    gram = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
    model.weights = (whiten @ np.linalg.solve(gram, features.T @ (targets * weight[:, None]))).astype(np.float32)
    return model


def fit_language_model(
    documents: DataFrame, text: str = "text", label: str = "lang", per_language: int = 400, landmarks_per_language: int = 40, ridge: float = 1e-3
) -> LanguageModel:
    """Learn from about ``per_language`` labelled rows of each language.

    Copies of a text count once. Rows without a label, or without a letter in their text, teach nothing. Only the sampled rows' n-gram sets, at most
    2^16 numbers each, reach the driver.
    """
    rows = documents.select(F.col(text).alias("text"), F.col(label).alias("label")).filter("text is not null and label is not null")

    @F.pandas_udf("array<int>")
    def gram_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grams_of = GramSets()
        for batch in batches:
            yield batch.map(grams_of)

    sample = bounded_sample(rows, "label", per_language, "text").dropDuplicates(["label", "text"]).select("label", gram_set("text").alias("grams"))
    found = sorted((row.label, row.grams) for row in sample.collect() if row.grams)
    return train([x for x, _ in found], [np.array(x, np.int32) for _, x in found], landmarks_per_language, ridge)


def language(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of each whole text. A NULL text, or one without a letter, gets ``und`` and score 0."""

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams_of = GramSets()
        for batch in batches:
            langs, scores = [], []
            for start in range(0, len(batch), BLOCK):
                found = model.predict([grams_of(x) for x in batch.iloc[start : start + BLOCK]])
                langs += found[0]
                scores += found[1].tolist()
            yield pd.DataFrame({"lang": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float)})

    return predicted(text)
