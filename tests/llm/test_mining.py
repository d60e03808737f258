"""Repeated passages, collocations and whitening against brute-force versions, on small rows built here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sourcemill.llm import collocations, repeated_passages, whitening

# The texts are made up for the tests.
ODD_TEXTS = [None, "", " \n\t ", "a", "word " * 3000, "Grüße\x00 an\x1falle", "Grüße\x00 an\x1falle", ". . ,", "A b. a B! a b"]


def removed(rows, window):
    """Each document's kept text, words and removed words, by remembering every window seen so far."""
    seen, found = set(), []
    for doc_id, text in rows:
        words, cut = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (run := tuple(words[start : start + window])) in seen:
                cut |= set(range(start, start + window))
            seen.add(run)
        found.append((doc_id, b" ".join(w for i, w in enumerate(words) if i not in cut).decode(), len(words), len(cut)))
    return found


@pytest.mark.parametrize(("window", "slice_words"), [(1, 50), (4, 50), (20, 100_000)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, window, slice_words):
    monkeypatch.setattr(repeated_passages, "SLICE_WORDS", slice_words)  # a small one cuts long texts into parts
    r = random.Random(window)
    passages = [" ".join(r.choice("abcdefgh") for _ in range(r.randint(5, 50))) for _ in range(12)]
    own = lambda: " ".join(r.choice("abcdefgh") + str(r.randint(0, 9)) for _ in range(9))
    texts = ["\n ".join(r.choice(passages) if r.random() < 0.5 else own() for _ in range(r.randint(0, 6))) for _ in range(150)]
    rows = list(enumerate(texts + ["line in every text " + own() for _ in range(100)] + ODD_TEXTS))
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'x' words", "1 version")
    assert sorted(map(tuple, repeated_passages.without_repeated_passages(documents, window).collect())) == removed(rows, window)


def test_repeated_passages_of_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (None, text + " end"), (2, "0 " + text)]
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id is None, x.doc_id or 0, x.n_removed) for x in found) == [(False, 1, 0), (False, 1, 0), (False, 2, 30), (True, 0, 30), (True, 0, 30)]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.without_repeated_passages(none).collect() == []


def best_phrases(rows, least_count, most, longest=5):
    counts, size, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            size[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if n >= least_count and len(p) > 1}
        parts = {(p[i:j], n) for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p, n in frequent.items():
            if (p, n) not in parts:
                cut = min((1000 * n * size[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-cut[0], -n, " ".join(p).encode(), count[p[: cut[1]]], count[p[cut[1] :]]))
        found += [(lang, i, p.decode(), -n, left, right, size[lang], -score) for i, (score, n, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


@pytest.mark.parametrize(("least_count", "longest"), [(2, 5), (20, 3), (5, 2)])
def test_collocations_equal_brute_force(spark, monkeypatch, least_count, longest):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    monkeypatch.setattr(collocations, "BUCKET_WORDS", 1000)
    r = random.Random(least_count)
    text = lambda: "".join(r.choice(["x", "Y", "zé", "w", "v "]) + r.choice([" ", "  ", "\t", ". ", "\n", " x y "]) for _ in range(r.randint(0, 50)))
    rows = [(r.choice(["a", "b", None]), text()) for _ in range(200)] + [("c", t) for t in ODD_TEXTS]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), 40, least_count, longest)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, least_count, 40, longest)


def test_intervals_take_few_bytes():
    """What is shuffled for each phrase of a shard: most phrases of a large corpus are rare and only sent to be counted."""
    r = np.random.default_rng(1)
    low, parts = np.cumsum(r.integers(1, 300, 20_000)), np.column_stack([np.sort(r.integers(0, 1 << 22, 20_000)), r.integers(0, 1 << 22, 20_000)])
    intervals = collocations.packed(low, np.ones(20_000, int), parts)
    assert len(intervals) < 8 * 20_000
    assert (collocations.unpacked(intervals, 2) == [low, np.ones(20_000), *parts.T]).all()


def test_collocation_scores_past_64_bits(spark):
    row = [(3 * 10**12, 9 * 10**15, [7 * 10**12, 3 * 10**12], [5 * 10**12, 3 * 10**12])]
    rows = spark.createDataFrame(row, "n long, corpus long, heads array<long>, tails array<long>")
    cut = rows.select(collocations.weakest_cut(2).alias("cut")).first().cut
    assert cut.score == 1000 * row[0][0] * row[0][1] // (7 * 10**12 * 5 * 10**12)


def test_collocations_of_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize(
    "values",
    [np.arange(40) ** 3.0, np.full(40, 3.0), np.r_[900, np.linspace(64, 65, 39)], np.r_[np.ones(20), np.zeros(20)], np.ones(3)],
    ids=["steep", "equal", "outlier", "half empty", "few"],
)
def test_leading_components_equal_a_dense_solver(values):
    turned, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turned * values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found = whitening.leading_components(matrix, 16)
    wanted = np.sort(values[values > 0])[::-1][:16]
    assert np.allclose(found.values, wanted, rtol=1e-9)
    assert np.allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-9 * wanted[0])


def test_whitened_vectors(spark):
    r = np.random.default_rng(2)
    vectors = (r.standard_normal((300, 12)) * np.arange(1, 13)).astype("float32").tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12]
    rows = list(enumerate(vectors + vectors[:50] + odd))  # repeated vectors count once
    rows.pop(-5)  # an empty vector would stand for one of zeros
    found = whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 4).collect()
    x = np.floor(64 * np.array(vectors)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((350, 4))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 300 and row.identity_error < 1e-9
        exact = sum((300 * int(a) - int(b)) ** 2 for a, b in zip(x[row.vec_id % 300], x.sum(axis=0)))
        assert row.component > 1 or int(row.deviation) == exact
    assert len(found) == 1400 and np.allclose(np.abs(got[:300]), np.abs(wanted)) and np.allclose(got[300:], got[:50])


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, None)]):
        assert whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []
