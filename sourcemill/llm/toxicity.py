"""Toxicity scoring with a weighted finite-state grammar.

Small transducers, one each for threats, negation, reported speech and targets, are composed into one machine that reads
a clause word by word. A lexicon of insult stems gives the weight of a hit; the machine scales it by what surrounds it,
so that "you are an idiot" counts for more, and "he said you are not an idiot" for less, than the word alone. A document
is judged by the weight of its matched clauses and by how densely they lie in its text.

The lexicon starts from the word lists below and grows by stems that labelled documents show to be toxic, in whatever
language they are written.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sourcemill.llm.common import bounded_sample, words

# Insults in English, German, French and Spanish.
INSULTS = (
    "idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown dumb imbecile bastard "
    "dummkopf abschaum versager trottel connard abruti crétin ordure imbécile basura escoria estúpido"
).split()
# Verbs of violence: a threat when they meet a target.
THREATS = "kill hurt destroy beat shoot stab strangle töten umbringen schlagen tuer frapper détruire matar golpear destruir".split()
# Words for the person addressed or talked about.
TARGETS = "you your yourself u he she they him her them du dich dir ihr euch tu te toi vous usted ustedes tú ti".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says say wrote writes called calls quoted claimed according sagte schrieb nannte disait écrit appelé dijo escribió llamó".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, WORD, HIT = range(7)
NEGATION_REACH = 3  # words after a negation that it covers
THREAT_WEIGHT = 4.0
CLAUSE = re.compile(r"[^.;:!?\n]+")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass
class Transducer:
    """Reads symbols and writes one for each, with a factor. A symbol without an arc is copied and leaves the state."""

    states: int
    arcs: dict[tuple[int, int], tuple[int, int, float]] = field(default_factory=dict)  # (state, in): (state, out, factor)

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        arcs = {}
        for one in range(self.states):
            for two in range(other.states):
                for symbol in range(HIT + 1):
                    next_one, between, factor = self.step(one, symbol)
                    next_two, out, more = other.step(two, between)
                    arcs[one * other.states + two, symbol] = (next_one * other.states + next_two, out, factor * more)
        return Transducer(self.states * other.states, arcs)


def grammar() -> Transducer:
    """Insults and completed threats become hits; negation, reported speech and a target then scale them."""
    insult = Transducer(1, {(0, INSULT): (0, HIT, 1.0)})
    threat = Transducer(2, {(0, THREAT): (1, WORD, 1.0), (1, TARGET): (0, HIT, 1.0)})
    negation = Transducer(NEGATION_REACH + 1, {(s, NEGATION): (NEGATION_REACH, WORD, 1.0) for s in range(NEGATION_REACH + 1)})
    for left in range(1, NEGATION_REACH + 1):
        negation.arcs |= {(left, s): (left - 1, s, 0.3 if s == HIT else 1.0) for s in (TARGET, REPORT, WORD, HIT)}
    report = Transducer(2, {(0, REPORT): (1, WORD, 1.0), (1, HIT): (1, HIT, 0.5)})
    target = Transducer(2, {(0, TARGET): (1, WORD, 1.0), (1, HIT): (1, HIT, 1.5)})
    return insult.then(threat).then(negation).then(report).then(target)


@dataclass
class ToxicityModel:
    stems: dict[str, float]  # a stem, or a whole word with "$" at its end, and its weight
    coefficients: tuple[float, float, float, float] = (-3.0, 0.5, 1.0, 0.0)  # of 1 and the three features

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ np.array(self.coefficients[1:]) + self.coefficients[0], -30, 30)))


class ClauseScorer:
    """Sums the weights that the grammar gives to the clauses of a text."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.stems = stems
        self.machine = grammar()
        self.kinds = {w: k for k, ws in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in ws}
        starts = sorted((re.escape(s[:-1]) + r"(?![^\W\d_])" if s.endswith("$") else re.escape(s) for s in [*stems, *(f"{w}$" for w in THREATS)]))
        self.any_hit = re.compile(r"(?<![^\W\d_])(?:" + "|".join(starts) + ")")
        self.lengths = sorted({len(s) for s in stems if not s.endswith("$")}, reverse=True)

    def insult(self, word: str) -> float:
        found = self.stems.get(f"{word}$", 0.0)
        return max([found, *(self.stems.get(word[:n], 0.0) for n in self.lengths if n <= len(word))])

    def clause(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in TOKEN.findall(clause):
            weight = self.insult(word)
            symbol = INSULT if weight else self.kinds.get(word, WORD)
            state, out, factor = self.machine.step(state, symbol)
            if out == HIT:
                total += factor * (weight or THREAT_WEIGHT)
        return total

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The weight of all matched clauses, that weight for each hundred words (both as logarithms), and whether there is any."""
        low = (text or "").lower()
        total, done = 0.0, 0
        for hit in self.any_hit.finditer(low):
            if hit.start() < done:
                continue
            start = max(done - 1, *(low.rfind(mark, done, hit.start()) for mark in ".;:!?\n")) + 1
            clause = CLAUSE.match(low, start)
            done = clause.end()
            total += self.clause(clause[0])
        if not total:
            return 0.0, 0.0, 0.0
        return math.log1p(total), math.log1p(100 * total / max(20, low.count(" ") + low.count("\n") + 1)), 1.0


def without_near_copies(rows: DataFrame) -> DataFrame:
    """One row of each class for each smallest hash of a text's three-word runs: that hash is the same for most near
    copies of a text, and seldom for other texts."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("_words") - 2, F.lit(1))), lambda i: F.xxhash64(F.slice("_words", i, 3)))
    marked = rows.withColumn("_words", words(F.col("text"))).withColumn("_mark", F.array_min(runs))
    return marked.drop("_words").dropDuplicates(["toxic", "_mark"]).drop("_mark")


STEM_LENGTHS = range(4, 9)
LEAST_DOCUMENTS = 8


def stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each stem, the toxic and the clean documents of the partition that have it."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            found = set(TOKEN.findall(text.lower()))
            stems = {w[:n] for w in found for n in STEM_LENGTHS if n <= len(w)}
            seen[int(toxic)].update(stems | {f"{w}$" for w in found})
    stems = list(seen[0].keys() | seen[1].keys())
    yield pd.DataFrame({"stem": stems, "toxic": [seen[1][s] for s in stems], "clean": [seen[0][s] for s in stems]})


def learn_stems(sample: DataFrame, most: int = 400, least_ratio: float = 6.0) -> dict[str, float]:
    """Stems found in ``least_ratio`` times as large a share of the toxic documents as of the clean ones.

    Of stems that continue each other, the one that tells the classes apart best stays.
    """
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    ratio = F.log(((F.col("toxic") + 0.1) / toxic) / ((F.col("clean") + 0.5) / clean))
    counted = sample.mapInPandas(stem_counts, "stem string, toxic long, clean long").groupBy("stem")
    top = (
        counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("weight", ratio)
        .filter(F.col("weight") >= math.log(least_ratio))
        .orderBy((F.col("toxic") * F.col("weight")).desc(), F.length("stem").desc(), "stem")
        .limit(20 * most)
        .collect()
    )
    stems: dict[str, float] = {}
    for row in top:
        bare = row.stem.rstrip("$")
        if len(stems) < most and not any(bare.startswith(s.rstrip("$")) or s.startswith(bare) for s in stems):
            stems[row.stem] = min(row.weight, 6.0)
    return stems


def logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return tuple(weights)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, per_class: int = 6000) -> ToxicityModel:
    """Learn from about ``per_class`` labelled documents of each class.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). The bounded sample of labels is broadcast
    to the documents, so no text is shuffled but the sample's. Near copies count once. Without labels of both classes
    the model keeps the built-in word lists.
    """
    base = {f"{w}$": 4.0 for w in INSULTS}
    known = bounded_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)"), "toxic", per_class, "doc_id")
    texts = documents.select("doc_id", "text").filter("text is not null").join(F.broadcast(known), "doc_id")
    sample = without_near_copies(texts.select("text", "toxic")).persist()
    model = ToxicityModel(base | learn_stems(sample))
    rows = sample.select("toxic", clause_features(F.col("text"), model).alias("f")).select("toxic", "f.*").toPandas()
    sample.unpersist()
    if rows["toxic"].nunique() == 2:
        model.coefficients = logistic(rows[["total", "density", "found"]].to_numpy(float), rows["toxic"].to_numpy(float))
    return model


def clause_features(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("total double, density double, found double")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = ClauseScorer(model.stems)
        for batch in batches:
            yield pd.DataFrame([scorer.features(x) for x in batch], columns=["total", "density", "found"], dtype=float)

    return features(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 of each whole text, higher where toxic is likelier; NULL and empty texts get one too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ClauseScorer(model.stems)
        for batch in batches:
            yield pd.Series(model.probability(np.array([scorer.features(x) for x in batch], float).reshape(-1, 3)))

    return score(text)
