"""Collocations: phrases whose words occur together far more often than apart.

Documents are cut into shards of one language, and each shard has an FM-index over its words: the Burrows-Wheeler transform of
its texts, sorted as far as the longest phrase reaches. In such an index every phrase is an interval of rows, and its number of
occurrences is the size of that interval. One step through the transform extends all intervals by a word at once. A longer
phrase is known by the shorter ones that it is a chain of: its interval lies within that of its first words, and came from that of
its last words.

Counts are summed across shards after the words, after the pairs and at the end. Only what is frequent enough in the whole corpus
is extended further: a phrase with a rare part is rare.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcemill.llm.common import saved
from sourcemill.session import shuffle_parallelism

LONGEST = 5
LEAST_COUNT = 100
SHARD_WORDS = 4_000_000
BUCKET_WORDS = 500_000  # words of the corpus for each bucket in which phrases are counted
SPREAD_FROM = 50_000  # phrases whose first part occurs this often are dealt to several buckets
BREAK, GAP = b"\n", b" "
SEPARATORS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + GAP)

# A shard's rows are numbered from ``shard``, so that shard + low is an interval's own number in the whole corpus.
SHARDS = "shard long, lang string, n_words long, words array<binary>, lows array<long>, sizes array<long>, transform binary"
# The intervals of a shard's phrases of so many parts that fall into one bucket.
PACKED = "bucket long, shard long, n_parts long, intervals binary"
# One row for each frequent phrase, and for each shard the intervals of those in one bucket.
COUNTED = "id long, n long, parts array<long>, shard long, intervals binary"


def run_keys(ids: np.ndarray, length: int) -> np.ndarray:
    """Numbers that put all runs of ``length`` ids in order; equal runs share theirs."""
    if length == 1:
        return ids
    halves = ids if length < 4 else np.unique(run_keys(ids, length // 2), return_inverse=True)[1]
    found = halves[: len(halves) - length // 2] * (halves.max() + 1) + halves[length // 2 :]
    if length % 2:
        found = np.unique(found, return_inverse=True)[1][:-1] * (ids.max() + 1) + ids[length - 1 :]
    return found


class Shard:
    """Words of one language by number, with 0 between pieces of text."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(lambda: len(self.numbers) + 1)
        self.ids = [0]

    def add(self, piece: list[bytes]) -> None:
        self.ids.extend(map(self.numbers.__getitem__, piece))
        self.ids.append(0)

    def row(self, lang: str, first_row: int) -> pa.RecordBatch:
        ids = np.array(self.ids, np.int64)
        order = np.argsort(run_keys(np.concatenate([ids, np.zeros(LONGEST - 1, np.int64)]), LONGEST))
        transform = ids[order - 1].astype("<u4").view(np.uint8).reshape(-1, 4).T
        sizes = np.bincount(ids, minlength=len(self.numbers) + 1)
        lows = np.cumsum(sizes) - sizes
        values = [first_row, lang, int(sizes[1:].sum()), list(self.numbers), lows[1:], sizes[1:], zstandard.compress(transform.tobytes())]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = [field.split()[0] for field in SHARDS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)


def indexed(documents: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """An FM-index for each shard of ``documents`` (lang, text), with the interval of every word.

    The transform is stored by byte: first the lowest of every number, then the next.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: defaultdict[str, Shard] = defaultdict(Shard)
        held, first_row = 0, (TaskContext.get().partitionId() << 33) + 1  # the same in a task that runs again
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = shards[lang]
                for piece in text.as_py().lower().translate(SEPARATORS).split(BREAK):
                    words = piece.split()
                    if words:
                        shard.add(words)
                        held += len(words) + 1
                    if held >= shard_words:
                        for name, full in shards.items():
                            yield full.row(name, first_row)
                            first_row += len(full.ids)
                        shards.clear()
                        shard, held = shards[lang], 0
        for name, rest in shards.items():
            yield rest.row(name, first_row)
            first_row += len(rest.ids)

    texts = documents.select(F.coalesce("lang", F.lit("und")), F.col("text").cast("binary")).filter("text is not null")
    return saved(texts.mapInArrow(index, SHARDS))


def packed(low: np.ndarray, size: np.ndarray, parts: np.ndarray) -> bytes:
    """Intervals in rising order, stored by byte like the transform: neighbours have most bytes in common."""
    columns = np.ascontiguousarray(np.vstack([np.diff(low, prepend=0), size, parts.T]), "<i8")
    return zstandard.compress(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1).tobytes())


def unpacked(intervals: bytes, n_parts: int) -> np.ndarray:
    """One row each for low, size and every part."""
    stored = np.frombuffer(zstandard.decompress(intervals), np.uint8).reshape(n_parts + 2, 8, -1)
    columns = np.array(stored.transpose(0, 2, 1), order="C").view("<i8")[:, :, 0]
    columns[0] = np.cumsum(columns[0])
    return columns


def mixed(numbers: np.ndarray) -> np.ndarray:
    """A hash of each row of numbers."""
    found = np.zeros(len(numbers), np.uint64)
    for column in numbers.T.astype(np.uint64):
        found = (found ^ column) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return found


def bucket_of(parts: np.ndarray, first_n: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each phrase, the same in all shards.

    Phrases with the same first part are neighbours in a shard and take little room together, so they share a bucket
    unless that part, which occurs ``first_n`` times in the corpus, is very frequent.
    """
    rest = mixed(parts[:, 1:]) % (first_n // SPREAD_FROM + 1).astype(np.uint64)
    return (mixed(np.column_stack([parts[:, 0].astype(np.uint64), rest])) % np.uint64(buckets)).astype(np.int64)


def extended(words: int, buckets: int, again: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the intervals of all phrases of a shard that are longer than its live ones by up to ``words`` words.

    Every part of such a phrase that is as long as the live ones must be live; its ``parts`` are their ids in order.
    Where the phrases lie is only kept if they are to be extended ``again``.
    """

    def extend(index: pa.Table, live: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and live.num_rows:
            shard = index["shard"][0].as_py()
            stored = np.frombuffer(zstandard.decompress(index["transform"][0].as_py()), np.uint8)
            transform = np.ascontiguousarray(stored.reshape(4, -1).T).view("<u4").ravel()
            step = np.argsort(transform, kind="stable")  # the row that each row leads to when its first word goes
            if "intervals" in live.column_names:
                low, size, ids, n = np.concatenate([unpacked(block.as_py(), 2) for block in live["intervals"]], axis=1)
            else:
                low, size, ids, n = (live[name].to_numpy() for name in ("low", "size", "id", "n"))
            first = np.zeros(len(step), np.int64)  # the live phrase that each row begins with, numbered from 1
            first[np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())] = np.repeat(np.arange(len(ids)) + 1, size)
            phrase, parts = first, ids.reshape(-1, 1)
            for _ in range(words):
                rest = phrase[step]
                rows = np.flatnonzero((first > 0) & (rest > 0))
                if not len(rows):
                    break
                a, b = first[rows], rest[rows]
                new = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
                parts = np.column_stack([ids[a[new] - 1], parts[b[new] - 1]])
                size = np.diff(np.append(new, len(rows)))
                phrase = np.zeros(len(step), np.int64)
                phrase[rows] = np.repeat(np.arange(len(new)) + 1, size)
                lows = rows[new] if again else np.zeros(len(new), np.int64)
                bucket = bucket_of(parts, n[a[new] - 1], buckets)
                order = np.argsort(bucket, kind="stable")
                for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    found.append((int(bucket[at[0]]), shard, parts.shape[1], packed(lows[at], size[at], parts[at])))
        kinds = {"bucket": pa.int64(), "shard": pa.int64(), "n_parts": pa.int64(), "intervals": pa.binary()}
        return pa.table([pa.array([row[at] for row in found], kind) for at, kind in enumerate(kinds.values())], names=list(kinds))

    return extend


def frequent_in_bucket(least_count: int, again: bool) -> Callable[[pa.Table], pa.Table]:
    """Counts the phrases of one bucket and keeps the frequent ones, with their intervals if they are to be extended ``again``."""

    def count(bucket: pa.Table) -> pa.Table:
        shards, lengths = bucket["shard"].to_numpy(), bucket["n_parts"].to_numpy()
        names = [field.split()[0] for field in COUNTED.split(", ")]
        found = []
        for n_parts in np.unique(lengths).tolist():
            chosen = np.flatnonzero(lengths == n_parts)
            blocks = [unpacked(bucket["intervals"][at].as_py(), n_parts) for at in chosen.tolist()]
            ends = np.cumsum([block.shape[1] for block in blocks])
            shard = np.repeat(shards[chosen], np.diff(ends, prepend=0))
            low, size, *parts = np.concatenate(blocks, axis=1)
            order = np.lexsort(parts)
            parts = np.column_stack(parts)[order]
            starts = np.flatnonzero(np.concatenate([[True], (parts[1:] != parts[:-1]).any(axis=1)]))
            n, ids = np.add.reduceat(size[order], starts), np.minimum.reduceat((shard + low)[order], starts)
            kept = np.flatnonzero(n >= least_count)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(parts[starts[kept]].ravel()), n_parts).cast(pa.list_(pa.int64()))
            none = [pa.nulls(len(kept), pa.int64()), pa.nulls(len(kept), pa.binary())]
            found.append(pa.table([pa.array(ids[kept]), pa.array(n[kept]), lists, *none], names=names))
            if again:
                phrase = np.empty(len(order), np.int64)
                phrase[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
                for number, at in zip(shards[chosen].tolist(), np.split(np.arange(len(order)), ends[:-1])):
                    at = at[n[phrase[at]] >= least_count]
                    if len(at):
                        live = packed(low[at], size[at], np.column_stack([ids[phrase[at]], n[phrase[at]]]))
                        row = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())), pa.array([number]), pa.array([live], pa.binary())]
                        found.append(pa.table(row, names=names))
        return pa.concat_tables(found)

    return count


def frequent(intervals: DataFrame, phrase: list[str], least_count: int) -> DataFrame:
    """The intervals of phrases that occur often enough in all shards together, with the phrase's count ``n`` and ``id``."""
    whole = Window.partitionBy(*phrase)
    counted = intervals.withColumn("n", F.sum("size").over(whole)).withColumn("id", F.min(F.col("shard") + F.col("low")).over(whole))
    return saved(counted.filter(F.col("n") >= least_count))


def phrases_of(live: DataFrame) -> DataFrame:
    """One row for each phrase of some frequent intervals."""
    return live.filter(F.col("id") == F.col("shard") + F.col("low"))


def joined_phrases(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases ``longer`` (key, first, last, n) with their words and counts, from those of phrases a word shorter."""
    head = shorter.select(F.col("key").alias("first"), "lang", "words", "heads")
    tail = shorter.select(F.col("key").alias("last"), F.slice("words", -1, 1).alias("word"), "tails")
    grown = [F.concat("words", "word").alias("words"), *(F.concat(x, F.array("n")).alias(x) for x in ("heads", "tails"))]
    return saved(longer.join(head, "first").join(tail, "last").select("key", "first", "last", "lang", "n", *grown))


def phrase_counts(shards: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> list[DataFrame]:
    """For each length from 2 up, the frequent phrases: (key, first, last, lang, n, words, heads, tails).

    ``heads`` and ``tails`` hold the counts of the phrase's first and last words, by their number; ``first`` and ``last`` are
    the keys of the phrase without its last and without its first word.
    """
    index = shards.select("shard", "transform").groupBy("shard")
    buckets = (shards.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS + 1

    def longer(live: DataFrame, words: int, again: bool) -> DataFrame:
        intervals = index.cogroup(live.groupBy("shard")).applyInArrow(extended(words, buckets, again), PACKED)
        dealt = intervals.repartition(shuffle_parallelism(shards.sparkSession), "bucket")
        return saved(dealt.groupBy("bucket").applyInArrow(frequent_in_bucket(least_count, again), COUNTED))

    listed = shards.select("shard", "lang", F.inline(F.arrays_zip("words", "lows", "sizes")).alias("word", "low", "size"))
    words = frequent(listed, ["lang", "word"], least_count)
    single = phrases_of(words).select(F.array("id").alias("key"), "lang", F.array(F.col("word").cast("string")).alias("words"), F.array("n").alias("heads"))
    pairs = longer(words.select("shard", "low", "size", "id", "n"), 1, longest > 2)
    ends = [F.slice("parts", place, 1).alias(name) for place, name in ((1, "first"), (2, "last"))]
    levels = [joined_phrases(pairs.filter("shard is null").select((F.array("id") if longest > 2 else F.col("parts")).alias("key"), "n", *ends), single.withColumn("tails", F.col("heads")))]
    if longest > 2:
        chains = longer(pairs.filter("shard is not null").select("shard", "intervals"), longest - 2, False)
        for parts in range(2, longest):  # a phrase of three words has two pairs
            ends = [F.slice("parts", place, parts - 1).alias(name) for place, name in ((1, "first"), (2, "last"))]
            chosen = chains.filter(F.size("parts") == parts).select(F.col("parts").alias("key"), "n", *ends)
            levels.append(joined_phrases(chosen, levels[-1]))
    return levels


def weakest_cut(length: int) -> Column:
    """(score, k, l, r) of the cut after k words at which a phrase of this length holds together least.

    The score is floor(1000 * n * corpus / (l * r)), where ``corpus`` is the number of all words. Decimals keep it exact.
    """
    cuts = []
    for k in range(1, length):
        left, right = F.element_at("heads", k), F.element_at("tails", length - k)
        above = F.lit(1000).cast("decimal(4,0)") * F.col("n").cast("decimal(16,0)") * F.col("corpus").cast("decimal(16,0)")
        below = left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
        score = F.call_function("div", above, below)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(documents: DataFrame, most: int = 2000, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` phrases of each language that hold together best.

    A phrase has 2 to ``longest`` words within one piece of text; pieces end at the characters .,;:!? and at line ends, and
    A-Z count as a-z. It occurs ``a`` times, at least ``least_count``; its first and last words, cut where they hold together
    least, occur ``l`` and ``r`` times, and ``n`` is the number of the language's words. A phrase that only occurs within one
    longer phrase is left out. Ties in the score go to the more frequent phrase, then to the first in byte order.

    A NULL language counts as "und"; NULL and empty texts have no words. Rows count each time that they are repeated.
    """
    shards = indexed(documents)
    levels = phrase_counts(shards, least_count, longest)
    found = []
    for length, phrases in enumerate(levels, 2):
        if length < longest:
            longer = levels[length - 1]
            parts = longer.select(F.col("first").alias("key"), "n").union(longer.select(F.col("last").alias("key"), "n"))
            phrases = phrases.join(parts.groupBy("key").agg(F.max("n").alias("within")), "key", "left")
            phrases = phrases.filter("within is null or within < n")
        corpus = shards.groupBy("lang").agg(F.sum("n_words").alias("corpus"))
        cut = phrases.join(corpus, "lang").withColumn("cut", weakest_cut(length))
        found.append(cut.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("corpus").alias("n"), "cut.score"))
    whole = found[0]
    for part in found[1:]:
        whole = whole.union(part)
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
