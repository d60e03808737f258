"""Removal of passages that the documents have already had, by super-k-mers of words.

A window is a run of consecutive words. Each window has a minimiser: the smallest hash of the short word runs in it. Most
neighbouring windows share theirs, and travel together as one packed string to the bucket of this minimiser. Equal windows have
equal minimisers, so one bucket sees all their places; sorting them finds the first one exactly. Strings of a task for the same
bucket are compressed together.

Nothing gathers without bound. Equal strings of a task travel once, so a text with many copies is one string a task. Short runs
that would fill a good part of a partition on their own are avoided as minimisers; a window that consists only of such runs
travels by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourcemill.session import shuffle_parallelism

WINDOW = 20
SEED_WORDS = 2  # words in the runs that minimisers are chosen from
LONGEST_RUN = 256  # windows in one packed string
SLICE_WORDS = 1_000_000  # words that a task works on at once
BUCKETS = 32  # in a partition
HEAVY_SHARE = 0.25  # of a partition; a minimiser that fills more is avoided
BASE = 0x9E3779B97F4A7C15
TOP_BIT = np.uint64(1 << 63)

BUNDLES = "bucket long, places binary, packed binary"
RANGES = "doc_id long, version long, first_word long, n_words long"
CLEANED = "doc_id long, text binary, n_words long, n_removed long"

# A document's name in sorting order: (has no id, id, hash of its text). A place is a name and a word number.
Name = tuple[bool, int, int]
Place = tuple[bool, int, int, int]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every run of ``length`` neighbours, from those of half the length."""
    if length == 1:
        return hashes
    half = length // 2
    halves = run_hashes(hashes, half)
    found = halves[: max(0, len(halves) - half)] * np.uint64(pow(BASE, half, 1 << 64)) + halves[half:]
    return found[:-1] * np.uint64(BASE) + hashes[length - 1 :] if length % 2 else found


def scattered(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their high bits spread evenly."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def least_of_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest value in every run of ``length`` neighbours."""
    if length == 1:
        return values
    half = (length + 1) // 2
    halves = least_of_runs(values, half)
    return np.minimum(halves[: len(halves) - (length - half)], halves[length - half :])


def window_starts(sizes: np.ndarray, window: int) -> np.ndarray:
    """Where windows start in texts of these sizes, none shorter than a window, that lie one behind the other."""
    inside = np.ones(sizes.sum(), bool)
    for i in range(1, window):
        inside[np.cumsum(sizes) - i] = False
    return np.flatnonzero(inside)


def minimisers(hashes: np.ndarray, heavy: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of every window of words; the window's own hash where all its word runs are heavy."""
    seed_words = min(SEED_WORDS, window)
    seeds = scattered(run_hashes(hashes, seed_words)) >> np.uint64(1)
    if len(heavy):
        seeds[heavy[np.searchsorted(heavy[:-1], seeds)] == seeds] |= TOP_BIT
    least = least_of_runs(seeds, window - seed_words + 1)
    return np.where(least >= TOP_BIT, scattered(run_hashes(hashes, window)) | TOP_BIT, least) if len(heavy) else least


class Slice:
    """The words of a few documents, cut into runs of windows that share a minimiser."""

    def __init__(self, parts: list[tuple[Name, int, list[bytes]]], heavy: np.ndarray, window: int) -> None:
        self.words = [word for _, _, words in parts for word in words]
        sizes = np.array([len(words) for _, _, words in parts], np.int64)
        starts = window_starts(sizes, window)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        least = minimisers(hashes, heavy, window)[starts]
        firsts = np.cumsum(sizes) - sizes
        opens = np.zeros(len(self.words), bool)
        opens[firsts] = True
        new = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]) | opens[starts])
        inside = np.arange(len(least)) - np.repeat(new, np.diff(np.append(new, len(least))))
        new = np.flatnonzero(inside % LONGEST_RUN == 0)
        self.keys, self.starts = least[new], starts[new]
        self.sizes = np.diff(np.append(new, len(least))) + window - 1
        self.owners = np.searchsorted(firsts, self.starts, side="right") - 1
        self.places = self.starts - firsts[self.owners] + np.array([at for _, at, _ in parts], np.int64)[self.owners]
        self.names = [name for name, _, _ in parts]
        self.first_windows = run_hashes(hashes, window)[self.starts]

    def strings(self) -> Iterator[tuple[int, Place, int, bytes]]:
        """(minimiser, place, number of words, packed words) of each run."""
        columns = (self.keys.view(np.int64), self.owners, self.places, self.starts, self.sizes)
        for key, owner, place, start, size in zip(*(column.tolist() for column in columns)):
            yield key, (*self.names[owner], place), size, b" ".join(self.words[start : start + size])


def slices(batches: Iterator[pa.RecordBatch], heavy: np.ndarray, window: int) -> Iterator[Slice]:
    parts: list[tuple[Name, int, list[bytes]]] = []
    taken = 0
    for batch in batches:
        for doc_id, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = (text.as_py() or b"").split()
            for at in range(0, len(words) - window + 1, SLICE_WORDS):  # parts of a long text overlap by less than a window
                parts.append(((doc_id is None, doc_id or 0, version), at, words[at : at + SLICE_WORDS + window - 1]))
                taken += len(parts[-1][2])
                if taken >= SLICE_WORDS:
                    yield Slice(parts, heavy, window)
                    parts, taken = [], 0
    if parts:
        yield Slice(parts, heavy, window)


def table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of whole numbers, and of bytes in columns declared binary."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    kinds = [pa.binary() if kind == "binary" else pa.int64() for _, kind in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[name for name, _ in fields])


def squeezed(rows: list[tuple]) -> bytes:
    """Rows of whole numbers, compressed by column."""
    return zstandard.compress(np.array(rows, np.int64).T.tobytes())


def unsqueezed(data: bytes, width: int) -> list[tuple]:
    return list(zip(*np.frombuffer(zstandard.decompress(data), np.int64).reshape(width, -1).tolist()))


def id_of(name: tuple) -> int | None:
    return None if name[0] else name[1]


def heavy_minimisers(texts: DataFrame, window: int) -> np.ndarray:
    """Minimisers that would fill more than a share of a partition with different strings.

    Their number is bounded by the number of partitions. What a task has seldom is not sent: at most half the share is lost.
    """
    partitions = shuffle_parallelism(texts.sparkSession)
    share = HEAVY_SHARE / partitions
    nothing = np.empty(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, nothing, window):
            alike = scattered(part.first_windows * np.uint64(BASE) + part.sizes.astype(np.uint64))
            different = np.unique(alike, return_index=True)[1]
            keys, counts = np.unique(part.keys[different].view(np.int64), return_counts=True)
            often = counts > share / 2 * len(different)
            yield table([*zip(keys[often].tolist(), counts[often].tolist()), (None, len(different))], "key long, strings long")

    counted = texts.mapInArrow(count, "key long, strings long").groupBy("key").agg(F.sum("strings").alias("strings"))
    most = counted.orderBy(F.col("strings").desc(), F.col("key").asc_nulls_first()).limit(int(2 / share) + 1).collect()
    total = most[0].strings if most else 0
    found = [row.key for row in most if row.key is not None and row.strings > max(1.0, share / 2 * total)]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def later_windows(strings: list[tuple[bytes, Place]], window: int) -> list[tuple]:
    """The word ranges of all windows in distinct strings but the first of each kind."""
    if not strings:
        return []
    texts = [packed.split(b" ") for packed, _ in strings]
    words = [word for text in texts for word in text]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = window_starts(sizes, window)
    numbers = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    hashes = run_hashes(numbers, window)[starts]
    order = np.argsort(hashes)
    alike = hashes[order][1:] == hashes[order][:-1]
    candidates = starts[order[np.concatenate([alike, [False]]) | np.concatenate([[False], alike])]]
    firsts = np.cumsum(sizes) - sizes
    owners = np.searchsorted(firsts, candidates, side="right") - 1

    windows = []
    for start, owner, first in zip(candidates.tolist(), owners.tolist(), firsts[owners].tolist()):
        *name, place = strings[owner][1]
        windows.append((b" ".join(words[start : start + window]), (*name, place + start - first)))
    windows.sort()
    later = sorted(now[1] for before, now in zip(windows, windows[1:]) if before[0] == now[0])

    ranges: list[list] = []
    for *name, at in later:
        if ranges and ranges[-1][0] == name and at <= ranges[-1][2]:
            ranges[-1][2] = at + window
        else:
            ranges.append([name, at, at + window])
    return [(id_of(name), name[2], start, end - start) for name, start, end in ranges]


def repeated_ranges(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (doc_id, version, first_word, n_words) that together cover every window found earlier as well.

    ``documents`` has doc_id, version and text as bytes. Ranges may overlap.
    """
    heavy = heavy_minimisers(documents, window)
    partitions = shuffle_parallelism(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, heavy, window):
            strings = list(part.strings())
            firsts: dict[bytes, Place] = {}
            for _, place, _, packed in strings:
                if firsts.setdefault(packed, place) > place:
                    firsts[packed] = place
            bundles: dict[int, tuple[list[Place], list[bytes]]] = {}
            repeats: list[tuple] = []  # (place, number of words)
            for key, place, size, packed in strings:
                if firsts[packed] == place:
                    places, texts = bundles.setdefault(key % (partitions * BUCKETS), ([], []))
                    places.append(place)
                    texts.append(packed)
                elif repeats and repeats[-1][:3] == place[:3] and repeats[-1][3] < place[3] <= repeats[-1][3] + repeats[-1][4]:
                    repeats[-1] = (*repeats[-1][:4], place[3] + size - repeats[-1][3])
                else:
                    repeats.append((*place, size))
            rows = [(bucket, squeezed(places), zstandard.compress(b"\n".join(texts))) for bucket, (places, texts) in bundles.items()]
            if repeats:  # known already: they only pass through
                rows.append((repeats[0][3] % (partitions * BUCKETS), squeezed(repeats), None))
            yield table(rows, BUNDLES)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[bytes, Place]] = []
        group: dict[bytes, Place] = {}
        last, held = None, 0
        for batch in batches:
            found: list[tuple] = []
            for bucket, places, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if packed is None:
                    found += [(id_of(repeat), repeat[2], *repeat[3:]) for repeat in unsqueezed(places, 5)]
                    continue
                if bucket != last:
                    waiting += group.items()
                    group, last = {}, bucket
                    if held >= SLICE_WORDS:
                        found += later_windows(waiting, window)
                        waiting, held = [], 0
                for text, place in zip(zstandard.decompress(packed).split(b"\n"), unsqueezed(places, 4)):
                    known = group.setdefault(text, place)
                    if known is place:
                        held += text.count(b" ") + 1
                    elif known != place:
                        group[text], later = min(known, place), max(known, place)
                        found.append((id_of(later), later[2], later[3], text.count(b" ") + 1))
            yield table(found, RANGES)
        yield table(later_windows(waiting + list(group.items()), window), RANGES)

    bundles = documents.mapInArrow(send, BUNDLES).repartition(partitions, "bucket")
    return bundles.sortWithinPartitions("bucket").mapInArrow(receive, RANGES)


def without_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed): every document without the words of passages that occur earlier.

    A word goes if some run of ``window`` words over it also starts earlier: in a document with a smaller doc_id, or before in
    the same one. The text left is its words, joined by one space. Words are separated by ASCII white space.

    NULL and empty texts have no words and give an empty text. NULL ids come after all others; documents that share an id are
    put in the order of a hash of their texts. Rows that share both id and text are one document and come out alike.
    """
    named = documents.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) version", "cast(text as binary) text")
    ranges = repeated_ranges(named, window)
    listed = ranges.groupBy(F.col("doc_id").alias("owner"), F.col("version").alias("owner_version")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("ranges")
    )
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("version") == F.col("owner_version"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                kept = words
                if ranges.is_valid:
                    left = np.ones(len(words), bool)
                    for cut in ranges.as_py():
                        left[cut["first_word"] : cut["first_word"] + cut["n_words"]] = False
                    kept = [words[i] for i in np.flatnonzero(left).tolist()]
                rows.append((doc_id, b" ".join(kept), len(words), len(words) - len(kept)))
            yield table(rows, CLEANED)

    cleaned = named.join(listed, same, "left").select("doc_id", "text", "ranges").mapInArrow(remove, CLEANED)
    return cleaned.withColumn("text", F.col("text").cast("string"))
