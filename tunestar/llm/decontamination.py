"""Find benchmark items inside training documents, also slightly changed ones.

A document is read through windows as long as an item.  Each window that shares a shingle with the
benchmark gets a SimHash, an index of fingerprint parts returns every item within the radius, and the
shingles' multiset similarity decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.words import shingle_hashes, word_hash, words_of
from tunestar.session import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts at similarity 0.8 differ in 10 of 64 bits on average, in over 21 about once in 10,000.
RADIUS = 21
#: Benchmark text held by a task at once; a larger benchmark takes more passes over the documents.
BLOCK_BYTES = 16 << 20

LEAK_SCHEMA = "doc_id long, item_id long, similarity double, distance int, first_word int, n_words int"


def simhash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each run of ``size`` hashes."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    majority = (sums[size:] - sums[:-size]) * 2 > size
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query.

    Of eight parts of a fingerprint within the radius, at least one is within an eighth of it.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints, self.radius = fingerprints, radius
        values, parts = np.arange(256, dtype=np.uint8), fingerprints.view(np.uint8).reshape(-1, 8)
        self.near = np.bitwise_count(values[None, :, None] ^ parts.T[:, None, :]) <= radius // 8

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of queries and of fingerprints near them, and their distances."""
        found = np.zeros((len(queries), len(self.fingerprints)), bool)
        for part, values in enumerate(queries.view(np.uint8).reshape(-1, 8).T):
            found |= self.near[part, values]
        query, stored = np.nonzero(found)
        distance = np.bitwise_count(queries[query] ^ self.fingerprints[stored])
        close = distance <= self.radius
        return query[close], stored[close], distance[close]


class LeakFinder:
    """Looks for the given items in one document after another."""

    def __init__(
        self, items: list[tuple[int, str]], similarity: float = SIMILARITY, radius: int = RADIUS,
        shingle_words: int = SHINGLE_WORDS,
    ) -> None:
        self.similarity = similarity
        self.codes: dict[str, int] = {}
        own: dict[tuple[int, int], list] = defaultdict(list)
        for item_id, text in items:
            words = words_of((text or "").lower())
            if not words:
                continue
            for word in words:
                self.codes.setdefault(word, len(self.codes) + 1)
            size = min(shingle_words, len(words))
            hashes = shingle_hashes(np.array([word_hash(w) for w in words], np.uint64), size)
            own[size, len(hashes)].append((item_id, hashes))
        self.word_hashes = np.array([0, *map(word_hash, self.codes)], np.uint64)
        self.sizes: dict[int, list] = defaultdict(list)
        self.known: dict[int, np.ndarray] = {}
        for (size, n), group in sorted(own.items()):
            prints = np.concatenate([simhash_windows(h, n) for _, h in group])
            self.sizes[size].append((n, group, HammingIndex(prints, radius)))
        for size, groups in self.sizes.items():
            self.known[size] = np.unique(np.concatenate([h for _, group, _ in groups for _, h in group]))

    def find(self, text: str) -> list[tuple[int, float, int, int, int]]:
        """For each item in the text its best window: id, similarity, distance, first word, words."""
        words = words_of(text.lower())
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), np.int64, len(words))
        hashes, complete, best = self.word_hashes[codes], False, {}
        for size, groups in self.sizes.items():
            if len(words) < size:
                continue
            unknown = np.concatenate([[0], np.cumsum(codes == 0)])
            whole = np.flatnonzero(unknown[size:] == unknown[:-size])
            known, own = self.known[size], shingle_hashes(hashes, size)
            at = np.minimum(np.searchsorted(known, own[whole]), len(known) - 1)
            hits = whole[known[at] == own[whole]]
            if not len(hits):
                continue
            if not complete:
                for i in np.flatnonzero(codes == 0):
                    hashes[i] = word_hash(words[i])
                own, complete = shingle_hashes(hashes, size), True
            hit_sums = np.zeros(len(own) + 1, np.int64)
            hit_sums[hits + 1] = 1
            hit_sums = np.cumsum(hit_sums)
            for n, items, index in groups:
                width = min(n, len(own))
                starts = np.flatnonzero(hit_sums[width:] > hit_sums[:-width])
                # Neighbouring windows are fingerprinted together.
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1):
                    windows = simhash_windows(own[run[0] : run[-1] + width], width)[run - run[0]]
                    for query, stored, distance in zip(*index.search(windows)):
                        item_id, shingles = items[stored]
                        start = int(run[query])
                        similar = multiset_similarity(own[start : start + width], shingles)
                        found = (similar, -int(distance), -start)
                        if similar >= self.similarity and found > best.get(item_id, (0,))[:3]:
                            best[item_id] = (*found, width + size - 1)
        return [(item, s, -d, -start, n) for item, (s, d, start, n) in best.items()]


def multiset_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles, each as often as both have it, as a share of all."""
    common = (Counter(a.tolist()) & Counter(b.tolist())).total()
    return common / (len(a) + len(b) - common)


def leak_finders(benchmark: DataFrame, **options) -> Iterator[LeakFinder]:
    """Finders for bounded blocks of the benchmark's items; one for a benchmark of usual size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield LeakFinder([tuple(row) for row in own.distinct().collect()], **options)


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row for each benchmark item found in each document, with the most similar place.

    Case and punctuation don't count.  Documents and items without words match nothing; an item of fewer
    than five words is one shingle and must occur unchanged.  Repeated documents give repeated rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(finder) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrow.bounded(batches, "text"):
                ids = batch["doc_id"].to_pylist()
                found = [
                    {"doc_id": i, "item_id": item, "similarity": s, "distance": d, "first_word": at, "n_words": n}
                    for i, text in zip(ids, arrow.texts(batch["text"]))
                    for item, s, d, at, n in finder.value.find(text)
                ]
                yield pa.RecordBatch.from_pylist(found, schema=_LEAK_ARROW)

        return rows.mapInArrow(find, LEAK_SCHEMA)

    share = docs.sparkSession.sparkContext.broadcast
    first, *more = [search(share(finder)) for finder in leak_finders(benchmark, **options)]
    for other in more:
        first = first.union(other)
    return first


_LEAK_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
    ("distance", pa.int32()), ("first_word", pa.int32()), ("n_words", pa.int32()),
])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged."""
    for finder in leak_finders(benchmark, **options):
        shared = docs.sparkSession.sparkContext.broadcast(finder)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in arrow.bounded(batches, "text"):
                yield batch.filter(pa.array([not shared.value.find(x) for x in arrow.texts(batch["text"])]))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
