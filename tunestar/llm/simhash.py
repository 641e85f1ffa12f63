"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Only distinct fingerprints are compared.  Two that differ in at most r bits agree wholly in one of r + 1
parts, so fingerprints meet in buckets by part; a bucket that is still large is cut again by more bits.
In a bucket the fingerprints stand as bit planes: one machine word holds one bit of 64 fingerprints, and
three words count up to the radius for all 64 at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunestar.llm import arrow
from tunestar.operators.components import connected_components
from tunestar.session import checkpoint_root, read_table

SHINGLE_WORDS = 3
RADIUS = 3
LARGE_BUCKET = 4096
_QUERIES = 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: bit i is set if over half of its shingles' hashes have it set.

    Words are split at ASCII white space and lower-cased from A to Z.  A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if len(words) <= shingle_words:
        return _hash(b" ".join(words)) if words else 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(_hash, shingles), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64)
    return int.from_bytes(np.packbits(bits.sum(0, dtype=np.uint32) * 2 > n, bitorder="little").tobytes(), "little")


def add_fingerprints(rows: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the column ``text`` by ``fingerprint``, its 64 bits as a long."""
    others = [c for c in rows.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.bounded(batches, "text"):
            found = [fingerprint(x, shingle_words) for x in arrow.byte_texts(batch["text"])]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), values], names=[*others, "fingerprint"])

    return rows.mapInArrow(add, rows.drop("text").withColumn("fingerprint", F.lit(0).cast("long")).schema)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Bit ``j`` of row ``i`` is set where query ``i`` and fingerprint ``j`` differ in at most ``radius`` bits.

    ``planes[b]`` holds bit ``b`` of all fingerprints, 64 to a word.
    """
    carries = max(radius.bit_length(), 1)
    count = [np.zeros((len(queries), planes.shape[1]), np.uint64) for _ in range(carries)]
    # Counters start so that they overflow at the first bit beyond the radius.
    spare = (1 << carries) - 1 - radius
    for i in range(carries):
        if spare >> i & 1:
            count[i] |= _ALL
    over = np.zeros_like(count[0])
    for b in range(64):
        flip = (queries >> np.uint64(b) & np.uint64(1)) * _ALL
        carry = planes[b] ^ flip[:, None]
        for own in count:
            own ^= carry
            carry &= ~own
        over |= carry
        if b % 8 == 7 and b > 15 and (over == _ALL).all():
            break
    return ~over


def bit_planes(values: np.ndarray) -> np.ndarray:
    """The fingerprints' bits as 64 rows of words; missing places of the last word repeat the first value."""
    padded = np.full(-(-len(values) // 64) * 64, values[0], np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def local_roots(values: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the position of the first one that links within the radius lead to."""
    n, roots = len(values), np.arange(len(values))
    planes = bit_planes(values)
    for start in range(0, n, _QUERIES):
        near = within_radius(values[start : start + _QUERIES], planes[:, start // 64 :], radius)
        rows, words = np.nonzero(near)
        bits = np.unpackbits(near[rows, words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, bit = np.nonzero(bits)
        a, b = start + rows[which], start // 64 * 64 + words[which] * 64 + bit
        keep = (b < n) & (a < b)
        a, b = a[keep], b[keep]
        while len(a):
            low = np.minimum(roots[a], roots[b])
            np.minimum.at(roots, roots[a], low)
            np.minimum.at(roots, roots[b], low)
            while (roots != roots[roots]).any():
                roots = roots[roots]
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]
    return roots


def _bucket_masks(radius: int) -> list[list[int]]:
    """The bits that must agree, level by level: each mask of a level widens masks of the one before.

    The first levels take more and more bits of one of radius + 1 parts; the later ones add a part of
    what is left, of which one agrees as well.
    """
    def split(bits: list[int]) -> list[list[int]]:
        size = -(-len(bits) // (radius + 1))
        return [bits[i : i + size] for i in range(0, len(bits), size)]

    def mask(bits: list[int]) -> int:
        return sum(1 << b for b in bits)

    parts = split(list(range(64)))
    levels = [[mask(p[:n]) for p in parts] for n in (8, 12, len(parts[0]))]
    chosen = parts
    while len(chosen) < 64 * (radius + 1):
        chosen = [p + q for p in chosen for q in split([b for b in range(64) if b not in p])]
        levels.append([mask(p) for p in chosen])
    return levels


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, large: int = LARGE_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Not every close pair gets a row, but a chain of rows joins it.
    """
    def compare(table: pa.Table) -> pa.Table:
        values = np.sort(table["fingerprint"].to_numpy().view(np.uint64))
        roots = local_roots(values, radius)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[roots[linked]]})

    links, level = None, 0
    levels = _bucket_masks(radius)
    rows = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("part"))
    while True:
        masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in levels[level]])
        keyed = rows.withColumn("key", F.col("fingerprint").bitwiseAND(F.element_at(masks, F.col("part") + 1)))
        sizes = keyed.groupBy("part", "key").count().where(F.col("count") > 1)
        hot = sizes.where(F.col("count") > large).select("part", "key")
        last = level + 1 == len(levels) or not hot.limit(1).count()
        small = keyed if last else keyed.join(hot, ["part", "key"], "left_anti")
        found = small.groupBy("part", "key").applyInArrow(compare, "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        level += 1
        wider = len(levels[level]) // len(levels[level - 1])
        rows = keyed.join(hot, ["part", "key"], "left_semi").select("fingerprint", "part")
        if wider > 1:
            rows = rows.select(
                "fingerprint",
                F.explode(F.sequence(F.col("part") * wider, F.col("part") * wider + wider - 1)).alias("part"),
            )


def group_near_copies(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint``, ``component_id`` for distinct fingerprints with their least ``doc_id``."""
    roots = connected_components(fingerprint_links(prints.select("fingerprint"), radius))
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "component_id")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  Null, empty and blank texts share fingerprint zero.  Repeated
    rows each keep their row; a null ``doc_id`` never names a group with other members.
    """
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words)
    marked = marked.checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    return marked.join(group_near_copies(prints, radius), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest ``doc_id``; columns stay.

    Of rows that share that id, one is kept.  Documents without words are one group.
    """
    checkpoint_root(docs.sparkSession)
    row = F.struct("*")
    held = docs.select(row.alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(row).alias("mark"))
    marked = add_fingerprints(held.select("id", "mark", "row.text"), shingle_words).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("doc_id")).checkpoint()
    first = (
        marked.join(group_near_copies(prints, radius), "fingerprint")
        .groupBy("component_id").agg(F.min(F.struct("id", "mark")).alias("first")).select("first.*")
    )
    # Rows that are equal in every column share id and mark; one of them stays.
    same = Window.partitionBy("id", "mark").orderBy("id")
    kept = held.join(first, ["id", "mark"]).withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return kept.select("row.*")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))
