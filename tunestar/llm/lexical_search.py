"""Rank documents for search items by the terms they share, weighted by rarity and document length.

Only terms of the items matter for a score.  Documents with the same counts of those terms and the same
length factor always score alike, so each such class is scored once, and its members share the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.session import read_table, work_dir

RESULTS = 10
#: Text of the items that are searched for in one pass over the documents.
ITEM_BYTES = 8 << 20
CLASSES_PER_BATCH = 1024

#: Letters, digits and everything beyond ASCII; A to Z in lower case, all else a gap.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
_GAPS = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
#: Stands for a null doc_id, which comes first.
_NO_ID = -(1 << 63)

BAG_SCHEMA = "id long, n long, bag binary"
_ENTRY = np.dtype([("term", "<u4"), ("tf", "<u4")])


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a text."""
    counts: Counter[bytes] = Counter()
    for part in arrow.slices(text, _GAPS):
        counts.update(part.translate(TERM_BYTES).split())
    return counts


def document_bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document its terms in all, and the numbered terms that it holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in arrow.bounded(batches, "text"):
            sizes, found = [], []
            for text in arrow.byte_texts(batch["text"]):
                counts = term_counts(text)
                own = sorted((number[term], tf) for term, tf in counts.items() if term in number)
                sizes.append(counts.total())
                found.append(np.array(own, _ENTRY).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], names=["id", "n", "bag"]
            )

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    return rows.mapInArrow(bags, BAG_SCHEMA)


def document_frequencies(bags: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each of the numbered terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            entries = np.frombuffer(arrow.utf8_column(batch["bag"])[0].tobytes(), _ENTRY)
            found += np.bincount(entries["term"], minlength=terms)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["term", "documents"])

    frequencies = np.zeros(terms, np.int64)
    counted = bags.select("bag").mapInArrow(count, "term long, documents long")
    for term, documents in counted.groupBy("term").agg(F.sum("documents")).collect():
        frequencies[term] = documents
    return frequencies


def bag_classes(bags: DataFrame, documents: int, terms: int, most: int) -> DataFrame:
    """Each distinct pair of a bag and a length factor ``m``, with the ``most`` smallest ids that have it.

    No result can hold more than ``most`` members of a class.  Bags are brought together by their hash and
    told apart by their content.
    """
    share = F.call_function(
        "div", F.lit(90).cast("decimal(2,0)") * F.col("n").cast("decimal(17,0)") * F.lit(documents).cast("decimal(17,0)"),
        F.lit(max(terms, 1)).cast("decimal(19,0)"),
    )
    keyed = bags.where("length(bag) > 0").select("id", "bag", (share + 10).alias("m"), F.xxhash64("bag").alias("hash"))
    place = F.row_number().over(Window.partitionBy("hash", "m", "bag").orderBy("id"))
    first = keyed.withColumn("place", place).where(F.col("place") <= most)
    return first.groupBy("hash", "m", "bag").agg(F.sort_array(F.collect_list("id")).alias("ids")).drop("hash")


def best_places(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """For each column, the rows with the highest scores; equal scores by ascending id."""
    return np.lexsort((ids, -scores), axis=0)[:most]


def rank_classes(classes: DataFrame, items: list[list[int]], weights: np.ndarray, most: int) -> DataFrame:
    """``item``, ``score`` and ``ids`` of the best classes of every task for each item.

    ``items`` holds the term numbers of each item.
    """
    held = [(term, at) for at, terms in enumerate(items) for term in terms]
    term, item = np.array(sorted(held), np.int64).reshape(-1, 2).T
    starts = np.searchsorted(term, np.arange(len(weights) + 1))
    shared = classes.sparkSession.sparkContext.broadcast((item, starts, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, starts, weights = shared.value
        columns = np.arange(len(items))
        best = np.zeros((0, len(items)), np.int64)
        first = np.zeros((0, len(items)), np.int64)
        members = np.zeros((0, len(items)), object)
        for batch in (b.slice(i, CLASSES_PER_BATCH) for b in batches for i in range(0, b.num_rows, CLASSES_PER_BATCH)):
            data, ends = arrow.utf8_column(batch["bag"])
            entries = np.frombuffer(data.tobytes(), _ENTRY)
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends) // _ENTRY.itemsize)
            m, tf = batch["m"].to_numpy()[row], entries["tf"].astype(np.int64)
            value = weights[entries["term"]] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            times = np.diff(starts)[entries["term"]]
            at = np.repeat(starts[entries["term"]] - np.cumsum(times) + times, times) + np.arange(times.sum())
            scores = np.zeros((batch.num_rows, len(items)), np.int64)
            np.add.at(scores.ravel(), np.repeat(row, times) * len(items) + item[at], np.repeat(value, times))

            own = np.empty(batch.num_rows, object)
            own[:] = batch["ids"].to_pylist()
            least = np.array([ids[0] for ids in own])
            top = best_places(scores, np.broadcast_to(least[:, None], scores.shape), most)
            best = np.concatenate([best, scores[top, columns]])
            first, members = np.concatenate([first, least[top]]), np.concatenate([members, own[top]])
            top = best_places(best, first, most)
            best, first, members = best[top, columns], first[top, columns], members[top, columns]
        place, column = np.nonzero(best)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(column.astype(np.int32)), pa.array(best[place, column]),
                pa.array(members[place, column].tolist(), pa.list_(pa.int64())),
            ],
            names=["item", "score", "ids"],
        )

    return classes.mapInArrow(rank, "item int, score long, ids array<long>")


def _search(docs: DataFrame, items: list[Row], most: int, path: str) -> DataFrame:
    """The results of some items, in one pass over the texts and one over the classes."""
    spark = docs.sparkSession
    terms = [list(term_counts((row.text or "").encode())) for row in items]
    numbers = {term: i for i, term in enumerate(sorted({t for own in terms for t in own}))}
    document_bags(docs, numbers).write.option("compression", "zstd").parquet(path)
    bags = spark.read.schema(BAG_SCHEMA).parquet(path)
    total = bags.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()

    ratios = (2 * total.documents + 2) / (2 * document_frequencies(bags, len(numbers)) + 1)
    weights = np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)
    classes = bag_classes(bags, total.documents, total.terms or 0, most)
    ranked = rank_classes(classes, [[numbers[t] for t in own] for own in terms], weights, most)

    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    results = ranked.select("item", "score", F.explode("ids").alias("doc_id")).withColumn(
        "rank", F.row_number().over(place)
    ).where(F.col("rank") <= most)
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], "item int, item_id long")
    return results.join(F.broadcast(ids), "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )


def search_documents(docs: DataFrame, items: DataFrame, most: int = RESULTS, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term adds to the score what its rarity and its frequency in the document are worth, less in longer
    documents.  Documents without any term of the item are never listed; equal scores go by ascending
    ``doc_id``, a null one first.  Items are searched in blocks of about ``item_bytes`` of text.

    Null and empty texts have no terms.  A repeated document row is one more document; a repeated item row
    counts once, and items that share an id but not their text are ranked each for itself.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    distinct = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    size = distinct.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // item_bytes + 1
    folder = work_dir(spark, "search")
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [
        _search(docs, distinct.where(block == i).orderBy("item_id", "text").collect(), most, f"{folder}/{i}")
        for i in range(blocks)
    ]
    return reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
