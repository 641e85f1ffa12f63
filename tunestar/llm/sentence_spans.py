"""Remove passages that other documents hold already, by spans of consecutive sentence parts.

A part ends at a punctuation mark; where eight words follow each other without one, it also ends after the
word with the least hash among them.  So no part is longer, and a passage falls into the same parts
wherever it stands, but for its first and last few words.  A span starts at each part and is
the shortest run of at least three parts and fifteen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.cuts import cut_documents, keyed_documents
from tunestar.llm.rolling import StretchHashes
from tunestar.llm.substrings import sliding_minimum
from tunestar.session import checkpoint_root, read_table

SPAN_PARTS = 3
SPAN_WORDS = 15
#: Of so many consecutive words at least one ends a part.
WORDS_PER_BREAK = 8
#: Places of one span that a task joins, at least; there are at most so many more shares than spans.
PLACES_PER_SHARE, MOST_SHARES = 10_000, 100_000

_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
_MARK = np.isin(np.arange(256), list(b".!?,;:"))

SPAN_SCHEMA = "id long, version long, start int, size int, again boolean, span long"


def least_nearby(values: np.ndarray, document: np.ndarray, width: int) -> np.ndarray:
    """Whether a value, above zero, is the least of any ``width`` consecutive ones of its document; ties count."""
    least = sliding_minimum(values, width)
    least[document[: len(least)] != document[width - 1 :]] = 0
    # No minimum around a value exceeds it, so the greatest of them tells.
    edge = np.zeros(width - 1, np.uint64)
    return ~sliding_minimum(~np.concatenate([edge, least, edge]), width)[: len(values)] == values


def sentence_spans(
    data: np.ndarray, ends: np.ndarray, parts: int = SPAN_PARTS, words: int = SPAN_WORDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document number, first byte, end and hash of each span; document i is ``data[ends[i]:ends[i + 1]]``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    # A document's first byte opens a word also if the one before ends without white space.
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = ends[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    opens[joined] = closes[joined] = True
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = StretchHashes(data)
    document = np.searchsorted(ends, first, side="right") - 1
    marked = _MARK[data[last - 1]]
    order = np.where(marked, np.uint64(1), hashes.of(first, last) | np.uint64(2))
    breaks = marked | least_nearby(order, document, WORDS_PER_BREAK) | (np.diff(document, append=-1) != 0)
    # Part i holds the words from bounds[i] up to bounds[i + 1].
    bounds = np.concatenate([[0], np.flatnonzero(breaks) + 1])
    begin = np.arange(len(bounds) - 1)
    end = np.maximum(begin + parts, np.searchsorted(bounds, bounds[:-1] + words))
    whole = end < len(bounds)
    begin, end = bounds[begin[whole]], bounds[end[whole]] - 1
    same = document[begin] == document[end]
    begin, end = begin[same], end[same]
    return document[begin], first[begin], last[end], hashes.of(first[begin], last[end])


def seen_before(document: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Whether a span stands further up in its own document."""
    again = np.zeros(len(span), bool)
    order = np.lexsort((span, document))
    again[order[1:]] = (np.diff(document[order]) == 0) & (span[order[1:]] == span[order[:-1]])
    return again


def repeated_spans(
    keyed: DataFrame, parts: int = SPAN_PARTS, words: int = SPAN_WORDS, places_per_share: int = PLACES_PER_SHARE
) -> DataFrame:
    """Where a span stands that came before, by document id and then by position.

    A span with very many places is dealt to several tasks.
    """
    checkpoint_root(keyed.sparkSession)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.bounded(batches, "text"):
            data, ends = arrow.utf8_column(batch["text"])
            document, start, end, span = sentence_spans(data, ends, parts, words)
            ids, versions = (batch[c].to_numpy()[document] for c in ("id", "version"))
            places = [x.astype(np.int32) for x in (start - ends[document], end - start)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids, versions, *places, seen_before(document, span), span.view(np.int64))],
                names=["id", "version", "start", "size", "again", "span"],
            )

    found = keyed.mapInArrow(spans, SPAN_SCHEMA)
    repeated = found.groupBy("span").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").checkpoint()
    size = max(places_per_share, (repeated.agg(F.sum("n")).first()[0] or 0) // MOST_SHARES + 1)
    repeated = repeated.withColumn("shares", F.ceil(F.col("n") / size).cast("int"))
    # A span with several shares has more than ``size`` places, so there are fewer than MOST_SHARES of them.
    hot = F.broadcast(repeated.where("shares > 1").select("span", "shares"))
    share = F.coalesce(F.pmod(F.xxhash64("id", "version", "start"), F.col("shares")), F.lit(0)).cast("int")
    dealt = found.join(hot, "span", "left").withColumn("share", share).drop("shares")
    first = repeated.select("span", "first_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    return dealt.join(first, ["span", "share"]).where("again or id > first_id").select(
        "id", "version", "start", (F.col("start") + F.col("size")).alias("end")
    )


def drop_repeated_passages(docs: DataFrame, parts: int = SPAN_PARTS, words: int = SPAN_WORDS) -> DataFrame:
    """One row per document: bytes of its text, bytes and runs removed, and what is ``kept``.

    The first document to hold a span keeps it: the smallest ``doc_id``, then the first place.  Documents
    with fewer than three parts or fifteen words lose nothing, nor do null and empty texts.  Rows that are
    repeated with id and text count as one document and are treated alike; rows that share just the id don't
    remove each other's passages.
    """
    keyed = keyed_documents(docs)
    return cut_documents(keyed, repeated_spans(keyed, parts, words))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("kept").cast("string")).withColumnRenamed("kept", "text")
