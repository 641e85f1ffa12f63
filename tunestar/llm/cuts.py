"""Cut stretches of bytes out of documents' texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm import arrow

CUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``version`` and ``text`` of each document.

    A null ``doc_id`` counts as the smallest.  The version is a hash of the text, so rows that share an id
    but not their text stay apart; rows that share both are one document.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("version", F.xxhash64("text"))


def merge_stretches(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given stretches, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.concatenate([first[1:], [True]])]


def cut_documents(keyed: DataFrame, stretches: DataFrame) -> DataFrame:
    """Each document's remaining bytes and how many were cut, in how many runs.

    ``stretches`` has ``id``, ``version`` and the byte positions ``start`` and ``end`` of what to cut;
    they may overlap.
    """
    cuts = stretches.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.bounded(batches, "text"):
            rows = []
            lists = batch["cuts"]
            ends, pairs = lists.offsets.to_numpy(), lists.values
            first, last = (pairs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for i, text in enumerate(arrow.byte_texts(batch["text"])):
                own = slice(ends[i], ends[i + 1])
                if lists[i].is_valid and ends[i] < ends[i + 1]:
                    starts, stops = merge_stretches(first[own], last[own])
                    edges = [0, *np.stack([starts, stops], 1).ravel().tolist(), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(text), len(text) - len(kept), len(starts), kept))
                else:
                    rows.append((len(text), 0, 0, text))
            columns = zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(values, kind) for values, kind in columns)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    doc_id = F.when(F.col("id") != -(1 << 63), F.col("id")).alias("doc_id")
    return keyed.join(cuts, ["id", "version"], "left").select(doc_id, "text", "cuts").mapInArrow(cut, CUT_SCHEMA)
