"""Pack documents' token ids into training sequences of a fixed length.

Pieces arrive in a random but repeatable order.  Each goes to the open sequence that it fills best; when
too many sequences are open, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.token_files import END_ID
from tunestar.llm.tokenizer import ENCODED_BYTES, encoder, share_tokenizer, with_end
from tunestar.session import checkpoint_root, read_table

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 2048
PIECES_PER_TASK = 150_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


class OpenSequences:
    """A bounded number of open sequences; bit ``f`` of ``free`` is set while one has ``f`` places left."""

    def __init__(self, capacity: int, most_open: int, first_id: int = 0) -> None:
        self.capacity = capacity
        self.most_open = most_open
        self.next_id = first_id
        self.free = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def _take(self, free: int) -> int:
        own = self.by_free[free]
        sequence = own.pop()
        if not own:
            self.free ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and the piece's offset there."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.capacity - free


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``capacity``."""
    first = (n_tokens - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, n_tokens, capacity))]


def document_pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of each document, with the checksum of its ids."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(shared.value).encode
        for batch in arrow.bounded(batches, "text", ENCODED_BYTES):
            ids, counts = with_end(*encode_texts(batch["text"]), end_id)
            ids = ids.astype("<u4", copy=False)
            rows = []
            for doc_id, at, n in zip(batch["doc_id"].to_pylist(), np.cumsum(counts) - counts, counts.tolist()):
                for piece, (start, length) in enumerate(cut_pieces(n, capacity)):
                    own = ids[at + start : at + start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Give every piece a sequence and an offset there.

    Each task packs its own share into its own sequences, so none is held by two tasks.  ``pieces`` is
    read twice (counted, then packed).
    """
    tasks = pieces.count() // pieces_per_task + 1
    order = (F.xxhash64("doc_id", "piece"), "doc_id", "piece", "ids_crc32")
    dealt = pieces.repartition(tasks, "doc_id", "piece", "ids_crc32").sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [sequences.place(n) for n in batch["length"].to_pylist()]
            if placed:
                extra = [pa.array(x, pa.int64()) for x in zip(*placed)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *extra], names=[*batch.schema.names, "sequence_id", "offset"]
                )

    return dealt.mapInArrow(pack, PACKED_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut documents into pieces of at most 1024 ids and pack them into as few sequences as possible.

    Needs ``doc_id`` and ``text``; other columns are ignored.  A null or empty text is a piece with the
    end id alone.  Repeated rows are packed each for itself; no rows give no pieces.
    """
    checkpoint_root(docs.sparkSession)
    return pack_pieces(document_pieces(docs, tokenizer).checkpoint())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
