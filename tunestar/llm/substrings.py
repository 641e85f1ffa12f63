"""Remove every byte that lies in a long enough string which an earlier document holds too.

Comparing all suffixes of a corpus in one array isn't possible on a cluster, so windows that may be equal
are brought together first.  The least hash among a window's short substrings is its anchor; equal windows
have equal anchors, and neighbouring windows mostly share one.  Anchors are counted first, so that only
stretches whose anchor occurs more than once leave their task.  Equal stretches settle by their hash.  The others meet by anchor in a
Burrows-Wheeler transform, where all intervals of equal prefixes are extended backward one symbol at a
time, up to the window length.  Where too many different stretches share an anchor for that, their windows
are grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.counting_filter import FILTER_SCHEMA, KEY_BITS, add_up, filter_rows, merge_rows, permute
from tunestar.llm.cuts import cut_documents, keyed_documents
from tunestar.llm.rolling import StretchHashes
from tunestar.llm.steps import freed_shuffles, stored
from tunestar.session import read_table, work_dir

WINDOW_BYTES = 50
ANCHOR_BYTES = 24
#: A stretch holds at most so many windows; stretches compared by one task at once.
MOST_WINDOWS = 255
STRETCHES_PER_TASK = 20_000

#: Text whose anchors are counted by one task, and anchors that a task counts before it hands them on.
TEXT_BYTES_PER_RANGE = 64 << 20
HELD_ANCHORS = 1 << 20
#: Text bytes hashed at once; that takes some 65 times the memory.
PART_BYTES = 1 << 20
#: Anchors are worked through in so many parts, so that the shuffle files of one go before the next.
SLICES = 4
#: Repeated anchors are marked in at most so many bits (128 MB); with too many for that, more stretches
#: than needed go on.
MOST_BITS = 1 << 30

STRETCH_SCHEMA = "anchor long, id long, version long, start int, count int, content long"
PLACE_SCHEMA = "id long, version long, start int, end int"
WINDOW_SCHEMA = "id long, version long, start int, held binary"
WINDOWS_PER_BATCH = 1 << 16


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n], up_to[width - 1 : width - 1 + n])


def anchored_stretches(
    data: np.ndarray, ends: np.ndarray, window: int = WINDOW_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and hash of each run of windows with the same anchor."""
    size = min(ANCHOR_BYTES, window)
    hashes = StretchHashes(data)
    anchors = sliding_minimum(hashes.sliding(size), window - size + 1)
    steps = np.zeros(len(data) + 2, np.int8)
    long_enough = np.diff(ends) >= window
    np.add.at(steps, ends[:-1][long_enough], 1)
    np.add.at(steps, ends[1:][long_enough] - window + 1, -1)
    inside = np.cumsum(steps[: len(anchors)], dtype=np.int8) > 0
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1])
    starts_here[ends[:-1][long_enough]] = True
    first = np.flatnonzero(starts_here)
    run = np.cumsum(starts_here)[inside] - 1
    count = np.bincount(run, minlength=len(first)) if len(first) else np.zeros(0, np.int64)
    # Long runs come from periodic text.
    pieces = -(-count // MOST_WINDOWS)
    order = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + order * MOST_WINDOWS
    count = np.minimum(np.repeat(count, pieces) - order * MOST_WINDOWS, MOST_WINDOWS)
    return first, count, anchors[first], hashes.of(first, first + count + window - 1)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by doubling the compared length.

    The first comparison takes as many symbols as fit one word.
    """
    bits = int(symbols.max() + 1).bit_length()
    length = 63 // bits
    key = np.zeros(len(symbols), np.int64)
    for i in range(length):
        key <<= bits
        key[: max(len(key) - i, 0)] |= symbols[i:] + 1
    while True:
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        if steps.all():
            return order
        rank = np.empty_like(key)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        key = rank * (len(rank) + 1)
        key[:-length] += rank[length:] + 1
        length *= 2


def equal_prefixes(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in ``order``, a number for each class with the same first ``length`` symbols.

    Starts from the one interval of all suffixes.  Each step puts a symbol in front of every interval's
    common prefix: the interval is spread over the symbols that the transform holds there.
    """
    transform = symbols[order - 1]
    before = np.argsort(transform, kind="stable")
    opens = np.diff(transform[before]) != 0
    classes = np.zeros(len(symbols), np.int64)
    for _ in range(length):
        extended = classes[before]
        np.cumsum(opens | (extended[1:] != extended[:-1]), out=classes[1:])
    return classes


def held_by_smaller(texts: list[bytes], ids: np.ndarray, window: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Text number and position of each window that also starts in a text with a smaller id."""
    lengths = np.array([len(x) + 1 for x in texts])
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + len(texts)
    stops = np.cumsum(lengths) - 1
    data[stops] = np.arange(len(texts))  # each text has its own end mark, so no window crosses it
    text = np.repeat(np.arange(len(texts)), lengths)
    order = suffix_order(data)
    classes = equal_prefixes(data, order, window)
    owner = ids[text[order]]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(classes, prepend=-1)))
    found = np.sort(order[owner > least[classes]])
    return text[found], found - (stops - lengths + 1)[text[found]]


def held_by_smaller_ids(rows: DataFrame, key: str, frequent: int) -> DataFrame:
    """The rows whose ``key`` a row with a smaller ``id`` has too.

    Keys of more than ``frequent`` rows are broadcast, so their rows needn't meet in one task.
    """
    firsts = rows.groupBy(key).agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    often, seldom = F.broadcast(firsts.where(F.col("n") > frequent)), firsts.where(F.col("n") <= frequent)
    others = rows.join(often.select(key), key, "left_anti").join(seldom, key)
    return rows.join(often, key).unionByName(others).where("id > first_id")


def text_parts(
    batches: Iterator[pa.RecordBatch], window: int, most: int = PART_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows with their texts' bytes and offsets; a very long text comes in parts, each window in one.

    The last value is the position of the part in its text.
    """
    for batch in arrow.bounded(batches, "text", most):
        data, ends = arrow.utf8_column(batch["text"])
        if batch.num_rows > 1 or len(data) <= 2 * most:
            yield batch, data, ends, 0
            continue
        for start in range(0, len(data) - window + 1, most):
            part = data[start : start + most + window - 1]
            yield batch, part, np.array([0, len(part)]), start


def spread(anchor: np.ndarray) -> np.ndarray:
    """63-bit keys that are evenly spread; anchors, being least hashes, are mostly small."""
    return permute(anchor >> np.uint64(1))


def repeated_anchors(keyed: DataFrame, window: int) -> np.ndarray:
    """A bit for each value of an anchor's top bits after ``spread``, set if several texts hold such an anchor."""
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = (size // TEXT_BYTES_PER_RANGE).bit_length()
    index_bits = min(max(size // 8, 1024, 8 << range_bits).bit_length(), MOST_BITS.bit_length() - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, data, ends, _ in text_parts(batches, window):
            first, _, anchor, _ = anchored_stretches(data, ends, window)
            keys, text = spread(anchor), np.searchsorted(ends, first, side="right")
            order = np.argsort(keys, kind="stable")
            keys, text = keys[order], text[order]
            once = np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(text) != 0)])[: len(keys)]
            held.append(add_up(keys[once]))
            if sum(len(keys) for keys, _ in held) >= HELD_ANCHORS:
                yield filter_rows(*add_up(*map(np.concatenate, zip(*held))), range_bits)
                held = []
        if held:
            yield filter_rows(*add_up(*map(np.concatenate, zip(*held))), range_bits)

    def mark(table: pa.Table) -> pa.Table:
        keys, counts = merge_rows(table)
        part = table["part"][0].as_py()
        bits = np.zeros(1 << index_bits - range_bits, bool)
        bits[(keys[counts > 1] >> np.uint64(KEY_BITS - index_bits)).astype(np.int64) - part * len(bits)] = True
        return pa.table({"part": [part], "bits": [np.packbits(bits).tobytes()]})

    marked = np.zeros((1 << range_bits, (1 << index_bits - range_bits) // 8), np.uint8)
    counted = keyed.mapInArrow(count, FILTER_SCHEMA).groupBy("part").applyInArrow(mark, "part long, bits binary")
    with freed_shuffles(keyed.sparkSession):
        for part, bits in counted.collect():
            marked[part] = np.frombuffer(bits, np.uint8)
    return marked.ravel()


def crowded_windows(keyed: DataFrame, anchors: list[int], window: int) -> DataFrame:
    """``id``, ``version``, ``start`` and bytes of each window with one of the ``anchors``."""
    shared = keyed.sparkSession.sparkContext.broadcast(np.array(anchors, np.int64))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, ends, offset in text_parts(batches, window):
            first, count, anchor, _ = anchored_stretches(data, ends, window)
            own = np.isin(anchor.view(np.int64), shared.value)
            first, count = first[own], count[own]
            places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            for i in range(0, len(places), WINDOWS_PER_BATCH):
                at = places[i : i + WINDOWS_PER_BATCH]
                document = np.searchsorted(ends, at, side="right") - 1
                held = np.lib.stride_tricks.sliding_window_view(data, window)[at]
                offsets = np.arange(len(at) + 1, dtype=np.int32) * np.int32(window)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(batch[c].to_numpy()[document]) for c in ("id", "version")),
                        pa.array((at - ends[document] + offset).astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(held)]),
                    ],
                    names=["id", "version", "start", "held"],
                )

    return stored(keyed.mapInArrow(windows, WINDOW_SCHEMA), work_dir(keyed.sparkSession, "crowded-windows"))


def mark_copies(stretches: DataFrame) -> DataFrame:
    """Stretches that need a decision, with the least id that holds the same one.

    ``rivals`` is the number of different stretches with their anchor, or 1.  A first stretch without rivals
    is left out, since nothing else can hold its windows.
    """
    same = ["anchor", "count", "content"]
    firsts = stretches.groupBy(*same).agg(F.min("id").alias("first_id"))
    rivals = firsts.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    marked = stretches.join(firsts, same).join(rivals, "anchor", "left")
    return marked.where("id > first_id or rivals > 1").select(
        "anchor", "id", "version", "start", "count", "first_id", F.coalesce("rivals", F.lit(1)).alias("rivals")
    )


def repeated_stretches(keyed: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Byte positions covered by windows that also start in a document with a smaller id."""
    spark = keyed.sparkSession
    shared_bits = spark.sparkContext.broadcast(repeated_anchors(keyed, window))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = shared_bits.value
        unused_bits = np.uint64(KEY_BITS - (8 * len(marked)).bit_length() + 1)
        for batch, data, ends, offset in text_parts(batches, window):
            columns = anchored_stretches(data, ends, window)
            at = spread(columns[2]) >> unused_bits
            repeated = marked[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128 > 0
            first, count, anchor, content = (column[repeated] for column in columns)
            document = np.searchsorted(ends, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    *(pa.array(batch[c].to_numpy()[document]) for c in ("id", "version")),
                    pa.array((first - ends[document] + offset).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array(content.view(np.int64)),
                ],
                names=["anchor", "id", "version", "start", "count", "content"],
            )

    folder = work_dir(spark, "substrings")
    shared = stored(keyed.mapInArrow(stretches, STRETCH_SCHEMA), f"{folder}/shared")
    marked = reduce(DataFrame.union, [
        stored(mark_copies(shared.where(F.pmod("anchor", F.lit(SLICES)) == i)), f"{folder}/marked-{i}")
        for i in range(SLICES)
    ])
    copies = marked.where("id > first_id").select(
        "id", "version", "start", (F.col("start") + F.col("count") + window - 1).alias("end")
    )

    tasks = shared.count() // STRETCHES_PER_TASK + 1
    # Fewer anchors than tasks are so crowded.
    crowded = F.col("rivals") > STRETCHES_PER_TASK
    hot = [row.anchor for row in marked.where(crowded).select("anchor").distinct().collect()]
    if hot:
        windows = held_by_smaller_ids(crowded_windows(keyed, hot, window), "held", STRETCHES_PER_TASK)
        copies = copies.union(windows.select("id", "version", "start", (F.col("start") + window).alias("end")))
    open_cases = (
        marked.where((F.col("id") == F.col("first_id")) & ~crowded)
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("anchor", "start", "count")).alias("cases"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.bounded(batches, "text"):
            rows = []
            texts, cases = arrow.byte_texts(batch["text"]), batch["cases"].to_pylist()
            for key, version, text, own in zip(batch["id"].to_pylist(), batch["version"].to_pylist(), texts, cases):
                for case in own:
                    start, end = case["start"], case["start"] + case["count"] + window - 1
                    rows.append((case["anchor"] % tasks, key, version, start, text[start:end]))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_CASE.names, row)) for row in rows], schema=_CASE
            )

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        text, at = held_by_smaller(table["text"].to_pylist(), ids, window)
        starts = table["start"].to_numpy()[text] + at
        # Windows of one stretch follow each other; a run of them is one row.
        opens = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        closes = np.append(opens[1:], len(text))[: len(opens)] - 1
        return pa.table({
            "id": ids[text[opens]], "version": table["version"].to_numpy()[text[opens]],
            "start": starts[opens].astype(np.int32), "end": (starts[closes] + window).astype(np.int32),
        })

    cases = keyed.join(open_cases, ["id", "version"]).mapInArrow(
        fetch, "task long, id long, version long, start int, text binary"
    )
    return copies.union(stored(cases.groupBy("task").applyInArrow(compare, PLACE_SCHEMA), f"{folder}/compared"))


_CASE = pa.schema([
    ("task", pa.int64()), ("id", pa.int64()), ("version", pa.int64()), ("start", pa.int32()), ("text", pa.binary()),
])


def drop_repeated_substrings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """One row per document: bytes of its text, bytes and runs removed, and what is ``kept``.

    A byte goes if it lies in a string of ``window`` bytes that also starts in a document with a smaller
    ``doc_id``, judged on the input.  Strings never cross documents.  Null, empty and shorter texts lose
    nothing.  Rows with the same id never remove each other's bytes; a null id counts as the smallest.
    """
    keyed = keyed_documents(docs)
    return cut_documents(keyed, repeated_stretches(keyed, window))


def documents_without_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents hold."""
    found = drop_repeated_substrings(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
