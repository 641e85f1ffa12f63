"""Find credentials in texts: known forms by pattern, other random strings by how badly they tokenize.

A tokenizer's vocabulary covers words and common names with few tokens; a random string needs one for
every one or two characters.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.tokenizer import tokenizer_file
from tunestar.session import read_table

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "random")

#: Strings that may be random: long, unbroken, with a digit and a letter.
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Random strings stay below this; names and words of any language that come with digits lie above.
CHARACTERS_PER_TOKEN = 2.0
#: MD5, SHA-1, SHA-2 digests and UUIDs.
DIGEST = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.I | re.A
)
#: Words and numbers joined by marks, such as names in code, paths and dates; its letters must read like words.
LETTERS = re.compile("[A-Za-z]+")
IDENTIFIER = re.compile(r"(?:[A-Za-z]+\d{0,4}|\d+)?(?:[+/_=-]+(?:[A-Za-z]+\d{0,4}|\d+)?)*")

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MASK = "[secret]"

_VOCABULARIES: dict[int, tiktoken.Encoding] = {}


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A rank file of tiktoken (under a megabyte) for all executors."""
    with open(path or tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    """This worker's encoding for a rank file."""
    key = hash(ranks)
    if key not in _VOCABULARIES:
        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _VOCABULARIES[key] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
        )
    return _VOCABULARIES[key]


def looks_random(string: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a long string needs so many tokens that it can't be made of words."""
    if DIGEST.fullmatch(string):
        return False
    parts = LETTERS.findall(string) if IDENTIFIER.fullmatch(string) else [string]
    tokens = sum(map(len, encoding.encode_ordinary_batch(parts, num_threads=1)))
    return LEAST_ASSIGNED <= sum(map(len, parts)) < CHARACTERS_PER_TOKEN * tokens


def find_secrets(text: str, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start and then in the order of ``KINDS``.

    Known forms may overlap each other; a random string is reported only where no known form lies.
    """
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found.sort(key=lambda x: x[1])
    starts, reach = [x[1] for x in found], [0, *accumulate((x[2] for x in found), max)]
    for match in LONG_STRING.finditer(text):
        start, end = match.span()
        if reach[bisect_left(starts, end)] <= start and looks_random(match[0], encoding):
            found.append(("random", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def mask_secrets(text: str, found: list[tuple[str, int, int]], mask: str = MASK) -> str:
    """The text with each run of overlapping secrets replaced by one mask."""
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``doc_id`` and ``secrets``, the kind, start and end (in characters) of each; one row per document.

    A null or empty text has none.
    """
    shared = share_vocabulary(docs.sparkSession, ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(shared.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in arrow.bounded(batches, "text"):
            found = [
                [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text, encoding)]
                for text in arrow.texts(batch["text"])
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "secrets"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def mask_documents(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """All documents with the secrets in ``text`` masked; a null text stays null."""
    shared = share_vocabulary(docs.sparkSession, ranks)
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(shared.value)
        for batch in arrow.bounded(batches, "text"):
            masked = [
                text and mask_secrets(text, find_secrets(text, encoding)) for text in batch["text"].to_pylist()
            ]
            columns = batch.columns
            columns[at] = pa.array(masked, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their places, and all places."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(secrets):
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"), count("random"),
    )
