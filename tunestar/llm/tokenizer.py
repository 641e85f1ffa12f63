"""Byte-level BPE over whole texts, encoding each distinct word piece of a task only once.

The split rule of byte-level BPE never joins a non-space character with a space that follows it, so a
text may be cut in front of every such space and the parts encoded on their own.  The same parts come
again and again; a worker keeps their ids.
"""

from __future__ import annotations

import ctypes
import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Memory for pieces and their ids that a worker keeps before it drops those that came once, and what a piece
#: takes besides its own text.
PIECE_BYTES = 180 << 20
BYTES_PER_PIECE = 200
#: Text bytes encoded at once.
ENCODED_BYTES = 1 << 20
JOINED = 64


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer's definition (one or two megabytes) for all executors."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def release_memory() -> None:
    """Give memory that was freed back to the system; Arrow and the C library else hold a hundred megabytes."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


class _Codes(dict):
    """Numbers pieces as they are first looked up and remembers which are new."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        self.new.append(piece)
        return code


class PieceEncoder:
    """Encodes texts as ``Tokenizer.encode`` does if it adds no special tokens.

    A text that spells an added token out gets that token's id there.
    """

    def __init__(self, definition: str, most_bytes: int = PIECE_BYTES) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added))
        # Pieces joined by spaces must not spell an added token.
        self.joined = 1 if any(" " in token for token in added) else JOINED
        self.most_bytes = most_bytes
        size = self.tokenizer.get_vocab_size()
        self.leading_space = np.array(
            [(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)]
        )
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.held_bytes = 0
        self.start = np.zeros(1 << 14, np.int64)
        self.size = np.zeros(1 << 14, np.int32)
        #: Whether a run of white space may go on before or after the piece.
        self.open_start = np.zeros(1 << 14, bool)
        self.open_end = np.zeros(1 << 14, bool)
        #: Whether a later call looked the piece up again.
        self.again = np.zeros(1 << 14, bool)

    def _trim(self) -> None:
        """Keep the pieces that came again, which are few beside names, numbers and misspellings that don't."""
        kept = np.flatnonzero(self.again[: len(self.codes)])
        pieces = [piece for piece, again in zip(self.codes, self.again.tolist()) if again]
        held = sum(map(len, pieces)) + BYTES_PER_PIECE * len(pieces)
        counts = self.size[kept].astype(np.int64)
        if held + 4 * counts.sum() > self.most_bytes // 2:
            return self._clear()
        starts = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(self.start[kept] - starts, counts) + np.arange(counts.sum())]
        opens = self.open_start[kept], self.open_end[kept]
        # Texts kept in place would hold on to the memory around them, so all go and the kept ones are made anew.
        packed = pa.array(pieces, pa.large_string())
        del pieces
        self._clear()
        release_memory()
        pieces = packed.to_numpy(zero_copy_only=False).tolist()
        self.codes.update(zip(pieces, range(len(pieces))))
        self.held_bytes = held
        self._grow()
        codes = np.arange(len(pieces))
        self.open_start[codes], self.open_end[codes] = opens
        self._store(codes, counts, ids)

    def _grow(self) -> None:
        while len(self.codes) > len(self.start):
            for name in ("start", "size", "open_start", "open_end", "again"):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, np.zeros_like(old)]))

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _store(self, codes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.start[codes] = self.used + np.cumsum(counts) - counts
        self.size[codes] = counts
        self.used += len(ids)

    def _learn(self) -> None:
        """Encode the new pieces: plain ones many at a time, then cut where a token opens with a space."""
        new, self.codes.new = self.codes.new, []
        self.held_bytes += sum(map(len, new)) + BYTES_PER_PIECE * len(new)
        base = len(self.codes) - len(new)
        self._grow()
        # A piece with a space in front opens its text; no space stands before it.
        sizes, inner = (np.fromiter(map(len, x), np.int64, len(new)) for x in (new, map(str.strip, new)))
        odd = (sizes == 0) | (inner < sizes)
        alone, plain = np.flatnonzero(odd).tolist(), np.flatnonzero(~odd)
        for i in alone:
            self.open_start[base + i] = not new[i] or new[i][0] != " " and new[i][0].isspace()
            self.open_end[base + i] = not new[i] or new[i][-1].isspace()
        for i in range(0, len(plain), JOINED * self.joined):
            part = plain[i : i + JOINED * self.joined]
            words = [new[k] for k in part.tolist()]
            groups = [words[j : j + self.joined] for j in range(0, len(words), self.joined)]
            found = self._encode([" " + " ".join(g) for g in groups])
            lengths, members = np.array([len(x) for x in found]), np.array([len(g) for g in groups])
            ids = np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())
            opens = np.add.reduceat(self.leading_space[ids], np.cumsum(lengths) - lengths, dtype=np.int64)
            clear = opens == members
            alone += part[np.repeat(~clear, members)].tolist()
            part, ids = part[np.repeat(clear, members)], ids[np.repeat(clear, lengths)]
            self._store(base + part, np.diff(np.flatnonzero(self.leading_space[ids]), append=len(ids)), ids)
        if alone:
            pieces = [new[i] for i in alone]
            found = self._encode([p[1:] if p[:1] == " " else " " + p for p in pieces])
            counts = np.array([len(x) for x in found])
            ids = np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())
            self._store(base + np.array(alone), counts, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column in one array, and how many belong to each text; a null is empty.

        Kept pieces take about ``most_bytes``, whatever their length, and those of one call besides.
        """
        if self.held_bytes + self.ids.nbytes > self.most_bytes:
            self._trim()
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        texts = texts.fill_null("")
        # White space beside an added token splits differently: encode those texts in one go.
        whole = np.zeros(len(texts), bool)
        if self.added:
            whole = pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False).copy()
        pieces = pc.split_pattern(pc.if_else(pa.array(whole), "", texts) if whole.any() else texts, " ")
        ends = np.concatenate([[0], np.cumsum(pieces.value_lengths().to_numpy(), dtype=np.int64)])
        pieces = pieces.flatten()
        distinct = pieces.dictionary_encode()
        # Much faster than to_pylist().
        words = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        before = len(self.codes)
        known = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        self.again[known[known < before]] = True
        codes = known[distinct.indices.to_numpy()]
        codes[ends[:-1]] = [self.codes[" " + piece] for piece in pieces.take(pa.array(ends[:-1])).to_pylist()]
        self._learn()
        sizes = self.size[codes].astype(np.int64)
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.start[codes] - before[:-1], sizes) + np.arange(before[-1])]
        counts = np.diff(before[ends])
        # So are texts with a run of white space that a cut would split.
        split = np.flatnonzero(self.open_start[codes[1:]] & self.open_end[codes[:-1]]) + 1
        whole[np.searchsorted(ends, split, side="right") - 1] = True
        again = np.flatnonzero(whole)
        if len(again):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in zip(again, self._encode(texts.take(pa.array(again)).to_pylist())):
                parts[i], counts[i] = np.array(own, np.uint32), len(own)
            ids = np.concatenate(parts)
        return ids, counts


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a definition; it outlives a task, so later tasks find its pieces."""
    key = hashlib.sha256(definition.encode()).digest()
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def forget_pieces() -> None:
    """Free the memory of this worker's encoders, for a stage that encodes nothing."""
    _ENCODERS.clear()
    release_memory()


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1
