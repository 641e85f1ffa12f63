"""Exact counts of 63-bit keys in the form of a counting quotient filter.

A key is permuted, so that keys spread evenly, and cut into a quotient and the whole remainder.  Sorted
entries need only the remainder's bytes and about two bits for the quotient: bit ``quotient + position``
of ``runs`` is set for each entry.  Since the permutation can be undone and no bit is dropped, two keys
never share a counter and every key can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

KEY_BITS = 63
_MASK = np.uint64((1 << KEY_BITS) - 1)
_FACTORS = (0x9E3779B97F4A7C15, 0x2545F4914F6CDD1D)
_INVERSES = tuple(pow(f, -1, 1 << 64) for f in _FACTORS)
_HALF = np.uint64(32)


def permute(keys: np.ndarray) -> np.ndarray:
    """Spread 63-bit keys over all 63-bit numbers, each to its own."""
    mixed = keys * np.uint64(_FACTORS[0]) & _MASK
    mixed ^= mixed >> _HALF
    return mixed * np.uint64(_FACTORS[1]) & _MASK


def restore(mixed: np.ndarray) -> np.ndarray:
    """Undo ``permute``."""
    keys = mixed * np.uint64(_INVERSES[1]) & _MASK
    keys ^= keys >> _HALF
    return keys * np.uint64(_INVERSES[0]) & _MASK


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts (1 each without ``counts``)."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.diff(first, append=len(keys)) if counts is None else np.add.reduceat(counts, first)
    return keys[first], sums


def _to_bytes(values: np.ndarray, width: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _from_bytes(data: bytes, width: int) -> np.ndarray:
    if not width:
        return np.zeros(0, np.uint64)
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return wide.view("<u8").ravel()


def _width(most: int) -> int:
    return -(-int(most).bit_length() // 8)


@dataclass
class QuotientFilter:
    """Sorted permuted keys below ``2**bits`` with their counts."""

    bits: int
    size: int
    runs: bytes
    remainders: bytes
    repeated: bytes
    extra: bytes

    @classmethod
    def of(cls, mixed: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        remainder_bits = bits - cls._quotient_bits(len(mixed), bits)
        quotients = (mixed >> np.uint64(remainder_bits)).astype(np.int64)
        runs = np.zeros((int(quotients[-1]) if len(mixed) else 0) + len(mixed), bool)
        runs[quotients + np.arange(len(mixed))] = True
        repeated = counts > 1
        extra = (counts[repeated] - 1).astype(np.uint64)
        return cls(
            bits, len(mixed), np.packbits(runs).tobytes(),
            _to_bytes(mixed & np.uint64((1 << remainder_bits) - 1), _width((1 << remainder_bits) - 1)),
            np.packbits(repeated).tobytes(), _to_bytes(extra, _width(extra.max()) if len(extra) else 0),
        )

    @staticmethod
    def _quotient_bits(size: int, bits: int) -> int:
        return min(max(size.bit_length() - 1, 0), bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The permuted keys in order and their counts."""
        remainder_bits = self.bits - self._quotient_bits(self.size, self.bits)
        at = np.flatnonzero(np.unpackbits(np.frombuffer(self.runs, np.uint8)))[: self.size]
        quotients = (at - np.arange(self.size)).astype(np.uint64)
        width = _width((1 << remainder_bits) - 1)
        remainders = _from_bytes(self.remainders, width) if width else np.zeros(self.size, np.uint64)
        repeated = np.unpackbits(np.frombuffer(self.repeated, np.uint8))[: self.size].astype(bool)
        counts = np.ones(self.size, np.int64)
        times = int(repeated.sum())
        if times:
            counts[repeated] += _from_bytes(self.extra, len(self.extra) // times).astype(np.int64)
        return quotients << np.uint64(remainder_bits) | remainders, counts


#: One filter with the number of its range of keys, as a row.
FILTER_ROW = pa.schema([
    ("part", pa.int32()), ("bits", pa.int32()), ("size", pa.int32()),
    *((name, pa.binary()) for name in ("runs", "remainders", "repeated", "extra")),
])
FILTER_SCHEMA = "part int, bits int, size int, runs binary, remainders binary, repeated binary, extra binary"


def filter_rows(mixed: np.ndarray, counts: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """Sorted permuted keys with their counts as one filter for each range; a range shares its top bits."""
    bits = KEY_BITS - range_bits
    part = (mixed >> np.uint64(bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    low = mixed & np.uint64((1 << bits) - 1)
    filters = (QuotientFilter.of(low[a:b], counts[a:b], bits) for a, b in zip(first, [*first[1:], len(low)]))
    rows = [{"part": int(part[a])} | vars(own) for a, own in zip(first, filters)]
    return pa.RecordBatch.from_pylist(rows, schema=FILTER_ROW)


def merge_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of all filters of one range, and the sums of their counts."""
    filters = [QuotientFilter(**row) for row in table.select(FILTER_ROW.names[1:]).to_pylist()]
    keys, counts = merge(filters)
    return keys | np.uint64(table["part"][0].as_py() << filters[0].bits), counts


def merge(filters: list[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
    """All permuted keys of several filters in order, with the sums of their counts."""
    if not filters:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, counts = zip(*(f.entries() for f in filters))
    return add_up(np.concatenate(keys), np.concatenate(counts))
