"""Whole texts scanned with NumPy: Arrow string columns as flat bytes, their words, and hashes of byte ranges.

A NULL text counts as empty. Words are maximal runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; UTF-8
never uses those byte values inside a longer character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import run_dir

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Longest byte range that is hashed by a polynomial.
POLYNOMIAL = 256
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def id_remainder(doc_id: Column | str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed split of documents into folds (NULL ids: 0)."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % modulus


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared folder and read back: short lineage that survives lost executors."""
    path = run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows."""
    column = pc.fill_null(column, "")
    kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    _, where, data = column.buffers()
    if where is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(where, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def blocks(column: pa.Array, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, offsets from 0. A longer text is a run of its own."""
    data, offsets = flat(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = min(rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, 1 << 19), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class Sums(NamedTuple):
    """Bytes with the running polynomial sums of all their prefixes."""

    data: np.ndarray
    sums: np.ndarray


def prefix_sums(data: np.ndarray) -> Sums:
    """What ``range_hashes`` needs to hash any byte range of ``data``."""
    up, _ = _grown(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return Sums(data, sums)


def range_hashes(text: Sums, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), equal for equal bytes wherever they stand.

    Polynomials modulo 2 ** 64 are equal for some pairs of regular strings of
    1,024 bytes, whatever the base, so ranges above ``POLYNOMIAL`` bytes are
    hashed by BLAKE2.
    """
    _, down = _grown(len(text.data))
    out = mixed((text.sums[ends] - text.sums[starts]) * down[starts])
    long = np.flatnonzero(ends - starts > POLYNOMIAL)
    if len(long):
        digests = [hashlib.blake2b(text.data[s:e], digest_size=8).digest() for s, e in zip(starts[long].tolist(), ends[long].tolist())]
        out[long] = np.frombuffer(b"".join(digests), np.uint64)
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the position of each text's first word (one more entry closes the last)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def rows_of(firsts: np.ndarray) -> np.ndarray:
    """The row of each item, from the items' first positions by row."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes; none if there are fewer words."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)):
        total += hashes[k:k + count] * factor
    return mixed(total)
