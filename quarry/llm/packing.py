"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a window are first cut into full windows; what is left
of each document is placed by best-fit decreasing: longest piece first, each
into the open window with the least room that still holds it. A segment tree
over the possible amounts of room finds that window in a few steps.

Documents are tokenised and packed in one pass without a shuffle. Each task
packs its documents in portions of about ``PORTION`` tokens, which bounds its
memory; a portion leaves at most a few windows partly empty.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import SPACE, blocks, prefix_sums, range_hashes

PORTION = 1 << 22
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the tokenizer cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: First bytes of the white space characters outside ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


class OpenWindows:
    """Windows by remaining room; a segment tree counts the open windows below each node."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, window: int) -> None:
        self.at[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window with at least ``need`` room."""
        count, node = self.count, self.leaves + need
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()


def best_fit_decreasing(lengths: Sequence[int], size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of every piece (none longer than ``size``), and the number of windows."""
    lengths = np.asarray(lengths, np.int64)
    window, offset, used, open_windows = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0, OpenWindows(size)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        found = open_windows.take(need) if need < size else None
        room, window[k] = found or (size, used)
        used += not found
        offset[k] = size - room
        if room > need:
            open_windows.put(room - need, window[k])
    return window, offset, used


class Tokenizer:
    """Byte-level BPE ids of whole texts; each distinct word of a block is encoded once."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.known: dict[int, np.ndarray] = {}

    def whole(self, text: bytes) -> np.ndarray:
        """Ids of one text; the special token's own string gives its id."""
        return np.asarray(self.encoding.encode(text.decode("utf-8", "replace"), allowed_special="all"), np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and the position of each text's first id."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text = data.tobytes()
        space = SPACE[data]
        # A token never runs from other characters into white space, so texts may be cut there and the parts encoded alone.
        cut = np.append(False, space[1:] & ~space[:-1])
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        odd = np.flatnonzero(np.diff(np.append(0, np.cumsum(_WIDE_SPACE[data]))[offsets]) > 0).tolist()
        if SPECIAL.encode() in text:
            odd = [k for k in range(len(offsets) - 1) if k in set(odd) or SPECIAL.encode() in text[offsets[k]:offsets[k + 1]]]
        for k in odd:  # these hold white space or a token that the cuts could break, and are encoded in one part
            cut[offsets[k] + 1:offsets[k + 1]] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        codes, distinct = pd.factorize(range_hashes(prefix_sums(data), starts, ends))
        example = np.empty(len(distinct), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.known) > 100_000:
            self.known.clear()
        known, encode, ids = self.known, self.encoding.encode_ordinary, []
        whole = {int(offsets[k]) for k in odd}
        for key, s, e in zip(distinct.tolist(), starts[example].tolist(), ends[example].tolist()):
            found = known.get(key)
            if found is None:
                found = self.whole(text[s:e]) if s in whole else encode(text[s:e].decode("utf-8", "replace"))
                if e - s < 64:
                    known[key] = found
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        pool = np.fromiter((i for part in ids for i in part), np.uint32, int(sizes.sum()))
        lengths = sizes[codes]
        upto = np.cumsum(lengths)
        place = np.repeat((np.cumsum(sizes) - sizes)[codes] - (upto - lengths), lengths) + np.arange(upto[-1])
        return pool[place], np.append(0, upto)[np.searchsorted(starts, offsets)]


def pack_documents(docs: DataFrame, tokenizer_folder: str, size: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token sequences of at most ``size`` ids, as one row per piece of a document.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the ``end_id`` that closes every document), ``sequence_id`` and
    ``offset``. The pieces of a sequence follow one another without gaps.

    A NULL or empty text is a document of only the end id. Repeated rows and
    NULL ids are packed like any other row; an empty table gives an empty
    result. Other columns are not read. The same files read in the same
    splits give the same sequences.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def portion(ids: list, tokens: list, rows: list, first: int) -> tuple[pa.RecordBatch, int]:
        flat, per_doc = np.concatenate(tokens), np.concatenate(rows)
        pieces = -(-per_doc // size)
        doc = np.repeat(np.arange(len(per_doc)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
        length = np.minimum(per_doc[doc] - start, size)
        window, offset, used = best_fit_decreasing(length, size)
        where = pa.py_buffer(np.append(0, np.cumsum(length) * 4).astype(np.int32))
        binary = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, where, pa.py_buffer(flat)])
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids).take(pa.array(doc)), pa.array(start), pa.array(length), binary, pa.array(per_doc[doc]),
             pa.array(first + window), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]), used

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, ids, tokens, rows, held = Tokenizer(tokenizer_folder), [], [], [], 0
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for row, data, offsets in blocks(batch.column(1)):
                encoded, at = tokenizer.encode(data, offsets)
                ids.append(batch.column(0).slice(row, len(offsets) - 1))
                tokens.append(np.insert(encoded, at[1:], end_id).astype("<u4"))
                rows.append(np.diff(at) + 1)
                held += len(tokens[-1])
                if held >= PORTION:
                    out, used = portion(ids, tokens, rows, first)
                    yield out
                    ids, tokens, rows, held, first = [], [], [], 0, first + used
        if ids:
            yield portion(ids, tokens, rows, first)[0]

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
