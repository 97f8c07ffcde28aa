"""Removal of passages that an earlier document already holds, by a logarithmic family of suffix arrays.

A repeat is a string of ``length`` bytes that also starts in a document with a
smaller id. All strings of that length are compared, in parts that need not
know of each other: each string belongs to the part named by its smallest
hashed ``GRAM`` (a few bytes), so equal strings always meet. Neighbouring
strings mostly share that gram and travel as one segment of text.

Each part takes its segments in batches, by document id. A batch gets a suffix
array: its suffixes, ordered so that those with the same first ``length``
bytes stand together. It is merge-scanned against the arrays of all existing
levels, then becomes a level itself; levels of equal size are merged, so a
part has few of them at any time. The order within an array is that of 64-bit
fingerprints of the first ``length`` bytes, which brings equal strings
together as alphabetical order would, at a fraction of the cost.

A passage in a third of all documents would flood its part. Each task
therefore settles repeats among its own documents first, and passes on each
segment only for the smallest id that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import blocks, mixed, prefix_sums, range_hashes
from quarry.session import run_dir
from quarry.sources.sinks import current_output, publish

GRAM = 10
#: Text whose own repeats one task settles at once.
PORTION = 1 << 25
#: Text whose strings one part compares.
PART = 1 << 22
#: Suffixes of one batch.
BATCH = 1 << 18
#: Fingerprints in one row of a stored level.
CHUNK = 1 << 20
#: Stands in place of a document's length in the rows of a stored level.
LEVEL = -2
FOUND = "part int, id long, size long, payload binary"
#: Rows with a NULL id come after all others.
LAST = np.iinfo(np.int64).max


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that share their smallest gram: row, first start, end of the last string, gram, content hash."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    sums = prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    low = range_hashes(sums, at, at + GRAM)
    span, grams = 1, length - GRAM + 1
    while 2 * span <= grams:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(data) - length + 1], low[grams - span:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:len(low)] == row[length - 1:]
    begin = np.flatnonzero(whole & np.append(True, (low[1:] != low[:-1]) | (row[1:len(low)] != row[:len(low) - 1]) | ~whole[:-1]))
    close = np.flatnonzero(whole & np.append((low[1:] != low[:-1]) | (row[1:len(low)] != row[:len(low) - 1]) | ~whole[1:], True)) + length
    return row[begin], begin, close, low[begin], range_hashes(sums, begin, close)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for ``sizes[0]`` places, then the same for the next."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _first(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every entry, the smallest id among the entries of the same key."""
    order = np.lexsort((ids, keys))
    begins = np.append(True, keys[order][1:] != keys[order][:-1])
    out = np.empty_like(ids)
    out[order] = ids[order][np.flatnonzero(begins)][np.cumsum(begins) - 1]
    return out


def _found(part: int, ids: np.ndarray, sizes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Repeats as one row per document: its id, its length in bytes, and byte ranges [start, end) as 64-bit pairs."""
    order = np.lexsort((starts, sizes, ids))
    ids, sizes, pairs = ids[order], sizes[order], np.column_stack([starts, ends])[order].astype("<i8")
    begins = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (sizes[1:] != sizes[:-1]))) if len(ids) else np.zeros(0, int)
    rows = [p.tobytes() for p in np.split(pairs, begins[1:])] if len(ids) else []
    return pa.RecordBatch.from_pydict({"part": np.full(len(begins), part, np.int32), "id": ids[begins], "size": sizes[begins], "payload": pa.array(rows, pa.binary())})


def _cut(length: int, parts: int):
    """Settle repeats within portions of texts, and deal the segments that other documents may hold to the parts."""
    def portion(texts: list, pack: zstandard.ZstdCompressor) -> Iterator[pa.RecordBatch]:
        data = np.concatenate([d for _, d, _ in texts])
        ids = np.concatenate([i for i, _, _ in texts])
        base = np.cumsum([0] + [len(d) for _, d, _ in texts[:-1]])
        found, row0 = [], 0
        for (own, block, offsets), shift in zip(texts, base):
            row, begin, close, gram, content = _segments(block, offsets, length)
            found.append((row + row0, begin + shift, close + shift, gram, content, begin - offsets[row]))
            row0 += len(own)
        row, begin, close, gram, content, start = (np.concatenate(c) for c in zip(*found))
        sizes = np.concatenate([np.diff(o) for _, _, o in texts])
        here = _first(content, ids[row]) < ids[row]
        yield _found(-1, ids[row][here], sizes[row][here], start[here], (start + close - begin)[here])
        row, begin, close, gram, start = (c[~here] for c in (row, begin, close, gram, start))
        where = (mixed(gram) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(where, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(where[order])) + 1) if len(order) else []:
            docs, doc = np.unique(row[group], return_inverse=True)
            size = close[group] - begin[group]
            head = np.concatenate([[len(docs), len(group)], np.diff(ids[docs], prepend=0), sizes[docs], np.diff(doc, prepend=0), start[group], size])
            # Byte planes of the numbers compress far better than the numbers themselves.
            planes = head.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
            text = data[_spread(begin[group], size)].tobytes()
            yield pa.RecordBatch.from_pydict({"part": np.array([where[group[0]]], np.int32), "id": [len(planes)], "size": [-1],
                                              "payload": pa.array([pack.compress(planes + text)], pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, texts, held = zstandard.ZstdCompressor(level=3), [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(LAST).to_numpy()
            for first, data, offsets in blocks(batch.column(1)):
                texts.append((ids[first:first + len(offsets) - 1], data.copy(), offsets))
                held += len(data)
                if held >= PORTION:
                    yield from portion(texts, pack)
                    texts, held = [], 0
        if texts:
            yield from portion(texts, pack)
    return cut


class Levels:
    """The suffix arrays of one part: sorted fingerprints, each with the smallest id that holds the string."""

    def __init__(self):
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []

    def scan(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which of the sorted ``keys`` some level holds for a smaller id."""
        hit = np.zeros(len(keys), bool)
        for level, first in self.arrays:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            hit |= (level[at] == keys) & (first[at] < ids)
        return hit

    def add(self, keys: np.ndarray, ids: np.ndarray) -> None:
        """Append a sorted array as a level, merging it with the last one as long as that is not larger."""
        while self.arrays and len(self.arrays[-1][0]) <= len(keys):
            level, first = self.arrays.pop()
            keys, ids = np.append(level, keys), np.append(first, ids)  # earlier batches hold smaller ids, and come first
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            new = np.append(True, keys[1:] != keys[:-1])
            keys, ids = keys[new], ids[new]
        self.arrays.append((keys, ids))


def _repeats_of_part(ids: np.ndarray, start: np.ndarray, size: np.ndarray, gram_text: np.ndarray, length: int, levels: Levels, known: Levels):
    """Segments and places of the repeated strings among segments sorted by id; ``gram_text`` holds their bytes in a row.

    The strings are added to ``levels``; ``known`` holds those of earlier calls.
    """
    segment, place = [], []
    begins = np.cumsum(size) - size
    windows = size - length + 1
    batch = np.cumsum(windows) // BATCH
    for group in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(batch)) + 1) if len(ids) else []:
        text = gram_text[begins[group[0]]:begins[group[-1]] + size[group[-1]]]
        at = _spread(begins[group] - begins[group[0]], windows[group])
        owner = np.repeat(group, windows[group])
        keys = range_hashes(prefix_sums(text), at, at + length)
        order = np.argsort(keys, kind="stable")  # by id within equal keys, as segments are
        keys, owner, at = keys[order], owner[order], at[order]
        new = np.append(True, keys[1:] != keys[:-1])
        earliest = ids[owner][np.flatnonzero(new)][np.cumsum(new) - 1]
        hit = (earliest < ids[owner]) | levels.scan(keys, ids[owner]) | known.scan(keys, ids[owner])
        segment.append(owner[hit])
        place.append(at[hit] + begins[group[0]] - begins[owner[hit]])
        levels.add(keys[new], ids[owner][new])
    return (np.concatenate(segment), np.concatenate(place)) if segment else (np.zeros(0, int), np.zeros(0, int))


def _compare(length: int):
    def compare(rows: pa.Table, levels: Levels, known: Levels) -> pa.Table:
        """Repeats among the segments of one part, and in those that ``known`` holds; their strings are added to ``levels``."""
        unpack, parts, texts = zstandard.ZstdDecompressor(), [], []
        for planes, payload in zip(rows["id"].to_pylist(), rows["payload"].to_pylist()):
            raw = np.frombuffer(unpack.decompress(payload), np.uint8)
            head = np.ascontiguousarray(raw[:planes].reshape(8, -1).T).view("<i8").ravel()
            docs, n = int(head[0]), int(head[1])
            ids, sizes, doc, start, size = np.split(head[2:], np.cumsum([docs, docs, n, n]))
            doc = np.cumsum(doc)
            parts.append((np.cumsum(ids)[doc], sizes[doc], start, size))
            texts.append(raw[planes:])
        ids, sizes, start, size = (np.concatenate(c) for c in zip(*parts))
        text = np.concatenate(texts)
        order = np.argsort(ids, kind="stable")
        text = text[_spread((np.cumsum(size) - size)[order], size[order])]
        ids, sizes, start, size = (c[order] for c in (ids, sizes, start, size))
        segment, place = _repeats_of_part(ids, start, size, text, length, levels, known)
        order = np.lexsort((place, segment))
        segment, place = segment[order], place[order]
        fresh = np.append(True, (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)) if len(segment) else np.zeros(0, bool)
        last = np.append(fresh[1:], True) if len(segment) else fresh
        begin = start[segment[fresh]] + place[fresh]
        end = start[segment[last]] + place[last] + length
        return pa.Table.from_batches([_found(0, ids[segment[fresh]], sizes[segment[fresh]], begin, end)])
    return compare


def _merged(payloads) -> np.ndarray:
    """Disjoint, not touching byte ranges that cover the given ones, in order."""
    pairs = np.frombuffer(b"".join(payloads), "<i8").reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    fresh = np.append(True, pairs[1:, 0] > reach[:-1])
    return np.column_stack([pairs[fresh, 0], reach[np.append(fresh[1:], True)]])


def _texts(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Ids and texts, and the bytes of all texts."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return texts, texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def _dealt(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Segments with their part as ``route``; repeats that were settled within a task pass through beside them."""
    cut = texts.mapInArrow(_cut(length, parts), FOUND)
    return cut.withColumn("route", F.when(F.col("part") < 0, -1 - F.pmod(F.xxhash64("id"), F.lit(parts))).otherwise(F.col("part")))


def _settle(length: int):
    def settle(rows: pa.Table, levels: Levels, known: Levels) -> pa.Table:
        rows = rows.select(["part", "id", "size", "payload"])
        done = rows["size"].to_numpy() >= 0
        found = [rows.filter(pa.array(done))]
        return pa.concat_tables(found + ([_compare(length)(rows.filter(pa.array(~done)), levels, known)] if not done.all() else []))
    return settle


def _without(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The texts without the byte ranges found in them."""
    spans = found.groupBy("id", "size").agg(F.collect_list("payload").alias("found"))

    def keep(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, found in columns:
            ranges, kept = [], []
            for t, f in zip(text, found):
                raw = (t.as_py() or "").encode()
                cuts = _merged(f.as_py()) if f.is_valid else np.zeros((0, 2), np.int64)
                edges = [0, *cuts.ravel().tolist(), len(raw)]
                kept.append(b"".join(raw[edges[k]:edges[k + 1]] for k in range(0, len(edges), 2)))
                ranges.append([{"start": s, "end": e} for s, e in cuts.tolist()])
            yield pa.StructArray.from_arrays([pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                              pa.array(kept, pa.binary())], ["spans", "kept"])

    cleaned = F.arrow_udf(keep, "struct<spans:array<struct<start:long,end:long>>,kept:binary>")
    joined = texts.withColumn("n_bytes", F.octet_length("text").cast("long")).join(
        spans, (F.coalesce("doc_id", F.lit(int(LAST))) == F.col("id")) & (F.col("n_bytes") == F.col("size")), "left")
    return joined.select("doc_id", "n_bytes", cleaned("text", "found").alias("clean")).select("doc_id", "n_bytes", "clean.*")


def remove_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes covered by a string that a document with a smaller id also holds.

    Returns ``doc_id``, ``n_bytes`` (of the whole text in UTF-8), ``spans``
    (the removed byte ranges ``start``, ``end``, as long as possible) and
    ``kept`` (the remaining bytes in order). Overlapping repeats count, within
    documents too; repeats are judged on the input, not on what is left.

    A NULL text is empty. Texts shorter than ``length`` bytes are kept. A NULL
    id counts as larger than all others. Rows that share an id and a length
    are taken for repeated rows of one document, which is not its own earlier
    copy. An empty table gives an empty result. Other columns are not read.
    Ids are whole numbers.
    """
    texts, total = _texts(docs, doc_id, text)
    settle = _settle(length)
    found = _dealt(texts, length, int(1 + total // PART)).groupBy("route").applyInArrow(
        lambda rows: settle(rows, Levels(), Levels()), FOUND)
    return _without(texts, found)


def _packed(part: int, levels: Levels) -> pa.Table:
    """All strings of some levels as one sorted array, in rows of at most ``CHUNK`` fingerprints and ids."""
    keys, ids = (np.concatenate(c) for c in zip(*levels.arrays))
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.append(True, keys[1:] != keys[:-1])
    keys, ids = keys[new], ids[new].astype(np.int64)
    rows = [keys[k:k + CHUNK].tobytes() + ids[k:k + CHUNK].tobytes() for k in range(0, len(keys), CHUNK)]
    n = len(rows)
    return pa.table({"part": np.full(n, part, np.int32), "id": np.arange(n), "size": np.full(n, LEVEL), "payload": pa.array(rows, pa.binary())})


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and ids of one level of a part."""
    halves = [np.frombuffer(p, np.uint64).reshape(2, -1) for p in rows.sort_by("id")["payload"].to_pylist()]
    return np.concatenate([h[0] for h in halves]), np.concatenate([h[1] for h in halves]).view(np.int64)


def remove_known_repeats(docs: DataFrame, index: str, length: int = 50, parts: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``remove_repeats`` for a corpus that arrives in batches: strings of all earlier batches count too.

    ``index`` names the family of suffix arrays that the batches build up below
    the shared folder. A batch is scanned against all levels and then becomes a
    level itself; levels that are not larger are merged with it, so there are
    at most about log2(batches) of them. ``length`` and ``parts`` are fixed by
    the first batch; one part should get a few megabytes of a batch. A level
    takes up to 16 bytes per byte of text.

    Ids should grow from batch to batch: a string is removed where a document
    with a smaller id holds it, and what earlier calls returned stays as it
    was. The index changes in one step once the batch is done, and a batch sent
    again gives the same result. Send one batch at a time.
    """
    spark, job = docs.sparkSession, f"passage-index-{index}"
    texts, total = _texts(docs, doc_id, text)
    state = current_output(spark, job)
    levels = spark.read.parquet(state).orderBy("level").collect() if state else []  # one row per level
    if levels:
        length, parts = levels[0]["length"], levels[0]["parts"]
    grown, kept = total, list(levels)
    while kept and kept[-1]["n_bytes"] <= grown:
        grown += kept.pop()["n_bytes"]
    held = spark.createDataFrame([], FOUND + ", level int, route int")
    for k, level in enumerate(levels):
        arrays = spark.read.schema(FOUND).parquet(level["path"]).where(F.col("size") == LEVEL)
        held = held.unionAll(arrays.withColumn("level", F.lit(k)).withColumn("route", F.col("part")))
    settle, first_merged = _settle(length), len(kept)

    def scan(segments: pa.Table, arrays: pa.Table) -> pa.Table:
        own, known = Levels(), Levels()
        numbers = sorted(set(arrays["level"].to_pylist()))
        known.arrays = [_unpacked(arrays.filter(pc.equal(arrays["level"], k))) for k in numbers]
        out = [settle(segments, own, known)] if len(segments) else []
        own.arrays += [a for k, a in zip(numbers, known.arrays) if k >= first_merged]
        part = (segments if len(segments) else arrays)["route"][0].as_py()
        out += [_packed(part, own)] if own.arrays else []
        return pa.concat_tables(out) if out else pa.table(segments.select(["part", "id", "size", "payload"]))

    path = run_dir(spark, job)
    _dealt(texts, length, parts).groupBy("route").cogroup(held.groupBy("route")).applyInArrow(scan, FOUND).write.parquet(path)
    now = [(k, r["path"], r["n_bytes"], length, parts) for k, r in enumerate(kept)] + [(len(kept), path, grown, length, parts)]
    note = run_dir(spark, job)
    spark.createDataFrame(now, "level int, path string, n_bytes long, length int, parts int").coalesce(1).write.parquet(note)
    publish(spark, job, note)
    return _without(texts, spark.read.schema(FOUND).parquet(path).where(F.col("size") >= 0))
