"""Near copies by an exact Jaccard join on sets of word sequences (shingles).

Documents of equal sets are joined by a digest first; the rest of the work is
on distinct sets. Small and large sets are then handled apart:

* Small sets list all their subsets of the size that two linked sets must
  share. Sets that list the same subset are linked with the smaller sets among
  them, so one link from each to one of those is enough.
* Large sets look in inverted lists. In an order of all shingles with rare
  words first, two linked sets share one of their first shingles: a tenth of
  each set if they must be 90 % alike. All lists led by the same smallest document form a
  block. Its sets are first compared by bitmaps in which every element flips
  one bit, which can differ in no more bits than the sets in elements; texts
  that may be linked are then fetched and compared exactly, with the overlaps
  of all pairs of a block counted at once. Large blocks are dealt to several
  tasks.

The size up to which a set counts as small is the one at which listing
subsets stops being cheaper than looking in lists, from the counts of sets of
each size. Each comparison only reports links to one member of a linked
group, never all pairs. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.texts import LOWER, blocks, mixed, prefix_sums, range_hashes, sequences, settled, word_spans

#: Hashed words whose counts order the shingles.
WORD_SLOTS = 1 << 16
#: Sets larger than this never list subsets.
MOST_LISTED = 40
#: Bits of a small set's bitmap; it doubles until it has as many bits as the set has elements.
BITS = 2048
#: Documents and shingles that one task compares at once.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 3_000_000


def _shared(a: int, b: int, percent: int) -> int:
    """Elements that sets of sizes a and b must share: 100 * shared >= percent * (a + b - shared)."""
    return -(-percent * (a + b) // (100 + percent))


def _partners(size: int, largest: int, percent: int) -> list[tuple[int, int, int]]:
    """Pairs of sizes that a linked set of ``size`` may belong to, with the number of shared elements."""
    pairs = [(min(size, other), max(size, other)) for other in range(1, largest + 1)]
    return [(a, b, _shared(a, b, percent)) for a, b in pairs if _shared(a, b, percent) <= a]


def _listed(size: int, largest: int, percent: int) -> int:
    return sum(math.comb(size, shared) for _, _, shared in _partners(size, largest, percent))


def _prefix(size: int, percent: int) -> int:
    return size + (-percent * size // 100) + 1


def boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size for which listing subsets costs less than list look-ups and comparisons, over all sets."""
    def cost(x: int) -> int:
        return sum(n * (_listed(size, x, percent) if size <= x else _prefix(size, percent) + size) for size, n in sizes.items())
    return min(range(MOST_LISTED + 1), key=cost)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = word_spans(data, offsets)
    return range_hashes(prefix_sums(LOWER[data]), starts, ends), firsts


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of a text's sequences of ``n`` words in order; with fewer words, of the whole sequence."""
    if len(words) >= n:
        return sequences(words, n)
    return mixed(np.add.reduce(words * np.arange(3, 3 + 2 * len(words), 2, dtype=np.uint64), keepdims=True)) if len(words) else words


def _word_counts(longest: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of each hashed word in this partition; texts of n words, up to ``longest``, count at -n."""
        words, texts = np.zeros(WORD_SLOTS, np.int64), np.zeros(longest + 2, np.int64)
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0)):
                hashes, firsts = _words(data, offsets)
                words += np.bincount((hashes >> np.uint64(48)).astype(np.int64), minlength=WORD_SLOTS)
                texts += np.bincount(np.minimum(np.diff(firsts), longest + 1), minlength=longest + 2)
        slots = np.flatnonzero(words)
        yield pa.RecordBatch.from_pydict({"slot": np.append(slots, -np.arange(1, longest + 1)), "n": np.append(words[slots], texts[1:-1])})
    return count


def _subset_keys(shingles: np.ndarray, largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One key per subset that a linked small set would list too, apart for the smaller and the larger of two linked sets.

    A subset is hashed as the sum of its elements.
    """
    keys: tuple[list, list] = ([shingles[:0]], [shingles[:0]])
    total = np.add.reduce(shingles)
    for a, b, shared in _partners(len(shingles), largest, percent):
        without = [sum(int(x) for x in gone) for gone in itertools.combinations(shingles, len(shingles) - shared)]
        kind = np.uint64(a * 1000 + b)
        keys[len(shingles) > a].append(mixed(mixed(total - np.array([w % (1 << 64) for w in without], np.uint64)) + kind))
    return np.concatenate(keys[0]), np.concatenate(keys[1])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared elements of all pairs of sets, from the lists of sets that hold each element."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    lengths = np.diff(np.append(begins, len(values)))
    out = np.zeros((len(sets), len(sets)), np.float32)
    for n in range(2, 5):  # short lists: each pair by itself
        lists = begins[lengths == n]
        for i, j in itertools.combinations(range(n), 2):
            pair = np.bincount(owner[lists + i] * len(sets) + owner[lists + j], minlength=len(sets) ** 2) if len(lists) else 0
            out += np.reshape(pair, (len(sets), -1)) if len(lists) else 0
    out += out.T
    long = np.flatnonzero(lengths >= 5)
    for k in range(0, len(long), 2048):
        part = long[k:k + 2048]
        member = np.zeros((len(sets), len(part)), np.float32)
        column = np.repeat(np.arange(len(part)), lengths[part])
        at = np.repeat(begins[part] - (np.cumsum(lengths[part]) - lengths[part]), lengths[part]) + np.arange(len(column))
        member[owner[at], column] = 1
        out += member @ member.T
    return out


def _stars(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    """A link from each document to the smallest one it reaches within the block."""
    root, left = np.arange(len(ids)), np.ones(len(ids), bool)
    for k in np.argsort(ids, kind="stable").tolist():
        edge = np.array([k]) if left[k] else np.zeros(0, int)
        left[k] = False
        while len(edge):
            root[edge] = k
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
    member = root != np.arange(len(ids))
    return pa.table({"a": ids[member], "b": ids[root[member]]})


def _bitmap(distinct: np.ndarray) -> bytes:
    """One bit per slot, flipped by every element that falls on it."""
    width = BITS
    while width < len(distinct):
        width *= 2
    return np.packbits(np.bincount((distinct & np.uint64(width - 1)).astype(np.int64), minlength=width) % 2).tobytes()


def _folded(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps of at least ``width`` bits brought down to that width, one row of bits each."""
    rows = [np.bitwise_xor.reduce(np.frombuffer(b, np.uint8).reshape(-1, width // 8), axis=0) for b in bitmaps]
    return np.unpackbits(np.stack(rows), axis=1).astype(np.float32)


def _maybe_linked(percent: int):
    def link(block: pa.Table) -> pa.Table:
        """Links that neither the sizes of the sets nor their bitmaps rule out."""
        ids, size = (block[c].to_numpy().astype(np.int64) for c in ("doc_id", "n_shingles"))
        bitmaps = block["bitmap"].to_pylist()
        widths = np.array([8 * len(b) for b in bitmaps])
        maybe = 100 * np.minimum(size[:, None], size[None, :]) >= percent * np.maximum(size[:, None], size[None, :])
        for width in np.unique(widths).tolist():
            wide = np.flatnonzero(widths >= width)
            bits = _folded([bitmaps[k] for k in wide], width)
            ones = bits.sum(axis=1)
            differ = ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
            maybe[np.ix_(wide, wide)] &= (100 + percent) * differ <= (100 - percent) * (size[wide][:, None] + size[wide][None, :])
        return _stars(ids, maybe)
    return link


def _linked(percent: int, n_words: int):
    def link(block: pa.Table) -> pa.Table:
        ids, sets = [], []
        for batch in block.select(["doc_id", "text"]).to_batches():
            for first, data, offsets in blocks(batch.column(1)):
                hashes, firsts = _words(data, offsets)
                ids += batch.column(0).slice(first, len(offsets) - 1).to_pylist()
                sets += [np.unique(_shingles(hashes[s:e], n_words)) for s, e in zip(firsts[:-1], firsts[1:])]
        size, shared = np.array([len(s) for s in sets]), _overlaps(sets)
        return _stars(np.array(ids), 100 * shared >= percent * (size[:, None] + size[None, :] - shared))
    return link


def _dealt(members: DataFrame) -> DataFrame:
    """The members of each block (``lead``) dealt to tasks: every pair of parts of a large block meets in one."""
    parts = members.groupBy("lead").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).select("lead", F.when(
        (F.col("n") <= BLOCK_DOCS) & (F.col("size") <= BLOCK_SHINGLES), 1).otherwise(
        F.ceil(F.greatest(2 * F.col("n") / BLOCK_DOCS, 2 * F.col("size") / BLOCK_SHINGLES)) + 1).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    against = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != part))
    return members.join(parts, "lead").select("lead", "doc_id", "n_shingles", part.alias("part"), F.explode(against).alias("other")).select(
        "lead", "doc_id", "n_shingles", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def near_copy_groups(docs: DataFrame, percent: int = 80, n_words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies of each document, as ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked if their sets of lower-cased (A-Z) sequences of
    ``n_words`` words have a Jaccard similarity of at least ``percent``
    hundredths; a text of fewer words has its whole sequence as its only
    element. A group is all that can be reached by links, named by its
    smallest id.

    NULL, empty and white-space texts have no shingles and are linked with
    nothing. Rows with a NULL id are in no group: their ``component_id`` is
    NULL. Repeated rows come out as often as they came in. An empty table
    gives an empty result. Other columns are not read. Ids are whole numbers.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = {r["slot"]: r["n"] for r in texts.select("text").mapInArrow(_word_counts(MOST_LISTED + n_words - 1), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    largest = boundary({n: found.get(1 - n - n_words, 0) for n in range(1, MOST_LISTED + 1)}, percent)
    smallest_heavy = -(-percent * (largest + 1) // 100)
    rarity = np.log2([1 + found.get(k, 0) for k in range(WORD_SLOTS)])

    def keys_of(words: np.ndarray) -> tuple[int, bytes, bytes, np.ndarray, np.ndarray, np.ndarray]:
        shingles = _shingles(words, n_words)
        distinct, where = np.unique(shingles, return_index=True)
        n = len(distinct)
        small, large = _subset_keys(distinct, largest, percent) if 0 < n <= largest else (distinct[:0], distinct[:0])
        heavy = distinct[:0]
        if n >= smallest_heavy and n:
            each = rarity[(words >> np.uint64(48)).astype(np.int64)]
            weight = sum(each[k:k + len(shingles)] for k in range(n_words)) if len(words) >= n_words else np.zeros(1)
            heavy = distinct[np.lexsort((distinct, np.round(weight[where], 6)))[:_prefix(n, percent)]]
        return n, hashlib.blake2b(distinct.tobytes(), digest_size=16).digest(), _bitmap(distinct), small, large, heavy

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1)):
                hashes, firsts = _words(data, offsets)
                rows = [keys_of(hashes[firsts[k]:firsts[k + 1]]) for k in range(len(offsets) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(rows)), pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[c] for r in rows], pa.binary()) for c in (1, 2))]
                    + [pa.ListArray.from_arrays(np.append(0, np.cumsum([len(r[c]) for r in rows])).astype(np.int32),
                                                np.concatenate([r[c] for r in rows]).view(np.int64)) for c in (3, 4, 5)],
                    ["doc_id", "n_shingles", "digest", "bitmap", "small", "large", "heavy"])

    rows = settled(texts.mapInArrow(sets, "doc_id long, n_shingles long, digest binary, bitmap binary, small array<long>, large array<long>, heavy array<long>"), "shingle-sets")
    known = rows.where("doc_id is not null and n_shingles > 0")
    # Copies of a set are linked through its smallest document, which alone goes on.
    leads = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.count("*").alias("n"))
    first = known.join(leads.select("doc_id").distinct(), "doc_id", "left_semi")
    entry = lambda keys, light, leads: F.transform(keys, lambda k: F.struct(k.alias("key"), F.lit(light).alias("light"), F.lit(leads).alias("leads")))
    entries = first.select("doc_id", "n_shingles", F.explode(F.concat(
        entry("small", True, True), entry("large", True, False), entry("heavy", False, True))).alias("entry")).select("doc_id", "n_shingles", "entry.*")
    lists = entries.groupBy("key", "light").agg(F.min(F.when(F.col("leads"), F.col("doc_id"))).alias("lead"), F.min("doc_id").alias("low"),
                                                F.max("doc_id").alias("high")).where("lead is not null and low < high").select("key", "light", "lead")
    listed = settled(entries.join(lists, ["key", "light"]).select("light", "lead", "doc_id", "n_shingles").distinct(), "shingle-lists")

    block = ("lead", "low", "high")
    maybe = settled(_dealt(listed.where("not light")).join(first.select("doc_id", "bitmap"), "doc_id").groupBy(*block).applyInArrow(
        _maybe_linked(percent), "a long, b long").distinct(), "shingle-links")
    members = maybe.select(F.col("b").alias("lead"), F.col("a").alias("doc_id")).unionAll(maybe.select(F.col("b").alias("lead"), F.col("b").alias("doc_id"))).distinct()
    compared = _dealt(members.join(leads.select("doc_id", "n_shingles"), "doc_id")).join(texts, "doc_id").groupBy(*block).applyInArrow(
        _linked(percent, n_words), "a long, b long")

    links = compared.unionAll(listed.where("light").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    groups = connected_components(links)
    classes = leads.join(groups, leads["doc_id"] == groups["node"], "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    named = rows.join(classes, "digest", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 80, n_words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of their group of near copies, with all their columns; rows with a NULL id stay."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    gone = near_copy_groups(docs, percent, n_words, doc_id, text).where("doc_id <> component_id").select("doc_id").distinct()
    rows = docs.toDF(*names)
    return rows.join(gone, rows[names[docs.columns.index(doc_id)]] == gone["doc_id"], "left_anti").toDF(*docs.columns)
