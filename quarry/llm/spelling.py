"""Spelling variants: frequent words one edit apart, and the form that each rarer one stands for.

One edit leaves either the first or the second half of a word as it was, so
words meet in blocks of an equal half and of two adjacent lengths. Within a
block the product of the words' letter-count matrix with itself gives all
squared distances between letter counts; one edit moves them by at most two.
Only pairs that near are compared letter by letter. Large blocks are dealt to
several tasks, in which every pair of parts meets once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import settled

#: Latin-1 bytes of letters with A-Z in lower case; every other byte becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: Column of each Latin-1 byte in the letter counts: a-z have their own, the others share six.
_COLUMN = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])
#: Characters counted at once, words that one part of a large block holds, block entries per task, pairs compared at once.
PORTION, PART, TASK, PAIRS = 1 << 24, 1000, 50_000, 1 << 20


def _count_words(min_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        read = 0

        def held() -> pa.RecordBatch:
            long = [(w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_length]
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in long], pa.string()), "n": pa.array([n for _, n in long], pa.int64())})

        for batch in batches:
            for text in batch.column(0).drop_null():
                plain = text.as_py().encode("latin-1", "replace").translate(_LETTERS)
                found.update(plain.split())
                read += len(plain)
                if read >= PORTION:
                    yield held()
                    found.clear()
                    read = 0
        yield held()
    return count


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least ``min_length`` letters (A-Z lower-cased; U+00C0 to U+00FF as they are)."""
    return docs.select(F.col(text).cast("string")).mapInArrow(_count_words(min_length), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in its blocks: by either half, as one of the shorter (``base`` letters) or of the longer words."""
    size = F.length("word")

    def halves(base):
        head = F.floor(base / 2).cast("int")
        return [F.struct(base.alias("base"), F.lit(False).alias("tail"), F.substring("word", F.lit(1), head).alias("half")),
                F.struct(base.alias("base"), F.lit(True).alias("tail"), F.substring("word", size - base + head + 1, base - head).alias("half"))]

    entries = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size - 1))).alias("block")).select("word", "n", "block.*")
    key = ["base", "tail", "half"]
    parts = entries.groupBy(*key).count().where(F.col("count") > PART).select(*key, F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = entries.join(parts, key, "left").select("word", "n", *key, part.alias("part"), F.explode(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
    return dealt.select("word", "n", *key, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def _one_edit(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Which pairs of different words differ by one letter; word ``i`` is no longer than ``j``, by one letter at most.

    Pairs that have their first half in common count only in the blocks of first halves.
    """
    size, near = sizes[i], np.zeros(len(i), bool)
    for length in np.unique(size).tolist():
        same_size, steps = np.flatnonzero(size == length), np.arange(length)
        for k in range(0, len(same_size), max(1, PAIRS // length)):
            at = same_size[k:k + max(1, PAIRS // length)]
            a, b = starts[i[at]], starts[j[at]]
            shift = sizes[j[at]] - length
            head = np.cumprod(flat[a[:, None] + steps] == flat[b[:, None] + steps], axis=1, dtype=np.int8).sum(axis=1)
            end = np.cumprod((flat[a[:, None] + steps] == flat[(b + shift)[:, None] + steps])[:, ::-1], axis=1, dtype=np.int8).sum(axis=1)
            near[at] = (head + end >= length - 1 + shift) & ~(tail[at] & (head >= length // 2))
    return near


def _neighbours(block: pd.DataFrame) -> pd.DataFrame:
    """Per word of some blocks: how many near words it has there, and the most frequent one."""
    block = block.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # a row's place ranks it as a form
    raw = [w.encode("latin-1") for w in block["word"]]
    flat = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(w) for w in raw])
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(raw)), sizes)
    letters = np.bincount(row * 32 + _COLUMN[flat], minlength=32 * len(raw)).reshape(-1, 32).astype(np.float32)
    norms = (letters ** 2).sum(axis=1)
    tail, part = block["tail"].to_numpy(bool), block["part"].to_numpy()
    n_near, best = np.zeros(len(raw), np.int64), np.full(len(raw), len(raw))
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def compare() -> None:
        i, j = (np.concatenate(side) for side in zip(*waiting))
        near = _one_edit(flat, starts, sizes, i, j, tail[i])
        for a, b in ((i[near], j[near]), (j[near], i[near])):
            np.add.at(n_near, a, 1)
            np.minimum.at(best, a, b)
        waiting.clear()

    for (base, _, _, low, high), members in block.groupby(["base", "tail", "half", "low", "high"], sort=False).indices.items():
        short = members[sizes[members] == base]
        if len(members) < 2 or not len(short):
            continue
        distance = norms[short][:, None] + norms[members][None, :] - 2 * letters[short] @ letters[members].T
        i, j = np.nonzero(distance <= 2)
        i, j = short[i], members[j]
        once = (sizes[j] > base) | (i < j)
        if low != high:
            once &= part[i] != part[j]
        waiting.append((i[once], j[once]))
        if sum(len(i) for i, _ in waiting) > PAIRS:
            compare()
    if waiting:
        compare()
    some = np.flatnonzero(n_near)
    form = block.iloc[best[some]]
    return pd.DataFrame({"word": block["word"].to_numpy()[some], "n_near": n_near[some], "form": form["word"].to_numpy(), "form_n": form["n"].to_numpy()})


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``; every round doubles the steps taken."""
    reached = settled(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = settled(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Every word of at least ``min_length`` letters and ``min_count`` occurrences, with the more usual form it varies.

    Words are runs of A-Z (lower-cased) and U+00C0 to U+00FF. Returns ``word``;
    ``form``, its near word (one letter inserted, deleted or replaced) of most
    occurrences (ties: first by code points), or NULL unless that has at least
    ``dominance`` (2 or more) times as many; ``root``, the last word reached by going from form
    to form; ``n`` occurrences; ``n_near`` near words; ``form_n``, the form's occurrences.

    NULL and empty texts have no words, repeated rows count each time, an empty
    table gives an empty result, and other columns are not read.
    """
    words = settled(word_counts(docs, text, min_length).where(F.col("n") >= min_count), "spelling-words")
    tasks = max(1, 4 * words.count() // TASK)
    near = _blocks(words).withColumn("task", F.pmod(F.xxhash64("base", "tail", "half", "low", "high"), F.lit(tasks))).groupBy("task").applyInPandas(
        _neighbours, "word string, n_near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form")).alias("best"))
    form_n = -F.col("best.minus_n")
    usual = form_n >= dominance * F.col("n")
    judged = settled(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, form_n).alias("form_n")), "spelling-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
