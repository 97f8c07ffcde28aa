"""Quality rules: simple counts of each text, judged by fixed rules and by an isolation forest.

The forest isolates documents by random splits of their rule statistics; junk
lies apart from ordinary prose and is isolated after few splits. From which
path length on a document counts as junk is learned from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import SPACE, blocks, mixed, prefix_sums, range_hashes, rows_of, sequences, word_spans

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(mask))[offsets])


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows, sums = len(offsets) - 1, prefix_sums(data)
    starts, ends, firsts = word_spans(data, offsets)
    chars = _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)

    # Lines with a word; equal lines of one text share a key.
    cut = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], cut + 1]))
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    line_ends = np.minimum(np.append(cut, len(data))[np.searchsorted(cut, line_starts)], offsets[np.minimum(line_row + 1, rows)])
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_row, line_starts, line_ends = line_row[worded], line_starts[worded], line_ends[worded]
    lines = mixed(range_hashes(sums, line_starts, line_ends) + line_row.astype(np.uint64))
    repeated = pd.Series(lines).duplicated().to_numpy()

    # Windows of three words that stand at least twice in the same text cover their words.
    row = rows_of(firsts)
    covered = np.zeros(len(starts), bool)
    if len(starts) > 2:
        same = np.flatnonzero(row[2:] == row[:-2])
        windows = mixed(sequences(range_hashes(sums, starts, ends), 3)[same] + row[same].astype(np.uint64))
        twice = same[pd.Series(windows).duplicated(keep=False).to_numpy()]
        for k in range(3):
            covered[twice + k] = True
    return np.column_stack([np.diff(firsts), chars, _per_text(_SYMBOL[data], offsets),
                            np.bincount(line_row[repeated], minlength=rows), np.bincount(row[covered], minlength=rows)])


def text_counts(text: Column | str) -> Column:
    """A struct of counts for a text column (NULL: all 0).

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words inside three-word windows that occur
    twice or more in the text).
    """

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [_counts(data, offsets) for _, data, offsets in blocks(column)]
            table = np.vstack(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
            yield pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in table.T], COUNTS)

    return F.arrow_udf(count, f"struct<{','.join(c + ':long' for c in COUNTS)}>")(text)


def breaks_rules(counts: str = "") -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col(counts + "n_words") < 50) | (100 * F.col(counts + "n_repeat_words") > 50 * F.col(counts + "n_words"))


def _statistics(counts: np.ndarray) -> np.ndarray:
    """What the trees split: mean word length, share of symbols (levels off near 1), repeated words (on a log scale).

    Repeated lines are not split on by themselves: their words are repeated words.
    """
    words = np.maximum(counts[:, 0], 1)
    return np.column_stack([counts[:, 1] / words, counts[:, 2] / (counts[:, 2] + words / 20), np.log1p(counts[:, 4])])


@dataclass
class IsolationForest:
    """Trees in flat arrays (feature -1 marks a leaf whose ``cut`` is its path length) and the shortest path that is kept."""

    feature: np.ndarray
    cut: np.ndarray
    shortest: float = 0.0

    def paths(self, stats: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees."""
        total = np.zeros(len(stats))
        rows = np.arange(len(stats))
        for feature, cut in zip(self.feature, self.cut):
            node = np.zeros(len(stats), np.int64)
            while (open_ := feature[node] >= 0).any():
                right = stats[rows, np.maximum(feature[node], 0)] >= cut[node]
                node = np.where(open_, 2 * node + 1 + right, node)
            total += cut[node]
        return total / len(self.feature)


def _expected(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(draws: list[np.ndarray], rows_per_tree: int = 256, seed: int = 7) -> IsolationForest:
    """One tree for each array of rows: random splits until each row stands alone or the depth limit is reached."""
    draw, depth = np.random.default_rng(seed), int(np.ceil(np.log2(max(2, min(rows_per_tree, max(map(len, draws)))))))
    feature, cut = np.full((len(draws), 2 << depth), -1), np.zeros((len(draws), 2 << depth))
    for t, stats in enumerate(draws):
        todo = [(0, 0, stats)]
        while todo:
            node, level, rows = todo.pop()
            spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
            if level == depth or not len(spread):
                cut[t, node] = level + _expected(len(rows))
                continue
            f = draw.choice(spread)
            at = draw.uniform(rows[:, f].min(), rows[:, f].max())
            at = at if at > rows[:, f].min() else rows[:, f].max()
            feature[t, node], cut[t, node] = f, at
            side = rows[:, f] >= at
            todo += [(2 * node + 1, level + 1, rows[~side]), (2 * node + 2, level + 1, rows[side])]
    return IsolationForest(feature, cut)


def _shortest_kept(paths: DataFrame) -> float:
    """The path length that parts good from junk rows (``path``, ``good``) at the least cost, a lost good row counting ten times.

    Every row counts. Paths are summed up in steps of 0.0001, so that the driver
    gets at most some ten thousand rows however many there are.
    """
    steps = paths.groupBy(F.floor(F.col("path") * 10_000).alias("step")).agg(
        F.min("path").alias("low"), F.max("path").alias("high"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk"))
    table = steps.toPandas().sort_values("step")
    cost = np.append(0, (10 * table["good"] - table["junk"]).cumsum())
    k = int(np.argmin(cost))
    if k == 0:
        return 0.0
    last = float(table["high"].iloc[k - 1])
    return (last + float(table["low"].iloc[k])) / 2 if k < len(table) else last + 1e-9


def fit_quality(labelled: DataFrame, label: str = "quality", trees: int = 100, rows_per_tree: int = 256) -> IsolationForest:
    """Grow the forest and choose the shortest accepted path from rows of counts with a label (1 good, 0 junk).

    Rows that already break the fixed rules and rows with a NULL label are not
    used. An isolation forest gives each tree its own few rows; these are drawn
    from all labelled rows by a hash, one junk row to a hundred good ones,
    because a forest only isolates quickly what is rare. The path length is
    chosen on all labelled rows: it makes the fewest mistakes, a good document
    lost counting ten times a junk document kept. Without labels of both kinds
    nothing is rejected.
    """
    rows = labelled.where(F.col(label).isin(0, 1) & ~breaks_rules()).withColumn("good", F.col(label) == 1)
    n_good, n_junk = rows.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good + n_junk:
        return IsolationForest(np.full((1, 2), -1), np.zeros((1, 2)))
    rare = min(1.0, max(1, 0.01 * n_good) / max(1, n_junk))
    share = min(1.0, rows_per_tree / (n_good + rare * n_junk))
    chance = F.when(F.col("good"), share).otherwise(share * rare)
    key = F.xxhash64(*labelled.columns)
    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.pmod(F.xxhash64(key, t), F.lit(1 << 30)) < chance * (1 << 30))
    table = rows.select(F.explode(drawn).alias("tree"), *COUNTS).toPandas().sort_values(["tree", *COUNTS])  # about trees * rows_per_tree rows
    if not len(table):
        return IsolationForest(np.full((1, 2), -1), np.zeros((1, 2)))
    forest = grow_forest([_statistics(t[COUNTS].to_numpy(float)) for _, t in table.groupby("tree")], rows_per_tree)
    if n_good and n_junk:
        forest.shortest = _shortest_kept(rows.select(isolation_path(forest).alias("path"), "good"))
    return forest


def isolation_path(forest: IsolationForest, *counts: Column | str) -> Column:
    """Mean path length of a row, from its columns in the order of ``COUNTS``."""

    def path(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array(forest.paths(_statistics(np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in columns]))))

    return F.arrow_udf(path, "double")(*(counts or COUNTS))
