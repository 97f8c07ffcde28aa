"""All minimal functional dependencies with several columns on the left.

Two rows that agree on some columns but not on others refute every dependency
from the first to the second. Most candidates fall to pairs of neighbouring
rows, found without comparing whole groups. The others are tested on all rows,
a few left sides per job; what those tests refute narrows the next ones.

The rows are dealt out by the column whose values are spread most evenly, and
every left side with that column is tested where its rows lie. The others share
a few further deals of the rows; only what none of these suits is grouped by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.dependencies import value_codes

TASK_ROWS = 200_000  # rows that a task holds on average
MOST_ROWS = 2_000_000  # rows of one value that a task may have to hold


def agreements(rows: np.ndarray) -> set[int]:
    """Bit sets of the columns on which neighbouring rows agree, in the order of every pair of columns."""
    found: set[int] = set()
    bits = 1 << np.arange(rows.shape[1])
    for a, b in combinations(range(rows.shape[1]), 2):
        for first, second in ((a, b), (b, a)):
            ordered = rows[np.lexsort((rows[:, second], rows[:, first]))]
            for step in (1, 2, 3):
                found.update(np.unique((ordered[step:] == ordered[:-step]) @ bits).tolist())
    return found


class _Candidates:
    """What is known of every left side, as bit sets of columns: ``open`` ones may be determined, ``sure`` ones are."""

    def __init__(self, n: int, max_lhs: int):
        self.all = (1 << n) - 1
        self.open = {sum(1 << k for k in c): self.all for size in range(1, max_lhs + 1) for c in combinations(range(n), size)}
        self.sure: dict[int, int] = {}
        self.evidence: dict[int, int] = {}

    def agree(self, pair: int) -> None:
        """Two different rows agree exactly on the columns ``pair``."""
        for lhs in self.open:
            if lhs & pair == lhs:
                self.open[lhs] &= pair

    def differ(self, same: int, others: int) -> None:
        """For each column of ``others``, two rows differ on it and agree on the columns ``same``."""
        for lhs in self.open:
            if lhs & same == lhs:
                self.open[lhs] &= ~others

    def determined(self, lhs: int, columns: int, evidence: int) -> None:
        """``lhs`` determines exactly ``columns``, so its parts determine no others."""
        for part in self.open:
            if part & lhs == part:
                self.open[part] &= columns
        self.sure[lhs], self.evidence[lhs] = columns, evidence

    def minimal(self) -> list[tuple[int, int]]:
        """(left side, column) that nothing refutes so far, without those of which a part may do."""
        out = []
        for lhs, columns in self.open.items():
            for part in self.open:
                if part != lhs and part & lhs == part:
                    columns &= ~self.open[part]
            out += [(lhs, 1 << k) for k in range(self.all.bit_length()) if columns & ~lhs & (1 << k)]
        return out


def _columns_of(lhs: int, columns: Sequence[str]) -> list[str]:
    return [c for k, c in enumerate(columns) if lhs >> k & 1]


def _even_sets(codes: DataFrame, columns: Sequence[str], total: int, sample: int) -> list[int]:
    """The columns and pairs of columns of which a task can hold all rows of any value, most even ones first."""
    rows = codes.sample(min(1.0, sample / max(1, total)), seed=0).toPandas()
    most = {1 << k: rows[c].value_counts().max() for k, c in enumerate(columns)}
    most |= {1 << a | 1 << b: rows.groupby([columns[a], columns[b]]).size().max() for a, b in combinations(range(len(columns)), 2)}
    return [s for s in sorted(most, key=lambda s: (s.bit_count(), most[s])) if not len(rows) or most[s] / len(rows) * total <= MOST_ROWS]


def _rows_of_task(batches: Iterator[pd.DataFrame], n: int) -> np.ndarray:
    return np.concatenate([np.zeros((0, n), np.int64), *[b.to_numpy(np.int64) for b in batches]])


def _shared(sets: list[int], dealt: int, even: list[int]) -> dict[int, list[int]]:
    """Left sides by the columns to deal the rows by: those of ``dealt`` as they lie, others if two or more share a deal."""
    out, left = {}, sets
    held = lambda by: [lhs for lhs in left if by & lhs == by]
    by = dealt
    while by and (by == dealt or len(held(by)) > 1):
        if held(by):
            out[by] = held(by)
        left = [lhs for lhs in left if by & lhs != by]
        by = max((s for s in even if s != dealt), key=lambda s: len(held(s)), default=0)
    return out


def _nearby_agreements(codes: DataFrame, columns: Sequence[str], dealt: int, rows: int) -> list[int]:
    """``agreements`` among some rows of every task, those of whole values of the columns ``dealt`` as far as they fit."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = _rows_of_task(batches, len(columns))
        held = held[np.lexsort([held[:, k] for k in range(len(columns)) if dealt >> k & 1])[:rows]]
        yield pd.DataFrame({"same": sorted(agreements(held))}, dtype=np.int64)

    return [r["same"] for r in codes.mapInPandas(found, "same bigint").distinct().collect()]  # sets of columns


def _tested_in_place(codes: DataFrame, columns: Sequence[str], sets: list[int]) -> DataFrame:
    """(lhs, same, n) where each task has all rows of a value of each left side.

    ``same`` are the columns on which neighbouring rows with equal left sides
    agree, ``n`` counts the repeated values that begin with such a pair.
    """
    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, bits = _rows_of_task(batches, len(columns)), 1 << np.arange(len(columns))
        for lhs in sets:
            keys = [rows[:, k] for k in range(len(columns)) if lhs >> k & 1]
            order = np.lexsort(keys)
            equal = np.logical_and.reduce([key[order[1:]] == key[order[:-1]] for key in keys])
            at = np.flatnonzero(equal)
            first = np.ones(len(at), bool)
            first[1:] = at[1:] != at[:-1] + 1
            same, place = np.unique((rows[order[at]] == rows[order[at + 1]]) @ bits, return_inverse=True)
            yield pd.DataFrame({"lhs": lhs, "same": same, "n": np.bincount(place, first, len(same)).astype(np.int64)})

    return codes.mapInPandas(test, "lhs bigint, same bigint, n bigint").groupBy("lhs", "same").agg(F.sum("n").alias("n"))


def _tested(codes: DataFrame, columns: Sequence[str], asked: dict[int, int]) -> DataFrame:
    """(lhs, same, n): how many repeated values of each left side keep which of the columns asked for constant."""
    parts = []
    for lhs, others in asked.items():
        constant = sum((F.when(F.min(c) == F.max(c), F.lit(1 << columns.index(c))).otherwise(0) for c in _columns_of(others, columns)), F.lit(0))
        groups = codes.groupBy(*_columns_of(lhs, columns)).agg(F.count("*").alias("rows"), constant.cast("bigint").alias("same"))
        parts.append(groups.where("rows > 1").groupBy(F.lit(lhs).cast("bigint").alias("lhs"), "same").agg(F.count("*").alias("n")))
    return reduce(DataFrame.unionAll, parts)


def minimal_dependencies(df: DataFrame, columns: Sequence[str], max_lhs: int = 4, sample: int = 20_000, sets_per_job: int = 12) -> DataFrame:
    """Every ``lhs`` (names in order) of at most ``max_lhs`` columns that determines ``rhs`` while no part of it does.

    ``evidence`` is the number of values of ``lhs`` that occur more than once:
    with 0 the dependency only holds because nothing could break it. Repeated
    rows count once. ``sample`` bounds the rows that go to the driver; it
    decides how fast the answer is found, not what it is.
    """
    columns = sorted(columns)
    codes, total = df.select(*value_codes(df, columns)), df.count()
    tasks, even = max(1, math.ceil(total / TASK_ROWS)), _even_sets(codes, columns, total, sample)
    deal = lambda by: codes.repartition(tasks, *_columns_of(by, columns))
    dealt = even[0] if even else 0
    # Dealt by some columns, equal rows meet as well: removing them needs no further exchange.
    codes = (deal(dealt) if dealt else codes).distinct().checkpoint()  # read by every test
    state = _Candidates(len(columns), max_lhs)
    each = max(2, sample // len(columns))
    drawn = None
    for c in columns:  # whole groups of equal values, as far as they fit
        part = codes.where(F.pmod(F.xxhash64(c), F.lit(1 << 20)) <= int(min(1.0, 2 * each / max(1, total)) * (1 << 20))).limit(each)
        drawn = part if drawn is None else drawn.unionByName(part)
    rows = np.unique(drawn.toPandas().to_numpy(np.int64).reshape(-1, len(columns)), axis=0)
    for pair in agreements(rows) | set(_nearby_agreements(codes, columns, dealt, sample // 4) if dealt else []):
        if pair != state.all:
            state.agree(pair)
    while True:
        untested = sorted({lhs for lhs, _ in state.minimal()} - set(state.sure), key=lambda s: (s.bit_count(), s))[:sets_per_job]
        if not untested:
            break
        asked = {lhs: state.open[lhs] & ~lhs for lhs in untested}
        shared = _shared(untested, dealt, even)
        alone = {lhs: asked[lhs] for lhs in untested if not any(lhs in sets for sets in shared.values())}
        tests = [_tested_in_place(codes if by == dealt else deal(by), columns, sets) for by, sets in shared.items()]
        if alone:
            tests.append(_tested(codes, columns, alone))
        found = reduce(DataFrame.unionAll, tests).collect()  # a row per left side and set of columns
        for lhs, others in asked.items():
            own = [r for r in found if r["lhs"] == lhs]
            for r in own:
                state.differ(lhs | r["same"], others & ~r["same"])
            kept = reduce(lambda a, r: a & r["same"], own, others)
            state.determined(lhs, lhs | kept, sum(r["n"] for r in own))
    return df.sparkSession.createDataFrame([(_columns_of(lhs, columns), _columns_of(rhs, columns)[0], state.evidence[lhs]) for lhs, rhs in state.minimal()],
                                           "lhs array<string>, rhs string, evidence bigint")
