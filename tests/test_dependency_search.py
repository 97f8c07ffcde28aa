import random
from itertools import combinations

import pytest

from quarry.operators import dependency_search
from quarry.operators.dependency_search import minimal_dependencies
from quarry.plans import wine
from quarry.sources import read_table


def plain_dependencies(rows, columns, max_lhs):
    """Every left side tried on all rows."""
    places, found = {c: k for k, c in enumerate(columns)}, []
    for size in range(1, max_lhs + 1):
        for lhs in combinations(sorted(columns), size):
            groups = {}
            for r in rows:
                groups.setdefault(tuple(r[places[c]] for c in lhs), []).append(r)
            for rhs in columns:
                if rhs not in lhs and all(len({r[places[rhs]] for r in g}) == 1 for g in groups.values()) and not any(
                        set(x) < set(lhs) and a == rhs for x, a, _ in found):
                    found.append((lhs, rhs, sum(len(g) > 1 for g in groups.values())))
    return sorted(found)


@pytest.mark.parametrize("sample,sets_per_job", [(20_000, 12), (12, 2)])
def test_dependencies_match_brute_force(spark, sample, sets_per_job):
    draw = random.Random(sample)
    for n in (0, 1, 60):
        rows = set()
        for _ in range(n):
            a, b, d = draw.choice([None, 1, 2, 3]), draw.choice("xyz"), draw.choice([None, 0.5, 1.5])
            rows.add((a, b, None if a is None else str(a % 2), d, draw.choice(["", None, "é"]), (a or 0) * 7 + ord(b)))
        df = spark.createDataFrame(sorted(rows, key=repr), "f int, b string, c string, d double, e string, a int")
        got = minimal_dependencies(df.repartition(3), df.columns, 4, sample, sets_per_job).collect()
        assert sorted((tuple(r.lhs), r.rhs, r.evidence) for r in got) == plain_dependencies(rows, df.columns, 4)


@pytest.mark.parametrize("most_rows", [0, 2_000_000])
def test_repeated_rows_count_once_however_rows_are_dealt(spark, monkeypatch, most_rows):
    monkeypatch.setattr(dependency_search, "MOST_ROWS", most_rows)
    rows = {(k, k % 5, k % 5 % 2, None if k % 3 else k) for k in range(30)}
    df = spark.createDataFrame([*rows, *rows], "a int, b int, c int, d int")
    got = minimal_dependencies(df, df.columns, 3).collect()
    assert sorted((tuple(r.lhs), r.rhs, r.evidence) for r in got) == plain_dependencies(rows, df.columns, 3)


def test_ledger_dependencies(spark, odd):
    rows = {tuple(r) for r in read_table(spark, odd, "wine_sales").select(*wine.LEDGER_COLUMNS).collect()}
    got = wine.wine_sales_dependencies(spark, odd, 3).collect()
    assert sorted((tuple(r.lhs), r.rhs, r.evidence) for r in got) == plain_dependencies(rows, wine.LEDGER_COLUMNS, 3)
