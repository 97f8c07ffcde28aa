"""Third-normal-form tables from functional dependencies.

Dependencies are schema-sized: (left side, column) pairs of names. What they
imply is worked out here; finding them and saving the tables are Spark jobs.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import combinations

Columns = tuple[str, ...]
Dependency = tuple[Columns, str]


def implied(columns: Iterable[str], dependencies: Collection[Dependency]) -> set[str]:
    """All columns that ``columns`` determine, themselves included."""
    known, grows = set(columns), True
    while grows:
        new = {a for lhs, a in dependencies if a not in known and known.issuperset(lhs)}
        grows = bool(new)
        known |= new
    return known


def minimal_sides(dependencies: Collection[Dependency]) -> list[Dependency]:
    """The dependencies of which no part of the left side determines the same column."""
    return [(lhs, a) for lhs, a in dependencies if not any(other < set(lhs) for other in (set(x) for x, b in dependencies if b == a))]


def without_implied(dependencies: Collection[Dependency]) -> list[Dependency]:
    """Drop every dependency that follows from the others left; wide left sides go first, then by name."""
    left = sorted(dependencies, key=lambda d: (-len(d[0]), d))
    for each in list(left):
        others = [d for d in left if d != each]
        if each[1] in implied(each[0], others):
            left = others
    return left


def design_tables(columns: Collection[str], dependencies: Collection[Dependency]) -> list[tuple[Columns, Columns]]:
    """(key, columns) of tables that join back to the whole: one per left side that is needed, and one that holds a key of all columns."""
    left = without_implied(dependencies)
    tables = [(lhs, tuple(sorted({*lhs, *(a for x, a in left if x == lhs)}))) for lhs in sorted({x for x, _ in left})]
    whole = set(columns)
    if not any(implied(t, left) == whole for _, t in tables):
        sets = (c for size in range(len(whole) + 1) for c in combinations(sorted(whole), size))
        key = next(c for c in sets if implied(c, left) == whole)
        tables.append((key, key))
    tables.sort()
    return [(key, t) for k, (key, t) in enumerate(tables)
            if not any(set(t) < set(u) or (t == u and j < k) for j, (_, u) in enumerate(tables))]
