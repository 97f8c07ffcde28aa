"""Operators on small tables built here, with NULLs, repeats and empty inputs."""

import itertools

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.operators import quantified as Q
from quarry.operators import dependencies
from quarry.operators.dependencies import attribute_closure, check_keys, discover_fds, discover_keys, fd_violations, is_key
from quarry.operators.ordering import global_position

WINES = [(1, "A", 12.0), (2, "A", 13.5), (3, "A", 13.5), (4, "B", None), (5, "B", 11.0), (6, None, 10.0),
         (7, "C", 9.0), (8, None, None)]
SCHEMA = "nv int, cru string, degre double"


def _duck(rows, schema, sql):
    con = duckdb.connect()
    cols = [c.split()[0] for c in schema.split(",")]
    types = [c.split()[1].replace("string", "varchar").replace("int", "integer") for c in schema.split(",")]
    con.execute(f"CREATE TABLE t ({', '.join(f'{c} {t}' for c, t in zip(cols, types))})")
    if rows:
        con.executemany(f"INSERT INTO t VALUES ({', '.join('?' for _ in cols)})", rows)
    return sorted(con.execute(sql).fetchall(), key=repr)


@pytest.mark.parametrize("op", [">", ">=", "<", "<="])
def test_compare_all_correlated_matches_sql(spark, op):
    df = spark.createDataFrame(WINES, SCHEMA)
    got = sorted((tuple(r) for r in Q.compare_all_correlated(df, ["cru"], "degre", op).collect()), key=repr)
    exp = _duck(WINES, SCHEMA, f"SELECT * FROM t x WHERE degre {op} ALL (SELECT degre FROM t y WHERE y.cru = x.cru)")
    assert got == exp


@pytest.mark.parametrize("subset", [[], [(9.5,)], [(9.5,), (None,)], [(None,)], [(13.5,), (12.0,)]])
def test_compare_all_uncorrelated_matches_sql(spark, subset):
    df = spark.createDataFrame(WINES, SCHEMA)
    s = spark.createDataFrame(subset, "v double")
    got = sorted((tuple(r) for r in Q.compare_all(df, "degre", ">", s, "v").collect()), key=repr)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (nv integer, cru varchar, degre double)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", WINES)
    con.execute("CREATE TABLE s (v double)")
    if subset:
        con.executemany("INSERT INTO s VALUES (?)", subset)
    exp = sorted(con.execute("SELECT * FROM t WHERE degre > ALL (SELECT v FROM s)").fetchall(), key=repr)
    assert got == exp


@pytest.mark.parametrize("subset", [[], [(1,)], [(1,), (None,)], [(2,), (3,), (2,)]])
def test_not_in_matches_sql(spark, subset):
    rows = [(1,), (2,), (None,), (4,), (4,)]
    df = spark.createDataFrame(rows, "x int")
    s = spark.createDataFrame(subset, "v int")
    got = sorted((tuple(r) for r in Q.not_in(df, "x", s, "v").collect()), key=repr)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x integer)")
    con.executemany("INSERT INTO t VALUES (?)", rows)
    con.execute("CREATE TABLE s (v integer)")
    if subset:
        con.executemany("INSERT INTO s VALUES (?)", subset)
    assert got == sorted(con.execute("SELECT * FROM t WHERE x NOT IN (SELECT v FROM s)").fetchall(), key=repr)


def test_divide_empty_divisor_keeps_everyone(spark):
    ents = spark.createDataFrame([(1,), (2,), (3,)], "e int")
    facts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, "b")], "e int, item string")
    full = spark.createDataFrame([("a",), ("b",), (None,)], "item string")
    empty = spark.createDataFrame([], "item string")
    assert sorted(r.e for r in Q.divide(ents, "e", facts, "e", "item", full, "item").collect()) == [1]
    assert sorted(r.e for r in Q.divide(ents, "e", facts, "e", "item", empty, "item").collect()) == [1, 2, 3]


def test_only_matching_skips_null_predicates(spark):
    facts = spark.createDataFrame([(1, 1990), (1, None), (2, 1990), (2, 1991), (3, None), (4, 1990)],
                                  "b int, mill int")
    got = sorted(r.b for r in Q.only_matching(facts, "b", F.col("mill") == 1990).collect())
    assert got == [1, 4]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (-1, 8), (5, 10), (0, 7), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(Q.round_half_away(F.col("n") * 100, F.col("d"))).collect()]
    assert got == [13, 38, -13, 50, 0, 67]


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id")).repartition(7)
    out = global_position(df, [F.desc("k"), F.col("id")], "pos").collect()
    ordered = sorted(out, key=lambda r: (-r.k, r.id))
    assert [r.pos for r in ordered] == list(range(1, 5001))


# -------------------------------------------------------------- dependencies

ROWS = [(1, "x", None, 10), (1, "x", None, 11), (2, "y", 5, 10), (2, "y", 5, 10), (None, "z", 5, 12),
        (None, "z", 6, 12), (3, None, 7, 13)]
RSCHEMA = "a int, b string, c int, d int"


def _determines(rows, lhs, rhs):
    seen = {}
    for r in rows:
        k = tuple(r[i] for i in lhs)
        if k in seen and seen[k] != r[rhs]:
            return False
        seen.setdefault(k, r[rhs])
    return True


def test_fd_discovery_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, RSCHEMA)
    cols = ["a", "b", "c", "d"]
    got = {(tuple(r.lhs), r.rhs) for r in discover_fds(spark, df, cols, 2).collect()}
    exp = set()
    for size in (1, 2):
        for lhs in itertools.combinations(sorted(cols), size):
            for rhs in cols:
                if rhs not in lhs and _determines(ROWS, [cols.index(c) for c in lhs], cols.index(rhs)):
                    exp.add((lhs, rhs))
    assert got == exp


def test_closure_and_violations(spark):
    df = spark.createDataFrame(ROWS, RSCHEMA)
    # a = NULL maps to two c values, so only b joins a in its closure.
    assert {r.column for r in attribute_closure(df, ["a"], ["a", "b", "c", "d"]).collect()} == {"a", "b"}
    v = {r.b: r.n_values for r in fd_violations(df, "b", "c").collect()}
    assert v == {"z": 2}


def test_keys_match_brute_force(spark):
    distinct = sorted(set(ROWS), key=repr)
    df = spark.createDataFrame(distinct, RSCHEMA)
    cols = ["a", "b", "c", "d"]

    def is_key(cs):
        idx = [cols.index(c) for c in cs]
        return len({tuple(r[i] for i in idx) for r in distinct}) == len(distinct)

    keys = [set(s) for n in (1, 2, 3) for s in itertools.combinations(cols, n) if is_key(s)]
    minimal = [k for k in keys if not any(o < k for o in keys)]
    got = {frozenset(r.key_columns) for r in discover_keys(spark, df, cols, 3).collect()}
    assert got == {frozenset(k) for k in minimal}
    checks = {r.candidate: (r.is_superkey, r.is_key) for r in check_keys(spark, df, [["a", "c", "d"], ["c", "d"]]).collect()}
    assert checks["c,d"] == (is_key(["c", "d"]), is_key(["c", "d"]) and not is_key(["c"]) and not is_key(["d"]))
    assert checks["a,c,d"][0] == is_key(["a", "c", "d"])


def test_keys_found_from_the_largest_set_down(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 2, None), (2, 1, 5), (2, 2, 5)], "a int, b int, c int")
    tested = []
    candidates = [["c"], ["a", "b", "c"], ["a", "b"], ["a", "c"], ["a"]]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dependencies, "is_key", lambda rows, cols: tested.append(cols) or is_key(rows, cols))
        got = [tuple(r) for r in check_keys(spark, df, candidates).collect()]
    assert got == [("c", False, False), ("a,b,c", True, False), ("a,b", True, True), ("a,c", False, False), ("a", False, False)]
    assert ["c"] not in tested  # a and c together are no key
