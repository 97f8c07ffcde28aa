import threading

from quarry.operators.table_design import design_tables, implied, minimal_sides, without_implied
from quarry.plans import stock_tables, wine
from quarry.sources import read_table
from quarry.sources.named import drop_named, drop_table, insert_rows, load_named
from tests.compare import assert_same


def test_readers_by_name_always_find_one_complete_load(spark):
    load_named(spark.range(1000).selectExpr("id", "0 AS load"), "readings")
    reader, stop, seen = spark.newSession(), threading.Event(), []

    def read():
        while not stop.is_set():
            seen.append(reader.sql("SELECT count(*), min(load), max(load) FROM readings").first())
    thread = threading.Thread(target=read)
    thread.start()
    try:
        for k in range(1, 6):  # the new load is made from the old one
            load_named(spark.table("readings").selectExpr("id", "load + 1 AS load"), "readings")
    finally:
        stop.set()
        thread.join()
    assert seen and all(n == 1000 and low == high for n, low, high in seen)
    assert [low for _, low, _ in seen] == sorted(low for _, low, _ in seen)
    assert reader.table("readings").first().load == 5
    load_named(spark.range(3).selectExpr("id AS other"), "readings")
    assert reader.table("readings").columns == ["other"]
    drop_named(spark, "readings")
    assert not spark.catalog.tableExists("readings")


def test_literal_rows(spark):
    name = insert_rows(spark, [(1, "a"), (None, "b'")], "n bigint, t string")
    assert insert_rows(spark, [(3, None)], "n bigint, t string", name) == name
    insert_rows(spark, [], "n bigint, t string", name)
    assert sorted(map(tuple, spark.table(name).collect()), key=repr) == sorted([(1, "a"), (None, "b'"), (3, None)], key=repr)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name)


def test_deliveries(spark, odd, medium):
    for base in (odd, medium, medium):
        assert_same(stock_tables.wine_stock_delivery(spark, base), base, stock_tables.WINE_STOCK_DELIVERY_SQL)
    stock = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 3, 5)], "nv bigint, np bigint, qte bigint")
    arrived = spark.createDataFrame([(1, 1, 4), (9, 9, None), (3, 3, 1), (3, 3, 1)], "nv bigint, np bigint, qte bigint")
    assert sorted(map(tuple, stock_tables.book_deliveries(stock, arrived).collect())) == [(1, 1, 4), (2, 2, None), (3, 3, 7), (9, 9, 0)]


def test_reload_leaves_the_full_tables_under_their_names(spark, odd):
    assert_same(wine.wine_tables_reload(spark, odd), odd, wine.WINE_TABLES_RELOAD_SQL)
    assert_same(spark.table("buyers"), odd, wine.WINE_BUYERS_SQL)


def joined_back(tables):
    """Natural join of tables given as lists of dicts, None equal to None."""
    rows = tables[0]
    for other in tables[1:]:
        common = [c for c in other[0] if c in rows[0]]
        index = {}
        for r in other:
            index.setdefault(tuple(r[c] for c in common), []).append(r)
        rows = [r | o for r in rows for o in index.get(tuple(r[c] for c in common), [])]
    return rows


def test_designed_tables_join_back_to_the_rows(spark, odd, medium, tmp_path):
    for k, base in enumerate((odd, medium)):
        design = stock_tables.wine_stock_table_design(spark, base, str(tmp_path / str(k))).collect()
        saved = [[r.asDict() for r in spark.read.parquet(str(tmp_path / str(k) / "_".join(d["columns"]))).collect()] for d in design]
        assert [len(t) for t in saved] == [d["rows"] for d in design]
        for d, rows in zip(design, saved):
            assert len({tuple(r[c] for c in d["key_columns"]) for r in rows}) == len(rows)
        saved.sort(key=lambda t: -len(t[0]))
        done, left = [saved[0]], saved[1:]
        while left:  # next the table that shares most columns
            left.sort(key=lambda t: -len(set(t[0]) & {c for d in done for c in d[0]}))
            done.append(left.pop(0))
        names = read_table(spark, base, "wine_stock").columns
        got = sorted((tuple(r[c] for c in names) for r in joined_back(done)), key=repr)
        assert got == sorted(map(tuple, read_table(spark, base, "wine_stock").distinct().collect()), key=repr)


def test_design_of_known_dependencies():
    found = [(("a",), "b"), (("a",), "c"), (("b",), "c"), (("a", "d"), "e"), (("a", "d"), "c")]
    assert minimal_sides(found) == found[:4]
    assert without_implied(found) == [(("a", "d"), "e"), (("a",), "b"), (("b",), "c")]
    assert implied("a", found) == {"a", "b", "c"}
    assert design_tables("abcdef", found[:4]) == [(("a",), ("a", "b")), (("a", "d"), ("a", "d", "e")), (("a", "d", "f"), ("a", "d", "f")), (("b",), ("b", "c"))]
    assert design_tables("ab", [(("a",), "b"), (("b",), "a")]) == [(("a",), ("a", "b"))]
    assert design_tables("ab", []) == [(("a", "b"), ("a", "b"))]
