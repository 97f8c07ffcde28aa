import json

from quarry.operators.pages import RULE_COLUMNS, fields_by_rule
from quarry.plans import web


def test_json_files_with_broken_records(spark, tmp_path):
    # Made-up responses of an API, some of them damaged.
    files = {"ann/1.json": [{"id": 1, "name": "x", "fork": False, "language": None, "stargazers_count": 3}, {"id": 2}, {"id": 3, "stargazers_count": None}],
             "ann/2.json": [{"id": "4"}, {"id": 5.5}, {"stargazers_count": 1}, {"id": 6, "stargazers_count": "many"}, 7, None, [8], {"id": None}, {"id": 9, "name": "é\n"}],
             "b%20b c/3.json": [], "ann/4.json": '[{"id": 1}', "ann/5.json": '{"message": "Not Found"}', "ann/6.json": " ", "ann/7.json": "[1"}
    from urllib.parse import quote
    for name, content in files.items():
        user, page = name.split("/")
        path = tmp_path / "in" / quote(user, safe="") / page
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content if isinstance(content, str) else json.dumps(content, indent=2))
    got = web.import_repo_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("ann", 1, 3, 0), ("ann", 2, 1, 8), ("ann", 4, 0, 1), ("ann", 5, 0, 1), ("ann", 6, 0, 1), ("ann", 7, 0, 1), ("b%20b c", 3, 0, 0)]
    good = sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/good")).collect()))
    assert good == [("ann", 1, 1, 1, "x", False, None, 3), ("ann", 1, 2, 2, None, None, None, None), ("ann", 1, 3, 3, None, None, None, None), ("ann", 2, 9, 9, "é\n", None, None, None)]
    broken = {(r.path.rsplit("/", 1)[1], r.position): r.text for r in spark.read.parquet(str(tmp_path / "out/broken")).collect()}
    assert len(broken) == 12 and broken["4.json", None] == files["ann/4.json"] and json.loads(broken["2.json", 4]) == {"id": 6, "stargazers_count": "many"}


def test_fields_by_rule(spark):
    page = "<div class='a b'>one <b>x</b></div><div class=B>no</div><div class='b'>&nbsp;<div>in</div> t&amp;o <i></i></div><p>"
    rules = [("f1", "div", "b", 1, None, None), ("f2", "div", "b", 2, None, None), ("f3", "div", "b", 2, "div", 1), ("f4", "div", None, 2, None, None),
             ("f5", "div", "b", 3, None, None), ("f6", "div", "b", 2, "i", 1), ("f7", "div", "b", 2, "b", 1), ("f8", "div", "b", 0, None, None)]
    names = [c.split()[0] for c in RULE_COLUMNS.split(", ")][1:]
    df = spark.createDataFrame([(page,), (None,), ("",)], "html string")
    got = [r[0] for r in df.select(fields_by_rule("html", [dict(zip(names, r)) for r in rules])).collect()]
    assert [tuple(f) for f in got[0]] == [("f1", "one x"), ("f2", "in t&o"), ("f3", "in"), ("f4", "no"), ("f6", "")]
    assert got[1:] == [[], []]


def test_new_fields_need_only_a_rule(spark, odd):
    titles = {(r.source, r.page_id): r.h1 for r in web.page_titles(spark, odd).collect() if r.h1 is not None}
    got = web.page_fields_by_rule(spark, odd, [("car", "h", "h1", None, 1, None, None), ("quote", "h", "h1", None, 1, None, None)]).collect()
    assert {(r.source, r.page_id): r.value for r in got} == titles
    assert {r.field for r in web.page_fields_by_rule(spark, odd).collect()} <= {r[1] for r in web.PAGE_RULES}
