"""Readers and writers: round trips through files written by the test."""

import json
import os
import tempfile

from quarry.plans.wine import normalize_wine_stock
from quarry.sources import (read_json_records, read_lines, read_pages,
                            )


def test_text_and_page_readers(spark):
    work = tempfile.mkdtemp(prefix="txt-")
    with open(os.path.join(work, "a.txt"), "w") as fh:
        fh.write("one two\n\nthree\n")
    with open(os.path.join(work, "p.html"), "w") as fh:
        fh.write("<html><title>T</title>\n<p>x</p></html>")
    lines = read_lines(spark, os.path.join(work, "a.txt"))
    assert [r.value for r in lines.collect()] == ["one two", "", "three"]
    pages = read_pages(spark, os.path.join(work, "p.html")).collect()
    assert pages[0].html.startswith("<html>") and "\n" in pages[0].html


def test_json_pages_with_declared_schema(spark):
    work = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(work, "p.json"), "w") as fh:
        json.dump([{"id": 1, "stargazers_count": 3}, {"id": 2}], fh)
    df = read_json_records(spark, os.path.join(work, "p.json"), "id bigint, stargazers_count bigint")
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([(1, 3), (2, None)], key=repr)
