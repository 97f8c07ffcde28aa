"""Typed facts from stored web pages, one Python parse per page.

Each page is parsed once in an Arrow-batched UDF that returns a struct of
raw texts (titles, link targets, blocks, table cells). Everything after
that - number parsing, joins, latest-fetch selection, statistics - is done
with Spark expressions on the struct, so Python stays a per-page helper.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, StringType, StructField, StructType)

from quarry.functions import html as H

AD_BLOCK = StructType([
    StructField("ad_id", StringType()), StructField("href", StringType()), StructField("title", StringType()),
    StructField("version", StringType()), StructField("seller", StringType()), StructField("year", StringType()),
    StructField("km", StringType()), StructField("price", StringType()),
])

CELL = StructType([StructField("table_class", StringType()), StructField("row", IntegerType()),
                   StructField("col", IntegerType()), StructField("text", StringType())])


def _ad_block(div, base_url):
    link = div.find("a", "ad-link") or div.find("a")
    href = link.attrs.get("href") if link is not None else None
    return {
        "ad_id": div.attrs.get("data-ad"),
        "href": H.urljoin(base_url, href) if href is not None else None,
        "title": H.first_text(div, "h3", "ad-title"),
        "version": H.first_text(div, "p", "ad-version"),
        "seller": H.first_text(div, "span", "seller"),
        "year": H.first_text(div, "li", "year"),
        "km": H.first_text(div, "li", "km"),
        "price": H.first_text(div, "div", "price"),
    }


def _valuation(root):
    box = root.find("div", "valuation") if root is not None else None
    return H.first_text(box, "strong") if box is not None else None


#: What can be read from a page: its type, and how to find it from the page's root element and URL.
FACTS = {
    "title": (StringType(), lambda root, url: H.first_text(root, "title")),
    "h1": (StringType(), lambda root, url: H.first_text(root, "h1")),
    "links": (ArrayType(StringType()), H.links),
    "contact": (StringType(), lambda root, url: H.first_text(root, "div", "contact")),
    "desc": (StringType(), lambda root, url: H.first_text(root, "p", "desc")),
    "phone": (StringType(), lambda root, url: H.first_text(root, "span", "phone")),
    "estimate": (StringType(), lambda root, url: _valuation(root)),
    "company": (StringType(), lambda root, url: H.first_text(root, "h1", "company")),
    "price": (StringType(), lambda root, url: H.first_text(root, "span", "price")),
    "change": (StringType(), lambda root, url: H.first_text(root, "span", "change")),
    "ads": (ArrayType(AD_BLOCK), lambda root, url: [_ad_block(d, url) for d in root.find_all("div", "ad-card")]),
    "cells": (ArrayType(CELL), lambda root, url: [dict(zip(CELL.names, c)) for c in H.table_cells(root)]),
}


def page_facts(url: Column | str, html: Column | str, *names: str) -> Column:
    """Struct of the named ``FACTS`` of one page (NULL fields for a NULL page); nothing else is extracted."""
    def parse(urls: pd.Series, pages: pd.Series) -> pd.DataFrame:
        rows = []
        for page_url, page in zip(urls, pages):
            root = H.parse(page)
            rows.append([None if root is None else FACTS[n][1](root, page_url or "") for n in names])
        return pd.DataFrame(rows, columns=list(names), dtype=object)

    return F.pandas_udf(parse, StructType([StructField(n, FACTS[n][0]) for n in names]))(url, html)


#: Columns of a table of extraction rules.
RULE_COLUMNS = "source string, field string, tag string, class string, nth int, inner_tag string, inner_nth int"


def fields_by_rule(html: Column | str, rules: Sequence[Mapping]) -> Column:
    """Array of (field, value) that ``rules`` find on a page, parsed once for all of them.

    A rule picks the ``nth`` element, from 1 in page order, with its ``tag`` and
    ``class`` (NULL: any), then inside that the ``inner_nth`` one with
    ``inner_tag``, if one is given. The value is the element's text without
    white space at its ends. A rule that finds nothing adds nothing.
    """
    rules = [dict(r) for r in rules]

    def value(root, rule):
        found = root.find_all(rule["tag"], rule["class"])[rule["nth"] - 1:][:1] if rule["nth"] > 0 else []
        if found and rule["inner_tag"] is not None:
            inside = [e for e in found[0].find_all(rule["inner_tag"]) if e is not found[0]]
            found = inside[rule["inner_nth"] - 1:][:1] if rule["inner_nth"] > 0 else []
        return found[0].text().strip() if found else None

    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for page in pages:
            root = H.parse(page)
            values = [] if root is None else [(r["field"], value(root, r)) for r in rules]
            out.append([{"field": f, "value": v} for f, v in values if v is not None])
        return pd.Series(out, dtype=object)

    return F.pandas_udf(extract, "array<struct<field:string,value:string>>")(html)


def cell_text(cells: Column, table: str, row: Column, col: Column) -> Column:
    """Text of the cell at (row, col) of the table with class ``table``."""
    hit = F.filter(cells, lambda c: (c["table_class"] == table) & (c["row"] == row) & (c["col"] == col))
    return F.get(hit, 0)["text"]


def label_row(cells: Column, table: str, label: str) -> Column:
    """Row number of the first row of ``table`` whose first cell reads ``label``."""
    hit = F.filter(cells, lambda c: (c["table_class"] == table) & (c["col"] == 1) & (c["text"] == label))
    return F.get(hit, 0)["row"]


def header_col(cells: Column, table: str, label: str) -> Column:
    """Column number of the first cell of ``table`` reading ``label`` (a header)."""
    hit = F.filter(cells, lambda c: (c["table_class"] == table) & (c["text"] == label))
    return F.get(hit, 0)["col"]
