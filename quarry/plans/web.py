"""Jobs over stored web crawls and API responses.

``car_pages`` (listing, ad and valuation pages of a used-car site),
``quote_pages`` (stock quote pages) and ``repo_pages`` (paged JSON from a
repository API) hold fetched responses. Each job first narrows the rows it
needs with URL and status predicates (pushed into the scan), picks the
latest fetch with ``max_by`` where that matters (a partial aggregate, so a
much re-fetched URL costs nothing extra), and only then parses pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from quarry.functions.numbers import digits_int, parse_number
from quarry.operators import pages as P
from quarry.operators.history import with_previous
from quarry.operators.json_files import broken_records, is_whole, read_json_arrays
from quarry.operators.ordering import global_position
from quarry.session import run_dir
from quarry.sources import read_table
from quarry.sources.named import drop_table, insert_rows
from quarry.streaming import jobs

# Separators dropped before reading a quote number: white space, no-break
# space, thousands commas, brackets and percent signs.
QUOTE_NOISE = r"[\s ,()%]"
# Decorations dropped before reading car numbers: white space, no-break space, commas, euro sign, 'km'.
CAR_NOISE = r"[\s ,€]|km"
# Trim keywords of valuation links, in priority order.
TRIM_KEYWORDS = ["zen", "life", "gt-line", "iconic", "allure"]
ADS_PER_PAGE = 16


def _cars(spark, base):
    return read_table(spark, base, "car_pages")


def _quotes(spark, base):
    return read_table(spark, base, "quote_pages")


def _path(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("PATH"))


def _latest(df: DataFrame, key: list[str], order: list[str], value: str = "page_id") -> DataFrame:
    """One row per ``key`` holding ``value`` of the row that is largest in ``order``."""
    return df.groupBy(*key).agg(F.max_by(value, F.struct(*order)).alias(value))


# ------------------------------------------------------------------ titles

def page_titles(spark: SparkSession, base: str) -> DataFrame:
    """Title and first h1 of every stored page of both crawls."""
    def titles(df, source):
        facts = P.page_facts("url", "html", "title", "h1")
        return (df.where(F.col("html").isNotNull()).select("page_id", facts.alias("f"))
                .select(F.lit(source).alias("source"), "page_id", "f.title", "f.h1"))
    return titles(_cars(spark, base), "car").unionByName(titles(_quotes(spark, base), "quote"))


# ------------------------------------------------------------------ quotes

def quote_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Price and daily change parsed from every quote page."""
    q = _quotes(spark, base)
    f = P.page_facts("url", "html", "price", "change")
    return q.select("page_id", "ticker", "fetched_at", f.alias("f")).select(
        "page_id", "ticker", "fetched_at",
        parse_number("f.price", QUOTE_NOISE).alias("price"),
        parse_number("f.change", QUOTE_NOISE).alias("change_pct"))


def quote_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a stock's price from one fetched page to the next; unreadable prices and repeats are left out."""
    prices = quote_price_history(spark, base).where(F.col("price").isNotNull()).drop("change_pct")
    known = with_previous(prices, ["ticker"], ["fetched_at", "page_id"], ["price"])
    return known.where("previous.price <> price").select("page_id", "ticker", "fetched_at", F.col("previous.price").alias("price_before"),
                                                         F.col("price").alias("price_after"))


#: (source, field, tag, class, nth, inner_tag, inner_nth) of fields worth following in both crawls.
PAGE_RULES = (
    ("car", "search_total", "span", "total", 1, None, None),
    ("car", "second_ad", "div", "ad-card", 2, "h3", 1),
    ("quote", "sales_q3", "table", "financials", 1, "td", 2),
    ("quote", "margin_q4", "table", "financials", 1, "td", 6),
)


def page_fields_by_rule(spark: SparkSession, base: str, rules: Sequence[tuple] = PAGE_RULES) -> DataFrame:
    """Fields of all pages of both crawls (``car`` and ``quote``) as a table of rules describes them, one row per element found."""
    table = insert_rows(spark, list(rules), P.RULE_COLUMNS)
    known = [r.asDict() for r in spark.table(table).collect()]  # a person writes the rules, so they are few
    drop_table(spark, table)

    def found(pages, source):
        fields = P.fields_by_rule("html", [r for r in known if r["source"] == source])
        return pages.where(F.col("html").isNotNull()).select("page_id", F.explode(fields).alias("f")).select(F.lit(source).alias("source"), "page_id", "f.*")
    return found(_cars(spark, base), "car").unionByName(found(_quotes(spark, base), "quote"))


def quote_table_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every th/td of every table of every quote page as (table_class, row, col, text)."""
    q = _quotes(spark, base)
    return (q.select("page_id", F.explode(P.page_facts("url", "html", "cells")["cells"]).alias("c"))
            .select("page_id", "c.table_class", "c.row", "c.col", "c.text"))


def _after_label(cells: Column, table: str, label: str) -> Column:
    hit = F.get(F.filter(cells, lambda c: (c["table_class"] == table) & (c["text"] == label)), 0)
    return P.cell_text(cells, table, hit["row"], hit["col"] + 1)


def company_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Key quote metrics per company from its latest fetched page (ties to the larger page id)."""
    q = _quotes(spark, base)
    latest = _latest(q, ["ticker"], ["fetched_at", "page_id"])
    pages = q.join(latest.select("page_id"), "page_id", "left_semi")
    f = pages.select("ticker", "fetched_at", P.page_facts("url", "html", "company", "price", "change", "cells").alias("f"))
    cells = F.col("f.cells")
    fin_row = P.label_row(cells, "financials", "Sales")
    div_row = P.label_row(cells, "dividends", "Dividend Yield")
    num = lambda c: parse_number(c, QUOTE_NOISE)
    return f.select(
        "ticker", F.col("f.company").alias("company"), "fetched_at",
        num(F.col("f.price")).alias("price"),
        num(F.col("f.change")).alias("change_pct"),
        num(P.cell_text(cells, "financials", fin_row, P.header_col(cells, "financials", "Q4 2018"))).alias("sales_q4"),
        num(_after_label(cells, "ownership", "% Shares Owned:")).alias("shares_owned_pct"),
        num(P.cell_text(cells, "dividends", div_row, P.header_col(cells, "dividends", "Company"))).alias("dividend_company"),
        num(P.cell_text(cells, "dividends", div_row, P.header_col(cells, "dividends", "Industry"))).alias("dividend_industry"),
        num(P.cell_text(cells, "dividends", div_row, P.header_col(cells, "dividends", "Sector"))).alias("dividend_sector"),
    )


# ------------------------------------------------------------ repositories

REPO_RECORD = ArrayType(StructType([
    StructField("id", LongType()), StructField("name", StringType()), StructField("fork", BooleanType()),
    StructField("language", StringType()), StructField("stargazers_count", LongType()),
]))


def repo_records(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per repository record of the latest good fetch of each (login, page)."""
    pages = read_table(spark, base, "repo_pages").where(F.col("status") == 200)
    latest = pages.groupBy("login", "page").agg(F.max_by("body", F.struct("fetched_at", "body")).alias("body"))
    is_array = F.ltrim(F.col("body")).startswith("[")
    records = F.when(is_array, F.from_json("body", REPO_RECORD))
    return (latest.select("login", "page", F.posexplode(records).alias("i", "r"))
            .select("login", "page", (F.col("i") + 1).cast("int").alias("position"),
                    F.col("r.id").alias("repo_id"), "r.name", "r.fork", "r.language", "r.stargazers_count"))


def import_repo_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Import a folder of saved API responses, ``<login>/<page>.json``, and count each file's good and broken records.

    A good record is an object with a whole ``id`` and a whole, NULL or missing
    ``stargazers_count``. Good records are saved as typed rows below
    ``out_dir/good``, broken ones with their file and text below ``out_dir/broken``.
    """
    def is_good(record: Column) -> Column:
        stars = F.try_variant_get(record, "$.stargazers_count", "variant")
        whole_id = is_whole(F.try_variant_get(record, "$.id", "variant"))
        return F.schema_of_variant(record).startswith("OBJECT") & whole_id & (stars.isNull() | F.is_variant_null(stars) | is_whole(stars))

    files = read_json_arrays(spark, folder, is_good)
    part = lambda k: F.url_decode(F.url_decode(F.element_at(F.split("path", "/"), k)))  # once for the path, once for the name itself
    named = files.withColumn("login", part(-2)).withColumn("page", F.regexp_replace(part(-1), r"\.json$", "").cast("int"))
    out_dir = out_dir or run_dir(spark, "import_repo_files")
    field = lambda name, kind: F.try_variant_get("r.record", f"$.{name}", kind)
    named.select("login", "page", F.explode("good").alias("r")).select(
        "login", "page", "r.position", field("id", "bigint").alias("repo_id"), field("name", "string").alias("name"), field("fork", "boolean").alias("fork"),
        field("language", "string").alias("language"), field("stargazers_count", "bigint").alias("stargazers_count")).write.parquet(f"{out_dir}/good")
    broken_records(files).write.parquet(f"{out_dir}/broken")
    count = lambda records, otherwise: F.coalesce(F.when(F.col(records).isNotNull(), F.size(records)), F.lit(otherwise)).cast("bigint")
    return named.select("login", "page", count("good", 0).alias("good_records"), count("broken", 1).alias("broken_records"))


def repo_star_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Users ranked by the mean star count of their repositories, highest first, with a two-decimal label."""
    users = (read_table(spark, base, "repo_pages").where(F.col("status") == 200).select("login").distinct())
    stats = repo_records(spark, base).groupBy("login").agg(
        F.count(F.lit(1)).alias("n_repos"), F.avg("stargazers_count").alias("mean_stars"))
    joined = users.join(stats, "login", "left").select(
        "login", F.coalesce("n_repos", F.lit(0)).cast("bigint").alias("n_repos"), "mean_stars")
    text = F.round(F.col("mean_stars"), 2).cast("decimal(38,2)").cast("string")
    ranked = global_position(joined, [F.desc_nulls_last("mean_stars"), F.asc("login")], "rank")
    return ranked.select("login", "n_repos", "mean_stars", text.alias("mean_text"), F.col("rank").cast("int").alias("rank"))


# -------------------------------------------------------------------- cars

def _listing_pages(spark, base):
    cars = _cars(spark, base)
    return cars.where((F.col("status") == 200) & (_path(F.col("url")) == "/listing"))


def listing_records(pages: DataFrame) -> DataFrame:
    """One typed row per ad block of the given listing pages."""
    blocks = pages.select("page_id", "fetched_at", F.posexplode(P.page_facts("url", "html", "ads")["ads"]).alias("i", "a"))
    title = F.trim(F.col("a.title"))
    rest = F.trim(F.regexp_extract(title, r"^\S+\s+(.*)$", 1))
    return blocks.select(
        "page_id", "fetched_at",
        (F.col("i") + 1).cast("int").alias("position"),
        F.trim("a.ad_id").try_cast("bigint").alias("ad_id"),
        F.col("a.href").alias("ad_url"),
        F.regexp_extract(title, r"^(\S+)", 1).alias("brand"),
        F.when(rest != "", rest).alias("model"),
        F.trim("a.version").alias("version"),
        digits_int("a.year", CAR_NOISE).alias("year"),
        digits_int("a.km", CAR_NOISE).alias("km"),
        digits_int("a.price", CAR_NOISE).alias("price"),
        F.trim("a.seller").alias("seller"),
    )


RECORD_COLUMNS = ["page_id", "position", "ad_id", "ad_url", "brand", "model", "version", "year", "km", "price", "seller"]


def car_listing_records(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per ad block of every fetched listing page."""
    return listing_records(_listing_pages(spark, base)).select(*RECORD_COLUMNS)


def fair_prices(ads: DataFrame, group: Sequence[str], x: str, y: str, price: str) -> DataFrame:
    """Add ``expected_price``, the least-squares plane of ``price`` over ``x`` and ``y`` in each group, and the group's ``n_ads``.

    NULL equals NULL in ``group``. Groups whose (x, y) all lie on one line have
    no plane and get NULL. Sums are taken of distances from the group's means,
    which keeps them exact enough for any group; two partial aggregations and
    no window, so a group of any size is spread over tasks.
    """
    same = lambda left, right: [left[g].eqNullSafe(right[f"_{g}"]) for g in group]
    keys = [F.col(g).alias(f"_{g}") for g in group]
    point = F.struct(F.col(x).cast("bigint").alias("x"), F.col(y).cast("bigint").alias("y"))
    means = ads.groupBy(*keys).agg(F.count("*").alias("n_ads"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.avg(price).alias("_mp"),
                                   F.min(point).alias("_from"), F.max(point).alias("_to"))
    known = ads.join(means, same(ads, means))
    dx, dy, dp = F.col(x) - F.col("_mx"), F.col(y) - F.col("_my"), F.col(price) - F.col("_mp")
    off_line = ((F.col("_to.x") - F.col("_from.x")) * (F.col(y) - F.col("_from.y")) - (F.col("_to.y") - F.col("_from.y")) * (F.col(x) - F.col("_from.x"))) != 0
    sums = known.groupBy(*[f"_{g}" for g in group]).agg(
        F.bool_or(off_line).alias("_plane"), F.sum(dx * dx).alias("xx"), F.sum(dy * dy).alias("yy"), F.sum(dx * dy).alias("xy"),
        F.sum(dx * dp).alias("xp"), F.sum(dy * dp).alias("yp")).where("_plane")
    det = F.col("xx") * F.col("yy") - F.col("xy") * F.col("xy")
    planes = sums.select(*[F.col(f"_{g}").alias(f"_p_{g}") for g in group], ((F.col("xp") * F.col("yy") - F.col("yp") * F.col("xy")) / det).alias("_b"),
                         ((F.col("yp") * F.col("xx") - F.col("xp") * F.col("xy")) / det).alias("_c"))
    priced = known.join(planes, [F.col(f"_{g}").eqNullSafe(F.col(f"_p_{g}")) for g in group], "left")
    return priced.select(*ads.columns, (F.col("_mp") + F.col("_b") * dx + F.col("_c") * dy).alias("expected_price"), "n_ads")


def car_fair_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each advertised car's price beside the one that its year and mileage suggest among ads of the same version."""
    fields = ["brand", "model", "version", "year", "km", "price"]
    records = listing_records(_listing_pages(spark, base)).where("ad_id is not null")
    latest = records.groupBy("ad_id").agg(F.max_by(F.struct(*fields), F.struct("fetched_at", "page_id", -F.col("position"))).alias("ad"))
    ads = latest.select("ad_id", "ad.*").dropna(subset=["year", "km", "price"]).checkpoint()  # pages are parsed once
    return fair_prices(ads, ["brand", "model", "version"], "year", "km", "price")


def car_ad_links(spark: SparkSession, base: str) -> DataFrame:
    """Every link target of listing pages, made absolute against the page URL."""
    pages = _listing_pages(spark, base)
    return (pages.select("page_id", F.explode(P.page_facts("url", "html", "links")["links"]).alias("link"))
            .distinct())


def car_page_plan(spark: SparkSession, base: str, per_page: int = ADS_PER_PAGE) -> DataFrame:
    """Listing page URLs to crawl per (region, version) from the largest result total seen."""
    pages = _listing_pages(spark, base)
    total_text = F.regexp_extract(pages["html"], r'<span class="total">([^<]*)</span>', 1)
    total = F.regexp_extract(F.regexp_replace(total_text, r"[  ]", ""), r"([0-9]+)", 1).try_cast("bigint")
    found = pages.select(
        F.try_parse_url("url", F.lit("QUERY"), F.lit("region")).alias("region"),
        F.replace(F.try_parse_url("url", F.lit("QUERY"), F.lit("version")), F.lit("+"), F.lit(" ")).alias("version"),
        F.concat(F.try_parse_url("url", F.lit("PROTOCOL")), F.lit("://"), F.try_parse_url("url", F.lit("HOST"))).alias("site"),
        total.alias("total"))
    best = found.groupBy("region", "version").agg(F.max("total").alias("total"), F.max("site").alias("site"))
    n_pages = F.ceil(F.col("total") / per_page).cast("int")
    plan = best.where(F.col("total") > 0).select("region", "version", "site",
                                                 F.explode(F.sequence(F.lit(1), n_pages)).alias("page"))
    url = F.concat(F.col("site"), F.lit("/listing?region="), F.col("region"), F.lit("&version="),
                   F.replace(F.col("version"), F.lit(" "), F.lit("+")), F.lit("&page="), F.col("page").cast("string"))
    return plan.select("region", "version", "page", url.alias("url"))


def car_crawl_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Planned listing pages and linked ads that were never fetched successfully, with the number of failed tries."""
    listings = car_page_plan(spark, base).select("url", F.lit("listing").alias("kind"))
    ads = car_ad_links(spark, base).select(F.col("link").alias("url"), F.lit("ad").alias("kind")).where(
        _path(F.col("url")).startswith("/ad/"))
    wanted = listings.unionByName(ads).where(F.col("url").isNotNull()).distinct()
    tries = _cars(spark, base).groupBy("url").agg(F.count_if(F.col("status") == 200).alias("good"),
                                                  F.count_if(F.col("status") != 200).alias("failed"))
    return wanted.join(tries, "url", "left").where(F.coalesce("good", F.lit(0)) == 0).select(
        "url", "kind", F.coalesce("failed", F.lit(0)).alias("failed_fetches"))


def ad_contacts(pages: DataFrame) -> DataFrame:
    """Heading, description and seller phone of saved ad pages, one row per page with a contact box.

    ``pages`` is what ``read_pages`` returns; files are named ``<page_id>.html``.
    """
    facts = pages.select(F.regexp_extract("path", r"([0-9]+)\.html$", 1).try_cast("bigint").alias("page_id"),
                         P.page_facts("path", "html", "contact", "h1", "desc", "phone").alias("f"))
    clean = lambda c: F.replace(c, F.lit("\u00a0"), F.lit(" "))
    # Only pages with a contact box give an element here, so no filter on the parsed value parses them again.
    found = facts.select("page_id", F.explode(F.when(F.col("f.contact").isNotNull(), F.array("f"))).alias("f"))
    return found.select("page_id", clean(F.col("f.h1")).alias("heading"), clean(F.col("f.desc")).alias("description"),
                        F.substring(clean(F.col("f.phone")), 1, 14).alias("phone"))


def car_valuation_links(spark: SparkSession, base: str, keywords: list[str] = TRIM_KEYWORDS) -> DataFrame:
    """Valuation page URLs tagged with the first listed trim keyword they contain; the rest dropped."""
    cars = _cars(spark, base).where((F.col("status") == 200) & _path(F.col("url")).startswith("/valuation/"))
    tag = None
    for k in keywords:
        tag = (F.when if tag is None else tag.when)(F.contains(F.col("url"), F.lit(k)), F.lit(k))
    return cars.select("page_id", "url", tag.alias("keyword")).where(F.col("keyword").isNotNull())


def _valuations(spark, base):
    cars = _cars(spark, base).where((F.col("status") == 200) & _path(F.col("url")).startswith("/valuation/"))
    segs = F.split(_path(F.col("url")), "/")
    estimate = F.regexp_extract(F.regexp_replace(P.page_facts("url", "html", "estimate")["estimate"], r"[  €]", ""),
                                r"([0-9]+)", 1)
    return cars.select(
        F.regexp_extract(F.get(segs, 5), r"^([0-9]+)", 1).try_cast("int").alias("year"),
        F.get(segs, 4).alias("version_slug"),
        estimate.try_cast("int").alias("estimate"),
    )


def car_valuation_stats(spark: SparkSession, base: str) -> DataFrame:
    """Min, max and mean price estimate per (year, version slug) over valuation pages.

    Pages without an estimate are left out after grouping: a filter on the
    parsed value would move below the parsing and parse every page twice.
    """
    return _valuations(spark, base).groupBy("year", "version_slug").agg(
        F.count("estimate").alias("n"), F.min("estimate").alias("min_value"), F.max("estimate").alias("max_value"),
        F.avg("estimate").alias("mean_value")).where(F.col("n") > 0)


def car_listing_valuation(spark: SparkSession, base: str) -> DataFrame:
    """Each listed car (latest sighting) with its seller phone and the estimate range for its year and version."""
    records = listing_records(_listing_pages(spark, base))
    latest = (records.groupBy("ad_id").agg(F.max_by(F.struct(*[c for c in RECORD_COLUMNS if c != "ad_id"]),
                                                    F.struct("fetched_at", "page_id")).alias("r"))
              .where(F.col("ad_id").isNotNull()).select("ad_id", "r.*"))
    cars = _cars(spark, base)
    ad_pages = cars.where((F.col("status") == 200) & _path(F.col("url")).startswith("/ad/"))
    newest = _latest(ad_pages, ["url"], ["fetched_at", "page_id"])
    phones = (ad_pages.join(newest.select("page_id"), "page_id", "left_semi")
              .select(F.col("url").alias("ad_url"), P.page_facts("url", "html", "phone")["phone"].alias("phone")))
    stats = car_valuation_stats(spark, base)
    slug = F.replace(F.lower(F.col("version")), F.lit(" "), F.lit("-"))
    return (latest.join(phones, "ad_url", "left").withColumn("version_slug", slug)
            .join(stats, ["year", "version_slug"])
            .select("ad_id", "brand", "model", "version", "year", "km", "price", "seller", "phone",
                    "min_value", "max_value", "mean_value"))


def car_price_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per version over all listing records (rank error about n / accuracy)."""
    records = car_listing_records(spark, base).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return records.groupBy("version").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "version", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def car_pages_latest(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming newest-fetch-per-URL upsert over the crawl files and return the kept table.

    A later call goes on where the last one stopped and reads only new files.
    """
    work = work_dir or jobs.work_dir_for(spark, "car_pages_latest", base, "car_pages")
    jobs.latest_pages(spark, jobs.arriving(base, "car_pages"), work)
    return jobs.latest_pages_table(spark, work).select("url", "page_id", "fetched_at", "html")


CAR_PAGES_LATEST_SQL = """
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       arg_max(html, (fetched_at, page_id)) AS html
FROM car_pages WHERE status = 200 GROUP BY url
"""


# ----------------------------------------------- DuckDB statements of results

_PATH = "regexp_extract(url, '^[a-z]+://[^/?#]+(/[^?#]*)', 1)"
_REPO_TYPE = ('[{"id":"BIGINT","name":"VARCHAR","fork":"BOOLEAN","language":"VARCHAR",'
              '"stargazers_count":"BIGINT"}]')

REPO_RECORDS_SQL = f"""
WITH latest AS (SELECT login, page, arg_max(body, (fetched_at, body)) AS body FROM repo_pages
                WHERE status = 200 GROUP BY login, page),
arr AS (SELECT login, page, json_transform(body, '{_REPO_TYPE}') AS recs FROM latest WHERE left(ltrim(body), 1) = '['),
ix AS (SELECT login, page, recs, unnest(generate_series(1, len(recs))) AS i FROM arr WHERE len(recs) > 0)
SELECT login, page, CAST(i AS INTEGER) AS position, recs[i].id AS repo_id, recs[i].name AS name, recs[i].fork AS fork,
       recs[i].language AS language, recs[i].stargazers_count AS stargazers_count
FROM ix
"""

REPO_STAR_RANKING_SQL = f"""
WITH rec AS ({REPO_RECORDS_SQL}),
users AS (SELECT DISTINCT login FROM repo_pages WHERE status = 200),
st AS (SELECT login, count(*) AS n, avg(stargazers_count) AS m FROM rec GROUP BY login),
j AS (SELECT u.login, CAST(coalesce(st.n, 0) AS BIGINT) AS n_repos, st.m AS mean_stars FROM users u LEFT JOIN st USING (login))
SELECT login, n_repos, mean_stars, CAST(CAST(round(mean_stars, 2) AS DECIMAL(38, 2)) AS VARCHAR) AS mean_text,
       CAST(row_number() OVER (ORDER BY mean_stars DESC NULLS LAST, login) AS INTEGER) AS rank
FROM j
"""

CAR_VALUATION_LINKS_SQL = f"""
SELECT page_id, url, keyword FROM (
  SELECT page_id, url, CASE WHEN contains(url, 'zen') THEN 'zen' WHEN contains(url, 'life') THEN 'life'
                            WHEN contains(url, 'gt-line') THEN 'gt-line' WHEN contains(url, 'iconic') THEN 'iconic'
                            WHEN contains(url, 'allure') THEN 'allure' END AS keyword
  FROM car_pages WHERE status = 200 AND {_PATH} LIKE '/valuation/%')
WHERE keyword IS NOT NULL
"""

CAR_VALUATION_STATS_SQL = f"""
WITH v AS (SELECT {_PATH} AS path, html FROM car_pages WHERE status = 200),
w AS (SELECT TRY_CAST(regexp_extract(string_split(path, '/')[6], '^([0-9]+)', 1) AS INTEGER) AS year,
             string_split(path, '/')[5] AS version_slug,
             regexp_extract(regexp_replace(regexp_extract(html, '<div class="valuation">.*?<strong>(.*?)</strong>', 1),
                                           '[ \\xa0€]', '', 'g'), '([0-9]+)', 1) AS est
      FROM v WHERE path LIKE '/valuation/%')
SELECT year, version_slug, count(*) AS n, min(CAST(est AS INTEGER)) AS min_value, max(CAST(est AS INTEGER)) AS max_value,
       avg(CAST(est AS INTEGER)) AS mean_value
FROM w WHERE est <> '' GROUP BY year, version_slug
"""

CAR_PAGE_PLAN_SQL = f"""
WITH l AS (SELECT url, html FROM car_pages WHERE status = 200 AND {_PATH} = '/listing'),
p AS (SELECT regexp_extract(url, '[?&]region=([^&#]*)', 1) AS region,
             replace(regexp_extract(url, '[?&]version=([^&#]*)', 1), '+', ' ') AS version,
             TRY_CAST(regexp_extract(regexp_replace(regexp_extract(html, '<span class="total">([^<]*)</span>', 1),
                                                    '[ \\xa0]', '', 'g'), '([0-9]+)', 1) AS BIGINT) AS total FROM l),
b AS (SELECT region, version, max(total) AS t FROM p GROUP BY region, version),
g AS (SELECT region, version, unnest(generate_series(1, CAST(ceil(t / 16.0) AS BIGINT))) AS page FROM b WHERE t > 0)
SELECT region, version, CAST(page AS INTEGER) AS page,
       'https://autos.example/listing?region=' || region || '&version=' || replace(version, ' ', '+') || '&page=' || page AS url
FROM g
"""

_QUOTE_NUM = ("CASE WHEN regexp_full_match(regexp_replace({x}, '[\\s\\xa0,()%]', '', 'g'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
              "THEN TRY_CAST(regexp_replace({x}, '[\\s\\xa0,()%]', '', 'g') AS DOUBLE) END")

QUOTE_PRICE_HISTORY_SQL = f"""
SELECT page_id, ticker, fetched_at,
       {_QUOTE_NUM.format(x="regexp_extract(html, '<span class=\"price\">([^<]*)</span>', 1)")} AS price,
       {_QUOTE_NUM.format(x="regexp_extract(html, '<span class=\"change\">([^<]*)</span>', 1)")} AS change_pct
FROM quote_pages
"""


QUOTE_PRICE_CHANGES_SQL = f"""
WITH h AS ({QUOTE_PRICE_HISTORY_SQL}),
p AS (SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY fetched_at, page_id) AS price_before FROM h WHERE price IS NOT NULL)
SELECT page_id, ticker, fetched_at, price_before, price AS price_after FROM p WHERE price_before <> price
"""


def repo_language_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of repositories and of stars of each programming language over all users; NULL is a language of its own."""
    per = repo_records(spark, base).groupBy("language").agg(
        F.count("*").alias("n_repos"), F.coalesce(F.sum("stargazers_count"), F.lit(0)).cast("bigint").alias("stars"))
    total = per.select(F.struct(F.sum("n_repos").alias("n_repos"), F.sum("stars").alias("stars"))).scalar()
    return per.withColumns({"repo_share": F.col("n_repos") / total["n_repos"],
                            "star_share": F.when(total["stars"] > 0, F.col("stars") / total["stars"])})
