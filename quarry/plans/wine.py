"""Jobs over the wine trade tables.

``wine_sales`` is a wide sales ledger (one row per sale) and ``wine_stock`` a
wide production table (one row per wine and producer holding). Both repeat
entity attributes on every row, carry NULLs and exact repeats, and have no
key. The jobs first derive the normalised entities (wines, buyers, places,
producers) and facts (sales, holdings), then answer questions with SQL
subquery semantics: quantified comparisons, NOT IN, relational division.

Every job reads whole tables. Hot keys (one buyer holds about a tenth of
the sales) are handled by aggregating before any join, so a join sees one
row per key on its aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quantified as Q
from quarry.functions.text import capped_label
from quarry.operators.dependencies import (attribute_closure, check_keys, discover_fds, discover_keys,
                                           fd_violations)
from quarry.operators.dependency_search import minimal_dependencies
from quarry.operators.normalize import decompose, extract_entity, extract_facts
from quarry.session import run_dir
from quarry.streaming import jobs
from quarry.sources import publish, read_table
from quarry.sources.named import load_named, remove_folder

SALES = "wine_sales"
STOCK = "wine_stock"


# ---------------------------------------------------------------- entities

def wines_sold(sales: DataFrame) -> DataFrame:
    return extract_entity(sales, ["nv"], ["cru", "degre", "mill"])


def buyers(sales: DataFrame) -> DataFrame:
    return extract_entity(sales, ["nb"], ["nom", "prenom", "type"])


def places(sales: DataFrame) -> DataFrame:
    return extract_entity(sales, ["lieu"], ["region"])


def sales_facts(sales: DataFrame) -> DataFrame:
    return extract_facts(sales, ["nv", "nb", "lieu"], ["dates", "qte"]).select("nv", "nb", "dates", "lieu", "qte")


def wines_produced(stock: DataFrame) -> DataFrame:
    return extract_entity(stock, ["nv"], ["cru", "degre", "mill"])


def producers(stock: DataFrame) -> DataFrame:
    return extract_entity(stock, ["np"], ["nom", "prenom", "region"])


def bottles(stock: DataFrame) -> DataFrame:
    return extract_entity(stock, ["nv", "np"], ["qte"])


def _sales(spark, base):
    return read_table(spark, base, SALES)


def _stock(spark, base):
    return read_table(spark, base, STOCK)


# ------------------------------------------------------- normalisation jobs

def sales_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """The normalised tables of the sales ledger by name."""
    return {"wines_sold": wines_sold(sales), "buyers": buyers(sales), "places": places(sales), "sales_facts": sales_facts(sales)}


def normalize_wine_sales(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split the sales ledger into wines_sold, buyers, places and sales_facts and save them in place of earlier ones.

    Returns one row per target with its row count; ``current_output`` finds
    the folder that holds the tables.
    """
    out_dir = out_dir or run_dir(spark, "normalize_wine_sales")
    counts = decompose(spark, sales_tables(_sales(spark, base)), out_dir)
    publish(spark, "normalize_wine_sales", out_dir)
    return counts


def wine_tables_reload(spark: SparkSession, base: str, until: str = "2018-01-01 00:00:00") -> DataFrame:
    """Load the normalised sales tables from rows entered before ``until``, then load all rows over them.

    Returns the rows of each table after either load, read by table name. Each
    name stands for the second load from the moment that is complete; then
    the files of the first are removed.
    """
    sales, sizes, replaced = _sales(spark, base), [], []
    for rows in (sales.where(F.col("entered_at") < F.lit(until).cast("timestamp_ntz")), sales):
        folders = [load_named(table, name) for name, table in sales_tables(rows).items()]
        sizes.append({name: spark.table(name).count() for name in sales_tables(rows)})
        for folder in replaced:
            remove_folder(spark, folder)
        replaced = folders
    return spark.createDataFrame([(name, sizes[0][name], n) for name, n in sizes[1].items()],
                                 "target string, rows_before bigint, rows_after bigint")


WINE_TABLES_RELOAD_SQL = """
WITH s AS (SELECT *, coalesce(entered_at < TIMESTAMP '2018-01-01', false) AS early FROM wine_sales),
w AS (SELECT DISTINCT nv, cru, degre, mill, early FROM s WHERE nv IS NOT NULL),
b AS (SELECT DISTINCT nb, nom, prenom, type, early FROM s WHERE nb IS NOT NULL),
p AS (SELECT DISTINCT lieu, region, early FROM s WHERE lieu IS NOT NULL)
SELECT 'wines_sold' AS target, count(*) FILTER (early) AS rows_before, count(DISTINCT (nv, cru, degre, mill)) AS rows_after FROM w
UNION ALL SELECT 'buyers', count(*) FILTER (early), count(DISTINCT (nb, nom, prenom, type)) FROM b
UNION ALL SELECT 'places', count(*) FILTER (early), count(DISTINCT (lieu, region)) FROM p
UNION ALL SELECT 'sales_facts', count(*) FILTER (early), count(*) FROM s WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL
"""


def normalize_wine_stock(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split the production table into wines_produced, producers and bottles and save them in place of earlier ones."""
    stock = _stock(spark, base)
    out_dir = out_dir or run_dir(spark, "normalize_wine_stock")
    counts = decompose(spark, {
        "wines_produced": wines_produced(stock),
        "producers": producers(stock),
        "bottles": bottles(stock),
    }, out_dir)
    publish(spark, "normalize_wine_stock", out_dir)
    return counts


NORMALIZE_WINE_SALES_SQL = """
SELECT 'wines_sold' AS target, count(*) AS rows FROM (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL)
UNION ALL SELECT 'buyers', count(*) FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
UNION ALL SELECT 'places', count(*) FROM (SELECT DISTINCT lieu, region FROM wine_sales WHERE lieu IS NOT NULL)
UNION ALL SELECT 'sales_facts', count(*) FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL
"""

NORMALIZE_WINE_STOCK_SQL = """
SELECT 'wines_produced' AS target, count(*) AS rows FROM (SELECT DISTINCT nv, cru, degre, mill FROM wine_stock WHERE nv IS NOT NULL)
UNION ALL SELECT 'producers', count(*) FROM (SELECT DISTINCT np, nom, prenom, region FROM wine_stock WHERE np IS NOT NULL)
UNION ALL SELECT 'bottles', count(*) FROM (SELECT DISTINCT nv, np, qte FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL)
"""


def wine_buyers(spark: SparkSession, base: str) -> DataFrame:
    """The buyer entity (nb, nom, prenom, type) of the sales ledger."""
    return buyers(_sales(spark, base))


WINE_BUYERS_SQL = "SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL"


def buyer_types(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-NULL buyer kinds."""
    return buyers(_sales(spark, base)).select("type").where(F.col("type").isNotNull()).distinct()


BUYER_TYPES_SQL = "SELECT DISTINCT type FROM wine_sales WHERE nb IS NOT NULL AND type IS NOT NULL"


def wine_people(spark: SparkSession, base: str) -> DataFrame:
    """Producers and buyers in one directory, aligned by column name."""
    prod = (producers(_stock(spark, base))
            .select(F.lit("producer").alias("role"), F.col("np").alias("person_id"), "nom", "prenom", "region"))
    buy = (buyers(_sales(spark, base))
           .select(F.lit("buyer").alias("role"), F.col("nb").alias("person_id"), "nom", "prenom", "type"))
    return prod.unionByName(buy, allowMissingColumns=True).select(
        "role", "person_id", "nom", "prenom", "region", "type")


WINE_PEOPLE_SQL = """
SELECT 'producer' AS role, np AS person_id, nom, prenom, region, CAST(NULL AS VARCHAR) AS type
FROM (SELECT DISTINCT np, nom, prenom, region FROM wine_stock WHERE np IS NOT NULL)
UNION ALL
SELECT 'buyer', nb, nom, prenom, CAST(NULL AS VARCHAR), type
FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
"""


def wine_strength_band(spark: SparkSession, base: str) -> DataFrame:
    """Recode each sold wine's degree into light, medium, strong or unknown (first rule wins)."""
    band = (F.when(F.col("degre") < 11.5, "light")
            .when(F.col("degre") < 13.0, "medium")
            .when(F.col("degre") >= 13.0, "strong")
            .otherwise("unknown"))
    return wines_sold(_sales(spark, base)).select("nv", "degre", band.alias("band"))


WINE_STRENGTH_BAND_SQL = """
SELECT nv, degre, CASE WHEN degre < 11.5 THEN 'light' WHEN degre < 13.0 THEN 'medium'
                       WHEN degre >= 13.0 THEN 'strong' ELSE 'unknown' END AS band
FROM (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL)
"""


# ------------------------------------------------------ quantified queries

def strongest_wine_per_cru(spark: SparkSession, base: str) -> DataFrame:
    """Wines whose degree is >= that of every wine of the same cru (SQL ``>= ALL``), ties kept."""
    wines = wines_produced(_stock(spark, base))
    return Q.compare_all_correlated(wines, ["cru"], "degre", ">=").select("cru", "nv", "degre")


STRONGEST_WINE_PER_CRU_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_stock WHERE nv IS NOT NULL)
SELECT cru, nv, degre FROM w x WHERE x.degre >= ALL (SELECT y.degre FROM w y WHERE y.cru = x.cru)
"""


def wines_stronger_than_cru(spark: SparkSession, base: str, cru: str = "Rukapi") -> DataFrame:
    """Wines stronger than every wine of ``cru`` (SQL ``> ALL``)."""
    wines = wines_produced(_stock(spark, base))
    of_cru = wines.where(F.col("cru") == cru)
    return Q.compare_all(wines, "degre", ">", of_cru, "degre").select("nv", "cru", "degre")


WINES_STRONGER_THAN_CRU_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_stock WHERE nv IS NOT NULL)
SELECT nv, cru, degre FROM w WHERE degre > ALL (SELECT degre FROM w WHERE cru = 'Rukapi')
"""


def wines_between_two(spark: SparkSession, base: str, nv_a: int = 1, nv_b: int = 2) -> DataFrame:
    """Wines whose degree lies strictly between those of two reference wines (scalar subqueries)."""
    wines = wines_produced(_stock(spark, base))
    a = wines.where(F.col("nv") == nv_a).select(F.max("degre")).scalar()
    b = wines.where(F.col("nv") == nv_b).select(F.max("degre")).scalar()
    inside = (F.col("degre") > F.least(a, b)) & (F.col("degre") < F.greatest(a, b)) & a.isNotNull() & b.isNotNull()
    return wines.where(inside).select("nv", "cru", "degre")


WINES_BETWEEN_TWO_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_stock WHERE nv IS NOT NULL),
r AS (SELECT (SELECT degre FROM w WHERE nv = 1) AS a, (SELECT degre FROM w WHERE nv = 2) AS b)
SELECT nv, cru, degre FROM w, r
WHERE a IS NOT NULL AND b IS NOT NULL AND degre > least(a, b) AND degre < greatest(a, b)
"""


def region_share_of_reference(spark: SparkSession, base: str, reference: str = "Tehoan") -> DataFrame:
    """Bottles per region as a whole-number percentage of the reference region's bottles, e.g. '42%'."""
    per_region = (_sales(spark, base).where(F.col("region").isNotNull())
                  .groupBy("region").agg(F.sum("qte").alias("bottles")))
    ref = per_region.where(F.col("region") == reference).select(F.max("bottles")).scalar()
    pct = F.when(ref.isNotNull() & (ref != 0),
                 F.concat(Q.round_half_away(F.col("bottles") * 100, ref).cast("string"), F.lit("%")))
    return per_region.select("region", "bottles", pct.alias("pct"))


REGION_SHARE_OF_REFERENCE_SQL = """
WITH b AS (SELECT region, CAST(sum(qte) AS BIGINT) AS bottles FROM wine_sales WHERE region IS NOT NULL GROUP BY region),
r AS (SELECT (SELECT bottles FROM b WHERE region = 'Tehoan') AS ref)
SELECT region, bottles,
       CASE WHEN ref IS NULL OR ref = 0 THEN NULL
            ELSE CAST(CAST(round(100.0 * bottles / ref) AS BIGINT) AS VARCHAR) || '%' END AS pct
FROM b, r
"""


def small_order_buyers(spark: SparkSession, base: str, limit: int = 3) -> DataFrame:
    """Sales of buyers whose every sale is of at most ``limit`` bottles (``<= ALL``-style group filter)."""
    sales = _sales(spark, base).select("nb", "nv", "dates", "lieu", "qte")
    return Q.rows_of_groups(sales, "nb", F.max("qte") <= limit)


SMALL_ORDER_BUYERS_SQL = """
SELECT nb, nv, dates, lieu, qte FROM wine_sales
WHERE nb IS NOT NULL AND nb IN (SELECT nb FROM wine_sales WHERE nb IS NOT NULL GROUP BY nb HAVING max(qte) <= 3)
"""


def crus_above_share(spark: SparkSession, base: str, share_pct: int = 2) -> DataFrame:
    """Crus whose bottles sold exceed ``share_pct`` percent of all bottles (correlated SUM)."""
    sales = _sales(spark, base)
    total = sales.select(F.sum("qte")).scalar()
    per_cru = sales.where(F.col("cru").isNotNull()).groupBy("cru").agg(F.sum("qte").alias("bottles"))
    # Exact integer comparison: bottles > share/100 * total.
    return per_cru.where(F.col("bottles") * 100 > total * share_pct)


CRUS_ABOVE_SHARE_SQL = """
SELECT cru, CAST(sum(qte) AS BIGINT) AS bottles FROM wine_sales WHERE cru IS NOT NULL GROUP BY cru
HAVING sum(qte) * 100 > 2 * (SELECT sum(qte) FROM wine_sales)
"""


def buyer_vintage_split(spark: SparkSession, base: str, pivot_year: int = 2000) -> DataFrame:
    """Per buyer, bottles of vintages before and from ``pivot_year``, side by side (conditional sums)."""
    sales = _sales(spark, base).where(F.col("nb").isNotNull())
    return sales.groupBy("nb").agg(
        F.coalesce(F.sum(F.when(F.col("mill") < pivot_year, F.col("qte"))), F.lit(0)).cast("bigint").alias("old_bottles"),
        F.coalesce(F.sum(F.when(F.col("mill") >= pivot_year, F.col("qte"))), F.lit(0)).cast("bigint").alias("recent_bottles"),
    )


BUYER_VINTAGE_SPLIT_SQL = """
SELECT nb, CAST(coalesce(sum(CASE WHEN mill < 2000 THEN qte END), 0) AS BIGINT) AS old_bottles,
       CAST(coalesce(sum(CASE WHEN mill >= 2000 THEN qte END), 0) AS BIGINT) AS recent_bottles
FROM wine_sales WHERE nb IS NOT NULL GROUP BY nb
"""


def producer_wine_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct wines held by every producer, zero for producers listed without a wine."""
    stock = _stock(spark, base).where(F.col("np").isNotNull())
    return stock.groupBy("np").agg(F.count_distinct("nv").alias("n_wines"))


PRODUCER_WINE_COUNTS_SQL = """
SELECT np, count(DISTINCT nv) AS n_wines FROM wine_stock WHERE np IS NOT NULL GROUP BY np
"""


def sales_outside_producer_region(spark: SparkSession, base: str) -> DataFrame:
    """Bottles of each wine sold in a region other than each of its producers' regions.

    Sales are summed per (wine, sale region) before the join, so the join sees
    one row per pair instead of one per sale.
    """
    sold = (_sales(spark, base).where(F.col("nv").isNotNull() & F.col("region").isNotNull())
            .groupBy("nv", F.col("region").alias("sale_region")).agg(F.sum("qte").alias("bottles")))
    made = (_stock(spark, base).where(F.col("nv").isNotNull() & F.col("np").isNotNull() & F.col("region").isNotNull())
            .select("nv", F.col("region").alias("producer_region")).distinct())
    return (sold.join(made, "nv").where(F.col("sale_region") != F.col("producer_region"))
            .select("nv", "sale_region", "producer_region", F.col("bottles").cast("bigint")))


SALES_OUTSIDE_PRODUCER_REGION_SQL = """
WITH p AS (SELECT DISTINCT nv, region FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL AND region IS NOT NULL)
SELECT s.nv, s.region AS sale_region, p.region AS producer_region, CAST(sum(s.qte) AS BIGINT) AS bottles
FROM wine_sales s JOIN p ON s.nv = p.nv AND s.region <> p.region
WHERE s.nv IS NOT NULL AND s.region IS NOT NULL
GROUP BY s.nv, s.region, p.region
"""


def co_buyers(spark: SparkSession, base: str, exclude: int = 1) -> DataFrame:
    """Buyers sharing at least one wine with the reference buyer.

    The reference is the most active buyer other than ``exclude`` (ties to the
    smaller id), found with one aggregate instead of a sort.
    """
    sales = _sales(spark, base)
    counts = sales.where(F.col("nb").isNotNull() & (F.col("nb") != exclude)).groupBy("nb").agg(F.count(F.lit(1)).alias("n"))
    ref = counts.select(F.max_by("nb", F.struct("n", (-F.col("nb")).alias("neg")))).scalar()
    wines = sales.where((F.col("nb") == ref) & F.col("nv").isNotNull()).select("nv").distinct()
    return (sales.where(F.col("nb").isNotNull() & (F.col("nb") != ref))
            .join(wines, "nv", "left_semi").select("nb").distinct())


CO_BUYERS_SQL = """
WITH c AS (SELECT nb, count(*) AS n FROM wine_sales WHERE nb IS NOT NULL AND nb <> 1 GROUP BY nb),
r AS (SELECT nb FROM c ORDER BY n DESC, nb ASC LIMIT 1)
SELECT DISTINCT s.nb FROM wine_sales s
WHERE s.nb IS NOT NULL AND s.nb <> (SELECT nb FROM r)
  AND s.nv IN (SELECT nv FROM wine_sales WHERE nb = (SELECT nb FROM r) AND nv IS NOT NULL)
"""


def buyer_purchase_label(spark: SparkSession, base: str, cap: int = 10) -> DataFrame:
    """Purchases per buyer with a report label: the count below ``cap``, else 'many'."""
    per = _sales(spark, base).where(F.col("nb").isNotNull()).groupBy("nb").agg(F.count(F.lit(1)).alias("n_sales"))
    return per.select("nb", "n_sales", capped_label(F.col("n_sales"), cap).alias("label"))


BUYER_PURCHASE_LABEL_SQL = """
SELECT nb, count(*) AS n_sales, CASE WHEN count(*) < 10 THEN CAST(count(*) AS VARCHAR) ELSE 'many' END AS label
FROM wine_sales WHERE nb IS NOT NULL GROUP BY nb
"""


def approx_distinct_buyers(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per region (HyperLogLog++, relative error ``rsd``)."""
    sales = _sales(spark, base).where(F.col("region").isNotNull() & F.col("nb").isNotNull())
    return sales.groupBy("region").agg(F.approx_count_distinct("nb", rsd).cast("bigint").alias("buyers"))


def regions_of_crus(spark: SparkSession, base: str, crus: tuple[str, ...] = ("Clos Ni", "Rukapi")) -> DataFrame:
    """Distinct (cru, producer region) pairs for the named crus, from holdings joined to their entities."""
    stock = _stock(spark, base)
    wines = wines_produced(stock).where(F.col("cru").isin(*crus)).select("nv", "cru")
    prods = producers(stock).select("np", "region")
    holds = bottles(stock).select("nv", "np")
    return holds.join(wines, "nv").join(prods, "np").select("cru", "region").distinct()


REGIONS_OF_CRUS_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_stock WHERE nv IS NOT NULL),
p AS (SELECT DISTINCT np, nom, prenom, region FROM wine_stock WHERE np IS NOT NULL),
b AS (SELECT DISTINCT nv, np, qte FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL)
SELECT DISTINCT w.cru, p.region FROM b JOIN w ON b.nv = w.nv JOIN p ON b.np = p.np
WHERE w.cru IN ('Clos Ni', 'Rukapi')
"""


def regions_of_both_crus(spark: SparkSession, base: str, crus: tuple[str, ...] = ("Clos Ni", "Rukapi")) -> DataFrame:
    """Producer regions seen with every named cru (intersection by distinct count)."""
    pairs = regions_of_crus(spark, base, crus).where(F.col("region").isNotNull())
    return (pairs.groupBy("region").agg(F.count_distinct("cru").alias("_n"))
            .where(F.col("_n") == len(set(crus))).select("region"))


REGIONS_OF_BOTH_CRUS_SQL = """
WITH w AS (SELECT DISTINCT nv, cru FROM wine_stock WHERE nv IS NOT NULL),
p AS (SELECT DISTINCT np, region FROM wine_stock WHERE np IS NOT NULL),
b AS (SELECT DISTINCT nv, np FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL),
cr AS (SELECT DISTINCT w.cru, p.region FROM b JOIN w ON b.nv = w.nv JOIN p ON b.np = p.np WHERE w.cru IN ('Clos Ni', 'Rukapi'))
SELECT region FROM cr WHERE cru = 'Clos Ni' AND region IS NOT NULL
INTERSECT SELECT region FROM cr WHERE cru = 'Rukapi' AND region IS NOT NULL
"""


def bottles_by_cru_vintage(spark: SparkSession, base: str) -> DataFrame:
    """Bottles sold per (cru, vintage); sales are summed per wine before joining the wines."""
    sales = _sales(spark, base)
    per_wine = sales_facts(sales).groupBy("nv").agg(F.sum("qte").alias("q"))
    return (per_wine.join(wines_sold(sales), "nv")
            .groupBy("cru", "mill").agg(F.sum("q").cast("bigint").alias("bottles")))


BOTTLES_BY_CRU_VINTAGE_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL)
SELECT w.cru, w.mill, CAST(sum(s.qte) AS BIGINT) AS bottles
FROM wine_sales s JOIN w ON s.nv = w.nv
WHERE s.nv IS NOT NULL AND s.nb IS NOT NULL AND s.lieu IS NOT NULL
GROUP BY w.cru, w.mill
"""


def wines_many_producers(spark: SparkSession, base: str, more_than: int = 3) -> DataFrame:
    """Wines held by more than ``more_than`` distinct producers (HAVING)."""
    holds = _stock(spark, base).where(F.col("nv").isNotNull() & F.col("np").isNotNull())
    return (holds.groupBy("nv").agg(F.count_distinct("np").alias("n_producers"))
            .where(F.col("n_producers") > more_than))


WINES_MANY_PRODUCERS_SQL = """
SELECT nv, count(DISTINCT np) AS n_producers FROM wine_stock
WHERE nv IS NOT NULL AND np IS NOT NULL GROUP BY nv HAVING count(DISTINCT np) > 3
"""


def idle_producers(spark: SparkSession, base: str) -> DataFrame:
    """Producers with no holding of a positive number of bottles (NOT IN over non-NULL keys)."""
    stock = _stock(spark, base)
    prods = extract_entity(stock, ["np"], ["nom", "prenom"])
    active = bottles(stock).where(F.col("qte") > 0).select("np")
    return prods.join(active, "np", "left_anti")


IDLE_PRODUCERS_SQL = """
SELECT DISTINCT np, nom, prenom FROM wine_stock WHERE np IS NOT NULL
  AND np NOT IN (SELECT np FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL AND qte > 0)
"""


def _vintage_sales(sales: DataFrame) -> DataFrame:
    return sales_facts(sales).select("nb", "nv").join(wines_sold(sales).select("nv", "mill"), "nv")


def buyers_of_vintage(spark: SparkSession, base: str, vintage: int = 1990) -> DataFrame:
    """Buyers with at least one sale of a wine of ``vintage`` (IN subquery as a semi join)."""
    sales = _sales(spark, base)
    hits = _vintage_sales(sales).where(F.col("mill") == vintage).select("nb")
    return buyers(sales).join(hits, "nb", "left_semi").select("nb", "nom", "prenom")


BUYERS_OF_VINTAGE_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL),
f AS (SELECT nv, nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL)
SELECT nb, nom, prenom FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
WHERE nb IN (SELECT f.nb FROM f JOIN w ON f.nv = w.nv WHERE w.mill = 1990)
"""


def buyers_not_of_vintage(spark: SparkSession, base: str, vintage: int = 1990) -> DataFrame:
    """Buyers with no sale of a wine of ``vintage`` (NOT IN; the subquery has no NULL keys)."""
    sales = _sales(spark, base)
    hits = _vintage_sales(sales).where(F.col("mill") == vintage).select("nb")
    return Q.not_in(buyers(sales), "nb", hits, "nb").select("nb", "nom", "prenom")


BUYERS_NOT_OF_VINTAGE_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL),
f AS (SELECT nv, nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL)
SELECT nb, nom, prenom FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
WHERE nb NOT IN (SELECT f.nb FROM f JOIN w ON f.nv = w.nv WHERE w.mill = 1990)
"""


def buyers_only_vintage(spark: SparkSession, base: str, vintage: int = 1990) -> DataFrame:
    """Buyers whose sales of dated wines are all of ``vintage`` (at least one, none other)."""
    sales = _sales(spark, base)
    only = Q.only_matching(_vintage_sales(sales), "nb", F.col("mill") == vintage)
    return buyers(sales).join(only, "nb", "left_semi").select("nb", "nom", "prenom")


BUYERS_ONLY_VINTAGE_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL),
f AS (SELECT nv, nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL),
fm AS (SELECT f.nb, w.mill FROM f JOIN w ON f.nv = w.nv)
SELECT nb, nom, prenom FROM (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
WHERE nb IN (SELECT nb FROM fm WHERE mill = 1990)
  AND nb NOT IN (SELECT nb FROM fm WHERE mill IS NOT NULL AND mill <> 1990)
"""


def buyers_all_of_vintage(spark: SparkSession, base: str, vintage: int = 1990) -> DataFrame:
    """Buyers who bought every wine of ``vintage`` (relational division; empty divisor keeps all)."""
    sales = _sales(spark, base)
    divisor = wines_sold(sales).where(F.col("mill") == vintage)
    result = Q.divide(buyers(sales), "nb", sales_facts(sales), "nb", "nv", divisor, "nv")
    return result.select("nb", "nom", "prenom")


BUYERS_ALL_OF_VINTAGE_SQL = """
WITH w AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL),
f AS (SELECT nv, nb FROM wine_sales WHERE nv IS NOT NULL AND nb IS NOT NULL AND lieu IS NOT NULL),
d AS (SELECT nv FROM w WHERE mill = 1990),
b AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_sales WHERE nb IS NOT NULL)
SELECT nb, nom, prenom FROM b
WHERE NOT EXISTS (SELECT 1 FROM d WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.nb = b.nb AND f.nv = d.nv))
"""


def vintage_wines_of_buyer(spark: SparkSession, base: str, buyer: int = 1, vintage: int = 1990) -> DataFrame:
    """Wines of ``vintage`` bought at least once by ``buyer``."""
    sales = _sales(spark, base)
    bought = sales_facts(sales).where(F.col("nb") == buyer).select("nv")
    return (wines_sold(sales).where(F.col("mill") == vintage).join(bought, "nv", "left_semi")
            .select("nv", "cru", "mill", "degre"))


VINTAGE_WINES_OF_BUYER_SQL = """
SELECT nv, cru, mill, degre FROM (SELECT DISTINCT nv, cru, degre, mill FROM wine_sales WHERE nv IS NOT NULL)
WHERE mill = 1990 AND nv IN (SELECT nv FROM wine_sales WHERE nb = 1 AND nv IS NOT NULL AND lieu IS NOT NULL)
"""


def wines_of_vintage(spark: SparkSession, base: str, vintage: int = 1990) -> DataFrame:
    """Produced wines of ``vintage``."""
    return (wines_produced(_stock(spark, base)).where(F.col("mill") == vintage)
            .select("nv", "cru", "mill", "degre"))


WINES_OF_VINTAGE_SQL = """
SELECT DISTINCT nv, cru, mill, degre FROM wine_stock WHERE nv IS NOT NULL AND mill = 1990
"""


def places_containing_region(spark: SparkSession, base: str) -> DataFrame:
    """Places whose name contains their region's name, case-blind; the pattern comes from a column."""
    pl = (_sales(spark, base).where(F.col("lieu").isNotNull() & F.col("region").isNotNull())
          .select("lieu", "region").distinct())
    return pl.where(F.contains(F.lower("lieu"), F.lower("region")))


PLACES_CONTAINING_REGION_SQL = """
SELECT DISTINCT lieu, region FROM wine_sales
WHERE lieu IS NOT NULL AND region IS NOT NULL AND contains(lower(lieu), lower(region))
"""


def buyer_sale_days(spark: SparkSession, base: str, first_year: int = 2016, second_year: int = 2017) -> DataFrame:
    """Number of sales ``n`` of each buyer on each day of two years: the rows behind ``merged_sale_days``, of bounded size each."""
    sales = _sales(spark, base).where(F.col("nb").isNotNull() & F.year("dates").isin(first_year, second_year))
    return sales.groupBy("nb", "dates").agg(F.count(F.lit(1)).alias("n"))


BUYER_SALE_DAYS_SQL = """
SELECT nb, dates, count(*) AS n FROM wine_sales WHERE nb IS NOT NULL AND year(dates) IN (2016, 2017) GROUP BY nb, dates
"""


def merged_sale_days(spark: SparkSession, base: str, first_year: int = 2016, second_year: int = 2017) -> DataFrame:
    """Per buyer, its sale days of two years merged into one ascending list, repeats kept.

    Rows are first counted per (buyer, day), so the per-buyer collection holds
    at most one entry per calendar day however many sales a buyer has; the
    entries are then expanded back into the full sorted list.
    """
    per_day = buyer_sale_days(spark, base, first_year, second_year)
    days = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("dates", "n"))),
                                 lambda e: F.array_repeat(e["dates"], e["n"].cast("int"))))
    return per_day.groupBy("nb").agg(days.alias("days"))


MERGED_SALE_DAYS_SQL = """
SELECT nb, list(dates ORDER BY dates) AS days FROM wine_sales
WHERE nb IS NOT NULL AND year(dates) IN (2016, 2017) GROUP BY nb
"""


# ------------------------------------------------- dependencies and keys

LEDGER_COLUMNS = ["nv", "cru", "degre", "mill", "dates", "lieu", "qte", "nb", "nom", "prenom", "type", "region"]
STOCK_COLUMNS = ["nv", "cru", "mill", "np", "region", "qte"]


def wine_fd_violations(spark: SparkSession, base: str, lhs: str = "cru", rhs: str = "mill") -> DataFrame:
    """Values of ``lhs`` that map to several ``rhs`` values on the ledger (a broken dependency)."""
    return fd_violations(_sales(spark, base), lhs, rhs)


WINE_FD_VIOLATIONS_SQL = """
SELECT cru, count(DISTINCT mill) + max(CASE WHEN mill IS NULL THEN 1 ELSE 0 END) AS n_values
FROM wine_sales GROUP BY cru
HAVING count(DISTINCT mill) + max(CASE WHEN mill IS NULL THEN 1 ELSE 0 END) > 1
"""


def wine_attribute_closure(spark: SparkSession, base: str, lhs: tuple[str, ...] = ("nv",)) -> DataFrame:
    """Ledger columns determined by ``lhs`` on the actual rows (its attribute closure)."""
    return attribute_closure(_sales(spark, base), list(lhs), LEDGER_COLUMNS)


def wine_key_check(spark: SparkSession, base: str,
                   candidates: tuple[str, ...] = ("nb", "nv,nb,dates", "nv,nb,dates,lieu", "nv,nb,dates,lieu,qte")
                   ) -> DataFrame:
    """Superkey and minimal-key outcomes for candidate column sets of the distinct ledger rows."""
    rows = _sales(spark, base).select(*LEDGER_COLUMNS).distinct()
    return check_keys(spark, rows, [c.split(",") for c in candidates])


def wine_fd_discovery(spark: SparkSession, base: str, max_lhs: int = 2) -> DataFrame:
    """Every dependency X -> A with |X| <= ``max_lhs`` on the production table."""
    return discover_fds(spark, _stock(spark, base).select(*STOCK_COLUMNS), STOCK_COLUMNS, max_lhs)


def wine_sales_dependencies(spark: SparkSession, base: str, max_lhs: int = 4) -> DataFrame:
    """Every minimal dependency between the ledger's columns with up to four columns on the left, and its evidence."""
    return minimal_dependencies(_sales(spark, base).select(*LEDGER_COLUMNS), LEDGER_COLUMNS, max_lhs)


def wine_key_discovery(spark: SparkSession, base: str, max_size: int = 3) -> DataFrame:
    """All minimal keys of the distinct production rows with at most ``max_size`` columns."""
    rows = _stock(spark, base).select(*STOCK_COLUMNS).distinct()
    return discover_keys(spark, rows, STOCK_COLUMNS, max_size)


def daily_sales_stream(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming per-day, per-region totals over the ledger files and return the kept table.

    A later call goes on where the last one stopped and reads only new files.
    """
    work = work_dir or jobs.work_dir_for(spark, "daily_sales_stream", base, SALES)
    jobs.daily_sales_totals(spark, jobs.arriving(base, SALES), work)
    return jobs.daily_sales_table(spark, work).select("dates", "region", "n_sales", "bottles")


DAILY_SALES_STREAM_SQL = """
SELECT dates, region, count(*) AS n_sales, CAST(sum(qte) AS BIGINT) AS bottles FROM wine_sales GROUP BY dates, region
"""


def buyers_of_all_region_wines(spark: SparkSession, base: str, region: str = "Tazu") -> DataFrame:
    """Buyers who bought every wine that some producer of ``region`` makes; all buyers if the region makes none."""
    stock, sales = read_table(spark, base, "wine_stock"), read_table(spark, base, "wine_sales").where(F.col("nb").isNotNull())
    wines = stock.where(F.col("nv").isNotNull() & F.col("np").isNotNull() & (F.col("region") == region)).select("nv").distinct()
    bought = sales.select("nb", "nv").distinct().join(wines, "nv", "left_semi").groupBy("nb").agg(F.count("*").alias("bought"))
    buyers = sales.select("nb", "nom", "prenom").distinct().join(bought, "nb", "left")
    return buyers.where(F.coalesce("bought", F.lit(0)) == wines.select(F.count("*")).scalar()).drop("bought")


BUYERS_OF_ALL_REGION_WINES_SQL = """
SELECT DISTINCT nb, nom, prenom FROM wine_sales b
WHERE nb IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM wine_stock w WHERE w.nv IS NOT NULL AND w.np IS NOT NULL AND w.region = 'Tazu'
  AND NOT EXISTS (SELECT 1 FROM wine_sales s WHERE s.nb = b.nb AND s.nv = w.nv))
"""


def wine_stock_imbalance(spark: SparkSession, base: str, sold_above: int = 250, held_above: int = 7500) -> DataFrame:
    """Wines that are big in sales or big in stock but not in both, to plan restocking and promotions.

    Repeated sales count each time; repeated holdings are copies and count once.
    """
    sold = read_table(spark, base, "wine_sales").where("nv is not null").groupBy("nv").agg(F.sum("qte").alias("sold"))
    held = (read_table(spark, base, "wine_stock").where("nv is not null and np is not null").groupBy("nv", "np").agg(F.max("qte").alias("qte"))
            .groupBy("nv").agg(F.sum("qte").alias("held")))
    both = sold.join(held, "nv", "full").select("nv", F.coalesce("sold", F.lit(0)).alias("sold"), F.coalesce("held", F.lit(0)).alias("held"))
    in_sales, in_stock = F.col("sold") > sold_above, F.col("held") > held_above
    return both.where(in_sales != in_stock).withColumn("big_in", F.when(in_sales, "sales").otherwise("stock"))


WINE_STOCK_IMBALANCE_SQL = """
WITH s AS (SELECT nv, sum(qte) AS sold FROM wine_sales WHERE nv IS NOT NULL GROUP BY nv),
h AS (SELECT nv, sum(qte) AS held FROM (SELECT DISTINCT nv, np, qte FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL) GROUP BY nv),
b AS (SELECT nv, coalesce(sold, 0) AS sold, coalesce(held, 0) AS held FROM s FULL JOIN h USING (nv))
SELECT nv, sold, held, CASE WHEN sold > 250 THEN 'sales' ELSE 'stock' END AS big_in FROM b
WHERE (sold > 250 AND held <= 7500) OR (sold <= 250 AND held > 7500)
"""


def cru_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of crus with common buyers: how many, their share of the first cru's buyers, and the lift over chance.

    Buyers with the same set of crus are counted together first, so pairs are
    formed once per set and not once per buyer.
    """
    sales = _sales(spark, base).where(F.col("nb").isNotNull() & F.col("cru").isNotNull())
    baskets = sales.groupBy("nb").agg(F.array_sort(F.collect_set("cru")).alias("crus")).groupBy("crus").agg(F.count("*").alias("n"))
    pairs = baskets.select("crus", "n", F.explode("crus").alias("cru_a")).select("cru_a", "n", F.explode("crus").alias("cru_b"))
    both = pairs.groupBy("cru_a", "cru_b").agg(F.sum("n").alias("buyers_both"))
    alone = both.where(F.col("cru_a") == F.col("cru_b"))  # a cru with itself: all its buyers
    total = baskets.select(F.sum("n")).scalar()
    return (both.where(F.col("cru_a") != F.col("cru_b"))
            .join(alone.select("cru_a", F.col("buyers_both").alias("buyers_a")), "cru_a")
            .join(alone.select("cru_b", F.col("buyers_both").alias("buyers_b")), "cru_b")
            .select("cru_a", "cru_b", "buyers_a", "buyers_b", "buyers_both",
                    (F.col("buyers_both") / F.col("buyers_a")).alias("confidence"),
                    (F.col("buyers_both") * total / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift")))


CRU_AFFINITY_SQL = """
WITH s AS (SELECT DISTINCT nb, cru FROM wine_sales WHERE nb IS NOT NULL AND cru IS NOT NULL),
c AS (SELECT cru, count(*) AS n FROM s GROUP BY cru),
p AS (SELECT a.cru AS cru_a, b.cru AS cru_b, count(*) AS n FROM s a JOIN s b ON a.nb = b.nb AND a.cru <> b.cru GROUP BY ALL)
SELECT cru_a, cru_b, ca.n AS buyers_a, cb.n AS buyers_b, p.n AS buyers_both, p.n / ca.n AS confidence,
       p.n * (SELECT count(DISTINCT nb) FROM s) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.cru = cru_a JOIN c cb ON cb.cru = cru_b
"""
