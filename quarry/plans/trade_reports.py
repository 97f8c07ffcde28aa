"""Reports on the wine trade: who is who, what came in late, and what to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.names import plain_name
from quarry.plans.wine import cru_affinity
from quarry.sources import read_table


def people_register(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and producers with the first entry registered under the same name, whatever its case and accents.

    Buyers come before producers, then the smallest id. Entries are reduced to
    distinct ones before any name is folded, and a common name is counted
    before it is joined back.
    """
    def entries(table, role, number):
        return read_table(spark, base, table).select(F.lit(role).alias("role"), F.col(number).alias("id"), "nom", "prenom").dropna().distinct()

    named = entries("wine_sales", "buyer", "nb").unionByName(entries("wine_stock", "producer", "np")).select(
        "*", plain_name("nom").alias("plain_nom"), plain_name("prenom").alias("plain_prenom"))
    people = named.groupBy("plain_nom", "plain_prenom").agg(F.min(F.struct("role", "id")).alias("first"), F.count("*").alias("n_entries"))
    return named.join(people, ["plain_nom", "plain_prenom"]).select(
        "role", "id", "nom", "prenom", F.col("first.role").alias("person_role"), F.col("first.id").alias("person_id"), "n_entries")


PEOPLE_REGISTER_SQL = """
WITH e AS (SELECT DISTINCT 'buyer' AS role, nb AS id, nom, prenom FROM wine_sales WHERE nb IS NOT NULL AND nom IS NOT NULL AND prenom IS NOT NULL
           UNION SELECT DISTINCT 'producer', np, nom, prenom FROM wine_stock WHERE np IS NOT NULL AND nom IS NOT NULL AND prenom IS NOT NULL),
w AS (SELECT *, min({'role': role, 'id': id}) OVER p AS first, count(*) OVER p AS n_entries
      FROM e WINDOW p AS (PARTITION BY lower(strip_accents(nom)), lower(strip_accents(prenom))))
SELECT role, id, nom, prenom, first.role AS person_role, first.id AS person_id, n_entries FROM w
"""


def month_close_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Bottles per month and region as reported when the month closed and as known now, with the number of late sales.

    A month closes when the next one begins. One pass over the ledger with a
    partial aggregation, so hot regions cost no more than others.
    """
    month = F.trunc("dates", "month")
    late = F.col("entered_at") >= F.add_months(month, 1).cast("timestamp_ntz")
    return read_table(spark, base, "wine_sales").groupBy(month.alias("month"), "region").agg(
        F.coalesce(F.sum(F.when(~late, F.col("qte"))), F.lit(0)).cast("bigint").alias("bottles_at_close"),
        F.sum("qte").cast("bigint").alias("bottles_now"), F.count_if(late).alias("late_sales"))


MONTH_CLOSE_CORRECTIONS_SQL = """
WITH s AS (SELECT *, CAST(date_trunc('month', dates) AS DATE) AS month, entered_at >= date_trunc('month', dates) + INTERVAL 1 MONTH AS late FROM wine_sales)
SELECT month, region, coalesce(sum(qte) FILTER (NOT late), 0)::BIGINT AS bottles_at_close, sum(qte)::BIGINT AS bottles_now, count(*) FILTER (late) AS late_sales
FROM s GROUP BY month, region
"""


def cru_recommendations(spark: SparkSession, base: str, most: int = 3) -> DataFrame:
    """Up to ``most`` crus for every buyer that they never bought but buyers of their crus did, surest first.

    Buyers of the same crus get the same advice, so it is worked out once per
    set of crus and then handed to its buyers.
    """
    sales = read_table(spark, base, "wine_sales").where(F.col("nb").isNotNull() & F.col("cru").isNotNull())
    buyers = sales.groupBy("nb").agg(F.array_sort(F.collect_set("cru")).alias("crus"))
    pairs = cru_affinity(spark, base).select("cru_a", "cru_b", "buyers_b", "confidence")
    offers = buyers.select("crus").distinct().select("crus", F.explode("crus").alias("cru_a")).join(pairs, "cru_a").where(~F.array_contains("crus", F.col("cru_b")))
    best = offers.groupBy("crus", "cru_b", "buyers_b").agg(F.min(F.struct((-F.col("confidence")).alias("minus"), "cru_a")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("crus").orderBy("best.minus", F.desc("buyers_b"), "cru_b"))
    advice = best.withColumn("rank", rank).where(F.col("rank") <= most)
    return buyers.join(advice, "crus").select("nb", "rank", F.col("cru_b").alias("cru"), (-F.col("best.minus")).alias("score"), F.col("best.cru_a").alias("because_of"))


CRU_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT DISTINCT nb, cru FROM wine_sales WHERE nb IS NOT NULL AND cru IS NOT NULL),
n AS (SELECT cru, count(*) AS n FROM s GROUP BY cru),
p AS (SELECT a.cru AS cru_a, b.cru AS cru_b, count(*) / any_value(n.n) AS confidence
      FROM s a JOIN s b ON a.nb = b.nb AND a.cru <> b.cru JOIN n ON n.cru = a.cru GROUP BY ALL),
c AS (SELECT s.nb, cru_b, confidence, cru_a, row_number() OVER (PARTITION BY s.nb, cru_b ORDER BY confidence DESC, cru_a) AS k
      FROM s JOIN p ON p.cru_a = s.cru WHERE (s.nb, cru_b) NOT IN (SELECT (nb, cru) FROM s)),
r AS (SELECT c.*, row_number() OVER (PARTITION BY nb ORDER BY confidence DESC, n.n DESC, cru_b) AS rank FROM c JOIN n ON n.cru = cru_b WHERE k = 1)
SELECT nb, rank, cru_b AS cru, confidence AS score, cru_a AS because_of FROM r WHERE rank <= 3
"""
