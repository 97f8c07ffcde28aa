"""Jobs that keep the stock of wine as saved tables: bookings by table name, and a table design from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dependencies import discover_fds
from quarry.operators.table_design import design_tables, minimal_sides
from quarry.plans.wine import bottles
from quarry.session import run_dir
from quarry.sources import read_table
from quarry.sources.named import drop_table, insert_rows, load_named

DELIVERIES = ((1, 2, 60), (1, 2, 6), (1, 1, 24), (2, 1, 12))


def book_deliveries(stock: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The holdings (nv, np, qte) after adding all deliveries, which are few enough to broadcast.

    The stock itself is neither shuffled nor sorted. New holdings are created;
    a NULL quantity counts as 0 where something is delivered.
    """
    arrived = F.broadcast(deliveries.groupBy("nv", "np").agg(F.coalesce(F.sum("qte"), F.lit(0)).alias("arrived")))
    held = stock.join(arrived, ["nv", "np"], "left")
    booked = held.select("nv", "np", F.when(F.col("arrived").isNull(), F.col("qte")).otherwise(F.coalesce("qte", F.lit(0)) + F.col("arrived")).alias("qte"))
    known = F.broadcast(held.where("arrived is not null").select("nv", "np"))  # no more rows than deliveries
    return booked.unionByName(arrived.join(known, ["nv", "np"], "left_anti").select("nv", "np", F.col("arrived").alias("qte")))


def wine_stock_delivery(spark: SparkSession, base: str, deliveries: Sequence[tuple[int, int, int]] = DELIVERIES, name: str = "stock") -> DataFrame:
    """Save the holdings under a table name, book deliveries into it, and read the new stock by that name.

    ``deliveries`` are rows (nv, np, qte). A reader who knows only the name
    finds the complete stock before or after the booking at any moment.
    """
    load_named(bottles(read_table(spark, base, "wine_stock")), name)
    arrived = insert_rows(spark, list(deliveries), "nv bigint, np bigint, qte bigint")
    load_named(book_deliveries(spark.table(name), spark.table(arrived)), name)
    drop_table(spark, arrived)
    return spark.table(name)


WINE_STOCK_DELIVERY_SQL = """
WITH d(nv, np, qte) AS (VALUES (1, 2, 60), (1, 2, 6), (1, 1, 24), (2, 1, 12)),
a AS (SELECT nv, np, sum(qte) AS qte FROM d GROUP BY nv, np),
s AS (SELECT DISTINCT nv, np, qte FROM wine_stock WHERE nv IS NOT NULL AND np IS NOT NULL)
SELECT nv, np, CASE WHEN a.qte IS NULL THEN s.qte ELSE coalesce(s.qte, 0) + a.qte END AS qte FROM s FULL JOIN a USING (nv, np)
"""


def wine_stock_table_design(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Propose and save third-normal-form tables for the wide production table, from the dependencies its rows show.

    Returns the key, the columns and the number of rows of each table. Joined
    on their common columns (NULL equal to NULL), the tables give back the
    distinct rows of the production table.
    """
    stock = read_table(spark, base, "wine_stock").distinct()
    found = [(tuple(r["lhs"]), r["rhs"]) for r in discover_fds(spark, stock, stock.columns, 2).collect()]  # schema-sized
    out_dir, rows = out_dir or run_dir(spark, "wine_stock_table_design"), []
    for key, columns in design_tables(stock.columns, minimal_sides(found)):
        path = f"{out_dir}/{'_'.join(columns)}"
        stock.select(*columns).distinct().write.mode("errorifexists").parquet(path)
        rows.append((list(key), list(columns), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "key_columns array<string>, columns array<string>, rows bigint")
