"""Schema report: the columns of each input table as read, from file footers only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import table_schema

INPUT_TABLES = ["wine_sales", "wine_stock", "campaign_raw", "forest_train", "forest_test", "text_lines",
                "repo_pages", "car_pages", "quote_pages", "bus_routes", "bus_stops"]


def schema_report(spark: SparkSession, base: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """(table, position, column, type, nullable) for every column of every listed table."""
    rows = []
    for name in tables:
        for pos, field in enumerate(table_schema(spark, base, name).fields, start=1):
            rows.append((name, pos, field.name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(rows, "table string, position int, column string, type string, nullable boolean")
