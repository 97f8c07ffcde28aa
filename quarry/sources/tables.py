"""Table readers.

Every input table is a Parquet dataset ``<base>/<name>.parquet``. Readers stay
lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def table_schema(spark: SparkSession, base: str, name: str) -> StructType:
    """Schema of a stored table; only the file footers are read."""
    return spark.read.parquet(table_path(base, name)).schema


def read_lines(spark: SparkSession, path: str, whole_text: bool = False) -> DataFrame:
    """Plain-text files as one row per line (``value``), with the file of each line (``path``)."""
    df = spark.read.text(path, wholetext=whole_text)
    return df.select(df["_metadata.file_path"].alias("path"), "value")


def read_parquet_parts(spark: SparkSession, *paths: str) -> DataFrame:
    """Several Parquet part files or folders read as one table in a single scan."""
    return spark.read.parquet(*paths)


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header row; types are inferred unless a schema is declared."""
    reader = spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True) -> DataFrame:
    """Saved JSON documents read with a declared schema (records that do not fit give NULL fields)."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved web pages as one row per file: (path, html)."""
    df = spark.read.text(path, wholetext=True)
    return df.select(df["_metadata.file_path"].alias("path"), df["value"].alias("html"))
