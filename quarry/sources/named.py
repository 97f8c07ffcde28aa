"""Tables known by name.

A catalog name stands for one complete load. A new load is written to its own
folder first; then one change of the catalog lets the name stand for it, so
whoever reads by name finds the whole earlier load or the whole new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_dir
from quarry.sources.store import hadoop_path


def _quoted(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def load_named(df: DataFrame, name: str) -> str:
    """Save ``df`` in a new folder, let ``name`` stand for it in one step, and return the folder.

    ``name`` may have stood for an earlier load, also of other columns and
    also one that ``df`` itself reads.
    """
    spark = df.sparkSession
    folder = run_dir(spark, f"tables/{name}")
    df.write.mode("errorifexists").parquet(folder)
    load = f"SELECT * FROM parquet.`{folder}`"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_quoted(name)} AS {load}")
    spark.sql(f"ALTER VIEW {_quoted(name)} AS {load}")  # replaces the definition in place; CREATE OR REPLACE would drop it first
    return folder


def drop_named(spark: SparkSession, name: str) -> None:
    """Let ``name`` stand for nothing; the files of its loads stay."""
    spark.sql(f"DROP VIEW IF EXISTS {_quoted(name)}")


def insert_rows(spark: SparkSession, rows: Sequence[tuple], schema: str, name: str | None = None) -> str:
    """Insert literal ``rows`` into table ``name``, which is created if it does not exist (by default under a new name); returns the name."""
    name = name or f"rows_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(name)} ({schema}) USING parquet LOCATION '{run_dir(spark, 'tables/rows')}'")
    if rows:
        spark.createDataFrame(rows, schema).coalesce(1).write.insertInto(_quoted(name))
    return name


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table of ``insert_rows`` from the catalog; its files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job itself wrote in this run."""
    fs, path = hadoop_path(spark, folder)
    fs.delete(path, True)
