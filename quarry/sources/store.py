"""Results stored once per input version, below the shared folder, append-only.

A job that several others build on (a tuned model, a set of predictions)
stores its result under a digest of its input files' names, sizes and
modification times plus a version string. Later jobs on unchanged inputs
load the stored result instead of recomputing it, so they also see exactly
the same numbers. Each attempt writes its own folder and is committed by a
marker file; nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.session import shared_dir


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as an object of it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def input_fingerprint(spark: SparkSession, paths: Sequence[str], version: str) -> str:
    """A digest of ``version`` and the names, sizes and modification times of all files under ``paths``."""
    entries = [version]
    for path in paths:
        fs, root = hadoop_path(spark, path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


def method_version(*parts, **settings) -> str:
    """A version that changes with the source code of ``parts`` (modules, functions) and with ``settings``."""
    source = "".join(inspect.getsource(p) for p in parts)
    return hashlib.sha1(f"{source}{sorted(settings.items())}".encode()).hexdigest()


def _committed(spark: SparkSession, root: str) -> list[str]:
    fs, commits = hadoop_path(spark, f"{root}/_commits")
    return sorted(st.getPath().getName() for st in fs.listStatus(commits)) if fs.exists(commits) else []


def stored(spark: SparkSession, name: str, inputs: Sequence[str], version: str,
           save: Callable[[str], None], load: Callable[[str], object]):
    """Load result ``name`` for these inputs, first computing it with ``save(folder)`` when absent."""
    root = f"{shared_dir(spark)}/quarry/store/{name}/{input_fingerprint(spark, inputs, version)}"
    done = _committed(spark, root)
    if not done:
        attempt = uuid.uuid4().hex
        save(f"{root}/attempt={attempt}")
        fs, marker = hadoop_path(spark, f"{root}/_commits/{attempt}")
        fs.create(marker, False).close()
        done = _committed(spark, root)
    return load(f"{root}/attempt={done[0]}")


def stored_table(spark: SparkSession, name: str, inputs: Sequence[str], version: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """A DataFrame result stored as Parquet once per input version."""
    return stored(spark, name, inputs, version, lambda path: build().write.mode("errorifexists").parquet(path),
                  spark.read.parquet)
