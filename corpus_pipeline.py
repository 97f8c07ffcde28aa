"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote and passes on the columns of
``documents``; the last returns token sequences. ``run`` writes every stage
below the folder named by ``spark.checkpoint.dir``, so a lost executor costs
at most the stage at work.

Every stage takes NULLs in any column, empty tables and further columns of any
name; a NULL text counts as empty. What a stage does with such rows is said in
its docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact import drop_exact_copies
from quarry.llm.jobs import SOURCE_WEIGHTS
from quarry.llm.language import fit_languages, predict_language
from quarry.llm.mixing import mixed_documents
from quarry.llm.packing import pack_documents
from quarry.llm.similarity import drop_near_copies
from quarry.llm.texts import settled
from quarry.sources import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text resembles one of the labelled languages.

    Texts that are NULL, empty or without a letter go. Each row is judged by
    its text alone, so repeated rows stay or go together.
    """
    model = fit_languages(docs)
    found = predict_language(model, F.col("document.text")).getField("rejected")
    return docs.select(F.struct("*").alias("document")).where(~found).select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space.

    Of repeated rows one stays, and so does one of all NULL, empty and blank texts.
    """
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by nearly equal sets of word sequences.

    Texts without words are linked with nothing and stay, as do rows with a
    NULL id. Rows that repeat an id share its fate; the stage before has left one of them.
    """
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources in the shares of the mix; those of small sources may come up to three times.

    A NULL source is a source like any other. Documents without words or with a NULL id are not sent.
    """
    return mixed_documents(docs, SOURCE_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, one row per piece of a document.

    A text without tokens is one piece that holds its end mark. Repeated rows are packed each for itself.
    """
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
