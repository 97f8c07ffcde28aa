"""The operators applied to the ``documents`` table, one function (spark, base_dir) -> DataFrame each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact import exact_groups
from quarry.llm.language import fit_languages, predict_language
from quarry.llm.licenses import find_notices
from quarry.llm.likelihood import text_likelihoods
from quarry.llm.mixing import mix_sources
from quarry.llm.packing import pack_documents
from quarry.llm.quality import COUNTS, breaks_rules, fit_quality, isolation_path, text_counts
from quarry.llm.quality_svm import fit_quality_machine, quality_score
from quarry.llm.repeats import remove_repeats
from quarry.llm.similarity import near_copy_groups
from quarry.llm.texts import id_remainder, settled
from quarry.llm.toxicity import fit_toxicity, toxicity_score
from quarry.sources import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The document that stands for each document's group of texts equal but for white space."""
    return exact_groups(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2, 1, repeating, takes."""
    return mix_sources(read_table(spark, base, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document; four fifths of the documents, chosen by id, are learned from."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document; labels of three quarters of the documents, chosen by id, are learned from."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = id_remainder("doc_id", 4) == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts of each document and whether it passes the fixed rules and the isolation forest."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    counts = settled(docs.select("doc_id", text_counts("text").alias("counts")).select("doc_id", "counts.*"), "quality-counts")
    forest = fit_quality(counts.join(labels, "doc_id"))
    judged = counts.withColumn("base_failed", breaks_rules()).withColumn("path", isolation_path(forest))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("path") >= forest.shortest)).alias("kept"), "path")


def learned_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document's text; labels of two thirds of the documents, chosen by id, are learned from."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_quality_machine(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ``ids_crc32`` is the checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents that each document reaches through links of at least 90 % common three-word sequences."""
    return near_copy_groups(read_table(spark, base, "documents"), percent=90, n_words=3)


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices that each document holds."""
    return find_notices(read_table(spark, base, "documents"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of each document; six sevenths of the documents, chosen by id, are learned from."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    scored = text_likelihoods(docs, docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without 50-byte strings that an earlier document holds."""
    cleaned = remove_repeats(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
