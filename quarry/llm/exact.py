"""Exact duplicates: texts that are identical once white space is deleted.

Equal texts are combined in three steps, so that a text shared by a third of
all rows never meets in one task: Spark's partial aggregation combines them
within each input partition, a second step within (text, salt), and the last
step combines at most one row per salt. Texts are compared in full at every
step; their SHA-256 digests only route them and lead each document back to
its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts into which the rows of one text are dealt; at most 64, one bit of a long for each.
SALTS = 64


def without_spaces(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; NULL counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for char in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the document that stands for its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the row whose original text has the most
    characters, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space).

    A NULL text is an empty text; all empty texts are one group. A NULL id
    sorts after every other id. Repeated rows (same id, same text) are counted
    each, and come back as often, all with the same values. An empty table
    gives an empty result. Other columns of ``docs`` are not read.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        without_spaces(F.col(text)).alias("body"),
        F.char_length(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("chars"),
    ).withColumn("text_sha256", F.sha2(F.col("body"), 256)).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    # The longest original text wins, then the smallest id; NULL ids come last.
    rank = F.struct(F.col("chars"), F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("minus_id"))
    salted = rows.groupBy("text_sha256", "body", "salt").agg(F.max(rank).alias("best"), F.count("*").alias("n"))
    groups = salted.groupBy("text_sha256", "body").agg(
        F.max("best").alias("best"), F.sum("n").alias("group_size"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))).alias("salts"))
    # One row per salt in use, so that the documents of a large group look their winner up in many tasks.
    lookup = groups.select(
        "text_sha256", (-F.col("best.minus_id")).alias("keep_id"), "group_size",
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)),
                           lambda s: F.getbit(F.col("salts"), s) == 1)).alias("salt"))
    return rows.select("doc_id", "text_sha256", "salt").join(lookup, ["text_sha256", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stand for their group of equal texts, with all their columns; repeated rows come out once.

    NULL, empty and repeated rows are treated as ``exact_groups`` says; of
    rows that agree in id and text one stays.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # no column of the documents can clash with the ones added here
    key = {c: n for c, n in zip(docs.columns, names)}
    member = lambda doc, digest: F.concat_ws(":", digest, F.col(doc).cast("string")).alias("member")
    rows = docs.toDF(*names).select("*", member(key[doc_id], F.sha2(without_spaces(F.col(key[text])), 256)))
    keep = exact_groups(docs, doc_id, text).where("kept").select(member("doc_id", F.col("text_sha256"))).distinct()
    longest = F.struct(F.char_length(F.coalesce(F.col(key[text]), F.lit(""))).alias("chars"), F.struct(*names).alias("row"))
    # The join has brought repeated rows together, so picking one of them moves no text again.
    once = rows.join(keep, "member", "left_semi").groupBy("member").agg(F.max(longest)["row"].alias("row"))
    return once.select("row.*").toDF(*docs.columns)
