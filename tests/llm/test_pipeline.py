"""Every stage of the corpus pipeline on made-up documents with odd rows and clashing column names."""

import collections
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import jobs
from tests.llm.rows import SCHEMA, documents, prose

#: Further columns, named like those that the operators use inside.
EXTRA = ["document", "size", "kept", "copies", "c0", "id", "source_size", "end", "count", "found"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    langs = [draw.choice(["en", "fr", "de"]) for _ in range(90)]
    texts = [prose(draw, draw.randint(40, 90), lang) for lang in langs]
    texts += [texts[0], texts[1].replace(" ", "  "), texts[2] + " one more", None, "", " \n", "12 34"]
    langs += langs[:3] + [None] * 4
    sources = [draw.choice(["a", "b", None]) for _ in texts]
    rows = documents(spark, texts, langs, sources)
    rows = rows.unionAll(rows.where("doc_id = 5")).unionAll(
        spark.createDataFrame([(None, texts[3] + " again", None, None, None)], SCHEMA))
    return rows.select("*", *[F.lit("x").alias(name) for name in EXTRA])


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def ids(df):
    return collections.Counter(r["doc_id"] for r in df.select("doc_id").collect())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_columns_and_takes_an_empty_table(spark, docs, name):
    out = stage(name)(spark, docs.limit(0), "")
    assert out.count() == 0
    if name != "packing":
        assert stage(name)(spark, docs, "").schema.names == docs.columns == out.columns


def test_language_stage_drops_texts_without_letters_only(spark, docs):
    assert ids(docs) - ids(stage("language ID")(spark, docs, "")) == {93: 1, 94: 1, 95: 1, 96: 1}


def test_exact_stage_keeps_one_row_of_equal_texts(spark, docs):
    # 1 has the same letters as 91, whose wider gaps make it the longer text; 93 to 95 are blank.
    gone = ids(docs) - ids(stage("exact dedup")(spark, docs, ""))
    assert gone == {90: 1, 1: 1, 5: 1, 93: 1, 94: 1}


def test_near_copy_stage_keeps_one_row_of_a_group(spark, docs):
    gone = ids(docs) - ids(stage("n-gram Jaccard join")(spark, docs, ""))
    assert gone == {90: 1, 91: 1, 92: 1}  # not the repeated row of 5, and not the copy without an id


def test_mixing_stage_sends_whole_documents(spark, docs):
    once = docs.dropDuplicates(["doc_id"])
    sent = stage("mixing sources")(spark, once, "")
    assert set(ids(sent)) <= set(range(93)) | {96} and max(ids(sent).values()) <= 3
    assert sent.join(once, ["doc_id", "text"], "left_anti").count() == 0


def test_packing_stage_holds_every_document(spark, docs):
    pieces = stage("packing")(spark, docs, "")
    assert ids(pieces) == ids(docs)  # each fits into one piece
    filled = [r["n"] for r in pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert max(filled) <= 2048


def test_whole_pipeline(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    sent = ids(out)
    assert sent and not set(sent) & {1, 90, 92, 93, 94, 95, 96, None}


@pytest.mark.parametrize("job, modulus, held, label", [("document_languages", 5, 0, None), ("document_toxicity", 4, 2, "toxic"),
                                                       ("learned_quality", 3, 1, "quality"), ("document_likelihood", 7, 2, None)])
def test_held_out_labels_and_texts_teach_nothing(spark, docs, tmp_path, job, modulus, held, label):
    """Changing what is known of held-out documents changes no result."""
    plain = docs.where("doc_id < 90").dropDuplicates(["doc_id"]).select("doc_id", "text", "lang", "source", "n_chars")
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == held
    results = []
    for name, rows in [("one", plain), ("two", plain.withColumn("lang", F.when(out, "xx").otherwise(F.col("lang"))))]:
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        odd = (F.col("doc_id") % 2).cast("int")
        marks = F.when(out, 1 - odd).otherwise(odd) if name == "two" else odd
        rows.select("doc_id", marks.alias("toxic"), marks.alias("quality")).write.parquet(str(tmp_path / name / "labels.parquet"))
        results.append({r["doc_id"]: r.asDict() for r in getattr(jobs, job)(spark, str(tmp_path / name)).collect()})
    assert results[0] == results[1] and len(results[0]) == 90
    assert all(r["held_out"] == (zlib.crc32(str(k).encode()) % modulus == held) for k, r in results[0].items())
