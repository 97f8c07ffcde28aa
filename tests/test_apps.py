"""Command-line applications run in-process on files written by the test."""

import os
import tempfile

from quarry import apps
from quarry.plans.text import WORD_COUNT_SQL
from tests.compare import assert_same


def test_word_count_reads_plain_text_files(spark, odd):
    work = tempfile.mkdtemp(prefix="wc-")
    src = os.path.join(work, "in")
    lines = spark.read.parquet(os.path.join(odd, "text_lines.parquet"))
    lines.select("value").repartition(3).write.text(src)
    out = os.path.join(work, "out")
    summary = apps.main(["word-count", "--input", src, "--output", out])
    assert summary["words"] > 0
    assert_same(spark.read.parquet(out), odd, WORD_COUNT_SQL)


def test_clean_campaigns_from_csv(spark, odd):
    work = tempfile.mkdtemp(prefix="cc-")
    src = os.path.join(work, "raw.csv")
    raw = spark.read.parquet(os.path.join(odd, "campaign_raw.parquet"))
    raw.coalesce(1).write.option("header", True).option("escape", '"').csv(src)
    out = os.path.join(work, "clean")
    apps.main(["clean-campaigns", "--input", src, "--format", "csv", "--output", out])
    cleaned = spark.read.parquet(out)
    assert cleaned.count() == raw.count()
    assert cleaned.columns == ["project_id", "name", "desc", "goal", "keywords", "deadline", "created_at",
                               "launched_at", "country2", "currency2", "final_status"]


def test_training_set_then_classifier(spark, medium):
    work = tempfile.mkdtemp(prefix="cls-")
    cleaned, training, out = (os.path.join(work, d) for d in ("clean", "train", "out"))
    apps.main(["clean-campaigns", "--input", os.path.join(medium, "campaign_raw.parquet"), "--format", "parquet",
               "--output", cleaned])
    apps.main(["training-set", "--input", cleaned, "--output", training, "--parts", "3"])
    parts = [f for f in os.listdir(training) if f.endswith(".parquet")]
    assert len(parts) == 3
    report = apps.main(["text-classifier", "--input", training, "--output", out])
    assert 0.0 <= report["accuracy"] <= 1.0 and 0.0 <= report["weighted_f1"] <= 1.0
    assert os.path.isdir(os.path.join(out, "model")) and os.path.isdir(os.path.join(out, "predictions"))


def test_normalize_and_forest_score(spark, small):
    work = tempfile.mkdtemp(prefix="app-")
    counts = apps.main(["normalize-sales", "--input", os.path.join(small, "wine_sales.parquet"),
                        "--output", os.path.join(work, "norm")])
    assert set(counts) == {"wines_sold", "buyers", "places", "sales_facts"}
    scored = apps.main(["forest-score", "--train", os.path.join(small, "forest_train.parquet"),
                        "--test", os.path.join(small, "forest_test.parquet"), "--output", os.path.join(work, "csv"),
                        "--trees", "20"])
    assert scored["scored"] == spark.read.parquet(os.path.join(small, "forest_test.parquet")).count()
