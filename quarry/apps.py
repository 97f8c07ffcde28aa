"""Command-line applications, runnable with ``spark-submit quarry/apps.py <job> ...`` or ``python -m quarry.apps``.

Jobs:
  word-count         --input PATH [--format text|parquet] [--fold-case] --output PATH
  clean-campaigns    --input PATH (campaign export, Parquet or CSV) --output PATH
  training-set       --input PATH (cleaned campaigns) --output PATH [--parts N]
  text-classifier    --input PATH (training set folder of part files) --output PATH
  forest-score       --train PATH --test PATH --output PATH [--trees N]
  normalize-sales    --input PATH (sales ledger) --output PATH

Each reads its input location, writes its output location (which must not
exist yet: outputs are never overwritten) and prints a one-line summary. Settings such as the shared
``spark.checkpoint.dir`` come from the submitting environment.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.sources import read_csv, read_lines, write_csv, write_parquet


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"quarry-{name}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def word_count(args) -> dict:
    from quarry.plans.text import count_words
    spark = _session("word-count")
    lines = read_lines(spark, args.input) if args.format == "text" else spark.read.parquet(args.input)
    counts = count_words(lines, "value", fold_case=args.fold_case)
    write_parquet(counts, args.output)
    return {"words": spark.read.parquet(args.output).count()}


def clean_campaigns(args) -> dict:
    from quarry.plans.campaigns import RAW_SCHEMA, clean
    spark = _session("clean-campaigns")
    if args.input.endswith(".csv") or args.format == "csv":
        raw = read_csv(spark, args.input, schema=RAW_SCHEMA)
    else:
        raw = spark.read.schema(RAW_SCHEMA).parquet(args.input)
    write_parquet(clean(raw), args.output)
    return {"rows": spark.read.parquet(args.output).count()}


def training_set(args) -> dict:
    from quarry.plans.campaigns import training_columns
    spark = _session("training-set")
    write_parquet(training_columns(spark.read.parquet(args.input)), args.output, parts=args.parts)
    return {"rows": spark.read.parquet(args.output).count()}


def text_classifier(args) -> dict:
    from quarry.operators import ml as ML
    from quarry.plans import campaign_models as CM
    spark = _session("text-classifier")
    table = spark.read.parquet(args.input)  # every part file of the folder, one scan
    usable = table.where(F.col("goal").isNotNull() & F.col("days_campaign").isNotNull()
                         & F.col("hours_prepa").isNotNull())
    held = ML.holdout_flag("project_id", CM.HOLDOUT_PERCENT, CM.SEED)
    model = CM.tune_text_classifier(usable.where(~held))
    model.write().save(f"{args.output.rstrip('/')}/model")
    preds = CM._scored(model, usable.where(held))
    write_parquet(preds, f"{args.output.rstrip('/')}/predictions")
    report = CM.held_out_report(spark.read.parquet(f"{args.output.rstrip('/')}/predictions")).first()
    return {"weighted_f1": report["weighted_f1"], "accuracy": report["accuracy"], "held_out_rows": report["rows"]}


def forest_score(args) -> dict:
    from quarry.operators.extra_trees import extra_trees_scores
    from quarry.plans.forest import LABEL, feature_columns, prepare_test, prepare_train
    spark = _session("forest-score")
    prepared = prepare_train(spark.read.parquet(args.train))
    unlabelled = prepare_test(spark.read.parquet(args.test))
    scores = extra_trees_scores(prepared, unlabelled, feature_columns(prepared), LABEL, n_trees=args.trees,
                                max_depth=350, seed=42)
    write_csv(scores.select("id", F.col("prediction").alias(LABEL)), args.output)
    return {"scored": spark.read.option("header", True).csv(args.output).count()}


def normalize_sales(args) -> dict:
    from quarry.operators.normalize import decompose
    from quarry.plans import wine as W
    spark = _session("normalize-sales")
    sales = spark.read.parquet(args.input)
    counts = decompose(spark, {"wines_sold": W.wines_sold(sales), "buyers": W.buyers(sales),
                               "places": W.places(sales), "sales_facts": W.sales_facts(sales)}, args.output)
    return {r["target"]: r["rows"] for r in counts.collect()}


JOBS = {"word-count": word_count, "clean-campaigns": clean_campaigns, "training-set": training_set,
        "text-classifier": text_classifier, "forest-score": forest_score, "normalize-sales": normalize_sales}


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input")
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", default="text", choices=["text", "parquet", "csv"])
    parser.add_argument("--fold-case", action="store_true")
    parser.add_argument("--parts", type=int, default=8)
    parser.add_argument("--train")
    parser.add_argument("--test")
    parser.add_argument("--trees", type=int, default=450)
    args = parser.parse_args(argv)
    summary = JOBS[args.job](args)
    print(json.dumps({"job": args.job, **summary}))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
