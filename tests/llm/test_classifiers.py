import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.language import fit_languages, predict_language
from quarry.llm.quality import COUNTS, breaks_rules, fit_quality, isolation_path, text_counts
from quarry.llm.toxicity import fit_toxicity, toxicity_score
from tests.llm.rows import WORD, colliding_words, documents, odd_texts, prose


def test_language_of_unseen_texts(spark):
    draw = random.Random(1)
    langs = [draw.choice(["en", "fr", "de"]) for _ in range(400)]
    docs = documents(spark, [prose(draw, draw.randint(5, 80), x) for x in langs], langs)
    model = fit_languages(docs.where("doc_id < 300"), centroids=2)
    got = docs.where("doc_id >= 300").select("lang", predict_language(model, "text").alias("p")).select("lang", "p.*").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.97
    assert np.mean([r["rejected"] for r in got]) < 0.03 and all(0 <= r["score"] <= 1 for r in got)
    odd = odd_texts()
    got = [r["p"] for r in documents(spark, odd).select("doc_id", predict_language(model, "text").alias("p")).orderBy("doc_id").collect()]
    for text, p in zip(odd, got):
        assert (p["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
    nothing = fit_languages(docs.where("lang is null"))
    assert {r[0]["lang_pred"] for r in docs.select(predict_language(nothing, "text")).collect()} == {"und"}


def test_counts_match_plain_python(spark):
    draw = random.Random(2)
    one, other = colliding_words()
    texts = odd_texts() + [f"{one}\n{other}", f"a {one} b\na {other} b", "a b c a b c\n#x\n#x\n #x\n\n", "one two three one two three four"] + [prose(draw, 40) + "\n" + prose(draw, 3) for _ in range(60)]
    got = documents(spark, texts).select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*").orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert [r[c] for c in COUNTS] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                          len(lines) - len(set(lines)), len(covered)], repr(text)[:80]


def test_forest_isolates_junk(spark):
    draw = random.Random(3)
    junk = [k % 12 == 0 for k in range(900)]
    texts = [" ".join(w + "###" * j for w in prose(draw, draw.randint(60, 200)).split()) for j in junk]
    counts = documents(spark, texts).select("doc_id", text_counts("text").alias("c")).select("doc_id", "c.*").cache()
    labels = spark.createDataFrame([(k, int(not j)) for k, j in enumerate(junk[:600])] + [(9999, None)], "doc_id long, quality int")
    forest = fit_quality(counts.join(labels, "doc_id"))
    got = counts.where("doc_id >= 600").select("doc_id", (~breaks_rules() & (isolation_path(forest) >= forest.shortest)).alias("kept")).collect()
    right = [r["kept"] != junk[r["doc_id"]] for r in got]
    assert np.mean(right) > 0.97
    unlabelled = fit_quality(counts.join(labels.limit(0), "doc_id"))
    assert counts.where(isolation_path(unlabelled) < unlabelled.shortest).count() == 0


def test_junk_threshold_counts_every_labelled_row(spark):
    good = (F.col("doc_id") % 9 > 0).cast("int")
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(9999)) + 1) / 10_000
    symbols = F.when(good == 1, -8 * F.log(chance)).otherwise(10 + 70 * chance)  # the good ones reach into the junk
    rows = spark.range(45_000, numPartitions=4).withColumnRenamed("id", "doc_id").select(
        "doc_id", good.alias("quality"), F.lit(10_000).alias("n_words"), F.lit(40_000).alias("word_chars"), (100 * symbols).cast("int").alias("n_symbols"),
        F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words")).cache()
    forest = fit_quality(rows)
    judged = rows.withColumn("cost", F.when(good == 1, 10).otherwise(-1)).groupBy(isolation_path(forest).alias("path")).agg(
        F.sum("cost").alias("cost")).toPandas().sort_values("path")
    assert judged["cost"][judged["path"] < forest.shortest].sum() == judged["cost"].cumsum().min() < 0


def test_toxic_words_are_learned_with_gaps(spark):
    draw = random.Random(4)
    insults = ["grobnak", "vulshtik", "plomzur"]  # made up for the test
    toxic = [k % 5 == 0 for k in range(600)]
    texts = []
    for bad in toxic:
        words = prose(draw, draw.randint(20, 80)).split(" ")
        for _ in range(2 * bad):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(b)) for k, b in enumerate(toxic[:400])] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    score = [r["s"] for r in docs.select("doc_id", toxicity_score(model, "text").alias("s")).orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.3) == b for s, b in zip(score[400:], toxic[400:])]) > 0.97
    tricks = ["the gr-ob*nak and", "the vulxshtik ent", "the GROBNAK", "the ending and for", None, "", "ab"]
    got = [r["s"] for r in documents(spark, tricks).select("doc_id", toxicity_score(model, "text").alias("s")).orderBy("doc_id").collect()]
    assert min(got[:3]) >= 0.3 > max(got[3:])
    spread = ["the g r o b n a k and", "that vul shtik ent", "an end.\nThe plom-\tzur and", "the grob. Nak and", "the grob\nnak and"]
    got = [r["s"] for r in documents(spark, spread).select("doc_id", toxicity_score(model, "text").alias("s")).orderBy("doc_id").collect()]
    assert min(got[:3]) >= 0.3 and max(got[3:]) < min(got[:3])  # words of two sentences are not read together
    calm = fit_toxicity(docs, labels.where("toxic = 0"))
    assert max(r["s"] for r in docs.select(toxicity_score(calm, "text").alias("s")).collect()) < 0.3
