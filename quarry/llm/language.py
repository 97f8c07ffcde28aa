"""Language identification by the nearest centroid of character n-gram vectors.

A text is the vector of its hashed byte n-grams (two and three bytes long,
A-Z in lower case), weighted by tf-idf and scaled to length 1. Each language
has several centroids, found by clustering its texts, so that a language may
hold texts of different kinds. A text gets the language of the centroid with
the largest cosine, and is rejected if that cosine is far below what the
centroid's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import LOWER, blocks

#: Hashed n-grams.
WIDTH = 4096
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights of the n-grams and the centroids: their language, direction and smallest accepted cosine."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radius: np.ndarray


def _gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of the hashed n-grams, one row per text."""
    rows = len(offsets) - 1
    low = LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(rows, dtype=np.int64), np.diff(offsets)) * WIDTH
    counts = np.zeros(rows * WIDTH, np.int64)
    code = low
    for n in (2, 3):
        if len(data) < n:
            break
        code = (code[:-1] << np.uint32(8)) | low[n - 1:]
        within = row[n - 1:] == row[:-(n - 1)]
        slot = ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
        counts += np.bincount((row[n - 1:] + slot)[within], minlength=len(counts))
    return counts.reshape(rows, WIDTH)


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts).astype(np.float32) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of this partition that hold each n-gram; their number stands at -1."""
    held, texts = np.zeros(WIDTH, np.int64), 0
    for batch in batches:
        for _, data, offsets in blocks(batch.column(0)):
            held += (_gram_counts(data, offsets) > 0).sum(axis=0)
            texts += len(offsets) - 1
    yield pa.RecordBatch.from_pydict({"gram": np.arange(-1, WIDTH), "texts": np.append(texts, held)})


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(1)):
            counts = _gram_counts(data, offsets)
            for k, row in enumerate(counts):
                grams = np.flatnonzero(row)
                yield pa.RecordBatch.from_pydict({
                    "lang": [batch.column(0)[first + k].as_py()], "grams": [grams.astype(np.int16)],
                    "counts": [np.minimum(row[grams], 1 << 30).astype(np.int32)]},
                    schema=pa.schema([("lang", pa.string()), ("grams", pa.list_(pa.int16())), ("counts", pa.list_(pa.int32()))]))


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, begun with the texts farthest from those already chosen."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.vstack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", centroids: int = 4,
                  sample_per_language: int = 600) -> LanguageModel:
    """Learn centroids from rows whose ``lang`` is not NULL.

    N-gram weights come from all labelled rows. The clusters are fitted on at
    most ``sample_per_language`` texts of each language, drawn by a hash of
    the text. Without labelled rows the model knows no language and rejects all.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = {r["gram"]: r["texts"] for r in rows.select("text").mapInArrow(_document_frequencies, "gram long, texts long")
             .groupBy("gram").agg(F.sum("texts").alias("texts")).collect()}
    held = np.array([found.get(g, 0) for g in range(WIDTH)], np.float32)
    idf = (np.log((1 + found.get(-1, 0)) / (1 + held)) + 1).astype(np.float32)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    drawn = F.lit(False)
    for name, size in sizes.items():  # a share of each language, a little below the bound so that the draw stays within it
        share = min(1.0, max(0.0, sample_per_language * 0.9 / size))
        drawn = drawn | ((F.col("lang") == name) & (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))))
    sample = rows.where(drawn).mapInArrow(_sparse_counts, "lang string, grams array<short>, counts array<int>")
    by_lang: dict[str, list] = {name: [] for name in sorted(sizes)}
    for r in sample.toLocalIterator():
        if len(by_lang[r["lang"]]) < sample_per_language:
            by_lang[r["lang"]].append((r["grams"], r["counts"]))
    languages, centres, radius = [], [], []
    for name, texts in by_lang.items():
        counts = np.zeros((len(texts), WIDTH), np.int32)
        for k, (grams, n) in enumerate(texts):
            counts[k, np.asarray(grams, np.int64)] = n
        if not counts.any():
            continue
        vectors = _unit(counts[counts.any(axis=1)], idf)
        own = _clusters(vectors, centroids)
        near = vectors @ own.T
        for c in range(len(own)):
            mine = near[np.argmax(near, axis=1) == c, c]
            languages.append(name)
            centres.append(own[c])
            radius.append(0.5 * float(np.quantile(mine, 0.01)) if len(mine) else 0.0)
    return LanguageModel(idf, languages, np.array(centres, np.float32).reshape(-1, WIDTH), np.array(radius, np.float32))


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    low = LOWER[data]
    seen = lambda mask: np.diff(np.append(0, np.cumsum(mask))[offsets]) > 0
    plain, wide = seen((low >= 97) & (low <= 122)), seen(data >= 128)
    for k in np.flatnonzero(~plain & wide):
        plain[k] = any(map(str.isalpha, data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")))
    return plain


def predict_language(model: LanguageModel, text: Column | str) -> Column:
    """A struct (``lang_pred``, ``score``, ``rejected``) for a text column.

    ``score`` is the largest cosine, from 0 to 1. A text that is NULL, empty
    or without a letter is ``und`` with score 0 and is rejected, as is a text
    whose cosine lies below the accepted radius; the latter keeps the name of
    the nearest language. On equal cosines the first language by name wins.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            best, score, rejected = np.full(len(column), len(names) - 1), np.zeros(len(column)), np.ones(len(column), bool)
            for first, data, offsets in blocks(column):
                lettered = np.flatnonzero(_has_letter(data, offsets))
                if not len(lettered) or not len(model.languages):
                    continue
                cosines = _unit(_gram_counts(data, offsets)[lettered], model.idf) @ model.centroids.T
                nearest = np.argmax(cosines, axis=1)
                top = cosines[np.arange(len(nearest)), nearest]
                best[first + lettered], score[first + lettered] = nearest, np.clip(top, 0, 1)
                rejected[first + lettered] = top < model.radius[nearest]
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                                             ["lang_pred", "score", "rejected"])

    return F.arrow_udf(predict, "struct<lang_pred:string,score:double,rejected:boolean>")(text)
