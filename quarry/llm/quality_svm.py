"""Text quality by a support vector machine on n-grams weighted by naive Bayes.

A text is the set of its three-byte strings, hashed to ``WIDTH`` slots, and of
its runs of one repeated word, which share a slot per length whatever the word.
Each slot is scaled by the logarithm of how much more often good texts hold it than
bad ones; a linear machine with hinge loss is then trained on those vectors by
dual coordinate descent, which corrects for strings that always come together.
Scoring reads each text once and needs one weight per slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import blocks, prefix_sums, range_hashes, rows_of, word_spans

WIDTH = 1 << 16
#: Runs of 2, 3, ... equal words have the first slots to themselves.
RUNS = 4


@dataclass
class QualityModel:
    """Weight per slot, bias, and the logistic curve from the machine's value to a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    intercept: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every different n-gram of each text, in the order of the rows."""
    code = data.astype(np.uint32)
    slot = (((code[:-2] << np.uint32(16)) | (code[1:-1] << np.uint32(8)) | code[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[2:] == row[:-2]
    keys = [row[2:][inside] * WIDTH + np.maximum(slot[inside], RUNS)]
    starts, ends, firsts = word_spans(data, offsets)
    words, row = range_hashes(prefix_sums(data), starts, ends), rows_of(firsts)
    run = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
    for k in range(RUNS):
        keys.append(np.unique(row[run]) * WIDTH + k)
        run = np.intersect1d(run, run - 1, assume_unique=True)  # runs that go on for one more word
    keys = np.unique(np.concatenate(keys))
    return keys // WIDTH, keys % WIDTH


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per slot: log of its share of all slots held by good texts over its share of those held by bad ones, add-one smoothed."""
    held = [1.0 + np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side] or [np.zeros(0, np.int64)]), minlength=WIDTH)
            for side in (True, False)]
    return np.log(held[0] / held[0].sum()) - np.log(held[1] / held[1].sum())


def train_machine(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
                  rounds: int = 50, seed: int = 3) -> tuple[np.ndarray, float]:
    """Weight per slot and bias of the hinge-loss machine, by dual coordinate descent.

    Each text is a vector of its slots' ratios, divided by the root of their
    number; both classes weigh the same. Stops when a whole pass moves no
    multiplier by a thousandth of its bound.
    """
    draw, weights, bias = np.random.default_rng(seed), np.zeros(WIDTH), 0.0
    vectors = [ratios[t] / np.sqrt(max(1, len(t))) for t in texts]
    length = np.array([v @ v + 1 for v in vectors])
    bound = cost * len(good) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
    side, alpha = np.where(good, 1.0, -1.0), np.zeros(len(good))
    for _ in range(rounds):
        moved = 0.0
        for k in draw.permutation(len(texts)):
            slots, vector = texts[k], vectors[k]
            slack = side[k] * (weights[slots] @ vector + bias) - 1
            new = min(max(alpha[k] - slack / length[k], 0.0), bound[k])
            step = (new - alpha[k]) * side[k]
            if step:
                weights[slots] += step * vector
                bias += step
                moved, alpha[k] = max(moved, abs(step) / bound[k]), new
        if moved < 1e-3:
            break
    return weights * ratios, bias


def _values(weights: np.ndarray, bias: float, row: np.ndarray, slot: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, weights[slot], rows) / np.sqrt(np.maximum(np.bincount(row, minlength=rows), 1)) + bias


def _probability_curve(values: np.ndarray, good: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of the label on the value, with good texts weighing ``share``."""
    weight = np.where(good, share / max(1, good.sum()), (1 - share) / max(1, (~good).sum()))
    x, curve = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    ridge = np.diag([1e-3, 1e-6])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        curve -= np.linalg.solve(hessian, x.T @ (weight * (p - good)) + ridge @ curve)
    return max(0.0, float(curve[0])), float(curve[1])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in blocks(batch.column(2)):
            row, slot = _grams(data, offsets)
            ends = np.searchsorted(row, np.arange(len(offsets)))
            held = [slot[s:e].astype(np.uint16).tobytes() for s, e in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(c.slice(first, len(held)) for c in batch.columns[:2]), pa.array(held, pa.binary())], ["doc_id", "good", "slots"])


def fit_quality_machine(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
                        sample_per_class: int = 2000) -> QualityModel:
    """Train on the texts of labelled documents (label 1 good, 0 bad; rows with a NULL label or id are not used).

    At most ``sample_per_class`` documents of each class are learned from,
    drawn by a hash of their id; the driver receives up to ``WIDTH`` two-byte
    slots of each. A document labelled both ways counts as bad, repeated rows
    as one. A third of the sample only sets the curve to probabilities.
    Without labels of both kinds every text gets the same score.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg((F.min(label) == 1).alias("good"))
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    ids = [known.where((F.col("good") == side) & (draw < int((1 << 30) * min(1.0, sample_per_class / n)))).orderBy(draw, "doc_id").limit(sample_per_class)
           for side, n in sizes.items()]
    if len(ids) < 2:
        return QualityModel(np.zeros(WIDTH), 0.0, 0.0, 5.0 if True in sizes else -5.0 if False in sizes else 0.0)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sample = texts.join(F.broadcast(ids[0].unionAll(ids[1])), "doc_id").select("doc_id", "good", "text").mapInArrow(
        _slots, f"doc_id {id_type}, good boolean, slots binary").groupBy("doc_id", "good").agg(F.max("slots").alias("slots")).toPandas().sort_values("doc_id")
    held = [np.frombuffer(s, np.uint16).astype(np.int64) for s in sample["slots"]]
    good = sample["good"].to_numpy(bool)
    curve_only = np.arange(len(good)) % 3 == 2
    learned = [t for t, c in zip(held, curve_only) if not c]
    weights, bias = train_machine(learned, good[~curve_only], log_count_ratios(learned, good[~curve_only]))
    row = np.repeat(np.arange(len(held)), [len(t) for t in held])
    values = _values(weights, bias, row, np.concatenate(held), len(held))
    return QualityModel(weights, bias, *_probability_curve(values[curve_only], good[curve_only], sizes[True] / sum(sizes.values())))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Probability that a text is good, from 0 to 1; NULL counts as empty, and texts under three bytes get the same score."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = [_values(model.weights, model.bias, *_grams(data, offsets), len(offsets) - 1) for _, data, offsets in blocks(column)]
            values = np.concatenate(out) if out else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * values + model.intercept, -30, 30))))

    return F.arrow_udf(score, "double")(text)
