"""Toxicity by a support vector machine on a gapped-subsequence string kernel over sentences.

Two strings are alike if they share many letter triples in the same order, near
each other but not necessarily adjacent; each skipped letter weakens a triple.
An insult with letters put in between therefore stays close to the plain one.
Characters that are not letters are ignored, and so are the spaces inside a
short stretch of a sentence, so an insult that is spelled out or spread over
several words counts as well. A stretch's own two ends count as letters. The kernel against a few hundred landmark
stretches (Nyström's method) gives each stretch a vector on which a linear
machine is trained. Because that machine is linear in the landmarks' triples,
it folds into one weight per triple, and scoring a text is a single pass over
its bytes. A sentence is as toxic as its worst stretch, a text as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import LOWER, blocks, rows_of, settled, word_spans

WIDTH = 1 << 16
DECAY = 0.6
#: Distances from the first to the second and from the second to the third letter.
GAPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
#: Most letter bytes of a stretch of several words. A single word may be longer.
REACH = 14
#: Shorter stretches share too few triples with anything to be judged.
SHORTEST = 4
#: Weights are rounded to this fraction, so that sums are exact and a stretch scores alike in every text.
_UNIT = 2.0 ** -24
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_END = np.uint8(32)
_CLOSES = np.zeros(256, bool)
_CLOSES[[ord(c) for c in ".!?"]] = True


@dataclass
class ToxicityModel:
    """Weight per hashed letter triple, and the logistic curve from a text's worst stretch to a probability."""

    weights: np.ndarray
    slope: float
    intercept: float


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts; starts and ends in them of every stretch; each text's first stretch.

    A stretch is a word, or neighbouring words of one sentence with at most
    ``REACH`` letters together. Sentences end at a line feed and at a word whose last character is one of ``.!?``.
    """
    low = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    lines = np.append(0, np.cumsum(data == 10))[starts]
    sentence = lines + np.append(0, np.cumsum(_CLOSES[data[ends - 1]]))[:-1] + rows_of(firsts)
    letter = _LETTER[low]
    before = np.append(0, np.cumsum(letter))
    starts, ends = before[starts], before[ends]
    spelled = ends > starts
    firsts = np.append(0, np.cumsum(spelled))[firsts]
    starts, ends, sentence = starts[spelled], ends[spelled], sentence[spelled]
    at = np.arange(len(starts))
    found, last = [(at, ends)], at
    while len(at):
        fits = last + 1 < len(starts)
        at, last = at[fits], last[fits] + 1
        fits = (ends[last] - starts[at] <= REACH) & (sentence[last] == sentence[at])
        at, last = at[fits], last[fits]
        found.append((at, ends[last]))
    word = np.concatenate([w for w, _ in found])
    order = np.argsort(word, kind="stable")
    return low[letter], starts[word[order]], np.concatenate([e for _, e in found])[order], np.searchsorted(word[order], firsts)


def _slots(one: np.ndarray, two: np.ndarray, three: np.ndarray) -> np.ndarray:
    """The hashed slots of letter triples."""
    triple = (one.astype(np.uint32) << np.uint32(16)) | (two.astype(np.uint32) << np.uint32(8)) | three
    return ((triple * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def _scores(weights: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The machine's value of every stretch; -1 for those below ``SHORTEST``."""
    total, norm, sizes = np.zeros(len(starts), np.int64), np.zeros(len(starts)), ends - starts
    for a, b in GAPS:
        value = DECAY ** (a + b - 2)
        weight = np.rint(weights * (value / _UNIT)).astype(np.int64)
        n = max(0, len(letters) - a - b)
        sums = np.append(0, np.cumsum(weight[_slots(letters[:n], letters[a:a + n], letters[a + b:])]))
        held = np.flatnonzero(sizes >= a + b)
        s, e = starts[held], ends[held]
        total[held] += (sums[e - a - b] - sums[s] + weight[_slots(_END, letters[s + a - 1], letters[s + a + b - 1])]
                        + weight[_slots(letters[e - a - b], letters[e - b], _END)])
        norm[held] += (e - s - a - b + 2) * value ** 2
    return np.where(sizes < SHORTEST, -1.0, total * _UNIT / np.sqrt(np.maximum(norm, 1e-9)))


def _worst(scores: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and value of each text's highest score; -1 and -1.0 for texts without words."""
    at, value = np.full(len(firsts) - 1, -1), np.full(len(firsts) - 1, -1.0)
    held = np.flatnonzero(np.diff(firsts) > 0)
    if len(held):
        value[held] = np.maximum.reduceat(scores, firsts[held])
        top = np.flatnonzero(scores == value[rows_of(firsts)])
        at[rows_of(firsts)[top[::-1]]] = top[::-1]
    return at, value


def worst_stretch(weights: np.ndarray, text: Column | str) -> Column:
    """The letters of a text's most toxic stretch and their value; empty and -1 for a text without letters."""

    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            letters_of, value_of = [], []
            for _, data, offsets in blocks(column):
                letters, starts, ends, firsts = _stretches(data, offsets)
                at, value = _worst(_scores(weights, letters, starts, ends), firsts)
                letters_of += [letters[starts[k]:ends[k]].tobytes() if k >= 0 else b"" for k in at]
                value_of.append(value)
            yield pa.StructArray.from_arrays([pa.array(letters_of, pa.binary()), pa.array(np.concatenate(value_of or [np.zeros(0)]))],
                                             ["letters", "value"])

    return F.arrow_udf(find, "letters binary, value double")(text)


def _vectors(strings: list[bytes]) -> np.ndarray:
    """Unit triple vectors, one row per string of letters."""
    letters = np.frombuffer(b"".join(b" " + s + b" " for s in strings), np.uint8)
    sizes = np.array([len(s) + 2 for s in strings])
    row, left = np.repeat(np.arange(len(strings)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    out = np.zeros((len(strings), WIDTH), np.float32)
    for a, b in GAPS:
        at = np.flatnonzero(left > a + b)
        at = at[(letters[at] != _END) | (letters[at + a + b] != _END)]
        np.add.at(out, (row[at], _slots(letters[at], letters[at + a], letters[at + a + b])), DECAY ** (a + b - 2))
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


def _train(strings: list[bytes], toxic: np.ndarray, landmarks: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss on the stretches' Nystroem vectors, folded into triple weights."""
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
    used = np.flatnonzero(landmarks.any(0))
    known = landmarks[:, used].T
    kernel = np.vstack([_vectors(strings[k:k + 256])[:, used] @ known for k in range(0, len(strings), 256)])
    x = kernel @ whiten
    y = np.where(toxic, 1.0, -1.0)
    c = cost * np.where(toxic, (~toxic).sum() / max(1, toxic.sum()), 1.0)
    w, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(30):  # Newton steps: least squares on the stretches inside the margin
        xa = x[active] * c[active, None]
        w = np.linalg.solve(np.eye(x.shape[1]) + xa.T @ x[active], xa.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return ((whiten @ w) @ landmarks).astype(np.float64)


def _fit(strings: dict[bytes, bool], landmarks: int) -> np.ndarray:
    """Triple weights from strings of letters marked as toxic or not; the first of each kind are the landmarks."""
    names, marks = list(strings), np.array(list(strings.values()), bool)
    if not marks.any() or marks.all():
        return np.zeros(WIDTH)
    chosen = [s for mark in (True, False) for s in [x for x, m in zip(names, marks) if m == mark][:landmarks // 2]]
    return _train(names, marks, _vectors(chosen))


def _curve(values: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic slope and intercept (Platt's method), as if ``share`` of the texts were toxic."""
    n1, n0 = max(1, toxic.sum()), max(1, (~toxic).sum())
    goal = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(toxic, share / n1, (1 - share) / n0) * len(toxic)
    x, w = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - goal)) + 1e-3 * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(max(w[0], 0.0)), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
                 sample_per_class: int = 1500, landmarks: int = 512, seeds: int = 1000, rounds: int = 3) -> ToxicityModel:
    """Train on the sentences of labelled documents (label 1 or 0; rows with a NULL label or id are not used).

    At most ``sample_per_class`` documents of each class are read, drawn by a
    hash of their id. Every sentence of a clean text is clean; of a toxic text
    only the worst is known to be toxic. Training therefore alternates between
    finding the worst stretch of each text, which Spark does, and separating
    those of toxic texts from those of clean ones. Only these stretches and
    twice ``seeds`` single words to begin with reach the driver. Without toxic labels every text gets a score near 0.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("doc_id"), (F.col(label) == 1).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return ToxicityModel(np.zeros(WIDTH), 0.0, 5.0 if sizes.get(True) else -5.0)
    share = sizes[True] / sum(sizes.values())
    drawn = known.where("toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class).unionAll(
        known.where("not toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = settled(texts.join(F.broadcast(drawn), "doc_id").withColumn(  # one third is held back for the curve
        "held_back", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(3)) == 0), "toxicity-sample")

    # First guess: words that more toxic than clean texts hold, in units of their standard error, against the commonest others.
    taught = sample.where("not held_back")
    n, n_bad = taught.agg(F.count("*"), F.count_if("toxic")).first()
    plain = F.regexp_replace(F.translate("text", ascii_uppercase, ascii_lowercase), r"[\x00-\x7F&&[^a-z\x20\x09-\x0D]]+", "")
    held = taught.select("toxic", F.explode(F.array_distinct(F.split(plain, r"[\x20\x09-\x0D]+"))).alias("word")).where(
        F.octet_length("word") >= SHORTEST)
    words = held.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count("*").alias("n")).withColumn(
        "excess", (F.col("bad") - F.col("n") * (n_bad / max(1, n))) / F.sqrt(F.col("n") * (n_bad / max(1, n)) + 1))
    strings = {r["word"].encode(): True for r in words.where(F.col("excess") >= 3).orderBy(F.desc("excess"), "word").limit(seeds).collect()}
    strings |= {r["word"].encode(): False for r in words.where(F.col("excess") < 1).orderBy(F.desc("n"), "word").limit(seeds).collect()}
    weights = _fit(strings, landmarks)

    def worst() -> list:
        found = sample.select("doc_id", "toxic", "held_back", worst_stretch(weights, "text").alias("worst"))
        return found.select("toxic", "held_back", "worst.*", "doc_id").orderBy("doc_id", "letters").collect()  # one short row per drawn document

    for _ in range(rounds):
        for r in worst():
            if r["value"] > -1 and not r["held_back"]:  # a stretch that a clean text holds is clean
                strings[bytes(r["letters"])] = r["toxic"] and strings.get(bytes(r["letters"]), True)
        weights = _fit(strings, landmarks)
    curve = [r for r in worst() if r["held_back"]]
    return ToxicityModel(weights, *_curve(np.array([r["value"] for r in curve]), np.array([r["toxic"] for r in curve], bool), share))


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Probability that a text is toxic, from 0 to 1; a text that is NULL or has no letters scores lowest."""
    return 1 / (1 + F.exp(-(worst_stretch(model.weights, text).getField("value") * model.slope + model.intercept)))
