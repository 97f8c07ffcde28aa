"""Log-probability of texts under a subword lattice, and under plain word counts.

The lattice model takes the pieces of an existing subword vocabulary and how
often that vocabulary's tokenizer uses each of them in the training texts. A
word's probability is the sum over all ways to write it with pieces, found by
a forward recursion over its bytes; every single byte is a piece, so that no
word is impossible. A text is its words and one end mark.

Frequent words are counted in a table of fixed size that every task holds. A
rare word of a text is looked up by a join, so the vocabulary may grow with
the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import LOWER, blocks, mixed, prefix_sums, range_hashes, rows_of, settled, word_spans

#: Frequent words that every task holds at most; the others are joined.
HELD_WORDS = 1 << 17
#: Words of more bytes than this are scored one by one.
LONG_WORD = 48
#: Key of the end mark among the words.
END = int(mixed(np.array([1], np.uint64)).view(np.int64)[0])


@dataclass
class Lattice:
    """Sorted hashes of the pieces, their natural log-probabilities, the longest piece, and the end mark's log-probability."""

    keys: np.ndarray
    log_p: np.ndarray
    longest: int
    end: float


def _pieces(path: str):
    """The vocabulary's tokenizer, and the bytes of each piece; a space stands for the beginning of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spell = lambda k: bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
    return model, [b"" if model.is_control(k) or model.is_unknown(k) else spell(k) for k in range(model.vocab_size())]


def _distinct(data: np.ndarray, offsets: np.ndarray):
    """Lower-cased bytes and word hashes of a block; each distinct hash with one place where the word stands."""
    low = LOWER[data]
    starts, ends, firsts = word_spans(low, offsets)
    codes, keys = pd.factorize(range_hashes(prefix_sums(low), starts, ends))
    example = np.empty(len(keys), np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    return low, firsts, codes, keys, starts[example], ends[example]


def _count(piece_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of each word, and of each piece in the tokenizer's own segmentation (``piece`` true)."""
        model, spelled = _pieces(piece_file)
        pieces, texts = np.zeros(len(spelled), np.int64), 0
        for batch in batches:
            for _, data, offsets in blocks(batch.column(0), 1 << 21):
                low, _, codes, keys, starts, ends = _distinct(data, offsets)
                n = np.bincount(codes, minlength=len(keys))
                text = low.tobytes()
                words = [text[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist())]
                used = model.encode(words, num_threads=1) if words else []
                sizes = np.fromiter(map(len, used), np.int64, len(used))
                flat = np.fromiter((p for word in used for p in word), np.int64, int(sizes.sum()))
                pieces += np.bincount(flat, np.repeat(n, sizes), len(pieces)).astype(np.int64)
                texts += len(offsets) - 1
                yield pa.RecordBatch.from_pydict({"piece": np.zeros(len(keys), bool), "key": keys.view(np.int64), "n": n})
        yield pa.RecordBatch.from_pydict({"piece": np.append(False, np.ones(len(pieces), bool)),
                                          "key": np.append(END, np.arange(len(pieces))), "n": np.append(texts, pieces)})
    return count


def _lattice(spelled: list[bytes], counts: dict[int, int], texts: int) -> Lattice:
    """Add-one estimates; pieces that spell the same bytes add up."""
    total: dict[bytes, int] = {bytes([b]): 1 for b in range(256)}
    for k, piece in enumerate(spelled):
        if piece:
            total[piece] = total.get(piece, 0) + counts.get(k, 0) + 1
    data = np.frombuffer(b"".join(total), np.uint8)
    ends = np.cumsum([len(p) for p in total])
    keys = range_hashes(prefix_sums(data), ends - [len(p) for p in total], ends)
    n = np.fromiter(total.values(), np.float64)
    order = np.argsort(keys)
    everything = np.log(n.sum() + texts + 1)
    return Lattice(keys[order], (np.log(n) - everything)[order], max(map(len, total)), float(np.log(texts + 1) - everything))


def word_log_probability(lattice: Lattice, words: np.ndarray) -> np.ndarray:
    """Natural log of the summed probability of all segmentations, for words of equal length (one row of bytes each)."""
    rows, length = words.shape
    flat = prefix_sums(words.reshape(-1))
    begin = np.arange(rows) * length
    seen = np.zeros(1 << 16, bool)
    seen[lattice.keys >> np.uint64(48)] = True
    alpha = np.full((length + 1, rows), -np.inf)
    alpha[0] = 0.0
    for end in range(1, length + 1):
        for size in range(1, min(end, lattice.longest) + 1):
            hashes = range_hashes(flat, begin + end - size, begin + end)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(lattice.keys, hashes[maybe]), len(lattice.keys) - 1)
            hit = lattice.keys[at] == hashes[maybe]
            row = maybe[hit]
            alpha[end, row] = np.logaddexp(alpha[end, row], alpha[end - size, row] + lattice.log_p[at[hit]])
    return alpha[length]


def long_word_log_probability(lattice: Lattice, word: np.ndarray) -> float:
    """The same for one long word: all its pieces of one length are looked up at once, and only those found are added up."""
    text, length, found = prefix_sums(word), len(word), []
    for size in range(1, min(length, lattice.longest) + 1):
        ends = np.arange(size, length + 1)
        hashes = range_hashes(text, ends - size, ends)
        at = np.minimum(np.searchsorted(lattice.keys, hashes), len(lattice.keys) - 1)
        hit = np.flatnonzero(lattice.keys[at] == hashes)
        found.append((ends[hit], np.full(len(hit), size), lattice.log_p[at[hit]]))
    ends, sizes, log_p = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(ends, kind="stable")
    begins, log_p, counts = (ends - sizes)[order].tolist(), log_p[order].tolist(), np.bincount(ends, minlength=length + 1).tolist()
    alpha, k = [0.0] * (length + 1), 0
    for end in range(1, length + 1):  # every byte is a piece, so none of the counts is 0
        ways = [alpha[begins[j]] + log_p[j] for j in range(k, k + counts[end])]
        best = max(ways)
        alpha[end] = best + math.log(sum(math.exp(w - best) for w in ways))
        k += counts[end]
    return alpha[length]


def _word_scores(lattice: Lattice, low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out, sizes = np.zeros(len(starts)), ends - starts
    for k in np.flatnonzero(sizes > LONG_WORD):
        out[k] = long_word_log_probability(lattice, np.append(np.uint8(32), low[starts[k]:ends[k]]))
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] <= LONG_WORD]
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for group in np.split(order, cuts) if len(order) else []:
        size = int(sizes[group[0]])
        for k in range(0, len(group), max(1, (1 << 19) // (size + 1))):
            part = group[k:k + max(1, (1 << 19) // (size + 1))]
            words = np.full((len(part), size + 1), 32, np.uint8)
            words[:, 1:] = low[starts[part][:, None] + np.arange(size)]
            out[part] = word_log_probability(lattice, words)
    return out


def text_likelihoods(docs: DataFrame, training: DataFrame, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every text of ``docs``, learned from the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end mark), ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (each
    token by its add-one share of the training tokens) and ``score`` (the
    lattice model). Words are lower-cased (A-Z).

    A NULL text counts as empty, which is only an end mark. Rows come out one
    for one as long as ids are unique; rows that share an id (NULL included)
    and all counts are still returned each. An empty training table leaves
    every word unknown. Other columns are not read.
    """
    counted = settled(training.select(F.col(text).cast("string").alias("text")).mapInArrow(_count(piece_file), "piece boolean, key long, n long")
                      .groupBy("piece", "key").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    words = counted.where("not piece").select("key", "n")
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pieces = {r["key"]: r["n"] for r in counted.where("piece").collect()}
    often = F.floor(16 * F.log2("n"))
    least = words.groupBy(often.alias("often")).count().orderBy(F.desc("often")).toPandas()  # at most 16 rows per doubling of a count
    fit = least["often"][least["count"].cumsum() <= HELD_WORDS]
    held = words.where(often >= int(fit.min()) if len(fit) else F.lit(False)).toPandas().sort_values("key")  # bounded by HELD_WORDS
    held_keys, held_n = np.append(held["key"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(held["n"].to_numpy(np.int64), 0)
    n_texts = words.where(F.col("key") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    lattice = _lattice(_pieces(piece_file)[1], pieces, n_texts)
    end_n, everything = n_texts, float(np.log10(n_train + n_distinct + 1))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: tokens, known tokens and log10(count + 1) summed over held words, lattice score, and its other words."""
        for batch in batches:
            for first, data, offsets in blocks(batch.column(1), 1 << 21):
                low, firsts, codes, keys, starts, ends = _distinct(data, offsets)
                rows, row, signed = len(offsets) - 1, rows_of(firsts), keys.view(np.int64)
                at = np.searchsorted(held_keys[:-1], signed)
                found = held_keys[at] == signed
                n = np.where(found, held_n[at], 0)
                total = lambda each: np.bincount(row, each[codes], rows) if len(codes) else np.zeros(rows)
                rare = ~found[codes]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), pa.array(np.diff(firsts) + 1),
                    pa.array((total((n > 0).astype(float)) + (end_n > 0)).astype(np.int64)),
                    pa.array(total(np.log10(n + 1.0)) + np.log10(end_n + 1.0)),
                    pa.array((total(_word_scores(lattice, low, starts, ends)) + lattice.end) / np.log(10)),
                    pa.ListArray.from_arrays(np.append(0, np.cumsum(np.bincount(row[rare], minlength=rows))).astype(np.int32), signed[codes[rare]])],
                    ["doc_id", "n_tokens", "n_held", "held_sum", "score", "others"])

    scored = settled(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_held long, held_sum double, score double, others array<long>"), "word-scores")
    scored = scored.withColumn("row", F.xxhash64("doc_id", "others", "score"))
    others = scored.select("row", F.explode("others").alias("key")).groupBy("row", "key").count().join(words, "key").groupBy("row").agg(
        F.sum("count").alias("known"), F.sum(F.col("count") * F.log10(F.col("n") + 1.0)).alias("sum"), F.count("*").alias("n"))
    copies = scored.groupBy("row").agg(F.count("*").alias("copies"))
    joined = scored.join(others.join(copies, "row"), "row", "left")
    share = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_held") + F.round(share("known"))).cast("long").alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("held_sum") + share("sum") - F.col("n_tokens") * F.lit(everything)).alias("base_score"), "score")
