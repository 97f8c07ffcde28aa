import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from quarry.llm import mixing
from quarry.llm.exact import drop_exact_copies, exact_groups
from quarry.llm.mixing import mix_sources, mixed_documents
from quarry.llm.packing import best_fit_decreasing, pack_documents
from tests.llm.rows import SCHEMA, WORD, documents, odd_texts, prose


def test_exact_groups_match_plain_grouping(spark):
    draw = random.Random(1)
    base = [prose(draw, 20) for _ in range(10)]
    texts = odd_texts() + [draw.choice(base).replace(" ", draw.choice([" ", "  ", "\n"])) for _ in range(200)]
    got = {r["doc_id"]: r for r in exact_groups(documents(spark, texts)).collect()}
    groups = collections.defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(k)
    assert len(got) == len(texts)
    for body, members in groups.items():
        keep = min(members, key=lambda k: (-len(texts[k] or ""), k))
        for k in members:
            r = got[k]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(members), k == keep)
            assert r["text_sha256"] == hashlib.sha256(body.encode()).hexdigest()


def test_dropping_exact_copies_keeps_columns_and_one_row_each(spark):
    rows = [(1, "a b", 5), (1, "a b", 5), (2, "ab", 6), (3, None, 7), (None, "", 8), (4, "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long").withColumnRenamed("kept", "text_sha256")
    out = drop_exact_copies(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "a b", 5), (3, None, 7), (4, "c", None)], key=repr)
    assert drop_exact_copies(docs.limit(0)).count() == 0


def test_mix_reaches_targets_and_repeats(spark):
    draw = random.Random(2)
    sources = [draw.choice(["a", "b", "b", "b", "c", None, "d"]) for _ in range(600)] + ["tiny"]
    texts = [prose(draw, draw.randint(1, 60)) for _ in range(600)] + ["one two three"]
    texts[5] = None
    docs = documents(spark, texts, sources=sources)
    rows = mix_sources(docs, (5, 2, 1)).collect()
    assert rows == mix_sources(docs.repartition(7), (5, 2, 1)).collect()  # reruns agree
    size = collections.Counter()
    for t, s in zip(texts, sources):
        size[s] += len(WORD.findall(t or ""))
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, capped = {}, set()
    while True:  # share what is left among the sources below their cap
        left = sum(size.values()) - sum(3 * size[s] for s in capped)
        free = [s for s in names if s not in capped]
        target = {s: 3.0 * size[s] if s in capped else left * weight[s] / sum(weight[x] for x in free) for s in names}
        over = {s for s in free if target[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    taken = collections.Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    for s in names:
        assert abs(taken[s] - target[s]) < 1
    assert [r["finish"] for r in rows if r["finish"] is not None] == sorted(r["finish"] for r in rows if r["finish"] is not None)
    copies = collections.Counter(r["doc_id"] for r in mixed_documents(docs, (5, 2, 1)).collect())
    assert all(copies[r["doc_id"]] == int(np.floor(r["taken"] / r["size"] + 0.5)) for r in rows if r["size"])


@pytest.mark.parametrize("packets", [1 << 20, 40, 7])
def test_mix_is_the_head_of_one_queue_of_packets(spark, monkeypatch, packets):
    monkeypatch.setattr(mixing, "PACKETS", packets)
    monkeypatch.setattr(mixing, "SLICE", 300)
    draw = random.Random(6)
    sources = [draw.choice("aabbbbc") for _ in range(150)] + ["c", None]
    rows = mix_sources(documents(spark, [prose(draw, draw.randint(0, 30)) for _ in range(150)] + [prose(draw, 700), "a few words"],
                                 sources=sources), (5, 2, 1)).collect()
    target = {r["source"]: r["target"] for r in rows}
    budget = sum(int(t) for t in target.values())
    queue = []
    for s in target:  # every source's documents in the order sent, three times over, in packets
        sent, step = 0, 1 + budget // packets
        for copy in range(3):
            for r in sorted((r for r in rows if r["source"] == s and r["size"]), key=lambda r: r["finish"]):
                for start in range(0, r["size"], step):
                    words = min(step, r["size"] - start)
                    sent += words
                    queue.append((sent / target[s], words, r["doc_id"]))
    taken, spent = collections.Counter(), 0
    for _, group in itertools.groupby(sorted(queue), key=lambda q: q[0]):
        group = list(group)
        spent += sum(words for _, words, _ in group)
        if spent > budget:
            break
        for _, words, k in group:
            taken[k] += words
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: taken[r["doc_id"]] for r in rows}


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty, (1,)).count() == 0 and mixed_documents(empty, (1,)).count() == 0
    assert [r["taken"] for r in mix_sources(documents(spark, [None, " "]), (1,)).collect()] == [0, 0]


def test_best_fit_decreasing_takes_the_tightest_window():
    draw = random.Random(3)
    lengths = [draw.randint(1, 100) for _ in range(400)] + [100, 100]
    window, offset, used = best_fit_decreasing(lengths, 100)
    room, expected = [], {}
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = [r for r in room if r >= lengths[k]]
        if fits:
            room[room.index(min(fits))] -= lengths[k]
        else:
            room.append(100 - lengths[k])
    assert used == len(room)
    filled = collections.defaultdict(list)
    for k in range(len(lengths)):
        filled[window[k]].append((offset[k], lengths[k]))
    for pieces in filled.values():
        at = 0
        for start, n in sorted(pieces):
            assert start == at
            at += n
        assert at <= 100


def test_packed_pieces_are_the_tokenizers_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    draw = random.Random(4)
    texts = odd_texts() + ["end<|endoftext|> here", "don't  we'll\n\n\nstop \n x", " \n\nwide  \n y"] + [prose(draw, 300, "fr") for _ in range(20)]
    pieces = pack_documents(documents(spark, texts).repartition(3), folder, size=256).collect()
    docs, windows = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        docs[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist()))
        windows[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["length"] == len(p["ids"]) // 4 > 0
    for k, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        assert [i for _, part in sorted(docs[k]) for i in part] == ids, repr(t)[:80]
    for parts in windows.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert zlib.crc32(b"") == 0 and pack_documents(documents(spark, []), folder).count() == 0
