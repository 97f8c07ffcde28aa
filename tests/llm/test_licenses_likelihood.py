import collections
import math
import os
import random
import re
import time

import numpy as np
import pytest

from quarry.llm import likelihood
from quarry.llm.licenses import NOTICES, find_notices
from quarry.llm.likelihood import _pieces, text_likelihoods
from tests.llm.rows import documents, odd_texts, prose


def plain_notices(text):
    """Licences found by looking at every window of a text."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    every = [" ".join(words[k:k + 5]) for k in range(len(words) - 4)]
    found = {}
    for name, wordings in NOTICES.items():
        for wording in wordings:
            own = re.findall(r"[^\W_]+", wording.lower())
            own = {" ".join(own[k:k + 5]) for k in range(len(own) - 4)}
            for start in range(0, len(every), len(own)):
                share = len(own & set(every[start:start + 2 * len(own)])) / len(own)
                if share >= 0.8:
                    found[name] = max(share, found.get(name, 0))
    return found


def test_notices_match_a_scan_of_all_windows(spark):
    draw = random.Random(1)
    wordings = [w for own in NOTICES.values() for w in own]
    texts = odd_texts()
    for k in range(150):
        notice = draw.choice([str.upper, str])(draw.choice(wordings)).split()
        for _ in range(draw.choice([0, 0, 1, 2, 4])):
            notice[draw.randrange(len(notice))] = "other"
        before, after = prose(draw, draw.randint(0, 60)), prose(draw, draw.randint(0, 60))
        texts.append(f"{before} {draw.choice([' ', '-', chr(10)]).join(notice)}{draw.choice(['.', ', ', '(', ' '])} {after}")
    got = {}
    for r in find_notices(documents(spark, texts)).collect():
        got.setdefault(r["doc_id"], {})[r["license"]] = r["containment"]
    assert got == {k: found for k, t in enumerate(texts) if (found := plain_notices(t))}
    assert len(got) > 60
    assert find_notices(documents(spark, texts), {}).count() == 0 and find_notices(documents(spark, [])).count() == 0


def test_notices_as_people_write_them(spark):
    texts = {"Released under the MIT License": "MIT", "Released under the MIT License, see below": "MIT", "(Licensed under CC BY-NC 4.0)": "CC-BY-NC-4.0",
             'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache-2.0",
             "MIT License\n\n# " + "\n# ".join(NOTICES["MIT"][2].split("\n")) + ":\n\nThe above copyright notice": "MIT", "the MIT License is short": None}
    got = {r["doc_id"]: r["license"] for r in find_notices(documents(spark, list(texts))).collect()}
    assert [got.get(k) for k in range(len(texts))] == list(texts.values())


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("held", [1 << 17, 5])
def test_scores_match_plain_counts_and_all_segmentations(spark, monkeypatch, held):
    monkeypatch.setattr(likelihood, "HELD_WORDS", held)
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "piece_bpe_32k.model")
    draw = random.Random(2)
    texts = [t for t in odd_texts() if len(t or "") < 1000] + [prose(draw, draw.randint(1, 50)) for _ in range(50)]
    texts += ["".join(draw.choices("theandingé漢", k=k)) for k in (40, 55, 60)]
    docs = documents(spark, texts)
    train = [k for k in range(len(texts)) if k % 3]
    got = {r["doc_id"]: r for r in text_likelihoods(docs, docs.where("doc_id % 3 <> 0"), path).collect()}
    assert len(got) == len(texts)

    tokens = [lower(t).encode().split() + ["end"] for t in texts]  # bytes.split cuts at the same six characters
    count = collections.Counter(w for k in train for w in tokens[k])
    n, v = sum(count.values()), len(count)
    model, spelled = _pieces(path)
    used = collections.Counter(p for k in train for w in tokens[k][:-1] for p in model.encode(w.decode()))
    mass = collections.Counter({bytes([b]): 1 for b in range(256)})
    for k, piece in enumerate(spelled):
        if piece:
            mass[piece] += used[k] + 1
    total = sum(mass.values()) + len(train) + 1

    def word(w):  # sum over all segmentations
        alpha = [1.0] + [0.0] * len(w)
        for end in range(1, len(w) + 1):
            alpha[end] = sum(alpha[s] * mass[w[s:end]] / total for s in range(end) if w[s:end] in mass)
        return math.log10(alpha[-1])

    for k, ts in enumerate(tokens):
        r = got[k]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ts), sum(count[t] > 0 for t in ts), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[t] + 1) / (n + v + 1)) for t in ts))
        assert r["score"] == pytest.approx(sum(word(b" " + t) for t in ts[:-1]) + math.log10((len(train) + 1) / total))


def test_text_without_spaces_costs_little_more():
    model, spelled = _pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lattice = likelihood._lattice(spelled, {}, 1)
    word = np.frombuffer("".join(random.Random(4).choices("的一是在有人我他这中大来上国", k=20_000)).encode(), np.uint8)
    began = time.time()
    score = likelihood._word_scores(lattice, word, np.array([0]), np.array([len(word)]))
    assert time.time() - began < 10 and np.isfinite(score).all()


def test_nothing_to_learn_from(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, ["a b", None])
    got = text_likelihoods(docs, docs.limit(0), path).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in got] == [(3, 0, 0), (1, 0, 0)]
