import collections
import random
import re

import pytest

from quarry.llm import spelling
from quarry.llm.spelling import spelling_variants
from tests.llm.rows import documents, odd_texts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    n = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if c >= 3 and len(w) >= 5}
    near = {w: sorted((x for x in n if one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("part", [1000, 7])
def test_variants_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "TASK", 200)
    draw = random.Random(part)
    stems = ["".join(draw.choices("aabcdéÿÀ", k=draw.randint(5, 9))) for _ in range(40)] + ["aaaaa", "aaaaaa", "x" * 3000, "x" * 3001]
    texts = odd_texts()
    for stem in stems:
        for _ in range(12):
            k = draw.randrange(len(stem))
            word = draw.choice([stem, stem[:k] + stem[k + 1:], stem[:k] + draw.choice("abé") + stem[k:], stem[:k] + "b" + stem[k + 1:], stem.upper()])
            texts.append(f"{word}-" * draw.choice([1, 3, 4, 8, 20]))
    got = sorted(map(tuple, spelling_variants(documents(spark, texts).repartition(3)).collect()))
    assert got == plain_variants(texts)
    assert any(r[1] and r[2] != r[1] for r in got)  # a chain of forms


def test_no_words(spark):
    assert spelling_variants(documents(spark, [None, "", "one two"])).count() == 0
    assert spelling_variants(documents(spark, ["x"]).limit(0)).count() == 0
