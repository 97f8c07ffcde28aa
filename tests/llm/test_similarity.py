import itertools
import random

import pytest

from quarry.llm import similarity
from quarry.llm.components import connected_components
from quarry.llm.similarity import drop_near_copies, near_copy_groups
from tests.llm.rows import WORD, colliding_words, documents, odd_texts, prose


def shingles(text, n):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return set(zip(*(words[k:] for k in range(n)))) if len(words) >= n else {tuple(words)} - {()}


def plain_groups(texts, percent, n_words):
    sets = [shingles(t, n_words) for t in texts]
    group = list(range(len(texts)))
    def find(k):
        while group[k] != k:
            k = group[k]
        return k
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            low, high = sorted((find(i), find(j)))
            group[high] = low
    return [(k, len(sets[k]), find(k)) for k in range(len(texts))]


def edited(draw, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        k = draw.randrange(len(words))
        words[k:k + 1] = draw.choice([[], [words[k], "xx"], ["yy%d" % draw.randrange(9)]])
    return " ".join(words)


@pytest.mark.parametrize("block,percent,n_words", [(1000, 90, 3), (12, 90, 3), (12, 80, 5)])
def test_groups_match_all_pairs(spark, monkeypatch, block, percent, n_words):
    monkeypatch.setattr(similarity, "BLOCK_DOCS", block)
    draw = random.Random(block)
    texts = odd_texts()
    for size in [3, 8, 11, 12, 14, 20, 21, 22, 23, 30, 45, 60, 100, 300]:
        base = prose(draw, size)
        texts += [base] + [edited(draw, base, draw.randint(0, 1 + size // 40)) for _ in range(14)]
    draw.shuffle(texts)
    got = sorted(map(tuple, near_copy_groups(documents(spark, texts).repartition(5), percent, n_words).collect()))
    assert got == plain_groups(texts, percent, n_words)


def test_boundary_follows_cost():
    assert similarity.boundary({12: 10_000}, 90) >= 12
    assert similarity.boundary({38: 10_000}, 90) < 38


def test_dropping_near_copies(spark):
    draw = random.Random(8)
    base = prose(draw, 200)
    rows = [(3, base, 1), (1, edited(draw, base, 1), 2), (None, base, 3), (7, None, 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    out = drop_near_copies(docs)
    assert out.columns == docs.columns
    assert {r["component_id"] for r in out.collect()} == {2, 3, 4, 5}
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    draw = random.Random(9)
    order = list(range(300))
    draw.shuffle(order)
    links = list(zip(order[:200], order[1:200])) + list(zip(order[200:], order[201:])) + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: min(part) for part in (order[:200], order[200:]) for k in part}


def test_long_documents_and_colliding_words(spark):
    draw = random.Random(10)
    long = prose(draw, 12_000)
    texts = [*colliding_words(), long, edited(draw, long, 40), prose(draw, 12_000), prose(draw, 9_000), edited(draw, long, 4000), prose(draw, 5000)]
    got = sorted(map(tuple, near_copy_groups(documents(spark, texts), 80, 5).collect()))
    assert got == plain_groups(texts, 80, 5)
    assert [r[2] for r in got[:4]] == [0, 1, 2, 2]
