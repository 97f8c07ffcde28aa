import random
import uuid

import pytest

from quarry.llm import repeats
from quarry.llm.repeats import remove_repeats
from tests.llm.rows import documents, odd_texts, prose


def plain_repeats(texts, length):
    """Removed ranges and kept bytes, from a dictionary of all strings."""
    first = {}
    raw = [(t or "").encode() for t in texts]
    for k, r in enumerate(raw):
        for s in range(len(r) - length + 1):
            first.setdefault(r[s:s + length], k)
    out = []
    for k, r in enumerate(raw):
        gone = bytearray(len(r))
        for s in range(len(r) - length + 1):
            if first[r[s:s + length]] < k:
                gone[s:s + length] = b"\x01" * length
        edges = [s for s in range(len(r) + 1) if (gone[s - 1] if s else 0) != (gone[s] if s < len(r) else 0)]
        out.append((k, len(r), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(r, gone) if not g)))
    return out


def rows(df):
    return sorted((r["doc_id"], r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in df.collect())


@pytest.mark.parametrize("sizes", [(1 << 25, 1 << 22, 1 << 18), (3000, 2000, 500)])
def test_removed_bytes_match_a_dictionary_of_strings(spark, monkeypatch, sizes):
    for name, value in zip(("PORTION", "PART", "BATCH"), sizes):
        monkeypatch.setattr(repeats, name, value)
    draw = random.Random(1)
    passages = [prose(draw, 12, "fr") for _ in range(6)]
    texts = [t for t in odd_texts() if len(t or "") < 50_000]
    for _ in range(120):
        parts = [prose(draw, draw.randint(1, 40), "fr")] + draw.sample(passages, draw.randint(0, 2))
        draw.shuffle(parts)
        texts.append(" ".join(parts))
    texts += [texts[-1], texts[-1][3:], "x" * 200, "ab" * 90, ("line of made-up text that is repeated\n" * 9)]
    assert rows(remove_repeats(documents(spark, texts).repartition(4))) == plain_repeats(texts, 50)


def test_odd_ids(spark):
    text = "a made-up sentence that is certainly longer than fifty bytes"
    docs = spark.createDataFrame([(None, text, 1), (2, text, 2), (2, text, 3), (5, text + "!", 4)], "doc_id long, text string, size int")
    got = {(r["doc_id"], r["n_bytes"]): len(r["kept"]) for r in remove_repeats(docs).collect()}
    assert got == {(None, len(text)): 0, (2, len(text)): len(text), (5, len(text) + 1): 1}
    assert remove_repeats(docs.limit(0)).count() == 0
