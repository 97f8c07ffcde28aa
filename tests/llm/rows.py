"""Small document tables made up for the tests, with the odd rows every operator must take."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"en": "the and ing ion ent for tha nde wit".split(), "fr": "eau que les ent oir é ç aux ré".split(),
             "de": "ein sch ung der ie ß ver ö zu".split()}


def prose(draw: random.Random, words: int, lang: str = "en") -> str:
    """Made-up words of a language; every tenth ends a line."""
    parts = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)]
    return "".join(w + ("\n" if k % 10 == 9 else " ") for k, w in enumerate(parts)).strip()


def documents(spark, texts, langs=None, sources=None, first=0):
    """A documents table from texts (None allowed)."""
    n = len(texts)
    rows = [(first + k, t, (langs or ["en"] * n)[k], (sources or ["s"] * n)[k], len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """NULL, empty, white space only, one word, repeated rows, wide characters, control characters and one very long text."""
    draw = random.Random(5)
    long = prose(draw, 30_000)
    return [None, "", " \t\n\x0b\x0c\r", "word", "word", "wo rd", "a b  c\n\n　d", "###$$$ 1234 |", "é ß ñ 漢字 🙂 x",
            "the end\n\nthe end\n the end", "x" * 5000, long, long + " more", "a b", "A B", "\x00\x01 nul"]


def colliding_words() -> tuple[str, str]:
    """Two different words of 1,024 letters whose polynomial hashes modulo 2 ** 64 are equal for every base."""
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    return one, other
