"""Licence notices in documents, found by MinHash and confirmed by exact containment.

Texts are cut into overlapping windows twice as long as a notice, each half a
window after the last, so that a copy of the notice lies whole in one of them
and makes up at least half of it. Windows and notices get ``BANDS`` MinHash
values of their five-word sequences; one equal value retrieves a notice. A
whole copy is then missed with probability 2 ** -BANDS, and one that keeps
four fifths of its sequences less than once in a thousand times. What is
retrieved counts only if the window really holds enough of the notice's
sequences.

Only texts that hold one of a notice's long words are cut into windows. These
words are chosen so that no text without them can hold enough of its sequences.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 16

#: Wordings by which works state or grant their licence: short statements, file headers and the grants of full licence texts.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
        is furnished to do so, subject to the following conditions""",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "ISC": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "Zlib": (
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
        damages arising from the use of this software.""",
    ),
}


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _sequences(words: list[str]) -> list[str]:
    return [" ".join(words[k:k + SHINGLE]) for k in range(max(1, len(words) - SHINGLE + 1))]


def _anchors(sequences: list[str], contained: float) -> set[str]:
    """Long words of which every text that holds the share ``contained`` of the sequences has one."""
    distinct = sorted(set(sequences), key=lambda s: (-max(map(len, s.split(" "))), s))
    missing = int((1 - contained) * len(distinct) + 1e-9)  # so many sequences may be gone
    return {max(s.split(" "), key=lambda w: (len(w), w)) for s in distinct[:missing + 1]}


def _values(sequences: Column) -> Column:
    """The MinHash values of an array of sequences, as an array of (band, value)."""
    return F.array(*[F.struct(F.lit(b).alias("band"), F.array_min(F.transform(sequences, lambda s: F.xxhash64(s, F.lit(b)))).alias("value"))
                     for b in range(BANDS)])


def find_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, contained: float = 0.8,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents and the licences that they state: ``doc_id``, ``license``, ``containment`` (largest share of a
    notice's distinct five-word sequences found in one window), ``windows`` (in which it was found) and
    ``first_word`` (place of the first such window).

    Only letters and digits matter, not their case nor anything between them. A
    notice needs at least five words. A NULL or empty text holds none. Repeated
    rows are one document; rows with a NULL id are treated as one document as
    well. Other columns are not read. ``notices`` holds the wordings of each
    licence, a small table of fixed texts that every task holds.
    """
    spark = docs.sparkSession
    words = [(name, _plain_words(t)) for name, texts in notices.items() for t in texts]
    known = [(name, _sequences(w)) for name, w in words if len(w) >= SHINGLE]
    anchors = sorted(set().union(*(_anchors(s, contained) for _, s in known)))
    schema = "license string, sequences array<string>"
    templates = spark.createDataFrame([(name, sorted(set(s))) for name, s in known], schema).withColumn("length", F.size("sequences"))
    lengths = sorted({len(set(s)) for _, s in known})

    plain = F.regexp_replace(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+", " ")
    held = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).where(
        F.col("text").rlike("(?i)" + "|".join(map(re.escape, anchors)) if anchors else "$^"))
    split = held.select("doc_id", F.split(F.trim(plain), " ").alias("words"))
    sequences = split.where(F.size("words") >= SHINGLE).select("doc_id", F.transform(
        F.sequence(F.lit(1), F.size("words") - SHINGLE + 1), lambda k: F.array_join(F.slice("words", k, SHINGLE), " ")).alias("all"))
    size = F.col("length")
    windows = sequences.withColumn("length", F.explode(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"))).select(
        "doc_id", "all", "length", F.explode(F.sequence(F.lit(1), F.size("all"), size)).alias("start")).select(
        "doc_id", "length", "start", F.slice("all", F.col("start"), 2 * size).alias("window"))
    bands = windows.select("doc_id", "length", "start", "window", F.explode(_values(F.col("window"))).alias("hash"))
    wanted = templates.select("license", "sequences", "length", F.explode(_values(F.col("sequences"))).alias("hash"))
    share = F.size(F.array_intersect("window", "sequences")) / F.col("length")
    retrieved = bands.join(F.broadcast(wanted), ["length", "hash"]).withColumn("containment", share).where(F.col("containment") >= contained)
    return retrieved.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.countDistinct("start").alias("windows"), F.min("start").alias("first_word"))
