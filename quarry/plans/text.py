"""Jobs over lines of plain-text files (``text_lines``: path, line_no, value).

Word statistics explode each line into words and count them with a grouped
aggregation; partial aggregation combines frequent words before the shuffle,
so a very common word or one huge file does not load a single task. Per-line
jobs are pure projections with array functions and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import text as T
from quarry.operators.ordering import global_position
from quarry.sources import read_lines, read_table
from quarry.streaming import jobs

LINES = "text_lines"


def _lines(spark, base):
    return read_table(spark, base, LINES)


def count_words(lines: DataFrame, col: str = "value", fold_case: bool = False, sep: str = " ") -> DataFrame:
    """(word, count) over every line; words are the non-empty pieces between separators."""
    text = F.lower(F.col(col)) if fold_case else F.col(col)
    return (lines.select(F.explode(T.words(text, sep)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Words split on single spaces, case and punctuation kept, with their counts."""
    return count_words(_lines(spark, base))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """The same count over plain-text files read line by line."""
    return count_words(read_lines(spark, path))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def word_count_folded(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased words split on single spaces with their counts."""
    return count_words(_lines(spark, base), fold_case=True)


# DuckDB lower-cases U+0130 to a plain i; Unicode default rules (and Spark) give i + U+0307.
WORD_COUNT_FOLDED_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(lower(replace(value, chr(304), 'i' || chr(775))), ' ')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def vocabulary_listing(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased words split on white space, with counts and alphabetical (code point) position."""
    counts = count_words(_lines(spark, base), fold_case=True, sep=T.WHITE_SPACE)
    return global_position(counts, [F.col("word")], "position").select(
        "word", "count", F.col("position").cast("int").alias("position"))


VOCABULARY_LISTING_SQL = """
SELECT word, count, CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS position FROM (
  SELECT word, count(*) AS count
  FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[ \\t\\n\\x0B\\f\\r\\xA0]+')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word)
"""


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased words, ties by word, with their rank."""
    top = word_count_folded(spark, base).orderBy(F.desc("count"), F.asc("word")).limit(k)
    # Only k rows reach this window, so one task ranking them is bounded by k.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("word"))).cast("int")
    return top.select("word", "count", rank.alias("rank"))


TOP_WORDS_SQL = """
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest(string_split(lower(replace(value, chr(304), 'i' || chr(775))), ' ')) AS word FROM text_lines)
  WHERE word <> '' GROUP BY word)
ORDER BY count DESC, word LIMIT 20
"""


def count_matching_tokens(spark: SparkSession, base: str, min_len: int = 3) -> DataFrame:
    """Per line, words of at least ``min_len`` characters starting and ending with the same character."""
    return _lines(spark, base).select("path", "line_no", T.count_matching_tokens("value", min_len).alias("n"))


COUNT_MATCHING_TOKENS_SQL = """
SELECT path, line_no, CAST(len(list_filter(string_split(value, ' '),
       lambda w: length(w) >= 3 AND left(w, 1) = right(w, 1))) AS INTEGER) AS n
FROM text_lines
"""


def collapse_adjacent_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per line, its words with consecutive repeats collapsed to one."""
    # The words are projected once so the per-element comparison reads a materialised array.
    words = _lines(spark, base).select("path", "line_no", T.words("value").alias("_w"))
    return words.select("path", "line_no", T.collapse_adjacent(F.col("_w")).alias("tokens"))


def count_overlapping_suffix(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """Per line, how often its last ``n`` characters occur earlier, overlaps included."""
    return _lines(spark, base).select("path", "line_no", T.count_overlapping_suffix("value", n).alias("n"))


COUNT_OVERLAPPING_SUFFIX_SQL = """
SELECT path, line_no, CAST(CASE WHEN length(value) > 2 THEN
  len(list_filter(range(1, length(value) - 1), lambda i: substring(value, i, 2) = right(value, 2))) ELSE 0 END AS INTEGER) AS n
FROM text_lines
"""


def replace_span(spark: SparkSession, base: str, start: str = "taru", end: str = "soru",
                 replacement: str = "good") -> DataFrame:
    """Per line, the span from the last ``start`` word to a later last ``end`` word becomes ``replacement``."""
    return _lines(spark, base).select("path", "line_no", T.replace_span("value", start, end, replacement).alias("value"))


def case_blind_line_search(spark: SparkSession, base: str, needle: str = "ÉTÉ") -> DataFrame:
    """Lines containing ``needle`` regardless of letter case (accents still matter)."""
    lines = _lines(spark, base)
    return lines.where(F.contains(F.lower("value"), F.lower(F.lit(needle)))).select("path", "line_no")


CASE_BLIND_LINE_SEARCH_SQL = """
SELECT path, line_no FROM text_lines WHERE contains(lower(replace(value, chr(304), 'i' || chr(775))), lower('ÉTÉ'))
"""


def word_count_stream(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Run the streaming word counts over the line files and return the kept counts table.

    A later call goes on where the last one stopped and reads only new files.
    """
    work = work_dir or jobs.work_dir_for(spark, "word_count_stream", base, LINES)
    jobs.word_counts(spark, jobs.arriving(base, LINES), work)
    return jobs.word_counts_table(spark, work).select("word", "count")
