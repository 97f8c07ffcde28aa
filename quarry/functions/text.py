"""Text and array expressions.

All are compositions of built-in functions and higher-order array
functions, so they run inside whole-stage code generation with no Python.
Characters are Unicode code points, as in Spark's string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space separators for word listings: space, tab, line feed, vertical
# tab, form feed, carriage return and no-break space.
WHITE_SPACE = "[ \\t\\n\\u000B\\f\\r\\u00A0]+"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def words(col, sep: str = " ") -> Column:
    """Non-empty pieces of ``col`` split at every ``sep`` (a regex); empty pieces are dropped."""
    return F.filter(F.split(_c(col), sep), lambda w: w != "")


def count_matching_tokens(col, min_len: int = 3) -> Column:
    """Words of at least ``min_len`` characters whose first and last characters are equal."""
    return F.size(F.filter(words(col), lambda w: (F.length(w) >= min_len) & (F.left(w, F.lit(1)) == F.right(w, F.lit(1)))))


def collapse_adjacent(arr: Column) -> Column:
    """Drop every element equal to the one just before it (runs collapse to one element)."""
    return F.filter(arr, lambda x, i: (i == 0) | (x != F.element_at(arr, i)))


def count_overlapping_suffix(col, n: int = 2) -> Column:
    """Earlier occurrences (overlaps included) of the last ``n`` characters; 0 when shorter than ``n``.

    A zero-width lookahead for the quoted tail finds every start position,
    overlapping ones included, in one linear regex scan; the tail's own
    position is then subtracted.
    """
    c = _c(col)
    tail = F.right(c, F.lit(n))
    quoted = F.concat(F.lit("(?=\\Q"), F.replace(tail, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E)"))
    return F.when(F.length(c) > n, (F.regexp_count(c, quoted) - 1).cast("int")).otherwise(F.lit(0))


def replace_span(col, start: str, end: str, replacement: str) -> Column:
    """Replace the words from the last ``start`` to the last ``end`` (when in that order) by ``replacement``."""
    c = _c(col)
    ws = words(c)
    n = F.size(ws)
    s_rev = F.array_position(F.reverse(ws), start)
    e_rev = F.array_position(F.reverse(ws), end)
    s = n - s_rev + 1
    e = n - e_rev + 1
    replaced = F.array_join(F.concat(F.slice(ws, F.lit(1), s - 1), F.array(F.lit(replacement)),
                                     F.slice(ws, e + 1, F.greatest(n - e, F.lit(0)))), " ")
    return F.when((s_rev > 0) & (e_rev > 0) & (s < e), replaced).otherwise(c)


def keep_ends(col) -> Column:
    """First two and last two characters; the empty string below two characters."""
    c = _c(col)
    return F.when(F.length(c) < 2, F.lit("")).otherwise(F.concat(F.left(c, F.lit(2)), F.right(c, F.lit(2))))


def mask_repeats(col) -> Column:
    """Keep the first character and star every later copy of it (case-sensitive)."""
    c = _c(col)
    first = F.left(c, F.lit(1))
    return F.concat(first, F.replace(F.substring(c, 2, 2147483647), first, F.lit("*")))


def sort_pairs_by_last(arr: Column, first: str, last: str) -> Column:
    """Sort an array of (first, last) structs by ``last``, equal ``last`` kept in ``first`` order."""
    return F.transform(F.array_sort(F.transform(arr, lambda x: F.struct(x[last].alias("k"), x[first].alias("p")))),
                       lambda x: F.struct(x["p"].alias(first), x["k"].alias(last)))


def capped_label(n: Column, cap: int = 10, many: str = "many") -> Column:
    """The count as text below ``cap``, else ``many``."""
    return F.when(n < cap, n.cast("string")).otherwise(F.lit(many))
