"""Names compared without case and accents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_name(col: Column | str) -> Column:
    """The text decomposed, without nonspacing marks, in lower case; white space, hyphens and apostrophes stay.

    Spark's own collations also equate some letter pairs, such as ß and ss, so they would join different names.
    """
    def plain(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else "".join(
            c for c in unicodedata.normalize("NFD", n) if unicodedata.category(c) != "Mn").lower())

    return F.pandas_udf(plain, "string")(col)
