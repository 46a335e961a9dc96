"""Text normalisation for duplicate and similarity checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: Column | str) -> Column:
    """Unicode NFKC, full case folding, trimmed, white-space runs collapsed to one space.

    Spark has no built-in NFKC or full case folding, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.  The UDF body
    only uses the standard library, and being a closure it is shipped to the
    Python workers by value, so executors need no copy of this package.
    """
    def normalize_batch(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(value: str) -> str:
            return " ".join(unicodedata.normalize("NFKC", value).casefold().split())

        return values.map(one, na_action="ignore")

    col = F.col(column) if isinstance(column, str) else column
    return F.pandas_udf(normalize_batch, "string")(col)
