"""Comma-separated list columns.

The catalog packs lists (genres, directors, writers, professions, known-for ids)
into text.  They are split literally: no trimming, empty elements kept, repeats
kept, and a NULL list gives no elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_list(column: Column | str) -> Column:
    """Split a comma-separated text column into an array, exactly as written."""
    col = F.col(column) if isinstance(column, str) else column
    return F.split(col, ",", -1)


def posexplode_list(df: DataFrame, list_col: str, alias: str, *keep: str,
                    position: str = "position") -> DataFrame:
    """One row per element of ``list_col`` with its 1-based place in ``position``."""
    return (df.select(*keep, F.posexplode(split_list(list_col)).alias("_pos", alias))
              .withColumn(position, (F.col("_pos") + 1).cast("int"))
              .drop("_pos"))


def distinct_elements(column: Column | str, drop_empty: bool = False) -> Column:
    """The distinct elements of a list column, sorted in code-point order."""
    arr = F.array_distinct(split_list(column))
    if drop_empty:
        arr = F.array_remove(arr, "")
    return F.array_sort(arr)


def ordered_pairs(sorted_array: Column, left: str, right: str) -> Column:
    """All pairs (a, b) with a before b in a sorted array of distinct elements.

    Pairs are formed inside one row's array (whose size is bounded by the list),
    never across rows.
    """
    return F.flatten(F.transform(
        sorted_array,
        lambda a, i: F.transform(
            F.slice(sorted_array, i + 2, F.greatest(F.size(sorted_array) - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias(left), b.alias(right)))))
