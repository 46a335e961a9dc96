"""Ranking operators.

Per-group top-k uses ``rank``/``row_number`` followed by a filter on a literal k, a
shape Catalyst turns into a ``WindowGroupLimit`` that trims each map partition
before the shuffle (for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
1000 by default).  A handful of groups (title types, days) can therefore hold
most rows without one task receiving them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rating_order() -> list[Column]:
    """Best first: rating then votes, both descending (NaN first, NULL last)."""
    return [F.col("averageRating").desc_nulls_last(), F.col("numVotes").desc_nulls_last()]


def window_rank(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Rank rows within each partition; ties share a rank and leave a gap."""
    spec = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(spec).cast("int"))


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` within each partition, ties kept (a group may give more)."""
    return window_rank(df, partition, order, name).where(F.col(name) <= F.lit(k))


def first_n_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
                      name: str = "position") -> DataFrame:
    """The first ``n`` rows of each partition under a total order, numbered from 1."""
    spec = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(spec).cast("int")).where(F.col(name) <= F.lit(n))


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str | None = None) -> DataFrame:
    """First ``n`` rows of a global order (planned as ``TakeOrderedAndProject``).

    With ``position`` set, the rows are numbered 1..n in that order; the numbering
    runs over the n kept rows only.
    """
    limited = df.orderBy(*order).limit(n)
    if position is None:
        return limited
    return limited.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
