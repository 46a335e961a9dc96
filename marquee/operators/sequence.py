"""Previous-row lookups along a time order, split so that hot keys spread out.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task; a
key holding a large share of the data (one title in a refresh feed) then runs on
one core.  :func:`previous_values` partitions by (key, time bucket) instead: each
bucket finds its own previous rows, and only the first row of a bucket needs the
last row of the key's preceding non-empty bucket, which comes from a table with
one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_values(df: DataFrame, key: Sequence[str], order: str, values: Sequence[str],
                    bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row of the same key in ``order``.

    ``order`` must be unique within a key and ``bucket`` a coarsening of it (for a
    timestamp, its hour or day).  The first row of each key gets NULLs.
    """
    key = list(key)
    staged = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*key, "_bucket").orderBy(order)
    local = staged.select("*", F.row_number().over(inside).alias("_rn"),
                          *[F.lag(v).over(inside).alias(f"_lag_{v}") for v in values])
    lasts = staged.groupBy(*key, "_bucket").agg(
        F.max_by(F.struct(*values), F.col(order)).alias("_last"))
    carried = lasts.select(*key, "_bucket",
                           F.lag("_last").over(Window.partitionBy(*key).orderBy("_bucket"))
                           .alias("_carry"))
    joined = local.join(carried, [*key, "_bucket"], "inner")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}"))
          .alias(prefix + v) for v in values])
