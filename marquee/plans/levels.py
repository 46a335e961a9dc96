"""Rating levels: the days on which a title's rating moved and stayed moved."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.feed import daily_rating_snapshots
from marquee.sources.catalog import read_table

# What one more level costs, in squared tenths of a rating point.
LEVEL_COST = 10.0
# Splits whose costs differ by less count as equally good.
TOLERANCE = 1e-6


def level_starts(values: np.ndarray, level_cost: float = LEVEL_COST) -> list[int]:
    """Where the levels of a series begin, for the cheapest split into levels.

    A split costs the squared distance of every value from its level's mean, plus
    ``level_cost`` per level.  Of equally cheap splits, those with the fewest levels win, and
    then the one whose levels begin earlier.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    # Cheapest cost of what begins at each place, its number of levels, and where the next one begins.
    cost, levels, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n, dtype=int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total * total / (ends - start) + level_cost + cost[ends]
        good = np.flatnonzero(costs <= costs.min() + TOLERANCE)
        best = good[levels[ends[good]].argmin()]
        cost[start], levels[start], following[start] = costs.min(), levels[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for tconst, series in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            values = np.array([one["value"] for one in series], dtype=float)
            starts = level_starts(values)
            means = [float(part.mean()) / 10 for part in np.split(values, starts[1:])]
            rows += [(tconst, series[start]["day"], before, after)
                     for start, before, after in zip(starts[1:], means, means[1:])]
        columns = zip(*rows) if rows else [[]] * 4
        kinds = [pa.string(), pa.date32(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                         names=["tconst", "day", "previousLevel", "newLevel"])


def rating_change_points(updates: DataFrame) -> DataFrame:
    """The first day of every new rating level of a title, with the level before and after.

    A title has at most one value per day, so its series stays short however often it is
    refreshed.  Titles whose rating never changes are left out before any series is split.
    """
    value = F.round(F.col("averageRating").cast("double") * 10).cast("int").alias("value")
    series = (daily_rating_snapshots(updates).groupBy("tconst")
              .agg(F.array_sort(F.collect_list(F.struct("day", value))).alias("series"))
              .where("array_min(series.value) < array_max(series.value)"))
    return series.mapInArrow(_changes, "tconst string, day date, previousLevel double, newLevel double")


def rating_change_points_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_change_points(read_table(spark, root, "rating_updates"))
