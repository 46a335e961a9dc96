"""Forecasting vote counts from the refresh history.

Titles gain votes steadily, at much the same share of their votes per day.  That growth is
estimated over all titles at once; a title's own refreshes only say how high its line lies.
Averaging them all makes the forecast of a title with few votes much less noisy than its
latest count.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.feed import valid_updates
from marquee.session import cut_lineage
from marquee.sources.catalog import read_table

CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)
MICROS_PER_DAY = 24 * 3600 * 1e6


def vote_count_forecast(updates: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """The last vote count of each title after ``cutoff`` beside its forecast from before.

    Columns: tconst, forecastAt, actualVotes, predictedVotes, for titles with valid
    refreshes on both sides of the cutoff.  On a title's line, votes are
    level * (1 + growth * days since the cutoff).  All its history is summed up in one
    partially aggregated grouping, so a title with a large share of the feed is no burden.
    """
    rows = (valid_updates(updates, distinct=False).select("tconst", "numVotes", "updatedAt").distinct()
            .withColumn("day", (F.unix_micros("updatedAt") - int(cutoff.timestamp() * 1e6)) / MICROS_PER_DAY))
    history = {"refreshes": "count(1)", "votes": "sum(numVotes)", "days": "sum(day)",
               "firstVotes": "min_by(numVotes, day)", "firstDay": "min(day)",
               "lastVotes": "max_by(numVotes, day)", "lastDay": "max(day)"}
    titles = cut_lineage(rows.groupBy("tconst").agg(
        *[F.expr(f"{value} FILTER (WHERE day < 0)").alias(name) for name, value in history.items()],
        F.max("day").alias("forecastDay"), F.max("updatedAt").alias("forecastAt"),
        F.max_by("numVotes", "day").alias("actualVotes")).where("refreshes > 0"))
    growth = titles.select(F.try_divide(
        F.sum(F.col("lastVotes") - F.col("firstVotes")),
        F.sum(F.col("firstVotes") * F.col("lastDay") - F.col("lastVotes") * F.col("firstDay")))).first()[0] or 0.0
    # The history's votes over what they would be at level 1; a line that starts below zero says nothing.
    weight = F.col("refreshes") + growth * F.col("days")
    level = F.when(weight > 0.1 * F.col("refreshes"), F.col("votes") / weight).otherwise(F.col("lastVotes"))
    predicted = F.greatest(level * (1 + growth * F.col("forecastDay")), F.lit(0.0))
    return titles.where("forecastDay >= 0").select("tconst", "forecastAt", "actualVotes",
                                                   predicted.alias("predictedVotes"))


def vote_count_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_count_forecast(read_table(spark, root, "rating_updates"))
