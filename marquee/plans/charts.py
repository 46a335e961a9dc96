"""Weekly movie charts from the ratings as they stood in each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import is_number, utc_date
from marquee.operators.ranking import first_n_per_group
from marquee.plans.feed import valid_updates
from marquee.session import cut_lineage
from marquee.sources.catalog import load_catalog, read_table

STANDING = ["averageRating", "numVotes"]


def weekly_standings(titles: DataFrame, ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Ratings of movies with the week (its Monday) they hold from, and the week the next one replaces them.

    Ratings from the catalog's own table hold from the start, without a week.
    """
    last = F.max_by(F.struct(*STANDING), "updatedAt")
    refreshed = (valid_updates(updates, distinct=False)
                 .groupBy("tconst", F.trunc(utc_date("updatedAt"), "week").alias("since"))
                 .agg(last.alias("last")).select("tconst", "since", "last.*"))
    known = (ratings.where(is_number("averageRating") & F.col("numVotes").isNotNull())
                    .select("tconst", F.lit(None).cast("date").alias("since"), *STANDING))
    movies = titles.where("titleType = 'movie'").select("tconst", "primaryTitle")
    following = F.lead("since").over(Window.partitionBy("tconst").orderBy(F.col("since").asc_nulls_first()))
    return refreshed.unionByName(known).join(movies, "tconst").withColumn("until", following)


def weekly_movie_chart(titles: DataFrame, ratings: DataFrame, updates: DataFrame, min_votes: int = 1000,
                       places: int = 100) -> DataFrame:
    """The best movies of every week with a valid refresh, by vote-weighted rating.

    Each place tells the movie's place in the chart before, and on how many charts it has been.
    """
    standings = cut_lineage(weekly_standings(titles, ratings, updates))
    # One row per calendar week, so the list is short however large the feed.
    weeks = [row.week for row in valid_updates(updates, distinct=False)
             .select(F.trunc(utc_date("updatedAt"), "week").alias("week")).distinct().orderBy("week").collect()]
    charts = F.array(*[F.lit(week) for week in weeks]).cast("array<date>")
    holds = F.filter(charts, lambda week: (F.col("since").isNull() | (week >= F.col("since")))
                     & (F.col("until").isNull() | (week < F.col("until"))))
    standing = standings.withColumn("weekStart", F.explode(holds))
    means = standing.groupBy("weekStart").agg(F.avg(F.col("averageRating").cast("double")).alias("mean"))
    votes, own = F.col("numVotes").cast("double"), F.col("averageRating").cast("double")
    weighted = votes / (votes + min_votes) * own + min_votes / (votes + min_votes) * F.col("mean")
    eligible = (standing.where(F.col("numVotes") >= min_votes).join(F.broadcast(means), "weekStart")
                        .withColumn("weightedRating", weighted))
    best = first_n_per_group(eligible, ["weekStart"], [F.desc("weightedRating"), F.desc("numVotes"), F.asc("tconst")], places)
    in_order = Window.partitionBy("tconst").orderBy("weekStart")
    chart = F.array_position(charts, F.col("weekStart"))
    return (best.withColumn("chart", chart)
                .withColumn("previousPosition", F.when(F.lag("chart").over(in_order) == F.col("chart") - 1,
                                                       F.lag("position").over(in_order)))
                .withColumn("weeksOnChart", F.row_number().over(in_order))
                .select("weekStart", "position", "tconst", "primaryTitle", *STANDING, "weightedRating",
                        "previousPosition", "weeksOnChart"))


def weekly_movie_chart_job(spark: SparkSession, root: str) -> DataFrame:
    catalog = load_catalog(spark, root)
    return weekly_movie_chart(catalog.titles, catalog.ratings, read_table(spark, root, "rating_updates"))
