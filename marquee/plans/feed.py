"""The rating refresh feed: validation, latest values, daily compaction and changes.

Feed rows carry a title's rating and vote count at an event time (``updatedAt``)
and arrive later (``loadedAt``).  One title can hold a large share of all rows, so
per-title work is done with partially aggregated ``groupBy`` (``max_by`` for the
newest row) or with bucketed previous-row lookups, never with a window over all
rows of one title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import utc_date
from marquee.operators.ranking import first_n_per_group, top_n
from marquee.operators.sequence import previous_values
from marquee.schemas import RATINGS
from marquee.session import fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import read_table

FEED_COLUMNS = ["tconst", "averageRating", "numVotes", "updatedAt", "loadedAt"]
REASONS = ("valid", "duplicate", "missing_rating", "bad_rating", "missing_votes", "bad_votes")
LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def value_reason() -> Column:
    """Why a feed row's values are rejected, or 'valid' (copies are judged separately)."""
    rating, votes = F.col("averageRating"), F.col("numVotes")
    return (F.when(rating.isNull(), "missing_rating")
             .when(F.isnan(rating) | (rating < F.lit(1.0)) | (rating > F.lit(10.0)), "bad_rating")
             .when(votes.isNull(), "missing_votes")
             .when(votes < 0, "bad_votes")
             .otherwise("valid"))


def classify_updates(updates: DataFrame) -> DataFrame:
    """Every feed row with its outcome: the first of a group of equal rows is judged on its
    values, every further copy is 'duplicate'.

    Copies are found by grouping on all columns (partially aggregated, and the
    event time in the key spreads a hot title over many tasks); the extra copies
    are re-expanded from the group's count, so no row identifier is needed.
    """
    groups = updates.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    firsts = groups.select(*FEED_COLUMNS, value_reason().alias("reason"))
    copies = (groups.where(F.col("_n") > 1)
                    .select(*FEED_COLUMNS, F.explode(F.array_repeat(F.lit("duplicate"),
                                                                    (F.col("_n") - 1).cast("int")))
                            .alias("reason")))
    return firsts.unionByName(copies)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Six rows, one per outcome, with the number of rows (0 when none)."""
    counted = F.array(*[F.struct(F.lit(r).alias("reason"),
                                 F.count_if(F.col("reason") == r).alias("rowCount"))
                        for r in REASONS])
    return classified.agg(counted.alias("c")).select(F.inline("c"))


def rating_updates_validate(updates: DataFrame) -> DataFrame:
    """Rows per outcome (valid, duplicate, or the first failed value check)."""
    return outcome_counts(classify_updates(updates))


def valid_updates(updates: DataFrame, distinct: bool = True) -> DataFrame:
    """Feed rows with usable values, each distinct row once (unless ``distinct`` is off)."""
    valid = updates.where(value_reason() == "valid")
    return valid.dropDuplicates(FEED_COLUMNS) if distinct else valid


def write_validated(updates: DataFrame, clean_root: str, quarantine_root: str) -> tuple[str, str]:
    """Write the valid rows (copies once) and the rejected rows with their reason as new table versions."""
    classified = classify_updates(updates)
    clean = tables.write_version(classified.where(F.col("reason") == "valid").select(*FEED_COLUMNS),
                                 clean_root)
    rejected = tables.write_version(classified.where(F.col("reason") != "valid"), quarantine_root)
    return clean, rejected


def latest_rating_per_title(updates: DataFrame) -> DataFrame:
    """Each title's valid row with the greatest event time (arrival order does not matter)."""
    newest = F.max_by(F.struct("averageRating", "numVotes", "updatedAt"), F.col("updatedAt"))
    return (valid_updates(updates, distinct=False)
            .groupBy("tconst").agg(newest.alias("r"))
            .select("tconst", "r.averageRating", "r.numVotes", "r.updatedAt"))


def merge_ratings(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Ratings with each title in ``latest`` replaced or added."""
    fresh = latest.select("tconst", "averageRating", "numVotes")
    return ratings.select("tconst", "averageRating", "numVotes").join(
        fresh.select("tconst"), "tconst", "left_anti").unionByName(fresh)


def upsert_ratings_table(spark: SparkSession, table_root: str, updates: DataFrame,
                         initial: DataFrame | None = None) -> DataFrame:
    """Apply the feed to the ratings table stored at ``table_root`` and write the result as its new version.

    The merge is a pure function of the table and the feed, so applying the same
    feed again, or rerunning after a stop, writes the same table.
    """
    current = (tables.read_latest(spark, table_root, RATINGS)
               if tables.latest_version(spark, table_root) else initial)
    if current is None:
        raise FileNotFoundError(f"no ratings table under {table_root} and no initial table")
    path = tables.write_version(merge_ratings(current, latest_rating_per_title(updates)), table_root)
    return spark.read.schema(RATINGS).parquet(path)


def rating_feed_late_audit(updates: DataFrame) -> DataFrame:
    """Per UTC arrival day: rows, rows more than a day late, and the worst delay in hours."""
    delay = F.unix_micros("loadedAt") - F.unix_micros("updatedAt")
    return (updates.select(utc_date("loadedAt").alias("loadDate"), delay.alias("delay"))
                   .groupBy("loadDate")
                   .agg(F.count(F.lit(1)).alias("totalRows"),
                        F.count_if(F.col("delay") > F.lit(LATE_AFTER_MICROS)).alias("lateRows"),
                        (F.max("delay") / F.lit(3_600_000_000.0)).alias("maxDelayHours")))


def daily_rating_snapshots(updates: DataFrame) -> DataFrame:
    """One end-of-day rating and vote count per title and UTC day, with the day's update count."""
    last = F.max_by(F.struct("averageRating", "numVotes"), F.col("updatedAt"))
    return (valid_updates(updates)
            .withColumn("day", utc_date("updatedAt"))
            .groupBy("tconst", "day")
            .agg(last.alias("r"), F.count(F.lit(1)).alias("updatesCount"))
            .select("tconst", "day", "r.averageRating", "r.numVotes", "updatesCount"))


def daily_vote_gain(updates: DataFrame) -> DataFrame:
    """Votes gained per title and day since the title's previous snapshot day.

    The window runs over daily snapshots, at most one row per title and day.
    """
    snaps = daily_rating_snapshots(updates)
    w = Window.partitionBy("tconst").orderBy("day")
    return snaps.select("tconst", "day", "numVotes",
                        (F.col("numVotes").cast("bigint") - F.lag("numVotes").over(w).cast("bigint"))
                        .alias("votesGained"))


def trending_titles_daily(updates: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles that gained the most votes each day (ties by tconst)."""
    gains = daily_vote_gain(updates).where(F.col("votesGained").isNotNull())
    return (first_n_per_group(gains, ["day"], [F.col("votesGained").desc(), F.col("tconst").asc()],
                              n)
            .select("day", "position", "tconst", "votesGained"))


def rating_change_events(updates: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every valid update whose rating differs from the title's previous valid update."""
    rows = valid_updates(updates).select("tconst", "updatedAt", "averageRating")
    with_prev = previous_values(rows, ["tconst"], "updatedAt", ["averageRating"],
                                F.date_trunc(bucket, "updatedAt"))
    return (with_prev.where(F.col("previous_averageRating").isNotNull() &
                            (F.col("previous_averageRating") != F.col("averageRating")))
                     .select("tconst", "updatedAt",
                             F.col("previous_averageRating").alias("previousRating"),
                             F.col("averageRating").alias("newRating")))


def rating_feed_anomalies(updates: DataFrame, max_jump: float = 2.0, bucket: str = "hour") -> DataFrame:
    """Valid refreshes that look suspect against the title's previous valid refresh.

    ``anomaly`` is 'votes_dropped' when the vote count fell, else 'rating_jump'
    when the rating moved by ``max_jump`` or more.  Previous values come from the
    bucketed lookup, so a title with a large share of the feed is spread over
    many tasks.
    """
    rows = valid_updates(updates).select("tconst", "updatedAt", "averageRating", "numVotes")
    prev = previous_values(rows, ["tconst"], "updatedAt", ["averageRating", "numVotes"],
                           F.date_trunc(bucket, "updatedAt"))
    # Ratings have one decimal; the difference of two 32-bit values may fall just short of it.
    jump = F.round(F.abs(F.col("averageRating") - F.col("previous_averageRating")), 1) >= F.lit(max_jump)
    anomaly = (F.when(F.col("numVotes") < F.col("previous_numVotes"), "votes_dropped")
                .when(jump, "rating_jump"))
    return (prev.where(F.col("previous_numVotes").isNotNull())
                .select("tconst", "updatedAt",
                        F.col("previous_averageRating").alias("previousRating"),
                        F.col("averageRating").alias("newRating"),
                        F.col("previous_numVotes").alias("previousVotes"),
                        F.col("numVotes").alias("newVotes"), anomaly.alias("anomaly"))
                .where(F.col("anomaly").isNotNull()))


def feed_refresh_leaders(updates: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most often refreshed titles with refresh counts and first and last vote counts."""
    per_title = (valid_updates(updates).groupBy("tconst")
                 .agg(F.count(F.lit(1)).alias("refreshCount"),
                      F.min_by("numVotes", "updatedAt").alias("firstVotes"),
                      F.max_by("numVotes", "updatedAt").alias("lastVotes")))
    order = [F.col("refreshCount").desc(), F.col("tconst").asc()]
    return (top_n(per_title, order, n, position="position")
            .select("position", "tconst", "refreshCount", "firstVotes", "lastVotes"))


# ---------------------------------------------------------------------------

def _updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_updates")


def rating_updates_validate_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the feed, write the clean and quarantine tables, and count the outcomes written."""
    clean_path, rejected_path = write_validated(
        _updates(spark, root), fresh_folder(spark, "rating_updates_clean"),
        fresh_folder(spark, "rating_updates_quarantine"))
    written = (spark.read.parquet(clean_path).select(F.lit("valid").alias("reason"))
               .unionByName(spark.read.parquet(rejected_path).select("reason")))
    return outcome_counts(written)


def latest_rating_per_title_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_rating_per_title(_updates(spark, root))


def current_ratings_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_ratings_table(spark, fresh_folder(spark, "current_ratings"), _updates(spark, root),
                                initial=read_table(spark, root, "title_ratings"))


def rating_feed_late_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_feed_late_audit(_updates(spark, root))


def daily_rating_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_rating_snapshots(_updates(spark, root))


def daily_vote_gain_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_vote_gain(_updates(spark, root))


def trending_titles_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return trending_titles_daily(_updates(spark, root))


def rating_change_events_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_change_events(_updates(spark, root))


def rating_feed_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_feed_anomalies(_updates(spark, root))


def feed_refresh_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_refresh_leaders(_updates(spark, root))


# ---------------------------------------------------------------------------

_VALID_SQL = """(SELECT DISTINCT tconst, averageRating, numVotes, updatedAt, loadedAt FROM rating_updates
  WHERE averageRating IS NOT NULL AND NOT isnan(averageRating) AND averageRating BETWEEN 1.0 AND 10.0
    AND numVotes IS NOT NULL AND numVotes >= 0)"""

RATING_UPDATES_VALIDATE_SQL = """
WITH g AS (SELECT tconst, averageRating, numVotes, updatedAt, loadedAt, count(*) AS n
           FROM rating_updates GROUP BY ALL),
c AS (SELECT CASE WHEN averageRating IS NULL THEN 'missing_rating'
                  WHEN isnan(averageRating) OR averageRating < 1.0 OR averageRating > 10.0 THEN 'bad_rating'
                  WHEN numVotes IS NULL THEN 'missing_votes'
                  WHEN numVotes < 0 THEN 'bad_votes' ELSE 'valid' END AS reason, n FROM g),
r AS (SELECT reason, count(*) AS k FROM c GROUP BY reason
      UNION ALL SELECT 'duplicate', sum(n - 1) FROM c),
names AS (SELECT unnest(['valid', 'duplicate', 'missing_rating', 'bad_rating', 'missing_votes',
                         'bad_votes']) AS reason)
SELECT names.reason, CAST(coalesce(sum(r.k), 0) AS BIGINT) AS rowCount
FROM names LEFT JOIN r ON names.reason = r.reason GROUP BY names.reason
"""

LATEST_RATING_PER_TITLE_SQL = f"""
SELECT tconst, arg_max(averageRating, updatedAt) AS averageRating,
       arg_max(numVotes, updatedAt) AS numVotes, max(updatedAt) AS updatedAt
FROM {_VALID_SQL} GROUP BY tconst
"""

CURRENT_RATINGS_UPSERT_SQL = f"""
WITH l AS ({LATEST_RATING_PER_TITLE_SQL})
SELECT tconst, averageRating, numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.tconst = r.tconst)
UNION ALL SELECT tconst, averageRating, numVotes FROM l
"""

RATING_FEED_LATE_AUDIT_SQL = """
SELECT CAST(loadedAt AS DATE) AS loadDate, count(*) AS totalRows,
       count(*) FILTER (WHERE epoch_us(loadedAt) - epoch_us(updatedAt) > 86400000000) AS lateRows,
       max(epoch_us(loadedAt) - epoch_us(updatedAt)) / 3600000000.0 AS maxDelayHours
FROM rating_updates GROUP BY 1
"""

DAILY_RATING_SNAPSHOTS_SQL = f"""
SELECT tconst, CAST(updatedAt AS DATE) AS day, arg_max(averageRating, updatedAt) AS averageRating,
       arg_max(numVotes, updatedAt) AS numVotes, count(*) AS updatesCount
FROM {_VALID_SQL} GROUP BY 1, 2
"""

DAILY_VOTE_GAIN_SQL = f"""
SELECT tconst, day, numVotes,
       CAST(numVotes AS BIGINT) - lag(numVotes) OVER (PARTITION BY tconst ORDER BY day) AS votesGained
FROM ({DAILY_RATING_SNAPSHOTS_SQL})
"""

TRENDING_TITLES_DAILY_SQL = f"""
SELECT day, position, tconst, votesGained FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY votesGained DESC, tconst) AS INTEGER)
           AS position, tconst, votesGained
  FROM ({DAILY_VOTE_GAIN_SQL}) WHERE votesGained IS NOT NULL)
WHERE position <= 10
"""

RATING_CHANGE_EVENTS_SQL = f"""
SELECT tconst, updatedAt, previousRating, newRating FROM (
  SELECT tconst, updatedAt, lag(averageRating) OVER (PARTITION BY tconst ORDER BY updatedAt)
           AS previousRating, averageRating AS newRating
  FROM {_VALID_SQL})
WHERE previousRating IS NOT NULL AND previousRating <> newRating
"""

FEED_REFRESH_LEADERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY refreshCount DESC, tconst) AS INTEGER) AS position,
       tconst, refreshCount, firstVotes, lastVotes
FROM (SELECT tconst, count(*) AS refreshCount, arg_min(numVotes, updatedAt) AS firstVotes,
             arg_max(numVotes, updatedAt) AS lastVotes
      FROM {_VALID_SQL} GROUP BY tconst)
ORDER BY position LIMIT 20
"""

RATING_FEED_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT tconst, updatedAt, previousRating, newRating, previousVotes, newVotes,
         CASE WHEN newVotes < previousVotes THEN 'votes_dropped'
              WHEN round(abs(newRating - previousRating), 1) >= 2.0 THEN 'rating_jump' END AS anomaly
  FROM (SELECT tconst, updatedAt,
               lag(averageRating) OVER w AS previousRating, averageRating AS newRating,
               lag(numVotes) OVER w AS previousVotes, numVotes AS newVotes
        FROM {_VALID_SQL}
        WINDOW w AS (PARTITION BY tconst ORDER BY updatedAt))
  WHERE previousVotes IS NOT NULL)
WHERE anomaly IS NOT NULL
"""
