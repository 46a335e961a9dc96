"""Raw title deliveries: parse, quarantine, merge into the title table, report per file.

A delivery is a set of tab-separated text files, one stored row per line.  Lines
are judged one by one (a lookup-free, row-local step), so parsing scales with the
number of lines and needs no shuffle; only the merge and the per-file report
group by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.schemas import TITLES
from marquee.session import fresh_folder
from marquee.sources import tables
from marquee.sources.catalog import read_table

HEADER = "\t".join(f.name for f in TITLES.fields)
KEY_PATTERN = r"^tt[0-9]{7,}\z"
INT_PATTERN = r"^-?[0-9]+\z"
INT_FIELDS = {"isAdult": 4, "startYear": 5, "endYear": 6}
NULL_MARK = "\\N"


def _int_ok(field: Column) -> Column:
    return (field == NULL_MARK) | (field.rlike(INT_PATTERN) & field.try_cast("int").isNotNull())


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` (skipped, valid, rejected), ``reason`` and its ``fields``.

    One trailing carriage return is removed; empty lines and header lines are
    skipped.  A line is valid with exactly nine fields, a ``tt`` key of at least
    seven ASCII digits, and isAdult, startYear and endYear each ``\\N`` or a 32-bit
    integer.  ``reason`` names the first failed check.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    fields = F.split(F.col("_text"), "\t", -1)
    staged = lines.withColumn("_text", text).withColumn("fields", fields)
    f = F.col("fields")
    reason = (F.when(F.size(f) != 9, "field_count")
               .when(~f[0].rlike(KEY_PATTERN), "bad_key")
               .when(~(_int_ok(f[4]) & _int_ok(f[5]) & _int_ok(f[6])), "bad_integer"))
    skipped = (F.col("_text") == "") | (F.col("_text") == HEADER)
    return staged.select(
        "fileName", "lineNo", "line", "fields",
        F.when(skipped, "skipped").when(reason.isNull(), "valid").otherwise("rejected").alias("status"),
        F.when(~skipped, reason).alias("reason"))


def _typed_fields() -> list[Column]:
    out = []
    for i, field in enumerate(TITLES.fields):
        raw = F.col("fields")[i]
        value = F.when(raw != NULL_MARK, raw)
        if field.name in INT_FIELDS:
            value = value.try_cast("int")
        out.append(value.alias(field.name))
    return out


def title_delivery_parse(lines: DataFrame) -> DataFrame:
    """Valid delivery lines as typed title rows, with their file name and line number."""
    return (judge_lines(lines).where(F.col("status") == "valid")
                              .select("fileName", "lineNo", *_typed_fields()))


def title_delivery_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid delivery lines, unchanged, with the reason each was rejected."""
    return (judge_lines(lines).where(F.col("status") == "rejected")
                              .select("fileName", "lineNo", "line", "reason"))


def delivery_winners(lines: DataFrame) -> DataFrame:
    """The newest valid delivered row of every delivered title (nine title columns)."""
    cols = [f.name for f in TITLES.fields]
    return (title_delivery_parse(lines).groupBy("tconst")
            .agg(F.max_by(F.struct(*cols), F.struct("fileName", "lineNo")).alias("w"))
            .select("w.*"))


def title_delivery_changes(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """What merging the delivery does to each delivered title.

    ``change`` is 'new' (no title row yet), 'changed' or 'unchanged';
    ``changedColumns`` lists, in table order, the columns whose value differs
    (NULL-safe comparison), empty for new and unchanged titles.
    """
    cols = [f.name for f in TITLES.fields if f.name != "tconst"]
    current = titles.select("tconst", *[F.col(c).alias(f"_old_{c}") for c in cols],
                            F.lit(True).alias("_exists"))
    joined = delivery_winners(lines).join(current, "tconst", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c))
                               for c in cols]), lambda x: x.isNotNull())
    changed = F.when(F.col("_exists").isNull(), F.array().cast("array<string>")).otherwise(diffs)
    return (joined.select("tconst", F.col("_exists").isNotNull().alias("_known"),
                          changed.alias("changedColumns"))
                  .select("tconst",
                          F.when(~F.col("_known"), "new")
                           .when(F.size("changedColumns") > 0, "changed")
                           .otherwise("unchanged").alias("change"),
                          "changedColumns"))


def title_version_history(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """Every version a title has had, with the delivery that brought it and the one that replaced it.

    The title's row in the table comes first, then its last valid line of each delivered
    file.  A version equal to the one before it is left out; ``validTo`` is NULL for the
    current version.
    """
    cols = [f.name for f in TITLES.fields if f.name != "tconst"]
    delivered = (title_delivery_parse(lines).groupBy("tconst", F.col("fileName").alias("validFrom"))
                 .agg(F.max_by(F.struct(*cols), "lineNo").alias("version")))
    versions = titles.select("tconst", F.lit(None).cast("string").alias("validFrom"),
                             F.struct(*cols).alias("version")).unionByName(delivered)
    in_order = Window.partitionBy("tconst").orderBy(F.asc_nulls_first("validFrom"))
    return (versions.withColumn("before", F.lag("version").over(in_order))
                    .where(~F.col("version").eqNullSafe(F.col("before")))
                    .select("tconst", F.row_number().over(in_order).alias("versionNo"), "validFrom",
                            F.lead("validFrom").over(in_order).alias("validTo"), "version.*"))


def merge_delivery(titles: DataFrame, lines: DataFrame) -> DataFrame:
    """The title table with each delivered title replaced by, or added as, its newest valid line.

    Newest means the greatest file name (names carry the delivery date), then the
    greatest line number; ``max_by`` picks it in a partially aggregated ``groupBy``.
    """
    cols = [f.name for f in TITLES.fields]
    winners = delivery_winners(lines)
    kept = titles.select(*cols).join(winners.select("tconst"), "tconst", "left_anti")
    return kept.unionByName(winners)


def upsert_titles_table(spark: SparkSession, table_root: str, quarantine_root: str,
                        lines: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Quarantine the delivery's bad lines, merge the good ones into the title table at
    ``table_root`` and write the result as the table's new version.

    The merge depends only on the table and the delivery, so applying the same
    delivery again, or rerunning after a stop, writes the same table.
    """
    tables.write_version(title_delivery_quarantine(lines), quarantine_root)
    current = (tables.read_latest(spark, table_root, TITLES)
               if tables.latest_version(spark, table_root) else initial)
    if current is None:
        raise FileNotFoundError(f"no title table under {table_root} and no initial table")
    path = tables.write_version(merge_delivery(current, lines), table_root)
    return spark.read.schema(TITLES).parquet(path)


def delivery_file_stats(lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Per delivered file: lines skipped, valid and rejected, and new versus updated titles."""
    judged = judge_lines(lines)
    counts = judged.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("totalLines"),
        F.count_if(F.col("status") == "skipped").alias("skippedLines"),
        F.count_if(F.col("status") == "valid").alias("validLines"),
        F.count_if(F.col("status") == "rejected").alias("rejectedLines"))
    delivered = (judged.where(F.col("status") == "valid")
                       .select("fileName", F.col("fields")[0].alias("tconst")).distinct())
    known = titles.select("tconst").distinct().withColumn("_known", F.lit(True))
    kinds = (delivered.join(known, "tconst", "left")
                      .groupBy("fileName")
                      .agg(F.count_if(F.col("_known").isNull()).alias("newTitles"),
                           F.count_if(F.col("_known").isNotNull()).alias("updatedTitles")))
    return (counts.join(kinds, "fileName", "left")
                  .select("fileName", "totalLines", "skippedLines", "validLines", "rejectedLines",
                          F.coalesce("newTitles", F.lit(0)).alias("newTitles"),
                          F.coalesce("updatedTitles", F.lit(0)).alias("updatedTitles")))


# ---------------------------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_basics_lines")


def title_delivery_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return title_delivery_parse(_lines(spark, root))


def title_delivery_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected lines as a quarantine table and return what was written."""
    path = tables.write_version(title_delivery_quarantine(_lines(spark, root)),
                                fresh_folder(spark, "title_delivery_quarantine"))
    return spark.read.parquet(path)


def title_basics_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_titles_table(spark, fresh_folder(spark, "title_basics"),
                               fresh_folder(spark, "title_delivery_quarantine"),
                               _lines(spark, root), initial=read_table(spark, root, "title_basics"))


def title_delivery_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return title_delivery_changes(read_table(spark, root, "title_basics"), _lines(spark, root))


def title_version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return title_version_history(read_table(spark, root, "title_basics"), _lines(spark, root))


def delivery_file_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_file_stats(_lines(spark, root), read_table(spark, root, "title_basics"))


# ---------------------------------------------------------------------------

_JUDGED_SQL = r"""
WITH t AS (SELECT fileName, lineNo, line,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS txt
           FROM title_basics_lines),
s AS (SELECT *, string_split(txt, chr(9)) AS f FROM t),
j AS (SELECT *,
        CASE WHEN txt = '' OR txt = 'tconst' || chr(9) || 'titleType' || chr(9) || 'primaryTitle'
                  || chr(9) || 'originalTitle' || chr(9) || 'isAdult' || chr(9) || 'startYear'
                  || chr(9) || 'endYear' || chr(9) || 'runtimeMinutes' || chr(9) || 'genres'
             THEN 'skipped'
             WHEN len(f) <> 9 THEN 'field_count'
             WHEN NOT regexp_full_match(f[1], 'tt[0-9]{7,}') THEN 'bad_key'
             WHEN NOT ((f[5] = '\N' OR (regexp_full_match(f[5], '-?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL))
                   AND (f[6] = '\N' OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL))
                   AND (f[7] = '\N' OR (regexp_full_match(f[7], '-?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL)))
               THEN 'bad_integer'
             ELSE 'valid' END AS outcome
      FROM s)
"""

_PARSED_COLUMNS = r"""fileName, lineNo,
  nullif(f[1], '\N') AS tconst, nullif(f[2], '\N') AS titleType, nullif(f[3], '\N') AS primaryTitle,
  nullif(f[4], '\N') AS originalTitle, TRY_CAST(nullif(f[5], '\N') AS INTEGER) AS isAdult,
  TRY_CAST(nullif(f[6], '\N') AS INTEGER) AS startYear, TRY_CAST(nullif(f[7], '\N') AS INTEGER) AS endYear,
  nullif(f[8], '\N') AS runtimeMinutes, nullif(f[9], '\N') AS genres"""

TITLE_DELIVERY_PARSE_SQL = _JUDGED_SQL + f"SELECT {_PARSED_COLUMNS} FROM j WHERE outcome = 'valid'"

TITLE_DELIVERY_QUARANTINE_SQL = _JUDGED_SQL + """
SELECT fileName, lineNo, line, outcome AS reason FROM j WHERE outcome NOT IN ('valid', 'skipped')
"""

TITLE_BASICS_UPSERT_SQL = _JUDGED_SQL + f""",
p AS (SELECT {_PARSED_COLUMNS} FROM j WHERE outcome = 'valid'),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fileName DESC, lineNo DESC) AS rn
        FROM p) WHERE rn = 1)
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres
FROM title_basics b WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.tconst = b.tconst)
UNION ALL
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres
FROM w
"""

DELIVERY_FILE_STATS_SQL = _JUDGED_SQL + """,
d AS (SELECT DISTINCT fileName, f[1] AS tconst FROM j WHERE outcome = 'valid'),
k AS (SELECT d.fileName,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = d.tconst))
               AS newTitles,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = d.tconst))
               AS updatedTitles
      FROM d GROUP BY d.fileName),
c AS (SELECT fileName, count(*) AS totalLines,
             count(*) FILTER (WHERE outcome = 'skipped') AS skippedLines,
             count(*) FILTER (WHERE outcome = 'valid') AS validLines,
             count(*) FILTER (WHERE outcome NOT IN ('skipped', 'valid')) AS rejectedLines
      FROM j GROUP BY fileName)
SELECT c.fileName, totalLines, skippedLines, validLines, rejectedLines,
       coalesce(newTitles, 0) AS newTitles, coalesce(updatedTitles, 0) AS updatedTitles
FROM c LEFT JOIN k ON c.fileName = k.fileName
"""

_COMPARED = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
             "runtimeMinutes", "genres"]

TITLE_DELIVERY_CHANGES_SQL = _JUDGED_SQL + f""",
p AS (SELECT {_PARSED_COLUMNS} FROM j WHERE outcome = 'valid'),
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY fileName DESC, lineNo DESC) AS rn
        FROM p) WHERE rn = 1),
d AS (SELECT w.tconst, b.tconst IS NOT NULL AS known,
             list_filter([{", ".join(f"CASE WHEN w.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}],
                         lambda x: x IS NOT NULL) AS diffs
      FROM w LEFT JOIN title_basics b ON w.tconst = b.tconst)
SELECT tconst,
       CASE WHEN NOT known THEN 'new' WHEN len(diffs) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN known THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changedColumns
FROM d
"""

TITLE_VERSION_HISTORY_SQL = _JUDGED_SQL + f""",
p AS (SELECT {_PARSED_COLUMNS} FROM j WHERE outcome = 'valid'),
v AS (SELECT tconst, NULL AS validFrom, {", ".join(_COMPARED)} FROM title_basics
      UNION ALL
      SELECT tconst, fileName, {", ".join(_COMPARED)} FROM p
      QUALIFY row_number() OVER (PARTITION BY tconst, fileName ORDER BY lineNo DESC) = 1),
kept AS (SELECT * FROM v
         WINDOW w AS (PARTITION BY tconst ORDER BY validFrom NULLS FIRST)
         QUALIFY row_number() OVER w = 1
              OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _COMPARED)})
SELECT tconst, CAST(row_number() OVER w AS INTEGER) AS versionNo, validFrom, lead(validFrom) OVER w AS validTo,
       {", ".join(_COMPARED)}
FROM kept WINDOW w AS (PARTITION BY tconst ORDER BY validFrom NULLS FIRST)
"""
