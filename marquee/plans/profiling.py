"""Table profiling: row counts, column profiles, quartiles and a repeatable preview.

Each table is profiled by one aggregate over one scan (every statistic of every
column in a single pass); the per-table rows are then unpivoted with ``inline``.
Exact quartiles never collect a column into one task: values are first counted
per distinct value (partially aggregated before the shuffle), and the ranks are
found on that much smaller histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.functions.numeric import NUMBER_PATTERN
from marquee.schemas import REQUIRED_COLUMNS
from marquee.sources.catalog import Catalog, load_catalog

# Columns whose quartiles are profiled, per table.
QUARTILE_COLUMNS = {
    "name_basics": ["birthYear", "deathYear"],
    "title_basics": ["isAdult", "startYear", "endYear", "runtimeMinutes"],
    "title_ratings": ["averageRating", "numVotes"],
}

QUARTILES = (0.25, 0.5, 0.75)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows (repeats and NULLs included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rowCount"))
               .select(F.lit(name).alias("tableName"), "rowCount")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _numeric_sql(df: DataFrame, column: str) -> str:
    """SQL for a column read as double: text through the number pattern, numbers widened."""
    col = f"`{column.replace('`', '``')}`"
    if isinstance(df.schema[column].dataType, StringType):
        return (f"try_cast(CASE WHEN trim({col}) RLIKE {_sql_text(NUMBER_PATTERN)} "
                f"THEN trim({col}) END AS DOUBLE)")
    return f"CAST({col} AS DOUBLE)"


def _profile_struct_sql(table_name: str, name: str, type_name: str, is_text: bool) -> str:
    """The profile of one column as a SQL ``named_struct`` of aggregates."""
    col = f"`{name.replace('`', '``')}`"
    if is_text:
        num = (f"try_cast(CASE WHEN trim({col}) RLIKE {_sql_text(NUMBER_PATTERN)} "
               f"THEN trim({col}) END AS DOUBLE)")
    else:
        num = f"CAST({col} AS DOUBLE)"
    return (f"named_struct('tableName', {_sql_text(table_name)}, 'columnName', {_sql_text(name)}, "
            f"'dataType', {_sql_text(type_name)}, 'nonNullCount', count({col}), "
            f"'nullCount', count_if({col} IS NULL), 'meanValue', avg({num}), "
            f"'stddevValue', stddev_samp({num}), 'minValue', CAST(min({col}) AS STRING), "
            f"'maxValue', CAST(max({col}) AS STRING))")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Type, NULL and non-NULL counts, mean, sample deviation, min and max of every column.

    Mean and deviation use the values that read as numbers (all non-NULL values of
    a numeric column); min and max are text order for strings and numeric order,
    written as text, for numbers.  All statistics of all columns are one
    aggregate over one scan; the aggregate is written as one SQL expression, so
    planning it costs a single call into the JVM however wide the table is.
    """
    structs = [_profile_struct_sql(table_name, f.name, f.dataType.simpleString(),
                                   isinstance(f.dataType, StringType))
               for f in df.schema.fields]
    return df.agg(F.expr(f"array({', '.join(structs)})").alias("stats")).select(F.inline("stats"))


def catalog_profile(catalog: Catalog) -> DataFrame:
    """Column profiles of the four catalog tables (21 rows)."""
    parts = [column_profile(df, name) for name, df in catalog.as_dict().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def table_preview(df: DataFrame, order: str = "tconst", n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``order`` key, all columns unchanged."""
    return df.orderBy(F.col(order).asc_nulls_last()).limit(n)


def _numeric_values(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(long table of tableName, columnName, value) and exact value counts per column."""
    longs, counts = [], []
    for table, columns in QUARTILE_COLUMNS.items():
        df = tables[table]
        views = {c: _numeric_sql(df, c) for c in columns}
        pairs = ", ".join(f"named_struct('columnName', {_sql_text(c)}, 'value', {v})"
                          for c, v in views.items())
        longs.append(df.select(F.lit(table).alias("tableName"), F.inline(F.expr(f"array({pairs})")))
                       .where(F.col("value").isNotNull()))
        counted = ", ".join(f"named_struct('columnName', {_sql_text(c)}, 'valueCount', count({v}))"
                            for c, v in views.items())
        counts.append(df.agg(F.expr(f"array({counted})").alias("c"))
                        .select(F.lit(table).alias("tableName"), F.inline("c")))
    long_df, count_df = longs[0], counts[0]
    for part in longs[1:]:
        long_df = long_df.unionByName(part)
    for part in counts[1:]:
        count_df = count_df.unionByName(part)
    return long_df, count_df


def numeric_quartiles_exact(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact quartiles (the value at 1-based position ceil(p*n)) of the profiled numeric columns."""
    values, counts = _numeric_values(tables)
    key = ["tableName", "columnName"]
    histogram = values.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy(*key).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (histogram.withColumn("cum", F.sum("cnt").over(running))
                       .withColumn("n", F.sum("cnt").over(Window.partitionBy(*key))))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.lit(p) * F.col("n")), F.col("value")))
              .alias(f"q{int(p * 100)}") for p in QUARTILES]
    quartiles = ranked.groupBy(*key).agg(*picks)
    return (counts.join(quartiles, key, "left")
                  .select(*key, "valueCount", "q25", "q50", "q75"))


def numeric_quartiles_approx(tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (mergeable sketches, rank error about n/accuracy)."""
    values, counts = _numeric_values(tables)
    key = ["tableName", "columnName"]
    q = values.groupBy(*key).agg(
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("q"))
    return (counts.join(q, key, "left")
                  .select(*key, "valueCount", F.col("q")[0].alias("q25"),
                          F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def schema_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: declared type and nullability, observed NULLs, and NULLs where none are allowed.

    One aggregate per table counts the NULLs of all its columns in a single scan.
    """
    parts = []
    for table, df in tables.items():
        required = set(REQUIRED_COLUMNS.get(table, ()))
        structs = ", ".join(
            f"named_struct('columnName', {_sql_text(f.name)}, "
            f"'dataType', {_sql_text(f.dataType.simpleString())}, "
            f"'nullable', {'false' if f.name in required else 'true'}, "
            f"'nullCount', count_if(`{f.name}` IS NULL))"
            for f in df.schema.fields)
        parts.append(df.agg(F.expr(f"array({structs})").alias("c"))
                       .select(F.lit(table).alias("tableName"), F.inline("c")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("violations", F.when(~F.col("nullable"), F.col("nullCount"))
                          .otherwise(F.lit(0)).cast("bigint"))


def numeric_summary(tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, approximate quartiles and max of the numeric columns.

    The typed form of a ``summary()`` over the profiled numeric columns; text
    runtimes count through the values that read as numbers.  Moments and
    extremes come from one aggregate per column group, quartiles from mergeable
    sketches.
    """
    values, counts = _numeric_values(tables)
    key = ["tableName", "columnName"]
    stats = values.groupBy(*key).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("q"),
        F.max("value").alias("max"))
    return (counts.join(stats, key, "left")
                  .select(*key, "valueCount", "mean", "stddev", "min",
                          F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                          F.col("q")[2].alias("q75"), "max"))


# ---------------------------------------------------------------------------

def schema_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_audit(load_catalog(spark, root).as_dict())


def numeric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_summary(load_catalog(spark, root).as_dict())


def catalog_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(load_catalog(spark, root).as_dict())


def catalog_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_profile(load_catalog(spark, root))


def table_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return table_preview(load_catalog(spark, root).titles)


def numeric_quartiles_exact_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_quartiles_exact(load_catalog(spark, root).as_dict())


def numeric_quartiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_quartiles_approx(load_catalog(spark, root).as_dict())


# ---------------------------------------------------------------------------

CATALOG_ROW_COUNTS_SQL = """
SELECT 'name_basics' AS tableName, count(*) AS rowCount FROM name_basics
UNION ALL SELECT 'title_basics', count(*) FROM title_basics
UNION ALL SELECT 'title_crew', count(*) FROM title_crew
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
"""

TABLE_PREVIEW_SQL = "SELECT * FROM title_basics ORDER BY tconst LIMIT 20"

# The number-like reading of text in DuckDB.
_NUMBER_SQL = ("CASE WHEN regexp_full_match(trim({c}), "
               "'[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') "
               "THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _profile_sql_part(table: str, column: str, kind: str) -> str:
    num = _NUMBER_SQL.format(c=column) if kind == "string" else f"CAST({column} AS DOUBLE)"
    if kind == "float":
        ext = ("CASE WHEN isnan({f}({c})) THEN 'NaN' ELSE CAST({f}({c}) AS VARCHAR) END")
    else:
        ext = "CAST({f}({c}) AS VARCHAR)"
    return (f"SELECT '{table}' AS tableName, '{column}' AS columnName, '{kind}' AS dataType, "
            f"count({column}) AS nonNullCount, count(*) - count({column}) AS nullCount, "
            f"avg({num}) AS meanValue, stddev_samp({num}) AS stddevValue, "
            f"{ext.format(f='min', c=column)} AS minValue, {ext.format(f='max', c=column)} AS maxValue "
            f"FROM {table}")


_PROFILED = {
    "name_basics": [("nconst", "string"), ("primaryName", "string"), ("birthYear", "int"),
                    ("deathYear", "int"), ("primaryProfession", "string"), ("knownForTitles", "string")],
    "title_basics": [("tconst", "string"), ("titleType", "string"), ("primaryTitle", "string"),
                     ("originalTitle", "string"), ("isAdult", "int"), ("startYear", "int"),
                     ("endYear", "int"), ("runtimeMinutes", "string"), ("genres", "string")],
    "title_crew": [("tconst", "string"), ("directors", "string"), ("writers", "string")],
    "title_ratings": [("tconst", "string"), ("averageRating", "float"), ("numVotes", "int")],
}

CATALOG_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql_part(t, c, k) for t, cols in _PROFILED.items() for c, k in cols)


def _quartile_sql(exact: bool) -> str:
    parts = []
    for table, columns in QUARTILE_COLUMNS.items():
        for column in columns:
            kind = dict(_PROFILED[table])[column]
            num = _NUMBER_SQL.format(c=column) if kind == "string" else f"CAST({column} AS DOUBLE)"
            parts.append(f"SELECT '{table}' AS tableName, '{column}' AS columnName, {num} AS value "
                         f"FROM {table}")
    values = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({values}),
s AS (SELECT tableName, columnName, value,
             row_number() OVER (PARTITION BY tableName, columnName ORDER BY value) AS pos,
             count(*) OVER (PARTITION BY tableName, columnName) AS n
      FROM v WHERE value IS NOT NULL),
q AS (SELECT tableName, columnName,
             min(value) FILTER (WHERE pos >= ceil(0.25 * n)) AS q25,
             min(value) FILTER (WHERE pos >= ceil(0.5 * n)) AS q50,
             min(value) FILTER (WHERE pos >= ceil(0.75 * n)) AS q75
      FROM s GROUP BY tableName, columnName),
c AS (SELECT tableName, columnName, count(value) AS valueCount FROM v GROUP BY tableName, columnName)
SELECT c.tableName, c.columnName, c.valueCount, q.q25, q.q50, q.q75
FROM c LEFT JOIN q ON c.tableName = q.tableName AND c.columnName = q.columnName
"""


NUMERIC_QUARTILES_EXACT_SQL = _quartile_sql(exact=True)

def _schema_audit_sql_part(table: str, column: str, kind: str) -> str:
    required = column in REQUIRED_COLUMNS.get(table, ())
    nulls = f"count(*) - count({column})"
    return (f"SELECT '{table}' AS tableName, '{column}' AS columnName, '{kind}' AS dataType, "
            f"{'false' if required else 'true'} AS nullable, {nulls} AS nullCount, "
            f"CAST({nulls if required else '0'} AS BIGINT) AS violations FROM {table}")


SCHEMA_AUDIT_SQL = "\nUNION ALL\n".join(
    _schema_audit_sql_part(t, c, k) for t, cols in _PROFILED.items() for c, k in cols)
