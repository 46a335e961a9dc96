"""Data quality: broken references, repeated keys and likely duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.lists import split_list
from marquee.functions.text import normalize_text
from marquee.session import cut_lineage
from marquee.sources.catalog import Catalog, load_catalog

AUDIT_CHECKS = ("crew_without_title", "rating_without_title", "title_without_crew",
                "director_without_person", "writer_without_person", "known_for_without_title",
                "repeated_nconst", "repeated_tconst_titles", "repeated_tconst_ratings")


def _tagged(df: DataFrame, column: str, tag: str, explode_list: bool = False) -> DataFrame:
    # An empty list element is no id, even if some row has an empty key.
    key = F.explode(F.transform(split_list(column), lambda e: F.nullif(e, F.lit("")))) if explode_list else F.col(column)
    source = df.where(F.col(column).isNotNull()) if explode_list else df
    return source.select(key.alias("key"), F.lit(tag).alias("tag"))


def _key_checks(refs: DataFrame, checks: dict[str, tuple[str, str]]) -> DataFrame:
    """Count references per key and tag in one grouped pass, then evaluate the checks.

    ``checks`` maps a check name to (tag counted, tag that must exist), or to
    (tag, None) for rows beyond the first per key.  A NULL key never matches.
    Tags and check names are identifiers of this module, never data.
    """
    tags = sorted({t for pair in checks.values() for t in pair if t})
    per_key = refs.groupBy("key").agg(
        *[F.expr(f"count_if(tag = '{t}')").alias(t) for t in tags])
    structs = []
    for name, (counted, required) in checks.items():
        if required is None:
            value = f"sum(greatest({counted} - 1, 0))"
        else:
            value = f"sum(CASE WHEN key IS NULL OR {required} = 0 THEN {counted} ELSE 0 END)"
        structs.append(f"named_struct('checkName', '{name}', "
                       f"'violations', CAST(coalesce({value}, 0) AS BIGINT))")
    return per_key.agg(F.expr(f"array({', '.join(structs)})").alias("c")).select(F.inline("c"))


def catalog_integrity_audit(catalog: Catalog) -> DataFrame:
    """One row per check (always nine): broken references and rows beyond the first per key.

    Every reference to a title id (title rows, crew rows, rating rows, known-for
    elements) is tagged and grouped by id in one partially aggregated pass, and
    every reference to a person id (person rows, director and writer elements) in
    a second; all nine counts come from those two groupings, instead of one join
    per check.  Matching is exact; empty list elements are ids that match nothing.
    """
    title_refs = (_tagged(catalog.titles, "tconst", "title")
                  .unionByName(_tagged(catalog.crew, "tconst", "crew"))
                  .unionByName(_tagged(catalog.ratings, "tconst", "rating"))
                  .unionByName(_tagged(catalog.names, "knownForTitles", "known", True)))
    person_refs = (_tagged(catalog.names, "nconst", "person")
                   .unionByName(_tagged(catalog.crew, "directors", "director", True))
                   .unionByName(_tagged(catalog.crew, "writers", "writer", True)))
    by_title = _key_checks(title_refs, {
        "crew_without_title": ("crew", "title"),
        "rating_without_title": ("rating", "title"),
        "title_without_crew": ("title", "crew"),
        "known_for_without_title": ("known", "title"),
        "repeated_tconst_titles": ("title", None),
        "repeated_tconst_ratings": ("rating", None),
    })
    by_person = _key_checks(person_refs, {
        "director_without_person": ("director", "person"),
        "writer_without_person": ("writer", "person"),
        "repeated_nconst": ("person", None),
    })
    order = F.array_position(F.array(*[F.lit(c) for c in AUDIT_CHECKS]), F.col("checkName"))
    return by_title.unionByName(by_person).orderBy(order)


def _duplicate_groups(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key group holds two or more rows, with the group's size.

    Group sizes are counted with a partially aggregated ``groupBy`` and joined
    back, so one very large group is split across tasks by the skew-join
    handling instead of sorted in a single window partition.
    """
    sizes = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("groupSize"))
               .where(F.col("groupSize") >= 2))
    return df.join(sizes, key, "inner")


def duplicate_title_candidates(titles: DataFrame) -> DataFrame:
    """Titles sharing normalised title, type and start year with another title (episodes excluded).

    Normalised titles are written once, since they are both counted and joined.
    """
    base = (titles.where(F.col("primaryTitle").isNotNull() & F.col("titleType").isNotNull() &
                         F.col("startYear").isNotNull() & (F.col("titleType") != "tvEpisode"))
                  .select("tconst", normalize_text("primaryTitle").alias("normalizedTitle"),
                          "titleType", "startYear"))
    return (_duplicate_groups(cut_lineage(base), ["normalizedTitle", "titleType", "startYear"])
            .select("tconst", "normalizedTitle", "titleType", "startYear", "groupSize"))


def duplicate_person_candidates(names: DataFrame) -> DataFrame:
    """People sharing normalised name and birth year with another person."""
    base = (names.where(F.col("birthYear").isNotNull())
                 .select("nconst", normalize_text("primaryName").alias("normalizedName"),
                         "birthYear"))
    return (_duplicate_groups(cut_lineage(base), ["normalizedName", "birthYear"])
            .select("nconst", "normalizedName", "birthYear", "groupSize"))


# ---------------------------------------------------------------------------

def catalog_integrity_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_integrity_audit(load_catalog(spark, root))


def duplicate_title_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_title_candidates(load_catalog(spark, root).titles)


def duplicate_person_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_person_candidates(load_catalog(spark, root).names)


# ---------------------------------------------------------------------------

CATALOG_INTEGRITY_AUDIT_SQL = """
SELECT 'crew_without_title' AS checkName, count(*) AS violations FROM title_crew c
  WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = c.tconst)
UNION ALL SELECT 'rating_without_title', count(*) FROM title_ratings r
  WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = r.tconst)
UNION ALL SELECT 'title_without_crew', count(*) FROM title_basics t
  WHERE NOT EXISTS (SELECT 1 FROM title_crew c WHERE c.tconst = t.tconst)
UNION ALL SELECT 'director_without_person', count(*)
  FROM (SELECT unnest(string_split(directors, ',')) AS id FROM title_crew) e
  WHERE NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = e.id)
UNION ALL SELECT 'writer_without_person', count(*)
  FROM (SELECT unnest(string_split(writers, ',')) AS id FROM title_crew) e
  WHERE NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = e.id)
UNION ALL SELECT 'known_for_without_title', count(*)
  FROM (SELECT unnest(string_split(knownForTitles, ',')) AS id FROM name_basics) e
  WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = e.id)
UNION ALL SELECT 'repeated_nconst', count(*) - count(DISTINCT nconst) FROM name_basics
UNION ALL SELECT 'repeated_tconst_titles', count(*) - count(DISTINCT tconst) FROM title_basics
UNION ALL SELECT 'repeated_tconst_ratings', count(*) - count(DISTINCT tconst) FROM title_ratings
"""
