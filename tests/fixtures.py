"""Small hand-built catalog tables for the tests.

All names, titles and ids below are made up for the tests.
"""

from __future__ import annotations

from marquee import schemas
from marquee.sources.catalog import Catalog


def t(i: int) -> str:
    return f"tt{i:07d}"


def p(i: int) -> str:
    return f"nm{i:07d}"


# An example catalog made up for the tests.  It holds a director who died, one without a
# person row (9), ratings exactly on and just above the thresholds, a shared runtime,
# co-directors, and titles without genres, year or directors.
NAMES = [
    (p(1), "Invented Director A", 1971, None, "director", t(1)),
    (p(2), "Invented Director B", 1930, 1990, "director,writer", f"{t(2)},{t(4)}"),
    (p(3), "Invented Director C", None, None, None, None),
    (p(4), "Invented Director D", 1948, 2010, "director", t(5)),
]

# (title, type, startYear, runtime, genres, directors, rating, votes)
_ROWS = [
    (1, "movie", 2019, "118", "Drama", [1], 8.6, 40000),
    (2, "movie", 2022, "95", "Drama,Thriller", [1, 2], 9.1, 52000),
    (3, "movie", 2023, "151", "History", [3], 9.4, 900),
    (4, "tvSeries", 2021, "50", "Crime,Drama", [2], 8.8, 31000),
    (5, "tvSeries", 2024, "50", "Comedy", [4], 7.9, 1200),
    (6, "tvEpisode", 2022, "50", "Comedy", [4], 9.4, 75),
    (7, "tvEpisode", 2020, "22", "Animation,Comedy", None, 6.5, 640),
    (8, "movie", 2025, "95", "Thriller", [3, 9], 8.0, 5000),
    (9, "movie", 2021, "203", "Documentary", [9], 9.7, 33),
    (10, "video", None, "7", None, [1], 5.2, 12),
]

TITLES = [(t(i), ty, f"Invented Title {i}", f"Invented Title {i}", 0, y, None, rt, g)
          for i, ty, y, rt, g, _, _, _ in _ROWS]
CREW = [(t(i), ",".join(p(d) for d in ds) if ds else None, p(1) if i == 1 else None)
        for i, _, _, _, _, ds, _, _ in _ROWS]
RATINGS = [(t(i), r, v) for i, _, _, _, _, _, r, v in _ROWS]


def example_catalog(spark) -> Catalog:
    return Catalog(
        names=spark.createDataFrame(NAMES, schemas.NAMES),
        titles=spark.createDataFrame(TITLES, schemas.TITLES),
        crew=spark.createDataFrame(CREW, schemas.CREW),
        ratings=spark.createDataFrame(RATINGS, schemas.RATINGS),
    )


def titles_df(spark, rows):
    """Title rows given as dicts of the columns that matter; the rest are NULL."""
    cols = [f.name for f in schemas.TITLES.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.TITLES)


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


def crew_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CREW)


def names_df(spark, rows):
    cols = [f.name for f in schemas.NAMES.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.NAMES)
