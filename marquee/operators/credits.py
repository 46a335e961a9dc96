"""Crew credits: the (title, person) pairs packed into the crew lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.lists import split_list


def all_credits(crew: DataFrame, alias: str = "nconst", drop_empty: bool = True) -> DataFrame:
    """Director and writer credits together as (tconst, ``alias``), repeats kept."""
    both = crew.select("tconst", F.explode(
        F.concat(F.coalesce(split_list("directors"), F.array().cast("array<string>")),
                 F.coalesce(split_list("writers"), F.array().cast("array<string>")))).alias(alias))
    if drop_empty:
        both = both.where(F.col(alias) != "")
    return both


def crew_people(crew: DataFrame, alias: str = "nconst") -> DataFrame:
    """Distinct non-empty people per crew row, as (tconst, ``alias``).

    Distinctness is within one crew row's two lists, computed in the row itself,
    so nothing is shuffled.
    """
    people = F.array_remove(F.array_distinct(F.concat(
        F.coalesce(split_list("directors"), F.array().cast("array<string>")),
        F.coalesce(split_list("writers"), F.array().cast("array<string>")))), "")
    return crew.select("tconst", F.explode(people).alias(alias))
