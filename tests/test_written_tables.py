"""What the graph, group and name searches write on their way, which decides how they grow."""

import pytest

from marquee import schemas
from marquee.operators import graph, itemsets, overlap
from marquee.plans import typos
from tests.fixtures import p, t


@pytest.fixture
def written(monkeypatch):
    """(purpose, physical plan, rows) of every table that a module writes from here on."""
    def watch(module, name="materialize"):
        tables, write = [], getattr(module, name)

        def spy(df, purpose="lineage"):
            out = write(df, purpose) if name == "materialize" else write(df)
            plan = df._jdf.queryExecution().executedPlan().toString()
            tables.append((purpose, plan, (out[0] if name == "materialize" else out).count()))
            return out

        monkeypatch.setattr(module, name, spy)
        return tables

    return watch


def test_pairs_on_many_titles_start_no_search_for_teams_of_three(spark, written):
    tables = written(itemsets)
    members = spark.createDataFrame([(t(n), p(person)) for n in range(6) for person in (1, 2)], "tconst string, nconst string")
    assert itemsets.closed_groups(members, "tconst", "nconst", 3).isEmpty()
    assert [rows for purpose, _, rows in tables if purpose == "item-groups"] == [0]


def test_long_chains_do_not_repeat_work_on_all_credits(spark, written):
    tables, counts = written(graph), []
    for length in (2, 40):
        edges = spark.createDataFrame([(t(n), p(n + side)) for n in range(length) for side in (0, 1)],
                                      "tconst string, nconst string")
        assert {row.componentId for row in graph.connected_components(edges).collect()} == {p(0)}
        counts.append(len(tables) - sum(counts))
    assert counts[0] == counts[1]


def test_pagerank_settles_within_thirty_rounds(spark, written):
    tables = written(graph)
    star = spark.createDataFrame([(p(0), p(n), float(n)) for n in range(1, 9)], "a string, b string, weight double")
    scores = {row.node: row.score for row in graph.pagerank(star).collect()}
    # In a star the centre takes 0.85 of all other scores, which sum to what it leaves.
    centre = (0.15 / 9 + 0.85) / 1.85
    assert scores[p(0)] == pytest.approx(centre, rel=1e-4)
    assert scores[p(8)] == pytest.approx(0.15 / 9 + 0.85 * centre * 8 / 36, rel=1e-4)
    # The edges and the start are written first, then the scores of every fifth round.
    assert len(tables) - 2 <= 6


def test_groups_of_sets_meet_counts_that_are_written(spark, written):
    tables = written(overlap)
    members = spark.createDataFrame([(n, e) for n in range(8) for e in ("a", f"b{n % 2}")], "k int, e string")
    assert overlap.top_overlaps(members, "k", "e", 2, group_sets=3).count() == 16
    assert all("HashAggregate" not in plan for purpose, plan, _ in tables if purpose == "set-groups")


def test_texts_left_of_a_single_name_are_not_written(spark, written):
    tables = written(typos, "cut_lineage")
    names = spark.createDataFrame([(p(1), "Abcdefgh", 1950, None, None, None), (p(2), "Stuvwxyz", 1950, None, None, None)],
                                  schemas.NAMES)
    assert typos.person_name_typos(names).isEmpty()
    assert max(rows for _, _, rows in tables) == 2


def test_distances_read_credits_where_they_lie(spark, written):
    tables = written(graph, "cut_lineage")
    edges = spark.createDataFrame([(t(n), p(n + side)) for n in range(3) for side in (0, 1)], "tconst string, nconst string")
    assert {tuple(row) for row in graph.bfs_distances(edges, p(0)).collect()} == {(p(n), n) for n in range(4)}
    assert len(tables) == 5 and all("InMemoryTableScan" in plan for _, plan, _ in tables[1:])
