"""Graph, similarity, sketch and sampling queries against brute-force answers."""

from __future__ import annotations

import collections
import itertools
import math
import random
import unicodedata

import numpy as np
import pytest

from marquee.operators.overlap import top_overlaps
from marquee.plans import network, similarity
from marquee.sources.catalog import read_table
from tests.fixtures import crew_df, p, t, titles_df


def random_crew(seed=3, titles=300, people=120, hot=(1, 2)):
    # Made-up crews: a few hot people are credited on a large share of titles.
    rng = random.Random(seed)
    rows = []
    for i in range(1, titles + 1):
        ds = [p(rng.randint(1, people)) for _ in range(rng.choice([0, 1, 1, 2, 3]))]
        ws = [p(rng.randint(1, people)) for _ in range(rng.choice([0, 1, 2]))]
        if rng.random() < 0.35:
            ds.append(p(rng.choice(hot)))
        if rng.random() < 0.05:
            ds.append("")
        rows.append((t(i), ",".join(ds) if ds or rng.random() < 0.5 else None,
                     ",".join(ws) if ws else None))
    return rows


def crew_sets(rows):
    sets = {}
    for tc, d, w in rows:
        people_ = [x for x in (d.split(",") if d is not None else []) +
                   (w.split(",") if w is not None else []) if x != ""]
        sets[tc] = set(people_)
    return sets


@pytest.fixture(scope="module")
def crew_rows():
    return random_crew()


def test_distance_and_components(spark, crew_rows):
    sets = crew_sets(crew_rows)
    adj = collections.defaultdict(set)
    for s in sets.values():
        for a, b in itertools.permutations(s, 2):
            adj[a].add(b)
    everyone = set().union(*sets.values())
    dist, frontier = {p(1): 0}, [p(1)]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    crew = crew_df(spark, crew_rows)
    got = {r.nconst: r.distance for r in network.collaboration_distance(crew, p(1)).collect()}
    assert got == dist
    assert network.collaboration_distance(crew, "nm9999999").count() == 0
    comp = {}
    for person in everyone:
        if person in comp:
            continue
        seen, stack = {person}, [person]
        while stack:
            for v in adj[stack.pop()]:
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for v in seen:
            comp[v] = (min(seen), len(seen))
    got = {r.nconst: (r.componentId, r.componentSize)
           for r in network.collaboration_components(crew).collect()}
    assert got == comp


def test_components_on_a_long_chain(spark):
    rows = [(t(i), f"{p(i)},{p(i + 1)}", None) for i in range(1, 40)] + [(t(99), p(77), None)]
    got = {r.nconst: (r.componentId, r.componentSize)
           for r in network.collaboration_components(crew_df(spark, rows)).collect()}
    assert got[p(40)] == (p(1), 40) and got[p(77)] == (p(77), 1)


def test_pagerank_matches_linear_solution(spark, crew_rows):
    weights = collections.Counter()
    for tc, d, _ in crew_rows:
        if d is None:
            continue
        ds = sorted({x for x in d.split(",") if x != ""})
        for a, b in itertools.combinations(ds, 2):
            weights[(a, b)] += 1
    nodes = sorted({x for pair in weights for x in pair})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weights.items():
        m[idx[a], idx[b]] += w
        m[idx[b], idx[a]] += w
    trans = m / m.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * trans.T, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.directorId: r.score for r in network.director_pagerank(crew_df(spark, crew_rows)).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[n] - exact[idx[n]]) / exact[idx[n]] for n in nodes) < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-9


def closest_sets(sets, k=5):
    want = set()
    for a, sa in sets.items():
        cands = sorted((-len(sa & sb) / len(sa | sb), b) for b, sb in sets.items() if a != b and sa & sb)
        want |= {(a, pos, b, round(-neg, 12)) for pos, (neg, b) in enumerate(cands[:k], 1)}
    return want


def test_crew_overlap_top5(spark, crew_rows):
    got = {(r.tconst, r.position, r.otherTconst, round(r.jaccard, 12)) for r in
           network.similar_titles_by_crew(crew_df(spark, crew_rows)).collect()}
    assert got == closest_sets({k: v for k, v in crew_sets(crew_rows).items() if v})


@pytest.mark.parametrize("group_sets", [1, 4, 50])
def test_overlaps_of_popular_elements_and_long_sets(spark, group_sets):
    # One element in a third of all sets, a team that is often together, and two very long sets.
    rng = random.Random(4)
    sets = {f"s{n:03}": {rng.randrange(1, 40) for _ in range(rng.choice([1, 2, 3, 6]))} | ({0} if n % 3 == 0 else set())
            | ({100, 101, 102, 103} if n % 5 == 0 else set()) for n in range(240)}
    sets |= {"t1": set(range(30, 400)), "t2": set(range(0, 380))}
    rows = spark.createDataFrame([(key, f"e{e}") for key, elements in sets.items() for e in [*elements, min(elements)]], "k string, e string")
    got = {(r.k, r.position, r.otherKey, round(r.jaccard, 12)) for r in top_overlaps(rows, "k", "e", 5, group_sets).collect()}
    assert got == closest_sets(sets)


def test_similar_title_pairs_brute_force(spark):
    rng = random.Random(5)
    vocab = ["the", "night", "river", "Ｌight", "light", "ÉTÉ", "été", "of", "a", "storm", "blue"]
    rows = []
    for i in range(1, 160):
        words = [rng.choice(vocab) for _ in range(rng.randint(1, 6))]
        title = ("  " if i % 7 == 0 else "") + "  ".join(words) if i % 3 == 0 else " ".join(words)
        rows.append({"tconst": t(i), "titleType": rng.choice(["movie", "short", "tvEpisode"]),
                     "startYear": rng.choice([2000, 2001]), "primaryTitle": title})
    titles = titles_df(spark, rows)
    blocks = collections.defaultdict(list)
    for r in rows:
        if r["titleType"] == "tvEpisode":
            continue
        norm = " ".join(unicodedata.normalize("NFKC", r["primaryTitle"]).casefold().split())
        blocks[(r["titleType"], r["startYear"])].append((r["tconst"], frozenset(norm.split(" "))))
    want = set()
    for members in blocks.values():
        for (a, wa), (b, wb) in itertools.combinations(sorted(members), 2):
            j = len(wa & wb) / len(wa | wb)
            if j >= 0.8:
                want.add((a, b, round(j, 12)))
    got = {(r.tconstA, r.tconstB, round(r.jaccard, 12))
           for r in similarity.similar_title_pairs(titles).collect()}
    assert got == want and want
