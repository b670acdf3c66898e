"""Ranked search, source mixing and clustering against plain Python versions on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import heap_clusters, ranked_search, source_mix

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "river stone Cloud lamp été seven x2 under-table slow_walk bread, north".split()


def terms_of(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked_by_hand(docs, items, top: int) -> list[tuple]:
    counted = [(i, terms_of(text)) for i, text in docs]
    n_docs, all_terms = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    found = []
    for item, text in set(items):
        scored = []
        for doc_id, c in counted:
            longer = 25 + 75 * sum(c.values()) * n_docs // all_terms
            score = sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * longer)) for t, k in terms_of(text).items() if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item, rank, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


def test_ranked_search_matches_scoring_by_hand(spark, monkeypatch):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choice(WORDS) + str(draw.randrange(9)) * draw.randrange(2) for _ in range(draw.randrange(1, 60)))) for i in range(150)]
    docs += [(7, "river river"), (7, "river river"), (None, "river river"), (200, None), (201, ""), (202, " ..- "), (203, "stone " * 40_000)]
    items = [("a", "River stone, stone"), ("b", "été x2 x2"), ("b", "lamp"), ("c", None), ("d", " - "), ("e", "absent"), ("a", "River stone, stone")]
    corpus = spark.createDataFrame([(i, t, 0, "r") for i, t in docs], "doc_id long, text string, score int, rank string")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id string, text string, doc_id int")
    want = ranked_by_hand(docs, [x for x in items if x[1]], 5)
    assert sorted(map(tuple, ranked_search.rank_documents(corpus, wanted, 5).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "GROUP_BYTES", 16)  # one scan cannot cover all items
    monkeypatch.setattr(ranked_search, "HELD", 20)
    assert sorted(map(tuple, ranked_search.rank_documents(corpus, wanted, 5).collect()), key=str) == want
    assert ranked_search.rank_documents(corpus.limit(0), wanted).count() == ranked_search.rank_documents(corpus, wanted.limit(0)).count() == 0


def mixed(spark, rows, weight, **options):
    """(taken by source, target by source) after checking every row."""
    docs = spark.createDataFrame([(i, t, s, 5, 6) for i, t, s in rows], "doc_id long, text string, source string, size int, place int")
    found = source_mix.mix_sources(docs, weight, **options).collect()
    assert sorted((r["doc_id"] or 0, r["size"]) for r in found) == sorted((i or 0, len(re.findall(source_mix.WORD, t or ""))) for i, t, _ in rows)
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found)
    taken = Counter()
    for r in found:
        taken[r["source"]] += r["taken"]
    return taken, {r["source"]: r["target"] for r in found}


def test_mix_meets_its_targets(spark):
    draw = random.Random(9)
    rows = [(i, "word " * draw.choice([1, 5, 20, 60]), draw.choice("aaaabbc")) for i in range(900)]
    rows += [(1000 + i, "w " * 9, None) for i in range(50)] + [(2000, None, "empty"), (2001, "", "empty"), (3000, "w " * 3000, "a"), (None, "w", "b")]
    total = sum(len((t or "").split()) for _, t, _ in rows)
    weight = F.when(F.col("source") == "a", 2).otherwise(1)
    taken, target = mixed(spark, rows, weight, share=1.2)
    assert sum(target.values()) == pytest.approx(1.2 * total)
    assert target[None] == 900 and target["empty"] == 0  # a small source gives all it can twice
    assert target["a"] == pytest.approx(2 * target["b"])
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    less, _ = mixed(spark, rows, weight, share=0.3)
    assert all(less[s] <= taken[s] for s in taken)


def test_mix_splits_copies_of_one_row(spark):
    taken, target = mixed(spark, [(1, "a b c d", "s")] * 400, F.lit(1), share=0.25)
    assert abs(taken["s"] - target["s"]) <= 4
    assert source_mix.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), F.lit(1)).count() == 0


def clustered_by_hand(vectors: np.ndarray, centres: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centres = centres.copy()
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centres[None]) ** 2).sum(2)
        nearest = squares.argmin(1)
        for c in set(nearest) if step < rounds else ():
            centres[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    return nearest, squares.min(1), centres


def test_clusters_match_scanning_every_vector(spark):
    draw = np.random.default_rng(4)
    middles = draw.normal(size=(6, 4))
    points = [(int(i), (middles[i % 6] + draw.normal(size=4) / 3).tolist()) for i in range(700)]
    points += [(900 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(300)] + [(5, points[5][1]), (None, [9.0, 0.0, 0.0, -9000.0])]
    bad = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None, 1.0, 1.0]), (6, [1.0, math.nan, 1.0, 1.0]), (7, [math.inf, 1.0, 1.0, 1.0])]
    table = spark.createDataFrame([(i, v, 3) for i, v in points + bad], "vec_id long, embedding array<double>, cluster int").repartition(5)
    vectors = np.array([[math.floor(256 * x) for x in v] for _, v in points])
    first = heap_clusters.first_centres(heap_clusters.whole_vectors(table, 4), 8, 1)
    nearest, apart, centres = clustered_by_hand(vectors, first, 7)
    found = heap_clusters.cluster_vectors(table, clusters=8, rounds=7, dim=4, seed=1).collect()
    assert sorted((r["vec_id"] or -1, r["cluster"], r["distance"]) for r in found) == \
        sorted((i or -1, int(c), int(d)) for (i, _), c, d in zip(points, nearest, apart))
    assert {r["inertia"] for r in found} == {int(apart.sum())}
    assert {(r["cluster"], r["cluster_inertia"]) for r in found} == {(int(c), int(apart[nearest == c].sum())) for c in set(nearest)}


def test_few_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found = heap_clusters.cluster_vectors(table, clusters=5, rounds=2, dim=2).collect()
    assert len({r["cluster"] for r in found}) == 2 and {r["distance"] for r in found} == {0}
    assert heap_clusters.cluster_vectors(table, clusters=5, rounds=2, dim=3).count() == 0
    assert heap_clusters.cluster_vectors(table.limit(1), clusters=1, rounds=1, dim=2).count() == 1


def test_only_expired_vectors_are_compared_again():
    vectors = np.array([[0, 0], [10, 0], [4, 0]])
    block = heap_clusters.Block(vectors, np.full(3, -1, np.int32), [[], []])
    centroids = heap_clusters.Centroids.start(np.array([[0, 0], [10, 0]]))
    change = block.assign(np.arange(3), centroids)
    assert block.cluster.tolist() == [0, 1, 0] and change.tolist() == [[4, 0, 2], [10, 0, 1]]
    moved = centroids.moved(change)
    assert moved.at.tolist() == [[2, 0], [10, 0]] and moved.drift.tolist() == [2.0, 2.0]
    # only the vector between the centres has a gap of 2
    assert block.expired(moved.drift).tolist() == [2]
