"""Ranked search, nearest vectors and hard negatives against brute force, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm import hard_negatives as negatives
from cartlens.llm import nearest_vectors as nearest
from cartlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VECTORS = "vec_id long, embedding array<float>, label int, cell string"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """Scores of every document for every item, straight from the formula."""
    held = [(i, Counter(terms_of(text))) for i, text in docs]
    held = [(i, terms) for i, terms in held if terms]
    total = sum(terms.total() for _, terms in held)
    holding = Counter(term for _, terms in held for term in terms)
    out = []
    for item_id, text in set(items):
        scores = []
        for doc_id, terms in held:
            length = 10 + 90 * terms.total() * len(held) // total
            score = 0
            for term in set(terms_of(text)) & set(terms):
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[term] + 1)))
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * length))
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_search(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)] + ["Größe", "x1", "É"]
    often = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=often / often.sum())) for _ in range(300)]
    texts += [None, "", " .,;", texts[0], texts[0].upper(), "w1 " * 5000]
    docs = list(enumerate(texts))
    items = [(1, "w0 w1 W2 w3, w40"), (2, "größe-x1"), (3, None), (4, "nowhere"), (5, " ".join(words)), (5, " ".join(words))]
    queries = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(i, text, 7) for i, text in docs], "doc_id long, text string, score long").repartition(3)
    want = plain_ranking(docs, items, 10)
    assert sorted(map(tuple, ranked_search.ranked_documents(table, queries).collect())) == want
    in_blocks = ranked_search.ranked_documents(table, queries, most_bytes=20)
    assert sorted(map(tuple, in_blocks.collect())) == want
    assert ranked_search.ranked_documents(table.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(table, queries.limit(0)).count() == 0


def test_skipping_loses_no_document():
    rng = np.random.default_rng(6)
    n_docs, weights = 500, rng.integers(1, 9000, 30)
    held = rng.random((n_docs, 30)) < np.linspace(0.02, 0.9, 30)
    counts = rng.integers(1, 5, (n_docs, 30)) * held
    n_terms = counts.sum(1) + 3
    lists = [[np.flatnonzero(one).tolist() for one in held], [one[one > 0].tolist() for one in counts]]
    rows = pa.table({"n_terms": n_terms, "terms": pa.array(lists[0], pa.list_(pa.int32())), "counts": pa.array(lists[1], pa.list_(pa.int32()))})
    segment = ranked_search.Segment(rows, weights, n_docs, int(n_terms.sum()))
    lengths = 10 + 90 * n_terms * n_docs // n_terms.sum()
    scores = weights * (10**9 * counts // (1000 * counts + 8 * lengths[:, None]))
    for size, step in itertools.product((1, 4, 30), (7, 64, 1 << 13)):
        terms = rng.choice(30, size, replace=False)
        want = scores[:, terms].sum(1)
        order = [i for i in np.lexsort((np.arange(n_docs), -want))[:10] if want[i]]
        for least in (0, int(want[order[-1]])):
            found, found_scores = segment.best(terms, 10, least, step)
            assert found.tolist() == order and found_scores.tolist() == want[order].tolist()


def clustered(rng, n):
    """Vectors in clusters of very different sizes, one of them of equal vectors."""
    centres = rng.normal(size=(12, 8))
    own = rng.choice(12, n, p=np.r_[0.4, np.full(11, 0.6 / 11)])
    return (centres[own] + rng.normal(size=(n, 8)) * np.where(own == 0, 0, 0.1)[:, None]).astype(np.float32)


@pytest.fixture()
def vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 50)
    monkeypatch.setattr(negatives, "CELL_ROWS", 300)
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in one], int(rng.integers(4)), "x") for i, one in enumerate(clustered(rng, 1500))]
    odd = [(5000, None, 1, "x"), (5050, [None] * 8, 1, "x"), (5100, [float("nan")] * 8, 1, "x"), (5150, [math.inf] * 8, 1, "x"), (5200, [1.0], 1, "x"), (5250, [], 1, "x")]
    return rows, spark.createDataFrame([*rows, *odd, (5300, [0.0] * 8, None, "x")], VECTORS)


def test_nearest_vectors(vectors):
    rows, table = vectors
    matrix = np.array([one for _, one, *_ in rows])
    found = nearest.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    by_query: dict[int, list] = {}
    for row in found:
        by_query.setdefault(row["query_id"], []).append(row)
    assert set(by_query) == set(range(0, 1500, 50))
    hits = 0
    for query, own in by_query.items():
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        assert [row["rank"] for row in own] == list(range(1, 11))
        assert np.allclose([row["score"] for row in own], distance[[row["vec_id"] for row in own]], rtol=0, atol=1e-12)
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), distance))[:10]) & {row["vec_id"] for row in own})
    assert hits >= 0.9 * 10 * len(by_query)


def test_all_leaves_give_exact_neighbours(vectors):
    rows, table = vectors
    matrix = np.array([one for _, one, *_ in rows])
    found = nearest.nearest_vectors(table, table.where("vec_id IN (3, 700, 1499)"), k=4, recall=1.0).collect()
    for query in (3, 700, 1499):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(1500), distance))[:4].tolist()
        assert [row["vec_id"] for row in sorted(found, key=lambda row: row["rank"]) if row["query_id"] == query] == want


def test_vector_searches_of_few_rows(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0], 1, "x"), (2, [1.0, 0.0], 1, "x"), (3, [0.5, 0.1], 1, "x")], VECTORS)
    found = nearest.nearest_vectors(few, few).collect()
    assert [row["vec_id"] for row in found if row["query_id"] == 1] == [2, 2, 3]
    assert [row["vec_id"] for row in found if row["query_id"] == 2] == [1, 3]
    assert nearest.nearest_vectors(few.limit(0), few).count() == 0
    assert nearest.nearest_vectors(few, few.limit(0)).count() == 0
    assert negatives.hard_negatives(few.limit(0), few).count() == 0
    assert negatives.hard_negatives(few, few.limit(0)).count() == 0


def test_hard_negatives(vectors):
    rows, table = vectors
    matrix = np.floor(256 * np.array([one for _, one, *_ in rows]))
    labels = np.array([label for *_, label, _ in rows])
    want = []
    for anchor in range(0, 1500, 50):
        products = (matrix @ matrix[anchor]).astype(int)
        order = np.lexsort((np.arange(1500), -products))
        other = order[labels[order] != labels[anchor]]
        for positive in order[(labels[order] == labels[anchor]) & (order != anchor)][:5]:
            inside = (50 * products[positive] <= 100 * products[other]) & (100 * products[other] <= 95 * products[positive])
            want += [(anchor, positive, rank, one, products[positive], products[one]) for rank, one in enumerate(other[inside][:3], 1)]
    found = negatives.hard_negatives(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_cover_tree_bounds_hold():
    rows = clustered(np.random.default_rng(8), 2000).astype(np.float64)
    longest = (rows**2).sum(1).max()
    tree = negatives.CoverTree(negatives.lengthened(rows, longest))
    assert len(tree.levels) > 2
    leaves = [members for *_, below in tree.levels for members in below.values()]
    assert sorted(np.concatenate(leaves)) == list(range(2000))
    for centres, radii, _, below in tree.levels:
        least, greatest = negatives.product_bounds(rows[:20], centres, radii, longest)
        for place, members in below.items():
            products = rows[:20] @ rows[members].T
            assert (products >= least[:, [place]]).all() and (products <= greatest[:, [place]]).all()
