"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is grown on a bounded sample and every vector is sent down to a leaf.
A query walks the tree from the nearest branch on, through a priority queue that
holds all branches seen so far, and so puts the leaves into the order in which
they promise neighbours.  How many leaves are visited is calibrated: the exact
neighbours of some queries are found by comparison with all vectors, and visits
are widened until enough of these neighbours lie in visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.vectors import is_finite, matrix, measured, met
from cartlens.storage import new_run_dir, write_table
from cartlens.workers import ship_package

#: Branches of a node.
BRANCHES = 8
#: Vectors in a leaf, on average, until there are MOST_LEAVES; larger leaves are searched in pages.
LEAF_ROWS, MOST_LEAVES = 512, 1024
#: Sampled vectors per leaf, from which the tree is grown.
SAMPLED = 32
#: Queries whose exact neighbours calibrate the number of visits.
CALIBRATED = 256


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of a to each row of b, correct to about 1e-14 of the squared lengths."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)


def _means(rows: np.ndarray, n: int, rng: np.random.Generator, turns: int = 10) -> np.ndarray:
    """Centres of at most `n` clusters."""
    centres = rows[rng.choice(len(rows), n, replace=False)]
    for _ in range(turns):
        nearest = squared_distances(rows, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Node:
    """Centres of the branches, and for each a node below or the number of a leaf."""

    centres: np.ndarray
    below: list[Node | int] = field(default_factory=list)


@dataclass
class KMeansTree:
    leaves: int
    root: Node | int

    @classmethod
    def grown(cls, rows: np.ndarray, leaf_rows: int) -> KMeansTree:
        """A tree whose leaves hold about `leaf_rows` of these rows at most."""
        rng, leaves = np.random.default_rng(7), 0

        def grow(rows: np.ndarray) -> Node | int:
            nonlocal leaves
            n = min(BRANCHES, -(-len(rows) // leaf_rows))
            centres = _means(rows, n, rng) if n > 1 else rows[:0]
            if len(centres) < 2:  # few rows, or all alike
                leaves += 1
                return leaves - 1
            nearest = squared_distances(rows, centres).argmin(1)
            return Node(centres, [grow(rows[nearest == i]) for i in range(len(centres))])

        root = grow(rows)
        return cls(leaves, root)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into."""
        out = np.zeros(len(rows), np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if isinstance(node, int):
                out[own] = node
            elif len(own):
                nearest = squared_distances(rows[own], node.centres).argmin(1)
                waiting += [(below, own[nearest == i]) for i, below in enumerate(node.below)]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first `most` leaves of a walk that always goes on at the nearest branch seen."""
        found: list[int] = []
        queue: list[tuple[float, int, Node | int]] = [(0.0, 0, self.root)]
        seen = 1
        while queue and len(found) < most:
            node = heapq.heappop(queue)[2]
            if isinstance(node, int):
                found.append(node)
                continue
            for distance, below in zip(squared_distances(query[None], node.centres)[0].tolist(), node.below):
                heapq.heappush(queue, (distance, seen, below))
                seen += 1
        return found


def nearest_rows(queries: np.ndarray, own_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, within: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query the `k` nearest rows with another id, not farther than `within`: query, row and distance.

    Nearest first, ties by id.  A matrix product preselects; distances are then taken from the vectors' differences.
    """
    parts, longest = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], (rows**2).sum(1).max()
    for start in range(0, len(queries), step := max(1, 4_000_000 // len(rows))):
        own = slice(start, start + step)
        squares = squared_distances(queries[own], rows)
        squares[own_ids[own, None] == ids] = np.inf
        kth = np.partition(squares, k - 1, 1)[:, k - 1] if len(rows) > k else np.full(len(squares), np.inf)
        slack = 1e-12 * ((queries[own] ** 2).sum(1) + longest)
        query, row = np.nonzero((squares <= (np.minimum(kth, within[own] ** 2) + slack)[:, None]) & (squares < np.inf))
        distance = np.sqrt(((queries[own][query] - rows[row]) ** 2).sum(1))
        order = np.lexsort((ids[row], distance, query))
        query, row, distance = query[order], row[order], distance[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        parts.append((query[first] + start, row[first], distance[first]))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _exact_leaves(points: DataFrame, queries: np.ndarray, ids: np.ndarray, k: int) -> list[list[int]]:
    """The leaves of each query's `k` nearest vectors, by comparison with all vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within = np.full(len(queries), np.inf)
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column("vector"))
                query, row, distance = nearest_rows(queries, ids, rows, batch.column("vec_id").to_numpy(), k, within)
                full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
                within[full] = np.minimum(within[full], distance[np.searchsorted(query, full, "right") - 1])
                names = batch.select(["vec_id", "cell"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(query), *names.columns, pa.array(distance)], ["query", "vec_id", "cell", "distance"])

    found = points.select("vec_id", "vector", "cell").mapInArrow(compare, "query long, vec_id long, cell int, distance double")
    order = Window.partitionBy("query").orderBy("distance", "vec_id")
    cells: list[list[int]] = [[] for _ in queries]
    for row in found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "cell").collect():
        cells[row["query"]].append(row["cell"])
    return cells


def calibrated_visits(tree: KMeansTree, queries: np.ndarray, leaves: list[list[int]], recall: float) -> int:
    """The fewest visits with which the queries find the given share of their neighbours, which lie in `leaves`."""
    needed = []
    for query, own in zip(queries, leaves):
        place = {leaf: i for i, leaf in enumerate(tree.visits(query, tree.leaves), 1)}
        needed += [place[leaf] for leaf in own]
    needed.sort()
    return needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1] if needed else tree.leaves


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95) -> DataFrame:
    """The `k` nearest other vectors found for each query, by Euclidean distance.

    Both tables have vec_id, a whole number, and embedding.  Vectors that are
    NULL, zero or not finite take no part, nor do those of another dimension
    than most.  Vectors with the query's own vec_id are not its neighbours.  A
    repeated vector is found again; a query that shares its vec_id with another
    counts once.

    `recall` is the share of true neighbours to find, as measured on up to
    CALIBRATED of the queries.  The tree is grown on up to SAMPLED * MOST_LEAVES
    vectors; all vectors are searched.

    Columns: query_id, rank (from 1), vec_id and score (the distance).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "nearest-vectors")

    def usable(table: DataFrame) -> DataFrame:
        some = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
        return table.where(some & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))

    rows = usable(vectors)
    dimension, count, _ = measured(rows, "vector")
    rows = rows.where(F.size("vector") == dimension)
    leaves = min(max(1, count // LEAF_ROWS), MOST_LEAVES)
    sample = rows.sample(min(1.0, SAMPLED * leaves / max(count, 1)), seed=3).toArrow()
    sampled, sampled_ids = matrix(sample["vector"]) if sample.num_rows else np.zeros((0, max(dimension, 1))), sample["vec_id"].to_numpy()
    tree = KMeansTree.grown(sampled, SAMPLED)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(tree.leaf_of(matrix(batch.column("vector")))))

    kind = rows.schema["vector"].dataType.simpleString()
    points = write_table(rows.mapInArrow(assign, f"vec_id long, vector {kind}, cell int").withColumn("row", F.monotonically_increasing_id()), f"{folder}/points")

    asked = usable(queries).where(F.size("vector") == dimension).dropDuplicates(["vec_id"])
    n_asked = asked.count()
    tried = asked.sample(min(1.0, CALIBRATED / max(n_asked, 1)), seed=5).toArrow()
    visits = tree.leaves
    if tried.num_rows:
        tried_rows = matrix(tried["vector"])
        visits = calibrated_visits(tree, tried_rows, _exact_leaves(points, tried_rows, tried["vec_id"].to_numpy(), k), recall)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaves to visit, and a distance within which the sample alone has `k` neighbours."""
        for batch in batches:
            if not batch.num_rows:
                continue
            own, ids = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
            within = np.full(len(own), np.inf)
            if len(sampled):
                query, _, distance = nearest_rows(own, ids, sampled, sampled_ids, k, within)
                full = np.flatnonzero(np.bincount(query, minlength=len(own)) == k)
                within[full] = distance[np.searchsorted(query, full, "right") - 1]
            cells = pa.array([tree.visits(one, visits) for one in own], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells, pa.array(within)], ["query_id", "vector", "cells", "within"])

    planned = write_table(asked.mapInArrow(plan, f"query_id long, vector {kind}, cells array<int>, within double"), f"{folder}/queries")

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, own_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        query, row, distance = nearest_rows(matrix(queries["vector"]), own_ids, matrix(rows["vector"]), ids, k, queries["within"].to_numpy())
        return pa.table({"query_id": own_ids[query], "vec_id": ids[row], "score": distance})

    found = met(points, planned, compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
