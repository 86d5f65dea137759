"""Hard negatives: vectors that resemble an anchor but carry another label.

Vectors are compared by inner product.  Giving each vector one more component,
such that all become equally long, turns the highest product into the smallest
distance, so a cover tree can search for it: every node has a centre and a
radius that covers all vectors below, and with the anchor's distance to the
centre these bound the products below from both sides.

The top level of the tree is chosen from a bounded sample and cuts the table
into cells.  The levels below are built where a cell's vectors are searched.
Nodes outside an anchor's window of products are skipped, leaves are visited
from the highest bound on, and the products that count are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.vectors import is_finite, matrix, measured, met
from cartlens.storage import new_run_dir, write_table
from cartlens.workers import ship_package

#: Vectors in a cell, on average, until there are MOST_CELLS; larger cells are searched in pages.
CELL_ROWS, MOST_CELLS = 8192, 256
#: Sampled vectors per cell, from which the cells' centres are chosen.
SAMPLED = 64
#: Vectors in a leaf of the tree, where they can be told apart.
LEAF = 64


def lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    """The rows with one more component, so that all have the squared length `longest`."""
    return np.hstack([rows, np.sqrt(np.maximum(longest - (rows**2).sum(1), 0))[:, None]])


def separated(rows: np.ndarray, most: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres among the rows, each row's nearest centre, and its distance.

    The farthest row becomes the next centre, until all are within `reach` of
    one or there are `most`.  No two centres are nearer than the largest
    distance that is left.
    """
    centres, nearest = [0], np.zeros(len(rows), np.int64)
    distance = np.sqrt(((rows - rows[0]) ** 2).sum(1))
    while len(centres) < most and distance.max() > reach:
        centres.append(int(distance.argmax()))
        own = np.sqrt(((rows - rows[centres[-1]]) ** 2).sum(1))
        closer = own < distance
        distance[closer], nearest[closer] = own[closer], len(centres) - 1
    return np.array(centres), nearest, distance


def product_bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each query with any vector within each lengthened centre's radius."""
    total = longest + (queries**2).sum(1)[:, None]
    distance = np.sqrt(np.maximum(total - 2 * queries @ centres[:, :-1].T, 0))
    slack = 1e-9 * total + 1e-9
    return (total - (distance + radii) ** 2) / 2 - slack, (total - np.maximum(distance - radii, 0) ** 2) / 2 + slack


class CoverTree:
    """Levels of nodes over lengthened rows.

    Each level has the nodes' centres and radii, their parents' places in the
    level before, and the rows of those nodes that are leaves.  A node's
    children are separated by half its radius, or as far as their number allows.
    """

    def __init__(self, rows: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, np.ndarray]]] = []
        nodes = [(0, 0, np.arange(len(rows)), float(np.sqrt(((rows - rows[0]) ** 2).sum(1).max())))]
        while nodes:
            leaves, below = {}, []
            for place, (_, centre, own, radius) in enumerate(nodes):
                own = np.concatenate([[centre], own[own != centre]])
                centres, nearest, distance = separated(rows[own], max(len(own) // LEAF, 1), radius / 2)
                if distance.max() > 0.9 * radius or len(centres) < 2:  # another level would not tighten the bounds
                    leaves[place] = np.sort(own)
                    continue
                for i, child in enumerate(centres):
                    inside = nearest == i
                    below.append((place, own[child], own[inside], float(distance[inside].max())))
            parents, centres, _, radii = zip(*nodes)
            self.levels.append((rows[list(centres)], np.array(radii), np.array(parents), leaves))
            nodes = below


def windowed_best(
    rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, own_labels: np.ndarray,
    owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window, row and product of the `k` rows with the highest products in each window.

    A window belongs to the query `owner` and reaches from `low` to `high`.
    Only rows with another id and the query's label (or another label, unless
    `same`) count.  Rows are in ascending order of ids, which decides ties.
    """
    longest = float((rows**2).sum(1).max())
    tree = CoverTree(lengthened(rows, longest))
    visits, possible = [], np.ones((len(owner), 1), bool)
    for centres, radii, parents, leaves in tree.levels:
        least, greatest = product_bounds(queries, centres, radii, longest)
        possible = possible[:, parents] & (greatest[owner] >= low[:, None]) & (least[owner] <= high[:, None])
        visits += [(greatest[:, place], possible[:, place], members) for place, members in leaves.items()]

    low = low.copy()
    best, best_rows = np.full((len(owner), k), -np.inf), np.full((len(owner), k), len(rows))
    for greatest, possible, members in sorted(visits, key=lambda visit: -visit[0].max()):
        open_windows = np.flatnonzero(possible & (greatest[owner] >= low))
        if not len(open_windows):
            continue
        asked, place = np.unique(owner[open_windows], return_inverse=True)
        products = queries[asked] @ rows[members].T
        counts = ((own_labels[asked, None] == labels[members]) == same) & (own_ids[asked, None] != ids[members])
        products = np.where(counts, products, -np.inf)[place]
        products[(products < low[open_windows, None]) | (products > high[open_windows, None])] = -np.inf
        every = np.arange(len(open_windows))
        found, found_rows = [best[open_windows]], [best_rows[open_windows]]
        for _ in range(min(k, len(members))):
            at = products.argmax(1)  # the first, so the smallest id
            found.append(products[every, at][:, None])
            found_rows.append(members[at][:, None])
            products[every, at] = -np.inf
        found, found_rows = np.hstack(found), np.hstack(found_rows)
        order = np.lexsort((found_rows, -found), axis=1)[:, :k]
        best[open_windows], best_rows[open_windows] = np.take_along_axis(found, order, 1), np.take_along_axis(found_rows, order, 1)
        low = np.maximum(low, best[:, -1])
    window, rank = np.nonzero(best > -np.inf)
    return window, best_rows[window, rank], best[window, rank]


class _Search:
    """Searches all vectors for the best ones in windows of products."""

    def __init__(self, vectors: DataFrame, folder: str):
        spark = vectors.sparkSession
        dimension, count, longest = measured(vectors, "vector")
        vectors = vectors.where(F.size("vector") == dimension)
        cells = min(max(1, count // CELL_ROWS), MOST_CELLS)
        sample = vectors.sample(min(1.0, SAMPLED * cells / max(count, 1)), seed=3).orderBy("vec_id").toArrow()
        self.dimension, self.longest, self.folder = dimension, longest, folder
        self.sample = matrix(sample["vector"]) if sample.num_rows else np.zeros((1, dimension))
        self.sampled_ids, self.sampled_labels = (sample[name].to_numpy() for name in ("vec_id", "label"))
        top = lengthened(self.sample, longest)
        self.centres = top[separated(top, cells, 0.0)[0]]
        centres = self.centres

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    rows = lengthened(matrix(batch.column("vector")), longest)
                    distance = np.stack([((rows - centre) ** 2).sum(1) for centre in centres])
                    nearest = distance.argmin(0)
                    columns = pa.array(nearest.astype(np.int32)), pa.array(np.sqrt(distance.min(0)))
                    yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cell", "distance"])

        placed = vectors.mapInArrow(assign, "vec_id long, label long, vector array<bigint>, cell int, distance double")
        self.points = write_table(placed.withColumn("row", F.monotonically_increasing_id()), f"{folder}/points")
        self.radii = np.full(len(centres), -np.inf)  # a cell without vectors stays closed
        for cell, radius in self.points.groupBy("cell").agg(F.max("distance")).collect():  # at most MOST_CELLS rows
            self.radii[cell] = radius

    def best(self, queries: DataFrame, k: int, same: bool, name: str) -> DataFrame:
        """query_id, window (from 0), rank, vec_id and score of the `k` best vectors in each window.

        `queries` has query_id, label, vector, and the lists low and high.
        """
        centres, radii, longest = self.centres, self.radii, self.longest
        sample, sampled_ids, sampled_labels = self.sample, self.sampled_ids, self.sampled_labels

        def windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
            low, high = (pa.table({"x": table[name]})["x"].combine_chunks() for name in ("low", "high"))
            return np.repeat(np.arange(len(low)), low.value_lengths().to_numpy()), low.flatten().to_numpy(), high.flatten().to_numpy()

        def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Raises the windows' low ends to what the sample alone offers, and names the cells that reach into one."""
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, (owner, low, high) = matrix(batch["vector"]), windows(batch)
                low = low.copy()
                if len(sampled_ids):
                    window, _, score = windowed_best(sample, sampled_ids, sampled_labels, own, batch["query_id"].to_numpy(), batch["label"].to_numpy(), owner, low, high, k, same)
                    full = np.flatnonzero(np.bincount(window, minlength=len(owner)) == k)
                    low[full] = score[np.searchsorted(window, full, "right") - 1]
                least, greatest = product_bounds(own, centres, np.maximum(radii, 0), longest)
                reached = (greatest[owner] >= low[:, None]) & (least[owner] <= high[:, None]) & (radii >= 0)
                cells = [np.flatnonzero(reached[owner == i].any(0)).astype(np.int32) for i in range(len(own))]
                lows = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(own) + 1)).astype(np.int32)), pa.array(low))
                columns = [lows if name == "low" else batch[name] for name in batch.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

        def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            ids, own_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            owner, low, high = windows(queries)
            window, row, score = windowed_best(matrix(rows["vector"]), ids, rows["label"].to_numpy(), matrix(queries["vector"]), own_ids, queries["label"].to_numpy(), owner, low, high, k, same)
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            return pa.table({"query_id": own_ids[owner[window]], "window": number[window], "vec_id": ids[row], "score": score.astype(np.int64)})

        schema = "query_id long, label long, vector array<bigint>, low array<double>, high array<double>"
        planned = write_table(queries.select("query_id", "label", "vector", "low", "high").mapInArrow(plan, f"{schema}, cells array<int>"), f"{self.folder}/{name}")
        found = met(self.points, planned, compare, "query_id long, window long, vec_id long, score long")
        order = Window.partitionBy("query_id", "window").orderBy(F.col("score").desc(), F.col("vec_id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    Both tables have vec_id and label, whole numbers, and embedding.  Vectors
    are compared by the inner product of their components times `scale`,
    rounded down; products must stay below 2**53.  An anchor's positives are the
    `positives` other vectors of its label with the highest products.  Its hard
    negatives for a positive are the `negatives` vectors of another label with
    the highest products among those within `window`, in hundredths of the
    positive's product.  Ties go to the smaller vec_id.

    Rows with a NULL, or with a vector that is not finite or of another
    dimension than most, take no part.  A repeated vector counts again; an
    anchor that shares its vec_id with another counts once.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Pairs without hard negatives have no row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "hard-negatives")

    def usable(table: DataFrame) -> DataFrame:
        scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        return table.where(is_finite("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector")
        )

    def ends(low: Column, high: Column) -> dict[str, Column]:
        return {"low": low.cast("array<double>"), "high": high.cast("array<double>")}

    search = _Search(usable(vectors), folder)
    asked = usable(anchors).where(F.size("vector") == search.dimension).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    asked = write_table(asked, f"{folder}/anchors")
    everything = F.array(F.lit(float("inf")))
    alike = search.best(asked.withColumns(ends(F.transform(everything, lambda x: -x), everything)), positives, True, "for-positives")
    alike = write_table(alike.select("query_id", "rank", "vec_id", "score"), f"{folder}/positives")

    # The positives of an anchor in rank order, at most `positives` of them.
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda one: one["score"])
    windows = alike.groupBy("query_id").agg(scores.alias("scores"))
    low = F.transform("scores", lambda score: F.ceil(score * window[0] / 100))
    high = F.transform("scores", lambda score: F.floor(score * window[1] / 100))
    unlike = search.best(asked.join(windows, "query_id").withColumns(ends(low, high)), negatives, False, "for-negatives")

    pairs = alike.select("query_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = unlike.select("query_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(found, ["query_id", "window"]).select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
