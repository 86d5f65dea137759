"""A factorization machine over sets of hashed features.

score = sigmoid(bias + sum of weights + sum over pairs of <v_i, v_j>)

The pair term is half of |sum of v|^2 minus the sum of |v|^2, so a document is
scored in time linear in its features.  Features are 64-bit hashes.  A model
knows a bounded vocabulary of them and ignores all others, so rare words of
long documents do not collide with known ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cartlens.llm.words import slices
from cartlens.workers import ship_package

#: Turns a text column into feature hashes and the rows' bounds in them.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_FILTER_BITS = 20


@dataclass
class FactorizationMachine:
    vocabulary: np.ndarray  # sorted
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def __post_init__(self) -> None:
        # A small table of low bits turns most unknown features away before the search.
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[(self.vocabulary & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True

    def encoded(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and vocabulary index of each known feature, once per row."""
        at = np.flatnonzero(self.known[(features & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)])
        index = np.searchsorted(self.vocabulary, features[at])
        index[index == len(self.vocabulary)] = 0
        found = self.vocabulary[index] == features[at] if len(self.vocabulary) else np.zeros(0, bool)
        rows = np.searchsorted(bounds, at[found], "right") - 1
        pairs = np.unique(rows * max(len(self.vocabulary), 1) + index[found])
        return np.divmod(pairs, max(len(self.vocabulary), 1))

    def scores(self, rows: np.ndarray, index: np.ndarray, count: int) -> np.ndarray:
        total = self.bias + np.bincount(rows, self.weights[index], count)
        for factor in self.factors.T:
            value = factor[index]
            total += 0.5 * (np.bincount(rows, value, count) ** 2 - np.bincount(rows, value**2, count))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit(
    vocabulary: np.ndarray, strength: np.ndarray, rows: np.ndarray, index: np.ndarray, labels: np.ndarray, rank: int, steps: int, decay: float
) -> FactorizationMachine:
    """Full-batch Adam on the logistic loss; both classes weigh the same.

    Parameters are scaled by `strength`, from 0 to 1 per feature: what tells the
    labels apart all over the sample outweighs what occurs in a few texts by chance.
    """
    n, size = len(labels), len(vocabulary)
    share = np.clip(labels.mean(), 1e-9, 1 - 1e-9)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / n
    parameters = np.zeros((size, rank + 1))
    parameters[:, 1:] = np.random.default_rng(7).normal(0, 0.01, (size, rank))
    scale, bias = strength[:, None], 0.0
    mean, spread, bias_mean, bias_spread = np.zeros_like(parameters), np.zeros_like(parameters), 0.0, 0.0
    for step in range(1, steps + 1):
        scaled = parameters * scale
        error = (FactorizationMachine(vocabulary, bias, scaled[:, 0], scaled[:, 1:]).scores(rows, index, n) - labels) * weight
        each = error[rows]
        gradient = np.empty_like(parameters)
        gradient[:, 0] = np.bincount(index, each, size)
        for k in range(1, rank + 1):
            value = scaled[index, k]
            gradient[:, k] = np.bincount(index, each * (np.bincount(rows, value, n)[rows] - value), size)
        gradient = gradient * scale + decay * parameters
        bias_gradient = error.sum()
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        bias_mean, bias_spread = 0.9 * bias_mean + 0.1 * bias_gradient, 0.99 * bias_spread + 0.01 * bias_gradient**2
        a, b = 1 - 0.9**step, 1 - 0.99**step
        parameters -= 0.05 * (mean / a) / (np.sqrt(spread / b) + 1e-8)
        bias -= 0.05 * (bias_mean / a) / (np.sqrt(bias_spread / b) + 1e-8)
    scaled = parameters * scale
    return FactorizationMachine(vocabulary, bias, scaled[:, 0], scaled[:, 1:])


def bounded_sample(labelled: DataFrame, counts: dict, most: int) -> DataFrame:
    """About `most` rows of each label, or all there are, chosen by a hash of doc_id."""
    chosen, place = F.lit(False), F.xxhash64("doc_id", F.lit(1))
    for label, count in counts.items():
        # Hashes are spread over all 64-bit whole numbers; the lowest ones are taken.
        few = F.lit(True) if count <= most else place < F.lit(most * 2**64 // count - 2**63)
        chosen = chosen | ((F.col("label") == label) & few)
    return labelled.where(chosen)


def trained(
    docs: DataFrame,
    labels: DataFrame,
    features: Features,
    most_per_label: int = 2000,
    most_features: int = 20_000,
    least_documents: int = 3,
    rank: int = 4,
    steps: int = 150,
    decay: float = 1e-4,
    balanced: bool = True,
) -> FactorizationMachine:
    """A model of `labels` (doc_id, label of 0 or 1; others are ignored).

    It is fitted on a sample of about `most_per_label` documents of each label.
    The vocabulary is the `most_features` features that tell the labels apart
    best, among those in at least `least_documents` sampled documents.
    With `balanced`, scores take both labels as equally frequent; otherwise as
    frequent as they are.  Without any labelled document every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labels = labels.select("doc_id", F.col("label").cast("long")).where("label IN (0, 1)").dropDuplicates(["doc_id"])
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    sample = bounded_sample(labels, counts, most_per_label)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = features(part.column("text"))
                rows = [np.unique(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("label"), pa.array([row.view(np.int64) for row in rows], pa.list_(pa.int64()))], ["doc_id", "label", "features"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = texts.mapInArrow(distinct_features, f"doc_id {kind}, label long, features array<long>").persist()
    totals = seen.agg(F.count("*").alias("n"), F.sum("label").alias("ones")).first()
    if not totals["n"]:
        seen.unpersist()
        return FactorizationMachine(np.zeros(0, np.uint64), 0.0, np.zeros(0), np.zeros((0, rank)))
    ones, zeros = max(totals["ones"], 1), max(totals["n"] - totals["ones"], 1)
    n, with_one = F.col("n"), F.col("with_one")
    apart = F.abs(with_one / ones - (n - with_one) / zeros) / F.sqrt(n)
    known = (
        seen.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("n"), F.sum("label").alias("with_one"))
        .where(n >= least_documents)
        .orderBy(apart.desc(), "feature")
        .limit(most_features)
        .select("feature", apart.alias("apart"))
        .toArrow()
    )
    vocabulary, apart = known["feature"].to_numpy().astype(np.int64).view(np.uint64), known["apart"].to_numpy().astype(float)
    order = np.argsort(vocabulary)
    vocabulary, strength = vocabulary[order], apart[order] / max(apart.max(initial=0), 1e-12)
    model = FactorizationMachine(vocabulary, 0.0, np.zeros(len(vocabulary)), np.zeros((len(vocabulary), rank)))

    def only_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            values = lists.flatten().to_numpy().view(np.uint64)
            rows, index = model.encoded(values, lists.offsets.to_numpy() - lists.offsets[0].as_py())
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.ListArray.from_arrays(bounds, pa.array(index.astype(np.int32)))], ["doc_id", "label", "index"])

    matrix = seen.mapInArrow(only_known, f"doc_id {kind}, label long, index array<int>").toArrow().sort_by("doc_id").combine_chunks()
    seen.unpersist()
    index = matrix["index"].to_pylist()
    rows = np.repeat(np.arange(len(index)), [len(row) for row in index])
    flat = np.fromiter((i for row in index for i in row), np.int64, len(rows))
    fitted = _fit(vocabulary, strength, rows, flat, matrix["label"].to_numpy().astype(float), rank, steps, decay)
    if not balanced and len(counts) == 2:
        fitted.bias += float(np.log(counts[1] / counts[0]))
    return fitted


def scored(docs: DataFrame, model: FactorizationMachine, features: Features, column: str = "score") -> DataFrame:
    """`docs` with the model's score of every whole text, from 0 to 1.  NULL counts as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds = features(part.column("text"))
                scores = shared.value.scores(*shared.value.encoded(found, bounds), part.num_rows)
                yield part.append_column(column, pa.array(scores))

    kept = docs.drop(column)
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(column, DoubleType())]))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))
