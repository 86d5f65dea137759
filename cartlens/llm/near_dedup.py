"""Near-duplicate documents by banded MinHash and odd sketches.

A document is the set of its distinct word shingles.  Equal sets form one
class, which takes part once, whatever its number of copies.  MinHash bands
bring classes together in buckets.  Odd sketches, parity bitmaps of one MinHash
sample per hash range, then estimate a pair's similarity from the number of
differing bits, and only pairs that may reach the threshold are compared on
their full sets.  Sketches and sets are kept for classes that share a bucket.

Buckets are not expanded into all pairs.  First every class is compared with
its bucket's smallest id, which joins most of a large group.  Then, in buckets
that still hold several components, classes outside the bucket's main
component are compared with all others, in blocks of bounded size.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.words import distinct_in_rows, hashed_words, mixed, shingled, slices
from cartlens.storage import new_run_dir, write_table
from cartlens.workers import ship_package

#: A pair at the threshold of 0.75 misses all bands with a probability of 2e-5; its sketches are taken for those of unlike texts less often still.
BANDS, ROWS = 40, 5
_SAMPLES, _BITS = 2048, 4096
#: Pairs that a task holds at once with both full sets.
_PAIRS_AT_ONCE = 200


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted hashes, and the rows' bounds in them."""
    found = hashed_words(column)
    return distinct_in_rows(*shingled(found.hashes, found.bounds, words))


@functools.cache
def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def band_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One bucket key per band for each of the non-empty sets beginning at `starts`."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    product = np.empty_like(short)
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band + 1, np.uint64)
        for multiplier in _multipliers()[band * ROWS : (band + 1) * ROWS]:
            np.multiply(short, multiplier, out=product)
            key = mixed(key * np.uint64(3) + np.minimum.reduceat(product, starts))
        keys[:, band] = key
    return keys


def odd_sketch(values: np.ndarray) -> tuple[bytes, int]:
    """The parity bitmap of a set of sorted hashes, and how many samples went into it.

    The smallest hash in each of _SAMPLES ranges is a sample; each flips one bit.
    """
    samples = values[np.flatnonzero(np.diff((values >> np.uint64(53)).astype(np.int64), prepend=-1))]
    flips = np.bincount((mixed(samples + np.uint64(1)) % np.uint64(_BITS)).astype(np.int64), minlength=_BITS)
    return np.packbits((flips & 1).astype(bool)).tobytes(), len(samples)


def may_be_similar(differing, samples_a, samples_b, sizes_a, sizes_b, threshold: float):
    """Whether sets with so many differing sketch bits can reach the threshold, within six standard deviations."""
    differing = np.minimum(differing, _BITS * 0.49)
    unlike = -_BITS / 2 * np.log1p(-2 * differing / _BITS)
    alike = (samples_a + samples_b - unlike) / 2
    union = (sizes_a + sizes_b) / (1 + threshold)
    filled = _SAMPLES * -np.expm1(-union / _SAMPLES)
    from_samples = threshold * (1 - threshold) * np.minimum(filled, 2 * (union - filled))
    from_bits = np.maximum(_BITS / 4 * np.expm1(4 * unlike / _BITS) - unlike, 0) / 4
    possible = np.minimum(sizes_a, sizes_b) >= threshold * np.maximum(sizes_a, sizes_b)
    return possible & (alike >= threshold * filled - 2 - 6 * np.sqrt(from_samples + from_bits))


def _bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), _BITS // 64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size and digest of the shingle set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), words)
                sizes = np.diff(bounds)
                some = sizes > 0
                keys = np.zeros((len(sizes), BANDS), np.int64)
                if some.any():
                    keys[some] = band_keys(values, bounds[:-1][some]).view(np.int64)
                digests = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:])]
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(digests, pa.binary()), lists], ["doc_id", "n_shingles", "digest", "bands"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """node, its full shingle set, sketch and the sketch's number of samples."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, bounds = shingle_sets(part.column("text"), words)
                sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                sketches = [odd_sketch(one) for one in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.array([one.tobytes() for one in sets], pa.binary()), pa.array([x[0] for x in sketches], pa.binary()), pa.array([x[1] for x in sketches], pa.int64())],
                    ["node", "shingles", "sketch", "samples"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("node"), "text").mapInArrow(build, "node long, shingles binary, sketch binary, samples long")


def similar_to(one: np.ndarray, others: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the non-empty sorted sets reach the similarity threshold to `one`."""
    sizes = np.array([len(other) for other in others], np.int64)
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * both >= round(100 * threshold) * (len(one) + sizes - both)


@contextmanager
def _rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Tables written inside hand Python at most so many rows at a time."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _with_both(pairs: DataFrame, sets: DataFrame, **columns: Column) -> DataFrame:
    """The pairs (a, b) with `columns` of both ends, as name_a and name_b."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), *(column.alias(f"{name}_{end}") for name, column in columns.items())), end)
    return pairs


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float, folder: str) -> DataFrame:
    """The pairs (a, b) that are similar, by sketches first and then by full sets.

    The pairs left by the sketches are written in between, so that no task runs
    two Python workers at once.
    """

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = np.bitwise_count(_bitmaps(batch["sketch_a"]) ^ _bitmaps(batch["sketch_b"])).sum(1, dtype=np.int64)
            sizes = (batch[name].to_numpy() for name in ("samples_a", "samples_b", "size_a", "size_b"))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(differing, *sizes, threshold)))

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["shingles_a"], batch["shingles_b"])
            keep = [bool(similar_to(np.frombuffer(a.as_buffer(), np.uint64), [np.frombuffer(b.as_buffer(), np.uint64)], threshold)[0]) for a, b in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    size = (F.octet_length("shingles") / 8).cast("long")
    sketches = _with_both(pairs, sets, sketch=F.col("sketch"), samples=F.col("samples"), size=size)
    possible = write_table(sketches.mapInArrow(sketched, "a long, b long"), f"{folder}/possible-links")
    with _rows_at_once(pairs.sparkSession, _PAIRS_AT_ONCE):
        return write_table(_with_both(possible, sets, shingles=F.col("shingles")).mapInArrow(confirmed, "a long, b long"), f"{folder}/links")


def _remaining_links(members: DataFrame, sets: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links between different components of a bucket.

    `members` has bucket, node and component.
    """
    counted = members.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    buckets = (
        counted.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("components"), F.bit_xor("nodes").alias("nodes"))
        .where("components > 1")
        # Similar texts often meet in several buckets with the same members; one is enough.
        .dropDuplicates(["n", "nodes"])
        .select("bucket", F.col("main.component").alias("main"), F.ceil(F.col("n") / block).alias("columns"), F.ceil((F.col("n") - F.col("main.n")) / block).alias("rows"))
    )
    open_members = members.join(buckets, "bucket").join(sets, "node")
    place = F.xxhash64("node")
    # Each class outside the main component meets every class of its bucket in one block.
    outside = open_members.where("component != main").select(
        "*", F.lit(True).alias("outside"), F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)).alias("column")
    )
    every = open_members.select(
        "*", F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column")
    )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        side, node, component, samples = (rows[name].to_numpy() for name in ("outside", "node", "component", "samples"))
        bitmaps = _bitmaps(rows["sketch"])
        shingles = [np.frombuffer(one.as_buffer(), np.uint64) for one in rows["shingles"]]
        sizes = np.array([len(one) for one in shingles])
        right = np.flatnonzero(~side)
        found = [np.zeros((0, 2), np.int64)]
        for i in np.flatnonzero(side):
            other = right[component[right] != component[i]]
            differing = np.bitwise_count(bitmaps[other] ^ bitmaps[i]).sum(1, dtype=np.int64)
            other = other[may_be_similar(differing, samples[i], samples[other], sizes[i], sizes[other], threshold)]
            if len(other):
                other = other[similar_to(shingles[i], [shingles[j] for j in other], threshold)]
                found.append(np.stack([np.full(len(other), node[i]), node[other]], 1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    columns = ["bucket", "row", "column", "outside", "node", "component", *sets.columns[1:]]
    blocks = outside.select(*columns).unionByName(every.select(*columns))
    return blocks.groupBy("bucket", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.75, block: int = 2000) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Documents are linked when their sets of `words`-word shingles have a
    Jaccard similarity of `threshold` or more (full hundredths); groups are
    connected through links.  Words are split at ASCII white space and compare
    without the case of A-Z.  A text with fewer words is one shingle; without
    words, or NULL, it has none and is linked with nothing.  Rows that share a
    doc_id count as one document; a row with a NULL doc_id stays by itself.

    Columns: doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept (doc_id is component_id, or NULL).
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "near-duplicates")
    signed = write_table(signatures(docs, words), f"{folder}/signatures")

    # Equal sets have equal bands, so a class takes part once, whatever its rows.
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    classes = write_table(classes, f"{folder}/classes")
    banded = classes.select("node", F.explode(F.array_distinct("bands")).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = write_table(banded.join(buckets.drop("last"), "bucket"), f"{folder}/members")
    involved = members.select(F.col("node").alias("doc_id")).distinct()
    sets = write_table(_sets(docs.join(involved, "doc_id", "left_semi"), words), f"{folder}/sets")

    with_first = members.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked(with_first, sets, threshold, folder)
    groups = write_table(connected_components(links), f"{folder}/groups")
    grouped = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    more = write_table(_remaining_links(grouped, sets, threshold, block), f"{folder}/more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    of_class = classes.join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    labelled = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(of_class, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
