"""Finding benchmark items inside documents.

Texts are compared by their word shingles, weighted by how often each occurs.
A stretch of text that is similar enough to an item shares so many shingles
with it that at least one of a few chosen ones is among them: those which the
fewest items have.  Looking these up finds every place where the item may
stand, and there the exact similarity of each window of about the item's
length is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import NON_ALPHANUMERIC, Words, hashed_words, shingled, slices
from cartlens.workers import ship_package

#: Words by which a copy may be longer or shorter than its item.
SLACK = 2
#: Pairs of places and items that are looked at together.
_MOST_PAIRS = 1_000_000
_LOW_BITS = np.uint64(0xFFFFF)


def _lowered(texts: pa.Array | pa.ChunkedArray) -> Words:
    return hashed_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)


@dataclass
class Item:
    """An item's distinct shingles in ascending order, how often each occurs, and their total."""

    shingles: np.ndarray
    counts: np.ndarray
    total: int

    def best_window(self, shingles: np.ndarray, starts: int) -> tuple[float, int]:
        """The highest similarity of a window that begins in the first `starts` places, and where it begins."""
        index = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        at = np.flatnonzero(self.shingles[index] == shingles)
        # A shingle counts in a window unless the window already holds as many equal ones as the item does.
        order = np.argsort(index[at], kind="stable")
        kind = index[at][order]
        before = np.arange(len(at)) - self.counts[kind]
        enough = (before >= 0) & (kind[before] == kind)
        earlier = np.full(len(at), -1)
        earlier[order[enough]] = at[order[before[enough]]]
        best = 0.0, 0
        for size in range(max(self.total - SLACK, 1), self.total + SLACK + 1):
            fitting = min(starts, len(shingles) - size + 1)
            if fitting < 1:
                break
            begins = np.bincount(np.maximum(earlier, np.maximum(at - size, -1)) + 1, minlength=len(shingles) + 1)
            both = np.cumsum(begins - np.bincount(at + 1, minlength=len(shingles) + 1))[:fitting]
            start = int(np.argmax(both))
            similarity = int(both[start]) / (self.total + size - int(both[start]))
            if (similarity, -start) > (best[0], -best[1]):
                best = similarity, start
        return best


@dataclass
class ItemIndex:
    """Items of a benchmark, prepared for lookups by shingle."""

    ids: list
    threshold: float
    items: list[Item]
    #: By words per shingle, the chosen shingles in ascending order and the item of each.
    #: An item of fewer words than a shingle is one shingle of its own length.
    chosen: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table, words: int, threshold: float) -> ItemIndex:
        found = _lowered(table["text"].combine_chunks())
        each = [found.hashes[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        ids = [item_id for item_id, one in zip(table["item_id"].to_pylist(), each) if len(one)]
        each = [one for one in each if len(one)]
        widths = [min(len(one), words) for one in each]
        items = []
        for one, width in zip(each, widths):
            shingles, counts = np.unique(shingled(one, np.array([0, len(one)]), width)[0], return_counts=True)
            items.append(Item(shingles, counts, int(counts.sum())))
        _, kind, shared_by = np.unique(np.concatenate([np.zeros(0, np.uint64), *(item.shingles for item in items)]), return_inverse=True, return_counts=True)
        chosen: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        at = 0
        for number, (item, width) in enumerate(zip(items, widths)):
            order = np.argsort(shared_by[kind[at : at + len(item.shingles)]], kind="stable")
            at += len(item.shingles)
            # Similar windows hold `least` of the item's shingles, so they cannot lack all of these.
            least = max(int(np.ceil(threshold * item.total - 1e-9)), 1)
            few = order[: int(np.searchsorted(np.cumsum(item.counts[order]), item.total - least + 1)) + 1]
            chosen.setdefault(width, []).append((item.shingles[few], np.full(len(few), number)))
        lookups = {}
        for width, parts in chosen.items():
            keys, owners = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(keys, kind="stable")
            lookups[width] = keys[order], owners[order]
        return cls(ids, threshold, items, lookups)

    def __post_init__(self) -> None:
        # A small table of low bits turns most shingles away before the search.
        self.known = np.zeros(int(_LOW_BITS) + 1, bool)
        for keys, _ in self.chosen.values():
            self.known[(keys & _LOW_BITS).astype(np.int64)] = True
        self.longest = np.array([item.total + SLACK for item in self.items], np.int64)

    def _places(self, hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[tuple[int, int, int, int]]:
        """Item, row, and the first and last shingle of each stretch in which windows with a chosen shingle begin."""
        keys, owners = self.chosen[width]
        at = np.flatnonzero(self.known[(hashes & _LOW_BITS).astype(np.int64)])
        left = np.searchsorted(keys, hashes[at], "left")
        counts = np.searchsorted(keys, hashes[at], "right") - left
        at, left, counts = at[counts > 0], left[counts > 0], counts[counts > 0]
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(counts) // _MOST_PAIRS)) + 1):
            n = counts[part]
            item = owners[np.repeat(left[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            place = np.repeat(at[part], n)
            order = np.lexsort((place, item))
            item, place = item[order], place[order]
            row = np.searchsorted(bounds, place, "right") - 1
            apart = (np.diff(item) != 0) | (np.diff(row) != 0) | (np.diff(place) > self.longest[item[1:]])
            first = np.flatnonzero(np.concatenate([np.ones(min(len(item), 1), bool), apart]))
            last = np.append(first[1:], len(item))[: len(first)] - 1
            begin = np.maximum(place[first] - self.longest[item[first]] + 1, bounds[row[first]])
            yield from zip(item[first].tolist(), row[first].tolist(), begin.tolist(), place[last].tolist())

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, float]]:
        """Row, item number, first word and similarity of each item's best window in each text."""
        found = _lowered(texts)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for width in self.chosen:
            hashes, bounds = shingled(found.hashes, found.bounds, width)
            for number, row, begin, last in self._places(hashes, bounds, width):
                item, end = self.items[number], int(bounds[row + 1])
                similarity, start = item.best_window(hashes[begin : min(last + item.total + SLACK, end)], last - begin + 1)
                if similarity >= self.threshold and similarity > best.get((row, number), (0.0, 0))[0]:
                    best[row, number] = similarity, int(begin + start - bounds[row])
        return [(row, item, start, similarity) for (row, item), (similarity, start) in sorted(best.items())]


def _indexes(benchmark: DataFrame, words: int, threshold: float, most_bytes: int) -> Iterator[ItemIndex]:
    """The benchmark in blocks small enough to be sent to every executor."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // most_bytes
    for block in range(blocks):
        yield ItemIndex.of(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").toArrow(), words, threshold)


def contaminations(docs: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.75, most_bytes: int = 16 << 20) -> DataFrame:
    """The benchmark items (item_id, text) that occur in documents, wherever in the text.

    An item occurs where a window of its number of words, or SLACK more or
    fewer, has a weighted similarity of `threshold` or more in shingles of
    `words` words.  Words are runs of letters, digits and non-ASCII characters
    in lower case.
    Items and texts without words, or NULL, match nothing; repeated rows are
    reported again.

    Columns: doc_id, item_id, first_word (position of the best window, from 0)
    and similarity.
    """
    spark = docs.sparkSession
    ship_package(spark)
    doc_id, item_id = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, item_id {item_id}, first_word long, similarity double"
    out = spark.createDataFrame([], schema)
    for index in _indexes(benchmark, words, threshold, most_bytes):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    if found := shared.value.matches(part.column("text")):
                        rows, items, starts, similarities = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(pa.array(rows)), pa.array([shared.value.ids[i] for i in items]), pa.array(starts), pa.array(similarities)],
                            ["doc_id", "item_id", "first_word", "similarity"],
                        )

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def decontaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.75, most_bytes: int = 16 << 20) -> DataFrame:
    """`docs` without the rows in which a benchmark item occurs; see :func:`contaminations`."""
    ship_package(docs.sparkSession)
    for index in _indexes(benchmark, words, threshold, most_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, *_ in shared.value.matches(part.column("text"))]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
