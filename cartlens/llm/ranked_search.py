"""Ranked search of documents by the terms they share with queries.

One pass over the documents keeps, per document, its number of terms and how
often it holds each query term.  Whole-corpus statistics follow from that
table.  A second pass searches it in segments of documents, each with an
inverted list per term:

* The scores of a query's short lists are summed term by term into
  accumulators, which then serve as one more list with a known highest score.
* Documents are then scored in order.  Lists whose highest scores together
  cannot lift a document among the best are not walked; they are only looked up
  for documents that other lists bring up and that can still make it.

Each task returns its best documents per query, and these are ranked once more.
All scores are whole numbers, so the result does not depend on the segments.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.words import NON_ALPHANUMERIC, hashed_words, slices
from cartlens.storage import new_run_dir, write_table
from cartlens.workers import ship_package

#: Documents whose inverted lists a task holds at once, and those scored between two looks at the best so far.
SEGMENT, STEP = 1 << 16, 1 << 13
#: Scores are summed term by term for lists that together have at most this share of a segment's documents.
SHORT = 1 / 4


class Segment:
    """Inverted lists of some documents, given as rows of :func:`_occurrences` in doc_id order.

    List t has the entries starts[t] to starts[t + 1]: positions of documents
    in ascending order and the term's score in each.
    """

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        self.size = rows.num_rows
        terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
        document = np.repeat(np.arange(self.size), terms.value_lengths().to_numpy())
        terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length_factor = 10 + 90 * rows["n_terms"].to_numpy() * n_docs // n_terms
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length_factor[document]))
        order = np.argsort(terms, kind="stable")
        self.documents, self.scores = document[order], scores[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def _lists(self, terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The terms' lists, the short ones summed into one."""
        terms = terms[np.argsort(self.starts[terms + 1] - self.starts[terms], kind="stable")]
        lists = [(self.documents[a:b], self.scores[a:b]) for a, b in zip(self.starts[terms], self.starts[terms + 1]) if b > a]
        n_short = int(np.searchsorted(np.cumsum([len(documents) for documents, _ in lists]), self.size * SHORT, "right"))
        if n_short > 1:
            documents, place = np.unique(np.concatenate([one[0] for one in lists[:n_short]]), return_inverse=True)
            # Sums stay far below 2**53, so they are exact.
            sums = np.bincount(place, np.concatenate([one[1] for one in lists[:n_short]])).astype(np.int64)
            lists[:n_short] = [(documents, sums)]
        return lists

    def best(self, terms: np.ndarray, k: int, least: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the `k` best documents, highest first; those under `least` may be missing."""
        lists = sorted(self._lists(terms), key=lambda one: one[1].max())
        upto = np.cumsum([scores.max() for _, scores in lists])
        found, found_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, self.size, step):
            # Documents that stand in the first `rest` lists alone stay under `least`.
            rest = int(np.searchsorted(upto, least))
            sums = np.zeros(step, np.int64)
            for documents, scores in lists[rest:]:
                a, b = np.searchsorted(documents, (start, start + step))
                sums[documents[a:b] - start] += scores[a:b]
            here = np.flatnonzero(sums)
            sums = sums[here]
            here += start
            for i in reversed(range(rest)):
                possible = sums + upto[i] >= least
                here, sums = here[possible], sums[possible]
                documents, scores = lists[i]
                at = np.minimum(np.searchsorted(documents, here), len(documents) - 1)
                sums = sums + np.where(documents[at] == here, scores[at], 0)
            good = sums >= max(least, 1)
            found, found_scores = np.concatenate([found, here[good]]), np.concatenate([found_scores, sums[good]])
            order = np.lexsort((found, -found_scores))[:k]
            found, found_scores = found[order], found_scores[order]
            if len(found) == k:
                least = max(least, int(found_scores[-1]))
        return found, found_scores


def _occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which terms of the sorted vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hashed_words(part.column("text"), NON_ALPHANUMERIC)
                n_terms = np.diff(words.bounds)
                index = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[index] == words.hashes
                row = np.repeat(np.arange(len(n_terms)), n_terms)[known]
                pairs, counts = np.unique(row * len(vocabulary) + index[known], return_counts=True)
                row, term = np.divmod(pairs, len(vocabulary))
                bounds = pa.array(np.searchsorted(row, np.arange(len(n_terms) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(column.astype(np.int32))) for column in (term, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_terms), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(one.num_rows for one in waiting) >= SEGMENT:
            yield pa.Table.from_batches(waiting).sort_by("doc_id")
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting).sort_by("doc_id")


def _best_documents(docs: DataFrame, items: pa.Table, k: int, folder: str) -> DataFrame:
    """item (its row in `items`), doc_id and score of documents, the `k` best of each item among them."""
    words = hashed_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
    vocabulary = np.unique(words.hashes)
    queries = [np.searchsorted(vocabulary, np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    schema = "item int, doc_id long, score long"
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)

    held = write_table(_occurrences(docs, vocabulary), folder)
    n_docs, n_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), pa.array([], pa.int64()))] * len(queries)
        for rows in _segments(batches):
            if not n_terms:
                return
            segment, ids = Segment(rows, weights, n_docs, n_terms), rows["doc_id"].combine_chunks()
            for item, terms in enumerate(queries):
                scores, documents = best[item]
                at, more = segment.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                both = pa.table({"score": np.concatenate([scores, more]), "doc_id": pa.concat_arrays([documents, ids.take(pa.array(at))])})
                both = both.sort_by([("score", "descending"), ("doc_id", "ascending")])[:k]
                best[item] = both["score"].to_numpy(), both["doc_id"].combine_chunks()
        for item, (scores, documents) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), item, np.int32)), documents, pa.array(scores)], ["item", "doc_id", "score"])

    return held.mapInArrow(search, schema)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10, most_bytes: int = 16 << 20) -> DataFrame:
    """The `k` documents (doc_id, text) that fit each query (item_id, text) best.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z.  A term weighs more the fewer documents hold it, and counts for more
    the more often a document holds it and the shorter that document is.
    Documents with equal scores are ranked by doc_id, a whole number; NULL ids
    come last.  Documents without a common term are not reported, so queries
    without terms, or NULL, get no row.  A repeated document is ranked again; a
    repeated query counts once.

    Queries are taken in blocks of about `most_bytes` of text, each of which
    reads the documents once.

    Columns: item_id, rank (from 1), doc_id and score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "ranked-search")
    items = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // most_bytes
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        names = spark.createDataFrame(pa.table({"item": pa.array(range(own.num_rows), pa.int32()), "item_id": own["item_id"]}))
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        best = _best_documents(docs, own, k, f"{folder}/{block}").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
