"""Languages of documents, as mixtures.

Each language is a table of byte trigram likelihoods.  A document's words are
drawn from an unknown mix of languages; expectation-maximisation estimates the
shares.  Languages whose removal costs less likelihood than a parameter is
worth are then dropped, one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.factorization import bounded_sample
from cartlens.llm.words import slices, text_bytes
from cartlens.workers import ship_package

_CELLS = 1 << 16


@dataclass
class LanguageTables:
    names: list[str]
    likelihoods: np.ndarray  # log-likelihood per trigram cell and language


def _letters() -> np.ndarray:
    """Bytes of words as themselves, A-Z as a-z, all others as 0."""
    table = np.arange(256, dtype=np.uint32)
    for b in range(0x80):
        table[b] = ord(chr(b).lower()) if chr(b).isalpha() else 0
    return table


def word_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram cells of all words with their borders, where each word begins in them, and each word's row."""
    data, at = text_bytes(texts)
    # One border in front of every text, so that no word spans two of them.
    size = len(data) + len(texts) + 2
    padded = np.zeros(size, np.uint32)
    rows = np.repeat(np.arange(len(texts)), np.diff(at))
    padded[np.arange(len(data)) + rows + 1] = _letters()[data]
    inside = padded != 0
    # A trigram belongs to the word of its middle byte.
    middle = np.flatnonzero(inside)
    if not len(middle):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    joined = (padded[middle - 1] << np.uint32(16)) | (padded[middle] << np.uint32(8)) | padded[middle + 1]
    cells = ((joined * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    starts = np.flatnonzero(~inside[middle - 1])
    row = np.searchsorted(at + np.arange(len(at)) + 1, middle[starts], "right") - 1
    return cells, starts, row


def learned_languages(docs: DataFrame, most_per_language: int = 1000) -> LanguageTables:
    """Tables of the languages named in `docs` (text and lang; NULL lang is left out).

    They come from about `most_per_language` documents of each language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.where("lang IS NOT NULL").select("doc_id", "text", F.col("lang").alias("label"))
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    names = sorted(counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), _CELLS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                cells, starts, row = word_trigrams(part.column("text"))
                language = np.array([names.index(name) for name in part.column("label").to_pylist()], np.int64)
                of_word = np.repeat(language[row], np.diff(np.append(starts, len(cells))))
                sums += np.bincount(of_word * _CELLS + cells, minlength=sums.size).reshape(sums.shape)
        language, cell = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(cell), pa.array(sums[language, cell])], ["language", "cell", "n"])

    sample = bounded_sample(labelled, counts, most_per_language).select("text", "label")
    found = sample.mapInArrow(count, "language long, cell long, n long").groupBy("language", "cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((_CELLS, len(names)))
    table[found["cell"].to_numpy(), found["language"].to_numpy()] = found["n"].to_numpy()
    table += 0.05
    return LanguageTables(names, np.log(table / table.sum(0)).astype(np.float32))


def _shares(likelihood: np.ndarray, words: np.ndarray, allowed: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language shares among those allowed, and its log-likelihood.

    `likelihood` has a row per language and a column per word, text after text;
    `words` is how many words each text has, at least one.
    """
    starts = np.cumsum(words) - words
    share = allowed / allowed.sum(0)
    for _ in range(rounds):
        total = np.zeros(likelihood.shape[1])
        for of_text, of_word in zip(share, likelihood):
            total += np.repeat(of_text, words) * of_word
        np.maximum(total, 1e-300, out=total)
        # A word's part in a language is share * likelihood / total, and the share is the same all over a text.
        weight = 1 / total
        share = share * np.stack([np.add.reduceat(of_word * weight, starts) for of_word in likelihood]) / words
    return share, np.add.reduceat(np.log(total), starts)


def mixtures(texts: pa.Array, tables: LanguageTables, penalty: float = 2.0) -> np.ndarray:
    """Language shares of every text; a row of zeros where it has no word.

    A language stays in a text's set if it raises the log-likelihood by more
    than `penalty` times half the logarithm of the number of words.
    """
    n = len(tables.names)
    out = np.zeros((len(texts), n))
    cells, starts, row = word_trigrams(texts)
    if not len(cells) or not n:
        return out
    by_word = np.add.reduceat(tables.likelihoods[cells], starts, axis=0)
    likelihood = np.ascontiguousarray(np.exp((by_word - by_word.max(1, keepdims=True)).astype(np.float64)).T)
    worded, words = np.unique(row, return_counts=True)
    cost = penalty * 0.5 * np.log(np.maximum(words, 2))
    allowed = np.ones((n, len(words)))
    share, best = _shares(likelihood, words, allowed)
    undecided = np.ones(len(words), bool)
    for _ in range(n - 1):
        # Try to do without the rarest language that is left.
        at = np.flatnonzero(undecided)
        if not len(at):
            break
        tried = allowed[:, at]
        tried[np.where(tried > 0, share[:, at], np.inf).argmin(0), np.arange(len(at))] = 0
        new_share, new_best = _shares(likelihood[:, np.repeat(undecided, words)], words[at], tried)
        better = new_best > best[at] - cost[at]
        taken = at[better]
        allowed[:, taken], share[:, taken], best[taken] = tried[:, better], new_share[:, better], new_best[better]
        undecided[at[~better]] = False
    out[worded] = share.T
    return out


def languages(docs: DataFrame, tables: LanguageTables) -> DataFrame:
    """One row per document with its main language and its mix.

    `lang_pred` is the language with the largest share and `score` its share;
    `und` and 0 if the text is NULL or has no letter.  `lang_set` lists all
    languages of the text, the largest first.  Only `text` is looked at.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                share = mixtures(part.column("text"), shared.value)
                lettered = [any(map(str.isalpha, text.as_py() or "")) for text in part.column("text")]
                rows = []
                for letters, row in zip(lettered, share):
                    order = [i for i in np.argsort(-row, kind="stable") if row[i] > 0] if letters else []
                    found = [shared.value.names[i] for i in order]
                    # Letters outside any word that the tables know still leave the first language as a guess.
                    guess = shared.value.names[0] if letters and shared.value.names else "und"
                    rows.append((found[0] if found else guess, float(min(row[order[0]], 1.0)) if found else 0.0, found))
                names, scores, sets = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores), pa.array(sets, pa.list_(pa.string()))], ["doc_id", "lang_pred", "score", "lang_set"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, lang_set array<string>")
