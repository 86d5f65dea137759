"""Quality of documents, from words, structure and length.

A factorization machine weighs words, statistics of a text's structure and
their pairs.  Each statistic is cut into steps, and each step is a feature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.factorization import FactorizationMachine, scored, trained
from cartlens.llm.words import SPACES, hashed_words, mixed, text_bytes

_UPPER, _LOWER, _DIGIT, _LINE, _MARK, _OTHER = range(6)


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER)
    for b in range(0x21, 0x7F):
        c = chr(b)
        kinds[b] = _UPPER if c.isupper() else _LOWER if c.islower() else _DIGIT if c.isdigit() else _MARK
    kinds[0x0A] = _LINE
    return kinds


def structure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text a row of step numbers, one for each statistic, with all word hashes and their bounds."""
    data, at = text_bytes(texts)
    words = hashed_words(texts, SPACES)
    size, n_words = np.diff(at), np.diff(words.bounds)
    sums = np.zeros((len(size), 6))
    kinds = _kinds().astype(np.uint8)[data]
    for kind in range(6):
        running = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        sums[:, kind] = running[at[1:]] - running[at[:-1]]
    rows = np.repeat(np.arange(len(size)), n_words)
    order = np.lexsort((words.hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(rows[order]) != 0)
    distinct = np.bincount(rows[order][new], minlength=len(size))
    most = np.zeros(len(size))
    np.maximum.at(most, rows[order][new], np.diff(np.append(np.flatnonzero(new), len(order))))
    again = np.bincount(rows[1:][(words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=len(size))
    per_byte, per_word = np.maximum(size, 1), np.maximum(n_words, 1)
    shares = np.stack(
        [*(sums[:, kind] / per_byte for kind in (_UPPER, _DIGIT, _MARK, _OTHER)), sums[:, _LINE] / per_word, sums[:, _MARK] / per_word, distinct / per_word, most / per_word, again / per_word], 1
    )
    # Shares are cut finer near 0, where most of them lie.
    steps = np.minimum(np.sqrt(np.minimum(shares, 4)) * 16, 40).astype(np.int64)
    lengths = np.stack([np.log2(1 + size), np.log2(1 + n_words), size / per_word], 1).astype(np.int64)
    return np.concatenate([steps, np.minimum(lengths, 63)], 1), words.hashes, words.bounds


def quality_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of every structure step."""
    steps, hashes, bounds = structure(texts)
    width = steps.shape[1]
    named = mixed((steps + np.arange(1, width + 1) * 1000).astype(np.uint64))
    out = np.insert(hashes, np.repeat(bounds[1:], width), named.ravel())
    return out, bounds + width * np.arange(len(bounds))


def quality_model(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learns from `labels`: doc_id and label (1: good)."""
    return trained(docs, labels, quality_terms, balanced=False)


def quality(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """`docs` with `score`, the quality of each whole text from 0 to 1."""
    return scored(docs, model, quality_terms)
