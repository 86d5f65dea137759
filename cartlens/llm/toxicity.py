"""Toxicity of documents, from words and pairs of words.

Insults often become toxic together with whom they address, which additive
word weights miss; a factorization machine also weighs pairs.  Word beginnings
are features too, so that inflected or compounded forms of an insult count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.factorization import FactorizationMachine, scored, trained
from cartlens.llm.words import NON_ALPHANUMERIC, hashed_words

#: Lengths in bytes of the word beginnings used as features.
BEGINNINGS = (4, 5, 6)


def toxic_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings."""
    found = hashed_words(texts, NON_ALPHANUMERIC, BEGINNINGS)
    width = 1 + len(BEGINNINGS)
    return np.stack([found.hashes, *found.prefixes], 1).ravel(), found.bounds * width


def toxicity_model(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learns from `labels`: doc_id and label (1: toxic)."""
    return trained(docs, labels, toxic_terms)


def toxicity(docs: DataFrame, model: FactorizationMachine, column: str = "score") -> DataFrame:
    """`docs` with a new column, the toxicity of each whole text from 0 to 1."""
    return scored(docs, model, toxic_terms, column)
