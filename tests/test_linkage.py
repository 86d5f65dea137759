"""Profiles of one person are found although a value differs; profiles made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlens.operators import linkage
from cartlens.plans import profiles as P
from cartlens.sources.tables import SHOPPER_COLUMNS

SCHEMA = "user_id long, gender string, age long, height float, weight float, income string, city string, signup_time long"


def test_altered_copies_join_their_original(spark, data_root, tmp_path):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "shoppers.parquet")).to_pylist()
    rows = [[row[c] for c in SHOPPER_COLUMNS] for row in table]
    rng = np.random.default_rng(12)
    full = [i for i, row in enumerate(rows) if all(value not in (None, "", " ") for value in row)]
    copies, origin = [], list(range(len(rows)))
    for i in rng.choice(full, 60, replace=False).tolist():
        copy, at = list(rows[i]), int(rng.integers(1, 8))
        copy[0], copy[at] = 10**15 + i, None if rng.random() < 0.5 else rows[int(rng.choice(full))][at]
        copies.append(copy)
        origin.append(i)
    spark.createDataFrame([*rows, *copies], SCHEMA).write.parquet(f"{tmp_path}/shoppers.parquet")
    found = defaultdict(list)
    for row in P.same_person_groups(spark, str(tmp_path)).collect():
        found[tuple(row)[:-1]].append(row["person_id"])

    def key(row):
        return tuple(np.float32(v).item() if i in (3, 4) and v is not None else v for i, v in enumerate(row))

    assert sum(map(len, found.values())) == len(rows) + len(copies)
    together = [found[key(copy)][0] in found[key(rows[i])] for copy, i in zip(copies, origin[len(rows):])]
    assert np.mean(together) >= 0.95
    spelled = {tuple(str(v).strip().lower().replace(",", "") for v in row[1:]) for row in rows}
    persons = {person for people in found.values() for person in people}
    assert len(persons) >= 0.97 * len(spelled)  # different people stay apart


def test_spelling_ids_and_sparse_rows(spark, tmp_path):
    rows = [
        (1, "F", 30, 5.5, 120.0, "76,000", "Zuös", 1600000000), (2, " f", 30, 5.5, 120.0, "76000", "ZUÖS ", 1600000000),
        (1, "M", 61, 6.0, 180.0, None, "Tami", 1610000000), (3, None, None, None, None, None, "Tami", None), (4, None, None, None, None, None, "Tami", None),
        (5, "M", 20, None, None, None, "Tami", 5), (6, "M", 20, None, None, "", "Tami", 5),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/shoppers.parquet")
    out = P.same_person_groups(spark, str(tmp_path))
    assert out.columns == [*SHOPPER_COLUMNS, "person_id"]
    person = {(r["user_id"], r["age"]): r["person_id"] for r in out.collect()}
    assert person[1, 30] == person[2, 30] and person[5, 20] == person[6, 20]
    assert len(set(person.values())) == 5 and None not in person.values()


def test_match_probabilities_are_recovered():
    rng = np.random.default_rng(3)
    same, chance = np.array([0.95, 0.8, 0.99, 0.9]), np.array([0.5, 0.1, 0.02, 0.3])
    match = rng.random(20_000) < 0.3
    signs = (rng.random((20_000, 4)) >= np.where(match[:, None], same, chance)).astype(int)
    signs[rng.random(signs.shape) < 0.1] = 2
    kinds, counts = np.unique(signs, axis=0, return_counts=True)
    assert np.allclose(linkage.match_probabilities(kinds, counts, chance), same, atol=0.03)


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_through_chains(spark, tmp_path, seed):
    rng = np.random.default_rng(seed)
    links = [(i, i + 1) for i in range(40)] + [tuple(rng.integers(50, 120, 2).tolist()) for _ in range(50)]
    group = {i: i for i in range(120)}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    members = spark.createDataFrame([(i, block) for block, ends in enumerate(links) for i in ends], "id long, block long")
    found = linkage.connected(members, str(tmp_path / "run")).collect()
    assert {r["id"]: r["group"] for r in found} == {i: group[i] for ends in links for i in ends}
