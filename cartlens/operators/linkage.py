"""Record linkage: rows that describe the same entity although some value differs.

Two rows are judged by the columns in which they agree (Fellegi and Sunter's
model).  Agreement in a column counts for log2(m / u), where m is its probability
among rows of one entity and u that among any two rows; disagreement counts for
log2((1 - m) / (1 - u)), and a missing value for nothing.  Chances u come from
the values' frequencies; m is learned by expectation-maximisation from rows that
share some columns already.

Rows are linked if they agree in all columns but one and this weighs enough.  All
rows with the same values in those columns are then linked alike, so one
aggregate per left-out column finds every link, and no pairs are formed however
many rows share their values.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.storage import new_run_dir, write_table

#: Bits of evidence beyond those that make a chance agreement in the whole table unlikely.
MARGIN_BITS = 5
_AGREE, _DIFFER, _MISSING = 0, 1, 2


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, turns: int = 50) -> np.ndarray:
    """Each column's probability to agree among rows of one entity.

    `patterns` has a row per kind of pair with _AGREE, _DIFFER or _MISSING for
    each column, `counts` the pairs of each kind, and `chance` the columns'
    probability to agree by chance.
    """
    same, share = np.full(len(chance), 0.9), 0.5
    agree, differ = patterns == _AGREE, patterns == _DIFFER
    for _ in range(turns):
        likely = share * np.where(agree, same, np.where(differ, 1 - same, 1)).prod(1)
        unlikely = (1 - share) * np.where(agree, chance, np.where(differ, 1 - chance, 1)).prod(1)
        matches = counts * likely / (likely + unlikely)
        share = np.clip(matches.sum() / counts.sum(), 1e-6, 1 - 1e-6)
        seen = (matches[:, None] * (agree | differ)).sum(0)
        # One imagined pair of each kind keeps probabilities away from 0 and 1.
        same = ((matches[:, None] * agree).sum(0) + 1) / (seen + 2)
    return same


def _key(columns: list[str]) -> Column:
    """A hash of the columns' values in which a missing value has a place of its own."""
    return F.xxhash64(F.to_json(F.struct(*columns)))


def _chances(profiles: DataFrame, columns: list[str]) -> tuple[int, np.ndarray]:
    """Number of rows, and the probability of each column to agree in any two rows."""
    cells = F.inline(F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)]))
    counted = profiles.select(cells).where("value IS NOT NULL").groupBy("column", "value").count()
    sums = counted.groupBy("column").agg(F.sum("count").alias("n"), F.sum(F.col("count").cast("double") * F.col("count")).alias("squares"))
    chance = np.full(len(columns), 0.5)
    for column, n, squares in sums.collect():  # a row per column
        chance[column] = min(max(squares / n**2, 1e-12), 1 - 1e-6)
    return profiles.count(), chance


def _learned(profiles: DataFrame, columns: list[str], shared: list[list[str]], chance: np.ndarray) -> np.ndarray:
    """Probabilities of the columns to agree in one entity, from rows that share one of the lists of columns."""
    found = [[] for _ in columns]
    for own in shared:
        others = [i for i, c in enumerate(columns) if c not in own]
        keyed = profiles.where(" AND ".join(f"`{c}` IS NOT NULL" for c in own)).withColumn("block", _key(own))
        first = keyed.groupBy("block").agg(F.min_by(F.struct(*columns), "id").alias("first"), F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
        pairs = keyed.join(first, "block").where("id <> first_id")
        signs = [F.when(F.col(columns[i]) == F.col(f"first.{columns[i]}"), _AGREE).when(F.col(columns[i]) != F.col(f"first.{columns[i]}"), _DIFFER).otherwise(_MISSING).alias(f"c{i}") for i in others]
        kinds = np.array(pairs.groupBy(*signs).count().collect(), np.int64)  # at most 3 to the power of the columns
        if len(kinds):
            for i, same in zip(others, match_probabilities(kinds[:, :-1], kinds[:, -1], chance[others])):
                found[i].append(same)
    return np.array([np.mean(one) if one else 0.9 for one in found])


def connected(members: DataFrame, folder: str) -> DataFrame:
    """``(id, group)``: the smallest id that each id reaches through shared blocks.

    ``members`` has an id and a block per row.  Ids take the smallest group found
    in their blocks, then that of their group, until nothing changes.
    """
    groups, turn, changed = members.select("id", F.col("id").alias("group")).distinct(), 0, True
    while changed:
        of_blocks = members.join(groups, "id").groupBy("block").agg(F.min("group").alias("group"))
        nearer = members.join(of_blocks, "block").groupBy("id").agg(F.min("group").alias("nearer"))
        further = groups.select(F.col("id").alias("nearer"), F.col("group").alias("further"))
        moved = groups.join(nearer, "id").join(further, "nearer").select("id", F.least("nearer", "further").alias("group"), (F.least("nearer", "further") < F.col("group")).alias("moved"))
        moved = write_table(moved, f"{folder}/groups-{turn}")
        groups, turn, changed = moved.drop("moved"), turn + 1, not moved.where("moved").isEmpty()
    return groups


def same_entity(df: DataFrame, compared: dict[str, Column], shared: list[list[str]], least_filled: int = 4, out_col: str = "entity_id") -> DataFrame:
    """Every row of ``df`` with ``out_col``, equal in the rows judged to be one entity.

    ``compared`` names the columns to compare, as strings in which different
    spellings are equal and missing values are NULL.  Rows that agree in all of
    them, with ``least_filled`` or more not missing, are one entity.  Otherwise
    they must agree in all but one and this must outweigh chance in a table of
    this size.  ``shared`` lists columns by which pairs are formed to learn from.
    """
    folder, columns = new_run_dir(df.sparkSession, "same-entity"), list(compared)
    numbered = df.withColumns({f"__{c}": value for c, value in compared.items()}).withColumn("__id", F.monotonically_increasing_id())
    numbered = write_table(numbered, f"{folder}/rows")
    keyed = numbered.select(F.col("__id").alias("id"), *[F.col(f"__{c}").alias(c) for c in columns])
    filled = sum(F.col(c).isNotNull().cast("int") for c in columns)
    profiles = keyed.where(filled >= min(least_filled, len(columns) - 1)).groupBy(*columns).agg(F.min("id").alias("id"))
    profiles = write_table(profiles, f"{folder}/profiles")

    count, chance = _chances(profiles, columns)
    same = _learned(profiles, columns, shared, chance)
    blocks = []
    for i, left_out in enumerate(columns):
        others = [c for c in columns if c != left_out]
        weight = F.lit(math.log2((1 - same[i]) / (1 - chance[i])))
        for j, c in enumerate(columns):
            if j != i:
                weight = weight + F.when(F.col(c).isNotNull(), math.log2(same[j] / chance[j])).otherwise(0.0)
        enough = weight >= math.log2(max(count, 1)) + MARGIN_BITS
        blocks.append(F.when(enough, F.xxhash64(F.lit(i), _key(others))))
    members = profiles.select("id", F.explode(F.array(*blocks)).alias("block")).where("block IS NOT NULL")
    meeting = members.groupBy("block").count().where("count > 1").select("block")
    groups = connected(write_table(members.join(meeting, "block", "left_semi"), f"{folder}/members"), folder)

    entity = profiles.join(groups, "id", "left").select(_key(columns).alias("__profile"), F.coalesce("group", "id").alias("__entity"))
    with_key = numbered.withColumn("__profile", _key([F.col(f"__{c}").alias(c) for c in columns]))
    found = with_key.join(entity, "__profile", "left")
    return found.select(*[F.col(f"`{c}`") for c in df.columns], F.coalesce("__entity", "__id").alias(out_col))
