"""Which columns identify a table's rows, and which determine others.

A set of columns determines another column if adding that column makes no more
distinct combinations, and is a key if it has as many as the whole table has
distinct rows.  Sets are tried from the smallest on, and only while no smaller set
does the same.  A bounded sample refutes most of them, since two rows are enough
for that; what it leaves open is counted over all rows, in one job per size.  A row
with a value that no other row has in that column differs from all others in every
set with the column, so such sets are told apart in the remaining rows alone.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cartlens.storage import new_run_dir, write_table

Columns = tuple[int, ...]


class _SampleCounts:
    """Distinct combinations of columns in a sample, from each column's numbered values."""

    def __init__(self, columns: list[np.ndarray]):
        self.columns = columns
        self.numbered: dict[Columns, np.ndarray] = {(): np.zeros(len(columns[0]), np.int64)}

    def __call__(self, chosen: Columns) -> int:
        return int(self._numbers(chosen).max(initial=-1)) + 1

    def _numbers(self, chosen: Columns) -> np.ndarray:
        if chosen not in self.numbered:
            last = self.columns[chosen[-1]]
            both = self._numbers(chosen[:-1]) * (int(last.max(initial=0)) + 1) + last
            self.numbered[chosen] = np.unique(both, return_inverse=True)[1]
        return self.numbered[chosen]


def _comparable(df: DataFrame) -> list[Column]:
    """The columns with one form of NaN and of zero."""
    out = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            column = F.when(F.isnan(column), float("nan")).when(column == 0, 0.0).otherwise(column).cast(field.dataType)
        out.append(column.alias(field.name))
    return out


def _sharing_rows(rows: DataFrame, columns: set[int]) -> DataFrame:
    """The rows that share their value in at least one of the columns with another row."""
    found = [rows.limit(0)]
    for name in (f"`{rows.columns[i]}`" for i in sorted(columns)):
        shared = rows.groupBy(F.col(name).alias("value")).count().where("count > 1")
        found.append(rows.join(shared, rows[name].eqNullSafe(shared["value"]), "left_semi"))
    return reduce(DataFrame.union, found).distinct()


def _combinations(rows: DataFrame, sets: dict[int, Columns]) -> DataFrame:
    """Each row's combination in every numbered set of columns, told apart by 128 bits."""

    def combination(number: int, chosen: Columns) -> Column:
        # Hashes skip NULLs, so their places are hashed too.
        parts = [part for i in chosen for part in (F.col(f"`{rows.columns[i]}`"), F.col(f"`{rows.columns[i]}`").isNull())]
        return F.struct(F.lit(number).alias("set"), F.xxhash64(F.lit(0), *parts).alias("a"), F.xxhash64(F.lit(1), *parts[::-1]).alias("b"))

    return rows.select(F.inline(F.array(*[combination(i, chosen) for i, chosen in sets.items()])))


def keys_and_dependencies(df: DataFrame, sample_rows: int = 20_000) -> list[tuple[str, str | None]]:
    """``(column_set, determines)`` for every minimal key (``determines`` is None) and
    every minimal set of columns that determines another column.

    Sets are names joined by commas in the table's order; the empty set determines
    a constant column.  Rows equal in all columns count once; two NULLs are equal,
    and so are two NaNs.  The number of sets grows fast with the columns, so select
    those of interest from wide tables.
    """
    run_dir = new_run_dir(df.sparkSession, "dependencies")
    rows = write_table(df.select(*_comparable(df)).distinct(), f"{run_dir}/rows")
    n_rows, *n_values = rows.agg(F.count(F.lit(1)), *[F.approx_count_distinct(F.col(f"`{c}`")) for c in df.columns]).first()
    every = tuple(range(len(df.columns)))
    ranks = [F.xxhash64(F.col(f"`{c}`"), F.col(f"`{c}`").isNull()).alias(str(i)) for i, c in enumerate(df.columns)]
    sample = rows.sample(min(1.0, sample_rows / max(n_rows, 1)), seed=11).select(*ranks).toArrow()
    in_sample = _SampleCounts([np.unique(column.to_numpy(), return_inverse=True)[1] for column in sample.columns])

    # Shared values stand in at most twice as many rows as there are rows more than values.
    # Columns in which that is at most half of the rows are worth a table of those rows.
    nearly_unique = {i for i, n in enumerate(n_values) if 2 * (n_rows - n) <= n_rows / 2}
    sharing = write_table(_sharing_rows(rows, nearly_unique), f"{run_dir}/sharing")
    n_apart = n_rows - sharing.count()

    def counted(wanted: list[Columns]) -> dict[Columns, int]:
        """Distinct combinations of each set of columns over all rows."""
        in_sharing = {i: chosen for i, chosen in enumerate(wanted) if nearly_unique & set(chosen)}
        in_all = {i: chosen for i, chosen in enumerate(wanted) if i not in in_sharing}
        each = reduce(DataFrame.union, [_combinations(table, sets) for table, sets in ((sharing, in_sharing), (rows, in_all)) if sets])
        counts = dict(each.distinct().groupBy("set").count().collect())  # a row per set
        return {chosen: counts.get(i, 0) + (n_apart if i in in_sharing else 0) for i, chosen in enumerate(wanted)}

    known: dict[Columns, int] = {every: n_rows}
    found: list[tuple[Columns, int | None]] = []
    for size in range(len(every) + 1):
        open_cases = []
        for chosen in combinations(every, size):
            for goal in [None, *(i for i in every if i not in chosen)]:
                if any(goal == other and set(smaller) <= set(chosen) for smaller, other in found):
                    continue
                more = every if goal is None else tuple(sorted((*chosen, goal)))
                if in_sample(chosen) == in_sample(more):
                    open_cases.append((chosen, goal, more))
        wanted = sorted({one for chosen, _, more in open_cases for one in (chosen, more)} - set(known))
        if wanted:
            known |= counted(wanted)
        found += [(chosen, goal) for chosen, goal, more in open_cases if known[chosen] == known[more]]
    names = df.columns
    return [(",".join(names[i] for i in chosen), None if goal is None else names[goal]) for chosen, goal in found]
