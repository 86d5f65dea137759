"""Chat conversations as training text, without logged snapshots of longer ones.

A client that logs a conversation after every turn leaves many conversations
that are prefixes of the last one.  Each turn gets a running hash of its
conversation so far.  A conversation whose final hash is also the hash in front
of another one's turn is such a snapshot, and only maximal conversations are
rendered.

The running hash is a running total of hashes of single turns.  Totals are made
by ranges of turns, so one endless conversation is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.windows import running_total
from cartlens.storage import new_run_dir, write_table

#: Two independent 64-bit hashes tell conversations apart.
_HASHES = ["hash_a", "hash_b"]


def _turn_hash(seed: int) -> Column:
    # NULLs do not change a hash, so each field stands behind a flag.
    fields = [part for name in ("turn", "role", "text") for part in (F.col(name).isNull(), F.col(name))]
    return F.xxhash64(F.lit(seed), *fields).cast("decimal(20,0)")


def _escaped(value: Column) -> Column:
    return F.replace(value, F.lit("<|"), F.lit("<\\|"))


def rendered_conversations(turns: DataFrame, part_turns: int = 128) -> DataFrame:
    """Maximal conversations of `turns` (conv_id, turn, role, text) as marked-up text.

    Turns are ordered by turn (NULL last), role and text; repeated rows count
    once.  Of equal conversations the one with the smallest conv_id stays.
    NULL role reads as `unknown`, NULL text as empty; rows with a NULL conv_id
    belong to no conversation and are left out.  Text that looks like a mark is
    escaped.  A conversation of more than `part_turns` turns comes in several
    rows, numbered by `part` from 0.

    Columns: conv_id, part, n_turns (in this part), snapshots (conversations
    that this one stands for, itself included, if they are equal) and text.
    """
    folder = new_run_dir(turns.sparkSession, "conversations")
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").isNull().alias("late"), "turn", "role", "text").distinct()
    hashed = rows.select("*", F.lit(1).alias("place"), *(_turn_hash(seed).alias(name) for seed, name in enumerate(_HASHES)))
    states = write_table(running_total(hashed, ["late", "turn", "role", "text"], ["place", *_HASHES], ["conv_id"]), f"{folder}/states")

    def state(*sums: Column) -> list[Column]:
        return [total.cast("decimal(38,0)").alias(name) for total, name in zip(sums, _HASHES)]

    final = states.groupBy("conv_id").agg(*state(*(F.sum(name) for name in _HASHES)))
    whole = final.groupBy(*_HASHES).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots"))
    before_a_turn = states.where("cum_place > 1").select(*state(*(F.col(f"cum_{name}") - F.col(name) for name in _HASHES))).distinct()
    maximal = whole.join(before_a_turn, _HASHES, "left_anti").select("conv_id", "snapshots")

    mark = F.concat(F.lit("<|"), _escaped(F.coalesce("role", F.lit("unknown"))), F.lit("|>\n"))
    rendered = F.concat(mark, _escaped(F.coalesce("text", F.lit(""))), F.lit("\n<|end|>\n"))
    lines = states.join(maximal, "conv_id").select(
        "conv_id", F.floor((F.col("cum_place") - 1) / part_turns).alias("part"), "snapshots", F.struct("cum_place", rendered.alias("text")).alias("line")
    )
    parts = lines.groupBy("conv_id", "part", "snapshots").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    return parts.select("conv_id", "part", F.size("lines").alias("n_turns"), "snapshots", F.array_join("lines.text", "").alias("text"))
