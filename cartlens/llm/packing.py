"""Packing documents into fixed-size training sequences.

Documents are dealt to partitions of bounded size, and each partition packs
its own by best-fit decreasing.  Dual-feasible functions give a lower bound of
the bins that a partition needs.  Bins that cannot be saved by any exchange are
settled; where a partition may have a bin too many, the documents of its
emptiest bins move on, meet those of other partitions and are packed again.
Each round takes a fraction of the one before, in partitions of the same size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.pieces import TextEncoder
from cartlens.storage import new_run_dir, write_table
from cartlens.workers import ship_package

#: Each round packs again at most this fraction (1 / REOPENED) of its pieces.
REOPENED = 4

_PACKED = "doc_id {0}, piece int, start long, length long, ids_crc32 long, row_id long, part long, sequence_id long, offset long, settled boolean"


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Bins of `size` that items of these lengths need at least, by two families of dual-feasible functions."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=size + 1)
    values = np.arange(size + 1)
    best = -(-int((counts * values).sum()) // size)
    n_from = np.cumsum(counts[::-1])[::-1]
    sum_from = np.cumsum((counts * values)[::-1])[::-1]
    for small in np.flatnonzero(counts[: size // 2 + 1]):
        # Items over size - small fill a bin; those under small count as nothing.
        full = int(n_from[size - small + 1]) if small else 0
        kept = int(sum_from[small]) - (int(sum_from[size - small + 1]) if small else 0)
        best = max(best, full + -(-kept // size))
    for k in range(1, 21):
        scaled = values * (k + 1)
        # In units of 1 / k of a bin; exact multiples keep their own share.
        shares = np.where(scaled % size == 0, values * k / size, scaled // size)
        best = max(best, int(np.ceil((counts * shares).sum() / k - 1e-9)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's bin and offset, and each bin's free space."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_gap: list[list[int]] = [[] for _ in range(size + 1)]
    gaps = 0  # bit g is set if some bin has g tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            at = with_gap[gap].pop()
            if not with_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, at = size, len(free)
            free.append(size)
        bins[item], offsets[item] = at, size - gap
        free[at] = gap - length
        if free[at]:
            with_gap[free[at]].append(at)
            gaps |= 1 << free[at]
    return bins, offsets, np.array(free, np.int64)


def _open_bins(bins: np.ndarray, free: np.ndarray, surplus: int, size: int) -> np.ndarray:
    """The emptiest bins, as many as an exchange needs to save `surplus` bins and the last partly filled one.

    They hold at most a share of 1 / REOPENED of the items, unless a single bin holds more.
    """
    order = np.argsort(-free, kind="stable")
    enough = int(np.searchsorted(np.cumsum(free[order]), (surplus + 1) * size)) + 1
    items = np.cumsum(np.bincount(bins, minlength=len(free))[order])
    few = int(np.searchsorted(items, len(bins) // REOPENED, "right"))
    chosen = np.zeros(len(free), bool)
    chosen[order[: max(min(enough, few), 1)]] = True
    return chosen & (free > 0)


def _packer(columns: list[str], size: int, turn: int, last: bool) -> Callable[[tuple, pa.Table], pa.Table]:
    """Packs one partition; what it leaves open is not settled, unless this is the last round."""

    def pack(key: tuple[pa.Scalar, ...], items: pa.Table) -> pa.Table:
        items = items.sort_by("row_id")  # the same bins, whatever order the rows arrive in
        lengths = items.column("length").to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, size)
        surplus = len(free) - lower_bound(lengths, size)
        reopened = np.zeros(len(free), bool) if last else _open_bins(bins, free, surplus, size)
        # Unique over rounds, partitions and bins.
        first = (turn << 57) + (key[0].as_py() << 24)
        out = items.select(columns)
        for name, column in (("sequence_id", first + bins), ("offset", offsets), ("settled", ~reopened[bins])):
            out = out.append_column(name, pa.array(column))
        return out

    return pack


def pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """The documents' token ids, each ended by `end_id`, cut into pieces of at most `size`.

    Only documents longer than `size` are cut; their first piece takes the
    remainder.  NULL text counts as empty: a piece with `end_id` alone.

    Columns: doc_id, piece, start, length, ids_crc32.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TextEncoder(tokenizer_file)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(table.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                starts = [0, *range(len(ids) % size or size, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            at = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at[:, 0])), pa.array(at[:, 1].astype(np.int32)), *(pa.array(at[:, i]) for i in (2, 3, 4))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long")


def packed_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = 2048,
    end_id: int = 0,
    partition_items: int = 4000,
) -> DataFrame:
    """Place every document, whole where it fits, in as few sequences of `size` tokens as possible.

    Full pieces are sequences by themselves.  The rest is packed in partitions
    of about `partition_items` pieces; after each round, all partitions exchange
    what their bounds leave open.  That is at most a quarter of the round's pieces,
    so rounds grow with the logarithm of the corpus and no partition outgrows
    the others.  A repeated row is packed again.

    Columns: those of :func:`pieces`, sequence_id and offset.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packed-sequences")
    cut = pieces(docs, tokenizer_file, size, end_id).withColumn("row_id", F.monotonically_increasing_id())
    everything = write_table(cut, f"{folder}/pieces")
    whole = everything.where(F.col("length") == size).withColumns({"sequence_id": -1 - F.col("row_id"), "offset": F.lit(0).cast("long")})

    open_items, settled = everything.where(F.col("length") < size), []
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = [*everything.columns, "part"]
    parts = None
    while n_open := open_items.count():
        # Half as many partitions at most, in case a whole partition fits a single sequence.
        parts, turn = min(-(-n_open // partition_items), max((parts or 2 * n_open) // 2, 1)), len(settled)
        dealt = open_items.withColumn("part", F.pmod(F.xxhash64("row_id", F.lit(turn)), F.lit(parts))).select(*columns)
        packed = dealt.groupBy("part").applyInArrow(_packer(columns, size, turn, parts == 1), _PACKED.format(doc_id))
        packed = write_table(packed, f"{folder}/round-{turn}")
        settled.append(packed.where("settled"))
        open_items = packed.where("NOT settled")

    out = [*everything.columns[:-1], "sequence_id", "offset"]
    for packed in settled:
        whole = whole.select(*out).unionByName(packed.select(*out))
    return whole.select(*out)
