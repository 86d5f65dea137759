"""Items that the same shoppers bought.

Joining the purchases to themselves on the shopper would emit every pair of items
of every shopper, and a reseller's account alone can hold most of the catalog.
Instead the items are cut into blocks and the shoppers into chunks.  The purchases
of one chunk in one pair of blocks meet in a group, where pairs are counted in a
dense array of block size.  With one chunk these counts are final, and only the partners
that can be among an item's best leave the task; else all counts leave it and are
summed over the chunks.  A best-selling item is spread over the chunks, a busy
shopper over the pairs of blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.neighbors import matching_rows
from cartlens.storage import shared_dir
from cartlens.workers import ship_package

BLOCK_ITEMS = 1024
#: Average number of purchases of a chunk of shoppers in a pair of blocks.
CHUNK_PURCHASES = 2_000_000


def _shared_shoppers(table: pa.Table) -> pa.Table:
    """``(low, high, n)``: shoppers of this group for each pair of items with one
    from the left side (side 0, or 2 for both) and one from the right (1 or 2)."""
    side, user, item = (table.column(name).to_numpy() for name in ("side", "user_id", "item_id"))
    left, right = side != 1, side != 0
    l_items, l_code = np.unique(item[left], return_inverse=True)
    r_items, r_code = np.unique(item[right], return_inverse=True)
    width = len(r_items)
    counts = np.zeros(len(l_items) * width, np.int64)
    for a, b in matching_rows(user[left], user[right]):
        counts += np.bincount(l_code[a] * width + r_code[b], minlength=len(counts))
    found = np.flatnonzero(counts)
    one, other = (l_items[found // width], r_items[found % width]) if len(found) else (item[:0], item[:0])
    # Inside a single block every pair appears in both orders.
    keep = one < other if (side == 2).any() else one != other
    one, other = one[keep], other[keep]
    return pa.table({"low": np.minimum(one, other), "high": np.maximum(one, other), "n": counts[found][keep]})


def _best_partners(pairs: pa.Table, n: int) -> pa.Table:
    """``(item_id, other_id, n_shoppers)``: for each item of these pairs the ``n``
    others with the most shoppers, ties by the smaller id."""
    low, high, count = (pairs[name].to_numpy() for name in ("low", "high", "n"))
    item, other, count = np.r_[low, high], np.r_[high, low], np.r_[count, count]
    order = np.lexsort((other, -count, item))
    starts = np.flatnonzero(np.diff(item[order], prepend=item[order][:1] - 1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    best = order[place < n]
    return pa.table({"item_id": item[best], "other_id": other[best], "n_shoppers": count[best]})


def bought_together(purchases: DataFrame, n: int = 10) -> DataFrame:
    """``(item_id, rank, other_id, n_shoppers)``: for each item the ``n`` others
    that most shoppers bought as well, ties by the smaller id.  ``purchases`` has
    ``user_id`` and ``item_id``; repeated rows count once, rows with a NULL not at
    all.  Items without a partner get no row."""
    spark = purchases.sparkSession
    shared_dir(spark)
    bought = (
        purchases.select(F.col("user_id").cast("long"), F.col("item_id").cast("long"))
        .where("user_id IS NOT NULL AND item_id IS NOT NULL")
        .distinct()
        .checkpoint(eager=True)
    )
    n_items = bought.agg(F.approx_count_distinct("item_id")).first()[0]
    blocks = max(1, math.ceil(n_items / BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    # A purchase goes to the blocks in which its shopper bought something, whatever the size of the catalog.
    baskets = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set(block).alias("blocks")).checkpoint(eager=True)
    n_copies = baskets.agg(F.sum(F.col("n") * F.size("blocks"))).first()[0] or 0
    chunks = max(1, math.ceil(n_copies / (blocks * (blocks + 1) // 2) / CHUNK_PURCHASES))
    spread = bought.join(baskets, "user_id").select(
        "user_id", "item_id", block.alias("b"), F.explode("blocks").alias("x"), F.pmod(F.xxhash64("user_id"), F.lit(chunks)).cast("int").alias("chunk")
    )
    side = F.when(F.col("b") == F.col("x"), 2).when(F.col("b") < F.col("x"), 0).otherwise(1).cast("tinyint")
    groups = ["low_block", "high_block", "chunk"]
    sided = spread.select(
        side.alias("side"), "user_id", "item_id", F.least("b", "x").alias(groups[0]), F.greatest("b", "x").alias(groups[1]), "chunk"
    )
    ship_package(spark)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_copies / CHUNK_PURCHASES))
    grouped = sided.repartition(tasks, *groups).groupBy(*groups)
    if chunks == 1:
        partners = grouped.applyInArrow(lambda table: _best_partners(_shared_shoppers(table), n), "item_id long, other_id long, n_shoppers long")
    else:
        partial = grouped.applyInArrow(_shared_shoppers, "low long, high long, n long")
        both = F.inline(F.array(*[
            F.struct(F.col(one).alias("item_id"), F.col(other).alias("other_id")) for one, other in (("low", "high"), ("high", "low"))
        ]))
        partners = partial.groupBy("low", "high").agg(F.sum("n").alias("n_shoppers")).select("n_shoppers", both)
    order = Window.partitionBy("item_id").orderBy(F.col("n_shoppers").desc(), "other_id")
    ranked = partners.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("item_id", "rank", "other_id", "n_shoppers")
