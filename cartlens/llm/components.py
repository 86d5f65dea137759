"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.storage import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    `links` has two columns of ids.  Each round first ties every larger
    neighbour of an id to the smallest one around it, then every smaller
    neighbour, until each id hangs on its component's smallest.  Rounds grow
    with the logarithm of a component's size; each is written as a table.

    Columns: node, component.  Ids without a link to another id are left out.
    """
    folder = new_run_dir(links.sparkSession, "components")
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, seen, turn = write_table(edges, f"{folder}/0"), None, 0
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != seen:
        seen, turn = state, turn + 1
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = write_table(smaller.union(smallest).distinct(), f"{folder}/{turn}")
    roots = edges.select(F.col("v").alias("u")).distinct().select("u", F.col("u").alias("v"))
    return edges.union(roots).toDF("node", "component")
