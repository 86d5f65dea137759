"""Jobs over the item catalog (``item_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators.quantiles import approx_quantiles, iqr_bounds
from cartlens.sources.tables import ITEM_CATALOG, read_table


def approx_item_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences (k = 1.5) of list prices from sketch quartiles at a
    relative rank error of 0.05; NULL prices ignored.  One pass."""
    catalog = read_table(spark, data_dir, ITEM_CATALOG)
    fences = iqr_bounds(approx_quantiles(catalog, ["price"], relative_error=0.05))
    return fences.select("q1", "q3", "lower", "upper")
