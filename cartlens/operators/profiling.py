"""Profiling: value frequencies, missing values, duplicates, summary statistics
and correlation.

Every per-column profile is one aggregate over one scan of the table, however
many columns it covers; results come back in long form (one row per column)
so that they can be ranked, joined or written like any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType


def _q(name: str) -> Column:
    """Column reference that tolerates dots and spaces in names."""
    return F.col(f"`{name}`")


def value_counts(df: DataFrame, cols: list[str], count_col: str = "count") -> DataFrame:
    """Rows per combination of values; NULL is a group of its own."""
    return df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_col))


def size_distribution(
    sizes: DataFrame, size_col: str, size_name: str = "goods_sum", count_name: str = "user_num"
) -> DataFrame:
    """How many rows (one per entity, such as a shopper) have each size:
    ``(size_name, count_name)``."""
    return sizes.groupBy(_q(size_col).alias(size_name)).agg(F.count(F.lit(1)).alias(count_name))


def cart_size_distribution(sizes: DataFrame, size_col: str) -> DataFrame:
    """``(goods_sum, user_num)``: how many rows (one per shopper) have each
    cart size in ``size_col``."""
    return size_distribution(sizes, size_col, "goods_sum", "user_num")


def distinct_value_counts(
    df: DataFrame, cols: list[str], distinct_col: str, count_col: str = "count"
) -> DataFrame:
    """Distinct values of ``distinct_col`` per group.

    Spark plans this as an aggregate keyed by the groups *and* the distinct
    column, so a hot group is spread over many tasks by the distinct column
    before its partial counts are merged.
    """
    return df.groupBy(*[_q(c) for c in cols]).agg(
        F.count_distinct(_q(distinct_col)).alias(count_col)
    )


def missing_count_aggs(schema: StructType) -> list[Column]:
    """Aggregate expressions ``n<i>`` (NULL cells) and ``b<i>`` (cells equal
    to '' exactly; 0 for non-string columns) for every column of a schema."""
    aggs = []
    for i, field in enumerate(schema.fields):
        c = _q(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
    return aggs


def missing_counts_long(wide: DataFrame, schema: StructType) -> DataFrame:
    """Turns the one-row result of :func:`missing_count_aggs` into
    ``(column_name, ordinal, n_null, n_blank, n_missing)``."""
    rows = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(i).alias("ordinal"),
                F.col(f"n{i}").cast("long").alias("n_null"),
                F.col(f"b{i}").cast("long").alias("n_blank"),
            )
            for i, field in enumerate(schema.fields)
        ]
    )
    return wide.select(F.inline(rows)).withColumn("n_missing", F.col("n_null") + F.col("n_blank"))


def rank_missing(counts: DataFrame) -> DataFrame:
    """Ranks a long missing-count table by ``n_missing`` (descending), ties
    to the earlier column.  The window sees one row per column, so its single
    partition is bounded by the schema width, not by the data."""
    order = Window.orderBy(F.col("n_missing").desc(), F.col("ordinal"))
    return counts.select(
        "column_name",
        "n_null",
        "n_blank",
        "n_missing",
        F.row_number().over(order).alias("rank"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, ordinal, n_null, n_blank, n_missing)`` per column.

    ``n_blank`` counts cells equal to '' exactly (spaces are a value); columns
    that are not strings have no blanks.  One aggregate computes every count.
    """
    return missing_counts_long(df.agg(*missing_count_aggs(df.schema)), df.schema)


def missing_ranking(df: DataFrame) -> DataFrame:
    """``(column_name, n_null, n_blank, n_missing, rank)``: columns ranked by
    total missing cells, most first, ties to the earlier column."""
    return rank_missing(missing_counts(df))


def missing_ratio(df: DataFrame) -> DataFrame:
    """One row: ``<c>_missing`` = 1 - (non-NULL rows / all rows) per column,
    NULL on an empty table instead of a division error."""
    total = F.count(F.lit(1))
    return df.agg(
        *[
            (F.lit(1.0) - F.try_divide(F.count(_q(c)), total)).alias(f"{c}_missing")
            for c in df.columns
        ]
    )


def balanced_sum(terms: list[Column]) -> Column:
    """Sum of many columns as a balanced tree (shallow for wide tables)."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return balanced_sum(terms[:mid]) + balanced_sum(terms[mid:])


def row_missing_count(df: DataFrame, id_col: str, out_col: str = "n_missing") -> DataFrame:
    """``(id, n_missing)``: NULL cells per row over all columns; one output row
    per input row.  The count is a balanced sum of 0/1 flags (generated code,
    shallow even for wide tables)."""
    flags = [_q(c).isNull().cast("int") for c in df.columns]
    return df.select(_q(id_col), balanced_sum(flags).alias(out_col))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_null)`` per column, from one aggregate."""
    return missing_counts(df).select("column_name", "n_null")


def blank_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_blank)``: cells equal to '' per column (0 for
    columns that are not strings), from one aggregate."""
    return missing_counts(df).select("column_name", "n_blank")


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_distinct_rows``.

    Rows are compared as structs, so two NULLs in a column are equal and rows
    holding NULLs are counted.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[_q(c) for c in df.columns])).alias("n_distinct_rows"),
    )


def distinct_count_except(
    df: DataFrame, ignore: list[str], out_col: str = "n_distinct"
) -> DataFrame:
    """One row: distinct combinations of every column except ``ignore``,
    NULL-safe as in :func:`duplicate_audit`."""
    rest = [c for c in df.columns if c not in set(ignore)]
    return df.agg(F.count_distinct(F.struct(*[_q(c) for c in rest])).alias(out_col))


def id_uniqueness(df: DataFrame, id_col: str) -> DataFrame:
    """One row: non-NULL ids and distinct non-NULL ids; a gap means ids repeat."""
    return df.agg(
        F.count(_q(id_col)).alias("n_ids"),
        F.count_distinct(_q(id_col)).alias("n_distinct_ids"),
    )


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, n, mean, stddev, min, max)`` per column, as numbers.

    ``stddev`` is the sample standard deviation, NULL below two values.  One
    aggregate covers every column.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(_q(c)).alias(f"n{i}"),
            F.avg(_q(c)).alias(f"mean{i}"),
            F.stddev_samp(_q(c)).alias(f"sd{i}"),
            F.min(_q(c)).alias(f"min{i}"),
            F.max(_q(c)).alias(f"max{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def pearson_corr(df: DataFrame, x: str, y: str, out_col: str = "corr") -> DataFrame:
    """One row: Pearson correlation of two columns over rows where both are
    present; NULL (not an error) below two rows or for a constant column."""
    xs, ys = _q(x).cast("double"), _q(y).cast("double")
    sxy = F.regr_sxy(ys, xs)
    sxx = F.regr_sxx(ys, xs)
    syy = F.regr_syy(ys, xs)
    both = xs.isNotNull() & ys.isNotNull()
    # Merged partial sums of a constant column may leave a tiny variance, so
    # constancy is read from the values themselves.
    varied = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (xs, ys)]
    return df.agg(F.when(varied[0] & varied[1], F.try_divide(sxy, F.sqrt(sxx * syy))).alias(out_col))


def column_to_list(
    df: DataFrame,
    value_col: str,
    order_by: list[str],
    by: list[str],
    out_col: str = "values",
) -> DataFrame:
    """One array per group of ``by``: the values of ``value_col`` ordered by
    ``order_by`` (ascending), duplicates kept.

    Partial lists are built map-side and merged per group, then sorted once.  For
    a whole column, however long, see :func:`cartlens.operators.windows.numbered_values`.
    """
    if not by:
        raise ValueError("name the columns to group by; numbered_values lists a whole column")
    keyed = F.struct(*[_q(c).alias(f"k{i}") for i, c in enumerate(order_by)], _q(value_col).alias("v"))
    sorted_values = F.transform(F.sort_array(F.collect_list(keyed)), lambda s: s["v"])
    return df.groupBy(*[_q(c) for c in by]).agg(sorted_values.alias(out_col))


def nan_to_null(c: Column, data_type) -> Column:
    """Floating NaN becomes NULL so that averages and sketches skip it."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.nanvl(c, F.lit(None).cast(data_type))
    return c
