"""Jobs over the shopper profile export (``shoppers``): missing-value audit
and repair, duplicate audit and removal, quartiles and outlier screening.

The export is dirty by nature: exact duplicate rows, one person under several
ids, ids reused by different people, sparse rows and impossible values.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.cleaning import (
    add_surrogate_id,
    column_means,
    dedup_except,
    drop_features,
    drop_sparse_rows,
    impute_missing,
)
from cartlens.operators.dependencies import keys_and_dependencies
from cartlens.operators.estimates import impute_by_prediction
from cartlens.operators.isolation import oddness
from cartlens.operators.linkage import same_entity
from cartlens.operators.profiling import (
    distinct_count_except,
    duplicate_audit,
    id_uniqueness,
    missing_ranking,
    missing_ratio,
    row_missing_count,
)
from cartlens.operators.quantiles import (
    approx_quantiles,
    attach_flags,
    exact_quantiles,
    iqr_bounds,
    outlier_flags,
    outlier_values,
)
from cartlens.sources.tables import ITEM_CATALOG, SHOPPER_COLUMNS, SHOPPERS, read_table
from cartlens.storage import new_run_dir, write_table

BODY_COLUMNS = ["age", "height", "weight"]
OUTLIER_COLUMNS = ["weight", "height", "age"]
MISSING_GENDER = "missing"


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOPPERS)


# --------------------------------------------------------------------------
# missing values


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and empty-string cells per profile column, ranked by total
    missing (most first, ties to the earlier column).  One scan."""
    return missing_ranking(shoppers(spark, data_dir))


def _missing_report_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    rows = ",\n    ".join(
        f"('{c}', {i}, (SELECT count(*) FROM {table} WHERE {c} IS NULL), "
        + (f"(SELECT count(*) FROM {table} WHERE {c} = ''))" if is_text else "0)")
        for i, (c, is_text) in enumerate(columns)
    )
    return f"""
WITH c AS (SELECT * FROM (VALUES
    {rows}
  ) AS t(column_name, ordinal, n_null, n_blank))
SELECT column_name, CAST(n_null AS BIGINT) AS n_null, CAST(n_blank AS BIGINT) AS n_blank,
       CAST(n_null + n_blank AS BIGINT) AS n_missing,
       CAST(row_number() OVER (ORDER BY n_null + n_blank DESC, ordinal) AS INTEGER) AS rank
FROM c
"""


_TEXT = {"gender", "income", "city"}
MISSING_VALUE_REPORT_SQL = _missing_report_sql(
    "shoppers", [(c, c in _TEXT) for c in SHOPPER_COLUMNS]
)


def row_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells of every profile row (one output row per input row)."""
    return row_missing_count(shoppers(spark, data_dir), "user_id")


ROW_MISSING_COUNTS_SQL = (
    "SELECT user_id, CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in SHOPPER_COLUMNS)
    + " AS INTEGER) AS n_missing FROM shoppers"
)


def missing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the NULL fraction of every profile column."""
    return missing_ratio(shoppers(spark, data_dir))


MISSING_RATIOS_SQL = (
    "SELECT "
    + ", ".join(
        f"1 - CAST(count({c}) AS DOUBLE) / nullif(count(*), 0) AS {c}_missing"
        for c in SHOPPER_COLUMNS
    )
    + " FROM shoppers"
)


def drop_sparse_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows with at least three present cells (NULL and NaN are
    missing), unchanged."""
    return drop_sparse_rows(shoppers(spark, data_dir), min_present=3)


def _present(c: str, floating: bool) -> str:
    if floating:
        return f"CAST({c} IS NOT NULL AND NOT isnan({c}) AS INTEGER)"
    return f"CAST({c} IS NOT NULL AS INTEGER)"


_FLOAT = {"height", "weight"}


def _present_count(columns: list[str]) -> str:
    return " + ".join(_present(c, c in _FLOAT) for c in columns)


DROP_SPARSE_PROFILES_SQL = (
    f"SELECT * FROM shoppers WHERE {_present_count(SHOPPER_COLUMNS)} >= 3"
)

_REPAIR_COLUMNS = [c for c in SHOPPER_COLUMNS if c != "income"]


def _kept_for_repair(df: DataFrame) -> DataFrame:
    return drop_sparse_rows(drop_features(df, ["income"]), min_present=3)


def profile_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of age, height and weight over the rows that survive the
    sparse-row filter once income is dropped."""
    return column_means(_kept_for_repair(shoppers(spark, data_dir)), BODY_COLUMNS)


_KEPT_SQL = f"SELECT * EXCLUDE (income) FROM shoppers WHERE {_present_count(_REPAIR_COLUMNS)} >= 3"

PROFILE_COLUMN_MEANS_SQL = f"""
SELECT avg(age) AS age, avg(CAST(height AS DOUBLE)) AS height, avg(CAST(weight AS DOUBLE)) AS weight
FROM ({_KEPT_SQL})
"""


def impute_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row with NULL age, height and weight filled by the
    column mean (age truncated to a whole number, height and weight as
    float) and NULL gender filled with 'missing'."""
    return impute_missing(
        shoppers(spark, data_dir), BODY_COLUMNS, constants={"gender": MISSING_GENDER}
    )


def _impute_sql(source: str, columns: list[str]) -> str:
    fills = {
        "gender": "coalesce(gender, 'missing') AS gender",
        "age": "coalesce(age, CAST(trunc(m.a) AS BIGINT)) AS age",
        "height": "coalesce(height, CAST(m.h AS FLOAT)) AS height",
        "weight": "coalesce(weight, CAST(m.w AS FLOAT)) AS weight",
    }
    select = ", ".join(fills.get(c, c) for c in columns)
    return f"""
WITH src AS ({source}),
m AS (SELECT avg(age) AS a, avg(CAST(height AS DOUBLE)) AS h, avg(CAST(weight AS DOUBLE)) AS w FROM src)
SELECT {select} FROM src, m
"""


IMPUTE_PROFILES_SQL = _impute_sql("SELECT * FROM shoppers", SHOPPER_COLUMNS)


def repair_profiles(df: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The profile repair job: audit missing values, drop income, drop rows
    with fewer than three non-NULL cells, fill gaps (means over the kept
    rows, 'missing' for gender) and write the repaired table.  Returns the
    written tables."""
    written = {
        "row_missing_counts": write_table(
            row_missing_count(df, "user_id"), f"{out_dir}/reports/row_missing_counts"
        ),
        "missing_ratios": write_table(missing_ratio(df), f"{out_dir}/reports/missing_ratios"),
    }
    kept = drop_sparse_rows(drop_features(df, ["income"]), min_present=3, nan_is_missing=False)
    repaired = impute_missing(kept, BODY_COLUMNS, constants={"gender": MISSING_GENDER})
    written["profiles"] = write_table(repaired, f"{out_dir}/profiles")
    return written


def profile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs :func:`repair_profiles` into a fresh folder and returns the
    repaired profile table."""
    run = repair_profiles(shoppers(spark, data_dir), new_run_dir(spark, "profile_repair"))
    return run["profiles"]


_KEPT_NON_NULL_SQL = (
    "SELECT * EXCLUDE (income) FROM shoppers WHERE "
    + " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _REPAIR_COLUMNS)
    + " >= 3"
)

PROFILE_REPAIR_SQL = _impute_sql(_KEPT_NON_NULL_SQL, _REPAIR_COLUMNS)


# --------------------------------------------------------------------------
# duplicates


def duplicate_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all profile rows and distinct profile rows (NULL-safe)."""
    return duplicate_audit(shoppers(spark, data_dir))


DUPLICATE_AUDIT_SQL = """
SELECT (SELECT count(*) FROM shoppers) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers)) AS n_distinct_rows
"""


def distinct_count_except_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct profiles when the id is ignored."""
    return distinct_count_except(shoppers(spark, data_dir), ["user_id"])


DISTINCT_COUNT_EXCEPT_ID_SQL = """
SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * EXCLUDE (user_id) FROM shoppers)
"""


def id_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: non-NULL ids and distinct ids of the profile export."""
    return id_uniqueness(shoppers(spark, data_dir), "user_id")


ID_UNIQUENESS_SQL = """
SELECT count(user_id) AS n_ids, count(DISTINCT user_id) AS n_distinct_ids FROM shoppers
"""


def dedup_profiles(df: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """The profile de-duplication job.

    Rows equal in every column but ``user_id`` are one person and keep the
    smallest id; exact copies fold into the same group, so one grouped
    aggregate (combined map-side) removes both kinds of duplicate.  A
    surrogate ``new_id`` is added and the table written.  Reports: row and
    distinct-row counts of the input, distinct count without the id, and id
    counts after de-duplication (the last two read from the written table).
    """
    written = {"row_counts": write_table(duplicate_audit(df), f"{out_dir}/reports/row_counts")}
    people = add_surrogate_id(dedup_except(df, ["user_id"]), "new_id")
    out = write_table(people, f"{out_dir}/profiles")
    written["distinct_except_id"] = write_table(
        out.agg(F.count(F.lit(1)).alias("n_distinct")), f"{out_dir}/reports/distinct_except_id"
    )
    written["id_counts"] = write_table(
        id_uniqueness(out, "user_id"), f"{out_dir}/reports/id_counts"
    )
    written["profiles"] = out
    return written


def profile_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs :func:`dedup_profiles` into a fresh folder and returns the
    de-duplicated profiles."""
    run = dedup_profiles(shoppers(spark, data_dir), new_run_dir(spark, "profile_dedup"))
    return run["profiles"]


# --------------------------------------------------------------------------
# quartiles and outliers


def profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first and third quartiles of age, height and weight (values
    present in the column, no interpolation)."""
    return exact_quantiles(shoppers(spark, data_dir), BODY_COLUMNS)


def _exact_quartile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            f"""SELECT '{c}' AS column_name, {i} AS ordinal,
  max(CASE WHEN r = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
  max(CASE WHEN r = greatest(1, ceil(0.75 * n)) THEN v END) AS q3
FROM (SELECT CAST({c} AS DOUBLE) AS v, row_number() OVER (ORDER BY {c}) AS r,
             count(*) OVER () AS n FROM {table} WHERE {c} IS NOT NULL)"""
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_QUARTILES_SQL = (
    "SELECT column_name, q1, q3 FROM ("
    + _exact_quartile_sql("shoppers", BODY_COLUMNS)
    + ") ORDER BY ordinal"
)


def _exact_bounds(df: DataFrame, cols: list[str]) -> DataFrame:
    return iqr_bounds(exact_quantiles(df, cols))


def profile_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences (k = 1.5) of age, height and weight from exact
    quartiles."""
    return _exact_bounds(shoppers(spark, data_dir), BODY_COLUMNS)


def _bounds_sql(columns: list[str]) -> str:
    return f"""
SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM ({_exact_quartile_sql("shoppers", columns)}) ORDER BY ordinal"""


PROFILE_IQR_BOUNDS_SQL = _bounds_sql(BODY_COLUMNS)


def outlier_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weight, height and age value strictly outside its exact Tukey
    fences, with the row's user_id; one scan of the profiles after the
    fences are known."""
    df = shoppers(spark, data_dir)
    return outlier_values(df, _exact_bounds(df, OUTLIER_COLUMNS), OUTLIER_COLUMNS, ["user_id"])


OUTLIER_LISTING_SQL = " UNION ALL ".join(
    f"""SELECT s.user_id, '{c}' AS column_name, CAST(s.{c} AS DOUBLE) AS value
FROM shoppers s, ({_bounds_sql(OUTLIER_COLUMNS)}) b
WHERE b.column_name = '{c}' AND (CAST(s.{c} AS DOUBLE) < b.lower OR CAST(s.{c} AS DOUBLE) > b.upper)"""
    for c in OUTLIER_COLUMNS
)


def outlier_rows_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows joined back to per-row outlier flags on user_id, the way
    the flags were first used: an id held by m rows yields m * m rows and may
    take flags from another row with the same id."""
    df = shoppers(spark, data_dir)
    flags = outlier_flags(df, _exact_bounds(df, OUTLIER_COLUMNS), OUTLIER_COLUMNS, keep=["user_id"])
    rows = df.select("user_id", *OUTLIER_COLUMNS)
    return attach_flags(rows, flags, "user_id")


OUTLIER_ROWS_JOINED_SQL = f"""
WITH b AS ({_bounds_sql(OUTLIER_COLUMNS)}),
f AS (
  SELECT s.user_id,
    NOT (CAST(s.weight AS DOUBLE) BETWEEN (SELECT lower FROM b WHERE column_name = 'weight')
                                      AND (SELECT upper FROM b WHERE column_name = 'weight')) AS weight_outlier,
    NOT (CAST(s.height AS DOUBLE) BETWEEN (SELECT lower FROM b WHERE column_name = 'height')
                                      AND (SELECT upper FROM b WHERE column_name = 'height')) AS height_outlier,
    NOT (CAST(s.age AS DOUBLE) BETWEEN (SELECT lower FROM b WHERE column_name = 'age')
                                   AND (SELECT upper FROM b WHERE column_name = 'age')) AS age_outlier
  FROM shoppers s
)
SELECT s.user_id, s.weight, s.height, s.age, f.weight_outlier, f.height_outlier, f.age_outlier
FROM shoppers s JOIN f ON s.user_id = f.user_id
"""


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third quartiles of age, height and weight from quantile
    sketches at a relative rank error of 0.05 (one pass, bounded memory)."""
    return approx_quantiles(shoppers(spark, data_dir), BODY_COLUMNS, relative_error=0.05)


def screen_outliers(df: DataFrame, out_dir: str, relative_error: float = 0.05) -> dict[str, DataFrame]:
    """The outlier screening job: approximate quartile fences for weight,
    height and age, then outlier flags on every row.

    The fences are written first and the flags use the written fences, so
    the reported fences are exactly the ones applied even though a sketch
    may answer differently on another run.  Reports: the fences, and the
    rows flagged on weight and on age.
    """
    fences = write_table(
        iqr_bounds(approx_quantiles(df, OUTLIER_COLUMNS, relative_error=relative_error)),
        f"{out_dir}/reports/fences",
    )
    flagged = outlier_flags(df, fences, OUTLIER_COLUMNS, keep=["user_id", *OUTLIER_COLUMNS])
    out = write_table(flagged, f"{out_dir}/flags")
    return {
        "fences": fences,
        "flags": out,
        "weight_outliers": write_table(
            out.where("weight_outlier").select("user_id", "weight"), f"{out_dir}/reports/weight_outliers"
        ),
        "age_outliers": write_table(
            out.where("age_outlier").select("user_id", "age"), f"{out_dir}/reports/age_outliers"
        ),
    }


def outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs :func:`screen_outliers` into a fresh folder and returns the
    flagged profile rows."""
    return screen_outliers(shoppers(spark, data_dir), new_run_dir(spark, "outlier_screen"))["flags"]


def table_keys_and_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimal keys of the profile export and the item catalog, and which of
    their columns determine others, to know before joining or de-duplicating."""
    found = [(name, *one) for name in (SHOPPERS, ITEM_CATALOG) for one in keys_and_dependencies(read_table(spark, data_dir, name))]
    return spark.createDataFrame(found, "table_name string, column_set string, determines string")


# --------------------------------------------------------------------------
# one person under several profiles


def _one_spelling(column: str) -> Column:
    """Text in one Unicode form and in lower case, without spaces around it; NULL if nothing is left."""

    @F.pandas_udf("string")
    def normalized(text: pd.Series) -> pd.Series:
        return text.str.normalize("NFC").str.strip().str.lower().str.normalize("NFC")

    return F.nullif(normalized(column), F.lit(""))


def _income_digits() -> Column:
    """Income without blanks and thousands commas; NULL if nothing is left."""
    return F.nullif(F.replace(F.trim("income"), F.lit(","), F.lit("")), F.lit(""))


def same_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with a person_id, equal in the profiles of one person even if
    the id, the spelling or one value differs.  An equal user_id joins nothing."""
    compared = {c: F.nanvl(c, F.lit(None)).cast("string") for c in ("height", "weight")}
    compared |= {c: F.col(c).cast("string") for c in ("age", "signup_time")} | {c: _one_spelling(c) for c in ("gender", "city")}
    compared["income"] = _income_digits()
    return same_entity(shoppers(spark, data_dir), compared, [["signup_time"], ["age", "height", "weight"]], out_col="person_id")


def impute_profiles_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row with missing (NULL or NaN) age, height and weight estimated
    from the row's other columns, the id apart."""
    return impute_by_prediction(
        shoppers(spark, data_dir),
        BODY_COLUMNS,
        numbers={"income": _income_digits().try_cast("double"), "signup_time": F.col("signup_time")},
        categories={c: _one_spelling(c) for c in ("gender", "city")},
    )


def odd_profile_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile's id and body measures with a score of how odd the measures are
    together, which fences on single columns cannot tell."""
    return oddness(shoppers(spark, data_dir).select("user_id", *BODY_COLUMNS), BODY_COLUMNS)
