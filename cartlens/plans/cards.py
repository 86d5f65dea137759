"""Jobs over the card-holder CSV export (``card_export_lines``): ingest with
quarantine, and the statistics computed on the typed card table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.profiling import describe_columns, pearson_corr, value_counts
from cartlens.operators.quantiles import exact_quantiles, iqr_bounds, outlier_values
from cartlens.operators.windows import center_by_group
from cartlens.sources.card_csv import (
    CARD_HEADER,
    bad_lines,
    classified_schema,
    classify_lines,
    valid_records,
    write_classified,
    written_bad_lines,
    written_records,
)
from cartlens.sources.tables import CARD_EXPORT_LINES, read_table
from cartlens.storage import new_run_dir

STAT_COLUMNS = ["balance", "numTrans", "numIntlTrans"]


def card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARD_EXPORT_LINES)


def card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid records of the export as a typed table (not written)."""
    return valid_records(classify_lines(card_lines(spark, data_dir)))


def ingest_card_lines(lines: DataFrame, out_dir: str, header: str = CARD_HEADER) -> dict[str, DataFrame]:
    """The ingest job: classify all lines in one pass and write them below
    ``<out_dir>/lines``, a folder per kind.  Returns the typed records
    (``cards``) and the lines that are neither a record nor a header copy, with
    file name and line number (``quarantine``)."""
    path = f"{out_dir}/lines"
    write_classified(lines, path, header)
    written = lines.sparkSession.read.schema(classified_schema(header)).parquet(path)
    return {"cards": written_records(written, header), "quarantine": written_bad_lines(written)}


def card_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs :func:`ingest_card_lines` into a fresh folder and returns the
    written card table."""
    return ingest_card_lines(card_lines(spark, data_dir), new_run_dir(spark, "card_ingest"))["cards"]


_FIELDS = ["custID", "gender", "state", "cardholder", "balance", "numTrans", "numIntlTrans", "creditLine", "fraudRisk"]

_CLASSIFIED_SQL = """
WITH l AS (
  SELECT file_name, line_no, line, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f
  FROM card_export_lines
), c AS (
  SELECT *, CASE
      WHEN line = '"custID","gender","state","cardholder","balance","numTrans","numIntlTrans","creditLine","fraudRisk"' THEN 'header'
      WHEN len(f) = 9 AND list_aggregate(list_transform(f, lambda x:
             regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL), 'bool_and') THEN 'valid'
      ELSE 'bad' END AS kind
  FROM l
)"""

CARD_RECORDS_SQL = (
    _CLASSIFIED_SQL
    + "\nSELECT "
    + ", ".join(f"CAST(f[{i + 1}] AS BIGINT) AS {n}" for i, n in enumerate(_FIELDS))
    + " FROM c WHERE kind = 'valid'"
)

CARD_EXPORT_INGEST_SQL = CARD_RECORDS_SQL


def card_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the export: lines that are neither a header copy
    nor a valid nine-integer record, with file name and line number."""
    return bad_lines(classify_lines(card_lines(spark, data_dir)))


CARD_BAD_LINES_SQL = _CLASSIFIED_SQL + "\nSELECT file_name, line_no, line FROM c WHERE kind = 'bad'"


def card_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of balance,
    numTrans and numIntlTrans over the valid records (one aggregate)."""
    return describe_columns(card_records(spark, data_dir), STAT_COLUMNS)


CARD_STATISTICS_SQL = f"""
WITH r AS ({CARD_RECORDS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM r"
    for c in STAT_COLUMNS
)


def card_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records per gender code."""
    return value_counts(card_records(spark, data_dir), ["gender"], "n")


CARD_GENDER_COUNTS_SQL = f"WITH r AS ({CARD_RECORDS_SQL}) SELECT gender, count(*) AS n FROM r GROUP BY gender"


def card_cardholder_balance_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of cardholder and balance over the valid records;
    NULL when undefined."""
    return pearson_corr(card_records(spark, data_dir), "cardholder", "balance")


CARD_CARDHOLDER_BALANCE_CORR_SQL = f"""
WITH r AS ({CARD_RECORDS_SQL})
SELECT CASE WHEN var_pop(cardholder) > 0 AND var_pop(balance) > 0
            THEN corr(cardholder, balance) END AS corr FROM r
"""


def card_outlier_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose balance, numTrans or numIntlTrans is strictly outside
    the exact Tukey fences of its column, one row per record and column."""
    records = card_records(spark, data_dir)
    bounds = iqr_bounds(exact_quantiles(records, STAT_COLUMNS))
    out = outlier_values(records, bounds, STAT_COLUMNS, ["custID"])
    return out.select("custID", "column_name", F.col("value").cast("long").alias("value"))


CARD_OUTLIER_SCREEN_SQL = f"""
WITH r AS ({CARD_RECORDS_SQL}),
b AS (""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  max(CASE WHEN k = greatest(1, ceil(0.25 * n)) THEN v END) AS q1,
  max(CASE WHEN k = greatest(1, ceil(0.75 * n)) THEN v END) AS q3
FROM (SELECT {c} AS v, row_number() OVER (ORDER BY {c}) AS k, count(*) OVER () AS n FROM r)"""
    for c in STAT_COLUMNS
) + ")\n" + " UNION ALL ".join(
    f"""SELECT r.custID, '{c}' AS column_name, r.{c} AS value FROM r, b
WHERE b.column_name = '{c}' AND (r.{c} < b.q1 - 1.5 * (b.q3 - b.q1) OR r.{c} > b.q3 + 1.5 * (b.q3 - b.q1))"""
    for c in STAT_COLUMNS
)


def card_balance_centered_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's balance minus the mean balance of its state."""
    records = card_records(spark, data_dir).select("custID", "state", "balance")
    centered = center_by_group(records, ["state"], "balance", "balance_centered")
    return centered.select("custID", "state", "balance", "balance_centered")


CARD_BALANCE_CENTERED_BY_STATE_SQL = f"""
WITH r AS ({CARD_RECORDS_SQL})
SELECT custID, state, balance, balance - avg(balance) OVER (PARTITION BY state) AS balance_centered FROM r
"""


def card_ids_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the customer ids of its records in ascending order,
    repeats kept (partial lists are merged per state, then sorted)."""
    records = card_records(spark, data_dir)
    return records.groupBy("state").agg(F.sort_array(F.collect_list("custID")).alias("cust_ids"))


CARD_IDS_BY_STATE_SQL = f"""
WITH r AS ({CARD_RECORDS_SQL})
SELECT state, list(custID ORDER BY custID) AS cust_ids FROM r GROUP BY state
"""
