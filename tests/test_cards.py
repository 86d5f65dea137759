"""Card-export ingest and statistics against reference SQL, plus the line
classifier on hand-made lines."""

from __future__ import annotations

import os

import pytest

from cartlens.plans import cards as C
from cartlens.sources.card_csv import CARD_HEADER, header_names, read_integer_csv_lines
from tests.compare import check_against_sql
from tests.conftest import duckdb_for

CASES = [
    ("card_export_ingest", C.card_export_ingest, C.CARD_EXPORT_INGEST_SQL),
    ("card_bad_lines", C.card_bad_lines, C.CARD_BAD_LINES_SQL),
    ("card_statistics", C.card_statistics, C.CARD_STATISTICS_SQL),
    ("card_gender_counts", C.card_gender_counts, C.CARD_GENDER_COUNTS_SQL),
    ("card_cardholder_balance_corr", C.card_cardholder_balance_corr, C.CARD_CARDHOLDER_BALANCE_CORR_SQL),
    ("card_outlier_screen", C.card_outlier_screen, C.CARD_OUTLIER_SCREEN_SQL),
    ("card_balance_centered_by_state", C.card_balance_centered_by_state, C.CARD_BALANCE_CENTERED_BY_STATE_SQL),
    ("card_ids_by_state", C.card_ids_by_state, C.CARD_IDS_BY_STATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), duckdb_for(data_dir), sql)


def test_header_names_lose_quotes():
    assert header_names(CARD_HEADER)[:3] == ["custID", "gender", "state"]
    assert header_names('a,"b"') == ["a", "b"]


# Lines made up for the test: a header copy, good records (one padded), and
# broken ones of every kind.
LINES = [
    (1, CARD_HEADER),
    (2, "1,1,3,1,100,4,0,50,0"),
    (3, "2,2,5,2, 300,9,1,60,1"),
    (4, CARD_HEADER),
    (5, ""),
    (6, "3,1,3,1,,4,0,50,0"),
    (7, "4,1,3,1,812.5,4,0,50,0"),
    (8, "5,1,3,1,n/a,4,0,50,0"),
    (9, "6,1,3,1,100,4,0,50"),
    (10, "7,1,3,1,99999999999999999999,4,0,50,0"),
    (11, "-8,1,3,1,0,4,0,50,0"),
    (12, "1,1,3,1,100,4,0,50,0"),
]


def test_lines_partition_into_header_valid_and_bad(spark):
    lines = spark.createDataFrame(
        [("f.csv", n, text) for n, text in LINES], "file_name string, line_no long, line string"
    )
    records, quarantine = read_integer_csv_lines(lines)
    ids = sorted(r["custID"] for r in records.collect())
    assert ids == [-8, 1, 1, 2]
    assert records.where("custID = 2").first()["balance"] == 300
    assert sorted(r["line_no"] for r in quarantine.collect()) == [5, 6, 7, 8, 9, 10]
    assert records.dtypes[0] == ("custID", "bigint")


def test_reading_csv_files_numbers_lines_per_file(spark, tmp_path):
    from cartlens.sources.card_csv import read_integer_csv

    # made-up export files for the test: a header, records, a header copy and a broken line
    header = '"a","b"'
    (tmp_path / "one.csv").write_text(f"{header}\n1,2\n3, 4\n{header}\n5,x\n")
    (tmp_path / "two.csv").write_text(f"{header}\n7,8\n")
    records, quarantine = read_integer_csv(spark, str(tmp_path), header=header)
    assert sorted(tuple(r) for r in records.collect()) == [(1, 2), (3, 4), (7, 8)]
    bad = quarantine.collect()
    assert [(r["line_no"], r["line"]) for r in bad] == [(5, "5,x")]
    assert bad[0]["file_name"].endswith("one.csv")


def test_strict_reading_fails_on_a_bad_line(spark, tmp_path):
    from cartlens.sources.card_csv import read_integer_csv

    # made-up export file for the test with one broken line
    (tmp_path / "one.csv").write_text('"a","b"\n1,2\n3,x\n')
    records, _ = read_integer_csv(spark, str(tmp_path), header='"a","b"', on_bad="fail")
    with pytest.raises(Exception, match="bad CSV line at .*one.csv:3"):
        records.collect()
    (tmp_path / "one.csv").write_text('"a","b"\n1,2\n"a","b"\n3, 4\n')
    records, _ = read_integer_csv(spark, str(tmp_path), header='"a","b"', on_bad="fail")
    assert sorted(tuple(r) for r in records.collect()) == [(1, 2), (3, 4)]


def test_a_line_break_at_the_end_makes_a_line_invalid(spark):
    from cartlens.sources.card_csv import classify_lines

    line = "1,1,2,1,30,4,5,6,0"
    df = spark.createDataFrame([(line,), (line + "\r",), (line + "\n",)], "line string")
    assert [r["kind"] for r in classify_lines(df).collect()] == ["valid", "bad", "bad"]


def test_line_numbers_hold_when_files_are_cut_into_splits(spark, tmp_path):
    from cartlens.sources.card_csv import read_integer_csv

    # made-up export files for the test, with every kind of line end and a blank line
    breaks = ["\n", "\r\n", "\r"]
    for name in ("one", "two"):
        rows = "".join(f"{n},{n}{breaks[n % 3]}" for n in range(2, 3000))
        (tmp_path / f"{name}.csv").write_text('"a","b"\n' + rows + "\n\n5,x", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
        records, quarantine = read_integer_csv(spark, str(tmp_path), header='"a","b"', keep=["file_name", "line_no"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = records.collect()
    assert len(found) == 2 * 2998 and all(r["line_no"] == r["a"] for r in found)
    assert {(r["line_no"], r["line"]) for r in quarantine.collect()} == {(3000, ""), (3001, "5,x")}
