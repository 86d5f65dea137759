"""Parsing all-integer CSV exports kept as text lines.

The card-holder export arrives as raw lines ``(file_name, line_no, line)``.
Line 1 of every file is a quoted header, and copies of it may also appear
inside files.  Every other line should hold one integer per header column.
Parsing is a map-only projection with Spark's own string and array
functions: each line is classified as a header copy, a valid record or a bad
line, and bad lines are kept (with their file and line number) for a
quarantine table instead of failing the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartlens.storage import shared_dir

# Header line of the card-holder export, exactly as written in each file.
CARD_HEADER = (
    '"custID","gender","state","cardholder","balance","numTrans",'
    '"numIntlTrans","creditLine","fraudRisk"'
)

HEADER, VALID, BAD = "header", "valid", "bad"

LINE_COLUMNS = ["file_name", "line_no", "line"]


def header_names(header: str, sep: str = ",") -> list[str]:
    """Column names of a header line, surrounding double quotes removed."""
    names = []
    for raw in header.split(sep):
        name = raw.strip()
        if len(name) >= 2 and name[0] == '"' and name[-1] == '"':
            name = name[1:-1]
        names.append(name)
    return names


def _line_pattern(n_fields: int, sep: str) -> str:
    """A line of ``n_fields`` integers separated by ``sep``, each optionally
    padded with spaces.  ``\\z`` also rejects a line break at the very end."""
    field = " *-?[0-9]+ *"
    return f"^{field}(\\Q{sep}\\E{field}){{{n_fields - 1}}}\\z"


def classify_lines(
    lines: DataFrame, header: str = CARD_HEADER, line_col: str = "line", sep: str = ","
) -> DataFrame:
    """Adds ``kind`` ('header', 'valid' or 'bad') and one bigint column per
    header name (NULL unless the line is valid) to a table of raw lines.

    A valid line has exactly as many fields as the header, each an optional
    '-' and ASCII digits once leading and trailing spaces are removed, whose
    value fits a 64-bit integer.  The shape is one regular expression over
    the line; the values come from one split and a checked cast per field,
    all inside generated code.
    """
    names = header_names(header, sep)
    line = F.col(line_col)
    shaped = lines.select(
        "*",
        line.rlike(_line_pattern(len(names), sep)).alias("__shape"),
        F.split(line, F.lit("\\Q" + sep + "\\E"), -1).alias("__fields"),
    )
    parsed = shaped.select(
        *[F.col(f"`{c}`") for c in lines.columns],
        "__shape",
        *[F.trim(F.get(F.col("__fields"), i)).try_cast("bigint").alias(f"__v{i}") for i in range(len(names))],
    )
    fits = F.lit(True)
    for i in range(len(names)):
        fits = fits & F.col(f"__v{i}").isNotNull()
    kind = (
        F.when(line == F.lit(header), F.lit(HEADER))
        .when(F.col("__shape") & fits, F.lit(VALID))
        .otherwise(F.lit(BAD))
    )
    typed = parsed.withColumn("kind", kind)
    return typed.select(
        *[F.col(f"`{c}`") for c in lines.columns],
        "kind",
        *[
            F.when(F.col("kind") == F.lit(VALID), F.col(f"__v{i}")).alias(name)
            for i, name in enumerate(names)
        ],
    )


def _rows_of_kind(classified: DataFrame, kind: str, cols: list[str]) -> DataFrame:
    """The rows of one kind, selected through a zero-or-one-element array
    rather than a filter: a filter would be pushed below the parsing
    projection and repeat the field parsing inside its condition."""
    fields = [f for f in classified.schema.fields if f.name in set(cols)]
    by_name = {f.name: f for f in fields}
    element = StructType([by_name[c] for c in cols])
    one = F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))
    none = F.array().cast(ArrayType(element))
    return classified.select(F.inline(F.when(F.col("kind") == F.lit(kind), one).otherwise(none)))


def valid_records(
    classified: DataFrame, header: str = CARD_HEADER, sep: str = ",", keep: list[str] | None = None
) -> DataFrame:
    """The typed records of a classified line table, in header order, after
    the columns in ``keep`` (such as file name and line number)."""
    return _rows_of_kind(classified, VALID, [*(keep or []), *header_names(header, sep)])


def bad_lines(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that are neither a header copy nor a valid record."""
    return _rows_of_kind(classified, BAD, keep or LINE_COLUMNS)


def write_classified(lines: DataFrame, path: str, header: str = CARD_HEADER, mode: str = "errorifexists") -> None:
    """Classifies the lines and writes them in one pass, a folder per kind.
    Valid lines keep only their values, others only their text."""
    text = F.when(F.col("kind") != F.lit(VALID), F.col("line"))
    classified = classify_lines(lines, header).withColumn("line", text)
    classified.write.mode(mode).partitionBy("kind").parquet(path)


def classified_schema(header: str = CARD_HEADER) -> StructType:
    """Columns of the tables that :func:`write_classified` writes."""
    schema = StructType().add("file_name", "string").add("line_no", "long").add("line", "string")
    for name in header_names(header):
        schema = schema.add(name, "long")
    return schema.add("kind", "string")


def written_records(written: DataFrame, header: str = CARD_HEADER) -> DataFrame:
    return written.where(F.col("kind") == VALID).select(*[F.col(f"`{name}`") for name in header_names(header)])


def written_bad_lines(written: DataFrame) -> DataFrame:
    return written.where(F.col("kind") == BAD).select(*LINE_COLUMNS)


def read_integer_csv_lines(
    lines: DataFrame,
    header: str = CARD_HEADER,
    sep: str = ",",
    on_bad: str = "quarantine",
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` of a raw line table; records start with the
    columns in ``keep``.

    ``on_bad="fail"`` makes any bad line an error when the records are
    computed (raised inside the tasks, naming the file and line), as a
    strict loader would; the default sets bad lines aside instead.
    """
    classified = classify_lines(lines, header, sep=sep)
    if on_bad == "fail":
        where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
        check = F.when(
            F.col("kind") == F.lit(BAD),
            F.raise_error(F.concat(F.lit("bad CSV line at "), where)),
        )
        checked = classified.select("*", check.alias("__check"))
        records = valid_records(checked.where(F.col("__check").isNull()), header, sep, keep)
        return records, bad_lines(classified)
    if on_bad != "quarantine":
        raise ValueError("on_bad must be 'quarantine' or 'fail'")
    return valid_records(classified, header, sep, keep), bad_lines(classified)


def unescaped(path: Column) -> Column:
    """A path without percent escapes; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the text files at ``path``, with 1-based
    line numbers.  A line ends at LF, CR LF or CR; names come out as they are on
    disk.

    Spark reads a large file in splits, so no task holds a whole file.  A line's
    number is its place in its split plus the lines of the splits before.  The
    lines are written once with their split, because a second scan could cut the
    files in other places.
    """
    shared_dir(spark)
    lines = spark.read.text(path).select(
        unescaped(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    ).checkpoint(eager=True)
    splits = lines.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = splits.select("file_name", "split", (before - F.col("first") + 1).alias("start"))
    # One row per split of the input, so small enough to broadcast.
    numbered = lines.join(F.broadcast(starts), ["file_name", "split"])
    return numbered.select("file_name", (F.col("at") + F.col("start")).alias("line_no"), "line")


def read_integer_csv(
    spark: SparkSession,
    path: str,
    header: str = CARD_HEADER,
    sep: str = ",",
    on_bad: str = "quarantine",
    keep: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)`` of CSV text files of any size at ``path``; each
    line is tagged with its file and 1-based line number, which ``keep`` can add
    to the records."""
    return read_integer_csv_lines(numbered_lines(spark, path), header, sep, on_bad, keep)
