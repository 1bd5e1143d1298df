"""CSV sources and line validation.

Files are parsed by Spark's CSV reader with RFC 4180 quoting: fields split on
',', a quoted field may hold commas, '""' inside quotes is one quote, an empty
field is NULL, white space is data and empty lines give no row.  Columns are
bound by position to nullable strings; nothing is inferred.  Compressed files
(for example '.bz2') are read transparently.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from tidemark.sources.files import binary_files
from tidemark.sources.fs import filesystem_and_path
from tidemark.sources.records import RANGE_BYTES, csv_records

# Reader options for RFC 4180 text.
RFC4180_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
}

# Stands for an unquoted empty field while a line is parsed: a code point that is no character.
NO_TEXT = "\uffff"


def string_schema(columns: Sequence[str]) -> StructType:
    """Nullable string columns in the given order."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def positional_schema(width: int) -> StructType:
    """``col1`` .. ``colN`` as nullable strings."""
    return string_schema([f"col{i}" for i in range(1, width + 1)])


def _without_first_lines(lines: DataFrame) -> DataFrame:
    """Lines of text files without the first of each file.

    A task reads the lines of a file's part in order, and only the first part
    of a file starts at byte 0.
    """

    def run(batches):
        import pyarrow as pa

        current = None
        for batch in batches:
            keep = []
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                keep.append(start != 0 or path == current)
                current = path if start == 0 else None
            yield batch.select(["line"]).filter(pa.array(keep))

    placed = lines.select("line", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    return placed.mapInArrow(run, "line string")


def parse_lines(lines: DataFrame, schema: StructType, keep: Sequence[str] = (), sep: str = ",", **options: str) -> DataFrame:
    """Parse the column ``line`` into the columns of ``schema``, after those of ``keep``.

    A trailing CR is not data, and empty lines give no row.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parsed = F.from_csv(text, schema.simpleString(), RFC4180_OPTIONS | {"sep": sep} | options)
    rows = lines.filter(text != "").select(*keep, parsed.alias("_parsed"))
    return rows.select(*keep, *[F.col("_parsed").getField(f.name).alias(f.name) for f in schema.fields])


def _read_lines(spark: SparkSession, path: str, schema: StructType, header: bool, sep: str, path_glob: str | None) -> DataFrame:
    """CSV files read line by line: only a line feed ends a line."""
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    lines = reader.text(path).withColumnRenamed("value", "line")
    return parse_lines(_without_first_lines(lines) if header else lines, schema, sep=sep)


def read_csv_fixed(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    path_glob: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Headed CSV bound by position to the declared string columns.

    Each file's first line is skipped whatever its names; missing fields are
    NULL and fields beyond the declared ones are dropped.
    """
    return _read_lines(spark, path, string_schema(columns), True, sep, path_glob)


def read_csv_ragged(
    spark: SparkSession,
    path: str,
    max_cols: int = 10,
    path_glob: str | None = None,
    sep: str = ",",
) -> DataFrame:
    """Headerless CSV of varying width into ``col1`` .. ``col<max_cols>``.

    Short rows are padded with NULL and long rows truncated.
    """
    return _read_lines(spark, path, positional_schema(max_cols), False, sep, path_glob)


def read_csv_report(spark: SparkSession, path: str, path_glob: str | None = None, sep: str = ",", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Headed CSV whose quoted fields may hold line breaks, as text under the names of its header.

    Values come back as they were written; an unquoted empty field is NULL, a
    quoted one is empty text.  Files have to be uncompressed and may have any
    size, as many tasks read one file.  All files share one header.  A folder
    without data gives a table without columns.
    """
    files = binary_files(spark, path, path_glob).filter("length > 0")
    first = files.select("path").orderBy("path").first()
    if first is None:
        return spark.createDataFrame([], StructType([]))
    filesystem, name = filesystem_and_path(first["path"])
    with io.TextIOWrapper(filesystem.open_input_stream(name), "utf-8", newline="") as file:
        names = next(csv.reader(file, delimiter=sep))
    records = csv_records(spark, path, path_glob, range_bytes).filter("start > 0")
    return parse_lines(records, positional_schema(len(names)), sep=sep, multiLine="true", lineSep="\n", nullValue=NO_TEXT).toDF(*names)


def read_csv_if_exists(
    spark: SparkSession, path: str, schema: StructType | None = None, path_glob: str | None = None, sep: str = ","
) -> DataFrame:
    """Headed CSV that may not have been delivered, or an empty table.

    Lines are read as by ``read_csv_fixed``.  Columns are those of ``schema``,
    by position, or else text named by the header, which all files share.  A
    missing path and a folder without lines count as not delivered, and the
    empty table keeps the schema; any other error is raised.
    """
    lines = spark.read.option("lineSep", "\n")
    if path_glob:
        lines = lines.option("pathGlobFilter", path_glob)
    try:
        first = lines.text(path).first()
    except AnalysisException as err:
        if not (err.getCondition() or "").startswith("PATH_NOT_FOUND"):
            raise
        first = None
    if first is None:
        return spark.createDataFrame([], schema or StructType([]))
    if schema is not None:
        return _read_lines(spark, path, schema, True, sep, path_glob)
    names = next(csv.reader([first["value"].removesuffix("\r")], delimiter=sep), [])
    return _read_lines(spark, path, positional_schema(max(len(names), 1)), True, sep, path_glob).toDF(*(names or ["col1"]))


# One RFC 4180 field: quoted (with '""' escapes) or unquoted without quotes or commas.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
RFC4180_LINE = rf"^{_FIELD}(?:,{_FIELD})*+$"


def field_count(line: Column) -> Column:
    """Number of RFC 4180 fields of a line, NULL when its quotes are malformed."""
    without_quoted = F.regexp_replace(line, r'"(?:[^"]|"")*+"', "")
    count = F.size(F.split(without_quoted, ",", -1))
    return F.when(line.rlike(RFC4180_LINE), count)


def classify_lines(
    lines: DataFrame,
    expected_width: Column,
    is_header: Column,
    line_col: str = "line",
) -> DataFrame:
    """Add ``field_count`` and ``status`` to a table of CSV lines.

    One trailing CR is removed first.  Status is 'blank' (field_count 0),
    'header', 'malformed' (unpaired quotes, field_count NULL), or 'ok',
    'short' or 'long' against ``expected_width``.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = field_count(text)
    blank = text == ""
    count = F.when(blank, F.lit(0)).otherwise(fields)
    status = (
        F.when(blank, F.lit("blank"))
        .when(is_header, F.lit("header"))
        .when(fields.isNull(), F.lit("malformed"))
        .when(fields == expected_width, F.lit("ok"))
        .when(fields < expected_width, F.lit("short"))
        .otherwise(F.lit("long"))
    )
    return lines.withColumns({"field_count": count.cast("int"), "status": status})
