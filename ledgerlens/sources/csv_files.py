"""Raw statement CSV datasets: one headed dataset per statement file.

Written columns are ``line_item, period, value, ticker, company_name`` with
a header, fields quoted by doubling quotes, white space kept, NULL as
``\\N`` and the empty string as ``""``; a text that looks like that mark gets
one more backslash. Doubles are written in their shortest round-trip form
(``NaN``, ``Infinity`` included), so reading back with the fixed schema returns
every row unchanged. A malformed value fails the read (``FAILFAST``) instead of
silently becoming NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import RAW_CSV
from ledgerlens.sources.versioned import commit_version

# Marker written for NULL, so that NULL and the empty string stay apart.
NULL_MARK = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "maxRecordsPerFile": "1000000",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "enforceSchema": "false",
}

RAW_CSV_WITH_FILE = T.StructType(RAW_CSV.fields + [T.StructField("source_file", T.StringType())])


def marked(rows: DataFrame) -> DataFrame:
    """``rows`` with one more backslash in texts such as ``\\N``, which would else read back as NULL."""
    return replaced(rows, r"^(\\+N)\z", r"\\$1")


def unmarked(rows: DataFrame) -> DataFrame:
    """``rows`` as they were before ``marked``."""
    return replaced(rows, r"^\\(\\+N)\z", "$1")


def replaced(rows: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in RAW_CSV.fields if f.dataType == T.StringType()]
    return rows.withColumns({c: F.regexp_replace(c, F.lit(pattern), F.lit(by)) for c in texts})


def write_raw_csv(rows: DataFrame, root: str) -> str:
    """Write ``rows`` (raw columns plus ``source_file``) as a new version of ``root``.

    Each statement file becomes its own folder ``source_file=<name>``; a file
    without rows gets no folder. Returns the version id.
    """
    columns = [f.name for f in RAW_CSV.fields] + ["source_file"]
    version, _ = commit_version(
        marked(rows.select(*columns)), root, fmt="csv", partition_by=["source_file"], options=CSV_WRITE_OPTIONS
    )
    return version


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV datasets under ``path`` with the fixed schema, failing on malformed values."""
    reader = spark.read.schema(RAW_CSV_WITH_FILE).option("basePath", path)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return unmarked(reader.csv(path))


def find_statement_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """One raw statement CSV file or folder; None if there is nothing at ``path``.

    The five columns bind by header name; an empty (header-less) file is read
    as no rows.
    """
    reader = spark.read.schema(RAW_CSV)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    try:
        return unmarked(reader.csv(path))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_statement_csv(spark: SparkSession, path: str) -> DataFrame:
    """Like ``find_statement_csv``, but an absent path gives no rows."""
    found = find_statement_csv(spark, path)
    return spark.createDataFrame([], RAW_CSV) if found is None else found
