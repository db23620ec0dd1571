"""Landed statements: the fetched wide statements as Spark reads them.

Two landing forms are supported:

* lines with a ``cells`` list of (period, value), as in the
  ``landed_statements`` table, read with the fixed landing schema;
* JSON lines under ``ticker=<t>/statement_type=<s>/`` folders, each
  ``{"line_item": ..., "cells": {"<yyyy-MM-dd>": value, ...}}``. A line that
  cannot be parsed keeps its text in ``corrupt_record``; its ticker still
  comes from the folder name, so the whole company can be rejected.

Wide frames with one column per period (as a statement fetch returns them)
are turned long with ``unpivot_wide``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import STATEMENT_TYPES

JSON_LINE = T.StructType(
    [
        T.StructField("line_item", T.StringType()),
        T.StructField("cells", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("corrupt_record", T.StringType()),
    ]
)


def check_statement_type(statement_type: str) -> str:
    """The statement type itself, or ``ValueError`` for a type other than income, balance or cashflow."""
    if statement_type not in STATEMENT_TYPES:
        raise ValueError(f"unknown statement type {statement_type!r}; expected one of {STATEMENT_TYPES}")
    return statement_type


def select_statement(landed: DataFrame, company_list: DataFrame, statement_type: str) -> DataFrame:
    """Landed lines of one statement type for the configured companies."""
    check_statement_type(statement_type)
    return landed.where(F.col("statement_type") == statement_type).join(
        company_list.select("ticker"), "ticker", "left_semi"
    )


def read_landed_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON landing lines with ticker and statement type from their folders.

    The parsed frame is persisted before use: Spark refuses a query that
    reads only the corrupt-record column straight from JSON files.
    """
    schema = T.StructType(
        JSON_LINE.fields
        + [T.StructField("ticker", T.StringType()), T.StructField("statement_type", T.StringType())]
    )
    lines = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "corrupt_record")
        .option("basePath", root)
        .json(root)
        .persist()
    )
    cells = F.transform(
        F.map_entries("cells"), lambda e: F.struct(e["key"].alias("period"), e["value"].alias("value"))
    )
    return lines.select(
        "ticker",
        "statement_type",
        "line_item",
        F.when(F.col("corrupt_record").isNull(), cells).alias("cells"),
        "corrupt_record",
    )


def unpivot_wide(wide: DataFrame, id_columns: list[str] | None = None) -> DataFrame:
    """A wide statement (``line_item`` plus one column per period) as (line_item, period, value).

    Missing cells stay as NULL rows; a frame without period columns gives no rows.
    """
    ids = id_columns or ["line_item"]
    periods = [c for c in wide.columns if c not in ids]
    if not periods:
        return wide.select(*ids, F.lit(None).cast("string").alias("period"), F.lit(None).cast("double").alias("value")).limit(0)
    typed = wide.select(*ids, *[F.col(f"`{p}`").cast("double").alias(p) for p in periods])
    return typed.unpivot(ids, periods, "period", "value")
