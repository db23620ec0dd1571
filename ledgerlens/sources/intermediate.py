"""Intermediate tables written once to the session's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    The result no longer depends on the tasks that made it, so lost executors
    cannot cause a recomputation, and several readers share one computation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
