"""Cutting a plan at a table written to the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolith.session import work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps read the files instead of repeating the work, on any executor and also after
    others are lost.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
