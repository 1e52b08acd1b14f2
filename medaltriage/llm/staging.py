"""Intermediate tables of multi-stage jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from medaltriage.session import run_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet in a new shared folder and reads it back, so that later
    steps start from stored rows and a lost executor costs no recomputation."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
