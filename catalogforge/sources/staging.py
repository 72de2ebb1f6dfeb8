"""Intermediate tables of a job, written where every machine can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from catalogforge.session import scratch_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that nothing has used yet."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    What follows then starts from the files, so a lost executor costs only its own tasks.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
