"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.session import new_table_path, shared_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new Parquet table at ``path`` and return a DataFrame reading it back.

    An existing path is an error, never replaced: the library deletes
    nothing it did not create itself. Reading back cuts the lineage: later
    stages start from the stored files, so a lost executor costs a re-read,
    not a recomputation of every stage before it.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back."""
    return write_table(df, new_table_path(spark, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (eagerly) into the session's shared checkpoint folder.

    Makes sure a checkpoint folder is registered first, so a session without
    ``spark.checkpoint.dir`` (a local run) still works.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
