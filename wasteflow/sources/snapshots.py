"""Writing job results as new Parquet snapshots under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wasteflow.session import new_output_dir


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a path that must not exist yet and return the path.

    Snapshots are immutable: a job writes a new folder per run (see
    ``wasteflow.session.new_output_dir``) instead of overwriting its input, so
    a failed run leaves the previous snapshot intact.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from an interim table, which takes a fraction of a checkpoint's space."""
    path = write_snapshot(df, new_output_dir(df.sparkSession, "interim"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_outputs(df_by_name: dict[str, DataFrame], spark, job: str) -> dict[str, str]:
    """Write several named results of one run of ``job`` side by side."""
    base = new_output_dir(spark, job)
    return {name: write_snapshot(df, f"{base}/{name}") for name, df in df_by_name.items()}
