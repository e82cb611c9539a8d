"""Tables held by the other site: read in parallel key ranges, imported by name, appended once.

A site is reached either over JDBC (``JdbcSite``) or through the folder where
it publishes its Parquet exports (``FolderSite``). Both push filters to the
source: JDBC sends them as a WHERE clause per key range, Parquet skips row
groups by their statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.sources.tables import SCHEMAS, read_table


@dataclass
class JdbcSite:
    """A database of the other site. Credentials come from the caller, never from code."""

    url: str
    properties: dict = field(default_factory=dict)

    def scan(
        self,
        spark: SparkSession,
        table: str,
        key: str | None = None,
        lower: int | None = None,
        upper: int | None = None,
        partitions: int = 8,
        where: Column | None = None,
    ) -> DataFrame:
        """Read ``table``; with ``key`` and bounds, as ``partitions`` parallel key ranges.

        The bounds only decide the stride of the ranges; rows outside them
        still land in the first or last range, so the result does not depend
        on how the range is split.
        """
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", table)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if key is not None and lower is not None and upper is not None:
            reader = (
                reader.option("partitionColumn", key)
                .option("lowerBound", str(lower))
                .option("upperBound", str(upper))
                .option("numPartitions", str(partitions))
            )
        df = reader.load()
        return df.where(where) if where is not None else df

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows into a remote table (each partition commits on its own)."""
        df.write.jdbc(self.url, table, mode="append", properties=self.properties)


@dataclass
class FolderSite:
    """The other site as the folder of its Parquet exports: ``<root>/<table>.parquet``."""

    root: str

    def scan(self, spark: SparkSession, table: str, where: Column | None = None, **_ignored) -> DataFrame:
        if table in SCHEMAS:
            df = read_table(spark, self.root, table)
        else:
            df = spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")
        return df.where(where) if where is not None else df


def remote_scan(spark: SparkSession, site, table: str, since_col: str | None = None, since: str | None = None,
                **range_options) -> DataFrame:
    """Rows of a remote table, optionally from ``since`` onward on a date column (filter pushed to the source)."""
    where = None
    if since_col is not None and since is not None:
        where = F.col(since_col) >= F.lit(since).cast("date")
    return site.scan(spark, table, where=where, **range_options)


def remote_import(spark: SparkSession, site, tables: list[str], prefix: str = "remote_") -> DataFrame:
    """Register each listed remote table as a temp view ``<prefix><name>`` and report what was imported.

    Columns: local_name, remote_name, columns, rows (row count at import).
    """
    report = None
    for name in tables:
        df = site.scan(spark, name)
        local = f"{prefix}{name}"
        df.createOrReplaceTempView(local)
        one = spark.table(local).agg(F.count("*").alias("rows")).select(
            F.lit(local).alias("local_name"),
            F.lit(name).alias("remote_name"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
            "rows",
        )
        report = one if report is None else report.unionByName(one)
    return report
