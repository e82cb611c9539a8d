"""Deterministic generators that grow the stored loads for load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _smallest_ids(df: DataFrame, col: str, k: int):
    """Scalar subquery: the ``k`` smallest values of ``col`` as a sorted array."""
    return df.select(col).distinct().orderBy(col).limit(k).agg(F.array_sort(F.collect_list(col))).scalar()


def expand_collections(
    spark: SparkSession,
    collection: DataFrame,
    collector: DataFrame,
    client: DataFrame,
    waste_type: DataFrame,
    n: int = 100_000,
    as_of: str = "2024-12-31",
    seed: int = 42,
) -> DataFrame:
    """Stored loads plus ``n`` generated rows whose ids, parties, types and dates follow fixed cycles.

    Row s (1..n): id = largest stored id + s; site by id parity; collector,
    client and type cycle through the 5, 6 and 7 smallest ids; date =
    ``as_of`` - (s mod 365) days; weight in 0.01..500.00 from a hash of s and
    ``seed``, so the rows do not depend on partitioning; status SCHEDULED.
    """
    top = collection.agg(F.max("collection_id")).scalar()
    s = F.col("id")
    cid = top + s
    new = spark.range(1, n + 1).select(
        cid.cast("bigint").alias("collection_id"),
        F.when(F.pmod(cid, F.lit(2)) == 0, F.lit("A")).otherwise(F.lit("B")).alias("site"),
        F.element_at(_smallest_ids(collector, "collector_id", 5), (F.pmod(s - 1, F.lit(5)) + 1).cast("int")).alias("collector_id"),
        F.element_at(_smallest_ids(client, "client_id", 6), (F.pmod(s - 1, F.lit(6)) + 1).cast("int")).alias("client_id"),
        F.element_at(_smallest_ids(waste_type, "type_id", 7), (F.pmod(s - 1, F.lit(7)) + 1).cast("int")).alias("type_id"),
        F.date_sub(F.lit(as_of).cast("date"), F.pmod(s, F.lit(365)).cast("int")).alias("date_collected"),
        ((F.pmod(F.xxhash64(s, F.lit(seed)), F.lit(50_000)) + 1) / 100).cast("decimal(10,2)").alias("weight"),
        F.lit("SCHEDULED").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
    )
    return collection.unionByName(new)


def generate_transactions(spark: SparkSession, n: int = 1_000_000, seed: int = 42, as_of: str = "2024-12-31") -> DataFrame:
    """Bulk client transactions for load tests, in the payment table's shape.

    Row i (1..n): client 0..1000, amount 0.00..1000.00, date up to 365 days
    before ``as_of``, status Completed or Pending with equal odds. Values come
    from hashes of (i, seed), so the rows do not depend on partitioning.
    """
    i = F.col("id")

    def draw(salt: int, modulus: int):
        return F.pmod(F.xxhash64(i, F.lit(seed), F.lit(salt)), F.lit(modulus))

    return spark.range(1, n + 1).select(
        i.alias("transaction_id"),
        draw(1, 1001).alias("client_id"),
        (draw(2, 100_001) / 100).cast("decimal(10,2)").alias("amount"),
        F.date_sub(F.lit(as_of).cast("date"), draw(3, 366).cast("int")).alias("transaction_date"),
        F.when(draw(4, 2) == 0, F.lit("Completed")).otherwise(F.lit("Pending")).alias("status"),
    )
