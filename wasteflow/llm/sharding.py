"""Put records into weighted shards that stay put when shards are added or removed.

Every record gets one random number per shard from the hash of its key and the
shard's name, and goes to the shard where it waits the shortest: an exponential
waiting time whose rate is the shard's weight (rendezvous hashing). A shard
therefore gets its share of the records, and since a record's times for the
other shards don't change when one is added, only the records that the new
shard wins move. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteflow.session import new_output_dir

SHARDS = 8
# Slots are counted in parts of a shard, so that no task has to number a whole one.
PARTS = 512


def equal_shards(n: int) -> dict[int, float]:
    """``n`` shards, named from 0, of the same weight."""
    return dict.fromkeys(range(n), 1.0)


def shard_of(key: str | Column, shards: Mapping[int, float]) -> Column:
    """The shard of a record, by its key alone; ``shards`` has the weight of each, above zero.

    Keys are hashed as text, so 7 and "7" are the same key whatever the column's
    type. NULL is a key like any other.
    """
    if not shards or min(shards.values()) <= 0:
        raise ValueError("shards need weights above zero")
    key = (key if isinstance(key, Column) else F.col(key)).cast("string")
    known = F.array(*(F.struct(F.lit(int(name)).alias("shard"), F.lit(float(weight)).alias("weight")) for name, weight in shards.items()))

    def waits(x: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, x["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(chance) / x["weight"]).alias("wait"), x["shard"].alias("shard"))

    return F.array_min(F.transform(known, waits))["shard"]


def with_slots(rows: DataFrame, shard_col: str, order: list[str], out: str = "slot") -> DataFrame:
    """``rows`` with ``out``, their number within the shard: from 0, without gaps, the same in every run.

    Rows are numbered part by part; a part holds the rows whose ``order``
    columns have a certain hash, in the order of these columns. Rows that are
    equal in all of them are interchangeable.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    # At most PARTS rows a shard, whatever the number of records.
    sizes = parted.groupBy(F.col(shard_col).alias("_shard"), F.col("_part").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = parted.withColumn("_place", F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(*order)))
    placed = numbered.join(starts, (F.col(shard_col) == F.col("_shard")) & (F.col("_part") == F.col("_of")))
    return placed.withColumn(out, (F.col("_start") + F.col("_place") - 1).cast("bigint")).drop("_part", "_shard", "_of", "_start", "_place")


def assign_shards(docs: DataFrame, shards: Mapping[int, float], id_col: str = "doc_id", out: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; a column of that name is replaced.

    Rows that share an id go to the same shard, those without one too.
    """
    return docs.withColumn(out, shard_of(id_col, shards))


def write_shards(docs: DataFrame, shards: Mapping[int, float], path: str, id_col: str = "doc_id", files: int = 1) -> None:
    """Write ``docs`` as one folder ``shard=N`` for each shard, each with about ``files`` files."""
    assigned = assign_shards(docs, shards, id_col)
    file_no = F.pmod(F.xxhash64(F.lit("file"), F.col(id_col), F.monotonically_increasing_id()), F.lit(files))
    assigned.repartition(files * len(shards), "shard", file_no).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = SHARDS) -> DataFrame:
    """Shard of every document and its slot there, with the shard that it would have if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    both = assign_shards(assign_shards(sized, equal_shards(n_shards)), equal_shards(n_shards + 1), out="grown_shard")
    # The texts are read once; only their ids and sizes are sorted.
    path = new_output_dir(spark, "document_shards")
    both.write.parquet(path)
    placed = with_slots(spark.read.schema(both.schema).parquet(path), "shard", ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
