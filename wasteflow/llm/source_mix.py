"""Mix sources to target weights, with built-in column functions only.

Each source gets a share of the words to take. A source that has to give more
than it has gives every text once, or twice, and the rest is drawn by Pareto
sampling: each text gets random odds, these are divided by the odds of its
inclusion, and the texts with the lowest ranks are taken until the words that
are still missing are reached. So the size of the sample is fixed, and any two
runs draw the same texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteflow.operators.ordered import running_sum
from wasteflow.session import new_output_dir

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words to take, as a share of all words, and the most that a source can give, as a share of its own.
TOTAL_SHARE, MAX_COPIES = 1.5, 2
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source has to give; ``sizes`` has one row per ``source`` with ``source_size``.

    The words are shared by weight. A source that would exceed ``max_copies``
    times its size stops there, and the others share what it can't give.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("source_no", F.row_number().over(by_name)).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    # From the source that reaches its limit first: what is left for it and all later ones, per weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levelled = weighed.withColumns({"place": F.row_number().over(order), "level": level})
    free = F.when(F.col("most") > F.col("weight") * F.col("level"), F.struct("place", "level"))
    shared = levelled.withColumn("shared", F.min(free).over(everything)["level"])
    target = F.when(F.col("shared").isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("shared")))
    return shared.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """How many copies of each text the mix takes.

    One row per row of ``docs``: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words to take from the source), ``copies`` and ``taken``
    (words). The words taken from a source differ from its target by no more
    than half a text. NULL is a source like any other; texts without words are
    taken like others but add nothing.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "source_mix")
    sized = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size"))
    sized.write.parquet(path)
    sized = spark.read.schema(sized.schema).parquet(path)
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    known = sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Uniform between 0 and 1, both excluded, and the same in every run.
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = known.withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.col("whole"))
    odds = lambda p: p / (1 - p)
    ranked = drawn.withColumn("rank", F.when(F.col("part") > 0, odds(chance) / odds(F.col("part"))).otherwise(odds(chance)))
    summed = running_sum(ranked, ["source_no"], ["rank", "doc_id", "size"], "size", "before", inclusive=False)
    missing = F.col("target") - F.col("whole") * F.col("source_size")
    taken = (F.col("part") > 0) & (F.col("before") + F.col("size") / 2 <= missing)
    copies = (F.col("whole") + taken.cast("int")).cast("int")
    return summed.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with how many ``copies`` of each to train on.

    Rows that share an id are taken equally often; rows without an id are left out.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return docs.join(copies, F.col("doc_id") == F.col("_taken")).withColumn("copies", F.col("_copies")).drop("_taken", "_copies")
