"""Shares, stability and slots of sharding."""

import zlib

import pytest
from pyspark.sql import functions as F

from wasteflow.llm import sharding


def test_shares_follow_the_weights_and_few_records_move(spark):
    weights = {0: 1.0, 1: 2.0, 2: 3.0}
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    both = sharding.assign_shards(sharding.assign_shards(ids, weights), weights | {9: 2.0}, out="grown")
    rows = both.groupBy("shard", "grown").count().collect()
    total = {s: sum(r["count"] for r in rows if r.shard == s) for s in weights}
    assert all(abs(total[s] / 30_000 - w / 6) < 0.02 for s, w in weights.items())
    assert all(r.grown in (r.shard, 9) for r in rows)
    moved = sum(r["count"] for r in rows if r.grown == 9)
    assert abs(moved / 30_000 - 2 / 8) < 0.02


def test_key_type_does_not_matter(spark):
    ids = spark.range(200).select("id", F.col("id").cast("string").alias("text"))
    shards = sharding.equal_shards(5)
    assert ids.where(sharding.shard_of("id", shards) != sharding.shard_of("text", shards)).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: 1.0, 1: -1.0}])
def test_weights_must_be_positive(weights):
    with pytest.raises(ValueError):
        sharding.shard_of("doc_id", weights)


def test_documents_get_gapless_slots(spark, tmp_path):
    texts = [None, "", "a", "a", "é" * 3000, *(f"text {i % 40}" for i in range(200))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, "a"), (7, "a"), (None, "no id"), (None, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    again = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.shard for r in found} <= set(range(8)) and all(r.grown_shard in (r.shard, 8) for r in found)
    assert len({r.shard for r in found if r.doc_id == 7}) == 1


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.document_shards(spark, str(tmp_path)).count() == 0


def test_shards_are_written_as_folders(spark, tmp_path):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"), F.lit("x").alias("text"))
    sharding.write_shards(docs, sharding.equal_shards(3), f"{tmp_path}/out", files=2)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert back.count() == 100 and {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2}
