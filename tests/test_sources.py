"""Sources: typed reads, generators, committed appends and other-site access."""

from __future__ import annotations

from pyspark.sql import functions as F
from wasteflow.sources.generate import expand_collections, generate_transactions
from wasteflow.sources.remote import FolderSite, remote_import, remote_scan
from wasteflow.sources.tables import SCHEMAS, Tables, read_table
from wasteflow.session import new_output_dir


def test_typed_read_uses_declared_schema(spark, small_dir):
    df = read_table(spark, small_dir, "collection")
    assert df.schema == SCHEMAS["collection"]


def test_generate_transactions_ranges_and_determinism(spark):
    a = generate_transactions(spark, n=20_000, seed=7)
    b = generate_transactions(spark, n=20_000, seed=7).repartition(5)
    assert a.exceptAll(b).isEmpty()
    s = a.agg(F.min("client_id"), F.max("client_id"), F.min("amount"), F.max("amount"),
              F.count_if(F.col("status") == "Completed").alias("c")).first()
    assert 0 <= s[0] and s[1] <= 1000 and s[2] >= 0 and s[3] <= 1000
    assert 9_000 < s.c < 11_000


def test_expand_collections_follows_cycles(spark, small_dir):
    t = Tables(spark, small_dir)
    grown = expand_collections(spark, t.collection, t.collector, t.client, t.waste_type, n=700)
    assert grown.count() == t.collection.count() + 700
    top = t.collection.agg(F.max("collection_id")).first()[0]
    new = grown.where(F.col("collection_id") > top)
    collectors = sorted(r[0] for r in t.collector.select("collector_id").orderBy("collector_id").limit(5).collect())
    assert sorted(r[0] for r in new.select("collector_id").distinct().collect()) == collectors
    assert new.where((F.col("weight") < 0.01) | (F.col("weight") > 500)).isEmpty()
    assert new.where(F.col("site") != F.when(F.col("collection_id") % 2 == 0, "A").otherwise("B")).isEmpty()


def test_folder_site_scan_pushes_the_date_filter(spark, small_dir):
    df = remote_scan(spark, FolderSite(small_dir), "disposal", since_col="date_processed", since="2024-01-01")
    assert "GreaterThanOrEqual(date_processed" in df._jdf.queryExecution().executedPlan().toString()
    report = {r.local_name: r for r in remote_import(spark, FolderSite(small_dir), ["processing_plant"]).collect()}
    assert report["remote_processing_plant"].columns == 4
    assert spark.table("remote_processing_plant").count() == report["remote_processing_plant"].rows
