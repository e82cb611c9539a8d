"""Laws of the jobs over loads in time."""

from pyspark.sql import functions as F

from wasteflow.operators import ledgers as L
from wasteflow.operators.changes import apply_changes, feed
from wasteflow.operators.reports import current_loads
from wasteflow.sources.tables import Tables


def test_repeating_a_row_changes_only_copies(spark, odd_dir):
    rows = Tables(spark, odd_dir).collection
    once, twice = L.merge_exports(rows), L.merge_exports(rows.union(rows))
    assert once.agg(F.sum("copies")).first()[0] == rows.count()
    assert twice.withColumn("copies", (F.col("copies") / 2).cast("bigint")).exceptAll(once).isEmpty()


def test_nothing_waits_before_it_came(spark, odd_dir):
    t = Tables(spark, odd_dir)
    days = L.processing_backlog(t.collection, t.disposal)
    assert days.where("waiting_weight < 0 or waiting_loads < 0").isEmpty()
    assert L.processing_backlog(t.collection, t.disposal.union(t.disposal)).exceptAll(days).isEmpty()


def test_versions_give_the_loads_of_any_moment(spark, small_dir):
    t = Tables(spark, small_dir)
    changes = feed(t.collection_change).where("op in ('INSERT', 'UPDATE', 'DELETE') and collection_id is not null")
    versions = L.load_versions(t.collection, changes)
    for seq in (0, 300, 10**9):
        want = apply_changes(current_loads(t.collection), changes.where(F.col("seq") <= seq)).select("collection_id", *L.LOAD_VALUES)
        assert sorted(map(str, L.loads_as_of(versions, seq).collect())) == sorted(map(str, want.collect()))


def test_blanks_at_the_end_dont_make_a_text_too_long(spark):
    texts = spark.createDataFrame([("abc  ",), ("abcd",), ("abcd",), ("abcd ",), ("éé",), (None,)], "name string")
    found = {(r.value, r.length, r.occurrences) for r in L.too_long({"t": texts}, {"t": {"name": 3}}).collect()}
    assert found == {("abcd", 4, 2), ("abcd ", 4, 1), ("éé", 4, 1)}
