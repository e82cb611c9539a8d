"""Loads over time: merged from both sites, waiting for processing, charged to clients, and with every version they had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.operators.reports import current_loads

LOAD_VALUES = ["collector_id", "client_id", "type_id", "date_collected", "weight", "status"]


def _word(column: str) -> Column:
    """A status as it is meant: without surrounding blanks, in upper case."""
    return F.upper(F.btrim(F.col(column)))


def merge_exports(collection: DataFrame) -> DataFrame:
    """One row per load from the rows of both sites, each value chosen on its own.

    A value comes from the load's home site (A for even ids, B for odd ones) if
    that has one, then from the row recorded last, then it is the largest.
    ``copies`` counts the stored rows; ``conflicts`` names the columns in which
    they hold different values.
    """
    home = F.col("site") == F.when(F.col("collection_id") % 2 == 0, "A").otherwise("B")
    best = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(home.alias("home"), F.col("recorded_at").alias("at"), F.col(c).alias("value"))))["value"]
    differs = lambda c: F.when(F.min(c) != F.max(c), F.lit(c))
    return collection.groupBy("collection_id").agg(
        *(best(c).alias(c) for c in LOAD_VALUES), F.count("*").alias("copies"),
        F.array_compact(F.array(*map(differs, sorted(LOAD_VALUES)))).alias("conflicts"),
    )


def usable_loads(collection: DataFrame) -> DataFrame:
    """Current loads that count as collected: dated, with a weight above zero and not cancelled."""
    good = F.col("date_collected").isNotNull() & (F.col("weight") > 0) & ~F.coalesce(_word("status") == "CANCELLED", F.lit(False))
    return current_loads(collection).where(good)


def processing_backlog(collection: DataFrame, disposal: DataFrame) -> DataFrame:
    """Per day on which loads came or left: weight collected, weight processed, and what waits at its end.

    A load leaves on the first day on which a completed disposal processed it,
    but never before it came. Arrivals and departures are summed per day
    before days are put in order, so that the last step has one row per day.
    """
    completed = disposal.where(_word("status") == "COMPLETED").groupBy("collection_id").agg(F.min("date_processed").alias("done"))
    loads = usable_loads(collection).join(completed, "collection_id", "left")
    came = F.struct(F.col("date_collected").alias("date"), F.col("weight").alias("collected"), F.lit(0).cast("decimal(10,2)").alias("processed"), F.lit(1).alias("loads"))
    gone = F.struct(F.greatest("date_collected", "done").alias("date"), F.lit(0).cast("decimal(10,2)").alias("collected"), F.col("weight").alias("processed"), F.lit(-1).alias("loads"))
    moves = loads.select(F.inline(F.array_compact(F.array(came, F.when(F.col("done").isNotNull(), gone)))))
    days = moves.groupBy("date").agg(*(F.sum(c).alias(c) for c in ("collected", "processed", "loads")))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "date", F.col("collected").cast("decimal(20,2)").alias("collected"), F.col("processed").cast("decimal(20,2)").alias("processed"),
        F.sum(F.col("collected") - F.col("processed")).over(so_far).cast("decimal(20,2)").alias("waiting_weight"), F.sum("loads").over(so_far).alias("waiting_loads"),
    )


def client_accounts(collection: DataFrame, waste_type: DataFrame, payment: DataFrame) -> DataFrame:
    """Per client and month: what its loads cost, what it paid, and the balance so far.

    A load costs its weight times the unit cost of its waste type. Only
    completed payments count. Amounts are exact, without rounding.
    """
    prices = waste_type.where("unit_cost >= 0").select("type_id", "unit_cost")
    month = lambda c: F.trunc(c, "month").alias("month")
    amount, nothing = "decimal(38,4)", F.lit(0)
    charges = usable_loads(collection).where("client_id is not null").join(prices, "type_id").select(
        "client_id", month("date_collected"), (F.col("weight") * F.col("unit_cost")).cast("decimal(24,4)").alias("charged"), nothing.cast("decimal(10,2)").alias("paid")
    )
    counted = payment.where((_word("status") == "COMPLETED") & F.col("client_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    payments = counted.select("client_id", month("transaction_date"), nothing.cast("decimal(24,4)").alias("charged"), F.col("amount").alias("paid"))
    months = charges.unionByName(payments).groupBy("client_id", "month").agg(F.sum("charged").cast(amount).alias("charged"), F.sum("paid").cast("decimal(38,2)").alias("paid"))
    so_far = Window.partitionBy("client_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", (F.sum("charged").over(so_far) - F.sum("paid").over(so_far)).cast(amount))


def load_versions(collection: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each load, from its stored row through the whole feed.

    ``changes`` is the de-duplicated feed with upper-case op. An INSERT or UPDATE
    starts a version (``from_seq``) and ends the one before; a DELETE only ends it.
    ``from_seq`` is NULL for stored rows, ``to_seq`` for versions still open.
    """
    stored = current_loads(collection).select("collection_id", F.lit(None).cast("bigint").alias("seq"), F.lit("INSERT").alias("op"), *LOAD_VALUES)
    moves = changes.where(F.col("op").isin("INSERT", "UPDATE", "DELETE") & F.col("collection_id").isNotNull()).select("collection_id", "seq", "op", *LOAD_VALUES)
    in_order = Window.partitionBy("collection_id").orderBy(F.col("seq").asc_nulls_first())
    ended = stored.unionByName(moves).withColumn("to_seq", F.lead("seq").over(in_order)).where("op != 'DELETE'")
    return ended.select("collection_id", F.row_number().over(in_order).cast("bigint").alias("version"), F.col("seq").alias("from_seq"), "to_seq", *LOAD_VALUES)


def loads_as_of(versions: DataFrame, seq: int) -> DataFrame:
    """The loads as they stood once the feed was applied up to and including ``seq``."""
    started, open_ = F.coalesce(F.col("from_seq") <= seq, F.lit(True)), F.coalesce(F.col("to_seq") > seq, F.lit(True))
    return versions.where(started & open_).select("collection_id", *LOAD_VALUES)


def plant_recovery(collection: DataFrame, disposal: DataFrame, waste_type: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and month: weight processed, by method, and recyclable weight that was burned or landfilled.

    Each load counts once, by its first completed disposal at a known plant.
    """
    known = disposal.where((_word("status") == "COMPLETED") & F.col("date_processed").isNotNull()).join(plants.select("plant_id"), "plant_id", "left_semi")
    first = known.groupBy("collection_id").agg(F.min_by(F.struct("plant_id", "method", "date_processed"), F.struct("date_processed", "disposal_id")).alias("d"))
    loads = current_loads(collection).where("weight > 0").select("collection_id", "type_id", "weight")
    done = loads.join(first, "collection_id").join(waste_type.select("type_id", "recyclable"), "type_id", "left").select("weight", "recyclable", "d.*")
    by = lambda method: F.col("method") == method
    lost = (by("INCINERATION") | by("LANDFILL")) & F.col("recyclable")
    parts = {"processed": F.lit(True), "recycled": by("RECYCLING"), "composted": by("COMPOST"), "incinerated": by("INCINERATION"), "landfilled": by("LANDFILL"), "recyclable_lost": lost}
    weight = lambda part: F.sum(F.when(part, F.col("weight")).otherwise(0)).cast("decimal(20,2)")
    months = done.groupBy("plant_id", F.trunc("date_processed", "month").alias("month")).agg(*(weight(part).alias(name) for name, part in parts.items()))
    return months.withColumn("recovery_rate", (F.col("recycled") + F.col("composted")).cast("double") / F.col("processed").cast("double"))


def too_long(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]]) -> DataFrame:
    """Stored texts that are longer than ``limits`` allow, by table and column, with how often each occurs.

    Characters are code points as stored; blanks at the end don't count. Each
    table is read once for all of its columns.
    """

    def of(name: str) -> DataFrame:
        texts = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(n).alias("max_length")) for c, n in limits[name].items()))
        length = F.length(F.rtrim("value"))
        found = tables[name].select(F.inline(texts)).withColumn("length", length).where("length > max_length")
        counted = found.groupBy("column_name", "value", "length", "max_length").agg(F.count("*").alias("occurrences"))
        return counted.select(F.lit(name).alias("table_name"), "column_name", "value", "length", "max_length", "occurrences")

    return reduce(DataFrame.unionByName, map(of, limits))
