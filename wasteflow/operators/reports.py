"""Operational reports over the collection star schema.

Facts (collection rows, disposals) are aggregated to the grain of the join key
before they meet a dimension, so the join sees one row per key instead of one
per load and the partial aggregate runs map-side. Dimension tables that grow
with the data (collector, client) are joined as ordinary frames and left to
Spark's size-checked broadcast or a shuffle join; the small fixed lists
(waste types, plants) go through ``checked_broadcast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.columns import (
    avg_half_up,
    checked_broadcast,
    sorted_join,
    sum_or_zero,
)

W20 = "decimal(20,2)"


def weight_by_city(collection: DataFrame, client: DataFrame) -> DataFrame:
    """Total weight and number of loads per client city, heaviest city first.

    Loads are summed per client before the join, so the join carries one row
    per client; rows whose client is NULL or unknown drop out.
    """
    per_client = collection.groupBy("client_id").agg(
        F.sum("weight").alias("w"), F.count("collection_id").alias("n")
    )
    return (
        per_client.join(client.select("client_id", "city"), "client_id")
        .groupBy("city")
        .agg(F.sum("w").cast(W20).alias("total_weight"), F.sum("n").cast("bigint").alias("loads"))
        .orderBy(F.col("total_weight").desc_nulls_last(), F.col("city").asc_nulls_last())
    )


def top_recyclers(collection: DataFrame, collector: DataFrame, waste_type: DataFrame) -> DataFrame:
    """Per collector: recyclable weight, distinct loads and rounded average weight.

    Grouped by collector id so namesakes stay apart; collectors without a
    recyclable load are absent.
    """
    recyclable = checked_broadcast(
        waste_type.where(F.col("recyclable").eqNullSafe(True)).select("type_id")
    )
    loads = collection.join(recyclable, "type_id", "left_semi")
    per_collector = loads.groupBy("collector_id").agg(
        F.sum("weight").cast(W20).alias("total_weight"),
        F.count_distinct("collection_id").alias("loads"),
        avg_half_up("weight").alias("avg_weight"),
    )
    return (
        per_collector.join(collector.select("collector_id", "full_name", "zone"), "collector_id")
        .select("collector_id", "full_name", "zone", "total_weight", "loads", "avg_weight")
        .orderBy(F.col("total_weight").desc_nulls_last(), "collector_id")
    )


def _status_count(status: str) -> Column:
    return F.sum(F.when(F.col("status") == status, F.col("rows")).otherwise(0)).cast("bigint")


def plant_summary(plant: DataFrame, disposal: DataFrame, collection: DataFrame) -> DataFrame:
    """Per plant: remaining capacity, joined disposal rows, weights and status counts.

    Same result as plant LEFT JOIN disposal LEFT JOIN collection grouped by
    plant, without materialising the join: collection rows are first reduced
    to one row per load id (row count, weight sum, weight count), so a
    disposal matching k load rows contributes k rows (1 when k is 0).
    """
    per_load = collection.groupBy("collection_id").agg(
        F.count("*").alias("k"), F.sum("weight").alias("wsum"), F.count("weight").alias("wcnt")
    )
    per_disposal = (
        disposal.where(F.col("plant_id").isNotNull())
        .select("plant_id", "collection_id", "status")
        .join(per_load, "collection_id", "left")
        .select(
            "plant_id",
            "status",
            F.coalesce(F.col("k"), F.lit(1)).alias("rows"),
            "wsum",
            F.coalesce(F.col("wcnt"), F.lit(0)).alias("wcnt"),
        )
    )
    per_plant = per_disposal.groupBy("plant_id").agg(
        F.sum("rows").cast("bigint").alias("records"),
        F.sum("wsum").alias("wsum"),
        F.sum("wcnt").alias("wcnt"),
        _status_count("Completed").alias("completed"),
        _status_count("Processing").alias("processing"),
        _status_count("Pending").alias("pending"),
    )
    avg = F.round(F.try_divide(F.col("wsum"), F.col("wcnt").cast("decimal(20,0)")), 2)
    return plant.join(per_plant, "plant_id", "left").select(
        "plant_id",
        "location",
        "supervisor",
        F.col("capacity").cast("decimal(14,2)").alias("remaining_capacity"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.col("wsum").cast(W20).alias("total_weight"),
        F.when(F.col("wcnt") > 0, avg).cast("decimal(14,2)").alias("avg_weight"),
        F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce("processing", F.lit(0)).cast("bigint").alias("processing"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
    )


def daily_output_counts(collection: DataFrame, disposal: DataFrame) -> DataFrame:
    """Disposals per collection date and output material (inner join on load id).

    Both sides are counted per load id first; the join multiplies the counts
    instead of the rows, which keeps hot load ids from exploding the join.
    """
    loads = collection.groupBy("collection_id", "date_collected").agg(F.count("*").alias("a"))
    outs = disposal.groupBy("collection_id", "output").agg(F.count("*").alias("b"))
    return (
        loads.join(outs, "collection_id")
        .groupBy("date_collected", "output")
        .agg(F.sum(F.col("a") * F.col("b")).cast("bigint").alias("disposals"))
    )


def _fact_by_client_type(collection: DataFrame, extra: list[str]) -> DataFrame:
    return collection.groupBy(*extra, "client_id", "type_id").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")
    )


def city_type_totals(
    collection: DataFrame, client: DataFrame, waste_type: DataFrame, by_site: bool = False
) -> DataFrame:
    """Load count and total weight per client city and waste type name.

    With ``by_site`` the same totals are kept apart per site (the distributed
    form of the report); summing them over site gives the central report.
    """
    extra = ["site"] if by_site else []
    facts = _fact_by_client_type(collection, extra)
    types = checked_broadcast(waste_type.select("type_id", "type_name"))
    return (
        facts.join(client.select("client_id", "city"), "client_id")
        .join(types, "type_id")
        .groupBy(*extra, "city", "type_name")
        .agg(F.sum("n").cast("bigint").alias("loads"), F.sum("w").cast(W20).alias("total_weight"))
    )


def type_totals(collection: DataFrame) -> DataFrame:
    """Load count, total and average weight per waste type over all stored rows."""
    return collection.groupBy("type_id").agg(
        F.count("*").alias("loads"),
        F.sum("weight").cast(W20).alias("total_weight"),
        (F.sum("weight").cast("double") / F.count("weight")).alias("avg_weight"),
    )


def collector_by_site(collection: DataFrame) -> DataFrame:
    """Per collector and site: loads, rounded average weight and the type ids listed with repeats.

    Type ids are counted per group first (a handful per collector), and the
    list is rebuilt from those counts, so a hot collector never gathers its
    loads into one array.
    """
    per_type = collection.groupBy("collector_id", "site", "type_id").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w"), F.count("weight").alias("c")
    )
    pair = F.struct(F.col("type_id"), F.col("n"))
    listed = F.transform(
        F.array_sort(F.collect_list(F.when(F.col("type_id").isNotNull(), pair))),
        lambda p: F.array_repeat(p["type_id"].cast("string"), p["n"].cast("int")),
    )
    avg = F.round(F.try_divide(F.sum("w"), F.sum("c").cast("decimal(20,0)")), 2)
    return per_type.groupBy("collector_id", "site").agg(
        F.sum("n").cast("bigint").alias("loads"),
        avg.cast("decimal(14,2)").alias("avg_weight"),
        F.coalesce(F.array_join(F.flatten(listed), ", "), F.lit("")).alias("type_list"),
    )


def collector_type_mix(collection: DataFrame, waste_type: DataFrame) -> DataFrame:
    """Per collector: loads, total weight and the distinct type names as one sorted string."""
    per_type = collection.groupBy("collector_id", "type_id").agg(
        F.count("*").alias("n"), F.sum("weight").alias("w")
    )
    types = checked_broadcast(waste_type.select("type_id", "type_name"))
    return (
        per_type.join(types, "type_id", "left")
        .groupBy("collector_id")
        .agg(
            F.sum("n").cast("bigint").alias("loads"),
            F.sum("w").cast(W20).alias("total_weight"),
            sorted_join(F.collect_set("type_name")).alias("types"),
        )
    )


def collector_daily_totals(collection: DataFrame) -> DataFrame:
    """Weight and number of loads per collector and collection day."""
    return (
        collection.where(F.col("collector_id").isNotNull() & F.col("date_collected").isNotNull())
        .groupBy("collector_id", "date_collected")
        .agg(F.count("*").alias("loads"), sum_or_zero("weight").alias("total_weight"))
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table plus a TOTAL row, computed in one pass per table."""
    counts = None
    for name, df in tables.items():
        one = df.groupBy().agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.rollup("table_name").agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.coalesce("table_name", F.lit("TOTAL")).alias("table_name"), "rows"
    )


def collections_in_weight_band(
    collection: DataFrame, collector: DataFrame, lo: str = "15.00", hi: str = "35.00"
) -> DataFrame:
    """Loads with lo <= weight <= hi joined to their collector, ordered by id.

    ``band_rows`` is the band's row count, evaluated once as a scalar subquery
    and repeated on every row; no global window is needed.
    """
    band = collection.where(
        F.col("weight").between(F.lit(lo).cast("decimal(10,2)"), F.lit(hi).cast("decimal(10,2)"))
    ).join(collector.select("collector_id", "full_name", "vehicle_type"), "collector_id")
    total = band.agg(F.count("*")).scalar()
    return band.select(
        "collection_id",
        F.date_format("date_collected", "yyyy-MM-dd").alias("date_text"),
        "weight",
        "type_id",
        "full_name",
        "vehicle_type",
        total.cast("bigint").alias("band_rows"),
    ).orderBy("collection_id")


def collection_details(
    collection: DataFrame, collector: DataFrame, client: DataFrame, waste_type: DataFrame
) -> DataFrame:
    """Each load with collector, client and type names, newest first."""
    types = checked_broadcast(waste_type.select("type_id", "type_name"))
    return (
        collection.join(
            collector.select("collector_id", F.col("full_name").alias("collector_name")),
            "collector_id",
        )
        .join(client.select("client_id", F.col("name").alias("client_name")), "client_id")
        .join(types, "type_id")
        .select(
            "collection_id", "site", "collector_name", "client_name", "type_name", "weight",
            "date_collected",
        )
        .orderBy(F.col("date_collected").desc_nulls_last(), "collection_id")
    )


def cross_site_pair_counts(collection: DataFrame) -> DataFrame:
    """Per collector, the number of (site A row, site B row) pairs with a.w > 15 or b.w > 20.

    The pairs are counted, never built: with a = A rows, b = B rows and
    a0, b0 the rows whose weight test is not true (NULL or at most the
    bound), pairs = a*b - a0*b0. One scan and one partial aggregate, linear
    in the input however hot a collector is.
    """
    in_a = F.col("site") == "A"
    in_b = F.col("site") == "B"
    a_hit = F.coalesce(F.col("weight") > F.lit("15.00").cast("decimal(10,2)"), F.lit(False))
    b_hit = F.coalesce(F.col("weight") > F.lit("20.00").cast("decimal(10,2)"), F.lit(False))
    per = (
        collection.where(F.col("collector_id").isNotNull() & (in_a | in_b))
        .groupBy("collector_id")
        .agg(
            F.count_if(in_a).alias("a_rows"),
            F.count_if(in_a & ~a_hit).alias("a_low"),
            F.count_if(in_b).alias("b_rows"),
            F.count_if(in_b & ~b_hit).alias("b_low"),
        )
    )
    pairs = F.col("a_rows") * F.col("b_rows") - F.col("a_low") * F.col("b_low")
    return per.select("collector_id", pairs.cast("bigint").alias("pairs"), "a_rows", "b_rows").where(
        F.col("pairs") > 0
    )


def plant_disposal_chain(plant: DataFrame, disposal: DataFrame, collection: DataFrame) -> DataFrame:
    """plant LEFT JOIN disposal LEFT JOIN collection, as rows.

    Written as an inner join of disposals to the small plant list plus the
    plants without disposals, so the plant list can be broadcast. Those are
    found among the distinct plants of the disposals: a busy plant may have a
    good part of all rows, which would otherwise meet in one task.
    """
    plants = checked_broadcast(plant.select("plant_id"))
    chained = (
        disposal.select("plant_id", "disposal_id", "collection_id")
        .join(plants, "plant_id")
        .join(collection.select("collection_id", "site", "weight"), "collection_id", "left")
    )
    idle = plants.join(disposal.select("plant_id").distinct(), "plant_id", "left_anti").select(
        "plant_id",
        F.lit(None).cast("bigint").alias("disposal_id"),
        F.lit(None).cast("bigint").alias("collection_id"),
        F.lit(None).cast("string").alias("site"),
        F.lit(None).cast("decimal(10,2)").alias("weight"),
    )
    return chained.select("plant_id", "disposal_id", "collection_id", "site", "weight").unionByName(idle)


def loads_without_disposal(collection: DataFrame, disposal: DataFrame) -> DataFrame:
    """Distinct load ids that no disposal refers to, with their stored row count."""
    return (
        collection.groupBy("collection_id")
        .agg(F.count("*").alias("stored_rows"))
        .join(disposal.select("collection_id"), "collection_id", "left_anti")
    )


def disposals_without_load(disposal: DataFrame, collection: DataFrame) -> DataFrame:
    """Disposal rows whose load id is NULL or matches no load."""
    return disposal.select("disposal_id", "collection_id", "plant_id").join(
        collection.select("collection_id"), "collection_id", "left_anti"
    ).select("disposal_id", "collection_id", "plant_id")


def collector_totals(collector: DataFrame, collection: DataFrame) -> DataFrame:
    """Every collector with its total weight (NULL if no loads) and load count (0 if none)."""
    per = collection.groupBy("collector_id").agg(
        F.sum("weight").cast(W20).alias("total_weight"), F.count("*").alias("loads")
    )
    return (
        collector.select("collector_id", "full_name")
        .join(per, "collector_id", "left")
        .select(
            "collector_id",
            "full_name",
            "total_weight",
            F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        )
        .orderBy(F.col("total_weight").desc_nulls_first(), "collector_id")
    )


def heaviest_loads_top_k(collection: DataFrame, k: int = 10) -> DataFrame:
    """The k heaviest load rows (ties broken by id, site, recorded_at) with their rank.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top k and only k rows per task reach the final merge.
    """
    order = [
        F.col("weight").desc(),
        F.col("collection_id").asc(),
        F.col("site").asc(),
        F.col("recorded_at").asc_nulls_last(),
    ]
    top = collection.where(F.col("weight").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "collection_id",
        "site",
        "collector_id",
        "weight",
        "date_collected",
    )


def _fragment_rows(agg_row: DataFrame, fragments: list[str], empty_checksum_zero: bool) -> DataFrame:
    stack = ", ".join(f"'{f}', rows_{f}, sum_{f}" for f in fragments)
    out = agg_row.selectExpr(f"stack({len(fragments)}, {stack}) as (fragment, rows, checksum)")
    if empty_checksum_zero:
        out = out.withColumn("checksum", F.coalesce("checksum", F.lit(0)).cast("bigint"))
    return out


def fragment_checksums(collection: DataFrame, key: str = "collection_id", modulus: int = 97) -> DataFrame:
    """Row count and sum of ``key`` mod ``modulus`` for site A, site B and both.

    One scan with conditional aggregates; a fragment with no rows reports 0
    rows and a NULL checksum. ALL equals A plus B in both columns.
    """
    m = F.pmod(F.col(key), F.lit(modulus))
    in_a = F.col("site") == "A"
    in_b = F.col("site") == "B"
    agg = collection.agg(
        F.count_if(in_a).alias("rows_A"),
        F.sum(F.when(in_a, m)).cast("bigint").alias("sum_A"),
        F.count_if(in_b).alias("rows_B"),
        F.sum(F.when(in_b, m)).cast("bigint").alias("sum_B"),
        F.count_if(in_a | in_b).alias("rows_ALL"),
        F.sum(F.when(in_a | in_b, m)).cast("bigint").alias("sum_ALL"),
    )
    return _fragment_rows(agg, ["A", "B", "ALL"], empty_checksum_zero=False)


def assign_fragment(collection: DataFrame, key: str = "collection_id", n: int = 2) -> DataFrame:
    """Add ``fragment``: 'A' for even ``key``, 'B' for odd (placement by id)."""
    if n != 2:
        raise ValueError("only the two-site placement (even A, odd B) is defined")
    return collection.withColumn(
        "fragment", F.when(F.pmod(F.col(key), F.lit(2)) == 0, F.lit("A")).otherwise(F.lit("B"))
    )


def fragment_rebalance_report(placed: DataFrame, key: str = "collection_id", modulus: int = 97) -> DataFrame:
    """Rows, id checksum (0 when empty) and moved rows per fragment and overall."""
    m = F.pmod(F.col(key), F.lit(modulus))
    moved = ~F.col("site").eqNullSafe(F.col("fragment"))
    aggs = []
    for name, cond in (
        ("A", F.col("fragment") == "A"),
        ("B", F.col("fragment") == "B"),
        ("ALL", F.lit(True)),
    ):
        aggs += [
            F.count_if(cond).alias(f"rows_{name}"),
            F.sum(F.when(cond, m)).cast("bigint").alias(f"sum_{name}"),
            F.count_if(cond & moved).alias(f"moved_{name}"),
        ]
    agg = placed.agg(*aggs)
    stack = ", ".join(f"'{f}', rows_{f}, sum_{f}, moved_{f}" for f in ("A", "B", "ALL"))
    return agg.selectExpr(f"stack(3, {stack}) as (fragment, rows, checksum, moved)").select(
        "fragment",
        F.col("rows").cast("bigint").alias("rows"),
        F.coalesce("checksum", F.lit(0)).cast("bigint").alias("checksum"),
        F.col("moved").cast("bigint").alias("moved"),
    )


def payment_status_report(payment: DataFrame) -> DataFrame:
    """Transactions and rounded average amount per status as stored."""
    return payment.groupBy("status").agg(
        F.count("*").alias("transactions"), avg_half_up("amount").alias("avg_amount")
    )


def site_union(exports: dict[str, DataFrame]) -> DataFrame:
    """Stack separate per-site exports into one logical table (duplicates kept), labelled by site."""
    out = None
    for site, df in exports.items():
        part = df.withColumn("site", F.lit(site))
        out = part if out is None else out.unionByName(part)
    return out


def federated_type_report(collections: DataFrame) -> DataFrame:
    """Loads, total and rounded average weight per (site, type) plus site 'ALL' per type.

    One ROLLUP over (type_id, site): Spark expands each row into its grouping
    sets and aggregates them together, so both levels come from one scan and
    one shuffle; the grand-total level is dropped.
    """
    avg = F.round(F.try_divide(F.sum("weight"), F.count("weight").cast("decimal(20,0)")), 2)
    rolled = collections.rollup("type_id", "site").agg(
        F.count("*").alias("loads"),
        F.sum("weight").cast(W20).alias("total_weight"),
        avg.cast("decimal(14,2)").alias("avg_weight"),
        F.grouping_id().alias("_g"),
    )
    return rolled.where(F.col("_g") < 3).select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("site")).alias("site"),
        "type_id",
        "loads",
        "total_weight",
        "avg_weight",
    )


def cross_site_disposal_join(collection: DataFrame, disposal: DataFrame, since: str = "2024-01-01") -> DataFrame:
    """Site A loads collected on or after ``since`` joined to disposals on load id."""
    local = collection.where(
        (F.col("site") == "A") & (F.col("date_collected") >= F.lit(since).cast("date"))
    ).select("collection_id", "date_collected", "weight")
    return local.join(disposal.select("collection_id", "output"), "collection_id").select(
        "collection_id", "date_collected", "weight", "output"
    )


def cross_site_disposal_counts(collection: DataFrame, disposal: DataFrame) -> DataFrame:
    """Disposals per collection date and output, for site A loads only."""
    return daily_output_counts(collection.where(F.col("site") == "A"), disposal)


# Order that picks a load's current row: recorded_at (NULL first), then site; the
# remaining columns only break ties between rows that share both.
CURRENT_ROW_ORDER = [
    "recorded_at", "site", "weight", "status", "collector_id", "client_id", "type_id", "date_collected",
]


def current_loads(collection: DataFrame) -> DataFrame:
    """One row per load id: the row last in order of recorded_at (NULL first), then site.

    A single hash aggregate with ``max_by`` over a struct ordering key, so
    duplicates collapse map-side before the shuffle.
    """
    cols = [c for c in collection.columns if c != "collection_id"]
    order = F.struct(*[F.col(c) for c in CURRENT_ROW_ORDER])
    latest = F.max_by(F.struct(*cols), order)
    return collection.groupBy("collection_id").agg(latest.alias("r")).select("collection_id", "r.*")


def collector_overload_days(collection: DataFrame, collector: DataFrame) -> DataFrame:
    """Collector-days whose stored weight is strictly above the vehicle capacity."""
    daily = current_loads(collection).groupBy("collector_id", "date_collected").agg(
        sum_or_zero("weight").alias("total_weight"), F.count("*").alias("loads")
    )
    return (
        daily.join(collector.select("collector_id", "vehicle_capacity"), "collector_id")
        .where(F.col("total_weight") > F.col("vehicle_capacity"))
        .select(
            "collector_id",
            "date_collected",
            "total_weight",
            "vehicle_capacity",
            (F.col("total_weight") - F.col("vehicle_capacity")).cast(W20).alias("excess"),
            "loads",
        )
        .orderBy(F.col("excess").desc(), "collector_id", "date_collected")
    )


def approx_recycling_loads(collection: DataFrame, waste_type: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct recyclable load ids per collector.

    Sketches merge map-side, so the shuffle carries one small sketch per
    collector and task instead of the ids.
    """
    recyclable = checked_broadcast(
        waste_type.where(F.col("recyclable").eqNullSafe(True)).select("type_id")
    )
    return (
        collection.join(recyclable, "type_id", "left_semi")
        .groupBy("collector_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("collection_id", lg_k)).cast("double").alias("loads_estimate"))
    )
