"""Report jobs over the stored loads, disposals and their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wasteflow.operators import reports as R
from wasteflow.plans.sqltext import avg_half_up_sql
from wasteflow.session import new_output_dir
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import TABLE_NAMES, Tables


def weight_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total collected weight and loads per client city, heaviest first."""
    t = Tables(spark, data_dir)
    return R.weight_by_city(t.collection, t.client)


WEIGHT_BY_CITY_SQL = """
SELECT cl.city, CAST(SUM(c.weight) AS DECIMAL(20,2)) AS total_weight, COUNT(c.collection_id) AS loads
FROM collection c JOIN client cl ON c.client_id = cl.client_id
GROUP BY cl.city
ORDER BY total_weight DESC NULLS LAST
"""


def top_recyclers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recyclable weight, distinct loads and rounded average per collector."""
    t = Tables(spark, data_dir)
    return R.top_recyclers(t.collection, t.collector, t.waste_type)


TOP_RECYCLERS_SQL = f"""
SELECT co.collector_id, co.full_name, co.zone,
       CAST(SUM(c.weight) AS DECIMAL(20,2)) AS total_weight,
       COUNT(DISTINCT c.collection_id) AS loads,
       {avg_half_up_sql('c.weight')} AS avg_weight
FROM collection c
JOIN collector co ON c.collector_id = co.collector_id
JOIN waste_type w ON c.type_id = w.type_id
WHERE w.recyclable
GROUP BY co.collector_id, co.full_name, co.zone
ORDER BY total_weight DESC
"""


def plant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: capacity, disposal rows, weights and status counts; published as view ``plant_summary``."""
    t = Tables(spark, data_dir)
    df = R.plant_summary(t.processing_plant, t.disposal, t.collection)
    df.createOrReplaceTempView("plant_summary")
    return spark.table("plant_summary")


PLANT_SUMMARY_SQL = f"""
SELECT p.plant_id, p.location, p.supervisor, CAST(p.capacity AS DECIMAL(14,2)) AS remaining_capacity,
       COUNT(d.disposal_id) AS records,
       CAST(SUM(c.weight) AS DECIMAL(20,2)) AS total_weight,
       {avg_half_up_sql('c.weight')} AS avg_weight,
       COUNT(*) FILTER (WHERE d.status = 'Completed') AS completed,
       COUNT(*) FILTER (WHERE d.status = 'Processing') AS processing,
       COUNT(*) FILTER (WHERE d.status = 'Pending') AS pending
FROM processing_plant p
LEFT JOIN disposal d ON d.plant_id = p.plant_id
LEFT JOIN collection c ON c.collection_id = d.collection_id
GROUP BY p.plant_id, p.location, p.supervisor, p.capacity
"""


def daily_output_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposals per collection date and output material."""
    t = Tables(spark, data_dir)
    return R.daily_output_counts(t.collection, t.disposal)


DAILY_OUTPUT_COUNTS_SQL = """
SELECT c.date_collected, d.output, COUNT(*) AS disposals
FROM collection c JOIN disposal d ON c.collection_id = d.collection_id
GROUP BY c.date_collected, d.output
"""


def city_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads and total weight per client city and waste type name."""
    t = Tables(spark, data_dir)
    return R.city_type_totals(t.collection, t.client, t.waste_type)


CITY_TYPE_TOTALS_SQL = """
SELECT cl.city, w.type_name, COUNT(*) AS loads, CAST(SUM(c.weight) AS DECIMAL(20,2)) AS total_weight
FROM collection c
JOIN client cl ON c.client_id = cl.client_id
JOIN waste_type w ON c.type_id = w.type_id
GROUP BY cl.city, w.type_name
"""


def site_city_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and type totals kept apart per site (distributed form of city_type_totals)."""
    t = Tables(spark, data_dir)
    return R.city_type_totals(t.collection, t.client, t.waste_type, by_site=True)


SITE_CITY_TYPE_TOTALS_SQL = """
SELECT c.site, cl.city, w.type_name, COUNT(*) AS loads, CAST(SUM(c.weight) AS DECIMAL(20,2)) AS total_weight
FROM collection c
JOIN client cl ON c.client_id = cl.client_id
JOIN waste_type w ON c.type_id = w.type_id
GROUP BY c.site, cl.city, w.type_name
"""


def type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads, total and average weight per waste type over both sites."""
    t = Tables(spark, data_dir)
    return R.type_totals(t.collection)


TYPE_TOTALS_SQL = """
SELECT type_id, COUNT(*) AS loads, CAST(SUM(weight) AS DECIMAL(20,2)) AS total_weight,
       CAST(SUM(weight) AS DOUBLE) / COUNT(weight) AS avg_weight
FROM collection GROUP BY type_id
"""


def collector_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and site: loads, average weight and type ids listed with repeats."""
    t = Tables(spark, data_dir)
    return R.collector_by_site(t.collection)


COLLECTOR_BY_SITE_SQL = f"""
SELECT collector_id, site, COUNT(*) AS loads, {avg_half_up_sql('weight')} AS avg_weight,
       COALESCE(STRING_AGG(CAST(type_id AS VARCHAR), ', ' ORDER BY type_id), '') AS type_list
FROM collection GROUP BY collector_id, site
"""


def collector_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector: loads, total weight and distinct type names as one string."""
    t = Tables(spark, data_dir)
    return R.collector_type_mix(t.collection, t.waste_type)


COLLECTOR_TYPE_MIX_SQL = """
SELECT c.collector_id, COUNT(*) AS loads, CAST(SUM(c.weight) AS DECIMAL(20,2)) AS total_weight,
       COALESCE(STRING_AGG(DISTINCT w.type_name, ', ' ORDER BY w.type_name), '') AS types
FROM collection c LEFT JOIN waste_type w ON c.type_id = w.type_id
GROUP BY c.collector_id
"""


def collector_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and loads per collector and collection day."""
    t = Tables(spark, data_dir)
    return R.collector_daily_totals(t.collection)


COLLECTOR_DAILY_TOTALS_SQL = """
SELECT collector_id, date_collected, COUNT(*) AS loads,
       CAST(COALESCE(SUM(weight), 0) AS DECIMAL(20,2)) AS total_weight
FROM collection WHERE collector_id IS NOT NULL AND date_collected IS NOT NULL
GROUP BY collector_id, date_collected
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table of the service and their grand total."""
    t = Tables(spark, data_dir)
    return R.table_row_counts({name: t[name] for name in TABLE_NAMES})


TABLE_ROW_COUNTS_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {n}" for n in TABLE_NAMES)
    + ") SELECT table_name, rows FROM counts UNION ALL SELECT 'TOTAL', SUM(rows)::BIGINT FROM counts"
)


def collections_in_weight_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads weighing 15.00 to 35.00 joined to their collector, ordered by id."""
    t = Tables(spark, data_dir)
    return R.collections_in_weight_band(t.collection, t.collector)


COLLECTIONS_IN_WEIGHT_BAND_SQL = """
WITH band AS (
  SELECT c.collection_id, strftime(c.date_collected, '%Y-%m-%d') AS date_text, c.weight, c.type_id,
         co.full_name, co.vehicle_type
  FROM collection c JOIN collector co ON c.collector_id = co.collector_id
  WHERE c.weight BETWEEN 15.00 AND 35.00)
SELECT *, (SELECT COUNT(*) FROM band) AS band_rows FROM band ORDER BY collection_id
"""


def collection_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load with collector, client and type names, newest first."""
    t = Tables(spark, data_dir)
    return R.collection_details(t.collection, t.collector, t.client, t.waste_type)


COLLECTION_DETAILS_SQL = """
SELECT c.collection_id, c.site, co.full_name AS collector_name, cl.name AS client_name, w.type_name,
       c.weight, c.date_collected
FROM collection c
JOIN collector co ON c.collector_id = co.collector_id
JOIN client cl ON c.client_id = cl.client_id
JOIN waste_type w ON c.type_id = w.type_id
ORDER BY c.date_collected DESC NULLS LAST, c.collection_id
"""


def cross_site_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector, qualifying (site A, site B) load pairs, counted without building them."""
    t = Tables(spark, data_dir)
    return R.cross_site_pair_counts(t.collection)


CROSS_SITE_PAIR_COUNTS_SQL = """
WITH a AS (SELECT collector_id, weight FROM collection WHERE site = 'A' AND collector_id IS NOT NULL),
     b AS (SELECT collector_id, weight FROM collection WHERE site = 'B' AND collector_id IS NOT NULL),
     p AS (SELECT a.collector_id, COUNT(*) AS pairs FROM a JOIN b ON a.collector_id = b.collector_id
           WHERE a.weight > 15.00 OR b.weight > 20.00 GROUP BY a.collector_id)
SELECT p.collector_id, p.pairs,
       (SELECT COUNT(*) FROM a WHERE a.collector_id = p.collector_id) AS a_rows,
       (SELECT COUNT(*) FROM b WHERE b.collector_id = p.collector_id) AS b_rows
FROM p
"""


def plant_disposal_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants with their disposals and loads, keeping plants and disposals without matches."""
    t = Tables(spark, data_dir)
    return R.plant_disposal_chain(t.processing_plant, t.disposal, t.collection)


PLANT_DISPOSAL_CHAIN_SQL = """
SELECT p.plant_id, d.disposal_id, d.collection_id, c.site, c.weight
FROM processing_plant p
LEFT JOIN disposal d ON d.plant_id = p.plant_id
LEFT JOIN collection c ON c.collection_id = d.collection_id
"""


def loads_without_disposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ids with no disposal record, with their stored row count."""
    t = Tables(spark, data_dir)
    return R.loads_without_disposal(t.collection, t.disposal)


LOADS_WITHOUT_DISPOSAL_SQL = """
SELECT collection_id, COUNT(*) AS stored_rows FROM collection c
WHERE NOT EXISTS (SELECT 1 FROM disposal d WHERE d.collection_id = c.collection_id)
GROUP BY collection_id
"""


def disposals_without_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposal rows whose load is missing or not given."""
    t = Tables(spark, data_dir)
    return R.disposals_without_load(t.disposal, t.collection)


DISPOSALS_WITHOUT_LOAD_SQL = """
SELECT disposal_id, collection_id, plant_id FROM disposal d
WHERE d.collection_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM collection c WHERE c.collection_id = d.collection_id)
"""


def collector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collector with its total weight (NULL when none) and load count."""
    t = Tables(spark, data_dir)
    return R.collector_totals(t.collector, t.collection)


COLLECTOR_TOTALS_SQL = """
SELECT co.collector_id, co.full_name,
       (SELECT CAST(SUM(c.weight) AS DECIMAL(20,2)) FROM collection c WHERE c.collector_id = co.collector_id) AS total_weight,
       (SELECT COUNT(*) FROM collection c WHERE c.collector_id = co.collector_id) AS loads
FROM collector co
ORDER BY total_weight DESC NULLS FIRST
"""


def heaviest_loads_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k heaviest stored load rows with their rank."""
    t = Tables(spark, data_dir)
    return R.heaviest_loads_top_k(t.collection, k)


HEAVIEST_LOADS_TOP_K_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY weight DESC, collection_id, site, recorded_at NULLS LAST) AS INTEGER) AS rank,
       collection_id, site, collector_id, weight, date_collected
FROM collection WHERE weight IS NOT NULL
ORDER BY weight DESC, collection_id, site, recorded_at NULLS LAST
LIMIT 10
"""


def fragment_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and id checksum (mod 97) for site A, site B and both."""
    t = Tables(spark, data_dir)
    return R.fragment_checksums(t.collection)


FRAGMENT_CHECKSUMS_SQL = """
SELECT f.fragment,
       COUNT(c.collection_id) AS rows,
       CAST(SUM(((c.collection_id % 97) + 97) % 97) AS BIGINT) AS checksum
FROM (VALUES ('A'), ('B'), ('ALL')) f(fragment)
LEFT JOIN collection c ON (c.site = f.fragment OR (f.fragment = 'ALL' AND c.site IN ('A', 'B')))
GROUP BY f.fragment
"""


def fragment_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-place every load on the site its id decides, write it partitioned by fragment, report counts.

    The report is computed from the written table, so it also proves that
    splitting and reading back lost no row.
    """
    t = Tables(spark, data_dir)
    placed = R.assign_fragment(t.collection)
    path = write_snapshot(placed, new_output_dir(spark, "fragment_rebalance"), partition_by=["fragment"])
    return R.fragment_rebalance_report(spark.read.parquet(path))


FRAGMENT_REBALANCE_SQL = """
WITH placed AS (
  SELECT *, CASE WHEN collection_id % 2 = 0 THEN 'A' ELSE 'B' END AS fragment FROM collection)
SELECT f.fragment, COUNT(p.collection_id) AS rows,
       CAST(COALESCE(SUM(((p.collection_id % 97) + 97) % 97), 0) AS BIGINT) AS checksum,
       COUNT(p.collection_id) FILTER (WHERE p.site IS DISTINCT FROM p.fragment) AS moved
FROM (VALUES ('A'), ('B'), ('ALL')) f(fragment)
LEFT JOIN placed p ON (p.fragment = f.fragment OR f.fragment = 'ALL')
GROUP BY f.fragment
"""


def payment_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and rounded average amount per payment status."""
    t = Tables(spark, data_dir)
    return R.payment_status_report(t.payment)


PAYMENT_STATUS_REPORT_SQL = f"""
SELECT status, COUNT(*) AS transactions, {avg_half_up_sql('amount')} AS avg_amount
FROM payment GROUP BY status
"""


def federated_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads and weights per site and waste type plus both sites together.

    The two site exports are stacked and exposed under the name
    ``collection_all`` before the report reads them; as both live in one
    table here, the union is one scan filtered on the site.
    """
    t = Tables(spark, data_dir)
    t.collection.createOrReplaceTempView("collection_all")
    return R.federated_type_report(spark.table("collection_all"))


FEDERATED_TYPE_REPORT_SQL = f"""
SELECT site, type_id, COUNT(*) AS loads, CAST(SUM(weight) AS DECIMAL(20,2)) AS total_weight,
       {avg_half_up_sql('weight')} AS avg_weight
FROM collection WHERE site IN ('A', 'B') GROUP BY site, type_id
UNION ALL
SELECT 'ALL', type_id, COUNT(*), CAST(SUM(weight) AS DECIMAL(20,2)), {avg_half_up_sql('weight')}
FROM collection WHERE site IN ('A', 'B') GROUP BY type_id
"""


def cross_site_disposal_join(spark: SparkSession, data_dir: str, since: str = "2024-01-01") -> DataFrame:
    """Site A loads from ``since`` onward joined to the other site's disposals."""
    t = Tables(spark, data_dir)
    return R.cross_site_disposal_join(t.collection, t.disposal, since)


CROSS_SITE_DISPOSAL_JOIN_SQL = """
SELECT c.collection_id, c.date_collected, c.weight, d.output
FROM collection c JOIN disposal d ON c.collection_id = d.collection_id
WHERE c.site = 'A' AND c.date_collected >= DATE '2024-01-01'
"""


def cross_site_disposal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disposals per collection date and output for site A loads."""
    t = Tables(spark, data_dir)
    return R.cross_site_disposal_counts(t.collection, t.disposal)


CROSS_SITE_DISPOSAL_COUNTS_SQL = """
SELECT c.date_collected, d.output, COUNT(*) AS disposals
FROM collection c JOIN disposal d ON c.collection_id = d.collection_id
WHERE c.site = 'A'
GROUP BY c.date_collected, d.output
"""

# One row per load id: its row last by recorded_at (NULL first), then site, then the other columns.
CURRENT_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in R.CURRENT_ROW_ORDER)
CURRENT_LOADS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY {CURRENT_ORDER_SQL}) AS rn
  FROM collection) WHERE rn = 1
"""


def collector_overload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector-days whose stored weight exceeds the vehicle capacity, largest excess first."""
    t = Tables(spark, data_dir)
    return R.collector_overload_days(t.collection, t.collector)


COLLECTOR_OVERLOAD_DAYS_SQL = f"""
WITH cur AS ({CURRENT_LOADS_SQL}),
daily AS (SELECT collector_id, date_collected, CAST(COALESCE(SUM(weight), 0) AS DECIMAL(20,2)) AS total_weight,
                 COUNT(*) AS loads FROM cur GROUP BY collector_id, date_collected)
SELECT d.collector_id, d.date_collected, d.total_weight, co.vehicle_capacity,
       CAST(d.total_weight - co.vehicle_capacity AS DECIMAL(20,2)) AS excess, d.loads
FROM daily d JOIN collector co ON d.collector_id = co.collector_id
WHERE d.total_weight > co.vehicle_capacity
ORDER BY excess DESC
"""


def approx_recycling_loads_per_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based count of distinct recyclable loads per collector."""
    t = Tables(spark, data_dir)
    return R.approx_recycling_loads(t.collection, t.waste_type)

