"""Declared schemas of the service's tables and typed reads of their exports.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with
an explicit schema skips schema inference and fails fast when an export
changes type. Ids are BIGINT, money and weights DECIMAL(10,2) (never double:
caps are compared exactly), dates DATE and times TIMESTAMP without zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_W = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "collector": _schema(
        ("collector_id", _L), ("full_name", _S), ("zone", _S), ("contact", _S),
        ("vehicle_no", _S), ("vehicle_type", _S), ("vehicle_capacity", _W),
    ),
    "client": _schema(
        ("client_id", _L), ("name", _S), ("address", _S), ("city", _S), ("category", _S),
    ),
    "waste_type": _schema(
        ("type_id", _L), ("type_name", _S), ("disposable", _B), ("recyclable", _B),
        ("unit_cost", _W),
    ),
    "processing_plant": _schema(
        ("plant_id", _L), ("location", _S), ("capacity", T.DecimalType(14, 2)),
        ("supervisor", _S),
    ),
    "collection": _schema(
        ("collection_id", _L), ("site", _S), ("collector_id", _L), ("client_id", _L),
        ("type_id", _L), ("date_collected", _D), ("weight", _W), ("status", _S),
        ("recorded_at", _TS),
    ),
    "disposal": _schema(
        ("disposal_id", _L), ("collection_id", _L), ("plant_id", _L),
        ("date_processed", _D), ("output", _S), ("status", _S), ("method", _S),
        ("facility", _S), ("txn_id", _L), ("recorded_at", _TS),
    ),
    "collection_change": _schema(
        ("seq", _L), ("statement_id", _L), ("txn_id", _L), ("op", _S),
        ("collection_id", _L), ("collector_id", _L), ("client_id", _L), ("type_id", _L),
        ("date_collected", _D), ("weight", _W), ("status", _S), ("changed_at", _TS),
    ),
    "business_limit": _schema(
        ("rule_key", _S), ("threshold", _W), ("active", _S), ("description", _S),
        ("created_at", _TS),
    ),
    "hier_edge": _schema(
        ("tree", _S), ("parent_id", _S), ("child_id", _S), ("relationship", _S),
    ),
    "triple": _schema(("s", _S), ("p", _S), ("o", _S)),
    "payment": _schema(
        ("transaction_id", _L), ("client_id", _L), ("amount", _W),
        ("transaction_date", _D), ("status", _S),
    ),
    "lock_snapshot": _schema(
        ("snapshot_id", _L), ("taken_at", _TS), ("pid", _I), ("usename", _S),
        ("application_name", _S), ("state", _S), ("query", _S), ("query_start", _TS),
        ("locktype", _S), ("mode", _S), ("granted", _B), ("database", _L),
        ("relation", _L), ("page", _I), ("tuple", _I), ("virtualxid", _S),
        ("transactionid", _L), ("classid", _L), ("objid", _L), ("objsubid", _I),
    ),
}

# The most characters that text columns are declared to hold; others have no limit.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "collector": {"full_name": 100, "zone": 50, "contact": 15, "vehicle_no": 20, "vehicle_type": 20},
    "client": {"name": 100, "city": 50, "category": 100},
    "waste_type": {"type_name": 50},
    "processing_plant": {"location": 100, "supervisor": 100},
    "collection": {"status": 15},
    "disposal": {"output": 100, "status": 20, "method": 20, "facility": 50},
    "business_limit": {"rule_key": 64, "active": 1},
    "hier_edge": {"parent_id": 20, "child_id": 20, "relationship": 20},
    "triple": {"s": 64, "p": 64, "o": 64},
    "payment": {"status": 20},
}

# Tables of the service, in the order reports list them.
TABLE_NAMES = list(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy, typed access to the tables of one data folder: ``Tables(spark, d).collection``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.__getattr__(name)
