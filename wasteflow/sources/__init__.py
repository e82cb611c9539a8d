"""Reading the raw exports under declared schemas and writing snapshots."""

from wasteflow.sources.tables import SCHEMAS, Tables, read_table
from wasteflow.sources.snapshots import write_snapshot

__all__ = ["SCHEMAS", "Tables", "read_table", "write_snapshot"]
