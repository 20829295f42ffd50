"""Raw table schemas, readers and snapshot writers."""

from wareshift.sources.raw import RAW_SCHEMAS, RawTables, read_raw
from wareshift.sources.snapshots import write_table, read_table

__all__ = ["RAW_SCHEMAS", "RawTables", "read_raw", "write_table", "read_table"]
